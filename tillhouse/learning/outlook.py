"""Predict each customer's churn and spend for the six months after a cutoff date.

Both models train on customer snapshots from six and twelve months before the cutoff, each labelled with the
outcome of the following six months. A seasonality flag marks the snapshot in the same season as the cutoff.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.placement import cached, materialize

HORIZON_MONTHS = 6

_TRAINING_MONTHS_BACK = (HORIZON_MONTHS, 12)
_RIDGE_PENALTY = 0.001

# Round coefficients to this many decimals to remove floating-point noise caused by summation order.
_COEFFICIENT_DECIMALS = 7


def churn_scores(dated_lines: DataFrame, cutoff: date) -> DataFrame:
    """Return each customer's predicted ``churn_probability`` and actual ``churned`` label.

    Churn means making no purchase in the six months after the cutoff.
    """
    snapshots = materialize(build_customer_snapshots(dated_lines, cutoff))
    churned = F.col("days_after") == 0
    probability = _fit_linear_model(
        snapshots, churned.cast("double"), "binomial", without_history=0.5
    )
    return snapshots.filter("months_back = 0").select(
        "customer_no", probability.alias("churn_probability"), churned.alias("churned")
    )


def forecast_customer_value(dated_lines: DataFrame, cutoff: date) -> DataFrame:
    """Forecast each customer's sales for the six months after the cutoff, alongside actual and prior-period sales.

    The model fits ln(1 + sales), so predictions are typical values rather than means, and their sum
    underestimates the expected total.
    """
    snapshots = materialize(build_customer_snapshots(dated_lines, cutoff))
    log_sales = _fit_linear_model(
        snapshots, F.log1p("sales_after"), "gaussian", without_history=0.0
    )
    return snapshots.filter("months_back = 0").select(
        "customer_no",
        F.col("sales_before").alias("previous_sales"),
        F.expm1(F.greatest(log_sales, F.lit(0.0))).alias("predicted_sales"),
        F.col("sales_after").alias("actual_sales"),
    )


def build_customer_snapshots(dated_lines: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate each customer's purchase history and six-month outcomes as of the cutoff and each training date."""
    daily_sales = dated_lines.groupBy("customer_no", "sold_on").agg(
        F.sum("amount").alias("sales")
    )
    daily_sales = daily_sales.withColumn(
        "months_back", F.explode(F.lit([0, *_TRAINING_MONTHS_BACK]))
    )
    sold_on, sales = F.col("sold_on"), F.col("sales")

    def snapshot_date(offset_months: int) -> Column:
        return F.add_months(F.lit(cutoff), offset_months - F.col("months_back"))

    def is_in_window(start_offset: int, end_offset: int) -> Column:
        return (sold_on >= snapshot_date(start_offset)) & (
            sold_on < snapshot_date(end_offset)
        )

    days_since_sale = F.when(
        sold_on < snapshot_date(0), F.datediff(snapshot_date(0), sold_on)
    )
    snapshots = daily_sales.groupBy("customer_no", "months_back").agg(
        F.min(days_since_sale).alias("recency"),
        F.max(days_since_sale).alias("tenure"),
        F.count(days_since_sale).alias("days"),
        F.count_if(is_in_window(-3, 0)).alias("days_quarter"),
        F.count_if(is_in_window(-6, 0)).alias("days_half_year"),
        F.count_if(is_in_window(-12, 0)).alias("days_year"),
        sum_or_zero(sales, where=sold_on < snapshot_date(0)).alias("sales"),
        sum_or_zero(sales, where=is_in_window(-HORIZON_MONTHS, 0)).alias(
            "sales_before"
        ),
        sum_or_zero(sales, where=is_in_window(0, HORIZON_MONTHS)).alias("sales_after"),
        F.count_if(is_in_window(0, HORIZON_MONTHS)).alias("days_after"),
    )
    return snapshots.filter(F.col("days") > 0)


def _build_feature_columns() -> list[Column]:
    recency = F.col("recency")
    tenure = F.col("tenure")
    purchase_days = F.col("days")
    purchase_interval = (tenure - recency + 90) / purchase_days
    # Clip recency and tenure, because they reach higher values at the cutoff than at any training date.
    return [
        F.log1p(recency),
        F.least(recency, F.lit(365)) / 365,
        F.log1p(F.least(tenure, F.lit(540))),
        F.log1p(recency / purchase_interval),
        *map(
            F.log1p,
            ("days", "days_quarter", "days_half_year", "days_year", "sales_before"),
        ),
        F.log1p(F.col("sales").cast("double") / purchase_days),
        (F.col("months_back") != HORIZON_MONTHS).cast("double"),
    ]


def _fit_linear_model(
    snapshots: DataFrame, label: Column, family: str, without_history: float
) -> Column:
    """Fit a ridge-penalised linear model on the training snapshots and return its prediction as a column.

    If the label is constant, return that constant. If there is no training data, return ``without_history``.
    """
    features = _build_feature_columns()
    training_data = snapshots.filter("months_back > 0").select(
        array_to_vector(F.array(*features)).alias("features"), label.alias("label")
    )
    with cached(training_data):
        row_count, mean, variance = training_data.agg(
            F.count("*"), F.avg("label"), F.var_pop("label")
        ).first()
        if not variance:
            return F.lit(mean if row_count else without_history)
        model = GeneralizedLinearRegression(family=family, regParam=_RIDGE_PENALTY).fit(
            training_data
        )
    intercept, *weights = (
        round(float(w), _COEFFICIENT_DECIMALS)
        for w in (model.intercept, *model.coefficients)
    )
    linear_predictor = sum(
        (feature * weight for feature, weight in zip(features, weights, strict=True)),
        F.lit(intercept),
    )
    return (
        1 / (1 + F.exp(-linear_predictor)) if family == "binomial" else linear_predictor
    )
