"""Forecast monthly sales from a per-country level and seasonal indices shared by all countries."""

from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_part, months_apart
from tillhouse.operators.joins import lookup
from tillhouse.operators.placement import materialize

# Monthly weights follow a Gaussian decay with age, reaching 1/e after this many months.
MEMORY_MONTHS = 24

# A single misplaced decimal point can double a month's sales. Before refitting, each month is capped
# at this multiple of its fitted value from the first pass.
_SPIKE_THRESHOLD = 1.5


def forecast_monthly_sales(
    monthly_mart: DataFrame,
    cutoff: date,
    horizon_months: int = 6,
    memory_months: float = MEMORY_MONTHS,
) -> DataFrame:
    """Return ``predicted_sales`` and ``actual_sales`` per country for ``horizon_months`` from the cutoff month.

    Only countries with sales history are forecast. A single country is too noisy to estimate seasonality, so
    seasonal indices are pooled across countries. A country's level is its sales per unit of seasonal index
    since its first month. The full history is used, weighted by recency, so a row with a mistyped year has
    negligible influence. Months with no sales in any country are treated as missing rather than as zero sales.
    """
    month_offset = months_apart(
        F.lit(cutoff), F.make_date("year", "month", F.lit(1))
    ).alias("step")
    actuals = materialize(
        monthly_mart.filter(F.col("year").isNotNull()).select(
            "country", month_offset, "total_sales"
        )
    )
    first_months = (
        actuals.filter("step < 0").groupBy("country").agg(F.min("step").alias("start"))
    )
    calendar = first_months.withColumn(
        "step", F.explode(F.sequence("start", F.lit(horizon_months - 1)))
    )
    flagged_calendar = lookup(
        calendar, actuals.select("step", F.lit(True).alias("traded")).distinct(), "step"
    )
    series = flagged_calendar.filter("traded OR step >= 0").join(
        actuals, ["country", "step"], "left"
    )
    is_historical = F.col("step") < 0
    observed_sales = F.when(is_historical, F.zeroifnull("total_sales").cast("double"))
    weight = F.when(is_historical, F.exp(-((F.col("step") / memory_months) ** 2)))
    series = materialize(
        series.withColumns({"known": observed_sales, "weight": weight})
    )

    sales_cap = _SPIKE_THRESHOLD * _fit_seasonal_model(series)
    series = series.withColumn(
        "known", F.when(F.col("known") > sales_cap, sales_cap).otherwise(F.col("known"))
    )
    month = F.add_months(F.lit(cutoff), "step")
    forecast = series.withColumn("predicted_sales", _fit_seasonal_model(series)).filter(
        "step >= 0"
    )
    return forecast.select(
        "country",
        date_part(month, "year"),
        date_part(month, "month"),
        "predicted_sales",
        F.zeroifnull("total_sales").alias("actual_sales"),
    )


def _fit_seasonal_model(series: DataFrame) -> Column:
    """Return country level times seasonal index, both estimated from ``known`` sales weighted by ``weight``."""
    season = F.pmod("step", F.lit(12))
    weight = F.col("weight")
    weighted_sales = F.sum(weight * F.col("known"))
    monthly_totals = (
        series.filter(weight > 0)
        .groupBy("step", "weight")
        .agg(weighted_sales.alias("sales"))
    )
    seasonal_means = monthly_totals.groupBy(season).agg(F.sum("sales") / F.sum(weight))
    # Safe to collect: at most twelve rows.
    indices = dict(seasonal_means.collect())
    # Calendar months missing from the history default to the mean index.
    mean_index = fmean(indices.values() or [0.0])
    seasonal_index = F.get(
        F.lit([indices.get(month, mean_index) for month in range(12)]), season
    )
    country_window = Window.partitionBy("country")
    level = F.try_divide(
        weighted_sales.over(country_window),
        F.sum(weight * seasonal_index).over(country_window),
    )
    return F.zeroifnull(level) * seasonal_index
