"""Checks on raw order lines that detect incomplete or malformed deliveries."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_sale_date
from tillhouse.functions.numbers import floor_div
from tillhouse.operators.joins import lookup
from tillhouse.operators.placement import materialize
from tillhouse.operators.ranking import with_row_number
from tillhouse.quality.quarantine import with_rejection_reason

# Matches an order number: an alphabetic series prefix followed by a sequence number. Tolerates padding, lowercase
# letters and the ".0" suffix added by spreadsheets.
_ORDER_NUMBER_PATTERN = r"\A *([A-Za-z]*)([0-9]{1,18})(?:\.0+)? *\z"

_DAYS_IN_52_WEEKS = 364
# Minimum number of prior deliveries needed for a reliable baseline.
_MIN_HISTORY = 3


def missing_order_numbers(raw: DataFrame, min_fill_rate: float = 0.9) -> DataFrame:
    """Find gaps in the order numbers of each ``series`` and flag whether those orders are ``presumed_lost``.

    Orders are presumed lost if the series is sequential: its ``fill_rate``, the fraction of numbers present between
    its minimum and maximum, is at least ``min_fill_rate``. A series that reuses another's numbers, as returns do
    with sales, is sparse, so its gaps do not indicate data loss.

    Each number n emits +1 at n and -1 at n + 1. These cancel out for consecutive numbers, so only
    gap boundaries are sorted, and each gap produces one row regardless of its size.
    """
    series, counter = (
        F.regexp_extract("transaction_no", _ORDER_NUMBER_PATTERN, group)
        for group in (1, 2)
    )
    numbers = raw.filter(F.col("transaction_no").rlike(_ORDER_NUMBER_PATTERN))
    numbers = numbers.select(
        F.upper(series).alias("series"), counter.cast("bigint").alias("number")
    ).distinct()
    deltas = numbers.select("*", F.posexplode(F.lit([1, -1])).alias("step", "opens"))
    edges = deltas.groupBy(
        "series", (F.col("number") + F.col("step")).alias("edge")
    ).agg(F.sum("opens").alias("opens"))
    ranked_edges = with_row_number(
        edges.filter("opens <> 0"), ["series"], [F.col("edge")]
    )
    # The first and last boundaries of a series are unpaired and produce zero-width gaps.
    gaps = ranked_edges.groupBy(
        "series", floor_div(F.col("row_no"), 2).alias("gap")
    ).agg(
        F.min("edge").alias("first_missing"),
        (F.max("edge") - 1).alias("last_missing"),
        (F.max("edge") - F.min("edge")).alias("missing_orders"),
    )
    range_size = F.max("first_missing") - F.min("first_missing")
    fill_rates = gaps.groupBy("series").agg(
        ((range_size - F.sum("missing_orders")) / range_size).alias("fill_rate")
    )
    gaps_with_rates = lookup(
        gaps.filter("missing_orders > 0").drop("gap"), fill_rates, "series"
    )
    return gaps_with_rates.withColumn(
        "presumed_lost", F.col("fill_rate") >= min_fill_rate
    )


def delivery_health(
    raw: DataFrame,
    lookback: int = 8,
    factor: float = 2.0,
    increase_threshold: float = 0.05,
    interval_days: int = 7,
    due_through: date | None = None,
) -> DataFrame:
    """Compare each delivery's volume and error rates with their medians over the previous ``lookback`` deliveries.

    ``alarm`` is true when:

    - The row or customer count deviates by more than ``factor`` in either direction, e.g. after a truncated or
      duplicated file. Counts within that factor of the same week last year are treated as seasonal and not flagged.
    - The share of rejected or undated rows rises by more than ``increase_threshold``, e.g. after a format change.
    - A delivery is missing, in which case its counts are 0. Each is due ``interval_days`` after the previous one, up
      to the last delivery received or ``due_through``. Delays of less than half the interval are tolerated.
    """
    volumes = {"rows": F.count("*"), "customers": F.count_distinct("customer_no")}
    error_rates = {
        "rejected_share": F.count("reason") / F.count("*"),
        "undated_share": F.count_if(parse_sale_date(F.col("sale_date")).isNull())
        / F.count("*"),
    }
    metric_exprs = [
        expr.cast("double").alias(name)
        for name, expr in (volumes | error_rates).items()
    ]
    deliveries = with_rejection_reason(raw).groupBy("delivery_date").agg(*metric_exprs)
    observed = materialize(
        deliveries.unpivot("delivery_date", None, "measure", "value")
    )
    is_volume = F.col("measure").isin(*volumes)
    metrics = observed.unionByName(
        _find_overdue_deliveries(
            observed.filter(is_volume), interval_days, due_through
        ),
        allowMissingColumns=True,
    )

    # Missing deliveries have a null value and do not count toward the lookback window.
    value = F.col("value")
    baseline = F.col("usual_value")
    last_year = F.col("last_year")
    measure_window = Window.partitionBy("measure")
    date_window = measure_window.orderBy(F.unix_date("delivery_date"))
    with_history = metrics.withColumns(
        {
            "earlier": F.count(value).over(
                date_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "last_year": F.max(value).over(
                date_window.rangeBetween(-_DAYS_IN_52_WEEKS, -_DAYS_IN_52_WEEKS)
            ),
        }
    )
    lookback_window = measure_window.orderBy("earlier").rangeBetween(-lookback, -1)
    with_baseline = with_history.withColumn(
        "usual_value", F.percentile(value, 0.5).over(lookback_window)
    )
    is_normal, is_seasonal = (
        value.between(ref / factor, ref * factor).eqNullSafe(True)
        for ref in (baseline, last_year)
    )
    is_anomaly = F.when(is_volume, ~is_normal & ~is_seasonal).otherwise(
        value > baseline + increase_threshold
    )
    alarm = value.isNull() | ((F.col("earlier") >= _MIN_HISTORY) & is_anomaly)
    return with_baseline.select(
        "delivery_date",
        "measure",
        F.zeroifnull(value).alias("value"),
        baseline,
        alarm.alias("alarm"),
    )


def _find_overdue_deliveries(
    observed: DataFrame, interval_days: int, due_through: date | None
) -> DataFrame:
    """Return the due dates of missing deliveries for each measure."""
    delivery_date = F.col("delivery_date")
    next_delivery = F.lead(delivery_date).over(
        Window.partitionBy("measure").orderBy(delivery_date)
    )
    last_due = F.coalesce(
        F.date_sub(next_delivery, (interval_days + 1) // 2),
        F.lit(due_through).cast("date"),
    )
    due_ranges = observed.select(
        "measure",
        F.date_add(delivery_date, interval_days).alias("first_due"),
        last_due.alias("last_due"),
    )
    due_dates = F.sequence(
        "first_due",
        "last_due",
        F.make_dt_interval(F.lit(interval_days)).cast("interval day"),
    )
    return due_ranges.filter("first_due <= last_due").select(
        "measure", F.explode(due_dates).alias("delivery_date")
    )
