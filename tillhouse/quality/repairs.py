"""Suggest corrections for malformed keys and dates. Suggestions need manual review; no table is modified."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_sale_date
from tillhouse.functions.text import ascii_lower
from tillhouse.operators.joins import lookup
from tillhouse.operators.reshaping import with_columns_once, union_all
from tillhouse.plans.star import Star
from tillhouse.quality.keys import summarize_key_usage

# Alternative sale date formats, each with the regex pattern and replacement that convert it to M/d/yyyy.
_DATE_REWRITES = {
    "with_time": (r"\A([0-9/]+) [0-9:]+\z", "$1"),
    "iso": (r"\A([0-9]+)-([0-9]+)-([0-9]+)\z", "$2/$3/$1"),
    "short_year": (r"/([0-9]{2})\z", "/20$1"),
    "day_first": (r"\A([0-9]+)/([0-9]+)/", "$2/$1/"),
}


def key_repairs(star: Star) -> DataFrame:
    """Find unknown customer and product numbers that match exactly one known ``repaired_key`` once normalized.

    Normalization covers common spreadsheet artifacts: padding, case changes, lost leading zeros and a ``.0`` suffix.
    """
    known_keys = union_all(
        star.customers.select(
            F.lit("customer").alias("dimension"),
            F.col("customer_no").alias("key_value"),
        ),
        star.products.select(F.lit("product"), "product_no"),
    )
    normalized_key = F.regexp_replace(
        ascii_lower(F.trim("key_value")), r"\A0+|\.0\z", ""
    ).alias("bare_key")
    candidates = known_keys.groupBy("dimension", normalized_key).agg(
        F.min("key_value").alias("repaired_key"), F.count("*").alias("keys")
    )
    # A known key is one of its own candidates, so it is either ambiguous or maps to itself.
    matches = lookup(
        summarize_key_usage(star).select("*", normalized_key),
        candidates.filter("keys = 1"),
        ["dimension", "bare_key"],
        "inner",
    )
    return matches.filter("bare_key <> '' AND key_value <> repaired_key").select(
        "dimension",
        F.col("key_value").alias("missing_key"),
        "repaired_key",
        "line_count",
        "total_sales",
    )


def sale_date_repairs(lines: DataFrame, max_lag_days: int = 180) -> DataFrame:
    """Suggest a correction for each sale date that is unparseable or implausible for its delivery.

    A date is plausible if it falls 0 to ``max_lag_days`` days before the delivery date. ``method`` names the
    first repair that yields a plausible date: alternative formats are tried first, then the same day in
    another year. Both ``method`` and ``repaired_on`` are null if no repair succeeds.
    """
    date_totals = lines.groupBy("sale_date", "delivery_date").agg(
        F.count("*").alias("line_count"), F.sum("amount").alias("total_sales")
    )

    def is_plausible(day: Column) -> Column:
        return F.datediff("delivery_date", day).between(0, max_lag_days)

    sold_on = F.col("sold_on")
    candidates = [
        (name, parse_sale_date(F.regexp_replace("sale_date", *rule)))
        for name, rule in _DATE_REWRITES.items()
    ]
    year_diff = F.year("delivery_date") - F.year(sold_on)
    candidates += [
        ("wrong_year", F.add_months(sold_on, 12 * years))
        for years in (year_diff, year_diff - 1)
    ]
    repairs = F.array(
        *(
            F.struct(day.alias("repaired_on"), F.lit(method).alias("method"))
            for method, day in candidates
        )
    )
    repair = F.get(
        F.filter(repairs, lambda candidate: is_plausible(candidate["repaired_on"])), 0
    )
    parsed = with_columns_once(
        date_totals, {"sold_on": parse_sale_date(F.col("sale_date"))}
    )
    invalid_dates = parsed.filter(sold_on.isNull() | ~is_plausible(sold_on))
    return invalid_dates.withColumn("repair", repair).select(
        *date_totals.columns, "repair.*"
    )
