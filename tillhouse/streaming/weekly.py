"""Weekly sales aggregates per country, finalized after a grace period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import week_start
from tillhouse.functions.numbers import MONEY_TYPE
from tillhouse.operators.joins import salted_lookup
from tillhouse.operators.placement import run_concurrently
from tillhouse.operators.reshaping import with_columns_once, decimals_to_double
from tillhouse.plans.marts import line_totals, sum_columns
from tillhouse.plans.star import Star, fact_transactions, sale_lines
from tillhouse.sources.catalog import CatalogDatabase
from tillhouse.sources.tables import FACT_LINE_SCHEMA
from tillhouse.sources.versioned import SMALL_BUCKET_COUNT, AppendTable, KeyedTable

GRACE_DAYS = 28

_EXCLUDED_LINE_SCHEMA = (
    f"{FACT_LINE_SCHEMA}, delivery_date date, country string, reason string"
)


class WeeklySales:
    """Line count, quantity and sales totals by week (starting Monday) and known country.

    A line is included if it is delivered on or after its sale date and within ``grace_days`` of the week's start,
    after which the week is final. Other lines go to a side table. Inclusion depends only on these dates, never on
    processing time or batch boundaries. Countries are looked up in the dimension tables of ``star``.
    """

    def __init__(
        self, database: CatalogDatabase, star: Star, grace_days: int = GRACE_DAYS
    ):
        schema = f"week_start date, country string, line_count bigint, total_quantity bigint, total_sales {MONEY_TYPE}"
        self._weeks = KeyedTable(
            database,
            "weekly_sales",
            schema,
            ["week_start", "country"],
            SMALL_BUCKET_COUNT,
        )
        self._set_aside = AppendTable(
            database, "lines_set_aside", _EXCLUDED_LINE_SCHEMA
        )
        self._star = star
        self._grace_days = grace_days
        self.folder = self._weeks.folder

    def merge(self, batch_id: str, raw_df: DataFrame) -> None:
        sold_on = F.col("sold_on")
        delivery_date = F.col("delivery_date")
        sale_week = week_start(sold_on)
        reason = (
            F.when(sold_on.isNull(), "undated")
            .when(delivery_date < sold_on, "future")
            .when(F.datediff(delivery_date, sale_week) > self._grace_days, "late")
        )
        lines_df = with_columns_once(
            sale_lines(fact_transactions(raw_df)),
            {"reason": reason, "week_start": sale_week},
        )
        on_time_df = lines_df.filter(F.col("reason").isNull()).groupBy(
            "customer_no", "week_start"
        )
        on_time_df = self._star.with_known_country(
            on_time_df.agg(F.count("*").alias("line_count"), *line_totals())
        )
        excluded_df = self._star.with_known_country(
            lines_df.filter(F.col("reason").isNotNull()), salted_lookup
        )
        run_concurrently(
            raw_df.sparkSession,
            [
                lambda: self._weeks.merge(batch_id, on_time_df, self._add_up),
                lambda: self._set_aside.append(batch_id, excluded_df),
            ],
        )

    def read(self) -> DataFrame:
        """Return the totals for all weeks, including those that are still open."""
        return decimals_to_double(self._weeks.read())

    def read_set_aside(self) -> DataFrame:
        """Return the lines excluded from the weekly totals, with their ``reason``: undated, future or late."""
        return self._set_aside.read()

    def _add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._weeks.keys).agg(
            *sum_columns("line_count", "total_quantity", "total_sales")
        )
