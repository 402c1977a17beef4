"""Incrementally sessionize customer purchases, handling late data that extends a session or merges two."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import MONEY_TYPE, sum_or_zero
from tillhouse.operators.reshaping import decimals_to_double, union_by_name
from tillhouse.plans.marts import sum_columns
from tillhouse.plans.star import (
    ORDER_KEY,
    dated_sale_lines,
    fact_transactions,
    order_sequence_number,
)
from tillhouse.sources.catalog import CatalogDatabase
from tillhouse.sources.versioned import AppendTable, KeyedTable

MAX_GAP_DAYS = 30

_SESSION_COLUMNS = ("customer_no", "first_day", "last_day")
_TOTAL_COLUMNS = ("total_orders", "total_sales")


class BuyingSpells:
    """Sessions of purchase dates at most ``max_gap_days`` apart, with exact order counts and sales totals.

    Each batch is merged into the stored sessions without re-aggregating the customer's purchase history. An order
    with lines on several dates may count in two sessions, but must count once if they merge. Order counts are
    therefore stored by ``seen_on``: the order's last sale date before the session, which is usually null.
    """

    def __init__(self, database: CatalogDatabase, max_gap_days: int = MAX_GAP_DAYS):
        order_day_schema = f"customer_no string, transaction_no string, sold_on date, amount {MONEY_TYPE}"
        session_schema = f"customer_no string, first_day date, last_day date, seen_on date, total_orders bigint, total_sales {MONEY_TYPE}"
        self._order_days = AppendTable(
            database,
            "order_days",
            order_day_schema,
            ORDER_KEY,
            locator=order_sequence_number(),
        )
        self._spells = KeyedTable(
            database, "buying_spells", session_schema, ["customer_no"]
        )
        self._max_gap_days = max_gap_days
        self.folder = self._spells.folder

    def merge(self, batch_id: str, raw_df: DataFrame) -> None:
        lines_df = dated_sale_lines(fact_transactions(raw_df))
        order_days_df = lines_df.groupBy(*ORDER_KEY, "sold_on").agg(
            *sum_columns("amount")
        )
        deltas_df = _daily_session_deltas(
            *self._order_days.append_to_earlier(batch_id, order_days_df)
        )
        self._spells.merge(batch_id, deltas_df, self._join_close_spells)

    def read(self) -> DataFrame:
        """Return all sessions, including those that are still open."""
        return decimals_to_double(
            self._spells.read()
            .groupBy(*_SESSION_COLUMNS)
            .agg(*sum_columns(*_TOTAL_COLUMNS))
        )

    def _join_close_spells(self, sessions_df: DataFrame) -> DataFrame:
        # After aggregation, a customer's rows differ only by their dates, which bounds the window partition size.
        sessions_df = sessions_df.groupBy(*_SESSION_COLUMNS, "seen_on").agg(
            *sum_columns(*_TOTAL_COLUMNS)
        )
        customer_window = Window.partitionBy("customer_no").orderBy("first_day")
        previous_end = F.max("last_day").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = F.datediff("first_day", previous_end) <= self._max_gap_days
        merged_df = (
            sessions_df.withColumn(
                "opens_on", F.when(is_within_gap, None).otherwise(F.col("first_day"))
            )
            .withColumn("first_day", F.max("opens_on").over(customer_window))
            .withColumn(
                "last_day",
                F.max("last_day").over(Window.partitionBy("customer_no", "first_day")),
            )
        )
        seen_on = F.col("seen_on")
        is_new_in_session = seen_on.isNull() | (seen_on < F.col("first_day"))
        return merged_df.groupBy(
            *_SESSION_COLUMNS, F.when(is_new_in_session, seen_on).alias("seen_on")
        ).agg(
            sum_or_zero(F.col("total_orders"), where=is_new_in_session).alias(
                "total_orders"
            ),
            *sum_columns("total_sales"),
        )


def _daily_session_deltas(batch_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Compute daily order count and sales deltas for ``batch_df``, given the same orders' rows in ``previous_df``.

    Each sale date of an order is counted under the order's previous sale date (``seen_on``), and counts emitted
    by earlier batches are retracted.
    """
    known_days_df = previous_df.select(
        *ORDER_KEY, "sold_on", F.col("sold_on").alias("known_day")
    )
    days_df = union_by_name(batch_df, known_days_df, fill_missing=True).groupBy(
        *ORDER_KEY, "sold_on"
    )
    days_df = days_df.agg(*sum_columns("amount"), F.max("known_day").alias("known_day"))
    prior_window = (
        Window.partitionBy(*ORDER_KEY)
        .orderBy("sold_on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    days_df = days_df.withColumns(
        {
            "seen_on": F.max("sold_on").over(prior_window),
            "was_seen_on": F.max("known_day").over(prior_window),
        }
    )
    addition = F.struct(
        "seen_on", F.lit(1).alias("total_orders"), F.col("amount").alias("total_sales")
    )
    retraction = F.struct(
        F.col("was_seen_on").alias("seen_on"),
        F.lit(-1).alias("total_orders"),
        F.lit(None).alias("total_sales"),
    )
    deltas = F.when(F.col("known_day").isNull(), F.array(addition)).otherwise(
        F.array(addition, retraction)
    )
    sold_on = F.col("sold_on")
    return days_df.select(
        "customer_no",
        sold_on.alias("first_day"),
        sold_on.alias("last_day"),
        F.inline(deltas),
    )
