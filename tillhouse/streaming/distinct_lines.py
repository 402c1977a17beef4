"""Deduplicate order lines across batches, no matter how late a duplicate arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.star import order_sequence_number
from tillhouse.sources.catalog import CatalogDatabase
from tillhouse.sources.layouts import LAYOUTS
from tillhouse.sources.tables import ORDER_LINE_SCHEMA
from tillhouse.sources.versioned import AppendTable


class DistinctLines:
    """Raw order lines deduplicated by exact string match, each appended by the first batch that contains it.

    Duplicates share an order number, so files are sorted by order sequence number. Each batch is then compared
    only with stored lines in the same sequence number ranges instead of the full history.
    """

    def __init__(self, database: CatalogDatabase):
        key_columns = LAYOUTS["transactions"].columns
        schema = f"{ORDER_LINE_SCHEMA}, first_delivery date"
        self._lines = AppendTable(
            database,
            "distinct_lines",
            schema,
            key_columns,
            locator=order_sequence_number(),
        )
        self.folder = self._lines.folder

    def merge(self, batch_id: str, raw_df: DataFrame) -> None:
        self._lines.append_least(
            batch_id, raw_df.withColumn("first_delivery", F.col("delivery_date"))
        )

    def read(self) -> DataFrame:
        return self._lines.read()
