"""Validate streaming order lines and append each exactly once to the fact table or the quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.quality.quarantine import validate_lines
from tillhouse.sources.raw_layer import (
    LOAD_DATE_COLUMNS,
    LOAD_DATE_SCHEMA,
    stamp_load_date_from_delivery,
)
from tillhouse.sources.tables import FACT_LINE_SCHEMA, SCHEMAS
from tillhouse.streaming.arrivals import Inbox

_REJECTED_LINE_SCHEMA = f"{SCHEMAS['raw_transactions']}, reason string"
_STORAGE_SCHEMA = f"{FACT_LINE_SCHEMA}, rejected struct<{_REJECTED_LINE_SCHEMA}>, table string, {LOAD_DATE_SCHEMA}"


class StreamedFact:
    """A fact table and its quarantine table, both stored under ``folder`` and partitioned by delivery date.

    A single query reads and parses each line once and writes both tables. Readers use the file sink's commit log,
    so each batch appears in both tables atomically and files left by a failed batch are never read. There is no
    shuffle, so each input file should span only a few delivery dates to avoid producing many small files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def follow(self, source: Inbox) -> StreamingQuery:
        """Start or resume the streaming query that writes both tables."""
        raw_df = source.read()
        is_rejected = F.col("reason").isNotNull()
        lines_df = validate_lines(raw_df).withColumns(
            {
                "rejected": F.when(is_rejected, F.struct(*raw_df.columns, "reason")),
                "table": F.when(is_rejected, "quarantine").otherwise("fact"),
                "quantity": F.col("parsed_quantity"),
                "price": F.col("parsed_price"),
            }
        )
        writer = stamp_load_date_from_delivery(
            lines_df.select(*raw_df.columns, "rejected", "table")
        ).writeStream.format("parquet")
        writer = writer.partitionBy("table", *LOAD_DATE_COLUMNS).option(
            "path", f"{self._folder}/lines"
        )
        return source.start(writer, f"{self._folder}/_stream")

    def read(self) -> DataFrame:
        return self._read("fact").drop("rejected")

    def read_quarantine(self) -> DataFrame:
        """Return the rejected lines with their raw values and rejection ``reason``."""
        return self._read("quarantine").select("rejected.*")

    def _read(self, table: str) -> DataFrame:
        lines_df = self._spark.read.schema(_STORAGE_SCHEMA).parquet(
            f"{self._folder}/lines"
        )
        return lines_df.filter(F.col("table") == table).drop("table")
