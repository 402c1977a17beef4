"""The raw layer: uncleaned rows stored as Parquet and partitioned by load date (``year=/month=/day=``)."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_part

LOAD_DATE_COLUMNS = ("year", "month", "day")
LOAD_DATE_SCHEMA = "year int, month int, day int"


def stamp_load_date(df: DataFrame, load_date: date | Column) -> DataFrame:
    """Set the ``year``, ``month`` and ``day`` partition columns from a date literal or column."""
    return df.withColumns(
        {part: date_part(F.lit(load_date), part) for part in LOAD_DATE_COLUMNS}
    )


def stamp_load_date_from_delivery(df: DataFrame) -> DataFrame:
    """Replace ``delivery_date`` with load date partition columns derived from it."""
    return stamp_load_date(df, F.col("delivery_date")).drop("delivery_date")


def write_raw(df: DataFrame, path: str) -> None:
    """Overwrite the entire dataset, including earlier partitions. ``df`` must have the load date columns."""
    _write_partitioned(df, path, "static")


def overwrite_load_partitions(df: DataFrame, path: str) -> None:
    """Overwrite only the load date partitions present in ``df``.

    The write is idempotent, so a batch can be rerun or retried after a failure. The rebalance hint
    coalesces a small partition into one file and splits a large one across multiple files.
    """
    _write_partitioned(df.hint("rebalance", *LOAD_DATE_COLUMNS), path, "dynamic")


def read_raw(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Read the load dates from ``first`` to ``last`` inclusive. Either bound may be omitted.

    Partition pruning skips files outside the range. ``schema`` lists the non-partition columns;
    providing it also allows an empty dataset to be read.
    """
    reader = (
        spark.read.schema(f"{schema}, {LOAD_DATE_SCHEMA}") if schema else spark.read
    )
    df = reader.parquet(path)
    load_date = F.make_date(*LOAD_DATE_COLUMNS)
    if first:
        df = df.filter(load_date >= first)
    if last:
        df = df.filter(load_date <= last)
    return df


def _write_partitioned(df: DataFrame, path: str, overwrite_mode: str) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    writer.partitionBy(*LOAD_DATE_COLUMNS).parquet(path)
