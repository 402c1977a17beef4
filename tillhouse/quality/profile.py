"""Column profiling for raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.reshaping import union_by_name
from tillhouse.sources.tables import table_from_rows


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column as strings: null, exact distinct and padded counts, lengths and the most frequent value.

    Each table is scanned once. All metrics are derived from value frequencies, so a skewed value reduces to one row.
    """
    cells = union_by_name(
        *(
            _unpivot_cells(table).withColumn("table_name", F.lit(name))
            for name, table in tables.items()
        )
    )
    frequencies = cells.groupBy("table_name", "column_name", "value").agg(
        F.sum("rows").alias("rows")
    )
    value, frequency = F.col("value"), F.col("rows")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-frequency).alias("negated_rows"), value))
    )
    return frequencies.groupBy("table_name", "column_name").agg(
        F.sum(frequency).alias("row_count"),
        sum_or_zero(frequency, where=value.isNull()).alias("null_count"),
        F.count(value).alias("distinct_count"),
        sum_or_zero(frequency, where=value.startswith(" ") | value.endswith(" ")).alias(
            "padded_count"
        ),
        F.min(F.length(value)).alias("min_length"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(-most_frequent["negated_rows"], F.lit(0)).alias("top_count"),
    )


def _unpivot_cells(table: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, adding a zero-count placeholder per column so empty tables are still profiled."""
    as_strings = table.select(
        F.lit(1).alias("_rows"), *(F.col(name).cast("string") for name in table.columns)
    )
    cells = as_strings.unpivot(
        "_rows", table.columns, "column_name", "value"
    ).withColumnRenamed("_rows", "rows")
    placeholders = [(0, name, None) for name in table.columns]
    return cells.union(
        table_from_rows(
            table.sparkSession,
            placeholders,
            "rows int, column_name string, value string",
        )
    )
