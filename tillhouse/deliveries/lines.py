"""Read delivered files into a table of lines and count deliveries per expected source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.ranking import with_row_number
from tillhouse.sources.layouts import LAYOUTS
from tillhouse.sources.tables import table_from_rows

FILE_KEY = ("source_name", "file_name")


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read all text files in ``root/<source_name>/``, numbering lines from 1 within each file."""
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    lines = spark.read.text(f"{root}/*/*").select(
        F.split_part(path, F.lit("/"), F.lit(-2)).alias("source_name"),
        F.split_part(path, F.lit("/"), F.lit(-1)).alias("file_name"),
        F.col("value").alias("line_text"),
        # Each file block is read sequentially by one task, so block offset and row ID give the line order.
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("read_as"),
    )
    numbered_lines = with_row_number(
        lines, FILE_KEY, [F.col("block"), F.col("read_as")], "line_no"
    )
    return numbered_lines.select(*FILE_KEY, "line_no", "line_text")


def count_deliveries_by_source(lines: DataFrame) -> DataFrame:
    """Return the separator and the file and line counts (0 if none) for each of the four sales sources."""
    manifest = table_from_rows(
        lines.sparkSession,
        [(name, layout.separator) for name, layout in LAYOUTS.items()],
        "source_name string, separator string",
    )
    delivery_counts = lines.groupBy("source_name").agg(
        F.count_distinct("file_name").alias("file_count"),
        F.count("*").alias("line_count"),
    )
    return manifest.join(delivery_counts, "source_name", "left").fillna(0)
