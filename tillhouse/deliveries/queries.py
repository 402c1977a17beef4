"""File parsing, profiling and validation queries on the ``source_lines`` extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.deliveries import delimited, json_lines
from tillhouse.deliveries.lines import count_deliveries_by_source
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.tables import read_extract


def read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per field of each well-formed CSV line, with column names from the file's header."""
    return delimited.parse_fields(read_extract(spark, data_dir, "source_lines"))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file, flagging those that would drop leading zeros."""
    return delimited.infer_column_types(read_delimited(spark, data_dir))


def validate_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each CSV file into valid and quarantined lines and report the counts."""
    lines = read_extract(spark, data_dir, "source_lines")
    return delimited.validate_source_files(lines, scratch_folder(spark, "validated"))


def read_nested_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the registry's JSON lines into columns, flagging corrupt lines."""
    return json_lines.parse_registry_lines(_read_registry_lines(spark, data_dir))


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one nested schema from all of the registry's JSON lines, including rare fields."""
    return json_lines.infer_json_schema(_read_registry_lines(spark, data_dir))


def table_from_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the static manifest of sales sources with their delivered file and line counts."""
    return count_deliveries_by_source(read_extract(spark, data_dir, "source_lines"))


def _read_registry_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "source_lines").filter(
        F.col("source_name") == "registry"
    )
