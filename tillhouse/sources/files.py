"""I/O helpers for CSV and JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.headers import HeaderMappedCsvFiles

# RFC 4180: a header line, quotes escaped by doubling, and leading and trailing whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_delimited(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    schema: str | StructType | None = None,
) -> DataFrame:
    """Read UTF-8 CSV files with a header and one record per line. Empty fields are read as null.

    With a ``schema``, columns are mapped by the names in each file's header, and a malformed line fails the
    job; use :class:`HeaderMappedCsvFiles` to quarantine such lines instead. Without a schema, types are
    inferred, which requires a second pass and turns ``007`` into 7.
    """
    if schema is None:
        return spark.read.csv(path, sep=separator, inferSchema=True, **_CSV_OPTIONS)
    return HeaderMappedCsvFiles(spark, path, separator, schema).records_or_failure()


def write_delimited(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write CSV files to a new directory in the dialect that :func:`read_delimited` reads."""
    df.write.csv(path, sep=separator, **_CSV_OPTIONS)


def read_nested_json(
    spark: SparkSession, path: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read JSON Lines files into structs and arrays. If ``schema`` is omitted, it is inferred in an extra pass."""
    return spark.read.json(path, schema=schema)
