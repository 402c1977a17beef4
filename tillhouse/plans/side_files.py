"""Small jobs for auxiliary files delivered with the sales data: customers, county statistics and free text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import midpoint
from tillhouse.functions.text import display_name
from tillhouse.operators.counting import word_count
from tillhouse.operators.reshaping import conform_columns, union_all
from tillhouse.plans.ingest import Source
from tillhouse.sources.files import read_delimited

# Schema of a statistics file. Column names match the file header.
RATE_FILE_SCHEMA = (
    "county_id bigint, report_year int, state_name string, county_name string, birth_rate double,"
    " `Lower Confidence Limit` double, `Upper Confidence Limit` double"
)
CONFIDENCE_LIMIT_RENAMES = {
    "Lower Confidence Limit": "lcl",
    "Upper Confidence Limit": "ucl",
}


def display_names(spark: SparkSession, path: str) -> DataFrame:
    """Read a customer file without cleaning it and add a ``name`` column formatted as "last, first"."""
    name = display_name(F.col("last_name"), F.col("first_name"))
    return (
        Source("customers", path)
        .read(spark)
        .select("customer_no", "first_name", "last_name", name.alias("name"))
    )


def rate_midpoints(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Union the statistics files and add ``avg``, the midpoint of each confidence interval.

    The limits are renamed to ``lcl`` and ``ucl``; ``lcl2`` and ``ucl2`` are working copies for later edits.
    """
    rates = union_all(
        *(read_delimited(spark, path, schema=RATE_FILE_SCHEMA) for path in paths)
    )
    lower_limit = F.col("lcl")
    upper_limit = F.col("ucl")
    derived_columns = {
        "avg": midpoint(lower_limit, upper_limit),
        "lcl2": lower_limit,
        "ucl2": upper_limit,
    }
    return conform_columns(rates, CONFIDENCE_LIMIT_RENAMES).withColumns(derived_columns)


def count_words(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Count words in a directory of text files, write the counts to a new Parquet directory and read them back."""
    counts = word_count(spark.read.text(input_dir), "value")
    counts.write.parquet(output_dir)
    return spark.read.schema(counts.schema).parquet(output_dir)
