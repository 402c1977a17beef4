"""Row and word counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Word delimiters: space, tab, line feed, carriage return and form feed.
_WORD_DELIMITER_PATTERN = r"[ \t\n\r\f]+"


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame, so it can be combined lazily with others."""
    return df.agg(F.count("*").alias("row_count"))


def word_count(df: DataFrame, text_column: str) -> DataFrame:
    """Count the occurrences of each word. Matching is case-sensitive and punctuation is not stripped."""
    words = df.select(
        F.explode(F.split(text_column, _WORD_DELIMITER_PATTERN)).alias("word")
    )
    return (
        words.filter(F.col("word") != "")
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )
