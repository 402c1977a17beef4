"""Corpus table schemas and preprocessing helpers shared by several operators."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Sized to hold a few text scan slices. Larger batches are no more efficient.
BATCH_BYTES = 2 << 20

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, evaluating it once. Existing columns of the same name are replaced."""
    name = get_unique_column_name(df, "result")
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def with_shuffle_hash_hint(df: DataFrame) -> DataFrame:
    """Mark a table with one narrow row per document as the build side of a shuffle hash join to the texts.

    Each task hashes its partition and streams the texts through it, so the corpus is neither sorted nor spilled.
    """
    return df.hint("shuffle_hash")


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the text that sorts first (nulls last). Null ids are deduplicated by text.

    Ids are counted first so that the texts are shuffled only when there are duplicates.
    """
    if documents.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return documents
    window = Window.partitionBy(
        "doc_id", F.when(F.col("doc_id").isNull(), F.sha2("text", 256))
    )
    rank_col = get_unique_column_name(documents, "place")
    rank_window = window.orderBy(F.asc_nulls_last("text"), F.to_json(F.struct("*")))
    return (
        documents.withColumn(rank_col, F.row_number().over(rank_window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_rows`` labelled documents, sampled by a hash of their ids.

    Labels other than 0 and 1 are ignored, as are documents with conflicting labels.
    """
    valid = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    consistent = (
        valid.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    sample = consistent.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = documents.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    ).join(F.broadcast(sample), "doc_id")
    return (
        texts.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete shuffle files after each query instead of waiting for garbage collection.

    Useful for chains of materialized steps, which would otherwise keep all their shuffle files on disk at once.
    """
    return _override_conf(spark, _SHUFFLE_CLEANUP_KEY, "true")


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches sent to Python to about ``BATCH_BYTES``. Larger rows are not split.

    Each task holds several off-heap copies of its batch, which Spark neither tracks nor spills.
    """
    return _override_conf(spark, _ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES))


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
