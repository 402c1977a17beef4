"""Five-stage pipeline that turns raw documents into packed training sequences using :mod:`tillhouse.llm`.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory containing ``labels`` and
``benchmark``. Every stage except the last returns exactly the ``documents`` columns. Null and empty texts pass
every filter and are packed as a single EOS token. Duplicate IDs are collapsed to one row during line
deduplication, rows with a null ID are never treated as duplicates, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import DOCUMENT_COLUMNS, read_table
from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.expressions import NON_WHITESPACE_WORD_PATTERN
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.lines import remove_repeated_lines
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.tokens import default_tokenizer_file
from tillhouse.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, held_out
from tillhouse.operators.placement import materialize, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labeled training split and drop documents it scores as toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out()))
    return (
        model.score(docs)
        .filter(F.col("score") < TOXICITY_THRESHOLD)
        .select(*DOCUMENT_COLUMNS)
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines and runs of lines, keeping the first occurrence. Drop documents that lose all words."""
    has_removed_lines = F.size("removed") > 0
    deduped_df = remove_repeated_lines(docs).filter(
        ~has_removed_lines | F.col("text").rlike(NON_WHITESPACE_WORD_PATTERN)
    )
    n_chars = F.when(has_removed_lines, F.length("text")).otherwise(F.col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group, linked by Jaccard similarity >= 0.8 on five-word shingles."""
    return drop_near_duplicates(docs).select(*DOCUMENT_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark")).select(
        *DOCUMENT_COLUMNS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into 1,024-token sequences, returning one row per document segment."""
    return pack_documents(docs, default_tokenizer_file())


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_df)
    return docs
