"""Queries that run the corpus operators with production settings, given a Spark session and a corpus directory.

Each returns a compact report, with counts and digests in place of the full texts, spans and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.byte_repeats import remove_repeated_bytes
from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import find_benchmark_matches
from tillhouse.llm.expressions import NON_WHITESPACE_WORD_PATTERN, tokenize
from tillhouse.llm.jaccard import find_near_duplicate_groups
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.lines import remove_repeated_lines
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.quality import apply_quality_rules, learn_quality_rules
from tillhouse.llm.spans import merge_spans, total_length
from tillhouse.llm.tokens import default_tokenizer_file
from tillhouse.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, held_out
from tillhouse.llm.url_examples import build_seed_examples
from tillhouse.llm.urls import Rule, filter_urls

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL, using the longest matching rule and falling back to the n-gram model."""
    classified = filter_urls(
        read_table(spark, data_dir, "pages"), build_seed_examples(spark), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity probability. Labels in the ``held_out`` third are reserved for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(documents).select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, using a Jaccard threshold of 0.8 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    with_matches = find_benchmark_matches(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.array_distinct(
        F.array_compact(F.col("matches.item_id").cast("array<string>"))
    )
    return with_matches.select(
        "doc_id",
        "n_words",
        total_length(merge_spans(F.col("matches"))).alias("n_hit"),
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(_join_sorted_distinct(item_ids), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document. The base columns cover only short, exact-match phrases."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("notices", lambda notice: notice.exact)
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _join_sorted_distinct(F.col("base.label")).alias("base_labels"),
        _join_sorted_distinct(F.col("notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.coverage"), F.lit(0.0)).alias("score"),
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing passages of at least 50 words that occur in an earlier document."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    tokenized = deduplicated.select(
        "doc_id",
        _removed_length_column(),
        tokenize(F.col("text"), NON_WHITESPACE_WORD_PATTERN).alias("kept"),
    )
    return tokenized.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the placement of each document segment in the 1,024-token training sequences."""
    segments = pack_documents(
        read_table(spark, data_dir, "documents"), default_tokenizer_file()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def byte_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing every 400-byte substring that occurs more than once in the corpus."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, data_dir, "documents")
    ).select("*", _removed_length_column())
    return deduplicated.select(
        "doc_id",
        (F.length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after deduplicating long lines and line runs, with the number of lines removed."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        _removed_length_column(),
        F.size("removed").cast("bigint").alias("n_runs"),
        "text",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text metrics, whether it is kept, and the learned rule that rejects it, if any."""
    documents = read_table(spark, data_dir, "documents")
    evaluated = apply_quality_rules(
        documents, learn_quality_rules(documents, read_table(spark, data_dir, "labels"))
    )
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def _removed_length_column() -> Column:
    return total_length(F.col("removed")).alias("n_removed")


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
