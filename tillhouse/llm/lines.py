"""Line-level deduplication using a suffix array of line ids. Runs entirely in the JVM."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import deduplicate_documents, eager_shuffle_cleanup
from tillhouse.llm.doubling import rerank, build_suffix_array
from tillhouse.llm.expressions import WHITESPACE
from tillhouse.llm.spans import collect_removed_spans, with_removed_spans, remove_spans
from tillhouse.operators.joins import lookup
from tillhouse.operators.placement import materialize, release
from tillhouse.operators.ranking import with_running_total


def split_lines(text: Column) -> Column:
    """Split text into lines, attaching blank lines to the preceding line. Joining with newlines restores the text."""
    return F.split(
        F.coalesce(text, F.lit("")), rf"\n(?=[{WHITESPACE}&&[^\n]]*+[^{WHITESPACE}])"
    )


def find_repeated_line_runs(
    documents: DataFrame, min_lines: int = 2, min_chars: int = 30
) -> DataFrame:
    """Find duplicate runs of at least ``min_lines`` lines and duplicate lines of at least ``min_chars`` characters.

    The occurrences of a run form a suffix array interval, whose minimum longest common prefix (LCP) is the run's
    ``length``. Each output row has the ``doc_id`` and ``start`` of a duplicate, that ``length``, the number of
    ``copies``, and the ``source_doc_id`` and ``source_start`` of the first occurrence, which may be in the same
    document. Runs contained in another run are omitted. Lines are compared by SHA-256 after trimming whitespace.
    Document ids must be unique.
    """
    if min_lines < 1:
        raise ValueError(f"min_lines must be at least 1, not {min_lines}")
    with eager_shuffle_cleanup(documents.sparkSession):
        lines = materialize(_hash_lines(documents, min_chars))
        # A unique line cannot be part of a repeat, so it is dropped and terminates its sequence.
        suffixes = build_suffix_array(
            rerank(lines, ["digest"], min_copies=2).drop("digest")
        )
        runs = materialize(
            _filter_maximal_runs(
                _find_duplicate_runs(
                    _assign_lcp_intervals(suffixes, min_lines), min_lines
                )
            )
        )
        release(lines, suffixes)
    return runs


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 2, min_chars: int = 30
) -> DataFrame:
    """Remove the runs found by :func:`find_repeated_line_runs` from ``text`` and add the merged spans as ``removed``.

    The first occurrence, ordered by id and then position, is kept, as are short lines that repeat in isolation,
    such as a closing brace. A fully duplicated document ends up with empty text. Null or empty texts and rows with
    a null id are returned unchanged, rows are deduplicated by id, and other columns pass through.
    """
    documents = deduplicate_documents(documents)
    with_spans = with_removed_spans(
        documents,
        collect_removed_spans(find_repeated_line_runs(documents, min_lines, min_chars)),
    )
    deduplicated_text = F.array_join(
        remove_spans(split_lines(F.col("text")), F.col("removed")), "\n"
    )
    return with_spans.withColumn(
        "text",
        F.when(F.size("removed") > 0, deduplicated_text).otherwise(F.col("text")),
    )


def _hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    trimmed = F.transform(
        split_lines(F.col("text")),
        lambda line: F.btrim(line.cast("binary"), F.lit(WHITESPACE.encode())),
    )
    lines = documents.filter("doc_id IS NOT NULL").select(
        "doc_id", F.posexplode(trimmed).alias("position", "line")
    )
    return lines.filter(F.length("line") > 0).select(
        "doc_id",
        "position",
        (F.length(F.col("line").cast("string")) >= min_chars).alias("long"),
        F.unhex(F.sha2("line", 256)).alias("digest"),
    )


def _assign_lcp_intervals(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Assign an id to each maximal suffix array interval with a common prefix of at least ``depth`` lines."""
    depths = F.array_distinct(
        F.array(F.lit(min_lines), F.when(F.col("long"), 1).otherwise(min_lines))
    )
    flagged = suffixes.withColumn("depth", F.explode(depths)).withColumn(
        "opens", F.expr("int(lcp < depth)")
    )
    numbered = with_running_total(flagged, ["depth"], [F.col("place")], "opens")
    return numbered.select(
        "doc_id", "position", "lcp", "depth", F.col("running_total").alias("interval")
    )


def _find_duplicate_runs(suffixes: DataFrame, min_lines: int) -> DataFrame:
    intervals = suffixes.groupBy("depth", "interval").agg(
        F.count("*").alias("copies"),
        F.min(F.when(F.col("lcp") >= F.col("depth"), F.col("lcp"))).alias("shared"),
        F.min(F.struct("doc_id", "position")).alias("source"),
    )
    occurrences = lookup(
        suffixes, intervals.filter("copies > 1"), ["depth", "interval"], "inner"
    )
    return occurrences.filter(F.struct("doc_id", "position") != F.col("source")).select(
        "doc_id",
        F.col("position").alias("start"),
        F.when(F.col("depth") == min_lines, F.col("shared"))
        .otherwise(1)
        .alias("length"),
        "copies",
        F.col("source.doc_id").alias("source_doc_id"),
        F.col("source.position").alias("source_start"),
    )


def _filter_maximal_runs(runs: DataFrame) -> DataFrame:
    end = F.col("start") + F.col("length")
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start", F.desc("length"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("reached", F.max(end).over(preceding_window))
        .filter(end > F.zeroifnull("reached"))
        .drop("reached")
    )
