"""Cross-document passage deduplication using a compacted De Bruijn graph of word windows.

Each distinct window of k words is an edge from its first k - 1 words to its last k - 1. Edges shared by multiple
documents are compacted into non-branching paths, so a passage of any length becomes a single row with its source
location. Each later occurrence is then verified word by word against that source.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import deduplicate_documents, eager_shuffle_cleanup
from tillhouse.llm.expressions import WHITESPACE, NON_WHITESPACE_WORD_PATTERN, tokenize
from tillhouse.llm.regions import WORDS, Regions, find_candidate_regions
from tillhouse.llm.scanning import (
    WHITESPACE_TABLE,
    TokenizedTexts,
    concat_ranges,
    slices,
    window_hashes,
)
from tillhouse.llm.spans import collect_removed_spans, with_removed_spans, remove_spans
from tillhouse.operators.joins import lookup
from tillhouse.operators.placement import materialize, release

_DEAD_END = 0


def find_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Return spans covering every sequence of ``window`` words that also occurs in a document with a smaller id.

    Each row has the span's ``doc_id``, ``start`` and ``length``, plus the ``source_doc_id`` and ``source_start`` of
    the earlier occurrence. Spans may overlap. Edges are identified by 64-bit hashes, but every span is verified
    against its source, so collisions cannot cause false positives. Document ids must be unique.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    with eager_shuffle_cleanup(documents.sparkSession):
        regions = find_candidate_regions(
            documents, WORDS, window, within_documents=False
        )
        walks = _build_walks(regions.originals, window)
        edges = materialize(_find_shared_edges(walks))
        paths = materialize(_compact_paths(edges))
        release(edges)
        traversals = materialize(_find_repeated_traversals(walks, paths))
        passages = materialize(
            _verified(traversals, regions, window).unionByName(
                _find_duplicate_regions(regions)
            )
        )
        release(paths, traversals, *regions)
    return passages


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove the words found by :func:`find_repeated_passages` from ``text`` and add the merged spans as ``removed``.

    Words are split on ASCII whitespace and matched exactly. Retained words keep their trailing whitespace. Repeats
    within a single document are kept, as is the occurrence with the smallest id. Null, empty or short texts and
    rows with a null id are returned unchanged, rows are deduplicated by id, and other columns pass through.
    """
    documents = deduplicate_documents(documents)
    with_spans = with_removed_spans(
        documents, collect_removed_spans(find_repeated_passages(documents, window))
    )
    words_with_whitespace = tokenize(
        F.col("text"), f"[{WHITESPACE}]*+{NON_WHITESPACE_WORD_PATTERN}[{WHITESPACE}]*"
    )
    deduplicated_text = F.array_join(
        remove_spans(words_with_whitespace, F.col("removed")), ""
    )
    return with_spans.withColumn(
        "text",
        F.when(F.size("removed") > 0, deduplicated_text).otherwise(F.col("text")),
    )


def _build_walks(distinct_regions: DataFrame, window: int) -> DataFrame:
    """Convert each region to a graph walk, with one row per ``offset`` holding its ``edge`` and the ``next`` edge."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, bodies in slices(batch["body"]):
                words = TokenizedTexts(bodies, WHITESPACE_TABLE)
                edge_counts = words.counts - window + 1
                edges = window_hashes(words.hashes(), window)[
                    concat_ranges(words.first[:-1], edge_counts)
                ].view(np.int64)
                next_edges = np.roll(edges, -1)
                next_edges[np.cumsum(edge_counts) - 1] = _DEAD_END
                keys = batch.select(["doc_id", "region"])[rows].take(
                    np.repeat(np.arange(len(edge_counts)), edge_counts)
                )
                columns = [
                    *keys.columns,
                    concat_ranges(np.zeros_like(edge_counts), edge_counts).astype(
                        np.int32
                    ),
                    edges,
                    next_edges,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "region", "offset", "edge", "next"]
                )

    schema = "doc_id bigint, region bigint, offset int, edge bigint, next bigint"
    return distinct_regions.select("doc_id", "region", "body").mapInArrow(
        emit_edges, schema
    )


def _find_shared_edges(walks: DataFrame) -> DataFrame:
    """Return edges found in multiple documents, with their first location and, if it is unique, their successor."""
    edges = walks.groupBy("edge").agg(
        F.count("*").alias("walks"),
        F.when(F.min("next") == F.max("next"), F.min("next")).alias("successor"),
        F.min(F.struct("doc_id", "region", "offset")).alias("source"),
        F.max("doc_id").alias("last_doc_id"),
    )
    return edges.filter("source.doc_id < last_doc_id").select(
        "edge", "walks", "successor", "source.*"
    )


def _compact_paths(edges: DataFrame) -> DataFrame:
    """Return one row per maximal non-branching path, with its first ``edge``, number of ``edges`` and source.

    A node is non-branching if every walk through one edge continues to the same next edge and no other walk uses
    that edge. A path's edges are therefore contiguous in its source, so they can be ordered without iterative joins.
    """
    continuations = edges.filter(F.col("successor") != _DEAD_END).select(
        F.col("successor").alias("edge"), "walks", F.lit(True).alias("continues")
    )
    head_edge = F.when(F.col("continues").isNull(), F.col("edge"))
    source_window = (
        Window.partitionBy("region")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = lookup(edges, continuations, ["edge", "walks"]).withColumn(
        "edge", F.last(head_edge, True).over(source_window)
    )
    paths = joined.groupBy("edge", "doc_id", "region").agg(
        F.min("offset"), F.count("*").cast("int")
    )
    return paths.toDF(
        "edge", "source_doc_id", "source_region", "source_offset", "edges"
    )


def _find_repeated_traversals(walks: DataFrame, paths: DataFrame) -> DataFrame:
    """Find path traversals in later documents, merging consecutive paths that are also adjacent in the source."""
    matches = lookup(walks.drop("next"), paths, "edge", "inner").filter(
        "doc_id > source_doc_id"
    )
    with_shift = matches.withColumn("shift", F.col("source_offset") - F.col("offset"))
    region_window = Window.partitionBy("region").orderBy(
        "source_region", "shift", "offset"
    )
    island_key = F.col("offset") + F.col("edges") - F.sum("edges").over(region_window)
    islands = with_shift.withColumn("skipped", island_key).groupBy(
        "region", "source_region", "shift", "skipped"
    )
    return islands.agg(
        F.min("offset").alias("offset"), F.sum("edges").cast("int").alias("edges")
    ).drop("skipped")


def _verified(traversals: DataFrame, regions: Regions, window: int) -> DataFrame:
    """Return document spans for the traversals whose words exactly match their source.

    A region that occurs several times in a document is walked once, and its spans apply to every occurrence.
    """
    length = F.col("edges") + window - 1

    def extract_passage(offset: Column) -> Column:
        return F.array_join(F.slice("words", offset + 1, length), " ")

    words = F.split(F.col("body").cast("string"), " ").alias("words")
    texts = regions.originals.select("region", "digest", "doc_id", words)
    source_columns = (
        F.col(name).alias(f"source_{name}") for name in ("region", "doc_id", "start")
    )
    sources = regions.originals.select(*source_columns, words)
    source_offset = F.col("offset") + F.col("shift")
    candidates = lookup(traversals, sources, "source_region", "inner").withColumn(
        "passage", extract_passage(source_offset)
    )
    verified = lookup(candidates.drop("words"), texts, "region", "inner").filter(
        F.col("passage") == extract_passage(F.col("offset"))
    )
    occurrences = regions.occurrences.select("digest", "doc_id", "start")
    return lookup(occurrences, verified, ["digest", "doc_id"], "inner").select(
        "doc_id",
        (F.col("start") + F.col("offset")).alias("start"),
        length.cast("bigint").alias("length"),
        "source_doc_id",
        (F.col("source_start") + source_offset).alias("source_start"),
    )


def _find_duplicate_regions(regions: Regions) -> DataFrame:
    """Return spans for regions that exactly duplicate a region in an earlier document.

    Identical regions produce the same walk, so only the first occurrence is added to the graph.
    """
    sources = regions.originals.filter("copies > 1").select("digest", "doc_id", "start")
    occurrences = lookup(
        regions.occurrences,
        sources.toDF("digest", "source_doc_id", "source_start"),
        "digest",
        "inner",
    )
    return occurrences.filter("doc_id > source_doc_id").drop("digest", "body")
