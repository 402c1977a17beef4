"""Exact substring deduplication: remove long repeated byte strings using prefix doubling on a sparse suffix array.

One row per byte would be far larger than the corpus, so suffixes start only at content-defined *cut points* about
forty bytes apart; identical strings get identical cut points. The phrases between cut points are ranked by their
bytes. Rank pairs at increasing offsets are then sorted and reranked until a suffix is unique or reaches the length
threshold. Each window of that length consists of a ranked *core* and a few bytes of *margin* on either side, which
are compared directly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import deduplicate_documents, eager_shuffle_cleanup
from tillhouse.llm.doubling import rerank
from tillhouse.llm.expressions import index_range, let
from tillhouse.llm.regions import (
    BYTES,
    Regions,
    find_candidate_regions,
    compute_minimizers,
)
from tillhouse.llm.scanning import slices
from tillhouse.llm.spans import span_gaps, collect_removed_spans, with_removed_spans
from tillhouse.operators.joins import lookup
from tillhouse.operators.placement import materialize, release, shuffle_partitions
from tillhouse.operators.reshaping import union_by_name

# Cores with at most this many copies have their windows compared in one task. The rest are spread across all tasks.
COPIES_PER_TASK = 128

_CORE_KEY = ["span", "rank"]


def find_repeated_byte_runs(documents: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Return ``doc_id`` and ``removed``, the maximal byte runs covered by repeated substrings of length ``min_bytes``.

    All occurrences count, including the first and any that overlap within a document. Document ids must be unique.
    """
    if min_bytes < 2:
        raise ValueError(f"min_bytes must be at least 2, not {min_bytes}")
    with eager_shuffle_cleanup(documents.sparkSession):
        regions = find_candidate_regions(
            documents, BYTES, min_bytes, within_documents=True
        )
        parsed = materialize(
            regions.originals.withColumn(
                "cuts", _find_cut_points(F.col("body"), min_bytes)
            )
        )
        duplicate_regions = materialize(_find_duplicate_regions(regions))
        release(*regions)
        levels = _rank_by_prefix_doubling(parsed)
        cores = materialize(_find_repeated_cores(levels, parsed, min_bytes))
        release(parsed, *levels.values())
        runs = materialize(
            collect_removed_spans(
                _find_repeated_spans(cores, min_bytes).unionByName(duplicate_regions)
            )
        )
        release(cores, duplicate_regions)
    return runs


def remove_repeated_bytes(documents: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove the runs found by :func:`find_repeated_byte_runs`, adding the ``removed`` runs and the ``kept`` bytes.

    ``text`` is replaced by the remaining UTF-8 bytes, dropping any character split at a run boundary. Null, empty and
    short texts and rows with a null id are unchanged. Rows are deduplicated by id, and other columns pass through.
    """
    documents = deduplicate_documents(documents)
    annotated = with_removed_spans(
        documents, find_repeated_byte_runs(documents, min_bytes)
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    has_removals = F.size("removed") > 0

    def extract_retained_parts(data: Column) -> Column:
        gaps = span_gaps(F.col("removed"), F.length(data))
        return F.transform(
            gaps,
            lambda gap: _slice_bytes(data, gap.start, gap.start + gap.length).cast(
                "string"
            ),
        )

    parts = let(text_bytes, extract_retained_parts)
    valid_parts = F.transform(
        parts,
        lambda part: F.btrim(
            F.make_valid_utf8(part), F.lit("\N{REPLACEMENT CHARACTER}")
        ),
    )
    return annotated.withColumns(
        {
            "kept": F.when(
                has_removals, F.array_join(parts, "").cast("binary")
            ).otherwise(text_bytes),
            "text": F.when(has_removals, F.array_join(valid_parts, "")).otherwise(
                F.col("text")
            ),
        }
    )


def _find_cut_points(body: Column, min_bytes: int) -> Column:
    """Return a region's cut points. The cut at offset ``at`` anchors the windows starting from ``first`` to ``last``.

    A window's cut point is the minimizer of its first few bytes. Its core is the next ``depth`` phrases: as many
    as fit in the window and are split identically in every copy, however far before the cut the window starts.
    """
    max_lead = max(min_bytes // 5, 1) - 1
    ngram_size = min(8, min_bytes - 2 * max_lead - 1)
    max_core_bytes = min_bytes - 2 * max_lead - ngram_size

    def parse_slice(bodies: list[bytes]) -> pa.Array:
        symbols, starts = BYTES.read(bodies)
        cuts = compute_minimizers(symbols, starts, ngram_size, max_lead + ngram_size)
        origins = starts[cuts.text]
        ends = starts[cuts.text + 1]
        end_cuts = (
            np.searchsorted(
                origins + cuts.first,
                np.minimum(origins + cuts.at + max_core_bytes, ends - 1),
                "right",
            )
            - 1
        )
        last_starts = np.minimum(cuts.last, ends - origins - min_bytes)
        fields = np.array(
            [cuts.at, cuts.first, last_starts, end_cuts - np.arange(len(last_starts))],
            np.int32,
        )
        offsets = np.searchsorted(cuts.text, np.arange(len(starts))).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets,
            pa.StructArray.from_arrays(fields, ["at", "first", "last", "depth"]),
        )

    @F.arrow_udf("array<struct<at: int, first: int, last: int, depth: int>>")
    def parse(bodies: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [parse_slice(batch_slice) for _, batch_slice in slices(bodies)]
        )

    return parse(body)


def _rank_by_prefix_doubling(parsed: DataFrame) -> dict[int, DataFrame]:
    """Map each span to the materialized ranks of suffixes whose first ``span`` phrases (at most ``depth``) repeat.

    A suffix is unique if either half is unique, so the inner joins prune it as early as possible. A suffix's final
    offset is shortened so that its two halves overlap and stop at the end of its core.
    """
    cuts = parsed.select(
        "region", "body", "cuts", F.posexplode("cuts").alias("index", "cut")
    ).filter("cut.depth > 0")
    phrase = _slice_bytes(
        F.col("body"), F.col("cut.at"), F.col("cuts")[F.col("index") + 1].at
    )
    phrases = cuts.select("region", "index", "cut.depth", phrase.alias("phrase"))
    span = 1
    levels = {1: materialize(rerank(phrases, ["phrase"], min_copies=2).drop("phrase"))}
    while not (active := levels[span].filter(F.col("depth") >= span)).isEmpty():
        shifted = active.withColumn(
            "offset", F.least(F.lit(span), F.col("depth") - span)
        )
        next_ranks = active.select(
            "region", F.col("index").alias("further"), F.col("rank").alias("next")
        )
        pairs = shifted.withColumn("further", F.col("index") + F.col("offset")).join(
            next_ranks, ["region", "further"]
        )
        span *= 2
        ranked = rerank(pairs, ["rank", "next", "offset"], min_copies=2)
        levels[span] = materialize(
            ranked.select("region", "index", "depth", "rank", "copies")
        )
    return levels


def _find_repeated_cores(
    levels: dict[int, DataFrame], parsed: DataFrame, min_bytes: int
) -> DataFrame:
    """Return cuts whose core repeats, with their ``windows`` count and ``margins`` (``lead`` bytes precede the cut)."""
    completed = (
        level.filter(F.col("depth") < span).withColumn("span", F.lit(span))
        for span, level in levels.items()
    )
    ranked = F.collect_list(F.struct("index", *_CORE_KEY, "copies")).alias("ranked")
    ranked_regions = parsed.drop("copies").join(
        union_by_name(*completed).groupBy("region").agg(ranked), "region"
    )
    body = F.col("body")
    cut = F.col("cuts")[F.col("index")]
    core_end = F.col("cuts")[F.col("index") + cut.depth].at
    margins = F.concat(
        _slice_bytes(body, cut.first, cut.at),
        _slice_bytes(body, core_end, cut.last + min_bytes),
    )
    cores = ranked_regions.select("*", F.inline("ranked")).select(
        *_CORE_KEY,
        "copies",
        "doc_id",
        (F.col("start") + cut.first).alias("start"),
        (cut.last - cut.first + 1).alias("windows"),
        (cut.at - cut.first).alias("lead"),
        margins.alias("margins"),
    )
    return cores.filter("windows > 0")


def _find_repeated_spans(cores: DataFrame, min_bytes: int) -> DataFrame:
    """Return the byte span from the first to the last repeated window of each cut point."""
    unique = (
        _find_unique_windows(cores)
        .groupBy("doc_id", "start")
        .agg(F.collect_list("window").alias("unique"))
    )
    num_windows = F.col("windows")
    repeated = F.coalesce(
        F.array_except(index_range(num_windows), "unique"),
        F.array(F.lit(0), num_windows - 1),
    )
    with_repeats = cores.join(unique, ["doc_id", "start"], "left").filter(
        "unique IS NULL OR size(unique) < windows"
    )
    first = F.array_min("repeated")
    last = F.array_max("repeated")
    return with_repeats.withColumn("repeated", repeated).select(
        "doc_id",
        (F.col("start") + first).alias("start"),
        (last - first + min_bytes).cast("bigint").alias("length"),
    )


def _find_unique_windows(cores: DataFrame) -> DataFrame:
    """Return each ``window`` whose margins match no other copy of its core.

    Within a repeat, all copies of a cut have equal margins, so its windows are resolved together. They are exploded
    only near repeat boundaries. Single-row groups retain their source position, which avoids joining counts back.
    """

    def count_occurrences(df: DataFrame, *keys: str | Column) -> DataFrame:
        source_position = (
            F.min(name).alias(name) for name in ("doc_id", "start", "window")
        )
        return df.groupBy(*_CORE_KEY, *keys).agg(
            F.sum("seen").alias("seen"), *source_position
        )

    cuts = cores.withColumns({"seen": F.lit(1), "window": F.lit(0)})
    is_cold = F.col("copies") <= COPIES_PER_TASK
    colocated = cuts.filter(is_cold).repartition(
        shuffle_partitions(cores.sparkSession), *_CORE_KEY
    )
    cold, hot = (
        count_occurrences(df, "lead", "windows", "margins")
        for df in (colocated, cuts.filter(~is_cold))
    )
    cold = cold.withColumn(
        "fewest", F.min("seen").over(Window.partitionBy(*_CORE_KEY))
    ).filter("fewest = 1")

    window, lead = F.col("window"), F.col("lead")
    window_margins = F.substring(
        "margins", window + 1, F.length("margins") - F.col("windows") + 1
    )
    exploded = (
        df.withColumn("window", F.explode(index_range(F.col("windows"))))
        for df in (cold, hot)
    )
    counts = (
        count_occurrences(
            df, (lead - window).alias("lead"), window_margins.alias("margins")
        )
        for df in exploded
    )
    return union_by_name(*counts).filter("seen = 1")


def _find_duplicate_regions(regions: Regions) -> DataFrame:
    """Return the full span of every duplicated region. Identical regions share suffixes, so only one is ranked."""
    duplicate_digests = regions.originals.filter("copies > 1").select("digest")
    return lookup(regions.occurrences, duplicate_digests, "digest", "left_semi").select(
        "doc_id", "start", "length"
    )


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, start + 1, end - start)
