"""An exact edit-distance join that avoids all-pairs comparison within a block.

If a string is split into ``max_edits + 1`` segments, every match must contain at least one of them unchanged, near
its original position (Li et al., 2011, "Pass-Join"). Only strings that share such a segment become candidate pairs.
Oversized buckets, such as the store names of a retail chain, are split recursively on the remaining characters.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import floor_div
from tillhouse.operators.joins import lookup
from tillhouse.operators.placement import materialize
from tillhouse.operators.reshaping import union_by_name

# A signature's bucket is split if it has more than this many strings per remaining character.
BUCKET_SPLIT_THRESHOLD = 8


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    block_key: str,
    text: str,
    max_edits: int,
    split_threshold: int = BUCKET_SPLIT_THRESHOLD,
) -> DataFrame:
    """Return the distinct pairs of strings that share a ``block_key`` and are at most ``max_edits`` apart.

    The strings are returned in ``left`` and ``right``, and their Levenshtein distance in ``edits``.
    """

    def init_signatures(df: DataFrame, side: str) -> DataFrame:
        texts = df.select(block_key, F.col(text).alias(side)).distinct()
        return texts.withColumns(
            {"signature": F.xxhash64(block_key), "rest": F.col(side)}
        )

    index_alignments = [(segment, 0, 0) for segment in range(max_edits + 1)]
    # At least one unchanged segment is preceded by no more edits than segments, and the same holds after it.
    probe_alignments = [
        (segment, prefix_delta, suffix_delta)
        for segment in range(max_edits + 1)
        for prefix_delta in range(-segment, segment + 1)
        for suffix_delta in range(segment - max_edits, max_edits - segment + 1)
    ]
    left_df, right_df, candidates = (
        init_signatures(left, "left"),
        init_signatures(right, "right"),
        [],
    )
    while True:
        left_df, right_df = _extend_signature(
            left_df, index_alignments, max_edits + 1
        ), _extend_signature(right_df, probe_alignments, max_edits + 1)
        buckets = left_df.groupBy("signature").agg(
            F.count("*").alias("texts"), F.max(F.length("rest")).alias("length")
        )
        oversized = materialize(
            buckets.filter(
                (F.col("length") > max_edits)
                & (F.col("texts") > split_threshold * F.col("length"))
            )
        )
        # Force a sort-merge join: Spark's size estimates ignore the signatures per string, so it may wrongly broadcast.
        joinable = (
            lookup(left_df, oversized, "signature", "left_anti")
            .drop("rest")
            .hint("merge")
        )
        candidates.append(
            lookup(right_df, joinable, ["signature", block_key], "inner").select(
                block_key, "left", "right"
            )
        )
        if oversized.isEmpty():
            break
        left_df, right_df = (
            materialize(lookup(df, oversized, "signature", "left_semi").distinct())
            for df in (left_df, right_df)
        )
    scored_pairs = union_by_name(*candidates).withColumn(
        "edits", F.levenshtein("left", "right", max_edits)
    )
    return scored_pairs.filter(F.col("edits") >= 0).distinct()


def _extend_signature(
    texts: DataFrame, alignments: list[tuple[int, int, int]], num_segments: int
) -> DataFrame:
    """For each alignment, remove one segment from ``rest`` and hash it into ``signature``.

    An alignment is the segment index and the net number of characters inserted before and after that segment.
    """
    exploded = texts.withColumn(
        "case", F.explode(F.lit([list(alignment) for alignment in alignments]))
    )
    segment, prefix_delta, suffix_delta = (F.get("case", i) for i in range(3))
    rest = F.col("rest")
    original_length = F.length(rest) - prefix_delta - suffix_delta
    start, end = (
        floor_div(i * original_length, num_segments).cast("int") + prefix_delta
        for i in (segment, segment + 1)
    )
    updated_columns = {
        "signature": F.xxhash64(
            "signature",
            original_length,
            segment,
            F.substr(rest, start + 1, end - start),
        ),
        "rest": F.concat(F.left(rest, start), F.substr(rest, end + 1)),
    }
    return exploded.withColumns(updated_columns).drop("case")
