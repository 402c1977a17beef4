"""Distributed prefix doubling (Manber and Myers, 1993) using only built-in Spark functions.

A rank identifies a string of symbols. The ranks at a position and at a later offset together identify a string
up to twice as long, so sorting these pairs gives the next ranks. A key of more than two ranks performs several
doublings in one sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.operators.placement import materialize, release
from tillhouse.operators.ranking import with_row_number
from tillhouse.operators.reshaping import union_by_name

# Number of ranks per key. Wider keys mean larger rows but fewer levels, and the driver holds a thread and
# buffers for each shuffle and scan of a level, regardless of its row count.
KEY_WIDTH = 16


def rerank(rows: DataFrame, keys: Sequence[str], min_copies: int = 1) -> DataFrame:
    """Set ``rank``, which preserves the order of the keys, and ``copies``, the number of rows with the same keys.

    Keys with fewer than ``min_copies`` rows are dropped. Only distinct keys are sorted, and the join back to the
    rows splits hot keys, so any degree of skew is tolerated. Ranks are not consecutive and depend on Spark's
    sampled range partition boundaries, so the result must be materialized before it is read more than once.
    """
    rows = rows.drop("copies")
    key_counts = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") >= min_copies)
    )
    ranked = key_counts.orderBy(*keys).withColumn(
        "new_rank", F.monotonically_increasing_id()
    )
    return (
        lookup(rows, ranked, keys, "inner")
        .drop("rank")
        .withColumnRenamed("new_rank", "rank")
    )


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Build a suffix array from rows of ``doc_id``, ``position`` and the symbol's rank from :func:`rerank`.

    A gap in the positions ends a sequence. Each row gets ``place``, its 1-based index in the suffix array, and
    ``lcp``, the length of its longest common prefix with the previous suffix. The result is materialized.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("position")
    sequence_window = Window.partitionBy("doc_id", "sequence")
    sequences = symbols.withColumn(
        "sequence", F.col("position") - F.row_number().over(doc_window)
    ).withColumns(
        {
            "sequence_length": F.count("*").over(sequence_window),
            "room": F.max("position").over(sequence_window) - F.col("position") + 1,
            "keys": F.array().cast("array<array<bigint>>"),
        }
    )
    passthrough_cols = symbols.drop("rank", "copies").columns
    levels = _build_key_levels(sequences)
    suffixes = union_by_name(
        *(
            level.filter("settled").select(*passthrough_cols, "room", "keys")
            for level in levels
        )
    )
    sorted_suffixes = with_row_number(
        suffixes, [], [F.col("keys"), F.col("doc_id"), F.col("position")], "place"
    )
    pairs = materialize(_compute_adjacent_lcp(sorted_suffixes))
    parts = pairs.filter("NOT open"), _extend_lcp(pairs.filter("open"), levels[:-1])
    result = materialize(
        union_by_name(
            *(part.select(*passthrough_cols, "place", "lcp") for part in parts)
        )
    )
    release(*levels, pairs)
    return result


def _build_key_levels(symbols: DataFrame) -> list[DataFrame]:
    """Build materialized levels, each appending a key to ``keys`` that covers ``KEY_WIDTH`` times as many symbols.

    Once a key covers a whole sequence, the sequence is marked ``settled`` and excluded from later levels.
    """
    levels = [materialize(_add_key(symbols, 1))]
    max_length = levels[0].agg(F.max("sequence_length")).first()[0] or 0
    while (span := KEY_WIDTH ** len(levels)) < max_length:
        levels.append(
            materialize(_add_key(rerank(_filter_unresolved(levels[-1]), ["key"]), span))
        )
    return levels


def _add_key(ranked: DataFrame, span: int) -> DataFrame:
    """Append a key with the ranks of each suffix's leading blocks of ``span`` symbols, truncated at sequence end."""
    stride_window = Window.partitionBy(
        "doc_id", "sequence", F.col("room") % span
    ).orderBy("position")
    key = F.collect_list("rank").over(stride_window.rowsBetween(0, KEY_WIDTH - 1))
    is_resolved = F.col("sequence_length") <= span * KEY_WIDTH
    return ranked.withColumns(
        {"keys": F.array_append("keys", key), "settled": is_resolved}
    ).drop("key", "rank", "copies")


def _filter_unresolved(level: DataFrame) -> DataFrame:
    return level.filter("NOT settled").withColumn("key", F.element_at("keys", -1))


def _compute_adjacent_lcp(sorted_suffixes: DataFrame) -> DataFrame:
    """Compute ``lcp`` from the whole blocks each suffix shares with its predecessor in their first differing key.

    A pair is marked ``open`` for refinement if those blocks span more than one symbol. If no keys differ, one suffix
    is a prefix of the other.
    """
    other_cols = ["other_doc_id", "other_position", "other_room", "other_keys"]
    previous = sorted_suffixes.select(
        F.col("place") + 1, "doc_id", "position", "room", "keys"
    ).toDF("place", *other_cols)
    mismatch_level = (
        F.array_position(
            F.zip_with("keys", "other_keys", lambda a, b: a == b), False
        ).cast("int")
        - 1
    )
    pairs = sorted_suffixes.join(previous, "place", "left").withColumn(
        "level", mismatch_level
    )
    level = F.col("level")
    block_lcp = F.pow(KEY_WIDTH, level).cast("int") * _common_prefix_length(
        F.get("keys", level), F.get("other_keys", level)
    )
    lcp = (
        F.when(level < 0, F.least("room", "other_room"))
        .when(level >= 0, block_lcp)
        .otherwise(0)
    )
    return pairs.withColumns({"lcp": lcp, "open": F.zeroifnull(level) > 0}).drop(
        "keys", "other_keys"
    )


def _extend_lcp(pairs: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Extend ``lcp`` by the matching blocks that follow it, from the largest block size down to single symbols."""
    for level_index, level in reversed(list(enumerate(levels))):
        keys = _filter_unresolved(level).select("doc_id", "position", "key")
        for side in ("", "other_"):
            shifted = pairs.withColumn("at", F.col(f"{side}position") + F.col("lcp"))
            pairs = lookup(
                shifted,
                keys.toDF(f"{side}doc_id", "at", f"{side}key"),
                [f"{side}doc_id", "at"],
            )
        matched_length = KEY_WIDTH**level_index * _common_prefix_length(
            F.col("key"), F.col("other_key")
        )
        pairs = pairs.withColumn("lcp", F.col("lcp") + matched_length).drop(
            "key", "other_key"
        )
    return pairs


def _common_prefix_length(key: Column, other_key: Column) -> Column:
    """Return the number of leading ranks two keys share, or 0 if either key is null."""
    matches = F.array_append(
        F.zip_with(key, other_key, lambda a, b: a.eqNullSafe(b)), False
    )
    return F.zeroifnull(F.array_position(matches, False).cast("int") - 1)
