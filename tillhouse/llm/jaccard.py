"""Exact Jaccard similarity join on word shingles, and near-duplicate grouping based on it.

Similar sets share one of their rarest shingles and have similar sizes, so sets are compared only within *buckets*
defined by a blocking key: a rare shingle and a size band. Within a bucket, the Hamming distance between two hashed
bitmaps gives an upper bound on the overlap (Sandes, Teodoro and Melo, 2020, "Bitmap Filter"). The remaining pairs
are verified by intersecting their sorted arrays. Every filter is exact; shingles are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import ceil_div
from tillhouse.llm.corpus import (
    deduplicate_documents,
    with_shuffle_hash_hint,
    eager_shuffle_cleanup,
    limit_arrow_batch_size,
)
from tillhouse.llm.scanning import (
    WHITESPACE_LOWER_TABLE,
    TokenizedTexts,
    mix64,
    slices,
    window_hashes,
)
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.placement import materialize, release

BITMAP_WORDS = 32
# Larger buckets are split into blocks, and each pair of blocks is compared in its own task.
SETS_PER_BLOCK = 1024

_BLOCKING_KEY = ["shingle", "band"]
_SHINGLE_SET_SCHEMA = "doc_id bigint, size bigint, digest binary, bitmap array<bigint>, shingles array<bigint>"


class JaccardJoin:
    """Self-join of documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace and ASCII-lowercased. A shorter text
    forms a single shingle. Null texts, texts without words and rows with a null id never match. Duplicate ids count
    once, and other columns are ignored. Identical sets are represented by their minimum id.

    The constructor materializes the sets and their buckets (tiles); call :meth:`release` to free them.
    """

    def __init__(self, documents: DataFrame, shingle_words: int = 5, percent: int = 80):
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and percent from 1 to 100"
            )
        self._shingle_words = shingle_words
        self._percent = percent
        self._spark = documents.sparkSession
        texts = deduplicate_documents(
            documents.select(F.col("doc_id").cast("bigint"), "text")
        )
        with eager_shuffle_cleanup(self._spark), limit_arrow_batch_size(self._spark):
            self._documents = materialize(self._screened_sets(texts))
            by_digest = self._documents.filter("digest IS NOT NULL").groupBy("digest")
            representatives = by_digest.agg(
                F.min(F.struct("doc_id", "size", "bitmap", "shingles")).alias("first")
            )
            self._sets = materialize(representatives.select("digest", "first.*"))
            self._members = materialize(self._tile_members())

    def membership(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and the ``representative`` of its shingle set."""
        sizes = self._documents.select(
            "doc_id", F.col("size").alias("n_shingles"), "digest"
        )
        representatives = self._sets.select(
            "digest", F.col("doc_id").alias("representative")
        )
        singletons = sizes.filter("digest IS NULL").withColumn(
            "representative", F.col("doc_id")
        )
        return (
            lookup(sizes.filter("digest IS NOT NULL"), representatives, "digest")
            .unionByName(singletons)
            .drop("digest")
        )

    def pairs(self) -> DataFrame:
        """Return every matching pair of representatives, ``a`` < ``b``, with its ``similarity``."""
        return self._verified(
            self._candidates(self._members.withColumn("group", F.col("doc_id")))
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in the connected component.

        To avoid comparing all pairs of near duplicates, each set is first compared with a few hubs of its buckets,
        which connects most of a group in linear time. After that, only pairs in a bucket that are still in different
        groups are compared. The result is materialized.
        """
        with eager_shuffle_cleanup(self._spark), limit_arrow_batch_size(self._spark):
            hub_components = connected_components(self._verified(self._spokes()))
            grouped = materialize(
                _with_component(self._members, hub_components, "doc_id", "group")
            )
            cross_group_edges = self._verified(self._candidates(grouped)).select(
                "a", "b"
            )
            components = connected_components(cross_group_edges.union(hub_components))
            labelled = _with_component(
                self.membership(), components, "representative", "component_id"
            )
            result = materialize(
                labelled.select("doc_id", "n_shingles", "component_id")
            )
            release(grouped)
        return result

    def release(self) -> None:
        release(self._documents, self._sets, self._members)

    def _screened_sets(self, texts: DataFrame) -> DataFrame:
        """Return each set's size, plus its contents unless too many of its shingles are unique to it for any match.

        Counting shingles across all documents in just part of the hash range is enough to prune most such sets.
        """
        width = self._shingle_words
        percent = self._percent
        sample_fraction = 1.5 * (100 - percent) / 100
        max_sampled_hash = sample_fraction * 2**64 - 2**63

        def sample_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, chunk in slices(batch["text"]):
                    sampled = [
                        hashes[hashes <= max_sampled_hash]
                        for hashes in _compute_shingle_sets(chunk, width)
                    ]
                    doc_ids = batch["doc_id"][rows].take(
                        np.repeat(np.arange(len(sampled)), list(map(len, sampled)))
                    )
                    yield pa.record_batch(
                        [doc_ids, np.concatenate(sampled)], ["doc_id", "shingle"]
                    )

        def build_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, chunk in slices(batch["text"]):
                    yield _build_signature_batch(
                        batch[rows], _compute_shingle_sets(chunk, width), percent
                    )

        by_shingle = (
            texts.dropna()
            .mapInArrow(sample_postings, "doc_id bigint, shingle bigint")
            .groupBy("shingle")
        )
        unique_shingles = by_shingle.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("sets")
        ).filter("sets = 1")
        unique_counts = materialize(
            unique_shingles.groupBy("doc_id").agg(F.count("*").alias("own"))
        )
        return texts.join(
            with_shuffle_hash_hint(unique_counts), "doc_id", "left"
        ).mapInArrow(build_signatures, _SHINGLE_SET_SCHEMA)

    def _tile_members(self) -> DataFrame:
        """Assign each set to a bucket for every shingle that could be the rarest one it shares with a match.

        ``room`` counts that shingle and all more frequent ones, which bounds the overlap. A pair is compared in the
        size band of its smaller set, so a set is also assigned to all bands down to its smallest possible match's.
        """
        shingles = self._sets.select(
            "doc_id", "size", F.explode("shingles").alias("shingle")
        )
        shared = lookup(
            shingles,
            shingles.groupBy("shingle").count().filter("count > 1"),
            "shingle",
            "inner",
        )
        frequency_window = Window.partitionBy("doc_id").orderBy(
            F.desc("count"), "shingle"
        )
        min_match_size = ceil_div(F.col("size") * self._percent, 100)
        rare = shared.withColumn("room", F.row_number().over(frequency_window)).filter(
            F.col("room") >= min_match_size
        )
        bands = F.explode(
            F.sequence(_size_band(min_match_size), _size_band(F.col("size")))
        )
        return rare.select("shingle", bands.alias("band"), "doc_id", "size", "room")

    def _spokes(self) -> DataFrame:
        """Pair each set with up to three hubs: the most typical member of its buckets and two chosen by hash."""
        sort_keys = [
            F.col("size") - 2 * F.col("room"),
            F.xxhash64("doc_id"),
            F.xxhash64("doc_id", F.lit(1)),
        ]
        hubs = F.array(
            *(F.min(F.struct(sort_key, "doc_id")).doc_id for sort_key in sort_keys)
        )
        buckets = self._members.groupBy(*_BLOCKING_KEY).agg(hubs.alias("hubs"))
        candidates = lookup(self._members, buckets, _BLOCKING_KEY).select(
            "doc_id", F.posexplode("hubs").alias("kind", "hub")
        )
        selected_hubs = (
            candidates.filter("doc_id <> hub")
            .groupBy("doc_id", "kind")
            .agg(F.min("hub").alias("hub"))
        )
        return _distinct_pairs(selected_hubs, "doc_id", "hub")

    def _candidates(self, members: DataFrame) -> DataFrame:
        """Return candidate pairs that share a bucket, belong to different groups and pass the overlap bounds.

        At least one side is outside the bucket's largest group, so pairs within that group are never generated.
        """
        buckets = (
            members.groupBy(*_BLOCKING_KEY, "group").count().groupBy(*_BLOCKING_KEY)
        )
        buckets = buckets.agg(
            F.sum("count").alias("sets"),
            F.max(F.struct("count", "group")).alias("largest"),
        )
        mixed_buckets = buckets.filter("sets > largest.count").select(
            *_BLOCKING_KEY,
            F.col("largest.group").alias("largest"),
            ceil_div(F.col("sets") - F.col("largest.count"), SETS_PER_BLOCK).alias(
                "a_blocks"
            ),
            ceil_div(F.col("sets"), SETS_PER_BLOCK).alias("b_blocks"),
        )
        signatures = lookup(
            lookup(members, mixed_buckets, _BLOCKING_KEY, "inner"),
            self._sets.select("doc_id", "bitmap"),
            "doc_id",
        )
        signatures = materialize(
            signatures.withColumn("outside", F.col("group") != F.col("largest"))
        )

        def salt_side(rows: DataFrame, name: str, other_name: str) -> DataFrame:
            return rows.select(
                *_BLOCKING_KEY,
                F.pmod(F.xxhash64("doc_id"), F.col(f"{name}_blocks")).alias(
                    f"{name}_block"
                ),
                F.explode(
                    F.sequence(F.lit(0), F.col(f"{other_name}_blocks") - 1)
                ).alias(f"{other_name}_block"),
                F.struct("doc_id", "group", "outside", "size", "room", "bitmap").alias(
                    name
                ),
            )

        joined = salt_side(signatures.filter("outside"), "a", "b").join(
            salt_side(signatures, "b", "a"), [*_BLOCKING_KEY, "a_block", "b_block"]
        )
        pairs = joined.filter("NOT b.outside OR a.group < b.group")
        candidates = pairs.filter(
            self._links(F.least("a.room", "b.room"))
            & self._links(_overlap_upper_bound())
        )
        return _distinct_pairs(candidates, "a.doc_id", "b.doc_id")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose exact Jaccard similarity meets the threshold."""

        @F.arrow_udf("bigint")
        def count_overlap(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
            sizes = [
                _intersection_size(a.values.to_numpy(), b.values.to_numpy())
                for a, b in zip(left_sets, right_sets)
            ]
            return pa.array(sizes, pa.int64())

        sets = self._sets.select(
            "doc_id", F.struct("doc_id", "size", "bitmap", "shingles")
        )
        for side in ("a", "b"):
            pairs = lookup(
                pairs.withColumnRenamed(side, "id"),
                sets.toDF("id", side),
                "id",
                "inner",
            ).drop("id")
        # Mark the UDF as nondeterministic so Spark does not evaluate it again for the filter.
        overlap = count_overlap.asNondeterministic()("a.shingles", "b.shingles")
        with_overlap = pairs.filter(self._links(_overlap_upper_bound())).withColumn(
            "shared", overlap
        )
        similarity = F.col("shared") / (
            F.col("a.size") + F.col("b.size") - F.col("shared")
        )
        matches = with_overlap.filter(self._links(F.col("shared")))
        return matches.select("a.doc_id", "b.doc_id", similarity).toDF(
            "a", "b", "similarity"
        )

    def _links(self, overlap: Column) -> Column:
        """Return whether sets ``a`` and ``b`` meet the similarity threshold given this overlap size."""
        return (100 + self._percent) * overlap.cast("bigint") >= self._percent * (
            F.col("a.size") + F.col("b.size")
        )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Assign each document to its near-duplicate group. See :meth:`JaccardJoin.groups`."""
    join = JaccardJoin(documents, shingle_words, percent)
    groups = join.groups()
    join.release()
    return groups


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, unchanged. Unmatched rows are also kept."""
    documents = deduplicate_documents(documents)
    duplicates = find_near_duplicate_groups(documents, shingle_words, percent).filter(
        "doc_id > component_id"
    )
    return documents.join(
        with_shuffle_hash_hint(duplicates),
        documents.doc_id == duplicates.doc_id,
        "left_anti",
    )


def _compute_shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = TokenizedTexts(texts, WHITESPACE_LOWER_TABLE)
    hashes = words.hashes()
    shingles = mix64(window_hashes(hashes, width)).view(np.int64)
    sets = []
    for start, count in zip(words.first.tolist(), words.counts.tolist()):
        if count >= width:
            sorted_shingles = np.sort(shingles[start : start + count - width + 1])
            sets.append(
                sorted_shingles[
                    np.concatenate(
                        [[True], sorted_shingles[1:] != sorted_shingles[:-1]]
                    )
                ]
            )
        else:
            text_hash = (
                [xxhash.xxh3_64_intdigest(hashes[start : start + count])]
                if count
                else []
            )
            sets.append(np.array(text_hash, np.uint64).view(np.int64))
    return sets


def _build_signature_batch(
    batch: pa.RecordBatch, sets: list[np.ndarray], percent: int
) -> pa.RecordBatch:
    sizes = np.array(list(map(len, sets)))
    max_overlap = sizes - batch["own"].fill_null(0).to_numpy()
    can_match = (
        (sizes > 0)
        & (100 * max_overlap >= percent * sizes)
        & np.asarray(batch["doc_id"].is_valid())
    )

    def build_column(func, data_type: pa.DataType) -> pa.Array:
        return pa.array(
            [
                func(shingles) if eligible else None
                for shingles, eligible in zip(sets, can_match)
            ],
            data_type,
        )

    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "digest": build_column(xxhash.xxh3_128_digest, pa.binary()),
            "bitmap": build_column(_build_bitmap, pa.list_(pa.int64())),
            "shingles": build_column(np.asarray, pa.list_(pa.int64())),
        }
    )


def _build_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Flip one bit per shingle, so two bitmaps' Hamming distance is at most the sets' symmetric difference size."""
    n_bits = 64 * BITMAP_WORDS
    return np.packbits(np.bincount(shingles % n_bits, minlength=n_bits) & 1).view(
        np.int64
    )


def _overlap_upper_bound() -> Column:
    xor_words = (
        F.col("a.bitmap")[i].bitwiseXOR(F.col("b.bitmap")[i])
        for i in range(BITMAP_WORDS)
    )
    return F.shiftright(
        F.col("a.size") + F.col("b.size") - reduce(add, map(F.bit_count, xor_words)), 1
    )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )


def _size_band(size: Column) -> Column:
    return F.floor(F.log2(size)).cast("int")


def _distinct_pairs(rows: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return rows.select(
        F.least(left_col, right_col).alias("a"),
        F.greatest(left_col, right_col).alias("b"),
    ).distinct()


def _with_component(
    rows: DataFrame, components: DataFrame, node_col: str, name: str
) -> DataFrame:
    return lookup(rows, components.toDF(node_col, name), node_col).withColumn(
        name, F.coalesce(name, node_col)
    )
