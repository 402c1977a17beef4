"""Trigram similarity self-join. Locality-sensitive hashing (LSH) limits comparisons to texts in the same bucket."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import trigrams
from tillhouse.operators.cooccurrence import pairs_by_block
from tillhouse.operators.joins import lookup
from tillhouse.operators.placement import materialize, shuffle_partitions

# Probability of missing a pair right at the threshold. It falls steeply for more similar pairs.
FALSE_NEGATIVE_RATE = 0.001

# Bucket size limit. Larger buckets are split before their texts are compared.
CROWD = 64

_EPSILON = 1e-12


def find_similar_texts(
    texts: DataFrame, text: str, min_similarity: float, max_bucket_size: int = CROWD
) -> DataFrame:
    """Return similar row pairs as structs ``a`` and ``b`` in text order, with their trigram Jaccard ``similarity``.

    The texts must be distinct. Candidates come from MinHash, and their similarity is then computed exactly.
    """
    if not 0 < min_similarity < 1:
        raise ValueError(
            f"min_similarity must lie between 0 and 1, not {min_similarity}"
        )
    rows = materialize(
        texts.filter(F.length(text) >= 3).select(
            F.monotonically_increasing_id().alias("item"),
            F.struct(text, *texts.drop(text).columns).alias("row"),
            trigrams(F.col(text)).alias("pieces"),
        )
    )
    buckets = materialize(_min_hash_buckets(rows, min_similarity)).withColumn(
        "lead", F.lit(True)
    )
    oversized = materialize(
        buckets.groupBy("basket").count().filter(F.col("count") > max_bucket_size)
    )
    if not oversized.isEmpty():
        sub_buckets = _split_by_rare_trigrams(
            lookup(buckets, oversized, "basket", "left_semi"), rows, min_similarity
        )
        buckets = materialize(
            lookup(buckets, oversized, "basket", "left_anti").unionByName(sub_buckets)
        )

    pairs = pairs_by_block(buckets, F.col("lead")).distinct()
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            rows.toDF(f"item_{side}", f"row_{side}", f"pieces_{side}"),
            f"item_{side}",
        )
    overlap = F.size(F.array_intersect("pieces_a", "pieces_b"))
    scored_pairs = pairs.select(
        F.least("row_a", "row_b").alias("a"),
        F.greatest("row_a", "row_b").alias("b"),
        (overlap / (F.size("pieces_a") + F.size("pieces_b") - overlap)).alias(
            "similarity"
        ),
    )
    return scored_pairs.filter(F.col("similarity") >= min_similarity)


def _min_hash_buckets(rows: DataFrame, min_similarity: float) -> DataFrame:
    """Assign an LSH bucket (``basket``) per item and band. Band size grows with the row count to limit collisions."""
    band_size = max(6, round(1.5 * math.log10(rows.count() + 1)))
    num_bands = math.ceil(
        math.log(FALSE_NEGATIVE_RATE) / math.log(1 - min_similarity**band_size)
    )
    # Partition by item first so that the exploded rows can be aggregated without a shuffle.
    by_item = rows.repartition(shuffle_partitions(rows.sparkSession), "item")
    hashed = by_item.select("item", F.explode("pieces").alias("piece")).withColumn(
        "piece", F.xxhash64("piece")
    )
    banded = hashed.withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.lit(num_bands)))
    )
    min_hashes = (
        F.min(F.xxhash64("piece", F.col("band") * band_size + i))
        for i in range(band_size)
    )
    return (
        banded.groupBy("item", "band")
        .agg(F.xxhash64("band", *min_hashes).alias("basket"))
        .drop("band")
    )


def _split_by_rare_trigrams(
    buckets: DataFrame, rows: DataFrame, min_similarity: float
) -> DataFrame:
    """Split each bucket into one per rare trigram using prefix filtering, which loses no similar pairs.

    The threshold limits how many of a text's trigrams a similar text can lack. With trigrams sorted rarest first,
    prefixes one longer than that limit must overlap, while texts that only share a template share no rare trigram.
    The shorter text of a pair needs only a shorter prefix, which is flagged as ``lead`` (Xiao et al., 2008).
    """

    def is_in_prefix(max_missing_fraction: float) -> Column:
        return F.col("place") <= F.col("size") * (max_missing_fraction + _EPSILON) + 1

    members = rows.join(buckets, "item", "left_semi")
    tokens = members.select(
        "item", F.size("pieces").alias("size"), F.explode("pieces").alias("piece")
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("item").orderBy("count", "piece")
    )
    ranked = lookup(tokens, tokens.groupBy("piece").count(), "piece").withColumn(
        "place", rarity_rank
    )
    prefixes = buckets.join(ranked.filter(is_in_prefix(1 - min_similarity)), "item")
    in_short_prefix = is_in_prefix((1 - min_similarity) / (1 + min_similarity))
    return prefixes.select(
        "item",
        F.xxhash64("basket", "piece").alias("basket"),
        in_short_prefix.alias("lead"),
    )
