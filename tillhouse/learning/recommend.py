"""Recommend products that a customer has not yet purchased, using popularity and association rules."""

import math
from datetime import date

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.baskets import order_baskets
from tillhouse.functions.numbers import ceil_div, sum_or_zero
from tillhouse.operators.cooccurrence import Baskets
from tillhouse.operators.joins import lookup
from tillhouse.operators.placement import deal_by, materialize
from tillhouse.operators.ranking import GROUP_ROWS, top_ranked, with_row_number
from tillhouse.operators.reshaping import explode_both_directions, union_by_name

# Thresholds for an association rule a -> b: orders containing both products, and the increase in b's probability.
MIN_RULE_ORDERS = 3
MIN_RULE_GAIN = 0.05

# Smoothing pseudo-counts that down-weight rare products and new customers.
_PRIOR_ORDERS = 10
_PRIOR_PURCHASES = 5

_PERSONALIZATION_WEIGHT = 2.0
_RANKS_PER_ROW = 1_000
_PRODUCTS_PER_SHARD = 1_000
_AFFINITY_TYPE = "decimal(8,8)"


def recommend_products(dated_lines: DataFrame, cutoff: date, k: int = 10) -> DataFrame:
    """Return each customer's top ``k`` products among those purchased only by other customers before the cutoff.

    A product's score combines its popularity (share of all orders) with an affinity: the sum of association rule
    gains from the customer's own products, each weighted by its share of their purchases. Gains are always positive,
    so the top products are either rule consequents or among the most popular. Scoring only these candidates gives
    the exact top ``k`` without a cross join of customers and products.

    The join to the rules fans out, so its rows are kept narrow: integer customer and product ids and the rule's
    contribution. They are shuffled once, by customer, for both score aggregation and top-k selection. Very large
    customers are sharded by product to limit skew.
    """
    baskets = order_baskets(dated_lines.filter(F.col("sold_on") < cutoff))
    products = materialize(_rank_by_popularity(baskets))
    purchases = materialize(
        baskets.items()
        .groupBy("customer_no", F.col("item").alias("product_no"))
        .count()
    )
    customers = materialize(_assign_customer_ids(purchases))
    history = materialize(_build_purchase_history(purchases, customers, products))

    # Sum decimals so that scores, and therefore ties, do not depend on row order.
    affinity = (F.col("gain") * F.col("share")).cast(_AFFINITY_TYPE)
    rules = materialize(_mine_association_rules(baskets, products))
    rule_matches = lookup(history, rules, "place", "inner")
    # A null affinity (``pull``) marks a product that the customer has already purchased.
    candidates = union_by_name(
        rule_matches.select(
            "customer",
            "products",
            F.col("suggested").alias("place"),
            affinity.alias("pull"),
        ),
        _get_popular_candidates(history, products, k).withColumn(
            "pull", F.lit(0).cast(_AFFINITY_TYPE)
        ),
        history.select("customer", "products", "place"),
        fill_missing=True,
    )
    max_rows = (
        rules.agg(sum_or_zero(F.col("bought_in"))).first()[0]
        + 2 * history.count()
        + k * customers.count()
    )
    shard = F.pmod("place", ceil_div(F.col("products"), _PRODUCTS_PER_SHARD))
    sharded = deal_by(
        candidates.withColumn("shard", shard).drop("products"),
        ["customer", "shard"],
        max_rows,
    )
    is_new = F.every(F.col("pull").isNotNull()).alias("is_new")
    affinities = (
        sharded.groupBy("customer", "shard", "place")
        .agg(F.sum("pull").alias("pull"), is_new)
        .filter("is_new")
    )
    score = _popularity_score(
        F.col("orders"), baskets
    ) + _PERSONALIZATION_WEIGHT * F.col("pull").cast("double")
    scored = _with_order_counts(affinities, products).select(
        "customer", "shard", "place", score.alias("score")
    )
    sort_order = [F.desc("score"), F.col("place")]
    top_k = top_ranked(scored, ["customer", "shard"], sort_order, k)
    top_k = top_ranked(
        top_k.select("customer", "place", "score"), ["customer"], sort_order, k
    )
    recommendations = lookup(lookup(top_k, customers, "customer"), products, "place")
    return recommendations.select("customer_no", "rank", "product_no", "score")


def _rank_by_popularity(baskets: Baskets) -> DataFrame:
    """Return each product's order count (``orders``) and popularity rank (``place``)."""
    products = baskets.support().toDF("product_no", "orders")
    return with_row_number(
        products, [], [F.desc("orders"), F.col("product_no")], "place"
    ).drop(GROUP_ROWS)


def _with_order_counts(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``orders`` count for each popularity rank (``place``) without a join.

    The count is a step function of rank with few steps: n distinct counts need at least n * (n + 1) / 2 order lines.
    """
    buckets = products.groupBy("orders").agg(F.min("place")).collect()
    min_ranks, orders = zip(
        (0, 0), *sorted((min_rank, count) for count, min_rank in buckets), strict=True
    )
    bucketed = Bucketizer(
        splits=[-math.inf, *min_ranks, math.inf], inputCol="place", outputCol="step"
    ).transform(rows)
    return bucketed.withColumn(
        "orders", F.element_at(F.lit(list(orders)), F.col("step").cast("int"))
    ).drop("step")


def _popularity_score(orders: Column, baskets: Baskets) -> Column:
    return orders / max(baskets.count, 1)


def _assign_customer_ids(purchases: DataFrame) -> DataFrame:
    customers = purchases.groupBy("customer_no").agg(
        F.sum("count").alias("purchases"), F.count("*").alias("products")
    )
    return customers.withColumn("customer", F.monotonically_increasing_id())


def _build_purchase_history(
    purchases: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return customer-product pairs with their smoothed purchase ``share`` and the customer's ``products`` count."""
    share = (F.col("count") / (F.col("purchases") + _PRIOR_PURCHASES)).alias("share")
    with_ids = lookup(
        lookup(purchases, customers, "customer_no"), products, "product_no"
    )
    return with_ids.select("customer", "place", share, "products")


def _mine_association_rules(baskets: Baskets, products: DataFrame) -> DataFrame:
    """Mine rules ``place`` -> ``suggested``, where ``gain`` is smoothed confidence minus the consequent's support."""
    frequent = products.filter(F.col("orders") >= MIN_RULE_ORDERS).select(
        "product_no", F.col("place").cast("int")
    )
    pairs = baskets.renumbered(frequent.toDF("item", "number")).frequent_pairs(
        MIN_RULE_ORDERS
    )
    pairs = pairs.select(
        explode_both_directions("item_a", "item_b").alias("place", "suggested"),
        "baskets",
    )
    order_counts = products.select("place", "orders")
    pairs = lookup(pairs, order_counts.toDF("place", "bought_in"), "place")
    pairs = lookup(pairs, order_counts.toDF("suggested", "orders"), "suggested")
    gain = F.col("baskets") / (F.col("bought_in") + _PRIOR_ORDERS) - _popularity_score(
        F.col("orders"), baskets
    )
    return pairs.filter(gain >= MIN_RULE_GAIN).select(
        "place", "suggested", "bought_in", gain.alias("gain")
    )


def _get_popular_candidates(
    history: DataFrame, products: DataFrame, k: int
) -> DataFrame:
    """Return enough of the most popular products per customer to include ``k`` that they have not purchased."""
    purchased_count = F.count_if(F.col("place") <= k + F.col("products"))
    depths = history.groupBy("customer", "products").agg(
        (k + purchased_count).alias("depth")
    )
    # Generate ranks in chunks to keep arrays small for customers who have purchased most of the catalog.
    start, depth = F.col("first"), F.col("depth")
    chunks = depths.withColumn(
        "first", F.explode(F.sequence(F.lit(1), depth, F.lit(_RANKS_PER_ROW)))
    )
    ranks = chunks.withColumn(
        "place",
        F.explode(F.sequence(start, F.least(start + _RANKS_PER_ROW - 1, depth))),
    )
    return ranks.filter(F.col("place") <= products.count()).select(
        "customer", "products", "place"
    )
