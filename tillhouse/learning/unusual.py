"""Detect orders that are anomalous relative to the customer's order history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import MAX_HOT_KEYS, HotKeys, lookup
from tillhouse.operators.placement import deal_by, materialize, release
from tillhouse.plans.star import ORDER_KEY

# The scored features and their minimum standard deviations, so that small changes by very consistent
# customers are not flagged. The first three are on a log scale, where 0.1 is about 10%.
_MIN_STDDEV = {"value": 0.25, "lines": 0.25, "price": 0.1, "mix": 0.1}

# Per-customer statistics are shrunk toward a global prior with the weight of this many orders.
_PRIOR_ORDERS = 5

# Skew-handling settings. They affect load balancing only, never the result.
_SHARDS_PER_HOT_KEY = 256
_SAMPLED_SHARE = 0.01


def detect_anomalous_orders(lines: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return orders that are at least ``threshold`` standard deviations from the customer's baseline.

    Four features are z-scored: ``value`` and ``lines`` for order size, ``price`` for the line that deviates
    most from its product's typical price, and ``mix`` for the share of products that appear in none of the
    customer's other orders. ``score`` is the largest deviation and ``reason`` names its feature. Customer
    statistics are leave-one-out, so an outlier cannot mask itself by shifting its own baseline.
    """
    lines = materialize(
        lines.select(*ORDER_KEY, "product_no", "sold_on", "amount", "price")
    )
    orders = materialize(_compute_order_features(lines))
    release(lines)
    priors = orders.agg(
        *(F.struct(F.avg(name), F.var_pop(name)).alias(name) for name in _MIN_STDDEV)
    ).first()
    customer_stats = orders.groupBy("customer_no").agg(
        F.count("*").alias("customer_orders"),
        *(F.sum(feature).alias(f"{feature}_sum") for feature in _MIN_STDDEV),
        *(
            F.sum(F.col(feature) ** 2).alias(f"{feature}_squares")
            for feature in _MIN_STDDEV
        ),
    )

    def compute_baseline(feature: str) -> tuple[Column, Column]:
        prior_mean, prior_variance = (stat or 0.0 for stat in priors[feature])
        value = F.col(feature)
        weight = F.col("customer_orders") - 1 + _PRIOR_ORDERS
        mean = (F.col(f"{feature}_sum") - value + _PRIOR_ORDERS * prior_mean) / weight
        sum_squares = (
            F.col(f"{feature}_squares")
            - value**2
            + _PRIOR_ORDERS * (prior_variance + prior_mean**2)
        )
        return mean, F.sqrt(
            F.greatest(sum_squares / weight - mean**2, F.lit(_MIN_STDDEV[feature] ** 2))
        )

    baselines = {feature: compute_baseline(feature) for feature in _MIN_STDDEV}
    scored = lookup(orders, customer_stats, "customer_no").select(
        *ORDER_KEY,
        "sold_on",
        "line_count",
        "order_value",
        F.expm1(baselines["value"][0]).alias("usual_value"),
        "customer_orders",
        *(
            ((F.col(feature) - mean) / std).alias(f"{feature}_z")
            for feature, (mean, std) in baselines.items()
        ),
    )
    # The mix test is one-sided: an order with only repeat purchases is not anomalous.
    deviations = {feature: F.abs(f"{feature}_z") for feature in _MIN_STDDEV} | {
        "mix": F.col("mix_z")
    }
    largest = F.greatest(
        *(
            F.struct(z.alias("score"), F.lit(name).alias("reason"))
            for name, z in deviations.items()
        )
    )
    flagged = scored.withColumns(
        {"score": largest["score"], "reason": largest["reason"]}
    )
    return flagged.filter(F.col("score") >= threshold)


def _compute_order_features(lines: DataFrame) -> DataFrame:
    """Compute order features. Typical prices and repeat purchases share one shuffle of keys and prices by product."""
    shard_key = ["product_no", "shard"]
    items = deal_by(_shard_hot_keys(lines), shard_key, lines.count()).groupBy(
        *shard_key, *ORDER_KEY
    )
    items = items.agg(
        F.ln(F.min("price")).alias("lowest"), F.ln(F.max("price")).alias("highest")
    )
    midpoint = (F.col("lowest") + F.col("highest")) / 2
    window = Window.partitionBy("product_no")
    prices = items.groupBy(*shard_key).agg(
        F.sum(midpoint).alias("total"), F.count(midpoint).alias("items")
    )
    prices = prices.select(
        *shard_key,
        (F.sum("total").over(window) / F.sum("items").over(window)).alias("usual"),
    )
    bought_once = F.count("*").over(Window.partitionBy(*shard_key, "customer_no")) == 1
    joined = items.join(prices.hint("shuffle_hash"), shard_key).withColumn(
        "new", bought_once & (F.col("shard") >= 0)
    )
    max_dev = F.max(F.col("highest") - F.col("usual"))
    min_dev = F.min(F.col("lowest") - F.col("usual"))
    product_features = joined.groupBy(*ORDER_KEY).agg(
        F.when(max_dev >= -min_dev, max_dev).otherwise(min_dev).alias("price"),
        F.avg(F.col("new").cast("double")).alias("mix"),
    )
    size_features = lines.groupBy(*ORDER_KEY).agg(
        F.min("sold_on").alias("sold_on"),
        F.count("*").alias("line_count"),
        F.sum("amount").alias("order_value"),
        F.log1p(F.sum("amount")).alias("value"),
        F.ln(F.count("*")).alias("lines"),
    )
    return size_features.join(product_features, list(ORDER_KEY))


def _shard_hot_keys(lines: DataFrame) -> DataFrame:
    """Return each line's keys and price with a ``shard`` salt that co-locates a customer's lines for a product.

    Hot products are salted by customer. The most frequent customer-product pairs in a sample are already known to be
    repeat purchases and need no co-location, so they are salted by order and marked with negative shard numbers.
    """
    purchase_key = ["customer_no", "product_no"]
    sampled = lines.sample(_SAMPLED_SHARE, seed=0).groupBy(*purchase_key)
    hot_pairs = sampled.agg(F.count_distinct("transaction_no").alias("orders")).filter(
        "orders > 1"
    )
    hot_pairs = materialize(
        hot_pairs.orderBy(F.desc("orders"), *purchase_key).limit(MAX_HOT_KEYS)
    )
    order_salt, customer_salt = (
        F.pmod(F.xxhash64(*key), _SHARDS_PER_HOT_KEY)
        for key in (ORDER_KEY, ["customer_no"])
    )
    is_hot = HotKeys(lambda: lines, "product_no").holds("product_no")
    shard = F.coalesce(
        F.when(F.col("orders").isNotNull(), -1 - order_salt).when(
            is_hot, customer_salt
        ),
        F.lit(0),
    )
    return lookup(lines, F.broadcast(hot_pairs), purchase_key).select(
        *ORDER_KEY, "product_no", "price", shard.alias("shard")
    )
