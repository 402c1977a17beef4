import math
import random
from collections import Counter, defaultdict
from statistics import mean

from tests.support import assert_rows_equal, create_df, make_order_line
from tillhouse.learning import unusual
from tillhouse.plans.star import fact_transactions, sale_lines


def test_order_features_are_exact_when_hot_keys_are_sharded(spark, monkeypatch):
    monkeypatch.setattr(unusual, "_SAMPLED_SHARE", 0.2)
    rng = random.Random(3)
    prices_by_key = defaultdict(list)
    for order in range(300):
        customer = rng.choice(["regular", f"C{rng.randrange(40)}"])
        for _ in range(4):
            product = rng.choice(["staple", f"P{rng.randrange(20)}"])
            prices_by_key[customer, f"T{order}", product].append(rng.randint(1, 999))
    rows = [
        make_order_line(o, product=p, customer=c, price=str(price))
        for (c, o, p), prices in prices_by_key.items()
        for price in prices
    ]
    sales_df = sale_lines(fact_transactions(create_df(spark, rows)))

    log_midpoints = defaultdict(list)
    price_deviations = defaultdict(list)
    novelty_flags = defaultdict(list)
    order_counts = Counter(
        (customer, product) for customer, _, product in prices_by_key
    )
    for (*_, product), prices in prices_by_key.items():
        log_midpoints[product].append(math.log(min(prices) * max(prices)) / 2)
    for (customer, order, product), prices in prices_by_key.items():
        price_deviations[order] += [
            math.log(price) - mean(log_midpoints[product]) for price in prices
        ]
        novelty_flags[order].append(float(order_counts[customer, product] == 1))
    expected = [
        (order, max(price_deviations[order], key=abs), mean(novelty_flags[order]))
        for order in price_deviations
    ]
    assert_rows_equal(
        unusual._compute_order_features(sales_df).select(
            "transaction_no", "price", "mix"
        ),
        expected,
    )
    hot_key_df = unusual._shard_hot_keys(sales_df).filter(
        "customer_no = 'regular' AND product_no = 'staple'"
    )
    assert hot_key_df.select("shard").distinct().count() > 50
