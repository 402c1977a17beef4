"""Tests that compare the models with simple baselines on holdout data and check them on minimal inputs."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    create_df,
    make_order_line,
    capture_return_values,
    write_extracts,
)
from tillhouse.learning import outlook, queries, recommend, seasons, segments, unusual
from tillhouse.learning.queries import CUTOFF
from tillhouse.plans.marts import monthly_sales
from tillhouse.plans.star import Star, fact_transactions, sale_lines


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def sample_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def purchases(spark, sample_dir):
    return to_pandas(
        Star.from_extracts(spark, sample_dir).dated_lines.select(
            "customer_no", "product_no", "sold_on"
        )
    )


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write synthetic transactions, including a few invalid lines.

    Each customer buys from one product family roughly monthly until they churn.
    """
    rng = random.Random(14)
    lines = [
        make_order_line(day=None),
        make_order_line(day="1/5/2032"),
        make_order_line(customer=None),
        make_order_line(quantity="-1"),
        make_order_line(price="n/a"),
    ]
    for customer in range(400):
        family = [f"F{customer % 20}-{member}" for member in range(12)]
        day, churn_date = (
            date(2021, 1, 1) + timedelta(days)
            for days in sorted(rng.sample(range(1600), 2))
        )
        while day < min(churn_date, date(2024, 1, 1)):
            products, units = rng.sample(family, 2), str(1 + customer % 7)
            lines += [
                make_order_line(
                    str(day), f"{day:%m/%d/%Y}", product, f"C{customer}", units
                )
                for product in products
            ]
            day += timedelta(rng.randint(20, 40))
    return write_extracts(tmp_path_factory.mktemp("planted"), raw_transactions=lines)


def test_churn_scores_identify_churned_customers(spark, planted_dir):
    scores = to_pandas(queries.churn_scores(spark, planted_dir))
    assert 0.2 < scores.churned.mean() < 0.8
    assert ((scores.churn_probability > 0.5) == scores.churned).mean() > 0.9


def test_top_recommendation_matches_customer_product_family(spark, planted_dir):
    recs = to_pandas(queries.recommend_products(spark, planted_dir))
    is_same_family = (
        recs.product_no.str.extract(r"F(\d+)")[0].astype(int)
        == recs.customer_no.str[1:].astype(int) % 20
    )
    best_ranks = recs[is_same_family].groupby("customer_no")["rank"].min()
    assert len(best_ranks) > 100
    assert (best_ranks == 1).all()


def test_churn_scores_outperform_recency_and_constant_baselines(
    spark, sample_dir, purchases
):
    scores = (
        to_pandas(queries.churn_scores(spark, sample_dir))
        .set_index("customer_no")
        .sort_index()
    )
    last_purchase_dates = (
        purchases[purchases.sold_on < CUTOFF].groupby("customer_no").sold_on.max()
    )
    retained_customers = purchases[
        purchases.sold_on.between(CUTOFF, date(2023, 12, 31))
    ].customer_no
    assert list(scores.index) == list(last_purchase_dates.index)
    assert list(scores.churned) == list(~scores.index.isin(retained_customers))
    assert scores.churn_probability.between(0, 1).all()
    # Comparing predictors by the mean rank of churned customers is equivalent to comparing ROC AUC.
    model_ranks = scores.churn_probability.rank()
    recency_ranks = last_purchase_dates.rank(ascending=False)
    assert model_ranks[scores.churned].mean() > recency_ranks[scores.churned].mean()
    assert (
        (scores.churn_probability - scores.churned) ** 2
    ).mean() < 0.7 * scores.churned.var(ddof=0)


def test_value_forecast_outperforms_previous_half_year_and_constant_baselines(
    spark, sample_dir
):
    log_sales = np.log1p(
        to_pandas(queries.forecast_customer_value(spark, sample_dir)).set_index(
            "customer_no"
        )
    )
    mse = (log_sales.sub(log_sales.actual_sales, axis="index") ** 2).mean()
    assert (log_sales.predicted_sales >= 0).all()
    assert mse.predicted_sales < 0.9 * min(
        mse.previous_sales, log_sales.actual_sales.var(ddof=0)
    )


def test_monthly_forecast_outperforms_trailing_year_mean(spark, samples):
    mart_df = monthly_sales(Star.from_extracts(spark, str(samples / "sf0.1")))
    trailing_year = mart_df.where(
        "year * 100 + month BETWEEN 202207 AND 202306"
    ).groupBy("country")
    baseline_df = trailing_year.agg((F.sum("total_sales") / 12).alias("mean_sales"))
    comparison_df = seasons.forecast_monthly_sales(mart_df, CUTOFF).join(
        baseline_df, "country"
    )
    actual = F.col("actual_sales").cast("double")
    errors = (
        F.sum(F.abs(F.col(prediction_col) - actual))
        for prediction_col in ("predicted_sales", "mean_sales")
    )
    model_error, baseline_error = comparison_df.agg(*errors).first()
    assert model_error < 0.6 * baseline_error


def test_monthly_forecast_reproduces_noise_free_seasonality(spark):
    sales = [
        (year, month, "Old", 10.0 * month)
        for year in (2021, 2022, 2023)
        for month in range(1, 13)
    ]
    sales += [
        (2012, 1, "Gone", 5.0),
        (2023, 8, "Not yet", 5.0),
        (None, None, "Undated", 5.0),
    ]
    mart_df = create_df(
        spark, sales, "year int, month int, country string, total_sales double"
    )
    expected = [
        (country, 2023, month, level * month, level * month)
        for country, level in (("Old", 10.0), ("Gone", 0.0))
        for month in range(7, 13)
    ]
    assert_rows_equal(seasons.forecast_monthly_sales(mart_df, CUTOFF), expected)


def test_monthly_forecast_uses_oldest_months_of_long_history(spark):
    def forecast(early_sales):
        months = [
            (year, month) for year in (2021, 2022, 2023) for month in range(1, 13)
        ]
        sales = [
            (*month, "Old", early_sales if month < (2021, 7) else 10.0)
            for month in months
        ]
        mart_df = create_df(
            spark, sales, "year int, month int, country string, total_sales double"
        )
        constant_sales_df = mart_df.withColumns(
            {"country": F.lit("Steady"), "total_sales": F.lit(1000.0)}
        )
        return (
            seasons.forecast_monthly_sales(mart_df.union(constant_sales_df), CUTOFF)
            .where("country = 'Old'")
            .first()
        )

    assert forecast(10.0).predicted_sales == pytest.approx(10)
    assert 10.1 < forecast(14.0).predicted_sales < 10.8


def test_small_training_set_with_distinct_labels_gives_non_constant_predictions(
    spark, tmp_path
):
    lines = [make_order_line(day="9/1/2022", customer="left")] + [
        make_order_line(day=day) for day in ("11/1/2022", "12/1/2022", "6/1/2023")
    ]
    data_dir = write_extracts(tmp_path, raw_transactions=lines)
    churn = dict(
        queries.churn_scores(spark, data_dir)
        .select("customer_no", "churn_probability")
        .collect()
    )
    value = dict(
        queries.forecast_customer_value(spark, data_dir)
        .select("customer_no", "predicted_sales")
        .collect()
    )
    assert churn["left"] > churn["C1"]
    assert value["left"] < value["C1"]


def test_recommendations_exclude_purchased_products_and_outperform_popularity_baseline(
    spark, sample_dir, purchases
):
    train = purchases[purchases.sold_on < CUTOFF]
    purchased = train.groupby("customer_no").product_no.agg(set)
    holdout = (
        purchases[purchases.sold_on.between(CUTOFF, date(2023, 12, 31))]
        .groupby("customer_no")
        .product_no.agg(set)
    )
    popular = list(
        train.groupby("product_no")
        .customer_no.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    recs_by_customer = (
        to_pandas(queries.recommend_products(spark, sample_dir))
        .sort_values("rank")
        .groupby("customer_no")
    )
    assert set(recs_by_customer.groups) == set(purchased.index)
    hits = baseline_hits = 0
    for customer, recs in recs_by_customer:
        assert list(recs["rank"]) == list(range(1, 11))
        assert recs.score.is_monotonic_decreasing
        assert len(set(recs.product_no) - purchased[customer]) == 10
        relevant = holdout.get(customer, set())
        hits += not relevant.isdisjoint(recs.product_no)
        baseline_hits += not relevant.isdisjoint(
            [product for product in popular if product not in purchased[customer]][:10]
        )
    assert hits > 1.05 * baseline_hits


def test_recommendation_scores_match_brute_force_top_k(spark, tmp_path):
    rng = random.Random(15)
    families = [[f"P{family}{index}" for index in range(5)] for family in range(8)]
    orders = [
        (f"C{rng.randrange(40)}", rng.sample(rng.choice(families), 2))
        for _ in range(200)
    ]
    support = Counter(product for _, basket in orders for product in basket)
    pair_counts = Counter(pair for _, basket in orders for pair in permutations(basket))
    gains = {
        (a, b): n / (support[a] + 10) - support[b] / len(orders)
        for (a, b), n in pair_counts.items()
        if n >= 3
    }
    expected = []
    for customer in dict(orders):
        purchased = Counter(
            product
            for buyer, basket in orders
            if buyer == customer
            for product in basket
        )
        scores = {
            product: count / len(orders)
            for product, count in support.items()
            if product not in purchased
        }
        for (a, b), gain in gains.items():
            if gain >= 0.05 and b in scores:
                scores[b] += 2 * gain * purchased[a] / (purchased.total() + 5)
        expected += [
            (customer, *ranked_score)
            for ranked_score in enumerate(sorted(scores.values(), reverse=True)[:10], 1)
        ]
    lines = [
        make_order_line(str(n), "1/5/2023", item, buyer)
        for n, (buyer, basket) in enumerate(orders)
        for item in basket
    ]
    recs_df = queries.recommend_products(
        spark, write_extracts(tmp_path, raw_transactions=lines)
    )
    actual = sorted(map(tuple, recs_df.drop("product_no").collect()))
    assert actual == [
        (customer, rank, pytest.approx(score, abs=1e-7))
        for customer, rank, score in sorted(expected)
    ]


def test_recommends_all_remaining_products_when_popular_ones_are_already_purchased(
    spark, tmp_path
):
    lines = [
        make_order_line(f"T{number}", product=f"P{number:02}", customer="all")
        for number in range(40)
    ]
    lines += [
        make_order_line(f"T{number}", product=f"P{number:02}", customer="most")
        for number in range(37)
    ]
    recs_df = queries.recommend_products(
        spark, write_extracts(tmp_path, raw_transactions=lines)
    )
    assert_rows_equal(
        recs_df.drop("score"),
        [("most", 1, "P37"), ("most", 2, "P38"), ("most", 3, "P39")],
    )


@pytest.mark.parametrize(
    "model",
    [
        outlook.churn_scores,
        outlook.forecast_customer_value,
        recommend.recommend_products,
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(spark, awkward_dir, model):
    lines_df = Star.from_extracts(spark, awkward_dir).dated_lines
    expected_df = model(
        lines_df.where(F.col("sold_on") < CUTOFF).repartition(3), CUTOFF
    )
    label_cols = ("churned", "actual_sales")
    assert_rows_equal(
        model(lines_df, CUTOFF).drop(*label_cols),
        expected_df.drop(*label_cols).collect(),
    )


def test_holdout_sales_do_not_leak_into_monthly_forecast(spark, awkward_dir):
    mart_df = monthly_sales(Star.from_extracts(spark, awkward_dir))
    expected_df = seasons.forecast_monthly_sales(
        mart_df.where("year * 100 + month < 202307"), CUTOFF
    )
    assert_rows_equal(
        seasons.forecast_monthly_sales(mart_df, CUTOFF).drop("actual_sales"),
        expected_df.drop("actual_sales").collect(),
    )


def test_segments_have_low_inertia_and_are_numbered_by_sales(spark, sample_dir):
    customers = to_pandas(queries.customer_segments(spark, sample_dir))
    log_features = np.log1p(customers[["recency_days", "total_orders", "total_sales"]])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(customers.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.sort_values("total_sales").index) == [1, 2, 3, 4, 5]
    assert (distances.argmin(axis=1) + 1 == customers.segment).mean() > 0.98
    assert (
        distances[customers.index, customers.segment - 1].sum()
        < 0.3 * (points**2).to_numpy().sum()
    )


@pytest.mark.parametrize("copies", [1, 2, 300])
@pytest.mark.parametrize("distinct_points", [1, 2, 3, 5])
def test_few_distinct_points_each_get_a_segment(spark, distinct_points, copies):
    sales = [0.1] * copies + [0.1 + point for point in range(1, distinct_points)]
    rows = [(f"C{number}", 7, 1, value) for number, value in enumerate(sales)]
    rfm_df = create_df(
        spark,
        rows,
        "customer_no string, recency_days int, total_orders bigint, total_sales double",
    )
    actual_df = (
        segments.assign_customer_segments(rfm_df)
        .select("total_sales", "segment")
        .distinct()
    )
    assert_rows_equal(
        actual_df, [(0.1 + point, point + 1) for point in range(distinct_points)]
    )


def test_flags_injected_anomalies_with_correct_reason_and_ignores_regular_bulk_orders(
    spark,
):
    def make_order(
        transaction_no, customer, products=("P1", "P2", "P3"), quantity=2, price="5"
    ):
        return [
            make_order_line(
                transaction_no, "1/5/2023", product, customer, str(quantity), price
            )
            for product in products
        ]

    lines = []
    for number in range(40):
        lines += make_order(f"T{number}", "wholesaler", quantity=200 + number)
        for customer in range(30):
            lines += make_order(f"T{number}", f"C{customer}", quantity=2 + number % 2)
    lines += make_order("bulk", "C0", quantity=220)
    lines += make_order("long", "C1", products=("P1", "P2", "P3") * 4, quantity=1)
    lines += make_order("cheap", "C2", quantity=20, price="0.5")
    lines += make_order("strange", "C3", products=("X1", "X2", "X3"))
    anomalies_df = unusual.detect_anomalous_orders(
        sale_lines(fact_transactions(create_df(spark, lines)))
    )
    expected = [
        ("bulk", "value"),
        ("long", "lines"),
        ("cheap", "price"),
        ("strange", "mix"),
    ]
    assert_rows_equal(anomalies_df.select("transaction_no", "reason"), expected)


@pytest.mark.parametrize(
    "query",
    [queries.churn_scores, queries.forecast_customer_value, queries.customer_segments],
)
@pytest.mark.parametrize("customers", [1, 30])
def test_models_return_finite_predictions_for_near_identical_customers(
    spark, tmp_path, query, customers
):
    lines = [
        make_order_line(day="12/1/2022", customer=f"C{number}")
        for number in range(customers)
    ] + [make_order_line(customer="C0")]
    predictions = to_pandas(
        query(spark, write_extracts(tmp_path, raw_transactions=lines))
    ).set_index("customer_no")
    assert len(predictions) == customers
    assert np.isfinite(predictions.to_numpy(float)).all()


def test_candidates_are_scored_by_popularity_without_shuffling_popularity_column(
    spark, tmp_path, monkeypatch
):
    shuffled_dfs = capture_return_values(monkeypatch, recommend, "deal_by")
    lines = [
        make_order_line(f"T{number}", product=product)
        for number, product in enumerate("AAABBCCD")
    ]
    data_dir = write_extracts(
        tmp_path, raw_transactions=[*lines, make_order_line(product="E", customer="C2")]
    )
    recs_df = (
        queries.recommend_products(spark, data_dir)
        .where("customer_no = 'C2'")
        .drop("customer_no")
    )
    assert_rows_equal(
        recs_df, [(1, "A", 3 / 9), (2, "B", 2 / 9), (3, "C", 2 / 9), (4, "D", 1 / 9)]
    )
    assert [df.columns for df in shuffled_dfs] == [
        ["customer", "place", "pull", "shard"]
    ]
