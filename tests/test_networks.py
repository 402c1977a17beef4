"""Tests that compare entity resolution and name matching queries with brute-force results or known clusters."""

import random
import re
from collections import Counter
from itertools import combinations

from tests import brute_force
from tests.support import assert_rows_equal, create_df, read_rows, run_reference_sql
from tillhouse.analytics import queries
from tillhouse.registers.matching import establishment_ids


def ascii_lower(text):
    return text.encode().lower().decode()


def test_identity_clusters_match_brute_force(spark, awkward_dir):
    rows = read_rows(awkward_dir, "raw_customers") + read_rows(
        awkward_dir, "customer_deliveries"
    )
    customer_emails = {
        (row["customer_no"], ascii_lower(row["email"] or "").strip(" ")) for row in rows
    }
    customer_emails = [
        (customer_no, email)
        for customer_no, email in customer_emails
        if customer_no is not None
    ]
    edges = [
        (a, b)
        for (a, email), (b, other) in combinations(customer_emails, 2)
        if email == other and "@" in email
    ]
    clusters = brute_force.components(
        edges + [(customer_no, customer_no) for customer_no, _ in customer_emails]
    )
    sales = Counter()
    for customer in run_reference_sql(awkward_dir, "customer_lifetime_value"):
        sales[clusters.get(customer["customer_no"])] += customer["total_sales"]
    sizes = Counter(clusters.values())
    expected = [
        (customer_no, cluster_id, sizes[cluster_id], float(sales[cluster_id]))
        for customer_no, cluster_id in clusters.items()
    ]
    assert_rows_equal(queries.customer_identity_clusters(spark, awkward_dir), expected)


def test_similar_product_names_match_brute_force(spark, samples):
    data_dir = str(samples / "sf0.01")
    lowercase_names = (
        ascii_lower(row["product_name"])
        for row in run_reference_sql(data_dir, "dim_products")
    )
    name_counts = Counter(
        re.sub(" +", " ", name).strip(" ") for name in lowercase_names
    )
    expected = [
        (a, b, score, name_counts[a], name_counts[b])
        for (a, b), score in brute_force.find_similar_pairs(name_counts, 0.8).items()
    ]
    assert_rows_equal(queries.similar_product_names(spark, data_dir), expected)


def test_establishments_match_on_name_and_house_number_without_merging_chain_branches(
    spark,
):
    # The establishments and addresses are made up for the test.
    flat = [
        ("1", "Corner Café", "00001", "12 High St"),
        ("2", "CORNER CAF", "00001-1234", " 12 HIGH STREET"),
        ("3", "Corner Cafe Bar", "00001", "12 High St"),
        ("4", "Corner Café", "00001", "90 Low St"),
        *[("5", "Corner Café", "00001", None)] * 2,
        (None, "Corner Café", "00001", "12 High St"),
    ]
    nested = [
        ("1", "Corner Cafe B", "00001", "12 High"),
        ("2", "Corner Café", "00002", "12 High"),
        ("3", *[None] * 3),
    ]
    register_dfs = (
        create_df(spark, rows, "id string, name string, zip string, address string")
        for rows in (flat, nested)
    )
    matched = [("flat", "1"), ("flat", "2"), ("flat", "3"), ("nested", "1")]
    unmatched = [("flat", "4"), ("flat", "5"), ("nested", "2"), ("nested", "3")]
    expected = [(*listing, "flat_1") for listing in matched] + [
        (*listing, "_".join(listing)) for listing in unmatched
    ]
    assert_rows_equal(establishment_ids(*register_dfs), expected)
