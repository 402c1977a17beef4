"""End-to-end batch pipeline tests from source files to published marts, including reruns and failure recovery."""

import gzip
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import small_shop
from tests.small_shop import LOAD_DATE
from tests.support import (
    SimulatedJobFailure,
    assert_rows_equal,
    get_executed_plan,
    inject_failure,
    capture_return_values,
)
from tillhouse.operators import joins
from tillhouse.operators.placement import materialize
from tillhouse.plans import gold, ingest, marts, refresh, silver
from tillhouse.plans.ingest import FileCount, FileSize, Source
from tillhouse.plans.queries import enrich_sales
from tillhouse.plans.star import STAR_TABLES, Star
from tillhouse.quality.queries import top_products_changes
from tillhouse.quality.reconcile import reconcile_marts
from tillhouse.sources.catalog import CatalogDatabase


def assert_marts(sink):
    for mart, expected_rows in small_shop.EXPECTED_MARTS.items():
        assert_rows_equal(sink.read_table(mart), expected_rows)


@pytest.fixture(scope="module")
def cleaned(spark, tmp_path_factory):
    """Return a database with the sample shop's silver tables, built twice to exercise idempotency."""
    data_dir = tmp_path_factory.mktemp("shop")
    ingest.ingest_sources(
        spark, small_shop.write_source_files(data_dir), f"{data_dir}/raw", LOAD_DATE
    )
    database = CatalogDatabase.in_scratch(spark, "test")
    for _ in range(2):
        silver.build_silver(f"{data_dir}/raw", database)
    return database


def test_reingestion_replaces_previous_load_with_requested_file_count(spark, tmp_path):
    sources = small_shop.write_source_files(tmp_path)
    ingest.ingest_sources(spark, sources, f"{tmp_path}/raw", date(2023, 12, 31))
    ingest.ingest_sources(spark, sources, f"{tmp_path}/raw", LOAD_DATE, FileCount(3))
    partition_dirs = [
        path.parent.relative_to(tmp_path).as_posix()
        for path in tmp_path.glob("raw/transactions/**/*.parquet")
    ]
    assert partition_dirs == ["raw/transactions/year=2024/month=1/day=15"] * 3
    counts_df = (
        ingest.read_all_raw_sources(spark, f"{tmp_path}/raw")
        .groupBy("source_name")
        .count()
    )
    assert_rows_equal(
        counts_df,
        [("countries", 5), ("customers", 6), ("products", 9), ("transactions", 17)],
    )


@pytest.mark.parametrize("name", ["lines.csv", "lines.csv.gz"])
@pytest.mark.parametrize("by_size", [False, True])
def test_ingest_writes_requested_balanced_files_regardless_of_input_splits(
    database, tmp_path, settings, name, by_size
):
    settings({"spark.sql.files.maxPartitionBytes": "10000"})
    header, first_line, *_ = small_shop.SOURCE_FILES["transactions"].splitlines(
        keepends=True
    )
    content = (header + first_line * 3000).encode()
    size_bytes = (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    file_sizing = FileSize(size_bytes // 3 + 1) if by_size else FileCount(3)
    sources = [Source("transactions", f"{tmp_path}/{name}")]
    refresh.full_refresh(
        sources, f"{tmp_path}/raw", database, database, LOAD_DATE, "ingest", file_sizing
    )
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("raw/transactions/**/*.parquet")
    ]
    assert sum(row_counts) == 3000
    assert row_counts == pytest.approx([1000] * 3, abs=10)


def test_ingest_loads_reordered_columns_and_rejects_unquoted_comma_as_malformed(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        "TransactionNo,Date,ProductNo,CustomerNo,Quantity,Price\nT1,1/1/2023,p,c,2,4,50"
    )
    (tmp_path / "in/b.csv").write_text(
        "price,Till,Quantity,CustomerNo,ProductNo,Date,TransactionNo\n4.5,9,2,c,p,,T2"
    )
    ingest.ingest_sources(
        spark, [Source("transactions", f"{tmp_path}/in")], f"{tmp_path}/raw", LOAD_DATE
    )
    counts_df = ingest.count_ingested_lines(spark, f"{tmp_path}/raw", ["transactions"])
    assert_rows_equal(
        counts_df, [("transactions", "loaded", 1), ("transactions", "malformed", 1)]
    )
    assert_rows_equal(
        Star.from_extracts(spark, f"{tmp_path}/raw").fact,
        [("T2", None, "p", "c", 2, 4.5, LOAD_DATE)],
    )


def test_unknown_and_duplicate_sources_are_rejected(spark):
    with pytest.raises(ValueError, match="unknown source"):
        Source("suppliers", "suppliers.csv")
    with pytest.raises(ValueError, match="only once"):
        ingest.ingest_sources(
            spark,
            [Source("products", "a.csv"), Source("products", "b.csv")],
            "raw",
            LOAD_DATE,
        )


def test_silver_build_is_idempotent_and_partitions_by_load_date(spark, cleaned):
    dimensions = [
        ("dim_countries", 2, None, None),
        ("dim_customers", 4, None, None),
        ("dim_products", 7, None, None),
    ]
    totals = [("fact_transactions", 13, 50, 557.5), ("product_ranking", 11, 50, 557.5)]
    assert_rows_equal(silver.summarize_silver(cleaned), dimensions + totals)
    for table in STAR_TABLES:
        assert_rows_equal(
            spark.sql(f"SHOW PARTITIONS {cleaned.qualified(table)}"),
            [("year=2024/month=1/day=15",)],
        )


def test_reconcile_marts_flags_country_with_mismatched_totals(cleaned, database):
    gold.build_gold(cleaned, database)
    assert reconcile_marts(cleaned, database).filter("NOT balanced").isEmpty()
    database.save_table(
        database.read_table(gold.MONTHLY_MART).dropna(), gold.YEARLY_MART
    )
    assert_rows_equal(
        reconcile_marts(cleaned, database).filter("NOT balanced").select("country"),
        [("Beta",)],
    )


def test_marts_use_column_pruning_and_predicate_pushdown(cleaned, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    star = Star(cleaned.read_table)
    assert "LessThanOrEqual(rank,5)" in get_executed_plan(
        marts.top_products(cleaned.read_table(silver.RANKING_TABLE))
    )
    monthly_plan = get_executed_plan(marts.monthly_sales(star))
    assert (
        "ReadSchema: struct<sale_date:string,customer_no:string,quantity:int,price:double>"
        in monthly_plan
    )
    assert "ReadSchema: struct<customer_no:string,country_id:bigint>" in monthly_plan


def test_joining_small_dimensions_does_not_shuffle_fact_table(cleaned):
    assert (
        get_executed_plan(marts.sales_by_product(Star(cleaned.read_table))).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_null_key_filter_is_pushed_down_to_scan(spark, awkward_dir):
    assert "PushedFilters: [IsNotNull(transaction_no)" in get_executed_plan(
        Star.from_extracts(spark, awkward_dir).fact
    )


def test_periods_use_sale_date_not_load_date(cleaned):
    assert (
        marts.monthly_sales(Star(cleaned.read_table))
        .filter(F.col("year") == LOAD_DATE.year)
        .isEmpty()
    )


@pytest.fixture
def run_refresh(tmp_path, database):
    return partial(
        refresh.full_refresh,
        small_shop.write_source_files(tmp_path),
        f"{tmp_path}/raw",
        database,
        database,
    )


@pytest.mark.parametrize(
    ("table", "stage"),
    [("dim_products", "silver"), (gold.MONTHLY_MART, gold.MONTHLY_MART)],
)
def test_refresh_resumes_from_failed_stage(
    spark, database, run_refresh, monkeypatch, table, stage
):
    inject_failure(
        monkeypatch,
        CatalogDatabase,
        "save_table",
        when=lambda _, df, name, *args: name == table,
    )
    with pytest.raises(SimulatedJobFailure):
        run_refresh(LOAD_DATE)
    assert not spark.catalog.tableExists(database.qualified(gold.CUSTOMER_MART))
    assert run_refresh(LOAD_DATE) == list(refresh.STAGES[refresh.STAGES.index(stage) :])
    assert_marts(database)


def test_refresh_reruns_all_stages_after_completion_or_argument_change(
    database, run_refresh
):
    assert run_refresh(date(2024, 1, 8), until="ingest") == ["ingest"]
    for _ in range(2):
        assert run_refresh(LOAD_DATE) == list(refresh.STAGES)
    assert_marts(database)


@pytest.mark.parametrize("query", [enrich_sales, top_products_changes])
def test_hot_key_detection_runs_once_without_parsing_order_lines(
    spark, awkward_dir, no_broadcasts, monkeypatch, query
):
    hot_key_dfs = capture_return_values(monkeypatch, joins, "top_ranked")
    materialized_plans = []
    monkeypatch.setattr(
        marts,
        "materialize",
        lambda df: materialized_plans.append(get_executed_plan(df)) or materialize(df),
    )
    plans = get_executed_plan(query(spark, awkward_dir)) + "".join(materialized_plans)
    assert plans.count("FileScan parquet [transaction_no") == 1
    assert ["quantity" in get_executed_plan(df) for df in hot_key_dfs] == [False]


@pytest.mark.parametrize("name", ["lines.csv", "lines.csv.gz"])
def test_large_source_is_written_to_four_balanced_files_without_shuffle(
    database, tmp_path, settings, monkeypatch, name
):
    settings({"spark.sql.files.maxPartitionBytes": "10000"})
    monkeypatch.setattr(ingest, "_LARGE_FILE_BYTES", 100)
    rebalanced_dfs = capture_return_values(monkeypatch, ingest, "rebalance")
    header = small_shop.SOURCE_FILES["transactions"].splitlines()[0]
    content = "\n".join(
        [header, *(f"T{i},1/1/2023,p,c,2,4" for i in range(3001))]
    ).encode()
    (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    sources = [Source("transactions", f"{tmp_path}/{name}")]
    refresh.full_refresh(
        sources, f"{tmp_path}/raw", database, database, LOAD_DATE, "ingest"
    )
    orders_per_file = [
        pq.ParquetFile(path).read()["transaction_no"]
        for path in tmp_path.glob("raw/transactions/**/*.parquet")
    ]
    assert sorted(map(len, orders_per_file)) == [750, 750, 750, 751]
    assert {order for orders in orders_per_file for order in orders.to_pylist()} == {
        f"T{i}" for i in range(3001)
    }
    assert not rebalanced_dfs
