import json
import subprocess
import sys
from pathlib import Path

import pytest

from tests import small_shop
from tests.support import assert_rows_equal, create_df, make_order_line
from tillhouse import cli
from tillhouse.sources.raw_layer import read_raw


def build_source_args(folder):
    return [
        arg
        for source in small_shop.write_source_files(folder)
        for arg in ("--source", source.name, source.path)
    ]


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout lines."""
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)

    def run_command(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out.splitlines()

    return run_command


def test_stages_run_individually_from_ingest_to_chart(run, database, tmp_path):
    silver_args = ("--silver", database.name)
    gold_args = ("--gold", database.name)
    run("ingest", *build_source_args(tmp_path), "--raw-root", tmp_path / "raw")
    assert len(run("silver", "--raw-root", tmp_path / "raw", *silver_args)) == 5
    assert (
        len(run("gold", *silver_args, *gold_args, "--only", "gold_monthly_sales")) == 1
    )
    assert len(run("gold", *silver_args, *gold_args)) == 4
    assert run("reconcile", *silver_args, *gold_args) == []
    first_bar = json.loads(run("chart", "gold_top_products", *gold_args)[0])
    assert first_bar == {"row_no": 1, "product_name": "Mug", "total_sales": 100.0}


def test_query_runs_on_raw_layer_with_as_of_date(spark, run, tmp_path):
    run(
        "ingest",
        *build_source_args(tmp_path),
        "--raw-root",
        tmp_path / "raw",
        "--load-date",
        "2020-01-27",
    )
    run(
        "query",
        "dormant_products",
        "--input",
        tmp_path / "raw",
        "--output",
        tmp_path / "idle",
        "--date",
        "2020-02-01",
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/idle").select("product_no", "idle_days"),
        [("p1", 365), ("p2", 365)],
    )
    late_arrivals_args = (
        "query",
        "late_arrivals",
        "--input",
        tmp_path / "raw",
        "--output",
        tmp_path / "late",
    )
    with pytest.raises(SystemExit, match="takes no --date"):
        run(*late_arrivals_args, "--date", "2020-02-01")
    run(*late_arrivals_args)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/late").select("line_count", "late_lines"),
        [(13, 9)],
    )


def test_table_is_merged_streamed_and_published(spark, run, database, tmp_path):
    create_df(spark, [make_order_line("A"), make_order_line("B")]).write.parquet(
        f"{tmp_path}/lines"
    )
    table_args = ("customer_lifetime", "--live", database.name)
    for _ in range(2):
        run("merge", *table_args, "--input", tmp_path / "lines", "--batch-id", "week 1")
    run("stream", *table_args, "--input", tmp_path / "lines")
    run("publish", *table_args, "--gold", database.name)
    assert_rows_equal(
        database.read_table("current_customer_lifetime").select(
            "total_orders", "total_sales"
        ),
        [(2, 4.0)],
    )


def test_batch_updates_marts_without_customer_changes(spark, run, database, tmp_path):
    silver_args = ("--silver", database.name)
    gold_args = ("--gold", database.name)
    ingest_args = (
        *build_source_args(tmp_path),
        "--raw-root",
        tmp_path / "raw",
        "--bytes-per-file",
        10**6,
    )
    with pytest.raises(SystemExit, match="either"):
        run("ingest", *ingest_args, "--files", 2)
    run("refresh", *ingest_args, *silver_args, *gold_args, "--until", "silver")
    create_df(spark, [make_order_line(customer="02", price="3")]).write.parquet(
        f"{tmp_path}/lines"
    )
    run(
        "update",
        "--input",
        tmp_path / "lines",
        "--batch-id",
        "1",
        "--live",
        f"{database.name}_live",
        *silver_args,
        *gold_args,
    )
    assert_rows_equal(
        database.read_table("gold_sales_country_year"), [(2023, "Beta", 3.0, 1)]
    )


def test_lines_are_landed_compacted_and_streamed_into_fact_table(spark, run, tmp_path):
    create_df(
        spark, [make_order_line("A"), make_order_line("B", price="0")]
    ).write.parquet(f"{tmp_path}/lines")
    run("land", "--input", tmp_path / "lines", "--folder", tmp_path / "raw")
    run("compact", "--folder", tmp_path / "raw")
    assert read_raw(spark, f"{tmp_path}/raw").count() == 2
    run("stream-fact", "--input", tmp_path / "lines", "--folder", tmp_path / "streamed")
    streamed_df = spark.read.parquet(f"{tmp_path}/streamed/lines")
    assert_rows_equal(
        streamed_df.select("transaction_no", "table"),
        [("A", "fact"), ("B", "quarantine")],
    )


def test_file_commands_write_parquet(spark, run, tmp_path, awkward_dir):
    delivery_dir = tmp_path / "delivered"
    (delivery_dir / "products").mkdir(parents=True)
    (delivery_dir / "products/a.csv").write_text(small_shop.SOURCE_FILES["products"])
    (tmp_path / "flat").mkdir()
    (tmp_path / "nested.json").write_text(
        '{"fields": {"id": "7", "premise_state": "ZZ"}}'
    )
    run("validate", "--input", delivery_dir, "--output", tmp_path / "validated")
    run("words", "--input", delivery_dir / "products", "--output", tmp_path / "words")
    run(
        "harmonize",
        "--flat",
        tmp_path / "flat",
        "--nested",
        tmp_path / "nested.json",
        "--output",
        tmp_path / "merged",
    )
    run("query", "row_count", "--input", awkward_dir, "--output", tmp_path / "counts")
    outputs = ("validated/report", "words", "merged", "counts")
    assert [
        spark.read.parquet(f"{tmp_path}/{output}").count() for output in outputs
    ] == [1, 10, 1, 4]


def test_refresh_resumes_in_new_process_and_cleans_up_temporary_tables(
    tmp_path, monkeypatch
):
    monkeypatch.setenv("PYTHONPATH", str(Path(cli.__file__).parent.parent), prepend=":")

    def run_process(*args):
        conf_args = (
            "--conf",
            f"spark.checkpoint.dir={tmp_path}/shared",
            "--conf",
            "spark.sql.shuffle.partitions=2",
        )
        command = [sys.executable, "-m", "tillhouse", *conf_args, *args]
        return subprocess.run(
            command,
            cwd=tmp_path,
            check=True,
            capture_output=True,
            text=True,
            timeout=300,
        ).stderr

    refresh_args = (
        "refresh",
        *build_source_args(tmp_path),
        "--raw-root",
        f"{tmp_path}/raw",
        "--load-date",
        "2024-01-15",
    )
    assert "starting silver" in run_process(*refresh_args, "--until", "silver")
    resumed_stderr = run_process(*refresh_args)
    assert "starting silver" not in resumed_stderr
    assert "starting gold_customer_lifetime_value" in resumed_stderr
    assert list(tmp_path.glob("shared/*temporary*")) == []
