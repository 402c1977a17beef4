from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_rows_equal,
    collect_row_counts,
    get_executed_plan,
    create_df,
    make_order_line,
    get_partition_sizes,
)
from tillhouse.operators.placement import materialize, release
from tillhouse.sources import files, headers, raw_layer, scratch
from tillhouse.sources.filesystem import Journal, Location, TemporaryFolder
from tillhouse.sources.raw_layer import (
    overwrite_load_partitions,
    read_raw,
    stamp_load_date_from_delivery,
)
from tillhouse.sources.relational import SETTINGS_PREFIX, RelationalDatabase
from tillhouse.sources.tables import ORDER_LINE_SCHEMA, table_from_rows


def test_delimited_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rows = [
        ("007", " padded "),
        ('say "hi"', "a;b"),
        ("back\\", "#😀"),
        ('\0"', '""'),
        (None, None),
    ]
    files.write_delimited(
        create_df(spark, rows, "a string, b string"), f"{tmp_path}/csv", ";"
    )
    assert_rows_equal(
        files.read_delimited(spark, f"{tmp_path}/csv", ";", "a string, b string"), rows
    )


def test_schema_is_inferred_when_not_provided(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,,name\n1,2.5,"x, y"\n', encoding="utf-8-sig")
    (tmp_path / "a.json").write_text('{"fields": {"at": [1.5]}}\n')
    assert files.read_delimited(spark, f"{tmp_path}/a.csv").first().asDict() == {
        "id": 1,
        "_c1": 2.5,
        "name": "x, y",
    }
    assert files.read_nested_json(spark, f"{tmp_path}/a.json").dtypes == [
        ("fields", "struct<at:array<double>>")
    ]


def test_read_delimited_maps_columns_by_name_and_fails_on_malformed_lines(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("b,extra,a\n1,2,3\n")
    assert_rows_equal(
        files.read_delimited(spark, str(tmp_path), schema="a string, b int"), [("3", 1)]
    )
    (tmp_path / "b.csv").write_text("a,b\n4,50,1\n")
    with pytest.raises(SparkRuntimeException, match="b.csv: malformed: 4,50,1"):
        files.read_delimited(spark, str(tmp_path), schema="a string, b int").collect()


@pytest.mark.parametrize("few_files", [headers.FEW_FILES, 0])
def test_every_line_after_header_is_loaded_or_rejected_once(
    spark, tmp_path, settings, monkeypatch, few_files
):
    monkeypatch.setattr(headers, "FEW_FILES", few_files)
    settings({"spark.sql.files.maxPartitionBytes": "20"})
    # The malformed lines are synthetic test data.
    malformed = ['1;"open', "1", "1;2;3", "1.0;x", " 1;x", "9" * 20 + ";x", " "]
    lines = ["N;Name", "N;Name", '+7;"a;""b"""', "", ";", *malformed, "N;Name"]
    (tmp_path / "a b+%.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    csv_files = headers.HeaderMappedCsvFiles(
        spark, str(tmp_path), ";", "name string, n bigint"
    )
    assert_rows_equal(
        csv_files.records(), [('a;"b"', 7, "a b+%.csv"), (None, None, "a b+%.csv")]
    )
    expected_rejects = [("malformed", line) for line in malformed] + [
        ("repeated_header", "N;Name")
    ] * 2
    assert_rows_equal(csv_files.rejects().drop("file_name"), expected_rejects)


def test_bad_header_rejects_only_affected_file(spark, tmp_path):
    bad_headers = ["a", "a,b,A", "a, b", '"a,b', ""]
    for index, header in enumerate([*bad_headers, "B,a"]):
        (tmp_path / f"{index}.csv").write_text(f"{header}\nB,a\n1,2\n")
    csv_files = headers.HeaderMappedCsvFiles(
        spark, str(tmp_path), ",", "a string, b string"
    )
    assert_rows_equal(csv_files.records(), [("2", "1", "5.csv")])
    assert_rows_equal(csv_files.repeated_headers(), [("a", "B", "5.csv")])
    assert_rows_equal(
        csv_files.rejects().groupBy("outcome").count(),
        [("bad_header", 10), ("repeated_header", 1)],
    )


def test_table_from_rows_accepts_nulls_and_empty_input(spark):
    assert_rows_equal(
        table_from_rows(spark, [("a", None), (None, 2)], "name string, size int"),
        [("a", None), (None, 2)],
    )
    assert table_from_rows(spark, [], "name string").collect() == []


def create_deliveries_df(spark, *order_date_pairs):
    return stamp_load_date_from_delivery(
        create_df(
            spark,
            [make_order_line(order, delivered=day) for order, day in order_date_pairs],
        )
    )


def test_partition_overwrite_replaces_matching_load_dates_and_full_write_replaces_all(
    spark, tmp_path
):
    def read_stored_rows():
        return read_raw(spark, str(tmp_path), ORDER_LINE_SCHEMA).select(
            "transaction_no", "day"
        )

    first_date = date(2023, 1, 2)
    second_date = date(2023, 1, 9)
    overwrite_load_partitions(
        create_deliveries_df(spark, ("kept", first_date), ("replaced", second_date)),
        str(tmp_path),
    )
    overwrite_load_partitions(
        create_deliveries_df(spark, ("new", second_date), ("new", second_date)),
        str(tmp_path),
    )
    overwrite_load_partitions(create_deliveries_df(spark), str(tmp_path))
    assert_rows_equal(read_stored_rows(), [("kept", 2), ("new", 9), ("new", 9)])
    raw_layer.write_raw(
        create_deliveries_df(spark, ("alone", second_date)), str(tmp_path)
    )
    assert_rows_equal(read_stored_rows(), [("alone", 9)])


def test_read_raw_prunes_partitions_outside_load_date_range(spark, tmp_path):
    load_dates = [
        date(2023, 11, 19),
        date(2023, 11, 20),
        date(2023, 12, 1),
        date(2024, 1, 8),
        date(2024, 1, 9),
    ]
    overwrite_load_partitions(
        create_deliveries_df(spark, *((str(day), day) for day in load_dates)),
        str(tmp_path),
    )
    for out_of_range_file in [
        *tmp_path.glob("*/*/day=19/*.parquet"),
        *tmp_path.glob("*/*/day=9/*.parquet"),
    ]:
        # Corrupt these files so that any attempt to read them fails.
        out_of_range_file.write_text("not Parquet")
    df = read_raw(spark, str(tmp_path), ORDER_LINE_SCHEMA, load_dates[1], load_dates[3])
    assert_rows_equal(
        df.select("transaction_no"), [(str(day),) for day in load_dates[1:4]]
    )
    assert "DataFilters: []" in get_executed_plan(df)


def test_save_table_replaces_definition_and_overwrite_table_preserves_it(
    spark, database
):
    database.overwrite_table(create_df(spark, [("old",)], "other string"), "t")
    database.save_table(create_df(spark, [(1, 2)], "a int, b int"), "t")
    spark.sql(
        f"ALTER TABLE {database.qualified('t')} SET TBLPROPERTIES (team = 'sales')"
    )
    database.overwrite_table(create_df(spark, [(4, 3)], "b int, a int"), "t")
    assert_rows_equal(database.read_table("t"), [(3, 4)])
    assert_rows_equal(
        spark.sql(f"SHOW TBLPROPERTIES {database.qualified('t')}"), [("team", "sales")]
    )


@pytest.fixture
def sink(spark):
    return RelationalDatabase.from_session_or_embedded(spark)


@pytest.mark.parametrize("slices", [1, 4, 7])
def test_jdbc_round_trip_preserves_table_for_any_partition_count(spark, sink, slices):
    names = [None, "", "Côte ", "😀", "x" * 40_000]
    rows = [
        (year, name, 0.1, 2**40)
        for year in (None, 1999, *range(2021, 2028), 2999)
        for name in names
    ]
    mart_df = create_df(
        spark,
        rows,
        "year int, country string, total_sales double, total_quantity bigint",
    )
    sink.save_table(spark.range(3), "mart")
    sink.save_table(mart_df, "mart")
    actual_df = sink.read_in_slices("mart", "year", 2021, 2023, slices)
    assert (actual_df.dtypes, collect_row_counts(actual_df)) == (
        mart_df.dtypes,
        collect_row_counts(mart_df),
    )
    assert len(get_partition_sizes(actual_df)) == slices


def test_full_table_read_is_balanced_across_connections(spark, sink):
    rows = [
        (None, None),
        (-7, -(2**63)),
        (1, 2**63 - 1),
        *((1, quantity) for quantity in range(800)),
    ]
    sink.save_table(create_df(spark, rows, "rank int, total_quantity bigint"), "mart")
    assert_rows_equal(sink.read_table("mart"), rows)
    assert (
        max(get_partition_sizes(sink.read_table("mart")))
        < 1.1 * len(rows) / sink.connections
    )


def test_save_table_retries_after_duplicate_inserts(spark, sink, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def duplicate_first_write(writer, url, table, mode, properties):
        monkeypatch.undo()
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    sink.save_table(spark.range(3), "mart")
    assert sink.count_rows("mart") == 3


def test_connection_uses_session_config_and_repr_hides_password(spark, settings):
    # The URL and password are dummy test values.
    settings(
        {
            f"{SETTINGS_PREFIX}url": "jdbc:example://db.test/marts",
            f"{SETTINGS_PREFIX}password": "made-up",
        }
    )
    sink = RelationalDatabase.from_session_or_embedded(spark)
    assert (sink.url, sink.properties) == (
        "jdbc:example://db.test/marts",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(sink)


def test_scratch_space_uses_checkpoint_dir_and_requires_it_on_cluster(
    spark, monkeypatch
):
    assert Path(scratch.scratch_folder(spark, "test")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        scratch.scratch_root(spark)
    with pytest.raises(RuntimeError, match="all executors"):
        RelationalDatabase.from_session_or_embedded(spark)


def test_existing_folder_is_rejected_as_temp_folder_or_move_target(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    (folder / "a").make_folder()
    (folder / "b").make_folder()
    with pytest.raises(FileExistsError):
        TemporaryFolder(spark, (folder / "a").path)
    with pytest.raises(OSError, match="cannot move"):
        (folder / "a").move_to(folder / "b")


def test_journal_preserves_entry_text_and_order(spark, tmp_path):
    entries = ["b/../a: 50%", "é-1", *map(str, range(10, 0, -1))]
    for entry in entries:
        Journal(spark, f"{tmp_path}/journal").record(entry)
    assert Journal(spark, f"{tmp_path}/journal").notes() == entries


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    external_df = spark.read.parquet(f"{tmp_path}/given")
    materialized_df = materialize(spark.range(3))
    release(external_df, materialized_df, materialized_df)
    assert external_df.count() == 3
    assert not any(
        Location(spark, path).exists() for path in materialized_df.inputFiles()
    )
