"""Helpers for building small extracts and comparing results."""

import math
from collections import Counter
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import plain_sql
from tillhouse.sources.tables import SCHEMAS

DEFAULT_DELIVERY_DATE = date(2023, 1, 9)


def make_order_line(
    order="T1",
    day="1/5/2023",
    product="P1",
    customer="C1",
    quantity="1",
    price="1.00",
    delivered=DEFAULT_DELIVERY_DATE,
):
    """Build a raw order line with valid defaults."""
    return (order, day, product, customer, quantity, price, delivered)


def create_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, rows, schema=SCHEMAS["raw_transactions"]):
    """Create a DataFrame from tuples or dicts, using the raw transactions schema by default."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_extracts(folder, **tables):
    """Write all extracts to a folder as Parquet, leaving unspecified tables empty."""
    Path(folder).mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(folder, sql):
    """Run SQL in DuckDB against a folder of extracts and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def run_reference_sql(folder, query_name):
    """Run one of the library's SQL statements and return the rows as dicts."""
    columns, rows = run_sql(folder, plain_sql.load_statement(query_name))
    return [dict(zip(columns, row, strict=True)) for row in rows]


def collect_row_counts(df):
    """Collect a DataFrame and count the occurrences of each distinct row."""
    return Counter(map(tuple, df.collect()))


def assert_rows_equal(df, expected):
    """Assert that rows match in any order, comparing doubles with 1e-9 relative or 1e-8 absolute tolerance."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            math.inf if math.isnan(value) else round(value, 6)
            for value in row
            if isinstance(value, float)
        ]

    actual = sorted(map(tuple, df.collect()), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:20]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(v, rel=1e-9, abs=1e-8, nan_ok=True)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            ]
            assert (
                list(actual_row) == approx_row
            ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df, folder, sql):
    columns, rows = run_sql(folder, sql)
    assert df.columns == columns, f"{df.columns} instead of {columns}"
    assert_rows_equal(df, rows)


def get_executed_plan(df):
    """Run a query and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_partition_sizes(df):
    """Return the row count of each non-empty partition."""
    return list(
        Counter(
            row[0] for row in df.select(F.spark_partition_id(), "*").collect()
        ).values()
    )


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def inject_failure(monkeypatch, target, method_name, when=lambda *args: True):
    """Patch a method to fail on the first call matching ``when``; all other calls run normally."""
    original = getattr(target, method_name)
    triggered = []

    def fail_once(*args, **kwargs):
        if not triggered and when(*args):
            triggered.append(True)
            raise SimulatedJobFailure
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, fail_once)


def capture_return_values(monkeypatch, target, function_name):
    """Spy on a function and return a list that accumulates its return values."""
    original = getattr(target, function_name)
    results = []

    def record_result(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(target, function_name, record_result)
    return results
