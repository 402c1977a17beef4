"""Tests for parsing and validating source files. The malformed lines are synthetic test data."""

import json
from collections import defaultdict

import pytest

from tests.support import assert_rows_equal, create_df, read_rows
from tillhouse.deliveries.delimited import validate_source_files
from tillhouse.deliveries.json_lines import infer_json_schema, parse_registry_lines
from tillhouse.deliveries.lines import read_lines
from tillhouse.sources.tables import SCHEMAS

VALID_JSON_LINES = [
    '{"whole": 1, "fraction": 1, "wide": 9223372036854775808, "power": 1e2, "point": 1.0, "huge": 1e999, "zero": -0}',
    '{"fraction": 2.5, "mixed": {"hidden": 1}, "flag": true, "nothing": null, "Whole": "12", "text": "{}"}',
    '\t{"mixed": [1], "flag": null, "none": [], "grid": [[1], [2.5, null]], "rows": [{"a": {"b": false}}, {}]}\r',
    '{"": {"": 1}, "quo\\"te": ["a\\\\", "b\\": 1"], "\\u00e9": {}}',
    '{"twice": "a", "twice": "b"}',
    "{}",
]
INVALID_JSON_LINES = [
    *(
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        "{a: 1}",
        '{"a": 1} x',
        '{"a": 1}{}',
        '{"a": 1},{}',
        '{"a": 1} //',
    ),
    *(
        '{"a": "\t"}',
        '{"a": "\\x"}',
        '{"a": [1}',
        '{"a": +1}',
        '\N{ZERO WIDTH NO-BREAK SPACE}{"a": 1}',
        "[{}]",
        "1",
    ),
]


def create_source_lines_df(spark, lines, source_name="registry", file_name="file"):
    return create_df(
        spark,
        [
            (source_name, file_name, *numbered_line)
            for numbered_line in enumerate(lines, 1)
        ],
        SCHEMAS["source_lines"],
    )


def parse_json_objects(lines):
    def reject_constant(constant):
        raise ValueError(constant)

    for line in lines:
        try:
            value = json.loads(line, parse_constant=reject_constant)
        except ValueError:
            continue
        if isinstance(value, dict):
            yield value


def infer_path_types(values, path=None):
    """Yield ``(path, inferred type)`` for the given values, then recursively for their nested paths."""
    type_names = {
        dict: "struct",
        list: "array",
        bool: "boolean",
        int: "bigint",
        float: "double",
        str: "string",
    }
    values = [value for value in values if value is not None]
    dtypes = {
        (
            "double"
            if type(v) is int and not -(2**63) <= v < 2**63
            else type_names[type(v)]
        )
        for v in values
    }
    dtype = (
        min(dtypes)
        if len(dtypes) == 1
        else "double" if dtypes == {"bigint", "double"} else "string"
    )
    yield path, dtype
    children = defaultdict(list)
    for value in values:
        if dtype == "struct":
            for name, field_value in value.items():
                children[name if path is None else f"{path}.{name}"].append(field_value)
        elif dtype == "array" and value:
            children[f"{path}[]"] += value
    for child_path, child_values in children.items():
        yield from infer_path_types(child_values, child_path)


def test_line_is_corrupt_unless_it_is_exactly_one_strict_json_object(spark):
    parsed_df = parse_registry_lines(
        create_source_lines_df(spark, VALID_JSON_LINES + INVALID_JSON_LINES)
    ).select("line_no", "corrupt")
    assert_rows_equal(
        parsed_df,
        enumerate(
            [False] * len(VALID_JSON_LINES) + [True] * len(INVALID_JSON_LINES), 1
        ),
    )


@pytest.mark.parametrize(
    "mismatch", ['"fields": 7', '"fields": {"geolocation": "here"}', '"recordid": [1]']
)
def test_field_type_mismatch_does_not_mark_row_corrupt(spark, mismatch):
    assert_rows_equal(
        parse_registry_lines(create_source_lines_df(spark, [f"{{{mismatch}}}"])).select(
            "corrupt"
        ),
        [(False,)],
    )


def test_inferred_schema_matches_brute_force(spark, awkward_dir):
    registry_lines = [
        row["line_text"]
        for row in read_rows(awkward_dir, "source_lines")
        if row["source_name"] == "registry"
    ]
    lines = VALID_JSON_LINES + INVALID_JSON_LINES + registry_lines
    _, *expected = infer_path_types(parse_json_objects(lines))
    assert_rows_equal(infer_json_schema(create_source_lines_df(spark, lines)), expected)


def test_validation_parses_valid_lines_and_quarantines_invalid_lines_unchanged(
    spark, tmp_path
):
    products_df = create_source_lines_df(
        spark,
        ["productno,ProductName", '007,"a, b"', '1,"open', "", "2,a,b", "3,"],
        "products",
    )
    countries_df = create_source_lines_df(
        spark, ["CountryID,CountryName", "1,a"], "countries"
    )
    report_df = validate_source_files(products_df.union(countries_df), str(tmp_path))
    assert_rows_equal(
        report_df.drop("file_name"),
        [("products", True, 2, 2, 1, 3), ("countries", False, 0, 1, 0, 2)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/good/products").drop("file_name"),
        [(2, "007", "a, b"), (6, "3", None)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("file_name"),
        [
            ("products", 3, '1,"open', "bad_quoting"),
            ("products", 5, "2,a,b", "wrong_field_count"),
            ("countries", 2, "1,a", "unexpected_header"),
        ],
    )


def test_line_numbers_follow_file_order_across_partitions(spark, tmp_path, settings):
    lines = ["header", "", *(f"line {i}" for i in range(500, 0, -1))]
    (tmp_path / "products").mkdir()
    (tmp_path / "products/a b+c.csv").write_text("\r\n".join(lines))
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    assert_rows_equal(
        read_lines(spark, str(tmp_path)),
        create_source_lines_df(spark, lines, "products", "a b+c.csv").collect(),
    )
