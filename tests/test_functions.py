import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import create_df
from tillhouse.functions import dates, geo, numbers, text


def evaluate(spark, function, types, inputs):
    """Evaluate a column function on each input. Inputs are tuples when multiple types are given."""
    columns = [f"c{index}" for index in range(len(types))]
    rows = [value if len(types) > 1 else (value,) for value in inputs]
    df = create_df(
        spark,
        rows,
        ", ".join(
            f"{name} {dtype}" for name, dtype in zip(columns, types, strict=True)
        ),
    )
    return [row[0] for row in df.select(function(*map(F.col, columns))).collect()]


def assert_function_outputs(spark, function, types, expected):
    assert (
        dict(zip(expected, evaluate(spark, function, types, expected), strict=True))
        == expected
    )


def test_parse_double_accepts_only_finite_decimal_strings(spark):
    valid = {" 2 ": 2.0, "+.5": 0.5, "7.": 7.0, "-1.25E+01": -12.5, "1e-999": 0.0}
    invalid = [
        "",
        " ",
        "n/a",
        "4,50",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "2f",
        "\t2",
        "1 2",
        "e",
        "٣",
        None,
    ]
    assert_function_outputs(
        spark, numbers.parse_double, ["string"], valid | dict.fromkeys(invalid)
    )


def test_parse_int_truncates_toward_zero_within_32_bits(spark):
    expected = {
        "3.7": 3,
        "-3.7": -3,
        "0.5": 0,
        "1e2": 100,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
    }
    assert_function_outputs(spark, numbers.parse_int, ["string"], expected)


def test_line_amount_matches_exact_decimal_arithmetic(spark):
    rng = random.Random(1)
    prices = [
        0.00004,
        0.00005,
        1.00005,
        0.1 + 0.2,
        214748.3647,
        214748.3648,
        99999999999999.9,
    ]
    prices += [
        round(rng.uniform(0, 10 ** rng.randint(0, 9)), rng.randint(0, 6))
        for _ in range(2000)
    ]
    lines = [(rng.choice([1, 3, -2, 2**31 - 1]), price) for price in prices]
    expected = [
        units * Decimal(repr(price)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        for units, price in lines
    ]
    assert evaluate(spark, numbers.line_amount, ["int", "double"], lines) == expected


def test_midpoint_and_ratio_return_null_instead_of_raising(spark):
    assert_function_outputs(
        spark, numbers.midpoint, ["double"] * 2, {(3.0, 2.0): 2.5, (None, 1.0): None}
    )
    assert_function_outputs(
        spark, numbers.ratio, ["int"] * 2, {(1, 4): 0.25, (1, 0): None, (None, 1): None}
    )


def test_integer_division_is_exact_beyond_double_precision(spark):
    assert_function_outputs(
        spark,
        lambda n: numbers.ceil_div(n, 10),
        ["bigint"],
        {0: 0, 10: 1, 11: 2, 10**18 + 1: 10**17 + 1},
    )


def test_parse_sale_date_rejects_invalid_dates_and_surrounding_characters(spark):
    valid = {
        "1/5/2023": date(2023, 1, 5),
        "01/05/2023": date(2023, 1, 5),
        "2/29/2020": date(2020, 2, 29),
    }
    invalid = [
        "2/29/2023",
        "13/1/2023",
        "1/5/23",
        " 1/5/2023",
        "1/5/2023\n",
        "1/5/2023 14:05",
        "2023-01-05",
        None,
    ]
    assert_function_outputs(
        spark, dates.parse_sale_date, ["string"], valid | dict.fromkeys(invalid)
    )


def test_parse_sale_date_accepts_custom_format(spark):
    expected = {"5.1.2023": date(2023, 1, 5), "1/5/2023": None}
    assert_function_outputs(
        spark, lambda day: dates.parse_sale_date(day, "d.M.yyyy"), ["string"], expected
    )


def test_date_arithmetic_handles_year_boundary(spark):
    sunday = date(2023, 1, 1)
    monday = date(2023, 1, 2)
    assert_function_outputs(
        spark, dates.week_start, ["date"], {sunday: date(2022, 12, 26), monday: monday}
    )
    assert_function_outputs(
        spark,
        dates.months_apart,
        ["date"] * 2,
        {(date(2022, 12, 31), sunday): 1, (sunday, monday): 0},
    )
    with pytest.raises(ValueError, match="week"):
        dates.date_part(F.current_date(), "week")


def test_display_name_and_composite_id_propagate_nulls(spark):
    assert_function_outputs(
        spark,
        text.display_name,
        ["string"] * 2,
        {("Last", " "): "Last,  ", ("Last", None): None},
    )
    assert_function_outputs(
        spark,
        text.composite_id,
        ["string"] * 3,
        {("a", "", "07"): "a__07", (None, "b", "c"): None},
    )


def test_split_token_returns_null_for_missing_token(spark):
    expected = {"1 - a - b": "a", "1 - ": "", "plain": None, None: None}
    assert_function_outputs(
        spark, lambda value: text.split_token(value, " - ", 1), ["string"], expected
    )


def test_parse_csv_fields_rejects_malformed_quoting(spark):
    well_formed = {"a;;b ": ["a", "", "b "], '"a;""b""";': ['a;"b"', ""], "": [""]}
    malformed = ['"open', 'a"b', '"a"b', ' "a"']
    assert_function_outputs(
        spark,
        lambda line: text.parse_csv_fields(line, ";"),
        ["string"],
        well_formed | dict.fromkeys(malformed),
    )


def test_text_functions_count_code_points_and_lowercase_only_ascii(spark):
    assert_function_outputs(
        spark,
        text.trigrams,
        ["string"],
        {"aaaa": ["aaa"], "😀b\nd": ["😀b\n", "b\nd"], "ab": []},
    )
    assert_function_outputs(spark, text.ascii_lower, ["string"], {"ÉIA": "Éia"})


def test_great_circle_distance_handles_date_line_and_pole(spark):
    endpoints = [(179.5, 0.0, -179.5, 0.0), (0.0, 89.5, 180.0, 89.5)]
    one_degree = pytest.approx(geo.EARTH_RADIUS * math.pi / 180)
    assert (
        evaluate(spark, geo.great_circle_distance, ["double"] * 4, endpoints)
        == [one_degree] * 2
    )
