"""Row-level cleaning rules: required fields, lenient casts, positive values and deduplication by key."""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import parse_double, parse_int
from tillhouse.operators.reshaping import with_columns_once

_NUMBER_PARSERS = {"int": parse_int, "double": parse_double}


def require_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null or NaN."""
    # ``dropna`` alone gives the same result, but only a plain null check gets predicate pushdown.
    return df.filter(reduce(operator.and_, map(F.isnotnull, columns))).dropna(
        subset=list(columns)
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns in place. Unparseable values become null, and ``int`` truncates fractions."""

    def safe_cast(name: str, type_name: str) -> Column:
        parse = _NUMBER_PARSERS.get(type_name)
        return parse(F.col(name)) if parse else F.col(name).try_cast(type_name)

    return with_columns_once(
        df, {name: safe_cast(name, type_name) for name, type_name in types.items()}
    )


def filter_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all ``columns`` are finite and positive. In Spark, ``> 0`` alone would accept NaN."""
    return df.filter(
        reduce(
            operator.and_,
            ((F.col(name) > 0) & (F.col(name) < math.inf) for name in columns),
        )
    )


def first_row(columns: Sequence[str], prefer: Sequence[Column] = ()) -> Column:
    """Aggregate to the first row's ``columns``, ordering by ``prefer``, then ``columns`` (ascending, nulls last)."""
    sort_keys = [
        part
        for value in (*prefer, *map(F.col, columns))
        for part in (value.isNull(), value)
    ]
    return F.min_by(F.struct(*columns), F.struct(*sort_keys))


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts first by the other columns regardless of input order.

    Uses an aggregate rather than a window, so each task shuffles one row per key however often the key repeats.
    """
    value_columns = [name for name in df.columns if name not in keys]
    if not value_columns:
        return df.distinct()
    deduped = df.groupBy(*keys).agg(first_row(value_columns).alias("_kept"))
    return deduped.select(
        *(
            name if name in keys else F.col("_kept")[name].alias(name)
            for name in df.columns
        )
    )
