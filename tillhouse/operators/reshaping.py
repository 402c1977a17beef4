"""Helpers to select, rename, flatten and union DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def select_as(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and alias columns from a mapping of output name to input name. An input may be reused."""
    return df.select(
        *(F.col(source).alias(name) for name, source in column_mapping.items())
    )


def conform_columns(
    df: DataFrame,
    rename: Mapping[str, str],
    drop: Sequence[str] = (),
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Conform a source to a shared schema. Missing columns in ``rename`` or ``drop`` are ignored.

    A constant is a Python value or a column, such as ``lit(None).cast("string")`` for a placeholder.
    """
    literals = {name: F.lit(value) for name, value in (constants or {}).items()}
    return df.drop(*drop).withColumnsRenamed(dict(rename)).withColumns(literals)


def flatten_fields(
    df: DataFrame, paths: Mapping[str, str], drop: Sequence[str] = ()
) -> DataFrame:
    """Flatten nested fields from a mapping of column name to dotted path, then remove the ``drop`` columns."""
    return df.withColumns({name: F.col(path) for name, path in paths.items()}).drop(
        *drop
    )


def union_by_name(*dfs: DataFrame, fill_missing: bool = False) -> DataFrame:
    """Union by column name, keeping duplicates. Missing columns raise an error, or are null with ``fill_missing``."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union by column position, keeping duplicates and the first DataFrame's column names."""
    return reduce(lambda acc, df: acc.union(df), dfs)


def explode_both_directions(left: str, right: str) -> Column:
    """Return a generator that emits a column pair in both orders. Name its two outputs with ``alias``."""
    pairs = (
        F.struct(F.col(a).alias("first"), F.col(b).alias("second"))
        for a, b in ((left, right), (right, left))
    )
    return F.inline(F.array(*pairs))


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate expensive expressions only once.

    Spark inlines a column's expression into every filter on that column. It does not do so through a
    generator, so the values are unpacked from a single-element array. Other filters are still pushed down.
    """
    values = F.struct(*(value.alias(f"_new_{name}") for name, value in columns.items()))
    names = dict.fromkeys([*df.columns, *columns])
    return df.select("*", F.inline(F.array(values))).select(
        *(
            F.col(f"_new_{name}").alias(name) if name in columns else name
            for name in names
        )
    )


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast exact decimal columns to double, as the last step before a result is output."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
