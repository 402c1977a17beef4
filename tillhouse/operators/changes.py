"""Change detection between two snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each inserted, updated or deleted key with its ``change`` type, new values and ``old_`` values.

    Both tables must have one row per key. Keys and values are compared with null-safe equality.
    """
    value_columns = new.drop(*keys).columns

    def to_structs(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            F.struct(*keys).alias("key"), F.struct(*value_columns).alias(alias)
        )

    before, after = F.col("before"), F.col("after")
    changed = (
        to_structs(old, "before")
        .join(to_structs(new, "after"), "key", "full")
        .filter(~before.eqNullSafe(after))
    )
    change_type = (
        F.when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .otherwise("updated")
    )
    old_values = (before[name].alias(f"old_{name}") for name in value_columns)
    return changed.select("key.*", change_type.alias("change"), "after.*", *old_values)
