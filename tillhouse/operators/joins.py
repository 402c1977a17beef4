"""Skew-resistant joins for data in which one key accounts for a large share of the rows."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillhouse.operators.placement import shuffle_partitions
from tillhouse.operators.ranking import top_ranked

Lookup = Callable[[DataFrame, DataFrame, str], DataFrame]

# Number of most frequent keys to salt. Any remaining key then has less than 0.5% of the rows.
MAX_HOT_KEYS = 200
_SAMPLED_SHARE = 0.01


class HotKeys:
    """The most frequent values of one or more join keys, computed lazily from a single sample.

    The sample only affects how a join is balanced, never its result. It can therefore come from any table with a
    similar key distribution, such as the raw input before parsing and cleaning. Only the key columns are read.
    """

    def __init__(self, load: Callable[[], DataFrame], *keys: str | Sequence[str]):
        self._load = load
        self._keys = list(map(_as_list, keys))

    def holds(self, key: str | Sequence[str]) -> Column:
        """Return a predicate matching rows that have one of the most frequent values of ``key``."""
        key_index = self._keys.index(_as_list(key))
        return F.xxhash64(*_as_list(key)).isin(
            [row.value for row in self._hottest if row.key == key_index]
        )

    @cached_property
    def _hottest(self) -> list[Row]:
        hashes = F.array(*(F.xxhash64(*key) for key in self._keys))
        sample = (
            self._load().select(hashes.alias("hashes")).sample(_SAMPLED_SHARE, seed=0)
        )
        counts = (
            sample.select(F.posexplode("hashes").alias("key", "value"))
            .groupBy("key", "value")
            .count()
        )
        return top_ranked(
            counts, ["key"], [F.desc("count"), F.col("value")], MAX_HOT_KEYS
        ).collect()


def lookup(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to ``table`` on the shared ``keys`` columns using null-safe equality.

    No join hint is applied: Spark broadcasts a side if it is small enough, and otherwise adaptive query
    execution (AQE) splits skewed partitions across tasks. AQE can only do that when both sides come
    directly from a shuffle used by the join alone. A plain join misses this optimization when a side was
    just grouped by the key, or the result is grouped by it next. A null-safe comparison hashes
    differently from a grouping, so the join always gets its own shuffles.
    """
    aliases = {key: f"_lookup_{key}" for key in _as_list(keys)}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
    unique: bool = False,
) -> DataFrame:
    """Join like :func:`lookup` with hot keys salted, for unaggregated rows that may contain duplicates.

    Duplicates compress so well that AQE, which measures bytes, does not detect their skew. Unless ``table``
    is small enough to broadcast, hot keys are therefore salted across all shuffle partitions and the matching
    rows of ``table`` are replicated for each salt. Hot keys are sampled from ``rows`` unless ``hot`` is given.

    Set ``unique`` if ``table`` has unique keys, as a dimension does, and so partitions evenly. This uses a shuffle
    hash join: each task holds its partition of ``table`` and streams ``rows`` instead of buffering and sorting them.
    """
    if _is_broadcastable(table):
        return lookup(rows, table, keys, how)
    is_hot = (hot or HotKeys(lambda: rows, keys)).holds(keys)
    num_salts = F.when(is_hot, shuffle_partitions(rows.sparkSession)).otherwise(1)
    salted = rows.withColumn("_salt", F.pmod(F.spark_partition_id(), num_salts))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    if unique:
        replicated = replicated.hint("shuffle_hash")
    return lookup(salted, replicated, [*_as_list(keys), "_salt"], how).drop("_salt")


def as_of_join(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str], day: str, valid_from: str
) -> DataFrame:
    """Join each row to the latest version of its key with ``valid_from`` on or before the row's ``day``.

    A null ``valid_from`` means no lower bound. Rows with a null day or no matching version get nulls. Both inputs
    must have at most one row per key and date. Instead of pairing every row with every version, the inputs are
    unioned into one timeline per key, whose size is bounded by the number of dates.
    """
    version_columns = [name for name in versions.columns if name not in keys]
    row_events = rows.select(
        *keys, F.col(day).alias("_day"), F.struct(*rows.columns).alias("_row")
    )
    version_events = versions.select(
        *keys,
        F.col(valid_from).alias("_day"),
        F.struct(*version_columns).alias("_version"),
    )
    timeline = row_events.unionByName(version_events, allowMissingColumns=True)
    versions_first = Window.partitionBy(*keys).orderBy(
        F.asc_nulls_first("_day"), F.col("_version").isNull()
    )
    latest_version = F.last("_version", ignorenulls=True).over(
        versions_first.rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = timeline.withColumn(
        "_version", F.when(F.col("_day").isNotNull(), latest_version)
    )
    return matched.filter(F.col("_row").isNotNull()).select("_row.*", "_version.*")


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _is_broadcastable(table: DataFrame) -> bool:
    """Whether Spark's estimate of the table's size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )
