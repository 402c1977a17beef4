"""Versioned catalog tables with exactly-once batch writes whose cost does not grow with the number of batches.

Each write goes to a new ``version`` partition, which becomes visible only once committed to the table's journal.
Readers therefore never see a partial batch, failed writes are safe to retry, and batch IDs that are already
committed are skipped. Each table supports one writer at a time.

Compaction is tiered: every 8th version compacts the previous 7, every 64th the previous 63, and so on. This keeps
a table of any age to a few dozen live versions, and each row is rewritten only a few times. Rows are bucketed by
key hash, so joining a batch to the stored rows shuffles only the batch.
"""

import json
import math
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.joins import HotKeys
from tillhouse.operators.placement import ROWS_PER_TASK, cached, shuffle_partitions
from tillhouse.sources.catalog import CatalogDatabase
from tillhouse.sources.filesystem import Journal

# Compaction interval, in versions. Existing tables depend on this value.
FOLD_EVERY = 8

# For tables with one row per country and calendar period, which stay small regardless of sales volume.
SMALL_BUCKET_COUNT = 2

# Data skipping uses at most this many locator ranges per batch, at a resolution of about 0.1% of the locator value.
_MAX_RANGES = 32
_BINS_PER_LOG_UNIT = 1000


class Version(NamedTuple):
    """A table version: a batch's sequence number, its ID and the partition it was written to."""

    number: int
    batch_id: str
    partition: str

    @property
    def first_number(self) -> int:
        """The sequence number of the earliest batch included in this version."""
        span = 1
        while self.number and self.number % (span * FOLD_EVERY) == 0:
            span *= FOLD_EVERY
        return 0 if span == self.number > 1 else self.number - span + 1


class VersionedTable:
    """A versioned table, created if missing. With ``keys``, it defaults to one bucket per shuffle partition.

    ``locator`` is an integer expression over the keys that tends to increase over time, such as an order's
    sequence number. Files are sorted by it, so lookups can skip data outside a batch's locator ranges.
    """

    def __init__(
        self,
        database: CatalogDatabase,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        buckets: int | None = None,
        locator: Column | None = None,
    ):
        self.keys = list(keys)
        self._locator = locator
        self._spark = database.spark
        self._name = database.qualified(name)
        self._fields = StructType.fromDDL(schema).fields
        layout = "USING parquet PARTITIONED BY (version)"
        if keys:
            buckets = buckets or shuffle_partitions(self._spark)
            layout += f" CLUSTERED BY (key_hash) SORTED BY (locator, {keys[0]}) INTO {buckets} BUCKETS"
        database.create()
        columns = f"{schema}, key_hash bigint, locator bigint, batch_no bigint, version string"
        self._spark.sql(f"CREATE TABLE IF NOT EXISTS {self._name} ({columns}) {layout}")
        metadata = json.loads(
            self._spark.sql(f"DESCRIBE EXTENDED {self._name} AS JSON").first()[0]
        )
        self.folder: str = metadata["location"]
        self._buckets: int | None = metadata.get("num_buckets")
        self._journal = Journal(self._spark, f"{self.folder}/_batches")

    def read(self) -> DataFrame:
        return self._plain(self._current(self._stored(self.live_versions())))

    def live_versions(self) -> list[Version]:
        """Return the versions in the current snapshot, oldest first. Retention may drop all other partitions."""
        return _live(_read_versions(self._journal))

    def has_taken(self, batch_id: str) -> bool:
        return self._number_of(batch_id, _read_versions(self._journal)) is not None

    def _take(
        self,
        batch_id: str,
        build_batch: Callable[[DataFrame], DataFrame],
        in_buckets: bool = False,
    ) -> tuple[DataFrame, int]:
        """Write a batch idempotently. ``build_batch`` receives the stored rows and returns the hashed rows to write.

        Set ``in_buckets`` to avoid another shuffle when each partition already holds at most one bucket.
        Returns the stored rows after the write and the batch's sequence number. The journal is listed only once.
        """
        versions = _read_versions(self._journal)
        batch_no = self._number_of(batch_id, versions)
        if batch_no is None:
            batch_no = versions[-1].number + 1 if versions else 0
            new_version = Version(
                batch_no, batch_id, f"{batch_no:010d}-{uuid.uuid4().hex}"
            )
            batch_df = build_batch(self._stored(versions)).withColumn(
                "batch_no", F.lit(batch_no)
            )
            self._commit(new_version, batch_df, versions, in_buckets)
            versions.append(new_version)
        return self._stored(versions), batch_no

    def _commit(
        self, new: Version, rows: DataFrame, versions: list[Version], in_buckets: bool
    ) -> None:
        versions_to_compact = [
            version for version in versions if version.number >= new.first_number
        ]
        if versions_to_compact:
            rows = self._stored(versions_to_compact).unionByName(rows)
        if self._buckets and (versions_to_compact or not in_buckets):
            rows = rows.repartition(self._buckets, "key_hash")
        if versions_to_compact:
            rows = self._current(rows)
        rows.withColumn("version", F.lit(new.partition)).write.insertInto(self._name)
        self._journal.record(_format_journal_entry(new), new.number)
        for version in versions_to_compact:
            self._journal.shelve(
                version.number, _format_journal_entry(version), version.batch_id
            )

    def _number_of(self, batch_id: str, versions: list[Version]) -> int | None:
        committed_versions = (*versions, *_read_versions(self._journal.shelf(batch_id)))
        return next(
            (
                version.number
                for version in committed_versions
                if version.batch_id == batch_id
            ),
            None,
        )

    def _current(self, stored_df: DataFrame) -> DataFrame:
        """Return the stored rows that have not been superseded by a later batch."""
        return stored_df

    def _stored(self, versions: list[Version]) -> DataFrame:
        partitions = [version.partition for version in _live(versions)]
        return (
            self._spark.table(self._name)
            .filter(F.col("version").isin(partitions))
            .drop("version")
        )

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self._fields)
        )

    def _key_hash(self) -> Column:
        return F.xxhash64(F.struct(*self.keys))

    def _hashed(self, rows: DataFrame) -> DataFrame:
        locator = F.lit(self._locator).cast("bigint")
        return self._typed(rows).withColumns(
            {"key_hash": self._key_hash(), "locator": locator}
        )

    def _near(self, hashed_df: DataFrame) -> Column:
        """Build a data-skipping predicate that keeps every stored row whose key appears in ``hashed_df``."""
        if self._locator is None:
            return F.lit(True)
        locator = F.col("locator")
        # Log-scale binning bounds the number of groups.
        log_bin = F.floor(
            F.signum(locator)
            * F.log1p(F.abs(locator.cast("double")))
            * _BINS_PER_LOG_UNIT
        )
        bounds_df = (
            hashed_df.filter(locator.isNotNull())
            .groupBy(log_bin)
            .agg(F.min(locator), F.max(locator))
        )
        ranges = _coalesce_ranges(
            sorted((low, high) for _, low, high in bounds_df.collect())
        )
        return reduce(
            or_, (locator.between(low, high) for low, high in ranges), locator.isNull()
        )

    def _join_on_keys(
        self, hashed_df: DataFrame, other_df: DataFrame, how: str
    ) -> DataFrame:
        """Perform a null-safe semi or anti join on the key columns."""
        other_df = other_df.select(
            F.col("key_hash").alias("other_hash"),
            F.struct(*self.keys).alias("other_keys"),
        )
        # Use BETWEEN because an equality condition would make Spark shuffle both sides by the key columns.
        keys_match = F.struct(*self.keys).between(
            F.col("other_keys"), F.col("other_keys")
        )
        return hashed_df.join(
            other_df, (F.col("key_hash") == F.col("other_hash")) & keys_match, how
        )

    @staticmethod
    def _plain(stored_df: DataFrame) -> DataFrame:
        return stored_df.drop("key_hash", "locator", "batch_no")


class AppendTable(VersionedTable):
    """An append-only table. Writes are idempotent: replaying a batch returns the same rows."""

    def append(self, batch_id: str, rows: DataFrame) -> DataFrame:
        """Append a batch and return its rows as stored."""
        stored_df, batch_no = self._take(batch_id, lambda _: self._hashed(rows))
        return self._plain(stored_df.filter(F.col("batch_no") == batch_no))

    def append_new(self, batch_id: str, rows: DataFrame) -> DataFrame:
        """Append and return the rows whose keys are not already in the table."""

        def select_new_rows(existing_df: DataFrame) -> DataFrame:
            candidates_df = existing_df.filter(self._near(batch_df))
            return self._join_on_keys(
                *self._side_by_side(batch_df, batch_df.count(), candidates_df),
                "left_anti",
            )

        with cached(self._hashed(rows)) as batch_df:
            stored_df, batch_no = self._take(batch_id, select_new_rows, in_buckets=True)
        return self._plain(stored_df.filter(F.col("batch_no") == batch_no))

    def append_least(self, batch_id: str, rows: DataFrame) -> None:
        """Append one row per new key, keeping the first when sorted by non-key columns (ascending, nulls last).

        Intended for batches with mostly unique keys, where map-side aggregation would not help. Rows are shuffled
        once, directly into their buckets, and one sort serves both the deduplication and the anti join. Only hot
        keys are deduplicated beforehand, so that their duplicates do not overload a single task.
        """
        sort_order = [
            F.asc_nulls_last(field.name)
            for field in self._fields
            if field.name not in self.keys
        ] or self.keys

        def deduplicate(df: DataFrame, *keys: str) -> DataFrame:
            row_number = F.row_number().over(
                Window.partitionBy(*keys).orderBy(*sort_order)
            )
            return (
                df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
            )

        def select_new_rows(existing_df: DataFrame) -> DataFrame:
            typed_df = self._typed(rows)
            is_hot_key = HotKeys(lambda: typed_df, self.keys).holds(self.keys)
            reduced_df = typed_df.filter(~is_hot_key).union(
                typed_df.filter(is_hot_key).distinct()
            )
            batch_df, candidates_df = self._side_by_side(
                reduced_df,
                typed_df.count(),
                existing_df.filter(self._near(self._hashed(rows))),
            )
            return self._join_on_keys(
                deduplicate(batch_df, "key_hash", *self.keys),
                candidates_df.hint("merge"),
                "left_anti",
            )

        self._take(batch_id, select_new_rows, in_buckets=True)

    def append_to_earlier(
        self, batch_id: str, rows: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Append a batch and return its rows as stored, plus the rows from earlier batches with matching keys."""
        stored_df, batch_no = self._take(batch_id, lambda _: self._hashed(rows))
        batch_df = stored_df.filter(F.col("batch_no") == batch_no)
        previous_df = stored_df.filter(
            (F.col("batch_no") < batch_no) & self._near(batch_df)
        )
        return self._plain(batch_df), self._plain(
            self._join_on_keys(previous_df, batch_df, "left_semi")
        )

    def read_before(self, batch_id: str) -> DataFrame:
        """Return the rows of all batches committed before ``batch_id``."""
        versions = _read_versions(self._journal)
        return self._plain(
            self._stored(versions).filter(
                F.col("batch_no") < self._number_of(batch_id, versions)
            )
        )

    def _side_by_side(
        self, rows: DataFrame, size: int, candidates_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Co-partition a batch of ``size`` rows and the stored rows in ``candidates_df`` by key hash.

        If the batch has more rows per bucket than a task can sort in memory, each bucket is split across several
        tasks. This also shuffles the stored rows, which is cheaper than spilling both sides.
        """

        def repartition_by_key_hash(df: DataFrame, num_partitions: int) -> DataFrame:
            # Hashes do not compress, so they are added after the shuffle.
            return self._hashed(df.repartition(num_partitions, self._key_hash()))

        num_partitions, row_capacity = self._buckets, self._buckets * ROWS_PER_TASK
        if size > row_capacity:
            num_partitions *= math.ceil((size + candidates_df.count()) / row_capacity)
            candidates_df = repartition_by_key_hash(candidates_df, num_partitions)
        return repartition_by_key_hash(rows, num_partitions), candidates_df


class KeyedTable(VersionedTable):
    """An upsert table in which each batch replaces all rows for the keys it contains. Key matching is null-safe.

    Uses merge-on-read: a batch writes only its own keys, and readers resolve each key to its latest batch.
    """

    def upsert(self, batch_id: str, rows: DataFrame) -> None:
        """Insert ``rows``, replacing any existing rows with the same keys."""
        self.revise(batch_id, lambda _: rows)

    def revise(
        self, batch_id: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the whole table and upsert the result."""
        self._take(
            batch_id,
            lambda stored_df: self._hashed(
                transform(self._plain(self._current(stored_df)))
            ),
        )

    def merge(
        self, batch_id: str, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Merge ``rows`` into the table by key and return the current rows changed by this or any later batch.

        ``combine`` reduces each key's rows to those that should be stored. It is applied to the batch and then
        to the union of that result and the matching stored rows, so it must be associative.
        """

        def merge_with_existing(stored_df: DataFrame) -> DataFrame:
            current_df = self._current(
                self._join_on_keys(
                    stored_df.filter(self._near(changes_df)), changes_df, "left_semi"
                )
            )
            return self._hashed(
                combine(self._plain(changes_df).unionByName(self._plain(current_df)))
            )

        with cached(self._hashed(combine(rows))) as changes_df:
            stored_df, batch_no = self._take(batch_id, merge_with_existing)
        return self._plain(
            self._current(stored_df.filter(F.col("batch_no") >= batch_no))
        )

    def _current(self, stored_df: DataFrame) -> DataFrame:
        latest_batch_no = F.max("batch_no").over(
            Window.partitionBy("key_hash", *self.keys)
        )
        return (
            stored_df.withColumn("newest", latest_batch_no)
            .filter("batch_no = newest")
            .drop("newest")
        )


def _format_journal_entry(version: Version) -> str:
    return f"{version.batch_id} {version.partition}"


def _read_versions(journal: Journal) -> list[Version]:
    return [
        Version(batch_no, *entry.rsplit(" ", 1))
        for batch_no, entry in journal.numbered_notes().items()
    ]


def _live(versions: list[Version]) -> list[Version]:
    """Exclude versions compacted into a later one. An interrupted commit may have left them unarchived."""
    return [
        old
        for old in versions
        if not any(new.first_number <= old.number < new.number for new in versions)
    ]


def _coalesce_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most ``_MAX_RANGES`` ranges, preserving the widest gaps."""
    if not ranges:
        return []
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    boundaries = [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(ranges)]
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(boundaries)
    ]
