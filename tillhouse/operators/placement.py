"""Partitioning, persistence and job scheduling helpers. None of them modify the data."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import accumulate, pairwise
from weakref import WeakKeyDictionary

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.filesystem import TemporaryFolder
from tillhouse.sources.scratch import (
    is_local_mode,
    scratch_root,
    create_temporary_folder,
)

# Number of narrow rows a task can group or sort in a few hundred megabytes of memory.
ROWS_PER_TASK = 1_000_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_temp_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, defaulting to the number of cores in local mode."""
    if is_local_mode(spark):
        return int(
            spark.conf.get(
                _SHUFFLE_PARTITIONS_KEY, str(spark.sparkContext.defaultParallelism)
            )
        )
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def rebalance(df: DataFrame, partitions: int = 4) -> DataFrame:
    """Distribute rows evenly using round-robin partitioning."""
    if partitions < 1:
        raise ValueError(f"partitions must be at least 1, not {partitions}")
    return df.repartition(partitions)


def deal_by(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Hash-partition by ``keys`` into enough partitions to process ``rows`` rows in bounded memory.

    Adaptive query execution sizes partitions by compressed bytes, which are a poor proxy for in-memory size.
    """
    spark = df.sparkSession
    min_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return df.repartition(max(math.ceil(rows / ROWS_PER_TASK), min_partitions), *keys)


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``df`` on the executors for the duration of a ``with`` block. Lost blocks are recomputed."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def materialize(df: DataFrame, **write_options: str | int) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared scratch folder and read it back.

    The table survives executor loss, supports column pruning, and gives Spark an accurate size for
    broadcast decisions. It is deleted by :func:`release` or when the application ends.
    """
    spark = df.sparkSession
    folder = create_temporary_folder(spark)
    df.write.options(**write_options).parquet(f"{folder.path}/rows")
    table = spark.read.schema(df.schema).parquet(f"{folder.path}/rows")
    _temp_folders[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if table in _temp_folders:
            _temp_folders.pop(table).remove()


@contextmanager
def in_even_runs(df: DataFrame, partitions: int) -> Iterator[DataFrame]:
    """Yield ``df`` in a few equal-sized partitions, without a shuffle, for the duration of a ``with`` block.

    The rows are materialized at full parallelism, and each partition then reads one contiguous range. Stored in
    columnar format and in their original order, they take a fraction of the bytes of a shuffle. Each range scans its
    first and last file in full, so file size is capped, even when one task writes all rows, as with a gzipped source.
    """
    materialized = materialize(df, compression="zstd", maxRecordsPerFile=ROWS_PER_TASK)
    try:
        file_name = F.col("_metadata.file_name")
        row_index = F.col("_metadata.row_index")
        row_counts = dict(sorted(materialized.groupBy(file_name).count().collect()))
        *offsets, total_rows = accumulate(row_counts.values(), initial=0)
        file_offsets = dict(zip(row_counts, offsets, strict=True))
        reader = df.sparkSession.read.schema(df.schema)
        # Spark would collapse a union of single-partition inputs into one partition. An empty scan prevents that.
        result_df = reader.parquet()
        for start, end in pairwise(
            sorted({total_rows * i // partitions for i in range(partitions + 1)})
        ):
            files = [
                name
                for name, offset in file_offsets.items()
                if start - row_counts[name] < offset < end
            ]
            before_range = (file_name == files[0]) & (
                row_index < start - file_offsets[files[0]]
            )
            after_range = (file_name == files[-1]) & (
                row_index >= end - file_offsets[files[-1]]
            )
            range_df = reader.parquet(
                *(f"{_temp_folders[materialized].path}/rows/{name}" for name in files)
            )
            result_df = result_df.union(
                range_df.filter(~before_range & ~after_range).coalesce(1)
            )
        # Spark does not treat literals added to a bare union as constants, so a partitioned write would sort by them.
        yield result_df.coalesce(partitions)
    finally:
        release(materialized)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint, which has less startup cost than a table and keeps the partitions.

    It also preserves Spark's size estimate. An iterative self-join squares that estimate on every iteration
    until query planning stalls, so such loops must use :func:`materialize`.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_root(df.sparkSession))
    return df.checkpoint()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> None:
    """Run independent jobs concurrently, so that small jobs can use the cores a large one leaves idle.

    Waits for all jobs to finish, then raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for future in futures:
        future.result()
