"""Compact a raw dataset's small, uneven files into a few evenly sized files per load date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import ceil_div
from tillhouse.operators.joins import lookup
from tillhouse.operators.placement import materialize, shuffle_partitions
from tillhouse.sources.filesystem import Journal, Location
from tillhouse.sources.raw_layer import LOAD_DATE_COLUMNS, read_raw, write_raw
from tillhouse.sources.scratch import unique_name

MAX_FILES = 4
ROWS_PER_FILE = 250_000

_SWAPPED_MARKER = "swapped"


def compact_raw_layer(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    max_files: int = MAX_FILES,
    rows_per_file: int = ROWS_PER_FILE,
    first: date | None = None,
    last: date | None = None,
) -> str:
    """Compact each load date from ``first`` through ``last`` to one file per ``rows_per_file`` rows, up to ``max_files``.

    New files are staged, validated against the original row counts and then swapped in one partition at a time,
    which requires a file system with atomic renames. If a run is interrupted during the swap, the next call
    completes that swap first. Nothing else may access those partitions until then.

    The replaced files are kept for retention cleanup. Returns their directory, which readers ignore.
    """
    if max_files < 1:
        raise ValueError(f"max_files must be at least 1, not {max_files}")
    live = Location(spark, path)
    workspace = live / "_compaction"
    # The journal records a run once its row counts are validated, and a marker once its swap completes.
    journal = Journal(spark, f"{workspace.path}/journal")
    entries = journal.notes()
    if entries and entries[-1] != _SWAPPED_MARKER:
        _swap_partitions(workspace / entries[-1], live, journal)
    run_id = unique_name("run")
    _write_compacted(
        read_raw(spark, path, schema, first, last),
        f"{workspace.path}/{run_id}/fresh",
        max_files,
        rows_per_file,
    )
    journal.record(run_id)
    return _swap_partitions(workspace / run_id, live, journal)


def describe_files(rows: DataFrame) -> DataFrame:
    """Return the row count, file count and maximum rows per file for each load date of a directly read raw dataset."""
    file_row_counts = rows.groupBy(*LOAD_DATE_COLUMNS, "_metadata.file_name").count()
    return file_row_counts.groupBy(*LOAD_DATE_COLUMNS).agg(
        F.sum("count").alias("row_count"),
        F.count("*").cast("int").alias("file_count"),
        F.max("count").alias("largest_file_rows"),
    )


def _write_compacted(
    rows: DataFrame, target: str, max_files: int, rows_per_file: int
) -> None:
    spark = rows.sparkSession
    source_counts = materialize(rows.groupBy(*LOAD_DATE_COLUMNS).count())
    num_files = F.least(ceil_div(F.col("count"), rows_per_file), F.lit(max_files))
    # Distribute rows round-robin by their index in the source file. Unlike hashing their values, this
    # spreads duplicate rows, and unlike a random number, it is deterministic across task retries.
    position = F.col("_metadata.row_index") + F.hash("_metadata.file_name")
    with_file_counts = lookup(
        rows.withColumn("_position", position),
        source_counts.select(*LOAD_DATE_COLUMNS, num_files.alias("_files")),
        LOAD_DATE_COLUMNS,
    )
    # Consecutive partition IDs prevent two files of the same date from being merged into one.
    num_partitions = max(max_files, shuffle_partitions(spark))
    partition_id = F.pmod(
        F.hash(*LOAD_DATE_COLUMNS) + F.pmod("_position", "_files"),
        F.lit(num_partitions),
    ).cast("int")
    repartitioned = with_file_counts.repartitionById(
        num_partitions, partition_id
    ).select(*rows.columns)
    write_raw(repartitioned, target)

    target_counts = (
        spark.read.schema(rows.schema)
        .parquet(target)
        .groupBy(*LOAD_DATE_COLUMNS)
        .count()
    )
    mismatches = (
        source_counts.union(target_counts)
        .groupBy(*source_counts.columns)
        .agg(F.count("*").alias("sides"))
        .filter("sides < 2")
    )
    if not mismatches.isEmpty():
        raise RuntimeError(
            f"the files in {target} do not hold as many rows as those they should replace"
        )


def _swap_partitions(run: Location, live: Location, journal: Journal) -> str:
    staging, backup = run / "fresh", run / "replaced"
    for partition in _list_date_partitions(staging):
        if not (backup / partition).exists():
            (live / partition).move_to(backup / partition)
        (staging / partition).move_to(live / partition)
    journal.record(_SWAPPED_MARKER)
    return backup.path


def _list_date_partitions(root: Location) -> list[str]:
    """Return the relative paths of the load date partitions under ``root``."""
    paths = ["."]
    for column in LOAD_DATE_COLUMNS:
        paths = [
            f"{parent}/{name}"
            for parent in paths
            for name in (root / parent).names()
            if name.startswith(f"{column}=")
        ]
    return paths
