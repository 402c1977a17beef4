"""Ingest delimited source files into the raw layer as is, adding the load date."""

import math
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.placement import in_even_runs, rebalance, run_concurrently
from tillhouse.operators.reshaping import union_by_name
from tillhouse.sources.filesystem import Location
from tillhouse.sources.headers import HeaderMappedCsvFiles
from tillhouse.sources.layouts import LAYOUTS
from tillhouse.sources.raw_layer import (
    LOAD_DATE_COLUMNS,
    read_raw,
    stamp_load_date,
    write_raw,
)

FILES_PER_SOURCE = 4

# Skip the shuffle when writing at most this many files, each from more than this many input bytes.
_FILE_LISTING_LIMIT = 64
_LARGE_FILE_BYTES = 32 * 2**20

_REJECT_SCHEMA = "file_name string, outcome string, line_text string"


@dataclass(frozen=True)
class Source:
    """An input CSV file or folder. ``separator`` defaults to the one in the source's layout.

    Repeated header lines are quarantined, unless ``single_header`` declares that each file has only one header.
    """

    name: str
    path: str
    separator: str | None = None
    single_header: bool = False

    def __post_init__(self) -> None:
        if self.name not in LAYOUTS:
            raise ValueError(
                f"unknown source {self.name!r}; expected one of {list(LAYOUTS)}"
            )

    def open(self, spark: SparkSession) -> HeaderMappedCsvFiles:
        layout = LAYOUTS[self.name]
        return HeaderMappedCsvFiles(
            spark, self.path, self.separator or layout.separator, layout.file_schema
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read with warehouse column names, failing on malformed lines. Keys stay strings to keep leading zeros."""
        return self.open(spark).records_or_failure().toDF(*LAYOUTS[self.name].columns)


@dataclass(frozen=True)
class FileCount:
    """Write a fixed number of files per source, regardless of its size. Each file is written by one task."""

    files: int = FILES_PER_SOURCE

    def __post_init__(self) -> None:
        if self.files < 1:
            raise ValueError(f"files must be at least 1, not {self.files}")

    def files_for(self, source: Location) -> int:
        return self.files


@dataclass(frozen=True)
class FileSize:
    """Write one file per ``delivered_bytes`` of source input. Compressed input counts at its compressed size."""

    delivered_bytes: int

    def __post_init__(self) -> None:
        if self.delivered_bytes < 1:
            raise ValueError(
                f"delivered_bytes must be at least 1, not {self.delivered_bytes}"
            )

    def files_for(self, source: Location) -> int:
        return max(math.ceil(source.size() / self.delivered_bytes), 1)


FileSizing = FileCount | FileSize


def ingest_sources(
    spark: SparkSession,
    sources: Sequence[Source],
    raw_root: str,
    load_date: date,
    spread: FileSizing = FileCount(),
) -> None:
    """Overwrite ``raw_root/<source>`` with evenly sized files, recording each row's source ``file_name``.

    Each file is parsed using its own header; see :class:`HeaderMappedCsvFiles`. Rejected lines overwrite
    ``raw_root/quarantine/<source>``, so a malformed line or file never fails the job.
    """

    def ingest(source: Source) -> None:
        files = source.open(spark)
        columns = [*LAYOUTS[source.name].columns, "file_name"]
        rows, rejects = files.records(), files.rejects()
        if source.single_header:
            rows = rows.union(files.repeated_headers())
            rejects = rejects.filter("outcome <> 'repeated_header'")
        outputs = {
            f"{raw_root}/{source.name}": _repartition_for_write(
                rows.toDF(*columns), Location(spark, source.path), spread
            ),
            f"{raw_root}/quarantine/{source.name}": nullcontext(rejects),
        }
        run_concurrently(
            spark, [partial(write_output, outputs[path], path) for path in outputs]
        )

    def write_output(output: AbstractContextManager[DataFrame], path: str) -> None:
        with output as rows:
            write_raw(stamp_load_date(rows, load_date), path)

    if len({source.name for source in sources}) < len(sources):
        raise ValueError("each source may be listed only once")
    run_concurrently(spark, [partial(ingest, source) for source in sources])


def read_ingested_lines(
    spark: SparkSession, raw_root: str, sources: Iterable[str] = LAYOUTS
) -> DataFrame:
    """Return all ingested lines with their ``outcome``: source columns if loaded, ``line_text`` if rejected."""
    loaded, rejected = [], []
    for name in sources:
        rows = read_raw(
            spark, f"{raw_root}/{name}", f"file_name string, {LAYOUTS[name].schema}"
        )
        audit_columns = [
            F.lit(name).alias("source_name"),
            "file_name",
            F.lit("loaded").alias("outcome"),
        ]
        loaded.append(rows.select(*audit_columns, *LAYOUTS[name].columns))
        rejected.append(
            read_raw(spark, f"{raw_root}/quarantine/{name}", _REJECT_SCHEMA).select(
                audit_columns[0], "*"
            )
        )
    return union_by_name(*loaded, *rejected, fill_missing=True).drop(*LOAD_DATE_COLUMNS)


def count_ingested_lines(
    spark: SparkSession, raw_root: str, sources: Iterable[str] = LAYOUTS
) -> DataFrame:
    """Count the ingested ``lines`` per source and outcome."""
    lines = read_ingested_lines(spark, raw_root, sources)
    return (
        lines.groupBy("source_name", "outcome")
        .agg(F.count("*").alias("lines"))
        .orderBy("source_name", "outcome")
    )


def read_landed(spark: SparkSession, raw_root: str, source: str) -> DataFrame:
    """Read all rows of one source from the raw layer, with their load date."""
    return read_raw(spark, f"{raw_root}/{source}", LAYOUTS[source].schema)


def read_all_raw_sources(spark: SparkSession, raw_root: str) -> DataFrame:
    """Union all raw sources. Columns that do not belong to a row's ``source_name`` are null."""
    sources = (
        read_landed(spark, raw_root, name).select(F.lit(name).alias("source_name"), "*")
        for name in LAYOUTS
    )
    raw_df = union_by_name(*sources, fill_missing=True)
    return raw_df.select(*raw_df.drop(*LOAD_DATE_COLUMNS).columns, *LOAD_DATE_COLUMNS)


def _repartition_for_write(
    rows: DataFrame, delivered: Location, spread: FileSizing
) -> AbstractContextManager[DataFrame]:
    """Distribute a source's rows evenly, with one partition per output file."""
    num_files = spread.files_for(delivered)
    if (
        num_files <= _FILE_LISTING_LIMIT
        and delivered.size() > num_files * _LARGE_FILE_BYTES
    ):
        return in_even_runs(rows, num_files)
    return nullcontext(rebalance(rows, num_files))
