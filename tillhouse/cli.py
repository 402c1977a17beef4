"""Run the warehouse's jobs from the command line."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.catalogue import get_all_queries
from tillhouse.deliveries.delimited import validate_source_files
from tillhouse.deliveries.lines import read_lines
from tillhouse.incremental.customers import CustomerDimension
from tillhouse.incremental.marts import CustomerLifetime, MonthlySales, TopProducts
from tillhouse.incremental.warehouse import LiveWarehouse
from tillhouse.operators.paging import PAGE_SIZE
from tillhouse.plans.compaction import MAX_FILES, compact_raw_layer
from tillhouse.plans.erasure import erase_inactive_customers
from tillhouse.plans.gold import MARTS, Sink, build_gold, summarize_gold
from tillhouse.plans.ingest import (
    FILES_PER_SOURCE,
    FileCount,
    FileSize,
    Source,
    FileSizing,
    count_ingested_lines,
    ingest_sources,
)
from tillhouse.plans.refresh import STAGES, full_refresh
from tillhouse.plans.side_files import count_words
from tillhouse.plans.silver import build_silver, summarize_silver
from tillhouse.plans.star import Star
from tillhouse.quality.reconcile import reconcile_marts
from tillhouse.registers.harmonize import harmonize_files
from tillhouse.serving.views import VIEWS
from tillhouse.session import build_session
from tillhouse.sources.catalog import CatalogDatabase
from tillhouse.sources.raw_layer import (
    overwrite_load_partitions,
    stamp_load_date_from_delivery,
)
from tillhouse.sources.relational import RelationalDatabase
from tillhouse.sources.tables import SCHEMAS
from tillhouse.streaming.arrivals import Inbox, MergeTarget, start_merge_stream
from tillhouse.streaming.distinct_lines import DistinctLines
from tillhouse.streaming.fact import StreamedFact
from tillhouse.streaming.spells import BuyingSpells
from tillhouse.streaming.weekly import WeeklySales

# Commands read tables written by earlier commands, so the catalog must persist across processes.
_PERSISTENT_CATALOG_CONFIG = {"spark.sql.catalogImplementation": "hive"}

_CUSTOMER_TABLE = "dim_customers"
_ORDER_LINE_TABLES = {
    "customer_lifetime": CustomerLifetime,
    "distinct_lines": DistinctLines,
    "spells": BuyingSpells,
}
_TABLES_BY_COUNTRY = {
    "monthly_sales": MonthlySales,
    "weekly_sales": WeeklySales,
    "top_products": TopProducts,
}


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest CSV sources into the raw layer, overwriting existing data, and print loaded and rejected line counts."""
    sources = _parse_sources(args)
    ingest_sources(
        spark, sources, args.raw_root, args.load_date, _get_file_layout(args)
    )
    _print_json_lines(
        count_ingested_lines(spark, args.raw_root, [source.name for source in sources])
    )


def silver(spark: SparkSession, args: Namespace) -> None:
    """Clean the raw data and build the silver star schema and product ranking."""
    build_silver(args.raw_root, CatalogDatabase(spark, args.silver))
    _print_json_lines(summarize_silver(CatalogDatabase(spark, args.silver)))


def gold(spark: SparkSession, args: Namespace) -> None:
    """Publish all or selected marts from the silver tables."""
    marts = args.only or MARTS
    sink = _sink(spark, args)
    build_gold(CatalogDatabase(spark, args.silver), sink, marts)
    _print_json_lines(summarize_gold(sink, marts))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline from source files to published marts, resuming an interrupted run."""
    sources = _parse_sources(args)
    database = CatalogDatabase(spark, args.silver)
    sink = _sink(spark, args)
    full_refresh(
        sources,
        args.raw_root,
        database,
        sink,
        args.load_date,
        args.until,
        _get_file_layout(args),
    )
    _print_json_lines(
        count_ingested_lines(spark, args.raw_root, [source.name for source in sources])
    )


def update(spark: SparkSession, args: Namespace) -> None:
    """Apply one named Parquet batch of order lines and customer changes, and publish the four marts."""
    lines = spark.read.schema(SCHEMAS["raw_transactions"]).parquet(args.input)
    changes = spark.read.schema(SCHEMAS["customer_deliveries"]).parquet(*args.changes)
    star = Star(CatalogDatabase(spark, args.silver).read_table)
    LiveWarehouse(CatalogDatabase(spark, args.live), star, _sink(spark, args)).apply(
        args.batch_id, lines, changes
    )


def erase(spark: SparkSession, args: Namespace) -> None:
    """Permanently erase the names and email addresses of customers with no data loaded since the cutoff."""
    erase_inactive_customers(
        args.raw_root, CatalogDatabase(spark, args.silver), args.cutoff
    )


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the published marts with the fact table; print mismatched countries and fail if there are any."""
    if _print_json_lines(
        reconcile_marts(CatalogDatabase(spark, args.silver), _sink(spark, args)).filter(
            "NOT balanced"
        )
    ):
        raise SystemExit("the marts do not agree with the fact")


def page(spark: SparkSession, args: Namespace) -> None:
    """Print one page of a published mart."""
    _print_json_lines(
        VIEWS[args.mart].published_page(_sink(spark, args), args.page, args.size)
    )


def chart(spark: SparkSession, args: Namespace) -> None:
    """Print the chart series of a published mart."""
    _print_json_lines(VIEWS[args.mart].published_chart(_sink(spark, args)))


def land(spark: SparkSession, args: Namespace) -> None:
    """Load a Parquet batch into a raw dataset that retains history, partitioned by each row's delivery date."""
    overwrite_load_partitions(
        stamp_load_date_from_delivery(spark.read.parquet(args.input)), args.folder
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a raw dataset into a few evenly sized files per load date."""
    backup_path = compact_raw_layer(
        spark, args.folder, max_files=args.max_files, first=args.first, last=args.last
    )
    print("the replaced files are in", backup_path)


def validate(spark: SparkSession, args: Namespace) -> None:
    """Split the CSV files in INPUT/<source>/ into valid and quarantined lines, and write a validation report."""
    report = validate_source_files(read_lines(spark, args.input), args.output)
    report.write.parquet(f"{args.output}/report")


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge one named Parquet batch into an incremental table."""
    target, schema = _build_merge_target(spark, args)
    target.merge(args.batch_id, spark.read.schema(schema).parquet(args.input))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Stream the Parquet files that arrive in INPUT into an incremental table."""
    target, schema = _build_merge_target(spark, args)
    start_merge_stream(
        Inbox(spark, args.input, schema, args.interval, args.files_per_batch), target
    ).awaitTermination()


def stream_fact(spark: SparkSession, args: Namespace) -> None:
    """Append the order lines that arrive in INPUT to a fact table, quarantining invalid lines."""
    source = Inbox(
        spark, args.input, interval=args.interval, files_per_batch=args.files_per_batch
    )
    StreamedFact(spark, args.folder).follow(source).awaitTermination()


def publish(spark: SparkSession, args: Namespace) -> None:
    """Copy an incremental table to the mart sink."""
    target, _ = _build_merge_target(spark, args)
    _sink(spark, args).save_table(target.read(), f"current_{args.table}")


def harmonize(spark: SparkSession, args: Namespace) -> None:
    """Merge a flat CSV register and a nested JSON register into a new Parquet directory."""
    harmonize_files(spark, args.flat, args.nested).write.parquet(args.output)


def words(spark: SparkSession, args: Namespace) -> None:
    """Write word counts for the text files in INPUT to a new Parquet directory."""
    count_words(spark, args.input, args.output)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, audit or model on the raw layer or extracts in INPUT, and write to a new Parquet directory."""
    query_fn = get_all_queries()[args.name]
    date_kwargs = {
        name: args.date
        for name, hint in get_type_hints(query_fn).items()
        if hint is date and args.date
    }
    if args.date and not date_kwargs:
        raise SystemExit(f"{args.name} takes no --date")
    query_fn(spark, args.input, **date_kwargs).write.parquet(args.output)


_SINK_OPTIONS = ("--gold", "--jdbc")
_LOAD_OPTIONS = ("--source", "--raw-root", "--load-date", "--files", "--bytes-per-file")
_COMMANDS: dict[Callable[[SparkSession, Namespace], None], tuple[str, ...]] = {
    ingest: _LOAD_OPTIONS,
    silver: ("--raw-root", "--silver"),
    gold: ("--silver", *_SINK_OPTIONS, "--only"),
    refresh: (*_LOAD_OPTIONS, "--silver", *_SINK_OPTIONS, "--until"),
    update: (
        "--input",
        "--changes",
        "--batch-id",
        "--live",
        "--silver",
        *_SINK_OPTIONS,
    ),
    erase: ("--raw-root", "--silver", "--cutoff"),
    reconcile: ("--silver", *_SINK_OPTIONS),
    page: ("mart", *_SINK_OPTIONS, "--page", "--size"),
    chart: ("mart", *_SINK_OPTIONS),
    land: ("--input", "--folder"),
    compact: ("--folder", "--max-files", "--first", "--last"),
    validate: ("--input", "--output"),
    merge: ("table", "--input", "--live", "--silver", "--batch-id"),
    stream: (
        "table",
        "--input",
        "--live",
        "--silver",
        "--interval",
        "--files-per-batch",
    ),
    stream_fact: ("--input", "--folder", "--interval", "--files-per-batch"),
    publish: ("table", "--live", "--silver", *_SINK_OPTIONS),
    harmonize: ("--flat", "--nested", "--output"),
    words: ("--input", "--output"),
    query: ("name", "--input", "--output", "--date"),
}

_ARGUMENTS = {
    "mart": {"choices": list(VIEWS)},
    "table": {"choices": [*_TABLES_BY_COUNTRY, *_ORDER_LINE_TABLES, _CUSTOMER_TABLE]},
    "name": {
        "choices": list(get_all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--source": {
        "action": "append",
        "nargs": "+",
        "required": True,
        "metavar": ("NAME PATH", "SEPARATOR"),
        "help": "transactions, products, customers or countries, and its CSV file or folder; repeatable",
    },
    "--raw-root": {"required": True, "help": "folder of the raw layer"},
    "--load-date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "YYYY-MM-DD (default: today)",
    },
    "--files": {"type": int, "help": f"files per source (default: {FILES_PER_SOURCE})"},
    "--bytes-per-file": {
        "type": int,
        "help": "instead, one file for so many delivered bytes",
    },
    "--changes": {
        "nargs": "*",
        "default": [],
        "help": "Parquet files or folders of changed customer rows",
    },
    "--cutoff": {"type": date.fromisoformat, "required": True, "help": "YYYY-MM-DD"},
    "--silver": {
        "default": "silver",
        "help": "catalog database of the silver tables (default: %(default)s)",
    },
    "--gold": {
        "default": "gold",
        "help": "catalog database of the marts (default: %(default)s)",
    },
    "--live": {
        "default": "live",
        "help": "catalog database of the tables kept current (default: %(default)s)",
    },
    "--jdbc": {
        "action": "store_true",
        "help": "keep the marts in the database of spark.tillhouse.jdbc.url instead",
    },
    "--only": {
        "action": "append",
        "choices": list(MARTS),
        "help": "publish just this mart; repeatable",
    },
    "--until": {
        "choices": STAGES,
        "default": STAGES[-1],
        "help": "stop after this stage",
    },
    "--page": {"type": int, "default": 1},
    "--size": {"type": int, "default": PAGE_SIZE},
    "--input": {"required": True},
    "--output": {"required": True},
    "--folder": {"required": True, "help": "where the table is stored"},
    "--max-files": {
        "type": int,
        "default": MAX_FILES,
        "help": "files per load date (default: %(default)s)",
    },
    "--date": {
        "type": date.fromisoformat,
        "help": "the report date or cutoff, for queries that have one",
    },
    "--first": {
        "type": date.fromisoformat,
        "help": "first load date (default: the earliest)",
    },
    "--last": {
        "type": date.fromisoformat,
        "help": "last load date (default: the latest)",
    },
    "--batch-id": {
        "required": True,
        "help": "a batch with an id that was merged before is skipped",
    },
    "--interval": {
        "help": "keep running and look this often, such as '1 minute' (default: catch up and stop)"
    },
    "--files-per-batch": {
        "type": int,
        "help": "take a backlog in steps of this many files (default: all at once)",
    },
    "--flat": {"required": True, "help": "CSV file or folder"},
    "--nested": {"required": True, "help": "JSON Lines file or folder"},
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; repeatable",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for func, arguments in _COMMANDS.items():
        subparser = commands.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark_conf = _PERSISTENT_CATALOG_CONFIG | dict(
        setting.partition("=")[::2] for setting in args.conf
    )
    args.run(build_session(f"tillhouse {args.run.__name__}", spark_conf), args)


def _parse_sources(args: Namespace) -> list[Source]:
    if any(len(source_args) not in (2, 3) for source_args in args.source):
        raise SystemExit("--source takes a name, a path and optionally a separator")
    return [Source(*source_args) for source_args in args.source]


def _get_file_layout(args: Namespace) -> FileSizing:
    if args.bytes_per_file is None:
        return FileCount() if args.files is None else FileCount(args.files)
    if args.files is not None:
        raise SystemExit("give either --files or --bytes-per-file")
    return FileSize(args.bytes_per_file)


def _sink(spark: SparkSession, args: Namespace) -> Sink:
    return (
        RelationalDatabase.from_session(spark)
        if args.jdbc
        else CatalogDatabase(spark, args.gold)
    )


def _build_merge_target(
    spark: SparkSession, args: Namespace
) -> tuple[MergeTarget, str]:
    """Return the merge target for ``args.table`` and its input schema."""
    star = Star(CatalogDatabase(spark, args.silver).read_table)
    live_db = CatalogDatabase(spark, args.live)
    if args.table == _CUSTOMER_TABLE:
        dimension = CustomerDimension(live_db)
        dimension.start_from(star.customers)
        return dimension, SCHEMAS["customer_deliveries"]
    if args.table in _TABLES_BY_COUNTRY:
        return (
            _TABLES_BY_COUNTRY[args.table](live_db, star),
            SCHEMAS["raw_transactions"],
        )
    return _ORDER_LINE_TABLES[args.table](live_db), SCHEMAS["raw_transactions"]


def _print_json_lines(rows: DataFrame) -> int:
    """Print a page or summary as JSON Lines, fetching one partition at a time, and return the row count."""
    row_count = 0
    for (line,) in rows.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    ).toLocalIterator():
        print(line)
        row_count += 1
    return row_count
