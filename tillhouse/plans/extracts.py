"""Load a folder of Parquet extracts, rather than CSV files, into a per-run raw layer or silver database."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.placement import run_concurrently
from tillhouse.plans.silver import save_ranking, save_star
from tillhouse.plans.star import STAR_TABLES, Star
from tillhouse.sources.catalog import CatalogDatabase
from tillhouse.sources.layouts import LAYOUTS
from tillhouse.sources.raw_layer import stamp_load_date, write_raw
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.tables import read_extract

# Snapshot date of the extracts, used as their load date and as the as-of date for reports.
EXTRACT_DATE = date(2024, 1, 15)


def land_extracts(spark: SparkSession, data_dir: str) -> str:
    """Write the four sales sources to a new raw layer and return its root."""
    root = scratch_folder(spark, "raw")
    run_concurrently(
        spark,
        [
            partial(
                write_raw, _read_with_load_date(spark, data_dir, name), f"{root}/{name}"
            )
            for name in LAYOUTS
        ],
    )
    return root


def create_star_database(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = STAR_TABLES
) -> CatalogDatabase:
    """Create a database with the given star schema tables."""
    database = CatalogDatabase.in_scratch(spark, "silver")
    save_star(
        Star.from_sources(partial(_read_with_load_date, spark, data_dir)),
        database,
        tables,
    )
    return database


def create_ranking_database(spark: SparkSession, data_dir: str) -> CatalogDatabase:
    """Create a database with only the product ranking."""
    database = CatalogDatabase.in_scratch(spark, "silver")
    save_ranking(Star.from_extracts(spark, data_dir), database)
    return database


def create_silver_database(spark: SparkSession, data_dir: str) -> CatalogDatabase:
    """Create a database with all five silver tables."""
    database = create_star_database(spark, data_dir)
    save_ranking(Star(database.read_table), database)
    return database


def _read_with_load_date(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return stamp_load_date(
        read_extract(spark, data_dir, f"raw_{source}").drop("delivery_date"),
        EXTRACT_DATE,
    )
