"""Silver layer job: clean the raw layer and write the star schema and product ranking as catalog tables."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import MONEY_TYPE, sum_or_zero
from tillhouse.operators.placement import run_concurrently
from tillhouse.operators.reshaping import decimals_to_double, select_as, union_by_name
from tillhouse.plans import marts
from tillhouse.plans.ingest import read_landed
from tillhouse.plans.star import STAR_TABLES, Star
from tillhouse.sources.catalog import CatalogDatabase
from tillhouse.sources.raw_layer import LOAD_DATE_COLUMNS

RANKING_TABLE = "product_ranking"


def build_silver(raw_root: str, silver: CatalogDatabase) -> None:
    """Rebuild the five silver tables from the current contents of the raw layer."""
    save_star(Star.from_sources(partial(read_landed, silver.spark, raw_root)), silver)
    save_ranking(Star(silver.read_table), silver)


def save_star(
    star: Star, silver: CatalogDatabase, table_names: Iterable[str] = STAR_TABLES
) -> None:
    """Overwrite the given star schema tables, partitioned by load date."""
    silver.create()
    writes = [
        partial(silver.save_table, star.table(name), name, LOAD_DATE_COLUMNS)
        for name in table_names
    ]
    run_concurrently(silver.spark, writes)


def save_ranking(star: Star, silver: CatalogDatabase) -> None:
    """Overwrite the ranking table's rows, preserving its definition, which may be managed externally."""
    silver.overwrite_table(
        decimals_to_double(marts.product_ranking(marts.sales_by_product(star))),
        RANKING_TABLE,
    )


def summarize_silver(silver: CatalogDatabase) -> DataFrame:
    """Return control totals for the five silver tables. The fact and ranking totals must match."""
    tables = {name: silver.read_table(name) for name in (*STAR_TABLES, RANKING_TABLE)}
    lines = Star(silver.read_table).lines
    tables["fact_transactions"] = select_as(
        lines, {"total_quantity": "quantity", "total_sales": "amount"}
    )
    return control_totals(tables, "table_name")


def control_totals(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Return each table's name (in ``label_column``), row count and, where available, total quantity and sales."""

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        if "total_sales" in df.columns:
            quantity = sum_or_zero(F.col("total_quantity"))
            sales = sum_or_zero(F.col("total_sales").cast(MONEY_TYPE))
        else:
            quantity = sales = F.lit(None)
        return df.agg(
            F.lit(name).alias(label_column),
            F.count("*").alias("row_count"),
            quantity.cast("bigint").alias("total_quantity"),
            sales.cast("double").alias("total_sales"),
        )

    return union_by_name(*(compute_totals(name, df) for name, df in tables.items()))
