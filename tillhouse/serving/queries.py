"""Pagination and chart series queries over marts computed from a directory of extracts."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tillhouse.operators.placement import run_concurrently
from tillhouse.operators.reshaping import union_by_name
from tillhouse.plans.gold import (
    CUSTOMER_MART,
    MART_COLUMNS,
    MONTHLY_MART,
    TOP_PRODUCTS_MART,
)
from tillhouse.plans.queries import customer_lifetime_value, monthly_sales, top_products
from tillhouse.sources.catalog import CatalogDatabase
from tillhouse.sources.relational import RelationalDatabase

FIRST_PAGES = (1, 2)
