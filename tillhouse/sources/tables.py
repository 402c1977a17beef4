"""Schemas and readers for source tables, each a ``<name>.parquet`` file or directory in one data directory."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillhouse.sources.filesystem import Location
from tillhouse.sources.raw_layer import LOAD_DATE_COLUMNS, read_raw

ORDER_LINE_SCHEMA = "transaction_no string, sale_date string, product_no string, customer_no string, quantity string, price string"
FACT_LINE_SCHEMA = "transaction_no string, sale_date string, product_no string, customer_no string, quantity int, price double"
CUSTOMER_SCHEMA = "customer_no string, first_name string, last_name string, email string, country_id bigint"
PREMISE_TYPE = (
    "struct<id: string, premise_name: string, premise_address1: string, premise_address2: string,"
    " premise_city: string, premise_state: string, premise_zip: string, premise_phone: string,"
    " opening_date: string, closing_date: string, type_description: string, geolocation: array<double>>"
)

SCHEMAS = {
    "raw_transactions": f"{ORDER_LINE_SCHEMA}, delivery_date date",
    "raw_customers": CUSTOMER_SCHEMA,
    "customer_deliveries": f"{CUSTOMER_SCHEMA}, delivery_date date",
    "raw_products": "product_no string, product_name string",
    "raw_countries": "country_id bigint, country_name string",
    "source_lines": "source_name string, file_name string, line_no bigint, line_text string",
    "registry_flat": (
        "objectid bigint, hsisid string, facility_name string, address1 string, address2 string, city string,"
        " state_code string, postalcode string, phonenumber string, restaurantopendate string,"
        " facilitytype string, permitid bigint, coord_x double, coord_y double, geocodestatus string"
    ),
    "registry_nested": (
        "recordid string, record_timestamp timestamp_ntz,"
        f" record_geometry struct<shape: string, coordinates: array<double>>, record_fields {PREMISE_TYPE}"
    ),
    "birth_rates": (
        "county_id bigint, report_year int, state_name string, county_name string, birth_rate double,"
        " lower_confidence_limit double, upper_confidence_limit double"
    ),
    "documents": "text string",
}


def read_extract(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a source table with an explicit schema, avoiding a schema inference job.

    For the four sales sources, ``data_dir`` may also be the root of a raw layer. The load date is then used
    as the delivery date.
    """
    extract_path = f"{data_dir}/{table_name}.parquet"
    if not table_name.startswith("raw_") or Location(spark, extract_path).exists():
        return spark.read.schema(SCHEMAS[table_name]).parquet(extract_path)
    raw_df = read_raw(
        spark, f"{data_dir}/{table_name.removeprefix('raw_')}", SCHEMAS[table_name]
    )
    columns = raw_df.drop(*LOAD_DATE_COLUMNS).columns
    return raw_df.withColumn("delivery_date", F.make_date(*LOAD_DATE_COLUMNS)).select(
        columns
    )


def source_reader(spark: SparkSession, data_dir: str) -> Callable[[str], DataFrame]:
    """Return a function that reads a sales source (transactions, customers, products or countries) by name."""
    return lambda source: read_extract(spark, data_dir, f"raw_{source}")


def table_from_rows(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str | StructType
) -> DataFrame:
    """Build a small, possibly empty DataFrame from literal rows and an explicit schema.

    The rows are embedded in the query plan. Unlike ``createDataFrame``, this starts no Python workers and
    lets the optimizer see that the table is small.
    """
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    literals = F.array(*(F.struct(*map(F.lit, row)).cast(row_type) for row in rows))
    return spark.range(1, numPartitions=1).select(
        F.inline(literals.cast(ArrayType(row_type)))
    )
