"""Conform a flat CSV register and a nested JSON register to a shared schema."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import array_item, composite_id, split_token
from tillhouse.operators.reshaping import conform_columns, flatten_fields, union_by_name
from tillhouse.sources.files import read_delimited, read_nested_json
from tillhouse.sources.tables import PREMISE_TYPE, SCHEMAS

log = logging.getLogger(__name__)

FLAT_FILE_SCHEMA = SCHEMAS["registry_flat"]
NESTED_FILE_SCHEMA = f"fields {PREMISE_TYPE}"

# Column names and types of the shared schema.
SHARED_COLUMNS = {
    "dataset_id": "string",
    "name": "string",
    "address1": "string",
    "address2": "string",
    "city": "string",
    "state": "string",
    "zip": "string",
    "tel": "string",
    "date_start": "string",
    "date_end": "string",
    "type": "string",
    "geo_x": "double",
    "geo_y": "double",
    "county": "string",
    "id": "string",
}

# The flat register's column mapping to the shared schema, and the county it covers.
FLAT_RENAMES = {
    "hsisid": "dataset_id",
    "facility_name": "name",
    "state_code": "state",
    "postalcode": "zip",
    "phonenumber": "tel",
    "restaurantopendate": "date_start",
    "facilitytype": "type",
    "coord_x": "geo_x",
    "coord_y": "geo_y",
}
FLAT_DROP_COLUMNS = ("objectid", "permitid", "geocodestatus")
FLAT_CONSTANTS = {"county": "Wake"}

# The nested register's field paths for the shared columns, and the county it covers.
NESTED_PATHS = {
    "dataset_id": "fields.id",
    "name": "fields.premise_name",
    "address1": "fields.premise_address1",
    "address2": "fields.premise_address2",
    "city": "fields.premise_city",
    "state": "fields.premise_state",
    "zip": "fields.premise_zip",
    "tel": "fields.premise_phone",
    "date_start": "fields.opening_date",
    "date_end": "fields.closing_date",
}
NESTED_COUNTY = "Durham"


def conform_flat(
    flat: DataFrame,
    rename: Mapping[str, str] = FLAT_RENAMES,
    drop: Sequence[str] = FLAT_DROP_COLUMNS,
    constants: Mapping[str, object] = FLAT_CONSTANTS,
) -> DataFrame:
    """Map a flat register to the shared column names and add its county and composite ``id``. Values are unchanged."""
    return _with_id(conform_columns(flat, rename, drop, constants))


def conform_nested(nested: DataFrame, county: str = NESTED_COUNTY) -> DataFrame:
    """Flatten a nested register to the shared schema, stripping the code from types such as ``1 - Restaurant``.

    Coordinates keep their source order, latitude first, which is the reverse of the flat register's.
    """
    coordinates = F.col("fields.geolocation")
    derived = {
        "type": split_token(F.col("fields.type_description"), " - ", 1),
        "geo_x": array_item(coordinates, 0),
        "geo_y": array_item(coordinates, 1),
        "county": F.lit(county),
    }
    return _with_id(
        flatten_fields(nested.withColumns(derived), NESTED_PATHS, drop=nested.columns)
    )


def harmonize_sources(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """Union all rows of both registers in the shared schema. ``county`` identifies each row's source."""
    return union_by_name(
        _cast_to_shared_schema(conform_flat(flat)),
        _cast_to_shared_schema(conform_nested(nested)),
    )


def read_flat_register(spark: SparkSession, path: str) -> DataFrame:
    """Read the flat register's CSV files."""
    return read_delimited(spark, path, schema=FLAT_FILE_SCHEMA)


def harmonize_files(spark: SparkSession, flat_path: str, nested_path: str) -> DataFrame:
    """Read and harmonize both registers' files, and log the record count."""
    nested = read_nested_json(spark, nested_path, NESTED_FILE_SCHEMA)
    records = harmonize_sources(read_flat_register(spark, flat_path), nested)
    log.info("harmonized %d register records", records.count())
    return records


def _with_id(register: DataFrame) -> DataFrame:
    return register.withColumn(
        "id", composite_id(F.col("state"), F.col("county"), F.col("dataset_id"))
    )


def _cast_to_shared_schema(register: DataFrame) -> DataFrame:
    """Cast to the declared types to avoid implicit coercion in a union, and fill missing columns with null."""
    return register.select(
        *(
            (F.col(name) if name in register.columns else F.lit(None))
            .cast(type_name)
            .alias(name)
            for name, type_name in SHARED_COLUMNS.items()
        )
    )
