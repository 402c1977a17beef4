"""Register matching queries that run on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.reshaping import select_as
from tillhouse.registers import matching
from tillhouse.sources.tables import read_extract


def link_registries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find establishments that appear in both registers under different ids."""
    return matching.link_registries(*_read_listings(spark, data_dir))


def establishment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each establishment a canonical id across both registers, for deduplicating the merged table."""
    return matching.establishment_ids(*_read_listings(spark, data_dir))


def nearby_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each establishment's neighbours within 500 metres to measure outlet density."""
    return matching.nearby_establishments(
        read_extract(spark, data_dir, "registry_flat")
    )


def _read_listings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    flat = read_extract(spark, data_dir, "registry_flat")
    nested = read_extract(spark, data_dir, "registry_nested").select("record_fields.*")
    return (
        select_as(
            flat,
            {
                "id": "hsisid",
                "name": "facility_name",
                "zip": "postalcode",
                "address": "address1",
            },
        ),
        select_as(
            nested,
            {
                "id": "id",
                "name": "premise_name",
                "zip": "premise_zip",
                "address": "premise_address1",
            },
        ),
    )
