"""Entity resolution and proximity search for establishments.

Listings have the columns ``id``, ``name``, ``zip`` and ``address``. For matching, names are normalized to
lowercase ASCII letters and digits, and zip codes to their first five digits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.geo import is_valid_coordinate
from tillhouse.functions.text import composite_id
from tillhouse.operators.cleaning import dedup_by_key
from tillhouse.operators.edit_distance import edit_distance_join
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.placement import materialize
from tillhouse.operators.proximity import with_neighbours
from tillhouse.operators.reshaping import with_columns_once, union_by_name

MAX_EDITS = 2


def link_registries(
    flat: DataFrame, nested: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Return id pairs with the same zip and names at most ``max_edits`` apart, with their minimum edit distance."""
    flat = _normalize_listings(flat, _normalized_zip())
    nested = _normalize_listings(nested, _normalized_zip())
    name_matches = edit_distance_join(flat, nested, "place", "name", max_edits)
    flat_matches = lookup(
        flat.toDF("flat_id", "place", "left"), name_matches, ["place", "left"], "inner"
    )
    pairs = lookup(
        flat_matches,
        nested.toDF("nested_id", "place", "right"),
        ["place", "right"],
        "inner",
    )
    return pairs.groupBy("flat_id", "nested_id").agg(F.min("edits").alias("edits"))


def establishment_ids(
    flat: DataFrame, nested: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Assign one ``establishment_id`` to all ids, in either ``register``, that refer to the same establishment.

    Chain outlets share a name and often a zip, so the blocking key also includes the house number. Ids are
    linked transitively by exact name matches and, across registers, by fuzzy name matches.
    """
    blocking_key = composite_id(
        _normalized_zip(),
        F.nullif(F.regexp_extract("address", r"\A *([0-9]+)", 1), F.lit("")),
    )
    registers = {"flat": flat, "nested": nested}
    normalized = {
        register: _normalize_listings(listings, blocking_key)
        for register, listings in registers.items()
    }

    # Treat names as nodes too, to avoid pairing all ids that share a name. Name nodes sort after id nodes.
    def name_node(name_column: str) -> Column:
        return composite_id(F.lit("place"), F.col("place"), F.col(name_column))

    def id_node(register: str) -> Column:
        return composite_id(F.lit(register), F.col("id"))

    name_matches = edit_distance_join(
        normalized["flat"], normalized["nested"], "place", "name", max_edits
    )
    edges = union_by_name(
        name_matches.select(
            name_node("left").alias("a"), name_node("right").alias("b")
        ),
        *(
            df.select(id_node(register).alias("a"), name_node("name").alias("b"))
            for register, df in normalized.items()
        ),
    )
    ids = union_by_name(
        *(
            listings.select(
                F.lit(register).alias("register"), "id", id_node(register).alias("node")
            )
            for register, listings in registers.items()
        )
    )
    clustered_ids = (
        ids.dropna().distinct().join(connected_components(edges), "node", "left")
    )
    return clustered_ids.select(
        "register", "id", F.coalesce("component", "node").alias("establishment_id")
    )


def nearby_establishments(flat: DataFrame, radius: float = 500.0) -> DataFrame:
    """Return each geocoded site's neighbour count within ``radius`` metres and the distance to the nearest one.

    If a site has several valid coordinate pairs, the smallest by longitude, then latitude, is used.
    """
    positions = flat.select(
        "objectid",
        F.col("coord_x").alias("longitude"),
        F.col("coord_y").alias("latitude"),
    )
    geocoded = positions.filter(
        F.col("objectid").isNotNull()
        & is_valid_coordinate(F.col("longitude"), F.col("latitude"))
    )
    sites = materialize(dedup_by_key(geocoded, ["objectid"]))
    return with_neighbours(sites, radius).select(
        "objectid", "neighbours", "nearest_metres"
    )


def _normalized_zip() -> Column:
    return F.nullif(F.regexp_extract("zip", r"\A *([0-9]{5})", 1), F.lit(""))


def _normalize_listings(listings: DataFrame, blocking_key: Column) -> DataFrame:
    """Return distinct rows of ``id``, ``place`` and normalized ``name``, dropping any that contain a null."""
    name = F.nullif(F.lower(F.regexp_replace("name", "[^A-Za-z0-9]+", "")), F.lit(""))
    normalized = with_columns_once(
        listings, {"place": blocking_key, "name": name}
    ).select("id", "place", "name")
    return materialize(normalized.dropna().distinct())
