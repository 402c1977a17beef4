"""Parse delivered JSON Lines strictly and infer their schema from every line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import array_item
from tillhouse.operators.joins import lookup
from tillhouse.operators.placement import checkpoint
from tillhouse.operators.reshaping import with_columns_once, union_by_name

_REGISTRY_RECORD_SCHEMA = (
    "recordid string, fields struct<id: string, premise_name: string, premise_city: string,"
    " closing_date: string, type_description: string, geolocation: array<double>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a JSON string. Group 1 captures an object key; groups 2 and 3 capture the quotes around a value.
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING_PATTERN = (
    rf'("{_STRING_BODY_PATTERN}"\s*+:)|("){_STRING_BODY_PATTERN}(")'
)


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one valid JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is wrapped
    in an array followed by its checksum, which must be parsed as the second and last element.
    """
    checksum = F.xxhash64(text).cast("string")
    items = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return text.rlike(r"\A[ \t\r\n]*\{") & F.slice(items, 2, 2).eqNullSafe(
        F.array(checksum)
    )


def parse_registry_lines(lines: DataFrame) -> DataFrame:
    """Parse the main fields of each non-blank line into columns.

    Lines flagged as ``corrupt`` keep only their file name and line number.
    """
    text = F.col("line_text")
    validated = with_columns_once(
        lines.filter(text.rlike(r"[^ \t]")), {"corrupt": ~is_json_object(text)}
    )
    parsed = with_columns_once(
        validated,
        {
            "record": F.when(
                ~F.col("corrupt"), F.from_json(text, _REGISTRY_RECORD_SCHEMA)
            )
        },
    )
    coordinates = F.col("record.fields.geolocation")
    return parsed.select(
        "file_name",
        "line_no",
        "corrupt",
        "record.recordid",
        "record.fields.*",
        array_item(coordinates, 0).alias("latitude"),
        array_item(coordinates, 1).alias("longitude"),
    ).drop("geolocation")


def infer_json_schema(lines: DataFrame) -> DataFrame:
    """Infer the type of each JSON path, such as ``fields.geolocation[]``, from lines that are valid objects.

    A path with incompatible types falls back to ``string``, and its nested paths are omitted. Documents are
    traversed one nesting level at a time, so the schema stays in a DataFrame however many paths it has.
    """
    text = F.col("line_text")
    # Blank out string values so that a child Spark returns as "12" or "{}" cannot have been a string literal.
    masked_json = F.trim(F.regexp_replace(text, _KEY_OR_STRING_PATTERN, "$1$2$3"))
    parents = lines.filter(is_json_object(text)).select(
        F.lit(None).cast("string").alias("path"),
        F.lit("struct").alias("kind"),
        masked_json.alias("value"),
    )
    levels = []
    while True:
        children = checkpoint(_explode_children(parents))
        levels.append(children)
        containers = children.filter(F.col("value").isNotNull())
        if containers.isEmpty():
            return _resolve_common_types(union_by_name(*levels))
        container_paths = _resolve_common_types(children).filter(
            F.col("inferred_type").isin("struct", "array")
        )
        parents = lookup(
            containers, container_paths.select("path"), "path", "left_semi"
        )


def _explode_children(parents: DataFrame) -> DataFrame:
    """Explode one nesting level into distinct child rows. Only structs and arrays keep their ``value``."""
    path, value = F.col("path"), F.col("value")
    struct_fields = F.transform(
        F.map_entries(F.from_json(value, "map<string, string>")),
        lambda entry: F.struct(
            F.concat_ws(".", path, entry["key"]).alias("path"),
            entry["value"].alias("value"),
        ),
    )
    array_items = F.transform(
        F.from_json(value, "array<string>"),
        lambda item: F.struct(
            F.concat(path, F.lit("[]")).alias("path"), item.alias("value")
        ),
    )
    value_type = (
        F.when(value == "", "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(
            value.rlike(r"\A-?[0-9]+\z") & value.try_cast("bigint").isNotNull(),
            "bigint",
        )
        .when(value.isNotNull(), "double")
    )
    children = parents.select(
        F.inline(
            F.when(F.col("kind") == "struct", struct_fields).otherwise(array_items)
        )
    )
    typed_children = children.withColumn("kind", value_type)
    return typed_children.withColumn(
        "value", F.when(F.col("kind").isin("struct", "array"), value)
    ).distinct()


def _resolve_common_types(values: DataFrame) -> DataFrame:
    value_type = F.col("kind")
    common_type = (
        F.when(F.min(value_type) == F.max(value_type), F.min(value_type))
        .when(F.every(value_type.isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return values.groupBy("path").agg(common_type.alias("inferred_type"))
