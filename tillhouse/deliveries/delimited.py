"""Parse, infer types for and validate delivered CSV lines, using each file's own header."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.deliveries.lines import FILE_KEY
from tillhouse.functions.text import ascii_lower, parse_csv_fields
from tillhouse.operators.joins import salted_lookup
from tillhouse.operators.placement import materialize, run_concurrently
from tillhouse.operators.reshaping import with_columns_once
from tillhouse.sources.layouts import LAYOUTS

_BYTE_ORDER_MARK = "\\A\ufeff"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Ordered from narrowest to widest: a value that fits one type also fits all later types.
_TYPES = ("int", "bigint", "double", "string")


def parse_fields(lines: DataFrame) -> DataFrame:
    """Return one row per field of each well-formed line.

    Empty fields become null, and unnamed columns are named ``_c<n>``.
    """
    is_well_formed = F.array_size("fields") == F.array_size("header")
    records = _split_lines(lines).filter(
        ~F.col("is_header") & (F.col("line_text") != "") & is_well_formed
    )
    fields = records.select(
        *FILE_KEY,
        "line_no",
        "header",
        F.posexplode("fields").alias("field_no", "value"),
    )
    header_name = F.nullif(F.get("header", F.col("field_no")), F.lit(""))
    return fields.select(
        *FILE_KEY,
        "line_no",
        "field_no",
        F.coalesce(header_name, F.concat(F.lit("_c"), "field_no")).alias("column_name"),
        F.nullif("value", F.lit("")).alias("field_value"),
    )


def infer_column_types(fields: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column of each file, given :func:`parse_fields` output.

    ``loses_zeros`` flags columns where casting to that type would drop leading zeros from keys such as ``007``.
    """
    value = F.col("field_value")
    integer_value = F.col("whole")
    parsed = fields.withColumn(
        "whole", F.when(value.rlike(_INTEGER_PATTERN), value.try_cast("bigint"))
    )
    type_index = (
        F.when(integer_value.between(-(2**31), 2**31 - 1), _TYPES.index("int"))
        .when(integer_value.isNotNull(), _TYPES.index("bigint"))
        .when(value.rlike(_DECIMAL_PATTERN), _TYPES.index("double"))
        .when(value.isNotNull(), _TYPES.index("string"))
    )
    column_stats = parsed.groupBy(*FILE_KEY, "field_no", "column_name").agg(
        F.coalesce(
            F.get(F.lit(list(_TYPES)), F.max(type_index)), F.lit("string")
        ).alias("inferred_type"),
        F.count(value).alias("value_count"),
        F.count_if(value.isNull()).alias("null_count"),
        (F.count_if(value.rlike(r"\A0[0-9]")) > 0).alias("loses_zeros"),
    )
    return column_stats.withColumn(
        "loses_zeros", F.col("loses_zeros") & (F.col("inferred_type") != "string")
    )


def validate_source_files(lines: DataFrame, output_root: str) -> DataFrame:
    """Validate each CSV file against its source's layout and return one summary row per file.

    Valid lines are written to ``output_root/good/<source>`` as string columns. Invalid lines are written
    unchanged to ``output_root/quarantine`` with a ``reason``. The output directories must not already exist.
    Empty lines are counted but not written.
    """
    validated = materialize(_validate_lines(lines))
    outputs = {
        "quarantine": validated.filter("status = 'bad'").select(
            *FILE_KEY, "line_no", "line_text", "reason"
        )
    }
    for source, layout in LAYOUTS.items():
        columns = [
            F.nullif(F.get("fields", i), F.lit("")).alias(name)
            for i, name in enumerate(layout.columns)
        ]
        valid_lines = validated.filter(
            (F.col("source_name") == source) & (F.col("status") == "good")
        )
        outputs[f"good/{source}"] = valid_lines.select("file_name", "line_no", *columns)
    write_tasks = [
        partial(df.write.parquet, f"{output_root}/{folder}")
        for folder, df in outputs.items()
    ]
    run_concurrently(lines.sparkSession, write_tasks)
    status = F.col("status")
    return validated.groupBy(*FILE_KEY, "header_ok").agg(
        *(
            F.count_if(status == status_name).alias(f"{status_name}_lines")
            for status_name in ("good", "bad", "empty")
        ),
        F.min(F.when(status == "bad", F.col("line_no"))).alias("first_bad_line"),
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Tag each CSV line with a ``status`` (header, empty, good or bad) and, if bad, a rejection ``reason``."""
    reason = (
        F.when(~F.col("header_ok"), "unexpected_header")
        .when(F.col("fields").isNull(), "bad_quoting")
        .when(F.array_size("fields") != F.array_size("header"), "wrong_field_count")
    )
    status = (
        F.when(F.col("is_header"), "header")
        .when(F.col("line_text") == "", "empty")
        .when(reason.isNull(), "good")
        .otherwise("bad")
    )
    return (
        _split_lines(lines)
        .withColumns({"status": status, "reason": reason})
        .drop("header")
    )


def _split_lines(lines: DataFrame) -> DataFrame:
    """Split CSV source lines into ``fields`` and join each file's ``header``. Either is null if badly quoted."""
    lines = lines.filter(F.col("source_name").isin(*LAYOUTS))
    first_lines = lines.groupBy(*FILE_KEY).agg(
        F.min("line_no").alias("header_no"),
        F.regexp_replace(F.min_by("line_text", "line_no"), _BYTE_ORDER_MARK, "").alias(
            "line_text"
        ),
    )
    expected_header = F.coalesce(
        *(
            F.when(
                F.col("source_name") == source,
                F.lit([name.lower() for name in layout.header]),
            )
            for source, layout in LAYOUTS.items()
        )
    )
    headers = first_lines.select(*FILE_KEY, "header_no", _fields().alias("header"))
    headers = headers.withColumn(
        "header_ok", F.transform("header", ascii_lower).eqNullSafe(expected_header)
    )
    parsed = with_columns_once(
        salted_lookup(lines, materialize(headers), FILE_KEY), {"fields": _fields()}
    )
    return parsed.withColumn("is_header", F.col("line_no") == F.col("header_no")).drop(
        "header_no"
    )


def _fields() -> Column:
    """Split ``line_text`` into fields using its source's separator."""
    sources_by_separator: dict[str, list[str]] = {}
    for source, layout in LAYOUTS.items():
        sources_by_separator.setdefault(layout.separator, []).append(source)
    return F.coalesce(
        *(
            F.when(
                F.col("source_name").isin(sources),
                parse_csv_fields(F.col("line_text"), separator),
            )
            for separator, sources in sources_by_separator.items()
        )
    )
