"""Read CSV files, mapping columns by each file's header and validating every line."""

import operator
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from tillhouse.functions.text import (
    ascii_lower,
    parse_csv_fields,
    split_raw_csv_fields,
    unquoted,
)
from tillhouse.operators.joins import salted_lookup
from tillhouse.operators.placement import materialize
from tillhouse.operators.reshaping import with_columns_once
from tillhouse.sources.filesystem import input_files

# For up to this many files, headers are read on the driver, which is cheaper than scanning their lines.
FEW_FILES = 64

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


class HeaderMappedCsvFiles:
    """UTF-8 CSV files with one record per line, mapped to the columns of ``schema`` by header name.

    Name matching ignores order and ASCII case but not whitespace; extra columns are dropped. A field that contains
    separators or quotes must be fully quoted, and empty fields are null. Empty lines are skipped. All remaining
    lines after the header are loaded unless rejected with one of these outcomes:

    - ``bad_header``: the header has invalid quoting, or a declared column is missing or duplicated;
    - ``repeated_header``: the line equals the header, as in concatenated files;
    - ``malformed``: the line has invalid quoting, the wrong field count, or a value that cannot be cast to its type.
    """

    def __init__(
        self, spark: SparkSession, path: str, separator: str, schema: str | StructType
    ):
        if len(separator.encode()) != 1:
            raise ValueError(
                f"the separator must be one ASCII character, not {separator!r}"
            )
        self._separator = separator
        self._columns = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).fields
        lines = spark.read.text(path).selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_name",
            "_metadata.file_block_start = 0 AS in_first_block",
            "value AS line",
        )
        decoded_name = F.expr(
            "if(contains(file_name, '%'), url_decode(replace(file_name, '+', '%2B')), file_name)"
        )
        self._lines = (
            self._with_header(lines)
            .filter("line <> ''")
            .withColumn("file_name", decoded_name)
        )

    def records(self) -> DataFrame:
        """Return the valid records with their declared columns and ``file_name``."""
        return self._typed(self._judged(self._lines).filter("outcome IS NULL"))

    def records_or_failure(self) -> DataFrame:
        """Return only the declared columns. Evaluation fails on a bad header or malformed line, naming the file."""
        error_message = F.concat_ws(": ", "file", "outcome", F.left("line", F.lit(200)))
        should_load = F.when(F.col("outcome").isNull(), True).when(
            F.col("line") == F.col("header"), False
        )
        validated = self._judged(self._lines).filter(
            should_load.otherwise(F.raise_error(error_message))
        )
        return self._typed(validated).drop("file_name")

    def repeated_headers(self) -> DataFrame:
        """Return repeated headers as records, for sources where a data row may be identical to the header."""
        return self._typed(
            self._below_header(
                self._judged(self._lines.filter("line = header AND places IS NOT NULL"))
            )
        )

    def rejects(self) -> DataFrame:
        """Return the ``file_name``, ``outcome`` and raw ``line_text`` of each rejected line."""
        candidates = self._lines
        if all(isinstance(column.dataType, StringType) for column in self._columns):
            # Counting separators filters out nearly all valid lines without parsing them.
            field_count = (
                F.octet_length("line")
                - F.octet_length(F.replace("line", F.lit(self._separator)))
                + 1
            )
            needs_validation = F.expr(
                "places IS NULL OR line = header OR contains(line, '\"')"
            )
            candidates = candidates.filter(
                needs_validation | (field_count != F.col("width"))
            )
        rejected = self._below_header(
            self._judged(candidates).filter("outcome IS NOT NULL")
        )
        return rejected.select("file_name", "outcome", F.col("line").alias("line_text"))

    def _with_header(self, lines: DataFrame) -> DataFrame:
        """Add each file's ``header``, field count (``width``) and column indices (``places``, null if invalid)."""
        files = input_files(lines, at_most=FEW_FILES)
        first_lines = {file.first_line() for file in files or ()}
        if files is not None and len(first_lines) <= 1:
            return self._bound(
                lines.withColumn("header", F.lit(min(first_lines, default="")))
            )
        # One task reads each block sequentially, so the header has the lowest id in a file's first block.
        first_block_lines = lines.filter("in_first_block").withColumn(
            "read_as", F.monotonically_increasing_id()
        )
        headers = first_block_lines.groupBy("file").agg(
            F.min_by("line", "read_as").alias("header")
        )
        return salted_lookup(lines, materialize(self._bound(headers)), "file")

    def _bound(self, rows: DataFrame) -> DataFrame:
        names = F.col("names")
        expected_names = [column.name.lower() for column in self._columns]
        occurs_once = (
            F.size(F.array_remove(names, name)) == F.size(names) - 1
            for name in expected_names
        )
        indices = F.array(
            *(F.array_position(names, name) - 1 for name in expected_names)
        ).cast("array<int>")
        parsed = rows.withColumn(
            "names", parse_csv_fields(ascii_lower(F.col("header")), self._separator)
        )
        return parsed.withColumns(
            {
                "width": F.array_size(names),
                "places": F.when(reduce(operator.and_, occurs_once), indices),
            }
        )

    def _judged(self, lines: DataFrame) -> DataFrame:
        tokenized = with_columns_once(
            lines, {"fields": split_raw_csv_fields(F.col("line"), self._separator)}
        )
        return tokenized.withColumn("outcome", self._outcome)

    @cached_property
    def _outcome(self) -> Column:
        cast_errors = (
            _field_text(index).isNotNull() & _cast_field(index, column).isNull()
            for index, column in enumerate(self._columns)
            if not isinstance(column.dataType, StringType)
        )
        return (
            F.when(F.col("places").isNull(), "bad_header")
            .when(F.col("line") == F.col("header"), "repeated_header")
            .when(
                reduce(
                    operator.or_,
                    cast_errors,
                    ~F.array_size("fields").eqNullSafe(F.col("width")),
                ),
                "malformed",
            )
        )

    def _typed(self, lines: DataFrame) -> DataFrame:
        typed_columns = (
            _cast_field(index, column).alias(column.name)
            for index, column in enumerate(self._columns)
        )
        return lines.select(*typed_columns, "file_name")

    @staticmethod
    def _below_header(lines: DataFrame) -> DataFrame:
        """Drop one header line from each file's first block. Repeats are identical, so the choice is arbitrary."""
        may_be_header = F.col("in_first_block") & (F.col("line") == F.col("header"))
        marked = lines.withColumn(
            "other", F.when(~may_be_header, F.monotonically_increasing_id())
        )
        numbered = marked.withColumn(
            "copy",
            F.row_number().over(Window.partitionBy("file", "other").orderBy("line")),
        )
        return numbered.filter("other IS NOT NULL OR copy > 1")


def _field_text(index: int) -> Column:
    field = F.expr(f"get(fields, places[{index}])")
    return F.when(~field.isin("", '""'), unquoted(field))


def _cast_field(index: int, column: StructField) -> Column:
    text = _field_text(index)
    cast_input = (
        F.when(text.rlike(_INTEGER_PATTERN), text)
        if isinstance(column.dataType, IntegralType)
        else text
    )
    return cast_input.try_cast(column.dataType.simpleString())
