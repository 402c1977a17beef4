"""String and array helpers for names, identifiers and CSV fields."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_name(last: Column, first: Column) -> Column:
    """Format a name as ``"last, first"``, returning null if either part is null."""
    return F.concat(last, F.lit(", "), first)


def composite_id(first: Column, *others: Column) -> Column:
    """Join the parts with underscores. Returns null if any part is null, since skipping it risks ID collisions."""
    return F.concat(first, *(F.concat(F.lit("_"), part) for part in others))


def array_item(array: Column, index: int) -> Column:
    """Return the element at a zero-based index, or null if the array is null or too short."""
    return F.get(array, index)


def split_token(text: Column, pattern: str, index: int) -> Column:
    """Split ``text`` on a regex and return the token at a zero-based index, or null if there is none."""
    return array_item(F.split(text, pattern), index)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, regardless of locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_csv_fields(line: Column, separator: str) -> Column:
    """Parse a CSV line into unquoted fields. Returns null unless each field has no quotes or is fully quoted.

    ``from_csv`` is unsuitable because it tolerates malformed quoting and needs the field count up front.
    """
    fields = split_raw_csv_fields(line, separator)
    return F.when(line.contains('"'), F.transform(fields, unquoted)).otherwise(fields)


def split_raw_csv_fields(line: Column, separator: str) -> Column:
    """Split a CSV line like :func:`parse_csv_fields`, but keep the quotes.

    Uses no higher-order functions, so it remains eligible for whole-stage code generation.
    """
    separator_pattern = re.escape(separator)
    field_pattern = rf'("(?:[^"]++|"")*+"|[^"{separator_pattern}]*+){separator_pattern}'
    terminated_line = F.concat(line, F.lit(separator))
    quoted_fields = F.regexp_extract_all(terminated_line, F.lit(field_pattern), 1)
    return F.when(~line.contains('"'), F.split(line, separator_pattern)).when(
        terminated_line.rlike(rf"\A(?:{field_pattern})++\z"), quoted_fields
    )


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed CSV field and unescape doubled quotes."""
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def trigrams(text: Column) -> Column:
    """Return the distinct substrings of three code points, or an empty array for shorter text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))
