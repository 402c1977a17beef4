"""Column expressions for text and arrays. All of them run in the JVM."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = string.whitespace

# Words delimited by ASCII whitespace, and words delimited by any ASCII character except digits and lowercase letters.
NON_WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def tokenize(text: Column, pattern: str) -> Column:
    """Return the words matching ``pattern`` in order, or an empty array for null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def nested_literal(value: list | dict, schema: str) -> Column:
    """Encode nested lists and dicts as a single constant expression, regardless of their size."""
    return F.from_json(F.lit(json.dumps(value)), schema)
