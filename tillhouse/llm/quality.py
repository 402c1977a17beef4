"""Quality filtering with interpretable rules over text metrics. Metrics and rules are evaluated in the JVM."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import sample_labelled_texts, with_struct_fields
from tillhouse.llm.decision_list import Rule, first_matching_rule, learn_rules
from tillhouse.llm.expressions import (
    NON_WHITESPACE_WORD_PATTERN,
    index_range,
    let,
    tokenize,
)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5


def compute_text_metrics(documents: DataFrame) -> DataFrame:
    """Add the metrics used by quality rules, plus a ``base_failed`` flag for texts that are too short or repetitive.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (code points in words);
    - ``n_symbols`` (characters in ``#*$%&|<>``) and ``n_capitals``;
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line);
    - ``n_repeat_words`` (words covered by a 5-gram that occurs more than once in the text).
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_WORD_PATTERN)
    )

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in metrics.items())
        )

    with_metrics = with_struct_fields(
        documents,
        let(
            F.array(tokenize(text, NON_WHITESPACE_WORD_PATTERN), lines),
            lambda a: build_metrics(a[0], a[1]),
        ),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return with_metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> list[Rule]:
    """Learn rejection rules from the ``quality`` column of ``labels`` (0 to reject, 1 to keep).

    Trains on the metrics of at most ``max_labelled`` documents, excluding those that fail the base checks.
    Returns no rules unless both classes are present.
    """
    features = _build_quality_features()
    with_metrics = compute_text_metrics(
        sample_labelled_texts(documents, labels, "quality", max_labelled)
    )
    rows = sorted(
        with_metrics.select(
            F.xxhash64("text"), "base_failed", "label", *features.values()
        ).collect()
    )
    training_data = np.array(
        [row[2:] for row in rows if not row.base_failed], float
    ).reshape(-1, 1 + len(features))
    return learn_rules(
        dict(zip(features, training_data.T[1:])), training_data[:, 0] == 0
    )


def apply_quality_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the :func:`compute_text_metrics` columns, the first rejecting ``rule`` (if any) and a ``kept`` flag.

    Null or empty texts have no words and are rejected. Long texts are not truncated, duplicate rows are preserved,
    and other columns pass through unless their names collide with an output column. Requires no shuffle.
    """
    evaluated = compute_text_metrics(documents).withColumn(
        "rule", first_matching_rule(rules, _build_quality_features())
    )
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def _build_quality_features() -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))

    return {
        "symbol_share": ratio("n_symbols", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "n_words": F.col("n_words"),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows of ``REPEAT_WINDOW`` words.

    Windows are compared by 64-bit hash. If the text has duplicates, the windows are sorted to make them adjacent.
    """

    def hash_window(start: Column) -> Column:
        return F.xxhash64(*(words[start + offset] for offset in range(REPEAT_WINDOW)))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.key == F.get(sorted_windows, i - 1).key) | (
                window.key == F.get(sorted_windows, i + 1).key
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    def count_from_hashes(hashes: Column) -> Column:
        windows = F.transform(
            hashes, lambda key, start: F.struct(key.alias("key"), start.alias("start"))
        )
        starts = let(F.sort_array(windows), find_duplicate_starts)
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            let(starts, count_covered_words),
        ).otherwise(0)

    return let(
        F.transform(index_range(F.size(words) - REPEAT_WINDOW + 1), hash_window),
        count_from_hashes,
    )
