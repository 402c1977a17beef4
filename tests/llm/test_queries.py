"""Test the corpus queries with production settings on the smallest sample plus edge-case texts."""

import pytest

from tests.llm import brute_force
from tests.llm.support import generate_text, run_reference_sql, write_corpus
from tests.support import assert_rows_equal, read_rows
from tillhouse.llm import queries

PASSAGE = generate_text("passage", 90)
EDGE_CASE_TEXTS = [
    *(None, "", " \t\r\n", "One", "ONE", "a b c d", "A  b\vc\nd"),
    *(
        PASSAGE,
        PASSAGE,
        PASSAGE.upper(),
        f"😀 {PASSAGE}\N{NO-BREAK SPACE}",
        PASSAGE.replace(" ", "\r\n"),
    ),
    *("x" * 399, "é" * 201, "ha " * 300, "ha " * 49, "ha " * 50),
]
EDGE_CASE_BENCHMARK_ITEMS = [
    (900, "B, c!"),
    (1000, PASSAGE),
    (1000, "ha " * 12),
    (None, "one"),
    (901, None),
    (902, "?!"),
]


@pytest.fixture(scope="module")
def corpus(spark, samples, tmp_path_factory):
    edge_case_docs = [
        (-index, text, None, None, None)
        for index, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    extra_rows = {
        "documents": edge_case_docs,
        "benchmark": EDGE_CASE_BENCHMARK_ITEMS,
        "labels": [],
        "pages": [],
    }
    tables = {
        name: read_rows(samples / "sf0.001", name) + rows
        for name, rows in extra_rows.items()
    }
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="module")
def texts(corpus):
    return {row["doc_id"]: row["text"] for row in read_rows(corpus, "documents")}


def assert_schema_starts_with(df, expected_prefix):
    assert ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes).startswith(
        expected_prefix
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("near_duplicates", "n_shingles bigint, component_id bigint"),
        (
            "benchmark_overlap",
            "n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated bool",
        ),
        ("passage_dedup", "n_words bigint, n_removed bigint, kept_sha256 string"),
    ],
)
def test_query_matches_reference_sql(spark, corpus, name, columns):
    result_df = getattr(queries, name)(spark, corpus)
    assert_schema_starts_with(result_df, f"doc_id bigint, {columns}")
    assert_rows_equal(result_df, run_reference_sql(corpus, name))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        (
            "byte_dedup",
            "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
        ),
        ("line_dedup", "n_removed bigint, n_runs bigint, text string"),
    ],
)
def test_query_matches_brute_force(spark, corpus, texts, name, columns):
    result_df = getattr(queries, name)(spark, corpus)
    assert_schema_starts_with(result_df, f"doc_id bigint, {columns}")
    assert_rows_equal(result_df, getattr(brute_force, name)(texts))


def test_license_base_phrases_match_brute_force(spark, corpus, texts):
    result_df = queries.license_labels(spark, corpus)
    assert_schema_starts_with(
        result_df,
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint",
    )
    assert_rows_equal(
        result_df.drop("labels", "score"), brute_force.count_license_phrases(texts)
    )


def test_quality_base_statistics_match_brute_force(spark, corpus, texts):
    result_df = queries.quality_verdicts(spark, corpus)
    assert_schema_starts_with(
        result_df,
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint",
    )
    assert_rows_equal(
        result_df.drop("kept", "rule"), brute_force.compute_text_statistics(texts)
    )
