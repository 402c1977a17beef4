"""Edge-case tests for every operator: nulls, empty or long text, duplicates, column name collisions and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_documents_df, generate_text
from tests.support import collect_row_counts, create_df
from tillhouse.llm.byte_repeats import remove_repeated_bytes
from tillhouse.llm.decontamination import find_benchmark_matches
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.lines import remove_repeated_lines
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.quality import apply_quality_rules, learn_quality_rules
from tillhouse.llm.tokens import default_tokenizer_file
from tillhouse.llm.toxicity import fit_toxicity
from tillhouse.llm.url_examples import build_seed_examples
from tillhouse.llm.urls import filter_urls

TEXT = generate_text("text", 120)
LONG = "\n".join([generate_text("long", 150_000), "all rights reserved", TEXT])
ROWS = [
    (1, None),
    (2, ""),
    (3, TEXT),
    (3, TEXT),
    (3, "~"),
    (3, None),
    (4, TEXT),
    (5, LONG),
    *[(None, TEXT)] * 2,
]

# Names that collide with the operators' intermediate columns, plus some that need quoting.
PASSTHROUGH_COLUMNS = (
    *(
        "result",
        "_result",
        "Place",
        "features",
        "probability",
        "prediction",
        "raw_score",
        "label",
        "document",
    ),
    *(
        "page",
        "grams",
        "count",
        "rank",
        "size",
        "start",
        "length",
        "digest",
        "cut",
        "words",
        "a.b",
        "c `d`",
    ),
)
RESULT_COLUMNS = (
    "Score",
    "n_words",
    "removed",
    "kept",
    "rule",
    "host",
    "matches",
    "notices",
)


def create_labels_df(rows):
    labels = [
        (1, 1, 0),
        (2, 1, 0),
        (3, 0, 1),
        (3, 0, 1),
        (4, None, None),
        (5, 1, 0),
        (None, 0, 1),
    ]
    return create_df(rows.sparkSession, labels, "doc_id bigint, quality int, toxic int")


def create_benchmark_df(rows):
    return create_df(
        rows.sparkSession, [(1, TEXT), (None, None)], "item_id bigint, text string"
    )


def as_urls(rows):
    return filter_urls(
        rows.withColumn("url", F.concat(F.lit("://"), "text")),
        build_seed_examples(rows.sparkSession),
    )


def by_quality(rows):
    return apply_quality_rules(rows, learn_quality_rules(rows, create_labels_df(rows)))


# Each row-level annotator, paired with a SQL predicate that every output row must satisfy.
ANNOTATOR_CASES = {
    "urls": (
        as_urls,
        "length(host) = ifnull(length(text), 0) AND verdict IN ('allow', 'block')",
    ),
    "toxicity": (
        lambda rows: fit_toxicity(rows, create_labels_df(rows), trees=2).score(rows),
        "score BETWEEN 0 AND 1",
    ),
    "benchmark": (
        lambda rows: find_benchmark_matches(rows, create_benchmark_df(rows)),
        "size(matches) = int(n_words > 1)",
    ),
    "licenses": (
        scan_licenses,
        "notices.start = if(doc_id <=> 5, array(150000L), array())",
    ),
    "quality": (by_quality, "kept = (n_words > 1)"),
}
DEDUP_FUNCTIONS = [
    remove_repeated_passages,
    remove_repeated_bytes,
    remove_repeated_lines,
]


def create_df_with_extra_columns(spark, rows):
    extra_columns = {
        name: F.lit("mine") for name in (*PASSTHROUGH_COLUMNS, *RESULT_COLUMNS)
    }
    return create_df(spark, rows, "doc_id bigint, text string").withColumns(
        extra_columns
    )


def assert_columns_pass_through(rows):
    for row in rows:
        assert {row[name] for name in PASSTHROUGH_COLUMNS} == {"mine"}
        assert max(Counter(name.lower() for name in row.__fields__).values()) == 1


@pytest.mark.parametrize("name", ANNOTATOR_CASES)
def test_annotator_preserves_all_rows_and_processes_full_text(spark, name):
    annotate, predicate = ANNOTATOR_CASES[name]
    rows = (
        annotate(create_df_with_extra_columns(spark, ROWS))
        .withColumn("as_expected", F.expr(predicate))
        .collect()
    )
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(ROWS)
    assert all(row.as_expected for row in rows)
    assert_columns_pass_through(rows)
    assert annotate(create_df_with_extra_columns(spark, [])).collect() == []


@pytest.mark.parametrize("remove", DEDUP_FUNCTIONS)
def test_dedup_returns_one_row_per_id_and_preserves_null_id_text(spark, remove):
    rows = remove(create_df_with_extra_columns(spark, ROWS)).collect()
    first_occurrence_text = "" if remove is remove_repeated_bytes else TEXT
    expected = [
        (1, None),
        (2, ""),
        (3, first_occurrence_text),
        (4, ""),
        (5, LONG.removesuffix(f"\n{TEXT}")),
        (None, TEXT),
    ]
    assert Counter(
        (row.doc_id, row.text and row.text.rstrip()) for row in rows
    ) == Counter(expected)
    assert_columns_pass_through(rows)
    assert remove(create_df_with_extra_columns(spark, [])).collect() == []


@pytest.mark.parametrize("remove", DEDUP_FUNCTIONS)
def test_dedup_removes_multi_megabyte_duplicate_as_single_span(spark, remove):
    shared_text = "\n".join(
        generate_text(line_number, 10) for line_number in range(40_000)
    )
    deduped_row = (
        remove(
            create_documents_df(
                spark, {1: f"<\n{shared_text}\n>", 2: f"[\n{shared_text}\n]"}
            )
        )
        .filter("doc_id = 2")
        .first()
    )
    assert "".join(deduped_row.text.split()) == "[]"
    assert len(deduped_row.removed) == 1


def test_drops_near_duplicates_but_keeps_empty_texts_and_null_ids(spark):
    rows = drop_near_duplicates(
        create_df_with_extra_columns(spark, [*ROWS, (6, ""), (7, f"{LONG} more")])
    ).collect()
    expected = [(1, None), (2, ""), (3, TEXT), (5, LONG), (6, ""), (None, TEXT)]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    assert_columns_pass_through(rows)
    assert drop_near_duplicates(create_df_with_extra_columns(spark, [])).collect() == []


def test_packs_each_document_once_and_empty_document_as_eos_token(spark):
    segments_df = pack_documents(
        create_df_with_extra_columns(spark, ROWS), default_tokenizer_file()
    )
    packed_totals = collect_row_counts(
        segments_df.groupBy("doc_id", "doc_tokens").agg(F.sum("length"))
    )
    token_counts = {
        doc_id: length
        for doc_id, doc_tokens, length in packed_totals
        if doc_tokens == length
    }
    assert len(packed_totals) == len(token_counts) == 6
    assert (
        1
        == token_counts[1]
        == token_counts[2]
        < token_counts[3]
        == token_counts[4]
        == token_counts[None]
        < 150_000
        < token_counts[5]
    )
    assert (
        pack_documents(
            create_df_with_extra_columns(spark, []), default_tokenizer_file()
        ).collect()
        == []
    )
