import pytest

from tests.llm import brute_force
from tests.llm.support import (
    PYTHON_PLAN_NODES,
    create_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import assert_rows_equal, get_executed_plan
from tillhouse.llm.license_templates import NOTICE_TEMPLATES, Template
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.queries import license_labels

(MIT_GRANT,) = (
    notice.text
    for notice in NOTICE_TEMPLATES
    if notice.text.startswith("Permission is hereby")
)


def test_detects_each_notice_with_correct_offset_and_label(spark):
    texts = {
        doc_id: f"{generate_text(doc_id, 7)}\n{notice.text} {generate_text(doc_id, 3)}"
        for doc_id, notice in enumerate(NOTICE_TEMPLATES)
    }
    scanned_df = scan_licenses(create_documents_df(spark, texts), NOTICE_TEMPLATES)
    expected = [
        (doc_id, 7, notice.label, 1.0, False)
        for doc_id, notice in enumerate(NOTICE_TEMPLATES)
    ]
    assert_rows_equal(scanned_df.selectExpr("doc_id", "inline(notices)"), expected)
    assert not [
        node
        for node in ("Exchange", *PYTHON_PLAN_NODES)
        if node in get_executed_plan(scanned_df)
    ]


def test_fuzzy_match_allows_edits_but_rejects_altered_key_phrases_and_reordering(spark):
    # The modified notices are synthetic test data.
    texts = {
        1: MIT_GRANT.replace("any person", "any natural person").replace(
            "associated", "related"
        ),
        2: MIT_GRANT.replace("is hereby granted", "is hereby not granted"),
        3: " ".join(sorted(MIT_GRANT.split())),
        4: "is hereby granted free of charge without restriction",
    }
    (match,) = (
        scan_licenses(create_documents_df(spark, texts))
        .selectExpr("doc_id", "inline(notices)")
        .collect()
    )
    assert (match.doc_id, match.start, match.label) == (1, 0, "mit")
    assert 0.9 < match.coverage < 1


def test_counts_every_exact_match_of_short_phrases(spark, tmp_path):
    phrases = [
        "CC-BY cc_by cc cc by by",
        "by cc",
        "cc x by",
        "All rights\nRESERVED",
        "all rights réserved",
        "écc by",
    ]
    texts = dict(
        enumerate(
            [
                *phrases,
                "rights reserved all",
                "general public licenses; general public license",
                None,
            ]
        )
    )
    corpus_dir = write_corpus(
        tmp_path, documents=[(*row, None, None, None) for row in texts.items()]
    )
    assert_rows_equal(
        license_labels(spark, corpus_dir).drop("labels", "score"),
        brute_force.count_license_phrases(texts),
    )


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="have a word"):
        scan_licenses(create_documents_df(spark, {}), [Template("none", "?!")])
