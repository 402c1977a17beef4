import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.support import PYTHON_PLAN_NODES, create_documents_df
from tests.support import assert_rows_equal, get_executed_plan
from tillhouse.llm.corpus import read_table
from tillhouse.llm.decision_list import Condition, learn_rules
from tillhouse.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    compute_text_metrics,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(9)
    parts = ["a ", "a ", "b ", "😀\n", "#|", "\n", "\r\n", "\N{NO-BREAK SPACE}", "\v"]
    texts = {doc_id: "".join(rng.choices(parts, k=doc_id)) for doc_id in range(150)}
    assert_rows_equal(
        compute_text_metrics(create_documents_df(spark, texts)).select(*BASE_COLUMNS),
        brute_force.compute_text_statistics(texts),
    )


def test_recovers_true_rules_from_noisy_labels_without_redundant_conditions():
    rng = np.random.default_rng(10)
    features = {name: rng.random(3000).round(2) for name in ("a", "b", "c", "noise")}
    true_labels = (features["a"] > 0.8) | (
        (features["b"] > 0.6) & (features["c"] <= 0.3)
    )
    rules = learn_rules(features, true_labels ^ (rng.random(3000) < 0.02))
    assert [sorted(condition.statistic for condition in rule) for rule in rules] == [
        ["a"],
        ["b", "c"],
    ]
    predictions = np.any(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (predictions == true_labels).mean() > 0.99


def test_empty_or_single_class_labels_produce_no_rules():
    for targets in ([], [True] * 9, [False] * 9):
        assert (
            learn_rules({"a": np.arange(len(targets))}, np.array(targets, bool)) == []
        )


def test_reports_first_matching_rule_without_shuffle_or_python_udfs(spark):
    rules = [
        (Condition("n_words", True, 11), Condition("symbol_share", True, 0)),
        (Condition("n_words", True, 10),),
    ]
    ten_words = "a b c d e f g h i j"
    result_df = apply_quality_rules(
        create_documents_df(
            spark,
            {1: ten_words, 2: f"{ten_words} k l", 3: f"{ten_words} # #", 4: "short"},
        ),
        rules,
    )
    rejected_rows = [
        (2, "n_words > 10", False),
        (3, "n_words > 11 AND symbol_share > 0", False),
        (4, None, False),
    ]
    assert_rows_equal(
        result_df.select("doc_id", "rule", "kept"), [(1, None, True), *rejected_rows]
    )
    assert not [
        node
        for node in ("Exchange", *PYTHON_PLAN_NODES)
        if node in get_executed_plan(result_df)
    ]


def test_learned_rules_generalize_to_holdout_labels(spark, samples):
    docs_df, labels_df = (
        read_table(spark, str(samples / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    is_train = F.col("doc_id") % 2 == 0
    result_df = apply_quality_rules(
        docs_df, learn_quality_rules(docs_df, labels_df.filter(is_train))
    )
    holdout_rows = (
        result_df.join(labels_df.filter(~is_train), "doc_id")
        .select("base_failed", "kept", "quality")
        .collect()
    )
    assert (
        np.mean(
            [row.kept == row.quality for row in holdout_rows if not row.base_failed]
        )
        > 0.97
    )
