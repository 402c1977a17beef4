"""Tests for toxicity scoring. The insults and obfuscated spellings are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_documents_df, generate_text, write_corpus
from tests.support import assert_rows_equal, create_df, read_rows
from tillhouse.llm.corpus import read_table
from tillhouse.llm.lexicon import SEED_STEMS, Example, select_stems
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.toxicity import FeatureExtractor, fit_toxicity


def test_held_out_predictions_meet_precision_recall_and_calibration_thresholds(
    spark, samples
):
    folder = str(samples / "sf0.1")
    held_out_df = (
        toxicity_scores(spark, folder)
        .filter("held_out")
        .join(read_table(spark, folder, "labels"), "doc_id")
    )
    true_positives = F.sum(F.col("predicted") * F.col("toxic"))
    metrics = (
        true_positives / F.sum("predicted"),
        true_positives / F.sum("toxic"),
        F.avg(F.col("score") - F.col("toxic")),
    )
    precision, recall, bias = held_out_df.agg(*metrics).first()
    assert precision > 0.95
    assert recall > 0.85
    assert abs(bias) < 0.02


def test_scores_are_independent_of_held_out_labels_metadata_and_row_order(
    spark, samples, tmp_path
):
    folder = samples / "sf0.001"
    scores = toxicity_scores(spark, str(folder)).collect()
    held_out_ids = {row.doc_id for row in scores if row.held_out}
    labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out_ids)}
        for row in read_rows(folder, "labels")
    ]
    rows = [
        row | {"lang": None, "source": "other"}
        for row in reversed(read_rows(folder, "documents"))
    ]
    assert_rows_equal(
        toxicity_scores(spark, write_corpus(tmp_path, documents=rows, labels=labels)),
        scores,
    )


def test_features_handle_obfuscation_and_measure_pronoun_proximity():
    extractor = FeatureExtractor({"idiot ": 3.0, "grok": 1.0})
    features = extractor.read(b"YOU 1d10t, groks! idiotype")
    assert (features.evidence, features.lexicon_density, features.insult_density) == (
        4.0,
        0.5,
        0.25,
    )
    assert (features.capital_rate, features.obfuscation_rate) == (3 / 26, 2 / 26)
    assert (
        features.second_person_proximity
        > extractor.read(b"you are not the idiot").second_person_proximity
        > 0
    )
    assert not any(extractor.read(b""))


def test_lexicon_selects_predictive_stems_and_ignores_incidental_words_in_duplicates():
    duplicates = [Example(0, True, ["harmless", "idiot ", "moron "])] * 50
    other_examples = [Example(0, True, ["grok", "grokk", "often"])] * 5 + [
        Example(0, False, ["often"])
    ] * 20
    assert set(select_stems(duplicates + other_examples)) - SEED_STEMS == {"grokk"}


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.0), ([(1, 1)], 1.0), ([(1, 0), (1, 1), (2, None), (None, 1), (2, 7)], 0.0)],
)
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    documents_df = create_documents_df(spark, {1: generate_text(1, 20), 2: None})
    model = fit_toxicity(
        documents_df, create_df(spark, labels, "doc_id bigint, toxic int")
    )
    assert_rows_equal(model.score(documents_df).drop("text"), [(1, score), (2, score)])
