import random

import pytest

from tests.llm import brute_force
from tests.llm.support import create_documents_df, apply_random_edits, generate_text
from tests.support import assert_rows_equal
from tillhouse.llm import jaccard
from tillhouse.llm.jaccard import JaccardJoin, find_near_duplicate_groups


def generate_near_duplicates():
    """Generate clusters of randomly edited texts with lengths near the size-band boundaries."""
    rng, texts = random.Random(1), []
    for cluster_id, n_words in enumerate([3, 9, 20, 36, 68, 132, 260, 6000]):
        variants = [generate_text(cluster_id, n_words)]
        for _ in range(12):
            variants.append(
                apply_random_edits(
                    rng.choice(variants), rng, rng.randint(1, 1 + n_words // 25)
                )
            )
        texts += variants
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_pairs_and_groups_match_brute_force_with_small_blocks(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr(jaccard, "SETS_PER_BLOCK", 3)
    threshold_texts = {
        1000 + n_words: generate_text("border", n_words) for n_words in (11, 12, 14)
    }
    texts = generate_near_duplicates() | threshold_texts
    join = JaccardJoin(create_documents_df(spark, texts), width, percent)
    assert_rows_equal(join.groups(), brute_force.near_duplicates(texts, width, percent))

    canonical_ids = {
        brute_force.shingle_set(texts[doc_id], width): doc_id
        for doc_id in sorted(texts, reverse=True)
    }
    expected_membership = [
        (doc_id, canonical_ids[brute_force.shingle_set(text, width)])
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(join.membership().drop("n_shingles"), expected_membership)
    expected_pairs = brute_force.find_similar_pairs(
        {doc_id: texts[doc_id] for doc_id in canonical_ids.values()}, width, percent
    )
    assert_rows_equal(
        join.pairs(),
        [(*pair, similarity) for pair, similarity in expected_pairs.items()],
    )


def test_avoids_all_pairs_comparison_for_large_clusters_and_shared_passages(
    spark, monkeypatch
):
    rng = random.Random(2)
    original = generate_text("original", 200)
    passage = generate_text("passage", 60)
    texts = {doc_id: apply_random_edits(original, rng, 2) for doc_id in range(1500)}
    texts |= {
        doc_id: f"{passage} {generate_text(doc_id, 12)}" for doc_id in range(1500, 3000)
    }
    original_verify = JaccardJoin._verified
    candidate_counts = []

    def count_and_verify(join, pairs):
        candidate_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    groups_df = find_near_duplicate_groups(create_documents_df(spark, texts))
    assert_rows_equal(
        groups_df.drop("n_shingles"),
        [(doc_id, 0 if doc_id < 1500 else doc_id) for doc_id in texts],
    )
    assert sum(candidate_counts) < 3 * len(texts)


def test_limits_arrow_batch_size_and_preserves_session_config(
    spark, monkeypatch, settings
):
    settings(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
        }
    )
    texts = {doc_id: generate_text(doc_id % 390, 3000) for doc_id in range(400)}
    original_slices = jaccard.slices

    def slice_with_size_check(batch):
        if batch.nbytes > 3_000_000:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return original_slices(batch)

    monkeypatch.setattr(jaccard, "slices", slice_with_size_check)
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, texts).coalesce(1)
    )
    assert_rows_equal(groups_df, [(doc_id, 2996, doc_id % 390) for doc_id in texts])
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "64m"


def test_rejects_invalid_similarity_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        JaccardJoin(create_documents_df(spark, {}), percent=0)
