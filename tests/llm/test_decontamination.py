import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.support import create_documents_df
from tests.support import assert_rows_equal, get_executed_plan, create_df
from tillhouse.llm.decontamination import (
    BLOCK_BYTES,
    SHARD_BYTES,
    decontaminate,
    find_benchmark_matches,
    build_suffix_array,
)


@pytest.mark.parametrize("letters", [1, 2, 30])
def test_suffix_array_is_sorted(letters):
    rng = random.Random(letters)
    symbols = [
        rng.randint(1, letters) if rng.random() > 0.02 else 0 for _ in range(2000)
    ] + [0]
    suffix_array = build_suffix_array(np.array(symbols)).tolist()
    suffixes = [symbols[start : symbols.index(0, start)] for start in suffix_array]
    assert sorted(suffix_array) == np.flatnonzero(symbols).tolist()
    assert suffixes == sorted(suffixes)


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"), [(SHARD_BYTES, BLOCK_BYTES), (200, 100)]
)
def test_maximal_matches_equal_brute_force_across_shard_and_block_sizes(
    spark, shard_bytes, block_bytes
):
    rng = random.Random(3)

    def generate_random_text(n_words):
        return "".join(rng.choice(["a ", "A, ", "b-", "é\n"]) for _ in range(n_words))

    items = [
        (f"item {i}", generate_random_text(n_words))
        for i, n_words in enumerate([0, 2, 3, 4, 9, 15, 30, 30])
    ]
    items += [("same", "a " * 20)]
    texts = {doc_id: generate_random_text(rng.randrange(60)) for doc_id in range(40)}
    texts |= {
        40: "a " * 33,
        41: f"x {items[6][1]} x {items[6][1]}{items[7][1]}",
        42: None,
    }
    benchmark_df = create_df(spark, items * 2, "item_id string, text string")
    matches_df = find_benchmark_matches(
        create_documents_df(spark, texts), benchmark_df, 4, shard_bytes, block_bytes
    )
    expected = [
        (doc_id, item_id, *match)
        for doc_id, text in texts.items()
        for item_id, item_text in items
        for match in brute_force.find_maximal_matches(text, item_text, 4)
    ]
    assert_rows_equal(matches_df.selectExpr("doc_id", "inline(matches)"), expected)


def test_drops_contaminated_documents_without_shuffle_or_cross_document_matches(spark):
    docs_df = create_documents_df(
        spark, {1: "one two", 2: "three four", 3: "So: TWO, three; four."}
    ).coalesce(1)
    clean_df = decontaminate(
        docs_df,
        create_df(spark, [(7, "one two three four")], "item_id int, text string"),
        window=3,
    )
    assert_rows_equal(clean_df, [(1, "one two"), (2, "three four")])
    assert "Exchange" not in get_executed_plan(clean_df)
