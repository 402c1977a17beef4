"""Tests that compare edit distance, trigram similarity and proximity joins with brute-force results."""

import random
import string

import pytest

from tests import brute_force
from tests.support import assert_rows_equal, create_df, capture_return_values
from tillhouse.operators import edit_distance, proximity, similarity


def add_typos(rng, text, num_edits, alphabet):
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(
    ("max_edits", "crowd"),
    [(2, edit_distance.BUCKET_SPLIT_THRESHOLD), (2, 1), (1, 1), (3, 2), (0, 1)],
)
def test_edit_distance_join_matches_brute_force(spark, max_edits, crowd):
    rng = random.Random(7)
    names = [
        "",
        *("".join(rng.choices("ab😀", k=rng.randint(1, 9))) for _ in range(60)),
    ]
    names += [f"chainstore{rng.randrange(1000):03}" for _ in range(90)]
    left = [(rng.choice("xxxxxy"), name) for name in names]
    right = [
        (block, add_typos(rng, name, rng.randint(0, 3), "ab1")) for block, name in left
    ]
    distances = {
        (x, a, b, brute_force.edit_distance(a, b))
        for x, a in left
        for y, b in right
        if x == y
    }
    input_dfs = (
        create_df(spark, rows, "block string, name string") for rows in (left, right)
    )
    matches_df = edit_distance.edit_distance_join(
        *input_dfs, "block", "name", max_edits, crowd
    )
    assert_rows_equal(
        matches_df, [match for match in distances if match[-1] <= max_edits]
    )


@pytest.mark.parametrize("crowd", [similarity.CROWD, 1])
def test_find_similar_texts_matches_brute_force(spark, crowd):
    rng = random.Random(8)
    alphabet = "abcdefghij 😀"
    texts = {
        "",
        "ab",
        "abcdef",
        "abcdefg",
        "aaa",
        "aaaa",
        "x" * 3000 + "abcdefgh",
        "x" * 2000 + "abcdefghi",
    }
    texts |= {
        f"one and the same long template {rng.randrange(10_000):04}" for _ in range(100)
    }
    for _ in range(40):
        original = "".join(rng.choices(alphabet, k=rng.randint(10, 80)))
        texts |= {
            add_typos(rng, original, num_edits, alphabet) for num_edits in range(4)
        }
    pairs_df = similarity.find_similar_texts(
        create_df(spark, [(text,) for text in texts], "text string"), "text", 0.8, crowd
    )
    expected = brute_force.find_similar_pairs(texts, 0.8)
    assert_rows_equal(
        pairs_df.select("a.text", "b.text", "similarity"),
        [(*pair, score) for pair, score in expected.items()],
    )


def test_blocking_prunes_candidate_pairs_for_names_with_common_prefix(
    spark, monkeypatch
):
    rng = random.Random(13)
    suffixes = {"".join(rng.choices(string.ascii_letters, k=8)) for _ in range(2000)}
    names_df = create_df(
        spark,
        [("x", f"enamel cake stand with a lid {suffix}") for suffix in suffixes],
        "block string, name string",
    )
    trigram_candidates = capture_return_values(
        monkeypatch, similarity, "pairs_by_block"
    )
    segment_candidates = capture_return_values(
        monkeypatch, edit_distance, "union_by_name"
    )
    similarity.find_similar_texts(names_df, "name", 0.8)
    edit_distance.edit_distance_join(names_df, names_df, "block", "name", 2)
    assert trigram_candidates[0].distinct().count() < len(suffixes) ** 2 / 100
    assert segment_candidates[0].distinct().count() < len(suffixes) ** 2 / 20


@pytest.mark.parametrize("leaf_positions", [proximity.MAX_LEAF_POSITIONS, 2])
def test_neighbours_match_brute_force_for_dense_cluster_date_line_and_pole(
    spark, leaf_positions
):
    rng = random.Random(9)
    dense_cluster = [(rng.gauss(10, 0.005), rng.gauss(50, 0.005)) for _ in range(400)]
    date_line = [
        (rng.choice([-1, 1]) * rng.uniform(179.99, 180), rng.uniform(0, 0.01))
        for _ in range(40)
    ]
    pole = [(rng.uniform(-180, 180), rng.uniform(89.99, 90)) for _ in range(40)]
    positions = [
        *dense_cluster,
        *dense_cluster[:5] * 3,
        *date_line,
        *pole,
        (1.0, 90.0),
        (2.0, 90.0),
        (-60.0, -30.0),
    ]
    rows = [(site, *coords) for site, coords in enumerate(positions)]
    sites_df = create_df(spark, rows, "site int, longitude double, latitude double")
    actual = proximity.with_neighbours(sites_df, 500.0, leaf_positions).collect()
    assert sorted(row.site for row in actual) == list(range(len(positions)))
    for row in actual:
        others = (coords for site, coords in enumerate(positions) if site != row.site)
        distances = [
            metres
            for coords in others
            if (
                metres := brute_force.great_circle_distance(positions[row.site], coords)
            )
            <= 500
        ]
        assert (row.neighbours, row.nearest_metres) == (
            len(distances),
            pytest.approx(min(distances, default=None), abs=1e-6),
        )
