"""Compare word, byte and line deduplication with brute force on highly repetitive, small-alphabet texts."""

import random
from itertools import pairwise, takewhile
from os.path import commonprefix

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    PYTHON_PLAN_NODES,
    create_documents_df,
    generate_text,
    collect_removed_runs,
)
from tests.support import assert_rows_equal, get_executed_plan, create_df
from tillhouse.llm import byte_repeats, doubling, passages, regions
from tillhouse.llm.byte_repeats import remove_repeated_bytes
from tillhouse.llm.doubling import rerank, build_suffix_array
from tillhouse.llm.lines import remove_repeated_lines, find_repeated_line_runs
from tillhouse.llm.passages import remove_repeated_passages, find_repeated_passages
from tillhouse.llm.scanning import mix64, window_hashes


def generate_texts_with_repeats(seed, symbols, separator, segment_length_limit):
    """Generate texts by concatenating random symbols, periodic segments and slices of earlier texts."""
    rng, sequences = random.Random(seed), [[]]
    for _ in range(80):
        sequence = []
        for _ in range(rng.randrange(5)):
            length = rng.randrange(segment_length_limit)
            source = rng.choice(sequences)
            periodic = rng.choices(symbols, k=rng.randint(1, 4)) * length
            copied = source[rng.randint(0, len(source)) :]
            sequence += rng.choice(
                [rng.choices(symbols, k=length), periodic, copied, copied]
            )[:length]
        sequences += [sequence] * rng.choice([1, 1, 1, 1, 2])
    return dict(
        zip(
            rng.sample(range(-200, 200), len(sequences)), map(separator.join, sequences)
        )
    )


def test_minimizers_match_brute_force_across_texts_and_batches(monkeypatch):
    monkeypatch.setattr(regions, "_WINDOWS_AT_ONCE", 50)
    texts = [
        text.encode() for text in generate_texts_with_repeats(1, "ab", "", 40).values()
    ]
    minimizers = regions.compute_minimizers(
        *regions.BYTES.read(texts), gram=3, window=10
    )
    expected = []
    for index, text in enumerate(texts):
        hashes = window_hashes(mix64(np.array(list(text), np.uint64)), 3) >> 32
        expected += [
            (index, start, start + hashes[start : start + 8].argmin())
            for start in range(len(text) - 9)
        ]
    actual = [
        (index, start, pos)
        for index, pos, first, last, _ in zip(*minimizers)
        for start in range(first, last + 1)
    ]
    assert actual == expected


@pytest.mark.parametrize("window", [1, 7])
def test_repeated_passages_match_brute_force_and_reference_valid_source(
    spark, many_partitions, window
):
    texts = generate_texts_with_repeats(
        window,
        ["a", "A", "é", "twelve-bytes", "a-word-of-more-than-sixteen-bytes"],
        " \n",
        25,
    )
    words = {doc_id: text.split() for doc_id, text in texts.items()}
    covered = {doc_id: set() for doc_id in texts}
    for doc_id, start, length, source_id, source_start in find_repeated_passages(
        create_documents_df(spark, texts), window
    ).collect():
        assert source_id < doc_id
        assert (
            words[doc_id][start : start + length]
            == words[source_id][source_start : source_start + length]
        )
        covered[doc_id].update(range(start, start + length))
    assert covered == brute_force.find_repeated_word_positions(texts, window)


def test_duplicate_passage_is_removed_from_every_copy_of_repeated_paragraph(spark):
    passage = generate_text("borrowed", 70)
    paragraph = (
        f"{generate_text('before', 100)} {passage} {generate_text('after', 100)}"
    )
    texts = {1: passage, 2: "\n".join([paragraph] * 3)}
    removed_runs = collect_removed_runs(
        remove_repeated_passages(create_documents_df(spark, texts))
    )
    assert removed_runs == {1: [], 2: [(100, 70), (370, 70), (640, 70)]}


def test_edge_hash_collisions_do_not_remove_unique_text(spark, monkeypatch):
    monkeypatch.setattr(
        passages,
        "window_hashes",
        lambda hashes, width: np.ones_like(hashes)[width - 1 :],
    )
    texts = {
        doc_id: f"own{doc_id} {generate_text('shared', 7)} end{doc_id}"
        for doc_id in range(5)
    }
    assert not any(
        collect_removed_runs(
            remove_repeated_passages(create_documents_df(spark, texts), window=8)
        ).values()
    )


def test_passage_removal_preserves_whitespace_of_remaining_words(spark):
    texts = {1: "a b c a b c", 2: " x\n\na b\tc y\r\nz "}
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, texts), window=3
    ).drop("removed")
    assert_rows_equal(deduplicated_df, [(1, texts[1]), (2, " x\n\ny\r\nz ")])


@pytest.mark.parametrize(
    ("min_bytes", "copies_per_task"), [(4, 128), (23, 3), (60, 128)]
)
def test_repeated_bytes_match_brute_force(
    spark, many_partitions, monkeypatch, min_bytes, copies_per_task
):
    monkeypatch.setattr(byte_repeats, "COPIES_PER_TASK", copies_per_task)
    texts = generate_texts_with_repeats(min_bytes, "abcdéè😀😁", "", 2 * min_bytes)
    positions_by_doc = brute_force.find_repeated_byte_positions(texts, min_bytes)
    rows = remove_repeated_bytes(create_documents_df(spark, texts), min_bytes).collect()
    assert len(rows) == len(texts)
    for row in rows:
        removed_positions, data = (
            positions_by_doc[row.doc_id],
            texts[row.doc_id].encode(),
        )
        assert list(map(tuple, row.removed)) == brute_force.find_contiguous_runs(
            removed_positions
        )
        assert row.kept == bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )
        assert row.text == bytes(
            255 if pos in removed_positions else byte for pos, byte in enumerate(data)
        ).decode(errors="ignore")


def test_suffix_array_and_lcp_match_brute_force(spark, many_partitions, settings):
    # As with large inputs, each sort of the same rows gets different range partition boundaries.
    settings(
        {
            "spark.sql.execution.rangeExchange.sampleSizePerPartition": "1",
            "spark.sql.exchange.reuse": "false",
        }
    )
    large_alphabet = "".join(map(chr, range(200, 600)))
    texts = {1000: large_alphabet, 1001: large_alphabet} | generate_texts_with_repeats(
        5, "abc.", "", 30
    )
    symbols = [
        (doc_id, *symbol)
        for doc_id, text in texts.items()
        for symbol in enumerate(text)
        if symbol[1] != "."
    ]
    ranked = rerank(
        create_df(spark, symbols, "doc_id bigint, position int, symbol string"),
        ["symbol"],
    )
    rows = build_suffix_array(ranked).orderBy("place").collect()
    suffixes = [texts[row.doc_id][row.position :].split(".")[0] for row in rows]
    assert [row.place for row in rows] == list(range(1, len(symbols) + 1))
    assert suffixes == sorted(suffixes)
    aligned_suffixes = (
        zip(previous, suffix) for previous, suffix in zip(["", *suffixes], suffixes)
    )
    assert [row.lcp for row in rows] == [
        len(list(takewhile(lambda pair: pair[0] == pair[1], pairs)))
        for pairs in aligned_suffixes
    ]


@pytest.mark.parametrize(("width", "longest"), [(3, 81), (16, 257)])
def test_suffixes_ending_or_diverging_at_key_boundaries_match_brute_force(
    spark, monkeypatch, width, longest
):
    monkeypatch.setattr(doubling, "KEY_WIDTH", width)
    base = "".join(random.Random(width).choices("ab", k=longest))
    lengths = [
        longest,
        *(width**level + offset for level in (1, 2) for offset in (-1, 0, 1)),
    ]
    variant_groups = [
        (
            base[:n],
            base[-n:],
            f"{base[:n]}c{base[n + 1 :]}"[:longest],
            f"{'a' * n}.{base}",
        )
        for n in lengths
    ]
    texts = [text for variants in variant_groups for text in variants]
    symbols = [
        (doc_id, *symbol)
        for doc_id, text in enumerate(texts)
        for symbol in enumerate(text)
        if symbol[1] != "."
    ]
    ranked = rerank(
        create_df(spark, symbols, "doc_id bigint, position int, symbol string"),
        ["symbol"],
    )
    rows = build_suffix_array(ranked).orderBy("place").collect()
    suffixes = [texts[row.doc_id][row.position :].split(".")[0] for row in rows]
    assert suffixes == sorted(
        texts[doc_id][position:].split(".")[0] for doc_id, position, _ in symbols
    )
    assert [row.lcp for row in rows] == [
        len(commonprefix(pair)) for pair in pairwise(["", *suffixes])
    ]


def test_long_line_runs_use_bounded_number_of_spark_jobs(spark, no_broadcasts):
    lines = [f"line {i}" for i in range(600)]
    texts = {
        1: "\n".join(lines),
        2: "\n".join(lines),
        3: "\n".join([*lines[:511], lines[0]]),
    }
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "long runs")
    try:
        runs_df = find_repeated_line_runs(create_documents_df(spark, texts))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_rows_equal(
        runs_df, [(2, 0, 511, 3, 1, 0), (2, 510, 90, 2, 1, 510), (3, 0, 511, 3, 1, 0)]
    )
    assert len(sc.statusTracker().getJobIdsForGroup("long runs")) <= 70


def test_repeated_lines_match_brute_force(spark, many_partitions):
    texts = generate_texts_with_repeats(
        6,
        ["a", " a\r", "b", "}", "", "\t", "é", "a long line", "another long one"],
        "\n",
        9,
    )
    result_df = remove_repeated_lines(
        create_documents_df(spark, texts), min_lines=3, min_chars=10
    )
    assert_rows_equal(
        result_df.drop("removed"),
        [(row[0], row[3]) for row in brute_force.line_dedup(texts, 3, 10)],
    )
    assert not [
        node for node in PYTHON_PLAN_NODES if node in get_executed_plan(result_df)
    ]


def test_line_run_reports_full_length_and_first_occurrence(spark):
    texts = {1: "x\na\nb\nc\nd\ne\ny", 2: "a\nb\nc\nd\ne\nz", 3: "w\nv\na\nb\nc\nd\ne"}
    runs_df = find_repeated_line_runs(create_documents_df(spark, texts))
    assert_rows_equal(runs_df, [(2, 0, 5, 3, 1, 1), (3, 2, 5, 3, 1, 1)])
