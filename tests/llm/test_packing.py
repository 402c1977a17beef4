import random
import zlib
from collections import defaultdict
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import create_documents_df, generate_text
from tests.support import collect_row_counts, read_rows
from tillhouse.llm.packing import (
    Placement,
    pack_balanced,
    pack_documents,
    training_cost,
)
from tillhouse.llm.queries import packed_sequences
from tillhouse.llm.tokens import Encoder, default_tokenizer_file


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library(name):
    path = Path(default_tokenizer_file()).with_name(name)
    encoder = Encoder(path.read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(str(path))
    rng = random.Random(7)
    parts = [
        *" \n\t\r\0\x1c\x85\xa0 　'1½é中😀!",
        "  ",
        "'s",
        "'LL",
        "the",
        "ing",
        "<|endoftext|>",
        "<|",
    ]
    for text in [
        "",
        " " * 1_100_000 + "a",
        *("".join(rng.choices(parts, k=30)) for _ in range(500)),
    ]:
        assert (
            encoder.encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_assigns_item_to_lowest_cost_sequence_and_splits_only_when_none_fits():
    expected_prefix = [
        Placement(0, 0, 6, 0, 0),
        Placement(1, 0, 4, 1, 0),
        Placement(2, 0, 3, 1, 4),
    ]
    assert list(pack_balanced([6, 4, 3, 2], 10, lambda n: n * n)) == [
        *expected_prefix,
        Placement(3, 0, 2, 1, 7),
    ]
    assert list(pack_balanced([7, 7, 6], 10, lambda n: n * n))[2:] == [
        Placement(2, 0, 3, 0, 7),
        Placement(2, 3, 3, 1, 7),
    ]


def test_balanced_packing_has_lower_cost_variance_than_concatenation():
    rng = random.Random(8)
    cost_fn = partial(training_cost, model_width=64)
    lengths = [min(1 + int(rng.lognormvariate(4, 1)), 400) for _ in range(3000)]
    balanced_costs = defaultdict(float)
    for placement in pack_balanced(lengths, 1024, cost_fn):
        balanced_costs[placement.sequence] += cost_fn(placement.length)
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, sum(lengths), 1024))
    concat_costs = np.bincount(boundaries[:-1] // 1024, cost_fn(np.diff(boundaries)))[
        :-1
    ]
    assert np.std(list(balanced_costs.values())) < 0.5 * concat_costs.std()


def test_segments_reconstruct_documents_and_fill_sequences(spark, samples):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    rows = read_rows(samples / "sf0.01", "documents")
    token_ids = {
        row["doc_id"]: [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0]
        for row in rows
    }
    segments = packed_sequences(spark, str(samples / "sf0.01")).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert (segment.start, segment.doc_tokens) == (
            doc_lengths[segment.doc_id],
            len(token_ids[segment.doc_id]),
        )
        assert segment.ids_crc32 == zlib.crc32(
            np.array(
                token_ids[segment.doc_id][segment.start :][: segment.length], "<u4"
            )
        )
        doc_lengths[segment.doc_id] += segment.length
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert max(sequence_lengths.values()) == 1024
    assert sum(sequence_lengths.values()) > 0.998 * 1024 * len(sequence_lengths)


def test_packing_is_independent_of_input_partitioning(spark):
    docs_df = create_documents_df(
        spark, {doc_id: generate_text(doc_id % 9, doc_id % 13) for doc_id in range(60)}
    )
    pack = partial(
        pack_documents,
        tokenizer_file=default_tokenizer_file(),
        capacity=16,
        chunks_per_shard=20,
    )
    assert collect_row_counts(pack(docs_df.coalesce(1))) == collect_row_counts(
        pack(docs_df.repartition(5))
    )
