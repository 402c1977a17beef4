"""Packs tokenized documents into full training sequences, balanced by estimated compute cost."""

from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import deduplicate_documents
from tillhouse.llm.scanning import slices
from tillhouse.llm.tokens import Encoder

CHUNKS_PER_SHARD = 2048


class Placement(NamedTuple):
    """Assignment of ``length`` tokens of ``item``, beginning at ``start``, to ``sequence`` at ``offset``."""

    item: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    model_width: int = 1024,
    chunks_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per document segment.

    Each document is encoded as ``doc_tokens`` token ids, ending with ``end_id``. A segment stores ``length`` of
    them, beginning at ``start``, as little-endian 32-bit ``ids``, and is placed in ``sequence_id`` at ``offset``.
    Its ``cost`` is estimated by :func:`training_cost`. Sequence ids are unique but not consecutive.

    Documents are split into chunks of ``capacity`` tokens and hash-partitioned into shards of roughly
    ``chunks_per_shard`` or fewer, which avoids skew from long documents or hot sources. This is the only shuffle.
    Each shard is packed by :func:`pack_balanced` and needs less than one sequence of padding.

    A null or empty text encodes to just ``end_id``. Rows are deduplicated by id, rows with a null id are still
    packed, and other columns are ignored. The layout is independent of input row order.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = deduplicate_documents(
        documents.select(F.col("doc_id").cast("bigint"), "text")
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in batches:
            for rows, slice_texts in slices(batch["text"], 2 << 20):
                encoded = [
                    np.append(encoder.encode(text.decode(errors="replace")), end_id)
                    for text in slice_texts
                ]
                yield _build_chunks(batch["doc_id"][rows], encoded, capacity)

    def pack_shard(chunks: pa.Table) -> pa.Table:
        return _pack_chunks(
            chunks,
            num_shards,
            capacity,
            lambda length: training_cost(length, model_width),
        )

    # Every token is at least one byte, which gives an upper bound on the chunk count before tokenizing.
    max_chunks = F.sum(1 + F.floor(F.zeroifnull(F.octet_length("text")) / capacity))
    num_shards = 1 + (texts.agg(max_chunks).first()[0] or 0) // chunks_per_shard
    chunk_schema = (
        "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
    )
    chunk_hash = F.xxhash64("doc_id", "start", "ids")
    sharded = texts.mapInArrow(tokenize_and_chunk, chunk_schema).withColumn(
        "shard", F.pmod(chunk_hash, F.lit(num_shards))
    )
    return sharded.groupBy("shard").applyInArrow(
        pack_shard, f"{chunk_schema}, sequence_id bigint, offset bigint, cost double"
    )


def training_cost(length: int | np.ndarray, model_width: int) -> float | np.ndarray:
    """Estimate a segment's compute cost, in units of one token's dense-layer cost.

    Assumes attention is restricted to the segment. A transformer layer of width d takes 24 d^2 operations per
    token for the dense layers and 4 d per token pair for attention.
    """
    return length + length * length / (6 * model_width)


def pack_balanced(
    lengths: Sequence[int], capacity: int, cost_fn: Callable[[int], float]
) -> Iterator[Placement]:
    """Greedily assign items, longest first, to the lowest-cost sequence that fits. Ties go to the lower index.

    Uses the minimum number of sequences needed for the total token count. An item that fits in no sequence is
    split: it fills the sequence with the most free space, and the remainder is requeued by its new length.
    """
    pending = [(-length, item, 0) for item, length in enumerate(lengths)]
    heapify(pending)
    candidates = [
        (0.0, sequence, 0) for sequence in range(-(-sum(lengths) // capacity))
    ]
    too_full: list[tuple[int, float, int]] = []
    while pending:
        neg_length, item, start = heappop(pending)
        length = -neg_length
        while too_full and too_full[0][0] + length <= capacity:
            used_tokens, total_cost, sequence = heappop(too_full)
            heappush(candidates, (total_cost, sequence, used_tokens))
        while candidates and candidates[0][2] + length > capacity:
            total_cost, sequence, used_tokens = heappop(candidates)
            heappush(too_full, (used_tokens, total_cost, sequence))
        if candidates:
            total_cost, sequence, used_tokens = heappop(candidates)
        else:
            used_tokens, total_cost, sequence = heappop(too_full)
            free_tokens = capacity - used_tokens
            heappush(pending, (free_tokens - length, item, start + free_tokens))
            length = free_tokens
        yield Placement(item, start, length, sequence, used_tokens)
        heappush(
            candidates, (total_cost + cost_fn(length), sequence, used_tokens + length)
        )


def _build_chunks(
    doc_ids: pa.Array, encoded: list[np.ndarray], capacity: int
) -> pa.RecordBatch:
    """Split encoded documents into chunks, storing token ids in the smallest dtype that fits to reduce shuffle size.

    The dtype can be recovered from a chunk's byte size and token count.
    """
    rows = []
    for doc_index, ids in enumerate(encoded):
        downcast_ids = ids.astype(np.min_scalar_type(ids.max()).newbyteorder("<"))
        for start in range(0, len(ids), capacity):
            chunk = downcast_ids[start : start + capacity]
            rows.append((doc_index, start, len(chunk), chunk.tobytes(), len(ids)))
    doc_indices, *columns = map(pa.array, zip(*rows))
    return pa.record_batch(
        [doc_ids.take(doc_indices), *columns],
        ["doc_id", "start", "length", "ids", "doc_tokens"],
    )


def _pack_chunks(
    chunks: pa.Table, num_shards: int, capacity: int, cost_fn: Callable
) -> pa.Table:
    chunks = chunks.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    sizes = chunks["length"].to_pylist()
    ids = [
        np.frombuffer(data, f"<u{len(data) // size}")
        for data, size in zip(chunks["ids"].to_pylist(), sizes)
    ]
    placements = list(pack_balanced(sizes, capacity, cost_fn))
    items, starts, lengths, sequences, offsets = np.array(placements).T
    return pa.table(
        {
            "doc_id": chunks["doc_id"].take(items),
            "start": chunks["start"].to_numpy()[items] + starts,
            "length": lengths,
            "ids": [
                ids[p.item][p.start :][: p.length].astype("<u4").tobytes()
                for p in placements
            ],
            "doc_tokens": chunks["doc_tokens"].take(items),
            "sequence_id": sequences * num_shards + chunks["shard"][0].as_py(),
            "offset": offsets,
            "cost": cost_fn(lengths),
        }
    )
