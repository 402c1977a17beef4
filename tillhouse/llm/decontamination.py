"""Detect benchmark contamination in training documents by binary search over word-level suffix arrays.

Each task splits its documents into shards of a few megabytes, builds a suffix array per shard and searches it for
all benchmark suffixes. The corpus is read once and never shuffled, so duplicates and skewed sources add no overhead.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import with_struct_fields
from tillhouse.llm.scanning import (
    ALNUM_LOWER_TABLE,
    TokenizedTexts,
    concat_ranges,
    slices,
)

SHARD_BYTES = 3 << 20
BLOCK_BYTES = 8 << 20


class _BenchmarkBlock(NamedTuple):
    """Benchmark items encoded as 1-based indices into ``vocabulary``. Each item is terminated by -1."""

    item_ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    shortest_match: np.ndarray
    suffix_starts: np.ndarray
    suffix_items: np.ndarray


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words`` and ``matches``: the ``item_id``, ``start`` word and ``length`` of each maximal exact match.

    A match covers at least ``window`` consecutive words of an item, or all words of a shorter item, and is not
    contained in a longer match with that item. ASCII case and punctuation are ignored. The benchmark, with columns
    ``item_id`` and ``text``, is broadcast in blocks of about ``block_bytes``, and every document is checked against
    each block.

    Null and empty texts on either side never match. Duplicate items count once, and an item without an id is
    reported with a null id. Long texts are not truncated, duplicate documents are kept, and other columns pass
    through unless their names collide with an output column.
    """
    return with_struct_fields(
        documents, _build_search_column(benchmark, window, shard_bytes, block_bytes)
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows, unchanged, for which :func:`find_benchmark_matches` finds no match."""
    return documents.filter(
        F.size(
            _build_search_column(benchmark, window, SHARD_BYTES, BLOCK_BYTES).matches
        )
        == 0
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the positions of all non-zero symbols, sorted by their suffix up to the next zero.

    The last symbol must be zero. Uses prefix doubling: each pass sorts the remaining ties on a prefix twice as long.
    """
    suffix_array = np.flatnonzero(symbols)
    terminators = np.flatnonzero(symbols == 0)
    next_terminator = np.repeat(terminators, np.diff(terminators, prepend=-1))
    ranks = np.zeros(len(symbols), np.int64)
    indices = np.arange(len(suffix_array))
    keys = symbols[suffix_array]
    span = 1
    while len(indices):
        by_key = np.argsort(keys)
        keys = keys[by_key]
        suffixes = suffix_array[indices][by_key]
        suffix_array[indices] = suffixes
        boundaries = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = np.maximum.accumulate(indices * boundaries[:-1]) + 1
        tied = ~(boundaries[:-1] & boundaries[1:]) & (
            suffixes + span <= next_terminator[suffixes]
        )
        indices, suffixes = indices[tied], suffixes[tied]
        keys = ranks[suffixes] << 32 | ranks[suffixes + span]
        span = 2 * span
    return suffix_array


def _build_search_column(
    benchmark: DataFrame, window: int, shard_bytes: int, block_bytes: int
) -> Column:
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    id_type = benchmark.schema["item_id"].dataType.simpleString()

    def search_block(broadcast_block: Broadcast) -> Column:
        @F.arrow_udf(
            f"n_words bigint, matches array<struct<item_id: {id_type}, start: bigint, length: bigint>>"
        )
        def search_shards(texts: pa.Array) -> pa.Array:
            block = _BenchmarkBlock(*broadcast_block.value)
            return pa.concat_arrays(
                [_search_shard(shard, block) for _, shard in slices(texts, shard_bytes)]
            )

        return search_shards("text")

    sc = benchmark.sparkSession.sparkContext
    results = [
        search_block(sc.broadcast(tuple(block)))
        for block in _iter_benchmark_blocks(benchmark, window, block_bytes)
    ]
    return F.struct(
        results[0].n_words.alias("n_words"),
        F.concat(*(r.matches for r in results)).alias("matches"),
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    items = benchmark.select("item_id", "text")
    n_blocks = (
        1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    )
    for block_id in range(n_blocks):
        table = (
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
            )
            .distinct()
            .toArrow()
        )
        words = TokenizedTexts(
            table["text"].cast(pa.large_binary()).fill_null(b"").to_pylist(),
            ALNUM_LOWER_TABLE,
        )
        encoded = words.values().dictionary_encode()
        symbols = np.insert(encoded.indices.to_numpy() + 1, words.first[1:], -1)
        min_lengths = np.clip(words.counts, 1, window)
        indices = np.arange(len(table))
        n_suffixes = words.counts - min_lengths + 1
        starts = concat_ranges(words.first[:-1] + indices, n_suffixes)
        item_ids = table["item_id"].combine_chunks()
        yield _BenchmarkBlock(
            item_ids,
            encoded.dictionary,
            symbols,
            min_lengths,
            starts,
            np.repeat(indices, n_suffixes),
        )


def _search_shard(texts: list[bytes], block: _BenchmarkBlock) -> pa.StructArray:
    # Out-of-vocabulary words and document boundaries both terminate a match, so both are encoded as zero.
    words = TokenizedTexts(texts, ALNUM_LOWER_TABLE)
    word_ids = (
        pc.index_in(words.values(), block.vocabulary).fill_null(-1).to_numpy() + 1
    )
    symbols = np.insert(word_ids, words.first[1:], 0)
    items, positions, lengths = _find_maximal_matches(
        symbols, build_suffix_array(symbols), block
    )

    text_starts = words.first + np.arange(len(texts) + 1)
    offsets = np.searchsorted(positions, text_starts)
    starts = positions - np.repeat(text_starts[:-1], np.diff(offsets))
    matches = pa.StructArray.from_arrays(
        [block.item_ids.take(items), starts, lengths], ["item_id", "start", "length"]
    )
    matches_per_text = pa.ListArray.from_arrays(offsets.astype(np.int32), matches)
    return pa.StructArray.from_arrays(
        [words.counts, matches_per_text], ["n_words", "matches"]
    )


def _find_maximal_matches(
    symbols: np.ndarray, suffix_array: np.ndarray, block: _BenchmarkBlock
) -> tuple[np.ndarray, ...]:
    """Return the item, position and length of every match that is maximal for its item, sorted by position."""
    # Offset each item into its own index range. Its intervals nest there, one level per additional matched word.
    stride = len(symbols) + 1
    items, lows, highs, depths = np.concatenate(
        [np.empty((4, 0), int), *_find_match_intervals(symbols, suffix_array, block)],
        axis=1,
    )
    lows = items * stride + lows
    highs = items * stride + highs
    outermost = depths == block.shortest_match[items]
    hits = concat_ranges(lows[outermost], (highs - lows)[outermost])
    nesting_depth = np.searchsorted(np.sort(lows), hits, "right") - np.searchsorted(
        np.sort(highs), hits, "right"
    )
    items = hits // stride
    positions = suffix_array[hits % stride]
    lengths = block.shortest_match[items] - 1 + nesting_depth

    by_item = np.lexsort((positions, items))
    running_max_end = np.maximum.accumulate(
        (items * stride + positions + lengths)[by_item]
    )
    maximal = by_item[np.diff(running_max_end, prepend=0) > 0]
    maximal = maximal[np.argsort(positions[maximal], kind="stable")]
    return items[maximal], positions[maximal], lengths[maximal]


def _find_match_intervals(
    symbols: np.ndarray, suffix_array: np.ndarray, block: _BenchmarkBlock
) -> Iterator[np.ndarray]:
    """Match all benchmark suffixes word by word, yielding each match's item, suffix array bounds and depth."""
    starts = block.suffix_starts
    items = block.suffix_items
    lows = np.zeros(len(starts), int)
    highs = np.full(len(starts), len(suffix_array))
    for depth in count():
        if not len(starts):
            return
        targets = block.symbols[starts + depth]
        prev_sizes = highs - lows
        lows = _bisect(symbols[depth:], suffix_array, lows, highs, targets)
        highs = _bisect(symbols[depth:], suffix_array, lows, highs, targets + 1)
        long_enough = depth + 1 >= block.shortest_match[items]
        # Prune a suffix that occurs only within matches of the previous suffix: it cannot yield a longer match.
        subsumed = np.concatenate(
            [[False], (np.diff(starts) == 1) & (prev_sizes[1:] == (highs - lows)[:-1])]
        )
        active = (lows < highs) & ~(subsumed & long_enough)
        matched = np.stack([items, lows, highs, np.full(len(items), depth + 1)])[
            :, active & long_enough
        ]
        yield np.unique(matched, axis=1)
        starts = starts[active]
        items = items[active]
        lows = lows[active]
        highs = highs[active]


def _bisect(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    targets: np.ndarray,
):
    """Return the lower bound in each ``suffix_array`` interval: the first index whose symbol is >= the target."""
    lows, highs = lows.copy(), highs.copy()
    while len(active := np.flatnonzero(lows < highs)):
        mids = (lows[active] + highs[active]) // 2
        below_target = symbols[suffix_array[mids]] < targets[active]
        lows[active[below_target]] = mids[below_target] + 1
        highs[active[~below_target]] = mids[~below_target]
    return lows
