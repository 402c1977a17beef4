"""Prefilters a corpus to candidate regions that may contain a long repeat, with no false negatives.

Identical windows have identical minimizers (Schleimer, Wilkerson and Aiken, 2003, "Winnowing"), so a window with a
unique minimizer is itself unique. This rules out most text at the cost of one shuffled row per half window. Hash
collisions only add false positives.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import with_shuffle_hash_hint
from tillhouse.llm.scanning import (
    WHITESPACE_TABLE,
    TokenizedTexts,
    mix64,
    slices,
    window_hashes,
)
from tillhouse.llm.spans import merge_spans
from tillhouse.operators.joins import lookup
from tillhouse.operators.placement import materialize, release

_WINDOWS_AT_ONCE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class WindowUnit(NamedTuple):
    """The unit of window size, defined by functions that encode texts as symbols and extract spans of symbols."""

    read: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    excerpts: Callable[[bytes, list[slice]], list[bytes]]


class Minimizers(NamedTuple):
    """Parallel arrays: each minimizer's ``text`` index, offset ``at``, ``first`` and ``last`` window, and ``hash``."""

    text: np.ndarray
    at: np.ndarray
    first: np.ndarray
    last: np.ndarray
    hash: np.ndarray


class Regions(NamedTuple):
    """Two materialized DataFrames whose join key is ``digest``, the SHA-256 of a region's content.

    ``occurrences`` has the ``doc_id``, ``start`` and ``length`` of every region. ``originals`` has one row per
    distinct ``body``, with a ``region`` id, the number of ``copies``, and the ``doc_id`` and ``start`` of the first
    occurrence.
    """

    occurrences: DataFrame
    originals: DataFrame


def _encode_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def _encode_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(texts, WHITESPACE_TABLE)
    return words.hashes(), words.first


def _extract_word_spans(text: bytes, spans: list[slice]) -> list[bytes]:
    words = text.split()
    return [b" ".join(words[span]) for span in spans]


BYTES = WindowUnit(_encode_bytes, lambda text, spans: [text[span] for span in spans])
WORDS = WindowUnit(_encode_words, _extract_word_spans)


def find_candidate_regions(
    documents: DataFrame, unit: WindowUnit, window: int, within_documents: bool
) -> Regions:
    """Find regions covering all occurrences of every repeated sequence of ``window`` symbols.

    Repeats within a single document count only if ``within_documents`` is true. Document ids must be unique.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), "text").dropna()

    def emit_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, slice_texts in slices(batch["text"]):
                minimizers = compute_minimizers(
                    *unit.read(slice_texts), gram=(window + 1) // 2, window=window
                )
                lengths = minimizers.last - minimizers.first + window
                columns = [
                    batch["doc_id"][rows].take(minimizers.text),
                    minimizers.first,
                    lengths,
                    minimizers.hash.view(np.int64),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "length", "seed"])

    def emit_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, slice_texts in slices(batch["text"]):
                yield _extract_regions(batch[rows], slice_texts, unit)

    span_schema = "doc_id bigint, start bigint, length bigint"
    seeds = materialize(texts.mapInArrow(emit_seeds, f"{span_schema}, seed bigint"))
    is_repeated = (
        F.count("*") > 1 if within_documents else F.min("doc_id") < F.max("doc_id")
    )
    repeated_seeds = (
        seeds.groupBy("seed")
        .agg(is_repeated.alias("repeats"))
        .filter("repeats")
        .select("seed")
    )
    matches_by_doc = lookup(seeds, repeated_seeds, "seed", "left_semi").groupBy(
        "doc_id"
    )
    candidates = matches_by_doc.agg(
        F.collect_list(F.struct("start", "length")).alias("spans")
    )
    bodies = texts.join(
        with_shuffle_hash_hint(
            candidates.withColumn("spans", merge_spans(F.col("spans")))
        ),
        "doc_id",
    )
    bodies = bodies.mapInArrow(emit_regions, f"{span_schema}, body binary")
    occurrences = materialize(bodies.withColumn("digest", F.unhex(F.sha2("body", 256))))
    release(seeds)
    distinct_regions = occurrences.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("doc_id", "start", "body")).alias("original"),
    )
    originals = distinct_regions.select(
        F.monotonically_increasing_id().alias("region"),
        "digest",
        "copies",
        "original.*",
    )
    return Regions(occurrences, materialize(originals))


def compute_minimizers(
    symbols: np.ndarray, text_starts: np.ndarray, gram: int, window: int
) -> Minimizers:
    """Find the minimum-hash n-gram of ``gram`` symbols in each window of each text. Ties go to the leftmost."""
    chunk_results = [np.empty((3, 0), np.int64)]
    for offset in range(0, len(symbols) - window + 1, _WINDOWS_AT_ONCE):
        chunk = symbols[offset : offset + _WINDOWS_AT_ONCE + window - 1]
        hashes = window_hashes(mix64(chunk.astype(np.uint64)), gram)
        minima = _sliding_minimum(
            hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64),
            window - gram + 1,
        )
        first_windows = np.flatnonzero(
            np.concatenate([[True], minima[1:] != minima[:-1]])
        )
        positions = (minima[first_windows] & _POSITION_MASK).view(np.int64)
        chunk_results.append(
            np.stack(
                [
                    offset + positions,
                    offset + first_windows,
                    hashes[positions].view(np.int64),
                ]
            )
        )
    combined = np.concatenate(chunk_results, axis=1)
    positions, first_windows, hashes = combined[:, np.diff(combined[0], prepend=-1) > 0]

    # The texts were concatenated for scanning, so discard windows that cross a text boundary.
    text_indices = np.searchsorted(text_starts, positions, "right") - 1
    last_windows = np.minimum(
        np.append(first_windows, len(symbols))[1:] - 1,
        text_starts[text_indices + 1] - window,
    )
    text_offsets = text_starts[text_indices]
    first_windows = np.maximum(first_windows, text_offsets)
    columns = (
        text_indices,
        positions - text_offsets,
        first_windows - text_offsets,
        last_windows - text_offsets,
        hashes,
    )
    return Minimizers(*(column[first_windows <= last_windows] for column in columns))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _extract_regions(
    batch: pa.RecordBatch, texts: list[bytes], unit: WindowUnit
) -> pa.RecordBatch:
    bodies = []
    for text, spans in zip(texts, batch["spans"].to_pylist()):
        bodies += unit.excerpts(
            text,
            [slice(span["start"], span["start"] + span["length"]) for span in spans],
        )
    doc_indices = np.repeat(np.arange(len(texts)), batch["spans"].value_lengths())
    columns = [
        batch["doc_id"].take(doc_indices),
        *batch["spans"].flatten().flatten(),
        pa.array(bodies, pa.binary()),
    ]
    return pa.record_batch(columns, ["doc_id", "start", "length", "body"])
