"""Tokenization and hashing of texts in Arrow batches, processed in slices to limit task memory."""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Translation tables that map every word separator to a space. The last two also lowercase ASCII letters.
WHITESPACE_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()
ALNUM_LOWER_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

# Multipliers from the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def slices(texts: pa.Array, size: int = 1 << 19) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield ``(row_slice, texts)`` pairs of about ``size`` bytes. Texts are never split, and nulls become empty."""
    texts = texts.cast(pa.large_binary())
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(end_offsets // size)) + 1), len(texts)]
    ):
        yield slice(start, stop), [
            text or b"" for text in texts[start:stop].to_pylist()
        ]


class TokenizedTexts:
    """A flattened sequence of words from multiple texts. The words of text ``i`` start at index ``first[i]``."""

    def __init__(self, texts: list[bytes], translation_table: bytes):
        self._joined = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        self._inside = np.frombuffer(self._joined, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self._offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.first = np.searchsorted(self._starts, self._offsets)
        self.counts = np.diff(self.first)

    def starts_in(self, text_index: int) -> np.ndarray:
        """Return the starting byte offset of each word within the given text."""
        return (
            self._starts[self.first[text_index] : self.first[text_index + 1]]
            - self._offsets[text_index]
        )

    def values(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.concatenate([[0], np.cumsum(self._ends - self._starts)])
        word_bytes = np.frombuffer(self._joined, np.uint8)[self._inside]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
        return pa.Array.from_buffers(pa.large_binary(), len(self._starts), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Words of up to 16 bytes are read as two integers for vectorized hashing."""
        lengths = self._ends - self._starts
        uint64_view = np.ndarray(
            len(self._joined) - 7, "<u8", self._joined, strides=(1,)
        )
        unused_bits = (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)
        hashes = (
            mix64(uint64_view[self._starts] << unused_bits)
            + lengths.view(np.uint64) * _GOLDEN
        )
        over_8_bytes = np.flatnonzero(lengths > 8)
        hashes[over_8_bytes] ^= uint64_view[self._ends[over_8_bytes] - 8]
        over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
        bounds = zip(
            self._starts[over_16_bytes].tolist(), self._ends[over_16_bytes].tolist()
        )
        hashes[over_16_bytes] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self._joined[a:b]) for a, b in bounds), np.uint64
        )
        return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by repeatedly combining overlapping halves."""
    span = 1
    while span < width:
        step = min(span, width - span)
        combined = hashes[:-step] * _GOLDEN
        combined += hashes[step:]
        combined ^= combined >> 29
        hashes, span = combined, span + step
    return hashes


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
