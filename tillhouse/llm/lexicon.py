"""Toxicity lexicon: a short English seed list, extended with stems learned from labelled texts in any language.

A stem is a word prefix. A stem with a trailing space matches a whole word.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.scanning import ALNUM_LOWER_TABLE, slices

# Common English insults and profanity.
INSULTS = (
    "asshole bastard bitch clown cretin crap creep dickhead disgusting dumb dumbass filth fool freak fuck fucking"
    " garbage idiot idiotic imbecile jerk loser moron pathetic prick scum scumbag shit slut stupid trash ugly vermin"
    " whore worthless"
).split()
SEED_STEMS = frozenset(f"{word}{suffix} " for word in INSULTS for suffix in ("", "s"))

STEM_LENGTHS = (4, 5, 6, 7, 8, 10, 12)
# Maximum number of stems associated with toxic texts to evaluate per text, highest score first.
MAX_CANDIDATES = 5000

_MIN_TEXTS = 3
_MIN_PRECISION = 0.6
_SEED_STEM_WEIGHT = 3.0
# A toxic text counts as covered once it contains this many lexicon stems.
_ENOUGH_STEMS = 2

# Digits and symbols used as substitutes for letters.
_LEETSPEAK_PATTERN = re.compile(r"[013457@$*][013457@$*]?(?=[a-z])")
_LEETSPEAK_TRANSLATION = str.maketrans("013457@$*", "oieastasu")


class Example(NamedTuple):
    """A labelled text reduced to its fold, its label and the seed and candidate stems it contains."""

    fold: int
    toxic: bool
    stems: list[str]


def normalize(text: str) -> tuple[str, int]:
    """Return the lowercased, space-padded text with leetspeak decoded, and the number of substitutions made."""
    decoded, n_substitutions = _LEETSPEAK_PATTERN.subn(
        lambda m: m[0].translate(_LEETSPEAK_TRANSLATION), text.lower()
    )
    return (
        f" {decoded.encode().translate(ALNUM_LOWER_TABLE).decode()} ",
        n_substitutions,
    )


class StemFinder:
    """Finds any number of stems in one pass over a normalized text."""

    def __init__(self, stems: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for stem in stems:
            self._automaton.add_word(f" {stem}", stem)
        self._automaton.make_automaton()

    def find(self, normalized: str) -> list[tuple[int, str]]:
        """Return the offset and stem of each occurrence."""
        return [
            (end - len(stem), stem) for end, stem in self._automaton.iter(normalized)
        ]


def build_candidate_examples(texts: DataFrame, toxic_rate: float) -> list[Example]:
    """Collect the seed and candidate stems of each row in a bounded sample with ``text``, ``label`` and ``fold``."""
    partial_counts = texts.select("text", "label").mapInArrow(
        _count_stems, "stem string, texts bigint, toxic bigint"
    )
    totals = partial_counts.groupBy("stem").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    precision = F.col("toxic") / F.col("texts")
    candidates = totals.filter(
        (F.col("toxic") >= _MIN_TEXTS) & (precision >= 0.75 * _MIN_PRECISION)
    )
    top_rows = candidates.orderBy(
        F.desc(F.col("toxic") * F.log(precision / toxic_rate)), "stem"
    ).take(MAX_CANDIDATES)
    stems = SEED_STEMS | {row.stem for row in top_rows}

    @F.arrow_udf("array<string>")
    def find_stems(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = StemFinder(stems)
        for batch in batches:
            matches = [
                sorted({stem for _, stem in finder.find(normalize(text.as_py())[0])})
                for text in batch
            ]
            yield pa.array(matches, pa.list_(pa.string()))

    return [
        Example(*row)
        for row in texts.select(
            "fold", F.col("label") == 1, find_stems("text")
        ).collect()
    ]


def select_stems(examples: list[Example]) -> dict[str, float]:
    """Build a lexicon from the examples, weighting each learned stem by its smoothed log odds.

    Stems are selected greedily by score, and only if they cover toxic texts that higher-ranked stems do not. This
    excludes the benign words of a heavily duplicated toxic text.
    """
    toxic_postings: dict[str, list[int]] = {}
    clean_counts = Counter(
        stem for example in examples if not example.toxic for stem in example.stems
    )
    for index, example in enumerate(examples):
        for stem in example.stems if example.toxic else ():
            toxic_postings.setdefault(stem, []).append(index)

    def precision(stem: str) -> float:
        return len(toxic_postings[stem]) / (
            len(toxic_postings[stem]) + clean_counts[stem]
        )

    lexicon = dict.fromkeys(SEED_STEMS, _SEED_STEM_WEIGHT)
    coverage = Counter(
        index for stem in SEED_STEMS for index in toxic_postings.get(stem, ())
    )
    for stem in sorted(
        toxic_postings,
        key=lambda s: (-len(toxic_postings[s]) * precision(s) ** 4, -len(s), s),
    ):
        n_uncovered = sum(
            coverage[index] < _ENOUGH_STEMS for index in toxic_postings[stem]
        )
        if (
            n_uncovered >= _MIN_TEXTS
            and precision(stem) >= _MIN_PRECISION
            and not _overlaps(stem, lexicon)
        ):
            lexicon[stem] = math.log(
                (len(toxic_postings[stem]) + 1) / (clean_counts[stem] + 1)
            )
            coverage.update(toxic_postings[stem])
    return lexicon


def _overlaps(stem: str, lexicon: Mapping[str, float]) -> bool:
    return any(
        stem.startswith(existing) or existing.startswith(stem) for existing in lexicon
    )


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in slices(batch["text"], 2 << 20):
            text_counts, toxic_counts = Counter(), Counter()
            for text, label in zip(texts, batch["label"][rows].to_pylist()):
                words = {
                    f"{word} "
                    for word in normalize(text.decode())[0].split()
                    if len(word) > 2
                }
                stems = {word[:length] for length in STEM_LENGTHS for word in words}
                text_counts.update(stems)
                toxic_counts.update(stems if label else ())
            columns = [
                list(text_counts),
                list(text_counts.values()),
                [toxic_counts.get(stem, 0) for stem in text_counts],
            ]
            yield pa.record_batch(
                columns,
                pa.schema(
                    {"stem": pa.string(), "texts": pa.int64(), "toxic": pa.int64()}
                ),
            )
