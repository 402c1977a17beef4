"""Detect license notices using a positional index of their rarest words. Texts are scanned in the JVM."""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import ascii_lower
from tillhouse.llm.corpus import with_struct_fields
from tillhouse.llm.expressions import (
    ALPHANUMERIC_WORD_PATTERN,
    index_range,
    let,
    nested_literal,
    tokenize,
)
from tillhouse.llm.license_templates import NOTICE_TEMPLATES, PHRASE_TEMPLATES, Template

# The index is embedded in the query plan and sent to every task, so its size is capped.
MAX_TEMPLATE_WORDS = 100_000

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATES_SCHEMA = (
    "array<struct<label: string, exact: boolean, slack: int, needed: double, phrases: array<string>,"
    " total: bigint, terms: array<struct<word: string, offset: int, weight: bigint>>>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = PHRASE_TEMPLATES + NOTICE_TEMPLATES,
    min_coverage: float = 0.8,
    slack: int = 2,
) -> DataFrame:
    """Add ``n_words`` and ``notices``: each notice's ``start`` word, ``label``, ``coverage`` and ``exact`` flag.

    Words are weighted by their inverse document frequency (IDF) over the corpus. Only each template's top-weighted
    words are indexed, enough that ``min_coverage`` of its weight cannot be reached without one. Each occurrence of
    an indexed word yields a candidate start. A candidate matches if enough template words occur within ``slack``
    positions of their expected offsets and all key phrases appear intact. Exact templates (those without key phrases)
    must match word for word and are reported at every occurrence. ASCII case and punctuation are ignored.

    A null or empty text has no words and no notices. Long texts are not truncated, duplicate rows are kept, and
    other columns pass through unless their names collide with an output column. The texts are read twice and never
    shuffled.
    """
    template_words = [_tokenize_text(template.text) for template in templates]
    if (
        not all(template_words)
        or not 0 < sum(map(len, template_words)) <= MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"give templates that each have a word, and at most {MAX_TEMPLATE_WORDS} words in all"
        )
    words = tokenize(ascii_lower(F.col("text")), ALPHANUMERIC_WORD_PATTERN)
    weights = _compute_idf_weights(
        documents.select(words.alias("words")), sorted(set().union(*template_words))
    )
    entries = [
        _build_template_entry(template, weights, min_coverage, slack)
        for template in templates
    ]
    postings = _build_rare_word_postings(entries)

    def find_notices(words: Column) -> Column:
        def verify_candidate(candidate: Column) -> Column:
            template = nested_literal(entries, _TEMPLATES_SCHEMA)[candidate.template]
            return let(
                template,
                lambda template: _match_notice_at(words, candidate.start, template),
            )

        notices = F.array_compact(
            F.transform(_find_candidate_matches(words, postings), verify_candidate)
        )
        sorted_notices = F.sort_array(F.array_distinct(notices))
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            sorted_notices.alias("notices"),
        )

    return with_struct_fields(documents, let(words, find_notices))


def _tokenize_text(text: str) -> list[str]:
    return re.findall(ALPHANUMERIC_WORD_PATTERN, text.encode().lower().decode())


def _compute_idf_weights(texts: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """Return each word's smoothed IDF in integer thousandths, so that sums are exact.

    An empty-string sentinel is appended to every text to count the documents.
    """
    matched = F.array_intersect("words", nested_literal(vocabulary, "array<string>"))
    counts = dict(
        texts.select(F.explode(F.array_append(matched, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    inverse_freq = {
        word: (counts.get("", 0) + 1) / (counts.get(word, 0) + 1) for word in vocabulary
    }
    return {
        word: round(1000 * (1 + math.log(inverse_freq[word]))) for word in vocabulary
    }


def _build_template_entry(
    template: Template, weights: Mapping[str, int], min_coverage: float, slack: int
) -> dict:
    terms = [
        {"word": word, "offset": i, "weight": weights[word]}
        for i, word in enumerate(_tokenize_text(template.text))
    ]
    exact = not template.key_phrases
    return {
        "label": template.label,
        "exact": exact,
        "slack": 0 if exact else slack,
        "needed": 1.0 if exact else min_coverage,
        "phrases": [
            f" {' '.join(_tokenize_text(phrase))} " for phrase in template.key_phrases
        ],
        "total": sum(term["weight"] for term in terms),
        "terms": terms,
    }


def _build_rare_word_postings(entries: list[dict]) -> dict[str, list[dict]]:
    postings: dict[str, list[dict]] = {}
    for template_index, entry in enumerate(entries):
        unindexed_weight = entry["total"]
        for term in sorted(entry["terms"], key=lambda term: -term["weight"]):
            if unindexed_weight / entry["total"] < entry["needed"]:
                break
            postings.setdefault(term["word"], []).append(
                {"template": template_index, "offset": term["offset"]}
            )
            unindexed_weight -= term["weight"]
    return postings


def _find_candidate_matches(words: Column, postings: dict[str, list[dict]]) -> Column:
    """Return the distinct (``template``, ``start``) candidates generated by the text's indexed words."""

    def get_candidates_at(pos: Column) -> Column:
        return F.transform(
            nested_literal(postings, _POSTINGS_SCHEMA)[words[pos]],
            lambda posting: F.struct(
                posting.template.alias("template"),
                (pos - posting.offset).alias("start"),
            ),
        )

    def deduplicate_sorted(candidates: Column) -> Column:
        return F.filter(
            candidates,
            lambda candidate, i: ~candidate.eqNullSafe(F.get(candidates, i - 1)),
        )

    hit_positions = F.filter(
        index_range(F.size(words)), lambda pos: words[pos].isin(list(postings))
    )
    return let(
        F.sort_array(F.flatten(F.transform(hit_positions, get_candidates_at))),
        deduplicate_sorted,
    )


def _match_notice_at(words: Column, start: Column, template: Column) -> Column:
    """Return the notice if the template matches near ``start``, otherwise null."""

    def search_range(first: Column, last: Column) -> Column:
        return F.sequence(start + first - template.slack, start + last + template.slack)

    def locate_term(term: Column) -> Column:
        positions = F.filter(
            search_range(term.offset, term.offset),
            lambda pos: F.get(words, pos) == term.word,
        )
        return F.struct(F.get(positions, 0).alias("place"), term.weight.alias("weight"))

    def score_match(hits: Column) -> Column:
        coverage = (
            F.aggregate(
                hits, F.lit(0).cast("bigint"), lambda acc, term: acc + term.weight
            )
            / template.total
        )
        notice = F.struct(
            F.array_min(hits.place).cast("bigint").alias("start"),
            template.label.alias("label"),
            coverage.alias("coverage"),
            template.exact.alias("exact"),
        )
        return F.when(coverage >= template.needed, notice)

    nearby_words = F.transform(
        search_range(F.lit(0), F.size(template.terms) - 1),
        lambda pos: F.get(words, pos),
    )
    passage = F.concat(F.lit(" "), F.array_join(nearby_words, " "), F.lit(" "))
    hits = F.filter(
        F.transform(template.terms, locate_term), lambda term: term.place.isNotNull()
    )
    return F.when(
        F.forall(template.phrases, lambda phrase: passage.contains(phrase)),
        let(hits, score_match),
    )
