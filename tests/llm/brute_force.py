"""Brute-force reference implementations of the exact operators. ``texts`` maps document IDs to text."""

import re
from collections import Counter
from hashlib import sha256
from itertools import combinations, groupby


def tokenize_whitespace(text):
    return (text or "").encode().split()


def tokenize_alphanumeric(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def find_contiguous_runs(positions):
    """Return (start, length) for each maximal run of consecutive positions."""
    runs = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [(members[0][1], len(members)) for members in (list(run) for _, run in runs)]


def digest(data):
    return sha256(data).hexdigest()


def shingle_set(text, width=5):
    words = [word.lower() for word in tokenize_whitespace(text)]
    return frozenset(windows(words, min(width, len(words))) if words else ())


def find_similar_pairs(texts, width=5, percent=80):
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
    )
    pair_sizes = (
        (a, b, n_shared, len(shingles[a]) + len(shingles[b]) - n_shared)
        for a, b, n_shared in overlaps
        if n_shared
    )
    return {
        (a, b): n_shared / n_union
        for a, b, n_shared, n_union in pair_sizes
        if 100 * n_shared >= percent * n_union
    }


def near_duplicates(texts, width=5, percent=80):
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in find_similar_pairs(texts, width, percent):
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return [
        (doc_id, len(shingle_set(text, width)), min(groups[doc_id]))
        for doc_id, text in texts.items()
    ]


def find_maximal_matches(text, item_text, window):
    """Return (start, length) for each match of a benchmark item in ``text`` not contained in a longer match."""
    words = tokenize_alphanumeric(text)
    item_words = tokenize_alphanumeric(item_text)
    matches = []
    last_end = 0
    for start in range(len(words)):
        length = 0
        while start + length < len(words) and tuple(
            words[start : start + length + 1]
        ) in windows(item_words, length + 1):
            length += 1
        if (
            length
            and length >= min(window, len(item_words))
            and start + length > last_end
        ):
            matches.append((start, length))
            last_end = start + length
    return matches


def find_repeated_word_positions(texts, window=50):
    """Map each document ID to the word positions covered by an n-gram that occurs in an earlier document."""
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        ngrams = windows(tokenize_whitespace(texts[doc_id]), window)
        removed[doc_id] = {
            pos
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for pos in range(start, start + window)
        }
        seen.update(ngrams)
    return removed


def find_repeated_byte_positions(texts, width=400):
    """Map each document ID to the byte positions covered by a window that occurs more than once in the corpus."""

    def hash_windows(text):
        data = (text or "").encode()
        return [
            hash(data[start : start + width]) for start in range(len(data) - width + 1)
        ]

    counts = Counter(
        window_hash for text in texts.values() for window_hash in hash_windows(text)
    )
    removed = {}
    for doc_id, text in texts.items():
        start_runs = find_contiguous_runs(
            start
            for start, window_hash in enumerate(hash_windows(text))
            if counts[window_hash] > 1
        )
        removed[doc_id] = {
            pos
            for start, length in start_runs
            for pos in range(start, start + length + width - 1)
        }
    return removed


def byte_dedup(texts):
    rows = []
    for doc_id, removed in find_repeated_byte_positions(texts).items():
        data = (texts[doc_id] or "").encode()
        deduped_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )
        rows.append(
            (
                doc_id,
                len(data),
                len(removed),
                len(find_contiguous_runs(removed)),
                digest(deduped_bytes),
            )
        )
    return rows


def line_dedup(texts, min_lines=2, min_chars=30):
    seen, rows = set(), []
    for doc_id in sorted(texts):
        lines = []
        for line in (texts[doc_id] or "").encode().split(b"\n"):
            if line.strip() or not lines:
                lines.append(line)
            else:
                lines[-1] += b"\n" + line
        trimmed, removed = [line.strip() for line in lines], set()
        for start, line in enumerate(trimmed):
            for length in {
                min_lines,
                1 if len(line.decode()) >= min_chars else min_lines,
            }:
                run = tuple(trimmed[start : start + length])
                if len(run) == length and all(run):
                    removed.update(range(start, start + length) if run in seen else ())
                    seen.add(run)
        deduped_text = b"\n".join(
            line for pos, line in enumerate(lines) if pos not in removed
        ).decode()
        rows.append(
            (
                doc_id,
                len(removed),
                len(find_contiguous_runs(removed)),
                deduped_text if removed else texts[doc_id],
            )
        )
    return rows


def count_license_phrases(texts):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    rows = []
    for doc_id, text in texts.items():
        words, matches = tokenize_alphanumeric(text), []
        for phrase, label in phrases.items():
            phrase_words = tuple(tokenize_alphanumeric(phrase))
            matches += [
                (start, label)
                for start, ngram in enumerate(windows(words, len(phrase_words)))
                if ngram == phrase_words
            ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        rows.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    return rows


def compute_text_statistics(texts):
    rows = []
    for doc_id, text in texts.items():
        words = tokenize_whitespace(text)
        lines = [line for line in (text or "").split("\n") if tokenize_whitespace(line)]
        counts = Counter(windows(words, 5))
        starts = [
            start for start, ngram in enumerate(windows(words, 5)) if counts[ngram] > 1
        ]
        n_repeat_words = len(
            {start + offset for start in starts for offset in range(5)}
        )
        n_symbols = sum(character in "#*$%&|<>" for character in text or "")
        base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
        word_chars = len(b"".join(words).decode())
        rows.append(
            (
                doc_id,
                len(words),
                word_chars,
                n_symbols,
                len(lines) - len(set(lines)),
                n_repeat_words,
                base_failed,
            )
        )
    return rows
