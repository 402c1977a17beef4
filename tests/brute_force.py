"""Brute-force reference implementations used to verify the algorithms."""

import math
from collections import defaultdict
from itertools import combinations


def components(edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def groups(labels):
    """Group keys by label and return the set of groups."""
    members = defaultdict(set)
    for key, label in labels.items():
        members[label].add(key)
    return set(map(frozenset, members.values()))


def page_rank(edges, iterations):
    """Return (node, degree, PageRank score) for each node of a weighted, undirected graph."""
    weights = defaultdict(dict)
    for a, b, weight in edges:
        weights[a][b] = weights[b][a] = weight
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(iterations):
        contribs = {
            node: scores[node] / sum(weights[node].values()) for node in weights
        }
        incoming = {
            node: sum(
                contribs[neighbor] * weight
                for neighbor, weight in weights[node].items()
            )
            for node in weights
        }
        scores = {node: 0.15 / len(weights) + 0.85 * incoming[node] for node in weights}
    return [(node, len(weights[node]), score) for node, score in scores.items()]


def edit_distance(source, target):
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def find_similar_pairs(texts, min_similarity):
    """Return the trigram Jaccard similarity of each pair of texts scoring at least ``min_similarity``."""
    trigrams = {
        text: {text[start : start + 3] for start in range(len(text) - 2)}
        for text in texts
        if len(text) >= 3
    }
    similarities = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in combinations(sorted(trigrams), 2)
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= min_similarity
    }


def great_circle_distance(origin, destination):
    """Return the distance in meters between two (longitude, latitude) points, computed from the chord length."""

    def to_unit_vector(position):
        longitude, latitude = map(math.radians, position)
        return (
            math.cos(latitude) * math.cos(longitude),
            math.cos(latitude) * math.sin(longitude),
            math.sin(latitude),
        )

    return (
        2
        * 6_371_000
        * math.asin(
            min(math.dist(to_unit_vector(origin), to_unit_vector(destination)) / 2, 1)
        )
    )
