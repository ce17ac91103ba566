"""Brute-force reference implementations of the graph algorithms and the tokenizer."""

import re
from collections import Counter


def find_connected_components(edges) -> dict:
    """Map each node to the smallest node ID in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def page_rank(nodes, weights: Counter, iterations: int) -> dict:
    """Compute PageRank by power iteration over edge weights keyed by (source, target)."""
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * mass
            for node, mass in contributions.items()
        }
    return scores


def words(text: str, stop_words: set[str]) -> list[str]:
    """Return the alphanumeric tokens in `text`, excluding compound tokens and stop words."""
    tokens = re.findall(r"[^\W_]+(?:[-./_][^\W_]+)*", text)
    return [
        token for token in tokens if token.isalnum() and token.lower() not in stop_words
    ]
