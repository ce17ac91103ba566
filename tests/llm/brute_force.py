"""Brute-force Python reference implementations of the corpus operators."""

import hashlib
import math
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import tiktoken

from crowdgauge.llm.bpe import SPLIT_PATTERN

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text):
    return words((text or "").translate(_LOWER_CASE))


def sliding_windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def sha256(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def in_fold(doc_id, fold, n_folds):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == fold


def compute_rule_counts(text):
    """Return n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = sliding_windows(tokens, 3)
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_secret_spans(text):
    """Return (kind, start, end) for each match of the fixed secret patterns, sorted by start."""
    name_pattern = "(password|passwd|secret|token|api_?key)"
    value_pattern = "([A-Za-z0-9+/_.=-]+)"
    rules = [
        ("assign", f"""(?ai){name_pattern}["']? *[:=] *["']?{value_pattern}""", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_laplace_scores(rows, is_training):
    """Return (doc_id, n_tokens, n_known, train_tokens, score) for rows of (doc_id, text)."""
    docs = [(doc_id, [*tokenize_lowercase(text), None]) for doc_id, text in rows]
    counts = Counter(
        token for doc_id, tokens in docs if is_training(doc_id) for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in docs
    ]


def make_bpe_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def remove_repeated_spans(rows, width):
    """Return (doc_id, n_words, n_removed, deduplicated text) for rows of (doc_id, text)."""
    first_seen, results = {}, []
    for doc_id, text in rows:
        for start, window in enumerate(
            sliding_windows(words(text), width) if doc_id is not None else ()
        ):
            first_seen[window] = min(
                first_seen.get(window, (doc_id, start)), (doc_id, start)
            )
    for doc_id, text in rows:
        tokens, removed_indices = words(text), set()
        for start, window in enumerate(
            sliding_windows(tokens, width) if doc_id is not None else ()
        ):
            if first_seen[window] < (doc_id, start):
                removed_indices.update(range(start, start + width))
        deduped_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed_indices
        )
        results.append((doc_id, len(tokens), len(removed_indices), deduped_text))
    return results


def compute_capped_targets(sizes, weights, max_repeats):
    """Allocate the total size by weight, redistributing excess until no source exceeds its cap."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if scale * weights[source] > max_repeats * sizes[source]
        ]
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= {source: float(max_repeats * sizes[source]) for source in over_cap}


def find_nearest_neighbours(ids, vectors, query_ids, k):
    """Return the top k neighbours as {query_id: [(id, cosine similarity), ...]}, nearest first."""
    unit_vectors = (
        np.array(vectors, float)
        / np.linalg.norm(np.array(vectors, float), axis=1)[:, None]
    )
    neighbours = {}
    for query_id in query_ids:
        scores = zip(
            ids, (unit_vectors * unit_vectors[ids.index(query_id)]).sum(axis=1).tolist()
        )
        candidates = (pair for pair in scores if pair[0] != query_id)
        neighbours[query_id] = sorted(candidates, key=lambda pair: (-pair[1], pair[0]))[
            :k
        ]
    return neighbours


def near_duplicate_groups(rows, width, threshold_pct=80):
    """Return (doc_id, n_shingles, component_id, kept) for rows of (doc_id, text)."""
    shingle_sets = [
        (
            set(sliding_windows(tokens, min(width, len(tokens))))
            if (tokens := tokenize_lowercase(text))
            else set()
        )
        for _, text in rows
    ]
    parent, inverted_index = {}, defaultdict(list)

    def find_root(node):
        while node in parent:
            node = parent[node]
        return node

    for i, ((doc_id, _), shingles) in enumerate(zip(rows, shingle_sets)):
        if doc_id is None:
            continue
        overlaps = Counter(j for shingle in shingles for j in inverted_index[shingle])
        for j, n_shared in overlaps.items():
            if 100 * n_shared >= threshold_pct * (
                len(shingles) + len(shingle_sets[j]) - n_shared
            ):
                min_root, max_root = sorted([find_root(doc_id), find_root(rows[j][0])])
                if min_root != max_root:
                    parent[max_root] = min_root
        for shingle in shingles:
            inverted_index[shingle].append(i)
    return [
        (doc_id, len(shingles), find_root(doc_id), find_root(doc_id) == doc_id)
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]
