"""Test circulant MinHash against its definition, and duplicate groups against all-pairs search."""

import random

import numpy as np
import pytest

from crowdgauge.llm import minhash, near_duplicates, queries
from crowdgauge.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from crowdgauge.llm.words import mix64
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_signature_values_are_minima_under_shifted_permutation():
    hasher = minhash.CirculantMinHash()
    shingles = mix64(np.arange(3000))
    first_perm, shifted_perms = minhash.permutations(hasher.seed, 200)
    second_perm = shifted_perms[:, 0]
    assert (
        np.array_equal(np.sort(first_perm), np.sort(second_perm))
        and len(set(first_perm)) == minhash.UNIVERSE_SIZE
    )
    positions = first_perm[shingles % minhash.UNIVERSE_SIZE]
    expected = [
        second_perm[(positions + shift) % minhash.UNIVERSE_SIZE].min()
        for shift in range(200)
    ]
    assert hasher.signature(shingles).tolist() == expected


def test_signature_and_band_collision_rates_match_theory():
    hasher = minhash.CirculantMinHash()
    shingle_pools = mix64(np.arange(30_000)).reshape(300, 100)
    left = list(shingle_pools[:, :90])
    right = list(shingle_pools[:, 10:])
    signature_matches = [
        hasher.signature(a) == hasher.signature(b) for a, b in zip(left, right)
    ]
    assert np.mean(signature_matches) == pytest.approx(0.8, abs=0.01)
    band_matches = hasher.band_keys(left) == hasher.band_keys(right)
    assert (
        band_matches.mean() == pytest.approx(0.8**5, abs=0.02)
        and band_matches.any(axis=1).all()
    )


def test_edge_case_groups_match_brute_force(spark, odd_dir):
    result_df = queries.near_duplicate_groups(spark, odd_dir)
    assert_rows(result_df, brute_force.near_duplicate_groups(make_edge_case_rows(), 4))


def test_jaccard_threshold_is_inclusive_and_grouping_is_transitive(spark):
    spans = {1: (0, 90), 2: (10, 100), 3: (20, 110), 4: (31, 121)}
    rows = [
        (doc_id, " ".join(map(str, range(*span)))) for doc_id, span in spans.items()
    ]
    result_df = find_near_duplicates(
        documents(spark, rows, "bands", "root"), Similarity(width=1)
    )
    assert_rows(
        result_df,
        [(1, 90, 1, True), (2, 90, 1, False), (3, 90, 1, False), (4, 90, 4, True)],
    )


def test_splitting_candidate_groups_into_blocks_preserves_matches(spark, no_broadcast):
    rng = random.Random(2)
    template = generate_text(0, 120)
    texts = [apply_random_edits(template, rng.randrange(7), rng) for _ in range(150)]
    texts += [
        f"{generate_text(1, 60)} {generate_text(seed, 25)}" for seed in range(100, 160)
    ]
    for _ in range(150):
        texts.append(apply_random_edits(rng.choice(texts), rng.randint(1, 3), rng))
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    result_df = find_near_duplicates(
        documents(spark, rows), Similarity(width=4), block_bytes=40_000
    )
    assert_rows(result_df, brute_force.near_duplicate_groups(rows, 4))


def test_large_groups_sharing_a_passage_avoid_all_pairs_tiling(spark, monkeypatch):
    rng = random.Random(3)
    templates = [
        f"{generate_text(0, 140)} {generate_text(seed, 60)}" for seed in (1, 2, 3)
    ]
    texts = [
        apply_random_edits(template, 1, rng)
        for template in templates
        for _ in range(150)
    ]
    texts += [apply_random_edits(template, 12, rng) for template in templates]
    texts += [apply_random_edits(text, 1, rng) for text in texts[-3:]]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    make_tiles = near_duplicates._tiles
    tile_row_counts = []

    def spy_on_tiles(*args):
        tiles_df = make_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_duplicates, "_tiles", spy_on_tiles)
    # One row per LSH band puts all documents in the same candidate group.
    similarity = Similarity(width=4, hashing=minhash.CirculantMinHash(rows_per_band=1))
    result_df = find_near_duplicates(
        documents(spark, rows), similarity, block_bytes=40_000
    )
    assert_rows(result_df, brute_force.near_duplicate_groups(rows, 4))
    assert len(tile_row_counts) == 3 and sum(tile_row_counts) < 3 * len(rows)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    expected = [
        (1, text),
        (3, None),
        (4, ""),
        (None, text),
        (None, text),
        (5, generate_text(2, 200)),
    ]
    rows = [*expected, (1, text), (2, text + " more"), (3, None)]
    deduped_df = drop_near_duplicates(documents(spark, rows, "kept", "row"))
    assert_rows(deduped_df, [(*row, "clash", "clash", "clash") for row in expected])


def test_empty_corpus_returns_no_groups(spark, bare_dir):
    assert queries.near_duplicate_groups(spark, bare_dir).collect() == []
