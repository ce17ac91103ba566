"""Tests comparing DataFrame operators with brute-force Python results on skewed inputs."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdgauge.operators import (
    cleaning,
    graphs,
    ranking,
    sequences,
    similarity,
    skew,
    stop_words,
)
from crowdgauge.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    add_lookup_columns,
    lookup_join,
    measure_size_bytes,
)
from crowdgauge.operators.quantiles import bucket_index, exact_quantiles
from crowdgauge.operators.similarity import candidate_pairs, nearest_by_jaccard
from tests import brute_force
from tests.awkward import BASE_TIMESTAMPS
from tests.comparison import assert_rows, collect_sorted_rows
from tests.tables import table


@pytest.fixture(autouse=True)
def as_if_large(configure):
    """Disable partition coalescing and sample all rows for hot keys to mimic large inputs."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure(skew.PROBE_SHARE_SETTING, "1.0")


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    if request.param == "salted":
        request.getfixturevalue("no_broadcast")


@pytest.fixture
def rng():
    return random.Random(7)


def test_only_frequent_keys_are_hot(spark):
    df = spark.range(3000).selectExpr("if(id < 1000, -1, id) AS key")
    assert_rows(skew.find_hot_keys(df, ["key"]), [(-1, 11)])


def test_route_hot_keys_processes_each_row_exactly_once(spark):
    def tag_route(route):
        return lambda branch_df: branch_df.withColumn("route", F.lit(route))

    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    routed = skew.route_hot_keys(df, "key", tag_route("ordinary"), tag_route("hot"))
    assert_rows(routed.groupBy("route").count(), [("ordinary", 2000), ("hot", 1000)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rng, no_broadcast, how):
    facts = [
        (rng.choice([None, 0, 0, rng.randrange(30)]), rng.randrange(40))
        for _ in range(600)
    ]
    df = table(spark, facts, "key int, value int")
    labels = [(key, f"label {key}") for key in [None, 0, 0, *range(20)]]
    lookup = table(spark, labels, "key int, label string")
    assert_rows(
        lookup_join(df, lookup, ["key"], how),
        collect_sorted_rows(df.join(lookup, "key", how)),
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, no_broadcast):
    df = spark.range(0, 60_000, 1, 40).selectExpr("if(id % 2 = 0, 0, id % 999) AS key")
    joined = lookup_join(df, spark.range(999).toDF("key"), ["key"])
    partition_counts = (
        joined.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    sizes = [row["count"] for row in partition_counts.collect()]
    assert sum(sizes) == 60_000 and max(sizes) < 20_000


def test_row_numbers_are_consecutive_across_partitions(spark, rng):
    rows = [
        (rng.choice([None, *["hot"] * 3, str(value % 7)]), value)
        for value in range(900)
    ]
    group_counts, expected = Counter(), []
    for group, value in reversed(rows):
        group_counts[group] += 1
        expected.append((group, value, group_counts[group]))
    df = table(spark, rng.sample(rows, len(rows)), "group string, value int")
    assert_rows(ranking.number_rows(df, [F.desc("value")], keys=["group"]), expected)
    assert_rows(
        ranking.number_rows(df, ["value"]), [(*row, row[1] + 1) for row in rows]
    )


def test_top_k_per_group_is_exact_for_large_k(spark):
    df = spark.range(3000).withColumn("group", F.col("id") < 100)
    grouped = ranking.top_k_per_group(df, ["group"], ["id"], 1500).groupBy("group")
    assert_rows(
        grouped.agg(F.count("*"), F.max("id")), [(True, 100, 99), (False, 1500, 1599)]
    )


def test_quantiles_match_numpy_across_distributions(spark, rng, either_join):
    groups = {
        "textbook": [1.0, 2.0, 3.0, 10.0],
        "single": [-4.0],
        "one band": [5e9 + rng.randrange(1000) for _ in range(500)],
        "heavy tails": [rng.gauss(0, 1) ** 9 for _ in range(501)],
        "mostly zero": [0.0] * 300 + [-0.0, 1e-300, 1e300],
    }
    levels = {"low": 0.0, "q25": 0.25, "q50": 0.5, "p99": 0.99, "high": 1.0}
    rows = [(name, value) for name, values in groups.items() for value in values]
    rows += [("single", None), ("single", float("nan")), ("void", None)]
    result = exact_quantiles(
        table(spark, rows, "name string, x double"), ["name"], "x", levels
    )
    probs = list(levels.values())
    assert_rows(
        result,
        [(name, *np.quantile(xs, probs).tolist()) for name, xs in groups.items()],
    )


def make_skewed_session_events(spark, rng):
    """Return (rows, df) with about a third of the events in one session and many timestamp ties."""
    rows = [
        (
            rng.choice(["hot", f"s{rng.randrange(40)}", f"s{rng.randrange(40)}"]),
            rng.choice(BASE_TIMESTAMPS).replace(
                hour=rng.choice([0, 2, 3, 9]), minute=rng.choice([0, 59])
            ),
            rng.randrange(3),
        )
        for _ in range(600)
    ]
    df = table(spark, rows, "session string, time timestamp_ntz, item int")
    assert "hot" in {
        row.session for row in skew.find_hot_keys(df, ["session"]).collect()
    }
    return rows, df


def test_with_next_adds_next_row_in_session(spark, rng):
    rows, df = make_skewed_session_events(spark, rng)
    rows.sort()
    expected = Counter(
        (row, next_row[1:] if next_row and next_row[0] == row[0] else None)
        for row, next_row in zip(rows, [*rows[1:], None])
    )
    actual = Counter()
    for row in sequences.with_next(
        df, "session", "time", ["time", "item"], ["item"]
    ).collect():
        actual[row[:3], row.next and tuple(row.next)] += 1
        actual[row[:3], row[1:3]] += row.copies - 1
    assert +actual == expected


def test_with_next_time_adds_next_distinct_timestamp_in_session(spark, rng):
    rows, df = make_skewed_session_events(spark, rng)
    expected = Counter(
        (row, min((t for s, t, _ in rows if s == row[0] and t > row[1]), default=None))
        for row in rows
    )
    actual = Counter()
    for row in sequences.with_next_time(df, "session", "time").collect():
        actual[row[:3], row.next_time] += row.copies
    assert actual == expected


def test_connected_components_handles_long_chains_and_large_stars(
    spark, rng, either_join
):
    chain = rng.sample(range(1000, 1060), 60)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(400, 480))]
    edges += [(rng.randrange(-20, 40), rng.randrange(-20, 40)) for _ in range(30)] + [
        (77, 77)
    ]
    expected = brute_force.find_connected_components(edges).items()
    result = graphs.connected_components(table(spark, edges, "a bigint, b bigint"))
    assert_rows(
        result, [(node, component) for node, component in expected if node != component]
    )


def test_page_rank_matches_reference_implementation(spark, rng, either_join):
    nodes = [2**63 - 1, -(2**63), *range(-3, 40)]
    weights = Counter(
        zip(rng.choices([0] * 30 + nodes[:30], k=200), rng.choices(nodes, k=200))
    )
    edges = [(source, target, weight) for (source, target), weight in weights.items()]
    result = graphs.page_rank(
        table(spark, [(node,) for node in nodes], "node bigint"),
        table(spark, edges, "source bigint, target bigint, weight bigint"),
        iterations=7,
    )
    assert_rows(result, brute_force.page_rank(nodes, weights, 7).items())


def test_page_rank_total_broadcast_size_stays_within_limit(
    spark, configure, monkeypatch
):
    broadcast_sizes = []
    original_broadcast = F.broadcast

    def spy_broadcast(df):
        broadcast_sizes.append(measure_size_bytes(df))
        return original_broadcast(df)

    # The scores take 1,280 bytes: one broadcast fits the limit, but one per iteration does not.
    configure(BROADCAST_LIMIT_SETTING, "4000")
    monkeypatch.setattr(F, "broadcast", spy_broadcast)
    weights = {(node, (node + 1) % 40): 1 for node in range(40)} | {(0, 7): 3}
    edges = [(*endpoints, weight) for endpoints, weight in weights.items()]
    result = graphs.page_rank(
        spark.range(40).toDF("node"),
        table(spark, edges, "source bigint, target bigint, weight bigint"),
        iterations=5,
    )
    assert sum(broadcast_sizes) < 4000
    assert_rows(result, brute_force.page_rank(range(40), weights, 5).items())


@pytest.mark.parametrize(
    "min_shared, small_size, narrow_size",
    [(2, 999, 6), (2, 6, 6), (2, 1, 4), (1, 6, 2), (3, 3, 0)],
)
def test_jaccard_neighbours_are_exact_across_size_thresholds(
    spark, rng, min_shared, small_size, narrow_size
):
    sizes = [80, 70, 60, 25, *(rng.randrange(1, 7) for _ in range(40))]
    rows = [
        (b, item)
        for b, size in enumerate(sizes)
        for item in rng.sample(range(90), size)
    ]
    baskets_by_item = defaultdict(set)
    for basket, item in rows:
        baskets_by_item[item].add(basket)
    expected = []
    for item, baskets in baskets_by_item.items():
        neighbours = sorted(
            (
                -len(baskets & other_baskets) / len(baskets | other_baskets),
                other,
                len(baskets & other_baskets),
            )
            for other, other_baskets in baskets_by_item.items()
            if other != item and len(baskets & other_baskets) >= min_shared
        )
        for rank, (neg_jaccard, other, shared_count) in enumerate(neighbours[:3], 1):
            expected.append((item, rank, other, shared_count, -neg_jaccard))
    df = table(spark, rows + rows[:50], "basket int, item int")
    result = nearest_by_jaccard(
        df, 3, min_shared, small_size=small_size, narrow_size=narrow_size
    )
    assert_rows(result, expected)


@pytest.mark.parametrize("small_size", [256, 2])
def test_hot_pair_is_preaggregated_before_shuffle(spark, monkeypatch, small_size):
    shuffled_row_counts = []
    original_add_up = similarity._add_up

    def spy_add_up(pairs, tasks):
        shuffled_row_counts.append(pairs.count())
        return original_add_up(pairs, tasks)

    monkeypatch.setattr(similarity, "_add_up", spy_add_up)
    monkeypatch.setattr(similarity, "tasks_for", lambda spark, rows: 8)
    baskets = [(1, 2)] * 500 + [(1, 2, 3, 4), (1, 2, 3), (1, 3), (3, 4)]
    memberships = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    df = table(spark, memberships, "basket int, item int")
    expected = [
        (1, 1, 2, 502, 502 / 503),
        (2, 1, 1, 502, 502 / 503),
        (3, 1, 4, 2, 2 / 4),
    ]
    expected += [(1, 2, 3, 3, 3 / 504), (2, 2, 3, 2, 2 / 504), (3, 2, 1, 3, 3 / 504)]
    expected += [(4, 1, 3, 2, 2 / 4)]
    assert_rows(nearest_by_jaccard(df, 2, small_size=small_size), expected)
    assert sum(shuffled_row_counts) < 30


@pytest.mark.parametrize("inline_limit", [10, 1])
def test_removes_stop_words_with_inlined_or_joined_list(
    spark, monkeypatch, inline_limit
):
    monkeypatch.setattr(stop_words, "INLINE_LIMIT", inline_limit)
    stop_words_df = table(spark, [("the",), ("of",)], "word string")
    rows = [
        (1, ["The", "b", "a", "B", "b", "OF"]),
        (2, ["the"]),
        (3, []),
        (4, None),
        (2, ["the"]),
    ]
    df = table(spark, rows, "id int, words array<string>")
    result = stop_words.remove_stop_words_from_arrays(df, stop_words_df, ["words"])
    assert_rows(
        result, [(1, ["b", "a", "B", "b"]), (2, []), (2, []), (3, []), (4, None)]
    )

    pairs = table(spark, [("the", "a"), ("a", "of"), ("a", "b")], "x string, y string")
    assert_rows(
        stop_words.filter_stop_word_rows(pairs, stop_words_df, pairs.x, pairs.y),
        [("a", "b")],
    )


def test_cleaning_drops_only_all_zero_rows_or_rows_with_nulls(spark):
    rows = [(0, 0), (0, 1), (1, -1), (0, None)]
    df = table(spark, rows, "a int, `b.c` int")
    assert_rows(cleaning.drop_all_zero_rows(df, df.columns), rows[1:])
    assert_rows(cleaning.drop_null_rows(df), rows[:3])


def test_dropping_unknown_column_raises(spark):
    with pytest.raises(ValueError, match="typo"):
        cleaning.drop_columns(spark.range(1), "typo")


def test_candidate_count_is_bounded_for_large_overlapping_baskets(spark, rng):
    memberships = [
        (basket, item) for basket in range(30) for item in rng.sample(range(3000), 300)
    ]
    candidates = candidate_pairs(
        table(spark, memberships, "basket int, item int"), 5, 2, 256, 6
    )
    # A naive self-join would produce about 150 pairs per membership.
    assert candidates.count() < 6 * len(memberships)


def test_bucket_index_distributes_narrow_range_of_large_values(spark):
    low, high = 5_000_000_000, 5_010_000_000
    df = spark.range(low, high, 1000).withColumns(
        {"low": F.lit(low), "high": F.lit(high)}
    )
    bucket_counts = df.groupBy(
        bucket_index(F.col("id").cast("double"), ("low", "high"))
    ).count()
    assert bucket_counts.agg(F.max("count")).first()[0] <= 3


def test_measured_size_includes_nested_values(spark):
    df = spark.range(10).select(
        F.array_repeat(F.struct(F.lit(b"x" * 100)), 100).alias("parts")
    )
    assert measure_size_bytes(df) > 100_000


def test_lookup_columns_replace_existing_columns_case_insensitively(spark, either_join):
    schema = "key int, Value string, _salt string"
    df = table(spark, [(1, "old", "own"), (2, "old", "own")], schema)
    joined = add_lookup_columns(
        df, table(spark, [(1, "new")], "key int, value string"), ["key"]
    )
    assert_rows(joined, [(1, "own", "new"), (2, "own", None)])
