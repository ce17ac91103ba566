"""Exact nearest neighbours of each item by Jaccard similarity over shared baskets.

Pair counting is quadratic in basket size, so only small baskets are self-joined. Large baskets
still count in full. Items with the same set of large baskets form a *group*, and two properties
limit the number of candidate pairs that share only large baskets:

* Among items that share at least a given number of large baskets with an item, those in the fewest
  baskets overall are the most similar to it. The top k + 1 of them outrank all the others.
* A *narrow* group has few large baskets, so all their subsets can be enumerated. Its best narrow
  candidates are then among the top k + 1 items of each subset, which avoids a pairwise join.

Only *broad* groups are joined to the other groups in their baskets, once per pair and in tiles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.operators.joins import lookup_join
from crowdgauge.operators.partitions import tasks_for
from crowdgauge.operators.ranking import top_k_per_group
from crowdgauge.operators.reshape import both_ways, union_tables
from crowdgauge.sources.scratch import materialize

# An item is frequent if one of its pairs could exceed this fraction of a task's rows.
_FREQUENT_SHARE = 0.25


def nearest_by_jaccard(
    basket_items: DataFrame,
    k: int,
    min_shared: int = 2,
    *,
    small_size: int = 256,
    narrow_size: int = 6,
) -> DataFrame:
    """Return (item, position, other, shared, similarity) for rows of non-null (basket, item).

    For each item, find the `k` most similar items that share at least `min_shared` baskets with it,
    breaking ties by lowest item. A basket is large above `small_size` items, and a group is broad
    above `narrow_size` large baskets. Both thresholds affect only performance, never the result.
    """
    pairs = candidate_pairs(basket_items, k, min_shared, small_size, narrow_size)
    similarity = F.col("shared") / (
        F.col("baskets") + F.col("other_baskets") - F.col("shared")
    )
    scored = pairs.filter(F.col("shared") >= min_shared).select(
        "item", "other", "shared", similarity.alias("similarity")
    )
    directed = both_ways(scored, "item", "other")
    nearest = top_k_per_group(directed, ["item"], [F.desc("similarity"), "other"], k)
    return nearest.select("item", "position", "other", "shared", "similarity")


def candidate_pairs(
    basket_items: DataFrame, k: int, min_shared: int, small_size: int, narrow_size: int
) -> DataFrame:
    """Return distinct candidate pairs for each item's `k` nearest neighbours, with basket counts."""
    basket_items = materialize(basket_items.select("basket", "item").distinct())
    large_baskets, estimated_rows = _measure_baskets(basket_items, k, small_size)
    tasks = tasks_for(basket_items.sparkSession, estimated_rows)
    items = materialize(basket_items.groupBy("item").agg(F.count("*").alias("baskets")))
    frequent_items = items.filter(
        F.col("baskets") > int(_FREQUENT_SHARE * estimated_rows / tasks)
    )
    if large_baskets.isEmpty():
        raw_pairs, pair_counts = _small_basket_pairs(
            basket_items.withColumn("breadth", F.lit(0)), frequent_items, tasks
        )
        pairs = _prune_pairs(
            _add_up(raw_pairs, tasks).unionByName(pair_counts), min_shared
        )
        return _join_item_details(pairs, items).withColumn("shared", F.col("seen"))

    large_basket_items, small_basket_items = (
        lookup_join(basket_items, large_baskets, ["basket"], how)
        for how in ("left_semi", "left_anti")
    )
    item_groups = materialize(
        _group_items(large_basket_items, narrow_size).join(items, "item")
    )
    groups = item_groups.filter(F.col("item") == F.col("group"))
    basket_groups = materialize(
        lookup_join(large_basket_items, groups.drop("baskets"), ["item"])
    )
    overlaps = materialize(_count_broad_overlaps(basket_groups, small_size))

    with_breadth = lookup_join(
        small_basket_items, item_groups.select("item", "breadth"), ["item"], "left"
    )
    raw_pairs, pair_counts = _small_basket_pairs(
        with_breadth.fillna(0, ["breadth"]), frequent_items, tasks
    )
    large_basket_pairs = _pair_with_representatives(
        item_groups, overlaps, k, min_shared
    )
    totals = _add_up(union_tables([raw_pairs, pair_counts, large_basket_pairs]), tasks)
    pairs = materialize(_prune_pairs(totals, min_shared))
    item_details = items.join(
        item_groups.select("item", "group", "notes"), "item", "left"
    )
    group_keys = ("group", "other_group")
    pairs = _join_item_details(pairs, materialize(item_details)).withColumns(
        {
            "group": F.least(*group_keys),
            "other_group": F.when(_both_not_null(*group_keys), F.greatest(*group_keys)),
        }
    )
    narrow_overlap = F.array_size(F.array_intersect("notes", "other_notes"))
    shared = F.col("seen") + F.coalesce("overlap", narrow_overlap, F.lit(0))
    return lookup_join(pairs, overlaps, group_keys, "left").withColumn("shared", shared)


def _both_not_null(first: str, second: str) -> Column:
    return F.isnotnull(first) & F.isnotnull(second)


def _measure_baskets(
    basket_items: DataFrame, k: int, small_size: int
) -> tuple[DataFrame, int]:
    """Return the large baskets and the estimated number of rows held while counting all pairs.

    Each pair counts twice because the task that aggregates it holds a partial and a final sum.
    """
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    is_large = F.col("size") > small_size
    rows_per_basket = F.col("size") * F.when(is_large, 2 * (k + 1)).otherwise(
        F.col("size")
    )
    # Aggregate all small baskets under a null key, so only large ones are stored individually.
    by_basket = sizes.groupBy(F.when(is_large, F.col("basket")).alias("basket"))
    row_estimates = materialize(by_basket.agg(F.sum(rows_per_basket).alias("rows")))
    large_baskets = row_estimates.filter(F.isnotnull("basket")).select("basket")
    return large_baskets, row_estimates.agg(F.sum("rows")).first()[0] or 0


def _small_basket_pairs(
    basket_items: DataFrame, frequent_items: DataFrame, tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Return raw and pre-aggregated pairs from small baskets, both as (item, other, lift, seen).

    Aggregating rare pairs before the shuffle would waste memory, so they keep one row per basket.
    Pairs of two `frequent_items` are pre-aggregated to avoid skew. An item's `breadth` is its
    number of large baskets, and `lift` is an upper bound on how many of them a pair shares.
    """
    frequent_flags = frequent_items.select("item", F.lit(True).alias("frequent"))
    left = (
        lookup_join(basket_items, frequent_flags, ["item"], "left")
        .select("basket", "item", "breadth", "frequent")
        .repartition(tasks, "basket")
    )
    pairs = (
        left.join(
            left.toDF("basket", "other", "other_breadth", "other_frequent"), "basket"
        )
        .filter(F.col("item") < F.col("other"))
        .withColumn("lift", F.least("breadth", "other_breadth"))
    )
    keys = ("item", "other", "lift")
    both_frequent = _both_not_null("frequent", "other_frequent")
    raw_pairs = pairs.filter(~both_frequent).select(*keys, F.lit(1).alias("seen"))
    pair_counts = (
        pairs.filter(both_frequent).groupBy(*keys).agg(F.count("*").alias("seen"))
    )
    return raw_pairs, pair_counts


def _add_up(pairs: DataFrame, tasks: int) -> DataFrame:
    """Aggregate rows by pair, using an explicit partition count that Spark will not coalesce."""
    return (
        pairs.repartition(tasks, "item", "other")
        .groupBy("item", "other")
        .agg(F.max("lift").alias("lift"), F.sum("seen").alias("seen"))
    )


def _prune_pairs(pairs: DataFrame, min_shared: int) -> DataFrame:
    """Drop pairs that cannot reach `min_shared` even with their large baskets included."""
    return pairs.filter(F.col("seen") + F.col("lift") >= min_shared).drop("lift")


def _join_item_details(pairs: DataFrame, items: DataFrame) -> DataFrame:
    other_items = items.toDF(
        *("other" if name == "item" else f"other_{name}" for name in items.columns)
    )
    return lookup_join(
        lookup_join(pairs, items, ["item"]), other_items, ["other"], probe=pairs
    )


def _group_items(large_basket_items: DataFrame, narrow_size: int) -> DataFrame:
    """Return (item, breadth, group, notes); `notes` lists the large baskets of a narrow item."""
    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in range(2))
    )
    items = materialize(
        large_basket_items.groupBy("item").agg(
            F.count("*").alias("breadth"), digest.alias("digest")
        )
    )
    narrow_items = items.filter(F.col("breadth") <= narrow_size).select("item")
    basket_lists = (
        lookup_join(large_basket_items, narrow_items, ["item"], "left_semi")
        .groupBy("item")
        .agg(F.sort_array(F.collect_list("basket")).alias("notes"))
    )
    group_ids = items.groupBy("digest").agg(F.min("item").alias("group"))
    return (
        lookup_join(items, group_ids, ["digest"])
        .drop("digest")
        .join(basket_lists, "item", "left")
    )


def _count_broad_overlaps(basket_groups: DataFrame, tile_size: int) -> DataFrame:
    """Return (group, other_group, overlap) for pairs with a broad group, lower group ID first.

    Each basket's self-join is partitioned into tiles of about `tile_size` groups per side.
    """
    is_broad = F.isnull("notes")
    grid_sizes = basket_groups.groupBy("basket").agg(
        F.ceil(F.count_if(is_broad) / tile_size).alias("rows"),
        F.ceil(F.count("*") / tile_size).alias("columns"),
    )
    with_grid = lookup_join(
        basket_groups, materialize(grid_sizes.filter(F.col("rows") > 0)), ["basket"]
    )

    def hash_to_bucket(count_col: str) -> Column:
        return F.pmod(F.xxhash64("group"), count_col)

    def explode_buckets(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    tile_keys = ["basket", "row", "column"]
    left = with_grid.filter(is_broad).select(
        "basket", hash_to_bucket("rows"), explode_buckets("columns"), "group"
    )
    right = with_grid.select(
        "basket", explode_buckets("rows"), hash_to_bucket("columns"), "group", is_broad
    )
    group_keys = ("group", "other_group")
    return (
        left.toDF(*tile_keys, "group")
        .repartition(*tile_keys)
        .join(right.toDF(*tile_keys, "other_group", "both_broad"), tile_keys)
        .filter(~F.col("both_broad") | (F.col("group") <= F.col("other_group")))
        .groupBy(
            F.least(*group_keys).alias("group"),
            F.greatest(*group_keys).alias("other_group"),
        )
        .agg(F.count("*").alias("overlap"))
    )


def _pair_with_representatives(
    item_groups: DataFrame, overlaps: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Pair each item with its top k + 1 candidates for each number of shared large baskets.

    These pairs share at least `min_shared` large baskets, so their `lift` alone prevents pruning.
    """

    def select_top_candidates(df: DataFrame, *keys: str) -> DataFrame:
        deduplicated = df.select(*keys, "baskets", "other").distinct()
        return materialize(
            top_k_per_group(deduplicated, keys, ["baskets", "other"], k + 1)
        )

    representatives = select_top_candidates(
        item_groups.withColumnRenamed("item", "other"), "group", "notes"
    )
    top_per_subset = select_top_candidates(
        _explode_subsets(representatives, min_shared), "subset"
    )
    groups = item_groups.filter(F.col("item") == F.col("group")).select(
        "group", "notes"
    )
    by_subset = lookup_join(
        _explode_subsets(groups, min_shared), top_per_subset, ["subset"]
    )
    by_overlap = lookup_join(
        both_ways(
            overlaps.filter(F.col("overlap") >= min_shared), "group", "other_group"
        ),
        representatives.select(F.col("group").alias("other_group"), "baskets", "other"),
        ["other_group"],
    )
    candidates = select_top_candidates(
        union_tables([by_overlap, by_subset]), "group", "overlap"
    )
    pairs = lookup_join(
        item_groups.select("item", "group"),
        candidates.select("group", "other"),
        ["group"],
    )
    return pairs.filter(F.col("item") != F.col("other")).select(
        F.least("item", "other").alias("item"),
        F.greatest("item", "other").alias("other"),
        F.lit(min_shared).alias("lift"),
        F.lit(0).alias("seen"),
    )


def _explode_subsets(rows: DataFrame, min_size: int) -> DataFrame:
    """Explode each narrow row into one row per `subset` of `notes`, with its size as `overlap`."""
    masks = F.sequence(F.lit(1), F.pow(2, F.array_size("notes")).cast("int") - 1)
    subset = F.filter("notes", lambda _, index: F.getbit("mask", index) == 1)
    return (
        rows.withColumn("mask", F.explode(masks))
        .withColumn("overlap", F.bit_count("mask"))
        .filter(F.col("overlap") >= min_size)
        .withColumn("subset", subset)
    )
