"""Near-duplicate clustering: MinHash LSH candidates, verified by exact Jaccard similarity.

Candidate pairs are never materialized. Instead:

1. Documents with identical shingle sets are linked to the smallest id, their representative.
2. Overlapping LSH buckets are merged into neighbourhoods, so a text is shuffled about once, not
   once per band. Each bucket lies wholly in one neighbourhood, so no candidate pair is lost.
3. A neighbourhood is verified in blocks of bounded size. Its most central text, the hub, is
   replicated to every block, so a huge cluster of near duplicates is connected in linear time.
4. Texts outside the hub's cluster may still have edges across blocks. Unless pruned for having too
   many unique shingles, they are compared with all other blocks in bounded tiles (block pairs).
5. A second huge cluster would make tiling quadratic. Jaccard distance is a metric, so texts far
   from the hub have no edge into its cluster; if there are many, they get another pass from step 3.
6. Connected components are computed from the verified edges, at most one per text and block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.llm import tasks
from crowdgauge.llm.minhash import (
    CirculantMinHash,
    Shingles,
    jaccard_distances_from,
    cluster_similar_sets,
)
from crowdgauge.llm.words import mix64
from crowdgauge.operators.graphs import connected_components
from crowdgauge.operators.joins import fits_broadcast, lookup_join
from crowdgauge.operators.reshape import union_tables
from crowdgauge.sources.scratch import Checkpointer, materialize, temporary_tables

# Per-text overhead counted towards a block's size. It bounds the number of texts in a block.
_BYTES_PER_MEMBER = 1024
# Distant texts get another pass only if the previous hub's cluster is at least this fraction of
# their size, so that the number of passes is logarithmic.
_MIN_HUB_SHARE = 1 / 32
_ROUNDING_MARGIN = 1e-9
_TEXT_FIELDS = ("member", "doc_id", "text")


@dataclass(frozen=True)
class Similarity:
    """Match criteria: a Jaccard similarity of at least `percent` over `width`-word shingles."""

    width: int = 5
    percent: int = 80
    hashing: CirculantMinHash = CirculantMinHash()


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_bytes: int = 2**21
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every row of `docs`.

    `component_id` is the smallest id in the connected component, and `kept` marks that document.
    A text shorter than the shingle width is one shingle. Null and wordless texts have no shingles
    and match nothing. A row with a null id also matches nothing and is kept, with a null component.
    Rows that share an id share a component. Other columns are ignored; empty input gives no rows.

    `block_bytes` is roughly how much text one comparison holds in memory; results are unaffected.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), tasks.text_or_empty().alias("text")
    )
    schema = "n_shingles bigint, set_key binary, bands array<bigint>"
    with_signatures = tasks.add_columns(
        texts, partial(_compute_signatures, similarity), schema, F.col("text")
    )
    signatures = materialize(with_signatures.drop("text"))
    eligible = signatures.filter(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    with temporary_tables(docs.sparkSession) as cut:
        distinct_sets = cut(
            eligible.groupBy("set_key").agg(
                F.min("doc_id").alias("root"),
                F.count("*").alias("copies"),
                F.first("bands").alias("bands"),
            )
        )
        duplicate_sets = distinct_sets.filter(F.col("copies") > 1).select(
            "set_key", "root"
        )
        exact_edges = lookup_join(
            eligible.select("doc_id", "set_key"), duplicate_sets, ["set_key"]
        )
        members = cut(
            lookup_join(
                texts, _build_neighbourhoods(distinct_sets, cut), ["doc_id"]
            ).distinct()
        )
        edge_dfs = [
            exact_edges,
            *_find_verified_edges(members, similarity, block_bytes, cut),
        ]
        edges = union_tables(df.select("doc_id", "root") for df in edge_dfs)
        components = connected_components(edges.toDF("a", "b")).toDF(
            "doc_id", "component"
        )
    shingle_counts = signatures.select("doc_id", "n_shingles")
    return lookup_join(shingle_counts, components, ["doc_id"], "left").select(
        *shingle_counts.columns,
        F.coalesce("component", "doc_id").alias("component_id"),
        F.isnull("component").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the rows that `find_near_duplicates` marks as kept, with their columns unchanged.

    Kept rows with the same id and text are deduplicated to one row.
    """
    keep_flags = (
        find_near_duplicates(docs, similarity)
        .groupBy("doc_id")
        .agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
    )
    flagged_ids = materialize(
        keep_flags.filter(~F.col("kept") | (F.col("rows") > 1)).drop("rows")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    kept_rows = lookup_join(rows, flagged_ids, ["doc_id"], "left_anti").select("row")
    duplicate_ids = flagged_ids.filter("kept")
    if not duplicate_ids.isEmpty():
        duplicate_rows = lookup_join(rows, duplicate_ids, ["doc_id"], "left_semi")
        deduplicated = duplicate_rows.groupBy("doc_id", "row.text").agg(
            F.min_by("row", F.to_json("row"))
        )
        kept_rows = kept_rows.union(deduplicated.drop("doc_id", "text"))
    return kept_rows.select("row.*")


def _compute_signatures(similarity: Similarity, texts: pa.Array) -> tasks.Columns:
    shingle_sets = Shingles(texts, similarity.width).hashed_sets()
    keys = similarity.hashing.band_keys(shingle_sets)
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "set_key": [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ],
        "bands": tasks.list_array(np.full(len(keys), keys.shape[1]), keys.ravel()),
    }


def _build_neighbourhoods(distinct_sets: DataFrame, cut: Checkpointer) -> DataFrame:
    """Return (owner, doc_id, centrality) for the documents that share an LSH bucket with another.

    A bucket's owner is the smallest id in any bucket of any of its members. Stopping after one
    hop keeps chains of random collisions from merging the whole corpus.
    """
    doc_buckets = distinct_sets.select(
        F.col("root").alias("doc_id"), F.explode("bands").alias("bucket")
    )
    buckets = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    shared_buckets = cut(buckets.filter(F.col("n") > 1))
    can_broadcast = fits_broadcast(shared_buckets)
    doc_buckets = cut(
        lookup_join(doc_buckets, shared_buckets, ["bucket"], fits=can_broadcast)
    )
    bucket_owners = (
        doc_buckets.groupBy("doc_id")
        .agg(F.min("first").alias("first"), F.collect_set("bucket").alias("buckets"))
        .select("first", F.explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(F.min("first").alias("owner"))
    )
    with_owner = lookup_join(doc_buckets, bucket_owners, ["bucket"], fits=can_broadcast)
    return cut(
        with_owner.groupBy("owner", "doc_id").agg(F.sum("n").alias("centrality"))
    )


def _required_block_count(condition: Column, block_bytes: int) -> Column:
    """Return the number of blocks needed for a group's texts that satisfy `condition`."""
    row_bytes = F.when(condition, F.octet_length("text") + _BYTES_PER_MEMBER).otherwise(
        0
    )
    return F.ceil(F.sum(row_bytes) / block_bytes)


def _find_verified_edges(
    members: DataFrame, similarity: Similarity, block_bytes: int, cut: Checkpointer
) -> Iterator[DataFrame]:
    """Yield edges (doc_id, root) that span the near-duplicate clusters in each neighbourhood."""
    members = members.withColumn("member", F.xxhash64("owner", "doc_id", "text"))
    while True:
        large_neighbourhoods = cut(_large_neighbourhoods(members, block_bytes))
        with_block_count = lookup_join(
            members, large_neighbourhoods.drop("hub"), ["owner"], "left"
        )
        block_edges = cut(
            _cluster_blocks(
                _assign_blocks(with_block_count, large_neighbourhoods),
                ["block"],
                similarity,
            )
        )
        yield block_edges
        if large_neighbourhoods.isEmpty():
            return

        multi_block_members = with_block_count.filter(F.isnotnull("blocks")).drop(
            "blocks"
        )
        hub_status = block_edges.groupBy("owner", "member").agg(
            F.bool_or("at_hub").alias("at_hub"), F.min("distance").alias("distance")
        )
        candidates = cut(
            multi_block_members.join(
                _find_isolated_members(multi_block_members, similarity),
                ["owner", "member"],
                "left_anti",
            ).join(hub_status, ["owner", "member"])
        )
        radii = cut(_find_extra_pass_radii(candidates, similarity, block_bytes))
        is_distant = (F.col("distance") > F.col("reach")).eqNullSafe(True)
        with_radius = lookup_join(candidates, radii, ["owner"], "left")
        tiles = _tiles(with_radius, ~F.col("at_hub") & ~is_distant, block_bytes, cut)
        yield _cluster_blocks(tiles, ["left", "right"], similarity)
        if radii.isEmpty():
            return
        members = cut(with_radius.filter(is_distant).select(members.columns))


def _large_neighbourhoods(members: DataFrame, block_bytes: int) -> DataFrame:
    """Return (owner, blocks, hub) for the neighbourhoods that need more than one block."""
    hub = F.max_by(F.struct(*_TEXT_FIELDS), F.struct("centrality", "member"))
    return (
        members.groupBy("owner")
        .agg(
            _required_block_count(F.lit(True), block_bytes).alias("blocks"),
            hub.alias("hub"),
        )
        .filter(F.col("blocks") > 1)
    )


def _assign_blocks(members: DataFrame, large_neighbourhoods: DataFrame) -> DataFrame:
    """Hash each member to one `block` of its neighbourhood and replicate the hub to every block."""
    member_block = F.pmod("member", F.coalesce("blocks", F.lit(1))).alias("block")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    assigned = members.select(
        "owner", *_TEXT_FIELDS, F.lit(False).alias("at_hub"), member_block
    )
    return assigned.union(
        large_neighbourhoods.select("owner", "hub.*", F.lit(True), all_blocks)
    )


def _cluster_blocks(
    members: DataFrame, keys: list[str], similarity: Similarity
) -> DataFrame:
    """Label each text with the smallest id of its cluster in a block, and flag the hub's cluster.

    `distance` is the Jaccard distance from the hub, provided it is the block's only `at_hub` input.
    """

    def cluster_block(block: pa.RecordBatch) -> tasks.Columns:
        shingles = Shingles(block["text"], similarity.width)
        band_keys = similarity.hashing.band_keys(shingles.hashed_sets())
        at_hub = block["at_hub"].to_numpy(zero_copy_only=False)
        doc_ids = block["doc_id"].to_numpy()
        shingle_sets = shingles.exact_sets()
        clusters = cluster_similar_sets(
            shingle_sets, band_keys, at_hub, similarity.percent
        )
        roots = doc_ids.copy()
        np.minimum.at(roots, clusters, doc_ids)
        return {name: block[name] for name in ("owner", "member", "doc_id")} | {
            "root": roots[clusters],
            "at_hub": np.isin(clusters, clusters[at_hub]),
            "distance": jaccard_distances_from(shingle_sets, at_hub.argmax()),
        }

    schema = "owner bigint, member bigint, doc_id bigint, root bigint, at_hub boolean, distance double"
    return tasks.map_groups(members, ["owner", *keys], cluster_block, schema)


def _find_extra_pass_radii(
    members: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return (owner, reach) where several blocks of texts lie outside the hub cluster's radius.

    By the triangle inequality, an edge leads at most the distance threshold further from the hub.
    """
    max_edge_distance = 1 - similarity.percent / 100 + _ROUNDING_MARGIN
    radius = (F.max("distance") + max_edge_distance).alias("reach")
    hub_blocks = F.col("gathered")
    distant_blocks = F.col("distant")
    return (
        lookup_join(
            members, members.filter("at_hub").groupBy("owner").agg(radius), ["owner"]
        )
        .groupBy("owner", "reach")
        .agg(
            _required_block_count(F.col("at_hub"), block_bytes).alias("gathered"),
            _required_block_count(
                F.col("distance") > F.col("reach"), block_bytes
            ).alias("distant"),
        )
        .filter(
            (F.least(hub_blocks, distant_blocks) > 1)
            & (hub_blocks >= _MIN_HUB_SHARE * distant_blocks)
        )
        .select("owner", "reach")
    )


def _find_isolated_members(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the members with too many unique shingles to match any text in their neighbourhood."""

    def count_shingles(batch: pa.RecordBatch) -> tasks.Columns:
        shingle_sets = Shingles(batch["text"], similarity.width).hashed_sets()
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        rows = np.repeat(np.arange(len(shingle_sets)), sizes)
        owners = batch["owner"].to_numpy()
        keys = (np.concatenate(shingle_sets) ^ mix64(owners)[rows]).view(np.int64)
        shingles, first_indices, doc_counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        member_columns = {
            "owner": owners,
            "member": batch["member"].to_numpy(),
            "size": sizes,
        }
        first_member = {
            name: values[rows[first_indices]] for name, values in member_columns.items()
        }
        return {"shingle": shingles, "holders": doc_counts} | first_member

    schema = "shingle bigint, holders bigint, owner bigint, member bigint, size bigint"
    member_keys = ["owner", "member", "size"]
    return (
        tasks.map_texts(members, count_shingles, schema)
        .groupBy("shingle")
        .agg(
            F.sum("holders").alias("holders"),
            *(F.min(name).alias(name) for name in member_keys),
        )
        .filter(F.col("holders") == 1)
        .groupBy(*member_keys)
        .count()
        .filter(
            100 * (F.col("size") - F.col("count")) < similarity.percent * F.col("size")
        )
    )


def _tiles(
    members: DataFrame, is_stray: Column, block_bytes: int, cut: Checkpointer
) -> DataFrame:
    """Replicate members to tiles (left, right) that pair each unmatched member with all others.

    Unmatched members (`is_stray`) fill the first blocks. Every tile includes at least one of these.
    """
    unmatched_blocks = F.col("stray_blocks")
    other_blocks = F.col("other_blocks")
    block_counts = members.groupBy("owner").agg(
        _required_block_count(is_stray, block_bytes).alias("stray_blocks"),
        _required_block_count(~is_stray, block_bytes).alias("other_blocks"),
    )
    block = F.when(is_stray, F.pmod("member", unmatched_blocks)).otherwise(
        unmatched_blocks + F.pmod("member", other_blocks)
    )
    partner_count = F.when(is_stray, unmatched_blocks + other_blocks).otherwise(
        unmatched_blocks
    )
    return (
        lookup_join(members, cut(block_counts.filter(unmatched_blocks > 0)), ["owner"])
        .withColumn("partner", F.explode(F.sequence(F.lit(0), partner_count - 1)))
        .select(
            "owner",
            *_TEXT_FIELDS,
            "at_hub",
            F.least(block, "partner").alias("left"),
            F.greatest(block, "partner").alias("right"),
        )
    )
