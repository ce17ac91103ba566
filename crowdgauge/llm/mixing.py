"""Mix sources to target weights by up- and downsampling documents, using only the DataFrame API.

Sizes are aggregated per source before any shuffle, so large sources do not cause skew. Sources
stay in a DataFrame throughout because their cardinality can be high, such as one per website.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.llm.tasks import temp_column_name
from crowdgauge.llm.words import WORD_PATTERN
from crowdgauge.operators.joins import add_lookup_columns, null_safe_join
from crowdgauge.operators.ranking import number_rows, running_total
from crowdgauge.sources.scratch import materialize

_RANDOM_BITS = 53


def word_count(text_col: str = "text") -> Column:
    """Count the words in `text_col`, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text_col, F.lit(WORD_PATTERN))).cast("bigint")


def source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Return (source, source_size). Null sources form one group, and null sizes count as 0."""
    total = F.zeroifnull(F.sum(size)).cast("bigint")
    return materialize(docs.groupBy("source").agg(total.alias("source_size")))


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add `weight` by cycling through `weights`, with sources in code point order, nulls last."""
    index = (F.col("position") - 1) % len(weights)
    numbered = number_rows(sources, [F.asc_nulls_last("source")])
    return numbered.withColumn("weight", F.get(F.lit(list(weights)), index)).drop(
        "position"
    )


def allocate_budget(
    sources: DataFrame, max_repeats: float, budget: float | None = None
) -> DataFrame:
    """Return (source, source_size, target, rate) for rows of (source, source_size, weight).

    The budget defaults to the total size and is allocated in proportion to weight. Each target is
    capped at `max_repeats` times its source's size, and the excess is redistributed by weight
    until no cap is exceeded. `rate` is target divided by size. Both are 0 for a source that is
    empty or has no positive weight.

    No iteration is needed, because sources reach their caps in order of cap / weight. For each
    source, assuming that all earlier ones are capped gives a candidate budget per unit of weight
    for the rest. The largest candidate is the solution.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_repeats)
    total_size, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    order = [cap / weight, "source"]
    cumulative = running_total(sources.filter(weight > 0), order, cap, "limits_so_far")
    cumulative = running_total(cumulative, order, weight, "weights_so_far")
    budget_left = F.lit(total_size if budget is None else budget) - (
        F.col("limits_so_far") - cap
    )
    weight_left = F.greatest(
        F.lit(total_weight) - (F.col("weights_so_far") - weight), weight
    )
    budget_per_weight = (
        cumulative.agg(F.max(budget_left / weight_left)).first()[0] or 0.0
    )
    target = F.least(cap, budget_per_weight * weight)
    rate = F.least(
        F.zeroifnull(F.try_divide(target, "source_size")), F.lit(float(max_repeats))
    )
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def sample_copy_counts(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add the `source_size`, `target` and `rate` of each row's source, and sample its `copies`.

    Each document gets floor(rate) copies, plus one with probability equal to the fractional part
    of the rate. Sampling uses a hash of `seed`, `source` and `doc_id`, so it is deterministic
    across reruns and task retries, and rows with the same source and id (including nulls) get the
    same count. Sources missing from `targets` get zero copies. All rows are preserved, and
    existing columns with the output names are overwritten.
    """
    # Null join keys never match, so map the null source to a sentinel that cannot collide.
    join_key = F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    )
    key_col = temp_column_name()
    lookup = targets.select(join_key.alias(key_col), "source_size", "target", "rate")
    joined = add_lookup_columns(
        docs.withColumn(key_col, join_key), lookup, [key_col]
    ).drop(key_col)
    row_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "source", "doc_id"), 64 - _RANDOM_BITS
    )
    rate = F.zeroifnull("rate")
    has_extra_copy = row_hash / float(2**_RANDOM_BITS) < rate - F.floor(rate)
    return joined.withColumn(
        "copies", (F.floor(rate) + has_extra_copy.cast("int")).cast("int")
    )


def explode_copies(docs: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, numbered from 1 in `copy`. Drop rows with zero copies."""
    copy_numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
    return docs.withColumn("copy", F.explode(copy_numbers))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    max_repeats: float = 3.0,
    budget: float | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample the rows of `docs` (doc_id, source, ...) according to the source weights.

    `weights` is a DataFrame of (source, weight) or a sequence assigned to sources round-robin.
    `size` is a document's token count and defaults to the word count of `text`. See
    `allocate_budget` and `sample_copy_counts` for the other arguments and the handling of nulls
    and duplicate rows. Input columns are preserved regardless of their names, and empty input
    produces empty output.
    """
    sources = source_sizes(docs, word_count() if size is None else size)
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
        weighted = null_safe_join(sources, source_weights, ["source"], "left")
    else:
        weighted = assign_weights_round_robin(sources, weights)
    targets = allocate_budget(materialize(weighted), max_repeats, budget)
    rows = docs.select("doc_id", "source", F.struct("*").alias("row"))
    return explode_copies(sample_copy_counts(rows, targets, seed)).select("row.*")
