"""Handle data skew by detecting hot keys and processing them separately."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.sources.scratch import materialize

PROBE_SHARE_SETTING = "spark.crowdgauge.skewProbeShare"
_DEFAULT_PROBE_SHARE = 0.01
_MIN_PROBED_ROWS = 20

Step = Callable[[DataFrame], DataFrame]


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that exceed a quarter of an average partition, with a split count in `_ways`.

    There are always fewer such keys than four times the number of shuffle partitions, so the result
    is safe to broadcast. Frequencies are estimated from a sample, as Spark does for a sort. The
    estimate only decides how rows are routed; callers still process every row.
    """
    conf = df.sparkSession.conf
    num_splits = 4 * int(conf.get("spark.sql.shuffle.partitions"))
    sample_fraction = float(conf.get(PROBE_SHARE_SETTING, str(_DEFAULT_PROBE_SHARE)))
    sample = df.select(*keys).sample(sample_fraction, seed=0)
    counts = sample.groupBy(*keys).agg(F.count("*").alias("_rows"))
    splits_per_key = F.ceil(
        F.col("_rows") / counts.agg(F.sum("_rows")).scalar() * num_splits
    )
    frequent_keys = counts.filter(F.col("_rows") >= _MIN_PROBED_ROWS).select(
        *keys, splits_per_key.alias("_ways")
    )
    return materialize(frequent_keys.filter(F.col("_ways") > 1))


def route_hot_keys(
    df: DataFrame, key: str, default_step: Step, hot_step: Step
) -> DataFrame:
    """Apply `hot_step` to rows with hot keys and `default_step` to the rest, then union the results.

    The two steps must be equivalent. `default_step` may shuffle all of a key's rows to one task,
    which is usually much cheaper; `hot_step` must not. Null keys are never treated as hot, so
    filter them out first.
    """
    hot_keys = find_hot_keys(df, [key])
    if hot_keys.isEmpty():
        return default_step(df)
    regular_rows, hot_rows = (
        df.join(F.broadcast(hot_keys), key, how).select(df.columns)
        for how in ("left_anti", "left_semi")
    )
    return default_step(regular_rows).unionByName(hot_step(hot_rows))
