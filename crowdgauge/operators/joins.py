"""Join a large table to a lookup table of unknown size on potentially skewed keys."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from crowdgauge.functions.columns import named
from crowdgauge.operators.skew import find_hot_keys
from crowdgauge.session import run_concurrently

BROADCAST_LIMIT_SETTING = "spark.crowdgauge.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_FIELD = 16


def measure_size_bytes(df: DataFrame) -> int:
    """Scan `df` to estimate its uncompressed in-memory size in bytes."""
    row_bytes = sum(
        _value_bytes(named(field.name), field.dataType) for field in df.schema
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _value_bytes(value: Column, dtype: DataType) -> Column:
    base_size = F.lit(_BYTES_PER_FIELD).cast("bigint")
    if isinstance(dtype, StringType | BinaryType):
        return base_size + F.zeroifnull(F.octet_length(value))
    if isinstance(dtype, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in dtype),
            base_size,
        )
    if isinstance(dtype, ArrayType):
        sizes = F.transform(
            value, lambda element: _value_bytes(element, dtype.elementType)
        )
        return F.coalesce(
            F.aggregate(sizes, base_size, lambda total, size: total + size), base_size
        )
    return base_size


def fits_broadcast(df: DataFrame, times: int = 1) -> bool:
    """Return whether the size of `df` multiplied by `times` is under the session's broadcast limit."""
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_BYTES)
    )
    return times * measure_size_bytes(df) < int(limit)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    fits: bool | None = None,
    probe: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Use a broadcast join if `lookup` is small enough, otherwise a salted shuffle join.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'. Pass `fits` to skip the size check if the
    lookup's size, or a bound on it, is already known. Salting first scans `df` for hot keys; if
    `df` is expensive to compute, pass a cheaper table with a similar key distribution as `probe`.
    For joins with high fan-out, set `tasks` to the number of partitions to use.
    """
    if fits is None:
        fits = fits_broadcast(lookup)
    if fits:
        partitioned = df.repartition(tasks, _salt_hash(df)) if tasks else df
        return partitioned.join(F.broadcast(lookup), list(keys), how)
    return salted_join(
        df, lookup, find_hot_keys(df if probe is None else probe, keys), how, tasks
    )


def add_lookup_columns(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join `lookup`, overwriting same-named columns. `df` may have arbitrary column names."""
    lookup_columns = [name for name in lookup.columns if name not in keys]
    replaced = {name.lower() for name in lookup_columns}
    packed = df.select(*keys, F.struct("*").alias("_row"))
    left_columns = (
        F.col("_row")[name].alias(name)
        for name in df.columns
        if name.lower() not in replaced
    )
    return lookup_join(packed, lookup, keys, "left").select(
        *left_columns, *lookup_columns
    )


def lookup_joins(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Inner-join `df` to each table in `lookups`, a mapping of join key to lookup table."""
    size_checks = (partial(fits_broadcast, lookup) for lookup in lookups.values())
    joined = df
    for (key, lookup), can_broadcast in zip(
        lookups.items(), run_concurrently(df.sparkSession, *size_checks)
    ):
        joined = lookup_join(joined, lookup, [key], fits=can_broadcast, probe=df)
    return joined


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    hot_keys: DataFrame,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Shuffle-join on the key columns of `hot_keys`, salting each hot key across several tasks.

    Only lookup rows with hot keys are replicated. The salt is a hash of a row's values and input
    partition id, so duplicate rows are also spread out and task retries produce the same salts.
    """
    keys = [name for name in hot_keys.columns if name != "_ways"]
    hot_keys, num_salts = F.broadcast(hot_keys), F.coalesce("_ways", F.lit(1))
    row_hash = _salt_hash(df)
    # Null keys never match, so these rows can go to any partition.
    has_null_key = F.array_contains(F.array(*(F.isnull(key) for key in keys)), True)
    salted = df.join(hot_keys, keys, "left").withColumn(
        "_salt", F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, num_salts))
    )
    replicated_lookup = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    left, right = salted.drop("_ways"), replicated_lookup.drop("_ways")
    if tasks:
        left, right = (
            side.repartition(tasks, *keys, "_salt") for side in (left, right)
        )
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def _salt_hash(df: DataFrame) -> Column:
    return F.xxhash64(F.spark_partition_id(), *map(named, df.columns))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
