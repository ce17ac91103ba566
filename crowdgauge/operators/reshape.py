"""Reshape tables from wide to long format so that one aggregation covers many columns."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.functions.columns import named, require_columns


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    value_type: str,
    id_columns: Sequence[str] = (),
    names: tuple[str, str] = ("column_name", "value"),
) -> DataFrame:
    """Unpivot `columns` into rows of `id_columns`, column name and value.

    Values are cast to `value_type` and nulls are preserved. Returns no rows if `columns` is empty.
    """
    require_columns(df, columns)
    id_exprs = [named(name) for name in id_columns]
    if not columns:
        null_exprs = (F.lit(None).cast(dtype) for dtype in ("string", value_type))
        return df.limit(0).select(*id_exprs, *null_exprs).toDF(*id_columns, *names)
    return df.unpivot(
        id_exprs, [named(name).cast(value_type).alias(name) for name in columns], *names
    )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def both_ways(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Symmetrize pairs in one pass, emitting each row as is and with `left` and `right` swapped."""
    swapped = F.struct(F.col(right).alias(left), F.col(left).alias(right))
    other_columns = [name for name in pairs.columns if name not in (left, right)]
    return pairs.select(
        F.inline(F.array(F.struct(left, right), swapped)), *other_columns
    )
