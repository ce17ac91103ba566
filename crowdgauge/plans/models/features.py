"""Sparse feature vectors for any number of words or values, without collecting to the driver."""

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.operators.ranking import number_rows
from crowdgauge.sources.scratch import materialize, scratch_path

_SPARSE_VECTOR_TYPE = 0


def index_features(features: DataFrame) -> DataFrame:
    """Materialize already distinct rows with a zero-based `slot` index, ordered by all columns."""
    numbered = number_rows(features, features.columns, "slot")
    return materialize(numbered.withColumn("slot", F.col("slot") - 1))


def assemble_sparse_vectors(
    df: DataFrame, entries: DataFrame, keys: Sequence[str], num_features: int
) -> DataFrame:
    """Materialize `df` with a sparse `features` vector built from `entries` (*keys, slot, value).

    Rows without entries get the zero vector. No SQL function builds a sparse vector, but Parquet
    stores one as a plain struct, so the column is written as a struct and read back as a vector.
    """
    entry = F.struct("slot", "value").cast("struct<slot: int, value: double>")
    grouped_entries = entries.groupBy(*keys).agg(
        F.sort_array(F.collect_list(entry)).alias("_entries")
    )
    vector = F.struct(
        F.lit(_SPARSE_VECTOR_TYPE).cast("tinyint").alias("type"),
        F.lit(max(num_features, 1)).alias("size"),
        F.coalesce("_entries.slot", F.array()).alias("indices"),
        F.coalesce("_entries.value", F.array()).alias("values"),
    )
    assembled = df.join(grouped_entries, list(keys), "left").select(
        *df.columns, vector.alias("features")
    )
    path = scratch_path(df.sparkSession, "vectors")
    assembled.write.parquet(path)
    schema = assembled.drop("features").schema.add("features", VectorUDT())
    return df.sparkSession.read.schema(schema).parquet(path)
