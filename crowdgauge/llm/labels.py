"""Join manual labels to documents and assign documents to folds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.operators.joins import lookup_join


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `n_folds` equals `fold`.

    Null ids belong to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def join_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return documents labeled 0 or 1 in `label_col` of `labels`, adding the value as `label`.

    Labels are deduplicated. Null ids, other values and conflicting labels are treated as missing.
    """
    consistent_labels = (
        labels.filter(F.col(label_col).cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(F.col(label_col).cast("int")).alias("label"))
        .filter(F.col("label").isin(0, 1))
        .withColumn("label", F.col("label").cast("int"))
    )
    return lookup_join(docs.drop("label"), consistent_labels, ["doc_id"])
