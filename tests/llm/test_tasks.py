"""Test batch slicing and passthrough of columns that the Python workers do not use."""

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import functions as F

from crowdgauge.llm import tasks
from tests.comparison import assert_rows


def test_slices_cover_all_rows_with_at_most_one_oversized_row_each():
    slices = tasks.slice_by_size(np.array([4, 4, 4, 50, 50, 0, 1]), limit=10)
    assert [(rows.start, rows.stop) for rows in slices] == [
        (0, 3),
        (3, 4),
        (4, 5),
        (5, 7),
    ]
    assert list(tasks.slice_by_size(np.array([]), 10)) == []


def test_results_align_with_input_rows_across_slices(spark):
    def compute_sizes(texts):
        return {"size": pc.binary_length(texts)}

    input_df = spark.range(0, 12, 1, 1).withColumn(
        "text", F.expr("repeat('x', int(id) * 300000)")
    )
    result_df = tasks.add_columns(
        input_df, compute_sizes, "size bigint", tasks.text_or_empty()
    )
    assert_rows(
        result_df.drop("text"), [(row_id, row_id * 300_000) for row_id in range(12)]
    )


def test_replaces_invalid_utf8_bytes(spark):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61ff")).cast("string").alias("text")
    )
    assert invalid_df.select(tasks.text_or_empty()).first()[0] == "a\ufffd"
