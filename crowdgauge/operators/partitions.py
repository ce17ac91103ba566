"""Choose partition counts for stages with high row fan-out.

Spark sizes tasks by input bytes. When each row expands into many, a task with a small input can
build a large hash table or sort buffer, so these stages are sized by output row count instead.
"""

import math

from pyspark.sql import SparkSession

TASK_ROWS_SETTING = "spark.crowdgauge.rowsPerTask"
_DEFAULT_TASK_ROWS = 1_000_000


def tasks_for(spark: SparkSession, num_rows: int) -> int:
    """Return the task count for `num_rows` at the configured rows per task, at least one per core."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    return max(
        math.ceil(num_rows / rows_per_task), spark.sparkContext.defaultParallelism
    )
