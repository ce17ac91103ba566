"""Replay a stored table through a streaming job in batches, for backfills or testing."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.sources import files
from crowdgauge.sources.scratch import scratch_path
from crowdgauge.streaming.job import StreamJob

NUM_BATCHES = 3

_BYTES_PER_STATE_PARTITION = 256 * 2**20
# Each state partition keeps a state store instance open on its executor.
_MAX_STATE_PARTITIONS_PER_CORE = 16
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def batch_by_date(
    df: DataFrame, time_col: str, num_batches: int = NUM_BATCHES
) -> Column:
    """Assign batch IDs by splitting the distinct dates in `time_col` into evenly sized ranges."""
    day = F.unix_date(F.to_date(time_col))
    days = sorted(
        epoch_day for (epoch_day,) in df.select(day).dropna().distinct().collect()
    )
    boundaries = [
        days[len(days) * batch_id // num_batches]
        for batch_id in range(1, num_batches)
        if days
    ]
    return F.zeroifnull(
        sum(((day >= boundary).cast("int") for boundary in boundaries), F.lit(0))
    )


def batch_by_hash(*columns: str, num_batches: int = NUM_BATCHES) -> Column:
    """Assign batch IDs by hashing `columns`, to simulate out-of-order arrival."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_batches))


def replay(df: DataFrame, batch_id_col: Column, job: StreamJob) -> DataFrame:
    """Stream all rows of `df` through a new job, batch by batch, and return its output table.

    The job is stopped while a batch's files are moved to the input directory and then resumed, so
    it never reads a partial batch, even on storage without atomic directory renames.
    """
    spark = df.sparkSession
    replay_dir = scratch_path(df.sparkSession, "replay")
    staging_dir = f"{replay_dir}/staged"
    input_dir = f"{replay_dir}/inbox"
    df.withColumn("batch", batch_id_col).write.partitionBy("batch").parquet(staging_dir)
    partition_names = [
        name
        for name in files.list_child_names(spark, staging_dir)
        if name.startswith("batch=")
    ]
    files.make_folder(spark, input_dir)

    stream = spark.readStream.schema(df.schema).parquet(
        input_dir, recursiveFileLookup=True
    )
    with _configure_state_store(
        spark, files.get_file_count_and_size(spark, staging_dir)[1]
    ):
        for batch_id in sorted(
            int(name.removeprefix("batch=")) for name in partition_names
        ):
            files.rename(
                spark, f"{staging_dir}/batch={batch_id}", f"{input_dir}/{batch_id}"
            )
            job.catch_up(stream)
    return job.read()


@contextmanager
def _configure_state_store(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Temporarily use the RocksDB state store, with a partition count based on the input size."""
    cores = spark.sparkContext.defaultParallelism
    target_partitions = max(cores, input_bytes // _BYTES_PER_STATE_PARTITION)
    settings = {
        "spark.sql.shuffle.partitions": min(
            target_partitions, cores * _MAX_STATE_PARTITIONS_PER_CORE
        ),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
