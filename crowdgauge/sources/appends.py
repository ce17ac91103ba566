"""An append-only partitioned Parquet table that commits each numbered load exactly once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdgauge.sources import files
from crowdgauge.sources.tables import empty_table

LOAD_COLUMN = "load_no"
_COMMIT_MARKER_PREFIX = "_load-"


def require_schema(df: DataFrame, schema: StructType) -> None:
    """Raise ValueError unless `df` has exactly the columns and types of `schema`, in any order."""
    expected = [(field.name, field.dataType.simpleString()) for field in schema]
    if sorted(df.dtypes) != sorted(expected):
        raise ValueError(
            f"the rows have the columns {df.dtypes}, but the table has {expected}"
        )


@dataclass(frozen=True)
class AppendTable:
    """An append-only table at `path`, partitioned by `partitions` and then by load number.

    A load becomes visible once its commit marker is written. Appends are idempotent: retrying a
    committed load is a no-op, and retrying an interrupted load overwrites only its own output.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitions: tuple[str, ...] = ()

    def loads(self) -> list[int]:
        """Return the committed load numbers in ascending order."""
        names = files.list_child_names(self.spark, self.path)
        return sorted(
            int(name.removeprefix(_COMMIT_MARKER_PREFIX))
            for name in names
            if name.startswith(_COMMIT_MARKER_PREFIX)
        )

    def append(self, df: DataFrame, load_no: int) -> None:
        """Append a load, creating the table if needed. A schema mismatch rejects the whole load."""
        require_schema(df, self.schema)
        if load_no in self.loads():
            return
        if self.partitions:
            df = df.hint("rebalance", *self.partitions)
        writer = df.withColumn(LOAD_COLUMN, F.lit(load_no)).write.mode("overwrite")
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self.partitions, LOAD_COLUMN).parquet(self.path)
        files.create(self.spark, f"{self.path}/{_COMMIT_MARKER_PREFIX}{load_no}")

    def read(self) -> DataFrame:
        """Read all committed loads, including the `load_no` column."""
        schema = StructType(list(self.schema)).add(LOAD_COLUMN, "integer")
        committed_loads = self.loads()
        if not committed_loads:
            return empty_table(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(self.path).select(schema.names)
        return df.filter(F.col(LOAD_COLUMN).isin(committed_loads))
