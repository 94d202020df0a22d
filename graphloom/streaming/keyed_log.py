"""A table of rows by key that a stream corrects batch by batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.sources.staging import ensure_partitioned

#: Every this many batches the log is folded into a snapshot, which bounds what
#: later batches read.
FOLD_EVERY = 16


@dataclass(frozen=True)
class KeyedLog:
    """The latest row per key counts; one that is not ``live`` deletes its key.

    Every batch writes its rows into a folder of its own.  A batch that is
    replayed after a stop overwrites that folder, and reads only what earlier
    batches wrote, so it ends with the same table.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...]
    schema: str

    def read(self, before_batch: int | None = None) -> DataFrame:
        """The table as of now, or as it was before a batch."""
        for part in ("log", "snapshot"):
            ensure_partitioned(self.spark, f"{self.path}/{part}", f"{self.schema}, live boolean", "batch")
        ensure_partitioned(self.spark, f"{self.path}/folded", "seen boolean", "batch")
        past = F.lit(True) if before_batch is None else F.col("batch") < before_batch
        folded = self.spark.read.schema("seen boolean, batch bigint").parquet(f"{self.path}/folded")
        last = folded.where(past).agg(F.max("batch")).first()[0]
        rows = self._part("log").where(past)
        if last is not None:
            rows = rows.where(F.col("batch") > last).union(self._part("snapshot").where(F.col("batch") == last))
        values = [c for c in rows.columns if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch").alias("latest"))
        return latest.where("latest.live").select(*self.keys, "latest.*").drop("live", "batch")

    def _part(self, part: str) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, live boolean, batch bigint").parquet(f"{self.path}/{part}")

    def write(self, rows: DataFrame, batch: int) -> None:
        """Add a batch's rows, with their column ``live``, and fold the log now and then."""
        rows.write.mode("overwrite").parquet(f"{self.path}/log/batch={batch}")
        if (batch + 1) % FOLD_EVERY == 0:
            whole = self.read(batch + 1).withColumn("live", F.lit(True))
            whole.write.mode("overwrite").parquet(f"{self.path}/snapshot/batch={batch}")
            done = self.spark.createDataFrame([(True,)], "seen boolean")
            done.write.mode("overwrite").parquet(f"{self.path}/folded/batch={batch}")
