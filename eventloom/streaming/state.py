"""Per-batch partial aggregates: the stream's durable, replay-safe state.

Each micro-batch writes its partial aggregates under ``batch=<id>``.  A batch
that is replayed after a failure overwrites its own folder, so a partial is
never counted twice; merging all folders gives the totals over everything the
stream has read.  The partials are far smaller than the events they summarize.

Every ``compact_every`` batches the merged partials are written as one
generation, ``_compact/upto=<id>``; reads then take the latest generation plus
the batch folders after it (pruned by the batch partition column).  That generation
grows with the number of keys.  Replaying a batch rewrites the same folders with the
same content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.session import path_exists


class PartialStore:
    """A folder of per-batch partial aggregates for one report."""

    def __init__(self, root: str, name: str, merge: Callable[[DataFrame], DataFrame] | None = None,
                 compact_every: int = 20):
        self.path = f"{root.rstrip('/')}/{name}"
        self.merge = merge
        self.compact_every = compact_every

    def _generations(self, spark: SparkSession) -> list[int]:
        folder = f"{self.path}/_compact"
        if not path_exists(spark, folder):
            return []
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(folder)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        done = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith("upto=") and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append(int(name[len("upto="):]))
        return sorted(done)

    def put(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        if self.merge is not None and self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self._compact(rows.sparkSession, batch_id)

    def _compact(self, spark: SparkSession, batch_id: int) -> None:
        merged = self.merge(self.read(spark, upto=batch_id))
        merged.write.mode("overwrite").parquet(f"{self.path}/_compact/upto={batch_id}")

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame | None:
        """All partials up to batch ``upto`` (default: all written so far), or None before any."""
        if not path_exists(spark, self.path):
            return None
        gens = [g for g in self._generations(spark) if upto is None or g < upto]
        batches = spark.read.parquet(self.path)
        low = gens[-1] if gens else -1
        batches = batches.where(F.col("batch") > low)
        if upto is not None:
            batches = batches.where(F.col("batch") <= upto)
        batches = batches.drop("batch")
        if not gens:
            return batches
        compacted = spark.read.parquet(f"{self.path}/_compact/upto={low}")
        return compacted.unionByName(batches)
