"""Aggregates over the whole log kept in Spark's streaming state, with their changes stored.

Spark keeps one row per key in its state store and gives each batch the rows that it
changed.  They are appended to a table under the batch's number, so a batch costs what it
touches, not what was stored before.  A batch that is replayed after a stop replaces its own
folder.  The newest row of each key is the current one.  There is no watermark, since late
events count, so the state grows with the number of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_changes(aggregate: DataFrame, target: str, checkpoint: str,
                   processing_time: str | None = None):
    """Store the changes of a streaming ``aggregate`` under ``target``.

    Without ``processing_time`` everything available is processed; else the query keeps
    running on that trigger.
    """
    def store(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    writer = (aggregate.writeStream.outputMode("update").foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def current_rows(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """The newest row of every key (nulls equal) stored by ``stream_changes``."""
    rows = spark.read.option("basePath", target).parquet(f"{target}/batch=*")
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("now"))
            .select(*keys, "now.*"))
