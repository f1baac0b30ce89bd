"""A store of events by application and day, so that reports open only the days they need.

The log arrives in buckets of ten minutes; events come late and are sent again.  The store
keeps each event once, under the day it happened.  Only the folders that new events belong
to are rewritten, and a bucket already taken in is not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType

from eventloom.functions import utc_date
from eventloom.operators.quality import event_digest, split_repeats
from eventloom.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from eventloom.session import path_exists
from eventloom.sources.sinks import gather_folders, materialize

_FOLDERS = ["application", "day"]
_STORED = StructType([*EVENT_SCHEMA, StructField("application", StringType()), StructField("day", DateType())])
_PENDING = StructType([*_STORED, StructField("is_bucket", BooleanType())])
_BUCKETS = "partitionkey string"


def _finish(spark: SparkSession, store: str) -> None:
    """Put pending rows in place, also those of a run that was stopped halfway.

    The pending table holds the rewritten folders whole, and every bucket taken in so far.
    It is emptied last, so a stop before that only means that the same rows are put again.
    """
    if not path_exists(spark, f"{store}/pending/_SUCCESS"):
        return
    pending = spark.read.schema(_PENDING).parquet(f"{store}/pending")
    buckets = pending.where("is_bucket").select("partitionkey")
    if buckets.isEmpty():
        return
    (gather_folders(pending.where("not is_bucket").drop("is_bucket"), _FOLDERS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*_FOLDERS).parquet(f"{store}/events"))
    buckets.coalesce(1).write.mode("overwrite").parquet(f"{store}/buckets")
    spark.createDataFrame([], _PENDING).write.mode("overwrite").parquet(f"{store}/pending")


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored events; a filter on ``application`` and ``day`` opens only those folders.

    ``application`` is null where ``applicationid`` is empty.
    """
    _finish(spark, store)
    if not path_exists(spark, f"{store}/events"):
        return spark.createDataFrame([], _STORED)
    return spark.read.schema(_STORED).parquet(f"{store}/events")


def take_in(events: DataFrame, store: str) -> int:
    """Take the buckets of ``events`` that the store lacks into it; returns their number.

    A bucket has to be complete when it is taken in.  Rows that are equal in all columns but
    the bucket are one event, stored with the smallest of its buckets, so the order in
    which buckets come makes no difference.
    """
    spark = events.sparkSession
    stored = read_store(spark, store)
    known = (spark.read.schema(_BUCKETS).parquet(f"{store}/buckets")
             if path_exists(spark, f"{store}/buckets") else spark.createDataFrame([], _BUCKETS))
    new = materialize(events.select("partitionkey").distinct().join(known, "partitionkey", "left_anti"))
    number, first, last = new.agg(F.count("*"), F.min("partitionkey"), F.max("partitionkey")).first()
    if not number:
        return 0
    arrived = (events.where(F.col("partitionkey").between(first, last))
               .join(new, "partitionkey", "left_semi")
               .select(*EVENT_COLUMNS, F.nullif("applicationid", F.lit("")).alias("application"),
                       utc_date(F.col("createdate")).alias("day")))
    touched = materialize(arrived.select(*_FOLDERS).distinct())
    days = [r.day for r in touched.select("day").distinct().collect()]
    same_folder = (F.col("s.application").eqNullSafe(F.col("t.application"))
                   & (F.col("s.day") == F.col("t.day")))
    before = (stored.where(F.col("day").isin(days)).alias("s")
              .join(touched.alias("t"), same_folder, "left_semi"))
    identity = [c for c in EVENT_COLUMNS if c != "partitionkey"]
    single, others = split_repeats(before.unionByName(arrived), identity)
    # Resent events meet by their hash, so their payloads are shuffled once.
    resent = (others.repartition("_hash").groupBy("_hash", event_digest(identity).alias("digest"))
              .agg(F.min_by(F.struct(*EVENT_COLUMNS, *_FOLDERS), "partitionkey").alias("event")).select("event.*"))
    once = single.unionByName(resent).withColumn("is_bucket", F.lit(False))
    (once.unionByName(known.unionByName(new).withColumn("is_bucket", F.lit(True)), allowMissingColumns=True)
     .write.mode("overwrite").parquet(f"{store}/pending"))
    _finish(spark, store)
    return number


def stored_days(spark: SparkSession, store: str) -> DataFrame:
    """events, first_arrival and last_arrival of each application and day in the store."""
    return (read_store(spark, store).groupBy("applicationid", F.col("day").alias("date"))
            .agg(F.count("*").alias("events"), F.min("partitionkey").alias("first_arrival"),
                 F.max("partitionkey").alias("last_arrival")))
