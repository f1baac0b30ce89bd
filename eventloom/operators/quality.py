"""Health of the event log: volume, exact repeats, and late arrival.

Rows count as identical when all nine columns are equal, maps compared as sets
of key-value pairs.  Maps cannot be grouping keys in Spark, so identity uses
their sorted entries, which are comparable arrays of structs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions import utc_date
from eventloom.schemas import EVENT_COLUMNS
from eventloom.sources.sinks import materialize

#: Hashes up to which a list of them is sent to every executor: 16 MB of 64-bit numbers.
BROADCAST_HASHES = 2_000_000


def _map_identity(col: str) -> Column:
    return F.sort_array(F.map_entries(F.col(col)))


def identity_columns() -> list[Column]:
    """Comparable columns that are equal exactly when two event rows are identical."""
    return [(_map_identity(c) if c in ("context", "eventproperties") else F.col(c)).alias(f"_id_{c}")
            for c in EVENT_COLUMNS]


def event_digest(columns: list[str]) -> Column:
    """SHA-256 digest that event rows share exactly when they are equal in ``columns``.

    It is taken of JSON with named fields (a null field is left out) and times in
    microseconds, so different rows never share an encoding.
    """
    identity = [F.unix_micros("createdate").alias("createdate") if c == "createdate"
                else _map_identity(c).alias(c) if c in ("context", "eventproperties") else F.col(c)
                for c in columns]
    return F.unhex(F.sha2(F.to_json(F.struct(*identity)), 256))


def tenant_app_daily_volume(events: DataFrame) -> DataFrame:
    """events per (tenant, application, day); a null tenant is its own group."""
    return (events.groupBy("analyticskey", "applicationid", utc_date(F.col("createdate")).alias("date"))
            .agg(F.count(F.lit(1)).alias("events")))


def duplicate_event_rows(events: DataFrame) -> DataFrame:
    """rows and surplus copies (k - 1 per group of k identical rows) per application and day.

    Rows meet by a digest of all their columns, so the payloads are not shuffled.
    """
    day = ["applicationid", "date"]
    groups = (events.select("applicationid", utc_date(F.col("createdate")).alias("date"),
                            event_digest(EVENT_COLUMNS).alias("digest"))
              .groupBy(*day, "digest").agg(F.count(F.lit(1)).alias("k")))
    return groups.groupBy(*day).agg(F.sum("k").alias("rows"), F.sum(F.col("k") - 1).alias("surplus"))


def split_repeats(events: DataFrame, columns: list[str],
                  broadcast_hashes: int = BROADCAST_HASHES) -> tuple[DataFrame, DataFrame]:
    """Rows that no other row equals in ``columns``, and all others with a hash of these, ``_hash``.

    Only hashes are shuffled to tell them apart, so rows without a repeat stay where they are
    read.  A few of them share a hash by chance and come with the others.  If more than
    ``broadcast_hashes`` hashes repeat, all rows come with the others.
    """
    hashed = events.withColumn("_hash", F.xxhash64(
        *[_map_identity(c) if c in ("context", "eventproperties") else F.col(c) for c in columns]))
    shared = materialize(hashed.groupBy("_hash").agg(F.count("*").alias("n")).where("n > 1").select("_hash"))
    if shared.count() > broadcast_hashes:
        return events.where(F.lit(False)), hashed
    shared = F.broadcast(shared)
    return hashed.join(shared, "_hash", "left_anti").drop("_hash"), hashed.join(shared, "_hash", "left_semi")


def dedupe_event_log(events: DataFrame, broadcast_hashes: int = BROADCAST_HASHES) -> DataFrame:
    """One row per distinct event row; rows differing in any column (a resend) all stay.

    Possible repeats meet by their hash and are compared in full there.
    """
    single, others = split_repeats(events.select(*EVENT_COLUMNS), EVENT_COLUMNS, broadcast_hashes)
    keyed = others.repartition("_hash").select("*", *identity_columns())
    once = keyed.dropDuplicates(["_hash", *[f"_id_{c}" for c in EVENT_COLUMNS]])
    return single.unionByName(once.select(*EVENT_COLUMNS))


def late_arrivals(events: DataFrame, late_hours: int = 2) -> DataFrame:
    """rows, late rows and the largest lateness in hours per application and event day.

    The arrival hour is the partition key's leading 'yyyy-MM-dd HH' in UTC; the
    lateness is whole hours from the event's hour to it.
    """
    pk = F.col("partitionkey")
    arrival_day = F.substring(pk, 1, 10).try_cast("date")
    arrival_hour = F.substring(pk, 12, 2).try_cast("int")
    arrival = F.unix_date(arrival_day).cast("bigint") * 24 + arrival_hour
    event_hour = F.floor(F.unix_micros(F.col("createdate")) / F.lit(3_600_000_000))
    lateness = (arrival - event_hour).cast("bigint")
    return (events.select("applicationid", utc_date(F.col("createdate")).alias("date"),
                          lateness.alias("lateness"))
            .groupBy("applicationid", "date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("lateness") >= late_hours).alias("late"),
                 F.max("lateness").alias("max_lateness")))
