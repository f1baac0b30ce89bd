"""Scans of the event log (batch and stream) and of stored report tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.schemas import EVENT_SCHEMA, REPORTS, Report
from eventloom.session import path_exists, path_is_file


def conform_events(df: DataFrame) -> DataFrame:
    """Select the nine event columns by name (case-insensitively) and cast them."""
    lookup = {c.lower(): c for c in df.columns}
    cols = []
    for fld in EVENT_SCHEMA.fields:
        src = lookup.get(fld.name.lower())
        cols.append((F.col(f"`{src}`") if src else F.lit(None)).cast(fld.dataType).alias(fld.name))
    return df.select(*cols)


def read_events(spark: SparkSession, source: str, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """Scan the event log with the declared schema, conformed by column name.

    Parquet reads pass the schema to the reader, so column pruning and filter
    pushdown reach the scan; other formats are read as they come and conformed.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "parquet":
        return conform_events(reader.schema(EVENT_SCHEMA).load(source))
    return conform_events(reader.load(source))


def stream_events(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """The event log as a stream of files in arrival order.

    A folder is watched as it is; a single file is read through its folder with an
    exact file-name filter, since file streams watch folders.
    """
    reader = spark.readStream.format(fmt).schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = source
    if path_is_file(spark, source):
        path = posixpath.dirname(source.rstrip("/"))
        reader = reader.option("pathGlobFilter", posixpath.basename(source.rstrip("/")))
    return conform_events(reader.load(path))


def read_report(spark: SparkSession, source: str, report: Report | str) -> DataFrame:
    """A stored report with its declared schema; empty when the table does not exist yet.

    Rows without a first key only mark dates that have lost all their rows and are left out.
    """
    rep = REPORTS[report] if isinstance(report, str) else report
    if not path_exists(spark, source):
        return spark.createDataFrame([], rep.schema)
    df = spark.read.schema(rep.schema).parquet(source)
    if rep.date_column:
        df = df.where(F.col(rep.keys[0]).isNotNull())
    return df.select(*[F.col(f.name).cast(f.dataType) for f in rep.schema.fields])
