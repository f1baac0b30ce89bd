"""Intermediate tables written to the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.session import ensure_checkpoint_dir

#: Rows up to which a list of ids is sent to every executor: 16 MB of 64-bit numbers.
BROADCAST_ROWS = 2_000_000


def staged(df: DataFrame) -> DataFrame:
    """``df`` as a compressed table read back from shared storage.

    The rows are computed once, later stages start from files that any executor can
    read, and a lost executor costs no recomputation of earlier stages.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/stage-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(keys: DataFrame, rows: int) -> DataFrame:
    """Mark a table of 64-bit keys for broadcast if its counted ``rows`` are few enough.

    A table with several such columns counts each row as often.
    """
    return F.broadcast(keys) if rows <= BROADCAST_ROWS else keys
