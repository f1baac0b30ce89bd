"""Vectors that can be compared by their angle."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(table: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """(``vec_id``, ``embedding``) of rows whose vector has only finite numbers and is not zero."""
    vector = F.col("embedding")
    return (table.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"))
            .where(F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                                       & (F.abs(x) < float("inf"))), F.lit(False)))
            .where(F.exists(vector, lambda x: x != 0)))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.array(vectors.tolist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
