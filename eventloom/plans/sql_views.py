"""The log and its navigation edges as Spark SQL views, and the paths question in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventloom.operators.paths import page_edges
from eventloom.schemas import DEFAULT_VOCABULARY, Vocabulary

# Edge counts per (source, destination), largest first, over the registered 'paths' view.
PAGE_PATHS_SQL = """
SELECT source, destination, count(*) AS total
FROM paths
GROUP BY source, destination
ORDER BY total DESC
"""


def sql_views(spark: SparkSession, events: DataFrame,
              vocab: Vocabulary = DEFAULT_VOCABULARY) -> None:
    """Register ``events`` (the log) and ``paths`` (its edges) as temporary views."""
    events.createOrReplaceTempView("events")
    page_edges(events, vocab).createOrReplaceTempView("paths")


def page_paths_sql(spark: SparkSession, events: DataFrame) -> DataFrame:
    """Page paths answered through SQL over the registered views."""
    sql_views(spark, events)
    return spark.sql(PAGE_PATHS_SQL)
