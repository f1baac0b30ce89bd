"""Writing reports: keyed upserts by date partition, snapshots, and full overwrites.

Plain Parquet has no MERGE, so an upsert rewrites only the date partitions that
hold a changed key (dynamic partition overwrite), carrying over the untouched keys
of those dates.

An overwrite deletes old files before the new ones are in place.  So the rows first go to a
table of pending rows beside the target.  A write stopped before that table is complete
leaves the target as it was; one stopped later is finished by the next write or read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.schemas import Report
from eventloom.session import ensure_checkpoint_dir, path_exists


def _null_safe_join(left: DataFrame, right: DataFrame, keys, how: str) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)


def replace_keys(prior: DataFrame, rows: DataFrame, keys) -> DataFrame:
    """``rows`` plus every prior row whose key (null-safe) ``rows`` lacks."""
    kept = _null_safe_join(prior.alias("p"), rows.select(*keys).distinct().alias("r"), keys,
                           "left_anti")
    return rows.unionByName(kept.select(*rows.columns))


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the cluster's checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def gather_folders(rows: DataFrame, folders: list[str]) -> DataFrame:
    """``rows`` dealt out by the columns of their folder, for a write partitioned by these.

    A writing task sorts its rows by folder, so it would otherwise hold all that it reads.  Here it
    gets a part of bounded size.  Up to 200 parts Spark also deals rows out without sorting them.
    """
    return rows.hint("rebalance", 200, *folders)


def write_partitioned(rows: DataFrame, target: str, report: Report,
                      overwrite: str = "dynamic") -> None:
    """Write a report, partitioned by its date column if it has one.

    ``overwrite`` 'dynamic' replaces only the dates present in ``rows``; 'static'
    replaces the whole table (cheaper, for a table written whole).
    """
    writer = rows.select(*report.columns).write.mode("overwrite")
    if report.date_column:
        writer = (writer.option("partitionOverwriteMode", overwrite)
                  .partitionBy(report.date_column))
    writer.parquet(target)


def _pending(target: str) -> str:
    folder, _, name = target.rstrip("/").rpartition("/")
    return f"{folder}/_pending/{name}"


def finish_write(spark: SparkSession, target: str, report: Report) -> None:
    """Complete a write to ``target`` that was stopped halfway, if there is one."""
    pending = _pending(target)
    if not path_exists(spark, f"{pending}/_SUCCESS"):
        return
    rows = spark.read.schema(report.schema).parquet(pending)
    if not rows.isEmpty():
        write_partitioned(rows, target, report)
        # Without rows, the pending table says that nothing is left to do.
        spark.createDataFrame([], report.schema).write.mode("overwrite").parquet(pending)


def replace_rows(rows: DataFrame, target: str, report: Report) -> None:
    """Replace the dates present in ``rows``, or an undated table, even if stopped halfway.

    ``rows`` may be computed from the target itself.
    """
    spark, pending = rows.sparkSession, _pending(target)
    rows.select(*report.columns).write.mode("overwrite").parquet(pending)
    if not report.date_column and spark.read.schema(report.schema).parquet(pending).isEmpty():
        write_partitioned(spark.createDataFrame([], report.schema), target, report)
    finish_write(spark, target, report)


def emptied_dates(dates: DataFrame, report: Report) -> DataFrame:
    """A row without keys for each date; readers skip it.

    An overwrite by date only replaces dates it has rows for, so this is what stays of a
    date that loses all its rows.
    """
    return dates.select(*[F.col(f.name) if f.name == report.date_column
                          else F.lit(None).cast(f.dataType).alias(f.name) for f in report.schema])


def upsert_report(rows: DataFrame, target: str, report: Report,
                  initial: DataFrame | None = None) -> None:
    """Replace the stored rows that share a key with ``rows`` and keep all the others.

    Only the dates present in ``rows`` are rewritten; each rewritten date keeps
    its stored rows with other keys.  When ``target`` does not exist yet, the
    table starts from ``initial`` (for example a report kept elsewhere) and is
    written whole.
    """
    from eventloom.sources.event_log import read_report

    spark = rows.sparkSession
    rows = rows.select(*report.columns)
    finish_write(spark, target, report)
    if path_exists(spark, target):
        prior = read_report(spark, target, report)
        if report.date_column:
            prior = prior.join(rows.select(report.date_column).distinct(), report.date_column,
                               "left_semi")
    else:
        prior = initial
    replace_rows(rows if prior is None else replace_keys(prior.select(*report.columns), rows, report.keys),
                 target, report)


def write_snapshot(rows: DataFrame, target: str, mode: str = "errorifexists") -> None:
    """Write a whole result; by default refuses a target that already exists."""
    rows.write.mode(mode).parquet(target)


def replace_groups(rows: DataFrame, target: str, report: Report, group_keys, groups: DataFrame,
                   base: DataFrame | None = None, initial: DataFrame | None = None) -> None:
    """Make the rows of the given groups (for example (tenant, form) pairs) equal ``rows``.

    ``rows`` holds the complete recomputed rows of those groups; where ``base``
    (the table the reports started from) has a key of those groups that ``rows``
    lacks, the base row is kept.  Rows of other groups are untouched, and only the
    dates that held or now hold a row of the groups are rewritten.  A table that
    does not exist yet starts from ``initial`` and is written whole.
    """
    from eventloom.sources.event_log import read_report

    spark = rows.sparkSession
    rows = rows.select(*report.columns)
    finish_write(spark, target, report)
    if base is not None:
        rows = replace_keys(base.join(groups, group_keys, "left_semi"), rows, report.keys)
    date = report.date_column
    if not path_exists(spark, target):
        if initial is not None:
            others = initial.select(*report.columns).join(groups, group_keys, "left_anti")
            rows = others.unionByName(rows)
        replace_rows(rows, target, report)
        return
    prior = read_report(spark, target, report)
    rows = materialize(rows)
    affected = (prior.join(groups, group_keys, "left_semi").select(date)
                .unionByName(rows.select(date)).distinct())
    final = materialize(prior.join(groups, group_keys, "left_anti")
                        .join(affected, date, "left_semi").unionByName(rows))
    emptied = affected.join(final.select(date).distinct(), date, "left_anti")
    replace_rows(final.unionByName(emptied_dates(emptied, report)), target, report)
