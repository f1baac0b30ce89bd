"""Removal of boilerplate lines by how many of a site's pages carry them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.llm.staging import staged


def _line_key(line: Column) -> Column:
    """128 bits that identify a trimmed line."""
    line = F.trim(line)
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit("line"), line).alias("b"))


def boilerplate_lines(pages: DataFrame, site: str = "source", text: str = "text",
                      max_share: float = 0.05, min_pages: int = 3) -> DataFrame:
    """Per site, the keys of lines found on more than ``max_share`` of its distinct pages.

    Identical texts of a site count as one page, so copies of a page do not turn its
    lines into boilerplate.  A line must also stand on ``min_pages`` pages, since on a
    small site one or two pages already exceed the share.  Blank lines are never boilerplate.  A site
    has at most (mean lines per page) / ``max_share`` such lines, so the key list of
    a site stays short however many pages it has.
    """
    lines = pages.select(
        F.col(site).alias("site"), F.xxhash64(text).alias("page"),
        F.explode(F.array_distinct(F.concat(
            F.array(F.lit(None).cast("struct<a:bigint,b:bigint>")),
            F.transform(F.filter(F.split(F.col(text), "\n"), lambda x: F.trim(x) != ""),
                        _line_key)))).alias("line"))
    counts = (lines.groupBy("site", "line", "page").agg(F.lit(1).alias("one"))
              .groupBy("site", "line").agg(F.count("one").alias("pages")))
    # The null line stands for the page itself: its count is the site's page total.
    totals = counts.where("line is null").select("site", F.col("pages").alias("total"))
    common = counts.where(F.col("line").isNotNull() & (F.col("pages") >= min_pages))
    return (common.join(totals, common["site"].eqNullSafe(totals["site"]))
            .where(F.col("pages") > F.col("total") * max_share)
            .groupBy(common["site"]).agg(F.collect_list("line").alias("lines")))


def drop_boilerplate_lines(pages: DataFrame, site: str = "source", text: str = "text",
                           max_share: float = 0.05, min_pages: int = 3) -> DataFrame:
    """``pages`` with boilerplate lines cut from the text; all rows and columns stay.

    Adds ``n_lines_dropped``, in place of a column of that name.  Pages with a null site form a site of their own; a null
    text stays null and an empty one empty.  Other lines keep their order and spacing.
    """
    # Stored first, so that its size is known and a short list spares the texts a shuffle.
    common = staged(boilerplate_lines(pages, site, text, max_share, min_pages))
    rows = pages.select(F.struct("*").alias("row"), F.col(site).alias("row_site"))
    joined = rows.join(common, rows["row_site"].eqNullSafe(common["site"]), "left")
    lines = F.split(F.col("row")[text], "\n")
    kept = F.when(F.col("lines").isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.array_contains("lines", _line_key(x))))
    out = joined.select("row", kept.alias("kept"),
                        F.coalesce(F.size(lines) - F.size(kept), F.lit(0)).alias("dropped"))
    columns = [F.array_join("kept", "\n").alias(c) if c == text else F.col("row")[c].alias(c)
               for c in pages.columns if c != "n_lines_dropped"]
    return out.select(*columns, F.col("dropped").alias("n_lines_dropped"))
