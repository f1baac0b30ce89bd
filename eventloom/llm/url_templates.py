"""URL filter: explicit rules, and path templates that learn from what the rules decide.

Most URLs of a site follow a few templates, such as ``/en/*``.  Per host, path segments that
recur become literals and all others wildcards.  The templates of a host form a tree.
Sibling branches whose judged pages are blocked about equally often are merged, so that
their evidence adds up.  A template's share of blocked pages is smoothed towards its parent
branch, the host and the whole corpus.  URLs that no rule decides are blocked when their
template's share is high.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.staging import small_side, staged

#: (verdict, host and path), for example ("block", "example.org/de/").
Rules = Sequence[tuple[str, str]]


def url_host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lowered) and path of a URL; both empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return (F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit("")),
            F.coalesce(path, F.lit("")))


def matching_rule(rules: Rules) -> Column:
    """(``verdict``, ``rule``) of the longest rule that fits ``host`` and ``path``, or null.

    A rule fits its host and all subdomains where the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith(
            "path", F.lit(slash + path))
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(text).alias("rule"))
                       ).otherwise(found)
    return found


def path_literals(pages: DataFrame, share: float, support: int) -> DataFrame:
    """Per host the segments that recur at their place, as texts ``place/segment``.

    A host has at most 1 / ``share`` of them per place.
    """
    recurring = (pages.select("host", F.posexplode("segments").alias("place", "segment"))
                 .groupBy("host", "place", "segment").agg(F.count("*").alias("rows"))
                 .where(F.col("rows") >= support))
    totals = pages.groupBy("host").agg(F.count("*").alias("total"))
    return (recurring.join(totals, "host").where(F.col("rows") >= share * F.col("total"))
            .groupBy("host").agg(F.collect_list(F.concat_ws("/", F.col("place").cast("string"),
                                                            "segment")).alias("literals")))


def blocked_shares(templates: DataFrame, overall: float, depth: int, strength: float,
                   doubt: float) -> DataFrame:
    """``templates`` with ``blocked_share``, smoothed along each host's merged tree.

    Expects ``host``, ``template``, ``judged`` and ``blocked`` (counts).  Siblings are sorted by
    their blocked share, and a new branch begins where two neighbours differ by more than
    the Hoeffding bound at ``doubt``.  A sibling without judged pages is a branch of its own.
    """
    width = math.sqrt(math.log(2 / doubt) / 2)

    def smoothed(rows: DataFrame) -> DataFrame:
        """Shares of the branches; one with all judged pages of the branch above adds nothing."""
        whole = Window.partitionBy("host", "branch")
        count = F.sum("judged").over(whole)
        share = (F.sum("blocked").over(whole) + strength * F.col("blocked_share")) / (count + strength)
        return rows.withColumns({
            "blocked_share": F.when(count == F.col("evidence"), F.col("blocked_share")).otherwise(share),
            "evidence": count})

    rows = smoothed(templates.repartition("host").withColumns({
        "branch": F.lit(0).cast("bigint"), "blocked_share": F.lit(overall),
        "evidence": F.lit(0).cast("bigint")}))
    for level in range(depth):
        # A path that ended above has the empty segment, which no path contains.
        rows = rows.withColumn("segment", F.coalesce(F.get("template", F.lit(level)), F.lit("")))
        sibling = Window.partitionBy("host", "branch", "segment")
        rows = rows.withColumn("n", F.sum("judged").over(sibling)).withColumn(
            "share", F.when(F.col("n") > 0, F.sum("blocked").over(sibling) / F.col("n")))
        order = Window.partitionBy("host", "branch").orderBy("share", "segment")
        gap = width * (1 / F.sqrt("n") + 1 / F.sqrt(F.lag("n").over(order)))
        alike = F.coalesce(F.col("share") - F.lag("share").over(order) <= gap, F.lit(False))
        begins = (F.col("segment") != F.lag("segment").over(order)) & ~alike
        rows = rows.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int"))
        rows = rows.withColumn("branch", F.xxhash64("branch", F.sum("begins").over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
        rows = smoothed(rows)
    return rows.select("host", "template", "judged", "blocked", "blocked_share")


def judge_urls(pages: DataFrame, rules: Rules, page_id: str = "page_id", url: str = "url",
               purity: float = 0.75, share: float = 0.02, support: int = 3, depth: int = 4,
               strength: float = 5.0, doubt: float = 0.05) -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``template``.

    ``verdict`` is 'allow' or 'block': that of the longest fitting rule, else 'block' where at
    least ``purity`` of the template's judged pages are blocked, smoothed with ``strength``
    pages' worth of the branch above.  Without any judged page everything is allowed.

    A segment is a literal when at least ``support`` pages and a ``share`` of the host's pages
    have it at its place.  Templates tell the first ``depth`` segments apart; longer paths
    share them.  Null, empty and malformed URLs have an empty host and path.  Repeated rows
    are judged each and count each.
    """
    host, path = url_host_and_path(F.col(url))
    split = (pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
             .withColumn("found", matching_rule(rules))
             .withColumn("segments", F.slice(F.filter(F.split("path", "/"), lambda s: s != ""), 1, depth)))
    literals = path_literals(split, share, support)

    def generalised(segment: Column, place: Column) -> Column:
        known = F.array_contains("literals", F.concat_ws("/", place.cast("string"), segment))
        return F.when(F.coalesce(known, F.lit(False)), segment).otherwise(F.lit("*"))

    judged = staged(split.join(literals, "host", "left")
                    .select("page_id", "host", "path", "found.rule", "found.verdict",
                            F.transform("segments", generalised).alias("template")))
    templates = staged(judged.groupBy("host", "template").agg(
        F.count("verdict").alias("judged"), F.count_if(F.col("verdict") == "block").alias("blocked")))
    blocked, known = templates.agg(F.sum("blocked"), F.sum("judged")).first()
    shares = blocked_shares(templates, (blocked or 0) / max(known or 0, 1), depth, strength, doubt)
    # 64-bit keys stand for the templates, so that a list of them has a known size.
    key = F.xxhash64("host", "template")
    rejected = staged(shares.where(F.col("blocked_share") >= purity).select(key.alias("key")).distinct())
    return (judged.withColumn("key", key)
            .join(small_side(rejected.withColumn("rejected", F.lit(True)), rejected.count()), "key", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", F.when(F.col("rejected"), F.lit("block")), F.lit("allow"))
                    .alias("verdict"),
                    F.concat(F.lit("/"), F.array_join("template", "/")).alias("template")))
