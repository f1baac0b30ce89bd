"""Lexical search, hard negatives and URL templates against brute force on small made-up tables."""

import collections
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventloom.llm import lexical_search, queries
from eventloom.llm.hard_negatives import mine_hard_negatives
from eventloom.llm.url_templates import judge_urls

VECTORS = "vec_id long, embedding array<double>, label int"


def brute_force_search(docs, items, k=20):
    """Scores of every document for every item, straight from the formula."""
    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    found = {i: collections.Counter(words(t)) for i, t in docs.items()}
    size = {i: sum(c.values()) for i, c in found.items()}
    n_docs, total = sum(n > 0 for n in size.values()), sum(size.values())
    df = collections.Counter(t for c in found.values() for t in c)
    out = {}
    for item, text in items.items():
        scored = []
        for i, counts in found.items():
            m = 75 + 25 * size[i] * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 12 * m))
                        for t in words(text) if counts[t])
            if score > 0:
                scored.append((-score, i))
        out[item] = [(i, -s) for s, i in sorted(scored)[:k]]
    return {item: rows for item, rows in out.items() if rows}


def found_rows(result):
    got = collections.defaultdict(list)
    for r in result.orderBy("item_id", "rank").collect():
        assert r["rank"] == len(got[r.item_id]) + 1
        got[r.item_id].append((r.doc_id, r.score))
    return got


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"W{w}" for w in rng.zipf(1.3, rng.integers(1, 60)) if w < 400) for _ in range(500)]
    texts += [texts[0]] * 30 + [None, "", "...", "É é_É2 w1", "w7 " * 30_000]
    docs = dict(enumerate(texts))
    items = {0: texts[0], 1: "w1 w2,w3 w3", 2: None, 3: "nowhere", 4: "é2 É", 5: texts[9] + texts[10]}
    table = spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, n int")
    asked = spark.createDataFrame([*items.items(), (1, items[1])], "item_id long, text string")
    want = brute_force_search(docs, items)
    for blocks in (5000, 2):
        got = found_rows(lexical_search.search_documents(table.repartition(3), asked, block_items=blocks,
                                                         bucket_rows=64))
        assert got == want
    assert lexical_search.search_documents(table.where("false"), asked).count() == 0
    assert lexical_search.search_documents(table, asked.where("false")).count() == 0


def test_search_over_benchmark_items(spark, odd_dir):
    docs, items = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    want = brute_force_search({r.doc_id: r.text for r in docs.collect()},
                              {r.item_id: r.text for r in items.collect()})
    assert found_rows(queries.ranked_documents(spark, odd_dir)) == want


def test_search_skips_documents_that_cannot_rank():
    item = lexical_search.Item(np.array([0, 1]), np.array([1000, 10]))
    bucket = lexical_search.Bucket(np.array([7, 8]), np.array([500.0, 400.0]), np.array([0, 1, 1]),
                                   np.array([0, 1, 2]), np.array([500, 300, 200]))
    assert [x.tolist() for x in bucket.search(item, 1)] == [[0, 1], [500_000, 3000]]
    assert [x.tolist() for x in bucket.search(item, 5000)] == [[0], [500_000]]


def brute_force_negatives(rows, anchors, low=30, high=90):
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in anchors:
        if a not in whole:
            continue
        score = {i: sum(p * q for p, q in zip(v, whole[a][0], strict=True)) for i, (v, _) in whole.items()
                 if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if whole[i][1] == whole[a][1]][:5]:
            fits = [i for i in ranked if whole[i][1] != whole[a][1]
                    and low * score[p] <= 100 * score[i] <= high * score[p]]
            out |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:10], 1)}
    return out


@pytest.mark.parametrize("spread", [0.2, 3.0])
def test_hard_negatives_match_brute_force(spark, spread):
    rng = np.random.default_rng(4)
    centers = rng.standard_normal((6, 8))
    rows = [(i, (centers[i % 6] + spread * rng.standard_normal(8)).tolist(), int(i // 7 % 3))
            for i in range(400)]
    rows += [(400 + i, rows[0][1], i % 3) for i in range(60)]  # ties
    rows += [(600, None, 1), (601, [None] * 8, 1), (602, [float("nan")] * 8, 1), (603, rows[5][1], None),
             (604, [0.0] * 8, 1), (605, [1e6, -1e6, *[0.3] * 6], 2), (610, [float("inf")] * 8, 2)]
    table = spark.createDataFrame([(*r, "x") for r in rows], VECTORS + ", score string").repartition(5)
    want = brute_force_negatives(rows, range(0, 700, 10))
    for block in (20_000, 15):
        got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, block_anchors=block, references=4)
        assert {tuple(r) for r in got.collect()} == want
        assert got.count() == len(want) > 500


def test_few_rows_have_no_negatives(spark):
    table = spark.createDataFrame([(0, [1.0], 1), (0, [1.0], 1), (1, [2.0, 1.0], 2)], VECTORS)
    assert mine_hard_negatives(table, F.lit(True)).count() == 0
    assert mine_hard_negatives(table.where("false"), F.lit(True)).count() == 0


def test_longest_rule_decides(spark):
    urls = ["https://A.Example.org/es/1?x", "http://example.org/en/12.html", "http://example.org/en/2#t",
            "https://badexample.org/es/1", "http://x.com/de/1", "http://x.com/DE/1", "http://org",
            None, "", "no scheme", "http://", "http://É.ORG/a/../b?c://d", "http://x.com/de/1",
            "http://x.net/" + "a/" * 20_000]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)],
                                  "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path[:12], r.rule, r.verdict)
           for r in judge_urls(pages, queries.URL_RULES).collect()}
    assert got == dict(enumerate([
        ("a.example.org", "/es/1", "example.org/es/", "block"),
        ("example.org", "/en/12.html", "example.org/en/1", "block"),
        ("example.org", "/en/2", "org/", "allow"),
        ("badexample.org", "/es/1", "org/", "allow"), ("x.com", "/de/1", "com/de/", "block"),
        ("x.com", "/DE/1", None, "allow"), ("org", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("É.org", "/a/../b", "org/", "allow"), ("x.com", "/de/1", "com/de/", "block"),
        ("x.net", "/a/a/a/a/a/a", None, "allow")]))
    assert judge_urls(pages.where("false"), queries.URL_RULES).count() == 0


def test_templates_judge_what_no_rule_covers(spark):
    """Rules know a part of each section's ids; the rest follows its template."""
    sections = {"shop": "block", "deals": "block", "blog": "allow", "docs": "allow"}
    urls = [f"http://{host}.net/{section}/{i}/view" for host in ("one", "two") for section in sections
            for i in range(1000, 1400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [(verdict, f"net/{section}/{digits}") for section, verdict in sections.items()
             for digits in ("100", "110", "111", "120")]
    got = judge_urls(pages, rules).collect()
    unknown = [r for r in got if r.rule is None]
    assert len(got) == len(urls) and len(unknown) > 2000
    assert all(r.verdict == sections[r.path.split("/")[1]] for r in got)
    assert {r.template for r in got} == {f"/{s}/*/view" for s in sections}
