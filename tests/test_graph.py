"""Graph jobs against brute-force versions computed in plain Python on the collected edges."""

import collections

import numpy as np
import pytest

from eventloom.operators import graph
from eventloom.plans import catalog


@pytest.fixture(scope="module")
def edge_list(spark, sf_dir):
    return [(r.source, r.destination, r.total) for r in catalog.page_paths(spark, sf_dir).collect()]


def test_page_rank_matches_fixed_point(spark, sf_dir, edge_list):
    got = {r.page: r.rank for r in catalog.page_rank(spark, sf_dir).collect()}
    nodes = sorted({s for s, _, _ in edge_list} | {d for _, d, _ in edge_list})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = collections.Counter()
    for s, _, w in edge_list:
        out[s] += w
    m = np.zeros((n, n))
    for s, d, w in edge_list:
        m[idx[d], idx[s]] += w / out[s]
    dangling = np.array([v not in out for v in nodes])
    r = np.full(n, 1.0 / n)
    for _ in range(10000):
        nxt = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
        if np.abs(nxt - r).max() < 1e-15:
            break
        r = nxt
    assert set(got) == set(nodes)
    assert max(abs(got[v] - r[idx[v]]) / r[idx[v]] for v in nodes) < 1e-4
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_pages_reachable_matches_bfs(spark, sf_dir, edge_list):
    start = catalog.HOME_URL
    adj = collections.defaultdict(set)
    for s, d, _ in edge_list:
        adj[s].add(d)
    hops = {start: 0}
    queue = collections.deque([start])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in hops:
                hops[v] = hops[u] + 1
                queue.append(v)
    got = {r.page: r.hops for r in catalog.pages_reachable(spark, sf_dir).collect()}
    assert got == hops


def test_components_match_union_find(spark, sf_dir, edge_list):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d, _ in edge_list:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    want = {v: min(vs) for vs in members.values() for v in vs}
    got = {r.page: r.component for r in catalog.page_graph_components(spark, sf_dir).collect()}
    assert got == want


def test_reachable_on_a_small_made_up_graph(spark):
    # A made-up graph: a chain, a branch, a cycle and an unreachable page.
    paths = spark.createDataFrame(
        [("a", "b", 1), ("b", "c", 2), ("c", "a", 1), ("b", "d", 1), ("x", "a", 3)],
        "source string, destination string, total bigint")
    got = {r.page: r.hops for r in graph.pages_reachable(paths, "a").collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "d": 2}
    comps = {r.page: r.component for r in graph.page_graph_components(paths).collect()}
    assert set(comps.values()) == {"a"}


def test_a_long_chain_is_one_component(spark):
    # Made up for the test: 1500 pages, each linking to the next.
    chain = spark.range(1500).selectExpr("format_string('p%04d', id) source",
                                         "format_string('p%04d', id + 1) destination", "1L total")
    found = graph.page_graph_components(chain).groupBy("component").count().collect()
    assert [tuple(r) for r in found] == [("p0000", 1501)]


def test_ranks_that_do_not_converge_raise(spark):
    links = spark.createDataFrame([("a", "b", 1), ("b", "a", 1), ("b", "c", 1)],
                                  "source string, destination string, total bigint")
    with pytest.raises(RuntimeError):
        graph.page_rank(links, max_iterations=5)
