"""Vector operators against brute force on small vectors made up for the tests."""

import numpy as np
import pytest

from eventloom.llm.collision_search import nearest_vectors
from eventloom.llm.near_vectors import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    rows = rng.standard_normal((700, 16)).astype(np.float32)
    rows[200:260] = rows[0] + 0.3 * rng.standard_normal((60, 16))
    rows[300:340] = rows[1]
    return rows


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf")] * 16, []]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(1000 + i, v, None) for i, v in enumerate(odd)], SCHEMA)


def cosines(vectors):
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    return unit @ unit.T


def test_near_duplicates_match_brute_force(table, vectors):
    linked = cosines(vectors) >= 0.9
    root = np.arange(len(vectors))
    for _ in range(30):
        root = np.where(linked, root[None, :], len(root)).min(axis=1)
    got = {r.vec_id: r for r in near_duplicate_vectors(table, side=40).collect()}
    assert len(got) == 706
    want = linked.sum(axis=1) - 1
    found = sum(got[i].n_links for i in range(len(vectors)))
    assert found >= 0.995 * want.sum() and all(got[i].n_links <= n for i, n in enumerate(want))
    assert np.mean([got[i].component_id == c for i, c in enumerate(root)]) > 0.99
    assert all(got[i].n_links == 0 and got[i].kept for i in range(1000, 1006))


def test_search_finds_the_nearest(table, vectors):
    near = cosines(vectors)
    np.fill_diagonal(near, -2)
    got = {}
    for r in nearest_vectors(table, table.where("vec_id % 10 = 0")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = 0
    for query, rows in got.items():
        rows.sort()
        assert [r[0] for r in rows] == [1, 2, 3, 4, 5]
        assert [r[2] for r in rows] == pytest.approx([near[query, r[1]] for r in rows])
        best = np.lexsort((np.arange(len(near)), -near[query].round(12)))[:5]
        hits += len({r[1] for r in rows} & set(best.tolist()))
    assert len(got) == 70 and hits >= 0.95 * 350


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [1.0, 1.0], 1)], SCHEMA)
    assert [(r.vec_id, r["rank"]) for r in nearest_vectors(few, few.where("vec_id = 0")).collect()] == [(1, 1)]
    assert nearest_vectors(few.where("false"), few).count() == 0
    assert near_duplicate_vectors(few.where("false")).count() == 0
