"""Near copies among vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from paceline.llm import near_vectors
from paceline.llm.near_vectors import similar_vectors
from paceline.llm.vector_graph import Graph

SCHEMA = "vec_id long, embedding array<double>, node string, size int"


def all_pairs(rows, cosine=0.9):
    """Links and groups of (id, vector) rows by comparing everything."""
    found = {}
    usable = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    for dims in {len(v) for _, v in usable}:
        ids, units = zip(*((i, v / abs(v).max() / np.linalg.norm(v / abs(v).max())) for i, v in usable if len(v) == dims))
        linked = np.array(units) @ np.array(units).T >= cosine
        group = np.arange(len(ids))
        for _ in ids:
            group = np.where(linked, group, len(ids)).min(1)
        found |= {i: (int(linked[k].sum()) - 1, min(np.array(ids)[group == group[k]])) for k, i in enumerate(ids)}
    return {i: found.get(i, (0, i)) for i, _ in rows}


def near(rng, vector, cosine):
    turn = rng.standard_normal(len(vector))
    turn -= turn @ vector * vector / (vector @ vector)
    return cosine * vector / np.linalg.norm(vector) + (1 - cosine**2) ** 0.5 * turn / np.linalg.norm(turn)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    vectors = [*rng.standard_normal((700, 16))]
    vectors += [near(rng, vectors[0], 0.97) for _ in range(150)] + [near(rng, v, 0.93) for v in vectors[1:60]] + vectors[60:100] + [vectors[1]] * 50
    chain = [np.array([np.cos(a), np.sin(a)]) for a in np.arange(0, 3, 0.4)]
    vectors += chain + [5 * chain[0], np.array([1e308, 1e308]), np.array([5e-324, 0.0]), np.array([3.0]), np.array([-2.0])]
    ids = rng.permutation(len(vectors)) * 3
    # Made up for the test: vectors that have no direction.
    odd = [None, [], [0.0, 0.0], [1.0, None], [1.0, float("nan")], [float("inf"), 1.0]]
    return [(int(i), v.tolist()) for i, v in zip(ids, vectors)] + [(-1 - k, v) for k, v in enumerate(odd)]


@pytest.mark.parametrize("shard_values, hot", [(1 << 20, 1 << 16), (4000, 20)])
def test_finds_links_and_groups(spark, rows, monkeypatch, shard_values, hot):
    monkeypatch.setattr(near_vectors, "HOT_COPIES", hot)
    vectors = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(5)
    found = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(vectors, shard_values=shard_values).collect()}
    expected = all_pairs(rows)
    assert found.keys() == expected.keys()
    links, all_links = (sum(n for n, _ in side.values()) for side in (found, expected))
    assert 0.98 * all_links <= links and all(found[i][0] <= expected[i][0] for i in found)
    assert sum(found[i][1] == expected[i][1] for i in found) >= 0.98 * len(found)


def test_rows_without_or_with_repeated_ids(spark):
    rows = [(None, [1.0, 0.0], "", 1), (None, [1.0, 0.0], "", 1), (None, [0.0, 1.0], "", 1), (7, [0.0, 2.0], "", 1), (7, [-1.0, 0.0], "", 1), (7, [-1.0, 0.0], "", 1)]
    found = similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = [(None, 1, None, True), (None, 1, None, True), (None, 1, 7, False), (7, 1, 7, True), (7, 1, 7, True), (7, 1, 7, True)]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_no_vectors(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    only_null = similar_vectors(spark.createDataFrame([(1, None, "", 1)], SCHEMA)).collect()
    assert [tuple(r) for r in only_null] == [(1, 0, 1, True)]


def test_searches_of_the_graph_find_nearest_nodes():
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3000, 24)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = Graph.build(vectors)
    found, likeness = graph.search(vectors[:200], 32)
    nearest = np.argsort(-vectors[:200] @ vectors.T, 1)[:, :5]
    assert np.mean([np.isin(n, f).mean() for n, f in zip(nearest, found)]) > 0.9
    assert (np.diff(likeness, axis=1) <= 0).all()
    assert graph.audit(0.9, np.arange(3000)) >= 0.98 and graph.width < 3000
