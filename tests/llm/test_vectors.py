"""Vector operations against brute force on made-up vectors, with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from junctura.llm.near_vectors import near_vector_classes
from junctura.llm.vector_search import quantised, top_matches

_COLUMNS = "vec_id long, embedding array<float>, vec string, own int, list int, copies int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(600, 16))
    rows[200:260] = rows[0] + rng.normal(size=(60, 16)) * 0.12  # near copies, some just below the threshold
    rows[260:280] = rows[1]
    return rows.astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [None] + [1.0] * 15), (1020, [float("nan")] * 16), (1040, [float("inf")] * 16), (1005, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    return spark.createDataFrame([(*r, "x", 1, 2, 3) for r in rows], _COLUMNS).cache()


def test_links_and_components(table, vectors):
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = units @ units.T >= 0.95
    near |= (vectors[:, None] == vectors[None]).all(-1)
    np.fill_diagonal(near, False)
    root = np.arange(len(near))
    for _ in range(50):
        root = np.array([min([root[i], *root[near[i]]]) for i in range(len(near))])
    rows = {r.vec_id: r for r in near_vector_classes(table).collect()}
    assert len(rows) == 607
    wrong = [i for i in range(600) if (rows[i].n_links, rows[i].component_id, rows[i].kept) != (near[i].sum(), root[i], root[i] == i)]
    assert len(wrong) <= 6 and near.sum() > 1000  # lists are searched with high, not full, certainty
    assert all(rows[i].n_links == 0 and rows[i].component_id == i and rows[i].kept for i in rows if i >= 1000)


def test_best_matches_are_exact(table, vectors):
    whole = np.floor(vectors.astype(float) * 64).astype(int)
    rows = {}
    for r in top_matches(quantised(table), F.col("vec_id") % 20 == 0).orderBy("rank").collect():
        rows.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = np.vstack([whole, np.zeros((1, 16), int)])  # the zero vector takes part
    ids = np.array([*range(600), 1002])
    assert rows.keys() == set(range(0, 600, 20))
    for q, found in rows.items():
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:20]
        assert found == [(k + 1, ids[i], scores[i]) for k, i in enumerate(best)]


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.1]), (2, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.vec_id) for r in top_matches(quantised(few), F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1), (0, 2)]
    assert top_matches(quantised(few.limit(0)), F.lit(True)).count() == 0
    assert near_vector_classes(few.limit(0)).count() == 0
    assert {r.vec_id: r.component_id for r in near_vector_classes(few).collect()} == {0: 0, 1: 0, 2: 2}
