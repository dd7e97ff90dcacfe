"""Nearest vectors against brute force, with equal vectors and rows that take no part."""

import numpy as np
from pyspark.sql import functions as F

from bazaar.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(rows, count):
    ids = np.array([r[0] for r in rows])
    vectors = np.array([r[1] for r in rows], np.float32).astype(float)
    out = {}
    for k in np.flatnonzero(ids % 20 == 0):
        score = (vectors * vectors[k]).sum(axis=1)
        score[ids == ids[k]] = -np.inf
        order = np.lexsort((ids, -score))[:count]
        out[int(ids[k])] = [int(ids[i]) for i in order if score[i] > -np.inf]
    return out


def search(spark, rows, **more):
    found = {}
    table = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("x")).repartition(3)
    for r in sorted(neighbours.nearest(table, F.col("id") % 20 == 0, **more).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
    return found


def test_recall_of_random_and_clustered_vectors(spark):
    draws = np.random.default_rng(0)
    centres = draws.normal(size=(12, 24)) * draws.uniform(0.3, 3, (12, 1))
    vectors = np.concatenate([draws.normal(size=(1500, 24)), centres[draws.integers(0, 12, 1500)] + 0.2 * draws.normal(size=(1500, 24))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    want, found = brute_force(rows, 20), search(spark, rows)
    assert set(want) == set(found) and all(len(v) == 20 for v in found.values())
    assert np.mean([len(set(want[q]) & set(found[q])) / 20 for q in want]) >= 0.9


def test_ties_go_to_smaller_ids_and_odd_vectors_take_no_part(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 2)
    same = [0.1, 0.7, -0.3]
    rows = [(i, same) for i in range(0, 90)] + [(100, [1.0, 0.0, 0.0]), (101, [2.0, 0.1, 0.0])]
    odd = [(200, None), (220, [0.0, 0.0, 0.0]), (240, [1.0, None, 0.0]), (260, [float("nan"), 1.0, 1.0]),
           (280, [float("inf"), 1.0, 1.0]), (300, [1.0]), (320, []), (None, same)]
    assert search(spark, rows + odd, count=5, share=1.0) == brute_force(rows, 5)


def test_fewer_vectors_than_asked_for(spark):
    rows = [(20, [1.0, 2.0]), (21, [1.0, -2.0]), (22, [3.0, 1.0])]
    assert search(spark, rows) == {20: [22, 21]}
    assert search(spark, rows[1:]) == {}
    assert neighbours.nearest(spark.createDataFrame([], SCHEMA), F.col("id") % 20 == 0).count() == 0
