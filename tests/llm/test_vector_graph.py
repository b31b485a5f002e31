"""Graph search against all products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from farebox.llm.vector_graph import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string, v int"


def test_neighbours_match_all_products(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(2500, 16)) * random.uniform(0.5, 2, (2500, 1))  # also of different lengths
    vectors[500:900] = vectors[500] + random.normal(size=(400, 16)) / 100  # a close group
    vectors[1000:1400] = vectors[1000]  # one vector many times
    vectors = vectors.astype("float32")
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [None] + [1.0] * 15, []]
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)] + [(20 * i + 9000, v, "x", 1) for i, v in enumerate(odd)] + [(None, [1.0] * 16, "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10, shard_rows=900).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id, r.score
    assert found.keys() == set(range(0, 2500, 20))
    exact, hits = vectors.astype("float64"), 0
    for query, ranked in found.items():
        products = exact @ exact[query]
        assert [*sorted(ranked)] == [*range(1, 11)] and query not in {i for i, _ in ranked.values()}
        got = [ranked[i + 1] for i in range(10)]
        assert got == sorted(got, key=lambda r: (-r[1], r[0])) and np.allclose([s for _, s in got], products[[i for i, _ in got]])
        best = sorted((-round(p, 9), i) for i, p in enumerate(products) if i != query)[:10]
        hits += len({i for _, i in best} & {i for i, _ in got})
    assert hits >= 0.95 * 10 * len(found)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], "x", 1), (1, [0.5, 0.5], "x", 1), (2, [1.0, 0.0], "x", 1)], SCHEMA)
    found = nearest_neighbours(table, F.col("vec_id") == 0, k=5).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 2, 1.0), (2, 1, 0.5)]
    assert nearest_neighbours(table.filter("vec_id = 1"), F.lit(True)).count() == 0
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
