"""Exact search against brute force, on clustered vectors that let groups be skipped and on odd ones."""

import numpy as np

from quarry.llm import exact_search


def test_exact_neighbours(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "PER_GROUP", 40)  # several groups, blocks and streams from few rows
    monkeypatch.setattr(exact_search, "QUERIES", 10)
    monkeypatch.setattr(exact_search, "STREAM", 150)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(8, 12)) * 3
    vectors = np.round(centres[rng.integers(0, 8, 900)] + rng.normal(size=(900, 12)) / 20, 3)
    vectors[300:600] = vectors[300]  # a hot vector: ties go to the smaller id
    vectors[40] = 0
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    odd = [(920, None, 0), (940, [], 0), (960, [float("nan")] * 12, 0), (980, [None] + [1.0] * 11, 0), (1000, [1.0], 0), (None, [1.0] * 12, 0), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, rank int")
    whole = np.floor(64 * vectors).astype(int)
    want = []
    for query in range(0, 900, 20):
        scores = whole @ whole[query]
        best = [k for k in np.lexsort((np.arange(900), -scores)).tolist() if k != query][:20]
        want += [(query, rank + 1, k, int(scores[k])) for rank, k in enumerate(best)]
    found = exact_search.exact_neighbours(table, "vec_id % 20 = 0")
    assert sorted(map(tuple, found.collect())) == want
    few = exact_search.exact_neighbours(table.filter("vec_id < 5"), "vec_id % 20 = 0").collect()
    assert [r.rank for r in sorted(few)] == [1, 2, 3, 4]
    assert exact_search.exact_neighbours(table.limit(0), "vec_id % 20 = 0").isEmpty()


def test_groups_out_of_reach_are_skipped():
    pivots = np.array([[100.0, 0], [0, 100], [-100, 0]])
    needed = exact_search.needed_groups(pivots[:1], np.ones(1), pivots, np.ones(3), [[0.5] * 5] * 3, 5)
    assert needed.tolist() == [[True, False, False]]
    assert exact_search.needed_groups(pivots[:1], np.ones(1), pivots, np.ones(3), [[0.5]] * 3, 5).all()


def test_huge_components():
    a, b = np.array([[2.0**40, 3]]), np.array([[2.0**20, 1], [2.0**60, 0]])
    assert exact_search.inner_products(a, b).tolist() == [[2**60 + 3, 2**63 - 1]]
