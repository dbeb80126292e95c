"""The range-partitioned ordering primitive: same answers whatever the partitioning."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import ordering as od


@pytest.fixture(scope="module")
def rows():
    # Made-up rows: a hot key holding most rows, identical copies, nulls in the sort keys.
    out = [("hot", i % 5, i) for i in range(600)]
    out += [("hot", 1, 7)] * 50
    out += [(None, None, 1000 + i) for i in range(20)]
    out += [(f"k{i}", None if i % 3 == 0 else i, 2000 + i) for i in range(40)]
    return out


@pytest.mark.parametrize("parts", [1, 4, 13])
def test_dense_row_number_follows_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v int, id int").repartition(parts)
    got = od.ranked(df, ["k", "v", "id"], "rn", partitions=parts).collect()
    assert sorted(r.rn for r in got) == list(range(1, len(rows) + 1))
    ordered = [(r.k, r.v, r.id) for r in sorted(got, key=lambda r: r.rn)]
    key = lambda t: tuple((x is not None, x) for x in t)  # nulls first
    assert ordered == sorted(rows, key=key)


@pytest.mark.parametrize("parts", [2, 9])
def test_stable_sort_directions_and_nulls(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v int, id int")
    got = od.sort_rows(df, [("k", True), ("v", False)], ["id"], "position").collect()
    ordered = [(r.k, r.v, r.id) for r in sorted(got, key=lambda r: r.position)]
    # k ascending with nulls first, v descending with nulls last, then id.
    expect = sorted(rows, key=lambda t: ((t[0] is not None, t[0]), (t[1] is None, -(t[1] or 0)), t[2]))
    assert ordered == expect


def test_exact_quantiles_match_numpy(spark, rows):
    import numpy as np

    df = spark.createDataFrame(rows, "k string, v int, id int")
    got = {r.k: (r.q25, r.q50, r.q99) for r in
           od.exact_quantiles(df, ["k"], "v", [0.25, 0.5, 0.99], ["q25", "q50", "q99"]).collect()}
    for k in {r[0] for r in rows}:
        vals = np.array([r[1] for r in rows if r[0] == k and r[1] is not None], dtype=float)
        if len(vals) == 0:
            assert k not in got
            continue
        want = tuple(np.quantile(vals, q) for q in (0.25, 0.5, 0.99))
        assert got[k] == pytest.approx(want)
