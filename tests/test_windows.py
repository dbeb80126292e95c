"""The partition-split running statistics equal a plain window per key, whatever the split."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators import windows as win


def _plain(df):
    w = Window.partitionBy("k").orderBy("t")
    return df.select("k", "t", "v", win.running_sum("v", w).alias("running_sum"),
                     win.moving_average("v", 3, w).alias("moving_avg_3"), win.percent_change("v", w).alias("prev_change"))


def _rows(df):
    return sorted((r.k, r.t, r.running_sum, r.moving_avg_3, r.prev_change) for r in df.collect())


@pytest.mark.parametrize("parts", [1, 3, 8, 17])
def test_split_scan_equals_window(spark, parts):
    # Made-up series: one hot key with most rows, nulls, zeros and single-row keys.
    rows = [("hot", t, None if t % 7 == 3 else float((t * 37) % 11 - 2)) for t in range(400)]
    rows += [(f"k{i}", t, float(t) if t % 2 else None) for i in range(30) for t in range(i % 4 + 1)]
    rows += [("zero", 0, 0.0), ("zero", 1, 5.0), ("zero", 2, 0.0), ("zero", 3, None), ("zero", 4, 2.0)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    got = win.keyed_running_stats(df, "k", ["t"], "v", 3, partitions=parts)
    a, b = _rows(got), _rows(_plain(df))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:2] == y[:2]
        for u, w_ in zip(x[2:], y[2:]):
            assert (u is None and w_ is None) or abs(u - w_) < 1e-9, (x, y)
