"""Small operators on made-up rows, including nulls, NaN and repeated keys."""

import math

import pytest
from pyspark.sql import functions as F

from quarry.functions import scalar as sc
from quarry.operators import aggregates as agg
from quarry.operators import quality as qc
from quarry.operators import relational as rel
from quarry.sources import csv_text


def test_filter_conditions_null_never_matches(spark):
    df = spark.createDataFrame([(1, "a", 5.0), (2, None, 7.0), (3, "a", None), (4, "a", float("nan"))],
                               "id int, s string, x double")
    out = rel.filter_conditions(df, [("s", "==", "a"), ("x", ">", 1)])
    assert [r.id for r in out.collect()] == [1]
    out = rel.filter_conditions(df, [("s", "!=", "b")])
    assert sorted(r.id for r in out.collect()) == [1, 3, 4]


def test_group_aggregate_all_null_group_gives_zeros(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None), (None, 2.0)], "k string, v double")
    rows = {r.k: r for r in agg.group_aggregate(df, ["k"], ["v"]).collect()}
    assert rows["b"].v_sum == 0.0 and rows["b"].v_std == 0.0
    assert rows["a"].v_std == pytest.approx(1.0) and rows[None].v_avg == 2.0


def test_column_average_counts_nulls(spark):
    df = spark.createDataFrame([(1.0,), (None,), (2.0,), (float("nan"),)], "v double")
    assert agg.column_average(df, "v").first()[0] == pytest.approx(0.75)
    assert agg.column_average(df, "v", skip_nulls=True).first()[0] == pytest.approx(1.5)
    assert agg.column_sum(df, "v").first()[0] == 3.0


def test_exact_percentile_interpolates(spark):
    df = spark.createDataFrame([(None if x is None else float(x),) for x in [4, 1, 3, 2, None]], "v double")
    assert agg.percentile(df, [], "v", 50).first()["p50"] == 2.5
    with pytest.raises(ValueError):
        agg.percentile(df, [], "v", 101)


def test_modes_keep_ties(spark):
    df = spark.createDataFrame([("g", "x"), ("g", "y"), ("g", "x"), ("g", "y"), ("g", None), ("h", "z")], "g string, v string")
    got = sorted((r.g, r.v) for r in agg.modes(df, ["g"], "v").collect())
    assert got == [("g", "x"), ("g", "y"), ("h", "z")]


def test_join_null_keys_match_and_outer_key_coalesces(spark):
    left = spark.createDataFrame([(1, "a"), (None, "n")], "k int, l string")
    right = spark.createDataFrame([(None, "rn"), (2, "r2")], "k int, r string")
    full = sorted(rel.join_tables(left, right, "k", "k", "full").collect(), key=lambda r: (r.k is None, r.k or 0))
    assert [(r.k, r.l, r.r) for r in full] == [(1, "a", None), (2, None, "r2"), (None, "n", "rn")]


def test_split_symbols_and_try_steps(spark):
    df = spark.createDataFrame([("aapl, msft;;  goog ",), (None,)], "s string")
    assert df.select(sc.split_symbols("s").alias("x")).first().x == ["AAPL", "MSFT", "GOOG"]
    v = spark.createDataFrame([(4.0,), (-1.0,), (None,)], "x double")
    steps = [(lambda c: c.isNotNull(), lambda c: c, "missing"),
             (lambda c: c >= 0, lambda c: F.sqrt(c), "negative")]
    got = [tuple(r.r) for r in v.select(sc.try_steps("x", steps).alias("r")).collect()]
    assert got == [(2.0, None), (None, "negative"), (None, "missing")]


def test_primary_key_report(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, s string")
    got = sorted((r.k, r.s, r.n_rows) for r in qc.check_primary_key(df, ["k", "s"]).collect())
    assert got == [(1, "a", 2), (2, None, 1)]


def test_infer_and_cast(spark):
    df = spark.createDataFrame([("1", "1.5", "true", "x"), ("NA", "2", "F", "y"), ("3", "", "t", "NaN")],
                               "a string, b string, c string, d string")
    out = csv_text.infer_and_cast(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "double", "boolean", "string"]
    assert out.collect()[1].a is None and out.collect()[1].c is False


def test_attach_by_position_rejects_length_mismatch(spark):
    left = spark.createDataFrame([(3,), (1,), (2,)], "t int")
    right = spark.createDataFrame([(10, "c"), (20, "a"), (30, "b")], "o int, v string")
    out = sorted((r.t, r.v) for r in rel.attach_by_position(left, right, ["t"], ["o"], "v", "v").collect())
    assert out == [(1, "c"), (2, "a"), (3, "b")]
    with pytest.raises(ValueError):
        rel.attach_by_position(left, right.limit(2), ["t"], ["o"], "v", "v")


def test_strict_cast_fails_on_fraction(spark):
    df = spark.createDataFrame([("1.5",)], "s string")
    with pytest.raises(Exception):
        df.select(sc.strict_cast("s", "int")).collect()
    assert not math.isnan(spark.createDataFrame([("2",)], "s string").select(sc.strict_cast("s", "int")).first()[0])
