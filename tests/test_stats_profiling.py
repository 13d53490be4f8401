"""Statistics against NumPy, and the profiling edge cases."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from campuspulse.functions.stats import equal_width_histogram, exact_quantiles
from campuspulse.operators import features, profiling


def values_frame(spark, values, group="g"):
    return spark.createDataFrame([(group, v) for v in values], "dataset string, y double")


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_exact_quantiles_match_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    vals = np.round(rng.normal(50, 20, 501), 2).tolist() + [None, 3.0, 3.0]
    df = values_frame(spark, vals)
    got = exact_quantiles(df, ["dataset"], "y", {"a": 0.25, "b": 0.5, "c": 0.99}).first()
    clean = np.array([v for v in vals if v is not None])
    for name, p in (("a", 0.25), ("b", 0.5), ("c", 0.99)):
        assert got[name] == pytest.approx(np.quantile(clean, p), rel=1e-12)


def test_quartile_and_last_bin(spark):
    df = values_frame(spark, [1.0, 2.0, 3.0, 4.0])
    assert exact_quantiles(df, ["dataset"], "y", {"q1": 0.25}).first().q1 == 1.75
    bins = equal_width_histogram(df, ["dataset"], "y", 3).orderBy("bin").collect()
    assert [r["count"] for r in bins] == [1, 1, 2]


@pytest.mark.parametrize("seed", [3, 4])
def test_histogram_matches_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    vals = np.round(rng.exponential(10, 400), 3)
    df = values_frame(spark, vals.tolist())
    got = [r["count"] for r in equal_width_histogram(df, ["dataset"], "y", 60).orderBy("bin").collect()]
    assert got == np.histogram(vals, bins=60)[0].tolist()


def test_constant_values_histogram(spark):
    df = values_frame(spark, [5.0, 5.0])
    rows = equal_width_histogram(df, ["dataset"], "y", 4).orderBy("bin").collect()
    assert rows[0].lo == 4.5 and rows[-1].hi == 5.5 and sum(r["count"] for r in rows) == 2


def test_constant_column_has_null_correlation(spark):
    df = spark.createDataFrame([("d", dt.datetime(2026, 1, 1, h), float(h), 7.0) for h in range(5)],
                               "dataset string, timestamp timestamp, a double, b double")
    rows = {(r.col_a, r.col_b): r.corr for r in profiling.correlation_matrix(df, "a").collect()}
    assert rows[("b", "a")] is None and rows[("hour", "a")] == pytest.approx(1.0)


def test_weekly_pattern_always_seven_rows(spark):
    df = spark.createDataFrame([("d", dt.datetime(2026, 1, 5, 9), 2.0), ("d", dt.datetime(2026, 1, 5, 10), None)],
                               "dataset string, timestamp timestamp, target double")
    rows = profiling.weekly_pattern(df, "target").orderBy("day_index").collect()
    assert [r.day_name for r in rows][:2] == ["Monday", "Tuesday"] and len(rows) == 7
    assert rows[0].mean == 2.0 and rows[1].mean is None


def test_temporal_flags(spark):
    hours = [5, 6, 12, 13, 18, 22]
    df = spark.createDataFrame([(dt.datetime(2026, 1, 4, h), "b") for h in hours], "timestamp timestamp, building_id string")
    rows = features.temporal_features(df).orderBy("hour").collect()
    assert [(r.is_night, r.is_morning_peak, r.is_afternoon_peak) for r in rows] == [
        (1, 0, 0), (0, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0), (1, 0, 0)]
    assert rows[0].day_of_week == 6


def test_label_codes_sorted_with_unknown(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("z",)], "building_id string")
    codes = {r.value: r.code for r in features.label_dictionary(df, "energy", ["building_id"]).collect()}
    assert codes == {"a": 0, "b": 1, "unknown": 2, "z": 3}
    enc = features.encode(spark.createDataFrame([("q",), ("z",)], "building_id string"),
                          features.label_dictionary(df, "energy", ["building_id"]), ["building_id"])
    assert sorted(r.building_id for r in enc.collect()) == [-1, 3]


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)], "actual double, predicted double")
    row = features.regression_metrics(df).first()
    assert row.r2 == pytest.approx(0.5) and row.mae == pytest.approx(1 / 3) and row.rmse == pytest.approx((1 / 3) ** 0.5)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 2.0)], "actual double, predicted double")
    assert features.regression_metrics(const).first().r2 is None


def test_missing_tokens(spark):
    from campuspulse.functions.cleaning import null_tokens
    df = spark.createDataFrame([("NA",), (" NA",), ("NONE",), ("",), ("null",)], "active_events string")
    assert [r.active_events for r in null_tokens(df).collect()] == [None, " NA", "NONE", None, None]


def test_split_is_row_deterministic(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 5), "b1"), (dt.datetime(2026, 1, 1, 5), None)],
                               "timestamp timestamp, building_id string")
    import hashlib
    got = [r.h for r in df.select(features.split_hash(42, "timestamp", "building_id").alias("h")).collect()]
    want = [int(hashlib.md5(k.encode()).hexdigest()[:8], 16) / 2**32
            for k in ("42|2026-01-01 05:00:00|b1", "42|2026-01-01 05:00:00|")]
    assert got == want
    assert df.repartition(2).select(features.split_hash(42, "timestamp", "building_id").alias("h")).count() == 2


def test_exact_quantiles_on_large_groups_with_ties(spark):
    rng = np.random.default_rng(11)
    a = np.round(rng.gamma(2.0, 30.0, 60_000), 1)          # many ties
    b = rng.integers(0, 50, 40_000).astype(float)            # few distinct values
    rows = [("a", float(v)) for v in a] + [("b", float(v)) for v in b]
    df = spark.createDataFrame(rows, "dataset string, y double")
    probs = {"p01": 0.01, "q1": 0.25, "med": 0.5, "p99": 0.99}
    got = {r.dataset: r for r in exact_quantiles(df, ["dataset"], "y", probs).collect()}
    for name, vals in (("a", a), ("b", b)):
        for key, p in probs.items():
            assert got[name][key] == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-12)


def test_exact_quantiles_where_one_value_holds_half_the_rows_of_many_partitions(spark):
    rng = np.random.default_rng(4)
    values = np.where(rng.random(20_000) < 0.5, 0.0, rng.normal(size=20_000).round(4))
    df = spark.createDataFrame([("hot", float(v)) for v in values] + [("small", 1.0), ("small", 2.0)], "dataset string, y double")
    probs = {"a": 0.01, "b": 0.5, "c": 0.77, "d": 1.0}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.dataset: r for r in exact_quantiles(df, ["dataset"], "y", probs).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert all(got["hot"][k] == pytest.approx(np.quantile(values, p), abs=1e-12) for k, p in probs.items())
    assert got["small"].b == 1.5


def test_exact_quantiles_keep_null_groups(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("x", 5.0)], "dataset string, y double")
    got = {r.dataset: r.m for r in exact_quantiles(df, ["dataset"], "y", {"m": 0.5}).collect()}
    assert got == {None: 2.0, "x": 5.0}
