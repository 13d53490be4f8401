"""Sketch-based jobs against exact answers within their stated error."""

import math
import os

import pytest
from pyspark.sql import functions as F

from campuspulse.plans import operations, profiling, readings
from campuspulse.sources.tables import Tables
from tests.oracle import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    return os.path.join(data_root(), request.param)


def _rank_ok(sorted_vals, value, p):
    """value sits at a rank within 1% of n of ceil(p * n)."""
    n = len(sorted_vals)
    target = max(1, math.ceil(p * n))
    ranks = [i + 1 for i, v in enumerate(sorted_vals) if v == value]
    return ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_readings_quantiles_within_rank_error(spark, base):
    got = readings.readings_quantiles_approx(spark, base).collect()
    vals = (Tables(spark, base).sensor_readings.filter(F.col("avg_value").isNotNull() & ~F.isnan("avg_value"))
            .groupBy("sensor_type", F.to_date("ts").alias("day"))
            .agg(F.sort_array(F.collect_list("avg_value")).alias("v")).collect())
    exact = {(r.sensor_type, r.day): r.v for r in vals}
    assert len(got) == len(exact)
    for row in got:
        v = exact[(row.sensor_type, row.day)]
        assert row.n == len(v)
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q95", 0.95)):
            assert _rank_ok(v, row[name], p), (row, name)


def test_distinct_nodes_within_five_percent(spark, base):
    got = operations.distinct_active_nodes_approx(spark, base).collect()
    from campuspulse.plans.ingest import enriched_events
    exact = {(r.building_id, r.day): r for r in enriched_events(spark, base).filter(
        F.col("sensor_id").isNotNull() & F.col("building_id").isNotNull()).groupBy(
        "building_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("sensor_id").alias("nodes"),
        F.count_distinct("room_id").alias("rooms")).collect()}
    assert len(got) == len(exact)
    for row in got:
        e = exact[(row.building_id, row.day)]
        assert row.events == e.events
        assert abs(row.nodes_approx - e.nodes) <= 0.05 * e.nodes + 1e-9
        assert abs(row.rooms_approx - e.rooms) <= 0.05 * e.rooms + 1e-9


def test_summary_stats_approx(spark, base):
    approx = {r.dataset: r for r in profiling.summary_stats_approx(spark, base).collect()}
    exact = {r.dataset: r for r in profiling.summary_stats(spark, base).collect()}
    for name, row in exact.items():
        a = approx[name]
        assert (a["count"], a.missing, a.total_rows) == (row["count"], row.missing, row.total_rows)
        assert a.mean == pytest.approx(row.mean, abs=1e-4)
    targets = profiling.model_targets(spark, base).filter(F.col("target").isNotNull() & ~F.isnan("target"))
    for r in targets.groupBy("dataset").agg(F.sort_array(F.collect_list("target")).alias("v")).collect():
        for name, p in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            assert _rank_ok(r.v, approx[r.dataset][name], p)
