"""Physical plan shape, model round trips, and idempotent table writes."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from campuspulse.modeling import training
from campuspulse.operators import features
from campuspulse.plans import calendar, ingest, maintenance, modeling, readings, streams
from campuspulse.schemas import MESSAGE_SCHEMA
from campuspulse.sources.stored import StoredTable, kept_table
from campuspulse.sources.tables import Tables
from tests.oracle import assert_same_rows, data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.001")


def test_ingest_plan_stays_in_the_jvm_and_broadcasts_rooms(spark, base):
    plan = plan_text(ingest.flagged_readings(spark, base))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "HashAggregate" in plan


def test_filters_and_columns_reach_the_scan(spark, base):
    df = readings.recent_anomalies(spark, base, hours=24)
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "created_at" not in scan and "min_value" not in scan


def test_newest_rows_use_a_group_limit(spark, base):
    plan = plan_text(readings.latest_per_room(spark, base))
    assert "WindowGroupLimit" in plan


def test_backfill_rerun_leaves_table_unchanged(spark, base):
    history = tempfile.mkdtemp(prefix="history-", dir=spark.conf.get("spark.checkpoint.dir"))
    day = dt.date(2026, 1, 10)
    first = streams.backfill_readings(spark, base, history, day, day).collect()
    again = streams.backfill_readings(spark, base, history, day, day).collect()
    assert len(first) > 0
    assert_same_rows(first, again, ["readings"])
    assert spark.read.parquet(history).count() == len(first)


def test_retention_drops_whole_old_days(spark, base):
    kept = maintenance.readings_retention(spark, base, keep_days=30)
    as_of = Tables(spark, base).sensor_readings.agg(F.max("ts")).first()[0]
    cutoff = (as_of - dt.timedelta(days=30)).date()
    assert kept.agg(F.min("day")).first()[0] >= cutoff
    total = Tables(spark, base).sensor_readings.filter(F.to_date("ts") >= F.lit(cutoff)).count()
    assert kept.count() == total


def test_storage_layout_keeps_every_row(spark, base):
    stored = maintenance.readings_storage_layout(spark, base)
    original = Tables(spark, base).sensor_readings
    assert stored.count() == original.count()
    assert stored.drop("day").exceptAll(original.select(*stored.drop("day").columns)).count() == 0


def test_model_reload_predicts_the_same_and_beats_the_mean(spark):
    rows = [(h % 24, (h // 24) % 7, float(10 + 5 * (8 <= h % 24 <= 17) + 3 * ((h // 24) % 7 >= 5)))
            for h in range(24 * 7 * 6)]
    df = spark.createDataFrame(rows, "hour int, day_of_week int, load double")
    preset = training.Preset("Test", "load", trees=10, depth=3, learning_rate=0.3)
    model = training.train(df, preset, seed=7)
    folder = training.save_version(model, spark.createDataFrame([("x", "y", "z", 0)],
                                                                "dataset string, column_name string, value string, code int"),
                                   training.score(model, df, "load", ["hour"]),
                                   tempfile.mkdtemp(prefix="store-", dir=spark.conf.get("spark.checkpoint.dir")),
                                   "test", "fp")
    again, _, _ = training.load_version(spark, folder)
    a = training.score(model, df, "load", ["hour", "day_of_week"]).orderBy("hour", "day_of_week", "actual")
    b = training.score(again, df, "load", ["hour", "day_of_week"]).orderBy("hour", "day_of_week", "actual")
    assert [r.predicted for r in a.collect()] == [r.predicted for r in b.collect()]
    metrics = features.regression_metrics(a).first()
    assert metrics.r2 > 0.9
    imp = training.feature_importance(model, ["hour", "day_of_week"], "Test", spark=spark).collect()
    assert imp[0].feature == "hour" and abs(sum(r.importance for r in imp) - 1.0) < 1e-9


def test_feature_tables_read_their_input_twice_at_most(spark, base):
    """Once for the dictionary, which is written before, and once for the rows."""
    for frame, table in ((modeling.energy_feature_frame(spark, base)[0], "energy_usage"),
                         (modeling.congestion_feature_frame(spark, base, "canteen")[0], "space_usage")):
        assert plan_text(frame).count(f"/{table}.parquet") == 1


def test_kept_tables_are_refreshed_in_place(spark, base, tmp_path):
    stored = kept_table(spark, base, "latest_occupancy")
    first, second = (readings.latest_occupancy(spark, base).collect() for _ in range(2))
    assert sorted(first) == sorted(second) == sorted(stored.read().collect())
    assert sorted(readings.hourly_anomalies(spark, base).collect()) == sorted(kept_table(spark, base, "hourly_anomalies").read().collect())
    table = StoredTable(spark, f"{tmp_path}/t")
    for n in range(5):  # each version is made from the one before
        table.replace(spark.range(1) if n == 0 else table.read().union(spark.range(n, n + 1)))
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2, 3, 4] and len(os.listdir(f"{tmp_path}/t")) == 2


def test_new_calendar_events_are_added_once(spark, base):
    events = Tables(spark, base).calendar_events
    before, known = events.count(), events.filter("start_date BETWEEN '2025-09-01' AND '2025-11-30'").first()
    incoming = events.filter(F.col("event_id") == known.event_id)
    incoming = incoming.withColumn("event_name", F.lit("changed")).union(  # a stored event and a made-up new one
        incoming.withColumn("event_id", F.lit("new-event")).withColumn("event_name", F.lit("open day")))
    for _ in range(2):
        assert calendar.assign_terms(spark, base, incoming).count() == 2
        kept = calendar.kept_calendar(spark, base).read()
        assert kept.count() == before + 1
        names = {r.event_id: (r.event_name, r.seed_key) for r in kept.filter(F.col("event_id").isin("new-event", known.event_id)).collect()}
        assert names[known.event_id][0] == known.event_name and names["new-event"][0] == "open day" and len(names["new-event"][1]) == 32


def test_a_backfill_empties_days_without_windows(spark, tmp_path):
    """Made-up records of three days, of which the second and third are then withdrawn."""
    rooms = spark.createDataFrame([("r", "b", "lab")], "room_id string, building_id string, room_type string")
    rooms.write.parquet(f"{tmp_path}/rooms.parquet")

    def backfill(days, *span):
        rows = [("sensor.raw", 0, d, None, None, '{"room_id":"r","sensor_type":"co2","value":1,"timestamp_ms":%d}' % (d * 86_400_000)) for d in days]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("overwrite").parquet(f"{tmp_path}/sensor_messages.parquet")
        streams.backfill_readings(spark, str(tmp_path), f"{tmp_path}/history", *(dt.date(1970, 1, 1 + d) for d in span))
        return sorted(r.day.day - 1 for r in spark.read.parquet(f"{tmp_path}/history").collect())

    assert backfill([1, 2, 3]) == [1, 2, 3]
    assert backfill([1], 1, 2) == [1, 3]
    assert backfill([1], 1, 2) == [1, 3]
    assert backfill([1]) == [1]
