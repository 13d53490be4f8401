"""Edge cases of the stored-readings questions."""

import datetime as dt

from pyspark.sql import Row

from campuspulse.operators import readings as ops
from campuspulse.schemas import READING_SCHEMA

T0 = dt.datetime(2026, 1, 10, 12, 0, 0)


def reading(ts, room="r1", sensor="temperature", avg=20.0, count=1, flag=False, kind=None, building="b1"):
    return (ts, room, building, sensor, avg, avg, avg, count, flag, kind, ts - dt.timedelta(seconds=5), ts)


def frame(spark, rows):
    df = spark.createDataFrame(rows, READING_SCHEMA)
    from pyspark.sql import functions as F
    return df.withColumn("created_at", F.col("ts"))


def test_hourly_mean_is_unweighted(spark):
    df = frame(spark, [reading(T0 + dt.timedelta(minutes=1), avg=10.0, count=1),
                       reading(T0 + dt.timedelta(minutes=2), avg=20.0, count=9)])
    row = ops.hourly_readings(df).first()
    assert row.value_avg == 15.0 and row.sample_count == 2 and row.anomalies_detected == 0


def test_window_ending_on_the_hour_counts_to_that_hour(spark):
    df = frame(spark, [reading(T0)])
    assert ops.hourly_readings(df).first().hour == T0


def test_24_hour_bounds(spark):
    as_of = T0
    df = frame(spark, [reading(as_of - dt.timedelta(hours=24), flag=True, kind="TEMP_HIGH", avg=40.0)])
    assert ops.hourly_anomalies(df, as_of).count() == 0
    assert ops.recent_anomalies(df, as_of, hours=24).count() == 1


def test_room_status_rooms_without_readings_and_type_choice(spark):
    rooms = spark.createDataFrame([Row(room_id="r1", name="A", building_id="b1"),
                                   Row(room_id="r2", name="B", building_id="b1")])
    df = frame(spark, [reading(T0, sensor="humidity", avg=95.0, flag=True, kind="HUMIDITY_HIGH"),
                       reading(T0, sensor="temperature", avg=35.0, flag=True, kind="TEMP_HIGH"),
                       reading(T0, room="ghost", sensor="temperature", avg=35.0, flag=True, kind="TEMP_HIGH")])
    got = {r.room_id: r for r in ops.room_status(rooms, df).collect()}
    assert set(got) == {"r1", "r2"}
    assert got["r1"].anomaly_type == "TEMP_HIGH" and got["r1"].status == "CRITICAL"
    assert set(got["r1"].sensors) == {"humidity", "temperature"}
    assert got["r2"].sensors == {} and got["r2"].has_anomaly is False and got["r2"].status == "OK"
    assert got["r2"].last_updated is None


def test_current_status_without_readings_is_ok(spark):
    rooms = spark.createDataFrame([Row(room_id="r9", name="C", building_id="nowhere", floor=1, capacity=10)])
    buildings = spark.createDataFrame([Row(building_id="b1", name="Main")])
    row = ops.current_room_status(rooms, buildings, frame(spark, [reading(T0)])).first()
    assert row.status == "OK" and row.last_reading_ts is None and row.building_name is None


def test_latest_ties_prefer_count_then_building(spark):
    df = frame(spark, [reading(T0, count=2, building="b2"), reading(T0, count=3, building="b9"),
                       reading(T0, count=3, building="b1"), reading(T0, count=3, building=None)])
    row = ops.latest_per_sensor(df).first()
    assert (row.sample_count, row.building_id) == (3, "b1")


def test_last_readings_counts_repeats(spark):
    rows = [reading(T0 - dt.timedelta(minutes=i)) for i in range(4)] + [reading(T0)] * 2
    got = ops.last_readings(frame(spark, rows)).collect()
    assert sorted(r.rank for r in got) == [1, 2, 3, 4, 5]


def test_compaction_keeps_latest_version(spark):
    from pyspark.sql import functions as F
    base = spark.createDataFrame([reading(T0, count=2, avg=10.0), reading(T0, count=5, avg=12.0),
                                  reading(T0, count=5, avg=12.0)], READING_SCHEMA)
    df = base.withColumn("created_at", F.when(F.col("sample_count") == 5, F.lit(T0 + dt.timedelta(seconds=9)))
                         .otherwise(F.lit(T0)))
    row = ops.compact_changelog(df).first()
    assert (row.sample_count, row.avg_value, row.versions) == (5, 12.0, 3)


def test_silent_rooms(spark):
    rooms = spark.createDataFrame(
        [Row(room_id="r1", building_id="b1", sensors=["temperature", "co2"]),
         Row(room_id="r2", building_id="b1", sensors=None)],
        "room_id string, building_id string, sensors array<string>")
    df = frame(spark, [reading(T0 - dt.timedelta(hours=1)), reading(T0 - dt.timedelta(hours=30), sensor="co2"),
                       reading(T0 + dt.timedelta(hours=1), room="r2", sensor="energy")])
    got = {(r.room_id, r.sensor_type): r.last_ts for r in ops.silent_rooms(rooms, df, T0).collect()}
    assert got == {("r1", "co2"): T0 - dt.timedelta(hours=30), ("r2", "occupancy"): None,
                   ("r2", "temperature"): None, ("r2", "energy"): None}
