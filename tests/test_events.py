"""Room-update and alert notifications."""

import os

from pyspark.sql import functions as F

from campuspulse.operators import alerts
from campuspulse.plans import operations
from tests.oracle import data_root

FIELDS = ["room_id", "building_id", "sensor_type", "avg_value", "min_value", "max_value", "sample_count",
          "anomaly_flag", "anomaly_type", "window_start", "window_end"]


def test_room_update_payload_round_trips(spark):
    base = os.path.join(data_root(), "odd")
    events = operations.room_update_events(spark, base)
    schema = events.select(*FIELDS).schema
    parsed = events.select(*FIELDS, F.from_json("payload", schema, {"timestampFormat":
                                                                     "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("p"))
    mismatches = parsed.filter(~F.struct(*FIELDS).eqNullSafe(F.col("p")))
    assert events.count() > 0 and mismatches.count() == 0
    keys = events.select(F.json_object_keys("payload").alias("k")).first().k
    assert sorted(keys) == sorted(FIELDS)
    assert events.filter(F.col("building_id").isNull()).filter(~F.col("payload").contains('"building_id":null')).count() == 0


def test_alert_ids_are_stable_and_distinct(spark):
    base = os.path.join(data_root(), "sf0.001")
    readings = operations.flagged_readings_5s(spark, base)
    first = alerts.alert_events(readings)
    again = alerts.alert_events(readings.repartition(3))
    assert first.count() == first.select("alert_id").distinct().count()
    assert sorted(r.alert_id for r in first.collect()) == sorted(r.alert_id for r in again.collect())
    assert first.filter(F.col("alert_id") != F.lower("alert_id")).count() == 0
