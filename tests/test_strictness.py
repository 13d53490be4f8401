"""Odd requests and records: mistyped fields, times far out of range, zones, repeated rows."""

import datetime as dt
import json
import os
import subprocess
import sys

from xxhash import xxh64_intdigest

from campuspulse.operators import alerts, ingest, maintenance, predictions
from campuspulse.plans.common import resolve_as_of

GOOD = {"room_id": "r", "sensor_type": "t", "value": 1, "timestamp_ms": 1700000000000}
TEXT = json.dumps(GOOD)
RECORDS = [
    (TEXT, None), (f"  {TEXT}\n", None), (json.dumps({**GOOD, "unit": 5, "floor": "2"}), None),
    (json.dumps({**GOOD, "tags": [1, [2]], "note": "]}"}), None),
    (json.dumps({**GOOD, "room_id": 12}), "missing_room_id"), (json.dumps({**GOOD, "room_id": True}), "missing_room_id"),
    (json.dumps({**GOOD, "sensor_type": {"x": 1}}), "missing_sensor_type"), (json.dumps({**GOOD, "value": "Infinity"}), "missing_value"),
    (json.dumps({**GOOD, "value": "21.5"}), "missing_value"), (json.dumps({**GOOD, "value": "NaN"}), "nan_value"),
    (json.dumps({**GOOD, "timestamp_ms": 1700000000000000000}), "missing_timestamp"), (TEXT.replace('"', "'"), "unparseable"),
    ("[1]", "unparseable"), ("", "unparseable"), (None, "unparseable"),
    # Text made up to follow an object: words, further values, and brackets that close what may stand around it.
    *((TEXT + tail, "unparseable") for tail in (
        " tail", f",{TEXT}", "]", "] tail", "],[1", f"],[{TEXT}", "}", "}]", ",", ',"x":1', '],"x":[1', ',{"_end":0}', ',{"_end":0}]',
        f',{{"_end":{xxh64_intdigest(TEXT, 42) - 2**64}}}]', f',{{"_end":{xxh64_intdigest(TEXT, 42)}}}]', " // note", "\x00")),
]


def test_records_are_accepted_or_quarantined_for_the_right_reason(spark):
    rows = [("t", 0, i, None, None, payload) for i, (payload, _) in enumerate(RECORDS)]
    messages = spark.createDataFrame(rows, "topic string, kpartition int, koffset long, kafka_ts timestamp, msg_key string, payload string")
    accepted = {r.koffset: r for r in ingest.decode_events(messages).collect()}
    rejected = {r.koffset: r.reason for r in ingest.message_quarantine(messages).collect()}
    assert {i: rejected.get(i) for i in range(len(RECORDS))} == {i: reason for i, (_, reason) in enumerate(RECORDS)}
    assert set(accepted) == {i for i, (_, reason) in enumerate(RECORDS) if reason is None}
    assert accepted[2].unit is None and accepted[2].floor is None and accepted[3].room_id == "r"


def test_each_payload_is_parsed_once(spark):
    messages = spark.createDataFrame([], "topic string, kpartition int, koffset long, kafka_ts timestamp, msg_key string, payload string")
    assert ingest.decode_events(messages)._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_times_are_utc_in_any_zone_of_the_driver(sf_small, tmp_path):
    code = f"""
from campuspulse.plans import maintenance, readings
from campuspulse.session import build_session
spark = build_session("local[2]", shuffle_partitions=2, extra={{"spark.checkpoint.dir": {str(tmp_path)!r}}})
print("GOT", maintenance.readings_retention(spark, {sf_small!r}).count(),
      readings.recent_anomalies(spark, {sf_small!r}, as_of="2026-01-20T20:00:00").count())
"""
    found = set()
    for zone in ("UTC", "Asia/Colombo"):
        done = subprocess.run([sys.executable, "-c", code], env={**os.environ, "TZ": zone, "PYTHONPATH": os.getcwd()},
                              capture_output=True, text=True)
        assert done.returncode == 0, done.stderr[-2000:]
        found.add(done.stdout.rpartition("GOT")[2])
    assert len(found) == 1


def test_as_of_without_a_zone_is_utc():
    assert resolve_as_of(None, "ts", "2026-01-20T20:00:00") == dt.datetime(2026, 1, 20, 20, tzinfo=dt.timezone.utc)


def test_retention_takes_the_utc_date():
    east = dt.timezone(dt.timedelta(hours=5, minutes=30))
    assert maintenance.retention_cutoff(dt.datetime(2026, 1, 27, 3, tzinfo=east), 0) == dt.date(2026, 1, 26)


def test_requested_ids_lose_all_white_space_around_them(spark, sf_small):
    stored = spark.read.parquet(f"{sf_small}/alerts.parquet")
    wanted = stored.first().alert_id
    requests = spark.createDataFrame([(f"\t{wanted.upper()}\n ",)], "requested_id string")
    assert [r.alert_id for r in alerts.alert_by_id(stored, requests).collect()] == [wanted]


def test_a_prediction_that_expires_before_its_time_has_no_actual(spark):
    at = dt.datetime(2026, 1, 5, 12)
    served = spark.createDataFrame([("p", "r", "energy", 1.0, "v", at, at - dt.timedelta(hours=3))],
                                   "prediction_id string, room_id string, prediction_type string, predicted_value double, "
                                   "model_version string, ts timestamp, valid_until timestamp")
    stored = spark.createDataFrame([("r", "energy", 2.0, at)], "room_id string, sensor_type string, avg_value double, ts timestamp")
    assert predictions.prediction_accuracy(served, stored).select("actual", "readings").collect() == [(None, 0)]


def _predicted_and_stored(spark, folder):
    """A prediction from 22:30 to 01:10 of the next day, and readings of the hours around it, as small stored tables."""
    at = dt.datetime(2026, 1, 5, 22, 30)
    served = spark.createDataFrame([("p", "r", "energy", 1.0, "v", at, dt.datetime(2026, 1, 6, 1, 10))],
                                   "prediction_id string, room_id string, prediction_type string, predicted_value double, "
                                   "model_version string, ts timestamp, valid_until timestamp")
    hours = [(5, 21, 59, 100.0), (5, 22, 0, 1.0), (5, 23, 59, 2.0), (6, 0, 0, 3.0), (6, 1, 59, 6.0), (6, 2, 0, 100.0), (4, 23, 0, 100.0)]
    stored = spark.createDataFrame([("r", "energy", value, dt.datetime(2026, 1, day, hour, minute)) for day, hour, minute, value in hours],
                                   "room_id string, sensor_type string, avg_value double, ts timestamp")
    served.write.parquet(f"{folder}/served")
    stored.write.parquet(f"{folder}/stored")
    return spark.read.parquet(f"{folder}/served"), spark.read.parquet(f"{folder}/stored")


def test_the_hours_of_predictions_are_not_copied_to_every_executor(spark, tmp_path):
    accuracy = predictions.prediction_accuracy(*_predicted_and_stored(spark, tmp_path))
    assert accuracy.select("actual", "readings", "abs_error").collect() == [(3.0, 4, 2.0)]
    assert "BroadcastExchange" not in accuracy._jdf.queryExecution().executedPlan().toString()


def test_the_accuracy_of_models_copies_no_table_of_predictions(spark, tmp_path):
    served, stored = _predicted_and_stored(spark, tmp_path)
    models = predictions.prediction_accuracy_by_model(predictions.prediction_accuracy(served, stored), served)
    assert models.collect() == [("v", "energy", dt.date(2026, 1, 5), 1, 1, 2.0)]
    assert "BroadcastExchange" not in models._jdf.queryExecution().executedPlan().toString()


def test_equal_incoming_alerts_get_ids_of_their_own(spark, sf_small):
    schema = spark.read.parquet(f"{sf_small}/alerts.parquet").schema
    incoming = spark.createDataFrame([("r", "INFO", "hot")] * 3 + [("r", "INFO", "cold")], "room_id string, severity string, message string")
    filled = maintenance.apply_defaults(incoming, "alerts", schema, dt.datetime(2026, 2, 1)).collect()
    assert len({r.alert_id for r in filled}) == 4 and all(r.resolved is False for r in filled)
