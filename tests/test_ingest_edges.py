"""Hand-built edge cases of decoding, quarantine, enrichment, windows and flags."""

import datetime as dt

from pyspark.sql import Row

from campuspulse.operators import ingest, windows
from campuspulse.schemas import MESSAGE_SCHEMA

T0 = dt.datetime(2026, 1, 5, 0, 0, 0)


def records(spark, payloads):
    rows = [("sensor.raw", 0, i, T0, None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def event_json(room="r1", sensor="temperature", value="20.0", ts="1767571200000", extra=""):
    parts = [f'"sensor_id":"n1"', f'"building_id":"b1"', f'"floor":1']
    if room is not None:
        parts.append(f'"room_id":"{room}"')
    if sensor is not None:
        parts.append(f'"sensor_type":"{sensor}"')
    if value is not None:
        parts.append(f'"value":{value}')
    if ts is not None:
        parts.append(f'"timestamp_ms":{ts}')
    return "{" + ",".join(parts) + extra + "}"


def test_decode_rejects_and_keeps(spark):
    payloads = [
        event_json(),                                   # accepted
        '{"room_id":"r1","sensor',                      # truncated JSON
        '[1, 2]',                                       # not an object
        event_json(room=None),                          # no room
        event_json(value='"1.5"'),                      # quoted number
        event_json(value='"NaN"'),                      # NaN text counts as NaN
        event_json(ts="5.0"),                           # fractional timestamp
        event_json(extra=',"color":"x"').replace('"floor":1', '"floor":"3"'),  # mistyped floor, unknown field
        '{"roomId":"r1","type":"temperature","ts":1767571200000,"value":2.0}',  # older record shape
        None,
    ]
    msgs = records(spark, payloads)
    accepted = ingest.decode_events(msgs)
    quarantine = ingest.message_quarantine(msgs)
    assert accepted.count() + quarantine.count() == len(payloads)
    reasons = {r.koffset: r.reason for r in quarantine.collect()}
    assert reasons == {1: "unparseable", 2: "unparseable", 3: "missing_room_id", 4: "missing_value",
                       5: "nan_value", 6: "missing_timestamp", 8: "missing_room_id", 9: "unparseable"}
    kept = {r.koffset: r for r in accepted.collect()}
    assert set(kept) == {0, 7}
    assert kept[7].floor is None and kept[0].floor == 1
    assert kept[0].ts == dt.datetime(2026, 1, 5, 0, 0, 0) and kept[0].raw_value == 20.0


def test_text_is_not_normalised(spark):
    msgs = records(spark, [event_json(sensor=" Temperature")])
    assert ingest.message_quarantine(msgs).count() == 0
    assert ingest.decode_events(msgs).first().sensor_type == " Temperature"


def test_enrich_building_rules(spark):
    events = spark.createDataFrame(
        [("t", 0, 1, "n", "r1", "b-own", "x", 1.0, T0), ("t", 0, 2, "n", "r1", None, "x", 1.0, T0),
         ("t", 0, 3, "n", "tmp-9", None, "x", 1.0, T0)],
        "topic string, kpartition int, koffset long, sensor_id string, room_id string, building_id string, "
        "sensor_type string, raw_value double, ts timestamp")
    rooms = spark.createDataFrame([Row(room_id="r1", building_id="b-room", room_type="lab")])
    got = {r.koffset: (r.building_id, r.room_type) for r in ingest.enrich_rooms(events, rooms).collect()}
    assert got == {1: ("b-own", "lab"), 2: ("b-room", "lab"), 3: (None, None)}


def test_window_boundaries(spark):
    events = spark.createDataFrame(
        [("r", None, "temperature", v, T0 + dt.timedelta(milliseconds=ms))
         for ms, v in ((0, 10.0), (4999, 20.0), (5000, 40.0))],
        "room_id string, building_id string, sensor_type string, raw_value double, ts timestamp")
    rows = sorted(windows.window_aggregate(events, "5 seconds").collect(), key=lambda r: r.ts)
    assert [(r.sample_count, r.ts) for r in rows] == [(2, T0 + dt.timedelta(seconds=5)),
                                                      (1, T0 + dt.timedelta(seconds=10))]
    assert rows[0].avg_value == 15.0 and rows[0].building_id is None


def test_threshold_rules(spark):
    cases = [("temperature", 15.99, "TEMP_LOW"), ("temperature", 16.0, None), ("temperature", 30.0, None),
             ("temperature", 30.01, "TEMP_HIGH"), ("energy", 1e6, None), ("humidity", 14.0, "HUMIDITY_LOW"),
             ("pressure", 1040.5, "PRESSURE_HIGH"), ("vibration", 15.5, "VIBRATION_SPIKE"),
             ("occupancy", 121.0, "OVERCAPACITY"), ("Temperature", 99.0, None),
             ("temperature", float("nan"), "TEMP_HIGH"), ("temperature", None, None)]
    df = spark.createDataFrame([Row(i=i, sensor_type=s, avg_value=v) for i, (s, v, _) in enumerate(cases)],
                               "i int, sensor_type string, avg_value double")
    got = {r.i: (r.anomaly_type, r.anomaly_flag) for r in windows.classify_anomaly(df).collect()}
    for i, (_, _, expected) in enumerate(cases):
        assert got[i] == (expected, expected is not None)


def test_dedupe_copies_and_retries(spark):
    rows = [("t", 0, 1, T0, None, "a"), ("t", 0, 1, T0, None, "a"),          # delivered twice
            ("t", 1, 7, T0 + dt.timedelta(seconds=1), "k", "a"),             # producer retry
            ("t", 0, 2, T0, None, None), ("t", 0, 3, T0, None, None)]         # null payloads stay apart
    got = ingest.dedupe_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()
    by_offset = {(r.kpartition, r.koffset): r.copies for r in got}
    assert by_offset == {(0, 1): 3, (0, 2): 1, (0, 3): 1}


def test_rejected_records_are_kept_in_a_dead_letter_table(spark, sf_odd):
    from campuspulse.plans import ingest as plans
    rejected = plans.message_quarantine(spark, sf_odd)
    files = rejected.inputFiles()
    assert files and all("/dead_letter-" in f for f in files)
