"""Streams replayed from files equal the batch result, also across a restart."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from campuspulse.operators import ingest, nodes, windows
from campuspulse.sources.streams import record_file_stream
from campuspulse.sources.tables import Tables
from campuspulse.streaming import node_offline, occupancy, room_state, sensor_job
from tests.oracle import assert_same_rows, data_root


@pytest.fixture(scope="module")
def replay(spark):
    """The smallest record dump cut in two by broker time, as two drops into a watched folder."""
    base = os.path.join(data_root(), "sf0.001")
    msgs = Tables(spark, base).sensor_messages
    cut = msgs.agg(F.expr("percentile_approx(unix_micros(kafka_ts), 0.5)")).first()[0]
    root = tempfile.mkdtemp(prefix="replay-", dir=spark.conf.get("spark.checkpoint.dir"))
    first = msgs.filter(F.expr(f"unix_micros(kafka_ts) <= {cut}"))
    second = msgs.filter(F.expr(f"unix_micros(kafka_ts) > {cut}"))
    return base, root, first, second, msgs


def _drop(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_sensor_job_equals_batch_across_restart(spark, replay):
    base, root, first, second, msgs = replay
    inbox = os.path.join(root, "sensor_inbox")
    out = sensor_job.Outputs(os.path.join(root, "sensor_out"))
    ckpt = os.path.join(root, "sensor_ckpt")
    t = Tables(spark, base)
    settings = sensor_job.StreamSettings(window="1 day", trigger=None)
    os.makedirs(inbox)
    for name, part in (("a", first), ("b", second)):
        _drop(part, inbox, name)
        records = record_file_stream(spark, inbox + "/*")
        sensor_job.run_until_drained(sensor_job.start(spark, records, t.rooms, out, ckpt, settings))
    streamed = sensor_job.final_readings(spark, out).select(*windows.READING_COLUMNS)
    batch = windows.flagged_readings(ingest.enrich_rooms(ingest.decode_events(msgs), t.rooms), "1 day")
    assert_same_rows(streamed.collect(), batch.collect(), streamed.columns)

    state = room_state.state_rows(sensor_job.current_state(spark, out))
    want = room_state.state_rows(room_state.merge_state(None, room_state.state_candidates(batch)))
    assert_same_rows(state.collect(), want.collect(), state.columns)

    assert sensor_job.quarantined(spark, out).count() == ingest.message_quarantine(msgs).count()
    added = sensor_job.alerts_table(spark, out, None)
    assert added.count() == added.select("alert_id").distinct().count()
    assert added.count() >= batch.filter("anomaly_flag").count() - t.alerts.count()


def test_node_lapses_stream_equals_batch(spark, replay):
    base, root, first, second, msgs = replay
    inbox = os.path.join(root, "beats_inbox")
    table = os.path.join(root, "lapses")
    os.makedirs(inbox)
    timeout = dt.timedelta(minutes=10)
    for name, part in (("a", second), ("b", first)):          # the older half arrives last
        _drop(part, inbox, name)
        q = node_offline.start(record_file_stream(spark, inbox + "/*"), table, os.path.join(root, "beats_ckpt"),
                               timeout)
        q.awaitTermination()
    streamed = node_offline.current_lapses(spark, table, timeout)
    batch = nodes.heartbeat_lapses(nodes.heartbeats(ingest.decode_events(msgs)), timeout)
    assert_same_rows(streamed.collect(), batch.collect(), streamed.columns)


def test_building_occupancy_stream_equals_batch(spark, replay):
    base, root, first, second, msgs = replay
    inbox = os.path.join(root, "occ_inbox")
    table = os.path.join(root, "occ")
    os.makedirs(inbox)
    rooms = Tables(spark, base).rooms
    for name, part in (("a", first), ("b", second)):
        _drop(part, inbox, name)
        q = occupancy.start(record_file_stream(spark, inbox + "/*"), rooms, table, os.path.join(root, "occ_ckpt"),
                            "1 hour")
        q.awaitTermination()
    streamed = occupancy.current(spark, table)
    batch = occupancy.building_occupancy(ingest.enrich_rooms(ingest.decode_events(msgs), rooms), "1 hour")
    assert_same_rows(streamed.collect(), batch.select(*streamed.columns).collect(), streamed.columns)


def test_room_state_map_view(spark):
    import datetime as dt
    rows = [("r1", "b", "pressure", 1013.254, 1013.0, 1013.5, 3, False, None,
             dt.datetime(2026, 1, 1, 0, 0, 0), dt.datetime(2026, 1, 1, 0, 0, 5)),
            ("r1", "b", "temperature", 31.0, 30.5, 31.5, 2, True, "TEMP_HIGH",
             dt.datetime(2026, 1, 1, 0, 0, 5), dt.datetime(2026, 1, 1, 0, 0, 10))]
    df = spark.createDataFrame(rows, "room_id string, building_id string, sensor_type string, avg_value double, "
                                     "min_value double, max_value double, sample_count long, anomaly_flag boolean, "
                                     "anomaly_type string, window_start timestamp, window_end timestamp")
    state = room_state.merge_state(None, room_state.state_candidates(df))
    view = room_state.state_map_view(state).first()
    assert view.fields["pressure_avg"] == "1013.25" and view.fields["temperature_anomaly_type"] == "TEMP_HIGH"
    assert view.fields["pressure_anomaly_flag"] == "False" and "pressure_anomaly_type" not in view.fields
    assert view.last_updated == dt.datetime(2026, 1, 1, 0, 0, 10)


def test_watermark_drops_late_events(spark):
    from campuspulse.schemas import MESSAGE_SCHEMA
    from campuspulse.streaming import watermarked
    root = tempfile.mkdtemp(prefix="watermark-", dir=spark.conf.get("spark.checkpoint.dir"))
    inbox, table = os.path.join(root, "inbox"), os.path.join(root, "readings")
    os.makedirs(inbox)
    t0 = dt.datetime(2026, 1, 5, 8, 0, 0)

    def record(offset, ts, value):
        ms = int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
        payload = ('{"sensor_id":"n1","building_id":"b1","room_id":"r1","sensor_type":"temperature",'
                   f'"value":{value},"timestamp_ms":{ms}}}')
        return ("sensor.raw", 0, offset, ts, None, payload)

    rooms = spark.createDataFrame([("r1", "b1", "lab")], "room_id string, building_id string, room_type string")
    batches = [[record(1, t0 + dt.timedelta(hours=1), 20.0), record(2, t0 + dt.timedelta(hours=2), 21.0)],
               [record(3, t0 + dt.timedelta(hours=1), 99.0), record(4, t0, 99.0)]]   # both later than the delay
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(inbox, f"drop{i}"))
        q = watermarked.start(record_file_stream(spark, inbox + "/*"), rooms, table, os.path.join(root, "ckpt"),
                              window="1 minute", delay="10 minutes")
        q.awaitTermination()
    out = spark.read.parquet(table).collect()
    assert [(r.window_start, r.sample_count, r.avg_value) for r in out] == [(t0 + dt.timedelta(hours=1), 1, 20.0)]


def test_watermarked_windows_include_those_still_open(spark, sf_small):
    from campuspulse.plans import ingest as ingest_plans
    from campuspulse.plans import streams
    newest = ingest_plans.flagged_readings(spark, sf_small).agg({"window_start": "max"}).first()[0]
    got = streams.watermarked_window_aggregate(spark, sf_small)
    assert got.agg({"window_start": "max"}).first()[0] == newest
    assert got.count() == got.select("window_start", "building_id", "room_id", "sensor_type").distinct().count()
