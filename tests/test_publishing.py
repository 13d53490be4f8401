"""Messages in numbered channels: each client gets each one once, also after a stop."""

import os

from pyspark.sql import functions as F

from campuspulse.operators import alerts, ingest, nodes, windows
from campuspulse.plans import streams
from campuspulse.sources.streams import record_file_stream
from campuspulse.sources.tables import Tables
from campuspulse.streaming import changelog, publish, sensor_job
from tests.oracle import assert_same_rows


def messages(spark, rows):
    """Made-up messages of one channel, as (id, text)."""
    df = spark.createDataFrame(rows, "message_id string, payload string")
    return df.select(*(F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in publish.MESSAGE_COLUMNS)).withColumn(
        "channel", F.lit("room-updates")).withColumn("event_time", F.current_timestamp()).withColumn("sample_count", F.lit(1).cast("long"))


def test_a_client_gets_each_message_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(publish, "MESSAGES_PER_FILE", 3)
    folder, inbox = f"{tmp_path}/outbox", f"{tmp_path}/client"
    sent, positions = [], []
    for batch in range(5):
        rows = [(f"m{k}", f"{batch}-{k}") for k in range(batch * 3, batch * 3 + 7)]
        outbox = publish.Outbox(spark, folder)  # a restart before every batch
        assert outbox.append(messages(spark, rows), batch)
        assert not outbox.append(messages(spark, rows), batch)  # repeated after a failure
        sent += rows
        if batch % 2:
            positions.append(publish.hand_over(outbox, inbox))
        if batch == 1:  # a delivery that was cut short does not count
            spark.range(3).write.parquet(f"{inbox}/upto=999-cut")
            os.remove(f"{inbox}/upto=999-cut/_SUCCESS")
    assert not outbox.append(messages(spark, []), 9)
    positions.append(publish.hand_over(outbox, inbox))
    assert publish.hand_over(outbox, inbox) == positions[-1] and positions == sorted(set(positions))
    got = publish.received(spark, inbox).collect()
    assert sorted((r.message_id, r.payload) for r in got) == sorted(sent)
    assert len({r.position for r in got}) == len(got)
    by_position = [r.payload.split("-")[0] for r in sorted(got, key=lambda r: r.position)]
    assert by_position == sorted(by_position)
    assert {r.message_id: r.payload for r in publish.latest(publish.received(spark, inbox)).collect()} == dict(sent)


def test_clients_of_an_empty_outbox(spark, tmp_path):
    outbox = publish.Outbox(spark, f"{tmp_path}/outbox")
    assert publish.hand_over(outbox, f"{tmp_path}/client") == 0
    assert outbox.messages().count() == publish.received(spark, f"{tmp_path}/client").count() == 0


def test_everything_published_is_the_final_state(spark, sf_small):
    got = streams.notification_outbox(spark, sf_small)
    t = Tables(spark, sf_small)
    events = ingest.decode_events(t.sensor_messages)
    readings = windows.flagged_readings(ingest.enrich_rooms(events, t.rooms))
    want = publish.room_updates(readings).union(publish.alert_messages(alerts.alert_events(readings))).union(
        publish.offline_notices(nodes.heartbeat_lapses(nodes.heartbeats(events), streams.DEFAULT_TIMEOUT)))
    columns = [c for c in publish.MESSAGE_COLUMNS if c != "payload"]
    assert_same_rows(got.select(*columns).collect(), want.select(*columns).collect(), columns)
    assert got.groupBy("channel", "position").count().filter("count > 1").count() == 0
    assert got.filter(F.json_object_keys("payload").isNull()).count() == 0


def test_a_changed_window_is_published_again(spark, sf_small, tmp_path):
    t, out = Tables(spark, sf_small), sensor_job.Outputs(f"{tmp_path}/tables")
    halves = t.sensor_messages.randomSplit([0.5, 0.5], 3)
    for k, half in enumerate(halves):
        half.coalesce(1).write.parquet(f"{tmp_path}/inbox/{k}")
        sensor_job.run_until_drained(sensor_job.start(
            spark, record_file_stream(spark, f"{tmp_path}/inbox/*"), t.rooms, out, f"{tmp_path}/checkpoint",
            sensor_job.StreamSettings(window="1 day", trigger=None)))
    published = publish.Outbox(spark, out.outbox).messages().filter("channel = 'room-updates'")
    final = publish.latest(published)
    readings = sensor_job.final_readings(spark, out)
    assert published.count() > final.count() == readings.count()
    assert final.agg(F.sum("sample_count")).first() == readings.agg(F.sum("sample_count")).first()
    assert len(changelog.pieces(spark, out.readings)) == 2
