"""Heartbeat lapses of a stream: only changes are put out, and they add up to the batch result."""

import datetime as dt
import random

from campuspulse.operators import ingest, nodes
from campuspulse.schemas import MESSAGE_SCHEMA
from campuspulse.sources.streams import record_file_stream
from campuspulse.streaming import changelog, node_offline
from tests.oracle import assert_same_rows

MINUTE = 60_000_000
START = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def lapses_of(beats, timeout):
    beats = sorted(set(beats))
    return {a: b for a, b in zip(beats, beats[1:]) if b - a > timeout}


def test_changes_add_up_whatever_the_order_of_arrival():
    for seed in range(60):
        rng = random.Random(seed)
        # Minutes over twelve days, dense on some of them, with sessions that run over midnight.
        beats = [rng.choice([rng.randrange(12 * 1440), 3 * 1440 + rng.randrange(-40, 40), 7 * 1440 + rng.randrange(2000)]) * MINUTE
                 for _ in range(rng.choice([5, 60, 600]))]
        state, lapses, seen = {}, {}, []
        while beats:
            batch, beats = beats[:7], beats[7:]
            read = []

            def sessions_of(day):
                read.append(day)
                return list(state[day])

            written, changes = node_offline.changed_lapses(sorted(state), sessions_of, batch, 10 * MINUTE)
            state = {day: s for day, s in {**state, **written}.items() if s}
            lapses |= changes
            seen += batch
            assert {a: b for a, b in lapses.items() if b is not None} == lapses_of(seen, 10 * MINUTE), seed
            assert len(read) <= 3 * len({b // node_offline.DAY_US for b in batch})


def records(spark, beats, folder, offset):
    """Made-up records of temperature readings at the given minutes."""
    rows = []
    for k, (node, minute) in enumerate(beats):
        at = START + dt.timedelta(minutes=minute)
        payload = (f'{{"sensor_id":"{node}","room_id":"r","sensor_type":"temperature","value":20.5,'
                   f'"timestamp_ms":{int(at.timestamp() * 1000)}}}')
        rows.append(("sensor.raw", 0, offset + k, at, None, payload))
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    df.coalesce(1).write.parquet(folder)
    return df


def test_stream_with_open_lapses_equals_batch_after_restarts(spark, tmp_path):
    timeout, as_of = dt.timedelta(minutes=10), START + dt.timedelta(minutes=3000)
    drops = [[("a", 5), ("a", 2000), ("b", 100)], [("a", 12), ("a", 1000), ("c", 2995)], [("a", 1005), ("b", 3500), ("a", 1010)], [("c", 2990)]]
    status = spark.createDataFrame([("b", START + dt.timedelta(minutes=2000)), ("c", None), ("d", START), ("e", START + dt.timedelta(days=9))],
                                   "node_id string, last_heartbeat timestamp")
    everything, table, size = None, f"{tmp_path}/lapses", []
    for k, beats in enumerate(drops):
        new = records(spark, beats, f"{tmp_path}/inbox/{k}", 100 * k)
        everything = new if everything is None else everything.union(new)
        node_offline.start(record_file_stream(spark, f"{tmp_path}/inbox/*"), table, f"{tmp_path}/checkpoint", timeout, as_of=as_of).awaitTermination()
        size.append(changelog.read_batch(spark, table, k).count())
    got = node_offline.lapses_until(spark, table, status, timeout, as_of)
    want = nodes.heartbeat_lapses_until(ingest.decode_events(everything), status, as_of, timeout)
    assert_same_rows(got.collect(), want.collect(), got.columns)
    assert {(r.node_id, r.back_at is None) for r in want.collect()} == {("a", False), ("a", True), ("b", True), ("d", True)}
    assert size[-1] == 1  # a beat that changes no lapse adds the node's latest beat only


def test_merged_logs_read_the_same_from_few_folders(spark, tmp_path):
    table, expected = f"{tmp_path}/log", {}
    log = changelog.MergedLog(spark, table, ["k"], fan=3)
    for batch in range(13):
        if batch == 6:  # a new run: folders of the one before stay, and are still read once
            log = changelog.MergedLog(spark, table, ["k"], fan=3)
        rows = [(k if k else None, batch) for k in range(batch % 4 + 1)]
        expected |= dict(rows)
        for _ in range(2 if batch in (2, 7) else 1):  # a batch that is repeated counts once
            log.write(spark.createDataFrame(rows, "k long, v long"), batch)
        got = changelog.newest_rows(changelog.read_all(spark, table), ["k"]).collect()
        assert {r.k: r.v for r in got} == expected and len(got) == len(expected)
    assert len(changelog.pieces(spark, table)) <= 5
    assert len(changelog.batch_ids(spark, table)) <= 10

    # A merge that was cut short has no success mark and does not count.
    spark.range(5).write.parquet(f"{table}/_merged/9-0-12-cut")
    import os
    os.remove(f"{table}/_merged/9-0-12-cut/_SUCCESS")
    assert {r.k: r.v for r in changelog.newest_rows(changelog.read_all(spark, table), ["k"]).collect()} == expected
