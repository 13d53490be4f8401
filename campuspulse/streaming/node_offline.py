"""Heartbeat lapses as a stream.

Per node the state holds its heartbeat *sessions*: maximal runs of beats no more
than ``timeout`` apart, as pairs of first and last beat, in a map keyed by the
UTC day they begin on.  A batch reads and writes the days its beats fall on and
their neighbours only, so late beats in any order are handled exactly and the
cost of a batch does not grow with a node's history.

Lapses are the gaps between consecutive sessions.  A batch puts out those that it
changed: a row with ``back_at_us`` for a lapse that is new or ends elsewhere, one
without it for a lapse that a late beat has closed, and one with the node's
latest beat.  The newest row of each key gives the lapses there are.
"""

from __future__ import annotations

import datetime as dt
import os
from bisect import bisect_left
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from campuspulse.operators import ingest, nodes
from campuspulse.sources.stored import exists
from campuspulse.streaming import changelog

#: ``last_seen_us`` is null in the row that tells a node's latest beat.
CHANGE_SCHEMA = "node_id string, last_seen_us long, back_at_us long, latest_us long"
CHANGE_KEYS = ("node_id", "last_seen_us")
DAY_US = 86_400_000_000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

Session = tuple[int, int]


def merge_sessions(sessions: list[Session], beats: list[int], timeout_us: int) -> list[Session]:
    """Sessions after some beats (epoch microseconds), in order, with inner gaps of ``timeout_us`` at most."""
    merged: list[list[int]] = []
    for first, last in sorted([*sessions, *((b, b) for b in set(beats))]):
        if merged and first - merged[-1][1] <= timeout_us:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return [(first, last) for first, last in merged]


def changed_lapses(days: list[int], sessions_of: Callable[[int], list[Session]], beats: list[int],
                   timeout_us: int) -> tuple[dict[int, list[Session]], dict[int, int | None]]:
    """Sessions of the days that the beats change, and the changed lapses as last beat -> next beat (None: closed).

    ``days`` are the days with sessions, in order; a day without any left gets an empty list.
    """
    old: dict[int, list[Session]] = {}
    for day in {b // DAY_US for b in beats}:
        at = bisect_left(days, day)
        # The day itself, and the nearest sessions before and after it.  A session may run on over many days.
        for near in {*days[max(0, at - 1):at + 2]}:
            old.setdefault(near, sessions_of(near))
    # Beats between two days that were read belong to the same stretch; days in between that were not read part stretches.
    stretches: list[list[int]] = []
    for day in sorted(old):
        if stretches and days[bisect_left(days, day) - 1] == stretches[-1][-1]:
            stretches[-1].append(day)
        else:
            stretches.append([day])
    new: dict[int, list[Session]] = {day: [] for day in old}
    changes: dict[int, int | None] = {}
    left = sorted(set(beats))
    for k, stretch in enumerate(stretches or [[]]):
        upto = stretches[k + 1][0] * DAY_US if k + 1 < len(stretches) else None
        own = [b for b in left if upto is None or b < upto]
        left = left[len(own):]
        before = [s for day in stretch for s in old[day]]
        after = merge_sessions(before, own, timeout_us)
        for session in after:
            new.setdefault(session[0] // DAY_US, []).append(session)
        gaps_before, gaps_after = ({a[1]: b[0] for a, b in zip(x, x[1:])} for x in (before, after))
        changes |= {end: None for end in gaps_before if end not in gaps_after}
        changes |= {end: back for end, back in gaps_after.items() if gaps_before.get(end) != back}
    return {day: s for day, s in new.items() if s != old.get(day)}, changes


class LapseTracker(StatefulProcessor):
    """Keeps one node's sessions by day."""

    def __init__(self, timeout_us: int) -> None:
        self.timeout_us = timeout_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.sessions = handle.getMapState("sessions", "day long", "firsts array<long>, lasts array<long>")
        self.days = handle.getValueState("days", "days array<long>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        beats = [int(b) for batch in rows for b in batch["ts_us"].unique()]
        known = self.days.get() if self.days.exists() else None
        days = [int(d) for d in known[0]] if known else []

        def sessions_of(day: int) -> list[Session]:
            firsts, lasts = self.sessions.getValue((day,))
            return [(int(a), int(b)) for a, b in zip(firsts, lasts)]

        latest = max(beats)
        if days:
            latest = max(latest, sessions_of(days[-1])[-1][1])
        written, changes = changed_lapses(days, sessions_of, beats, self.timeout_us)
        for day, sessions in written.items():
            if sessions:
                self.sessions.updateValue((day,), ([a for a, _ in sessions], [b for _, b in sessions]))
            else:
                self.sessions.removeKey((day,))
        now = sorted({*days, *written} - {day for day, sessions in written.items() if not sessions})
        if now != days:
            self.days.update((now,))
        out = [(key[0], end, back, None) for end, back in changes.items()] + [(key[0], None, None, latest)]
        yield pd.DataFrame(out, columns=["node_id", "last_seen_us", "back_at_us", "latest_us"]).astype(
            {c: "Int64" for c in ("last_seen_us", "back_at_us", "latest_us")})

    def close(self) -> None:
        pass


def lapse_changes(records: DataFrame, timeout: dt.timedelta, as_of: dt.datetime | None = None) -> DataFrame:
    """Per micro-batch, the lapses that its beats (up to ``as_of``) changed, and the latest beat of their nodes."""
    beats = nodes.heartbeats(ingest.decode_events(records))
    if as_of is not None:
        beats = beats.filter(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    return beats.select("node_id", F.unix_micros("ts").alias("ts_us")).groupBy("node_id").transformWithStateInPandas(
        LapseTracker(int(round(timeout.total_seconds() * 1_000_000))), CHANGE_SCHEMA, "update", "none")


def start(records: DataFrame, table: str, checkpoint: str, timeout: dt.timedelta, trigger: str | None = None,
          as_of: dt.datetime | None = None, publish: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start the lapse stream writing its changes to the changelog at ``table``.

    ``publish`` is called with each batch's new and changed lapses and the batch id.
    """
    spark = records.sparkSession
    log = changelog.MergedLog(spark, table, CHANGE_KEYS)

    def process(changes: DataFrame, batch_id: int) -> None:
        log.write(changes, batch_id)
        if publish is not None and exists(spark, changelog.batch_path(table, batch_id)):
            publish(as_lapses(changelog.read_batch(spark, table, batch_id), timeout), batch_id)

    store = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # the one store that holds maps; a query keeps the setting it starts with
    try:
        writer = lapse_changes(records, timeout, as_of).writeStream.outputMode("update").option(
            "checkpointLocation", os.path.join(checkpoint, "node_lapses")).foreachBatch(process)
        return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()
    finally:
        spark.conf.set(STATE_STORE, store)


def as_lapses(changes: DataFrame, timeout: dt.timedelta) -> DataFrame:
    """Rows with both ends as lapses."""
    return nodes.lapses(changes.filter("back_at_us IS NOT NULL").select(
        "node_id", F.timestamp_micros("last_seen_us").alias("last_seen"), F.timestamp_micros("back_at_us").alias("back_at")), timeout)


def current_lapses(spark: SparkSession, table: str, timeout: dt.timedelta) -> DataFrame:
    """The lapses that have ended, as far as records have arrived."""
    return as_lapses(changelog.newest_rows(changelog.read_all(spark, table), CHANGE_KEYS), timeout)


def lapses_until(spark: SparkSession, table: str, node_status: DataFrame, timeout: dt.timedelta, as_of: dt.datetime) -> DataFrame:
    """All lapses up to ``as_of``, at which the stream has stopped, with those still open (``back_at`` is null)."""
    newest = changelog.newest_rows(changelog.read_all(spark, table), CHANGE_KEYS)
    latest = newest.filter("last_seen_us IS NULL").select("node_id", F.timestamp_micros("latest_us").alias("last_seen"))
    return as_lapses(newest, timeout).union(nodes.open_lapses(latest, node_status, as_of, timeout))
