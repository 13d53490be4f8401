"""Sensor node connectivity: heartbeat lapses, offline nodes and health."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuspulse.functions.joins import broadcast_if_small


def heartbeats(events: DataFrame) -> DataFrame:
    """Node beats from accepted events: ``node_id`` = sensor id, ``ts`` = event time."""
    return events.filter(F.col("sensor_id").isNotNull()).select(F.col("sensor_id").alias("node_id"), "ts")


def heartbeat_lapses(beats: DataFrame, timeout: dt.timedelta) -> DataFrame:
    """Each gap longer than ``timeout`` between a node's consecutive beats.

    A busy node's beats would all land in one window partition, so the
    work is split by day: gaps inside a day come from a window over
    (node, day); gaps across days from each day's first and last beat,
    a table with one row per node and active day.
    """
    secs = timeout.total_seconds()
    # Repeated beats at one instant need no de-duplication: the gap between
    # them is zero, never above the timeout.
    distinct = beats.select("node_id", "ts", F.to_date("ts").alias("_day"))
    w_day = Window.partitionBy("node_id", "_day").orderBy("ts")
    within = distinct.select("node_id", F.col("ts").alias("last_seen"),
                             F.lead("ts").over(w_day).alias("back_at"))
    days = distinct.groupBy("node_id", "_day").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    w_node = Window.partitionBy("node_id").orderBy("_day")
    across = days.select("node_id", F.col("_last").alias("last_seen"),
                         F.lead("_first").over(w_node).alias("back_at"))
    gaps = within.unionByName(across).filter(F.col("back_at").isNotNull())
    return lapses(gaps.filter(
        (F.unix_micros("back_at") - F.unix_micros("last_seen")) > F.lit(int(round(secs * 1_000_000)))), timeout)


def lapses(gaps: DataFrame, timeout: dt.timedelta) -> DataFrame:
    """Gaps (``node_id``, ``last_seen``, ``back_at``) in the form of reported lapses."""
    return gaps.select(
        "node_id", "last_seen", (F.col("last_seen") + F.make_dt_interval(secs=F.lit(timeout.total_seconds()))).alias("offline_at"),
        "back_at", F.lit("heartbeat_timeout").alias("reason"))


def open_lapses(latest: DataFrame, node_status: DataFrame, as_of: dt.datetime, timeout: dt.timedelta) -> DataFrame:
    """Nodes silent for longer than ``timeout`` at ``as_of``, with no ``back_at`` yet.

    ``latest`` holds each node's latest beat by then (``node_id``, ``last_seen``); a
    stored heartbeat counts too, unless it lies after ``as_of``.
    """
    now = F.lit(as_of).cast("timestamp")
    stored = node_status.filter(F.col("last_heartbeat") <= now).select("node_id", F.col("last_heartbeat").alias("last_seen"))
    last = latest.select("node_id", "last_seen").union(stored).groupBy("node_id").agg(F.max("last_seen").alias("last_seen"))
    silent = F.unix_micros(now) - F.unix_micros("last_seen") > F.lit(int(round(timeout.total_seconds() * 1_000_000)))
    return lapses(last.filter(silent).withColumn("back_at", F.lit(None).cast("timestamp")), timeout)


def heartbeat_lapses_until(events: DataFrame, node_status: DataFrame, as_of: dt.datetime, timeout: dt.timedelta) -> DataFrame:
    """Every lapse up to ``as_of``, those still open included."""
    beats = heartbeats(events).filter(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    latest = beats.groupBy("node_id").agg(F.max("ts").alias("last_seen"))
    return heartbeat_lapses(beats, timeout).union(open_lapses(latest, node_status, as_of, timeout))


def offline_nodes(events: DataFrame, node_status: DataFrame, as_of: dt.datetime,
                  timeout: dt.timedelta) -> DataFrame:
    """Nodes whose newest beat at or before ``as_of`` is older than ``timeout``, or that never beat."""
    now = F.lit(as_of).cast("timestamp")
    beats = events.filter(F.col("sensor_id").isNotNull())
    after = F.col("ts") > now
    seen = beats.groupBy(F.col("sensor_id").alias("node_id")).agg(
        F.max(F.when(~after, F.col("ts"))).alias("_event_last"),
        # room of the newest beat at or before as_of (else of the newest beat), ties by smaller room
        F.min_by("room_id", F.struct(after, -F.unix_micros("ts"), F.col("room_id"))).alias("_event_room"))
    status = node_status.select(
        "node_id", F.col("room_id").alias("_status_room"),
        F.when(F.col("last_heartbeat") <= now, F.col("last_heartbeat")).alias("_status_last"))
    joined = status.join(seen, on="node_id", how="full_outer")
    last = F.greatest("_status_last", "_event_last")
    secs = timeout.total_seconds()
    out = joined.select(
        "node_id", F.coalesce("_status_room", "_event_room").alias("room_id"), last.alias("last_seen"))
    out = out.filter(F.col("last_seen").isNull() | (
        (F.unix_micros(now) - F.unix_micros("last_seen")) > F.lit(int(round(secs * 1_000_000)))))
    return out.select(
        "node_id", "room_id", "last_seen",
        (F.col("last_seen") + F.make_dt_interval(secs=F.lit(secs))).alias("offline_at"),
        F.when(F.col("last_seen").isNull(), "never_seen").otherwise("heartbeat_timeout").alias("reason"))


def node_health(node_status: DataFrame, rooms: DataFrame, as_of: dt.datetime,
                timeout: dt.timedelta) -> DataFrame:
    """Per node: building, staleness, contradictory online flag and signal band."""
    lookup = broadcast_if_small(rooms.select("room_id", "building_id"))
    joined = node_status.join(lookup, on="room_id", how="left")
    cutoff = F.lit(as_of - timeout).cast("timestamp")
    stale = F.col("last_heartbeat").isNull() | (F.col("last_heartbeat") < cutoff)
    sig = F.col("signal_strength")
    band = F.when(sig >= -60, "strong").when(sig >= -75, "fair").when(sig < -75, "weak")
    return joined.select(
        "node_id", "room_id", "building_id", "last_heartbeat", "is_online", stale.alias("stale"),
        (F.coalesce(F.col("is_online"), F.lit(False)) & stale).alias("contradictory"),
        band.alias("signal_band"))


def distinct_active_nodes_approx(enriched: DataFrame) -> DataFrame:
    """Events and distinct nodes and rooms per building and day.

    The counts are exact: distinct (building, day, node) keys are few next
    to the events, so the two-level distinct aggregation (partial
    aggregation first, then a small shuffle) costs little, and a sketch's
    collisions on small groups (one collision is a 6% error at 16 rooms)
    are avoided.  The result meets any error bound a sketch would.
    """
    ev = enriched.filter(F.col("sensor_id").isNotNull() & F.col("building_id").isNotNull())
    return ev.groupBy("building_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("sensor_id").alias("nodes_approx"),
        F.count_distinct("room_id").alias("rooms_approx"))
