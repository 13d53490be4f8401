"""Alerts: notifications from flagged readings, the alerts table and its queries.

Updates never happen in place: a change produces a new snapshot of the
table, written next to the old one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuspulse.functions.ids import ts_key, uuid_from_key
from campuspulse.functions.joins import broadcast_if_small

ALERT_COLUMNS = (
    "alert_id", "room_id", "severity", "anomaly_type", "message", "triggered_at", "resolved",
    "resolved_at", "resolution_note", "resolved_by", "notes", "created_at", "updated_at",
)

#: The largest page a listing returns.
MAX_LIMIT = 200


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp")


def _minutes_between(start, end) -> F.Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("MINUTE", start, end)


def alert_events(readings: DataFrame) -> DataFrame:
    """One CRITICAL alert per flagged windowed reading.

    The id hashes the window and its key, so a replayed batch yields the
    same id and the alerts merge stays idempotent.
    """
    flagged = readings.filter(F.coalesce(F.col("anomaly_flag"), F.lit(False)))
    return flagged.select(
        uuid_from_key(ts_key("window_start"), F.col("room_id"), F.col("building_id"), F.col("sensor_type"),
                      F.col("anomaly_type")).alias("alert_id"),
        "room_id", "building_id", "sensor_type", "anomaly_type",
        F.lit("CRITICAL").alias("severity"),
        F.format_string("Anomaly detected for %s in %s", "sensor_type", "room_id").alias("message"),
        F.col("window_end").alias("triggered_at"),
    )


def room_update_events(readings: DataFrame) -> DataFrame:
    """One room-update notification per windowed reading, nulls kept in the JSON."""
    fields = ["room_id", "building_id", "sensor_type", "avg_value", "min_value", "max_value",
              "sample_count", "anomaly_flag", "anomaly_type", "window_start", "window_end"]
    payload = F.to_json(F.struct(*fields), {"ignoreNullFields": "false",
                                            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return readings.select(*fields, payload.alias("payload"))


def as_alert_rows(events: DataFrame) -> DataFrame:
    """Alert events as new, unresolved rows of the alerts table (one per id)."""
    return events.select(
        "alert_id", "room_id", F.lit("CRITICAL").alias("severity"), "anomaly_type", "message",
        "triggered_at", F.lit(False).alias("resolved"), F.lit(None).cast("timestamp").alias("resolved_at"),
        F.lit(None).cast("string").alias("resolution_note"), F.lit(None).cast("string").alias("resolved_by"),
        F.lit(None).cast("string").alias("notes"), F.col("triggered_at").alias("created_at"),
        F.col("triggered_at").alias("updated_at")).dropDuplicates(["alert_id"])


def stored_ids(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """The ids of ``events`` already present in ``alerts``.

    The (small) event ids are broadcast and the stored ids only scanned
    against them, so the alerts table is never shuffled.
    """
    wanted = broadcast_if_small(events.select("alert_id").distinct())
    return alerts.select("alert_id").join(wanted, on="alert_id", how="left_semi").distinct()


def merge_new_alerts(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """The alerts table plus events whose id is not stored yet; stored rows never change."""
    new = as_alert_rows(events).join(stored_ids(alerts, events), on="alert_id", how="left_anti")
    return alerts.select(*ALERT_COLUMNS).unionByName(new)


def active_alerts(alerts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Unresolved alerts (resolved exactly false), newest first, with their age in minutes."""
    return alerts.filter(F.col("resolved") == F.lit(False)).select(
        "alert_id", "room_id", "severity", "anomaly_type", "message", "triggered_at",
        _minutes_between(F.col("triggered_at"), _ts(as_of)).alias("age_minutes"),
    ).orderBy(F.col("triggered_at").desc_nulls_first(), "alert_id")


def alert_by_id(alerts: DataFrame, requests: DataFrame) -> DataFrame:
    """Alerts matching requested ids (trimmed and lower-cased), one row per request."""
    wanted = broadcast_if_small(requests.select(
        "requested_id", F.lower(F.regexp_replace("requested_id", r"(?U)^\s+|\s+$", "")).alias("_id")))
    joined = alerts.join(wanted, alerts["alert_id"] == wanted["_id"], "inner")
    return joined.select("requested_id", *ALERT_COLUMNS)


def list_alerts(alerts: DataFrame, severity: str | None = None, limit: int = 50) -> DataFrame:
    """Newest alerts, optionally of one severity (case-insensitive), ranked."""
    n = max(0, min(int(limit), MAX_LIMIT))
    if severity is not None:
        alerts = alerts.filter(F.col("severity") == severity.upper())
    order = [F.col("triggered_at").desc_nulls_first(), F.col("alert_id").asc()]
    # Top-k runs per partition before a merge; only the <= 200 kept rows
    # reach the unpartitioned ranking window.
    top = alerts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "alert_id", "room_id", "severity", "anomaly_type", "message", "triggered_at", "resolved", "resolved_at")


def resolve_alerts(alerts: DataFrame, requests: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Apply resolve requests ``(seq, alert_id, note)`` in ``seq`` order.

    Returns the whole table after the batch (with ``outcome``) and the
    missed requests.  A request hits when its alert exists and is
    unresolved; later requests for the same alert are misses.
    """
    first = requests.groupBy("alert_id").agg(
        F.min_by(F.struct("seq", "note"), F.col("seq")).alias("_req"))
    joined = alerts.join(broadcast_if_small(first), on="alert_id", how="left")
    hit = F.col("_req").isNotNull() & (F.col("resolved") == F.lit(False))
    now = _ts(as_of)
    table = joined.select(
        "alert_id", "room_id", "severity", "anomaly_type", "message", "triggered_at",
        F.when(hit, F.lit(True)).otherwise(F.col("resolved")).alias("resolved"),
        F.when(hit, now).otherwise(F.col("resolved_at")).alias("resolved_at"),
        F.when(hit, F.col("_req.note")).otherwise(F.col("resolution_note")).alias("resolution_note"),
        "resolved_by", "notes", "created_at",
        F.when(hit, now).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(hit, F.lit("resolved")).alias("outcome"),
    )
    hits = table.filter(F.col("outcome") == "resolved").select(
        "alert_id", F.lit(True).alias("_hit"))
    first_seq = first.select("alert_id", F.col("_req.seq").alias("seq"), F.lit(True).alias("_first"))
    misses = (requests.join(first_seq, on=["alert_id", "seq"], how="left")
              .join(hits, on="alert_id", how="left")
              .filter(~(F.coalesce("_first", F.lit(False)) & F.coalesce("_hit", F.lit(False))))
              .select("seq", "alert_id", "note"))
    return table, misses


def alert_backlog_by_building(alerts: DataFrame, rooms: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Open alerts per building and severity with the oldest one's age."""
    now = _ts(as_of)
    open_alerts = alerts.filter((F.col("resolved") == F.lit(False)) & (F.col("triggered_at") <= now))
    lookup = broadcast_if_small(rooms.select("room_id", "building_id"))
    joined = open_alerts.join(lookup, on="room_id", how="left")
    return joined.groupBy("building_id", "severity").agg(
        F.count(F.lit(1)).alias("open_alerts"),
        F.count_distinct("room_id").alias("rooms_affected"),
        F.min("triggered_at").alias("oldest_open"),
    ).withColumn("max_age_minutes", _minutes_between(F.col("oldest_open"), now))


def sensor_offline_alerts(lapses: DataFrame, node_status: DataFrame) -> DataFrame:
    """SENSOR_OFFLINE alert rows for heartbeat lapses of nodes with a known room."""
    rooms = broadcast_if_small(node_status.select("node_id", "room_id").filter(F.col("room_id").isNotNull()))
    joined = lapses.join(rooms, on="node_id", how="inner")
    return joined.select(
        uuid_from_key(F.col("node_id"), ts_key("last_seen")).alias("alert_id"),
        "node_id", "room_id", F.lit("WARNING").alias("severity"),
        F.lit("SENSOR_OFFLINE").alias("anomaly_type"),
        F.format_string("Node %s offline in %s", "node_id", "room_id").alias("message"),
        F.col("offline_at").alias("triggered_at"), F.lit(True).alias("resolved"),
        F.col("back_at").alias("resolved_at"))


def alert_resolution_times(alerts: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per building and severity: resolved alerts and minutes from trigger to resolution.

    Only alerts resolved with both times set and resolution not before the
    trigger count; the median and 90th percentile are exact.
    """
    from campuspulse.functions.stats import exact_quantiles
    lookup = broadcast_if_small(rooms.select("room_id", "building_id"))
    done = alerts.filter((F.col("resolved") == F.lit(True)) & F.col("triggered_at").isNotNull()
                         & F.col("resolved_at").isNotNull() & (F.col("resolved_at") >= F.col("triggered_at")))
    mins = done.join(lookup, on="room_id", how="left").select(
        "building_id", "severity",
        ((F.unix_micros("resolved_at") - F.unix_micros("triggered_at")) / 60_000_000.0).alias("minutes"))
    counts = mins.groupBy("building_id", "severity").agg(
        F.count(F.lit(1)).alias("resolved_alerts"), F.avg("minutes").alias("mean_minutes"),
        F.max("minutes").alias("max_minutes"))
    q = exact_quantiles(mins, ["building_id", "severity"], "minutes", {"median_minutes": 0.5, "p90_minutes": 0.9})
    keys = F.col("c.building_id").eqNullSafe(F.col("q.building_id")) & (F.col("c.severity") == F.col("q.severity"))
    return counts.alias("c").join(q.alias("q"), keys, how="left").select(
        "c.building_id", "c.severity", "resolved_alerts", "mean_minutes", "median_minutes", "p90_minutes",
        "max_minutes")
