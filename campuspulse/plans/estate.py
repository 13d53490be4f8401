"""Jobs that look at the whole estate: deliveries, incidents and the live overview.

``*_SQL`` constants state the same results in DuckDB SQL for testing.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuspulse.functions.joins import broadcast_if_small
from campuspulse.operators import alerts as alert_ops
from campuspulse.operators import ingest, nodes, routing, windows
from campuspulse.operators import readings as reading_ops
from campuspulse.plans.common import resolve_as_of
from campuspulse.plans.ingest import FLAGGED_READINGS_SQL
from campuspulse.plans.operations import DEFAULT_TIMEOUT
from campuspulse.session import run_dir
from campuspulse.sources.tables import Tables
from campuspulse.streaming import room_state
from campuspulse.streaming.relay import Relay

#: What windows, heartbeats and rooms need of an event.
EVENT_FIELDS = ("topic", "kpartition", "koffset", "sensor_id", "room_id", "building_id", "sensor_type", "raw_value", "ts")

ANOMALY_INCIDENTS_SQL = f"""
WITH flagged AS (SELECT * FROM ({FLAGGED_READINGS_SQL}) WHERE anomaly_flag),
marked AS (
  SELECT *, CASE WHEN window_start <= max(window_end) OVER (
      PARTITION BY room_id, sensor_type, anomaly_type ORDER BY window_start, window_end
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS begins FROM flagged),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY room_id, sensor_type, anomaly_type ORDER BY window_start, window_end
                              ROWS UNBOUNDED PRECEDING) AS incident FROM marked)
SELECT room_id, sensor_type, anomaly_type, min(window_start) AS started_at, max(window_end) AS ended_at,
       count(*) AS alerts, sum(sample_count)::BIGINT AS samples,
       CASE WHEN anomaly_type LIKE '%\\_LOW' ESCAPE '\\' THEN min(avg_value) ELSE max(avg_value) END AS worst_value
FROM numbered GROUP BY room_id, sensor_type, anomaly_type, incident
"""


def _joined(spans: DataFrame, keys: list[str], gap: dt.timedelta) -> DataFrame:
    """Merge spans of the same keys that begin at most ``gap`` after the latest end so far."""
    in_time = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    latest = F.max("ended_at").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    joins = F.unix_micros("started_at") <= F.unix_micros(latest) + int(gap.total_seconds() * 1_000_000)
    begins = F.when(joins, 0).otherwise(1)
    return spans.withColumn("_begins", begins).withColumn("_span", F.sum("_begins").over(in_time)).groupBy(*keys, "_span").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("alerts").alias("alerts"),
        F.sum("samples").alias("samples"), F.min("low").alias("low"), F.max("high").alias("high")).drop("_span")


def anomaly_incidents(spark: SparkSession, base: str, gap: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Flagged windows of a room, sensor type and anomaly type that follow within ``gap``, as one incident each.

    Windows are first joined within each day, so that a busy room's are not all
    in one task; what is left of a day is then joined across days.
    """
    t = Tables(spark, base)
    flagged = windows.flagged_readings(ingest.enrich_rooms(ingest.decode_events(t.sensor_messages), t.rooms)).filter("anomaly_flag")
    keys = ["room_id", "sensor_type", "anomaly_type"]
    spans = flagged.select(*keys, F.to_date("window_start").alias("_day"), F.col("window_start").alias("started_at"),
                           F.col("window_end").alias("ended_at"), F.lit(1).cast("long").alias("alerts"),
                           F.col("sample_count").alias("samples"), F.col("avg_value").alias("low"), F.col("avg_value").alias("high"))
    incidents = _joined(_joined(spans, [*keys, "_day"], gap), keys, gap)
    return incidents.select(*keys, "started_at", "ended_at", "alerts", "samples",
                            F.when(F.endswith("anomaly_type", F.lit("_LOW")), F.col("low")).otherwise(F.col("high")).alias("worst_value"))


def route_updates(spark: SparkSession, base: str, timeout: dt.timedelta = DEFAULT_TIMEOUT, relay_folder: str | None = None) -> DataFrame:
    """Deliver room updates to subscribers, alerts to everyone and offline notices to admins.

    Every delivery is published to its recipient, and whoever is new among a room's
    subscribers is sent the room's state; give the same ``relay_folder`` again to go
    on from an earlier run.  The records are decoded once, into a table of events.
    """
    t, written = Tables(spark, base), run_dir(spark, "deliveries")
    decoded = ingest.decode_events(t.sensor_messages).select(*EVENT_FIELDS)
    decoded.write.parquet(f"{written}/events")
    events = spark.read.schema(decoded.schema).parquet(f"{written}/events")
    readings = windows.flagged_readings(ingest.enrich_rooms(events, t.rooms)).persist(StorageLevel.MEMORY_AND_DISK)
    routing.route_updates(t.subscriptions, t.rooms, alert_ops.room_update_events(readings), alert_ops.alert_events(readings),
                          nodes.heartbeat_lapses(nodes.heartbeats(events), timeout)).write.parquet(f"{written}/deliveries")
    deliveries = spark.read.parquet(f"{written}/deliveries")
    relay = Relay(spark, relay_folder or f"{written}/relay")
    state = room_state.state_rows(room_state.merge_state(None, room_state.state_candidates(readings)))
    relay.deliver(deliveries, t.subscriptions, state, relay.events.next_batch())
    readings.unpersist()
    return deliveries


def _finite(column: str) -> Column:
    return F.coalesce(~F.isnan(column) & (F.abs(column) != float("inf")), F.lit(False))


def estate_overview(spark: SparkSession, base: str, as_of: dt.datetime | str | None = None,
                    timeout: dt.timedelta = DEFAULT_TIMEOUT) -> DataFrame:
    """People, fill, energy, open alerts and offline nodes of every building at ``as_of`` (default: the newest reading).

    Each fact table is summed per room before it meets the rooms.
    """
    t = Tables(spark, base)
    now = F.lit(resolve_as_of(t.sensor_readings, "ts", as_of)).cast("timestamp")
    readings = t.sensor_readings.filter(F.col("ts") <= now)
    people = reading_ops.latest_occupancy(readings).filter(_finite("occupancy_count")).select("room_id", F.col("occupancy_count").alias("people"))
    today = readings.filter((F.col("sensor_type") == "energy") & (F.to_date("ts") == F.to_date(now)))
    energy = reading_ops.compact_changelog(today).filter(_finite("avg_value")).groupBy("room_id").agg(F.sum("avg_value").alias("energy"))
    open_alerts = t.alerts.filter(~F.col("resolved") & (F.col("triggered_at") <= now)).groupBy("room_id").agg(
        F.count("*").alias("open"), F.count_if(F.col("severity") == "CRITICAL").alias("critical"))
    late = F.col("last_heartbeat").isNull() | (
        F.unix_micros("last_heartbeat") < F.unix_micros(now) - int(timeout.total_seconds() * 1_000_000))
    beats = t.node_status.groupBy("room_id").agg(F.count("*").alias("nodes"), F.count_if(late).alias("offline"))
    rooms = t.rooms.select("room_id", "building_id", "capacity")
    for facts in (people, energy, open_alerts, beats):
        rooms = rooms.join(facts, "room_id", "left")

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("long")

    seats = F.sum(F.when(F.col("people").isNotNull(), F.col("capacity")))
    sums = rooms.groupBy("building_id").agg(
        F.count("*").alias("rooms"), total("capacity").alias("capacity"), F.count("people").alias("rooms_reporting"),
        F.sum("people").alias("people"), F.when(seats != 0, F.sum("people") / seats).alias("fill"), F.sum("energy").alias("energy_today"),
        total("open").alias("open_alerts"), total("critical").alias("critical_alerts"), total("nodes").alias("nodes"),
        total("offline").alias("nodes_offline"))
    counts = ["rooms", "capacity", "rooms_reporting", "open_alerts", "critical_alerts", "nodes", "nodes_offline"]
    return t.buildings.select("building_id", "name").join(broadcast_if_small(sums), "building_id", "left").fillna(0, counts).select(
        "building_id", "name", "rooms", "capacity", "rooms_reporting", "people", "fill", "energy_today", "open_alerts",
        "critical_alerts", "nodes", "nodes_offline")
