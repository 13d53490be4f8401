"""Jobs over the operational tables: directories, alerts, predictions and
sensor nodes.  ``*_SQL`` constants are DuckDB oracles for the default
parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.functions.ids import uuid_sql
from campuspulse.operators import alerts as alert_ops
from campuspulse.operators import catalog as catalog_ops
from campuspulse.operators import nodes as node_ops
from campuspulse.operators import predictions as prediction_ops
from campuspulse.operators import windows
from campuspulse.plans.common import resolve_as_of
from campuspulse.plans.ingest import ACCEPTED_EVENTS_CTE, FLAGGED_READINGS_SQL, accepted_events, enriched_events
from campuspulse.session import run_dir
from campuspulse.sources.tables import Tables

#: Heartbeat timeout the connectivity reports use by default.
DEFAULT_TIMEOUT = dt.timedelta(minutes=10)

ALERTS_AS_OF_SQL = "(SELECT max(triggered_at) FROM alerts)"
PREDICTIONS_AS_OF_SQL = "(SELECT max(ts) FROM ml_predictions)"
MESSAGES_AS_OF_SQL = "(SELECT max(kafka_ts) FROM sensor_messages)"
NODES_AS_OF_SQL = "(SELECT max(last_heartbeat) FROM node_status)"

BUILDING_DIRECTORY_SQL = "SELECT building_id, name, floors, address FROM buildings ORDER BY name, building_id"

ROOM_DIRECTORY_SQL = """
SELECT room_id, name, building_id, floor, capacity, room_type FROM rooms
ORDER BY building_id, floor, name, room_id
"""

ACTIVE_ALERTS_SQL = f"""
SELECT alert_id, room_id, severity, anomaly_type, message, triggered_at,
       trunc((epoch_us({ALERTS_AS_OF_SQL}) - epoch_us(triggered_at)) / 60000000.0)::BIGINT AS age_minutes
FROM alerts WHERE resolved = false
ORDER BY triggered_at DESC NULLS FIRST, alert_id
"""

LIST_ALERTS_SQL = """
SELECT row_number() OVER (ORDER BY triggered_at DESC NULLS FIRST, alert_id)::INTEGER AS rank,
       alert_id, room_id, severity, anomaly_type, message, triggered_at, resolved, resolved_at
FROM alerts ORDER BY triggered_at DESC NULLS FIRST, alert_id LIMIT 50
"""

ALERT_BACKLOG_BY_BUILDING_SQL = f"""
SELECT r.building_id, a.severity, count(*) AS open_alerts, count(DISTINCT a.room_id) AS rooms_affected,
       min(a.triggered_at) AS oldest_open,
       trunc((epoch_us({ALERTS_AS_OF_SQL}) - epoch_us(min(a.triggered_at))) / 60000000.0)::BIGINT AS max_age_minutes
FROM alerts a LEFT JOIN rooms r ON a.room_id = r.room_id
WHERE a.resolved = false AND a.triggered_at <= {ALERTS_AS_OF_SQL}
GROUP BY ALL
"""

_FLAGGED_CTE = "flagged AS (" + FLAGGED_READINGS_SQL + ")"

ALERT_EVENTS_SQL = "WITH " + _FLAGGED_CTE + f"""
SELECT {uuid_sql("epoch_us(window_start)", "room_id", "building_id", "sensor_type", "anomaly_type")} AS alert_id,
       room_id, building_id, sensor_type, anomaly_type, 'CRITICAL' AS severity,
       'Anomaly detected for ' || sensor_type || ' in ' || room_id AS message, window_end AS triggered_at
FROM flagged WHERE anomaly_flag
"""

ALERT_STREAM_MERGE_SQL = "WITH " + _FLAGGED_CTE + f""",
events AS (
  SELECT DISTINCT {uuid_sql("epoch_us(window_start)", "room_id", "building_id", "sensor_type", "anomaly_type")} AS alert_id,
         room_id, anomaly_type, 'Anomaly detected for ' || sensor_type || ' in ' || room_id AS message,
         window_end AS triggered_at
  FROM flagged WHERE anomaly_flag
)
SELECT alert_id, room_id, severity, anomaly_type, message, triggered_at, resolved, resolved_at,
       resolution_note, resolved_by, notes, created_at, updated_at FROM alerts
UNION ALL
SELECT alert_id, room_id, 'CRITICAL', anomaly_type, message, triggered_at, false, NULL, NULL, NULL, NULL,
       triggered_at, triggered_at
FROM events WHERE alert_id NOT IN (SELECT alert_id FROM alerts)
"""

ROOM_PREDICTIONS_SQL = f"""
SELECT prediction_id, ts, room_id, prediction_type, predicted_value, confidence, model_version, valid_until,
       created_at
FROM ml_predictions WHERE valid_until >= {PREDICTIONS_AS_OF_SQL}
ORDER BY ts DESC, prediction_id
"""

LATEST_PREDICTION_SQL = f"""
SELECT room_id, prediction_type, prediction_id, ts, predicted_value, confidence, model_version, valid_until FROM (
  SELECT *, row_number() OVER (PARTITION BY room_id, prediction_type
                               ORDER BY ts DESC NULLS LAST, created_at DESC NULLS LAST, prediction_id) AS rn
  FROM ml_predictions
  WHERE valid_until >= {PREDICTIONS_AS_OF_SQL} AND prediction_type IN ('energy', 'occupancy'))
WHERE rn = 1
"""

LIST_PREDICTIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY ts DESC NULLS LAST, prediction_id)::INTEGER AS rank,
       prediction_id, ts, room_id, prediction_type, predicted_value, confidence, model_version, valid_until
FROM ml_predictions WHERE valid_until >= {PREDICTIONS_AS_OF_SQL}
ORDER BY ts DESC NULLS LAST, prediction_id LIMIT 50
"""

_LAPSES_CTE = ACCEPTED_EVENTS_CTE + """,
beats AS (SELECT DISTINCT sensor_id AS node_id, ts FROM accepted WHERE sensor_id IS NOT NULL),
gaps AS (SELECT node_id, ts AS last_seen, lead(ts) OVER (PARTITION BY node_id ORDER BY ts) AS back_at FROM beats),
lapses AS (
  SELECT node_id, last_seen, last_seen + INTERVAL 10 MINUTE AS offline_at, back_at,
         'heartbeat_timeout' AS reason
  FROM gaps WHERE back_at IS NOT NULL AND epoch_us(back_at) - epoch_us(last_seen) > 600000000
)
"""

NODE_OFFLINE_STREAM_SQL = "WITH " + _LAPSES_CTE + "SELECT * FROM lapses"

SENSOR_OFFLINE_ALERTS_SQL = "WITH " + _LAPSES_CTE + f"""
SELECT {uuid_sql("l.node_id", "epoch_us(l.last_seen)")} AS alert_id, l.node_id, n.room_id,
       'WARNING' AS severity, 'SENSOR_OFFLINE' AS anomaly_type,
       'Node ' || l.node_id || ' offline in ' || n.room_id AS message, l.offline_at AS triggered_at,
       true AS resolved, l.back_at AS resolved_at
FROM lapses l JOIN node_status n ON l.node_id = n.node_id
WHERE n.room_id IS NOT NULL
"""

NODE_OFFLINE_BATCH_SQL = "WITH " + ACCEPTED_EVENTS_CTE + f""",
seen AS (
  SELECT sensor_id AS node_id,
         max(ts) FILTER (WHERE ts <= {MESSAGES_AS_OF_SQL}) AS event_last,
         arg_min(room_id, (ts > {MESSAGES_AS_OF_SQL}, -epoch_us(ts), room_id)) AS event_room
  FROM accepted WHERE sensor_id IS NOT NULL GROUP BY sensor_id
), status AS (
  SELECT node_id, room_id AS status_room,
         CASE WHEN last_heartbeat <= {MESSAGES_AS_OF_SQL} THEN last_heartbeat END AS status_last
  FROM node_status
), j AS (
  SELECT coalesce(s.node_id, e.node_id) AS node_id, coalesce(s.status_room, e.event_room) AS room_id,
         CASE WHEN s.status_last IS NULL THEN e.event_last WHEN e.event_last IS NULL THEN s.status_last
              ELSE greatest(s.status_last, e.event_last) END AS last_seen
  FROM status s FULL OUTER JOIN seen e ON s.node_id = e.node_id
)
SELECT node_id, room_id, last_seen, last_seen + INTERVAL 10 MINUTE AS offline_at,
       CASE WHEN last_seen IS NULL THEN 'never_seen' ELSE 'heartbeat_timeout' END AS reason
FROM j
WHERE last_seen IS NULL OR epoch_us({MESSAGES_AS_OF_SQL}) - epoch_us(last_seen) > 600000000
"""

NODE_OFFLINE_STREAM_TRAILING_SQL = "WITH " + _LAPSES_CTE + f""",
heard AS (
  SELECT node_id, ts FROM beats WHERE ts <= {MESSAGES_AS_OF_SQL}
  UNION ALL SELECT node_id, last_heartbeat FROM node_status WHERE last_heartbeat <= {MESSAGES_AS_OF_SQL}
)
SELECT * FROM lapses WHERE back_at <= {MESSAGES_AS_OF_SQL}
UNION ALL
SELECT node_id, max(ts), max(ts) + INTERVAL 10 MINUTE, NULL, 'heartbeat_timeout' FROM heard
GROUP BY node_id HAVING epoch_us({MESSAGES_AS_OF_SQL}) - epoch_us(max(ts)) > 600000000
"""

NODE_HEALTH_SQL = f"""
SELECT n.node_id, n.room_id, r.building_id, n.last_heartbeat, n.is_online,
       (n.last_heartbeat IS NULL OR n.last_heartbeat < {NODES_AS_OF_SQL} - INTERVAL 10 MINUTE) AS stale,
       (coalesce(n.is_online, false) AND (n.last_heartbeat IS NULL
            OR n.last_heartbeat < {NODES_AS_OF_SQL} - INTERVAL 10 MINUTE)) AS contradictory,
       CASE WHEN n.signal_strength >= -60 THEN 'strong' WHEN n.signal_strength >= -75 THEN 'fair'
            WHEN n.signal_strength < -75 THEN 'weak' END AS signal_band
FROM node_status n LEFT JOIN rooms r ON n.room_id = r.room_id
"""


# --- directories ---------------------------------------------------------------

def building_directory(spark: SparkSession, base: str, building_id: str | None = None) -> DataFrame:
    """Buildings, or one building by id."""
    return catalog_ops.building_directory(Tables(spark, base).buildings, building_id)


def room_directory(spark: SparkSession, base: str, room_id: str | None = None,
                   building_id: str | None = None) -> DataFrame:
    """Rooms: all, one by id, or one building's."""
    return catalog_ops.room_directory(Tables(spark, base).rooms, room_id, building_id)


# --- alerts --------------------------------------------------------------------

def _alerts_as_of(spark: SparkSession, base: str, as_of) -> dt.datetime:
    return resolve_as_of(Tables(spark, base).alerts, "triggered_at", as_of)


def active_alerts(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Unresolved alerts with their age in minutes."""
    return alert_ops.active_alerts(Tables(spark, base).alerts, _alerts_as_of(spark, base, as_of))


def list_alerts(spark: SparkSession, base: str, severity: str | None = None, limit: int = 50) -> DataFrame:
    """Newest alerts, optionally of one severity."""
    return alert_ops.list_alerts(Tables(spark, base).alerts, severity, limit)


def alert_backlog_by_building(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Open alert counts and oldest open alert per building and severity."""
    t = Tables(spark, base)
    return alert_ops.alert_backlog_by_building(t.alerts, t.rooms, _alerts_as_of(spark, base, as_of))


def alert_by_id(spark: SparkSession, base: str, requests: DataFrame) -> DataFrame:
    """Alerts whose ids are requested (``requests`` has a ``requested_id`` column)."""
    return alert_ops.alert_by_id(Tables(spark, base).alerts, requests)


def resolve_alerts(spark: SparkSession, base: str, requests: DataFrame, target: str,
                   as_of=None) -> DataFrame:
    """Apply resolve requests; write the new alerts snapshot and the misses under ``target``.

    Returns the new snapshot as stored (``target/alerts``); misses are in
    ``target/missed_requests``.
    """
    table, misses = alert_ops.resolve_alerts(Tables(spark, base).alerts, requests,
                                             _alerts_as_of(spark, base, as_of))
    table.write.mode("errorifexists").parquet(f"{target}/alerts")
    misses.write.mode("errorifexists").parquet(f"{target}/missed_requests")
    return spark.read.parquet(f"{target}/alerts")


def flagged_readings_5s(spark: SparkSession, base: str) -> DataFrame:
    return windows.flagged_readings(enriched_events(spark, base))


def alert_events(spark: SparkSession, base: str) -> DataFrame:
    """One CRITICAL alert per flagged five-second window."""
    return alert_ops.alert_events(flagged_readings_5s(spark, base))


def room_update_events(spark: SparkSession, base: str) -> DataFrame:
    """One JSON room-update notification per five-second window."""
    return alert_ops.room_update_events(flagged_readings_5s(spark, base))


def merge_stream_alerts(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Merge alerts raised from the raw records into the alerts table; write the snapshot."""
    merged = alert_ops.merge_new_alerts(Tables(spark, base).alerts, alert_events(spark, base))
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def alert_stream_merge(spark: SparkSession, base: str) -> DataFrame:
    """The alerts table after merging stream alerts, written as a new snapshot."""
    return merge_stream_alerts(spark, base, run_dir(spark, "alerts_merged"))


# --- predictions -----------------------------------------------------------------

def _preds_as_of(spark: SparkSession, base: str, as_of) -> dt.datetime:
    return resolve_as_of(Tables(spark, base).ml_predictions, "ts", as_of)


def room_predictions(spark: SparkSession, base: str, room_id: str | None = None, as_of=None) -> DataFrame:
    """Still-valid predictions of a room (all rooms by default)."""
    return prediction_ops.room_predictions(Tables(spark, base).ml_predictions,
                                           _preds_as_of(spark, base, as_of), room_id)


def latest_prediction(spark: SparkSession, base: str, room_id: str | None = None, as_of=None) -> DataFrame:
    """Each room's newest unexpired energy and occupancy prediction."""
    return prediction_ops.latest_prediction(Tables(spark, base).ml_predictions,
                                            _preds_as_of(spark, base, as_of), room_id)


def list_predictions(spark: SparkSession, base: str, prediction_type: str | None = None,
                     limit: int = 50, as_of=None) -> DataFrame:
    """Newest unexpired predictions."""
    return prediction_ops.list_predictions(Tables(spark, base).ml_predictions,
                                           _preds_as_of(spark, base, as_of), prediction_type, limit)


# --- nodes -------------------------------------------------------------------------

def heartbeat_lapses(spark: SparkSession, base: str, timeout: dt.timedelta = DEFAULT_TIMEOUT) -> DataFrame:
    """Every heartbeat lapse longer than ``timeout`` in the raw records."""
    return node_ops.heartbeat_lapses(node_ops.heartbeats(accepted_events(spark, base)), timeout)


def sensor_offline_alerts(spark: SparkSession, base: str, timeout: dt.timedelta = DEFAULT_TIMEOUT) -> DataFrame:
    """SENSOR_OFFLINE alert rows for heartbeat lapses."""
    return alert_ops.sensor_offline_alerts(heartbeat_lapses(spark, base, timeout), Tables(spark, base).node_status)


def node_offline_batch(spark: SparkSession, base: str, timeout: dt.timedelta = DEFAULT_TIMEOUT,
                       as_of=None) -> DataFrame:
    """Nodes offline at ``as_of`` (default: newest broker time in the records)."""
    t = Tables(spark, base)
    when = resolve_as_of(t.sensor_messages, "kafka_ts", as_of)
    return node_ops.offline_nodes(accepted_events(spark, base), t.node_status, when, timeout)


def node_health(spark: SparkSession, base: str, timeout: dt.timedelta = DEFAULT_TIMEOUT, as_of=None) -> DataFrame:
    """Node connectivity summary (default ``as_of``: newest stored heartbeat)."""
    t = Tables(spark, base)
    when = resolve_as_of(t.node_status, "last_heartbeat", as_of)
    return node_ops.node_health(t.node_status, t.rooms, when, timeout)


def distinct_active_nodes_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct reporting nodes and rooms per building and day."""
    return node_ops.distinct_active_nodes_approx(enriched_events(spark, base))

DISTINCT_ACTIVE_NODES_APPROX_SQL = "WITH " + ACCEPTED_EVENTS_CTE + """
SELECT building_id, CAST(ts AS DATE) AS day, count(*) AS events, count(DISTINCT sensor_id) AS nodes_approx,
       count(DISTINCT room_id) AS rooms_approx
FROM enriched WHERE sensor_id IS NOT NULL AND building_id IS NOT NULL
GROUP BY ALL
"""


def alert_resolution_times(spark: SparkSession, base: str) -> DataFrame:
    """Resolved alerts per building and severity with minutes to resolution."""
    t = Tables(spark, base)
    return alert_ops.alert_resolution_times(t.alerts, t.rooms)


def prediction_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Served predictions against the stored readings of the hours they cover."""
    t = Tables(spark, base)
    return prediction_ops.prediction_accuracy(t.ml_predictions, t.sensor_readings)


def room_state_map(spark: SparkSession, base: str) -> DataFrame:
    """The per-room key/value view of the live state, computed from the raw records."""
    from campuspulse.streaming import room_state
    readings = flagged_readings_5s(spark, base)
    return room_state.state_map_view(room_state.merge_state(None, room_state.state_candidates(readings)))


ALERT_RESOLUTION_TIMES_SQL = """
WITH m AS (
  SELECT r.building_id, a.severity, (epoch_us(a.resolved_at) - epoch_us(a.triggered_at)) / 60000000.0 AS minutes
  FROM alerts a LEFT JOIN rooms r ON a.room_id = r.room_id
  WHERE a.resolved = true AND a.triggered_at IS NOT NULL AND a.resolved_at IS NOT NULL
    AND a.resolved_at >= a.triggered_at
)
SELECT building_id, severity, count(*) AS resolved_alerts, avg(minutes) AS mean_minutes,
       quantile_cont(minutes, 0.5) AS median_minutes, quantile_cont(minutes, 0.9) AS p90_minutes,
       max(minutes) AS max_minutes
FROM m GROUP BY ALL
"""

PREDICTION_ACCURACY_SQL = """
WITH served AS (
  SELECT * FROM ml_predictions WHERE prediction_type IN ('energy', 'occupancy')
), hours AS (
  SELECT prediction_id, room_id, prediction_type AS sensor_type,
         unnest(generate_series(date_trunc('hour', ts), date_trunc('hour', valid_until), INTERVAL 1 HOUR)) AS hour
  FROM served
), hourly AS (
  SELECT room_id, sensor_type, date_trunc('hour', ts) AS hour, sum(avg_value) AS s, count(*) AS n
  FROM sensor_readings WHERE sensor_type IN ('energy', 'occupancy') AND avg_value IS NOT NULL GROUP BY ALL
), covered AS (
  SELECT h.prediction_id, sum(x.s) AS s, sum(x.n) AS n
  FROM hours h JOIN hourly x ON h.room_id = x.room_id AND h.sensor_type = x.sensor_type AND h.hour = x.hour
  GROUP BY h.prediction_id
)
SELECT p.prediction_id, p.room_id, p.prediction_type, p.model_version, p.predicted_value, c.s / c.n AS actual,
       coalesce(c.n, 0) AS readings, abs(p.predicted_value - c.s / c.n) AS abs_error
FROM served p LEFT JOIN covered c ON p.prediction_id = c.prediction_id
"""


def prediction_accuracy_by_model(spark: SparkSession, base: str) -> DataFrame:
    """Mean absolute error and coverage of served predictions per model version, type and day."""
    t = Tables(spark, base)
    accuracy = prediction_ops.prediction_accuracy(t.ml_predictions, t.sensor_readings)
    return prediction_ops.prediction_accuracy_by_model(accuracy, t.ml_predictions)


PREDICTION_ACCURACY_BY_MODEL_SQL = "WITH acc AS (" + PREDICTION_ACCURACY_SQL + """)
SELECT a.model_version, a.prediction_type, CAST(p.ts AS DATE) AS day, count(*) AS predictions,
       count(*) FILTER (WHERE a.readings > 0) AS covered, avg(a.abs_error) AS mae
FROM acc a JOIN ml_predictions p ON a.prediction_id = p.prediction_id
GROUP BY ALL
"""
