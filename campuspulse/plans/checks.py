"""Jobs that hold the estate's readings against what was expected of them.

``*_SQL`` constants state the same results in DuckDB SQL for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campuspulse.functions.ids import uuid_sql
from campuspulse.operators import alerts as alert_ops
from campuspulse.operators import checks as ops
from campuspulse.operators import ingest
from campuspulse.plans.calendar import EVENT_OCCUPANCY_BY_VENUE_SQL, HOLIDAY_FACTOR_BY_ROOM_TYPE_SQL
from campuspulse.plans.ingest import ACCEPTED_EVENTS_CTE
from campuspulse.plans.readings import READINGS_CHANGELOG_COMPACT_SQL
from campuspulse.sources.stored import StoredTable, kept_table
from campuspulse.sources.tables import Tables

ENERGY_SPIKE_ALERTS_SQL = f"""
WITH energy AS (SELECT * FROM ({READINGS_CHANGELOG_COMPACT_SQL}) WHERE sensor_type = 'energy' AND isfinite(avg_value)),
judged AS (
  SELECT e.ts, e.room_id, e.building_id, e.avg_value, avg(p.avg_value) AS baseline, count(*) AS n
  FROM energy e JOIN energy p ON p.room_id = e.room_id AND p.ts >= e.ts - INTERVAL 28 DAY AND p.ts < e.ts
  GROUP BY ALL
)
SELECT {uuid_sql("'ENERGY_SPIKE'", "epoch_us(ts)", "room_id", "building_id")} AS alert_id, room_id, building_id, 'CRITICAL' AS severity,
       'ENERGY_SPIKE' AS anomaly_type, 'Anomaly detected for energy in ' || room_id AS message, ts AS triggered_at,
       avg_value AS value, baseline
FROM judged WHERE n >= 10 AND avg_value > 3 * baseline
"""

CALENDAR_FILL_CHECK_SQL = f"""
WITH fill AS (
  SELECT o.room_id, r.room_type, o.ts::DATE AS date, max(avg_value) / any_value(r.capacity) AS fill
  FROM ({READINGS_CHANGELOG_COMPACT_SQL}) o JOIN rooms r ON o.room_id = r.room_id
  WHERE sensor_type = 'occupancy' AND isfinite(avg_value) AND r.capacity > 0 GROUP BY ALL
), planned AS (
  SELECT 'holiday' AS kind, h.holiday_id AS source_id, f.room_type, f.fill, h.factor AS planned_min, h.factor AS planned_max
  FROM ({HOLIDAY_FACTOR_BY_ROOM_TYPE_SQL}) h JOIN fill f ON h.room_type = f.room_type AND h.date = f.date WHERE h.factor IS NOT NULL
  UNION ALL
  SELECT 'event', e.event_id, f.room_type, f.fill, e.factor_min, e.factor_max
  FROM ({EVENT_OCCUPANCY_BY_VENUE_SQL}) e JOIN fill f ON e.room_id = f.room_id AND e.date = f.date
  WHERE e.factor_min IS NOT NULL AND e.factor_max IS NOT NULL
)
SELECT kind, source_id, room_type, planned_min, planned_max, count(*) AS room_days, avg(fill) AS measured_fill,
       count(*) FILTER (WHERE fill BETWEEN planned_min AND planned_max) AS within
FROM planned GROUP BY ALL
"""

NODE_CALIBRATION_CHECK_SQL = "WITH " + ACCEPTED_EVENTS_CTE + """,
day_means AS (
  SELECT sensor_id AS node_id, room_id, sensor_type, ts::DATE AS day, avg(raw_value) AS mean
  FROM accepted WHERE sensor_id IS NOT NULL AND isfinite(raw_value) GROUP BY ALL
), offsets AS (
  SELECT a.node_id, a.room_id, a.sensor_type, a.day, any_value(a.mean) - avg(b.mean) AS off
  FROM day_means a JOIN day_means b
    ON a.room_id = b.room_id AND a.sensor_type = b.sensor_type AND a.day = b.day AND a.node_id <> b.node_id
  GROUP BY ALL
)
SELECT node_id, room_id, sensor_type, count(*) AS days, avg(off) AS mean_offset, min(day) AS first_day, max(day) AS last_day
FROM offsets GROUP BY ALL
"""


def kept_alerts(spark: SparkSession, base: str) -> StoredTable:
    """The alerts table with the spikes that :func:`energy_spike_alerts` has added."""
    return kept_table(spark, base, "alerts")


def energy_spike_alerts(spark: SparkSession, base: str, factor: float = 3.0, days: int = 28, min_readings: int = 10) -> DataFrame:
    """Alerts for energy far above a room's recent level; new ones are added to the alerts table that this job keeps."""
    t = Tables(spark, base)
    spikes = ops.energy_spikes(t.sensor_readings, factor, days, min_readings)
    kept_alerts(spark, base).insert(alert_ops.as_alert_rows(spikes), ["alert_id"], first=t.alerts)
    return spikes


def calendar_fill_check(spark: SparkSession, base: str) -> DataFrame:
    """The fill that holidays and events were planned to cause against measured occupancy."""
    t = Tables(spark, base)
    return ops.calendar_fill_check(t.holidays, t.calendar_events, t.rooms, t.sensor_readings)


def node_calibration_check(spark: SparkSession, base: str) -> DataFrame:
    """Nodes that read higher or lower than the others in their room."""
    return ops.node_calibration(ingest.decode_events(Tables(spark, base).sensor_messages))
