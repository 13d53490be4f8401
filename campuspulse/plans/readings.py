"""Jobs over the stored readings history.  ``*_SQL`` constants state the
same results in DuckDB SQL for the default parameters (``as_of`` = newest
stored reading) and serve as test oracles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from campuspulse.functions.ordering import READING_ORDER_ANY_SENSOR_SQL, READING_ORDER_SQL
from campuspulse.operators import readings as ops
from campuspulse.plans.common import resolve_as_of
from campuspulse.session import run_dir
from campuspulse.sources.stored import kept_table
from campuspulse.sources.tables import Tables

AS_OF_SQL = "(SELECT max(ts) FROM sensor_readings)"

LATEST_PER_ROOM_SQL = f"""
SELECT room_id, building_id, sensor_type, avg_value, ts, anomaly_flag, anomaly_type FROM (
  SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY {READING_ORDER_SQL}) AS rn
  FROM sensor_readings WHERE sensor_type = 'occupancy') WHERE rn = 1
"""

LATEST_OCCUPANCY_SQL = f"""
SELECT room_id, building_id, ts, avg_value AS occupancy_count, anomaly_flag, anomaly_type FROM (
  SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY {READING_ORDER_SQL}) AS rn
  FROM sensor_readings WHERE sensor_type = 'occupancy') WHERE rn = 1
"""

LATEST_PER_SENSOR_SQL = f"""
SELECT room_id, building_id, sensor_type, avg_value, min_value, max_value, sample_count, ts,
       anomaly_flag, anomaly_type FROM (
  SELECT *, row_number() OVER (PARTITION BY room_id, sensor_type ORDER BY {READING_ORDER_SQL}) AS rn
  FROM sensor_readings) WHERE rn = 1
"""

LAST_READINGS_SQL = f"""
SELECT room_id, rank::INTEGER AS rank, sensor_type, avg_value, min_value, max_value, ts, anomaly_flag FROM (
  SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY {READING_ORDER_ANY_SENSOR_SQL}) AS rank
  FROM sensor_readings) WHERE rank <= 5
"""

ROOM_HISTORY_SQL = f"""
SELECT ts, room_id, building_id, sensor_type, avg_value, min_value, max_value, sample_count,
       anomaly_flag, anomaly_type
FROM sensor_readings
WHERE sensor_type = 'occupancy' AND ts >= {AS_OF_SQL} - INTERVAL 24 HOUR
ORDER BY ts
"""

READINGS_RANGE_SQL = f"""
SELECT ts, sensor_type, avg_value, min_value, max_value
FROM sensor_readings
WHERE ts BETWEEN {AS_OF_SQL} - INTERVAL 7 DAY AND {AS_OF_SQL}
ORDER BY ts
"""

RECENT_ANOMALIES_SQL = f"""
SELECT ts, room_id, building_id, sensor_type, avg_value, anomaly_type
FROM sensor_readings
WHERE anomaly_flag AND ts >= {AS_OF_SQL} - INTERVAL 168 HOUR
ORDER BY ts DESC
"""

BUILDING_SUMMARY_SQL = f"""
SELECT s.room_id, s.sensor_type, avg(s.avg_value) AS avg_value, min(s.avg_value) AS min_value,
       max(s.avg_value) AS max_value, max(s.ts) AS last_updated, bool_or(s.anomaly_flag) AS has_anomaly
FROM sensor_readings s JOIN rooms r ON s.room_id = r.room_id
WHERE s.ts >= {AS_OF_SQL} - INTERVAL 1 HOUR
GROUP BY s.room_id, s.sensor_type
"""

HOURLY_READINGS_SQL = """
SELECT room_id, date_trunc('hour', ts) AS hour, sensor_type, avg(avg_value) AS value_avg,
       min(min_value) AS value_min, max(max_value) AS value_max, count(*) AS sample_count,
       CASE WHEN bool_or(coalesce(anomaly_flag, false)) THEN 1 ELSE 0 END AS anomalies_detected
FROM sensor_readings GROUP BY ALL
"""

HOURLY_ANOMALIES_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, room_id, sensor_type, count(*) AS anomaly_count,
       max(anomaly_type) AS primary_anomaly_type
FROM sensor_readings
WHERE anomaly_flag AND ts > {AS_OF_SQL} - INTERVAL 24 HOUR
GROUP BY ALL
"""

ROOM_STATUS_SQL = f"""
WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY room_id, sensor_type ORDER BY {READING_ORDER_SQL}) AS rn
    FROM sensor_readings) WHERE rn = 1
), folded AS (
  SELECT room_id,
         map_from_entries(list({{'k': sensor_type, 'v': {{'value': avg_value, 'min': min_value,
                                                          'max': max_value, 'ts': ts}}}})) AS sensors,
         bool_or(coalesce(anomaly_flag, false)) AS has_anomaly,
         max({{'s': sensor_type, 't': anomaly_type}}) FILTER (WHERE anomaly_flag) AS flagged,
         max(ts) AS last_updated
  FROM newest GROUP BY room_id
)
SELECT r.room_id, r.name, r.building_id, coalesce(f.sensors, map_from_entries([])) AS sensors,
       coalesce(f.has_anomaly, false) AS has_anomaly, f.flagged.t AS anomaly_type, f.last_updated,
       CASE WHEN coalesce(f.has_anomaly, false) THEN 'CRITICAL' ELSE 'OK' END AS status
FROM rooms r LEFT JOIN folded f ON r.room_id = f.room_id
"""

CURRENT_ROOM_STATUS_SQL = f"""
WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY {READING_ORDER_ANY_SENSOR_SQL}) AS rn
    FROM sensor_readings) WHERE rn = 1
)
SELECT r.room_id, r.name, r.building_id, r.floor, r.capacity, b.name AS building_name, n.sensor_type,
       n.avg_value AS value, n.min_value AS value_min, n.max_value AS value_max, n.anomaly_flag,
       n.anomaly_type, n.ts AS last_reading_ts,
       CASE WHEN coalesce(n.anomaly_flag, false) THEN 'CRITICAL' ELSE 'OK' END AS status
FROM rooms r LEFT JOIN buildings b ON r.building_id = b.building_id
LEFT JOIN newest n ON r.room_id = n.room_id
"""

READINGS_CHANGELOG_COMPACT_SQL = """
SELECT ts, room_id, building_id, sensor_type, avg_value, min_value, max_value, sample_count, anomaly_flag,
       anomaly_type, window_start, window_end, created_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY ts, room_id, building_id, sensor_type
           ORDER BY created_at DESC NULLS LAST, sample_count DESC NULLS LAST, avg_value DESC NULLS LAST,
                    min_value DESC NULLS LAST, max_value DESC NULLS LAST, window_start DESC NULLS LAST,
                    window_end DESC NULLS LAST, anomaly_flag DESC NULLS LAST, anomaly_type DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY ts, room_id, building_id, sensor_type) AS versions
  FROM sensor_readings) WHERE rn = 1
"""

DAILY_ENERGY_BY_BUILDING_SQL = """
SELECT coalesce(s.building_id, r.building_id) AS building_id, CAST(s.ts AS DATE) AS day,
       count(*) AS readings, count(DISTINCT s.room_id) AS rooms, avg(s.avg_value) AS energy_avg,
       max(s.max_value) AS energy_max, sum(s.avg_value) AS energy_sum
FROM sensor_readings s LEFT JOIN rooms r ON s.room_id = r.room_id
WHERE s.sensor_type = 'energy' AND coalesce(s.building_id, r.building_id) IS NOT NULL
GROUP BY ALL
"""

HOURLY_OCCUPANCY_SQL = """
WITH h AS (
  SELECT room_id, date_trunc('hour', ts) AS hour, avg(avg_value) AS occupancy_avg,
         max(avg_value) AS occupancy_peak, count(*) AS readings
  FROM sensor_readings WHERE sensor_type = 'occupancy' GROUP BY ALL
)
SELECT h.room_id, h.hour, h.occupancy_avg, h.occupancy_peak, h.readings, r.capacity,
       CASE WHEN r.capacity <> 0 THEN h.occupancy_avg / r.capacity END AS fill_ratio
FROM h LEFT JOIN rooms r ON h.room_id = r.room_id
"""

OCCUPANCY_OVER_CAPACITY_SQL = """
SELECT s.ts, s.room_id, r.building_id, r.capacity, s.avg_value, s.avg_value - r.capacity AS excess,
       s.avg_value > 120 AS fixed_rule
FROM sensor_readings s JOIN rooms r ON s.room_id = r.room_id
WHERE s.sensor_type = 'occupancy' AND s.avg_value > r.capacity
"""

ANOMALY_RATE_DAILY_SQL = """
SELECT building_id, sensor_type, CAST(ts AS DATE) AS day, count(*) AS windows,
       count(*) FILTER (WHERE anomaly_flag) AS flagged,
       count(*) FILTER (WHERE anomaly_flag IS NULL) AS unknown_flag,
       count(*) FILTER (WHERE anomaly_flag) / count(*) AS rate
FROM sensor_readings GROUP BY ALL
"""

SILENT_ROOMS_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT room_id, building_id,
         unnest(coalesce(sensors, ['occupancy', 'temperature', 'energy'])) AS sensor_type
  FROM rooms
), last AS (
  SELECT room_id, sensor_type, max(ts) AS last_ts FROM sensor_readings
  WHERE ts <= {AS_OF_SQL} GROUP BY ALL
)
SELECT p.room_id, p.building_id, p.sensor_type, l.last_ts
FROM pairs p LEFT JOIN last l ON p.room_id = l.room_id AND p.sensor_type = l.sensor_type
WHERE l.last_ts IS NULL OR l.last_ts < {AS_OF_SQL} - INTERVAL 24 HOUR
"""


def _readings(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).sensor_readings


def _as_of(spark: SparkSession, base: str, as_of) -> dt.datetime:
    return resolve_as_of(_readings(spark, base), "ts", as_of)


def latest_per_room(spark: SparkSession, base: str, sensor_type: str = "occupancy") -> DataFrame:
    """Each room's newest reading of one sensor type."""
    return ops.latest_per_room(_readings(spark, base), sensor_type)


def latest_occupancy(spark: SparkSession, base: str) -> DataFrame:
    """Overwrite the stored latest-occupancy table and return it."""
    return kept_table(spark, base, "latest_occupancy").replace(ops.latest_occupancy(_readings(spark, base)))


def latest_per_sensor(spark: SparkSession, base: str, room_id: str | None = None) -> DataFrame:
    """Each room's newest reading of every sensor type."""
    return ops.latest_per_sensor(_readings(spark, base), room_id)


def last_readings(spark: SparkSession, base: str, room_id: str | None = None) -> DataFrame:
    """Each room's five newest readings across sensor types."""
    return ops.last_readings(_readings(spark, base), room_id)


def room_history(spark: SparkSession, base: str, room_id: str | None = None,
                 sensor_type: str = "occupancy", hours: int = 24, as_of=None) -> DataFrame:
    """Readings of one sensor type over the last ``hours`` (all rooms when no room is given)."""
    return ops.room_history(_readings(spark, base), _as_of(spark, base, as_of), room_id, sensor_type, hours)


def readings_range(spark: SparkSession, base: str, room_id: str | None = None, start_ts=None,
                   end_ts=None, sensor_type: str | None = None) -> DataFrame:
    """Readings between two instants; by default the seven days up to the newest reading."""
    end = _as_of(spark, base, end_ts)
    start = resolve_as_of(None, "ts", start_ts) if start_ts is not None else end - dt.timedelta(days=7)
    return ops.readings_range(_readings(spark, base), start, end, room_id, sensor_type)


def recent_anomalies(spark: SparkSession, base: str, hours: int = 168, as_of=None) -> DataFrame:
    """Flagged readings of the last ``hours``, newest first."""
    return ops.recent_anomalies(_readings(spark, base), _as_of(spark, base, as_of), hours)


def building_summary(spark: SparkSession, base: str, building_id: str | None = None,
                     hours: int = 1, as_of=None) -> DataFrame:
    """Per room and sensor of a building (all buildings by default): last hour's summary."""
    t = Tables(spark, base)
    return ops.building_summary(t.sensor_readings, t.rooms, _as_of(spark, base, as_of), building_id, hours)


def hourly_readings(spark: SparkSession, base: str, sensor_type: str | None = None) -> DataFrame:
    """Hourly roll-up of stored readings."""
    return ops.hourly_readings(_readings(spark, base), sensor_type)


def hourly_anomalies(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Overwrite the stored recent-anomalies table and return it."""
    return kept_table(spark, base, "hourly_anomalies").replace(
        ops.hourly_anomalies(_readings(spark, base), _as_of(spark, base, as_of)))


def room_status(spark: SparkSession, base: str, room_id: str | None = None) -> DataFrame:
    """Status row per room with each sensor's newest reading."""
    t = Tables(spark, base)
    return ops.room_status(t.rooms, t.sensor_readings, room_id)


def current_room_status(spark: SparkSession, base: str, sensor_type: str | None = None) -> DataFrame:
    """Every room with its building name and newest reading."""
    t = Tables(spark, base)
    return ops.current_room_status(t.rooms, t.buildings, t.sensor_readings, sensor_type)


def write_compacted_history(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Write the compacted history as a new table at ``target`` and return it."""
    ops.compact_changelog(_readings(spark, base)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def readings_changelog_compact(spark: SparkSession, base: str) -> DataFrame:
    """Compact the readings changelog into a fresh table and return it."""
    return write_compacted_history(spark, base, run_dir(spark, "readings_compacted"))


def daily_energy_by_building(spark: SparkSession, base: str) -> DataFrame:
    """Daily energy readings per building."""
    t = Tables(spark, base)
    return ops.daily_energy_by_building(t.sensor_readings, t.rooms)


def hourly_occupancy(spark: SparkSession, base: str) -> DataFrame:
    """Hourly occupancy per room with capacity and fill ratio."""
    t = Tables(spark, base)
    return ops.hourly_occupancy(t.sensor_readings, t.rooms)


def occupancy_over_capacity(spark: SparkSession, base: str) -> DataFrame:
    """Occupancy windows above room capacity."""
    t = Tables(spark, base)
    return ops.occupancy_over_capacity(t.sensor_readings, t.rooms)


def anomaly_rate_daily(spark: SparkSession, base: str) -> DataFrame:
    """Share of flagged windows per building, sensor type and day."""
    return ops.anomaly_rate_daily(_readings(spark, base))


def readings_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate daily quantiles of window means per sensor type."""
    return ops.readings_quantiles_approx(_readings(spark, base))


def silent_rooms(spark: SparkSession, base: str, hours: int = 24, as_of=None) -> DataFrame:
    """Room and sensor pairs without a reading in the lookback window."""
    t = Tables(spark, base)
    return ops.silent_rooms(t.rooms, t.sensor_readings, _as_of(spark, base, as_of), hours)
