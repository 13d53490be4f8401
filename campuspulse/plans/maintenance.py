"""Table maintenance jobs: constraint report, cascading delete, retention and
the day-partitioned storage layout of the readings history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.operators import maintenance as ops
from campuspulse.plans.common import resolve_as_of
from campuspulse.session import run_dir
from campuspulse.sources.tables import Tables

READING_COLUMNS_WITH_DAY = (
    "day", "ts", "room_id", "building_id", "sensor_type", "avg_value", "min_value", "max_value", "sample_count",
    "anomaly_flag", "anomaly_type", "window_start", "window_end", "created_at")

#: Days older than this (before the date of as_of) are regrouped for room scans.
RECENT_DAYS = 7


def _nn(table: str, row_id: str, cols: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, CAST({row_id} AS VARCHAR) AS row_id, 'not_null_{c}' AS check_name "
        f"FROM {table} WHERE {c} IS NULL" for c in cols)


def _chk(table: str, row_id: str, name: str, cond: str) -> str:
    return (f"SELECT '{table}', CAST({row_id} AS VARCHAR), '{name}' FROM {table} WHERE NOT coalesce({cond}, true)")


def _uniq(table: str, row_id: str, col: str) -> str:
    return (f"SELECT '{table}', CAST({row_id} AS VARCHAR), 'unique_{col}' FROM {table} "
            f"WHERE {col} IN (SELECT {col} FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1)")


def _fk(table: str, row_id: str, col: str, parent: str, key: str) -> str:
    return (f"SELECT '{table}', CAST({row_id} AS VARCHAR), 'fk_{col}' FROM {table} "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)")


_ROOM_TYPES_SQL = ", ".join(f"'{t}'" for t in ops.ROOM_TYPES)

CHECK_CONSTRAINTS_SQL = "SELECT table_name, row_id, check_name, count(*) AS violations FROM (\n" + "\nUNION ALL ".join([
    _nn("buildings", "building_id", ["name", "floors"]),
    _nn("rooms", "room_id", ["name", "building_id", "floor", "capacity"]),
    _chk("rooms", "room_id", "enum_room_type", f"room_type IN ({_ROOM_TYPES_SQL})"),
    _nn("alerts", "alert_id", ["room_id", "severity", "message"]),
    _chk("alerts", "alert_id", "enum_severity", "severity IN ('INFO', 'WARNING', 'CRITICAL')"),
    _chk("alerts", "alert_id", "resolved_time", "resolved = (resolved_at IS NOT NULL)"),
    _nn("ml_predictions", "prediction_id",
        ["ts", "room_id", "prediction_type", "predicted_value", "confidence", "valid_until"]),
    _chk("ml_predictions", "prediction_id", "enum_prediction_type", "prediction_type IN ('energy', 'occupancy')"),
    _chk("academic_terms", "term_id", "date_order", "start_date < end_date"),
    _chk("calendar_events", "event_id", "date_order", "start_date <= end_date"),
    _chk("calendar_events", "event_id", "fill_order", "occupancy_factor_min <= occupancy_factor_max"),
    _nn("sensor_readings", "room_id", ["ts", "room_id", "building_id", "sensor_type", "avg_value"]),
    _uniq("buildings", "building_id", "building_id"),
    _uniq("rooms", "room_id", "room_id"),
    _uniq("alerts", "alert_id", "alert_id"),
    _uniq("node_status", "node_id", "node_id"),
    _uniq("ml_predictions", "prediction_id", "prediction_id"),
    _uniq("academic_terms", "term_id", "term_id"),
    _uniq("calendar_events", "event_id", "event_id"),
    _uniq("holidays", "holiday_id", "holiday_id"),
    _uniq("holidays", "holiday_id", "date"),
    _fk("rooms", "room_id", "building_id", "buildings", "building_id"),
    _fk("alerts", "alert_id", "room_id", "rooms", "room_id"),
    _fk("node_status", "node_id", "room_id", "rooms", "room_id"),
    _fk("ml_predictions", "prediction_id", "room_id", "rooms", "room_id"),
]) + "\n) GROUP BY ALL"

_READING_COLS_SQL = ", ".join(READING_COLUMNS_WITH_DAY[1:])

READINGS_RETENTION_SQL = f"""
SELECT CAST(ts AS DATE) AS day, {_READING_COLS_SQL} FROM sensor_readings
WHERE CAST(ts AS DATE) >= CAST((SELECT max(ts) FROM sensor_readings) - INTERVAL 90 DAY AS DATE)
"""

READINGS_STORAGE_LAYOUT_SQL = f"SELECT CAST(ts AS DATE) AS day, {_READING_COLS_SQL} FROM sensor_readings"


def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Constraint violations across the application's tables."""
    return ops.check_constraints(Tables(spark, base))


def cascade_delete(spark: SparkSession, base: str, building_ids: DataFrame, target: str) -> DataFrame:
    """Delete buildings with everything hanging on them; write the surviving tables under ``target``.

    Returns the per-table counts.
    """
    counts, kept = ops.cascade_delete(Tables(spark, base), building_ids)
    for name, df in kept.items():
        df.write.mode("errorifexists").parquet(f"{target}/{name}.parquet")
    return counts


# --- readings storage -------------------------------------------------------------------

def _hadoop_fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def write_readings_by_day(readings: DataFrame, target: str, as_of: dt.datetime,
                          recent_days: int = RECENT_DAYS) -> None:
    """Write the history partitioned by UTC day.

    Recent days are written as they come.  Older days are range-partitioned
    and sorted by room, building, sensor and newest ``ts`` first, so room
    scans read few row groups; range partitioning splits a heavy day or a hot
    room across many tasks and files instead of one.
    """
    by_day = ops.with_day(readings)
    cutoff = F.lit(as_of.date() - dt.timedelta(days=recent_days))
    old = by_day.filter(F.col("day") < cutoff)
    recent = by_day.filter(F.col("day") >= cutoff)
    keys = ["day", "room_id", "building_id", "sensor_type", F.col("ts").desc()]
    old.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("errorifexists").partitionBy(
        "day").parquet(target)
    recent.write.mode("append").partitionBy("day").parquet(target)


def read_readings_by_day(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*READING_COLUMNS_WITH_DAY)


def readings_storage_layout(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Store the readings history by day in a fresh folder and read it back."""
    readings = Tables(spark, base).sensor_readings
    target = run_dir(spark, "readings_by_day")
    write_readings_by_day(readings, target, resolve_as_of(readings, "ts", as_of))
    return read_readings_by_day(spark, target)


def drop_expired_days(spark: SparkSession, target: str, as_of: dt.datetime, keep_days: int = 90) -> list[str]:
    """Delete the ``day=`` partitions older than the retention cutoff from a table this job wrote."""
    cutoff = ops.retention_cutoff(as_of, keep_days)
    fs, root = _hadoop_fs(spark, target)
    dropped = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("day="):
            if dt.date.fromisoformat(name[4:]) < cutoff:
                fs.delete(status.getPath(), True)
                dropped.append(name)
    return dropped


def readings_retention(spark: SparkSession, base: str, keep_days: int = 90, as_of=None) -> DataFrame:
    """Store the history by day, drop expired day partitions, and return what is kept."""
    readings = Tables(spark, base).sensor_readings
    when = resolve_as_of(readings, "ts", as_of)
    target = run_dir(spark, "readings_retained")
    write_readings_by_day(readings, target, when)
    drop_expired_days(spark, target, when, keep_days)
    return read_readings_by_day(spark, target)
