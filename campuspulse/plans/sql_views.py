"""The application's views and table functions for SQL users.

``register(spark, base)`` makes every stored table a temporary view under
its own name, adds the read views (current room status, active
alerts, hourly readings, recent anomalies, latest occupancy, all readings to
filter by room, time and type, and the term and expected fill of each date)
built from the same DataFrame operators the jobs use, and defines a SQL table
function for a room's latest readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from campuspulse.operators import alerts, readings
from campuspulse.plans import calendar
from campuspulse.plans.common import resolve_as_of
from campuspulse.sources.tables import TABLES, Tables, table_path

VIEW_NAMES = ("v_current_room_status", "v_active_alerts", "v_hourly_readings", "mv_recent_anomalies",
              "mv_latest_occupancy", "v_room_readings", "v_occupancy_factor", "v_term_context")


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether the store that ``path`` names has it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def register(spark: SparkSession, base: str, as_of: dt.datetime | None = None) -> None:
    """Register tables, views and table functions in the session's temporary namespace."""
    t = Tables(spark, base)
    for name in TABLES:
        if _exists(spark, table_path(base, name)):
            getattr(t, name).createOrReplaceTempView(name)
    when = resolve_as_of(t.sensor_readings, "ts", as_of)
    readings.current_room_status(t.rooms, t.buildings, t.sensor_readings).createOrReplaceTempView(
        "v_current_room_status")
    alerts.active_alerts(t.alerts, resolve_as_of(t.alerts, "triggered_at", as_of)).createOrReplaceTempView(
        "v_active_alerts")
    readings.hourly_readings(t.sensor_readings).createOrReplaceTempView("v_hourly_readings")
    readings.hourly_anomalies(t.sensor_readings, when).createOrReplaceTempView("mv_recent_anomalies")
    readings.latest_occupancy(t.sensor_readings).createOrReplaceTempView("mv_latest_occupancy")
    t.sensor_readings.select("room_id", "ts", "sensor_type", "avg_value", "min_value", "max_value").createOrReplaceTempView(
        "v_room_readings")
    calendar.occupancy_factor_daily(spark, base).createOrReplaceTempView("v_occupancy_factor")
    calendar.term_context(spark, base).createOrReplaceTempView("v_term_context")

    spark.sql("""
CREATE OR REPLACE TEMPORARY FUNCTION get_latest_room_reading(p_room_id STRING)
RETURNS TABLE (ts TIMESTAMP, sensor_type STRING, avg_value DOUBLE, min_value DOUBLE, max_value DOUBLE,
               anomaly_flag BOOLEAN)
RETURN SELECT ts, sensor_type, avg_value, min_value, max_value, anomaly_flag FROM (
  SELECT *, row_number() OVER (ORDER BY ts DESC NULLS LAST, sensor_type, sample_count DESC NULLS LAST,
                                        building_id NULLS LAST, created_at DESC NULLS LAST) AS rn
  FROM sensor_readings WHERE room_id = p_room_id) WHERE rn <= 5""")
