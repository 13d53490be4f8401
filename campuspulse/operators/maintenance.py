"""Table maintenance expressed as DataFrame operations: defaults, checks,
insert-if-absent, cascading deletes, retention and storage layout.

Parquet tables are never updated in place; every change yields a new
snapshot that the caller writes next to the old one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuspulse.functions.ids import uuid_from_key
from campuspulse.functions.joins import broadcast_if_small

#: Room types the rooms table accepts (``hallway`` included).
ROOM_TYPES = ("classroom", "lab", "library", "canteen", "office", "auditorium", "hostel", "server_room",
              "outdoor", "restroom", "other", "hallway")
SEVERITIES = ("INFO", "WARNING", "CRITICAL")
PREDICTION_TYPES = ("energy", "occupancy")


# --- defaults -------------------------------------------------------------------------

def _default_exprs(now: dt.datetime) -> dict[str, dict[str, Column]]:
    """Declared column defaults per table, as expressions over the incoming row."""
    ts = F.lit(now).cast("timestamp")
    row = F.to_json(F.struct(F.col("*")))
    copy = F.row_number().over(Window.partitionBy(row).orderBy(row))  # equal incoming rows get ids of their own
    return {
        "rooms": {
            "capacity": F.lit(30),
            "sensors": F.array(F.lit("occupancy"), F.lit("temperature"), F.lit("energy")),
            "weekend_active": F.lit(False),
            "has_hvac": F.lit(True),
            "created_at": ts,
            "updated_at": ts,
        },
        "alerts": {
            "alert_id": uuid_from_key(row, copy.cast("string")),
            "triggered_at": ts,
            "resolved": F.lit(False),
            "created_at": ts,
            "updated_at": ts,
        },
        "holidays": {
            "holiday_id": uuid_from_key(row, copy.cast("string")),
            "occupancy_classroom": F.lit(0.0),
            "occupancy_lab": F.lit(0.0),
            "occupancy_library": F.lit(0.0),
            "occupancy_canteen": F.lit(0.15),
            "occupancy_office": F.lit(0.0),
            "occupancy_auditorium": F.lit(0.0),
            "occupancy_hostel": F.lit(0.70),
            "occupancy_outdoor": F.lit(0.01),
            "occupancy_other": F.lit(0.0),
            "created_at": ts,
        },
    }


def apply_defaults(incoming: DataFrame, table: str, schema: T.StructType, now: dt.datetime) -> DataFrame:
    """Fill the columns ``incoming`` omits with the table's declared defaults.

    Only absent columns are filled: an explicit null stays null, as with
    an ``INSERT`` that names the column.  Generated ids hash the incoming
    row so a replay produces the same id.  Columns without a default are
    null.  The result has exactly ``schema``.
    """
    defaults = _default_exprs(now).get(table, {})
    present = set(incoming.columns)
    fill = {f.name: defaults[f.name].cast(f.dataType) if f.name in defaults else F.lit(None).cast(f.dataType)
            for f in schema.fields if f.name not in present}
    filled = incoming.withColumns(fill) if fill else incoming
    return filled.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# --- insert if absent -----------------------------------------------------------------

def insert_if_absent(table: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """The table plus incoming rows whose key is new; the stored row wins, one row per new key."""
    keys = list(key)
    fresh = incoming.dropDuplicates(keys).join(table.select(*keys), on=keys, how="left_anti")
    return table.unionByName(fresh.select(*table.columns))


# --- constraint checks ----------------------------------------------------------------

def _violations(df: DataFrame, table: str, row_id: str, checks: Mapping[str, Column]) -> DataFrame:
    """Rows failing row-level checks; a check fails only when it is false (null passes)."""
    failed = F.filter(F.array(*[F.when(~F.coalesce(cond, F.lit(True)), F.lit(name))
                                for name, cond in checks.items()]), lambda x: x.isNotNull())
    return df.select(F.lit(table).alias("table_name"), F.col(row_id).cast("string").alias("row_id"),
                     F.explode(failed).alias("check_name"))


def _duplicates(df: DataFrame, table: str, row_id: str, col: str) -> DataFrame:
    dup = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return df.join(dup.select(col), on=col, how="inner").select(
        F.lit(table).alias("table_name"), F.col(row_id).cast("string").alias("row_id"),
        F.lit(f"unique_{col}").alias("check_name"))


def _orphans(df: DataFrame, table: str, row_id: str, col: str, parent: DataFrame, parent_key: str) -> DataFrame:
    keys = broadcast_if_small(parent.select(F.col(parent_key).alias(col)).filter(F.col(col).isNotNull()).distinct())
    return df.filter(F.col(col).isNotNull()).join(keys, on=col, how="left_anti").select(
        F.lit(table).alias("table_name"), F.col(row_id).cast("string").alias("row_id"),
        F.lit(f"fk_{col}").alias("check_name"))


def _not_null(cols: Sequence[str]) -> dict[str, Column]:
    return {f"not_null_{c}": F.col(c).isNotNull() for c in cols}


def check_constraints(t) -> DataFrame:
    """Rows breaking the declared keys, foreign keys, enumerations and value checks.

    ``t`` exposes the tables as attributes (buildings, rooms, alerts,
    node_status, ml_predictions, academic_terms, calendar_events, holidays,
    sensor_readings).  One row per table, row id and check with the number
    of failing rows.
    """
    b, r, a, n, p = t.buildings, t.rooms, t.alerts, t.node_status, t.ml_predictions
    terms, ev, hol, rd = t.academic_terms, t.calendar_events, t.holidays, t.sensor_readings
    parts = [
        _violations(b, "buildings", "building_id", _not_null(["name", "floors"])),
        _violations(r, "rooms", "room_id", {
            **_not_null(["name", "building_id", "floor", "capacity"]),
            "enum_room_type": F.col("room_type").isin(*ROOM_TYPES)}),
        _violations(a, "alerts", "alert_id", {
            **_not_null(["room_id", "severity", "message"]),
            "enum_severity": F.col("severity").isin(*SEVERITIES),
            "resolved_time": F.col("resolved") == F.col("resolved_at").isNotNull()}),
        _violations(p, "ml_predictions", "prediction_id", {
            **_not_null(["ts", "room_id", "prediction_type", "predicted_value", "confidence", "valid_until"]),
            "enum_prediction_type": F.col("prediction_type").isin(*PREDICTION_TYPES)}),
        _violations(terms, "academic_terms", "term_id", {"date_order": F.col("start_date") < F.col("end_date")}),
        _violations(ev, "calendar_events", "event_id", {
            "date_order": F.col("start_date") <= F.col("end_date"),
            "fill_order": F.col("occupancy_factor_min") <= F.col("occupancy_factor_max")}),
        _violations(rd, "sensor_readings", "room_id",
                    _not_null(["ts", "room_id", "building_id", "sensor_type", "avg_value"])),
        _duplicates(b, "buildings", "building_id", "building_id"),
        _duplicates(r, "rooms", "room_id", "room_id"),
        _duplicates(a, "alerts", "alert_id", "alert_id"),
        _duplicates(n, "node_status", "node_id", "node_id"),
        _duplicates(p, "ml_predictions", "prediction_id", "prediction_id"),
        _duplicates(terms, "academic_terms", "term_id", "term_id"),
        _duplicates(ev, "calendar_events", "event_id", "event_id"),
        _duplicates(hol, "holidays", "holiday_id", "holiday_id"),
        _duplicates(hol, "holidays", "holiday_id", "date"),
        _orphans(r, "rooms", "room_id", "building_id", b, "building_id"),
        _orphans(a, "alerts", "alert_id", "room_id", r, "room_id"),
        _orphans(n, "node_status", "node_id", "room_id", r, "room_id"),
        _orphans(p, "ml_predictions", "prediction_id", "room_id", r, "room_id"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.groupBy("table_name", "row_id", "check_name").agg(F.count(F.lit(1)).alias("violations"))


# --- cascading delete ------------------------------------------------------------------

def cascade_delete(t, building_ids: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove buildings and what hangs on them, as ``ON DELETE CASCADE`` would.

    ``building_ids`` has one column ``building_id``.  Returns the per-table
    counts and the surviving tables (readings have no link and stay).  Each
    table is marked once by a join with the (broadcast) removed keys; the
    counts and the survivors both come from the marked rows.
    """
    ids = broadcast_if_small(building_ids.select("building_id").distinct().withColumn("_rm", F.lit(True)))
    removed_rooms = broadcast_if_small(
        t.rooms.join(ids, on="building_id", how="inner").select("room_id").distinct().withColumn("_rm", F.lit(True)))
    marked = {
        "buildings": t.buildings.join(ids, on="building_id", how="left"),
        "rooms": t.rooms.join(ids, on="building_id", how="left"),
        "alerts": t.alerts.join(removed_rooms, on="room_id", how="left"),
        "node_status": t.node_status.join(removed_rooms, on="room_id", how="left"),
        "ml_predictions": t.ml_predictions.join(removed_rooms, on="room_id", how="left"),
    }
    kept, counts = {}, None
    for name, df in marked.items():
        original = getattr(t, name).columns
        kept[name] = df.filter(F.col("_rm").isNull()).select(*original)
        row = df.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(F.col("_rm")).alias("rows_removed")).select(
            F.lit(name).alias("table_name"), "rows_before", "rows_removed",
            (F.col("rows_before") - F.col("rows_removed")).alias("rows_after"))
        counts = row if counts is None else counts.unionByName(row)
    readings = t.sensor_readings.agg(F.count(F.lit(1)).alias("rows_before")).select(
        F.lit("sensor_readings").alias("table_name"), "rows_before", F.lit(0).cast("long").alias("rows_removed"),
        F.col("rows_before").alias("rows_after"))
    return counts.unionByName(readings), kept


# --- retention and layout -----------------------------------------------------------------

def with_day(readings: DataFrame) -> DataFrame:
    """Readings with their UTC ``day``, the partition column of the stored history."""
    cols = ["ts", "room_id", "building_id", "sensor_type", "avg_value", "min_value", "max_value", "sample_count",
            "anomaly_flag", "anomaly_type", "window_start", "window_end", "created_at"]
    return readings.select(F.to_date("ts").alias("day"), *cols)


def retention_cutoff(as_of: dt.datetime, keep_days: int = 90) -> dt.date:
    """First UTC day kept: the date of ``as_of - keep_days``; a time without a zone is UTC."""
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc)
    return (as_of - dt.timedelta(days=keep_days)).date()


def retained(readings_by_day: DataFrame, as_of: dt.datetime, keep_days: int = 90) -> DataFrame:
    """Rows of whole days on or after the retention cutoff (prunes day partitions)."""
    return readings_by_day.filter(F.col("day") >= F.lit(retention_cutoff(as_of, keep_days)))
