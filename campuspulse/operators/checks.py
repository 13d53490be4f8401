"""Checks of measured against expected: energy spikes, calendar estimates and sensor nodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuspulse.functions.ids import ts_key, uuid_from_key
from campuspulse.functions.joins import broadcast_if_small
from campuspulse.operators.calendar import HOLIDAY_ROOM_TYPES, event_occupancy_by_venue
from campuspulse.operators.readings import compact_changelog

DAY_US = 86_400_000_000


def finite(column: str) -> Column:
    """Whether a value is there and is a finite number."""
    return F.coalesce(~F.isnan(column) & (F.abs(column) != float("inf")), F.lit(False))


def _measured(readings: DataFrame, sensor_type: str) -> DataFrame:
    """The current version of every window of one sensor type whose mean is a finite number."""
    return compact_changelog(readings.filter(F.col("sensor_type") == sensor_type)).filter(finite("avg_value"))


def energy_spikes(readings: DataFrame, factor: float = 3.0, days: int = 28, min_readings: int = 10) -> DataFrame:
    """Alerts for energy readings above ``factor`` times the mean of their room's last ``days`` days.

    A room's whole stretch is never in one task.  Of the days in the middle only
    their sums count; of the day at either end, the readings after the time of
    day or before it, which are summed up within that room and day.
    """
    rows = _measured(readings, "energy").select("room_id", "building_id", "ts", F.col("avg_value").alias("value"))
    at = F.unix_micros("ts")
    own = rows.select("*", at.alias("_at"), F.lit(True).alias("_own"))
    # Each reading also stands, without a value, at the moment where its stretch begins.
    begins = rows.select("*", (at - days * DAY_US).alias("_at"), F.lit(False).alias("_own"))
    placed = own.union(begins).withColumn("_day", F.floor(F.col("_at") / DAY_US)).withColumn(
        "_value", F.when(F.col("_own"), F.col("value")))
    room_day = Window.partitionBy("room_id", "_day")
    before = room_day.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)

    def part(of: str, whole: Column, until: Column) -> Column:
        """Before the reading on its own day, from the beginning of its stretch on the first day."""
        until = F.coalesce(until, F.lit(0))
        return F.when(F.col("_own"), until).otherwise(F.coalesce(whole, F.lit(0)) - until).alias(of)

    ends = placed.select("room_id", "building_id", "ts", "value",
                         part("total", F.sum("_value").over(room_day), F.sum("_value").over(before)),
                         part("count", F.count("_value").over(room_day), F.count("_value").over(before))).groupBy(
        "room_id", "building_id", "ts", "value").agg(F.sum("total").alias("total"), F.sum("count").alias("count"))
    daily = rows.groupBy("room_id", F.floor(at / DAY_US).alias("_day")).agg(F.sum("value").alias("_total"), F.count("*").alias("_count"))
    between = Window.partitionBy("room_id").orderBy("_day").rangeBetween(1 - days, -1)
    middle = daily.select("room_id", "_day", *(F.coalesce(F.sum(c).over(between), F.lit(0)).alias(c) for c in ("_total", "_count")))
    found = ends.withColumn("_day", F.floor(at / DAY_US)).join(middle, ["room_id", "_day"])
    count = F.col("count") + F.col("_count")
    judged = found.filter(count >= min_readings).withColumn("baseline", (F.col("total") + F.col("_total")) / count)
    return judged.filter(F.col("value") > factor * F.col("baseline")).select(
        uuid_from_key(F.lit("ENERGY_SPIKE"), ts_key("ts"), F.col("room_id"), F.col("building_id")).alias("alert_id"), "room_id", "building_id",
        F.lit("CRITICAL").alias("severity"), F.lit("ENERGY_SPIKE").alias("anomaly_type"),
        F.concat(F.lit("Anomaly detected for energy in "), "room_id").alias("message"), F.col("ts").alias("triggered_at"), "value", "baseline")


def calendar_fill_check(holidays: DataFrame, events: DataFrame, rooms: DataFrame, readings: DataFrame) -> DataFrame:
    """Planned against measured fill of each holiday and event, by room type.

    A room's measured fill on a day is its highest occupancy over its capacity.
    """
    seats = broadcast_if_small(rooms.filter("capacity > 0").select("room_id", "room_type", "capacity"))
    fill = _measured(readings, "occupancy").groupBy("room_id", F.to_date("ts").alias("date")).agg(F.max("avg_value").alias("_most")).join(
        seats, "room_id").select("room_id", "room_type", "date", (F.col("_most") / F.col("capacity")).alias("fill"))
    stack = ", ".join(f"'{t}', occupancy_{t}" for t in HOLIDAY_ROOM_TYPES)
    free = holidays.selectExpr("date", "holiday_id AS source_id", f"stack({len(HOLIDAY_ROOM_TYPES)}, {stack}) AS (room_type, planned_min)")
    free = free.filter("planned_min IS NOT NULL").withColumn("planned_max", F.col("planned_min"))
    booked = event_occupancy_by_venue(events, rooms).filter("factor_min IS NOT NULL AND factor_max IS NOT NULL").select(
        "room_id", "date", F.col("event_id").alias("source_id"), F.col("factor_min").alias("planned_min"), F.col("factor_max").alias("planned_max"))
    columns = ["kind", "source_id", "room_type", "planned_min", "planned_max"]
    pairs = fill.join(broadcast_if_small(free), ["room_type", "date"]).withColumn("kind", F.lit("holiday")).select(*columns, "fill").union(
        fill.join(broadcast_if_small(booked), ["room_id", "date"]).withColumn("kind", F.lit("event")).select(*columns, "fill"))
    return pairs.groupBy(*columns).agg(
        F.count("*").alias("room_days"), F.avg("fill").alias("measured_fill"),
        F.count_if(F.col("fill").between(F.col("planned_min"), F.col("planned_max"))).alias("within"))


def node_calibration(events: DataFrame) -> DataFrame:
    """How far each node's daily mean lies from that of the other nodes in its room, on average over the days with others."""
    days = events.filter(F.col("sensor_id").isNotNull() & finite("raw_value")).groupBy(
        F.col("sensor_id").alias("node_id"), "room_id", "sensor_type", F.to_date("ts").alias("_day")).agg(F.avg("raw_value").alias("_mean"))
    together = Window.partitionBy("room_id", "sensor_type", "_day")
    others = F.count("*").over(together) - 1
    offsets = days.select("*", others.alias("_others"), (F.sum("_mean").over(together) - F.col("_mean")).alias("_sum")).filter("_others > 0")
    return offsets.groupBy("node_id", "room_id", "sensor_type").agg(
        F.count("*").alias("days"), F.avg(F.col("_mean") - F.col("_sum") / F.col("_others")).alias("mean_offset"),
        F.min("_day").alias("first_day"), F.max("_day").alias("last_day"))
