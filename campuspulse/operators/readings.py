"""Questions answered from the stored readings history.

Newest-row questions use a ranking window filtered to the first rows; Spark
plans that as a window group limit, which keeps only the top rows of each
key on the map side before the shuffle, so a hot room costs one row per
partition, not its whole history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuspulse.functions.joins import broadcast_if_small
from campuspulse.functions.ordering import TIE_BREAK_COLUMNS, reading_order, reading_order_any_sensor

#: Sensor types a room has when its sensor list is not recorded.
DEFAULT_ROOM_SENSORS = ("occupancy", "temperature", "energy")


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1,
               rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of each key in a total order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def latest_per_room(readings: DataFrame, sensor_type: str = "occupancy") -> DataFrame:
    """Each room's newest reading of one sensor type (exact match)."""
    rows = first_rows(readings.filter(F.col("sensor_type") == sensor_type), ["room_id"], reading_order())
    return rows.select("room_id", "building_id", "sensor_type", "avg_value", "ts",
                       "anomaly_flag", "anomaly_type")


def latest_occupancy(readings: DataFrame) -> DataFrame:
    """Each room's newest occupancy count."""
    rows = first_rows(readings.filter(F.col("sensor_type") == "occupancy"), ["room_id"], reading_order())
    return rows.select("room_id", "building_id", "ts", F.col("avg_value").alias("occupancy_count"),
                       "anomaly_flag", "anomaly_type")


def latest_per_sensor(readings: DataFrame, room_id: str | None = None) -> DataFrame:
    """Each room's newest reading of every sensor type."""
    if room_id is not None:
        readings = readings.filter(F.col("room_id") == room_id)
    rows = first_rows(readings, ["room_id", "sensor_type"], reading_order())
    return rows.select("room_id", "building_id", "sensor_type", "avg_value", "min_value", "max_value",
                       "sample_count", "ts", "anomaly_flag", "anomaly_type")


def last_readings(readings: DataFrame, room_id: str | None = None, n: int = 5) -> DataFrame:
    """A room's ``n`` newest readings across all sensor types, ranked."""
    if room_id is not None:
        readings = readings.filter(F.col("room_id") == room_id)
    rows = first_rows(readings, ["room_id"], reading_order_any_sensor(), n, rank_col="rank")
    return rows.select("room_id", F.col("rank").cast("int").alias("rank"), "sensor_type", "avg_value",
                       "min_value", "max_value", "ts", "anomaly_flag")


def room_history(readings: DataFrame, as_of: dt.datetime, room_id: str | None = None,
                 sensor_type: str = "occupancy", hours: int = 24) -> DataFrame:
    """Readings of one room and sensor from ``as_of - hours`` on (no upper bound), oldest first."""
    cond = (F.col("sensor_type") == sensor_type) & (F.col("ts") >= _ts(as_of - dt.timedelta(hours=hours)))
    if room_id is not None:
        cond = cond & (F.col("room_id") == room_id)
    return readings.filter(cond).select(
        "ts", "room_id", "building_id", "sensor_type", "avg_value", "min_value", "max_value",
        "sample_count", "anomaly_flag", "anomaly_type").orderBy("ts")


def readings_range(readings: DataFrame, start_ts: dt.datetime, end_ts: dt.datetime,
                   room_id: str | None = None, sensor_type: str | None = None) -> DataFrame:
    """A room's readings with ``start_ts <= ts <= end_ts``, optionally of one sensor type."""
    cond = F.col("ts").between(_ts(start_ts), _ts(end_ts))
    if room_id is not None:
        cond = cond & (F.col("room_id") == room_id)
    if sensor_type is not None:
        cond = cond & (F.col("sensor_type") == sensor_type)
    return readings.filter(cond).select(
        "ts", "sensor_type", "avg_value", "min_value", "max_value").orderBy("ts")


def recent_anomalies(readings: DataFrame, as_of: dt.datetime, hours: int = 1) -> DataFrame:
    """Flagged readings from ``as_of - hours`` on, newest first."""
    cond = F.coalesce(F.col("anomaly_flag"), F.lit(False)) & \
        (F.col("ts") >= _ts(as_of - dt.timedelta(hours=hours)))
    return readings.filter(cond).select(
        "ts", "room_id", "building_id", "sensor_type", "avg_value", "anomaly_type").orderBy(F.desc("ts"))


def building_summary(readings: DataFrame, rooms: DataFrame, as_of: dt.datetime,
                     building_id: str | None = None, hours: int = 1) -> DataFrame:
    """Per room and sensor of a building: summary of recent window means.

    The building is the room's, not the reading's.  Min and max are of the
    window means, as the dashboard shows them.
    """
    lookup = rooms.select("room_id", F.col("building_id").alias("_room_building"))
    if building_id is not None:
        lookup = lookup.filter(F.col("_room_building") == building_id)
    recent = readings.filter(F.col("ts") >= _ts(as_of - dt.timedelta(hours=hours)))
    joined = recent.join(broadcast_if_small(lookup), on="room_id", how="inner")
    return joined.groupBy("room_id", "sensor_type").agg(
        F.avg("avg_value").alias("avg_value"),
        F.min("avg_value").alias("min_value"),
        F.max("avg_value").alias("max_value"),
        F.max("ts").alias("last_updated"),
        F.bool_or("anomaly_flag").alias("has_anomaly"),
    )


def hourly_readings(readings: DataFrame, sensor_type: str | None = None) -> DataFrame:
    """Hourly roll-up per room and sensor type: plain mean of window means."""
    if sensor_type is not None:
        readings = readings.filter(F.col("sensor_type") == sensor_type)
    return readings.groupBy("room_id", F.date_trunc("hour", "ts").alias("hour"), "sensor_type").agg(
        F.avg("avg_value").alias("value_avg"),
        F.min("min_value").alias("value_min"),
        F.max("max_value").alias("value_max"),
        F.count(F.lit(1)).alias("sample_count"),
        F.when(F.bool_or(F.coalesce("anomaly_flag", F.lit(False))), 1).otherwise(0).alias("anomalies_detected"),
    )


def hourly_anomalies(readings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Flagged readings of the 24 hours before ``as_of`` (strict) counted per hour, room and sensor."""
    cond = F.coalesce(F.col("anomaly_flag"), F.lit(False)) & \
        (F.col("ts") > _ts(as_of - dt.timedelta(hours=24)))
    return readings.filter(cond).groupBy(
        F.date_trunc("hour", "ts").alias("hour"), "room_id", "sensor_type").agg(
        F.count(F.lit(1)).alias("anomaly_count"),
        F.max("anomaly_type").alias("primary_anomaly_type"))


def room_status(rooms: DataFrame, readings: DataFrame, room_id: str | None = None) -> DataFrame:
    """One status row per room folding each sensor's newest reading into a map."""
    if room_id is not None:
        rooms = rooms.filter(F.col("room_id") == room_id)
        readings = readings.filter(F.col("room_id") == room_id)
    newest = first_rows(readings, ["room_id", "sensor_type"], reading_order()).select(
        "room_id", "sensor_type", "avg_value", "min_value", "max_value", "ts", "anomaly_flag", "anomaly_type")
    folded = newest.groupBy("room_id").agg(
        F.map_from_entries(F.collect_list(F.struct(
            "sensor_type",
            F.struct(F.col("avg_value").alias("value"), F.col("min_value").alias("min"),
                     F.col("max_value").alias("max"), "ts")))).alias("sensors"),
        F.bool_or(F.coalesce("anomaly_flag", F.lit(False))).alias("has_anomaly"),
        F.max(F.when(F.col("anomaly_flag"), F.struct("sensor_type", "anomaly_type"))).alias("_flagged"),
        F.max("ts").alias("last_updated"),
    )
    empty = F.map_from_entries(F.array().cast(
        "array<struct<sensor_type:string,v:struct<value:double,min:double,max:double,ts:timestamp>>>"))
    joined = rooms.select("room_id", "name", "building_id").join(folded, on="room_id", how="left")
    has = F.coalesce(F.col("has_anomaly"), F.lit(False))
    return joined.select(
        "room_id", "name", "building_id",
        F.coalesce(F.col("sensors"), empty).alias("sensors"),
        has.alias("has_anomaly"),
        F.col("_flagged.anomaly_type").alias("anomaly_type"),
        "last_updated",
        F.when(has, "CRITICAL").otherwise("OK").alias("status"),
    )


def current_room_status(rooms: DataFrame, buildings: DataFrame, readings: DataFrame,
                        sensor_type: str | None = None) -> DataFrame:
    """Every room with its building name and its single newest reading."""
    if sensor_type is not None:
        readings = readings.filter(F.col("sensor_type") == sensor_type)
    newest = first_rows(readings, ["room_id"], reading_order_any_sensor()).select(
        "room_id", "sensor_type", F.col("avg_value").alias("value"), F.col("min_value").alias("value_min"),
        F.col("max_value").alias("value_max"), "anomaly_flag", "anomaly_type",
        F.col("ts").alias("last_reading_ts"))
    names = broadcast_if_small(buildings.select("building_id", F.col("name").alias("building_name")))
    base = rooms.select("room_id", "name", "building_id", "floor", "capacity").join(
        names, on="building_id", how="left")
    joined = base.join(newest, on="room_id", how="left")
    return joined.select(
        "room_id", "name", "building_id", "floor", "capacity", "building_name", "sensor_type", "value",
        "value_min", "value_max", "anomaly_flag", "anomaly_type", "last_reading_ts",
        F.when(F.coalesce("anomaly_flag", F.lit(False)), "CRITICAL").otherwise("OK").alias("status"))


def compact_changelog(readings: DataFrame) -> DataFrame:
    """One current version per window key of a history holding re-emitted windows.

    The kept version has the latest ``created_at``, then the largest
    ``sample_count``, then the largest ``avg_value`` (nulls lose each
    comparison).  It is a plain aggregation (``max_by`` over a struct), so
    partial aggregation collapses versions before the shuffle.
    """
    keys = ["ts", "room_id", "building_id", "sensor_type"]
    rest = ["avg_value", "min_value", "max_value", "sample_count", "anomaly_flag", "anomaly_type",
            "window_start", "window_end", "created_at"]
    order = F.struct("created_at", "sample_count", "avg_value", *TIE_BREAK_COLUMNS)
    agg = readings.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), order).alias("_k"), F.count(F.lit(1)).alias("versions"))
    return agg.select(*keys, *[F.col(f"_k.{c}").alias(c) for c in rest], "versions")


def daily_energy_by_building(readings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Daily energy per building; a reading without a building takes its room's."""
    lookup = broadcast_if_small(rooms.select("room_id", F.col("building_id").alias("_room_building")))
    energy = readings.filter(F.col("sensor_type") == "energy").join(lookup, on="room_id", how="left")
    energy = energy.withColumn("_bld", F.coalesce("building_id", "_room_building")).filter(
        F.col("_bld").isNotNull())
    return energy.groupBy(F.col("_bld").alias("building_id"), F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("room_id").alias("rooms"),
        F.avg("avg_value").alias("energy_avg"),
        F.max("max_value").alias("energy_max"),
        F.sum("avg_value").alias("energy_sum"),
    )


def hourly_occupancy(readings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Hourly occupancy per room with capacity and fill ratio."""
    hourly = readings.filter(F.col("sensor_type") == "occupancy").groupBy(
        "room_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.avg("avg_value").alias("occupancy_avg"),
        F.max("avg_value").alias("occupancy_peak"),
        F.count(F.lit(1)).alias("readings"))
    caps = broadcast_if_small(rooms.select("room_id", "capacity"))
    joined = hourly.join(caps, on="room_id", how="left")
    return joined.select(
        "room_id", "hour", "occupancy_avg", "occupancy_peak", "readings", "capacity",
        F.when(F.col("capacity") != 0, F.col("occupancy_avg") / F.col("capacity")).alias("fill_ratio"))


def occupancy_over_capacity(readings: DataFrame, rooms: DataFrame, fixed_threshold: float = 120.0) -> DataFrame:
    """Occupancy windows above the room's own capacity, next to the fixed rule."""
    caps = broadcast_if_small(rooms.select("room_id", F.col("building_id").alias("_room_building"), "capacity"))
    occ = readings.filter(F.col("sensor_type") == "occupancy").select("ts", "room_id", "avg_value")
    joined = occ.join(caps, on="room_id", how="inner").filter(F.col("avg_value") > F.col("capacity"))
    return joined.select(
        "ts", "room_id", F.col("_room_building").alias("building_id"), "capacity", "avg_value",
        (F.col("avg_value") - F.col("capacity")).alias("excess"),
        (F.col("avg_value") > F.lit(fixed_threshold)).alias("fixed_rule"))


def anomaly_rate_daily(readings: DataFrame) -> DataFrame:
    """Share of flagged windows per building, sensor type and day."""
    return readings.groupBy("building_id", "sensor_type", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if(F.col("anomaly_flag")).alias("flagged"),
        F.count_if(F.col("anomaly_flag").isNull()).alias("unknown_flag"),
    ).withColumn("rate", F.col("flagged") / F.col("windows"))


def readings_quantiles_approx(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily quartiles and 95th percentile of window means per sensor type.

    A mergeable quantile sketch per group: memory per group is bounded by
    ``accuracy``, not by the group's size; rank error is at most 1/accuracy.
    """
    vals = readings.filter(F.col("avg_value").isNotNull() & ~F.isnan("avg_value"))
    q = F.percentile_approx("avg_value", [0.25, 0.5, 0.75, 0.95], accuracy)
    return vals.groupBy("sensor_type", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "sensor_type", "day", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"), F.col("_q")[3].alias("q95"))


def silent_rooms(rooms: DataFrame, readings: DataFrame, as_of: dt.datetime, hours: int = 24,
                 default_sensors: Sequence[str] = DEFAULT_ROOM_SENSORS) -> DataFrame:
    """Room and sensor pairs with no reading in ``[as_of - hours, as_of]``."""
    defaults = F.array(*[F.lit(s) for s in default_sensors])
    pairs = rooms.select("room_id", "building_id", F.explode(F.array_distinct(
        F.coalesce(F.col("sensors"), defaults))).alias("sensor_type"))
    last = readings.filter(F.col("ts") <= _ts(as_of)).groupBy("room_id", "sensor_type").agg(
        F.max("ts").alias("last_ts"))
    joined = pairs.join(last, on=["room_id", "sensor_type"], how="left")
    cutoff = _ts(as_of - dt.timedelta(hours=hours))
    return joined.filter(F.col("last_ts").isNull() | (F.col("last_ts") < cutoff)).select(
        "room_id", "building_id", "sensor_type", "last_ts")
