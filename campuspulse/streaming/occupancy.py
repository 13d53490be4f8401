"""Live per-building occupancy per minute.

The stream keeps per (building, minute, room) partial aggregates in the
state store (update mode) and writes each batch's updated rows to a
changelog; the building figure sums each reporting room's mean, so it is
derived from the newest room rows when read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campuspulse.operators import ingest
from campuspulse.streaming import changelog

ROOM_KEYS = ("building_id", "window_start", "window_end", "room_id")


def room_minutes(events: DataFrame, window: str = "1 minute") -> DataFrame:
    """Occupancy events per building, window and room: count, sum and max of the raw value."""
    occ = events.filter((F.col("sensor_type") == "occupancy") & F.col("building_id").isNotNull())
    agg = occ.groupBy("building_id", F.window("ts", window).alias("w"), "room_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum("raw_value").alias("value_sum"),
        F.max("raw_value").alias("value_max"))
    return agg.select("building_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "room_id", "events", "value_sum", "value_max")


def building_minutes(rooms_per_window: DataFrame) -> DataFrame:
    """Fold room rows into one row per building and window."""
    return rooms_per_window.groupBy("building_id", "window_start", "window_end").agg(
        F.sum("events").alias("events"), F.count(F.lit(1)).alias("rooms_reporting"),
        F.sum(F.col("value_sum") / F.col("events")).alias("occupancy_sum"),
        F.max("value_max").alias("occupancy_max"))


def building_occupancy(enriched: DataFrame, window: str = "1 minute") -> DataFrame:
    """Batch form: per building and window, events, reporting rooms, sum of room means and peak."""
    return building_minutes(room_minutes(enriched, window))


def start(records: DataFrame, rooms: DataFrame, table: str, checkpoint: str, window: str = "1 minute",
          trigger: str | None = None) -> StreamingQuery:
    """Start the per-minute occupancy stream writing room rows to a changelog under ``table``."""
    events = ingest.enrich_rooms(ingest.decode_events(records), rooms)
    writer = room_minutes(events, window).writeStream.outputMode("update").option(
        "checkpointLocation", os.path.join(checkpoint, "building_occupancy")).foreachBatch(
        lambda df, bid: changelog.write_batch(df, table, bid))
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def current(spark: SparkSession, table: str) -> DataFrame:
    """Building rows from the newest version of every room row."""
    log = changelog.read_all(spark, table)
    cols = ["events", "value_sum", "value_max"]
    newest = log.groupBy(*ROOM_KEYS).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_v"))
    rooms = newest.select(*ROOM_KEYS, *[F.col(f"_v.{c}").alias(c) for c in cols])
    return building_minutes(rooms)
