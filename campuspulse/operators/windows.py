"""Event-time windows over accepted events, and the threshold classification.

The window aggregate is written once and used by the batch backfill, the
streaming job and the hourly roll-ups, so all of them agree on alignment
(epoch-aligned tumbling windows) and on grouping (a null building is a
group of its own).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuspulse.functions.anomaly_rules import DEFAULT_RULES, Rule, anomaly_type

WINDOW_KEYS = ("room_id", "building_id", "sensor_type")

READING_COLUMNS = (
    "ts", "room_id", "building_id", "sensor_type", "avg_value", "min_value", "max_value",
    "sample_count", "anomaly_flag", "anomaly_type", "window_start", "window_end",
)


def window_aggregate(events: DataFrame, window: str = "5 seconds") -> DataFrame:
    """Tumbling event-time windows by room, building and sensor type.

    ``ts`` of the result is the window end, as stored in the history.  No
    event is dropped for lateness; a watermark, when wanted, is set on the
    input by the caller.
    """
    agg = events.groupBy(F.window("ts", window).alias("w"), *WINDOW_KEYS).agg(
        F.avg("raw_value").alias("avg_value"),
        F.min("raw_value").alias("min_value"),
        F.max("raw_value").alias("max_value"),
        F.count(F.lit(1)).alias("sample_count"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        F.col("w.end").alias("ts"), *WINDOW_KEYS,
        "avg_value", "min_value", "max_value", "sample_count",
    )


def classify_anomaly(readings: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES,
                     value_col: str = "avg_value") -> DataFrame:
    """Add ``anomaly_type`` (first matching rule) and ``anomaly_flag``."""
    kind = anomaly_type("sensor_type", value_col, rules)
    return readings.withColumn("anomaly_flag", kind.isNotNull()).withColumn("anomaly_type", kind)


def flagged_readings(events: DataFrame, window: str = "5 seconds",
                     rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Window aggregates with their anomaly columns, in the stored column order."""
    return classify_anomaly(window_aggregate(events, window), rules).select(*READING_COLUMNS)


def reclassify_readings(readings: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Re-derive type and flag of stored readings from the rules, ignoring stored flags."""
    return classify_anomaly(
        readings.select("ts", "room_id", "building_id", "sensor_type", "avg_value", "sample_count"),
        rules)


def readings_from_events_hourly(events: DataFrame, window: str = "5 seconds",
                                rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Hourly sample-weighted readings straight from events.

    Hour is the event's own hour (not the window end).  ``flagged_windows``
    counts the hour's windows whose mean breaks a rule; windows never cross
    an hour boundary when their length divides an hour.
    """
    keys = [*WINDOW_KEYS, F.date_trunc("hour", "ts").alias("hour")]
    windows = classify_anomaly(
        events.groupBy(*keys, F.window("ts", window).alias("w")).agg(
            F.sum("raw_value").alias("_sum"), F.count(F.lit(1)).alias("_n"),
            F.min("raw_value").alias("_min"), F.max("raw_value").alias("_max"),
        ).withColumn("avg_value", F.col("_sum") / F.col("_n")),
        rules)
    return windows.groupBy(*WINDOW_KEYS, "hour").agg(
        F.sum("_n").alias("samples"),
        (F.sum("_sum") / F.sum("_n")).alias("value_avg"),
        F.min("_min").alias("value_min"),
        F.max("_max").alias("value_max"),
        F.count_if("anomaly_flag").alias("flagged_windows"),
    ).select("room_id", "building_id", "sensor_type", "hour", "samples", "value_avg",
             "value_min", "value_max", "flagged_windows")
