"""Windowed readings with a watermark: bounded state, late events dropped.

Events later than ``delay`` behind the newest event time seen are dropped,
and a window is emitted once, final, when the watermark passes its end
(append mode), after which its state is freed.  Where windows that are still
open are wanted too, every change of a window is written (update mode) and
the newest version is kept on reading.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from campuspulse.operators import ingest, windows
from campuspulse.streaming import changelog


def watermarked_readings(records: DataFrame, rooms: DataFrame, window: str = "5 seconds",
                         delay: str = "10 minutes") -> DataFrame:
    """Flagged window readings of a record stream under a watermark of ``delay``."""
    events = ingest.enrich_rooms(ingest.decode_events(records), rooms).withWatermark("ts", delay)
    return windows.flagged_readings(events, window)


def start(records: DataFrame, rooms: DataFrame, table: str, checkpoint: str, window: str = "5 seconds",
          delay: str = "10 minutes", trigger: str | None = None) -> StreamingQuery:
    """Append each finalized window to the Parquet table at ``table``."""
    writer = (watermarked_readings(records, rooms, window, delay).writeStream.outputMode("append")
              .format("parquet").option("path", table)
              .option("checkpointLocation", os.path.join(checkpoint, "watermarked_readings")))
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def start_with_open_windows(records: DataFrame, rooms: DataFrame, table: str, checkpoint: str, window: str = "5 seconds",
                            delay: str = "10 minutes", trigger: str | None = None) -> StreamingQuery:
    """Write each change of a window, final or not, to the changelog at ``table``."""
    writer = watermarked_readings(records, rooms, window, delay).writeStream.outputMode("update").option(
        "checkpointLocation", os.path.join(checkpoint, "watermarked_changes")).foreachBatch(
        lambda df, bid: changelog.write_batch(df, table, bid))
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def current(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of every window, open ones included."""
    return changelog.read_latest(spark, table, ["window_start", *windows.WINDOW_KEYS]).select(*windows.READING_COLUMNS)
