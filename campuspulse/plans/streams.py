"""Streaming jobs run over the stored record dump, replayed as a file stream.

Each job drains the records available (``availableNow``), then returns the
tables it maintains, read back as batch DataFrames.  Checkpoints and
outputs go to a fresh folder under the shared folder.
"""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.operators import ingest, windows
from campuspulse.plans.common import resolve_as_of
from campuspulse.plans.ingest import ACCEPTED_EVENTS_CTE, FLAGGED_READINGS_SQL
from campuspulse.session import run_dir
from campuspulse.sources.stored import folders
from campuspulse.sources.streams import record_file_stream
from campuspulse.sources.tables import Tables, table_path
from campuspulse.streaming import node_offline, occupancy, publish, room_state, sensor_job, watermarked

DEFAULT_TIMEOUT = dt.timedelta(minutes=10)


def _records(spark: SparkSession, base: str) -> DataFrame:
    return record_file_stream(spark, table_path(base, "sensor_messages"))


def run_sensor_job(spark: SparkSession, base: str, settings: sensor_job.StreamSettings | None = None,
                   root: str | None = None) -> sensor_job.Outputs:
    """Replay the record dump through the sensor job until drained; returns its output folders."""
    settings = settings or sensor_job.StreamSettings(trigger=None)
    root = root or run_dir(spark, "sensor_stream")
    out = sensor_job.Outputs(os.path.join(root, "tables"))
    t = Tables(spark, base)
    queries = sensor_job.start(spark, _records(spark, base), t.rooms, out, os.path.join(root, "checkpoint"),
                               settings)
    sensor_job.run_until_drained(queries)
    return out


def sensor_stream_job(spark: SparkSession, base: str) -> DataFrame:
    """The readings history the streaming job produces from the record dump."""
    out = run_sensor_job(spark, base)
    return sensor_job.final_readings(spark, out).select(*windows.READING_COLUMNS)


def room_state_stream(spark: SparkSession, base: str) -> DataFrame:
    """The live room state after the streaming job has consumed the record dump."""
    out = run_sensor_job(spark, base)
    return room_state.state_rows(sensor_job.current_state(spark, out))


def node_offline_stream(spark: SparkSession, base: str, timeout: dt.timedelta = DEFAULT_TIMEOUT) -> DataFrame:
    """Heartbeat lapses detected by the streaming session tracker."""
    root = run_dir(spark, "node_lapses")
    table = os.path.join(root, "lapses")
    q = node_offline.start(_records(spark, base), table, os.path.join(root, "checkpoint"), timeout)
    q.awaitTermination()
    return node_offline.current_lapses(spark, table, timeout)


def node_offline_stream_trailing(spark: SparkSession, base: str, timeout: dt.timedelta = DEFAULT_TIMEOUT,
                                 as_of: dt.datetime | str | None = None) -> DataFrame:
    """Every heartbeat lapse until the stream stops at ``as_of`` (default: newest broker time), open ones included."""
    t, root = Tables(spark, base), run_dir(spark, "node_lapses")
    when = resolve_as_of(t.sensor_messages, "kafka_ts", as_of)
    table = os.path.join(root, "lapses")
    node_offline.start(_records(spark, base), table, os.path.join(root, "checkpoint"), timeout, as_of=when).awaitTermination()
    return node_offline.lapses_until(spark, table, t.node_status, timeout, when)


def notification_outbox(spark: SparkSession, base: str, timeout: dt.timedelta = DEFAULT_TIMEOUT) -> DataFrame:
    """The latest message of everything that the streams publish: room updates, alerts and offline notices.

    The sensor job and the heartbeat stream each publish in channels of their own.
    A client of each is handed what is new, and what it has received is returned.
    """
    out, root = run_sensor_job(spark, base), run_dir(spark, "offline_notices")
    notices = publish.Outbox(spark, os.path.join(root, "outbox"))
    node_offline.start(_records(spark, base), os.path.join(root, "lapses"), os.path.join(root, "checkpoint"), timeout,
                       publish=lambda lapses, batch_id: notices.append(publish.offline_notices(lapses), batch_id)).awaitTermination()
    inboxes = []
    for name, outbox in (("sensors", publish.Outbox(spark, out.outbox)), ("nodes", notices)):
        inbox = os.path.join(root, "clients", name)
        publish.hand_over(outbox, inbox)
        inboxes.append(publish.received(spark, inbox))
    return publish.latest(inboxes[0].union(inboxes[1])).select(*publish.PUBLISHED_COLUMNS)


def building_occupancy_stream(spark: SparkSession, base: str, window: str = "1 minute") -> DataFrame:
    """Per-building occupancy per minute maintained by a stream."""
    root = run_dir(spark, "building_occupancy")
    table = os.path.join(root, "rooms")
    q = occupancy.start(_records(spark, base), Tables(spark, base).rooms, table,
                        os.path.join(root, "checkpoint"), window)
    q.awaitTermination()
    return occupancy.current(spark, table).select(
        "building_id", "window_start", "window_end", "events", "rooms_reporting", "occupancy_sum", "occupancy_max")


def watermarked_window_aggregate(spark: SparkSession, base: str, delay: str = "10 minutes") -> DataFrame:
    """Windows, final and still open, of a stream that drops events later than ``delay``."""
    root = run_dir(spark, "watermarked")
    table = os.path.join(root, "readings")
    q = watermarked.start_with_open_windows(_records(spark, base), Tables(spark, base).rooms, table,
                                            os.path.join(root, "checkpoint"), delay=delay)
    q.awaitTermination()
    return watermarked.current(spark, table)


# --- batch backfill ----------------------------------------------------------------------------------

def backfill_readings(spark: SparkSession, base: str, history: str, first_day: dt.date | None = None,
                      last_day: dt.date | None = None, window: str = "5 seconds") -> DataFrame:
    """Recompute the windows whose start falls in [first_day, last_day] (every day when no range is
    given) and replace those days in the day-partitioned history table at ``history``; other days
    are untouched, and a rerun writes the same rows again instead of adding a copy."""
    t = Tables(spark, base)
    events = ingest.enrich_rooms(ingest.decode_events(t.sensor_messages), t.rooms)
    in_range = None
    if first_day is not None and last_day is not None:
        in_range = F.col("day").between(F.lit(first_day), F.lit(last_day))
        events = events.filter(F.to_date("ts").between(F.lit(first_day), F.lit(last_day)))
    readings = windows.flagged_readings(events, window).withColumn("day", F.to_date("window_start"))
    if in_range is not None:
        readings = readings.filter(in_range)
    days = {name: d for name in folders(spark, history) if (d := re.fullmatch(r"day=(\d{4}-\d\d-\d\d)", name))}
    before = {name: set(folders(spark, f"{history}/{name}", files=True)) for name, d in days.items()
              if in_range is None or str(first_day) <= d[1] <= str(last_day)}
    # Range partitioning on (day, room, sensor): each task writes one or two day folders, and a
    # heavy day is split over as many tasks as its size needs instead of landing in one.
    (readings.repartitionByRange("day", "room_id", "sensor_type").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(history))
    for name, files in before.items():  # a day that the write has left alone has no windows any more
        if files == set(folders(spark, f"{history}/{name}", files=True)):
            readings.drop("day").limit(0).write.mode("overwrite").parquet(f"{history}/{name}")
    stored = spark.read.schema(readings.schema).parquet(history)
    if in_range is not None:
        stored = stored.filter(in_range)
    return stored.select(*windows.READING_COLUMNS)


def readings_backfill(spark: SparkSession, base: str, first_day=None, last_day=None) -> DataFrame:
    """Backfill a fresh history table (every day with events unless a range is given)."""
    return backfill_readings(spark, base, run_dir(spark, "readings_history"), first_day, last_day)


# --- oracle SQL ------------------------------------------------------------------------------------


def _round2(col: str) -> str:
    """Two-decimal rounding of the shortest decimal text of a double, half away from zero."""
    return f"round(CAST(CAST(round({col}, 9) AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE"


ROOM_STATE_STREAM_SQL = "WITH flagged AS (" + FLAGGED_READINGS_SQL + f""")
SELECT room_id, sensor_type, window_end AS last_updated, {_round2('avg_value')} AS avg_value,
       {_round2('min_value')} AS min_value, {_round2('max_value')} AS max_value, sample_count, anomaly_flag,
       CASE WHEN anomaly_flag THEN anomaly_type END AS anomaly_type
FROM (SELECT *, row_number() OVER (PARTITION BY room_id, sensor_type
             ORDER BY window_end DESC, sample_count DESC, building_id ASC NULLS LAST, avg_value DESC,
                      min_value DESC, max_value DESC) AS rn FROM flagged)
WHERE rn = 1
"""

BUILDING_OCCUPANCY_STREAM_SQL = "WITH " + ACCEPTED_EVENTS_CTE + """,
rooms_min AS (
  SELECT building_id, to_timestamp(floor(timestamp_ms / 60000) * 60) AS window_start,
         to_timestamp(floor(timestamp_ms / 60000) * 60 + 60) AS window_end, room_id,
         count(*) AS events, avg(raw_value) AS room_mean, max(raw_value) AS value_max
  FROM enriched WHERE sensor_type = 'occupancy' AND building_id IS NOT NULL
  GROUP BY ALL
)
SELECT building_id, window_start, window_end, sum(events) AS events, count(*) AS rooms_reporting,
       sum(room_mean) AS occupancy_sum, max(value_max) AS occupancy_max
FROM rooms_min GROUP BY ALL
"""
