"""The sensor streaming job.

Raw records become five-second windowed readings with threshold flags.
Two streaming queries share the record source:

* the quarantine query appends every rejected record, with its reason, to
  a dead-letter table (a file sink, exactly once through its own log);
* the readings query keeps windowed aggregates in the state store (update
  mode, optional watermark) and hands every micro-batch of updated windows
  to :func:`process_batch`, which writes the readings changelog, the live
  room state, the room-update and alert events, and appends new alerts.

Every output of a batch goes to ``.../batch_id=<n>`` with overwrite, so a
batch replayed after a stop replaces its own first attempt; the checkpoint
holds offsets and window state, so a restart neither loses nor double
counts events.  The final readings are the newest version of each window.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campuspulse.functions.anomaly_rules import DEFAULT_RULES, Rule
from campuspulse.operators import alerts as alert_ops
from campuspulse.operators import ingest, windows
from campuspulse.streaming import changelog, publish, room_state

READINGS_KEYS = ("window_start", "room_id", "building_id", "sensor_type")


@dataclass(frozen=True)
class StreamSettings:
    """Window length, trigger and lateness settings of the sensor job."""
    window: str = "5 seconds"
    trigger: str | None = "5 seconds"   # processing-time interval; None drains what is available, then stops
    watermark: str | None = None          # None keeps every late event (state is then unbounded)
    rules: tuple[Rule, ...] = DEFAULT_RULES


@dataclass(frozen=True)
class Outputs:
    """Folders the job writes, all under one root."""
    root: str

    @property
    def readings(self) -> str:
        return os.path.join(self.root, "readings_changelog")

    @property
    def state(self) -> str:
        return os.path.join(self.root, "room_state")

    @property
    def outbox(self) -> str:
        return os.path.join(self.root, "outbox")

    @property
    def alerts_added(self) -> str:
        return os.path.join(self.root, "alerts_added")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")


def readings_stream(records: DataFrame, rooms: DataFrame, settings: StreamSettings) -> DataFrame:
    """Accepted, enriched events aggregated into flagged windows (a streaming DataFrame)."""
    events = ingest.enrich_rooms(ingest.decode_events(records), rooms)
    if settings.watermark:
        events = events.withWatermark("ts", settings.watermark)
    return windows.flagged_readings(events, settings.window, settings.rules)


class BatchWriter:
    """Writes each micro-batch of updated windows to every output, idempotently.

    A batch costs the same however long the job has run: alerts are appended
    without a look at earlier ones, and readers drop repeated ids.
    """

    def __init__(self, spark: SparkSession, out: Outputs) -> None:
        self.spark, self.out = spark, out
        self.readings = changelog.MergedLog(spark, out.readings, READINGS_KEYS)
        self.alerts = changelog.MergedLog(spark, out.alerts_added, ["alert_id"])
        self.state = changelog.MergedLog(spark, out.state, ["room_id", "sensor_type"],
                                         fold=partial(room_state.merge_state, None))
        self.outbox = publish.Outbox(spark, out.outbox)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if batch.isEmpty():
                return
            self.readings.write(batch.withColumn("created_at", F.current_timestamp()), batch_id)
            self.state.write(room_state.merge_state(None, room_state.state_candidates(batch)), batch_id)
            events = alert_ops.alert_events(batch)
            self.alerts.write(alert_ops.as_alert_rows(events), batch_id)
            self.outbox.append(publish.room_updates(batch).union(publish.alert_messages(events)), batch_id)
        finally:
            batch.unpersist()


def start(spark: SparkSession, records: DataFrame, rooms: DataFrame, out: Outputs, checkpoint: str,
          settings: StreamSettings = StreamSettings()) -> list[StreamingQuery]:
    """Start the quarantine and readings queries; returns both handles."""
    def trigger(writer):
        if settings.trigger is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=settings.trigger)

    quarantine = trigger(ingest.message_quarantine(records).writeStream.format("parquet")
                         .option("checkpointLocation", os.path.join(checkpoint, "quarantine"))
                         .option("path", out.quarantine).outputMode("append")).start()
    readings = trigger(readings_stream(records, rooms, settings).writeStream.outputMode("update")
                       .option("checkpointLocation", os.path.join(checkpoint, "readings"))
                       .foreachBatch(BatchWriter(spark, out).write)).start()
    return [quarantine, readings]


def run_until_drained(queries: Sequence[StreamingQuery]) -> None:
    """Wait for queries started with the drain trigger (``trigger=None``) to finish."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


# --- reading the outputs ------------------------------------------------------------------------

def final_readings(spark: SparkSession, out: Outputs) -> DataFrame:
    """The newest version of every window: the history the job has produced."""
    log = changelog.read_all(spark, out.readings)
    cols = [c for c in windows.READING_COLUMNS if c not in READINGS_KEYS] + ["created_at"]
    newest = log.groupBy(*READINGS_KEYS).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_v"))
    return newest.select(*READINGS_KEYS, *[F.col(f"_v.{c}").alias(c) for c in cols])


def current_state(spark: SparkSession, out: Outputs) -> DataFrame:
    """The newest window of every room and sensor, from what each batch has left as its own newest."""
    return room_state.merge_state(None, changelog.read_all(spark, out.state))


def quarantined(spark: SparkSession, out: Outputs) -> DataFrame:
    return spark.read.parquet(out.quarantine)


def alerts_table(spark: SparkSession, out: Outputs, alerts: DataFrame | None) -> DataFrame:
    """The alerts table with every alert that the stream added, one row per id; stored rows stay as they are."""
    added = changelog.read_all(spark, out.alerts_added).drop("batch_id").dropDuplicates(["alert_id"])
    if alerts is None:
        return added
    return alerts.select(*alert_ops.ALERT_COLUMNS).unionByName(
        added.join(alert_ops.stored_ids(alerts, added), on="alert_id", how="left_anti"))


# --- command line ---------------------------------------------------------------------------------

def main(argv: Sequence[str] | None = None) -> None:
    """Run the job against the broker: ``python -m campuspulse.streaming.sensor_job --help``."""
    p = argparse.ArgumentParser(description="Sensor records to windowed readings, room state and alerts.")
    p.add_argument("--bootstrap-servers", required=True)
    p.add_argument("--topics", default="sensor.raw,sensor.processed")
    p.add_argument("--rooms", required=True, help="Parquet path of the rooms table")
    p.add_argument("--out", required=True, help="root folder of the job's tables")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--window", default="5 seconds")
    p.add_argument("--trigger", default="5 seconds")
    p.add_argument("--watermark", default=None)
    p.add_argument("--starting-offsets", default="latest")
    a = p.parse_args(argv)
    from campuspulse.session import build_session
    from campuspulse.sources.streams import kafka_record_stream
    spark = build_session(app_name="campuspulse-sensor-stream")
    records = kafka_record_stream(spark, a.bootstrap_servers, a.topics, a.starting_offsets)
    settings = StreamSettings(window=a.window, trigger=a.trigger, watermark=a.watermark)
    queries = start(spark, records, spark.read.parquet(a.rooms), Outputs(a.out), a.checkpoint, settings)
    spark.streams.awaitAnyTermination()
    for q in queries:
        q.stop()


if __name__ == "__main__":
    main()
