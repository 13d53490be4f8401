"""Brings live events to their recipients, and a room's state to those who have just subscribed to it.

Deliveries go to an outbox with a channel for each recipient.  The state of a room
goes out once to each of its subscribers, in a channel of its own: what has been
published there is the record of who has had it, so a stop between two steps
neither leaves anyone out nor tells anyone twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.functions.ids import ts_key, uuid_from_key
from campuspulse.operators import routing
from campuspulse.streaming import publish

STATE_CHANNEL = "room-state:"


class Relay:
    """Publishes under one folder; call :meth:`deliver` with each batch, or with each run of a job, in order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.events = publish.Outbox(spark, f"{folder}/deliveries")
        self.states = publish.Outbox(spark, f"{folder}/room_states")

    def deliver(self, deliveries: DataFrame, subscriptions: DataFrame, state: DataFrame, batch_id: int) -> None:
        """``deliveries``: a stored table of what :func:`routing.route_updates` gives; ``state`` is that of all rooms by now."""
        self.events.append(self._to_recipients(deliveries), batch_id, stored=True)
        self.states.append(self._to_new_subscribers(subscriptions, state), batch_id)

    def _to_recipients(self, deliveries: DataFrame) -> DataFrame:
        key = [F.col(c) for c in ("event", "recipient", "room_id", "building_id", "sensor_type", "node_id")]
        return deliveries.select(
            F.col("recipient").alias("channel"), "event_time", "room_id", "building_id", "sensor_type", "node_id",
            F.lit(None).cast("long").alias("sample_count"), uuid_from_key(*key, ts_key("event_time")).alias("message_id"),
            F.concat(F.lit('{"event":"'), "event", F.lit('","data":'), "payload", F.lit("}")).alias("payload"))

    def _to_new_subscribers(self, subscriptions: DataFrame, state: DataFrame) -> DataFrame:
        told = self.states.messages().select("channel", "room_id").distinct()
        first = routing.current_state_for(subscriptions, state).withColumn("channel", F.concat(F.lit(STATE_CHANNEL), "recipient"))
        return first.join(told, ["channel", "room_id"], "left_anti").select(
            "channel", F.col("last_updated").alias("event_time"), "room_id", F.lit(None).cast("string").alias("building_id"), "sensor_type",
            F.lit(None).cast("string").alias("node_id"), "sample_count",
            uuid_from_key(F.col("channel"), F.col("room_id"), F.col("sensor_type")).alias("message_id"), "payload")
