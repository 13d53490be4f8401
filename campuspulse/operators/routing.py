"""Who gets which live event.

A subscription names a subscriber, a scope (``room`` or ``building``) and a
target.  A building's subscription covers all its rooms, and a subscriber gets
an update of a room once, however many of its subscriptions cover the room.
Alerts go to the channel ``all`` and offline notices to ``admins``: one
delivery each, which the relay fans out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuspulse.functions.joins import broadcast_if_small

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def subscribed_rooms(subscriptions: DataFrame, rooms: DataFrame) -> DataFrame:
    """Distinct (``recipient``, ``room_id``); null and empty targets and other scopes cover nothing."""
    named = subscriptions.filter(F.col("target_id") != "").select(F.col("subscriber_id").alias("recipient"), "scope", "target_id")
    direct = named.filter("scope = 'room'").select("recipient", F.col("target_id").alias("room_id"))
    inside = broadcast_if_small(rooms.select(F.col("building_id").alias("target_id"), "room_id"))
    return direct.union(named.filter("scope = 'building'").join(inside, "target_id").select("recipient", "room_id")).distinct()


def _delivery(event: str, recipient: Column | str, time: str, payload: Column, node: str | None = None) -> list[Column]:
    place = [F.lit(None).cast("string").alias(c) if node else F.col(c) for c in ("room_id", "building_id", "sensor_type")]
    return [F.lit(event).alias("event"), F.col("recipient") if recipient == "" else F.lit(recipient).alias("recipient"), *place,
            (F.col(node) if node else F.lit(None).cast("string")).alias("node_id"), F.col(time).alias("event_time"),
            payload.alias("payload")]


def route_updates(subscriptions: DataFrame, rooms: DataFrame, updates: DataFrame, alerts: DataFrame, lapses: DataFrame) -> DataFrame:
    """One row per delivery: ``room.update``, ``alert.new`` and ``node.offline`` events with their recipients."""
    covered = broadcast_if_small(subscribed_rooms(subscriptions, rooms))
    return updates.join(covered, "room_id").select(*_delivery("room.update", "", "window_end", F.col("payload"))).union(
        alerts.select(*_delivery("alert.new", "all", "triggered_at", F.to_json(F.struct(*alerts.columns), JSON_OPTIONS)))).union(
        lapses.select(*_delivery("node.offline", "admins", "offline_at", F.to_json(F.struct(*lapses.columns), JSON_OPTIONS), "node_id")))


def current_state_for(subscriptions: DataFrame, state: DataFrame) -> DataFrame:
    """The state of every room that somebody has subscribed to by itself: the state's columns, ``recipient`` and ``payload``."""
    of_rooms = subscriptions.filter("scope = 'room'").select(F.col("subscriber_id").alias("recipient"), F.col("target_id").alias("room_id"))
    return state.withColumn("payload", F.to_json(F.struct(*state.columns), JSON_OPTIONS)).join(broadcast_if_small(of_rooms.distinct()), "room_id")
