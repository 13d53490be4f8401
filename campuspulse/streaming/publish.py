"""Publishing in numbered channels, so that every client gets each message once.

A stream appends its messages to an :class:`Outbox` after each micro-batch.
Positions grow in a channel from batch to batch.  What a batch has published is
never written again, so a repeated batch publishes nothing twice and no position
changes once a client may have read it.  As older batches are merged, only the
latest message of each ``message_id`` is kept: a client that comes late gets the
state of things without every step on the way.

A client reads on from the position it has saved.  :func:`hand_over` writes what
is new into a client's own folder in one step, together with the position that
it ends at: stopped before, it hands over the same messages next time; stopped
after, it goes on behind them.  :func:`send` passes new messages to an external
service instead.  A service cannot take messages and position in one step, so a
retry may send some again, under the same ``message_id``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from campuspulse.functions.ids import ts_key, uuid_from_key
from campuspulse.operators import alerts as alert_ops
from campuspulse.operators.routing import JSON_OPTIONS
from campuspulse.sources.stored import folders, is_complete
from campuspulse.streaming import changelog

ROOM_UPDATES, ALERT_EVENTS, NODE_OFFLINE = "room-updates", "alert-events", "node.offline"
MESSAGE_COLUMNS = ("channel", "event_time", "room_id", "building_id", "sensor_type", "node_id", "sample_count", "message_id", "payload")
PUBLISHED_COLUMNS = (*MESSAGE_COLUMNS[:-1], "position", "payload")
MESSAGE_SCHEMA = ("channel string, event_time timestamp, room_id string, building_id string, sensor_type string, node_id string, "
                  "sample_count long, message_id string, position long, payload string")
#: Messages that one task numbers and writes, if they are dealt out evenly.
MESSAGES_PER_FILE = 500_000


def _messages(rows: DataFrame, channel: str, time: str, payload: Column, place: bool = True, node: bool = False,
              samples: bool = False) -> DataFrame:
    def given(column: str, there: bool, kind: str = "string") -> Column:
        return F.col(column) if there else F.lit(None).cast(kind).alias(column)

    key = [ts_key(time), *(F.col(c) for c in (["node_id"] if node else ["room_id", "building_id", "sensor_type"]))]
    return rows.select(F.lit(channel).alias("channel"), F.col(time).alias("event_time"),
                       *(given(c, place) for c in ("room_id", "building_id", "sensor_type")), given("node_id", node),
                       given("sample_count", samples, "long"), uuid_from_key(F.lit(channel), *key).alias("message_id"),
                       payload.alias("payload"))


def room_updates(readings: DataFrame) -> DataFrame:
    """A message for each windowed reading; a window that later records change keeps its ``message_id``."""
    return _messages(alert_ops.room_update_events(readings), ROOM_UPDATES, "window_end", F.col("payload"), samples=True)


def alert_messages(events: DataFrame) -> DataFrame:
    return _messages(events, ALERT_EVENTS, "triggered_at", F.to_json(F.struct(*events.columns), JSON_OPTIONS))


def offline_notices(lapses: DataFrame) -> DataFrame:
    return _messages(lapses, NODE_OFFLINE, "offline_at", F.to_json(F.struct(*lapses.columns), JSON_OPTIONS), place=False, node=True)


class Outbox:
    """The messages that one stream has published.  A channel belongs to one outbox."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.log = changelog.MergedLog(spark, folder, ["message_id"])

    def append(self, messages: DataFrame, batch_id: int, stored: bool = False) -> bool:
        """Publish a batch's messages, unless that has been done; tells whether it was done now.

        ``messages`` must give the same rows each time it is read.  If they come straight from a ``stored`` table,
        its files are numbered as they lie, without a shuffle; what has yet to be worked out is dealt out anew.
        """
        tasks = 0 if self.log.holds(batch_id) else -(-messages.count() // MESSAGES_PER_FILE)
        if tasks:
            # Rows are numbered in turn over the tasks: row r of task t gets r * tasks + t.
            number = F.monotonically_increasing_id()
            row, task = number.bitwiseAND(F.lit((1 << 33) - 1)), F.shiftrightunsigned(number, 33)
            chosen = messages.select(*MESSAGE_COLUMNS)
            dealt = chosen.coalesce(tasks) if stored else chosen.repartition(tasks, "message_id")
            self.log.write(dealt.withColumn("position", self.newest_position() + 1 + row * tasks + task), batch_id)
        return bool(tasks)

    def next_batch(self) -> int:
        """A batch id behind all that have been published, for jobs that run now and then and not as a stream."""
        parts = changelog.pieces(self.spark, self.folder)
        return parts[-1].last + 1 if parts else 0

    def newest_position(self) -> int:
        """The position of a client that has read everything; 0 while there is nothing."""
        parts = changelog.pieces(self.spark, self.folder)
        return changelog.read_pieces(self.spark, self.folder, parts[-1:]).agg(F.max("position")).first()[0] if parts else 0

    def messages(self, after: int = 0) -> DataFrame:
        """Published messages behind a position, in no order; ``position`` gives it."""
        parts = changelog.pieces(self.spark, self.folder)
        if not parts:
            return self.spark.createDataFrame([], MESSAGE_SCHEMA)
        return changelog.read_pieces(self.spark, self.folder, parts).select(*PUBLISHED_COLUMNS).filter(F.col("position") > after)


def latest(messages: DataFrame) -> DataFrame:
    """The latest message of each ``message_id``."""
    others = [c for c in PUBLISHED_COLUMNS if c != "message_id"]
    newest = messages.groupBy("message_id").agg(F.max_by(F.struct(*others), "position").alias("m"))
    return newest.select("message_id", "m.*")


# --- clients ---------------------------------------------------------------------------------------


def _handed_over(spark: SparkSession, inbox: str) -> list[tuple[int, str]]:
    """Complete deliveries of a client, as (position that it ends at, folder), in order."""
    found = ((re.fullmatch(r"upto=(\d+)-\w+", name), f"{inbox}/{name}") for name in folders(spark, inbox))
    return sorted((int(m[1]), path) for m, path in found if m and is_complete(spark, path))


def hand_over(outbox: Outbox, inbox: str, channel: str | None = None) -> int:
    """Write the messages that a client does not have yet (of one channel, if given) into its folder; returns its new position."""
    done = _handed_over(outbox.spark, inbox)
    position, newest = done[-1][0] if done else 0, outbox.newest_position()
    if newest > position:
        new = outbox.messages(position).filter(F.col("position") <= newest)
        new = new if channel is None else new.filter(F.col("channel") == channel)
        new.write.parquet(f"{inbox}/upto={newest}-{uuid.uuid4().hex[:12]}")
    return newest


def received(spark: SparkSession, inbox: str) -> DataFrame:
    """Everything a client has been handed."""
    paths = [path for _, path in _handed_over(spark, inbox)]
    return spark.read.schema(MESSAGE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], MESSAGE_SCHEMA)


class Client(Protocol):
    """A connection to an external service, made on an executor."""

    def send(self, channel: str, message_id: str, payload: str) -> None: ...

    def close(self) -> None: ...


def send(messages: DataFrame, make_client: Callable[[], Client]) -> None:
    """Send every message from the executors, each task's in the order of their positions, with one client per task."""
    def send_partition(rows: Iterable[Row]) -> None:
        client = make_client()
        try:
            for row in rows:
                client.send(row.channel, row.message_id, row.payload)
        finally:
            client.close()

    messages.sortWithinPartitions("position").select("channel", "message_id", "payload").foreachPartition(send_partition)
