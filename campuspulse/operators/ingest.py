"""Raw sensor records to typed, accepted events.

The same functions run on a batch dump of the topics and on a streaming
DataFrame read from the broker: parsing is a projection, enrichment a
stream-static join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuspulse.functions.joins import broadcast_if_small
from campuspulse.schemas import EVENT_SCHEMA
from campuspulse.session import shared_dir

RECORD_COLUMNS = ("topic", "kpartition", "koffset", "kafka_ts")

EVENT_COLUMNS = (
    "topic", "kpartition", "koffset", "kafka_ts", "sensor_id", "building_id", "floor",
    "room_id", "sensor_type", "raw_value", "unit", "timestamp_ms", "quality", "ts",
)


#: The field of the object that is set behind a payload to mark its end.
_END = "_end"
#: The declared fields, with text left as found so that its JSON type can be told, and the end mark.
_FOUND = T.ArrayType(T.StructType([
    *(T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType)
      for f in EVENT_SCHEMA.fields), T.StructField(_END, T.LongType())]))
#: Epoch milliseconds of the years 1 to 9999; anything else is not a time in milliseconds.
_TIMES = (-62_135_596_800_000, 253_402_300_799_999)


def _typed(found: Column, field: T.StructField) -> Column:
    """A declared field, null where the payload gives it another type."""
    value = found[field.name]
    if isinstance(field.dataType, T.StringType):
        value = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    elif isinstance(field.dataType, T.DoubleType):
        value = F.when(F.abs(value) != float("inf"), value)
    elif field.name == "timestamp_ms":
        value = F.when(value.between(*_TIMES), value)
    return value.alias(field.name)


def parse_records(messages: DataFrame) -> DataFrame:
    """Record columns plus the payload parsed with the declared event schema.

    The payload is read as the only element of an array, so text after the
    object makes it unparseable.  One that holds a ``]`` might close the array,
    and the parser ignores what follows the end of its value: such a payload is
    followed by an element with its own digest, which is found in second place
    only if the payload is one whole value.  The object is exploded out of an
    array of one: filters on its fields then stay above the parser, which runs
    once.
    """
    closes, digest = F.contains("payload", F.lit("]")), F.xxhash64("payload")
    end = F.when(closes, F.concat(F.lit(f',{{"{_END}":'), digest.cast("string"), F.lit("}]"))).otherwise("]")
    objects = F.from_json(F.concat(F.lit("["), "payload", end), _FOUND, {"allowSingleQuotes": "false"})
    only = F.transform(F.array(objects), lambda found: F.when(
        F.when(closes, (F.size(found) == 2) & (F.get(found, F.lit(1))[_END] == digest)).otherwise(F.size(found) == 1),
        F.get(found, F.lit(0))))
    typed = F.struct(*(_typed(F.col("found"), f) for f in EVENT_SCHEMA.fields))
    return messages.select(*RECORD_COLUMNS, "payload", F.explode(only).alias("found")).select(
        *RECORD_COLUMNS, "payload", F.when(F.col("found").isNotNull(), typed).alias("e"))


def _accepted(e: str = "e") -> Column:
    value = F.col(f"{e}.value")
    return F.coalesce(
        F.col(f"{e}.room_id").isNotNull()
        & F.col(f"{e}.sensor_type").isNotNull()
        & value.isNotNull()
        & ~F.isnan(value)
        & F.col(f"{e}.timestamp_ms").isNotNull(),
        F.lit(False))


def decode_events(messages: DataFrame) -> DataFrame:
    """Typed events of the records the job accepts.

    A record is accepted when its payload is a JSON object with non-null
    ``room_id``, ``sensor_type``, ``value`` and ``timestamp_ms`` and the
    value is not NaN.  Text fields are kept verbatim; ``ts`` is the epoch
    milliseconds read as a UTC instant.  Repeated deliveries stay repeated.
    """
    parsed = parse_records(messages).filter(_accepted())
    return parsed.select(
        *RECORD_COLUMNS,
        F.col("e.sensor_id").alias("sensor_id"),
        F.col("e.building_id").alias("building_id"),
        F.col("e.floor").alias("floor"),
        F.col("e.room_id").alias("room_id"),
        F.col("e.sensor_type").alias("sensor_type"),
        F.col("e.value").alias("raw_value"),
        F.col("e.unit").alias("unit"),
        F.col("e.timestamp_ms").alias("timestamp_ms"),
        F.col("e.quality").alias("quality"),
        F.timestamp_millis(F.col("e.timestamp_ms")).alias("ts"),
    )


def message_quarantine(messages: DataFrame) -> DataFrame:
    """Every rejected record, unchanged, with the first reason it fails.

    The complement of :func:`decode_events`.  The object test runs only on
    the rejected records, after the filter.
    """
    rejected = parse_records(messages).filter(~_accepted())
    reason = (
        F.when(F.col("e").isNull() | F.json_object_keys("payload").isNull(), "unparseable")
        .when(F.col("e.room_id").isNull(), "missing_room_id")
        .when(F.col("e.sensor_type").isNull(), "missing_sensor_type")
        .when(F.col("e.value").isNull(), "missing_value")
        .when(F.col("e.timestamp_ms").isNull(), "missing_timestamp")
        .otherwise("nan_value")
    )
    return rejected.select(*RECORD_COLUMNS, "payload", reason.alias("reason"))


def enrich_rooms(events: DataFrame, rooms: DataFrame) -> DataFrame:
    """Attach building and room type from the rooms table.

    The event's own ``building_id`` wins; the rooms row fills a null one.
    Rooms is a dimension: it is broadcast when its size allows, so the
    event side is never shuffled and a hot room cannot skew the join.
    """
    lookup = broadcast_if_small(rooms.select(
        "room_id", F.col("building_id").alias("_room_building"), "room_type"))
    joined = events.join(lookup, on="room_id", how="left")
    return joined.select(
        "topic", "kpartition", "koffset", "sensor_id", "room_id",
        F.coalesce("building_id", "_room_building").alias("building_id"),
        "room_type", "sensor_type", "raw_value", "ts",
    )


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """Drop redelivered and producer-retried copies of raw records.

    Copies share topic, partition and offset; retries share topic and
    payload text.  Both collapse in one aggregation keyed by topic and
    payload (null payloads keyed by offset instead), keeping the earliest
    delivery; partial aggregation merges copies before the shuffle.
    """
    null_payload = F.col("payload").isNull()
    order = F.struct("kafka_ts", "kpartition", "koffset", F.col("msg_key").isNull(), "msg_key")
    keep = F.struct("kafka_ts", "kpartition", "koffset", "msg_key")
    grouped = messages.groupBy(
        "topic", "payload",
        F.when(null_payload, F.col("kpartition")).alias("_np_part"),
        F.when(null_payload, F.col("koffset")).alias("_np_off"),
    ).agg(F.min_by(keep, order).alias("k"), F.count(F.lit(1)).alias("copies"))
    return grouped.select(
        "topic", F.col("k.kpartition").alias("kpartition"), F.col("k.koffset").alias("koffset"),
        F.col("k.kafka_ts").alias("kafka_ts"), F.col("k.msg_key").alias("msg_key"),
        "payload", "copies")


def event_lateness_profile(events: DataFrame, quantile_fn=None) -> DataFrame:
    """Broker lateness of accepted events per topic and UTC day of event time."""
    from campuspulse.functions.stats import exact_quantiles

    # Three small columns, read by the counts and by every quantile pass: write
    # them once to the checkpoint folder instead of parsing the JSON again per pass.
    shared_dir(events.sparkSession)
    late = events.select(
        "topic", F.to_date("ts").alias("day"),
        F.timestamp_diff("MILLISECOND", "ts", "kafka_ts").alias("lateness_ms")).checkpoint(eager=True)
    counts = late.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("lateness_ms").alias("min_lateness_ms"),
        F.max("lateness_ms").alias("max_lateness_ms"),
        F.count_if(F.col("lateness_ms") > 60_000).alias("late_1min"),
        F.count_if(F.col("lateness_ms") > 3_600_000).alias("late_1h"),
    )
    p99 = exact_quantiles(late, ["topic", "day"], "lateness_ms", {"p99_lateness_ms": 0.99})
    return counts.join(p99, on=["topic", "day"], how="left").select(
        "topic", "day", "events", "min_lateness_ms", "max_lateness_ms", "late_1min", "late_1h",
        "p99_lateness_ms")
