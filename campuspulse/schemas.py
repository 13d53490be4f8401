"""Declared schemas of the streams and exported inputs."""

from __future__ import annotations

from pyspark.sql import types as T

#: The sensor event carried as JSON in each raw record's payload.  Fields
#: whose JSON value has another type parse as null; unknown fields are
#: ignored.
EVENT_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("building_id", T.StringType()),
    T.StructField("floor", T.IntegerType()),
    T.StructField("room_id", T.StringType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("timestamp_ms", T.LongType()),
    T.StructField("quality", T.DoubleType()),
])

#: Raw records as delivered by the broker.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kpartition", T.IntegerType()),
    T.StructField("koffset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

#: Stored windowed readings.
READING_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("room_id", T.StringType()),
    T.StructField("building_id", T.StringType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("avg_value", T.DoubleType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("sample_count", T.LongType()),
    T.StructField("anomaly_flag", T.BooleanType()),
    T.StructField("anomaly_type", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
])

#: Hourly energy model input, one row per building and hour.
ENERGY_INPUT_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("building_id", T.StringType()),
    T.StructField("building_type", T.StringType()),
    T.StructField("activity_type", T.StringType()),
    T.StructField("holiday_name", T.StringType()),
    T.StructField("active_events", T.StringType()),
    T.StructField("is_weekend", T.IntegerType()),
    T.StructField("avg_temperature", T.DoubleType()),
    T.StructField("occupancy_total", T.DoubleType()),
    T.StructField("total_energy_kwh", T.DoubleType()),
])

#: Half-hour canteen and library occupancy model input.
SPACE_INPUT_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("building_id", T.StringType()),
    T.StructField("room_id", T.StringType()),
    T.StructField("room_type", T.StringType()),
    T.StructField("activity_type", T.StringType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("holiday_name", T.StringType()),
    T.StructField("active_events", T.StringType()),
    T.StructField("is_weekend", T.IntegerType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
    T.StructField("stddev", T.DoubleType()),
    T.StructField("sum_avg", T.DoubleType()),
    T.StructField("count", T.LongType()),
    T.StructField("avg", T.DoubleType()),
])
