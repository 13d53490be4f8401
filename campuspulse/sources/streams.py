"""Streaming readers of raw sensor records: the broker, or replayed files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.schemas import MESSAGE_SCHEMA
from campuspulse.sources.tables import ensure_utc


def _stream_path(path: str) -> str:
    """File streams watch a folder or a pattern; a single file becomes a one-file pattern."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def record_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw records replayed from Parquet files, read with the declared record schema."""
    ensure_utc(spark)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(path))


def kafka_record_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                        starting_offsets: str = "latest", options: dict[str, str] | None = None) -> DataFrame:
    """Raw records from the broker, as the record schema: topic, partition, offset, time, key, payload.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics).option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        "topic", F.col("partition").alias("kpartition"), F.col("offset").alias("koffset"),
        F.col("timestamp").alias("kafka_ts"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"))
