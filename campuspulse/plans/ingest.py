"""Jobs over the raw record dump: decoding, quarantine, enrichment, windows,
de-duplication and lateness.  Each ``*_SQL`` constant states the same
result in DuckDB SQL over the stored tables and serves as a test oracle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campuspulse.functions.anomaly_rules import rules_sql_case
from campuspulse.operators import ingest, windows
from campuspulse.session import run_dir
from campuspulse.sources.tables import Tables

# --- Oracle SQL --------------------------------------------------------------

#: Accepted events, parsed the way the declared event schema parses JSON.
ACCEPTED_EVENTS_CTE = """
parsed AS (
  SELECT topic, kpartition, koffset, kafka_ts, payload,
         CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j
  FROM sensor_messages
),
fields AS (
  SELECT topic, kpartition, koffset, kafka_ts, payload, j,
    CASE WHEN json_type(j, '$.sensor_id') = 'VARCHAR' THEN json_extract_string(j, '$.sensor_id') END AS sensor_id,
    CASE WHEN json_type(j, '$.building_id') = 'VARCHAR' THEN json_extract_string(j, '$.building_id') END AS building_id,
    CASE WHEN json_type(j, '$.floor') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.floor') AS INTEGER) END AS floor,
    CASE WHEN json_type(j, '$.room_id') = 'VARCHAR' THEN json_extract_string(j, '$.room_id') END AS room_id,
    CASE WHEN json_type(j, '$.sensor_type') = 'VARCHAR' THEN json_extract_string(j, '$.sensor_type') END AS sensor_type,
    CASE WHEN json_type(j, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.value')::DOUBLE
         WHEN json_type(j, '$.value') = 'VARCHAR' AND json_extract_string(j, '$.value') = 'NaN' THEN 'NaN'::DOUBLE END AS value,
    CASE WHEN json_type(j, '$.unit') = 'VARCHAR' THEN json_extract_string(j, '$.unit') END AS unit,
    CASE WHEN json_type(j, '$.timestamp_ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.timestamp_ms') AS BIGINT) END AS timestamp_ms,
    CASE WHEN json_type(j, '$.quality') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.quality')::DOUBLE
         WHEN json_type(j, '$.quality') = 'VARCHAR' AND json_extract_string(j, '$.quality') = 'NaN' THEN 'NaN'::DOUBLE END AS quality
  FROM parsed
),
accepted AS (
  SELECT topic, kpartition, koffset, kafka_ts, sensor_id, building_id, floor, room_id, sensor_type,
         value AS raw_value, unit, timestamp_ms, quality, make_timestamptz(timestamp_ms * 1000) AS ts
  FROM fields
  WHERE room_id IS NOT NULL AND sensor_type IS NOT NULL AND value IS NOT NULL
    AND NOT isnan(value) AND timestamp_ms IS NOT NULL
),
enriched AS (
  SELECT a.topic, a.kpartition, a.koffset, a.sensor_id, a.room_id,
         coalesce(a.building_id, r.building_id) AS building_id, r.room_type,
         a.sensor_type, a.raw_value, a.ts, a.timestamp_ms
  FROM accepted a LEFT JOIN rooms r ON a.room_id = r.room_id
)
"""

DECODE_EVENTS_SQL = "WITH " + ACCEPTED_EVENTS_CTE + """
SELECT topic, kpartition, koffset, kafka_ts, sensor_id, building_id, floor, room_id, sensor_type,
       raw_value, unit, timestamp_ms, quality, ts
FROM accepted
"""

MESSAGE_QUARANTINE_SQL = "WITH " + ACCEPTED_EVENTS_CTE + """
SELECT topic, kpartition, koffset, kafka_ts, payload,
  CASE WHEN j IS NULL THEN 'unparseable'
       WHEN room_id IS NULL THEN 'missing_room_id'
       WHEN sensor_type IS NULL THEN 'missing_sensor_type'
       WHEN value IS NULL THEN 'missing_value'
       WHEN timestamp_ms IS NULL THEN 'missing_timestamp'
       ELSE 'nan_value' END AS reason
FROM fields
WHERE NOT (room_id IS NOT NULL AND sensor_type IS NOT NULL AND value IS NOT NULL
           AND NOT isnan(value) AND timestamp_ms IS NOT NULL)
"""

ENRICH_ROOMS_SQL = "WITH " + ACCEPTED_EVENTS_CTE + """
SELECT topic, kpartition, koffset, sensor_id, room_id, building_id, room_type, sensor_type, raw_value, ts
FROM enriched
"""

#: Five-second windows of enriched events (window start aligned to the epoch).
WINDOWED_CTE = ACCEPTED_EVENTS_CTE + """,
windowed AS (
  SELECT to_timestamp(floor(timestamp_ms / 5000) * 5) AS window_start,
         to_timestamp(floor(timestamp_ms / 5000) * 5 + 5) AS window_end,
         room_id, building_id, sensor_type,
         avg(raw_value) AS avg_value, min(raw_value) AS min_value, max(raw_value) AS max_value,
         count(*) AS sample_count
  FROM enriched
  GROUP BY ALL
)
"""

WINDOW_AGGREGATE_SQL = "WITH " + WINDOWED_CTE + """
SELECT window_start, window_end, window_end AS ts, room_id, building_id, sensor_type,
       avg_value, min_value, max_value, sample_count
FROM windowed
"""

#: The final flagged readings the streaming job and the backfill produce.
FLAGGED_READINGS_SQL = "WITH " + WINDOWED_CTE + """
SELECT window_end AS ts, room_id, building_id, sensor_type, avg_value, min_value, max_value,
       sample_count, (""" + rules_sql_case("sensor_type", "avg_value") + """) IS NOT NULL AS anomaly_flag,
       """ + rules_sql_case("sensor_type", "avg_value") + """ AS anomaly_type,
       window_start, window_end
FROM windowed
"""

CLASSIFY_ANOMALY_SQL = """
SELECT ts, room_id, building_id, sensor_type, avg_value, sample_count,
       (""" + rules_sql_case("sensor_type", "avg_value") + """) IS NOT NULL AS anomaly_flag,
       """ + rules_sql_case("sensor_type", "avg_value") + """ AS anomaly_type
FROM sensor_readings
"""

DEDUPE_MESSAGES_SQL = """
WITH kept AS (
  SELECT topic, payload,
         arg_min({'kpartition': kpartition, 'koffset': koffset, 'kafka_ts': kafka_ts, 'msg_key': msg_key},
                 (kafka_ts, kpartition, koffset, msg_key IS NULL, msg_key)) AS k,
         count(*) AS copies
  FROM sensor_messages
  GROUP BY topic, payload,
           CASE WHEN payload IS NULL THEN kpartition END,
           CASE WHEN payload IS NULL THEN koffset END
)
SELECT topic, k.kpartition AS kpartition, k.koffset AS koffset, k.kafka_ts AS kafka_ts, k.msg_key AS msg_key,
       payload, copies
FROM kept
"""

EVENT_LATENESS_PROFILE_SQL = "WITH " + ACCEPTED_EVENTS_CTE + """,
late AS (
  SELECT topic, CAST(ts AS DATE) AS day, trunc((epoch_us(kafka_ts) - timestamp_ms * 1000) / 1000.0)::BIGINT AS lateness_ms FROM accepted
)
SELECT topic, day, count(*) AS events, min(lateness_ms) AS min_lateness_ms,
       max(lateness_ms) AS max_lateness_ms,
       count(*) FILTER (WHERE lateness_ms > 60000) AS late_1min,
       count(*) FILTER (WHERE lateness_ms > 3600000) AS late_1h,
       quantile_cont(lateness_ms, 0.99) AS p99_lateness_ms
FROM late GROUP BY topic, day
"""

READINGS_FROM_EVENTS_HOURLY_SQL = "WITH " + WINDOWED_CTE + """
, hourly AS (
  SELECT room_id, building_id, sensor_type, date_trunc('hour', ts) AS hour, count(*) AS samples,
         avg(raw_value) AS value_avg, min(raw_value) AS value_min, max(raw_value) AS value_max
  FROM enriched GROUP BY ALL
), flags AS (
  SELECT room_id, building_id, sensor_type, date_trunc('hour', window_start) AS hour,
         count(*) FILTER (WHERE (""" + rules_sql_case("sensor_type", "avg_value") + """) IS NOT NULL) AS flagged_windows
  FROM windowed GROUP BY ALL
)
SELECT h.room_id, h.building_id, h.sensor_type, h.hour, h.samples, h.value_avg, h.value_min, h.value_max,
       f.flagged_windows
FROM hourly h JOIN flags f
  ON h.room_id = f.room_id AND h.building_id IS NOT DISTINCT FROM f.building_id
 AND h.sensor_type = f.sensor_type AND h.hour = f.hour
"""

# --- Jobs --------------------------------------------------------------------


def accepted_events(spark: SparkSession, base: str) -> DataFrame:
    return ingest.decode_events(Tables(spark, base).sensor_messages)


def enriched_events(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ingest.enrich_rooms(ingest.decode_events(t.sensor_messages), t.rooms)


def decode_events(spark: SparkSession, base: str) -> DataFrame:
    """Accepted, typed events of the raw record dump."""
    return accepted_events(spark, base)


def message_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rejected raw records with the first reason each fails, written to a dead-letter table and read back."""
    rejected, table = ingest.message_quarantine(Tables(spark, base).sensor_messages), run_dir(spark, "dead_letter")
    rejected.write.parquet(table)
    return spark.read.schema(rejected.schema).parquet(table)


def enrich_rooms(spark: SparkSession, base: str) -> DataFrame:
    """Accepted events with building and room type from the rooms table."""
    return enriched_events(spark, base)


def window_aggregate(spark: SparkSession, base: str, window: str = "5 seconds") -> DataFrame:
    """Tumbling-window aggregates of accepted, enriched events."""
    return windows.window_aggregate(enriched_events(spark, base), window)


def flagged_readings(spark: SparkSession, base: str, window: str = "5 seconds") -> DataFrame:
    """Window aggregates with anomaly flags: the rows the streaming job stores."""
    return windows.flagged_readings(enriched_events(spark, base), window)


def classify_anomaly(spark: SparkSession, base: str) -> DataFrame:
    """Stored readings re-flagged by the threshold rules."""
    return windows.reclassify_readings(Tables(spark, base).sensor_readings)


def dedupe_messages(spark: SparkSession, base: str) -> DataFrame:
    """Raw records without redelivered and retried copies."""
    return ingest.dedupe_messages(Tables(spark, base).sensor_messages)


def event_lateness_profile(spark: SparkSession, base: str) -> DataFrame:
    """Lateness of accepted events per topic and day, for choosing a watermark."""
    return ingest.event_lateness_profile(accepted_events(spark, base))


def readings_from_events_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly sample-weighted readings straight from events."""
    return windows.readings_from_events_hourly(enriched_events(spark, base))
