"""Every deterministic job against its DuckDB statement over the same tables.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

import os

import pytest

from campuspulse.plans import calendar, checks, ingest, maintenance, modeling, operations, profiling, readings, streams
from tests.oracle import compare, data_root

PAIRS = {
    "decode_events": (ingest.decode_events, ingest.DECODE_EVENTS_SQL),
    "message_quarantine": (ingest.message_quarantine, ingest.MESSAGE_QUARANTINE_SQL),
    "enrich_rooms": (ingest.enrich_rooms, ingest.ENRICH_ROOMS_SQL),
    "window_aggregate": (ingest.window_aggregate, ingest.WINDOW_AGGREGATE_SQL),
    "flagged_readings": (ingest.flagged_readings, ingest.FLAGGED_READINGS_SQL),
    "classify_anomaly": (ingest.classify_anomaly, ingest.CLASSIFY_ANOMALY_SQL),
    "dedupe_messages": (ingest.dedupe_messages, ingest.DEDUPE_MESSAGES_SQL),
    "event_lateness_profile": (ingest.event_lateness_profile, ingest.EVENT_LATENESS_PROFILE_SQL),
    "readings_from_events_hourly": (ingest.readings_from_events_hourly, ingest.READINGS_FROM_EVENTS_HOURLY_SQL),
    "latest_per_room": (readings.latest_per_room, readings.LATEST_PER_ROOM_SQL),
    "latest_occupancy": (readings.latest_occupancy, readings.LATEST_OCCUPANCY_SQL),
    "latest_per_sensor": (readings.latest_per_sensor, readings.LATEST_PER_SENSOR_SQL),
    "last_readings": (readings.last_readings, readings.LAST_READINGS_SQL),
    "room_history": (readings.room_history, readings.ROOM_HISTORY_SQL),
    "readings_range": (readings.readings_range, readings.READINGS_RANGE_SQL),
    "recent_anomalies": (readings.recent_anomalies, readings.RECENT_ANOMALIES_SQL),
    "building_summary": (readings.building_summary, readings.BUILDING_SUMMARY_SQL),
    "hourly_readings": (readings.hourly_readings, readings.HOURLY_READINGS_SQL),
    "hourly_anomalies": (readings.hourly_anomalies, readings.HOURLY_ANOMALIES_SQL),
    "room_status": (readings.room_status, readings.ROOM_STATUS_SQL),
    "current_room_status": (readings.current_room_status, readings.CURRENT_ROOM_STATUS_SQL),
    "readings_changelog_compact": (readings.readings_changelog_compact, readings.READINGS_CHANGELOG_COMPACT_SQL),
    "daily_energy_by_building": (readings.daily_energy_by_building, readings.DAILY_ENERGY_BY_BUILDING_SQL),
    "hourly_occupancy": (readings.hourly_occupancy, readings.HOURLY_OCCUPANCY_SQL),
    "occupancy_over_capacity": (readings.occupancy_over_capacity, readings.OCCUPANCY_OVER_CAPACITY_SQL),
    "anomaly_rate_daily": (readings.anomaly_rate_daily, readings.ANOMALY_RATE_DAILY_SQL),
    "silent_rooms": (readings.silent_rooms, readings.SILENT_ROOMS_SQL),
    "building_directory": (operations.building_directory, operations.BUILDING_DIRECTORY_SQL),
    "room_directory": (operations.room_directory, operations.ROOM_DIRECTORY_SQL),
    "active_alerts": (operations.active_alerts, operations.ACTIVE_ALERTS_SQL),
    "list_alerts": (operations.list_alerts, operations.LIST_ALERTS_SQL),
    "alert_backlog_by_building": (operations.alert_backlog_by_building, operations.ALERT_BACKLOG_BY_BUILDING_SQL),
    "alert_events": (operations.alert_events, operations.ALERT_EVENTS_SQL),
    "alert_stream_merge": (operations.alert_stream_merge, operations.ALERT_STREAM_MERGE_SQL),
    "room_predictions": (operations.room_predictions, operations.ROOM_PREDICTIONS_SQL),
    "latest_prediction": (operations.latest_prediction, operations.LATEST_PREDICTION_SQL),
    "list_predictions": (operations.list_predictions, operations.LIST_PREDICTIONS_SQL),
    "heartbeat_lapses": (operations.heartbeat_lapses, operations.NODE_OFFLINE_STREAM_SQL),
    "sensor_offline_alerts": (operations.sensor_offline_alerts, operations.SENSOR_OFFLINE_ALERTS_SQL),
    "node_offline_batch": (operations.node_offline_batch, operations.NODE_OFFLINE_BATCH_SQL),
    "node_health": (operations.node_health, operations.NODE_HEALTH_SQL),
    "alert_resolution_times": (operations.alert_resolution_times, operations.ALERT_RESOLUTION_TIMES_SQL),
    "prediction_accuracy": (operations.prediction_accuracy, operations.PREDICTION_ACCURACY_SQL),
    "prediction_accuracy_by_model": (operations.prediction_accuracy_by_model,
                                     operations.PREDICTION_ACCURACY_BY_MODEL_SQL),
    "distinct_active_nodes_approx": (operations.distinct_active_nodes_approx,
                                     operations.DISTINCT_ACTIVE_NODES_APPROX_SQL),
    "active_term": (calendar.active_term, calendar.ACTIVE_TERM_SQL),
    "occupancy_factor_daily": (calendar.occupancy_factor_daily, calendar.OCCUPANCY_FACTOR_DAILY_SQL),
    "term_context": (calendar.term_context, calendar.TERM_CONTEXT_SQL),
    "assign_terms": (calendar.assign_terms, calendar.ASSIGN_TERMS_SQL),
    "calendar_lookup": (calendar.calendar_lookup, calendar.CALENDAR_LOOKUP_SQL),
    "holiday_factor_by_room_type": (calendar.holiday_factor_by_room_type, calendar.HOLIDAY_FACTOR_BY_ROOM_TYPE_SQL),
    "event_occupancy_by_venue": (calendar.event_occupancy_by_venue, calendar.EVENT_OCCUPANCY_BY_VENUE_SQL),
    "check_constraints": (maintenance.check_constraints, maintenance.CHECK_CONSTRAINTS_SQL),
    "readings_retention": (maintenance.readings_retention, maintenance.READINGS_RETENTION_SQL),
    "readings_storage_layout": (maintenance.readings_storage_layout, maintenance.READINGS_STORAGE_LAYOUT_SQL),
    "load_energy_input": (modeling.load_energy_input, modeling.LOAD_ENERGY_INPUT_SQL),
    "load_space_input": (modeling.load_space_input, modeling.LOAD_SPACE_INPUT_SQL),
    "temporal_features": (modeling.temporal_features, modeling.TEMPORAL_FEATURES_SQL),
    "label_encode": (modeling.label_encode, modeling.LABEL_ENCODE_SQL),
    "energy_features": (modeling.energy_features, modeling.ENERGY_FEATURES_SQL),
    "congestion_features": (modeling.congestion_features, modeling.CONGESTION_FEATURES_SQL),
    "train_test_split": (modeling.train_test_split, modeling.TRAIN_TEST_SPLIT_SQL),
    "regression_metrics": (modeling.regression_metrics, modeling.REGRESSION_METRICS_SQL),
    "calendar_columns": (profiling.calendar_columns, profiling.CALENDAR_COLUMNS_SQL),
    "summary_stats": (profiling.summary_stats, profiling.SUMMARY_STATS_SQL),
    "histogram": (profiling.histogram, profiling.HISTOGRAM_SQL),
    "box_stats": (profiling.box_stats, profiling.BOX_STATS_SQL),
    "hourly_pattern": (profiling.hourly_pattern, profiling.HOURLY_PATTERN_SQL),
    "weekly_pattern": (profiling.weekly_pattern, profiling.WEEKLY_PATTERN_SQL),
    "monthly_trend": (profiling.monthly_trend, profiling.MONTHLY_TREND_SQL),
    "hour_day_pivot": (profiling.hour_day_pivot, profiling.HOUR_DAY_PIVOT_SQL),
    "correlation_matrix": (profiling.correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    "weekend_comparison": (profiling.weekend_comparison, profiling.WEEKEND_COMPARISON_SQL),
    "energy_spike_alerts": (checks.energy_spike_alerts, checks.ENERGY_SPIKE_ALERTS_SQL),
    "calendar_fill_check": (checks.calendar_fill_check, checks.CALENDAR_FILL_CHECK_SQL),
    "node_calibration_check": (checks.node_calibration_check, checks.NODE_CALIBRATION_CHECK_SQL),
    "sensor_stream_job": (streams.sensor_stream_job, ingest.FLAGGED_READINGS_SQL),
    "room_state_stream": (streams.room_state_stream, streams.ROOM_STATE_STREAM_SQL),
    "node_offline_stream": (streams.node_offline_stream, operations.NODE_OFFLINE_STREAM_SQL),
    "node_offline_stream_trailing": (streams.node_offline_stream_trailing, operations.NODE_OFFLINE_STREAM_TRAILING_SQL),
    "building_occupancy_stream": (streams.building_occupancy_stream, streams.BUILDING_OCCUPANCY_STREAM_SQL),
    "readings_backfill": (streams.readings_backfill, ingest.FLAGGED_READINGS_SQL),
}

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql(spark, name, scale):
    job, sql = PAIRS[name]
    base = os.path.join(data_root(), scale)
    compare(job(spark, base), sql, base)
