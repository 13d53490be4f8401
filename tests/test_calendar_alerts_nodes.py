"""Edge cases of calendar intervals, alert updates, predictions and heartbeats."""

import datetime as dt

from pyspark.sql import Row

from campuspulse.operators import alerts, calendar, nodes, predictions
from campuspulse.streaming.node_offline import merge_sessions

D = dt.date
T0 = dt.datetime(2026, 1, 10, 0, 0, 0)
TERMS = "term_id string, term_name string, term_type string, year int, start_date date, end_date date"
EVENTS = ("event_id string, event_name string, event_category string, start_date date, end_date date, "
          "occupancy_factor double, occupancy_factor_min double, occupancy_factor_max double, "
          "venue_ids array<string>")


def test_term_and_factor_outside_terms(spark):
    terms = spark.createDataFrame([("t2", "B", "semester", 2026, D(2026, 1, 1), D(2026, 1, 12)),
                                   ("t1", "A", "exam", 2026, D(2026, 1, 10), D(2026, 1, 20)),
                                   ("t0", "bad", "exam", 2026, D(2026, 1, 30), D(2026, 1, 25))], TERMS)
    events = spark.createDataFrame([("e1", "Fair", None, D(2026, 1, 22), D(2026, 1, 22), 1.0, 0.5, 0.9, None),
                                    ("e0", "Open", "x", D(2026, 1, 11), D(2026, 1, 11), 1.0, None, 0.9, None),
                                    ("e2", "Late", "x", D(2026, 1, 11), D(2026, 1, 11), 1.0, 0.2, 0.4, None)],
                                   EVENTS)
    active = {r.date: r.term_id for r in calendar.active_term(terms, D(2026, 1, 1), D(2026, 1, 31)).collect()}
    assert active[D(2026, 1, 11)] == "t1" and active[D(2026, 1, 1)] == "t2" and D(2026, 1, 22) not in active
    assert D(2026, 1, 27) not in active
    factors = {r.date: r.factor for r in calendar.occupancy_factor_daily(
        spark, events, D(2026, 1, 1), D(2026, 1, 31)).collect()}
    assert factors[D(2026, 1, 22)] == 0.7 and factors[D(2026, 1, 11)] == 1.0 and factors[D(2026, 1, 5)] == 1.0
    context = {r.date: r.occupancy_factor for r in calendar.term_context(
        spark, terms, events, D(2026, 1, 1), D(2026, 1, 31)).collect()}
    assert D(2026, 1, 22) not in context and context[D(2026, 1, 11)] == 1.0


def test_seed_key_and_term_assignment(spark):
    import hashlib
    terms = spark.createDataFrame([("t1", "A", "semester", 2026, D(2026, 1, 1), D(2026, 1, 31))], TERMS)
    events = spark.createDataFrame([("e1", "Fair", None, D(2026, 1, 5), D(2026, 1, 6), 1.0, 0.5, 0.9, None),
                                    ("e2", "Gone", "x", D(2025, 5, 5), D(2025, 5, 6), 1.0, 0.5, 0.9, None)],
                                   EVENTS)
    rows = calendar.assign_terms(events, terms).collect()
    assert [r.event_id for r in rows] == ["e1"]
    assert rows[0].seed_key == hashlib.md5(b"|2026|0105").hexdigest()


def test_venues_expand_buildings_and_days(spark):
    rooms = spark.createDataFrame([Row(room_id="r1", building_id="b1"), Row(room_id="r2", building_id="b1")])
    events = spark.createDataFrame(
        [("e1", "Fair", None, D(2026, 1, 5), D(2026, 1, 6), 1.0, 0.5, None, ["b1", "r1", "nowhere"]),
         ("e2", "Bad", None, D(2026, 1, 6), D(2026, 1, 5), 1.0, 0.5, 0.7, ["r1"]),
         ("e3", "None", None, D(2026, 1, 6), D(2026, 1, 6), 1.0, 0.5, 0.7, None)], EVENTS)
    rows = calendar.event_occupancy_by_venue(events, rooms).collect()
    assert sorted((r.room_id, r.date) for r in rows) == [("r1", D(2026, 1, 5)), ("r1", D(2026, 1, 6)),
                                                          ("r2", D(2026, 1, 5)), ("r2", D(2026, 1, 6))]
    assert all(r.factor_mid is None for r in rows)


ALERTS = ("alert_id string, room_id string, severity string, anomaly_type string, message string, "
          "triggered_at timestamp, resolved boolean, resolved_at timestamp, resolution_note string, "
          "resolved_by string, notes string, created_at timestamp, updated_at timestamp")


def alert_rows(spark):
    return spark.createDataFrame([
        ("a1", "r1", "CRITICAL", None, "m", T0, False, None, None, None, None, T0, T0),
        ("a2", "r1", "INFO", None, "m", T0 - dt.timedelta(minutes=90), True, T0, "done", None, None, T0, T0),
        ("a3", "r1", "WARNING", None, "m", None, None, None, None, None, None, T0, T0)], ALERTS)


def test_resolve_twice_is_a_miss(spark):
    reqs = spark.createDataFrame([(1, "a1", "first"), (2, "a1", "again"), (3, "a2", "x"), (4, "zz", "y")],
                                 "seq long, alert_id string, note string")
    table, misses = alerts.resolve_alerts(alert_rows(spark), reqs, T0 + dt.timedelta(hours=1))
    got = {r.alert_id: r for r in table.collect()}
    assert got["a1"].resolved and got["a1"].resolution_note == "first" and got["a1"].outcome == "resolved"
    assert got["a2"].resolution_note == "done" and got["a2"].outcome is None
    assert sorted(r.seq for r in misses.collect()) == [2, 3, 4]


def test_active_alerts_and_listing(spark):
    rows = alerts.active_alerts(alert_rows(spark), T0 + dt.timedelta(minutes=61, seconds=59)).collect()
    assert [(r.alert_id, r.age_minutes) for r in rows] == [("a1", 61)]
    listed = alerts.list_alerts(alert_rows(spark), limit=1000).collect()
    assert [r.alert_id for r in listed] == ["a3", "a1", "a2"] and [r.rank for r in listed] == [1, 2, 3]
    assert [r.alert_id for r in alerts.list_alerts(alert_rows(spark), severity="critical").collect()] == ["a1"]


def test_alert_lookup_is_case_and_space_tolerant(spark):
    reqs = spark.createDataFrame([(" A1 ",), ("a1",), ("nope",)], "requested_id string")
    assert sorted(r.requested_id for r in alerts.alert_by_id(alert_rows(spark), reqs).collect()) == [" A1 ", "a1"]


def test_latest_prediction_applies_expiry_first(spark):
    preds = spark.createDataFrame([
        ("p1", T0, "r1", "energy", 1.0, 0.9, None, T0 - dt.timedelta(seconds=1), T0),
        ("p2", T0 - dt.timedelta(hours=1), "r1", "energy", 2.0, 0.9, None, T0, T0),
        ("p3", T0, "r1", "Energy", 3.0, 0.9, None, T0 + dt.timedelta(days=1), T0)],
        "prediction_id string, ts timestamp, room_id string, prediction_type string, predicted_value double, "
        "confidence double, model_version string, valid_until timestamp, created_at timestamp")
    rows = predictions.latest_prediction(preds, T0).collect()
    assert [(r.prediction_id, r.prediction_type) for r in rows] == [("p2", "energy")]


def test_heartbeat_lapses_batch_and_stream_agree(spark):
    beats = [10, 40, 100, 161, 161]
    df = spark.createDataFrame([("n1", T0 + dt.timedelta(seconds=s)) for s in beats], "node_id string, ts timestamp")
    lapses = nodes.heartbeat_lapses(df, dt.timedelta(seconds=60)).collect()
    assert [(r.last_seen, r.offline_at, r.back_at) for r in lapses] == [
        (T0 + dt.timedelta(seconds=100), T0 + dt.timedelta(seconds=160), T0 + dt.timedelta(seconds=161))]
    sessions = merge_sessions([], [161 * 10**6, 10 * 10**6], 60 * 10**6)
    assert merge_sessions(sessions, [100 * 10**6, 40 * 10**6], 60 * 10**6) == [(10 * 10**6, 100 * 10**6), (161 * 10**6, 161 * 10**6)]


def test_offline_nodes_at_time(spark):
    events = spark.createDataFrame([("n1", "r1", T0 + dt.timedelta(seconds=161)),
                                    ("n2", "r2", T0 + dt.timedelta(hours=5))],
                                   "sensor_id string, room_id string, ts timestamp")
    status = spark.createDataFrame([("n3", "r3", None)], "node_id string, room_id string, last_heartbeat timestamp")
    rows = {r.node_id: r for r in nodes.offline_nodes(events, status, T0 + dt.timedelta(seconds=221),
                                                      dt.timedelta(seconds=60)).collect()}
    assert set(rows) == {"n2", "n3"}
    assert rows["n3"].reason == "never_seen" and rows["n2"].reason == "never_seen" and rows["n2"].room_id == "r2"
    rows = nodes.offline_nodes(events, status, T0 + dt.timedelta(seconds=222), dt.timedelta(seconds=60)).collect()
    assert {r.node_id for r in rows} == {"n1", "n2", "n3"}
