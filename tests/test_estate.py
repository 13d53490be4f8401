import datetime as dt
import json
import os

import pytest

from campuspulse.operators import routing
from campuspulse.plans import estate
from campuspulse.streaming import publish
from campuspulse.streaming.relay import Relay
from tests.oracle import compare, data_root, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incidents_match_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    compare(estate.anomaly_incidents(spark, base), estate.ANOMALY_INCIDENTS_SQL, base)


def test_deliveries(spark):
    at = dt.datetime(2026, 1, 5, 12)
    subscriptions = spark.createDataFrame(
        [("ann", "room", "r1"), ("ann", "room", "r1"), ("ann", "building", "b1"), ("bob", "building", "b1"), ("cat", "room", "tmp"),
         ("dan", "room", ""), ("eve", "room", None), ("fay", "floor", "r1")], "subscriber_id string, scope string, target_id string")
    rooms = spark.createDataFrame([("r1", "b1"), ("r2", "b1"), ("", "b2")], "room_id string, building_id string")
    updates = spark.createDataFrame([(r, None, "co2", at, "{}") for r in ("r1", "r2", "tmp", "")],
                                    "room_id string, building_id string, sensor_type string, window_end timestamp, payload string")
    alerts = spark.createDataFrame([("r9", "b9", "co2", at)], "room_id string, building_id string, sensor_type string, triggered_at timestamp")
    lapses = spark.createDataFrame([("n1", at)], "node_id string, offline_at timestamp")
    got = routing.route_updates(subscriptions, rooms, updates, alerts, lapses).collect()
    assert sorted((r.event, r.recipient, r.room_id or "", r.node_id or "") for r in got) == [
        ("alert.new", "all", "r9", ""), ("node.offline", "admins", "", "n1"), ("room.update", "ann", "r1", ""),
        ("room.update", "ann", "r2", ""), ("room.update", "bob", "r1", ""), ("room.update", "bob", "r2", ""), ("room.update", "cat", "tmp", "")]
    assert all(isinstance(json.loads(r.payload), dict) for r in got)


def test_stored_subscriptions_get_each_update_once(spark, sf_small):
    rows = estate.route_updates(spark, sf_small)
    keys = ["event", "recipient", "room_id", "building_id", "sensor_type", "node_id", "event_time"]
    assert rows.count() == rows.select(*keys).distinct().count() > 0


def test_a_new_subscriber_is_sent_the_rooms_state_once(spark, tmp_path):
    at, none = dt.datetime(2026, 1, 5, 12), spark.createDataFrame(
        [], "event string, recipient string, room_id string, building_id string, sensor_type string, node_id string, "
            "event_time timestamp, payload string")

    def run(batch, *subscribed):
        """A restart, then a batch in which two rooms have a state."""
        relay = Relay(spark, str(tmp_path))
        state = spark.createDataFrame([("r1", "co2", at, batch), ("r1", "energy", at, batch), ("r2", "co2", at, batch)],
                                      "room_id string, sensor_type string, last_updated timestamp, sample_count long")
        subscriptions = spark.createDataFrame([(s, "room", r) for s, r in subscribed] + [("bob", "building", "b1")],
                                              "subscriber_id string, scope string, target_id string")
        for _ in range(2):  # repeated after a failure
            relay.deliver(none, subscriptions, state, batch)
        return sorted((r.channel, r.room_id, r.sensor_type, r.sample_count) for r in relay.states.messages().collect())

    ann = [("room-state:ann", "r1", "co2", 0), ("room-state:ann", "r1", "energy", 0)]
    assert run(0, ("ann", "r1"), ("ann", "r1"), ("cat", "r9")) == ann
    assert run(1, ("ann", "r1")) == ann
    assert run(2, ("ann", "r1"), ("ann", "r2"), ("dan", "r2")) == ann + [("room-state:ann", "r2", "co2", 2), ("room-state:dan", "r2", "co2", 2)]


def test_deliveries_are_published_to_their_recipients(spark, sf_small, tmp_path):
    rows = estate.route_updates(spark, sf_small, relay_folder=f"{tmp_path}/relay")
    published = Relay(spark, f"{tmp_path}/relay").events.messages()
    assert sorted(rows.groupBy("recipient").count().collect()) == sorted(published.groupBy("channel").count().collect())
    assert json.loads(published.first().payload).keys() == {"event", "data"}
    estate.route_updates(spark, sf_small, relay_folder=f"{tmp_path}/relay")
    assert Relay(spark, f"{tmp_path}/relay").states.messages().agg({"position": "count"}).first()[0] == \
        Relay(spark, f"{tmp_path}/relay").states.messages().select("message_id").distinct().count()


def test_stored_deliveries_are_numbered_as_they_lie(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(publish, "MESSAGES_PER_FILE", 10)
    nodes = [f"n{k:02d}" for k in range(50)]
    deliveries = spark.createDataFrame([(n,) for n in nodes], "node_id string").selectExpr(
        "'node.offline' event", "'admins' recipient", "string(null) room_id", "string(null) building_id", "string(null) sensor_type",
        "node_id", "timestamp'2026-01-05 12:00:00' event_time", "'{}' payload")
    deliveries.coalesce(1).write.parquet(f"{tmp_path}/deliveries")
    relay = Relay(spark, f"{tmp_path}/relay")
    relay.deliver(spark.read.parquet(f"{tmp_path}/deliveries"), spark.createDataFrame([], "subscriber_id string, scope string, target_id string"),
                  spark.createDataFrame([], "room_id string, sensor_type string, last_updated timestamp, sample_count long"), 0)
    published = relay.events.messages().orderBy("position").collect()
    assert [m.node_id for m in published] == nodes and len({m.position for m in published}) == len(nodes)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_overview_matches_sql_sums(spark, folder):
    base = os.path.join(data_root(), folder)
    got = {r.building_id: r for r in estate.estate_overview(spark, base).collect()}
    now = "(SELECT max(ts) FROM sensor_readings)"
    wanted = duck(base).execute(f"""
WITH o AS (SELECT b.building_id, count(r.room_id) AS rooms, coalesce(sum(capacity), 0) AS capacity
           FROM buildings b LEFT JOIN rooms r USING (building_id) GROUP BY 1),
a AS (SELECT building_id, count(*) AS open, count(*) FILTER (WHERE severity = 'CRITICAL') AS critical
      FROM alerts JOIN rooms USING (room_id) WHERE NOT resolved AND triggered_at <= {now} GROUP BY 1),
n AS (SELECT building_id, count(*) AS nodes,
             count(*) FILTER (WHERE last_heartbeat IS NULL OR last_heartbeat < {now} - INTERVAL 10 MINUTE) AS offline
      FROM node_status JOIN rooms USING (room_id) GROUP BY 1),
e AS (SELECT r.building_id, sum(avg_value) AS energy FROM (
        SELECT s.*, row_number() OVER (PARTITION BY ts, room_id, building_id, sensor_type ORDER BY created_at DESC NULLS LAST,
               sample_count DESC NULLS LAST, avg_value DESC NULLS LAST) AS k
        FROM sensor_readings s WHERE sensor_type = 'energy' AND ts::DATE = {now}::DATE) x
      JOIN rooms r ON x.room_id = r.room_id WHERE k = 1 AND isfinite(avg_value) GROUP BY r.building_id)
SELECT o.building_id, rooms, capacity, coalesce(open, 0), coalesce(critical, 0), coalesce(nodes, 0), coalesce(offline, 0), energy
FROM o LEFT JOIN a USING (building_id) LEFT JOIN n USING (building_id) LEFT JOIN e USING (building_id)""").fetchall()
    assert set(got) == {w[0] for w in wanted}
    for building, *counts, energy in wanted:
        r = got[building]
        assert (r.rooms, r.capacity, r.open_alerts, r.critical_alerts, r.nodes, r.nodes_offline) == tuple(counts)
        assert r.energy_today == (None if energy is None else pytest.approx(energy))
        assert r.people is None or r.fill is None or r.rooms_reporting > 0
