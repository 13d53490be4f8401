"""Energy spikes: the stretch before a reading is exact to the microsecond, and alerts are added once."""

import datetime as dt
import random

from campuspulse.operators import checks
from campuspulse.plans import checks as jobs
from campuspulse.sources.tables import Tables

SCHEMA = ("ts timestamp, room_id string, building_id string, sensor_type string, avg_value double, min_value double, max_value double, "
          "sample_count long, anomaly_flag boolean, anomaly_type string, window_start timestamp, window_end timestamp, created_at timestamp")


def test_spikes_match_a_sum_over_every_reading_before(spark):
    rng, start = random.Random(8), dt.datetime(2026, 1, 1, 23, 59)
    rows = []
    for k in range(900):  # bunched around the edges of a two-day stretch, with equal times in two buildings
        ts = start + dt.timedelta(days=rng.randrange(6), seconds=rng.choice([0, 0, 1, 30, 90, rng.randrange(86400)]))
        rows.append((ts, f"r{k % 3}", rng.choice(["b1", "b2", None]), "energy", rng.choice([1.0, 2.0, 9.0, 30.0, float("nan"), None])))
    rows = list({r[:3]: r for r in rows}.values())
    table = spark.createDataFrame([(*r, None, None, 1, None, None, None, None, None) for r in rows], SCHEMA)
    got = {(r.triggered_at, r.room_id, r.building_id): (r.value, round(r.baseline, 9)) for r in checks.energy_spikes(table, 3, 2, 5).collect()}
    want, finite = {}, [r for r in rows if r[4] is not None and r[4] == r[4]]
    for ts, room, building, _, value in finite:
        before = [r[4] for r in finite if r[1] == room and ts - dt.timedelta(days=2) <= r[0] < ts]
        if len(before) >= 5 and value > 3 * sum(before) / len(before):
            want[ts, room, building] = (value, round(sum(before) / len(before), 9))
    assert got == want and len(want) > 10


def test_spike_alerts_are_added_once(spark, sf_small):
    stored = Tables(spark, sf_small).alerts
    for _ in range(2):
        spikes = jobs.energy_spike_alerts(spark, sf_small, factor=1.05, min_readings=1)
        kept = jobs.kept_alerts(spark, sf_small).read()
    assert spikes.count() > 0 and kept.count() == kept.select("alert_id").distinct().count()
    assert stored.select(*kept.columns).exceptAll(kept).count() == 0
    assert spikes.join(kept, "alert_id", "left_anti").count() == 0
