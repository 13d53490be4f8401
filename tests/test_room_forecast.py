"""Forecasts of the coming half hours, on small made-up rows."""

from datetime import datetime, timedelta

from campuspulse.modeling import training
from campuspulse.operators import features as ops
from campuspulse.plans import modeling
from campuspulse.schemas import SPACE_INPUT_SCHEMA

NEWEST = datetime(2026, 1, 30, 22, 0)  # a Friday


def space(spark):
    def row(dataset, ts, room, activity, avg=1.0):
        known = dict(dataset=dataset, timestamp=ts, building_id="b", room_id=room, room_type="canteen", activity_type=activity,
                     sensor_type="occupancy", is_weekend=int(ts.weekday() >= 5), avg=avg)
        return tuple(known.get(f.name) for f in SPACE_INPUT_SCHEMA.fields)

    rows = [row("canteen", NEWEST - timedelta(minutes=30 * k), "r1", "lunch" if k % 48 == 20 else "open", float(k % 48 == 20) * 50)
            for k in range(480)]
    rows += [row("canteen", datetime(2026, 1, 3, 12, 0), "r2", "lunch"), row("canteen", NEWEST, None, "open"),
             row("library", datetime(2026, 1, 3, 12, 30), "r2", None), rows[0]]
    return spark.createDataFrame(rows, SPACE_INPUT_SCHEMA)


def test_coming_half_hours_follow_the_newest_row_of_the_data_set(spark):
    got = ops.coming_half_hours(space(spark), hours=24)
    assert got.schema.names == SPACE_INPUT_SCHEMA.names
    rows = {(r.dataset, r.room_id, r.timestamp): r for r in got.collect()}
    after = [NEWEST + timedelta(minutes=30 * k) for k in range(1, 49)]
    library = [datetime(2026, 1, 3, 12, 30) + timedelta(minutes=30 * k) for k in range(1, 49)]
    assert set(rows) == {("canteen", r, t) for r in ("r1", "r2") for t in after} | {("library", "r2", t) for t in library}
    assert {t for t in after if rows["canteen", "r1", t].activity_type == "lunch"} == {datetime(2026, 1, 31, 12, 0)}
    assert all(rows["canteen", "r2", t].activity_type == "lunch" and rows["canteen", "r2", t].avg is None for t in after)
    assert all(r.is_weekend == int(r.timestamp.weekday() >= 5) for r in rows.values())
    assert ops.coming_half_hours(space(spark).limit(0)).count() == 0


def test_rooms_are_forecast_once_for_each_coming_half_hour(spark):
    table = space(spark)
    feats = ops.congestion_features(table, ops.label_dictionary(table, "canteen", ops.SPACE_CATEGORICALS), "canteen")
    model = training.train(feats, training.Preset("Test", "avg", trees=3, depth=3, learning_rate=0.5), seed=7)
    rows = modeling.room_forecast(table, "canteen", model, "test/1", 0.5, hours=24).collect()
    assert len({r.prediction_id for r in rows}) == len(rows) == 96
    assert all(r.ts > r.created_at == NEWEST and r.valid_until == r.ts + timedelta(minutes=30) for r in rows)
    lunch = {r.ts: r.predicted_value for r in rows if r.room_id == "r1"}
    assert max(lunch, key=lunch.get) == datetime(2026, 1, 31, 12, 0) and lunch[datetime(2026, 1, 31, 12, 0)] > 25
