"""SQL views and table functions, and the per-partition publisher."""

import datetime as dt
import json
import os
import tempfile

from campuspulse.plans import calendar, readings, sql_views
from campuspulse.streaming import publish
from tests.oracle import assert_same_rows, data_root


def test_views_and_table_functions(spark):
    base = os.path.join(data_root(), "sf0.001")
    sql_views.register(spark, base)
    for name in sql_views.VIEW_NAMES:
        assert spark.table(name).count() >= 0
    room = spark.sql("SELECT room_id FROM sensor_readings ORDER BY ts DESC LIMIT 1").first().room_id
    got = spark.sql(f"SELECT * FROM get_latest_room_reading('{room}')").collect()
    want = readings.last_readings(spark, base, room_id=room).orderBy("rank").collect()
    assert [(r.ts, r.sensor_type) for r in got] == [(r.ts, r.sensor_type) for r in want]
    day = spark.sql("SELECT min(start_date) AS d FROM academic_terms").first().d
    ctx = spark.sql(f"SELECT * FROM v_term_context WHERE date = DATE'{day}'").collect()
    want = calendar.term_context(spark, base, day, day).collect()
    assert [(r.term_id, r.occupancy_factor) for r in ctx] == [(r.term_id, r.occupancy_factor) for r in want]


class FileClient:
    """A stand-in store that appends each message to a file per partition."""

    def __init__(self, folder):
        self.handle = open(os.path.join(folder, f"part-{os.getpid()}-{id(self)}.jsonl"), "w")

    def send(self, channel, key, payload):
        self.handle.write(json.dumps({"channel": channel, "key": key, "payload": payload}) + "\n")

    def close(self):
        self.handle.close()


def test_publish_sends_every_row_once(spark):
    folder = tempfile.mkdtemp(prefix="publish-", dir=spark.conf.get("spark.checkpoint.dir"))
    messages = spark.createDataFrame([("room-updates", str(i), f'{{"n": {i}}}', i) for i in range(50)],
                                     "channel string, message_id string, payload string, position long")
    publish.send(messages.repartition(4), lambda: FileClient(folder))
    sent = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as fh:
            sent.extend(json.loads(line) for line in fh)
    assert sorted(int(m["key"]) for m in sent) == list(range(50))
    assert {m["channel"] for m in sent} == {"room-updates"}
