"""Jobs whose output is fixed by a law rather than by SQL."""

import json
import os

from pyspark.sql import functions as F
from adpulse.plans import notify
from adpulse.schemas import NOTIFICATION_COLUMNS, NOTIFICATION_SCHEMA


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_triggers_parse_back_to_notifications(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    triggers = notify.notification_triggers(spark, tables_dir)
    for r in triggers.collect():
        obj = json.loads(r.value)
        assert None not in obj.values()
        assert json.dumps(obj, ensure_ascii=False, separators=(",", ":")) == r.value
    back = triggers.select(F.from_json("value", NOTIFICATION_SCHEMA).alias("n")).select("n.*")
    assert same(back, notify.notify_subscribers_batch(spark, tables_dir))
    first = triggers.first().value
    assert first.startswith('{"restaurant_id":')
    keys = [k for k in NOTIFICATION_COLUMNS if f'"{k}":' in first]
    assert sorted(keys, key=first.index) == keys


def test_feedback_rows_have_stable_unique_ids(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    rows = notify.feedback_rows(spark, tables_dir)
    assert rows.select("id").distinct().count() == rows.count()
    assert rows.where(F.col("feedback").isNotNull()).count() == 0
    assert same(rows.select(*NOTIFICATION_COLUMNS), notify.notify_subscribers_batch(spark, tables_dir))
    again = notify.feedback_rows(spark, tables_dir)
    assert same(rows, again)
