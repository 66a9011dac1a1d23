"""Change-log folding: order independence, replays, tombstones, history intervals."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from curata.operators import changes as ops
from curata.jobs.common import RawTables
from tests.conftest import data_dir

SCHEMA = ("log_position bigint, product_id string, change_type string, source_ts timestamp, "
          "ingested_at timestamp, product_category_name string, product_weight_g string")


def made_up_log():
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, "p1", "INSERT", t, t, "a", "10"),
        (2, "p1", "UPDATE", t + dt.timedelta(hours=1), t, "a", "12"),
        (3, "p2", "INSERT", t, t, "b", "5"),
        (4, "p2", "DELETE", t + dt.timedelta(hours=2), t, None, None),
        (5, "p3", "UPDATE", t + dt.timedelta(hours=3), t, "c", "n/a"),
        (6, "p1", "DELETE", t + dt.timedelta(hours=4), t, None, None),
        (7, "p1", "UPDATE", t + dt.timedelta(hours=4), t, "a", "14"),
    ]
    return rows


def current(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return sorted(tuple(r) for r in ops.live_rows(ops.fold_changes(ops.change_rows(df))).collect())


def test_latest_change_wins_and_deletes_remove(spark):
    got = current(spark, made_up_log())
    assert [(r[0], r[2], r[4]) for r in got] == [("p1", "14", 7), ("p3", "n/a", 5)]


def test_order_replays_and_batches_do_not_matter(spark):
    rows = made_up_log()
    want = current(spark, rows)
    shuffled = rows + rows[:3]
    random.Random(3).shuffle(shuffled)
    assert current(spark, shuffled) == want
    # Fold in two batches, the older batch arriving last: tombstones keep p2 deleted.
    late, early = [r for r in rows if r[0] <= 3], [r for r in rows if r[0] > 3]
    state = ops.fold_changes(ops.change_rows(spark.createDataFrame(early, SCHEMA)))
    state = ops.fold_changes(ops.change_rows(spark.createDataFrame(late, SCHEMA)), state)
    assert sorted(tuple(r) for r in ops.live_rows(state).collect()) == want


def test_bucketed_history_equals_plain_window(spark):
    changes = RawTables(spark, data_dir("sf0.01")).changes
    plain_window = Window.partitionBy("product_id").orderBy("log_position")
    plain = (changes.dropDuplicates(["log_position"])
             .withColumn("valid_to", F.lead("source_ts").over(plain_window))
             .where(F.col("change_type") != "DELETE")
             .select("log_position", "valid_to"))
    want = sorted(tuple(r) for r in plain.collect())
    for bucket in (7, 64, 1 << 20):
        got = ops.history_versions(changes, bucket_size=bucket).select("log_position", "valid_to")
        assert sorted(tuple(r) for r in got.collect()) == want
