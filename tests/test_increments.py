"""Tables kept current from what is new: Gold from batches, and copies from two snapshots."""

import random
from collections import Counter

from pyspark.sql import functions as F

from curata.jobs import gold, gold_updates
from curata.jobs.common import RawTables
from curata.operators.snapshots import apply_snapshot_changes, snapshot_changes
from tests.conftest import data_dir


def rows(df):
    return sorted((tuple(r) for r in df.drop("processing_timestamp").collect()), key=str)


def test_gold_equals_a_full_rebuild_after_every_batch(spark, scratch):
    rng, raw, table = random.Random(6), RawTables(spark, data_dir("odd")), f"{scratch}/gold"
    raw.products.write.parquet(f"{scratch}/raw_products.parquet")
    tables = {"raw_order_items": raw.items, "product_changes": raw.changes}
    left = {name: rng.sample(all_ := df.collect(), len(all_)) for name, df in tables.items()}
    for batch in range(5):
        new = {}
        for name, found in left.items():
            size = len(found) if batch == 4 else rng.choice([0, len(found) // 3])
            new[name], left[name] = found[:size], found[size:]
            spark.createDataFrame(new[name], tables[name].schema).write.mode("append").parquet(f"{scratch}/{name}.parquet")
        frames = [spark.createDataFrame(new[name], df.schema) for name, df in tables.items()]
        assert gold_updates.update_replenishment(spark, *frames, table, batch, compact_every=3)
        assert not gold_updates.update_replenishment(spark, *frames, table, batch, compact_every=3)
        want = rows(gold.run_replenishment_current_inventory(spark, scratch))
        assert rows(gold_updates.read_replenishment(spark, table)) == want
    assert want


def test_a_batch_reads_only_the_parts_of_its_products(spark, scratch):
    raw, table = RawTables(spark, data_dir("sf0.001")), f"{scratch}/gold"
    gold_updates.update_replenishment(spark, raw.items, raw.changes, table, 0)
    one = gold_updates.sales_state(table).read(spark).where(F.col("part").isin([3]))
    read = {path.split("part=")[1].split("/")[0] for path in (r[0] for r in one.select("_metadata.file_path").distinct().collect())}
    assert read == {"3"}


def test_snapshot_changes_lead_from_one_snapshot_to_the_other(spark):
    rng = random.Random(7)

    def snapshot():
        return [(rng.choice([*"abcdefgh", None]), rng.choice(["1", "1.0", "", None]), rng.choice([1, None])) for _ in range(12)]

    schema = "id string, weight string, n int"
    for _ in range(6):
        before, after = snapshot(), snapshot()
        after[:6] = before[:6]
        x, y = (spark.createDataFrame(s, schema) for s in (before, after))
        changes = snapshot_changes(x, y, "id")
        assert Counter(map(tuple, apply_snapshot_changes(x, changes, "id").collect())) == Counter(after)
        found = {r["id"]: r["change_type"] for r in changes.collect()}
        ids = [{k: Counter(r for r in s if r[0] == k) for k in {r[0] for r in s}} for s in (before, after)]
        assert found == {
            k: "INSERT" if k not in ids[0] else "DELETE" if k not in ids[1] else "UPDATE"
            for k in {*ids[0], *ids[1]} if ids[0].get(k) != ids[1].get(k)
        }
        assert snapshot_changes(x, x, "id").count() == 0
