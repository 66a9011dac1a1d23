"""Sources and sinks: seed CSV, partitioned JDBC reads, Raw snapshots, table versions."""

import uuid

import pytest

from curata.jobs.ingest import land_snapshot, load_category_lookup
from curata.jobs.common import RawTables
from curata.sources import tables as store
from tests.conftest import data_dir

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def test_seed_csv_keeps_values_exactly(spark, scratch):
    # Made-up lookup rows with a byte-order mark, padding, quotes and no final newline.
    text = "\ufeffcategory_name,category_name_english\nbeleza, beauty \n\"a,b\",\"x \"\"y\"\"\"\n\"z\\\",w\ncasa,"
    with open(f"{scratch}/seed.csv", "w", encoding="utf-8") as f:
        f.write(text)
    got = sorted(tuple(r) for r in load_category_lookup(spark, f"{scratch}/seed.csv", f"{scratch}/lookup").collect())
    assert got == [("a,b", 'x "y"'), ("beleza", " beauty "), ("casa", ""), ("z\\", "w")]


def test_snapshot_round_trip_and_versions(spark, scratch):
    source = RawTables(spark, data_dir("sf0.001")).items
    first = land_snapshot(source, f"{scratch}/raw_order_items")
    second = land_snapshot(source.limit(10), f"{scratch}/raw_order_items")
    current = store.read_current(spark, f"{scratch}/raw_order_items", source.schema)
    assert store.current_version(spark, f"{scratch}/raw_order_items") == second.version
    assert current.count() == second.rows == 10
    old = store.read_version(spark, f"{scratch}/raw_order_items", first.version, source.schema)
    assert old.schema == source.schema
    assert sorted(map(tuple, old.collect()), key=str) == sorted(map(tuple, source.collect()), key=str)


def test_a_later_run_is_current_whatever_the_clock_says(spark, scratch, monkeypatch):
    import time

    table = f"{scratch}/clock"
    store.replace_table(spark.range(1), table)
    monkeypatch.setattr(time, "time", lambda: 1.0)
    later = store.replace_table(spark.range(2), table)
    assert store.current_version(spark, table) == later.version
