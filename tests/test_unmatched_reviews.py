"""Reviews and orders that land in any order, over several runs of the job."""

import datetime as dt
import os

import pytest

from curata.sources.raw import RAW_SCHEMAS
from curata.streaming.unmatched import report_unmatched_reviews

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def shop(spark, scratch):
    """Lands made-up rows at a given hour, and runs the job at another."""

    class Shop:
        def land(self, hour, reviews=(), orders=()):
            rows = {
                "raw_reviews": [(r, o, "5", None, None, "2024-01-01 00:00:00", None) for r, o in reviews],
                "raw_orders": [(o, "c", "delivered", None, None, None) for o in orders],
            }
            for table, found in rows.items():
                folder = f"{scratch}/{table}.parquet"
                before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
                spark.createDataFrame(found, RAW_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)
                for name in set(os.listdir(folder)) - before:
                    os.utime(f"{folder}/{name}", times=((START + hour * HOUR).timestamp(),) * 2)

        def report(self, hour, files=1):
            found = report_unmatched_reviews(spark, scratch, f"{scratch}/run", START + hour * HOUR, max_wait=5 * HOUR,
                                             delay=HOUR / 6, max_files_per_trigger=files)
            return sorted(tuple(r) for r in found.collect())

        def batches(self):
            return sum(name.isdigit() for name in os.listdir(f"{scratch}/run/checkpoint/commits"))

    return Shop()


def test_an_order_may_land_after_its_review(shop):
    shop.land(0, reviews=[("early", "o1"), ("orphan", "o9"), ("orphan", "o9"), ("none", None), (None, "o9")], orders=["o0"])
    assert shop.report(1) == []
    shop.land(3, orders=["o1", "o1"], reviews=[("late", "o0")])
    assert shop.report(4) == []
    assert shop.report(6) == shop.report(7) == [("orphan", "o9")] * 2  # replayed rows are reported once each
    shop.land(9, reviews=[("later", "o1"), ("last", "")])
    assert shop.report(20) == [("last", "")] + [("orphan", "o9")] * 2


def test_a_backlog_is_judged_by_when_it_landed(shop):
    shop.land(0, reviews=[("a", "o1")])
    assert shop.report(1) == []
    for hour in (2, 3, 4):  # the job stands still for two days; the order is in the last file
        shop.land(hour, orders=[f"o{5 - hour}"], reviews=[(f"r{hour}", "o1")])
    shop.land(40, orders=["o7"], reviews=[("z", "o8")])
    assert shop.report(48) == [("z", "o8")]


def test_a_run_takes_two_batches_without_a_file_limit(shop):
    """One reads all files and the clock, and one reports what is overdue by then."""
    shop.land(0, reviews=[("a", "o1"), ("orphan", "o9"), ("orphan", "o9"), ("none", None), (None, "o9")])
    assert shop.report(1, files=None) == []
    for hour in (2, 3, 4):
        shop.land(hour, orders=[f"o{5 - hour}"], reviews=[(f"r{hour}", "o1")])
    shop.land(40, orders=["o7", "o7"], reviews=[("z", "o8")])
    assert shop.report(41, files=None) == [("orphan", "o9")] * 2
    assert shop.report(48, files=None) == [("orphan", "o9")] * 2 + [("z", "o8")]
    assert shop.batches() == 6
