"""Volume alarms on made-up daily counts."""

import datetime as dt
import random

from curata.plans.quality import volume_alarms


def test_outages_and_spikes_are_flagged_and_weekends_are_not(spark):
    rng, start = random.Random(16), dt.date(2024, 1, 1)
    rows = []
    for day in range(200):
        usual = 200 if day % 7 >= 5 else 1000  # quiet weekends
        factor = {100: 0.2, 130: 3}.get(day, 1)
        if day not in (90, 91):  # a silent source has no rows at all
            rows.append(("shop", start + dt.timedelta(day), int(rng.gauss(usual, usual**0.5) * factor)))
    found = volume_alarms(spark.createDataFrame(rows, "source string, day date, row_count bigint")).collect()
    assert len(found) == 200
    alarms = {(r["day"] - start).days: r["alarm"] for r in found if r["alarm"] != "none"}
    assert alarms == {90: "low", 91: "low", 100: "low", 130: "high"}
    assert all((r["expected"] is None) == (r["spread"] is None) == ((r["day"] - start).days < 56) for r in found)
