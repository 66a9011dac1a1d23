"""The demand forecast: its accuracy, its weeks, and that it never looks ahead."""

import datetime as dt

from pyspark.sql import functions as F

from curata.jobs.analytics import run_demand_forecast
from curata.jobs.common import RawTables
from curata.plans import silver
from curata.plans.analytics import PAST_WEEKS, demand_forecast
from tests.conftest import data_dir

CUTOFF = dt.date(2024, 12, 2)


def forecast(spark, sales, weeks=2):
    """Forecast from (order, product, purchase time) rows, one line each."""
    items = spark.createDataFrame([(o, 1, p) for o, p, _ in sales], "order_id string, line int, product_id string")
    orders = spark.createDataFrame([(o, t) for o, _, t in sales], "order_id string, purchase_at timestamp")
    rows = demand_forecast(items, orders, CUTOFF, weeks).collect()
    return {(r["product_id"], r["week"]): (r["actual_lines"], r["forecast_lines"]) for r in rows}


def test_weeks_actuals_and_no_look_ahead(spark):
    def at(day):
        return dt.datetime(2024, 12, 1, 23, 59, tzinfo=dt.UTC) + dt.timedelta(days=day)

    past = [(f"o{i}", "often", at(-i)) for i in range(60)] + [("x", "rare", at(0)), ("y", "old", at(-900))]
    later = [("z", "often", at(1)), ("z2", "often", at(8)), ("z3", "often", at(8)), ("z4", "new", at(3))]
    found, before = forecast(spark, past + later), forecast(spark, past)
    second = CUTOFF + dt.timedelta(weeks=1)
    assert set(found) == {(p, w) for p in ("often", "rare", "old") for w in (CUTOFF, second)}
    assert [found["often", w][0] for w in (CUTOFF, second)] == [1, 2]
    assert found["rare", CUTOFF][0] == 0
    assert {k: v[1] for k, v in found.items()} == {k: v[1] for k, v in before.items()}
    assert found["often", CUTOFF][1] > found["rare", CUTOFF][1] > found["old", CUTOFF][1] >= 0


def test_one_product_or_none(spark):
    one = [(f"o{i}", "p", dt.datetime(2024, 11, 20, tzinfo=dt.UTC)) for i in range(PAST_WEEKS)]
    assert forecast(spark, one, weeks=1) == {("p", CUTOFF): (0, 1.0)}
    assert forecast(spark, one[:0]) == {}


def test_errors_stay_near_those_of_plain_means(spark):
    raw = RawTables(spark, data_dir("sf0.01"))
    rows = run_demand_forecast(spark, data_dir("sf0.01"))
    orders = silver.clean_orders(raw.orders).select("order_id", "purchase_at").distinct()
    start = CUTOFF - dt.timedelta(weeks=PAST_WEEKS)
    past = (F.col("purchase_at") >= F.lit(start)) & (F.col("purchase_at") < F.lit(CUTOFF))
    means = silver.clean_order_items(raw.items).distinct().join(orders.where(past), "order_id").groupBy("product_id").agg(
        (F.count(F.lit(1)) / PAST_WEEKS).alias("mean")
    )
    plain = F.coalesce("mean", F.lit(0.0))
    errors = rows.join(means, "product_id", "left").agg(
        F.sum((F.col("forecast_lines") - F.col("actual_lines")) ** 2).alias("ours"),
        F.sum((plain - F.col("actual_lines")) ** 2).alias("plain"),
    ).first()
    assert errors["ours"] <= 1.1 * errors["plain"]
