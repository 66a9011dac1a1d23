"""Sketches of people per day against exact counts, beyond the size that they hold exactly."""

import datetime as dt

from pyspark.sql import functions as F

from curata.plans import people


def test_estimates_of_many_people_are_close(spark, monkeypatch, scratch):
    monkeypatch.setattr(people, "SKETCH_SIZE", 12)  # smaller sketches, so that few people are many
    day = F.date_add(F.lit(dt.date(2024, 1, 1)), F.pmod(F.xxhash64("id"), F.lit(60)).cast("int"))
    bought = spark.range(60_000).select((F.col("id") % 40_000).cast("string").alias("customer_id"), day.cast("timestamp").alias("purchase_at"))
    customers = spark.range(40_000).select(F.col("id").cast("string").alias("customer_id"), F.concat(F.lit("p"), "id").alias("customer_unique_id"))
    summaries = people.day_summaries(scratch)
    half = F.col("customer_id").cast("int") % 2
    for batch in (0, 1):  # the second adds to the days of the first
        summaries.apply(spark, people.buyers_per_day(bought.where(half == batch), customers), batch)
    got = people.active_people(summaries.read(spark)).orderBy("day").collect()[-1]
    recent = bought.select("customer_id", (F.col("purchase_at") >= "2024-01-31").alias("recent"))
    both = recent.groupBy("customer_id").agg(F.max("recent").alias("now"), F.min("recent").alias("all_now"))
    exact, back = both.agg(F.count_if("now"), F.count_if(F.col("now") & ~F.col("all_now"))).first()
    assert abs(got["people"] - exact) < 0.05 * exact
    assert abs(got["returning_people"] - back) < 0.15 * back
