"""Distinct people over any range of days, from one small summary for each day.

A day's summary is a theta sketch of the people who bought on it. Sketches can be merged
and intersected, so a range of days needs neither the orders nor the other days, and new
orders only add to the summaries of their own days. Counts are exact for up to 2^18 people.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions import utc_date
from curata.streaming.batches import KeyedState

# lgNomEntries: intersections are then within 0.1% of all people of both ranges.
SKETCH_SIZE = 18


def buyers_per_day(clean_orders: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """``day`` and a sketch of the ``people`` who bought on it. A shared customer id counts for each person."""
    bought = clean_orders.select("customer_id", utc_date("purchase_at").alias("day")).where(
        F.col("day").isNotNull() & F.col("customer_id").isNotNull()
    ).distinct()
    people = clean_customers.select("customer_id", "customer_unique_id").where(F.col("customer_unique_id").isNotNull()).distinct()
    return bought.join(people, "customer_id").groupBy("day").agg(
        F.theta_sketch_agg("customer_unique_id", SKETCH_SIZE).alias("people")
    )


def merged_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day").agg(F.theta_union_agg("people", SKETCH_SIZE).alias("people"))


def day_summaries(table: str) -> KeyedState:
    """The stored summaries. People who are already in a day's summary change nothing."""
    return KeyedState(table, merged_days, "day date, people binary")


def active_people(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For each day with a summary, the people of the ``days`` up to it, and those also active in as many before."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(2 * days - 1))).alias("ahead")
    spread = summaries.select("day", "people", ahead).select(
        F.date_add("day", F.col("ahead")).alias("day"), "people", (F.col("ahead") < days).alias("recent")
    ).join(summaries.select("day"), "day", "left_semi")
    merged = spread.groupBy("day").agg(
        *(F.theta_union_agg(F.when(F.col("recent") == recent, F.col("people")), SKETCH_SIZE).alias(name)
          for recent, name in ((True, "now"), (False, "before")))
    )
    both = F.theta_sketch_estimate(F.theta_intersection("now", "before"))
    return merged.select("day", F.theta_sketch_estimate("now").alias("people"), both.alias("returning_people"))
