"""Publish gates: small verdicts computed on the cluster.

Only verdict rows (counts and booleans) ever reach the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from curata.functions import utc_date
from curata.sources import tables as store


def row_counts(inputs: dict[str, DataFrame]) -> dict[str, int]:
    """Row count of each input, computed by one Spark job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
             for name, df in inputs.items()]
    rows = reduce(DataFrame.unionByName, parts).collect()
    return {r["name"]: int(r["n"]) for r in rows}


def non_empty_report(inputs: dict[str, DataFrame]) -> DataFrame:
    """One row per input: ``input_name``, ``passed`` (it holds at least one row).

    Each input is read only up to the first partition that holds a row, so a
    non-empty table is never scanned in full.
    """
    found = [(name, not df.isEmpty()) for name, df in inputs.items()]
    spark = next(iter(inputs.values())).sparkSession
    return spark.createDataFrame(found, "input_name string, passed boolean")


def volume_report(rows: DataFrame, ts_col: str, day: dt.date, more_than: int) -> DataFrame:
    """One row: ``day``, rows whose ``ts_col`` falls on that UTC day, and the verdict."""
    stamped = F.count_if(utc_date(ts_col) == F.lit(day))
    return rows.agg(stamped.alias("stamped_rows")).select(
        F.lit(day).alias("day"),
        F.col("stamped_rows").cast("bigint").alias("stamped_rows"),
        (F.col("stamped_rows") > F.lit(more_than)).alias("passed"),
    )


def stage_with_count(rows: DataFrame, table: str, predicate: Column) -> tuple[store.Staged, int]:
    """Stage ``rows`` as a new version and count rows matching ``predicate`` while writing."""
    obs = Observation(f"gate_{uuid.uuid4().hex[:8]}")
    observed = rows.observe(obs, F.count_if(predicate).alias("matching"))
    staged = store.stage(observed, table)
    return staged, int(obs.get["matching"])
