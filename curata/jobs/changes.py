"""Change-log jobs: current product state, point-in-time state, history, audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curata.jobs.common import RawTables, run_folder
from curata.operators import changes as ops
from curata.operators.snapshots import snapshot_changes
from curata.plans.gold import as_of_instant, instant_literal
from curata.plans.quality import inventory_drift_check
from curata.sources import tables as store


def apply_changes(
    spark: SparkSession, changes: DataFrame, state_table: str, version: str | None = None
) -> store.Staged:
    """Fold a batch of changes into the stored state and publish a new version.

    The previous version (tombstones and positions included) is read back, folded
    with the batch, and written as a new version, so the old state stays intact
    until the new one is complete.
    """
    previous = store.read_current(spark, state_table)
    folded = ops.fold_changes(ops.change_rows(changes), previous)
    staged = store.stage(folded, state_table, version)
    store.publish(spark, staged)
    return staged


def run_products_apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """Fold the whole change log into a new product state version; live rows."""
    raw = RawTables(spark, root)
    table = f"{run_folder(spark, 'products_state')}/products_state"
    staged = apply_changes(spark, raw.changes, table)
    return ops.live_rows(store.read_version(spark, table, staged.version))


# Default instant of the point-in-time product table.
DEFAULT_AS_OF = "2023-07-01T00:00:00Z"


def run_products_as_of(spark: SparkSession, root: str, t=None) -> DataFrame:
    """Live products as they stood at instant ``t``."""
    changes = ops.changes_until(RawTables(spark, root).changes,
                                instant_literal(as_of_instant(t or DEFAULT_AS_OF)))
    return ops.live_rows(ops.fold_changes(ops.change_rows(changes)))


def run_product_history_versions(spark: SparkSession, root: str) -> DataFrame:
    """Product versions with validity intervals."""
    return ops.history_versions(RawTables(spark, root).changes)


def run_change_log_audit(spark: SparkSession, root: str, late_after_hours: float = 24) -> DataFrame:
    """Replays, late arrivals, deletes and keys of the change log."""
    return ops.change_log_audit(RawTables(spark, root).changes, int(late_after_hours * 3600))


def run_inventory_drift_check(spark: SparkSession, root: str, t=None) -> DataFrame:
    """Products of the change log (at instant ``t``, or after all changes) against the landed table."""
    raw = RawTables(spark, root)
    changes = raw.changes if t is None else ops.changes_until(raw.changes, instant_literal(as_of_instant(t)))
    return inventory_drift_check(ops.live_rows(ops.fold_changes(ops.change_rows(changes))), raw.products)


def derive_changes(spark: SparkSession, before: str, after: str, key: str) -> DataFrame:
    """The changes between two landed snapshots, read from the stored tables ``before`` and ``after``."""
    return snapshot_changes(*(store.read_current(spark, table) for table in (before, after)), key)
