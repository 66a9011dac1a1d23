"""Anti joins with the two NULL semantics the checks need.

* ``orphans``: child rows whose non-null key equals no non-null parent key.
  NULL keys are ignored on both sides (a referential-integrity check).
* ``not_in``: SQL ``key NOT IN (parent keys)`` under three-valued logic.

Spark plans a SQL ``NOT IN`` subquery as a null-aware anti join that broadcasts
the whole parent side whatever its size. ``not_in`` instead reads a two-number
summary of the parent first (row count and NULL-key count, a one-row verdict),
then runs a plain ``left_anti`` join that Spark may shuffle like any other join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows with a non-null key that matches no non-null parent key."""
    parent_key = parent_key or child_key
    # Distinct keys (collapsed map-side) keep a heavily repeated parent key small.
    keys = (
        parent.select(F.col(parent_key).alias(child_key))
        .where(F.col(child_key).isNotNull())
        .distinct()
    )
    return (
        child.where(F.col(child_key).isNotNull())
        .join(keys, child_key, "left_anti")
        .select(*child.columns)
    )


def not_in(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows satisfying ``key NOT IN (SELECT key FROM parent)``.

    Empty parent: every child row qualifies, NULL keys included. A NULL among the
    parent keys: no row qualifies. Otherwise: rows with a non-null key absent
    from the parent.
    """
    summary = parent.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(key).isNull()).alias("null_keys")
    ).first()
    if summary["rows"] == 0:
        return child
    if summary["null_keys"] > 0:
        return child.where(F.lit(False))
    return orphans(child, parent, key)
