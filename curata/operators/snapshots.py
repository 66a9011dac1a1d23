"""The changes between two snapshots of a table that has no change capture.

Rows are compared by a digest of their values, so wide rows are shuffled only if they
differ. Equal rows count: a table may hold a row several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row for each distinct row to write, with its ``change_type`` and number of ``copies``.

    A key whose rows are the same in both snapshots gives nothing. All rows of any other
    key are to be replaced: by those returned, or by none where the type is ``DELETE``, in
    which case all values are null. ``INSERT`` marks keys that only ``after`` has. A null is
    a value like any other, also as a key.
    """
    values = [c for c in after.columns if c != key]
    # Each value with its length in front, so that no two rows have the same text.
    texts = [F.coalesce(F.concat(F.length(F.col(c).cast("string")).cast("string"), F.lit(":"), F.col(c).cast("string")), F.lit("-")) for c in values]
    digest = F.sha2(F.concat(F.lit(""), *texts), 256).alias("_digest")

    def counted(rows: DataFrame, old: int, new: int) -> DataFrame:
        return rows.select(F.col(key).alias("_key"), digest).groupBy("_key", "_digest").agg(
            (F.count(F.lit(1)) * old).alias("_old"), (F.count(F.lit(1)) * new).alias("_new")
        )

    rows = counted(before, 1, 0).union(counted(after, 0, 1)).groupBy("_key", "_digest").agg(
        F.sum("_old").alias("_old"), F.sum("_new").alias("_new")
    )
    keys = rows.groupBy("_key").agg(
        F.sum("_old").alias("_old"), F.sum("_new").alias("_new"), F.max(F.col("_old") != F.col("_new")).alias("_differs")
    ).where("_differs").select(
        "_key", F.when(F.col("_new") == 0, "DELETE").when(F.col("_old") == 0, "INSERT").otherwise("UPDATE").alias("change_type")
    )
    gone = keys.where("change_type = 'DELETE'").select(
        F.col("_key").alias(key), "change_type", *(F.lit(None).cast(after.schema[c].dataType).alias(c) for c in values),
        F.lit(0).cast("long").alias("copies"),
    )
    written = after.join(keys.where("change_type <> 'DELETE'"), F.col(key).eqNullSafe(F.col("_key"))).groupBy(
        key, "change_type", *values
    ).agg(F.count(F.lit(1)).alias("copies"))
    return written.union(gone)


def apply_snapshot_changes(before: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The later snapshot again, from the earlier one and what `snapshot_changes` found."""
    changed = changes.select(F.col(key).alias("_key")).distinct()
    kept = before.join(changed, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
    new = changes.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return kept.unionByName(new.select(*before.columns))
