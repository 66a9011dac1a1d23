"""Tables stored in buckets, so that joins on their key need no shuffle.

Every table of a set has the same number of buckets and the same key. A row's bucket
follows from its key, so equal keys of all tables lie in buckets of the same number,
and a join reads these side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

BUCKET_BYTES = 256_000_000
FEWEST = 8


def buckets_for(*tables: DataFrame) -> int:
    """As many buckets as the largest of ``tables`` needs for ``BUCKET_BYTES`` in each."""
    sizes = (int(t._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) for t in tables)
    return max(FEWEST, -(-max(sizes) // BUCKET_BYTES))


def store_in_buckets(df: DataFrame, name: str, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` as the new catalog table ``name`` with its files under ``path``.

    Rows are dealt to tasks as they are to buckets, so each bucket is one file.
    """
    writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    writer.mode("errorifexists").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)
