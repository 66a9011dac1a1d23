"""Keyed state tables maintained batch by batch, merge-on-read.

Rewriting a whole state table for every micro-batch costs O(state) per batch.
Here a batch writes only its own folded rows (a *delta*, O(batch)); readers fold
the current *base* version with the deltas written after it; and every
``compact_every`` batches the folded result becomes a new base. The fold must be
associative, commutative and idempotent over state-shaped rows (latest position
wins, largest count wins, latest batch wins), which makes the order in which
base and deltas are combined irrelevant.

Every commit names the source and the batch it comes from; a stream's source is its
checkpoint, whose batch numbers start at 0 again when it is replaced. A batch of the
same source that is already committed is skipped. One that slips through, because
another source has compacted the table since, changes nothing: the fold is
idempotent. Attempts carry a nonce: a write interrupted half way is ignored by
readers and redone under a new name.

Layout under the table folder, with <c> = b<order>-<source>-<batch>-<nonce>:

    versions/<c>/                 base: folded state up to that commit
    commits/<c>                   base commit markers
    _deltas/<base>/versions/<c>/  one batch's folded rows, written
    _deltas/<base>/commits/<c>    after <base> ('initial' before any)

Deltas live under the base they follow, so a reader lists at most
``compact_every`` of them however long the stream has run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from curata.sources import fs
from curata.sources import tables as store


DIRECT = "direct"  # the source of batches that do not come from a stream


def _origin(version: str) -> tuple[str, int]:
    """Source and batch number in a commit's name."""
    _, source, batch, _ = version.split("-")
    return source, int(batch)


def _committed(spark: SparkSession, table: str) -> list[str]:
    """Committed, complete version names of a versioned table, oldest first."""
    names = fs.list_names(spark, f"{table.rstrip('/')}/commits")
    return [n for n in names if store.is_complete(spark, table, n)]


@dataclass
class KeyedState:
    """A state table folded from batches of state-shaped rows.

    With ``one_source`` the table accepts batches of a single source only. Rows are stored
    in one folder for each value of ``split_by``, a column that the fold groups by, so that a
    filter on it skips the other folders.
    """

    table: str
    fold: Callable[[DataFrame], DataFrame]
    schema: T.StructType | str
    compact_every: int = 16
    one_source: bool = False
    split_by: str | None = None

    def deltas(self, base: str | None) -> str:
        """Folder of the deltas written after ``base``."""
        return f"{self.table.rstrip('/')}/_deltas/{base or 'initial'}"

    def _commits(self, spark: SparkSession) -> tuple[str | None, list[str]]:
        """The current base and the deltas written after it, oldest first."""
        base = store.current_version(spark, self.table)
        return base, _committed(spark, self.deltas(base))

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The current state: the base folded with every later delta."""
        base, deltas = self._commits(spark)
        paths = [] if base is None else [store.version_path(self.table, base)]
        paths += [store.version_path(self.deltas(base), d) for d in {_origin(n): n for n in deltas}.values()]
        if not paths:
            return None
        reader = spark.read.schema(self.schema)
        # Spark reads folders that are split by a column one at a time.
        rows = reduce(DataFrame.unionByName, map(reader.parquet, paths)) if self.split_by else reader.parquet(*paths)
        return rows if len(paths) == 1 else self.fold(rows)

    def apply(self, spark: SparkSession, rows: DataFrame, batch_id: int, source: str = DIRECT) -> bool:
        """Fold one batch in; False when that batch was already applied."""
        base, deltas = self._commits(spark)
        known = [_origin(n) for n in ([] if base is None else [base]) + deltas]
        if self.one_source and any(other != source for other, _ in known):
            raise ValueError(
                f"{self.table} holds the results of another checkpoint, and a new one starts from nothing: "
                "continue with the old checkpoint, or write to a new table"
            )
        if (source, batch_id) in known or (base and known[0][0] == source and known[0][1] >= batch_id):
            return False
        last = max((int(n[1:13]) for n in [base, *deltas] if n), default=-1)
        name = f"b{last + 1:012d}-{source}-{batch_id:012d}"
        split = [self.split_by] if self.split_by else None
        folded = store.stage(self.fold(rows), self.deltas(base), f"{name}-{uuid.uuid4().hex[:8]}", split)
        store.publish(spark, folded)
        if len(deltas) + 1 >= self.compact_every:
            store.publish(spark, store.stage(self.read(spark), self.table, f"{name}-{uuid.uuid4().hex[:8]}", split))
        return True

    def foreach_batch(
        self, to_rows: Callable[[DataFrame], DataFrame]
    ) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function applying each micro-batch through ``to_rows``."""

        def apply(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            # Spark keeps a query's id in its checkpoint, so it names the checkpoint.
            checkpoint = spark.sparkContext.getLocalProperty("sql.streaming.queryId").replace("-", "")
            self.apply(spark, to_rows(batch), batch_id, checkpoint)

        return apply
