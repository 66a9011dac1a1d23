"""Connected groups of linked rows, by passing the smallest name along the links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, directly or through others.

    ``links`` has ``a`` and ``b``, both ways, and a link from every node to itself. Each
    round takes the smallest root of all neighbours, and then that node's own root, so the
    way to it halves. ``store`` writes a table and reads it back, once a round.
    """
    links = store(links.distinct())
    roots = store(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")))
    while True:
        near = links.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        next_ = roots.select(F.col("node").alias("near"), F.col("root").alias("next"))
        moved = store(
            near.join(next_, "near").join(roots, F.col("a") == F.col("node"))
            .select("node", F.least("near", "next").alias("root"), (F.least("near", "next") < F.col("root")).alias("moved"))
        )
        roots = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return roots
