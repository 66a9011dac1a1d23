"""Merkle manifests: one root digest for a dataset, and a proof for each of its rows.

Rows are the leaves of one tree for each value of a column (a language, say), and the
roots of these trees are the leaves of a last one. A node digests up to `FANOUT`
consecutive children. A row's proof holds the siblings on its way to the root: whoever
has the row and its proof can compute the root again, and sees any change.

How a level is built without ever holding a whole tree in one task:

1. Rows get their place in their tree from a range partitioning: each partition numbers
   its own rows and starts where the ones before it end.
2. Windows over blocks of places, cut at multiples of `FANOUT`, add the digests that lie
   1 to 7 places before and after. A node's slot in its run and the length of the run
   tell which of them are its siblings.
3. The first child of each run digests the run: that is the next level.
4. From the top down, each node adds its siblings to the proof of its parent.

A null is digested differently from an empty text. Rows with a null in the tree's column
form a tree of their own, which comes first, as do null keys within a tree. Rows that are
equal throughout are separate leaves. An empty table has no root and gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curata.llm.common import stored

FANOUT = 8
BLOCK = FANOUT**4  # places that one task has to see together


def _nothing() -> Column:
    return F.unhex(F.lit(""))


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts' concatenated texts."""
    return F.sha2(F.concat(*(p.cast("binary") for p in parts)), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; a null as a dash."""
    texts = [c.cast("string") for c in columns]
    return digest(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ))


def _hex(value: Column) -> Column:
    return F.lower(F.hex(value))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, from the leaf's up to the root's."""
    return digest(_hex(F.aggregate(proof, _nothing(), lambda all_, x: F.concat(all_, x["before"], x["after"]))))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it differs if the leaf was changed."""
    return F.aggregate(proof, leaf, lambda below, x: digest(_hex(x["before"]), below, _hex(x["after"])))


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place`` (from 0, by ``order``) and ``size`` in their ``tree``."""
    keys = ["tree", *order]
    numbered = stored(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id()),
        "ordered",
    ).withColumn("part", F.shiftright("row", 33))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        numbered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
        .select(
            "tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
            F.sum("n").over(Window.partitionBy("tree")).alias("size"),
        )
    )
    return numbered.join(starts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop(
        "row", "part", "shift"
    )


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the joined digests of their siblings, ``before`` and ``after`` them."""
    slot = F.col("place") % FANOUT
    run = F.least(F.lit(FANOUT), F.col("size") - F.col("place") + slot)
    by_place = Window.partitionBy("tree", F.floor(F.col("place") / BLOCK)).orderBy("place")
    node, offsets = F.col("node"), range(1, FANOUT)
    before = [F.when(slot >= i, F.lag(node, i).over(by_place)) for i in reversed(offsets)]
    after = [F.when(slot + i < run, F.lead(node, i).over(by_place)) for i in offsets]
    return nodes.withColumns({
        name: F.concat(*(F.coalesce(c, _nothing()) for c in columns))
        for name, columns in (("before", before), ("after", after))
    })


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level: the first child of each run digests the run."""
    up = {c: F.ceil(F.col(c) / FANOUT).cast("long") for c in ("place", "size")}
    return _with_siblings(nodes).where(F.col("place") % FANOUT == 0).select(
        "tree", up["place"].alias("place"), up["size"].alias("size"),
        F.unhex(digest(_hex(F.col("node")), _hex(F.col("after")))).alias("node"),
    )


def _proven(leaves: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof``.

    ``above`` takes the root nodes of all trees and returns ``tree``, ``root`` and ``proof``
    for each, as they are beyond the tree.
    """
    levels = [leaves]
    while (levels[-1].agg(F.max("size")).first()[0] or 1) > 1:
        levels.append(stored(_parents(levels[-1].where("size > 1")), "level"))
    tops = [level.where("size = 1") for level in levels]
    roots = tops[0].select("tree", "node")
    for top in tops[1:]:
        roots = roots.union(top.select("tree", "node"))
    beyond = stored(above(roots), "roots")
    found = None
    for level, top in zip(reversed(levels), reversed(tops)):
        ended = top.join(beyond, "tree").withColumn("subroot", F.col("node"))
        if found is not None:
            parents = stored(found, "proofs").select("tree", F.col("place").alias("parent"), "root", "subroot", F.col("proof").alias("rest"))
            own = F.array(F.struct("before", "after"))
            inner = (
                _with_siblings(level.where("size > 1")).withColumn("parent", F.floor(F.col("place") / FANOUT))
                .join(parents, ["tree", "parent"]).withColumn("proof", F.concat(own, "rest"))
                .drop("parent", "rest", "before", "after")
            )
            ended = ended.unionByName(inner)
        found = ended
    return found


def _joined_trees(roots: DataFrame) -> DataFrame:
    """The last tree, whose leaves are the roots of the others."""
    leaves = _placed(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), ["name"])
    own = leaves.sparkSession.createDataFrame([("", [])], "tree string, proof array<struct<before:binary,after:binary>>")
    proven = _proven(leaves, lambda top: top.join(own, "tree").withColumnRenamed("node", "root"))
    return proven.select(F.col("name").alias("tree"), "root", "proof")


def with_proofs(rows: DataFrame, tree: str, key: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with the digests ``subroot`` and ``root`` (hex) and the ``proof`` of their ``leaf``.

    ``leaf`` is a column of hex digests as `row_digest` makes them. One tree is built for
    each value of the column ``tree``, with its rows ordered by ``key``. All columns of
    ``rows`` are kept, but for those under the three new names.
    """
    kept = [c for c in rows.columns if c.lower() not in ("subroot", "root", "proof")]
    leaves = stored(
        rows.select(
            # A prefix keeps null apart from the empty text, and first.
            F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"),
            F.col(key).alias("key"), F.unhex(leaf).alias("node"), F.struct(*kept).alias("kept"),
            F.monotonically_increasing_id().alias("tie"),
        ), "leaves",
    )
    found = _proven(_placed(leaves, ["key", "node", "tie"]), _joined_trees)
    return found.select("kept.*", _hex(F.col("subroot")).alias("subroot"), _hex(F.col("root")).alias("root"), "proof")
