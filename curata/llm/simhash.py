"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint condenses its word shingles into 64 bits; similar texts
differ in few bits. Documents whose fingerprints differ in at most ``MAX_BITS``
bits are linked, and linked documents form a group named by its smallest doc_id.

How the links are found without comparing everything with everything:

1. Equal fingerprints collapse to one row with their smallest doc_id.
2. The 64 bits are cut into six blocks. Four differing bits touch at most four
   blocks, so linked fingerprints agree on two; each of the 15 pairs of blocks is
   a bucket key. Buckets of one fingerprint go; large ones are dealt over several
   cells so that every two members meet in one.
3. In a cell, each fingerprint's Hamming distances to fixed reference
   fingerprints are tabulated. By the triangle inequality, two fingerprints whose
   distances to any reference differ by more than ``MAX_BITS`` cannot be linked;
   only the others are compared bit by bit. A cell yields a spanning forest of its
   links, never all pairs.
4. The forests are contracted to stars by Spark joins.

A null or empty text has fingerprint zero and links like any other. Repeated rows
share a group. A row with a null doc_id gets a group but never names one, unless
no row of the group has an id.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.common import append_columns, map_batches, stored, table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCK_BITS = (11, 11, 11, 11, 10, 10)
CELL_ROWS = 4096
NAME_COPIES = 32  # of a group's name, each in another task
REFERENCES = np.random.default_rng(SEED).integers(0, 2**64, size=16, dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64 majority bits of the text's shingle hashes, as a signed integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda a, n: a + n + 1))
    starts = [0, *(e + 1 for e in ends)]
    spans = zip(starts, ends[min(shingle_words, len(words)) - 1 :])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    bits = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 255):  # a byte holds the count of so many bits
        octets = hashes[part : part + 255].view(np.uint8).reshape(-1, 8)
        bits += np.add.reduce(np.unpackbits(octets, axis=1, bitorder="little"), axis=0, dtype=np.uint8)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with a long column ``fingerprint``."""
    return append_columns(
        docs, [text], "fingerprint bigint",
        lambda: lambda texts: [[fingerprint(t, shingle_words) for t in texts]],
    )


def _block_masks() -> list[int]:
    starts = [0, *accumulate(BLOCK_BITS)]
    blocks = [((1 << n) - 1) << s for s, n in zip(starts, BLOCK_BITS)]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]


def spanning_links(prints: np.ndarray, tables: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (by position) that connect whatever is linked among distinct fingerprints.

    ``tables`` holds each fingerprint's distances to the references.
    """
    links, rest = [], np.arange(len(prints))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.abs(tables[rest] - tables[at]).max(axis=1) <= max_bits
            near[near] = np.bitwise_count(prints[rest[near]] ^ prints[at]) <= max_bits
            found = rest[near]
            if len(found):
                links += [(at, f) for f in found]
                queue += found.tolist()
                rest = rest[~near]
    return links


def _link_cells(max_bits: int):
    """Links within each run of rows of one cell; a partition holds whole cells, sorted."""

    def run(batches):
        held: list[pa.RecordBatch] = []

        def links(rows: pa.Table) -> pa.RecordBatch:
            cells = rows.column("cell").to_numpy()
            prints = rows.column("fingerprint").to_numpy().view(np.uint64)
            tables = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
            cuts = np.flatnonzero(np.diff(cells)) + 1
            found = [
                (a + i, a + j)
                for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(cells)])
                for i, j in spanning_links(prints[a:b], tables[a:b], max_bits)
            ]
            ends = np.array(found, dtype=np.int64).reshape(-1, 2)
            signed = prints.view(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(signed[ends[:, 0]]), pa.array(signed[ends[:, 1]])], ["a", "b"]
            )

        for batch in batches:
            held.append(batch)
            if batch.num_rows and held[0].column("cell")[0] != batch.column("cell")[-1]:
                rows = pa.Table.from_batches(held)
                cells = rows.column("cell").to_numpy()
                whole = int(np.searchsorted(cells, cells[-1]))  # the last cell may go on
                yield links(rows.slice(0, whole))
                held = rows.slice(whole).combine_chunks().to_batches()
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits``.

    Complete for up to four bits, which two equal blocks of six guarantee.
    """
    if not 0 <= max_bits <= len(BLOCK_BITS) - 2:
        raise ValueError("max_bits must be between 0 and 4")
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(_block_masks())))
    members = prints.select("fingerprint", F.explode(keys).alias("key"))
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    pieces = F.ceil(F.col("n") / CELL_ROWS).cast("long")
    cells = (
        members.join(shared, "key")
        .withColumn("pieces", pieces)
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "pieces"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .select(
            "fingerprint",
            F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
        )
    )
    dealt = cells.repartition("cell").sortWithinPartitions("cell")
    return map_batches(dealt, _link_cells(max_bits), "a bigint, b bigint")


def stars(links: DataFrame) -> DataFrame:
    """For every linked node but its group's smallest: ``node``, ``root`` (the smallest).

    Alternates two rewrites until nothing changes: every node passes its smallest
    neighbour first to its larger neighbours, then to its smaller ones. Each
    halves long chains, so rounds grow with the logarithm of a group's width.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .where("node <> root").distinct(), "links",
    )
    state = None
    while True:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low"))
        least = least.select("node", F.least("node", "low").alias("low"))
        wide = (
            both.join(least, "node").where("root > node")
            .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        )
        low = wide.groupBy("node").agg(F.min("root").alias("low"))
        narrow = wide.join(low, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = stored(
            narrow.where("node <> root").union(low.select("node", "low")).distinct(), "links"
        )
        now = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
        ).first()
        if now == state:
            return edges
        state = now


def fingerprint_groups(rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fingerprint``, ``root`` and ``component_id`` of each distinct fingerprint in ``rows``.

    ``root`` is the smallest fingerprint of a group, and tells groups apart even where no
    row has a doc_id.
    """
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = stars(near_links(distinct, max_bits))
    placed = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"), F.col("root").isNotNull().alias("follows")
    )
    # Only followers look up their group's name, and those of a large group in many tasks.
    turn = F.pmod(F.xxhash64("fingerprint"), F.lit(NAME_COPIES))
    names = placed.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("members")
    )
    own = names.select(F.col("root").alias("fingerprint"), "root", "component_id")
    copies = names.where("members > 1").withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(NAME_COPIES - 1)).cast("array<bigint>")))
    others = placed.where("follows").withColumn("turn", turn).join(copies, ["root", "turn"])
    return own.unionByName(others.select("fingerprint", "root", "component_id"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``."""
    rows = stored(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words=shingle_words)
        .select("doc_id", "fingerprint"), "fingerprints",
    )
    groups = fingerprint_groups(rows, max_bits)
    return rows.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group: that of the smallest doc_id.

    Rows without a doc_id come last, so one of them stays only where the whole group has
    none. Where a doc_id is used for several texts, each is judged as its own document.
    Rows that repeat both the doc_id and the text of a kept one go.
    """
    digest = F.xxhash64("text")
    rows = stored(
        with_fingerprints(docs.select("doc_id", "text", digest.alias("digest"))).drop("text"), "fingerprints"
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")).alias("first")
    chosen = (
        rows.groupBy("fingerprint").agg(first)
        .join(fingerprint_groups(rows), "fingerprint").groupBy("root").agg(F.min("first").alias("first"))
        .select(F.col("first.doc_id").alias("_chosen"), F.col("first.digest").alias("_chosen_digest"))
    )
    marked = docs.withColumn("_digest", digest)
    same = marked["doc_id"].eqNullSafe(F.col("_chosen")) & (F.col("_digest") == F.col("_chosen_digest"))
    return marked.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "_digest"]).drop("_digest")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document."""
    groups = near_duplicate_groups(table(spark, root, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")
