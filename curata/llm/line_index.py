"""Removal of lines that other documents hold too, kept up to date as documents come and go.

A line's key is the line without white space around it and with A to Z lower-cased. Of the
documents that share a long enough key, the one with the smallest doc_id keeps its lines.

The keys are dealt over shards by hash. A shard has an exact table, with the number of
documents and the smallest doc_id of each key, and a cuckoo filter of two bytes or so for
each key. New keys meet the filter first: most are unknown to it and are simply added; only
those it may know are looked up and counted in the exact table. Deleting documents lowers the
counts, and a key that no document holds any more leaves both. A line that was dropped for a
deleted document's sake is therefore kept again.

Before they are shuffled, the keys of many documents are counted together, so a line that
most documents share reaches its shard as a few rows.

A null or empty text is one empty line. Documents without a doc_id keep all their lines and
count for no other; rows that repeat a doc_id are one document. An empty table gives an
empty result.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.common import append_columns, map_batches, ship_package, stored, table

LEAST_CHARS = 10
SHARD_KEYS = 200_000  # about so many keys in a shard
COUNTED_AT_ONCE = 1_000_000  # keys before the shuffle, and a fifth of it in a shard
SPACE = b" \t\n\v\f\r"

_CHANGE = "key binary, documents bigint, first_id bigint, gone_id bigint"
_STATE = "shard bigint, key binary, documents bigint, first_id bigint, filter binary"
_COUNTS = [("documents", "sum"), ("first_id", "min"), ("gone_id", "min")]


class CuckooFilter:
    """A set of 64-bit hashes that may claim to hold others, but never denies one it holds.

    Each hash leaves a mark of 16 bits in one of two buckets; the second follows from the
    first and the mark, so a mark can move without knowing its hash.
    """

    SLOTS = 4

    def __init__(self, marks: bytes):
        self.marks = np.frombuffer(marks, np.uint16).reshape(-1, self.SLOTS).copy()

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """A filter of the hashes, with room for about as many again."""
        buckets = 1 << (len(hashes) * 2 // cls.SLOTS).bit_length()
        while not (made := cls(bytes(2 * cls.SLOTS * buckets))).add(hashes):
            buckets *= 2
        return made

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mark.astype(np.int64) * 0x5BD1E995 & len(self.marks) - 1)

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = np.maximum(hashes >> np.uint64(48), 1).astype(np.uint16)  # 0 is a free slot
        bucket = (hashes & np.uint64(len(self.marks) - 1)).astype(np.int64)
        return mark, bucket, self._other(bucket, mark)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        mark, one, other = self._place(hashes)
        return (self.marks[one] == mark[:, None]).any(axis=1) | (self.marks[other] == mark[:, None]).any(axis=1)

    def add(self, hashes: np.ndarray) -> bool:
        """Add the hashes; if there is no room, return False and leave the filter unusable."""
        if len(hashes) > 0.95 * np.count_nonzero(self.marks == 0):
            return False
        rng = np.random.default_rng(len(hashes))
        mark, bucket, _ = self._place(hashes)
        for _ in range(500):
            if not len(mark):
                return True
            _, first = np.unique(bucket, return_index=True)  # one for each bucket at a time
            at, free = bucket[first], self.marks[bucket[first]] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), rng.integers(0, self.SLOTS, len(first)))
            moved = self.marks[at, slot]
            self.marks[at, slot] = mark[first]
            waiting = np.ones(len(mark), dtype=bool)
            waiting[first] = False
            out = moved > 0
            mark = np.concatenate([mark[waiting], moved[out]])
            bucket = np.concatenate([bucket[waiting], self._other(at[out], moved[out])])
        return False

    def remove(self, hashes: np.ndarray) -> None:
        """Take out hashes that were added, each as often as it is given."""
        mark, one, other = self._place(hashes)
        while len(mark):
            _, first = np.unique(np.minimum(one, other) << 16 | mark, return_index=True)
            m, a, b = mark[first], one[first], other[first]
            at = np.where((self.marks[a] == m[:, None]).any(axis=1), a, b)
            self.marks[at, (self.marks[at] == m[:, None]).argmax(axis=1)] = 0
            mark, one, other = (np.delete(x, first) for x in (mark, one, other))


def _hashes(keys: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64)[::2]


def _counted(changes: pa.Table) -> pa.Table:
    found = changes.group_by("key").aggregate(_COUNTS)
    return found.select(["key", *(f"{name}_{how}" for name, how in _COUNTS)]).rename_columns(changes.column_names)


def fold(state: pa.Table, changes: pa.Table) -> pa.Table:
    """The shard's exact table and filter after ``changes``, which add or take away documents.

    The smallest doc_id of a key is null if its document went and others hold the key.
    """
    shard = (changes if len(changes) else state).column("shard")[0]
    held = state.filter(pc.is_valid(state["key"])).select(["key", "documents", "first_id"])
    held = held.append_column("gone_id", pa.nulls(len(held), pa.int64()))
    marks = state["filter"].drop_null()
    known = CuckooFilter(marks[0].as_py()) if len(marks) else CuckooFilter.holding(_hashes(held["key"]))
    changes, met = changes.select(held.column_names), []

    def add(new: pa.Table) -> None:
        nonlocal known, held
        held = pa.concat_tables([held, new])
        if len(new) and not known.add(_hashes(new["key"])):
            known = CuckooFilter.holding(_hashes(held["key"]))

    for start in range(0, len(changes), COUNTED_AT_ONCE // 5):
        part = _counted(changes.slice(start, COUNTED_AT_ONCE // 5))
        maybe = pa.array(known.has(_hashes(part["key"])))
        met.append(part.filter(maybe))
        add(part.filter(pc.invert(maybe)))
    if met and len(met := pa.concat_tables(met)):
        touched = pc.is_in(held["key"], value_set=met["key"])
        old, held = held.filter(touched), held.filter(pc.invert(touched))
        both = _counted(pa.concat_tables([old, met]))
        new = pc.invert(pc.is_in(both["key"], value_set=old["key"]))
        kept = pc.greater(both["documents"], 0)
        known.remove(_hashes(both.filter(pc.invert(kept))["key"]))
        held = pa.concat_tables([held, both.filter(pc.and_(kept, pc.invert(new)))])
        add(both.filter(pc.and_(kept, new)))
    lost = pc.fill_null(pc.equal(held["first_id"], held["gone_id"]), False)
    first = pc.if_else(lost, pa.scalar(None, pa.int64()), held["first_id"])
    columns = [pa.repeat(shard, len(held)), held["key"], held["documents"], first, pa.nulls(len(held), pa.binary())]
    names = ["shard", "key", "documents", "first_id", "filter"]
    own = [[shard.as_py()], [None], [None], [None], [known.marks.tobytes()]]
    types = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.binary())
    last = pa.table([pa.array(v, t) for v, t in zip(own, types)], names)
    return pa.concat_tables([pa.table(columns, names).cast(last.schema), last])


def line_keys(text: str | None) -> list[bytes | None]:
    """A digest for each line's key; None for lines that are too short to count."""
    digest, found = xxhash.xxh3_128_digest, []
    for line in (text or "").encode().lower().split(b"\n"):
        key = line.strip(SPACE)
        long = len(key) >= LEAST_CHARS and (len(key) >= 4 * LEAST_CHARS or len(key.decode()) >= LEAST_CHARS)
        found.append(digest(key) if long else None)
    return found


def _held_lines(batches):
    for batch in batches:
        ids, keys = [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            own = set(line_keys(text)) - {None}
            ids += [doc_id] * len(own)
            keys += own
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "key"])


def _changes(sign: int):
    """Counts the keys of ``doc_id`` and ``key`` rows, many batches at a time."""

    def count(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        rows = pa.Table.from_batches(held)
        none = pa.nulls(len(rows), pa.int64())
        ids = [rows["doc_id"], none] if sign > 0 else [none, rows["doc_id"]]
        columns = [rows["key"], pa.repeat(pa.scalar(sign, pa.int64()), len(rows)), *ids]
        return _counted(pa.table(columns, ["key", "documents", "first_id", "gone_id"])).combine_chunks().to_batches()

    def run(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= COUNTED_AT_ONCE:
                yield from count(held)
                held = []
        if held:
            yield from count(held)

    return run


@dataclass(frozen=True)
class LineIndex:
    """The long lines of a corpus. Inserting and deleting give a new index; the old one stays valid."""

    lines: DataFrame  # doc_id and key of every document's distinct long lines
    counts: DataFrame  # the shards' exact tables and filters
    shards: int = 1

    @classmethod
    def empty(cls, spark: SparkSession) -> LineIndex:
        return cls(spark.createDataFrame([], "doc_id bigint, key binary"), spark.createDataFrame([], _STATE))

    def _folded(self, rows: DataFrame, sign: int, shards: int) -> DataFrame:
        ship_package(rows.sparkSession)
        shard = F.pmod(F.xxhash64("key"), F.lit(shards))
        changes = map_batches(rows, _changes(sign), _CHANGE).withColumn("shard", shard)
        counts = self.counts
        if shards != self.shards:  # dealt anew; the filters are made again from the exact tables
            counts = counts.where("key is not null").withColumn("shard", shard)
        return stored(counts.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(fold, _STATE), "line-counts")

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents (``doc_id``, ``text``) that the index does not have yet."""
        new = stored(map_batches(
            docs.select("doc_id", "text").where("doc_id is not null"), _held_lines, "doc_id bigint, key binary"
        ), "lines")
        lines = self.lines.union(new)
        needed = -(-lines.count() // SHARD_KEYS)
        shards = needed if needed > 2 * self.shards else self.shards
        return LineIndex(lines, self._folded(new, 1, shards), shards)

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Take out the documents whose ``doc_id`` is in ``doc_ids``."""
        ids = doc_ids.select("doc_id").distinct()
        lines = stored(self.lines.join(ids, "doc_id", "left_anti"), "lines")
        counts = self._folded(self.lines.join(ids, "doc_id", "left_semi").select("doc_id", "key"), -1, self.shards)
        lost = counts.where("key is not null and first_id is null").select("key")
        next_ = lines.join(lost, "key").groupBy("key").agg(F.min("doc_id").alias("next_id"))
        mended = counts.join(next_, "key", "left").withColumn("first_id", F.coalesce("first_id", "next_id"))
        return replace(self, lines=lines, counts=stored(mended.select(*self.counts.columns), "line-counts"))

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` without the lines that a smaller doc_id of the index holds.

        Adds ``n_lines`` (before) and ``n_dropped``. Other columns stay as they are.
        """
        shared = self.counts.where("documents > 1").select("key", "first_id")
        gone = (
            self.lines.join(shared, "key").where("doc_id <> first_id")
            .groupBy(F.col("doc_id").alias("holder")).agg(F.collect_set("key").alias("gone"))
        )
        names = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
        rows = docs.select(F.struct(*names).alias("row"), F.col("doc_id").alias("id"), F.col("text").alias("body"))
        found = append_columns(
            rows.join(gone, F.col("id") == F.col("holder"), "left"), ["body", "gone"],
            "body string, n_lines bigint, n_dropped bigint", lambda: _without,
        )
        return found.select(
            *(F.col("body" if n.lower() == "text" else f"row.`{n}`").alias(n) for n in names), "n_lines", "n_dropped"
        )


def _without(texts: list[str | None], gone: list[list[bytes] | None]) -> tuple[list, list, list]:
    kept, sizes, dropped = [], [], []
    for text, keys in zip(texts, gone):
        lines = (text or "").split("\n")
        if keys:
            drop = set(map(bytes, keys))
            left = [line for line, key in zip(lines, line_keys(text)) if key not in drop]
        else:
            left = lines
        kept.append("\n".join(left))
        sizes.append(len(lines))
        dropped.append(len(lines) - len(left))
    return kept, sizes, dropped


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Lines before and dropped, and a digest of what stays, for every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return LineIndex.empty(spark).insert(docs).clean(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
