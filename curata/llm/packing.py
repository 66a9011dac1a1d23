"""Packing tokenised documents into training sequences of a fixed length.

A document is its token ids and a separator. Documents longer than a sequence are cut
into full pieces and a rest. The packing itself looks only at how many pieces there
are of each length, which is at most one number per possible length:

1. Reduction by dominance (Martello and Toth): for the longest piece left, a set of
   companions that no other feasible set can beat is fixed for good. A companion that
   fills the sequence exactly is such a set, and so is the longest one that fits where
   no two, or no better two, would.
2. Whatever no rule decides is packed by best fit, longest first.

The outcome is a short list of sequence layouts with their number of uses. Spark then
numbers the pieces of each length and deals them to the places of the layouts.

A null text counts as empty and yields its separator alone. Repeated rows are packed
separately, and rows with a null doc_id like any other. An empty table gives an empty result.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.common import append_columns, map_batches, number_within, stored, table
from curata.llm.word_tokens import word_tokens

CAPACITY = 2048
SEPARATOR = 0

#: The lengths in a sequence with their counts, longest first, and its number of uses.
Layout = tuple[dict[int, int], int]


def _reduce(left: dict[int, int], capacity: int) -> list[Layout]:
    """Take pieces out of ``left`` whose companions a dominance rule settles."""
    layouts: list[Layout] = []
    lengths = sorted(left)

    def use(pieces: dict[int, int], times: int) -> None:
        layouts.append((pieces, times))
        for length, n in pieces.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
                lengths.pop(bisect_left(lengths, length))

    for length in sorted(left, reverse=True):
        while n := left.get(length, 0):
            room = capacity - length
            shortest: list[int] = []  # of the others, as many as a rule asks for
            for other in lengths:
                shortest += [other] * min(3 - len(shortest), left[other] - (other == length))
                if len(shortest) == 3:
                    break
            if not shortest or shortest[0] > room:
                use({length: 1}, n)
                continue
            at = bisect_right(lengths, room) - 1
            if lengths[at] == length and n == 1:
                at -= 1
            best = lengths[at]
            if best < room and len(shortest) > 1 and sum(shortest[:2]) <= room:
                if len(shortest) > 2 and sum(shortest) <= room:
                    break  # sets of three fit: left to best fit
                if _best_pair(lengths, left, length, room) > best:
                    break
            if best == length:
                use({length: 2}, n // 2)
            else:
                use({length: 1, best: 1}, min(n, left[best]))
    return layouts


def _best_pair(lengths: list[int], left: dict[int, int], taken: int, room: int) -> int:
    """The largest total of two pieces that fits, with one piece of ``taken`` in use."""
    lengths = [x for x in lengths if x != taken or left[x] > 1]
    best, low, high = 0, 0, len(lengths) - 1
    while low <= high:
        total = lengths[low] + lengths[high]
        if total > room:
            high -= 1
            continue
        if low < high or left[lengths[low]] - (lengths[low] == taken) > 1:
            best = max(best, total)
        low += 1
    return best


def _best_fit(left: dict[int, int], capacity: int) -> list[Layout]:
    """Best fit, longest first, with equal sequences handled together."""
    layouts: dict[int, list[Layout]] = defaultdict(list)  # by the room they have
    rooms: list[int] = []

    def keep(room: int, pieces: dict[int, int], times: int) -> None:
        if times:
            if not layouts[room]:
                insort(rooms, room)
            layouts[room].append((pieces, times))

    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                pieces, times = layouts[room].pop()
                if not layouts[room]:
                    rooms.pop(at)
            else:
                room, pieces, times = capacity, {}, n
            each = min(room // length, n)
            uses = min(times, n // each)
            keep(room, pieces, times - uses)
            keep(room - each * length, pieces | {length: each}, uses)
            n -= each * uses
    return [layout for same in layouts.values() for layout in same]


def layouts_for(counts: dict[int, int], capacity: int = CAPACITY) -> list[Layout]:
    """Layouts that hold ``counts[length]`` pieces of each length, none over ``capacity``."""
    left = {length: n for length, n in counts.items() if n}
    if left and not 0 < min(left) <= max(left) <= capacity:
        raise ValueError("lengths must be between 1 and the capacity")
    return _reduce(left, capacity) + _best_fit(left, capacity)


def _places(layouts: list[Layout]) -> np.ndarray:
    """Per layout and length, sorted: length, first piece, pieces, first sequence, offset."""
    places, used, sequence = [], defaultdict(int), 0
    for pieces, times in layouts:
        offset = 0
        for length, n in pieces.items():
            places.append((length, used[length], n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(places), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length``.

    ``pieces`` must give the same rows whenever it is read, as a stored table does.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(layouts_for(counts, capacity))
    names = [n for n in pieces.columns if n != "length"]
    numbered = number_within(pieces, "length", names, "_rank", counts)

    def place():
        keys = (places[:, 0] << 48) + places[:, 1]

        def find(lengths, ranks):
            length, rank = np.array(lengths, dtype=np.int64), np.array(ranks, dtype=np.int64)
            _, first, n, sequence, offset = places[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            rank = rank - first
            return pa.array(sequence + rank // n), pa.array(offset + rank % n * length)

        return find

    return append_columns(numbered, ["length", "_rank"], "sequence_id bigint, offset bigint", place).drop("_rank")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document as pieces of at most ``capacity`` ids.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (binary, unsigned
    little-endian 32-bit). ``tokenizer`` is the tokenizer's file.
    """
    size = 4 * capacity
    separator = SEPARATOR.to_bytes(4, "little")

    def cut(batches):
        encoder = word_tokens(tokenizer)
        for batch in batches:
            rows, starts, ids = [], [], []
            for row, found in enumerate(encoder.encode_all(batch.column("text").to_pylist())):
                found += separator
                for at in range(0, len(found), size):
                    rows.append(row)
                    starts.append(at // 4)
                    ids.append(found[at : at + size])
            starts = np.array(starts, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array((starts // capacity).astype(np.int32)), pa.array(starts),
                    pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return map_batches(
        docs.select("doc_id", "text"), cut,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document goes: its span of ids, its sequence and offset.

    ``tokenizer`` defaults to the word-level vocabulary in the folder TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces, "pieces"))


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """Sequence and place of every piece of every document."""
    return pack_documents(table(spark, root, "documents")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
