"""Line dedup against a plain dictionary of lines, through insertions and deletions."""

import random

import numpy as np
import pytest

from curata.llm import line_index
from curata.llm.line_index import CuckooFilter, LineIndex

SCHEMA = "doc_id bigint, text string, n_lines string, key string"  # the last two clash with own names


def plain(rows):
    """Each document's lines that stay, when nothing is known but ``rows``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def key(line):
        return line.strip(" \t\n\v\f\r").translate(str.maketrans(upper, upper.lower()))

    first = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= line_index.LEAST_CHARS:
                first[key(line)] = min(doc_id, first.get(key(line), doc_id))
    return sorted(
        ((i, "\n".join(x for x in (t or "").split("\n") if first.get(key(x), i) == i or i is None)) for i, t in rows),
        key=str,
    )


def some_docs(rng, ids):
    lines = [f"The {w} stood by the river{' ' * (i % 3)}" for i, w in enumerate(["mill", "HOUSE", "house", "Élan", "tower"])]
    lines += ["Short", "", "\t Kept  once a line \r", "ééééééééé", "éééééééééé", "日本語の長い行はここで終わる"]
    return [(i, "\n".join(rng.choice(lines + [f"Line {i} {j} is its own"]) for j in range(rng.randint(0, 9)))) for i in ids]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA).repartition(3)


def cleaned(index, df):
    found = index.clean(df)
    assert found.where("key <> 'own'").count() == 0
    return sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)


@pytest.fixture(autouse=True)
def small_shards(monkeypatch):
    monkeypatch.setattr(line_index, "SHARD_KEYS", 60)
    monkeypatch.setattr(line_index, "COUNTED_AT_ONCE", 50)


def test_index_follows_insertions_and_deletions(spark):
    rng = random.Random(4)
    batches = [some_docs(rng, range(start, 300, 3)) for start in (2, 0, 1)]
    rows, index = [], LineIndex.empty(spark)
    for batch in batches:
        index, rows = index.insert(frame(spark, batch)), rows + batch
        assert cleaned(index, frame(spark, rows)) == plain(rows)
    gone = [(i,) for i in range(0, 300) if i < 20 or i % 4 == 0]
    smaller = index.delete(spark.createDataFrame(gone + [(999,)], "doc_id bigint"))
    left = [r for r in rows if (r[0],) not in gone]
    assert cleaned(smaller, frame(spark, left)) == plain(left)
    back = smaller.insert(frame(spark, [r for r in rows if (r[0],) in gone]))
    assert cleaned(back, frame(spark, rows)) == cleaned(index, frame(spark, rows)) == plain(rows)


def test_deleting_everything_leaves_nothing(spark):
    rows = some_docs(random.Random(5), range(40))
    index = LineIndex.empty(spark).insert(frame(spark, rows))
    none = index.delete(spark.range(40).withColumnRenamed("id", "doc_id"))
    assert none.counts.where("key is not null").count() == none.lines.count() == 0
    assert all(not np.frombuffer(r["filter"], np.uint8).any() for r in none.counts.where("filter is not null").collect())


def test_odd_rows_and_empty_tables(spark):
    line = "This line is in many documents"
    rows = [(3, line), (3, f"{line}\nand here is more"), (None, line), (None, None), (5, None), (6, ""), (7, line.upper()),
            (8, "x" * 90_000), (9, "x" * 90_000)]
    index = LineIndex.empty(spark).insert(frame(spark, rows))
    assert cleaned(index, frame(spark, rows)) == plain(rows)
    counts = {r["doc_id"]: (r["n_lines"], r["n_dropped"]) for r in index.clean(frame(spark, rows)).collect() if r["doc_id"] != 3}
    assert counts == {None: (1, 0), 5: (1, 0), 6: (1, 0), 7: (1, 1), 8: (1, 0), 9: (1, 1)}
    empty = frame(spark, [])
    assert LineIndex.empty(spark).insert(empty).clean(empty).count() == 0


def test_filter_denies_nothing_it_holds():
    hashes = np.unique(np.random.default_rng(1).integers(0, 2**63, size=60_000, dtype=np.uint64))
    held, others, more = np.array_split(np.random.default_rng(2).permutation(hashes), 3)
    known = CuckooFilter.holding(held)
    assert known.has(held).all() and known.has(others).mean() < 0.001
    assert known.add(more)
    known.remove(held)
    assert known.has(more).all() and known.has(held).mean() < 0.001
