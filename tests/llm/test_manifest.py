"""Merkle manifests against trees built by hand, and what their proofs show."""

import hashlib

import pytest
from pyspark.sql import functions as F

from curata.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root of ``nodes``, and for each one the siblings before and after it on every level."""
    proofs, own = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), manifest.FANOUT)
        for start in runs:
            run = nodes[start : start + manifest.FANOUT]
            for slot in range(len(run)):
                for leaf in own[start + slot]:
                    proofs[leaf].append((run[:slot], run[slot + 1 :]))
        own = [sum(own[s : s + manifest.FANOUT], []) for s in runs]
        nodes = [sha(*nodes[s : s + manifest.FANOUT]) for s in runs]
    return nodes[0], proofs


def expected(rows):
    """Root and digest of the proof for each row (tree, key, leaf)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(row[0], []).append(row)
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    parts = [tree([r[2] for r in groups[n]]) for n in names]
    root, tops = tree([p[0] for p in parts])
    return sorted(
        (row[2], subroot, root, sha(*(x for before, after in proof + top for x in before + after)))
        for name, (subroot, proofs), top in zip(names, parts, tops) for row, proof in zip(groups[name], proofs)
    )


SCHEMA = "name string, id bigint, text string, root string, tree string"  # the last two clash with own names


def leaves(spark, rows):
    df = spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA).repartition(5)
    return df.withColumn("leaf", manifest.row_digest(F.col("id"), F.col("text")))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, "b": 1}, {"a": 9, None: 3, "": 65, "é": 2, "z": 600}])
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, sizes):
    monkeypatch.setattr(manifest, "BLOCK", 64)  # so that a tree spans many blocks
    rows = [(name, i * 7 % 1000, f"text {i}") for name, n in sizes.items() for i in range(n)]
    found = manifest.with_proofs(leaves(spark, rows), "name", "id")
    assert found.where("tree <> 'own'").count() == 0
    got = found.select("leaf", "subroot", "root", manifest.proof_digest(F.col("proof"))).collect()
    encoded = [(name, i, sha(f"{len(str(i))}:{i}", f"{len(t)}:{t}")) for name, i, t in rows]
    assert sorted(map(tuple, got)) == expected(encoded)


def test_only_unchanged_rows_lead_to_the_root(spark):
    rows = [("ab"[i % 2], i, f"Text {i}") for i in range(40)]
    rows += [("a", None, None), ("a", 3, "Text 3"), ("b", 5, ""), ("b", 5, None)]
    found = manifest.with_proofs(leaves(spark, rows), "name", "id")
    changed = manifest.row_digest(F.col("id"), F.regexp_replace("text", "^Text 1", "text 1"))
    checked = found.select(
        "id", "text", (manifest.folded_root(changed, F.col("proof")) == F.col("root")).alias("whole"),
    ).collect()
    assert len(checked) == len(rows)
    assert all(r["whole"] == (not (r["text"] or "").startswith("Text 1")) for r in checked)


def test_empty_table_has_no_rows(spark):
    assert manifest.with_proofs(leaves(spark, []), "name", "id").count() == 0
