"""A quality classifier that needs no labels, only overlapping rules of thumb.

1. Simple labellers each vote good, bad or nothing on a document.
2. Expectation-maximisation estimates how often each labeller is right from how the
   votes agree. It needs only the count of each combination of votes, of which there
   are at most 3 to the number of labellers, counted over all documents.
3. The resulting probabilities label ``SAMPLE_ROWS`` distinct texts at most, chosen by hash,
   so that a text with many copies counts once. On them a linear scorer over hashed features
   is trained.
4. The scorer rates every document; 0.5 or more is kept.

A null or empty text gets no bad vote from most labellers and is judged like any other
short text. Repeated rows get equal scores. An empty table yields an empty result.
"""

from __future__ import annotations

import zlib
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.common import append_columns, table

SAMPLE_ROWS = 8_000
HASHED_FEATURES = 1 << 18
ROUNDS = 50

GOOD, NONE, BAD = 0, 1, 2
#: (name, good up to, bad from) for the values that `describe` measures.
LABELLERS = (
    ("signs_per_word", 0.05, 0.25),
    ("upper_share", 0.12, 0.35),
    ("signs_before_words", 0.03, 0.10),
    ("signs_after_words", 0.05, 0.20),
    ("doubled_signs", 0.05, 0.25),
    ("repeated_words", 0.55, 0.80),
    ("repeated_pairs", 0.30, 0.45),
    ("repeated_neighbours", 0.04, 0.20),
    ("words_per_sentence", 60, 120),
)

#: Kinds of characters; bytes beyond ASCII count as letters, all others as the last kind.
KINDS = (
    b" \t\r", b"\n", b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)), b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789", b".", b",;:", b"!?", b"'\"()", b"|", b"#*", b"$%&", b"<>{}[]", b"-_/\\=+~^",
)
_SHAPES = len(KINDS) + 1
_KIND = np.full(256, _SHAPES - 1, dtype=np.int64)
for _k, _group in enumerate(KINDS):
    _KIND[list(_group)] = _k
_SPACES, _LOWER, _UPPER, _STOP, _MARKS, _SIGNS = [0, 1], 2, 3, 5, 7, [9, 10, 11, 12]


def describe(text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
    """The labellers' votes (digits to the base 3), hashed features and their values.

    Features are the neighbourhoods of character kinds, the votes and the distinct
    words; each of the three groups has length 1.
    """
    data = (text or "").encode()
    kinds = _KIND[np.frombuffer(data + b"\n", np.uint8)]
    pairs = np.bincount(_SHAPES * kinds[:-1] + kinds[1:], minlength=_SHAPES**2).astype(float)
    words = data.lower().split()
    distinct = set(words)
    n = max(len(words), 1)
    near = pairs.reshape(_SHAPES, _SHAPES)
    total = near.sum(axis=1)
    odd = [_MARKS, *_SIGNS]
    measured = (
        total[_SIGNS].sum() / n,
        total[_UPPER] / max(total[_UPPER] + total[_LOWER], 1),
        near[_SPACES][:, _SIGNS].sum() / n,
        near[odd][:, _SPACES].sum() / n,
        near[odd, odd].sum() / n,
        1 - max(len(distinct), 1) / n,
        1 - (len(set(zip(words, words[1:]))) + 1) / n,
        sum(map(eq, words, words[1:])) / n,
        n / max(near[[_STOP, _MARKS]][:, _SPACES].sum(), 1),
    )
    code = 0
    for value, (_, good, bad) in zip(measured, LABELLERS):
        code = 3 * code + (GOOD if value <= good else BAD if value >= bad else NONE)

    shapes = np.flatnonzero(pairs)
    cast = _SHAPES**2 + 3 * np.arange(len(LABELLERS)) + code // _PLACES % 3
    first = _SHAPES**2 + 3 * len(LABELLERS)
    hashed = first + np.array(list(map(zlib.crc32, distinct)), dtype=np.int64) % (HASHED_FEATURES - first)
    values = (
        np.sqrt(pairs[shapes] / max(len(data), 1)),
        np.full(len(cast), len(cast) ** -0.5),
        np.full(len(hashed), max(len(hashed), 1) ** -0.5),
    )
    return code, np.concatenate([shapes, cast, hashed]), np.concatenate(values)


_PLACES = 3 ** np.arange(len(LABELLERS))[::-1]


def label_model(counts: dict[int, int]) -> dict[int, float]:
    """The probability of good quality for each combination of votes.

    Labellers count as independent given the true quality. Prior counts, a hundredth of
    all documents, say that a bad vote is rare for a good document and that a labeller sees
    only some of the bad ones, so the classes keep their meaning even where nearly all
    documents are alike.
    """
    codes = np.array(sorted(counts), dtype=np.int64)
    n = np.array([counts[c] for c in codes.tolist()], dtype=float)
    cast = codes[:, None] // _PLACES % 3
    prior = np.array([[0.85, 0.12, 0.03], [0.50, 0.15, 0.35]])  # of good and of bad documents
    strength = max(1.0, 0.01 * n.sum())
    rates = np.repeat(prior[:, None], len(LABELLERS), axis=1)
    share = np.array([0.8, 0.2])
    for _ in range(ROUNDS):
        odds = np.log(share) + np.stack(
            [np.log(rates[k][np.arange(len(LABELLERS)), cast]).sum(axis=1) for k in (0, 1)], axis=1
        )
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        belief = odds / odds.sum(axis=1, keepdims=True)
        weight = belief * n[:, None]
        share = (weight.sum(axis=0) + strength * np.array([0.8, 0.2])) / (n.sum() + strength)
        for vote in range(3):
            rates[:, :, vote] = strength * prior[:, None, vote] + weight.T @ (cast == vote)
        rates /= rates.sum(axis=2, keepdims=True)
    return dict(zip(codes.tolist(), belief[:, 0].tolist()))


def train(examples: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, steps: int = 150) -> np.ndarray:
    """Logistic regression by gradient steps of adapted size; the last weight is the bias."""
    weights, seen = np.zeros(HASHED_FEATURES + 1), np.full(HASHED_FEATURES + 1, 1e-8)
    if not examples:
        return weights
    sizes = np.array([len(i) for i, _ in examples])
    index = np.concatenate([i for i, _ in examples])
    value = np.concatenate([v for _, v in examples])
    row = np.repeat(np.arange(len(examples)), sizes)
    for _ in range(steps):
        score = np.bincount(row, weights[index] * value, len(examples)) + weights[-1]
        error = 1 / (1 + np.exp(-score)) - target
        slope = np.bincount(index, value * error[row], HASHED_FEATURES + 1) / len(examples)
        slope[-1] = error.mean()
        slope += 1e-6 * weights
        seen += slope**2
        weights -= 0.3 * slope / np.sqrt(seen)
    return weights


def fit(docs: DataFrame) -> np.ndarray:
    """Train the scorer on the texts of ``docs``."""
    cast = append_columns(docs.select("text"), ["text"], "votes int", lambda: lambda texts: [[describe(t)[0] for t in texts]])
    counts = {r["votes"]: r["count"] for r in cast.groupBy("votes").count().collect()}
    belief = label_model(counts) if counts else {}
    distinct = docs.select(F.approx_count_distinct("text", 0.02)).first()[0]
    share = min(1.0, SAMPLE_ROWS / max(distinct, 1))
    chosen = docs.select("text").where(
        F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 62)) < int(share * (1 << 62))
    ).distinct().limit(SAMPLE_ROWS)

    def describe_all(texts):
        codes, at, values = zip(*map(describe, texts)) if texts else ((), (), ())
        return codes, at, [v.astype(np.float32) for v in values]

    rows = (
        append_columns(chosen, ["text"], "votes int, at array<int>, value array<float>", lambda: describe_all)
        .drop("text").toArrow().to_pydict()
    )
    examples = [(np.array(a), np.array(v)) for a, v in zip(rows["at"], rows["value"])]
    return train(examples, np.array([belief[v] for v in rows["votes"]]))


def with_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``quality`` (the scorer's probability) from its ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score():
        learned = shared.value

        def one(text):
            _, at, value = describe(text)
            return float(1 / (1 + np.exp(-(learned[at] @ value + learned[-1]))))

        return lambda texts: [[one(t) for t in texts]]

    return append_columns(docs, ["text"], "quality double", score)


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that the classifier keeps, with their own columns."""
    names = docs.columns
    source = docs.select(F.struct(*names).alias("row"), "text")
    good = with_quality(source, fit(docs)).where("quality >= 0.5")
    return good.select(*(F.col("row")[n].alias(n) for n in names))


def run_weak_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return with_quality(docs, fit(docs)).select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))
