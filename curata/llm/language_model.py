"""Scoring texts with a hashed maximum-entropy language model.

Tokens are lower-case words and an end after each text. The model predicts each token
from the tokens before it. Three factors keep the softmax small, each a choice among 16: a
class, a class within it, and so on down to one of 4,096 leaves. The ``HEAD`` most frequent
words have a leaf each. All others, new ones included, share leaves with words that end in
the same letters; the context decides how likely the leaf is, and a word's frequency its
share in it. All factors start from the words' frequencies. The features are the previous
word (an n-gram) and the one before it alone (a skip), hashed into weight tables of fixed
size; a rare word is known to them by its last letters.

Counts cover all training texts. Training covers them too: in each round, tasks take
gradient steps on their share of the texts, starting from the common weights, and Spark
averages each row of weights over the tasks that changed it. The number of tasks follows
the number of tokens.

Scores need the count of every token. A table of the most frequent words travels to all
tasks; the rare words that remain are joined with the full counts by Spark. Words are
compared by 64-bit hashes.

A null text counts as empty and has its end alone. A null id is never held out. Repeated
rows get equal scores. With no training texts, counts are zero and all scores follow from
the untrained model.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.common import append_columns, map_batches, stored, table

BRANCHES = 16
FACTORS = 3
LEAVES = BRANCHES**FACTORS
HEAD = LEAVES // BRANCHES  # words with a leaf each: the whole first class
ROW_BITS = 15  # of the rows in each factor's weight table
OWN_FEATURE = 512  # words frequent enough to be features themselves
ENDING = 3  # bytes by which other words are known
COUNTED = 250_000  # words whose counts travel to every task
ROUNDS = 2
TASK_TOKENS = 8_000_000
FIRST_STEP = 1_024  # tokens; later steps take as many as all before them
STEP_TOKENS = 65_536
RATE = 0.3
TINY = np.float32(1e-30)  # keeps logarithms finite
LARGEST = np.float32(80)  # keeps exponentials finite
END = b" "  # no word
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def word_hashes(words) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def endings(words) -> np.ndarray:
    """The last letters of each word as a number; the very last one has its lowest bits."""
    return np.fromiter((int.from_bytes(w[-ENDING:]) for w in words), np.uint64, len(words))


def spelled_leaves(ends: np.ndarray) -> np.ndarray:
    """The leaves of words outside the head: one more letter decides each branch."""
    leaf = np.zeros(len(ends), dtype=np.int64)
    for factor in range(FACTORS):
        letters = (ends & np.uint64(256 ** (factor + 1) - 1)) + np.uint64(1)
        branches = BRANCHES if factor else BRANCHES - 1
        leaf = leaf * BRANCHES + (letters * _MIX[factor] >> np.uint64(40)).astype(np.int64) % branches
    return leaf + HEAD


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def _count_words(batches):
    counts: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(word_hashes(counts)), pa.array(spelled_leaves(endings(counts))), pa.array(counts.values(), pa.int64())],
            ["word", "leaf", "n"],
        )

    for batch in batches:
        for text in batch.column("text").to_pylist():
            counts.update(tokens(text))
            if len(counts) > 500_000:
                yield rows()
                counts.clear()
    yield rows()


class Vocabulary:
    """Numbers for tokens: the rank of a word among the ``COUNTED`` most frequent ones.

    ``spelled`` holds, for each leaf, the occurrences of all words spelled like it plus one for
    each of these words; ``leaves`` are those of the most frequent words by their spelling.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, leaves: np.ndarray, spelled: np.ndarray):
        self.order = np.argsort(words)
        self.words = words[self.order]
        self.counts = counts
        head = counts[:HEAD] + 1.0
        self.sizes = spelled + 1.0  # one for new words
        np.subtract.at(self.sizes, leaves[:HEAD], head)
        self.sizes[: len(head)] = head

    def look_up(self, texts: list[list[bytes]]) -> tuple[np.ndarray, ...]:
        """For every token of ``texts`` in a row: its hash, its rank or -1, its leaf and its feature."""
        distinct = {w: i for i, w in enumerate(set().union(*texts))}
        hashes, ends = word_hashes(distinct), endings(distinct)
        ranks = np.full(len(hashes), -1)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            ranks = np.where(self.words[at] == hashes, self.order[at], -1)
        leaves = np.where((ranks >= 0) & (ranks < HEAD), ranks, spelled_leaves(ends))
        features = np.where((ranks >= 0) & (ranks < OWN_FEATURE), hashes.view(np.uint64), ends)
        found = distinct.__getitem__
        index = np.concatenate([np.fromiter(map(found, t), np.int64, len(t)) for t in texts])
        return hashes[index], ranks[index], leaves[index], features[index]

    def offsets(self) -> list[np.ndarray]:
        """For each factor, the logarithms of the branches' shares at each of its nodes."""
        found = []
        for factor in range(FACTORS):
            n = self.sizes.reshape(BRANCHES**factor, BRANCHES, -1).sum(axis=2)
            found.append(np.log(n / n.sum(axis=1, keepdims=True)).astype(np.float32))
        return found


def contexts(features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The features of each token: the word before it, and the one before that."""
    place = np.arange(len(features)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    one, two = np.roll(features, 1), np.roll(features, 2)
    one[place < 1] = 1
    two[place < 2] = 2
    return np.stack([one * _MIX[0], two * _MIX[1]])


def _factor(weights: np.ndarray, offsets: list, context: np.ndarray, leaves: np.ndarray, factor: int):
    """The chances of all branches at each token's node, the branch it takes, and its weight rows."""
    node, branch = np.divmod(leaves // BRANCHES ** (FACTORS - 1 - factor), BRANCHES)
    mixed = (context ^ (node.astype(np.uint64) + np.uint64(1)) * _MIX[2]) * _MIX[0]
    rows = (mixed >> np.uint64(64 - ROW_BITS)).astype(np.uint16)
    chances = offsets[factor].take(node, axis=0)
    for feature in rows:
        chances += weights[factor].take(feature, axis=0)
    np.exp(np.minimum(chances, LARGEST, out=chances), out=chances)
    chances /= (chances @ np.ones(BRANCHES, np.float32))[:, None]
    return chances, branch, rows


def predictions(weights: np.ndarray, offsets: list, context: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """The natural logarithm of each leaf's probability after its context."""
    found = np.zeros(len(leaves))
    for factor in range(FACTORS):
        chances, branch, _ = _factor(weights, offsets, context, leaves, factor)
        found += np.log(np.maximum(chances[np.arange(len(leaves)), branch], TINY))
    return found


def learn(weights: np.ndarray, slopes: np.ndarray, offsets: list, context: np.ndarray, leaves: np.ndarray) -> None:
    """One gradient step on all factors; ``slopes`` sums each weight's squared gradients."""
    for factor in range(FACTORS):
        error, branch, rows = _factor(weights, offsets, context, leaves, factor)
        error[np.arange(len(leaves)), branch] -= 1
        order = np.argsort(rows.ravel(), kind="stable")
        in_order = rows.ravel()[order]
        starts = np.flatnonzero(np.append(True, in_order[1:] != in_order[:-1]))
        slope = np.add.reduceat(error.take(order % len(leaves), axis=0), starts, axis=0)
        own = in_order[starts]
        seen = slopes[factor][own] + slope**2
        slopes[factor][own] = seen
        weights[factor][own] -= RATE * slope / np.sqrt(seen + 1)


def _trainer(shared):
    """Train on a task's texts; yields the rows it changed, each with how much it learned."""

    def run(batches):
        vocabulary, start = shared.value
        offsets = vocabulary.offsets()
        weights, slopes, done = start.copy(), np.zeros(start.shape, dtype=np.float32), 0
        for batch in batches:
            for part in _portions(map(tokens, batch.column("text").to_pylist())):
                _, _, leaves, features = vocabulary.look_up(part)
                context, at = contexts(features, np.array([len(t) for t in part])), 0
                while at < len(leaves):
                    step = slice(at, at + min(max(done + at, FIRST_STEP), STEP_TOKENS))
                    learn(weights, slopes, offsets, context[:, step], leaves[step])
                    at = step.stop
                done += len(leaves)
        seen = slopes.sum(axis=2).ravel()
        rows = np.flatnonzero(seen)
        values = pa.array(weights.reshape(-1, BRANCHES)[rows].ravel())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(rows), pa.array(seen[rows].astype(float)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * BRANCHES), values),
            ],
            ["row", "weight", "values"],
        )

    return run


def _portions(texts: Iterable[list[bytes]], size: int = 400_000):
    """Runs of texts with at least ``size`` tokens, so that memory stays bounded."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text)
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


class LanguageModel:
    """Counts of all training words, and the weights learned from their contexts."""

    def __init__(self, counts: DataFrame, vocabulary: Vocabulary, total: int, distinct: int):
        self.counts, self.vocabulary, self.total, self.distinct = counts, vocabulary, total, distinct
        self.weights = np.zeros((FACTORS, 1 << ROW_BITS, BRANCHES), dtype=np.float32)

    @classmethod
    def fit(cls, texts: DataFrame) -> LanguageModel:
        """Count and learn from the column ``text``."""
        counts = stored(
            map_batches(texts.select("text"), _count_words, "word bigint, leaf bigint, n bigint")
            .groupBy("word").agg(F.min("leaf").alias("leaf"), F.sum("n").alias("n")), "word-counts",
        )
        total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
        top = counts.orderBy(F.desc("n"), "word").limit(COUNTED).toArrow()
        words, leaves, n = (top.column(c).to_numpy().astype(np.int64) for c in ("word", "leaf", "n"))
        order = np.lexsort((words, -n))
        spelled = np.zeros(LEAVES)
        for leaf, size in counts.groupBy("leaf").agg(F.sum(F.col("n") + 1)).collect():
            spelled[leaf] = size
        model = cls(counts, Vocabulary(words[order], n[order], leaves[order], spelled), total, distinct)
        for turn in range(ROUNDS):
            model._round(texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn))
        return model

    def _round(self, texts: DataFrame) -> None:
        context = texts.sparkSession.sparkContext
        shared = context.broadcast((self.vocabulary, self.weights))
        tasks = -(-self.total // TASK_TOKENS) or 1
        changed = map_batches(
            texts.select("text").coalesce(tasks), _trainer(shared), "row bigint, weight double, values array<float>"
        )
        parts = [F.sum(F.col("values")[i] * F.col("weight")).alias(f"v{i}") for i in range(BRANCHES)]
        mean = changed.groupBy("row").agg(F.sum("weight").alias("weight"), *parts).toArrow()
        rows = mean.column("row").to_numpy()
        sums = np.stack([mean.column(f"v{i}").to_numpy() for i in range(BRANCHES)], axis=1)
        self.weights.reshape(-1, BRANCHES)[rows] = sums / mean.column("weight").to_numpy()[:, None]

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` without ``text``, with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``base_score`` comes from word counts alone, with one added to each.
        """
        shared = docs.sparkSession.sparkContext.broadcast((self.vocabulary, self.weights))
        def make():
            vocabulary, weights = shared.value
            offsets = vocabulary.offsets()
            logs = np.log10(np.append(vocabulary.counts, 0) + 1.0)
            leaf_logs = np.log10(vocabulary.sizes)

            def score(texts):
                out = []
                for part in _portions(map(tokens, texts)):
                    sizes = np.array([len(t) for t in part])
                    hashes, ranks, leaves, features = vocabulary.look_up(part)
                    context = contexts(features, sizes)
                    chance = np.concatenate([
                        predictions(weights, offsets, context[:, at : at + STEP_TOKENS], leaves[at : at + STEP_TOKENS])
                        for at in range(0, len(leaves), STEP_TOKENS)
                    ]) / np.log(10)
                    chance += np.where(leaves < HEAD, 0, logs[ranks] - leaf_logs[leaves])
                    starts = np.cumsum(sizes) - sizes
                    known, rare = ranks >= 0, np.split(hashes, starts[1:])
                    unseen = np.split(~known, starts[1:])
                    out += zip(
                        sizes.tolist(),
                        *(np.add.reduceat(x, starts).tolist() for x in (known.astype(np.int64), logs[ranks], chance)),
                        (h[u] for h, u in zip(rare, unseen)),
                    )
                return list(zip(*out)) or [[]] * 5

            return score

        scored = stored(
            append_columns(
                docs, ["text"], "n_tokens bigint, _known bigint, _logs double, _chance double, _rare array<bigint>", make,
            ).drop("text").withColumn("_row", F.monotonically_increasing_id()), "scores",
        )
        rare = (
            scored.select("_row", F.explode("_rare").alias("word")).groupBy("_row", "word")
            .agg(F.count(F.lit(1)).alias("times")).join(self.counts, "word")
            .groupBy(F.col("_row").alias("_of"))
            .agg(F.sum("times").alias("_more"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("_more_logs"))
        )
        more = F.coalesce("_more_logs", F.lit(0.0))
        base = float(np.log10(self.total + self.distinct + 1))
        names = [c for c in docs.columns if c != "text"]
        return scored.join(rare, F.col("_row") == F.col("_of"), "left").select(
            *names, "n_tokens", (F.col("_known") + F.coalesce("_more", F.lit(0))).alias("n_known"),
            F.lit(self.total).cast("long").alias("train_tokens"),
            (F.col("_logs") + more - F.col("n_tokens") * base).alias("base_score"),
            (F.col("_chance") + more).alias("score"),
        )


def run_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model that never saw a seventh of them."""
    number = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    docs = table(spark, root, "documents").select("doc_id", "text").withColumn("held_out", number % 7 == 2)
    return LanguageModel.fit(docs.where("not held_out")).score(docs)
