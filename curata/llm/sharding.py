"""A uniform shuffle of a table into shards whose row counts differ by one at most.

No row needs to know any other. The table's partitions are shuffled on their own; how
many rows each partition sends to each shard is then drawn so that the outcome is as
likely as under a shuffle of the whole table:

1. Each partition sorts its rows by a random number and stores them.
2. The matrix of counts from partitions to shards has the partition sizes and the exact
   shard sizes as margins. It is drawn cell by cell from hypergeometric distributions;
   it holds one row of numbers per partition and no data.
3. A row's place in its partition picks its shard from the drawn counts.
4. Within a shard, the rows are shuffled again and numbered.

Every row of any table gets a place, with nulls, repeated rows and empty texts treated
alike. An empty table yields an empty result.
"""

from __future__ import annotations

import random
from itertools import accumulate
from math import exp, lgamma

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.common import number_within, rows_within, small, stored, table

SHARDS = 16
SEED = 42
_PLACE_BITS = 33  # of Spark's increasing ids; the higher bits are the partition


def _log_ways(n: int, k: int) -> float:
    return lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken from ``good`` and ``bad`` ones are good.

    Walks outwards from the most likely number until the drawn chance is used up, which
    takes steps in proportion to the standard deviation.
    """
    low, high = max(0, draws - bad), min(good, draws)
    likely = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    down = up = likely
    chance_down = chance_up = exp(
        _log_ways(good, up) + _log_ways(bad, draws - up) - _log_ways(good + bad, draws)
    )
    left = rng.random() - chance_up
    while left > 0 and (down > low or up < high):
        if up < high:
            chance_up *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            left -= chance_up
            if left <= 0:
                return up
        if down > low:
            chance_down *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            left -= chance_down
            if left <= 0:
                return down
    return likely  # also if rounding left a trace of chance over


def communication_matrix(partitions: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard; both margins hold exactly."""
    rng, free = random.Random(seed), list(shards)
    matrix = []
    for size in partitions:
        row, others = [], sum(free)
        for shard, room in enumerate(free):
            others -= room
            sent = hypergeometric(rng, room, others, size)
            row.append(sent)
            free[shard] -= sent
            size -= sent
        matrix.append(row)
    return matrix


def shard_rows(df: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``df`` with ``shard`` (int) and ``slot`` (long, from 0 without gaps in a shard)."""
    spark = df.sparkSession
    shuffled = stored(
        df.withColumn("_random", F.rand(seed)).sortWithinPartitions("_random").drop("_random")
        .withColumn("_row", F.monotonically_increasing_id()), "shuffled",
    )
    source = F.shiftright("_row", _PLACE_BITS)
    sizes = {r["source"]: r["count"] for r in shuffled.groupBy(source.alias("source")).count().collect()}
    total = sum(sizes.values())
    wanted = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix(list(sizes.values()), wanted, seed)
    ends = spark.createDataFrame(
        [(p, list(accumulate(row))) for p, row in zip(sizes, matrix)], "_source bigint, _ends array<bigint>"
    )
    place = F.col("_row").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    sent = (
        shuffled.join(small(ends, len(sizes)), source == F.col("_source"))
        .withColumn("shard", F.size(F.filter("_ends", lambda end: end <= place)))
        .drop("_source", "_ends").withColumn("_seed", F.lit(seed))
    )
    return number_within(
        sent, "shard", ["_seed", "_row"], "slot", dict(enumerate(wanted)), rows_within(shuffled, total)
    ).drop("_row", "_seed")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `shard_rows` with one folder per shard."""
    sharded.write.partitionBy("shard").parquet(path)


def run_sharding(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    return shard_rows(table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
