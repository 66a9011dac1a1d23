"""As-of join: each row with the version of its key that was valid at the row's time.

Sorting all rows and versions of a key together would put a best seller's whole history
into one task. Time is therefore cut into spans, and a key's rows in a span into pieces of
a limited size. What a piece needs of the versions is small: those that begin in its span,
and one row for the version that was valid when the span began.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN_DAYS = 7
PIECE_ROWS = 100_000


def as_of(
    rows: DataFrame, versions: DataFrame, key: str, at: str, into: str,
    span_days: int = SPAN_DAYS, piece_rows: int = PIECE_ROWS,
) -> DataFrame:
    """``rows`` with the struct ``into``: of the versions that began by the time ``at``, the largest.

    ``versions`` has ``key``, ``begins`` (timestamp) and ``version``, a struct that starts
    with its position in the history; a late version with a lower position changes nothing.
    Rows with a null key or time, or from before the first version, get a null.
    """
    span = F.floor(F.unix_seconds(F.col("_at")) / (span_days * 86_400))
    spans = ["_key", "_span"]
    timed = rows.select(F.struct("*").alias("_row"), F.col(key).alias("_key"), F.col(at).alias("_at"))
    usable = F.col("_key").isNotNull() & F.col("_at").isNotNull()
    asked = timed.where(usable).withColumn("_span", span)
    begun = versions.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col("begins").alias("_at"), F.col("version").alias("_version")
    ).withColumn("_span", span)

    # One row for each key and span: how many rows ask, and which version was valid before.
    earlier = Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    needs = (
        asked.groupBy(*spans).agg(F.count(F.lit(1)).alias("_n"))
        .join(begun.groupBy(*spans).agg(F.max("_version").alias("_last")), spans, "full")
        .withColumn("_before", F.max("_last").over(earlier)).where("_n > 0")
        .withColumn("_pieces", F.ceil(F.col("_n") / piece_rows).cast("int"))
    )
    piece = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)).alias("_piece")
    opening = needs.where(F.col("_before").isNotNull()).select(
        *spans, piece, F.lit(None).cast("timestamp").alias("_at"), F.col("_before").alias("_version")
    )
    within = begun.join(needs.select(*spans, "_pieces"), spans).select(*spans, piece, "_at", "_version")
    split = needs.where("_pieces > 1").select(*spans, "_pieces")
    dealt = asked.join(split, spans, "left").withColumn(
        "_piece", F.coalesce(F.pmod(F.xxhash64("_row"), F.col("_pieces")), F.lit(0)).cast("int")
    )
    # Versions come before rows of the same time, and the opening one before all.
    order = Window.partitionBy(*spans, "_piece").orderBy(F.col("_at").asc_nulls_first(), F.col("_row").isNotNull())
    found = (
        dealt.drop("_pieces").unionByName(opening.union(within), allowMissingColumns=True)
        .withColumn("_found", F.max("_version").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .where(F.col("_row").isNotNull())
    )
    rest = timed.where(~usable).select("_row", F.lit(None).cast(versions.schema["version"].dataType).alias("_found"))
    return found.select("_row", "_found").union(rest).select("_row.*", F.col("_found").alias(into))
