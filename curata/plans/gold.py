"""Gold: reorder status per product from sales lines per gram of weight.

The plan aggregates sales to one row per product *before* joining the
inventory (Catalyst does not push an aggregate below a join on its own), so the
join sees one row per product on each side no matter how skewed product
popularity is; the partial aggregate absorbs a best seller map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curata.functions import number
from curata.operators.as_of import as_of
from curata.operators.ranking import top_k

# Reorder tiers, tested in order on the rounded velocity with a strict '>':
# above 0.5 lines per gram is urgent, above 0.2 is to be monitored, else stable.
REORDER_TIERS: tuple[tuple[str, float], ...] = (("URGENTE", 0.5), ("MONITORIZAR", 0.2))
REORDER_DEFAULT = "ESTABLE"
VELOCITY_SCALE = 6

GOLD_COLUMNS = [
    "product_id", "weight_g", "total_sales", "sales_velocity", "reorder_status",
    "processing_timestamp",
]


def as_of_instant(as_of: dt.datetime | str | None = None) -> dt.datetime:
    """One UTC instant for a whole run (now when not given).

    Naive datetimes and ISO strings without an offset are read as UTC.
    """
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc)
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)


def instant_literal(as_of: dt.datetime) -> Column:
    """A timestamp literal for ``as_of`` that does not depend on the session zone."""
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (as_of_instant(as_of) - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def eligible_inventory(products: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean product rows with a known id and a positive weight (NaN never qualifies).

    Products are not de-duplicated: a replayed product row stays twice.
    """
    w = F.col("weight_g")
    return products.where(
        F.col("product_id").isNotNull() & w.isNotNull() & ~F.isnan(w) & (w > 0)
    ).select("product_id", "weight_g", *keep)


def sales_per_product(lines: DataFrame) -> DataFrame:
    """Sales lines per product id: lines with a non-null order id, replays included."""
    return (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count("order_id").alias("total_sales"))
    )


def reorder_status(
    velocity: Column,
    tiers: tuple[tuple[str, float], ...] = REORDER_TIERS,
    default: str = REORDER_DEFAULT,
) -> Column:
    """First tier whose threshold the velocity strictly exceeds, else ``default``."""
    out = None
    for label, threshold in tiers:
        cond = velocity > F.lit(threshold)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def replenishment(
    inventory: DataFrame,
    totals: DataFrame,
    as_of: dt.datetime,
    tiers: tuple[tuple[str, float], ...] = REORDER_TIERS,
    default: str = REORDER_DEFAULT,
    scale: int = VELOCITY_SCALE,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Reorder status per eligible product that has sales.

    Inner join on exactly equal ids: unsold and unknown products drop out, and a
    repeated inventory row gives a repeated output row. The velocity is
    ``total_sales / weight_g`` rounded half-up to ``scale`` places, and the tier
    is read from the rounded value. Every row carries the same ``as_of``.
    """
    return rated(inventory.join(totals, "product_id"), instant_literal(as_of), tiers, default, scale, keep)


def rated(
    sold: DataFrame,
    stamp: Column,
    tiers: tuple[tuple[str, float], ...] = REORDER_TIERS,
    default: str = REORDER_DEFAULT,
    scale: int = VELOCITY_SCALE,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Velocity and reorder status of products with their weight and sales."""
    return sold.withColumn("sales_velocity", F.round(F.col("total_sales") / F.col("weight_g"), scale)).select(
        "product_id", "weight_g", F.col("total_sales").cast("bigint").alias("total_sales"),
        "sales_velocity",
        reorder_status(F.col("sales_velocity"), tiers, default).alias("reorder_status"),
        stamp.alias("processing_timestamp"),
        *keep,
    )


def orders_in_window(clean_orders: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Distinct order ids purchased in ``[start, end)``; unparseable times never count."""
    t = F.col("purchase_at")
    return (
        clean_orders.where(
            F.col("order_id").isNotNull() & t.isNotNull()
            & (t >= instant_literal(start)) & (t < instant_literal(end))
        )
        .select("order_id")
        .distinct()
    )


def lines_in_window(lines: DataFrame, window_orders: DataFrame) -> DataFrame:
    """Sales lines whose order is in the window (semi join: no fan-out)."""
    return lines.join(window_orders, "order_id", "left_semi")


def sales_by_first_run(lines: DataFrame, clean_orders: DataFrame, runs: list[dt.datetime]) -> DataFrame:
    """Sales lines per product and the first of ``runs`` after their order's purchase.

    A run's total is the sum over itself and earlier runs. Lines without a known
    purchase time, or bought after the last run, never count.
    """
    bought = clean_orders.where(F.col("order_id").isNotNull() & F.col("purchase_at").isNotNull()).groupBy(
        "order_id"
    ).agg(F.min("purchase_at").alias("bought_at"))
    first = F.array_min(F.filter(F.array(*map(instant_literal, runs)), lambda run: run > F.col("bought_at")))
    return (
        lines.join(bought, "order_id").withColumn("first_run", first).where(F.col("first_run").isNotNull())
        .groupBy("product_id", "first_run").agg(F.count(F.lit(1)).alias("total_sales"))
    )


# A product has at most one row and one version for each run, too few to be split by time.
ALL_RUNS_DAYS = 36_525


def replenishment_of_runs(changes: DataFrame, sales: DataFrame, runs: list[dt.datetime]) -> DataFrame:
    """Gold as it was at each of ``runs``: with the products and the sales known by then.

    ``sales`` comes from `sales_by_first_run`. Sales and changes are reduced to one row for
    each product and run before they meet, so no run reads them again, and only products
    sold by a run are looked up for it.
    """
    instants = F.array(*map(instant_literal, runs))
    version = F.struct("log_position", (F.col("change_type") == "DELETE").alias("deleted"), "product_weight_g")
    # Runs see only the last of the changes between them. A change without a time counts for all runs.
    seen = F.array_min(F.filter(instants, lambda run: F.coalesce(run >= F.col("source_ts"), F.lit(True))))
    versions = changes.select("product_id", seen.alias("begins"), version.alias("version")).where(
        F.col("begins").isNotNull()
    ).groupBy("product_id", "begins").agg(F.max("version").alias("version"))
    by_run = Window.partitionBy("product_id").orderBy("first_run")
    totals = sales.select(
        "product_id", "first_run", F.lead("first_run").over(by_run).alias("next_run"),
        F.sum("total_sales").over(by_run).alias("total_sales"),
    )
    # A total holds until the run that counts more sales.
    holds = F.filter(instants, lambda run: (run >= F.col("first_run")) & F.coalesce(run < F.col("next_run"), F.lit(True)))
    sold = totals.select("product_id", "total_sales", F.explode(holds).alias("run_at"))
    known = as_of(sold, versions, "product_id", "run_at", "was", span_days=ALL_RUNS_DAYS)
    live = known.where(~F.col("was.deleted")).withColumn("weight_g", number("was.product_weight_g"))
    return rated(eligible_inventory(live, ("total_sales", "run_at")), F.col("run_at"))


def reorder_status_changes(history: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """Each product's status per run date, the one before, and whether it moved between tiers."""
    before = F.array_max(F.filter(F.array(*map(F.lit, run_dates)), lambda day: day < F.col("run_date")))
    by_date = Window.partitionBy("product_id").orderBy("run_date")
    previous = F.when(F.lag("run_date").over(by_date) == before, F.lag("reorder_status").over(by_date))
    return history.select("product_id", "run_date", "reorder_status", previous.alias("previous_status")).withColumn(
        "moved", F.coalesce(F.col("previous_status") != F.col("reorder_status"), F.lit(False))
    )


def current_inventory(current_products: DataFrame) -> DataFrame:
    """Live products of the folded change log with a positive numeric weight."""
    return eligible_inventory(
        current_products.select("product_id", number("product_weight_g").alias("weight_g"))
    )


def with_category(df: DataFrame, translation: DataFrame, source_col: str) -> DataFrame:
    """English category name by exact match on the source name, else 'unknown'."""
    names = translation.select(
        F.col("category_name").alias(source_col), F.col("category_name_english")
    ).where(F.col(source_col).isNotNull())
    return df.join(names, source_col, "left").withColumn(
        "category", F.coalesce(F.col("category_name_english"), F.lit("unknown"))
    ).drop("category_name_english")


def replenishment_by_category(gold_with_source_category: DataFrame, translation: DataFrame) -> DataFrame:
    """Products and sales per (category, reorder status); repeated rows count."""
    return (
        with_category(gold_with_source_category, translation, "product_category_name")
        .groupBy("category", "reorder_status")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.sum("total_sales").cast("bigint").alias("total_sales"),
        )
    )


def most_urgent_products(gold: DataFrame, k: int = 20) -> DataFrame:
    """The k fastest-selling products per gram, ranked 1..k."""
    ranked = top_k(
        gold,
        k,
        [F.col("sales_velocity").desc(), F.col("product_id").asc(), F.col("weight_g").asc()],
    )
    return ranked.select(
        "rank", "product_id", "weight_g", "total_sales", "sales_velocity", "reorder_status"
    )
