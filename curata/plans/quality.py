"""Profiling and data-quality checks.

Every check returns a DataFrame computed on the cluster. Only verdicts and
bounded samples are ever collected. Where a check is defined over a fan-out
join (k lines times m payments per order) the plan aggregates each side per
key first and multiplies counts, so the fan-out is never materialised.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from curata.functions import (
    exact_number, folded_upper, is_number_text, number, stable_avg, stable_sum, utc_date, zip5,
)
from curata.functions.parse import EXACT_LIMIT, exact_part, whole_total
from curata.operators.joins import not_in, orphans
from curata.plans.gold import instant_literal
from curata.plans.silver import distinct_keyed_rows


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _as_bigint(c: Column | str) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0)).cast("bigint")


# --- previews and row counts ------------------------------------------------------------


def item_totals_preview(typed_items: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` lines with ``price + freight``, in a fixed order (a top-n, not a full sort)."""
    total = (F.col("price") + F.col("freight")).alias("total_per_item")
    return (
        typed_items.select("order_id", "order_item_id", total)
        .orderBy(
            F.col("order_id").asc_nulls_last(),
            F.col("order_item_id").asc_nulls_last(),
            F.col("total_per_item").asc_nulls_last(),
        )
        .limit(n)
    )


def row_counts_wide(tables: dict[str, DataFrame]) -> DataFrame:
    """One row with one count column per named input, computed in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(col).alias("name"), "n")
             for col, df in tables.items()]
    return _union(parts).agg(
        *[_as_bigint(F.sum(F.when(F.col("name") == col, F.col("n")))).alias(col) for col in tables]
    )


def row_counts_long(
    views: dict[str, tuple[DataFrame, str | None, str | None]], counts: dict[str, Column] | None = None
) -> DataFrame:
    """One ``(view_name, total, source, owner)`` row per view; an empty view gives 0.

    ``counts`` holds another aggregate for views given in a shorter form than row by row.
    """
    counts = counts or {}
    parts = [
        df.agg(_as_bigint(counts.get(name, F.count(F.lit(1)))).alias("total")).select(
            F.lit(name).alias("view_name"), "total",
            F.lit(source).cast("string").alias("source"), F.lit(owner).cast("string").alias("owner"),
        )
        for name, (df, source, owner) in views.items()
    ]
    return _union(parts)


# --- null and cast audits -------------------------------------------------------------------


def null_audit(orders: DataFrame, typed_items: DataFrame, payments: DataFrame) -> DataFrame:
    """Missing purchase times, prices and amounts over orders ⟕ lines ⟕ payments.

    Defined on the left-join fan-out (an order row with k lines and m payments
    gives k*m rows, k or m taken as 1 when missing). Lines and payments are first
    reduced to per-order counts, so each order row joins one row per side and
    its contribution is computed arithmetically.
    """
    lines = typed_items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("k"), F.count_if(F.col("price").isNull()).alias("k_null")
    )
    pays = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("m"), F.count_if(F.col("amount").isNull()).alias("m_null")
    )
    per_order = orders.select("order_id", "purchase_at").join(lines, "order_id", "left").join(
        pays, "order_id", "left"
    )
    k = F.coalesce("k", F.lit(0))
    m = F.coalesce("m", F.lit(0))
    k1 = F.greatest(k, F.lit(1))
    m1 = F.greatest(m, F.lit(1))
    rows = k1 * m1
    null_prices = F.when(k == 0, F.lit(1)).otherwise(F.col("k_null")) * m1
    null_amounts = F.when(m == 0, F.lit(1)).otherwise(F.col("m_null")) * k1
    return per_order.agg(
        _as_bigint(F.sum(rows)).alias("joined_rows"),
        _as_bigint(F.sum(F.when(F.col("purchase_at").isNull(), rows).otherwise(0))).alias(
            "null_purchase_times"
        ),
        _as_bigint(F.sum(null_prices)).alias("null_prices"),
        _as_bigint(F.sum(null_amounts)).alias("null_amounts"),
    )


def price_stats(typed_items: DataFrame) -> DataFrame:
    """Sum, mean and maximum of non-null line prices (all NULL when there are none)."""
    return typed_items.agg(
        stable_sum("price").alias("price_sum"), stable_avg("price").alias("price_avg"),
        F.max("price").alias("price_max"),
    )


def orphan_item_orders(typed_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct non-null line order ids that are ``NOT IN`` the order ids."""
    qualifying = not_in(typed_items.select("order_id"), orders.select("order_id"), "order_id")
    return qualifying.agg(F.count_distinct("order_id").cast("bigint").alias("orphan_order_ids"))


def cast_audit(df: DataFrame, column: str) -> DataFrame:
    """Rows, NULL values, and present values that are not number text ('' included)."""
    c = F.col(column)
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count_if(c.isNull()).cast("bigint").alias("null_prices"),
        F.count_if(c.isNotNull() & ~is_number_text(c)).cast("bigint").alias("malformed_prices"),
    )


def _with_price_parts(sales_lines: DataFrame) -> DataFrame:
    """The exact price, the rest it lacks, and both times the line's ``sales_rows``."""
    exact = exact_part("price").cast("decimal(25,10)")  # times a count of 12 digits: 38 in all
    rest = F.col("price") - F.coalesce(F.col("exact").cast("double"), F.lit(0.0))
    return sales_lines.withColumn("exact", exact).withColumn("rest", rest).withColumns({
        "all_exact": F.col("exact") * F.col("sales_rows").cast("decimal(12,0)"),
        "all_rest": F.col("rest") * F.col("sales_rows"),
    })


def validated_sales_summary(sales_lines: DataFrame) -> DataFrame:
    """Rows, price sum (fan-out included) and NULL prices of validated sales.

    The input has one row per order line with the number of sales it stands for.
    """
    return _with_price_parts(sales_lines).agg(
        _as_bigint(F.sum("sales_rows")).alias("sales_rows"),
        whole_total(F.sum("all_exact"), F.sum("all_rest")).alias("price_sum"),
        _as_bigint(F.sum(F.when(F.col("price").isNull(), F.col("sales_rows")))).alias("null_prices"),
    )


def order_items_summary(clean_items: DataFrame) -> DataFrame:
    """Line count, mean and sum of price rounded half-up to cents, and NULL prices."""
    return clean_items.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_items"),
        F.round(stable_avg("price"), 2).alias("avg_price"),
        F.round(stable_sum("price"), 2).alias("total_revenue"),
        F.count_if(F.col("price").isNull()).cast("bigint").alias("null_prices"),
    )


# --- referential integrity ------------------------------------------------------------------


@dataclass
class ForeignKeyVerdict:
    """Outcome of a foreign-key check: only the count and a bounded sample are collected."""

    orphan_count: int
    sample: list
    passed: bool


def review_orphans(clean_reviews: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Reviews whose non-null order id matches no non-null order id (NULLs ignored)."""
    return orphans(clean_reviews.select("review_id", "order_id"), clean_orders, "order_id")


def foreign_key_verdict(orphan_rows: DataFrame, order_by: str, sample_size: int = 5) -> ForeignKeyVerdict:
    """Count the orphans on the cluster, and keep the first ``sample_size`` by ``order_by`` in the same pass."""
    counted = Observation()
    rows = orphan_rows.observe(counted, F.count(F.lit(1)).alias("rows"))
    sample = [r.asDict() for r in rows.orderBy(F.col(order_by).asc_nulls_last()).limit(sample_size).collect()]
    count = counted.get["rows"]
    return ForeignKeyVerdict(orphan_count=count, sample=sample, passed=count == 0)


# (child table, child column, parent table, parent column) of every Raw foreign key.
FOREIGN_KEYS = [
    ("raw_order_items", "order_id", "raw_orders", "order_id"),
    ("raw_payments", "order_id", "raw_orders", "order_id"),
    ("raw_reviews", "order_id", "raw_orders", "order_id"),
    ("raw_order_items", "product_id", "raw_products", "product_id"),
    ("raw_orders", "customer_id", "raw_customers", "customer_id"),
]


def foreign_key_summary(
    child: DataFrame, child_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """checked_rows, orphan_rows, orphan_keys for one relation in one pass.

    Child rows are counted per non-null key first, so a very common key joins as
    one row; the parent's *distinct* non-null keys mark which ones are known.
    """
    keys = (
        parent.select(F.col(parent_key).alias(child_key)).where(F.col(child_key).isNotNull())
        .distinct().withColumn("_found", F.lit(True))
    )
    checked = child.where(F.col(child_key).isNotNull()).groupBy(child_key).agg(F.count(F.lit(1)).alias("_rows"))
    missing = F.col("_found").isNull()
    return checked.join(keys, child_key, "left").agg(
        _as_bigint(F.sum("_rows")).alias("checked_rows"),
        _as_bigint(F.sum(F.when(missing, F.col("_rows")))).alias("orphan_rows"),
        F.count_if(missing).cast("bigint").alias("orphan_keys"),
    )


def referential_integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        foreign_key_summary(tables[ct], cc, tables[pt], pc).select(
            F.lit(ct).alias("child_table"), F.lit(cc).alias("child_column"),
            F.lit(pt).alias("parent_table"), "checked_rows", "orphan_rows", "orphan_keys",
            (F.col("orphan_rows") == 0).alias("passed"),
        )
        for ct, cc, pt, pc in FOREIGN_KEYS
    ]
    return _union(parts)


# --- duplicates and keys --------------------------------------------------------------------


def duplicate_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows (NULL equal to NULL) and replayed rows per table.

    Grouping by every column counts copies per distinct row; summing the copies
    and counting the groups gives both figures from one aggregation.
    """
    parts = []
    for name, df in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(
            per_row.agg(
                _as_bigint(F.sum("copies")).alias("rows"),
                F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            ).select(
                F.lit(name).alias("table_name"), "rows", "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("replayed_rows"),
            )
        )
    return _union(parts)


# Natural key of each landed table, in report order.
NATURAL_KEYS = {
    "raw_orders": ["order_id"],
    "raw_order_items": ["order_id", "order_item_id"],
    "raw_payments": ["order_id", "payment_sequential"],
    "raw_products": ["product_id"],
    "raw_reviews": ["review_id"],
    "raw_customers": ["customer_id"],
    "category_translation": ["category_name"],
    "product_changes": ["log_position"],
}


def key_uniqueness(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, NULL keys, distinct non-null keys, and keys with several distinct rows.

    A key has several distinct rows when the smallest and largest digest of its
    rows differ, so only keys and 128-bit digests are shuffled, never whole rows.
    Hashes skip NULLs; the digest therefore also covers which columns are NULL.
    Keys with a NULL part form their own groups and count only as NULL-key rows.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    missing = [F.col(c).isNull() for c in df.columns]
    halves = {f"_half{n}": F.xxhash64(F.lit(n), *missing, *df.columns) for n in (1, 2)}
    differs = reduce(lambda a, b: a | b, [F.min(h) != F.max(h) for h in halves])
    per_key = df.select(*keys, *[c.alias(n) for n, c in halves.items()]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"), differs.alias("_conflict")
    ).withColumn("_null_key", any_null)
    return per_key.agg(
        _as_bigint(F.sum("copies")).alias("rows"),
        _as_bigint(F.sum(F.when(F.col("_null_key"), F.col("copies")))).alias("null_keys"),
        F.count_if(~F.col("_null_key")).cast("bigint").alias("distinct_keys"),
        F.count_if(~F.col("_null_key") & F.col("_conflict")).cast("bigint").alias(
            "conflicting_keys"
        ),
    ).select(
        F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
        "rows", "null_keys", "distinct_keys", "conflicting_keys",
    )


def key_uniqueness_audit(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([key_uniqueness(name, tables[name], keys) for name, keys in NATURAL_KEYS.items()])


# --- consistency checks ---------------------------------------------------------------------


def ship_by_before_purchase(clean_items: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Distinct lines whose shipping deadline precedes their distinct order's purchase time."""
    lines = clean_items.where(F.col("ship_by").isNotNull()).select(
        "order_id", "item_number", "product_id", "seller_id", "price", "freight", "ship_by"
    ).distinct()
    orders = clean_orders.where(F.col("purchase_at").isNotNull()).distinct()
    return (
        lines.join(orders, "order_id")
        .where(F.col("ship_by") < F.col("purchase_at"))
        .select("order_id", "item_number", "purchase_at", "ship_by")
    )


def _too_large(column: str) -> Column:
    """Whether number text is beyond what totals in exact decimals can hold."""
    return F.coalesce(F.abs(number(column)) >= EXACT_LIMIT, F.lit(False))


def _sum_if_exact(amount: Column) -> Column:
    """The total of ``amount``; NULL if a row of the group is ``too_large``."""
    known = F.sum(F.when(~F.col("too_large"), amount))
    return F.when(F.count_if("too_large") == 0, F.coalesce(known, F.lit(0)))


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per distinct order id: exact line cost versus exact amount paid.

    Lines and payments are reduced to distinct rows and then to one total per
    order before joining the order ids, so no order fans out; replays collapse
    map-side before any shuffle. Sums are exact decimals rounded half-up to
    cents. A total that holds an amount too large for them is NULL, and its order
    a mismatch.
    """
    lines = distinct_keyed_rows(items.select(
        "order_id", "order_item_id", "product_id",
        exact_number("price").alias("price"), exact_number("freight_value").alias("freight"),
        (_too_large("price") | (is_number_text("price") & _too_large("freight_value"))).alias("too_large"),
    ), "order_id")
    line_cost = F.when(F.col("price").isNotNull(), F.col("price") + F.coalesce("freight", F.lit(0)))
    items_total = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_rows"), _sum_if_exact(line_cost).alias("items_sum")
    )
    pays = distinct_keyed_rows(payments.select(
        "order_id", "payment_sequential", "payment_type", exact_number("payment_value").alias("amount"),
        _too_large("payment_value").alias("too_large"),
    ), "order_id")
    paid_total = pays.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"), _sum_if_exact(F.col("amount")).alias("paid_sum")
    )
    ids = distinct_keyed_rows(orders.select("order_id"), "order_id")
    cents = "decimal(18,2)"
    joined = ids.join(items_total, "order_id", "left").join(paid_total, "order_id", "left")
    items_amount = F.when(F.col("line_rows").isNull(), 0).otherwise(F.round("items_sum", 2).try_cast(cents))
    paid_amount = F.when(F.col("payment_rows").isNull(), 0).otherwise(F.round("paid_sum", 2).try_cast(cents))
    out = joined.select(
        "order_id", items_amount.cast(cents).alias("items_total"), paid_amount.cast(cents).alias("paid_total"),
        "line_rows", "payment_rows",
    ).withColumn("difference", (F.col("paid_total") - F.col("items_total")).try_cast(cents))
    status = (
        F.when(F.col("line_rows").isNull(), "no_items")
        .when(F.col("payment_rows").isNull(), "no_payment")
        .when(F.abs(F.col("difference")) <= F.lit(0.01).cast(cents), "match")
        .otherwise("mismatch")
    )
    return out.select("order_id", "items_total", "paid_total", "difference", status.alias("status"))


def fanout_audit(sales_lines: DataFrame) -> DataFrame:
    """How much the line-by-payment grain overstates revenue.

    The input has one row per order line with the number of validated sales it
    stands for. Exact decimal totals keep the difference free of rounding noise.
    """
    totals = _with_price_parts(sales_lines).agg(
        _as_bigint(F.sum("sales_rows")).alias("sales_rows"),
        F.count(F.lit(1)).cast("bigint").alias("item_rows"),
        *[F.sum(c).alias(c) for c in ("all_exact", "exact", "all_rest", "rest")],
    )
    return totals.select(
        "sales_rows", "item_rows",
        whole_total(F.col("all_exact"), F.col("all_rest")).alias("price_sum"),
        whole_total(F.col("exact"), F.col("rest")).alias("price_sum_once"),
        whole_total(F.col("all_exact") - F.col("exact"), F.col("all_rest") - F.col("rest")).alias("overstatement"),
    )


def source_freshness(
    spark: SparkSession,
    latest: dict[str, tuple[DataFrame, str]],
    as_of: dt.datetime,
    max_lag_hours: float = 24.0,
) -> DataFrame:
    """Latest event time per source, its lag behind ``as_of`` in hours, and a verdict."""
    parts = [
        df.agg(F.max(col).alias("latest")).select(F.lit(name).alias("table_name"), "latest")
        for name, (df, col) in latest.items()
    ]
    lag = (F.unix_micros(instant_literal(as_of)) - F.unix_micros(F.col("latest"))) / F.lit(3.6e9)
    return _union(parts).select(
        "table_name", "latest", lag.alias("lag_hours"),
        F.coalesce(lag <= F.lit(max_lag_hours), F.lit(False)).alias("fresh"),
    )


# --- lookup and geography coverage ----------------------------------------------------------


def category_name_coverage(products: DataFrame, translation: DataFrame) -> DataFrame:
    """How each raw category name resolves against the category lookup.

    One row per raw ``product_category_name`` (NULL included): distinct product
    ids carrying it, whether it matches a lookup name exactly, and the English
    name a case- and space-insensitive match would give (the smallest when
    several lookup names fold alike), so near misses can be fixed at the source.
    """
    names = products.groupBy("product_category_name").agg(
        F.count_distinct("product_id").cast("bigint").alias("products")
    )
    exact = translation.select(
        F.col("category_name").alias("product_category_name"), F.lit(True).alias("exact_match")
    )
    folded = translation.groupBy(F.lower(F.trim("category_name")).alias("_folded")).agg(
        F.min("category_name_english").alias("folded_match")
    )
    return (
        names.join(exact, "product_category_name", "left")
        .withColumn("_folded", F.lower(F.trim("product_category_name")))
        .join(folded, "_folded", "left")
        .select(
            F.col("product_category_name").alias("category_name"),
            "products",
            F.coalesce("exact_match", F.lit(False)).alias("exact_match"),
            "folded_match",
        )
    )


def customer_zip_coverage(clean_customers: DataFrame, geo: DataFrame) -> DataFrame:
    """Per normalised state: customers and zips without any geolocation point.

    Customer zips are trimmed and left-padded to five digits before matching
    the geolocation zip codes exactly.
    """
    zips = geo.select("zip_code").where(F.col("zip_code").isNotNull()).distinct().withColumn(
        "_located", F.lit(True)
    )
    customers = clean_customers.select(
        folded_upper("customer_state").alias("state"), zip5("customer_zip_code_prefix").alias("zip_code")
    )
    missing = F.col("_located").isNull()
    return customers.join(zips, "zip_code", "left").groupBy("state").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_distinct("zip_code").cast("bigint").alias("zips"),
        F.count_if(missing).cast("bigint").alias("unlocated_customers"),
        F.count_distinct(F.when(missing, F.col("zip_code"))).cast("bigint").alias("unlocated_zips"),
    )


def inventory_drift_check(current_products: DataFrame, landed_products: DataFrame) -> DataFrame:
    """Where the products rebuilt from the change log differ from the landed table.

    Weights agree when they are the same text or the same number.
    """
    landed = landed_products.where(F.col("product_id").isNotNull()).select(
        "product_id", "product_category_name", "product_weight_g"
    ).distinct().groupBy("product_id").agg(
        F.count(F.lit(1)).alias("versions"), F.min("product_category_name").alias("landed_category"),
        F.min("product_weight_g").alias("landed_weight"),
    )
    logged = current_products.select(
        "product_id", F.col("product_category_name").alias("category"), F.col("product_weight_g").alias("weight"),
        F.lit(True).alias("logged"),
    )
    category = F.col("category").eqNullSafe(F.col("landed_category"))
    same_number = F.coalesce(number("weight") == number("landed_weight"), F.lit(False))
    weight = F.col("weight").eqNullSafe(F.col("landed_weight")) | same_number
    state = (
        F.when(F.col("versions").isNull(), "only_in_log").when(F.col("logged").isNull(), "only_landed")
        .when(F.col("versions") > 1, "conflicting").when(category & weight, "same").otherwise("different")
    )
    comparable = F.col("state").isin("same", "different")
    return logged.join(landed, "product_id", "full").withColumn("state", state).select(
        "product_id", "state", F.when(comparable, category).alias("category_agrees"),
        F.when(comparable, weight).alias("weight_agrees"),
    )


# --- volume alarms --------------------------------------------------------------------------

ALARM_WEEKS = 8
ALARM_FACTOR = 5


def rows_per_day(times: dict[str, DataFrame]) -> DataFrame:
    """``source``, ``day`` (UTC) and ``row_count`` of named tables with one column of times each."""
    counted = [
        df.select(F.lit(source).alias("source"), utc_date(df.columns[0]).alias("day"))
        .where(F.col("day").isNotNull()).groupBy("source", "day").agg(F.count(F.lit(1)).alias("row_count"))
        for source, df in times.items()
    ]
    return _union(counted)


def _median(values: Column) -> Column:
    ordered, half = F.array_sort(values), ALARM_WEEKS // 2
    return (F.element_at(ordered, half) + F.element_at(ordered, half + 1)) / 2


def volume_alarms(counts: DataFrame) -> DataFrame:
    """Each source's days with the usual number of rows on that weekday, and whether this day is off.

    What is usual is the median of the eight weeks before, which one outage or spike hardly
    moves. Days without rows count as zero, so a source that stays silent is noticed.
    """
    days = counts.groupBy("source").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    full = days.join(counts, ["source", "day"], "left").withColumn("row_count", F.coalesce("row_count", F.lit(0)))
    by_day = Window.partitionBy("source").orderBy("day")
    weeks = F.array(*(F.lag("row_count", 7 * week).over(by_day) for week in range(1, ALARM_WEEKS + 1)))
    known = full.withColumn("weeks", F.when(F.lag("row_count", 7 * ALARM_WEEKS).over(by_day).isNotNull(), weeks))
    known = known.withColumn("expected", _median(F.col("weeks"))).withColumn(
        "spread", _median(F.transform("weeks", lambda n: F.abs(n - F.col("expected"))))
    )
    far = ALARM_FACTOR * F.greatest("spread", F.sqrt("expected"), F.lit(1.0))
    off = F.col("row_count") - F.col("expected")
    return known.select(
        "source", "day", "row_count", "expected", "spread",
        F.when(off < -far, "low").when(off > far, "high").otherwise("none").alias("alarm"),
    )
