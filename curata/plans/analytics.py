"""Analytics over the Silver datasets: sales, sellers, reviews, customers, places.

Plans aggregate lines per order (or per key) before joining wider tables, so
joins see one row per key on the aggregated side and no line-by-payment or
line-by-review fan-out is ever built. Approximate figures use mergeable sketches
(HLL for distinct counts, quantile summaries for percentiles), which combine
map-side and keep one small buffer per group whatever the data size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curata.functions import (
    exact_number, exact_total, folded_lower, folded_upper, is_number_text, nearest_double, number, parse_time,
    stable_sum, utc_date, utc_month, zip5,
)
from curata.functions.parse import EXACT_LIMIT, EXACT_TOTAL, rest_total, whole_total
from curata.operators.as_of import as_of
from curata.operators.ranking import top_k
from curata.plans.gold import sales_per_product, with_category
from curata.plans.silver import distinct_keyed_rows

# lgConfigK of the HLL sketches: 2^14 buckets, about 0.8% relative standard
# error; counts up to ~1,500 stay in exact coupon mode.
HLL_LG_K = 14


def _valid_orders(clean_orders: DataFrame) -> DataFrame:
    """Distinct orders with an id and a parsed purchase time."""
    return distinct_keyed_rows(clean_orders.where(F.col("purchase_at").isNotNull()), "order_id")


def _lines_per_order(clean_items: DataFrame) -> DataFrame:
    """Distinct clean lines reduced to (order_id, lines, revenue)."""
    return distinct_keyed_rows(clean_items, "order_id").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), exact_total("price").alias("revenue"),
        rest_total("price").alias("revenue_rest"),
    )


def revenue_per_day(clean_orders: DataFrame, clean_items: DataFrame) -> DataFrame:
    """Orders, lines and line revenue per UTC purchase day, cancelled orders excluded.

    A NULL status is kept; only a status that folds to 'canceled' is dropped.
    """
    orders = _valid_orders(clean_orders).where(
        F.coalesce(folded_lower("order_status") != "canceled", F.lit(True))
    )
    per_order = _lines_per_order(clean_items)
    return (
        orders.join(per_order, "order_id")
        .groupBy(utc_date("purchase_at").alias("day"))
        .agg(
            F.count_distinct("order_id").cast("bigint").alias("orders"),
            F.sum("lines").cast("bigint").alias("item_lines"),
            whole_total(F.sum("revenue"), F.sum("revenue_rest")).alias("revenue"),
        )
    )


def _distinct_reviews(typed_reviews: DataFrame) -> DataFrame:
    return typed_reviews.where(
        F.col("score").isNotNull() & F.col("order_id").isNotNull()
    ).select("review_id", "order_id", "score").distinct()


def seller_scorecard(clean_items: DataFrame, typed_reviews: DataFrame) -> DataFrame:
    """Lines, orders, revenue and mean review score of each seller's orders.

    A review counts once per seller even when the order holds several of the
    seller's lines: reviews join distinct (seller, order) pairs.
    """
    lines = clean_items.distinct()
    sales = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("item_lines"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        stable_sum("price").alias("revenue"),
    )
    pairs = lines.select("seller_id", "order_id").distinct()
    scores = (
        pairs.join(_distinct_reviews(typed_reviews), "order_id")
        .groupBy("seller_id")
        .agg(F.avg("score").alias("avg_score"))
    )
    return sales.join(scores, "seller_id", "left").select(
        "seller_id", "item_lines", "orders", "revenue", "avg_score"
    )


def review_score_by_product(clean_items: DataFrame, typed_reviews: DataFrame) -> DataFrame:
    """Mean review score per product over the distinct orders that contained it."""
    pairs = clean_items.select("product_id", "order_id").distinct()
    return (
        pairs.join(_distinct_reviews(typed_reviews), "order_id")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("reviews"), F.avg("score").alias("avg_score"))
    )


def customer_states(clean_customers: DataFrame) -> DataFrame:
    """One normalised state per customer id (the smallest when rows disagree)."""
    return clean_customers.groupBy("customer_id").agg(
        F.min(folded_upper("customer_state")).alias("state")
    )


def monthly_sales_by_state(
    clean_orders: DataFrame, clean_items: DataFrame, clean_customers: DataFrame
) -> DataFrame:
    """Orders and line revenue per customer state and UTC purchase month."""
    orders = _valid_orders(clean_orders)
    per_order = _lines_per_order(clean_items)
    return (
        orders.join(customer_states(clean_customers), "customer_id", "left")
        .join(per_order, "order_id", "left")
        .select(
            F.coalesce("state", F.lit("unknown")).alias("state"),
            utc_month("purchase_at").alias("month"),
            "order_id",
            F.coalesce("revenue", F.lit(0).cast(EXACT_TOTAL)).alias("revenue"),
            F.coalesce("revenue_rest", F.lit(0.0)).alias("revenue_rest"),
        )
        .groupBy("state", "month")
        .agg(
            F.count_distinct("order_id").cast("bigint").alias("orders"),
            whole_total(F.sum("revenue"), F.sum("revenue_rest")).alias("revenue"),
        )
    )


def payment_type_mix(clean_payments: DataFrame) -> DataFrame:
    """Payments, orders and amount per type, with each type's share of the amount.

    The grand total is a sum over the per-type rows (a handful), taken with a
    window over that small result rather than a second pass over payments.
    Totals stay exact decimals until the final doubles are read.
    """
    per_type = clean_payments.distinct().groupBy("payment_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.coalesce(exact_total("amount"), F.lit(0).cast(EXACT_TOTAL)).alias("exact_amount"),
        F.coalesce(rest_total("amount"), F.lit(0.0)).alias("rest"),
    )
    everything = Window.partitionBy(F.lit(1))
    grand = whole_total(F.sum("exact_amount").over(everything), F.sum("rest").over(everything))
    amount = whole_total(F.col("exact_amount"), F.col("rest"))
    return per_type.select(
        "payment_type", "payments", "orders",
        amount.alias("total_amount"), F.when(grand != 0, amount / grand).alias("amount_share"),
    )


def top_products_by_lines(sales_lines: DataFrame, k: int = 10) -> DataFrame:
    """The k products with most sales lines, ranked, with their share of all lines."""
    totals = sales_per_product(sales_lines)
    ranked = top_k(totals, k, [F.col("total_sales").desc(), F.col("product_id").asc()])
    # The k ranked rows and a one-row total of all lines are stacked; a window over
    # those k + 1 rows hands the total to every ranked row.
    total = totals.agg(F.sum("total_sales").alias("all_lines")).select(
        F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("product_id"),
        F.lit(None).cast("bigint").alias("total_sales"), "all_lines",
    )
    stacked = ranked.select(
        "rank", "product_id", "total_sales", F.lit(None).cast("bigint").alias("all_lines")
    ).unionByName(total)
    everything = F.max("all_lines").over(Window.partitionBy(F.lit(1)))
    return (
        stacked.withColumn("all_lines", everything)
        .where(F.col("rank").isNotNull())
        .select(
            "rank", "product_id", "total_sales",
            (F.col("total_sales") / F.col("all_lines")).alias("line_share"),
        )
    )


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders per status, spelling folded (trimmed, lower case, NULL as 'unknown')."""
    return orders.groupBy(folded_lower("order_status", "unknown").alias("status")).agg(
        F.count_distinct("order_id").cast("bigint").alias("orders")
    )


def customer_unique_rollup(clean_customers: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Customer ids, orders, first and last purchase per person.

    A customer id shared by several persons counts for each of them.
    """
    people = clean_customers.select("customer_unique_id", "customer_id").distinct()
    ids = people.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("customer_ids")
    )
    orders = clean_orders.where(F.col("order_id").isNotNull()).select(
        "customer_id", "order_id", "purchase_at"
    )
    per_customer = orders.groupBy("customer_id", "order_id").agg(
        F.min("purchase_at").alias("first"), F.max("purchase_at").alias("last")
    )
    bought = (
        people.join(per_customer, "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            F.count_distinct("order_id").cast("bigint").alias("orders"),
            F.min("first").alias("first_purchase"),
            F.max("last").alias("last_purchase"),
        )
    )
    return ids.join(bought, "customer_unique_id", "left").select(
        "customer_unique_id", "customer_ids",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        "first_purchase", "last_purchase",
    )


def zip_centroids(geo: DataFrame) -> DataFrame:
    """Mean coordinate per exact zip code over points where both values are number text.

    Coordinates are summed as exact decimals parsed from their text and the mean
    is read back as a double, so it is the same on every run however the
    points are partitioned.
    """
    usable = is_number_text("lat") & is_number_text("lng")
    points = F.count_if(usable)

    def mean(column: str) -> Column:
        fits = usable & (F.abs(number(column)) < EXACT_LIMIT)
        exact = nearest_double(F.sum(F.when(fits, exact_number(column))))
        beyond = F.sum(F.when(usable & ~fits, number(column)))
        total = F.coalesce(exact + beyond, exact, beyond)
        return total / F.when(points > 0, points.cast("double"))

    return geo.groupBy("zip_code").agg(
        points.cast("bigint").alias("points"),
        mean("lat").alias("latitude"), mean("lng").alias("longitude"),
    )


def customer_geo_enrichment(clean_customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Each customer with the centroid of its padded five-digit zip code."""
    cents = centroids.select("zip_code", "latitude", "longitude")
    return (
        clean_customers.select(
            "customer_id", "customer_unique_id", zip5("customer_zip_code_prefix").alias("zip_code")
        )
        .join(cents, "zip_code", "left")
        .select("customer_id", "customer_unique_id", "zip_code", "latitude", "longitude")
    )


# --- approximate figures --------------------------------------------------------------------


def approx_distinct(c, is_text: bool = True) -> F.Column:
    """Estimated distinct non-null values from a mergeable HLL sketch.

    The sketch skips empty strings, so text values are prefixed with a marker
    character first: '' then counts as a value like any other, and distinct
    texts stay distinct.
    """
    value = F.concat(F.lit("\u0001"), c) if is_text else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_K))


def approx_distinct_customers_by_state(clean_customers: DataFrame) -> DataFrame:
    """Estimated distinct people per normalised state."""
    return clean_customers.groupBy(folded_upper("customer_state").alias("state")).agg(
        approx_distinct(F.col("customer_unique_id")).cast("bigint").alias("people")
    )


# Rank accuracy of the percentile summaries: 1/1000 of the group's lines, ten times
# tighter than a 1% rank tolerance, with summaries a tenth the size of 1/10000.
QUANTILE_ACCURACY = 1000


def product_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Distinct (product_id, english category) pairs of the product rows."""
    names = products.where(F.col("product_id").isNotNull()).select(
        "product_id", "product_category_name"
    ).distinct()
    return with_category(names, translation, "product_category_name").select(
        "product_id", "category"
    ).distinct()


def approx_price_quantiles_by_category(
    sales_lines: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Exact line count and approximate p50, p90, p99 of line price per category.

    A line whose product has several categories counts once in each; a product
    absent from the products table falls under 'unknown'.
    """
    cats = product_categories(products, translation)
    lines = sales_lines.join(cats, "product_id", "left").withColumn(
        "category", F.coalesce("category", F.lit("unknown"))
    )
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return lines.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), q.alias("q")
    ).select(
        "category", "lines",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approval_delay_by_month(orders: DataFrame) -> DataFrame:
    """Per UTC purchase month: orders, approved orders, mean approval delay, anomalies.

    Orders are the distinct raw orders with an id and a parseable purchase time;
    an order is approved when its approval time parses. ``avg_approval_hours`` is
    the mean of (approved - purchased) in hours over approved orders, and
    ``approved_before_purchase`` counts approvals stamped before the purchase.
    """
    typed = distinct_keyed_rows(
        orders.select(
            "order_id",
            parse_time("order_purchase_timestamp").alias("purchase_at"),
            parse_time("order_approved_at").alias("approved_at"),
        ).where(F.col("purchase_at").isNotNull()),
        "order_id",
    )
    # Exact integer microseconds are summed, so the mean does not depend on order.
    delay = F.unix_micros("approved_at") - F.unix_micros("purchase_at")
    mean_hours = F.sum(delay).cast("double") / F.count(delay).cast("double") / F.lit(3.6e9)
    return typed.groupBy(utc_month("purchase_at").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count("approved_at").cast("bigint").alias("approved"),
        mean_hours.alias("avg_approval_hours"),
        F.count_if(F.col("approved_at") < F.col("purchase_at")).cast("bigint").alias(
            "approved_before_purchase"
        ),
    )


def seller_late_shipping(clean_items: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Per seller and UTC purchase month, lines bought only after their shipping deadline."""
    lines = distinct_keyed_rows(clean_items.where(F.col("ship_by").isNotNull()), "order_id")
    per_month = lines.join(_valid_orders(clean_orders), "order_id").groupBy(
        "seller_id", utc_month("purchase_at").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.count_if(F.col("purchase_at") > F.col("ship_by")).alias("late_lines"),
    )
    return per_month.withColumn("late_share", F.col("late_lines") / F.col("item_lines"))


def customer_retention(clean_customers: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Of the people who first bought in a month, how many bought in each later month.

    A person's purchases are reduced to the set of months that hold one, which
    stays small however often a person buys.
    """
    people = clean_customers.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_id", "customer_unique_id"
    ).distinct()
    bought = _valid_orders(clean_orders).select("customer_id", utc_month("purchase_at").alias("month")).distinct()
    months = people.join(bought, "customer_id").groupBy("customer_unique_id").agg(F.collect_set("month").alias("months"))
    each = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int")
    buyers = each.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("buyers"))
    # Everybody buys in the first month of their cohort.
    first = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return buyers.withColumn("cohort_people", first).withColumn("retention", F.col("buyers") / F.col("cohort_people"))


def products_bought_together(clean_items: DataFrame) -> DataFrame:
    """Every pair of products that share an order, and how much more often than by chance."""
    baskets = clean_items.select("order_id", "product_id").distinct()
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    a = baskets.withColumnRenamed("product_id", "product_a")
    b = baskets.withColumnRenamed("product_id", "product_b")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together")
    )
    for side in ("a", "b"):
        pairs = pairs.join(orders.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    everything = baskets.agg(F.count_distinct("order_id")).scalar()
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together") * everything / by_chance).alias("lift"),
    )


PAST_WEEKS = 26  # that a demand forecast looks back on


def demand_forecast(
    clean_items: DataFrame, clean_orders: DataFrame, cutoff: dt.date, weeks: int
) -> DataFrame:
    """Each product's sales lines in the ``weeks`` from ``cutoff`` on, forecast and actual.

    The forecast is the product's weekly mean over the weeks before, drawn towards the mean
    of all products by as much as chance explains the differences between them. It uses
    sales before ``cutoff`` alone; products without any are left out.
    """
    if cutoff.weekday() != 0 or weeks < 1:
        raise ValueError("cutoff must be a Monday, and weeks at least 1")
    week = F.trunc(utc_date("purchase_at"), "week")
    orders = _valid_orders(clean_orders).select("order_id", week.alias("week"))
    sold = distinct_keyed_rows(clean_items, "order_id").join(orders, "order_id").groupBy("product_id", "week").agg(
        F.count(F.lit(1)).alias("lines")
    )
    start, end = cutoff - dt.timedelta(weeks=PAST_WEEKS), cutoff + dt.timedelta(weeks=weeks - 1)
    later = F.when(F.col("week").between(cutoff, end), F.struct("week", "lines"))
    recent = F.when((F.col("week") >= start) & (F.col("week") < cutoff), F.col("lines"))
    products = sold.groupBy("product_id").agg(
        F.min("week").alias("first_week"), F.coalesce(F.sum(recent), F.lit(0)).alias("recent"),
        F.map_from_entries(F.collect_list(later)).alias("later"),
    ).where(F.col("first_week") < cutoff)
    # Purely random sales of equal products would have a variance equal to their mean.
    mean, variance = products.agg(F.avg("recent")).scalar(), products.agg(F.var_pop("recent")).scalar()
    own = F.greatest(F.lit(0.0), 1 - mean / F.nullif(variance, F.lit(0.0)))
    mondays = F.array(*(F.lit(cutoff + dt.timedelta(weeks=i)) for i in range(weeks)))
    return products.select(
        "product_id", "later", F.explode(mondays).alias("week"),
        ((mean + own * (F.col("recent") - mean)) / PAST_WEEKS).alias("forecast_lines"),
    ).select(
        "product_id", "week", F.coalesce(F.col("later")[F.col("week")], F.lit(0)).alias("actual_lines"), "forecast_lines"
    )


# A term starts at a letter and runs on over letters and combining marks.
TERM = r"(\p{L}[\p{L}\p{M}]*)"


def complaint_terms(typed_reviews: DataFrame) -> DataFrame:
    """Words of review titles and messages, and how strongly they go with scores of 2 or less."""
    scored = typed_reviews.where(F.col("score").isNotNull()).distinct()
    texts = [F.coalesce(F.regexp_extract_all(F.lower(c), F.lit(TERM), F.lit(1)), F.array().cast("array<string>"))
             for c in ("review_comment_title", "review_comment_message")]
    reviews = scored.select((F.col("score") <= 2).alias("low"), F.array_distinct(F.concat(*texts)).alias("terms"))
    low_share = reviews.where(F.size("terms") > 0).agg(F.avg(F.col("low").cast("int"))).scalar()
    terms = reviews.select("low", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if("low").alias("low_reviews")
    )
    lift = F.col("low_reviews") / F.col("reviews") / F.nullif(low_share, F.lit(0.0))
    return terms.withColumn("lift", lift)


def _smallest(*columns: str) -> Column:
    """The smallest combination of ``columns`` in a group; missing values come last."""
    return F.min(F.struct(*[x for c in columns for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]))


def sales_360(
    clean_items: DataFrame, clean_orders: DataFrame, clean_customers: DataFrame, products: DataFrame,
    translation: DataFrame, clean_payments: DataFrame, typed_reviews: DataFrame,
) -> DataFrame:
    """Each distinct sales line with its order, customer, category, payment and review score.

    Every other table is reduced to one row per key before its join, so no join
    repeats a line; what has no match is NULL. Lines meet their orders last: people have
    joined the orders by then, so no shuffle moves lines with all that belongs to an order.
    """
    people = clean_customers.withColumn("state", folded_upper("customer_state")).groupBy("customer_id").agg(
        _smallest("customer_unique_id", "state").alias("c")
    )
    orders = (
        clean_orders.groupBy("order_id").agg(_smallest("order_status", "purchase_at", "customer_id").alias("o"))
        .select("order_id", "o.order_status", "o.purchase_at", "o.customer_id")
        .join(people.select("customer_id", "c.customer_unique_id", "c.state"), "customer_id", "left").drop("customer_id")
    )
    names = products.select("product_id", F.col("product_category_name").alias("category_name")).distinct().join(
        translation, "category_name"
    ).groupBy("product_id").agg(F.min("category_name_english").alias("category"))
    paid = clean_payments.groupBy("order_id").agg(_smallest("payment_sequential", "payment_type").alias("p"))
    scores = typed_reviews.select("review_id", "order_id", "score").distinct().groupBy("order_id").agg(
        F.avg("score").alias("review_score")
    )
    return (
        clean_items.distinct()
        .join(names, "product_id", "left")
        .join(orders, "order_id", "left")
        .join(paid.select("order_id", "p.payment_type"), "order_id", "left")
        .join(scores, "order_id", "left")
        .select(
            *clean_items.columns, "order_status", "purchase_at", "customer_unique_id", "state",
            F.coalesce("category", F.lit("unknown")).alias("category"), "payment_type", "review_score",
        )
    )


def sales_as_sold(clean_items: DataFrame, clean_orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Each clean order line with its product's category and weight when it was sold.

    A change counts from its commit on, however late it landed. Lines of unknown orders,
    and of products not yet known or deleted at the time, have nulls.
    """
    bought = clean_orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("purchase_at").alias("purchase_at")
    )
    lines = clean_items.select("order_id", "item_number", "product_id", "price").join(bought, "order_id", "left")
    version = F.struct(
        "log_position", (F.col("change_type") == "DELETE").alias("deleted"), "product_category_name", "product_weight_g"
    )
    versions = changes.select("product_id", F.col("source_ts").alias("begins"), version.alias("version"))
    sold = as_of(lines, versions, "product_id", "purchase_at", "sold")
    alive = F.when(~F.col("sold.deleted"), F.col("sold"))
    return sold.select(
        "order_id", "item_number", "product_id", "price", "purchase_at",
        *(alive[c].alias(c) for c in ("product_category_name", "product_weight_g", "log_position")),
    )
