"""Silver datasets: typed, filtered views of the Raw landings.

Every function is a lazy ``DataFrame -> DataFrame`` transformation over Raw
inputs read with their declared schemas. Parsing uses the strict grammars in
``curata.functions.parse``: malformed text becomes NULL, never an error.
Filters on raw columns (``isNotNull``) are written before any parsing so that
Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.functions import exact_decimal, integer, number, parse_seconds, parse_time

ORDER_ITEM_RAW_COLUMNS = [
    "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
    "shipping_limit_date",
]
CLEAN_ORDER_ITEM_COLUMNS = [
    "order_id", "item_number", "product_id", "seller_id", "price", "freight", "ship_by",
]


# --- order lines -------------------------------------------------------------------------


def _rejection_reason() -> Column:
    """First reason a raw order line fails Silver cleaning; NULL when it passes."""
    return (
        F.when(F.col("order_id").isNull(), F.lit("missing_order_id"))
        .when(F.col("product_id").isNull(), F.lit("missing_product_id"))
        .when(F.col("price").isNull(), F.lit("missing_price"))
        .when(number("price").isNull(), F.lit("malformed_price"))
    )


def order_items_outcome(items: DataFrame) -> DataFrame:
    """Every raw order line tagged with its cleaning outcome, in one pass.

    ``reason`` is NULL for lines that pass. One scan feeds both the Silver table
    and its quarantine: passing lines carry the typed values and rejected lines
    the raw text they were rejected for, so neither kind stores both.
    """
    reason = _rejection_reason()
    rejected, passed = reason.isNotNull(), reason.isNull()
    raw_text = ["price", "freight_value", "shipping_limit_date"]
    return items.select(
        *[F.when(rejected, F.col(c)).alias(c) if c in raw_text else F.col(c)
          for c in ORDER_ITEM_RAW_COLUMNS],
        reason.alias("reason"),
        F.col("order_item_id").cast("string").alias("item_number"),
        F.when(passed, number("price")).alias("price_value"),
        F.when(passed, number("freight_value")).alias("freight"),
        F.when(passed, parse_time("shipping_limit_date")).alias("ship_by"),
    )


def clean_from_outcome(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason").isNull()).select(
        "order_id", "item_number", "product_id", "seller_id",
        F.col("price_value").alias("price"), "freight", "ship_by",
    )


def quarantine_from_outcome(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason").isNotNull()).select(*ORDER_ITEM_RAW_COLUMNS, "reason")


def clean_order_items(items: DataFrame) -> DataFrame:
    """Silver order lines.

    Keeps lines with an order id, a product id and a price that is number text;
    replays stay repeated. ``item_number`` is the line number as text; freight
    and the shipping deadline are NULL when missing or malformed. Negative
    prices are kept.
    """
    price = number("price")
    return items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "order_id",
        F.col("order_item_id").cast("string").alias("item_number"),
        "product_id",
        "seller_id",
        price.alias("price"),
        number("freight_value").alias("freight"),
        parse_time("shipping_limit_date").alias("ship_by"),
    ).where(F.col("price").isNotNull())


def quarantine_order_items(items: DataFrame) -> DataFrame:
    """Raw lines that ``clean_order_items`` drops, with the first failing reason.

    Every raw line lands in exactly one of the two outputs.
    """
    return quarantine_from_outcome(order_items_outcome(items))


def typed_order_items(items: DataFrame) -> DataFrame:
    """All raw lines with numeric price and freight; unparseable values are NULL."""
    return items.select(
        "order_id", "order_item_id", "product_id",
        number("price").alias("price"), number("freight_value").alias("freight"),
    )


def sales_lines(clean_items: DataFrame) -> DataFrame:
    """Sales at order-line grain: (order_id, product_id, price) of each clean line."""
    return clean_items.select("order_id", "product_id", "price")


# --- orders, payments, products -----------------------------------------------------------


def clean_orders(orders: DataFrame) -> DataFrame:
    """Orders with the purchase time parsed as UTC; no rows dropped."""
    return orders.select(
        "order_id", "customer_id", "order_status",
        parse_time("order_purchase_timestamp").alias("purchase_at"),
    )


def clean_payments(payments: DataFrame) -> DataFrame:
    """Payments with a numeric amount; no rows dropped."""
    return payments.select(
        "order_id", "payment_sequential", "payment_type", number("payment_value").alias("amount")
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Products with the weight in grams as a number; no rows dropped."""
    return products.select(
        "product_id", "product_category_name", number("product_weight_g").alias("weight_g")
    )


# --- validated sales ----------------------------------------------------------------------


def distinct_keyed_rows(df: DataFrame, key: str) -> DataFrame:
    """Distinct rows of ``df`` whose ``key`` is non-null.

    ``distinct()`` plans a partial aggregate in every map task before its
    shuffle, so landing replays collapse where they are read: even a single row
    copied a million times leaves each task as one row. Joins on ``key`` that
    follow then move only distinct rows.
    """
    return df.where(F.col(key).isNotNull()).distinct()


VALIDATED_SALES_COLUMNS = [
    "order_id", "customer_id", "order_status", "purchase_at", "product_id", "price", "freight",
    "payment_type", "total_payment",
]

_STRICT_COLUMNS = [
    # (output column, raw text column, parser)
    ("price", "price", number),
    ("freight", "freight_value", number),
    ("total_payment", "payment_value", number),
    ("purchase_at", "order_purchase_timestamp", parse_time),
]


def sales_inputs(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The distinct orders, lines and payments that validated sales join, typed.

    Every text is parsed once per distinct row, before a join repeats it.
    """
    o = distinct_keyed_rows(
        orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
        "order_id",
    )
    i = distinct_keyed_rows(
        items.select("order_id", "order_item_id", "product_id", "seller_id", "price",
                     "freight_value", "shipping_limit_date"),
        "order_id",
    )
    p = distinct_keyed_rows(
        payments.select("order_id", "payment_sequential", "payment_type",
                        "payment_installments", "payment_value"),
        "order_id",
    )
    o = o.where(F.col("order_status").isNotNull() & (F.col("order_status") != "canceled"))
    i = i.where(F.col("price").isNotNull() & (F.col("price") != ""))
    return _with_typed(o), _with_typed(i), _with_typed(p)


def validated_sales_checked(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Validated sales with each row's strictly typed values checked.

    Inputs are reduced to distinct rows, then inner-joined on ``order_id``: an
    order with k lines and m payments gives k*m rows. Rows are kept when the
    line price is non-null and not '' and the status is non-null and not exactly
    'canceled'. ``bad_columns`` names, comma-separated, the strictly typed
    columns whose text is present but malformed; it is NULL for good rows.
    """
    return joined_sales(*sales_inputs(orders, items, payments))


def joined_sales(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """``validated_sales_checked`` from its inputs as ``sales_inputs`` makes them."""
    joined = orders.join(items, "order_id").join(payments, "order_id")
    bad = F.concat_ws(",", *(F.when(F.col(f"{out}_bad"), F.lit(out)) for out, _, _ in _STRICT_COLUMNS))
    return joined.select(
        "order_id", "customer_id", "order_status", "purchase_at", "product_id",
        F.col("price_typed").alias("price"), "freight", "payment_type", "total_payment",
        *[f"{raw}_text" for _, raw, _ in _STRICT_COLUMNS],
        F.when(bad != "", bad).alias("bad_columns"),
    )


def _with_typed(rows: DataFrame) -> DataFrame:
    """Each strictly typed column of ``rows`` as text, as a value, and whether it is malformed."""
    for out, raw, parse in _STRICT_COLUMNS:
        if raw in rows.columns:
            name = f"{out}_typed" if out == raw else out
            rows = rows.withColumns({name: parse(raw), f"{raw}_text": F.col(raw)}).withColumn(
                f"{out}_bad", F.col(raw).isNotNull() & F.col(name).isNull()
            )
    return rows


def validated_sales(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Non-cancelled sales, one row per line and payment pair, error rows left out."""
    return good_sales(validated_sales_checked(orders, items, payments))


def good_sales(checked: DataFrame) -> DataFrame:
    """The rows of ``validated_sales_checked`` without malformed values."""
    return checked.where(F.col("bad_columns").isNull()).select(*VALIDATED_SALES_COLUMNS)


def validated_sales_lines(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """The distinct order lines behind ``validated_sales``: ``price`` and ``sales_rows``.

    ``sales_rows`` is how many validated sales a line gives, one for each pair of
    a good order row and a good payment. Both are counted per order before the
    join, so totals over validated sales need not build the pairs.
    """
    o, i, p = sales_inputs(orders, items, payments)
    order_rows = o.where(~F.col("purchase_at_bad")).groupBy("order_id").agg(F.count(F.lit(1)).alias("order_rows"))
    paid = p.where(~F.col("total_payment_bad")).groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"))
    good = i.where(~F.col("price_bad") & ~F.col("freight_bad")).select("order_id", F.col("price_typed").alias("price"))
    return good.join(order_rows, "order_id").join(paid, "order_id").select(
        "price", (F.col("order_rows") * F.col("payments")).alias("sales_rows")
    )


def validated_sales_errors(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Rows of validated sales whose strictly typed text is malformed, with the column named."""
    checked = validated_sales_checked(orders, items, payments)
    return checked.where(F.col("bad_columns").isNotNull())


# --- reviews, customers, geolocation -----------------------------------------------------


def typed_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with an integer score and a whole-second creation time; no filter."""
    return reviews.select(
        "review_id", "order_id", integer("review_score").alias("score"),
        "review_comment_title", "review_comment_message",
        parse_seconds("review_creation_date").alias("creation_date"),
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews that have an id, all columns as landed."""
    return reviews.where(F.col("review_id").isNotNull())


CUSTOMER_COLUMNS = [
    "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
    "customer_state",
]


def customer_profile(customers: DataFrame) -> DataFrame:
    """The five customer columns, unfiltered."""
    return customers.select(*CUSTOMER_COLUMNS)


def clean_customers(customers: DataFrame) -> DataFrame:
    """Customers that have an id, all columns as landed."""
    return customers.where(F.col("customer_id").isNotNull()).select(*CUSTOMER_COLUMNS)


def typed_geolocation(geo: DataFrame) -> DataFrame:
    """Geolocation points with exact decimal(38,18) latitude and longitude."""
    return geo.select(
        "zip_code", exact_decimal("lat").alias("latitude"), exact_decimal("lng").alias("longitude"),
        "city", "state",
    )


def silver_geolocation(geo: DataFrame) -> DataFrame:
    """Geolocation exposed unchanged."""
    return geo.select("zip_code", "lat", "lng", "city", "state")
