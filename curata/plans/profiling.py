"""Column profiles of the Raw landings.

The exact profile unpivots each table into (column, value) pairs and counts the
copies of every distinct pair, collapsing repeats map-side; all per-column
figures then come from those counts. The approximate variant computes one HLL
sketch per column in a single aggregation, merged map-side, a few kilobytes per
column however large the table is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.functions import is_integer_text, is_number_text, is_time_text
from curata.plans.analytics import approx_distinct

# Target type of each typed Raw text column: number text, integer text or time text.
NUMBER_COLUMNS = {"price", "freight_value", "payment_value", "product_weight_g", "lat", "lng"}
INTEGER_COLUMNS = {"review_score"}
TIME_COLUMNS = {
    "order_purchase_timestamp", "order_approved_at", "order_estimated_delivery_date",
    "shipping_limit_date", "review_creation_date", "review_answer_timestamp",
}

PROFILE_FIGURES = ["nulls", "empty", "malformed", "distinct_values"]


def _fails_type(column: Column, value: Column) -> Column:
    """True when ``value`` (text) fails the target type of the column it came from."""
    return (
        F.when(column.isin(*sorted(NUMBER_COLUMNS)), ~is_number_text(value))
        .when(column.isin(*sorted(INTEGER_COLUMNS)), ~is_integer_text(value))
        .when(column.isin(*sorted(TIME_COLUMNS)), ~is_time_text(value))
        .otherwise(F.lit(False))
    )


def column_values(df: DataFrame) -> DataFrame:
    """Copies of each distinct value of each column: (column_name, value, copies).

    Every row becomes one (column, value-as-text) pair per column, and equal
    pairs are counted with a map-side partial aggregate, so a value repeated
    across a third of the table leaves each task as one row.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in df.columns
    ]))
    return (
        df.select(pairs.alias("p"))
        .select("p.column_name", "p.value")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def column_profile(table: str, df: DataFrame) -> DataFrame:
    """rows, nulls, empty, malformed and exact distinct_values per column of ``df``.

    All figures come from the per-value copy counts, so each text grammar is
    evaluated once per distinct value rather than once per row. Non-text
    columns never hold '' and have no target grammar, so their empty and
    malformed counts are 0.
    """
    v, copies = F.col("value"), F.col("copies")
    fails = _fails_type(F.col("column_name"), v)
    # A zero-copy marker per column (from the schema) keeps every column in the
    # report even when the table is empty; it adds nothing to any figure.
    markers = df.sparkSession.createDataFrame(
        [(c, None, 0) for c in df.columns], "column_name string, value string, copies bigint"
    )
    figures = column_values(df).unionByName(markers).groupBy("column_name").agg(
        F.sum(copies).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), copies)), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(v == "", copies)), F.lit(0)).cast("bigint").alias("empty"),
        F.coalesce(F.sum(F.when(v.isNotNull() & (v != "") & fails, copies)), F.lit(0))
        .cast("bigint").alias("malformed"),
        F.count(v).cast("bigint").alias("distinct_values"),
    )
    return figures.select(
        F.lit(table).alias("table_name"), "column_name", "rows", *PROFILE_FIGURES
    )


def raw_column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [column_profile(t, df) for t, df in tables.items()])


def approx_column_cardinality(tables: dict[str, DataFrame]) -> DataFrame:
    """Estimated distinct non-null values of every column, one sketch per column.

    Each table is read once: one aggregation holds a sketch per column, and its
    one-row result is unpivoted into one row per column.
    """
    parts = []
    for table, df in tables.items():
        one_row = df.agg(*[
            approx_distinct(F.col(c), isinstance(df.schema[c].dataType, T.StringType))
            .cast("bigint").alias(c)
            for c in df.columns
        ])
        parts.append(
            one_row.unpivot([], df.columns, "column_name", "distinct_estimate")
            .select(F.lit(table).alias("table_name"), "column_name", "distinct_estimate")
        )
    return reduce(DataFrame.unionByName, parts)
