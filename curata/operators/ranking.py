"""Ranked top-k without sorting the whole input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ranks 1..k (ties get separate ranks).

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most k rows per partition (TakeOrderedAndProject), so no task ever holds
    more than k rows of the input. The rank is numbered over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
