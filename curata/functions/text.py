"""Small normalisers for labels that arrive with varying case and spacing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded_lower(c: Column | str, null_as: str | None = None) -> Column:
    """Trim spaces and lower-case; optionally replace NULL with a label."""
    out = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.coalesce(out, F.lit(null_as)) if null_as is not None else out


def folded_upper(c: Column | str) -> Column:
    """Trim spaces and upper-case (state codes)."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def zip5(c: Column | str) -> Column:
    """Zip prefix trimmed and left-padded with '0' to five characters; longer ones stay whole."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(F.length(t) < 5, F.lpad(t, 5, "0")).otherwise(t)
