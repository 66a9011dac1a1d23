"""Seed files: small lookups shipped as CSV, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CATEGORY_SEED_SCHEMA = T.StructType([
    T.StructField("category_name", T.StringType(), True),
    T.StructField("category_name_english", T.StringType(), True),
])


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a UTF-8 CSV seed with a header line and a declared schema.

    The header line is skipped, not matched against the schema, and a leading
    byte-order mark is dropped by the reader. Values are kept exactly as
    written: no trimming, no case change, and an empty field stays ''.
    """
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )
    # The reader turns an empty field into NULL; a row cannot lack one, so it was ''.
    texts = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    return rows.fillna("", texts)
