"""Versioned tables: stage a full replacement, check it, then publish atomically.

A plain Parquet overwrite deletes the old files before the new ones exist, so a
failed run leaves the target empty. Instead every write goes to a new version
folder, and publishing is one extra empty marker file:

    <table>/versions/<v>/part-*.parquet   data of version v (_SUCCESS when complete)
    <table>/commits/<v>                   marker: version v is published

The current version is the greatest committed version whose data is complete.
Readers never see a half-written or unchecked version, a failed run leaves the
previous version current, and nothing is ever deleted or renamed (old versions
stay readable for audits and time travel).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.sources import fs


@dataclass(frozen=True)
class Staged:
    """A fully written, not yet published version of a table."""

    table: str
    version: str
    path: str
    rows: int


def new_version_name(spark: SparkSession, table: str) -> str:
    """A name that sorts after every committed version of ``table``, whatever the clock says."""
    committed = fs.list_names(spark, f"{table.rstrip('/')}/commits")
    last = max((int(n[1:16]) for n in committed if n.startswith("v")), default=0)
    return f"v{last + 1:015d}-{uuid.uuid4().hex[:8]}"


def version_path(table: str, version: str) -> str:
    return f"{table.rstrip('/')}/versions/{version}"


def stage(
    df: DataFrame,
    table: str,
    version: str | None = None,
    partition_by: list[str] | None = None,
) -> Staged:
    """Write ``df`` as a new version of ``table`` and count rows during the write.

    The count comes from an ``Observation`` on the same job, so the data is
    computed once. The version folder must not exist yet.
    """
    version = version or new_version_name(df.sparkSession, table)
    path = version_path(table, version)
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return Staged(table=table, version=version, path=path, rows=int(obs.get["rows"]))


def publish(spark: SparkSession, staged: Staged) -> None:
    """Make a staged version current by writing its commit marker."""
    marker = f"{staged.table.rstrip('/')}/commits/{staged.version}"
    if not fs.exists(spark, marker):
        fs.touch(spark, marker)


def is_complete(spark: SparkSession, table: str, version: str) -> bool:
    return fs.exists(spark, f"{version_path(table, version)}/_SUCCESS")


def current_version(spark: SparkSession, table: str) -> str | None:
    committed = fs.list_names(spark, f"{table.rstrip('/')}/commits")
    for version in reversed(committed):
        if is_complete(spark, table, version):
            return version
    return None


def read_version(
    spark: SparkSession, table: str, version: str, schema: T.StructType | None = None
) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version_path(table, version))


def read_current(
    spark: SparkSession, table: str, schema: T.StructType | None = None
) -> DataFrame | None:
    """The published version of ``table``, or None if nothing is published."""
    version = current_version(spark, table)
    return None if version is None else read_version(spark, table, version, schema)


def replace_table(
    df: DataFrame, table: str, partition_by: list[str] | None = None
) -> Staged:
    """Full replacement without a gate: stage, then publish at once."""
    staged = stage(df, table, partition_by=partition_by)
    publish(df.sparkSession, staged)
    return staged


def publish_view(
    spark: SparkSession, schema: str, name: str, data_path: str, location: str, columns: str = "*"
) -> str:
    """Create or replace ``schema.name`` as a view over ``columns`` of stored Parquet data.

    The schema is created if absent (at ``location``). The view names the
    stored files, never a session-local view, so it outlives this session's
    temporary state.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION '{location}'")
    spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT {columns} FROM parquet.`{data_path}`")
    return f"{schema}.{name}"
