"""Shared pieces of the training-data operators: reading, writing and numbering.

Every operator names the columns it uses and ignores others, so a table may
carry extra columns under any name.
"""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import curata
from curata.session import new_run_folder

_ARROW = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<bigint>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage: lost executors cost a reread, and columns made by
    position or chance keep the values they were written with.
    """
    spark = df.sparkSession
    path = f"{new_run_folder(spark, label)}/data"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Put this package on the import path of the executors' Python, once per session."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        root = Path(curata.__file__).parent
        archive = Path(tempfile.mkdtemp(prefix="curata-")) / "curata.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for file in sorted(root.rglob("*.py")):
                out.write(file, file.relative_to(root.parent))
        context.addPyFile(str(archive))
        _shipped.add(context.applicationId)


def map_batches(df: DataFrame, run: Callable, schema: StructType | str) -> DataFrame:
    """``df.mapInArrow(run, schema)`` for functions of this package."""
    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def arrow_type(kind: str) -> pa.DataType:
    return _ARROW[kind]


def append_columns(df: DataFrame, inputs: list[str], outputs: str, make: Callable) -> DataFrame:
    """Add columns that plain Python computes from ``inputs``, batch by batch.

    ``make()`` runs once per task and returns a function from the input columns
    (lists) to the output columns (lists). ``outputs`` is a DDL schema; a column
    of ``df`` under an output's name is replaced.
    """
    added = StructType.fromDDL(outputs)
    kept = [f for f in df.schema if f.name.lower() not in {a.name.lower() for a in added}]
    names = [f.name for f in kept]
    kinds = [arrow_type(f.dataType.simpleString()) for f in added]
    all_names = names + added.names

    def run(batches):
        compute = make()
        for batch in batches:
            found = compute(*(batch.column(n).to_pylist() for n in inputs))
            columns = [batch.column(n) for n in names]
            columns += [
                c if isinstance(c, pa.Array) else pa.array(c, k) for c, k in zip(found, kinds, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(columns, all_names)

    return map_batches(df, run, StructType(kept + list(added)))


def rows_within(df: DataFrame, rows: int, megabytes: int = 64) -> int:
    """How many rows of a stored table, which has ``rows`` of them, take up so much space in its files."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return max(1, min(100_000, megabytes * 1_000_000 * rows // max(size, 1)))


def small(df: DataFrame, rows: int) -> DataFrame:
    """Let a join send ``df`` to all executors if it has at most a million rows."""
    return F.broadcast(df) if rows <= 1_000_000 else df


def number_within(
    df: DataFrame, key: str, order: list[str], into: str, sizes: dict, rows_per_task: int = 100_000
) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, in an order set by a hash.

    ``sizes`` has the number of rows of each key. A hash of ``order`` deals the rows of
    a key over as many parts as the largest key needs; each part is numbered on its own
    and starts where the earlier ones end, so no task holds a whole key. ``df`` must give
    the same rows when read twice.
    """
    parts = -(-max(sizes.values(), default=1) // rows_per_task)
    dealt = df.withColumn("_hash", F.xxhash64(*order)).withColumn("_part", F.pmod("_hash", F.lit(parts)))
    before = Window.partitionBy("_key").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(F.col(key).alias("_key"), F.col("_part").alias("_from"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_key", "_from", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    place = F.row_number().over(Window.partitionBy(key, "_part").orderBy("_hash", *order)) - 1
    found = dealt.withColumn("_place", place).join(
        small(starts, parts * len(sizes)), (F.col(key) == F.col("_key")) & (F.col("_part") == F.col("_from"))
    )
    return found.withColumn(into, F.col("_start") + F.col("_place")).drop(
        "_hash", "_part", "_key", "_from", "_start", "_place"
    )
