"""Gold jobs: the replenishment table, its gates, variants and history."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions import utc_date
from curata.jobs.common import RawTables, run_concurrently, run_folder
from curata.operators import changes as change_ops
from curata.operators import gates
from curata.plans import gold, silver
from curata.session import shared_root
from curata.sources import fs
from curata.sources import tables as store
from curata.sources.raw import raw_path

log = logging.getLogger(__name__)

# Gold row volume the daily run expects before it publishes.
DEFAULT_MIN_ROWS = 28000


def gold_inputs(raw: RawTables) -> tuple[DataFrame, DataFrame]:
    """The two Silver inputs of the Gold job: clean products and sales lines."""
    return (
        silver.clean_products(raw.products),
        silver.sales_lines(silver.clean_order_items(raw.items)),
    )


def build_replenishment(
    products: DataFrame, lines: DataFrame, as_of: dt.datetime, keep: tuple[str, ...] = ()
) -> DataFrame:
    return gold.replenishment(
        gold.eligible_inventory(products, keep), gold.sales_per_product(lines), as_of, keep=keep
    )


def run_eligible_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Products with a known id and a positive weight."""
    products, _ = gold_inputs(RawTables(spark, root))
    return gold.eligible_inventory(products)


def run_sales_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines per product, the demand side of replenishment."""
    _, lines = gold_inputs(RawTables(spark, root))
    return gold.sales_per_product(lines)


def publish_replenishment(
    spark: SparkSession, products: DataFrame, lines: DataFrame, gold_table: str, as_of=None
) -> store.Staged:
    """Build Gold with one ``as_of`` and publish it as a full replacement.

    The rows written are counted during the write itself (no extra action).
    """
    instant = gold.as_of_instant(as_of)
    staged = store.replace_table(build_replenishment(products, lines, instant), gold_table)
    log.info("replenishment: %d rows written to %s", staged.rows, staged.path)
    return staged


def run_replenishment(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Build Gold with one run instant, publish it as a full replacement, read it back."""
    products, lines = gold_inputs(RawTables(spark, root))
    table = f"{run_folder(spark, 'gold')}/replenishment"
    staged = publish_replenishment(spark, products, lines, table, as_of)
    return store.read_version(spark, table, staged.version)


def run_silver_input_gate(spark: SparkSession, root: str) -> DataFrame:
    """Whether each Gold input holds at least one row."""
    products, lines = gold_inputs(RawTables(spark, root))
    return gates.non_empty_report({"clean_products": products, "sales_lines": lines})


def run_gold_volume_gate(
    spark: SparkSession, root: str, as_of=None, day: dt.date | None = None,
    more_than: int = DEFAULT_MIN_ROWS,
) -> DataFrame:
    instant = gold.as_of_instant(as_of)
    products, lines = gold_inputs(RawTables(spark, root))
    rows = build_replenishment(products, lines, instant)
    return gates.volume_report(rows, "processing_timestamp", day or instant.date(), more_than)


def daily_run(
    spark: SparkSession,
    products: DataFrame,
    lines: DataFrame,
    gold_table: str,
    as_of=None,
    min_rows: int = DEFAULT_MIN_ROWS,
    tiers=gold.REORDER_TIERS,
    default: str = gold.REORDER_DEFAULT,
    view: str | None = None,
) -> DataFrame:
    """The daily Gold run as one gated job; returns one row per check.

    1. Gate: both Silver inputs hold rows (one job counts both).
    2. Build Gold with a single ``as_of`` and stage it as a new version, counting
       the rows stamped with the run's UTC day while writing.
    3. Gate: that count exceeds ``min_rows`` (checked on the staged rows, not on
       the live table).
    4. Publish the staged version atomically only when every check passed; on
       any failure the previous Gold version stays current. A rerun of the same
       day publishes a new version that replaces it. ``view``, a name such as
       ``gold.replenishment``, then shows the published rows to consumers.
    """
    instant = gold.as_of_instant(as_of)
    counts = gates.row_counts({"products_not_empty": products, "sales_not_empty": lines})
    checks = [(name, n, n > 0) for name, n in counts.items()]
    observed = 0
    if all(ok for _, _, ok in checks):
        rows = gold.replenishment(
            gold.eligible_inventory(products), gold.sales_per_product(lines), instant, tiers, default
        )
        day = instant.date()
        stamped = utc_date("processing_timestamp") == F.lit(day)
        staged, observed = gates.stage_with_count(rows, gold_table, stamped)
        checks.append(("gold_volume", observed, observed > min_rows))
        if all(ok for _, _, ok in checks):
            store.publish(spark, staged)
            if view:
                schema, name = view.split(".")
                store.publish_view(spark, schema, name, staged.path, f"{shared_root(spark)}/{schema}.db")
    else:
        checks.append(("gold_volume", 0, False))
    return spark.createDataFrame(checks, "check_name string, observed bigint, passed boolean")


def run_replenishment_daily_run(
    spark: SparkSession, root: str, as_of=None, min_rows: int = DEFAULT_MIN_ROWS
) -> DataFrame:
    products, lines = gold_inputs(RawTables(spark, root))
    table = f"{run_folder(spark, 'gold')}/replenishment"
    return daily_run(spark, products, lines, table, as_of, min_rows)


def run_replenishment_current_inventory(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Gold against the live product state folded from the change log."""
    raw = RawTables(spark, root)
    _, lines = gold_inputs(raw)
    current = change_ops.live_rows(change_ops.fold_changes(change_ops.change_rows(raw.changes)))
    return gold.replenishment(
        gold.current_inventory(current), gold.sales_per_product(lines), gold.as_of_instant(as_of)
    )


def run_replenishment_by_category(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Gold products and sales per English category and reorder status."""
    raw = RawTables(spark, root)
    products, lines = gold_inputs(raw)
    rows = build_replenishment(
        products, lines, gold.as_of_instant(as_of), keep=("product_category_name",)
    )
    return gold.replenishment_by_category(rows, raw.categories)


# Default purchase window of the windowed replenishment entry point.
DEFAULT_WINDOW = ("2024-01-01T00:00:00Z", "2025-01-01T00:00:00Z")


def run_replenishment_window(
    spark: SparkSession, root: str, start=None, end=None, as_of=None
) -> DataFrame:
    raw = RawTables(spark, root)
    products, lines = gold_inputs(raw)
    window_orders = gold.orders_in_window(
        silver.clean_orders(raw.orders),
        gold.as_of_instant(start or DEFAULT_WINDOW[0]),
        gold.as_of_instant(end or DEFAULT_WINDOW[1]),
    )
    return build_replenishment(
        products, gold.lines_in_window(lines, window_orders), gold.as_of_instant(as_of)
    )


def run_most_urgent_products(spark: SparkSession, root: str, k: int = 20, as_of=None) -> DataFrame:
    """The k products with the highest sales velocity, ranked."""
    products, lines = gold_inputs(RawTables(spark, root))
    return gold.most_urgent_products(build_replenishment(products, lines, gold.as_of_instant(as_of)), k)


# --- dated history -------------------------------------------------------------------------

HISTORY_COLUMNS = ["run_date", *gold.GOLD_COLUMNS]
GOLD_SCHEMA = (
    "product_id string, weight_g double, total_sales bigint, "
    "sales_velocity double, reorder_status string, processing_timestamp timestamp"
)


def _date_folder(history: str, day: dt.date) -> str:
    return f"{history.rstrip('/')}/run_date={day.isoformat()}"


def append_history(spark: SparkSession, rows: DataFrame, history: str, as_of: dt.datetime) -> store.Staged:
    """Add one run's Gold rows to the dated history, replacing that date only.

    The history is split into one versioned table per ``run_date``; a run stages
    a new version of its own date and publishes it, so earlier runs of the same
    date stop being current and other dates are never touched. A failed run
    publishes nothing.
    """
    day = as_of.date()
    dated = rows.select(F.lit(day).alias("run_date"), *gold.GOLD_COLUMNS)
    staged = store.stage(dated, _date_folder(history, day))
    store.publish(spark, staged)
    return staged


def read_history(
    spark: SparkSession, history: str, since: dt.date | None = None, until: dt.date | None = None
) -> DataFrame:
    """Current version of each date of the history (within [since, until]), in one scan.

    Dates outside the range are skipped by folder name, before any listing of
    their versions.
    """
    paths = []
    for name in fs.list_names(spark, history, dirs_only=True):
        if not name.startswith("run_date="):
            continue
        day = dt.date.fromisoformat(name[len("run_date="):])
        if (since and day < since) or (until and day > until):
            continue
        table = f"{history.rstrip('/')}/{name}"
        version = store.current_version(spark, table)
        if version is not None:
            paths.append(store.version_path(table, version))
    schema = f"run_date date, {GOLD_SCHEMA}"
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths).select(*HISTORY_COLUMNS)


# Run instants of the history entry point: two days, the second one run twice.
DEFAULT_HISTORY_RUNS = (
    "2025-01-01T06:00:00Z",
    "2025-01-02T06:00:00Z",
    "2025-01-02T09:30:00Z",
)


def run_gold_history_append(
    spark: SparkSession, root: str, runs: Sequence = DEFAULT_HISTORY_RUNS
) -> DataFrame:
    products, lines = gold_inputs(RawTables(spark, root))
    history = f"{run_folder(spark, 'gold_history')}/replenishment_history"
    for as_of in runs:
        instant = gold.as_of_instant(as_of)
        append_history(spark, build_replenishment(products, lines, instant), history, instant)
    return read_history(spark, history)


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """The first days of the months from ``first`` to ``last``."""
    months = range(12 * first.year + first.month - 1, 12 * last.year + last.month)
    return [dt.date(m // 12, m % 12 + 1, 1) for m in months]


def run_reorder_status_changes(
    spark: SparkSession, root: str, run_dates: Sequence[dt.date] = month_starts(dt.date(2022, 2, 1), dt.date(2025, 1, 1))
) -> DataFrame:
    """Store the Gold history of past dates, then show where products moved between tiers.

    Each date's Gold uses the products and the sales known at 06:00 UTC that day. All dates
    are built in one pass over the sales lines and the change log.
    """
    raw = RawTables(spark, root)
    _, lines = gold_inputs(raw)
    folder = run_folder(spark, "status_changes")
    runs = {day: gold.as_of_instant(f"{day.isoformat()}T06:00:00Z") for day in sorted(run_dates)}
    counted = gold.sales_by_first_run(lines, silver.clean_orders(raw.orders), list(runs.values()))
    # Stored, as the next step reads these few rows more than once.
    sales = store.replace_table(counted, f"{folder}/sales")
    counted = store.read_version(spark, sales.table, sales.version, counted.schema)
    rows = gold.replenishment_of_runs(raw.changes, counted, list(runs.values()))
    built = store.replace_table(rows.withColumn("run_date", utc_date("processing_timestamp")), f"{folder}/built", ["run_date"])
    stored = store.read_version(spark, built.table, built.version, f"{GOLD_SCHEMA}, run_date date")

    def add(day: dt.date, instant: dt.datetime) -> store.Staged:
        return append_history(spark, stored.where(F.col("run_date") == F.lit(day)), f"{folder}/history", instant)

    run_concurrently({day: (lambda day=day, instant=instant: add(day, instant)) for day, instant in runs.items()})
    return gold.reorder_status_changes(read_history(spark, f"{folder}/history"), list(runs))


# Runs of the entry point by name: instant and least number of rows. The second must fail.
DEFAULT_CATALOG_RUNS = (("2025-01-01T06:00:00Z", 0), ("2025-01-02T06:00:00Z", 10**12))


def daily_runs_by_name(
    spark: SparkSession, products: str, items: str, view: str, gold_table: str, runs: Sequence[tuple[str, int]]
) -> DataFrame:
    """Run the daily job on named tables; returns what ``view`` shows after the last run."""
    raw = RawTables(spark, names={"raw_products": products, "raw_order_items": items})
    for as_of, min_rows in runs:
        daily_run(spark, *gold_inputs(raw), gold_table, as_of, min_rows, view=view)
    if not spark.catalog.tableExists(view):
        return spark.createDataFrame([], GOLD_SCHEMA)
    return spark.read.table(view)


def run_gold_catalog_run(spark: SparkSession, root: str, runs: Sequence[tuple[str, int]] = DEFAULT_CATALOG_RUNS) -> DataFrame:
    """Name the landed tables in a schema of this run, build Gold from the names and query its name."""
    folder = run_folder(spark, "gold_catalog")
    schema = f"gold_{folder[-8:]}"
    products, items = (
        store.publish_view(spark, schema, table, raw_path(root, table), f"{shared_root(spark)}/{schema}.db")
        for table in ("raw_products", "raw_order_items")
    )
    return daily_runs_by_name(spark, products, items, f"{schema}.replenishment", f"{folder}/replenishment", runs)


def main(argv: list[str] | None = None) -> int:
    """Command line of the daily run; exit status 1 when any check fails.

    ``python -m curata.jobs.gold RAW_ROOT GOLD_TABLE [--as-of ISO] [--min-rows N]
    [--view SCHEMA.NAME]``
    """
    parser = argparse.ArgumentParser(prog="curata.jobs.gold", description=main.__doc__)
    parser.add_argument("raw_root")
    parser.add_argument("gold_table")
    parser.add_argument("--as-of", default=None, help="run instant, ISO 8601 (default: now, UTC)")
    parser.add_argument("--min-rows", type=int, default=DEFAULT_MIN_ROWS)
    parser.add_argument("--view", default=None, help="name under which consumers query the published rows")
    args = parser.parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("replenishment-daily-run").getOrCreate()
    products, lines = gold_inputs(RawTables(spark, args.raw_root))
    checks = daily_run(spark, products, lines, args.gold_table, args.as_of, args.min_rows, view=args.view).collect()
    for check in checks:
        print(f"{check['check_name']}: observed {check['observed']}, passed {check['passed']}")
    return 0 if all(c["passed"] for c in checks) else 1


if __name__ == "__main__":
    raise SystemExit(main())
