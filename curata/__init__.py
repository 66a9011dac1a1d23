"""curata: Spark jobs that turn raw e-commerce landings into trusted tables.

The package reads loosely typed Raw tables (orders, order lines, payments,
products, reviews, customers, geolocation and the inventory change log),
conforms them into typed Silver datasets, builds the Gold replenishment table
(which products need restocking first), and publishes results only after
distributed data-quality checks pass.

Layout:

- ``functions``  column expressions: strict text grammars for numbers, integers,
  decimals and timestamps, and small normalisers.
- ``sources``    declared Raw schemas, batch/stream readers, CSV seeds, JDBC
  extracts, and the versioned table store used for atomic publishing.
- ``operators``  reusable DataFrame operators: null-aware anti joins, gates,
  change-log folding, profiling aggregates, ranked top-k.
- ``plans``      the Silver, Gold, quality and analytics plans as pure
  ``DataFrame -> DataFrame`` functions.
- ``streaming``  Structured Streaming jobs that keep Silver and state tables
  current from continuous landings.
- ``jobs``       entry points taking ``(spark, raw_root)`` that read the Raw
  tables, run a plan, perform its writes and return the resulting DataFrame.
"""

__version__ = "0.1.0"
