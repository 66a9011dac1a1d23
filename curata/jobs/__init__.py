"""Job entry points taking (spark, raw_root): read Raw, run a plan, store, return."""
