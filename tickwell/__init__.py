"""tickwell: price time-series jobs on Apache Spark.

Turns coin catalogs and raw price-history responses into typed tables, keeps a
warehouse table current with repeatable insert-only merges (batch or
Structured Streaming), and computes per-coin moving averages, daily closes,
crossover signals, price checks and data-quality reports.

Every operation is a DataFrame-to-DataFrame function on public Spark APIs, so
it composes with ``DataFrame.transform`` and lets Catalyst plan the work.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
