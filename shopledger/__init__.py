"""shopledger: order economics and data quality for a multi-channel online shop, on Spark.

Four raw feeds (orders, tax lines, fulfillment costs, refunds) are staged, joined into
per-order revenue, and aggregated into a daily revenue mart and a monthly tax filing
mart. Reusable constraint checks, audits and an operational monitor grade those tables.

Every transformation is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst prunes columns, pushes filters into the scans and picks join
strategies. Money is exact ``decimal(18,2)``.

Layout:

- ``functions``  column helpers: money casts, exact rounded ratios, ids.
- ``sources``    feed schemas, readers, atomic table writers, reports.
- ``operators``  staging, revenue, marts, analytics, constraints, audits, monitor, rules.
- ``plans``      multi-step jobs: builds, data tests, incremental and partial rebuilds.
- ``streaming``  Structured Streaming versions of the marts and order state.
- ``jobs``       one function per named job, taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
