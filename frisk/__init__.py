"""frisk: checkout-fraud analytics on Spark.

Point-in-time features over transaction tables (running and look-back windows, as-of joins), fraud rules and
decisions, model training and scoring with ``pyspark.ml``, data-quality audits, and Structured Streaming jobs.

Package layout:

* ``frisk.sources``   -- reading the source tables (Parquet, CSV with declared schemas, JSON documents),
  export-file repair, the blocked-email list
* ``frisk.functions`` -- reusable Column expressions (flags, labels, cleaning, UTC parsing)
* ``frisk.operators`` -- generic distributed operators: two-level running totals and event counts, bucketed
  look-back windows, as-of joins, global row numbers and cumulative sums, exact quantiles, ranking metrics
* ``frisk.plans``     -- the jobs: ``features``, ``geo``, ``store`` (write all tables), ``training``, ``rules``,
  ``browse``, ``audits``, ``evaluation``, ``model``, ``invariants``, ``serving``
* ``frisk.streaming`` -- streaming ingest, running statistics, snapshot, velocity, daily volume and decisions
"""

__version__ = "0.1.0"
