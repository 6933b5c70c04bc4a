"""playpulse: product analytics for mobile game telemetry, written as Spark DataFrame jobs.

The package reads a nested, daily-sharded event export (one row per app event, with
parameter bags and device/geo/app structs), lands it incrementally, enriches every
event (typed parameters, UTC and local time, sessions, game progress, spend
categories, display labels) and rolls it up into session, user, question, ad,
stability and daily tables, KPIs and report datasets.

Layout:

* ``playpulse.functions``  column expressions (parameter extraction, rounding, vocabulary, codes)
* ``playpulse.sources``    reading, landing and exporting event data
* ``playpulse.operators``  DataFrame -> DataFrame building blocks (enrichment and marts)
* ``playpulse.plans``      ready-made queries: ``fn(spark, base_dir) -> DataFrame``
* ``playpulse.streaming``  Structured Streaming ingestion and live daily activity
"""

__version__ = "0.1.0"
