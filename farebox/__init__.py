"""farebox: taxi-trip data platform operators on Apache Spark.

The library takes raw trip files, zone lookups, paged API responses and nested
documents through ingestion, normalization, repeatable loading, dimensional
modelling and data-quality checks.  Every operator is a plain function over
``DataFrame`` / ``Column`` objects so that Catalyst sees one plan per job.

Package layout:

* ``farebox.functions``  - ``Column`` expressions (casts, hashes, code decoding, time).
* ``farebox.operators``  - schema-generic ``DataFrame`` operators (relational,
  aggregation, normalization, quality checks, inspection, graph, learning).
* ``farebox.sources``    - readers for CSV, Parquet, JSON, JDBC and paged listings.
* ``farebox.sinks``      - table writes, layouts, merges and verified writes.
* ``farebox.streaming``  - Structured Streaming ingestion jobs.
* ``farebox.plans``      - the trip models and end-to-end jobs built from the above.
"""

__version__ = "0.1.0"
