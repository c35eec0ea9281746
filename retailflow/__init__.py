"""retailflow: retail-chain analytics on Apache Spark.

Curation, sales and stock reports, data-quality checks and an alert relay for a
restaurant chain's operational extracts (menu, promotion codes, order headers,
order lines, stock readings, store contacts and targets), written as composable
DataFrame functions over Spark's built-in operators.

Layout:

* ``retailflow.schemas``    declared schemas and integrity rules of the source tables
* ``retailflow.functions``  column expressions shared by the operators
* ``retailflow.sources``    readers and writers (Parquet, CSV, JDBC, catalog)
* ``retailflow.operators``  DataFrame -> DataFrame transformations
* ``retailflow.streaming``  Structured Streaming jobs (outbox relay, merges, live state)
* ``retailflow.plans``      ready-to-run jobs taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
