"""Retail analytics and product recommendation on Spark.

The package turns an online shop's sales report, product catalogue export,
newsletter subscriber list and store till lines into cleaned tables,
recommendations (time-decayed popularity, tag-profile cosine similarity and
implicit-feedback matrix factorisation) and hold-out evaluations.

Layout:

* ``sources``   -- table readers with schema checks, CSV ingest, table sinks.
* ``functions`` -- column expressions (text rules, SKU parsing, ids, metrics).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- jobs of ``(spark, data_dir)`` that read the tables and
  return one result each; some also write tables.
* ``streaming`` -- Structured Streaming versions of ingest and popularity.
"""

__version__ = "0.1.0"
