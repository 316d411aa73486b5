"""Jobs: each takes ``(spark, data_dir)`` (plus optional parameters), reads the
source tables under ``data_dir`` and returns one DataFrame."""
