"""Spark jobs, with one package per domain.

Each package has DataFrame transformation modules, and up to three modules that wire them to data:

``queries``
    Entry points of the form ``(spark, data_dir)`` that read a directory of Parquet tables. Those
    that write output also take a ``warehouse``, defaulting to a new one in the shared directory.
``feeds``
    Entry points of the form ``(warehouse, ...)`` that ingest files as delivered. Streaming jobs
    either process the available data and stop, or keep running at the trigger interval ``every``.
``expected_sql``
    Reference queries in plain DuckDB SQL that produce the expected results for tests.
"""
