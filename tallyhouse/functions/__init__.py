"""Spark SQL expression builders.

Each builder takes SQL expression strings and returns one. The results are composable, need no
session, run in the JVM, and work in ``selectExpr``, ``F.expr``, ``spark.sql`` and feature
definitions.
"""
