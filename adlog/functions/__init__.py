"""Scalar Spark SQL expression builders for the log format.

Each function takes a SQL expression string, usually a column name, and returns a SQL expression string, so calls
can be nested and used in ``selectExpr``, ``where``, ``F.expr`` and ``spark.sql``. The expressions use only
built-in functions, and their results do not depend on the session time zone or ANSI mode.
"""
