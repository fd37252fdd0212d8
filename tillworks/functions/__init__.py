"""Builders for scalar Spark SQL expressions.

Each function takes SQL expression strings and returns one, so calls can be nested and passed to
``selectExpr``, ``where`` and ``expr``. A complete expression is sent to the JVM in a single call,
and all of them are evaluated in Spark's generated code.
"""
