"""Spark SQL expression builders.

Each takes and returns SQL strings for ``selectExpr``, ``where`` or ``expressions.aliased_columns``.
They use only built-in functions, so evaluation stays in the JVM.
"""
