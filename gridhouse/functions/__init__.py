"""Scalar expression builders based on built-in Spark functions.

They take and return Spark SQL strings, so one definition works in ``selectExpr``, ``where`` and
catalog views, and a wide projection needs only a single JVM call. The expressions are also kept
short: the JVM does not JIT-compile methods larger than 8,000 bytes, and a single generated method
processes all columns of a row.
"""
