"""Spark SQL expression builders.

Each builder takes and returns SQL strings for ``selectExpr``, ``where`` or ``F.expr``, so an
expression over dozens of columns is sent to the JVM in a single call and runs as generated code.
"""
