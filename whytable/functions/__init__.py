"""Builders for scalar Spark SQL expressions.

Every builder takes and returns SQL expression strings, ready for ``selectExpr``, ``where`` or
``F.expr``. A whole expression then reaches the JVM in one Py4J call, which matters in loops that
build a new plan for every pattern they add.
"""
