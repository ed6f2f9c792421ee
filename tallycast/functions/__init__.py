"""Scalar expression builders that return Spark SQL strings for ``selectExpr``, ``where`` and ``F.expr``.

The jobs generate hundreds of expressions, one per column, level, lag or model term. A SQL string takes one
JVM call per expression, whereas the Column API takes about a dozen calls per operator.
"""
