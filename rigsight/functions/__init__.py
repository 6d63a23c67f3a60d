"""Row-level expressions.

Each function takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where`` or ``F.expr``.
The tables have about twenty columns, and a SQL string costs one JVM call per column, whereas a
``Column`` tree costs one per node.
"""
