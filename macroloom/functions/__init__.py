"""Column expression builders that take and return Spark SQL strings.

These expressions are applied to dozens of columns at a time. SQL strings reach the JVM in a single ``selectExpr`` call,
whereas a ``Column`` tree needs several calls per node. Wrap one in ``pyspark.sql.functions.expr`` to get a ``Column``.
All expressions use only built-in functions, and none raises on invalid data in ANSI mode.
"""
