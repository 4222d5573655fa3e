"""Column expressions, plus pixel operations in ``raster`` that have no Spark equivalent.

Every column operation is a call into the JVM. Columns are immutable and session-independent, so
large expressions shared by many jobs are built once and memoized with ``@cache``.
"""
