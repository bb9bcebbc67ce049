"""Job entry points, each a function that takes ``(spark, data_dir)`` and returns its result.

``data_dir`` is read-only and contains some of the four order tables described in ``dataset``. Jobs that
write tables create a new lake in the shared directory and return the results read back from it.

The ``*_SQL`` constant after a function is the equivalent DuckDB query, over views named after the
tables. The tests compare the two results.
"""
