"""Jobs: each reads the tables under a root folder and returns the DataFrame it computes.

Every job takes ``(spark, root)`` plus keyword parameters with defaults.
Jobs whose result can be stated in SQL carry that SQL beside them as a
``*_SQL`` constant, written for DuckDB over the same tables; the tests run
both and compare.
"""
