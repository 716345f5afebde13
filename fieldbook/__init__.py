"""fieldbook: a Spark-native data dictionary for an open-data catalog.

The library turns landed catalog documents, an asset register, inventories,
attached data-dictionary workbooks and steward submissions into a master data
dictionary with one row per published field, and keeps it current: it merges
definitions from three competing sources under status rules, detects stale
fields, reports documentation progress per steward and department, and
publishes a public view.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
DataFrame API, so Catalyst prunes columns, pushes filters into the Parquet
scan and chooses join strategies; the jobs in :mod:`fieldbook.plans` wire the
operators to tables stored as Parquet under one root folder.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks"]
