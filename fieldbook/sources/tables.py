"""Read the catalog's tables from one root folder of Parquet files.

Each table ``name`` lives at ``{root}/{name}.parquet`` and is read with its
declared schema, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldbook.schemas import PROFILED_TABLES, TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table under ``root`` with its declared schema."""
    schema = TABLES.get(name) or PROFILED_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables under one root: ``Tables(spark, root).asset_fields``.

    Each table is resolved once per instance (one file listing), then the
    same DataFrame is handed out; a job takes a fresh instance per run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]
