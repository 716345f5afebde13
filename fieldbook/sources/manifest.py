"""Load the CSV files named in a load manifest into their target tables.

A manifest row names a source file, a target table and an optional row key:
a blank key replaces the target, otherwise the file's rows are upserted by
the key (empty CSV cells leave the target's values alone).  The manifest is
a small control file, one row per load, so it is read on the driver; each
load is its own distributed job and leaves a receipt.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from fieldbook.operators.relational import apply_patch, one_per_key
from fieldbook.schemas import TABLES
from fieldbook.sinks.tables import write_table
from fieldbook.sources.tables import table_path

MANIFEST_SCHEMA = "name string, source_file string, target string, key string"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header line; quoted fields may hold commas, quotes and newlines."""
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


def read_manifest(spark: SparkSession, path: str) -> list[Row]:
    return read_csv(spark, path, T._parse_datatype_string(MANIFEST_SCHEMA)).collect()


def load_entry(spark: SparkSession, entry: Row, source_dir: str, current_root: str, out_root: str) -> Row:
    """Run one manifest entry and return its receipt."""
    schema = TABLES.get(entry.target)
    rows = read_csv(spark, os.path.join(source_dir, entry.source_file), schema)
    out = table_path(out_root, entry.target)
    key = (entry.key or "").strip()
    if not key:
        r = write_table(rows, out, name=entry.name)
        mode = "replace"
    else:
        existing = spark.read.schema(schema).parquet(table_path(current_root, entry.target)) if schema else \
            spark.read.parquet(table_path(current_root, entry.target))
        patch = one_per_key(rows, key, [c for c in rows.columns if c != key], blank_values=False)
        merged = apply_patch(existing, patch, key, insert=True)
        write_table(merged, out, name=entry.name)
        # An upsert lands a row for each patch row whose key is now in the table.
        landed = spark.read.parquet(out).select(key)
        r = Row(table_name=entry.name, path=out, source_rows=rows.count(),
                loaded_rows=rows.join(landed, key, "left_semi").count(), outcome="")
        mode = "upsert"
    return Row(name=entry.name, target=entry.target, mode=mode, source_rows=r.source_rows,
               loaded_rows=r.loaded_rows, path=r.path)


def load_manifest(spark: SparkSession, manifest_path: str, source_dir: str, current_root: str,
                  out_root: str) -> DataFrame:
    """Receipts of every manifest entry: name, target, mode, source rows, loaded rows, path."""
    receipts = [load_entry(spark, e, source_dir, current_root, out_root) for e in read_manifest(spark, manifest_path)]
    schema = "name string, target string, mode string, source_rows bigint, loaded_rows bigint, path string"
    return spark.createDataFrame([tuple(r) for r in receipts], schema)

