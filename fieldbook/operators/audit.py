"""Load receipts, their judgement and the run summary.

A receipt states how many rows a load read from its source and how many
reached the target.  A load passes when the counts agree or differ by at most
5% of the source rows; no load is forced to pass.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.functions.columns import ascii_only

TOLERANCE = 0.05


def _has_map(dt: T.DataType) -> bool:
    if isinstance(dt, T.MapType):
        return True
    if isinstance(dt, T.ArrayType):
        return _has_map(dt.elementType)
    if isinstance(dt, T.StructType):
        return any(_has_map(f.dataType) for f in dt.fields)
    return False


def _groupable(df: DataFrame) -> list:
    """Columns ready for grouping; columns holding maps are compared by their JSON text."""
    return [F.to_json(F.col(f.name)).alias(f.name) if _has_map(f.dataType) else F.col(f.name) for f in df.schema.fields]


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.select(*_groupable(df)).distinct()


def receipt(name: str, source: DataFrame, loaded: DataFrame) -> DataFrame:
    """One receipt row: table name, source rows and loaded rows, counted in one pass over both."""
    tagged = source.select(F.lit(1).alias("_s"), F.lit(0).alias("_l")).unionByName(
        loaded.select(F.lit(0).alias("_s"), F.lit(1).alias("_l"))
    )
    return tagged.agg(
        F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("source_rows"),
        F.coalesce(F.sum("_l"), F.lit(0)).cast("long").alias("loaded_rows"),
    ).select(F.lit(name).alias("table_name"), "source_rows", "loaded_rows")


def dedup_receipt(name: str, df: DataFrame) -> DataFrame:
    """A receipt for loading ``df`` as its distinct rows: one grouping gives both counts."""
    per_row = df.select(*_groupable(df)).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("source_rows"),
        F.count(F.lit(1)).cast("long").alias("loaded_rows"),
    ).select(F.lit(name).alias("table_name"), "source_rows", "loaded_rows")


def dedup_receipts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Receipts that treat each table as a load of its distinct rows."""
    out = None
    for name, df in tables.items():
        r = dedup_receipt(name, df)
        out = r if out is None else out.unionByName(r)
    return out


def audit_loads(receipts: DataFrame) -> DataFrame:
    """Judge each receipt."""
    src, got = F.col("source_rows"), F.col("loaded_rows")
    ok = (got == src) | (F.abs(got - src) <= src * F.lit(TOLERANCE))
    return receipts.select(
        "table_name", "source_rows", "loaded_rows",
        F.when(src != 0, got.cast("double") / src.cast("double")).alias("ratio"),
        ok.alias("success"),
    )


def run_summary(audits: DataFrame) -> DataFrame:
    """One status line per load plus an overall line 'ALL'."""
    line = F.concat(
        F.col("table_name"), F.lit(": "), F.col("loaded_rows").cast("string"), F.lit(" of "),
        F.col("source_rows").cast("string"), F.lit(" rows loaded, "),
        F.when(F.col("success"), F.lit("SUCCESS")).otherwise(F.lit("FAILED")),
    )
    per = audits.select("table_name", ascii_only(line).alias("line"))
    overall = audits.agg(F.bool_and("success").alias("_ok")).select(
        F.lit("ALL").alias("table_name"),
        F.when(F.coalesce(F.col("_ok"), F.lit(True)), F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("line"),
    )
    return per.unionByName(overall)
