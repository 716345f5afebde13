"""Profile the columns of tables: sizes, missing and blank values, distinct values and ranges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CELL = "struct<columnid: string, value: string, number: double, time: timestamp, blank: boolean, rows: bigint>"


def _cell(table: str, field: T.StructField) -> Column:
    """One value as text that equal values share, with its number or time if it has one."""
    value, number, time, blank = F.col(f"`{field.name}`"), F.lit(None), F.lit(None), F.lit(False)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        value = F.when(~F.isnan(value), value + F.lit(0.0))  # -0.0 becomes 0.0
    if isinstance(field.dataType, T.NumericType):
        number = value
    elif isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        time = value
    elif isinstance(field.dataType, T.StringType):
        blank = value.rlike(r"^[ \t\r\n]*$")
    text = value.cast("string") if isinstance(field.dataType, T.AtomicType) else F.when(value.isNotNull(), F.to_json(F.struct(value)))
    return F.struct(F.lit(f"{table}_{field.name}"), text, number.cast("double"), time.cast("timestamp"), blank, F.lit(1)).cast(_CELL)


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of the named tables, also of those without rows.

    Every cell becomes a row of its column and value.  Values are counted first and columns summed up after
    that, each as a partial aggregate, so the counts are exact and neither a column nor a frequent value
    gathers in one task.  NaN counts as null.  Text counts as written; blank is text of spaces, tabs and line
    breaks only.  Columns that are no plain values are compared by their JSON.
    """
    spark = next(iter(tables.values())).sparkSession
    cells = [df.select(F.inline(F.array(*(_cell(name, f) for f in df.schema)))) for name, df in tables.items()]
    # A row that counts as none keeps columns of empty tables in.
    names = [(f"{name}_{f.name}",) for name, df in tables.items() for f in df.schema]
    cells.append(spark.createDataFrame(names, "columnid string").select(F.inline(F.array(
        F.struct("columnid", F.lit(None), F.lit(None), F.lit(None), F.lit(None), F.lit(0)).cast(_CELL)))))
    values = reduce(DataFrame.unionByName, cells).groupBy("columnid", "value").agg(
        F.sum("rows").alias("rows"), *(F.max(c).alias(c) for c in ("number", "time", "blank")))
    held = F.when(F.col("value").isNotNull(), F.col("rows"))
    count = lambda when: F.coalesce(F.sum(F.when(when, F.col("rows"))), F.lit(0))
    return values.groupBy("columnid").agg(
        F.sum("rows").alias("row_count"), count(F.col("value").isNull()).alias("null_count"), count(F.col("blank")).alias("blank_count"),
        F.count("value").alias("distinct_count"), F.coalesce(F.max(held), F.lit(0)).alias("top_count"),
        F.min("number").alias("min_number"), F.max("number").alias("max_number"), F.min("time").alias("first_time"), F.max("time").alias("last_time"))
