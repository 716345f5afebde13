"""Write tables and keep a receipt of each load.

A load counts the rows it writes with an observed metric during the write
itself, then counts what landed from the written files' metadata, so a
receipt costs no second pass over the data.  A table is first written whole to
a new folder, which then takes the place of the old one, so that a write that
fails leaves the old table as it was.  The old table stays beside the new one,
as ``{path}.before-...``, until its owner deletes it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.columns import ascii_only


class EmptyResultError(RuntimeError):
    """Raised instead of replacing a table with nothing."""


def put_in_place(spark: SparkSession, new: str, path: str) -> None:
    """Let the folder ``new`` become ``path``; what was there is kept as ``{path}.before-...``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = folder(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    moves = [(new, path)]
    if files.exists(folder(path)):
        moves.insert(0, (path, f"{path}.before-{uuid.uuid4().hex[:12]}"))
    for source, target in moves:
        if not files.rename(folder(source), folder(target)):
            raise OSError(f"cannot move {source} to {target}")


def write_table(df: DataFrame, path: str, name: str | None = None, refuse_empty: bool = False,
                partition_by: list[str] | None = None, with_table: bool = False):
    """Replace the Parquet table at ``path`` with ``df`` and return a receipt.

    With ``refuse_empty`` the call fails and leaves the old table if there are
    no rows.  With ``with_table`` the written table is returned too, read back
    once, as ``(receipt, DataFrame)``.
    """
    spark = df.sparkSession
    obs = Observation(f"load-{name or os.path.basename(path.rstrip('/'))}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    new = f"{path.rstrip('/')}.new-{uuid.uuid4().hex[:12]}"
    writer.parquet(new)
    source_rows = int(obs.get["rows"])
    if refuse_empty and not source_rows:
        raise EmptyResultError(f"refusing to replace {name or path} with an empty result")
    put_in_place(spark, new, path.rstrip("/"))
    landed = spark.read.parquet(path)
    loaded_rows = landed.count()
    receipt = Row(table_name=name or path, path=path, source_rows=source_rows, loaded_rows=loaded_rows,
                  outcome="SUCCESS" if source_rows == loaded_rows else "FAILED")
    return (receipt, landed) if with_table else receipt


def receipts_frame(spark: SparkSession, receipts: list[Row]) -> DataFrame:
    """Receipts as a DataFrame (one row per load; the list is as long as the job has loads)."""
    schema = "table_name string, path string, source_rows bigint, loaded_rows bigint, outcome string"
    return spark.createDataFrame([tuple(r) for r in receipts], schema)


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None, ascii: bool = False) -> None:
    """CSV with a header line; quotes, newlines, edge spaces and Unicode are kept unless ``ascii`` drops non-ASCII text."""
    cols = columns or df.columns
    out = df.select(*[ascii_only(F.col(c).cast("string")).alias(c) if ascii else F.col(c) for c in cols])
    # Spark's CSV writer trims cell edges unless told not to; values are kept exactly.
    (out.write.mode("overwrite").option("header", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_json(df: DataFrame, path: str) -> None:
    """JSON lines; null fields are left out, which keeps patches sparse."""
    df.write.mode("overwrite").option("ignoreNullFields", True).json(path)
