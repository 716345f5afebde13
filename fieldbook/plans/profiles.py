"""Jobs that keep the field profiles beside the dictionary."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fieldbook.operators.profiles import profile_columns
from fieldbook.operators.relational import delete_keys
from fieldbook.schemas import PROFILED_TABLES
from fieldbook.sinks.tables import receipts_frame, write_table
from fieldbook.sources.tables import read_table


def profile_fields(spark: SparkSession, root: str) -> DataFrame:
    """A profile of every column of the published tables."""
    return profile_columns({name: read_table(spark, root, name) for name in PROFILED_TABLES})


def update_profiles(spark: SparkSession, root: str, profiles: str) -> DataFrame:
    """Upsert the profiles into the table at ``profiles`` by column; profiles of other columns stay.  Returns the receipt."""
    new = profile_fields(spark, root)
    try:
        old = spark.read.schema(new.schema).parquet(profiles)
        new = delete_keys(old, new, "columnid").unionByName(new)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return receipts_frame(spark, [write_table(new, profiles, name="field_profiles")])


# --- Reference SQL (DuckDB) -------------------------------------------------

def _column_sql(table: str, column: str, kind: str) -> str:
    c = f'"{column}"'
    value = f"CASE WHEN NOT isnan({c}) THEN {c} END" if kind == "double" else c
    number = "double" if kind in ("double", "bigint", "int") else None
    least, greatest = f"min({value})", f"max({value})"
    return f"""SELECT '{table}_{column}' AS columnid, count(*) AS row_count, count(*) - count({value}) AS null_count,
  {f"count(*) FILTER (WHERE regexp_full_match({c}, '[ \\t\\r\\n]*'))" if kind == "string" else "0"} AS blank_count,
  count(DISTINCT {value}) AS distinct_count,
  coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM {table} WHERE {value} IS NOT NULL GROUP BY {value})), 0) AS top_count,
  CAST({least if number else "NULL"} AS DOUBLE) AS min_number, CAST({greatest if number else "NULL"} AS DOUBLE) AS max_number,
  CAST({least if kind == "timestamp" else "NULL"} AS TIMESTAMP) AS first_time,
  CAST({greatest if kind == "timestamp" else "NULL"} AS TIMESTAMP) AS last_time FROM {table}"""


PROFILE_FIELDS_SQL = " UNION ALL ".join(
    _column_sql(table, f.name, f.dataType.simpleString()) for table, schema in PROFILED_TABLES.items() for f in schema
)
