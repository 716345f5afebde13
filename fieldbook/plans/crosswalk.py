"""Jobs for an agency crosswalk.

The stand-in agency data comes from the catalog itself: the field list is the
agency department's harvested fields (dataset as class, API name as source
attribute, display name as destination) and the attribute definitions are
the rows of its attached data dictionaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.columns import match_key
from fieldbook.operators import crosswalk as X
from fieldbook.operators.intake import attached_dictionary_rows
from fieldbook.sources.tables import Tables

DEFAULT_AGENCY = "Transportation"


def agency_field_list(asset_fields: DataFrame, agency: str) -> DataFrame:
    return asset_fields.where(match_key("department") == F.lit(agency.lower())).select(
        F.col("systemid").alias("class"),
        F.col("field_api_name").alias("source_attribute"),
        F.col("field_name").alias("destination_attribute"),
        F.col("field_description").alias("list_definition"),
    )


def agency_definitions(sheet_rows: DataFrame) -> DataFrame:
    return attached_dictionary_rows(sheet_rows).select(
        F.col("datasetid").alias("class"), F.col("field_name").alias("attribute"), "definition"
    )


def crosswalk_definitions(spark: SparkSession, root: str, agency: str = DEFAULT_AGENCY) -> DataFrame:
    t = Tables(spark, root)
    return X.crosswalk(agency_field_list(t.asset_fields, agency), agency_definitions(t.sheet_rows))


def crosswalk_coverage(spark: SparkSession, root: str, agency: str = DEFAULT_AGENCY) -> DataFrame:
    return X.coverage(crosswalk_definitions(spark, root, agency))


def crosswalk_to_master(spark: SparkSession, root: str, agency: str = DEFAULT_AGENCY) -> DataFrame:
    return X.link_to_master(crosswalk_definitions(spark, root, agency), Tables(spark, root).master_dictionary)


def crosswalk_submission(spark: SparkSession, root: str, agency: str = DEFAULT_AGENCY) -> DataFrame:
    return X.submission(crosswalk_definitions(spark, root, agency), Tables(spark, root).master_dictionary)


def reconcile_field_list(spark: SparkSession, root: str) -> DataFrame:
    """An agency's field list against the published fields of the datasets its layers became, in both directions."""
    t = Tables(spark, root)
    return X.reconcile_field_list(t.agency_field_list, t.agency_layers, t.master_dictionary)


# --- Reference SQL (DuckDB) -------------------------------------------------

_XWALK_SQL = """
fl AS (
  SELECT systemid AS class, field_api_name AS source_attribute, field_name AS destination_attribute,
    field_description AS list_definition
  FROM asset_fields WHERE lower(regexp_replace(department, '^\\s+|\\s+$', '', 'g')) = 'transportation'
    AND destination_attribute IS DISTINCT FROM 'Do Not Publish'
), hdr AS (
  SELECT path, sheet, len(cells) AS width,
    list_position(list_transform(cells, lambda x: trim(x)), 'Field Name') AS npos,
    list_position(list_transform(cells, lambda x: trim(x)), 'Definition') AS dpos
  FROM sheet_rows WHERE starts_with(path, 'attachments/') AND sheet = 'DataDictionary' AND row_index = 4
), tbl AS (SELECT * FROM hdr WHERE width > 3 AND npos IS NOT NULL AND dpos IS NOT NULL),
defs AS (
  SELECT lower(regexp_replace(split_part(s.path, '/', 2), '^\\s+|\\s+$', '', 'g')) AS ck,
    lower(regexp_replace(s.cells[t.npos], '^\\s+|\\s+$', '', 'g')) AS ak, s.cells[t.dpos] AS definition
  FROM sheet_rows s JOIN tbl t ON s.path = t.path AND s.sheet = t.sheet WHERE s.row_index > 4
), dk AS (SELECT ck, ak, max(definition) AS d FROM defs WHERE ck IS NOT NULL AND ak IS NOT NULL GROUP BY ALL),
xw AS (
  SELECT fl.*, dk.d AS attribute_definition, dk.ck IS NOT NULL AS attribute_matched
  FROM fl LEFT JOIN dk ON dk.ck = lower(regexp_replace(fl.class, '^\\s+|\\s+$', '', 'g'))
    AND dk.ak = lower(regexp_replace(fl.source_attribute, '^\\s+|\\s+$', '', 'g'))
), xd AS (
  SELECT *, attribute_matched OR NOT regexp_matches(coalesce(list_definition, ''), '^\\s*$') AS is_defined,
    NOT attribute_matched OR regexp_matches(coalesce(list_definition, ''), '^\\s*$') AS is_undefined,
    lower(regexp_replace(destination_attribute, '^\\s+|\\s+$', '', 'g')) AS fk
  FROM xw
), mk AS (
  SELECT columnid, datasetid, lower(regexp_replace(field_name, '^\\s+|\\s+$', '', 'g')) AS fk FROM master_dictionary
)"""

CROSSWALK_DEFINITIONS_SQL = f"WITH {_XWALK_SQL} SELECT * FROM xw"

CROSSWALK_COVERAGE_SQL = f"""WITH {_XWALK_SQL}
SELECT class, count(*) AS all_fields, count(*) FILTER (WHERE is_defined) AS defined_fields,
  count(*) FILTER (WHERE is_undefined) AS undefined_fields FROM xd GROUP BY 1
UNION ALL
SELECT 'ALL', count(*), count(*) FILTER (WHERE is_defined), count(*) FILTER (WHERE is_undefined) FROM xd
"""

CROSSWALK_TO_MASTER_SQL = f"""WITH {_XWALK_SQL}
SELECT class,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM mk WHERE mk.datasetid = xd.class AND mk.fk = xd.fk)) AS found_fields,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM mk WHERE mk.datasetid = xd.class AND mk.fk = xd.fk)) AS missing_fields
FROM xd GROUP BY 1
"""

CROSSWALK_SUBMISSION_SQL = f"""WITH {_XWALK_SQL}
SELECT mk.columnid, xd.list_definition AS field_definition, '' AS field_alias, '' AS field_type_flag
FROM xd JOIN mk ON mk.datasetid = xd.class AND mk.fk = xd.fk WHERE xd.is_defined
"""

RECONCILE_FIELD_LIST_SQL = """
WITH layers AS (SELECT DISTINCT dataset_id, 'gis.' || layer_name AS class FROM agency_layers WHERE coalesce(dataset_id, '') <> ''),
sides AS (
  SELECT dataset_id AS datasetid, destination_attribute AS name, 1 AS listed, 0 AS published FROM agency_field_list f
  JOIN layers l ON l.class = lower(regexp_replace(f.feature_class, '^\\s+|\\s+$', '', 'g'))
  WHERE entry = 'field' AND destination_attribute <> 'Do Not Publish'
  UNION ALL
  SELECT datasetid, field_name, 0, 1 FROM master_dictionary
  WHERE department = 'Public Works' AND privateordeleted IS NOT TRUE AND datasetid IN (SELECT dataset_id FROM layers)
), keyed AS (SELECT *, lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS field_key FROM sides)
SELECT datasetid, field_key, CAST(sum(listed) AS BIGINT) AS listed_fields, CAST(sum(published) AS BIGINT) AS published_fields
FROM keyed WHERE coalesce(field_key, '') <> '' GROUP BY ALL
"""
