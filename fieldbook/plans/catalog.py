"""Jobs over landed catalog documents, the asset register and form responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.columns import is_white
from fieldbook.operators import catalog as C
from fieldbook.sources.tables import Tables


def harvest_catalog_fields(spark: SparkSession, root: str) -> DataFrame:
    """The harvested fields table rebuilt from the latest catalog views."""
    return C.harvest_fields(Tables(spark, root).catalog_views)


def harvest_attachments(spark: SparkSession, root: str, portal: str = C.DEFAULT_PORTAL) -> DataFrame:
    """Every file attached to the latest catalog views."""
    return C.attachments(Tables(spark, root).catalog_views, portal)


def backfill_missing_fields(spark: SparkSession, root: str) -> DataFrame:
    """Columns of published datasets the harvest missed."""
    t = Tables(spark, root)
    return C.backfill_fields(t.asset_inventory, t.asset_fields, t.catalog_views)


def type_label_map(spark: SparkSession, root: str) -> DataFrame:
    """Column counts per render type and its label."""
    return C.type_label_counts(Tables(spark, root).catalog_views)


def catalog_schema_changes(spark: SparkSession, root: str) -> DataFrame:
    """Columns added, removed or retyped between the two latest versions of each view."""
    return C.schema_changes(Tables(spark, root).catalog_views)


def published_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Published, public, non-derived datasets of the asset register."""
    p = C.published_datasets(Tables(spark, root).asset_inventory)
    return p.select(
        F.col("u_id").alias("datasetid"), F.col("name").alias("dataset_name"),
        F.timestamp_millis("creation_date").alias("created"),
        F.timestamp_millis("last_update_date_data").alias("rows_updated"),
        F.col("publishing_department").alias("department"),
    )


def orphan_inventory_entries(spark: SparkSession, root: str) -> DataFrame:
    """Inventory entries that name no catalogued dataset."""
    t = Tables(spark, root)
    inv = t.dataset_inventory
    catalogued = t.catalog_views.select(F.col("id").alias("dataset_id")).distinct().withColumn("_known", F.lit(True))
    no_id = is_white("dataset_id") | (F.col("dataset_id") == "#N/A")
    joined = inv.join(catalogued, "dataset_id", "left")
    reason = F.when(no_id, F.lit("no dataset id")).when(F.col("_known").isNull(), F.lit("not in catalog"))
    return joined.select("inventory_id", "dataset_id", reason.alias("reason")).where(F.col("reason").isNotNull())


COUNTED_TABLES = (
    "catalog_views", "asset_fields", "asset_inventory", "dataset_inventory", "dictionary_attachments", "dept_coordinators",
    "department_lookup", "global_fields", "global_field_defs", "master_dictionary", "form_responses", "sheet_rows",
)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every input table."""
    t = Tables(spark, root)
    out = None
    for name in COUNTED_TABLES:
        part = t[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def submitted_files(spark: SparkSession, root: str) -> DataFrame:
    """Workbook files attached to steward form responses."""
    return C.submitted_files(Tables(spark, root).form_responses)


# --- Reference SQL (DuckDB) -------------------------------------------------

LATEST_VIEWS_SQL = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY viewLastModified DESC NULLS LAST,
      rowsUpdatedAt DESC NULLS LAST, createdAt DESC NULLS LAST, indexUpdatedAt DESC NULLS LAST,
      name DESC NULLS LAST, viewType DESC NULLS LAST) AS rn
    FROM catalog_views) WHERE rn = 1
)"""

LABEL_CASE = """CASE {c}
  WHEN 'text' THEN 'text' WHEN 'url' THEN 'text' WHEN 'html' THEN 'text' WHEN 'drop_down_list' THEN 'text'
  WHEN 'phone' THEN 'text' WHEN 'number' THEN 'numeric' WHEN 'money' THEN 'numeric' WHEN 'percent' THEN 'numeric'
  WHEN 'calendar_date' THEN 'timestamp' WHEN 'date' THEN 'timestamp' WHEN 'checkbox' THEN 'boolean'
  WHEN 'document' THEN 'blob' WHEN 'photo' THEN 'blob' WHEN 'location' THEN 'geometry: point'
  WHEN 'point' THEN 'geometry: point' WHEN 'line' THEN 'geometry: line' WHEN 'multiline' THEN 'geometry: multiline'
  WHEN 'polygon' THEN 'geometry: polygon' WHEN 'multipolygon' THEN 'geometry: multipolygon'
  WHEN 'multipoint' THEN 'geometry: multipoint' END"""

HARVEST_CATALOG_FIELDS_SQL = f"""
WITH {LATEST_VIEWS_SQL},
tab AS (
  SELECT id AS systemid, name AS dataset_name,
    metadata.custom_fields['Department Metrics']['Publishing Department'] AS department,
    'tabular' AS data_type, childViews[1] AS childview, rowsUpdatedAt AS ru, createdAt AS ca, unnest(columns) AS c
  FROM latest WHERE viewType = 'tabular' AND flags IS NOT NULL
), geo AS (
  SELECT p.id AS systemid, l.name AS dataset_name,
    p.metadata.custom_fields['Department Metrics']['Publishing Department'] AS department,
    'geo' AS data_type, p.childViews[1] AS childview, l.rowsUpdatedAt AS ru, l.createdAt AS ca, unnest(l.columns) AS c
  FROM latest p JOIN latest l ON l.id = p.childViews[1]
  WHERE p.viewType = 'geo' AND p.flags IS NOT NULL
), rows AS (
  SELECT * FROM tab UNION ALL SELECT * FROM geo
), ranked AS (
  SELECT systemid || '_' || c.fieldName AS columnid, systemid, dataset_name, department, c.name AS field_name,
    c.dataTypeName AS field_type, {LABEL_CASE.format(c='c.renderTypeName')} AS field_render_type,
    c.fieldName AS field_api_name, c.description AS field_description, data_type, childview,
    to_timestamp(ru) AS rowsupdatedat, to_timestamp(ca) AS createdat,
    row_number() OVER (PARTITION BY systemid || '_' || c.fieldName
      ORDER BY c.id ASC NULLS FIRST, c.name DESC NULLS LAST, c.dataTypeName DESC NULLS LAST,
        c.description DESC NULLS LAST) AS rn
  FROM rows WHERE NOT regexp_matches(coalesce(c.fieldName, ''), '^\\s*$')
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
"""

HARVEST_ATTACHMENTS_SQL = f"""
WITH {LATEST_VIEWS_SQL},
a AS (SELECT id, unnest(metadata.attachments) AS a FROM latest)
SELECT CASE WHEN NOT regexp_matches(coalesce(a.assetId, ''), '^\\s*$') THEN a.assetId ELSE a.blobId END AS attachment_id,
  id AS dataset_id, replace(a.filename, '\\', '|') AS attachment_name, a.name AS name,
  'https://data.cityportal.example/d/' || id AS url,
  'https://data.cityportal.example/api/views/' || id || '/files/' ||
    (CASE WHEN NOT regexp_matches(coalesce(a.assetId, ''), '^\\s*$') THEN a.assetId ELSE a.blobId END) ||
    '?download=true&filename=' || a.name AS attachment_url,
  coalesce(contains(lower(a.filename), 'datadict'), false) AS data_dictionary_attached
FROM a
"""

BACKFILL_MISSING_FIELDS_SQL = f"""
WITH {LATEST_VIEWS_SQL},
cand AS (
  SELECT DISTINCT u_id, name, creation_date, last_update_date_data, publishing_department FROM asset_inventory
  WHERE type = 'dataset' AND publication_stage = 'published' AND public = 'true' AND derived_view = 'false'
    AND publishing_department IS NOT NULL AND publishing_department <> 'other'
    AND u_id NOT IN (SELECT systemid FROM asset_fields WHERE systemid IS NOT NULL)
), x AS (
  SELECT cand.*, unnest(latest.columns) AS c FROM cand JOIN latest ON latest.id = cand.u_id
)
SELECT u_id || '_' || c.fieldName AS columnid, u_id AS systemid, name AS dataset_name,
  publishing_department AS department, c.name AS field_name, c.dataTypeName AS field_type,
  {LABEL_CASE.format(c='c.renderTypeName')} AS field_render_type, c.fieldName AS field_api_name,
  coalesce(c.description, '') AS field_description, 'tabular' AS data_type, CAST(NULL AS VARCHAR) AS childview,
  make_timestamp(last_update_date_data * 1000) AS rowsupdatedat, make_timestamp(creation_date * 1000) AS createdat
FROM x WHERE NOT regexp_matches(coalesce(c.fieldName, ''), '^\\s*$')
"""

TYPE_LABEL_MAP_SQL = f"""
WITH c AS (SELECT unnest(columns).renderTypeName AS render_type FROM catalog_views)
SELECT render_type, {LABEL_CASE.format(c='render_type')} AS label, count(*) AS column_count FROM c GROUP BY 1
"""

CATALOG_SCHEMA_CHANGES_SQL = """
WITH v AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, viewLastModified ORDER BY rowsUpdatedAt DESC NULLS LAST,
      createdAt DESC NULLS LAST, indexUpdatedAt DESC NULLS LAST, name DESC NULLS LAST, viewType DESC NULLS LAST) AS rn
    FROM catalog_views WHERE viewLastModified IS NOT NULL) WHERE rn = 1
), r AS (
  SELECT *, dense_rank() OVER (PARTITION BY id ORDER BY viewLastModified DESC) AS vr FROM v
), cols AS (
  SELECT id, vr, unnest(columns) AS c FROM r WHERE vr <= 2 AND id IN (SELECT id FROM r WHERE vr = 2)
), per AS (
  SELECT id, vr, c.fieldName AS f, max(c.dataTypeName) AS t FROM cols
  WHERE NOT regexp_matches(coalesce(c.fieldName, ''), '^\\s*$') GROUP BY ALL
), n AS (SELECT * FROM per WHERE vr = 1), o AS (SELECT * FROM per WHERE vr = 2)
SELECT coalesce(n.id, o.id) AS view_id, coalesce(n.f, o.f) AS field_api_name,
  CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'retyped' END AS change,
  o.t AS old_type, n.t AS new_type
FROM n FULL JOIN o ON n.id = o.id AND n.f = o.f
WHERE o.id IS NULL OR n.id IS NULL OR o.t IS DISTINCT FROM n.t
"""

PUBLISHED_DATASETS_SQL = """
SELECT DISTINCT u_id AS datasetid, name AS dataset_name, make_timestamp(creation_date * 1000) AS created,
  make_timestamp(last_update_date_data * 1000) AS rows_updated, publishing_department AS department
FROM asset_inventory
WHERE type = 'dataset' AND publication_stage = 'published' AND public = 'true' AND derived_view = 'false'
  AND publishing_department IS NOT NULL AND publishing_department <> 'other'
"""

ORPHAN_INVENTORY_ENTRIES_SQL = """
SELECT inventory_id, dataset_id,
  CASE WHEN regexp_matches(coalesce(dataset_id, ''), '^\\s*$') OR dataset_id = '#N/A' THEN 'no dataset id'
       ELSE 'not in catalog' END AS reason
FROM dataset_inventory d
WHERE regexp_matches(coalesce(dataset_id, ''), '^\\s*$') OR dataset_id = '#N/A'
   OR NOT EXISTS (SELECT 1 FROM catalog_views v WHERE v.id = d.dataset_id)
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in COUNTED_TABLES
)

SUBMITTED_FILES_SQL = """
WITH a AS (SELECT response_id, submitted_at, unnest(map_values(responses)) AS v FROM form_responses),
l AS (
  SELECT * FROM a WHERE starts_with(regexp_replace(v, '^\\s+', ''), '[') AND json_valid(v) AND json_type(v::JSON) = 'ARRAY'
), e AS (SELECT response_id, submitted_at, unnest(json_extract(v::JSON, '$[*]')) AS el FROM l)
SELECT DISTINCT response_id, submitted_at, json_extract_string(el, '$.id') AS file_id,
  json_extract_string(el, '$.filename') AS filename,
  json_extract_string(el, '$.id') || '_' || json_extract_string(el, '$.filename') AS file_name
FROM e WHERE json_type(el) = 'OBJECT' AND json_extract_string(el, '$.id') IS NOT NULL
  AND json_extract_string(el, '$.filename') IS NOT NULL
"""
