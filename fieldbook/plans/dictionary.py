"""Jobs that build, refresh, clean and publish the master dictionary."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from fieldbook.operators import dictionary as D
from fieldbook.operators import suggestions as G
from fieldbook.sources.tables import Tables

# Run time used when a job is not given one; fixed so that repeated runs agree.  Pass the real run time.
DEFAULT_AS_OF = datetime(2027, 1, 1, 0, 0, 0, tzinfo=timezone.utc)


def build_master_dictionary(spark: SparkSession, root: str, base_url: str = D.DEFAULT_BASE_URL) -> DataFrame:
    """One enriched master dictionary row per harvested tabular or geo field."""
    t = Tables(spark, root)
    return D.build_master_dictionary(
        t.asset_fields, t.asset_inventory, t.dataset_inventory, t.dictionary_attachments,
        t.dept_coordinators, t.department_lookup, t.global_fields, t.global_field_defs, t.exclusion_lists, base_url=base_url,
    )


def refresh_master_dictionary(spark: SparkSession, root: str, base_url: str = D.DEFAULT_BASE_URL) -> DataFrame:
    """The prior master with the rebuild upserted, curated text kept."""
    t = Tables(spark, root)
    return D.refresh_master(t.master_dictionary, build_master_dictionary(spark, root, base_url=base_url))


def publish_public_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The public 15-column view of the master."""
    return D.public_dictionary(Tables(spark, root).master_dictionary)


def _stale(t: Tables) -> DataFrame:
    """Master fields that the harvest lacks; an empty harvest proves nothing stale and is refused."""
    from fieldbook.sinks.tables import EmptyResultError

    if t.asset_fields.isEmpty():
        raise EmptyResultError("refusing to purge against an empty harvest")
    return D.stale_keys(t.master_dictionary, t.asset_fields)


def purge_stale_fields(spark: SparkSession, root: str) -> DataFrame:
    """Master fields no longer harvested: the keys to delete everywhere.  An empty harvest is refused."""
    return _stale(Tables(spark, root)).select("columnid", "datasetid", "field_name")


def purge_stale_fields_everywhere(spark: SparkSession, root: str, out_root: str,
                                  other_targets: dict[str, str] | None = None) -> DataFrame:
    """Delete stale keys from the master, the public dictionary and any other keyed tables (e.g. field
    profiles, given as name -> Parquet path); write the purged tables under ``out_root`` and return the
    per-target report (table, rows_to_delete, rows_deleted).  An empty harvest is refused.
    """
    from fieldbook.sinks.tables import write_table

    t = Tables(spark, root)
    keys = _stale(t).select("columnid")
    targets = {"master_dictionary": t.master_dictionary, "public_dictionary": D.public_dictionary(t.master_dictionary)}
    for name, path in (other_targets or {}).items():
        targets[name] = spark.read.parquet(path)
    purged, report = D.purge_report(keys, targets)
    for name, df in purged.items():
        write_table(df, f"{out_root.rstrip('/')}/{name}.parquet", name=name)
    return report


def tombstone_stale_fields(spark: SparkSession, root: str) -> DataFrame:
    """Patch marking valid, unprotected stale fields as private or deleted."""
    t = Tables(spark, root)
    return D.tombstones(t.master_dictionary, t.asset_fields)


def newly_documented_fields(spark: SparkSession, root: str) -> DataFrame:
    """Patch marking fields that now count as documented."""
    return D.newly_documented(Tables(spark, root).master_dictionary)


def import_portal_definitions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Patch taking portal descriptions into open rows, with tombstones appended."""
    t = Tables(spark, root)
    return D.portal_definitions(t.master_dictionary, t.asset_fields, as_of)


def resolve_backend_ids(spark: SparkSession, root: str, migrations: DataFrame | None = None) -> DataFrame:
    """(columnid, nbeid) for every valid master field."""
    t = Tables(spark, root)
    return D.backend_ids(t.master_dictionary, t.asset_fields, migrations)


def outdated_backend_ids(spark: SparkSession, root: str) -> DataFrame:
    """Datasets whose recorded backing table is out of date, with the right id and where it comes from."""
    t = Tables(spark, root)
    return D.outdated_backend_ids(t.master_dictionary, t.asset_fields, t.migrations)


def exclusion_effects(spark: SparkSession, root: str) -> DataFrame:
    """What each do-not-process entry takes out of the master, and what it misses by case or spaces."""
    t = Tables(spark, root)
    return D.exclusion_effects(t.exclusion_lists, t.master_dictionary)


def suggest_definitions(spark: SparkSession, root: str) -> DataFrame:
    """A definition for every open field without one, taken from equally named and typed fields."""
    return G.suggest_definitions(Tables(spark, root).master_dictionary)


# --- Reference SQL (DuckDB) -------------------------------------------------

_BUILT_SQL_BODY = """
WITH f AS (
  SELECT columnid, systemid AS datasetid, dataset_name, department AS department_from_catalog, field_name,
         field_type AS socrata_field_type, field_render_type AS field_type, field_api_name AS api_key,
         field_description AS field_definition, rowsupdatedat AS last_updt_dt_data, createdat AS created_date
  FROM asset_fields WHERE data_type IN ('tabular', 'geo')
), own AS (
  SELECT u_id AS datasetid,
         max(struct_pack(s := coalesce(data_steward_email, ''), n := coalesce(data_steward_name, ''))) AS b
  FROM asset_inventory WHERE type IN ('dataset', 'esri map', 'gis map') AND coalesce(u_id, '') <> ''
  GROUP BY 1
), flagged AS (
  SELECT dataset_id, attachment_url, count(*) OVER (PARTITION BY dataset_id) AS n
  FROM dictionary_attachments WHERE data_dictionary_attached
), att AS (
  SELECT dataset_id AS datasetid, max(coalesce(attachment_url, '')) AS attachment_url
  FROM flagged WHERE (n = 1 OR attachment_url LIKE '%xlsx%') AND coalesce(dataset_id, '') <> ''
  GROUP BY 1
), inv AS (
  SELECT dataset_id AS datasetid,
         max(struct_pack(i := coalesce(inventory_id, ''), d := coalesce(department_or_division, ''))) AS b
  FROM dataset_inventory WHERE coalesce(dataset_id, '') <> '' GROUP BY 1
), coord AS (
  SELECT department, max(coalesce(email, '')) AS email FROM dept_coordinators
  WHERE "primary" = 'Yes' AND coalesce(department, '') <> '' GROUP BY 1
), dl AS (
  SELECT department_string, max(coalesce(department_transform, '')) AS t FROM department_lookup
  WHERE coalesce(department_string, '') <> '' GROUP BY 1
), g AS (
  SELECT gf.global_string,
         max(struct_pack(n := coalesce(gf.field_name, ''), d := coalesce(gd.global_field_definition, ''))) AS b
  FROM global_fields gf JOIN global_field_defs gd ON gf.field_name = gd.global_field_name
  WHERE coalesce(gf.global_string, '') <> '' GROUP BY 1
), no_departments AS (
  SELECT departments AS entry FROM exclusion_lists WHERE NOT regexp_matches(coalesce(departments, ''), '^\\s*$')
), no_stewards AS (
  SELECT stewards AS entry FROM exclusion_lists WHERE NOT regexp_matches(coalesce(stewards, ''), '^\\s*$')
), j AS (
  SELECT f.*, own.b.s AS data_steward, own.b.n AS data_steward_name,
         att.attachment_url, att.datasetid IS NOT NULL AS attached,
         inv.b.i AS inventoryid, inv.b.d AS department_from_inventory,
         coord.email AS data_coordinator, dl.t AS transform,
         g.global_string IS NOT NULL AS is_global, g.b.n AS gname, g.b.d AS gdef
  FROM f
  LEFT JOIN own ON f.datasetid = own.datasetid
  LEFT JOIN att ON f.datasetid = att.datasetid
  LEFT JOIN inv ON f.datasetid = inv.datasetid
  LEFT JOIN coord ON inv.b.d = coord.department
  LEFT JOIN dl ON f.department_from_catalog = dl.department_string
  LEFT JOIN g ON f.field_name = g.global_string
)
SELECT columnid, coalesce(datasetid, '') AS datasetid, coalesce(dataset_name, '') AS dataset_name,
       coalesce(inventoryid, '') AS inventoryid, coalesce(field_name, '') AS field_name,
       coalesce(socrata_field_type, '') AS socrata_field_type, coalesce(field_type, '') AS field_type,
       coalesce(api_key, '') AS api_key, coalesce(data_steward, '') AS data_steward,
       coalesce(data_steward_name, '') AS data_steward_name,
       coalesce(department_from_inventory, '') AS department_from_inventory,
       coalesce(department_from_catalog, '') AS department_from_catalog,
       coalesce(data_coordinator, '') AS data_coordinator,
       attached AS data_dictionary_attached, coalesce(attachment_url, '') AS attachment_url,
       coalesce(field_definition, '') AS field_definition,
       'http://data.cityportal.example/resource/' || datasetid AS open_data_portal_url,
       false AS privateordeleted,
       coalesce(nullif(department_from_inventory, ''), nullif(transform, ''), '') AS department,
       is_global AS global_field, coalesce(gname, '') AS field_alias,
       coalesce(gdef, '') AS global_field_definition,
       is_global OR coalesce(field_definition, '') <> '' AS field_documented,
       attached OR is_global OR coalesce(data_steward, '') IN (SELECT entry FROM no_stewards)
         OR coalesce(nullif(department_from_inventory, ''), nullif(transform, ''), '') IN (SELECT entry FROM no_departments) AS do_not_process,
       last_updt_dt_data, created_date
FROM j
"""

BUILD_MASTER_DICTIONARY_SQL = _BUILT_SQL_BODY

REFRESH_MASTER_DICTIONARY_SQL = f"""
WITH b AS ({_BUILT_SQL_BODY}),
p AS (
  SELECT columnid,
    nullif(datasetid, '') AS datasetid, nullif(dataset_name, '') AS dataset_name,
    nullif(inventoryid, '') AS inventoryid, nullif(field_name, '') AS field_name,
    nullif(socrata_field_type, '') AS socrata_field_type, nullif(field_type, '') AS field_type,
    nullif(api_key, '') AS api_key, nullif(data_steward, '') AS data_steward,
    nullif(data_steward_name, '') AS data_steward_name,
    nullif(department_from_inventory, '') AS department_from_inventory,
    nullif(department_from_catalog, '') AS department_from_catalog,
    nullif(data_coordinator, '') AS data_coordinator, data_dictionary_attached,
    nullif(attachment_url, '') AS attachment_url, nullif(open_data_portal_url, '') AS open_data_portal_url,
    privateordeleted, nullif(department, '') AS department, global_field,
    nullif(field_alias, '') AS field_alias, global_field_definition, field_documented, do_not_process,
    last_updt_dt_data, created_date
  FROM b
)
SELECT coalesce(m.columnid, p.columnid) AS columnid,
  CASE WHEN m.columnid IS NULL THEN coalesce(p.datasetid, '') ELSE coalesce(p.datasetid, m.datasetid) END AS datasetid,
  CASE WHEN m.columnid IS NULL THEN '' ELSE m.nbeid END AS nbeid,
  CASE WHEN m.columnid IS NULL THEN coalesce(p.inventoryid, '') ELSE coalesce(p.inventoryid, m.inventoryid) END AS inventoryid,
  CASE WHEN m.columnid IS NULL THEN coalesce(p.dataset_name, '') ELSE coalesce(p.dataset_name, m.dataset_name) END AS dataset_name,
  CASE WHEN m.columnid IS NULL THEN coalesce(p.open_data_portal_url, '') ELSE coalesce(p.open_data_portal_url, m.open_data_portal_url) END AS open_data_portal_url,
  CASE WHEN m.columnid IS NULL THEN coalesce(p.api_key, '') ELSE coalesce(p.api_key, m.api_key) END AS api_key,
  CASE WHEN m.columnid IS NULL THEN coalesce(p.field_name, '') ELSE coalesce(p.field_name, m.field_name) END AS field_name,
  CASE WHEN m.columnid IS NULL THEN coalesce(p.socrata_field_type, '') ELSE coalesce(p.socrata_field_type, m.socrata_field_type) END AS socrata_field_type,
  CASE WHEN m.columnid IS NULL THEN coalesce(p.field_type, '') ELSE coalesce(p.field_type, m.field_type) END AS field_type,
  CASE WHEN m.columnid IS NULL THEN '' ELSE m.field_definition END AS field_definition,
  CASE WHEN m.columnid IS NULL THEN coalesce(p.field_alias, '') ELSE coalesce(p.field_alias, m.field_alias) END AS field_alias,
  CASE WHEN m.columnid IS NULL THEN '' ELSE m.field_type_flag END AS field_type_flag,
  CASE WHEN m.columnid IS NULL THEN '' ELSE m.status END AS status,
  m.date_last_changed,
  CASE WHEN m.columnid IS NULL THEN coalesce(p.data_steward, '') ELSE coalesce(p.data_steward, m.data_steward) END AS data_steward,
  CASE WHEN m.columnid IS NULL THEN coalesce(p.data_steward_name, '') ELSE coalesce(p.data_steward_name, m.data_steward_name) END AS data_steward_name,
  CASE WHEN m.columnid IS NULL THEN coalesce(p.data_coordinator, '') ELSE coalesce(p.data_coordinator, m.data_coordinator) END AS data_coordinator,
  CASE WHEN m.columnid IS NULL THEN coalesce(p.department, '') ELSE coalesce(p.department, m.department) END AS department,
  CASE WHEN m.columnid IS NULL THEN coalesce(p.department_from_inventory, '') ELSE coalesce(p.department_from_inventory, m.department_from_inventory) END AS department_from_inventory,
  CASE WHEN m.columnid IS NULL THEN coalesce(p.department_from_catalog, '') ELSE coalesce(p.department_from_catalog, m.department_from_catalog) END AS department_from_catalog,
  CASE WHEN m.columnid IS NULL THEN coalesce(p.attachment_url, '') ELSE coalesce(p.attachment_url, m.attachment_url) END AS attachment_url,
  CASE WHEN m.columnid IS NULL THEN coalesce(p.global_field_definition, '') ELSE coalesce(p.global_field_definition, m.global_field_definition) END AS global_field_definition,
  CASE WHEN m.columnid IS NULL THEN coalesce(p.data_dictionary_attached, false) ELSE coalesce(p.data_dictionary_attached, m.data_dictionary_attached) END AS data_dictionary_attached,
  CASE WHEN m.columnid IS NULL THEN coalesce(p.field_documented, false) ELSE coalesce(p.field_documented, m.field_documented) END AS field_documented,
  CASE WHEN m.columnid IS NULL THEN coalesce(p.global_field, false) ELSE coalesce(p.global_field, m.global_field) END AS global_field,
  CASE WHEN m.columnid IS NULL THEN coalesce(p.do_not_process, false) ELSE coalesce(p.do_not_process, m.do_not_process) END AS do_not_process,
  CASE WHEN m.columnid IS NULL THEN coalesce(p.privateordeleted, false) ELSE coalesce(p.privateordeleted, m.privateordeleted) END AS privateordeleted,
  coalesce(p.created_date, m.created_date) AS created_date,
  coalesce(p.last_updt_dt_data, m.last_updt_dt_data) AS last_updt_dt_data
FROM master_dictionary m FULL JOIN p ON m.columnid = p.columnid
"""

PUBLISH_PUBLIC_DICTIONARY_SQL = """
WITH m AS (
  SELECT *,
    CASE WHEN NOT (global_field_definition IS NULL OR global_field_definition IN ('', ' '))
         THEN global_field_definition ELSE field_definition END AS out_def,
    CASE WHEN NOT (department IS NULL OR department IN ('', ' ')) THEN department ELSE department_from_catalog END AS out_dept
  FROM master_dictionary WHERE privateordeleted IS NOT TRUE
)
SELECT columnid, coalesce(datasetid, '') AS datasetid, coalesce(inventoryid, '') AS inventoryid,
  coalesce(open_data_portal_url, '') AS open_data_portal_url, coalesce(out_dept, '') AS department,
  coalesce(dataset_name, '') AS dataset_name, coalesce(field_name, '') AS field_name,
  coalesce(field_alias, '') AS field_alias, coalesce(field_type, '') AS field_type, coalesce(api_key, '') AS api_key,
  coalesce(out_def, '') AS field_definition, coalesce(field_type_flag, '') AS field_type_flag,
  coalesce(data_dictionary_attached, false) AS data_dictionary_attached,
  (global_field IS TRUE OR NOT (out_def IS NULL OR out_def IN ('', ' ')) OR data_dictionary_attached IS TRUE) AS field_documented,
  coalesce(attachment_url, '') AS attachment_url
FROM m
"""

PURGE_STALE_FIELDS_SQL = """
SELECT columnid, datasetid, field_name FROM master_dictionary m
WHERE NOT EXISTS (SELECT 1 FROM asset_fields a WHERE a.columnid = m.columnid)
"""

TOMBSTONE_STALE_FIELDS_SQL = """
SELECT columnid, true AS privateordeleted FROM master_dictionary m
WHERE coalesce(datasetid, '') <> '#N/A'
  AND coalesce(status, '') NOT IN ('Submitted by Steward', 'Submitted by Coordinator', 'Complete')
  AND NOT EXISTS (SELECT 1 FROM asset_fields a WHERE a.columnid = m.columnid)
"""

NEWLY_DOCUMENTED_FIELDS_SQL = """
SELECT columnid, true AS field_documented FROM master_dictionary
WHERE field_documented IS NOT TRUE
  AND (global_field IS TRUE OR NOT (field_definition IS NULL OR field_definition IN ('', ' '))
       OR data_dictionary_attached IS TRUE)
"""

IMPORT_PORTAL_DEFINITIONS_SQL = """
SELECT m.columnid, a.field_description AS field_definition, 'Entered on Portal' AS status,
  TIMESTAMP '2027-01-01 00:00:00' AS date_last_changed, true AS field_documented,
  CAST(NULL AS BOOLEAN) AS privateordeleted
FROM master_dictionary m JOIN asset_fields a ON a.columnid = m.columnid
WHERE coalesce(m.datasetid, '') <> '#N/A'
  AND coalesce(m.status, '') IN ('', 'For Review by Steward', 'Entered on Portal', 'Do Not Process')
  AND NOT (a.field_description IS NULL OR a.field_description IN ('', ' '))
UNION ALL
SELECT columnid, NULL, NULL, NULL, NULL, true FROM master_dictionary m
WHERE coalesce(datasetid, '') <> '#N/A'
  AND coalesce(status, '') NOT IN ('Submitted by Steward', 'Submitted by Coordinator', 'Complete')
  AND NOT EXISTS (SELECT 1 FROM asset_fields a WHERE a.columnid = m.columnid)
"""

RESOLVE_BACKEND_IDS_SQL = """
WITH layer AS (
  SELECT systemid, max(childview) AS layer FROM asset_fields
  WHERE coalesce(childview, '') <> '' GROUP BY 1
)
SELECT m.columnid, coalesce(l.layer, m.datasetid) AS nbeid
FROM master_dictionary m LEFT JOIN layer l ON l.systemid = m.datasetid
WHERE coalesce(m.datasetid, '') NOT IN ('', '#N/A')
"""

_BACKEND_SQL = """
layer AS (SELECT systemid, max(childview) AS layer FROM asset_fields WHERE coalesce(childview, '') <> '' GROUP BY 1),
moved AS (SELECT dataset_id, max(nbe_id) AS moved FROM migrations WHERE coalesce(nbe_id, '') <> '' GROUP BY 1),
backend AS (
  SELECT m.columnid, m.datasetid, coalesce(m.nbeid, '') AS recorded, coalesce(layer, moved, datasetid) AS nbeid,
    CASE WHEN layer IS NOT NULL THEN 'layer' WHEN moved IS NOT NULL THEN 'migration' ELSE 'dataset' END AS source
  FROM master_dictionary m LEFT JOIN layer ON layer.systemid = m.datasetid LEFT JOIN moved ON moved.dataset_id = m.datasetid
  WHERE coalesce(m.datasetid, '') NOT IN ('', '#N/A')
)"""

OUTDATED_BACKEND_IDS_SQL = f"""
WITH {_BACKEND_SQL}
SELECT datasetid, max(nbeid) AS nbeid, max(source) AS source, count(*) AS field_count,
  count(*) FILTER (WHERE recorded <> nbeid) AS outdated_fields
FROM backend GROUP BY 1 HAVING count(*) FILTER (WHERE recorded <> nbeid) > 0
"""

EXCLUSION_EFFECTS_SQL = """
WITH e AS (
  SELECT DISTINCT 'departments' AS list_name, departments AS entry FROM exclusion_lists
  UNION SELECT 'stewards', stewards FROM exclusion_lists
), v AS (
  SELECT 'departments' AS list_name, department AS value, datasetid FROM master_dictionary
  UNION ALL SELECT 'stewards', data_steward, datasetid FROM master_dictionary
)
SELECT e.list_name, e.entry, count(*) FILTER (WHERE value = entry) AS field_count,
  count(DISTINCT datasetid) FILTER (WHERE value = entry) AS dataset_count, count(*) FILTER (WHERE value <> entry) AS missed_count
FROM e LEFT JOIN v ON v.list_name = e.list_name
  AND lower(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(entry, '^\\s+|\\s+$', '', 'g'))
WHERE NOT regexp_matches(coalesce(entry, ''), '^\\s*$') GROUP BY ALL
"""

SUGGEST_DEFINITIONS_SQL = """
WITH m AS (
  SELECT *, lower(regexp_replace(coalesce(field_name, ''), '^\\s+|\\s+$', '', 'g')) AS k,
    regexp_replace(coalesce(field_definition, ''), '^\\s+|\\s+$', '', 'g') AS d FROM master_dictionary
), open AS (
  SELECT * FROM m
  WHERE coalesce(datasetid, '') <> '#N/A' AND do_not_process IS NOT TRUE AND global_field IS NOT TRUE AND privateordeleted IS NOT TRUE
    AND regexp_full_match(coalesce(status, ''), '\\s*|For Review by Steward') AND d = '' AND k <> ''
), votes AS (
  SELECT k, field_type, d, count(DISTINCT datasetid) AS n, max(date_last_changed) AS t FROM m
  WHERE NOT regexp_matches(coalesce(datasetid, ''), '^\\s*$') AND datasetid <> '#N/A' AND privateordeleted IS NOT TRUE AND d <> '' AND k <> ''
  GROUP BY ALL
), ranked AS (
  SELECT *, count(*) OVER w AS definitions, row_number() OVER (w ORDER BY n DESC, t DESC NULLS LAST, d DESC) AS place
  FROM votes WINDOW w AS (PARTITION BY k, field_type)
)
SELECT o.columnid, r.d AS suggestion, r.n AS dataset_count, r.definitions - 1 AS other_definitions
FROM open o JOIN ranked r ON r.k = o.k AND r.field_type IS NOT DISTINCT FROM o.field_type AND r.place = 1
"""
