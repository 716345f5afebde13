"""Jobs that report on the dictionary, its lookups and its loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldbook.operators import audit as A
from fieldbook.operators import reports as P
from fieldbook.sources.tables import Tables

AUDITED_TABLES = ("catalog_views", "asset_fields", "asset_inventory", "dataset_inventory", "dictionary_attachments",
                  "master_dictionary", "form_responses", "sheet_rows")


def master_totals(spark: SparkSession, root: str) -> DataFrame:
    return P.master_totals(Tables(spark, root).master_dictionary)


def dictionary_scope_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.scope_counts(Tables(spark, root).master_dictionary)


def dataset_documentation_summary(spark: SparkSession, root: str) -> DataFrame:
    return P.dataset_documentation(Tables(spark, root).master_dictionary)


def department_documentation_progress(spark: SparkSession, root: str) -> DataFrame:
    return P.department_progress(Tables(spark, root).master_dictionary)


def field_domain_violations(spark: SparkSession, root: str, field_types=P.FIELD_TYPES) -> DataFrame:
    return P.domain_violations(Tables(spark, root).master_dictionary, field_types)


def harvest_master_diff(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.harvest_master_diff(t.asset_fields, t.master_dictionary)


def unowned_datasets(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.unowned_datasets(t.asset_fields, t.asset_inventory)


def global_field_candidates(spark: SparkSession, root: str, min_datasets: int = 3) -> DataFrame:
    t = Tables(spark, root)
    return P.global_field_candidates(t.asset_fields, t.global_fields, min_datasets)


def departments_without_coordinator(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.departments_without_coordinator(t.dataset_inventory, t.dept_coordinators)


def steward_identity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.steward_identity_conflicts(t.asset_inventory, t.master_dictionary)


def repeated_lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.repeated_lookup_keys(t.department_lookup, t.global_fields, t.dataset_inventory, t.dept_coordinators)


def resolve_departments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.resolve_departments(t.asset_fields, t.dataset_inventory, t.department_lookup)


def match_global_fields(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.match_global_fields(t.asset_fields, t.global_fields, t.global_field_defs)


def pick_dictionary_attachments(spark: SparkSession, root: str) -> DataFrame:
    return P.picked_attachments(Tables(spark, root).dictionary_attachments)


def audit_loads(spark: SparkSession, root: str) -> DataFrame:
    """Each input table judged as a load of its distinct rows."""
    t = Tables(spark, root)
    return A.audit_loads(A.dedup_receipts({name: t[name] for name in AUDITED_TABLES}))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.run_summary(audit_loads(spark, root))


# --- Reference SQL (DuckDB) -------------------------------------------------

_FINAL_DOC = ("(global_field IS TRUE OR NOT (field_definition IS NULL OR field_definition IN ('', ' '))"
              " OR data_dictionary_attached IS TRUE)")

MASTER_TOTALS_SQL = f"""
SELECT count(*) AS total_fields, count(DISTINCT datasetid) AS datasets,
  count(*) FILTER (WHERE {_FINAL_DOC}) AS documented,
  count(*) FILTER (WHERE global_field IS TRUE) AS global_fields,
  count(*) FILTER (WHERE do_not_process IS TRUE) AS excluded,
  count(*) FILTER (WHERE regexp_matches(coalesce(data_steward, ''), '^\\s*$')) AS unowned,
  count(*) FILTER (WHERE privateordeleted IS TRUE) AS private
FROM master_dictionary
"""

DICTIONARY_SCOPE_COUNTS_SQL = """
WITH s AS (
  SELECT coalesce(datasetid, '') <> '#N/A' AS v,
    coalesce(datasetid, '') <> '#N/A' AND do_not_process IS NOT TRUE AND global_field IS NOT TRUE AS w,
    coalesce(datasetid, '') <> '#N/A' AND do_not_process IS NOT TRUE AND global_field IS NOT TRUE
      AND privateordeleted IS NOT TRUE AS r
  FROM master_dictionary
)
SELECT 'valid' AS scope, count(*) FILTER (WHERE v) AS field_count FROM s
UNION ALL SELECT 'workable', count(*) FILTER (WHERE w) FROM s
UNION ALL SELECT 'reviewable', count(*) FILTER (WHERE r) FROM s
"""

DATASET_DOCUMENTATION_SUMMARY_SQL = f"""
SELECT datasetid, count(*) AS field_count, count(*) FILTER (WHERE {_FINAL_DOC}) AS documented_count,
  count(*) FILTER (WHERE coalesce(status, '') IN ('', 'For Review by Steward')) AS open_count,
  ((count(*) FILTER (WHERE {_FINAL_DOC})) * 20000 + count(*)) // (2 * count(*)) / 100.0 AS percent_documented
FROM master_dictionary WHERE coalesce(datasetid, '') <> '#N/A' AND privateordeleted IS NOT TRUE
GROUP BY 1
"""

DEPARTMENT_DOCUMENTATION_PROGRESS_SQL = """
WITH rv AS (
  SELECT CASE WHEN NOT regexp_matches(coalesce(department, ''), '^\\s*$') THEN department
    ELSE regexp_replace(coalesce(department_from_catalog, ''), '^\\s+|\\s+$', '', 'g') END AS department,
    coalesce(status, '') NOT IN ('', 'For Review by Steward') AS done, data_steward
  FROM master_dictionary
  WHERE coalesce(datasetid, '') <> '#N/A' AND do_not_process IS NOT TRUE AND global_field IS NOT TRUE
    AND privateordeleted IS NOT TRUE
)
SELECT department, count(*) AS total_fields, count(*) FILTER (WHERE done) AS done_fields,
  count(DISTINCT CASE WHEN NOT regexp_matches(coalesce(data_steward, ''), '^\\s*$') THEN data_steward END) AS stewards,
  ((count(*) FILTER (WHERE done)) * 20000 + count(*)) // (2 * count(*)) / 100.0 AS percent_done
FROM rv GROUP BY 1
"""

FIELD_DOMAIN_VIOLATIONS_SQL = """
SELECT columnid, 'field_type' AS column_name, field_type AS value FROM master_dictionary
WHERE coalesce(field_type, '') <> '' AND field_type NOT IN ('text', 'numeric', 'timestamp', 'boolean', 'blob',
  'geometry: point', 'geometry: line', 'geometry: multiline', 'geometry: polygon', 'geometry: multipolygon',
  'geometry: multipoint')
UNION ALL
SELECT columnid, 'field_type_flag', field_type_flag FROM master_dictionary
WHERE coalesce(field_type_flag, '') <> '' AND field_type_flag NOT IN ('Category', 'Unique')
"""

HARVEST_MASTER_DIFF_SQL = """
WITH j AS (
  SELECT coalesce(a.columnid, m.columnid) AS columnid, a.columnid IS NOT NULL AS in_harvest,
    m.columnid IS NOT NULL AS in_master,
    a.columnid IS NOT NULL AND m.columnid IS NOT NULL AND a.field_name IS DISTINCT FROM m.field_name AS name_changed,
    a.columnid IS NOT NULL AND m.columnid IS NOT NULL AND a.field_type IS DISTINCT FROM m.socrata_field_type AS type_changed
  FROM asset_fields a FULL JOIN master_dictionary m ON a.columnid = m.columnid
)
SELECT * FROM j WHERE NOT in_harvest OR NOT in_master OR name_changed OR type_changed
"""

UNOWNED_DATASETS_SQL = """
WITH ds AS (SELECT systemid AS datasetid, count(*) AS field_count, max(dataset_name) AS dataset_name FROM asset_fields GROUP BY 1),
inv AS (SELECT u_id, bool_or(NOT regexp_matches(coalesce(data_steward_email, ''), '^\\s*$')) AS has FROM asset_inventory GROUP BY 1)
SELECT datasetid, dataset_name, field_count,
  CASE WHEN inv.u_id IS NULL THEN 'not in inventory' ELSE 'no steward' END AS reason
FROM ds LEFT JOIN inv ON inv.u_id = ds.datasetid
WHERE inv.u_id IS NULL OR NOT inv.has
"""

GLOBAL_FIELD_CANDIDATES_SQL = """
WITH gn AS (
  SELECT DISTINCT lower(regexp_replace(n, '^\\s+|\\s+$', '', 'g')) AS g
  FROM (SELECT global_string AS n FROM global_fields UNION ALL SELECT field_name FROM global_fields) WHERE n IS NOT NULL
), f AS (
  SELECT lower(regexp_replace(field_name, '^\\s+|\\s+$', '', 'g')) AS name_key, systemid, field_description
  FROM asset_fields WHERE field_name IS NOT NULL
)
SELECT name_key, count(DISTINCT systemid) AS dataset_count, count(*) AS field_count,
  count(*) FILTER (WHERE NOT regexp_matches(coalesce(field_description, ''), '^\\s*$')) AS described_count
FROM f WHERE name_key NOT IN (SELECT g FROM gn) GROUP BY 1 HAVING count(DISTINCT systemid) >= 3
"""

DEPARTMENTS_WITHOUT_COORDINATOR_SQL = """
SELECT department_or_division AS department, count(*) AS entry_count FROM dataset_inventory
WHERE NOT regexp_matches(coalesce(department_or_division, ''), '^\\s*$')
  AND department_or_division NOT IN (SELECT department FROM dept_coordinators WHERE "primary" = 'Yes' AND department IS NOT NULL)
GROUP BY 1
"""

STEWARD_IDENTITY_CONFLICTS_SQL = """
WITH p AS (
  SELECT data_steward_email AS a, data_steward_name AS n FROM asset_inventory
  UNION ALL SELECT data_steward, data_steward_name FROM master_dictionary
), d AS (
  SELECT DISTINCT lower(regexp_replace(a, '^\\s+|\\s+$', '', 'g')) AS steward_key, n FROM p
  WHERE NOT regexp_matches(coalesce(a, ''), '^\\s*$') AND NOT regexp_matches(coalesce(n, ''), '^\\s*$')
)
SELECT steward_key, count(*) AS name_count, string_agg(n, '; ' ORDER BY n) AS names FROM d GROUP BY 1 HAVING count(*) > 1
"""

REPEATED_LOOKUP_KEYS_SQL = """
WITH kv AS (
  SELECT 'department_lookup' AS lookup, department_string AS k, department_transform AS v FROM department_lookup
  UNION ALL SELECT 'global_fields', global_string, field_name FROM global_fields
  UNION ALL SELECT 'dataset_inventory', dataset_id, department_or_division FROM dataset_inventory
    WHERE NOT regexp_matches(coalesce(dataset_id, ''), '^\\s*$') AND dataset_id <> '#N/A'
  UNION ALL SELECT 'dept_coordinators', department, email FROM dept_coordinators WHERE "primary" = 'Yes'
)
SELECT lookup, k AS key_value, count(*) AS row_count,
  count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS value_count
FROM kv GROUP BY 1, 2 HAVING count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) > 1
"""

RESOLVE_DEPARTMENTS_SQL = """
WITH inv AS (
  SELECT dataset_id, arg_max(department_or_division, inventory_id) AS d FROM dataset_inventory
  WHERE coalesce(dataset_id, '') <> '' GROUP BY 1
), lk AS (
  SELECT department_string, max(department_transform) AS t FROM department_lookup
  WHERE coalesce(department_transform, '') <> '' GROUP BY 1
)
SELECT a.columnid,
  CASE WHEN coalesce(inv.d, '') <> '' THEN inv.d WHEN lk.t IS NOT NULL THEN lk.t ELSE '' END AS department,
  CASE WHEN coalesce(inv.d, '') <> '' THEN 'inventory' WHEN lk.t IS NOT NULL THEN 'lookup' ELSE 'none' END AS source
FROM asset_fields a LEFT JOIN inv ON inv.dataset_id = a.systemid LEFT JOIN lk ON lk.department_string = a.department
"""

MATCH_GLOBAL_FIELDS_SQL = """
WITH g AS (
  SELECT gf.global_string, max(struct_pack(n := gf.field_name, d := gd.global_field_definition)) AS b
  FROM global_fields gf JOIN global_field_defs gd ON gf.field_name = gd.global_field_name GROUP BY 1
), gn AS (
  SELECT DISTINCT lower(regexp_replace(n, '^\\s+|\\s+$', '', 'g')) AS g
  FROM (SELECT global_string AS n FROM global_fields UNION ALL SELECT field_name FROM global_fields) WHERE n IS NOT NULL
)
SELECT a.columnid, g.b.n AS global_name, g.b.d AS global_definition, g.global_string IS NOT NULL AS strict_match,
  a.field_name IS NOT NULL AND lower(regexp_replace(a.field_name, '^\\s+|\\s+$', '', 'g')) IN (SELECT g FROM gn) AS loose_match
FROM asset_fields a LEFT JOIN g ON g.global_string = a.field_name
"""

PICK_DICTIONARY_ATTACHMENTS_SQL = """
WITH f AS (
  SELECT *, count(*) OVER (PARTITION BY dataset_id) AS n FROM dictionary_attachments WHERE data_dictionary_attached
)
SELECT dataset_id, attachment_id, attachment_url FROM f WHERE n = 1 OR attachment_url LIKE '%xlsx%'
"""

_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS source_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS loaded_rows" for t in AUDITED_TABLES
)

AUDIT_LOADS_SQL = f"""
SELECT table_name, source_rows, loaded_rows,
  CASE WHEN source_rows <> 0 THEN loaded_rows::DOUBLE / source_rows END AS ratio,
  loaded_rows = source_rows OR abs(loaded_rows - source_rows) <= source_rows * 0.05 AS success
FROM ({_AUDIT_SQL})
"""

RUN_SUMMARY_SQL = f"""
WITH a AS ({AUDIT_LOADS_SQL})
SELECT table_name, regexp_replace(table_name || ': ' || loaded_rows || ' of ' || source_rows || ' rows loaded, ' ||
  CASE WHEN success THEN 'SUCCESS' ELSE 'FAILED' END, '[^\\x00-\\x7F]', '', 'g') AS line FROM a
UNION ALL SELECT 'ALL', CASE WHEN bool_and(success) THEN 'SUCCESS' ELSE 'FAILED' END FROM a
"""
