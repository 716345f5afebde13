"""Jobs that take definitions in from attached dictionaries and steward workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldbook.operators import catalog as C
from fieldbook.operators import intake as I
from fieldbook.plans.dictionary import DEFAULT_AS_OF
from fieldbook.sources.tables import Tables


def attached_dictionary_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per field listed in a landed attached dictionary."""
    return I.attached_dictionary_rows(Tables(spark, root).sheet_rows)


def attachment_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Landed attachment files that hold no dictionary table, with why."""
    return I.attachment_parse_failures(Tables(spark, root).sheet_rows)


def attachment_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Attached dictionaries with field counts and their handling route."""
    t = Tables(spark, root)
    return I.attachment_worklist(t.master_dictionary, t.sheet_rows)


def fields_only_in_master(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return I.fields_only_in_master(t.master_dictionary, t.sheet_rows, t.global_fields)


def fields_only_in_attachment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return I.fields_only_in_attachment(t.master_dictionary, t.sheet_rows, t.global_fields)


def attachment_match_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return I.attachment_match_report(t.master_dictionary, t.sheet_rows, t.global_fields)


def attachment_definition_patch(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return I.attachment_definition_patch(t.master_dictionary, t.sheet_rows, as_of)


def landed_attachment_files(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return I.landed_attachment_files(t.dictionary_attachments, t.sheet_rows)


def global_name_set(spark: SparkSession, root: str) -> DataFrame:
    return I.global_names(Tables(spark, root).global_fields)


def steward_submission_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return I.steward_submission_rows(t.sheet_rows, C.submitted_files(t.form_responses))


def rejected_submission_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return I.rejected_submission_rows(t.sheet_rows, C.submitted_files(t.form_responses))


def matched_submissions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return I.matched_submissions(steward_submission_rows(spark, root), t.master_dictionary)


def unmatched_submissions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return I.unmatched_submissions(steward_submission_rows(spark, root), t.master_dictionary)


def accept_steward_submissions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return I.accepted_submissions(steward_submission_rows(spark, root), t.master_dictionary)


def merge_steward_submissions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    merged = I.merge_submissions(t.master_dictionary, accept_steward_submissions(spark, root))
    return merged.select("columnid", "field_definition", "field_alias", "field_type_flag", "status", "date_last_changed", "field_documented")


def repeated_field_submissions(spark: SparkSession, root: str) -> DataFrame:
    return I.repeated_field_submissions(matched_submissions(spark, root))


# --- Reference SQL (DuckDB) -------------------------------------------------

_SHEET_SQL = """
hdr AS (
  SELECT path, sheet, len(cells) AS width,
    list_position(list_transform(cells, lambda x: trim(x)), 'Field Name') AS npos,
    list_position(list_transform(cells, lambda x: trim(x)), 'Definition') AS dpos
  FROM sheet_rows WHERE starts_with(path, 'attachments/') AND sheet = 'DataDictionary' AND row_index = 4
), tbl AS (SELECT * FROM hdr WHERE width > 3 AND npos IS NOT NULL AND dpos IS NOT NULL),
sheet AS (
  SELECT s.path, split_part(s.path, '/', 2) AS datasetid, s.row_index,
    s.cells[t.npos] AS field_name, s.cells[t.dpos] AS definition
  FROM sheet_rows s JOIN tbl t ON s.path = t.path AND s.sheet = t.sheet
  WHERE s.row_index > 4
), ks AS (SELECT *, lower(regexp_replace(field_name, '^\\s+|\\s+$', '', 'g')) AS k FROM sheet),
gn AS (
  SELECT DISTINCT lower(regexp_replace(n, '^\\s+|\\s+$', '', 'g')) AS g
  FROM (SELECT global_string AS n FROM global_fields UNION ALL SELECT field_name FROM global_fields) WHERE n IS NOT NULL
), parsed AS (SELECT DISTINCT datasetid FROM sheet),
mk AS (
  SELECT m.*, lower(regexp_replace(m.field_name, '^\\s+|\\s+$', '', 'g')) AS k FROM master_dictionary m
), sk AS (
  SELECT datasetid, k, bool_or(NOT regexp_matches(coalesce(definition, ''), '^\\s*$')) AS any_def
  FROM ks WHERE k IS NOT NULL GROUP BY ALL
), mm AS (
  SELECT mk.*, sk.k IS NOT NULL AS matched, coalesce(sk.any_def, false) AS any_def,
    mk.k IN (SELECT g FROM gn) AS is_gname
  FROM mk JOIN parsed USING (datasetid) LEFT JOIN sk ON sk.datasetid = mk.datasetid AND sk.k = mk.k
)"""

ATTACHED_DICTIONARY_ROWS_SQL = f"WITH {_SHEET_SQL} SELECT path, datasetid, row_index, field_name, definition FROM sheet"

ATTACHMENT_PARSE_FAILURES_SQL = """
WITH per AS (
  SELECT path,
    bool_or(sheet = 'DataDictionary') AS has_sheet,
    bool_or(sheet = 'DataDictionary' AND row_index = 4) AS has_hdr,
    bool_or(sheet = 'DataDictionary' AND row_index = 4 AND len(cells) > 3) AS wide,
    bool_or(sheet = 'DataDictionary' AND row_index = 4 AND len(cells) > 3
      AND list_position(list_transform(cells, lambda x: trim(x)), 'Field Name') IS NOT NULL
      AND list_position(list_transform(cells, lambda x: trim(x)), 'Definition') IS NOT NULL) AS named
  FROM sheet_rows WHERE starts_with(path, 'attachments/') GROUP BY path
)
SELECT path, split_part(path, '/', 2) AS datasetid,
  CASE WHEN NOT has_sheet THEN 'no DataDictionary sheet' WHEN NOT has_hdr THEN 'no header row'
       WHEN NOT wide THEN 'too few columns' ELSE 'missing headers' END AS reason
FROM per WHERE NOT named
"""

ATTACHMENT_WORKLIST_SQL = f"""
WITH {_SHEET_SQL},
c AS (
  SELECT datasetid, dataset_name, attachment_url, count(*) AS field_count FROM master_dictionary
  WHERE data_dictionary_attached AND NOT regexp_matches(coalesce(attachment_url, ''), '^\\s*$') GROUP BY ALL
), f AS (
  SELECT *, CASE WHEN strpos(attachment_url, '&filename=') > 0
    THEN substr(attachment_url, strpos(attachment_url, '&filename=') + 10) END AS file_name FROM c
)
SELECT datasetid, dataset_name, attachment_url, file_name, field_count,
  CASE WHEN regexp_matches(attachment_url, '.xlsx') THEN
         CASE WHEN file_name IS NULL OR NOT EXISTS (SELECT 1 FROM tbl WHERE tbl.path = 'attachments/' || f.datasetid || '/' || f.file_name)
              THEN 'other' ELSE 'xlsx' END
       WHEN regexp_matches(attachment_url, '.pdf') THEN 'pdf' ELSE 'other' END AS kind
FROM f
"""

FIELDS_ONLY_IN_MASTER_SQL = f"""
WITH {_SHEET_SQL}
SELECT columnid, datasetid, dataset_name, field_name FROM mm
WHERE global_field IS NOT TRUE AND NOT coalesce(is_gname, false) AND (NOT matched OR NOT any_def)
"""

FIELDS_ONLY_IN_ATTACHMENT_SQL = f"""
WITH {_SHEET_SQL},
names AS (SELECT datasetid, max(dataset_name) AS dataset_name FROM master_dictionary GROUP BY 1)
SELECT CAST(NULL AS VARCHAR) AS columnid, ks.datasetid, names.dataset_name, ks.field_name, ks.path, ks.row_index
FROM ks LEFT JOIN names USING (datasetid)
WHERE ks.field_name IS NOT NULL AND ks.k NOT IN (SELECT g FROM gn)
  AND NOT EXISTS (SELECT 1 FROM mk WHERE mk.datasetid = ks.datasetid AND mk.k = ks.k)
"""

ATTACHMENT_MATCH_REPORT_SQL = f"""
WITH {_SHEET_SQL},
ms AS (
  SELECT datasetid, count(*) FILTER (WHERE matched) AS matched_cnt,
    count(*) FILTER (WHERE global_field IS NOT TRUE AND NOT coalesce(is_gname, false) AND (NOT matched OR NOT any_def)) AS only_in_master,
    count(*) FILTER (WHERE global_field IS NOT TRUE AND NOT coalesce(is_gname, false)) AS tot_fields_in_master,
    max(dataset_name) AS dataset_name
  FROM mm GROUP BY 1
), ss AS (
  SELECT datasetid, count(*) FILTER (WHERE k NOT IN (SELECT g FROM gn)) AS tot_fields_in_attch,
    count(*) FILTER (WHERE k NOT IN (SELECT g FROM gn)
      AND NOT EXISTS (SELECT 1 FROM mk WHERE mk.datasetid = ks.datasetid AND mk.k = ks.k)) AS only_in_attached
  FROM ks WHERE field_name IS NOT NULL GROUP BY 1
)
SELECT p.datasetid, ms.dataset_name, coalesce(matched_cnt, 0) AS matched_cnt, coalesce(only_in_master, 0) AS only_in_master,
  coalesce(tot_fields_in_attch, 0) AS tot_fields_in_attch, coalesce(only_in_attached, 0) AS only_in_attached,
  coalesce(tot_fields_in_master, 0) AS tot_fields_in_master
FROM parsed p LEFT JOIN ms USING (datasetid) LEFT JOIN ss USING (datasetid)
"""

ATTACHMENT_DEFINITION_PATCH_SQL = f"""
WITH {_SHEET_SQL},
best AS (
  SELECT datasetid, k, arg_max(definition, struct_pack(p := path, r := row_index)) AS d FROM ks
  WHERE k IS NOT NULL AND NOT regexp_matches(coalesce(definition, ''), '^\\s*$') GROUP BY ALL
)
SELECT mk.columnid, best.d AS field_definition, 'Complete' AS status, TIMESTAMP '2027-01-01 00:00:00' AS date_last_changed
FROM mk JOIN best ON best.datasetid = mk.datasetid AND best.k = mk.k
WHERE coalesce(mk.status, '') <> 'Complete'
"""

LANDED_ATTACHMENT_FILES_SQL = """
SELECT attachment_id, dataset_id, name, 'attachments/' || dataset_id || '/' || name AS path
FROM dictionary_attachments a
WHERE data_dictionary_attached AND EXISTS (SELECT 1 FROM sheet_rows s WHERE s.path = 'attachments/' || a.dataset_id || '/' || a.name)
"""

GLOBAL_NAME_SET_SQL = """
SELECT DISTINCT lower(regexp_replace(n, '^\\s+|\\s+$', '', 'g')) AS global_name
FROM (SELECT global_string AS n FROM global_fields UNION ALL SELECT field_name FROM global_fields) WHERE n IS NOT NULL
"""

_SUBMISSION_SQL = """
fa AS (SELECT response_id, submitted_at, unnest(map_values(responses)) AS v FROM form_responses),
fl AS (
  SELECT * FROM fa WHERE starts_with(regexp_replace(v, '^\\s+', ''), '[') AND json_valid(v) AND json_type(v::JSON) = 'ARRAY'
), fe AS (SELECT response_id, submitted_at, unnest(json_extract(v::JSON, '$[*]')) AS el FROM fl),
files AS (
  SELECT DISTINCT response_id, submitted_at, json_extract_string(el, '$.id') || '_' || json_extract_string(el, '$.filename') AS file_name
  FROM fe WHERE json_type(el) = 'OBJECT' AND json_extract_string(el, '$.id') IS NOT NULL
    AND json_extract_string(el, '$.filename') IS NOT NULL
), ft AS (
  SELECT file_name,
    max(CASE WHEN regexp_full_match(submitted_at, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?Z?')
        THEN try_cast(regexp_replace(submitted_at, 'Z$', '') AS TIMESTAMP) END) AS submitted_at
  FROM files GROUP BY 1
), up AS (
  SELECT * FROM sheet_rows WHERE starts_with(path, 'uploads/') AND sheet <> 'Dataset Summary'
), hd AS (
  SELECT path, sheet, list_transform(cells, lambda x: CASE trim(x)
      WHEN 'columnID' THEN 'columnid' WHEN 'Dataset Name' THEN 'dataset_name'
      WHEN 'Open Data Portal URL' THEN 'open_data_portal_url' WHEN 'Field Name' THEN 'field_name'
      WHEN 'Field Type' THEN 'field_type' WHEN 'Field Definition' THEN 'field_definition'
      WHEN 'Field Alias' THEN 'field_alias' WHEN 'Field Type Flag' THEN 'field_type_flag' ELSE trim(x) END) AS h
  FROM up WHERE row_index = 0
), body AS (
  SELECT b.path, b.sheet, b.row_index,
    b.cells[list_position(hd.h, 'columnid')] AS columnid,
    b.cells[list_position(hd.h, 'dataset_name')] AS dataset_name,
    b.cells[list_position(hd.h, 'field_name')] AS field_name,
    b.cells[list_position(hd.h, 'field_type')] AS field_type,
    b.cells[list_position(hd.h, 'field_definition')] AS field_definition,
    b.cells[list_position(hd.h, 'field_alias')] AS field_alias,
    b.cells[list_position(hd.h, 'field_type_flag')] AS field_type_flag
  FROM up b LEFT JOIN hd ON hd.path = b.path AND hd.sheet = b.sheet WHERE b.row_index > 0
), judged AS (
  SELECT body.*, ft.submitted_at,
    CASE WHEN ft.file_name IS NULL THEN 'no response'
         WHEN regexp_matches(coalesce(columnid, ''), '^\\s*$') THEN 'no columnid'
         WHEN regexp_matches(coalesce(field_definition, ''), '^\\s*$') AND regexp_matches(coalesce(field_alias, ''), '^\\s*$')
              AND regexp_matches(coalesce(field_type_flag, ''), '^\\s*$') THEN 'no content' END AS reason
  FROM body LEFT JOIN ft ON ft.file_name = substr(body.path, 9)
), subs AS (
  SELECT path, sheet, row_index, columnid, dataset_name, field_name, field_type, field_definition, field_alias,
    field_type_flag, 'Submitted by Steward' AS status, submitted_at,
    NOT regexp_matches(coalesce(field_definition, ''), '^\\s*$') AS field_documented
  FROM judged WHERE reason IS NULL
), routed AS (
  SELECT s.*, m.columnid IS NOT NULL AS known,
    coalesce(m.datasetid, '') <> '#N/A' AND m.do_not_process IS NOT TRUE AND m.global_field IS NOT TRUE AS workable,
    coalesce(m.status, '') IN ('Complete', 'Do Not Process') AS protected,
    m.status AS mstatus, m.date_last_changed AS mchanged
  FROM subs s LEFT JOIN master_dictionary m ON m.columnid = s.columnid
), matched AS (
  SELECT path, sheet, row_index, columnid, field_definition, field_alias, field_type_flag, status,
    submitted_at AS date_last_changed, field_documented, mstatus, mchanged
  FROM routed WHERE known AND workable AND NOT protected
), accepted AS (
  SELECT * FROM matched
  WHERE coalesce(mstatus, '') NOT IN ('Submitted by Steward', 'Submitted by Coordinator')
     OR (date_last_changed IS NOT NULL AND (mchanged IS NULL
         OR date_trunc('minute', date_last_changed) > date_trunc('minute', mchanged)))
)"""

STEWARD_SUBMISSION_ROWS_SQL = f"WITH {_SUBMISSION_SQL} SELECT * FROM subs"

REJECTED_SUBMISSION_ROWS_SQL = f"WITH {_SUBMISSION_SQL} SELECT path, sheet, row_index, reason FROM judged WHERE reason IS NOT NULL"

MATCHED_SUBMISSIONS_SQL = f"WITH {_SUBMISSION_SQL} SELECT * EXCLUDE (mstatus, mchanged) FROM matched"

UNMATCHED_SUBMISSIONS_SQL = f"""WITH {_SUBMISSION_SQL}
SELECT path, sheet, row_index, columnid, dataset_name, field_name, field_type, field_definition FROM routed
WHERE NOT (known AND (workable OR protected))
  AND NOT regexp_matches(coalesce(columnid, ''), '^\\s*$') AND NOT regexp_matches(coalesce(dataset_name, ''), '^\\s*$')
  AND NOT regexp_matches(coalesce(field_name, ''), '^\\s*$') AND NOT regexp_matches(coalesce(field_type, ''), '^\\s*$')
  AND NOT regexp_matches(coalesce(field_definition, ''), '^\\s*$')
"""

ACCEPT_STEWARD_SUBMISSIONS_SQL = f"WITH {_SUBMISSION_SQL} SELECT * EXCLUDE (mstatus, mchanged) FROM accepted"

MERGE_STEWARD_SUBMISSIONS_SQL = f"""WITH {_SUBMISSION_SQL},
o AS (
  SELECT *, struct_pack(t := coalesce(date_last_changed, TIMESTAMP '0001-01-01'), p := path, r := row_index) AS ord
  FROM accepted
), per AS (
  SELECT columnid,
    arg_max(field_definition, ord) FILTER (WHERE NOT regexp_matches(coalesce(field_definition, ''), '^\\s*$')) AS d,
    arg_max(field_alias, ord) FILTER (WHERE NOT regexp_matches(coalesce(field_alias, ''), '^\\s*$')) AS a,
    arg_max(field_type_flag, ord) FILTER (WHERE NOT regexp_matches(coalesce(field_type_flag, ''), '^\\s*$')) AS f,
    arg_max(date_last_changed, ord) AS t
  FROM o GROUP BY 1
)
SELECT m.columnid, coalesce(per.d, m.field_definition) AS field_definition,
  coalesce(per.a, m.field_alias) AS field_alias, coalesce(per.f, m.field_type_flag) AS field_type_flag,
  CASE WHEN per.columnid IS NOT NULL THEN 'Submitted by Steward' ELSE m.status END AS status,
  CASE WHEN per.columnid IS NOT NULL THEN per.t ELSE m.date_last_changed END AS date_last_changed,
  CASE WHEN per.columnid IS NOT NULL AND NOT regexp_matches(coalesce(coalesce(per.d, m.field_definition), ''), '^\\s*$')
       THEN true ELSE m.field_documented END AS field_documented
FROM master_dictionary m LEFT JOIN per ON per.columnid = m.columnid
"""

REPEATED_FIELD_SUBMISSIONS_SQL = f"""WITH {_SUBMISSION_SQL}
SELECT columnid, count(*) AS submission_count, count(DISTINCT path) AS file_count,
  min(date_last_changed) AS first_at, max(date_last_changed) AS last_at
FROM matched GROUP BY 1 HAVING count(*) > 1
"""
