"""Definition intake: attached data-dictionary workbooks and steward submissions.

Workbooks arrive as a long table of sheet rows ``(path, sheet, row_index,
cells)``.  A header row is located per sheet and joined back to the body
rows by ``(path, sheet)``; cells are then picked by header position with
``try_element_at``, so no Python runs per row.  Matching between sheet rows
and master fields never forms pairs: one side is first reduced to one row per
match key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook import status as S
from fieldbook.functions.columns import (
    file_kind, file_name_from_url, is_true, is_white, match_key, not_true, parse_iso_time, to_minute,
)

ATTACHMENT_PREFIX = "attachments/"
UPLOAD_PREFIX = "uploads/"
DICTIONARY_SHEET = "DataDictionary"
SUMMARY_SHEET = "Dataset Summary"
ATTACHMENT_HEADER_ROW = 4
NAME_HEADER = "Field Name"
DEFINITION_HEADER = "Definition"

# Steward sheet headers: display form to column name.  The column names
# themselves are accepted as headers too.
SUBMISSION_HEADERS = {
    "columnID": "columnid",
    "Dataset Name": "dataset_name",
    "Open Data Portal URL": "open_data_portal_url",
    "Field Name": "field_name",
    "Field Type": "field_type",
    "Field Definition": "field_definition",
    "Field Alias": "field_alias",
    "Field Type Flag": "field_type_flag",
}
SUBMISSION_COLUMNS = ("columnid", "dataset_name", "field_name", "field_type", "field_definition", "field_alias",
                      "field_type_flag")


def _trimmed(cells: Column) -> Column:
    return F.transform(cells, lambda x: F.trim(x))


def _cell(cells: Column, pos: Column) -> Column:
    return F.when(pos > 0, F.try_element_at(cells, pos.cast("int")))


# --- Attached data dictionaries ---------------------------------------------

def dictionary_headers(sheet_rows: DataFrame) -> DataFrame:
    """Header rows of attached dictionary sheets, with the positions of the name and definition columns."""
    hdr = sheet_rows.where(
        F.col("path").startswith(ATTACHMENT_PREFIX) & (F.col("sheet") == DICTIONARY_SHEET)
        & (F.col("row_index") == ATTACHMENT_HEADER_ROW)
    )
    t = _trimmed(F.col("cells"))
    return hdr.select(
        "path", "sheet",
        F.size("cells").alias("_width"),
        F.array_position(t, NAME_HEADER).alias("_name_pos"),
        F.array_position(t, DEFINITION_HEADER).alias("_def_pos"),
    )


def attached_dictionary_rows(sheet_rows: DataFrame) -> DataFrame:
    """One row per field listed in an attached dictionary table, with its name and definition."""
    tables = dictionary_headers(sheet_rows).where(
        (F.col("_width") > 3) & (F.col("_name_pos") > 0) & (F.col("_def_pos") > 0)
    )
    body = sheet_rows.where(
        F.col("path").startswith(ATTACHMENT_PREFIX) & (F.col("sheet") == DICTIONARY_SHEET)
        & (F.col("row_index") > ATTACHMENT_HEADER_ROW)
    )
    rows = body.join(tables, ["path", "sheet"])
    return rows.select(
        "path",
        F.split_part(F.col("path"), F.lit("/"), F.lit(2)).alias("datasetid"),
        "row_index",
        _cell(F.col("cells"), F.col("_name_pos")).alias("field_name"),
        _cell(F.col("cells"), F.col("_def_pos")).alias("definition"),
    )


def attachment_parse_failures(sheet_rows: DataFrame) -> DataFrame:
    """Landed attachment files without a parsable dictionary table, with the first reason that applies."""
    files = sheet_rows.where(F.col("path").startswith(ATTACHMENT_PREFIX))
    is_dd = F.col("sheet") == DICTIONARY_SHEET
    is_hdr = is_dd & (F.col("row_index") == ATTACHMENT_HEADER_ROW)
    t = _trimmed(F.col("cells"))
    both = (F.array_position(t, NAME_HEADER) > 0) & (F.array_position(t, DEFINITION_HEADER) > 0)
    per = files.groupBy("path").agg(
        F.max(is_dd).alias("_has_sheet"),
        F.max(is_hdr).alias("_has_hdr"),
        F.max(F.when(is_hdr, F.size("cells") > 3)).alias("_wide"),
        F.max(F.when(is_hdr & (F.size("cells") > 3), both)).alias("_named"),
    )
    reason = (
        F.when(~F.col("_has_sheet"), F.lit("no DataDictionary sheet"))
        .when(~F.col("_has_hdr"), F.lit("no header row"))
        .when(~F.coalesce(F.col("_wide"), F.lit(False)), F.lit("too few columns"))
        .when(~F.coalesce(F.col("_named"), F.lit(False)), F.lit("missing headers"))
    )
    return per.select(
        "path", F.split_part(F.col("path"), F.lit("/"), F.lit(2)).alias("datasetid"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def attachment_worklist(master: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Attached dictionaries with their field counts, routed to xlsx, pdf or other handling."""
    attached = master.where(is_true("data_dictionary_attached") & ~is_white("attachment_url"))
    counts = attached.groupBy("datasetid", "dataset_name", "attachment_url").agg(F.count(F.lit(1)).alias("field_count"))
    tables = dictionary_headers(sheet_rows).where(
        (F.col("_width") > 3) & (F.col("_name_pos") > 0) & (F.col("_def_pos") > 0)
    ).select("path").distinct().withColumn("_parsed", F.lit(True))
    w = counts.withColumn("file_name", file_name_from_url("attachment_url")).withColumn(
        "path", F.concat(F.lit(ATTACHMENT_PREFIX), F.col("datasetid"), F.lit("/"), F.col("file_name"))
    )
    w = w.join(tables, "path", "left")
    kind = file_kind("attachment_url")
    kind = F.when((kind == "xlsx") & (F.col("file_name").isNull() | F.col("_parsed").isNull()), F.lit("other")).otherwise(kind)
    return w.select("datasetid", "dataset_name", "attachment_url", "file_name", "field_count", kind.alias("kind"))


def global_names(global_fields: DataFrame) -> DataFrame:
    """Distinct match keys of every global spelling and global name."""
    both = global_fields.select(F.explode(F.array("global_string", "field_name")).alias("_n"))
    return both.where(F.col("_n").isNotNull()).select(match_key("_n").alias("global_name")).distinct()


def _keyed_sheet(sheet_rows: DataFrame) -> DataFrame:
    return attached_dictionary_rows(sheet_rows).withColumn("_key", match_key("field_name"))


def _sheet_keys(sheet: DataFrame) -> DataFrame:
    """One row per (datasetid, key) of the sheets: whether any of its rows carries a definition."""
    return sheet.where(F.col("_key").isNotNull()).groupBy("datasetid", "_key").agg(
        F.max(~is_white("definition")).alias("_any_def")
    )


def _master_matches(master: DataFrame, sheet: DataFrame) -> DataFrame:
    """Master rows of parsed datasets, each with whether it matches a sheet row and whether a match has a definition."""
    parsed = sheet.select("datasetid").distinct()
    m = master.join(parsed, "datasetid", "left_semi").withColumn("_key", match_key("field_name"))
    return m.join(_sheet_keys(sheet), ["datasetid", "_key"], "left").withColumn(
        "_matched", F.col("_any_def").isNotNull()
    )


def _with_global_flag(df: DataFrame, names: DataFrame, key: str = "_key") -> DataFrame:
    g = names.select(F.col("global_name").alias(key)).withColumn("_is_global_name", F.lit(True))
    return df.join(g, key, "left").withColumn("_global_name", F.col("_is_global_name").isNotNull()).drop("_is_global_name")


def fields_only_in_master(master: DataFrame, sheet_rows: DataFrame, global_fields: DataFrame) -> DataFrame:
    """Non-global master fields of parsed datasets that their attached dictionary does not define."""
    m = _with_global_flag(_master_matches(master, _keyed_sheet(sheet_rows)), global_names(global_fields))
    return m.where(
        not_true("global_field") & ~F.col("_global_name") & (~F.col("_matched") | ~F.coalesce(F.col("_any_def"), F.lit(False)))
    ).select("columnid", "datasetid", "dataset_name", "field_name")


def fields_only_in_attachment(master: DataFrame, sheet_rows: DataFrame, global_fields: DataFrame) -> DataFrame:
    """Fields an attached dictionary lists that the dataset's master rows lack."""
    sheet = _with_global_flag(_keyed_sheet(sheet_rows).where(F.col("field_name").isNotNull()), global_names(global_fields))
    mkeys = master.select("datasetid", match_key("field_name").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    names = master.groupBy("datasetid").agg(F.max("dataset_name").alias("dataset_name"))
    only = sheet.where(~F.col("_global_name")).join(mkeys, ["datasetid", "_key"], "left_anti")
    return only.join(names, "datasetid", "left").select(
        F.lit(None).cast("string").alias("columnid"), "datasetid", "dataset_name", "field_name", "path", "row_index"
    )


def attachment_match_report(master: DataFrame, sheet_rows: DataFrame, global_fields: DataFrame) -> DataFrame:
    """Per parsed dataset: matched fields, fields only on each side, and each side's total.

    Both sides are first reduced to one row per (dataset, match key) with
    the counts the report needs; one full outer join of those two small
    tables then gives every figure, so the sheet and the master are each
    read once and no sheet row is paired with a master row.
    """
    sheet = _keyed_sheet(sheet_rows).groupBy("datasetid", "_key").agg(
        F.count_if(F.col("field_name").isNotNull()).alias("_s_rows"),
        F.max(~is_white("definition")).alias("_any_def"),
        F.lit(True).alias("_in_sheet"),
    )
    mrows = master.select("datasetid", "dataset_name", "global_field", match_key("field_name").alias("_key"))
    mside = mrows.groupBy("datasetid", "_key").agg(
        F.count(F.lit(1)).alias("_m_rows"),
        F.count_if(not_true("global_field")).alias("_m_local"),
        F.max("dataset_name").alias("_name"),
        F.lit(True).alias("_in_master"),
    )
    both = sheet.join(mside, (sheet.datasetid == mside.datasetid) & (sheet._key == mside._key), "full").select(
        F.coalesce(sheet.datasetid, mside.datasetid).alias("datasetid"),
        F.coalesce(sheet._key, mside._key).alias("_key"),
        "_s_rows", "_any_def", "_in_sheet", "_m_rows", "_m_local", "_name", "_in_master",
    )
    both = _with_global_flag(both, global_names(global_fields))
    local = ~F.col("_global_name")
    in_sheet, in_master = F.col("_in_sheet").isNotNull(), F.col("_in_master").isNotNull()
    z = F.lit(0).cast("long")
    per = both.groupBy("datasetid").agg(
        F.max(in_sheet).alias("_parsed"),
        F.max("_name").alias("dataset_name"),
        F.sum(F.when(in_sheet & in_master, F.col("_m_rows")).otherwise(z)).alias("matched_cnt"),
        F.sum(F.when(local & in_master & (~in_sheet | ~F.coalesce(F.col("_any_def"), F.lit(False))), F.col("_m_local"))
              .otherwise(z)).alias("only_in_master"),
        F.sum(F.when(local & in_sheet, F.col("_s_rows")).otherwise(z)).alias("tot_fields_in_attch"),
        F.sum(F.when(local & in_sheet & ~in_master, F.col("_s_rows")).otherwise(z)).alias("only_in_attached"),
        F.sum(F.when(local & in_master, F.col("_m_local")).otherwise(z)).alias("tot_fields_in_master"),
    )
    return per.where(F.col("_parsed")).select(
        "datasetid", "dataset_name",
        *[F.col(c).cast("long").alias(c) for c in ("matched_cnt", "only_in_master", "tot_fields_in_attch",
                                                    "only_in_attached", "tot_fields_in_master")],
    )


def with_attached_definition(master: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Master rows with ``_definition``, the one an attached dictionary gives them; null without one."""
    sheet = _keyed_sheet(sheet_rows).where(F.col("_key").isNotNull() & ~is_white("definition"))
    best = sheet.groupBy("datasetid", "_key").agg(
        F.max_by("definition", F.struct("path", "row_index")).alias("_definition")
    )
    return master.withColumn("_key", match_key("field_name")).join(best, ["datasetid", "_key"], "left").drop("_key")


def attachment_definition_patch(master: DataFrame, sheet_rows: DataFrame, as_of) -> DataFrame:
    """Patch giving matching, not yet complete master fields the attached dictionary's definition."""
    m = master.where(F.coalesce(F.col("status"), F.lit("")) != S.COMPLETE)
    return with_attached_definition(m, sheet_rows).where(F.col("_definition").isNotNull()).select(
        "columnid",
        F.col("_definition").alias("field_definition"),
        F.lit(S.COMPLETE).alias("status"),
        F.lit(as_of).cast("timestamp").alias("date_last_changed"),
    )


def landed_attachment_files(attachments: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Dictionary attachments whose workbook has landed, with its path."""
    landed = sheet_rows.select("path").distinct()
    a = attachments.where(is_true("data_dictionary_attached")).withColumn(
        "path", F.concat(F.lit(ATTACHMENT_PREFIX), F.col("dataset_id"), F.lit("/"), F.col("name"))
    )
    return a.join(landed, "path", "left_semi").select("attachment_id", "dataset_id", "name", "path")


# --- Steward submissions ----------------------------------------------------

def _upload_candidates(sheet_rows: DataFrame) -> DataFrame:
    """Body rows of steward sheets with their cells mapped to column names by the sheet's header row."""
    uploads = sheet_rows.where(F.col("path").startswith(UPLOAD_PREFIX) & (F.col("sheet") != SUMMARY_SHEET))
    mapping = F.create_map(*[x for k, v in SUBMISSION_HEADERS.items() for x in (F.lit(k), F.lit(v))])
    header = uploads.where(F.col("row_index") == 0).select(
        "path", "sheet",
        F.transform("cells", lambda x: F.coalesce(F.try_element_at(mapping, F.coalesce(F.trim(x), F.lit(""))), F.trim(x))).alias("_hdr"),
    )
    body = uploads.where(F.col("row_index") > 0).join(header, ["path", "sheet"], "left")
    cols = [_cell(F.col("cells"), F.coalesce(F.array_position("_hdr", c), F.lit(0))).alias(c) for c in SUBMISSION_COLUMNS]
    return body.select("path", "sheet", "row_index", *cols)


def _file_times(submitted_files: DataFrame) -> DataFrame:
    """Latest parsed submission time per landed file name."""
    return submitted_files.groupBy("file_name").agg(
        F.max(parse_iso_time("submitted_at")).alias("submitted_at"), F.lit(True).alias("_has_response")
    )


def _judged_rows(sheet_rows: DataFrame, submitted_files: DataFrame) -> DataFrame:
    rows = _upload_candidates(sheet_rows).withColumn("file_name", F.col("path").substr(F.lit(len(UPLOAD_PREFIX) + 1), F.lit(1 << 30)))
    rows = rows.join(_file_times(submitted_files), "file_name", "left")
    no_content = is_white("field_definition") & is_white("field_alias") & is_white("field_type_flag")
    reason = (
        F.when(F.col("_has_response").isNull(), F.lit("no response"))
        .when(is_white("columnid"), F.lit("no columnid"))
        .when(no_content, F.lit("no content"))
    )
    return rows.withColumn("reason", reason)


def steward_submission_rows(sheet_rows: DataFrame, submitted_files: DataFrame) -> DataFrame:
    """Steward sheet rows that supply a definition, alias or flag, with their submission time."""
    rows = _judged_rows(sheet_rows, submitted_files).where(F.col("reason").isNull())
    return rows.select(
        "path", "sheet", "row_index", *SUBMISSION_COLUMNS,
        F.lit(S.SUBMITTED_BY_STEWARD).alias("status"),
        "submitted_at",
        (~is_white("field_definition")).alias("field_documented"),
    )


def rejected_submission_rows(sheet_rows: DataFrame, submitted_files: DataFrame) -> DataFrame:
    """Steward sheet rows that cannot become submissions, with the reason."""
    rows = _judged_rows(sheet_rows, submitted_files).where(F.col("reason").isNotNull())
    return rows.select("path", "sheet", "row_index", "reason")


def _workable(master: DataFrame) -> Column:
    return (F.coalesce(F.col("datasetid"), F.lit("")) != "#N/A") & not_true("do_not_process") & not_true("global_field")


def _routed(submissions: DataFrame, master: DataFrame) -> DataFrame:
    """Each submission row with whether its id is a workable master field and whether it is protected."""
    m = master.select(
        F.col("columnid").alias("_mid"),
        _workable(master).alias("_workable"),
        F.coalesce(F.col("status"), F.lit("")).isin(*S.SUBMISSION_PROTECTED).alias("_protected"),
        F.col("status").alias("_master_status"),
        F.col("date_last_changed").alias("_master_changed"),
    )
    return submissions.join(m, submissions.columnid == m._mid, "left")


MATCHED_COLUMNS = ("path", "sheet", "row_index", "columnid", "field_definition", "field_alias", "field_type_flag",
                   "status", "date_last_changed", "field_documented")


def _matched_with_state(submissions: DataFrame, master: DataFrame) -> DataFrame:
    """Matched rows carrying the master row's status and change time, from one lookup of the master."""
    r = _routed(submissions, master).where(F.col("_workable") & ~F.col("_protected"))
    return r.select(
        "path", "sheet", "row_index", "columnid", "field_definition", "field_alias", "field_type_flag",
        F.lit(S.SUBMITTED_BY_STEWARD).alias("status"),
        F.col("submitted_at").alias("date_last_changed"),
        "field_documented", "_master_status", "_master_changed",
    )


def matched_submissions(submissions: DataFrame, master: DataFrame) -> DataFrame:
    """Submission rows for workable, unprotected master fields."""
    return _matched_with_state(submissions, master).select(*MATCHED_COLUMNS)


def accepted_submissions(submissions: DataFrame, master: DataFrame) -> DataFrame:
    """Matched rows that may overwrite, routed and judged against one lookup of the master."""
    return _accepted(_matched_with_state(submissions, master))


def _accepted(matched: DataFrame) -> DataFrame:
    submitted = F.coalesce(F.col("_master_status"), F.lit("")).isin(*S.SUBMITTED)
    later = F.col("date_last_changed").isNotNull() & (
        F.col("_master_changed").isNull() | (to_minute("date_last_changed") > to_minute("_master_changed"))
    )
    return matched.where(~submitted | later).select(*MATCHED_COLUMNS)


def unmatched_submissions(submissions: DataFrame, master: DataFrame) -> DataFrame:
    """Complete submission rows whose id is neither a workable nor a protected master field."""
    r = _routed(submissions, master)
    known = F.coalesce(F.col("_workable"), F.lit(False)) | F.coalesce(F.col("_protected"), F.lit(False))
    complete = ~is_white("columnid") & ~is_white("dataset_name") & ~is_white("field_name") & ~is_white("field_type") & ~is_white("field_definition")
    return r.where(~known & complete).select(
        "path", "sheet", "row_index", "columnid", "dataset_name", "field_name", "field_type", "field_definition"
    )


def accept_submissions(matched: DataFrame, master: DataFrame) -> DataFrame:
    """Matched rows that may overwrite: a field already submitted yields only to a later minute."""
    m = master.select(
        F.col("columnid").alias("_mid"), F.col("status").alias("_master_status"),
        F.col("date_last_changed").alias("_master_changed"),
    )
    return _accepted(matched.join(m, matched.columnid == m._mid, "left"))


def merge_submissions(master: DataFrame, accepted: DataFrame) -> DataFrame:
    """The master, all its columns, with accepted rows applied: per column, the last populated value wins.

    A field's change time becomes that of its last row, also where that row has none.
    Rows of a field are ordered by time (nulls first), path and row index.
    ``max_by`` with a null ordering for blank cells picks, per column, the
    last row that has a value, as a partial aggregate.
    """
    order = F.struct("date_last_changed", "path", "row_index")
    per = accepted.groupBy("columnid").agg(
        *[F.max_by(c, F.when(~is_white(c), order)).alias(f"_new_{c}") for c in ("field_definition", "field_alias", "field_type_flag")],
        F.max_by("date_last_changed", order).alias("_new_changed"),
        F.lit(True).alias("_merged"),
    )
    j = master.join(per, "columnid", "left")
    merged = F.col("_merged").isNotNull()
    definition = F.coalesce(F.col("_new_field_definition"), F.col("field_definition"))
    return j.withColumns({
        "field_definition": definition,
        "field_alias": F.coalesce(F.col("_new_field_alias"), F.col("field_alias")),
        "field_type_flag": F.coalesce(F.col("_new_field_type_flag"), F.col("field_type_flag")),
        "status": F.when(merged, F.lit(S.SUBMITTED_BY_STEWARD)).otherwise(F.col("status")),
        "date_last_changed": F.when(merged, F.col("_new_changed")).otherwise(F.col("date_last_changed")),
        "field_documented": F.when(merged & ~is_white(definition), F.lit(True)).otherwise(F.col("field_documented")),
    }).select(master.columns)


def repeated_field_submissions(matched: DataFrame) -> DataFrame:
    """Fields submitted more than once, with how often, from how many files, and the time span."""
    return matched.groupBy("columnid").agg(
        F.count(F.lit(1)).alias("submission_count"),
        F.count_distinct("path").alias("file_count"),
        F.min("date_last_changed").alias("first_at"),
        F.max("date_last_changed").alias("last_at"),
    ).where(F.col("submission_count") > 1)


def apply_in_order(master: DataFrame, matched: DataFrame) -> DataFrame:
    """The master after applying matched rows one at a time in submission order.

    Rows are ordered by time, path and row index; rows without a time never
    apply.  A field already submitted takes a row only from a strictly later
    minute than its current change time, so, once a row applies, later rows
    of the same minute do not.  Hence the rows that apply are the first row of
    each minute, from every minute when the field was not yet submitted and
    only from minutes after its change time otherwise.  That closed form is
    computed with two partial aggregates instead of a sequential scan.
    """
    timed = matched.where(F.col("date_last_changed").isNotNull()).withColumn("_minute", to_minute("date_last_changed"))
    order = F.struct("date_last_changed", "path", "row_index")
    firsts = timed.groupBy("columnid", "_minute").agg(F.min_by(F.struct(*matched.columns), order).alias("_r")).select("_minute", "_r.*")
    m = master.select(
        F.col("columnid").alias("_mid"), F.col("status").alias("_mstatus"),
        to_minute("date_last_changed").alias("_mminute"),
    )
    j = firsts.join(m, firsts.columnid == m._mid)
    submitted = F.coalesce(F.col("_mstatus"), F.lit("")).isin(*S.SUBMITTED)
    applied = j.where(~submitted | F.col("_mminute").isNull() | (F.col("_minute") > F.col("_mminute")))
    per = applied.groupBy("columnid").agg(
        *[F.max_by(c, F.when(~is_white(c), order)).alias(f"_new_{c}") for c in ("field_definition", "field_alias", "field_type_flag")],
        F.max_by("date_last_changed", order).alias("_new_changed"),
        F.max(~is_white("field_definition")).alias("_documents"),
    )
    out = master.join(per, "columnid", "left")
    hit = F.col("_new_changed").isNotNull()
    return out.select(
        "columnid",
        F.coalesce(F.col("_new_field_definition"), F.col("field_definition")).alias("field_definition"),
        F.coalesce(F.col("_new_field_alias"), F.col("field_alias")).alias("field_alias"),
        F.coalesce(F.col("_new_field_type_flag"), F.col("field_type_flag")).alias("field_type_flag"),
        F.when(hit, F.lit(S.SUBMITTED_BY_STEWARD)).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.col("_new_changed")).otherwise(F.col("date_last_changed")).alias("date_last_changed"),
        F.when(hit & F.col("_documents"), F.lit(True)).otherwise(F.col("field_documented")).alias("field_documented"),
    )
