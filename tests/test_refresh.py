"""The full refresh: every load lands whole, a second refresh over its own output changes nothing, stages see each
other's tables, and a failing stage leaves the published tables alone."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fieldbook import schemas
from fieldbook.operators import intake
from fieldbook.operators import dictionary
from fieldbook.plans.refresh import rebuilt, refresh, settled
from fieldbook.schemas import TABLES
from fieldbook.sources.tables import Tables
from tests.helpers import frame, rows_of
from tests.oracle import data_root


def _root_with(first_root, replacements):
    folder = tempfile.mkdtemp(prefix="refresh-root-")
    for name in TABLES:
        target = replacements.get(name, os.path.join(first_root, f"{name}.parquet"))
        os.symlink(target, os.path.join(folder, f"{name}.parquet"))
    return folder


def test_second_refresh_is_a_fixpoint(spark):
    root = data_root("sf0.001")
    out1, out2 = tempfile.mkdtemp(prefix="refresh-1-"), tempfile.mkdtemp(prefix="refresh-2-")
    receipts = refresh(spark, root, out1).collect()
    assert all(r.success and r.source_rows == r.loaded_rows and os.path.exists(r.path) for r in receipts)
    root2 = _root_with(root, {name: os.path.join(out1, f"{name}.parquet") for name in ("master_dictionary", "asset_fields", "dictionary_attachments")})
    refresh(spark, root2, out2)
    # Definitions come in after documented fields are marked, so the next run marks the fields that got one.
    first, second = (Tables(spark, out).master_dictionary for out in (out1, out2))
    assert rows_of(first.drop("field_documented")) == rows_of(second.drop("field_documented"))
    marked = second.join(first.withColumnRenamed("field_documented", "before"), "columnid").where(~F.col("field_documented").eqNullSafe(F.col("before")))
    assert marked.where(~F.col("field_documented") | F.coalesce(second.field_definition, F.lit("")).isin("", " ")).count() == 0


def test_tombstone_mode_marks_instead_of_deleting(spark):
    root, out = data_root("sf0.001"), tempfile.mkdtemp(prefix="refresh-t-")
    refresh(spark, root, out, stale="tombstone")
    before, after, fields = Tables(spark, root).master_dictionary, Tables(spark, out).master_dictionary, Tables(spark, out).asset_fields
    assert before.join(after, "columnid", "left_anti").count() == 0
    gone = after.join(fields, "columnid", "left_anti")
    open_ = F.coalesce("status", F.lit("")).isin("", "For Review by Steward", "Entered on Portal") & (F.coalesce("datasetid", F.lit("")) != "#N/A")
    assert gone.where(open_).count() > 0 and gone.where(open_ & ~F.col("privateordeleted")).count() == 0


@pytest.fixture
def small_root(spark):
    """Tables made up for the test: one dataset with two fields and a dictionary that was attached just now."""
    column = lambda i, name: {"id": i, "name": name, "fieldName": name.lower(), "dataTypeName": "text", "renderTypeName": "text", "description": None}
    attached = {"assetId": "a1", "blobId": None, "filename": "datadict.xlsx", "name": "datadict.xlsx"}
    cells = [["", "", "", ""]] * 4 + [["Field Name", "Definition", "Type", "Notes"], ["Tree", "A woody plant", "", ""]]
    steward = [["columnid", "field_definition"], ["ds_year", "Year of planting"]]
    rows = {
        "catalog_views": [{"id": "ds", "name": "Trees", "viewType": "tabular", "flags": [], "createdAt": 0, "viewLastModified": 1,
                           "columns": [column(1, "Tree"), column(2, "Year")], "metadata": {"custom_fields": None, "attachments": [attached]}}],
        "sheet_rows": [{"path": "attachments/ds/datadict.xlsx", "sheet": "DataDictionary", "row_index": i, "cells": c} for i, c in enumerate(cells)]
        + [{"path": "uploads/7_s.xlsx", "sheet": "Trees", "row_index": i, "cells": c} for i, c in enumerate(steward)],
        "form_responses": [{"response_id": 1, "submitted_at": None, "responses": {"q": '[{"id": "7", "filename": "s.xlsx"}]'}}],
        "migrations": [{"dataset_id": "ds", "nbe_id": "table-1"}],
        "master_dictionary": [
            {"columnid": "ds_year", "datasetid": "ds", "status": "Submitted by Steward", "field_definition": "Old", "do_not_process": False},
            {"columnid": "gone_x", "datasetid": "gone", "status": ""}],
    }
    folder = tempfile.mkdtemp(prefix="refresh-small-")
    for name, schema in TABLES.items():
        frame(spark, schema, rows.get(name, [])).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_new_fields_and_attachments_count_in_the_same_run(spark, small_root):
    refresh(spark, small_root, small_root, as_of="2027-02-03 00:00:00")
    master = Tables(spark, small_root).master_dictionary
    assert rows_of(master, "columnid", "nbeid", "status", "field_definition", "data_dictionary_attached") == [
        ("ds_tree", "table-1", "Complete", "A woody plant", True), ("ds_year", "table-1", "Submitted by Steward", "Old", True)]
    assert rows_of(Tables(spark, small_root).dictionary_attachments, "attachment_id") == [("a1",)]


def test_a_submission_without_a_time_leaves_none_in_the_master(spark):
    master = frame(spark, schemas.MASTER_DICTIONARY, [{"columnid": "a", "status": "", "date_last_changed": None}, {"columnid": "b", "status": "Complete"}])
    accepted = master.where("columnid = 'a'").selectExpr(
        "'p' path", "0L row_index", "columnid", "'New' field_definition", "'' field_alias", "'' field_type_flag", "timestamp(null) date_last_changed")
    dated = master.withColumn("date_last_changed", F.timestamp_seconds(F.lit(0)))
    merged = intake.merge_submissions(dated, accepted)
    assert merged.columns == master.columns
    assert [(r.columnid, r.field_definition, r.date_last_changed is None) for r in merged.orderBy("columnid").collect()] == [("a", "New", True), ("b", None, False)]


def test_a_failing_stage_leaves_the_published_tables(spark, small_root, monkeypatch):
    names = ("asset_fields", "dictionary_attachments", "master_dictionary")
    before = {name: rows_of(Tables(spark, small_root)[name]) for name in names}

    def fails(*_):
        raise ValueError("made up for the test")

    monkeypatch.setattr(intake, "merge_submissions", fails)
    with pytest.raises(ValueError):
        refresh(spark, small_root, small_root)
    assert {name: rows_of(Tables(spark, small_root)[name]) for name in names} == before


def _exchanges_above(plan, scan_of):
    """How often the rows of a scan are shuffled, by a printed plan: the exchanges it stands under."""
    above = []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [(d, node) for d, node in above if d < depth] + [(depth, line)]
        if "Scan" in line and scan_of in line:
            return sum(" Exchange " in f" {node.lstrip(' :+-')}" for _, node in above)
    raise AssertionError(f"no scan of {scan_of}")


def test_the_master_is_shuffled_once_before_submissions(spark, small_root, capsys):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.debug.maxToStringFields": "100"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        refresh(spark, small_root, small_root)
        t = Tables(spark, small_root)
        built = dictionary.build_master_dictionary(
            t.asset_fields, t.asset_inventory, t.dataset_inventory, t.dictionary_attachments, t.dept_coordinators,
            t.department_lookup, t.global_fields, t.global_field_defs, t.exclusion_lists)
        sent = frame(spark, TABLES["master_dictionary"], []).select("columnid")
        rows = rebuilt(t.master_dictionary, built, t.asset_fields, t.migrations, t.sheet_rows, sent)
        settled(rows, "2027-02-03 00:00:00").explain()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert _exchanges_above(capsys.readouterr().out, "field_type_flag#") == 1


def test_repeated_and_nameless_columns(spark, small_root):
    """Made-up columns: of two with one API name the first counts, and one without a name keeps the master's."""
    column = lambda i, name, api: {"id": i, "name": name, "fieldName": api, "dataTypeName": "text", "renderTypeName": "text", "description": None}
    views = frame(spark, TABLES["catalog_views"], [
        {"id": "ds", "name": "Trees", "viewType": "tabular", "flags": [], "createdAt": 0, "viewLastModified": 1,
         "columns": [column(3, "Later", "year"), column(2, "Year", "year"), column(1, None, "leaf")]}])
    master = frame(spark, TABLES["master_dictionary"], [{"columnid": "ds_leaf", "datasetid": "ds", "field_name": "Tree", "status": ""}])
    folder, out = tempfile.mkdtemp(prefix="refresh-names-"), tempfile.mkdtemp(prefix="refresh-out-")
    views.write.parquet(os.path.join(folder, "views"))
    master.write.parquet(os.path.join(folder, "master"))
    root = _root_with(small_root, {"catalog_views": os.path.join(folder, "views"), "master_dictionary": os.path.join(folder, "master")})
    refresh(spark, root, out)
    assert rows_of(Tables(spark, out).master_dictionary, "columnid", "field_name", "nbeid", "field_definition") == [
        ("ds_leaf", "Tree", "table-1", "A woody plant"), ("ds_year", "Year", "table-1", "Year of planting")]


def test_submissions_are_worked_out_once(spark, small_root, monkeypatch):
    """Every stage reads the stored submissions, not the sheets again."""
    out, read = tempfile.mkdtemp(prefix="refresh-once-"), []
    for name in ("unmatched_submissions", "accepted_submissions"):
        stage = getattr(intake, name)
        monkeypatch.setattr(intake, name, lambda rows, master, stage=stage: read.append(rows.inputFiles()) or stage(rows, master))
    refresh(spark, small_root, out)
    assert len(read) == 2 and all(files and all(out in f for f in files) for files in read)
