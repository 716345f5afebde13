"""Hand-worked cases for the rules, on small tables built here.

Names, addresses and texts below are made up for the tests.
"""

from datetime import datetime

from pyspark.sql import functions as F

from fieldbook import schemas
from fieldbook import status as S
from fieldbook.operators import audit as A
from fieldbook.operators import catalog as C
from fieldbook.operators import crosswalk as X
from fieldbook.operators import dictionary as D
from fieldbook.operators import intake as I
from fieldbook.operators.relational import apply_patch
from tests.helpers import fields, frame, master, rows_of, sheet

AS_OF = datetime(2027, 1, 1)


def view(**kw):
    base = {"name": "View", "viewType": "tabular", "flags": [], "createdAt": 1, "rowsUpdatedAt": 2,
            "viewLastModified": 10, "columns": []}
    return {**base, **kw}


def col(i, field, name=None, render="text", desc=None):
    return {"id": i, "name": name or field, "fieldName": field, "dataTypeName": "text", "renderTypeName": render,
            "description": desc}


def test_tabular_views_need_flags_but_an_empty_list_counts(spark):
    views = frame(spark, schemas.CATALOG_VIEWS, [
        view(id="aaaa-0001", flags=[], columns=[col(1, "a")]),
        view(id="aaaa-0002", flags=None, columns=[col(1, "b")]),
    ])
    assert rows_of(C.harvest_fields(views), "columnid") == [("aaaa-0001_a",)]


def test_geo_view_takes_layer_columns_and_skips_blank_api_names(spark):
    views = frame(spark, schemas.CATALOG_VIEWS, [
        view(id="g1", viewType="geo", childViews=["c1"], columns=[col(1, "placeholder")]),
        view(id="c1", name="Layer", flags=None, columns=[col(1, "the_geom", render="point"), col(2, "")]),
    ])
    out = C.harvest_fields(views).collect()
    assert [(r.columnid, r.systemid, r.dataset_name, r.data_type, r.childview, r.field_render_type) for r in out] == [
        ("g1_the_geom", "g1", "Layer", "geo", "c1", "geometry: point")
    ]


def test_latest_version_wins_whatever_the_order(spark):
    views = frame(spark, schemas.CATALOG_VIEWS, [
        view(id="v", viewLastModified=20, columns=[col(1, "new")]),
        view(id="v", viewLastModified=10, columns=[col(1, "old")]),
        view(id="v", viewLastModified=20, columns=[col(1, "new")]),
    ])
    assert rows_of(C.harvest_fields(views), "columnid") == [("v_new",)]


def test_repeated_columnid_keeps_the_smallest_column_id(spark):
    views = frame(spark, schemas.CATALOG_VIEWS, [view(id="v", columns=[col(7, "a", name="late"), col(3, "a", name="early")])])
    assert rows_of(C.harvest_fields(views), "field_name") == [("early",)]


def test_dictionary_flag_needs_datadict_in_the_file_name(spark):
    views = frame(spark, schemas.CATALOG_VIEWS, [view(id="v", metadata={"custom_fields": None, "attachments": [
        {"assetId": "a1", "blobId": None, "filename": "My_DataDict.xlsx", "name": "My_DataDict.xlsx"},
        {"assetId": "", "blobId": "b2", "filename": "data dictionary.pdf", "name": "dd.pdf"},
    ]})])
    out = rows_of(C.attachments(views), "attachment_id", "data_dictionary_attached")
    assert out == [("a1", True), ("b2", False)]


def test_backfill_does_not_carry_a_description_over(spark):
    inv = frame(spark, schemas.ASSET_INVENTORY, [{
        "u_id": "pub-1", "name": "Public", "type": "dataset", "publication_stage": "published", "public": "true",
        "derived_view": "false", "publishing_department": "Parks", "creation_date": 0, "last_update_date_data": 1000,
    }])
    views = frame(spark, schemas.CATALOG_VIEWS, [view(id="pub-1", flags=None, columns=[col(1, "a", desc="About a"), col(2, "b")])])
    out = rows_of(C.backfill_fields(inv, fields(spark, []), views), "columnid", "field_description")
    assert out == [("pub-1_a", "About a"), ("pub-1_b", "")]


def attachment(ds, url, flag=True):
    return {"attachment_id": url, "dataset_id": ds, "attachment_name": url, "name": url, "url": ds,
            "attachment_url": url, "data_dictionary_attached": flag}


def test_pick_attachments_keeps_the_only_one_or_the_xlsx_ones(spark):
    att = frame(spark, schemas.DICTIONARY_ATTACHMENTS, [
        attachment("A", "a.pdf"), attachment("B", "b.pdf"), attachment("B", "b.xlsx"), attachment("C", "c1.pdf"),
        attachment("C", "c2.pdf"), attachment("D", "d1.xlsx"), attachment("D", "d2.xlsx"),
    ])
    assert rows_of(D.pick_attachments(att), "dataset_id", "attachment_url") == [
        ("A", "a.pdf"), ("B", "b.xlsx"), ("D", "d1.xlsx"), ("D", "d2.xlsx")
    ]


def _build(spark, flds, inventory=(), lookup=(), globals_=(), defs=(), attachments=(), owners=(), **kw):
    return D.build_master_dictionary(
        flds,
        frame(spark, schemas.ASSET_INVENTORY, list(owners)),
        frame(spark, schemas.DATASET_INVENTORY, list(inventory)),
        frame(spark, schemas.DICTIONARY_ATTACHMENTS, list(attachments)),
        frame(spark, schemas.DEPT_COORDINATORS, []),
        frame(spark, schemas.DEPARTMENT_LOOKUP, list(lookup)),
        frame(spark, schemas.GLOBAL_FIELDS, list(globals_)),
        frame(spark, schemas.GLOBAL_FIELD_DEFS, list(defs)),
        **kw,
    )


def test_department_comes_from_inventory_then_lookup_then_blank(spark):
    flds = fields(spark, [
        {"systemid": "p", "field_name": "x", "department": "rec"},
        {"systemid": "q", "field_name": "x", "department": "rec"},
        {"systemid": "z", "field_name": "x", "department": "zoo"},
    ])
    built = _build(spark, flds,
                   inventory=[{"inventory_id": "1", "dataset_id": "p", "department_or_division": "Parks"},
                              {"inventory_id": "2", "dataset_id": "q", "department_or_division": ""}],
                   lookup=[{"department_string": "rec", "department_transform": "Parks"}])
    assert rows_of(built, "datasetid", "department") == [("p", "Parks"), ("q", "Parks"), ("z", "")]
    public = D.public_dictionary(D.refresh_master(master(spark, []), built))
    assert rows_of(public.where(F.col("datasetid") == "z"), "department") == [("zoo",)]


def test_build_global_match_is_case_sensitive_and_needs_a_definition_row(spark):
    flds = fields(spark, [{"field_name": "zip"}, {"field_name": "ZIP"}, {"field_name": "ward"}])
    built = _build(spark, flds,
                   globals_=[{"global_string": "zip", "field_name": "Zip Code"}, {"global_string": "ward", "field_name": "Ward"}],
                   defs=[{"global_field_name": "Zip Code", "global_field_definition": "Postal code"}])
    assert rows_of(built, "field_name", "global_field", "field_alias", "global_field_definition") == [
        ("ZIP", False, "", ""), ("ward", False, "", ""), ("zip", True, "Zip Code", "Postal code")
    ]


def test_documented_rules_differ_on_attachments(spark):
    flds = fields(spark, [{"field_name": "a"}])
    built = _build(spark, flds, attachments=[attachment("ds-1", "x.xlsx")])
    assert rows_of(built, "data_dictionary_attached", "field_documented") == [(True, False)]
    m = D.refresh_master(master(spark, []), built)
    assert rows_of(D.newly_documented(m), "columnid") == [("ds-1_a",)]


def test_half_filled_exclusion_rows_exclude_nothing_extra(spark):
    excluded = lambda *rows: frame(spark, schemas.EXCLUSION_LISTS, rows)
    flds = fields(spark, [{"systemid": "w", "field_name": "a", "department": "Water"}])
    built = _build(spark, flds, lookup=[{"department_string": "Water", "department_transform": "Water"}],
                   exclusion_lists=excluded({"departments": "Parks", "stewards": ""}, {"departments": None, "stewards": "Water"}, {"departments": "WATER"}))
    assert rows_of(built, "do_not_process") == [(False,)]
    built = _build(spark, flds, lookup=[{"department_string": "Water", "department_transform": "Water"}],
                   exclusion_lists=excluded({"departments": "Water"}, {"departments": "Water", "stewards": " "}))
    assert rows_of(built, "do_not_process") == [(True,)]
    built = _build(spark, flds, owners=[{"u_id": "w", "type": "dataset", "data_steward_email": "a@city.example"}],
                   exclusion_lists=excluded({"stewards": "b@city.example"}, {"departments": "Parks", "stewards": "a@city.example"}))
    assert rows_of(built, "do_not_process") == [(True,)]


def test_lookup_keys_never_fan_rows_out(spark):
    flds = fields(spark, [{"field_name": "a", "department": "rec"}])
    built = _build(spark, flds,
                   inventory=[{"inventory_id": "1", "dataset_id": "ds-1", "department_or_division": "Parks"},
                              {"inventory_id": "2", "dataset_id": "ds-1", "department_or_division": "Recreation"}],
                   lookup=[{"department_string": "rec", "department_transform": "A"},
                           {"department_string": "rec", "department_transform": "B"}])
    assert rows_of(built, "inventoryid", "department") == [("2", "Recreation")]


def test_refresh_keeps_curated_text_and_is_idempotent(spark):
    flds = fields(spark, [{"field_name": "a", "field_description": "portal text"}, {"field_name": "new"}])
    built = _build(spark, flds)
    prior = master(spark, [{"columnid": "ds-1_a", "field_definition": "curated", "status": "Complete",
                            "field_alias": "kept", "field_type_flag": "Unique", "nbeid": "nbe-1"}])
    once = D.refresh_master(prior, built)
    twice = D.refresh_master(once, built)
    assert rows_of(once) == rows_of(twice)
    got = {r.columnid: r for r in once.collect()}
    a = got["ds-1_a"]
    assert (a.field_definition, a.status, a.field_alias, a.field_type_flag, a.nbeid) == ("curated", "Complete", "kept", "Unique", "nbe-1")
    n = got["ds-1_new"]
    assert (n.field_definition, n.status, n.nbeid, n.date_last_changed, n.privateordeleted) == ("", "", "", None, False)


def test_apply_patch_null_leaves_and_blank_clears(spark):
    target = spark.createDataFrame([("k", "x", "y")], "id string, a string, b string")
    patch = spark.createDataFrame([("k", None, "")], "id string, a string, b string")
    assert rows_of(apply_patch(target, patch, "id")) == [("k", "x", "")]
    assert rows_of(apply_patch(apply_patch(target, patch, "id"), patch, "id")) == [("k", "x", "")]


def test_portal_definitions_skip_blank_descriptions_and_protected_rows(spark):
    m = master(spark, [{"columnid": "ds-1_a"}, {"columnid": "ds-1_b"}, {"columnid": "ds-1_c", "status": S.COMPLETE}])
    flds = fields(spark, [{"field_name": "a", "field_description": "A text"}, {"field_name": "b", "field_description": " "},
                          {"field_name": "c", "field_description": "C text"}])
    out = D.portal_definitions(m, flds, AS_OF)
    assert rows_of(out, "columnid", "field_definition", "status") == [("ds-1_a", "A text", S.ENTERED_ON_PORTAL)]


def _dictionary_sheet(spark, ds, names_defs):
    rows = [{"path": f"attachments/{ds}/dd.xlsx", "sheet": "DataDictionary", "row_index": 4,
             "cells": ["Field Name", "Definition", "Type", "Notes"]}]
    for i, (n, d) in enumerate(names_defs):
        rows.append({"path": f"attachments/{ds}/dd.xlsx", "sheet": "DataDictionary", "row_index": 5 + i, "cells": [n, d]})
    return sheet(spark, rows)


def test_attachment_reconciliation_worked_case(spark):
    m = master(spark, [
        {"columnid": "ds-1_a", "field_name": "a"}, {"columnid": "ds-1_b", "field_name": "b", "status": S.COMPLETE},
        {"columnid": "ds-1_c", "field_name": "c"}, {"columnid": "ds-1_d", "field_name": "d"},
        {"columnid": "ds-1_zip", "field_name": "zip", "global_field": True},
    ])
    sh = _dictionary_sheet(spark, "ds-1", [(" A ", "Def A"), ("b", "Def B"), ("c", None), ("x", "Def X"), ("zip", "Def Z")])
    g = frame(spark, schemas.GLOBAL_FIELDS, [{"global_string": "zip", "field_name": "Zip Code"}])
    assert rows_of(I.attachment_definition_patch(m, sh, AS_OF), "columnid") == [("ds-1_a",), ("ds-1_zip",)]
    assert rows_of(I.fields_only_in_master(m, sh, g), "columnid") == [("ds-1_c",), ("ds-1_d",)]
    assert rows_of(I.fields_only_in_attachment(m, sh, g), "field_name") == [("x",)]
    report = I.attachment_match_report(m, sh, g).collect()[0]
    assert (report.matched_cnt, report.tot_fields_in_master, report.tot_fields_in_attch,
            report.only_in_master, report.only_in_attached) == (4, 4, 4, 2, 1)


def _upload(spark, rows, path="uploads/1_book.xlsx"):
    header = ["columnID", "Dataset Name", "Field Name", "Field Type", "Field Definition", "Field Alias", "Field Type Flag"]
    out = [{"path": path, "sheet": "Data", "row_index": 0, "cells": header}]
    out += [{"path": path, "sheet": "Data", "row_index": i + 1, "cells": c} for i, c in enumerate(rows)]
    return sheet(spark, out)


def _files(spark, at="2026-01-01T10:01:00Z", name="1_book.xlsx"):
    return spark.createDataFrame([(1, at, "1", "book.xlsx", name)],
                                 "response_id bigint, submitted_at string, file_id string, filename string, file_name string")


def test_submission_rows_need_content_and_a_response(spark):
    sh = _upload(spark, [["ds-1_a", "D", "a", "text", "Def", None, None], ["ds-1_b", "D", "b", "text", None, " ", None]])
    subs = I.steward_submission_rows(sh, _files(spark))
    assert rows_of(subs, "columnid", "field_documented") == [("ds-1_a", True)]
    assert rows_of(I.rejected_submission_rows(sh, _files(spark)), "row_index", "reason") == [(2, "no content")]
    assert rows_of(I.rejected_submission_rows(sh, _files(spark, name="2_other.xlsx")), "reason") == [("no response",), ("no response",)]


def test_routing_splits_matched_unmatched_and_drops_protected(spark):
    m = master(spark, [{"columnid": "ds-1_g", "global_field": True}, {"columnid": "ds-1_c", "status": S.COMPLETE},
                       {"columnid": "ds-1_a"}])
    sh = _upload(spark, [["ds-1_g", "D", "g", "text", "Def", None, None], ["ds-9_u", "D", "u", "text", "Def", None, None],
                         ["ds-1_c", "D", "c", "text", "Def", None, None], ["ds-1_a", "D", "a", "text", "Def", None, None]])
    subs = I.steward_submission_rows(sh, _files(spark))
    assert rows_of(I.matched_submissions(subs, m), "columnid") == [("ds-1_a",)]
    assert rows_of(I.unmatched_submissions(subs, m), "columnid") == [("ds-1_g",), ("ds-9_u",)]


def test_a_submitted_field_yields_only_to_a_later_minute(spark):
    m = master(spark, [{"columnid": "ds-1_a", "status": S.SUBMITTED_BY_STEWARD, "date_last_changed": datetime(2026, 1, 1, 10, 0, 5)}])
    sh = _upload(spark, [["ds-1_a", "D", "a", "text", "Def", None, None]])
    for at, accepted in (("2026-01-01T10:00:59Z", 0), ("2026-01-01T10:01:00Z", 1)):
        matched = I.matched_submissions(I.steward_submission_rows(sh, _files(spark, at)), m)
        assert I.accept_submissions(matched, m).count() == accepted


def test_merge_takes_the_latest_populated_value_per_column(spark):
    m = master(spark, [{"columnid": "ds-1_a", "field_definition": "old", "field_alias": "old alias"}])
    accepted = spark.createDataFrame([
        ("p1", "s", 1, "ds-1_a", "first", "alias 1", None, S.SUBMITTED_BY_STEWARD, datetime(2026, 1, 1), True),
        ("p2", "s", 1, "ds-1_a", None, None, "Unique", S.SUBMITTED_BY_STEWARD, datetime(2026, 1, 2), False),
    ], "path string, sheet string, row_index long, columnid string, field_definition string, field_alias string, "
       "field_type_flag string, status string, date_last_changed timestamp, field_documented boolean")
    r = I.merge_submissions(m, accepted).collect()[0]
    assert (r.field_definition, r.field_alias, r.field_type_flag, r.status, r.date_last_changed, r.field_documented) == (
        "first", "alias 1", "Unique", S.SUBMITTED_BY_STEWARD, datetime(2026, 1, 2), True)


def test_in_order_application_takes_the_first_row_of_each_later_minute(spark):
    m = master(spark, [{"columnid": "ds-1_a", "status": S.SUBMITTED_BY_STEWARD, "date_last_changed": datetime(2026, 1, 1, 10, 0, 5)}])
    cols = ("path string, sheet string, row_index long, columnid string, field_definition string, field_alias string, "
            "field_type_flag string, status string, date_last_changed timestamp, field_documented boolean")
    matched = spark.createDataFrame([
        ("p", "s", 1, "ds-1_a", "same minute", None, None, "x", datetime(2026, 1, 1, 10, 0, 30), True),
        ("p", "s", 2, "ds-1_a", "applies", None, None, "x", datetime(2026, 1, 1, 10, 1, 10), True),
        ("p", "s", 3, "ds-1_a", "too soon", None, None, "x", datetime(2026, 1, 1, 10, 1, 50), True),
        ("p", "s", 4, "ds-1_a", "no time", None, None, "x", None, True),
    ], cols)
    r = I.apply_in_order(m, matched).collect()[0]
    assert (r.field_definition, r.date_last_changed) == ("applies", datetime(2026, 1, 1, 10, 1, 10))


def test_crosswalk_defined_and_undefined_overlap(spark):
    fl = spark.createDataFrame([("L", "attr", "Attr", " ")], "class string, source_attribute string, destination_attribute string, list_definition string")
    defs = spark.createDataFrame([("l", " ATTR ", "Def")], "class string, attribute string, definition string")
    cov = {r["class"]: r for r in X.coverage(X.crosswalk(fl, defs)).collect()}
    assert (cov["L"].all_fields, cov["L"].defined_fields, cov["L"].undefined_fields) == (1, 1, 1)
    assert (cov["ALL"].all_fields, cov["ALL"].defined_fields) == (1, 1)


def test_load_audit_passes_small_shortfalls_only(spark):
    receipts = spark.createDataFrame([("a", 100, 100), ("b", 100, 96), ("c", 100, 3), ("d", 0, 0)],
                                     "table_name string, source_rows long, loaded_rows long")
    out = rows_of(A.audit_loads(receipts), "table_name", "success")
    assert out == [("a", True), ("b", True), ("c", False), ("d", True)]
    lines = rows_of(A.run_summary(A.audit_loads(receipts)), "table_name", "line")
    assert ("ALL", "FAILED") in lines and ("c", "c: 3 of 100 rows loaded, FAILED") in lines


def test_steward_identity_conflicts_compare_addresses_loosely_and_names_exactly(spark):
    from fieldbook.operators.reports import steward_identity_conflicts
    inv = frame(spark, schemas.ASSET_INVENTORY, [
        {"u_id": "a", "data_steward_email": " Jo@X.org", "data_steward_name": "Jo Park"},
        {"u_id": "b", "data_steward_email": "solo@x.org", "data_steward_name": "Solo"},
    ])
    m = master(spark, [{"columnid": "c1", "data_steward": "jo@x.org", "data_steward_name": "Joanne Park"},
                       {"columnid": "c2", "data_steward": "jo@x.org", "data_steward_name": " "},
                       {"columnid": "c3", "data_steward": "solo@x.org", "data_steward_name": "Solo"}])
    assert rows_of(steward_identity_conflicts(inv, m)) == [("jo@x.org", 2, "Jo Park; Joanne Park")]


def test_worklist_routes_by_pattern_and_parse_result(spark):
    m = master(spark, [
        {"columnid": "p1", "datasetid": "p", "data_dictionary_attached": True, "attachment_url": "u?download=true&filename=dd.xlsx"},
        {"columnid": "p2", "datasetid": "p", "data_dictionary_attached": True, "attachment_url": "u?download=true&filename=dd.xlsx"},
        {"columnid": "q1", "datasetid": "q", "data_dictionary_attached": True, "attachment_url": "u?download=true&filename=gone.xlsx"},
        {"columnid": "r1", "datasetid": "r", "data_dictionary_attached": True, "attachment_url": "u?download=true&filename=dd.PDF"},
        {"columnid": "s1", "datasetid": "s", "data_dictionary_attached": True, "attachment_url": "u/files/x.pdf"},
        {"columnid": "t1", "datasetid": "t", "data_dictionary_attached": False, "attachment_url": "u.pdf"},
    ])
    sh = _dictionary_sheet(spark, "p", [("a", "A")])
    out = rows_of(I.attachment_worklist(m, sh), "datasetid", "file_name", "field_count", "kind")
    assert out == [("p", "dd.xlsx", 2, "xlsx"), ("q", "gone.xlsx", 1, "other"), ("r", "dd.PDF", 1, "other"),
                   ("s", None, 1, "pdf")]


def test_parse_failures_name_the_first_reason(spark):
    rows = [
        {"path": "attachments/a/x.xlsx", "sheet": "Sheet1", "row_index": 0, "cells": ["t"]},
        {"path": "attachments/b/x.xlsx", "sheet": "DataDictionary", "row_index": 0, "cells": ["t"]},
        {"path": "attachments/c/x.xlsx", "sheet": "DataDictionary", "row_index": 4, "cells": ["Field Name", "Definition", "T"]},
        {"path": "attachments/d/x.xlsx", "sheet": "DataDictionary", "row_index": 4, "cells": ["Name", "Definition", "T", "N"]},
        {"path": "attachments/e/x.xlsx", "sheet": "DataDictionary", "row_index": 4, "cells": [" Field Name ", "Definition", "T", "N"]},
    ]
    out = rows_of(I.attachment_parse_failures(sheet(spark, rows)), "datasetid", "reason")
    assert out == [("a", "no DataDictionary sheet"), ("b", "no header row"), ("c", "too few columns"), ("d", "missing headers")]


def test_submitted_files_take_only_object_elements_of_json_lists(spark):
    responses = frame(spark, schemas.FORM_RESPONSES, [
        {"response_id": 1, "submitted_at": "2026-01-01T00:00:00Z", "responses": {
            "files": '  [{"id": "7", "filename": "a.xlsx", "size": 1}, "text", {"id": null, "filename": "b.xlsx"}]',
            "lone": '{"id": "8", "filename": "c.xlsx"}', "names": '["x", "y"]', "bad": "[not json", "text": "hello"}},
        {"response_id": 1, "submitted_at": "2026-01-01T00:00:00Z", "responses": {"files": '[{"id": 7, "filename": "a.xlsx"}]'}},
    ])
    assert rows_of(C.submitted_files(responses), "file_name") == [("7_a.xlsx",)]


def test_submission_times_parse_iso_forms_only(spark):
    sh = _upload(spark, [["ds-1_a", "D", "a", "text", "Def", None, None]])
    for at, expected in (("2026-01-01T10:01:00.123Z", datetime(2026, 1, 1, 10, 1, 0, 123000)),
                         ("2026-01-01T10:01:00", datetime(2026, 1, 1, 10, 1)), ("01/02/2026", None), (None, None)):
        assert rows_of(I.steward_submission_rows(sh, _files(spark, at)), "submitted_at") == [(expected,)]


def test_text_after_a_list_of_files_makes_it_no_list(spark):
    answers = ['[{"id": 3, "filename": "a"}]', '[{"id": 4, "filename": "a"}] [1]', '[{"id": 5, "filename": "a"}], []', '[[{"id": 6, "filename": "a"}]]']
    responses = frame(spark, schemas.FORM_RESPONSES, [{"response_id": i, "responses": {"q": a}} for i, a in enumerate(answers)])
    assert rows_of(C.submitted_files(responses), "file_name") == [("3_a",)]


def test_purge_reports_per_target(spark):
    m = master(spark, [{"columnid": "keep"}, {"columnid": "gone"}, {"columnid": "gone2"}])
    profiles = spark.createDataFrame([("gone", 1), ("keep", 2)], "columnid string, n int")
    keys = D.stale_keys(m, fields(spark, [{"field_name": "keep", "columnid": "keep"}])).select("columnid")
    purged, report = D.purge_report(keys, {"master_dictionary": m, "field_profiles": profiles})
    assert rows_of(purged["master_dictionary"], "columnid") == [("keep",)]
    assert rows_of(report) == [("field_profiles", 1, 1), ("master_dictionary", 2, 2)]
