"""Small DataFrames for hand-worked cases: rows are dicts, missing keys are null."""

from __future__ import annotations

from datetime import datetime

from fieldbook import schemas


def frame(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def master(spark, rows):
    base = {"datasetid": "ds-1", "status": "", "data_steward": "", "field_definition": "", "field_alias": "",
            "field_type_flag": "", "global_field": False, "do_not_process": False, "privateordeleted": False,
            "data_dictionary_attached": False, "field_documented": False, "global_field_definition": ""}
    return frame(spark, schemas.MASTER_DICTIONARY, [{**base, **r} for r in rows])


def fields(spark, rows):
    base = {"systemid": "ds-1", "data_type": "tabular", "field_type": "text", "createdat": datetime(2020, 1, 1)}
    out = []
    for r in rows:
        r = {**base, **r}
        r.setdefault("field_api_name", (r.get("field_name") or "f").lower())
        r.setdefault("columnid", f"{r['systemid']}_{r['field_api_name']}")
        out.append(r)
    return frame(spark, schemas.ASSET_FIELDS, out)


def sheet(spark, rows):
    return frame(spark, schemas.SHEET_ROWS, rows)


def rows_of(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(tuple(r) for r in df.collect())
