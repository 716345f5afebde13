"""Declared schemas of the tables the jobs read and write.

Inputs are read with these schemas instead of inferring them, so a landed file
with a missing or retyped column fails early or reads as null, never as a
surprise type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
B = T.BooleanType()
L = T.LongType()
I = T.IntegerType()
DB = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


VIEW_COLUMN = _struct(
    ("id", L), ("name", S), ("fieldName", S), ("dataTypeName", S), ("renderTypeName", S), ("description", S)
)
VIEW_ATTACHMENT = _struct(("assetId", S), ("blobId", S), ("filename", S), ("name", S))
VIEW_METADATA = _struct(
    ("custom_fields", T.MapType(S, T.MapType(S, S))),
    ("attachments", T.ArrayType(VIEW_ATTACHMENT)),
)

CATALOG_VIEWS = _struct(
    ("id", S), ("name", S), ("viewType", S), ("flags", T.ArrayType(S)), ("childViews", T.ArrayType(S)),
    ("createdAt", L), ("rowsUpdatedAt", L), ("viewLastModified", L), ("indexUpdatedAt", L),
    ("columns", T.ArrayType(VIEW_COLUMN)), ("metadata", VIEW_METADATA),
)

ASSET_FIELDS = _struct(
    ("columnid", S), ("systemid", S), ("dataset_name", S), ("department", S), ("field_name", S),
    ("field_type", S), ("field_render_type", S), ("field_api_name", S), ("field_description", S),
    ("data_type", S), ("childview", S), ("rowsupdatedat", TS), ("createdat", TS),
)

ASSET_INVENTORY = _struct(
    ("u_id", S), ("name", S), ("type", S), ("data_steward_email", S), ("data_steward_name", S),
    ("publishing_department", S), ("publication_stage", S), ("public", S), ("derived_view", S),
    ("creation_date", L), ("last_update_date_data", L),
)

DATASET_INVENTORY = _struct(("inventory_id", S), ("dataset_id", S), ("department_or_division", S))

DICTIONARY_ATTACHMENTS = _struct(
    ("attachment_id", S), ("dataset_id", S), ("attachment_name", S), ("name", S), ("url", S),
    ("attachment_url", S), ("data_dictionary_attached", B),
)

DEPT_COORDINATORS = _struct(("email", S), ("department", S), ("primary", S))
DEPARTMENT_LOOKUP = _struct(("department_string", S), ("department_transform", S))
GLOBAL_FIELDS = _struct(("global_string", S), ("field_name", S))
GLOBAL_FIELD_DEFS = _struct(("global_field_name", S), ("global_field_definition", S))

MASTER_STRING_COLUMNS = (
    "columnid", "datasetid", "nbeid", "inventoryid", "dataset_name", "open_data_portal_url", "api_key",
    "field_name", "socrata_field_type", "field_type", "field_definition", "field_alias", "field_type_flag",
    "status",
)
MASTER_DICTIONARY = _struct(
    ("columnid", S), ("datasetid", S), ("nbeid", S), ("inventoryid", S), ("dataset_name", S),
    ("open_data_portal_url", S), ("api_key", S), ("field_name", S), ("socrata_field_type", S),
    ("field_type", S), ("field_definition", S), ("field_alias", S), ("field_type_flag", S), ("status", S),
    ("date_last_changed", TS), ("data_steward", S), ("data_steward_name", S), ("data_coordinator", S),
    ("department", S), ("department_from_inventory", S), ("department_from_catalog", S),
    ("attachment_url", S), ("global_field_definition", S), ("data_dictionary_attached", B),
    ("field_documented", B), ("global_field", B), ("do_not_process", B), ("privateordeleted", B),
    ("created_date", TS), ("last_updt_dt_data", TS),
)
MASTER_COLUMNS = tuple(f.name for f in MASTER_DICTIONARY.fields)

FORM_RESPONSES = _struct(("response_id", L), ("submitted_at", S), ("responses", T.MapType(S, S)))

SHEET_ROWS = _struct(("path", S), ("sheet", S), ("row_index", L), ("cells", T.ArrayType(S)))

MIGRATIONS = _struct(("dataset_id", S), ("nbe_id", S))
EXCLUSION_LISTS = _struct(("entry_id", L), ("departments", S), ("stewards", S))
AGENCY_FIELD_LIST = _struct(
    ("entry", S), ("feature_dataset", S), ("feature_class", S), ("source_attribute", S),
    ("destination_attribute", S), ("definition", S),
)
AGENCY_LAYERS = _struct(("layer_name", S), ("dataset_id", S), ("inventory_id", S), ("dataset_name", S))

# Columns of a rebuilt dictionary row, in output order.
BUILT_COLUMNS = (
    "columnid", "datasetid", "dataset_name", "inventoryid", "field_name", "socrata_field_type", "field_type",
    "api_key", "data_steward", "data_steward_name", "department_from_inventory", "department_from_catalog",
    "data_coordinator", "data_dictionary_attached", "attachment_url", "field_definition",
    "open_data_portal_url", "privateordeleted", "department", "global_field", "field_alias",
    "global_field_definition", "field_documented", "do_not_process", "last_updt_dt_data", "created_date",
)

# The public dictionary, in output order.
PUBLIC_COLUMNS = (
    "columnid", "datasetid", "inventoryid", "open_data_portal_url", "department", "dataset_name", "field_name",
    "field_alias", "field_type", "api_key", "field_definition", "field_type_flag", "data_dictionary_attached",
    "field_documented", "attachment_url",
)

TABLES = {
    "catalog_views": CATALOG_VIEWS,
    "asset_fields": ASSET_FIELDS,
    "asset_inventory": ASSET_INVENTORY,
    "dataset_inventory": DATASET_INVENTORY,
    "dictionary_attachments": DICTIONARY_ATTACHMENTS,
    "dept_coordinators": DEPT_COORDINATORS,
    "department_lookup": DEPARTMENT_LOOKUP,
    "global_fields": GLOBAL_FIELDS,
    "global_field_defs": GLOBAL_FIELD_DEFS,
    "master_dictionary": MASTER_DICTIONARY,
    "form_responses": FORM_RESPONSES,
    "sheet_rows": SHEET_ROWS,
    "migrations": MIGRATIONS,
    "exclusion_lists": EXCLUSION_LISTS,
    "agency_field_list": AGENCY_FIELD_LIST,
    "agency_layers": AGENCY_LAYERS,
}

# Published datasets whose columns are profiled.
PROFILED_TABLES = {
    "region": _struct(("r_regionkey", I), ("r_name", S)),
    "nation": _struct(("n_nationkey", I), ("n_name", S), ("n_regionkey", I)),
    "supplier": _struct(("s_suppkey", L), ("s_name", S), ("s_nationkey", I), ("s_acctbal", DB)),
    "customer": _struct(("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", DB), ("c_mktsegment", S)),
    "part": _struct(("p_partkey", L), ("p_name", S), ("p_brand", S), ("p_type", S), ("p_size", I), ("p_retailprice", DB)),
    "orders": _struct(("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", DB), ("o_orderdate", TS), ("o_orderpriority", S)),
    "lineitem": _struct(
        ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I), ("l_quantity", DB), ("l_extendedprice", DB),
        ("l_discount", DB), ("l_tax", DB), ("l_returnflag", S), ("l_linestatus", S), ("l_shipdate", TS)),
    "events": _struct(("event_id", L), ("ts", TS), ("user_id", L), ("event_type", S), ("value", DB), ("props", S)),
}
