"""Flatten landed catalog view documents into field and attachment rows.

A view can land several times: as an exact copy, or as older versions with an
earlier ``viewLastModified``.  :func:`latest_views` keeps one document per
view id with a partial ``max_by`` aggregate, so a view id that lands very
often never gathers its copies in one task.  Columns and attachments are
then unnested with ``explode``, a narrow operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.columns import (
    clean_file_name, column_id, from_epoch_millis, from_epoch_seconds, is_dictionary_file, is_white, type_label,
)
from fieldbook.operators.relational import latest_per_key

DEFAULT_PORTAL = "data.cityportal.example"
DEPARTMENT_SECTION = "Department Metrics"
DEPARTMENT_KEY = "Publishing Department"

FIELD_COLUMNS = (
    "columnid", "systemid", "dataset_name", "department", "field_name", "field_type", "field_render_type",
    "field_api_name", "field_description", "data_type", "childview", "rowsupdatedat", "createdat",
)


def version_order() -> list[Column]:
    """Total order of a view's versions: newest first by modification time, then by the other times and text.

    Nulls rank lowest; the last key, a hash of the whole document, only
    separates versions that differ in nested content alone.
    """
    whole = F.xxhash64(F.to_json(F.struct("flags", "childViews", "columns", "metadata")))
    return [F.col("viewLastModified"), F.col("rowsUpdatedAt"), F.col("createdAt"), F.col("indexUpdatedAt"),
            F.col("name"), F.col("viewType"), whole]


def latest_views(views: DataFrame) -> DataFrame:
    """One document per view id: its latest version."""
    return latest_per_key(views, "id", version_order())


def publishing_department(metadata: Column | str = "metadata") -> Column:
    m = F.col(metadata) if isinstance(metadata, str) else metadata
    section = F.try_element_at(m["custom_fields"], F.lit(DEPARTMENT_SECTION))
    return F.try_element_at(section, F.lit(DEPARTMENT_KEY))


def field_sources(latest: DataFrame) -> DataFrame:
    """Per view whose columns become fields: the view's own payload and every dataset that uses it.

    A latest tabular view with flags (an empty list counts) is its own
    dataset.  A latest geo view with flags uses the layer named by its first
    child view: the fields carry the parent's id and department, the layer's
    name, times and columns.  Both uses are read from one pass over the
    latest views: each view emits itself (with its payload) under its own id
    and, if it is a geo parent, a pointer under its layer's id; one grouping
    by that id then brings each layer together with the parents that use it,
    without joining the latest views to themselves.
    """
    first_child = F.try_element_at("childViews", F.lit(1))
    dept = publishing_department()
    flagged = F.col("flags").isNotNull()

    def target(systemid, data_type, childview):
        return F.struct(systemid.alias("systemid"), dept.alias("department"), F.lit(data_type).alias("data_type"),
                        childview.alias("childview"))

    payload = F.struct(
        F.col("name").alias("dataset_name"), "columns",
        from_epoch_seconds("rowsUpdatedAt").alias("rowsupdatedat"), from_epoch_seconds("createdAt").alias("createdat"),
    )
    as_self = F.struct(
        F.col("id").alias("key"),
        F.when((F.col("viewType") == "tabular") & flagged, target(F.col("id"), "tabular", first_child)).alias("target"),
        payload.alias("payload"),
    )
    as_parent = F.when(
        (F.col("viewType") == "geo") & flagged & first_child.isNotNull(),
        F.struct(first_child.alias("key"), target(F.col("id"), "geo", first_child).alias("target"),
                 F.lit(None).cast(payload_type()).alias("payload")),
    )
    roles = latest.select(F.explode(F.array(as_self, as_parent)).alias("r")).where(F.col("r").isNotNull())
    r = F.col("r")
    grouped = roles.groupBy(r["key"].alias("_key")).agg(
        F.max_by(r["payload"], F.when(r["payload"].isNotNull(), F.lit(1))).alias("payload"),
        F.collect_list(r["target"]).alias("targets"),
    )
    return grouped.where(F.col("payload").isNotNull() & (F.size("targets") > 0))


def payload_type() -> str:
    return ("struct<dataset_name:string,columns:array<struct<id:bigint,name:string,fieldName:string,"
            "dataTypeName:string,renderTypeName:string,description:string>>,rowsupdatedat:timestamp,createdat:timestamp>")


def harvest_fields(views: DataFrame) -> DataFrame:
    """The harvested fields table: tabular and geo fields of the latest views, one row per columnid.

    Rows with a null or blank API name are dropped; where a columnid
    repeats, the column with the smallest column id is kept.
    """
    return first_columns(source_fields(field_sources(latest_views(views)))).select(*FIELD_COLUMNS)


def source_fields(sources: DataFrame) -> DataFrame:
    """A field row for every named column of :func:`field_sources`, with its column id as ``_colid``."""
    rows = sources.select("payload", F.explode("targets").alias("t")).select(
        "payload", "t", F.explode("payload.columns").alias("_c")
    )
    c, t, p = F.col("_c"), F.col("t"), F.col("payload")
    return rows.where(~is_white(c["fieldName"])).select(
        column_id(t["systemid"], c["fieldName"]).alias("columnid"),
        t["systemid"].alias("systemid"),
        p["dataset_name"].alias("dataset_name"),
        t["department"].alias("department"),
        c["name"].alias("field_name"),
        c["dataTypeName"].alias("field_type"),
        type_label(c["renderTypeName"]).alias("field_render_type"),
        c["fieldName"].alias("field_api_name"),
        c["description"].alias("field_description"),
        t["data_type"].alias("data_type"),
        t["childview"].alias("childview"),
        p["rowsupdatedat"].alias("rowsupdatedat"),
        p["createdat"].alias("createdat"),
        c["id"].alias("_colid"),
    )


def first_columns(fields: DataFrame) -> DataFrame:
    """Of the fields that share a columnid, the one with the smallest column id."""
    order = [-F.coalesce(F.col("_colid"), F.lit(-(2 ** 62))), F.col("field_name"), F.col("field_type"),
             F.col("field_description")]
    return latest_per_key(fields, "columnid", order)


def attachments(views: DataFrame, portal: str = DEFAULT_PORTAL) -> DataFrame:
    """One row per file attached to the latest version of any view."""
    return attachments_of_latest(latest_views(views), portal)


def attachments_of_latest(latest: DataFrame, portal: str = DEFAULT_PORTAL) -> DataFrame:
    """:func:`attachments` for documents that are already one per view."""
    a = F.col("_a")
    exploded = latest.select("id", F.explode(F.col("metadata")["attachments"]).alias("_a"))
    att_id = F.when(~is_white(a["assetId"]), a["assetId"]).otherwise(a["blobId"])
    return exploded.select(
        att_id.alias("attachment_id"),
        F.col("id").alias("dataset_id"),
        clean_file_name(a["filename"]).alias("attachment_name"),
        a["name"].alias("name"),
        F.concat(F.lit(f"https://{portal}/d/"), F.col("id")).alias("url"),
        F.concat(F.lit(f"https://{portal}/api/views/"), F.col("id"), F.lit("/files/"), att_id,
                 F.lit("?download=true&filename="), a["name"]).alias("attachment_url"),
        is_dictionary_file(a["filename"]).alias("data_dictionary_attached"),
    )


def published_datasets(asset_inventory: DataFrame) -> DataFrame:
    """Published, public, non-derived datasets with a real publishing department."""
    return (
        asset_inventory.where(
            (F.col("type") == "dataset") & (F.col("publication_stage") == "published") & (F.col("public") == "true")
            & (F.col("derived_view") == "false") & F.col("publishing_department").isNotNull()
            & (F.col("publishing_department") != "other")
        )
        .select("u_id", "name", "creation_date", "last_update_date_data", "publishing_department")
        .distinct()
    )


def backfill_fields(asset_inventory: DataFrame, asset_fields: DataFrame, views: DataFrame) -> DataFrame:
    """Columns of published datasets that have no harvested field rows, taken from their latest view."""
    return columns_of_datasets(datasets_without_fields(asset_inventory, asset_fields), latest_views(views))


def datasets_without_fields(asset_inventory: DataFrame, asset_fields: DataFrame) -> DataFrame:
    """Published datasets that have no harvested field rows."""
    return published_datasets(asset_inventory).join(
        asset_fields.select(F.col("systemid").alias("u_id")).distinct(), "u_id", "left_anti"
    )


def columns_of_datasets(datasets: DataFrame, latest: DataFrame) -> DataFrame:
    """Field rows of published datasets, from documents that are already one per view."""
    exploded = datasets.join(latest.select(F.col("id").alias("u_id"), "columns"), "u_id").select("*", F.explode("columns").alias("_c"))
    c = F.col("_c")
    return exploded.where(~is_white(c["fieldName"])).select(
        column_id(F.col("u_id"), c["fieldName"]).alias("columnid"),
        F.col("u_id").alias("systemid"),
        F.col("name").alias("dataset_name"),
        F.col("publishing_department").alias("department"),
        c["name"].alias("field_name"),
        c["dataTypeName"].alias("field_type"),
        type_label(c["renderTypeName"]).alias("field_render_type"),
        c["fieldName"].alias("field_api_name"),
        F.coalesce(c["description"], F.lit("")).alias("field_description"),
        F.lit("tabular").alias("data_type"),
        F.lit(None).cast("string").alias("childview"),
        from_epoch_millis("last_update_date_data").alias("rowsupdatedat"),
        from_epoch_millis("creation_date").alias("createdat"),
    )


def type_label_counts(views: DataFrame) -> DataFrame:
    """Columns per render type over every stored version, with the type's label."""
    cols = views.select(F.explode("columns").alias("_c")).select(F.col("_c")["renderTypeName"].alias("render_type"))
    return cols.groupBy("render_type").agg(F.count(F.lit(1)).alias("column_count")).select(
        "render_type", type_label("render_type").alias("label"), "column_count"
    )


def _version_columns(versions: DataFrame, side: str) -> DataFrame:
    c = F.col("_c")
    cols = versions.select("id", F.explode("columns").alias("_c")).where(~is_white(c["fieldName"]))
    return cols.groupBy(F.col("id").alias("view_id"), c["fieldName"].alias("field_api_name")).agg(
        F.max(c["dataTypeName"]).alias(f"{side}_type"), F.lit(True).alias(f"_in_{side}")
    )


def schema_changes(views: DataFrame) -> DataFrame:
    """Columns added, removed or retyped between each view's two latest distinct versions."""
    per_time = latest_per_key(views.where(F.col("viewLastModified").isNotNull()), ["id", "viewLastModified"], version_order())
    newest = per_time.groupBy("id").agg(F.max("viewLastModified").alias("_new_t"))
    older = per_time.join(newest, "id").where(F.col("viewLastModified") < F.col("_new_t"))
    second = older.groupBy("id").agg(F.max("viewLastModified").alias("_old_t"))
    times = newest.join(second, "id")
    new_v = per_time.join(times, (per_time.id == times.id) & (per_time.viewLastModified == times._new_t), "left_semi")
    old_v = per_time.join(times, (per_time.id == times.id) & (per_time.viewLastModified == times._old_t), "left_semi")
    n = _version_columns(new_v, "new")
    o = _version_columns(old_v, "old")
    both = n.join(o, ["view_id", "field_api_name"], "full")
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(~F.col("old_type").eqNullSafe(F.col("new_type")), F.lit("retyped"))
    )
    return both.select("view_id", "field_api_name", change.alias("change"), "old_type", "new_type").where(
        F.col("change").isNotNull()
    )


def submitted_files(responses: DataFrame) -> DataFrame:
    """One row per workbook file attached to a form response, distinct.

    A file answer is a JSON list of objects; elements of other kinds, and text that is no whole list,
    give nothing.
    """
    answers = responses.select("response_id", "submitted_at", F.explode("responses").alias("_q", "_v"))
    lists = answers.where(F.col("_v").rlike(r"(?s)^\s*\[.*\]\s*$"))
    # The parser ignores what follows a value, but not what follows an element of a list.
    whole = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col("_v"), F.lit("]"))), "$", "array<variant>")
    one = lists.select("response_id", "submitted_at", whole.alias("_l")).where(F.size("_l") == 1)
    elems = one.select("response_id", "submitted_at", F.explode(F.try_variant_get(F.col("_l")[0], "$", "array<variant>")).alias("_e"))
    parsed = elems.where(F.schema_of_variant("_e").startswith("OBJECT")).select(
        "response_id", "submitted_at",
        F.struct(*(F.try_variant_get("_e", f"$.{c}", "string").alias(c) for c in ("id", "filename"))).alias("_f")
    )
    f = F.col("_f")
    return (
        parsed.where(f["id"].isNotNull() & f["filename"].isNotNull())
        .select(
            "response_id", "submitted_at", f["id"].alias("file_id"), f["filename"].alias("filename"),
            F.concat(f["id"], F.lit("_"), f["filename"]).alias("file_name"),
        )
        .distinct()
    )
