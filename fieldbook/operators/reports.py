"""Checks and roll-ups over the dictionary and its lookups: totals, scopes, coverage, conflicts and gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.columns import is_empty, is_true, is_white, match_key, not_true, percent
from fieldbook.operators.dictionary import defined_globals, final_documented, pick_attachments
from fieldbook.operators.relational import one_per_key
from fieldbook.operators.intake import global_names
from fieldbook.operators.review import is_open, reviewable_rows

# Allowed values of a field's type label and of its type flag.
FIELD_TYPES = (
    "text", "numeric", "timestamp", "boolean", "blob", "geometry: point", "geometry: line", "geometry: multiline",
    "geometry: polygon", "geometry: multipolygon", "geometry: multipoint",
)
FIELD_TYPE_FLAGS = ("Category", "Unique")


def master_totals(master: DataFrame) -> DataFrame:
    """One row of whole-dictionary totals."""
    return master.agg(
        F.count(F.lit(1)).alias("total_fields"),
        F.count_distinct("datasetid").alias("datasets"),
        F.count_if(final_documented()).alias("documented"),
        F.count_if(is_true("global_field")).alias("global_fields"),
        F.count_if(is_true("do_not_process")).alias("excluded"),
        F.count_if(is_white("data_steward")).alias("unowned"),
        F.count_if(is_true("privateordeleted")).alias("private"),
    )


def scope_counts(master: DataFrame) -> DataFrame:
    """Rows in the valid, workable and reviewable scopes."""
    valid = F.coalesce(F.col("datasetid"), F.lit("")) != "#N/A"
    workable = valid & not_true("do_not_process") & not_true("global_field")
    reviewable = workable & not_true("privateordeleted")
    row = master.agg(
        F.count_if(valid).alias("valid"), F.count_if(workable).alias("workable"), F.count_if(reviewable).alias("reviewable")
    )
    return row.select(F.explode(F.array(
        *[F.struct(F.lit(s).alias("scope"), F.col(s).alias("field_count")) for s in ("valid", "workable", "reviewable")]
    )).alias("_s")).select("_s.scope", "_s.field_count")


def dataset_documentation(master: DataFrame) -> DataFrame:
    """Per dataset: fields, documented fields, open fields and percent documented."""
    valid = master.where((F.coalesce(F.col("datasetid"), F.lit("")) != "#N/A") & not_true("privateordeleted"))
    per = valid.groupBy("datasetid").agg(
        F.count(F.lit(1)).alias("field_count"),
        F.count_if(final_documented()).alias("documented_count"),
        F.count_if(is_open()).alias("open_count"),
    )
    return per.withColumn("percent_documented", percent("documented_count", "field_count"))


def department_progress(master: DataFrame) -> DataFrame:
    """Per department, the share of reviewable fields that are done."""
    r = reviewable_rows(master)
    catalog = F.regexp_replace(F.coalesce(F.col("department_from_catalog"), F.lit("")), r"^\s+|\s+$", "")
    dept = F.when(~is_white("department"), F.col("department")).otherwise(catalog)
    per = r.withColumn("_dept", dept).groupBy(F.col("_dept").alias("department")).agg(
        F.count(F.lit(1)).alias("total_fields"),
        F.count_if(~is_open()).alias("done_fields"),
        F.count_distinct(F.when(~is_white("data_steward"), F.col("data_steward"))).alias("stewards"),
    )
    return per.withColumn("percent_done", percent("done_fields", "total_fields"))


def domain_violations(master: DataFrame, field_types: Sequence[str] = FIELD_TYPES) -> DataFrame:
    """Master values outside their domains: unknown field types and flags other than Category or Unique."""
    types = master.where(~is_empty("field_type") & ~F.col("field_type").isin(*field_types)).select(
        "columnid", F.lit("field_type").alias("column_name"), F.col("field_type").alias("value")
    )
    flags = master.where(~is_empty("field_type_flag") & ~F.col("field_type_flag").isin(*FIELD_TYPE_FLAGS)).select(
        "columnid", F.lit("field_type_flag").alias("column_name"), F.col("field_type_flag").alias("value")
    )
    return types.unionByName(flags)


def harvest_master_diff(asset_fields: DataFrame, master: DataFrame) -> DataFrame:
    """New, stale and renamed or retyped fields between the harvest and the master."""
    h = asset_fields.select("columnid", F.col("field_name").alias("_h_name"), F.col("field_type").alias("_h_type"), F.lit(True).alias("_h"))
    m = master.select("columnid", F.col("field_name").alias("_m_name"), F.col("socrata_field_type").alias("_m_type"), F.lit(True).alias("_m"))
    j = h.join(m, "columnid", "full")
    both = F.col("_h").isNotNull() & F.col("_m").isNotNull()
    name_changed = both & ~F.col("_h_name").eqNullSafe(F.col("_m_name"))
    type_changed = both & ~F.col("_h_type").eqNullSafe(F.col("_m_type"))
    return j.select(
        "columnid", F.col("_h").isNotNull().alias("in_harvest"), F.col("_m").isNotNull().alias("in_master"),
        name_changed.alias("name_changed"), type_changed.alias("type_changed"),
    ).where(~F.col("in_harvest") | ~F.col("in_master") | F.col("name_changed") | F.col("type_changed"))


def unowned_datasets(asset_fields: DataFrame, asset_inventory: DataFrame) -> DataFrame:
    """Harvested datasets missing from the asset register or without a steward address."""
    ds = asset_fields.groupBy(F.col("systemid").alias("datasetid")).agg(
        F.count(F.lit(1)).alias("field_count"), F.max("dataset_name").alias("dataset_name")
    )
    inv = asset_inventory.groupBy(F.col("u_id").alias("datasetid")).agg(
        F.max(~is_white("data_steward_email")).alias("_has_steward")
    )
    j = ds.join(inv, "datasetid", "left")
    reason = F.when(F.col("_has_steward").isNull(), F.lit("not in inventory")).when(~F.col("_has_steward"), F.lit("no steward"))
    return j.select("datasetid", "dataset_name", "field_count", reason.alias("reason")).where(F.col("reason").isNotNull())


def global_field_candidates(asset_fields: DataFrame, global_fields: DataFrame, min_datasets: int = 3) -> DataFrame:
    """Field names used across many datasets that are not global fields yet."""
    f = asset_fields.where(F.col("field_name").isNotNull()).withColumn("name_key", match_key("field_name"))
    f = f.join(global_names(global_fields).select(F.col("global_name").alias("name_key")), "name_key", "left_anti")
    per = f.groupBy("name_key").agg(
        F.count_distinct("systemid").alias("dataset_count"),
        F.count(F.lit(1)).alias("field_count"),
        F.count_if(~is_white("field_description")).alias("described_count"),
    )
    return per.where(F.col("dataset_count") >= min_datasets)


def departments_without_coordinator(dataset_inventory: DataFrame, coordinators: DataFrame) -> DataFrame:
    """Inventory departments with no primary coordinator, with their entry counts."""
    depts = dataset_inventory.where(~is_white("department_or_division")).groupBy(
        F.col("department_or_division").alias("department")
    ).agg(F.count(F.lit(1)).alias("entry_count"))
    primary = coordinators.where(F.col("primary") == "Yes").select("department").distinct()
    return depts.join(primary, "department", "left_anti")


def steward_identity_conflicts(asset_inventory: DataFrame, master: DataFrame) -> DataFrame:
    """Steward addresses recorded with more than one name."""
    pairs = asset_inventory.select(F.col("data_steward_email").alias("_a"), F.col("data_steward_name").alias("_n")).unionByName(
        master.select(F.col("data_steward").alias("_a"), F.col("data_steward_name").alias("_n"))
    ).where(~is_white("_a") & ~is_white("_n"))
    distinct = pairs.select(match_key("_a").alias("steward_key"), "_n").distinct()
    per = distinct.groupBy("steward_key").agg(
        F.count(F.lit(1)).alias("name_count"), F.array_join(F.array_sort(F.collect_list("_n")), "; ").alias("names")
    )
    return per.where(F.col("name_count") > 1)


def repeated_lookup_keys(department_lookup: DataFrame, global_fields: DataFrame, dataset_inventory: DataFrame,
                         coordinators: DataFrame) -> DataFrame:
    """Lookup keys that resolve to more than one value."""
    lookups = [
        ("department_lookup", department_lookup.select(F.col("department_string").alias("_k"), F.col("department_transform").alias("_v"))),
        ("global_fields", global_fields.select(F.col("global_string").alias("_k"), F.col("field_name").alias("_v"))),
        ("dataset_inventory", dataset_inventory.where(~is_white("dataset_id") & (F.col("dataset_id") != "#N/A")).select(
            F.col("dataset_id").alias("_k"), F.col("department_or_division").alias("_v"))),
        ("dept_coordinators", coordinators.where(F.col("primary") == "Yes").select(F.col("department").alias("_k"), F.col("email").alias("_v"))),
    ]
    out = None
    for name, kv in lookups:
        per = kv.groupBy(F.col("_k").alias("key_value")).agg(
            F.count(F.lit(1)).alias("row_count"),
            (F.count_distinct("_v") + F.max(F.col("_v").isNull().cast("long"))).alias("value_count"),
        ).where(F.col("value_count") > 1).select(F.lit(name).alias("lookup"), "key_value", "row_count", "value_count")
        out = per if out is None else out.unionByName(per)
    return out


def resolve_departments(asset_fields: DataFrame, dataset_inventory: DataFrame, department_lookup: DataFrame) -> DataFrame:
    """Each harvested field's department, from the inventory, else the lookup, and which source gave it."""
    inv = one_per_key(
        dataset_inventory.select(F.col("dataset_id").alias("systemid"), "inventory_id", F.col("department_or_division").alias("_inv_dept")),
        "systemid", ["inventory_id", "_inv_dept"], blank_values=False,
    )
    look = one_per_key(
        department_lookup.where(~is_empty("department_transform")).select(
            F.col("department_string").alias("department"), F.col("department_transform").alias("_look_dept")),
        "department", ["_look_dept"],
    )
    j = asset_fields.select("columnid", "systemid", "department").join(inv, "systemid", "left").join(look, "department", "left")
    from_inv = ~is_empty("_inv_dept")
    from_look = F.col("_look_dept").isNotNull()
    return j.select(
        "columnid",
        F.when(from_inv, F.col("_inv_dept")).when(from_look, F.col("_look_dept")).otherwise(F.lit("")).alias("department"),
        F.when(from_inv, F.lit("inventory")).when(from_look, F.lit("lookup")).otherwise(F.lit("none")).alias("source"),
    )


def match_global_fields(asset_fields: DataFrame, global_fields: DataFrame, global_field_defs: DataFrame) -> DataFrame:
    """Strict (build) and loose (reconciliation) global-field matches of each harvested field."""
    strict = defined_globals(global_fields, global_field_defs)
    names = global_names(global_fields).select(F.col("global_name").alias("_loose_key"), F.lit(True).alias("_loose"))
    f = asset_fields.select("columnid", "field_name").withColumn("_loose_key", match_key("field_name"))
    j = f.join(strict, F.col("field_name") == F.col("_global_string"), "left").join(names, "_loose_key", "left")
    return j.select(
        "columnid",
        F.col("_global_name").alias("global_name"),
        F.col("_global_definition").alias("global_definition"),
        F.col("_global_string").isNotNull().alias("strict_match"),
        (F.col("field_name").isNotNull() & F.col("_loose").isNotNull()).alias("loose_match"),
    )


def picked_attachments(attachments: DataFrame) -> DataFrame:
    return pick_attachments(attachments).select("dataset_id", "attachment_id", "attachment_url")

