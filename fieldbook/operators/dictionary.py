"""Build, refresh, clean and publish the master data dictionary.

The build enriches every harvested field (one row per ``columnid``) with
its dataset's owner, inventory entry, department, coordinator, attachment
and global-field definition.  All dataset-level lookups are first reduced to
one row per dataset id, so the large field table is shuffled once on
``datasetid`` and every enrichment join reuses that partitioning.  The list of
global fields, kept by hand and short, is broadcast, since the planner cannot
tell its size behind a join; how the other lookups are joined is left to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook import status as S
from fieldbook.functions.columns import (
    first_non_blank, is_blank, is_empty, is_true, is_white, match_key, not_true,
)
from fieldbook.operators.relational import (
    apply_patch, fill_defaults, one_per_key, to_patch,
)
from fieldbook.schemas import BUILT_COLUMNS, MASTER_COLUMNS, PUBLIC_COLUMNS

DEFAULT_BASE_URL = "data.cityportal.example"
OWNER_ASSET_TYPES = ("dataset", "esri map", "gis map")
FIELD_DATA_TYPES = ("tabular", "geo")

# Renames applied together when harvested fields become dictionary rows.
FIELD_RENAMES = {
    "columnid": "columnid",
    "systemid": "datasetid",
    "dataset_name": "dataset_name",
    "department": "department_from_catalog",
    "field_name": "field_name",
    "field_type": "socrata_field_type",
    "field_render_type": "field_type",
    "field_api_name": "api_key",
    "field_description": "field_definition",
    "rowsupdatedat": "last_updt_dt_data",
    "createdat": "created_date",
}


def dataset_url(base_url: str, dataset_id) -> F.Column:
    return F.concat(F.lit(f"http://{base_url}/resource/"), dataset_id)


def pick_attachments(attachments: DataFrame) -> DataFrame:
    """Each dataset's data-dictionary attachments: its only one, else those whose URL contains 'xlsx'.

    A dataset with several and no xlsx keeps none; with several xlsx it keeps
    them all.  Counted by a grouped aggregate joined back on the dataset id,
    which adaptive execution splits if one dataset holds many rows.
    """
    flagged = attachments.where(F.col("data_dictionary_attached"))
    counts = flagged.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        flagged.join(counts, "dataset_id")
        .where((F.col("_n") == 1) | F.col("attachment_url").contains("xlsx"))
        .drop("_n")
    )


def harvested_fields(asset_fields: DataFrame) -> DataFrame:
    """Tabular and geo fields, renamed to dictionary column names."""
    return asset_fields.where(F.col("data_type").isin(*FIELD_DATA_TYPES)).select(
        *[F.col(src).alias(dst) for src, dst in FIELD_RENAMES.items()]
    )


def dataset_owners(asset_inventory: DataFrame) -> DataFrame:
    owners = asset_inventory.where(F.col("type").isin(*OWNER_ASSET_TYPES)).select(
        F.col("u_id").alias("datasetid"),
        F.col("data_steward_email").alias("data_steward"),
        "data_steward_name",
    )
    return one_per_key(owners, "datasetid", ["data_steward", "data_steward_name"])


def dataset_attachment(attachments: DataFrame) -> DataFrame:
    """One attachment per dataset: the greatest URL among those :func:`pick_attachments` keeps.

    Computed in a single aggregate: a dataset with one flagged attachment
    keeps it, otherwise its greatest URL containing 'xlsx' (none: no row).
    """
    flagged = attachments.where(F.col("data_dictionary_attached") & ~is_empty("dataset_id"))
    url = F.coalesce(F.col("attachment_url"), F.lit(""))
    per = flagged.groupBy(F.col("dataset_id").alias("datasetid")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(url).alias("_any"),
        F.max(F.when(url.contains("xlsx"), url)).alias("_xlsx"),
    )
    chosen = F.when(F.col("_n") == 1, F.col("_any")).otherwise(F.col("_xlsx"))
    return per.select("datasetid", chosen.alias("attachment_url")).where(F.col("attachment_url").isNotNull()).withColumn(
        "_attached", F.lit(True))


def dataset_inventory_entry(dataset_inventory: DataFrame, coordinators: DataFrame) -> DataFrame:
    """Inventory id and department per dataset, with that department's primary coordinator."""
    inv = one_per_key(
        dataset_inventory.select(
            F.col("dataset_id").alias("datasetid"),
            F.col("inventory_id").alias("inventoryid"),
            F.col("department_or_division").alias("department_from_inventory"),
        ),
        "datasetid",
        ["inventoryid", "department_from_inventory"],
    )
    coord = primary_coordinators(coordinators)
    return inv.join(coord, inv.department_from_inventory == coord._coord_department, "left").drop("_coord_department")


def primary_coordinators(coordinators: DataFrame) -> DataFrame:
    primary = coordinators.where(F.col("primary") == "Yes").select(
        F.col("department").alias("_coord_department"), F.col("email").alias("data_coordinator")
    )
    return one_per_key(primary, "_coord_department", ["data_coordinator"])


def department_transforms(department_lookup: DataFrame) -> DataFrame:
    return one_per_key(
        department_lookup.select(F.col("department_string").alias("_dept_string"), F.col("department_transform").alias("_dept_transform")),
        "_dept_string",
        ["_dept_transform"],
    )


def defined_globals(global_fields: DataFrame, global_field_defs: DataFrame) -> DataFrame:
    """Spellings of global fields that have a definition row, with the global name and definition."""
    g = global_fields.join(
        global_field_defs, global_fields.field_name == global_field_defs.global_field_name, "inner"
    ).select(
        F.col("global_string").alias("_global_string"),
        F.col("field_name").alias("_global_name"),
        F.col("global_field_definition").alias("_global_definition"),
    )
    return one_per_key(g, "_global_string", ["_global_name", "_global_definition"])


EXCLUSION_COLUMNS = {"departments": "department", "stewards": "data_steward"}


def exclusion_entries(exclusion_lists: DataFrame) -> DataFrame:
    """``list_name, entry``: the distinct entries of both do-not-process lists, without those that hold white space only.

    The two lists stand side by side, so the cells of one row have nothing to do with each other.
    """
    cells = F.array(*(F.struct(F.lit(name).alias("list_name"), F.col(name).alias("entry")) for name in EXCLUSION_COLUMNS))
    return exclusion_lists.select(F.inline(cells)).where(~is_white("entry")).distinct()


def exclusion_effects(exclusion_lists: DataFrame, master: DataFrame) -> DataFrame:
    """Per entry, the master fields it takes out, their datasets, and the fields it misses by case or outer spaces.

    The master is first counted per department and per steward, so an entry that matches many fields
    meets one row for each spelling.
    """
    values = F.array(*(F.struct(F.lit(name).alias("list_name"), F.col(c).alias("value")) for name, c in EXCLUSION_COLUMNS.items()))
    counted = (
        master.select("datasetid", F.inline(values)).where(F.col("value").isNotNull())
        .groupBy("list_name", "value", "datasetid").agg(F.count(F.lit(1)).alias("fields"))
        .groupBy("list_name", "value").agg(F.sum("fields").alias("fields"), F.count("datasetid").alias("datasets"))
    )
    entries = exclusion_entries(exclusion_lists).withColumn("_key", match_key("entry"))
    both = entries.join(counted.withColumn("_key", match_key("value")), ["list_name", "_key"], "left")
    exact = F.col("value") == F.col("entry")
    total = lambda when, of: F.coalesce(F.sum(F.when(when, F.col(of))), F.lit(0))
    return both.groupBy("list_name", "entry").agg(
        total(exact, "fields").alias("field_count"), total(exact, "datasets").alias("dataset_count"),
        total(~exact, "fields").alias("missed_count"))


def build_master_dictionary(
    asset_fields: DataFrame,
    asset_inventory: DataFrame,
    dataset_inventory: DataFrame,
    dictionary_attachments: DataFrame,
    dept_coordinators: DataFrame,
    department_lookup: DataFrame,
    global_fields: DataFrame,
    global_field_defs: DataFrame,
    exclusion_lists: DataFrame | None = None,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """One master dictionary row per harvested tabular or geo field.

    Fields whose steward or department is an entry of its exclusion list are not to be processed; an entry
    counts as it is written.
    """
    fields = harvested_fields(asset_fields)
    owners = dataset_owners(asset_inventory)
    attached = dataset_attachment(dictionary_attachments)
    inventory = dataset_inventory_entry(dataset_inventory, dept_coordinators)
    depts = department_transforms(department_lookup)
    globals_ = defined_globals(global_fields, global_field_defs)

    # Same key for all three dataset-level joins: one shuffle of the fields.
    rows = (
        fields.join(owners, "datasetid", "left")
        .join(attached, "datasetid", "left")
        .join(inventory, "datasetid", "left")
        .join(depts, F.col("department_from_catalog") == F.col("_dept_string"), "left")
        .join(F.broadcast(globals_), F.col("field_name") == F.col("_global_string"), "left")
    )
    is_global = F.col("_global_string").isNotNull()
    attached_flag = F.col("_attached").isNotNull()
    department = first_non_blank("department_from_inventory", "_dept_transform")
    excluded = attached_flag | is_global
    if exclusion_lists is not None:
        entries = exclusion_entries(exclusion_lists)
        for name, value in {"departments": department, "stewards": F.col("data_steward")}.items():
            listed = entries.where(F.col("list_name") == name).select(F.col("entry").alias(f"_{name}"))
            rows = rows.join(listed, value == F.col(f"_{name}"), "left")
            excluded = excluded | F.col(f"_{name}").isNotNull()
    built = rows.select(
        "columnid", "datasetid", "dataset_name", "inventoryid", "field_name", "socrata_field_type", "field_type",
        "api_key", "data_steward", "data_steward_name", "department_from_inventory", "department_from_catalog",
        "data_coordinator",
        attached_flag.alias("data_dictionary_attached"),
        "attachment_url", "field_definition",
        dataset_url(base_url, F.col("datasetid")).alias("open_data_portal_url"),
        F.lit(False).alias("privateordeleted"),
        department.alias("department"),
        is_global.alias("global_field"),
        F.coalesce(F.col("_global_name"), F.lit("")).alias("field_alias"),
        F.coalesce(F.col("_global_definition"), F.lit("")).alias("global_field_definition"),
        (is_global | ~is_empty("field_definition")).alias("field_documented"),
        excluded.alias("do_not_process"),
        "last_updt_dt_data", "created_date",
    )
    return fill_defaults(built).select(*BUILT_COLUMNS)


def refresh_master(master: DataFrame, built: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Upsert rebuilt rows into the master without touching curated text.

    The rebuilt rows become a patch that never carries ``field_definition``
    and drops blank values, except ``global_field_definition``, whose blank
    clears a definition a field no longer shares.  Master columns the build
    does not produce (alias when rebuilt blank, flag, status, change date,
    backend id) are therefore never lost.  Further columns of the rebuilt rows,
    named by ``carry``, stand beside the result.
    """
    patch = to_patch(built, "columnid", omit=["field_definition"], keep_blank=["global_field_definition"])
    return apply_patch(master.select(*MASTER_COLUMNS), patch, "columnid", insert=True, carry=carry)


def final_documented(definition_col="field_definition") -> F.Column:
    """The documented rule used after the build: global, defined, or a dictionary attached."""
    return is_true("global_field") | ~is_blank(definition_col) | is_true("data_dictionary_attached")


def public_dictionary(master: DataFrame) -> DataFrame:
    """The public 15-column view: no private rows, shared definitions applied."""
    m = master.where(not_true("privateordeleted"))
    definition = F.when(~is_blank("global_field_definition"), F.col("global_field_definition")).otherwise(F.col("field_definition"))
    department = F.when(~is_blank("department"), F.col("department")).otherwise(F.col("department_from_catalog"))
    out = m.select(
        *[c for c in PUBLIC_COLUMNS if c not in ("field_definition", "department", "field_documented")],
        definition.alias("field_definition"),
        department.alias("department"),
        (is_true("global_field") | ~is_blank(definition) | is_true("data_dictionary_attached")).alias("field_documented"),
    )
    return fill_defaults(out).select(*PUBLIC_COLUMNS)


def stale_keys(master: DataFrame, asset_fields: DataFrame) -> DataFrame:
    """Master rows whose columnid is no longer harvested."""
    return master.join(asset_fields.select("columnid"), "columnid", "left_anti")


def tombstones(master: DataFrame, asset_fields: DataFrame) -> DataFrame:
    """Patch marking valid, unprotected stale fields as private or deleted."""
    status = F.coalesce(F.col("status"), F.lit(""))
    eligible = master.where((F.coalesce(F.col("datasetid"), F.lit("")) != "#N/A") & ~status.isin(*S.TOMBSTONE_PROTECTED))
    return stale_keys(eligible, asset_fields).select("columnid", F.lit(True).alias("privateordeleted"))


def newly_documented(master: DataFrame) -> DataFrame:
    """Patch for rows documented by the final rule but not yet marked so."""
    return master.where(not_true("field_documented") & final_documented()).select(
        "columnid", F.lit(True).alias("field_documented")
    )


def open_to_portal() -> Column:
    """Whether a master row takes its definition from the portal."""
    return (F.coalesce(F.col("datasetid"), F.lit("")) != "#N/A") & F.coalesce(F.col("status"), F.lit("")).isin(*S.PORTAL_MAY_CHANGE)


def portal_definitions(master: DataFrame, asset_fields: DataFrame, as_of) -> DataFrame:
    """Patch copying portal descriptions into open rows, plus tombstones for stale rows."""
    open_rows = master.where(open_to_portal()).select("columnid")
    described = asset_fields.where(~is_blank("field_description")).select("columnid", "field_description")
    defs = open_rows.join(described, "columnid").select(
        "columnid",
        F.col("field_description").alias("field_definition"),
        F.lit(S.ENTERED_ON_PORTAL).alias("status"),
        F.lit(as_of).cast("timestamp").alias("date_last_changed"),
        F.lit(True).alias("field_documented"),
        F.lit(None).cast("boolean").alias("privateordeleted"),
    )
    dead = tombstones(master, asset_fields).select(
        "columnid",
        F.lit(None).cast("string").alias("field_definition"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("timestamp").alias("date_last_changed"),
        F.lit(None).cast("boolean").alias("field_documented"),
        "privateordeleted",
    )
    return defs.unionByName(dead)


def with_backend_ids(rows: DataFrame, asset_fields: DataFrame, migrations: DataFrame | None = None) -> DataFrame:
    """Add ``backend_id, backend_source`` to rows with a ``datasetid``: where the dataset's backing table lies.

    It is the layer of a geo dataset (``layer``), else the table the dataset was moved to (``migration``), else
    the dataset itself (``dataset``); of several, the greatest.  Both are null without a valid dataset id.
    """
    layers = one_per_key(
        asset_fields.where(~is_empty("childview")).select(F.col("systemid").alias("datasetid"), F.col("childview").alias("_layer")),
        "datasetid", ["_layer"])
    rows = rows.join(layers, "datasetid", "left")
    moved = F.lit(None).cast("string")
    if migrations is not None:
        moves = migrations.where(~is_empty("nbe_id")).select(F.col("dataset_id").alias("datasetid"), F.col("nbe_id").alias("_moved"))
        rows = rows.join(one_per_key(moves, "datasetid", ["_moved"]), "datasetid", "left")
        moved = F.col("_moved")
    valid = ~is_empty("datasetid") & (F.col("datasetid") != "#N/A")
    source = F.when(F.col("_layer").isNotNull(), "layer").when(moved.isNotNull(), "migration").otherwise("dataset")
    return rows.withColumns({
        "backend_id": F.when(valid, F.coalesce("_layer", moved, "datasetid")), "backend_source": F.when(valid, source),
    }).drop("_layer", "_moved")


def backend_ids(master: DataFrame, asset_fields: DataFrame, migrations: DataFrame | None = None) -> DataFrame:
    """Per master field, the id of the dataset's backing table; see :func:`with_backend_ids`."""
    ids = with_backend_ids(master.select("columnid", "datasetid"), asset_fields, migrations)
    return ids.where(F.col("backend_id").isNotNull()).select("columnid", F.col("backend_id").alias("nbeid"))


def outdated_backend_ids(master: DataFrame, asset_fields: DataFrame, migrations: DataFrame) -> DataFrame:
    """Per dataset with fields whose recorded backing table is wrong: the right one, and how many fields are wrong."""
    ids = with_backend_ids(master.select("datasetid", F.coalesce("nbeid", F.lit("")).alias("recorded")), asset_fields, migrations)
    per = ids.where(F.col("backend_id").isNotNull()).groupBy("datasetid").agg(
        F.max("backend_id").alias("nbeid"), F.max("backend_source").alias("source"), F.count(F.lit(1)).alias("field_count"),
        F.count_if(F.col("recorded") != F.col("backend_id")).alias("outdated_fields"))
    return per.where(F.col("outdated_fields") > 0)


def purge_report(keys: DataFrame, targets: dict[str, DataFrame], key: str = "columnid") -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete ``keys`` from every target table; returns the purged tables and a per-target count report.

    The report has one row per target: table, rows_to_delete (target rows
    whose key is stale) and rows_deleted (rows before minus rows after).
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    purged, report = {}, None
    for name, table in targets.items():
        kept = table.join(distinct, key, "left_anti")
        purged[name] = kept
        counts = (
            table.select(F.lit(1).alias("_before"), F.lit(0).alias("_after"), F.lit(0).alias("_hit"))
            .unionByName(kept.select(F.lit(0).alias("_before"), F.lit(1).alias("_after"), F.lit(0).alias("_hit")))
            .unionByName(table.join(distinct, key, "left_semi").select(F.lit(0).alias("_before"), F.lit(0).alias("_after"), F.lit(1).alias("_hit")))
            .agg(F.sum("_before").alias("b"), F.sum("_after").alias("a"), F.sum("_hit").alias("h"))
            .select(F.lit(name).alias("table"), F.coalesce(F.col("h"), F.lit(0)).cast("long").alias("rows_to_delete"),
                    (F.coalesce(F.col("b"), F.lit(0)) - F.coalesce(F.col("a"), F.lit(0))).cast("long").alias("rows_deleted"))
        )
        report = counts if report is None else report.unionByName(counts)
    return purged, report
