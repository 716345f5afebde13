"""The whole refresh, from freshly landed view documents to the final master and the public dictionary.

Every stage reads what the stages before it left, so a new field or a newly attached dictionary counts in the
same run.  All tables are written to a folder of the run; only when the last one is complete do they take the
place of the published ones.  A stage that fails therefore leaves the published tables as they were.

The stages that follow the rebuild change a row by its own columns and a few lookups.  They are applied in
their order as column expressions over one pass, not each as a new version of the master.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fieldbook import status as S
from fieldbook.functions.columns import is_blank, is_empty
from fieldbook.operators import audit as A
from fieldbook.operators import catalog as C
from fieldbook.operators import dictionary as D
from fieldbook.operators import intake as I
from fieldbook.operators import relational as R
from fieldbook.plans.catalog import BACKFILL_MISSING_FIELDS_SQL, HARVEST_ATTACHMENTS_SQL, HARVEST_CATALOG_FIELDS_SQL
from fieldbook.plans.dictionary import (
    _BACKEND_SQL, DEFAULT_AS_OF, IMPORT_PORTAL_DEFINITIONS_SQL, NEWLY_DOCUMENTED_FIELDS_SQL, REFRESH_MASTER_DICTIONARY_SQL,
)
from fieldbook.plans.intake import ATTACHMENT_DEFINITION_PATCH_SQL, MERGE_STEWARD_SUBMISSIONS_SQL
from fieldbook.schemas import ASSET_FIELDS, MASTER_COLUMNS
from fieldbook.session import scratch_path
from fieldbook.sinks.tables import put_in_place, receipts_frame, write_table
from fieldbook.sources.tables import Tables

STALE_MODES = ("purge", "tombstone")


class RefreshRun:
    """The tables of one run: written as the stages end, published together."""

    def __init__(self, spark: SparkSession, out_root: str):
        self.spark, self.out_root, self.receipts = spark, out_root.rstrip("/"), []
        self.folder = f"{self.out_root}/run-{uuid.uuid4().hex[:12]}"

    def write(self, name: str, df: DataFrame, refuse_empty: bool = False) -> DataFrame:
        receipt, landed = write_table(df, f"{self.folder}/{name}.parquet", name=name, refuse_empty=refuse_empty, with_table=True)
        if receipt.source_rows != receipt.loaded_rows:
            raise RuntimeError(f"{name}: {receipt.loaded_rows} of {receipt.source_rows} rows arrived")
        self.receipts.append(receipt)
        return landed

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Store what several stages read, so that it is worked out once; no load, so no receipt."""
        path = f"{self.folder}/{name}.parquet"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def publish(self, *names: str) -> None:
        """Put finished tables in the place of the published ones."""
        for i, receipt in enumerate(self.receipts):
            if receipt.table_name in names:
                path = f"{self.out_root}/{receipt.table_name}.parquet"
                put_in_place(self.spark, receipt.path, path)
                self.receipts[i] = Row(**{**receipt.asDict(), "path": path})


def harvested_fields(run: RefreshRun, latest: DataFrame) -> DataFrame:
    """The fields of the latest views, one row per columnid, left in the order of their datasets.

    Few ids repeat; only the fields that share one are brought together.
    """
    fields = C.source_fields(run.keep("field_sources", C.field_sources(latest)))
    repeated = run.keep("repeated_fields", R.duplicate_keys(fields, "columnid").select(F.col("columnid").alias("_repeated")))
    same = F.col("columnid").eqNullSafe(F.col("_repeated"))
    single, several = (fields.join(repeated, same, how) for how in ("left_anti", "left_semi"))
    return single.unionByName(C.first_columns(several)).select(*ASSET_FIELDS.names)


def looked_up(rows: DataFrame, fields: DataFrame, migrations: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Rows with the backing table of their dataset and the definition of its attached dictionary."""
    return I.with_attached_definition(D.with_backend_ids(rows, fields, migrations), sheet_rows)


def rebuilt(master: DataFrame, built: DataFrame, fields: DataFrame, migrations: DataFrame, sheet_rows: DataFrame,
            submissions: DataFrame, stale: str = "purge") -> DataFrame:
    """The master with the rebuilt rows, and beside it what later stages ask about a field.

    That is whether it is ``_harvested``, the portal's ``_description``, what :func:`looked_up` finds, and whether
    stewards ``_sent`` anything for it.  All of it comes along with the rebuilt row, so the master is moved once.
    """
    built = R.flag_member(built, submissions, F.col("columnid"), "columnid", "_sent")
    built = built.withColumns({"_description": F.col("field_definition"), "_harvested": F.lit(True)})
    carry = ["_harvested", "_description", "_sent"]
    # A row takes its dataset and name from the harvest, unless they are missing there or the field is gone.
    if stale == "purge" and fields.where(is_empty("systemid") | is_empty("field_name")).isEmpty():
        names = fields.select("columnid", F.col("systemid").alias("datasetid"), "field_name")
        found = looked_up(names, fields, migrations, sheet_rows).select("columnid", "backend_id", "_definition")
        built = built.join(found, "columnid", "left")
        return D.refresh_master(master, built, carry=[*carry, "backend_id", "_definition"])
    return looked_up(D.refresh_master(master, built, carry=carry), fields, migrations, sheet_rows)


def settled(rows: DataFrame, as_of, stale: str = "purge") -> DataFrame:
    """A :func:`rebuilt` master after the stages that look at one row at a time, in this order.

    Backing tables are resolved; fields no longer harvested are deleted (or, by ``tombstone``, marked unless
    their text is protected); documented fields are marked; then portal descriptions and after them the
    definitions of attached dictionaries come in.  ``_sent`` stays; it is true for fields that are not harvested.
    """
    if stale == "purge":
        rows = rows.where("_harvested")
    rows = rows.withColumn("nbeid", F.coalesce("backend_id", "nbeid"))
    status, run_time = F.coalesce(F.col("status"), F.lit("")), F.lit(as_of).cast("timestamp")
    dead = F.col("_harvested").isNull() & (F.coalesce(F.col("datasetid"), F.lit("")) != "#N/A") & ~status.isin(*S.TOMBSTONE_PROTECTED)
    rows = rows.withColumns({
        "privateordeleted": F.when(dead, True).otherwise(F.col("privateordeleted")),
        "field_documented": F.when(D.final_documented(), True).otherwise(F.col("field_documented")),
    })

    def defined(rows: DataFrame, when, definition: str, status: str, **more) -> DataFrame:
        values = {"field_definition": F.col(definition), "status": F.lit(status), "date_last_changed": run_time, **more}
        return rows.withColumns({c: F.when(when, v).otherwise(F.col(c)) for c, v in values.items()})

    rows = defined(rows, D.open_to_portal() & ~is_blank("_description"), "_description", S.ENTERED_ON_PORTAL, field_documented=F.lit(True))
    return defined(rows, (status != S.COMPLETE) & F.col("_definition").isNotNull(), "_definition", S.COMPLETE).select(
        *MASTER_COLUMNS, F.coalesce("_sent", F.lit(True)).alias("_sent"))


def refresh(spark: SparkSession, root: str, out_root: str, as_of=DEFAULT_AS_OF, stale: str = "purge",
            base_url: str = D.DEFAULT_BASE_URL) -> DataFrame:
    """Refresh from the tables under ``root`` and publish the results under ``out_root``, which may be the same folder.

    Published are ``asset_fields``, ``dictionary_attachments``, ``master_dictionary`` and ``public_dictionary``.
    An empty harvest is refused.  Returns one receipt per written table with the audit of its load.
    """
    if stale not in STALE_MODES:
        raise ValueError(f"stale must be one of {STALE_MODES}")
    t, run = Tables(spark, root), RefreshRun(spark, out_root)
    latest = run.keep("latest_views", C.latest_views(t.catalog_views))
    harvested = run.write("harvested_fields", harvested_fields(run, latest), refuse_empty=True)
    attachments = run.write("dictionary_attachments", C.attachments_of_latest(latest))
    # Mostly none or few; stored, their number is known before the documents are joined to them.
    without_fields = run.keep("datasets_without_fields", C.datasets_without_fields(t.asset_inventory, harvested))
    missing = C.columns_of_datasets(without_fields, latest)
    # A dataset that is registered twice gives its columns once.
    missing = missing.groupBy("columnid").agg(F.max(F.struct(*ASSET_FIELDS.names)).alias("row")).select("row.*")
    fields = run.write("asset_fields", harvested.unionByName(missing))

    built = D.build_master_dictionary(
        fields, t.asset_inventory, t.dataset_inventory, attachments, t.dept_coordinators,
        t.department_lookup, t.global_fields, t.global_field_defs, t.exclusion_lists, base_url=base_url,
    )
    submissions = run.keep("submissions", I.steward_submission_rows(t.sheet_rows, C.submitted_files(t.form_responses)))
    rows = rebuilt(t.master_dictionary, built, fields, t.migrations, t.sheet_rows, submissions, stale)
    before = run.write("master_before_submissions", settled(rows, as_of, stale))

    # Submissions meet only the fields they name; all others pass as they are.
    named, others = (before.where(when).select(*MASTER_COLUMNS) for when in (F.col("_sent"), ~F.col("_sent")))
    run.write("unmatched_submissions", I.unmatched_submissions(submissions, named))
    merged = I.merge_submissions(named, I.accepted_submissions(submissions, named))
    master = run.write("master_dictionary", others.unionByName(merged))
    run.write("public_dictionary", D.public_dictionary(master), refuse_empty=True)
    run.publish("asset_fields", "dictionary_attachments", "master_dictionary", "public_dictionary")

    receipts = receipts_frame(spark, run.receipts)
    audit = A.audit_loads(receipts.select("table_name", "source_rows", "loaded_rows"))
    return receipts.join(audit.select("table_name", "ratio", "success"), "table_name").orderBy("path")


def refresh_catalog(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, stale: str = "purge") -> DataFrame:
    """The full refresh into a new folder under the shared checkpoint root; returns the run's receipts."""
    return refresh(spark, root, scratch_path(spark, "refresh"), as_of=as_of, stale=stale)


def refresh_master_from_catalog(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The final master of a full refresh into a new folder under the shared checkpoint root."""
    out = scratch_path(spark, "refresh")
    refresh(spark, root, out, as_of=as_of)
    return Tables(spark, out).master_dictionary


# --- Reference SQL (DuckDB): one step after the other, each over the tables that the steps before it left ----

def _over(sql: str, **tables: str) -> str:
    for name, stage in tables.items():
        sql = re.sub(rf"\b{name}\b", stage, sql)
    return sql


def _patched(master: str, patch: str, *columns: str) -> str:
    new = ", ".join(f"coalesce(p.{c}, m.{c}) AS {c}" for c in columns)
    return f"SELECT m.* REPLACE ({new}) FROM {master} m LEFT JOIN ({patch}) p ON p.columnid = m.columnid"


_DEFINED = ("field_definition", "status", "date_last_changed")
_MERGED = (*_DEFINED, "field_alias", "field_type_flag", "field_documented")
REFRESH_MASTER_FROM_CATALOG_SQL = f"""
WITH harvested AS ({HARVEST_CATALOG_FIELDS_SQL}),
attached AS ({HARVEST_ATTACHMENTS_SQL}),
all_fields AS (SELECT * FROM harvested UNION ALL {_over(BACKFILL_MISSING_FIELDS_SQL.replace("WITH", "SELECT * FROM (WITH", 1), asset_fields="harvested")}) ),
rebuilt AS ({_over(REFRESH_MASTER_DICTIONARY_SQL, asset_fields="all_fields", dictionary_attachments="attached")}),
placed AS ({_patched("rebuilt", _over(f"WITH {_BACKEND_SQL} SELECT columnid, nbeid FROM backend", asset_fields="all_fields", master_dictionary="rebuilt"), "nbeid")}),
current AS (SELECT * FROM placed WHERE columnid IN (SELECT columnid FROM all_fields)),
marked AS ({_patched("current", _over(NEWLY_DOCUMENTED_FIELDS_SQL, master_dictionary="current"), "field_documented")}),
imported AS ({_patched("marked", _over(IMPORT_PORTAL_DEFINITIONS_SQL, asset_fields="all_fields", master_dictionary="marked"), *_DEFINED, "field_documented", "privateordeleted")}),
completed AS ({_patched("imported", _over(ATTACHMENT_DEFINITION_PATCH_SQL, master_dictionary="imported"), *_DEFINED)}),
merged AS ({_over(MERGE_STEWARD_SUBMISSIONS_SQL, master_dictionary="completed")})
SELECT c.* REPLACE ({", ".join(f"m.{c} AS {c}" for c in _MERGED)}) FROM completed c JOIN merged m ON m.columnid = c.columnid
"""
