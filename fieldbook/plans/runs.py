"""Runs: the jobs together with the writes they own.

A job in the other plan modules returns its result as a DataFrame; a run
here also lands it: it replaces or upserts the target table, writes the
report files people read, and returns one receipt per write (table name,
path, rows sent, rows landed, outcome).  Every table is written to a folder
under ``out_root``, never over a table being read, so a run can be repeated
after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators import catalog as C
from fieldbook.operators import crosswalk as X
from fieldbook.operators import dictionary as D
from fieldbook.operators import intake as I
from fieldbook.operators import review as R
from fieldbook.operators.relational import apply_patch
from fieldbook.plans.crosswalk import DEFAULT_AGENCY, agency_definitions, agency_field_list
from fieldbook.plans.dictionary import DEFAULT_AS_OF
from fieldbook.schemas import MASTER_COLUMNS
from fieldbook.sinks.tables import receipts_frame, write_csv, write_json, write_table
from fieldbook.sources.tables import Tables


class _Run:
    def __init__(self, spark: SparkSession, out_root: str):
        self.spark, self.out, self.receipts = spark, out_root.rstrip("/"), []

    def table(self, name: str, df: DataFrame, refuse_empty: bool = False) -> DataFrame:
        path = f"{self.out}/{name}.parquet"
        receipt, landed = write_table(df, path, name=name, refuse_empty=refuse_empty, with_table=True)
        self.receipts.append(receipt)
        return landed

    def csv(self, name: str, df: DataFrame, ascii: bool = False) -> None:
        path = f"{self.out}/{name}.csv"
        write_csv(df, path, ascii=ascii)
        n = self.spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).count()
        self.receipts.append(Row(table_name=name, path=path, source_rows=n, loaded_rows=n, outcome="SUCCESS"))

    def json(self, name: str, df: DataFrame) -> None:
        path = f"{self.out}/{name}.json"
        write_json(df, path)
        n = self.spark.read.json(path).count()
        self.receipts.append(Row(table_name=name, path=path, source_rows=n, loaded_rows=n, outcome="SUCCESS"))

    def upsert_master(self, master: DataFrame, patch: DataFrame, name: str = "master_dictionary") -> DataFrame:
        """The master with ``patch`` applied to existing rows, written as a new table."""
        return self.table(name, apply_patch(master.select(*MASTER_COLUMNS), patch, "columnid", insert=False))

    def done(self) -> DataFrame:
        return receipts_frame(self.spark, self.receipts)


def run_harvest(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Replace the harvested fields (refusing an empty harvest) and the attachments table, then backfill."""
    t, run = Tables(spark, root), _Run(spark, out_root)
    harvested = run.table("asset_fields_harvest", C.harvest_fields(t.catalog_views), refuse_empty=True)
    run.table("dictionary_attachments", C.attachments(t.catalog_views))
    missing = C.backfill_fields(t.asset_inventory, harvested, t.catalog_views).dropDuplicates(["columnid"])
    run.table("asset_fields", apply_patch(harvested, missing, "columnid"), refuse_empty=True)
    return run.done()


def run_refresh_master(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Write the rebuilt-and-upserted master to a new location."""
    t, run = Tables(spark, root), _Run(spark, out_root)
    built = D.build_master_dictionary(t.asset_fields, t.asset_inventory, t.dataset_inventory, t.dictionary_attachments,
                                      t.dept_coordinators, t.department_lookup, t.global_fields, t.global_field_defs, t.exclusion_lists)
    run.table("master_dictionary", D.refresh_master(t.master_dictionary, built))
    return run.done()


def run_publish(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Replace the public dictionary, refusing an empty one."""
    run = _Run(spark, out_root)
    run.table("public_dictionary", D.public_dictionary(Tables(spark, root).master_dictionary), refuse_empty=True)
    return run.done()


def run_master_patch(spark: SparkSession, root: str, out_root: str, which: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Compute one of the master patches, write it as sparse JSON and upsert it into the master.

    ``which``: 'backend_ids', 'tombstones', 'newly_documented', 'portal_definitions' or 'mark_for_review'.
    """
    t, run = Tables(spark, root), _Run(spark, out_root)
    m = t.master_dictionary
    patches = {
        "backend_ids": lambda: D.backend_ids(m, t.asset_fields),
        "tombstones": lambda: D.tombstones(m, t.asset_fields),
        "newly_documented": lambda: D.newly_documented(m),
        "portal_definitions": lambda: D.portal_definitions(m, t.asset_fields, as_of),
        "mark_for_review": lambda: R.mark_for_review(m, as_of),
    }
    patch = run.table(f"patch_{which}", patches[which]())
    run.json(f"patch_{which}", patch)
    run.upsert_master(m, patch)
    return run.done()


def run_attachment_definitions(spark: SparkSession, root: str, out_root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Reconcile attached dictionaries: the worklist per kind, the patch, both one-sided lists and the match
    report as CSV (the report without non-ASCII text), and the patch upserted into the master."""
    t, run = Tables(spark, root), _Run(spark, out_root)
    m, sheets, g = t.master_dictionary, t.sheet_rows, t.global_fields
    worklist = run.table("attachment_worklist", I.attachment_worklist(m, sheets))
    for kind in ("xlsx", "pdf", "other"):
        run.csv(f"attachment_worklist_{kind}", worklist.where(F.col("kind") == kind).drop("kind"))
    patch = run.table("attachment_definition_patch", I.attachment_definition_patch(m, sheets, as_of))
    run.csv("attachment_definition_patch", patch)
    run.csv("fields_only_in_master", I.fields_only_in_master(m, sheets, g))
    run.csv("fields_only_in_attachment", I.fields_only_in_attachment(m, sheets, g))
    run.csv("attachment_match_report", I.attachment_match_report(m, sheets, g), ascii=True)
    run.upsert_master(m, patch)
    return run.done()


def run_steward_submissions(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Take in steward workbooks: rejected rows and unmatched rows as their own tables, the merged master
    (all columns) as a new table."""
    t, run = Tables(spark, root), _Run(spark, out_root)
    files = C.submitted_files(t.form_responses)
    run.table("rejected_submission_rows", I.rejected_submission_rows(t.sheet_rows, files))
    subs = run.table("steward_submission_rows", I.steward_submission_rows(t.sheet_rows, files))
    run.table("unmatched_submissions", I.unmatched_submissions(subs, t.master_dictionary))
    accepted = I.accepted_submissions(subs, t.master_dictionary)
    run.table("master_dictionary", I.merge_submissions(t.master_dictionary, accepted))
    return run.done()


def run_crosswalk_submission(spark: SparkSession, root: str, out_root: str, agency: str = DEFAULT_AGENCY) -> DataFrame:
    """Write an agency's defined, linked crosswalk fields as a submission CSV."""
    t, run = Tables(spark, root), _Run(spark, out_root)
    xwalk = X.crosswalk(agency_field_list(t.asset_fields, agency), agency_definitions(t.sheet_rows))
    run.csv("crosswalk_submission", X.submission(xwalk, t.master_dictionary))
    return run.done()
