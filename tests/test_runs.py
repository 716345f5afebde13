"""Runs land their tables and files and leave receipts that match what landed."""

import os
import tempfile

import pytest

from fieldbook.plans import runs
from tests.oracle import data_root


def test_purge_everywhere_reports_and_writes_each_target(spark):
    from fieldbook.plans.dictionary import purge_stale_fields, purge_stale_fields_everywhere

    root = data_root("sf0.001")
    out = tempfile.mkdtemp(prefix="purge-")
    report = {r.table: r for r in purge_stale_fields_everywhere(spark, root, out).collect()}
    stale = purge_stale_fields(spark, root).count()
    assert report["master_dictionary"].rows_to_delete == stale == report["master_dictionary"].rows_deleted
    assert report["public_dictionary"].rows_to_delete == report["public_dictionary"].rows_deleted
    kept = spark.read.parquet(os.path.join(out, "master_dictionary.parquet"))
    assert kept.join(purge_stale_fields(spark, root), "columnid", "left_semi").count() == 0
