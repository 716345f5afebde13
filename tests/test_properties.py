"""Properties that hold for any input: unique keys, idempotent patches, partition-independent results, consistent counts."""

import pytest

from fieldbook.operators import dictionary as D
from fieldbook.plans import catalog, dictionary, intake
from fieldbook.sources.tables import Tables
from tests.helpers import rows_of
from tests.oracle import data_root

KEYED = [
    (dictionary.build_master_dictionary, ["columnid"]),
    (dictionary.refresh_master_dictionary, ["columnid"]),
    (dictionary.publish_public_dictionary, ["columnid"]),
    (catalog.harvest_catalog_fields, ["columnid"]),
    (intake.merge_steward_submissions, ["columnid"]),
    (intake.steward_submission_rows, ["path", "sheet", "row_index"]),
    (intake.attachment_match_report, ["datasetid"]),
]


@pytest.mark.parametrize("job,key", KEYED, ids=[j.__name__ for j, _ in KEYED])
def test_keys_are_unique_on_odd_tables(spark, job, key):
    df = job(spark, data_root("odd"))
    assert df.count() == df.select(*key).distinct().count()


def test_refresh_is_idempotent_and_never_changes_curated_text(spark):
    t = Tables(spark, data_root("odd"))
    built = dictionary.build_master_dictionary(spark, data_root("odd"))
    once = D.refresh_master(t.master_dictionary, built)
    twice = D.refresh_master(once, built)
    assert rows_of(once) == rows_of(twice)
    curated = ["columnid", "field_definition", "field_type_flag", "status", "date_last_changed", "nbeid"]
    before = t.master_dictionary.select(*curated)
    after = once.join(t.master_dictionary.select("columnid"), "columnid", "left_semi").select(*curated)
    assert rows_of(before) == rows_of(after)


def test_results_do_not_depend_on_partitioning(spark):
    root = data_root("sf0.01")
    expected = rows_of(intake.attachment_match_report(spark, root))
    original = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        assert rows_of(intake.attachment_match_report(spark, root)) == expected
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        assert rows_of(intake.attachment_match_report(spark, root)) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original)
