"""What must not destroy or invent anything: empty results, empty harvests, odd form answers, first batches."""

import pytest

from fieldbook import schemas
from fieldbook.operators.catalog import submitted_files
from fieldbook.plans.dictionary import purge_stale_fields
from fieldbook.sinks.tables import EmptyResultError, write_table
from tests import helpers


def test_an_empty_result_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.range(3), path)
    with pytest.raises(EmptyResultError):
        write_table(spark.range(0), path, refuse_empty=True)
    assert spark.read.parquet(path).count() == 3


def test_an_empty_harvest_purges_nothing(spark, tmp_path):
    helpers.master(spark, [{"columnid": "a_b"}]).write.parquet(str(tmp_path / "master_dictionary.parquet"))
    helpers.fields(spark, []).write.parquet(str(tmp_path / "asset_fields.parquet"))
    with pytest.raises(EmptyResultError):
        purge_stale_fields(spark, str(tmp_path))


def answers(spark, *texts):
    """Made-up form responses, one per answer."""
    rows = [{"response_id": i, "submitted_at": "2024-01-01T00:00:00Z", "responses": {"q": t}} for i, t in enumerate(texts)]
    return helpers.frame(spark, schemas.FORM_RESPONSES, rows)


def test_only_lists_of_objects_are_file_answers(spark):
    good = '{"id": "x", "filename": "a.xlsx", "size": 1}'
    got = submitted_files(answers(spark, f" [{good}]\n", f'["{good.replace(chr(34), chr(92) + chr(34))}"]', f"[{good}] junk", good, "[]", "[1, null]", "text")).collect()
    assert [(r.response_id, r.file_name) for r in got] == [(0, "x_a.xlsx")]
