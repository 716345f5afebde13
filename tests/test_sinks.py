"""Writers: exact CSV round trips, sparse JSON patches, refusing empty replacements, and chunked delivery.

Cell texts are made up for the tests.
"""

import json
import os
import tempfile

import pytest

from fieldbook.plans.transfer import paged_table_read
from fieldbook.sinks.deliver import deliver, total_receipts
from fieldbook.sinks.tables import EmptyResultError, write_csv, write_json, write_table
from fieldbook.sources.manifest import read_csv
from fieldbook.sources.paged import MAX_PARTITIONS, PagedReader, paged_read
from fieldbook.sources.tables import table_path
from fieldbook import schemas
from tests.helpers import rows_of
from tests.oracle import data_root

TEXTS = [("1", ' padded ', 'quote " and, comma'), ("2", "line\nbreak", "区域 é"), ("3", None, "")]


def test_csv_round_trip_keeps_every_character(spark):
    df = spark.createDataFrame(TEXTS, "k string, a string, b string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out.csv")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert rows_of(back.na.fill("")) == rows_of(df.na.fill(""))


def test_ascii_report_drops_non_ascii(spark):
    df = spark.createDataFrame([("x", "区域 é ok")], "k string, a string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out.csv")
    write_csv(df, path, ascii=True)
    assert rows_of(read_csv(spark, path, df.schema), "a") == [("  ok",)]


def test_json_patch_leaves_nulls_out(spark):
    df = spark.createDataFrame([("k", None, "")], "columnid string, a string, b string")
    path = os.path.join(tempfile.mkdtemp(prefix="json-"), "patch")
    write_json(df, path)
    lines = [json.loads(x) for f in os.listdir(path) if f.endswith(".json") for x in open(os.path.join(path, f))]
    assert lines == [{"columnid": "k", "b": ""}]


def test_refuse_empty_leaves_no_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tbl-"), "t.parquet")
    with pytest.raises(EmptyResultError):
        write_table(spark.createDataFrame([], "a string"), path, refuse_empty=True)
    assert not os.path.exists(path)
    receipt = write_table(spark.createDataFrame([("x",)], "a string"), path, refuse_empty=True)
    assert (receipt.source_rows, receipt.loaded_rows, receipt.outcome) == (1, 1, "SUCCESS")


def test_delivery_retries_and_sums_receipts(spark):
    marks = tempfile.mkdtemp(prefix="send-")

    def flaky(records, key):
        # Fails the first attempt of each chunk, then accepts it.
        mark = os.path.join(marks, key)
        if not os.path.exists(mark):
            open(mark, "w").close()
            raise IOError("first attempt fails")
        return len(records)

    df = spark.range(25).selectExpr("cast(id as string) as id").repartition(2)
    total = total_receipts(deliver(df, flaky, batch_size=10, delay=0.0)).collect()[0]
    assert (total.rows_sent, total.rows_accepted) == (25, 25) and total.retries == total.chunks


def test_paged_read_returns_every_row_once(spark):
    root = data_root("sf0.001")
    df = paged_read(spark, schemas.DATASET_INVENTORY, "fieldbook.sources.paged:parquet_page",
                    "fieldbook.sources.paged:parquet_count", page_size=7, path=table_path(root, "dataset_inventory"))
    original = spark.read.parquet(table_path(root, "dataset_inventory"))
    assert df.exceptAll(original).count() == 0 and original.exceptAll(df).count() == 0


def test_paged_table_read_takes_a_table_of_several_files(spark):
    root = tempfile.mkdtemp(prefix="paged-")
    table = spark.read.parquet(table_path(data_root("sf0.001"), "master_dictionary"))
    table.repartition(3).write.parquet(table_path(root, "master_dictionary"))
    df = paged_table_read(spark, root, page_size=100)
    assert df.schema == schemas.MASTER_DICTIONARY and df.rdd.getNumPartitions() == -(-table.count() // 100)
    assert rows_of(df) == rows_of(table)


def test_a_long_table_has_runs_of_pages_in_a_bounded_number_of_partitions():
    options = {"count": "tests.test_sinks:_count", "fetch": "tests.test_sinks:_fetch", "page_size": "10"}
    reader = PagedReader(None, options)
    partitions = reader.partitions()
    assert len(partitions) <= MAX_PARTITIONS
    assert [row for p in partitions for row in reader.read(p)] == [(i,) for i in range(25_001)]


def _count(options):
    return 25_001


def _fetch(options, offset, limit):
    return [(i,) for i in range(offset, min(offset + limit, 25_001))]
