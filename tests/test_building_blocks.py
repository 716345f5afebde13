"""The small relational and column helpers."""

from datetime import datetime

from pyspark.sql import functions as F

from fieldbook.functions import columns as fc
from fieldbook.operators import relational as rel
from tests.helpers import rows_of


def _df(spark):
    return spark.createDataFrame([("a", "x", None), ("a", "y", " "), ("b", None, "z"), (None, "w", "v")],
                                 "k string, v string, w string")


def test_projection_helpers(spark):
    df = _df(spark)
    assert rel.keep(df, ["w", "missing", "k"]).columns == ["w", "k"]
    assert rel.drop_existing(df, ["v", "missing"]).columns == ["k", "w"]
    assert rel.rename(df, {"k": "v", "v": "k"}).columns == ["v", "k", "w"]
    assert rel.rename(df, {"key": "k"}, inverse=True).columns == ["key", "v", "w"]
    assert rows_of(rel.stamp(df, status="x").select("status").distinct()) == [("x",)]


def test_filters_and_counts(spark):
    df = _df(spark)
    assert sorted(r.v or "" for r in rel.filter_values(df, "k", ["a"], exclude=True).collect()) == ["", "w"]
    assert sorted(str(r.k) for r in rel.min_populated(df, ["v", "w"], 2).collect()) == ["None"]
    assert sorted(str(r.k) for r in rel.min_populated(df, ["v", "w"], 1).collect()) == ["None", "a", "a", "b"]
    assert rows_of(rel.count_by(df, ["k"])) == [("a", 2), ("b", 1)]
    assert rows_of(rel.duplicate_keys(df, "k")) == [("a", 2)]
    assert sorted((r.k or "", r.group_size) for r in rel.with_group_size(df, "k").collect()) == [("", 1), ("a", 2), ("a", 2), ("b", 1)]
    assert rel.difference(df.select("k"), df.where("k = 'a'").select("k")).count() == 2


def test_apply_patch_inserts_with_defaults(spark):
    target = spark.createDataFrame([("k1", "x", True)], "id string, a string, f boolean")
    patch = spark.createDataFrame([("k2", None)], "id string, a string")
    assert rows_of(rel.apply_patch(target, patch, "id")) == [("k1", "x", True), ("k2", "", False)]
    assert rows_of(rel.apply_patch(target, patch, "id", insert=False)) == [("k1", "x", True)]


def test_one_per_key_takes_the_greatest_values_and_skips_blank_keys(spark):
    dim = spark.createDataFrame([("k", "a", "9"), ("k", "b", "1"), ("", "z", "z"), (None, "z", "z")], "key string, x string, y string")
    assert rows_of(rel.one_per_key(dim, "key", ["x", "y"])) == [("k", "b", "1")]


def test_column_helpers(spark):
    df = spark.createDataFrame([("Mary Ann.o-neil@x.org", "https://h/x?download=true&filename=A b.xlsx", "  Key  ")],
                               "mail string, url string, name string")
    r = df.select(
        fc.name_from_email("mail").alias("display"), fc.file_name_from_url("url").alias("file"),
        fc.file_kind("url").alias("kind"), fc.match_key("name").alias("key"), fc.slug(F.lit("Load Master DD")).alias("slug"),
        fc.packet_name(F.lit("Jane"), F.lit("Doe"), datetime(2027, 1, 2)).alias("packet"),
        fc.upload_name(F.lit("7"), F.lit("a.xlsx")).alias("upload"), fc.fill_template("%s: %s", F.lit("a"), F.lit("1")).alias("t"),
        fc.ascii_only(F.lit("é ok")).alias("ascii"), fc.type_label(F.lit("multipolygon")).alias("label"),
        fc.type_label(F.lit("nope")).alias("unknown"), fc.percent(F.lit(1), F.lit(3)).alias("pct"),
        fc.percent(F.lit(1), F.lit(8)).alias("half_up"),
    ).collect()[0]
    assert (r.display, r.file, r.kind, r.key, r.slug) == ("Mary ann O-neil", "A b.xlsx", "xlsx", "key", "load_master_dd")
    assert (r.packet, r.upload, r.t, r.ascii) == ("data_dictionary_Jane_Doe_2027_01_02_.xlsx", "7_a.xlsx", "a: 1", " ok")
    assert (r.label, r.unknown, r.pct, r.half_up) == ("geometry: multipolygon", None, 33.33, 12.5)
