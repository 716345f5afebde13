"""The stages over the small and the odd tables: columns stay, and each decision takes effect."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P
from fieldbook.llm.decontamination import leaks
from fieldbook.llm.frames import read, written
from fieldbook.llm.repeated_passages import without_repeats
from fieldbook.llm.similar_sets import similar_documents


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_stage(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    docs, kept = read(spark, root, "documents"), {}
    for name, stage in P.STAGES[:-1]:
        after = written(stage(spark, docs, root), "test")
        assert after.dtypes == docs.dtypes
        assert 0 < after.count() <= docs.count()
        kept[name], docs = after, after
    groups = similar_documents(kept["near duplicates"])
    assert groups.where("n_shingles > 0").count() == groups.where("n_shingles > 0").select("component_id").distinct().count()
    cut = without_repeats(kept["near duplicates"]).agg(F.sum(F.length("kept_text"))).first()[0]
    assert kept["repeated passages"].agg(F.sum(F.length("text"))).first()[0] == cut - (without_repeats(kept["near duplicates"]).where(r"n_removed > 0 and kept_text not rlike '\\S'").agg(F.coalesce(F.sum(F.length("kept_text")), F.lit(0))).first()[0])
    assert leaks(docs, read(spark, root, "benchmark")).count() == 0
    packed = P.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
