"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it left, and all but the last return documents with
the columns they came with: ``doc_id, text, lang, source, n_chars``.  Every stage's result is written
to the shared scratch folder and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm import decontamination, packing, quality, repeated_passages, similar_sets
from fieldbook.llm.frames import read, written


def _with_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of documents whose id is (or, by ``left_anti``, is not) among the ids; a null id equals a null id."""
    ids = ids.select(F.col("doc_id").alias("__id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["__id"]), how)


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    return _with_ids(docs, quality.quality(docs, read(spark, root, "labels")).where("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of near duplicates keep the document with the smallest id; rows that share an id count as one document."""
    groups = similar_sets.similar_documents(docs)
    return _with_ids(docs, groups.where("doc_id <=> component_id")).dropDuplicates(["doc_id"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of which nothing is left go."""
    kept = repeated_passages.without_repeats(docs).where("n_removed > 0").select(F.col("doc_id").alias("__id"), F.col("kept_text").alias("__text"))
    joined = docs.join(kept, docs["doc_id"].eqNullSafe(kept["__id"]), "left").where(r"__text is null or __text rlike '\\S'")
    changed = {"text": F.coalesce("__text", "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("__text").isNull(), F.col("n_chars")).otherwise(F.length("__text")).cast(docs.schema["n_chars"].dataType)
    return joined.withColumns(changed).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark."""
    return _with_ids(docs, decontamination.leaks(docs, read(spark, root, "benchmark")), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
