"""Read landed pages of catalog search results and of form responses.

A page is one JSON document in one file.  Pages are read strictly: a file that is empty, cut off, followed by
other text or of another shape fails the job, for a page skipped in silence would look like deleted datasets.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.schemas import CATALOG_VIEWS, FORM_RESPONSES
from fieldbook.session import ship_package

SEARCH_PAGE = T.StructType([T.StructField("results", T.ArrayType(T.StructType([T.StructField("view", CATALOG_VIEWS)])))])


def _pages(spark: SparkSession, path: str) -> DataFrame:
    """``value, path``: the text of each file.  Spark passes over files without content, so they are looked for here."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
    while files.hasNext():
        file = files.next()
        if not file.getLen() and file.getPath().getName()[0] not in "._":
            raise ValueError(f"an empty page: {file.getPath()}")
    return spark.read.format("binaryFile").load(path).select(F.col("content").cast("string").alias("value"), "path")


def read_search_pages(spark: SparkSession, path: str) -> DataFrame:
    """One view document per search result, as in ``catalog_views``; a page without results gives none."""
    # The parser ignores what follows a document, but not what follows an element of a list.
    listed = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit("]")), T.ArrayType(SEARCH_PAGE), {"mode": "FAILFAST"})
    page = _pages(spark, path).select(listed.alias("pages"), "path")
    one = (F.size("pages") == 1) & F.col("pages")[0].isNotNull()
    results = F.when(one, F.col("pages")[0]["results"]).otherwise(F.raise_error(F.concat(F.lit("not one page of results: "), F.col("path"))))
    return page.select(F.explode(results).alias("result")).select("result.view.*")


def listed_custom_fields(views: DataFrame) -> DataFrame:
    """View documents with their custom fields as a sorted list of ``section, name, value`` and their attachments beside it."""
    entries = lambda section: F.transform(
        F.map_entries(section["value"]), lambda f: F.struct(section["key"].alias("section"), f["key"].alias("name"), f["value"].alias("value")))
    sections = F.filter(F.map_entries("metadata.custom_fields"), lambda s: s["value"].isNotNull())
    fields = F.array_sort(F.filter(F.flatten(F.transform(sections, entries)), lambda f: f["value"].isNotNull()))
    return views.select(*(c for c in views.columns if c != "metadata"), fields.alias("custom_fields"), F.col("metadata.attachments").alias("attachments"))


class _Number(str):
    """A number as it is written."""


class _Object(list):
    """The members of an object in their order."""


def _refuse(constant: str):
    raise ValueError(f"{constant} is no JSON value")


def _compact(value) -> str:
    """JSON text without white space outside strings, with numbers as written and text outside ASCII as it is."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, _Object):
        return "{" + ",".join(f"{_compact(k)}:{_compact(v)}" for k, v in value) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _answer(value) -> str | None:
    return value if value is None or type(value) is str else _compact(value)


def parse_response_page(page: str) -> list[tuple[int, str | None, list[tuple[str, str | None]]]]:
    """``(response id, submission time, answers)`` of each response on a page; lists and objects become JSON text."""
    responses = json.loads(page, parse_int=_Number, parse_float=_Number, parse_constant=_refuse, object_pairs_hook=_Object)
    if type(responses) is not list or not all(isinstance(r, _Object) for r in responses):
        raise ValueError("a page of responses is a list of objects")
    found = []
    for members in map(dict, responses):
        answers = [(question, _answer(a)) for question, a in dict(members.get("responses") or ()).items()]
        found.append((int(members["id"]), members.get("submitted_at"), answers))
    return found


def read_response_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per form response, as in ``form_responses``, with every answer as text."""
    ship_package(spark)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int64(), pa.string(), pa.map_(pa.string(), pa.string()))
        for batch in batches:
            for page in batch.column(0).to_pylist():
                columns = list(zip(*parse_response_page(page))) or [()] * 3
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=FORM_RESPONSES.names)

    return _pages(spark, path).mapInArrow(parse, FORM_RESPONSES)
