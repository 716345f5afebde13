"""Pages of search results and form responses, made up for the test: whole documents in, and broken pages stop the job."""

import os
import tempfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fieldbook.plans.landing import land_response_pages, land_search_pages
from fieldbook.sources.tables import Tables

BROKEN = (PySparkException, Py4JJavaError, ValueError)


def _pages(*texts):
    folder = tempfile.mkdtemp(prefix="pages-")
    for i, text in enumerate(texts):
        with open(os.path.join(folder, f"page-{i}.json"), "w", encoding="utf-8") as f:
            f.write(text)
    return folder


def test_search_pages_keep_documents_whole(spark):
    view = '''{"view": {"id": "a", "name": "Bäume\\n\\"x\\"", "flags": [], "createdAt": 5,
      "columns": [{"id": 2, "name": "b"}, {"id": 1, "name": "a"}],
      "metadata": {"custom_fields": {"Z": {"k": "1"}, "A": {"y": "2", "x": "3", "none": null}}}}}'''
    root = tempfile.mkdtemp(prefix="landed-")
    rows = land_search_pages(spark, _pages(f'{{"results": [{view}, {view}]}}', '{"results": [{"view": {"id": "b"}}]}', "{}"), root).orderBy("id").collect()
    assert [r.id for r in rows] == ["a", "a", "b"] and rows[0] == rows[1]
    assert rows[0].name == 'Bäume\n"x"' and rows[0].flags == [] and rows[0].childViews is None and [c.id for c in rows[0].columns] == [2, 1]
    assert [tuple(f) for f in rows[0].custom_fields] == [("A", "x", "3"), ("A", "y", "2"), ("Z", "k", "1")]
    assert rows[2].custom_fields is None and rows[2].attachments is None
    assert Tables(spark, root).catalog_views.count() == 3


@pytest.mark.parametrize("page", ["", "null", '{"results": [', '{"results": "none"}', '{"results": []} more', '{"results": []}, {"results": []}'])
def test_a_broken_search_page_stops_the_job(spark, page):
    with pytest.raises(BROKEN):
        land_search_pages(spark, _pages('{"results": [{"view": {"id": "b"}}]}', page), tempfile.mkdtemp(prefix="landed-"))


def test_answers_keep_their_text(spark):
    page = '''[{"id": 3, "submitted_at": "2020-01-01T00:00:00Z", "responses": {"list": [ {"b" : 1.50, "a": [1e5, true, null]}, "x  y", "\\u00e9é" ],
      "text": " [not a list", "blank": "", "none": null, "number": 7.0, "empty": {}}}, {"id": 4, "responses": {}}]'''
    rows = land_response_pages(spark, _pages(page, "[]", page), tempfile.mkdtemp(prefix="landed-")).collect()
    answers = {"list": '[{"b":1.50,"a":[1e5,true,null]},"x  y","éé"]', "text": " [not a list", "blank": "", "none": None, "number": "7.0", "empty": "{}"}
    assert len(rows) == 2 * len(answers) and {r.question: r.answer for r in rows} == answers
    assert {(r.response_id, r.submitted_at) for r in rows} == {(3, "2020-01-01T00:00:00Z")}


@pytest.mark.parametrize("page", ["", "{}", '[{"id": 1}', '[{"id": 1}] []', '[{"submitted_at": null}]', "[1]", '[{"id": 1, "responses": {"q": [NaN]}}]'])
def test_a_broken_response_page_stops_the_job(spark, page):
    with pytest.raises(BROKEN):
        land_response_pages(spark, _pages("[]", page), tempfile.mkdtemp(prefix="landed-"))
