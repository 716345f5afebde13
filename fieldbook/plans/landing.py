"""Jobs that land pages of search results and form responses as tables, where harvests and submission runs read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.sinks.tables import write_table
from fieldbook.sources.documents import listed_custom_fields, read_response_pages, read_search_pages
from fieldbook.sources.tables import table_path


def land_search_pages(spark: SparkSession, pages: str, root: str) -> DataFrame:
    """Replace ``catalog_views`` under ``root`` with the documents of all pages; returns them with listed custom fields.

    No page or no result at all is refused.
    """
    _, views = write_table(read_search_pages(spark, pages), table_path(root, "catalog_views"), refuse_empty=True, with_table=True)
    return listed_custom_fields(views)


def land_response_pages(spark: SparkSession, pages: str, root: str) -> DataFrame:
    """Replace ``form_responses`` under ``root`` with the responses of all pages; returns one row per answer."""
    _, responses = write_table(read_response_pages(spark, pages), table_path(root, "form_responses"), with_table=True)
    return responses.select("response_id", "submitted_at", F.explode("responses").alias("question", "answer"))
