"""Jobs that move tables between the catalog store and outside services: paged reads and chunked delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldbook.operators.dictionary import public_dictionary
from fieldbook.schemas import TABLES
from fieldbook.session import scratch_path
from fieldbook.sinks.deliver import deliver, file_drop_sender, total_receipts
from fieldbook.sources.paged import DEFAULT_PAGE_SIZE, paged_read
from fieldbook.sources.tables import Tables, read_table

FETCH_PARQUET_PAGE = "fieldbook.sources.paged:parquet_page"
COUNT_PARQUET_ROWS = "fieldbook.sources.paged:parquet_count"
MIRROR_GROUP_BYTES = 8 << 20


def paged_table_read(spark: SparkSession, root: str, table: str = "master_dictionary",
                     page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """A table read page by page, in parallel, with its declared schema.

    The pages here come from a mirror of the table under the shared checkpoint
    root, in small row groups that every task can open by itself, wherever the
    table lies; a portal client plugs in its own fetch and count functions.
    """
    mirror = scratch_path(spark, "mirror")
    read_table(spark, root, table).write.option("parquet.block.size", str(MIRROR_GROUP_BYTES)).parquet(mirror)
    return paged_read(spark, TABLES[table], FETCH_PARQUET_PAGE, COUNT_PARQUET_ROWS, page_size=page_size, path=mirror)


def deliver_rows(spark: SparkSession, root: str, outbox: str | None = None, batch_size: int = 1000) -> DataFrame:
    """Send the public dictionary to an outbox service in chunks and sum the receipts."""
    rows = public_dictionary(Tables(spark, root).master_dictionary)
    sender = file_drop_sender(outbox or scratch_path(spark, "outbox"))
    return total_receipts(deliver(rows, sender, batch_size=batch_size))
