"""Read a remote table page by page, in parallel, with a declared schema.

A portal serves a table through limit/offset pages.  This Python data source
turns the pages into input partitions: the row count is taken first, every
page becomes one partition (a long table has runs of pages instead, so that the
number of tasks stays bounded), and executors fetch their pages concurrently.
A page that fails fails its task, which Spark retries; pages are never skipped
or repeated.

The fetch function is named by option ``fetch`` as ``module:function`` and
called as ``fetch(options, offset, limit)`` on the executors; it returns a
``pyarrow.RecordBatch`` or a list of row tuples.  The count function, option
``count``, is called as ``count(options)`` on the driver.  The built-in pair
reads pages of a Parquet file or of a folder of them, which serves tests and
mirrors in shared storage.
"""

from __future__ import annotations

import importlib
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from fieldbook.session import ship_package
from fieldbook.sinks.files import file_system

FORMAT = "fieldbook_pages"
DEFAULT_PAGE_SIZE = 1000
MAX_PARTITIONS = 1000


def _resolve(spec: str):
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


class Pages(InputPartition):
    """Consecutive pages, which start at ``offsets``."""

    def __init__(self, offsets: range):
        super().__init__(offsets.start)
        self.offsets = offsets


class PagedReader(DataSourceReader):
    def __init__(self, schema, options):
        self.schema, self.options = schema, dict(options)
        self.page_size = int(self.options.get("page_size", DEFAULT_PAGE_SIZE))

    def partitions(self):
        total = int(_resolve(self.options["count"])(self.options))
        offsets = range(0, total, self.page_size)
        run = -(-len(offsets) // MAX_PARTITIONS) or 1
        return [Pages(offsets[i:i + run]) for i in range(0, len(offsets), run)] or [Pages(offsets)]

    def read(self, partition: Pages):
        fetch = _resolve(self.options["fetch"])
        for offset in partition.offsets:
            fetched = fetch(self.options, offset, self.page_size)
            if isinstance(fetched, pa.RecordBatch):
                yield fetched
            else:
                yield from fetched


class PagedSource(DataSource):
    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        raise ValueError("a paged read needs a declared schema: spark.read.format(...).schema(...)")

    def reader(self, schema):
        return PagedReader(schema, self.options)


def _parquet_files(path: str) -> tuple:
    """``path, size, time of change`` of a Parquet file, or of all files of a folder, in a fixed order."""
    files, root = file_system(path)
    found = [files.get_file_info(root)]
    if not found[0].is_file:
        found = [f for f in files.get_file_info(FileSelector(root)) if f.is_file and not f.base_name.startswith(("_", "."))]
    return tuple(sorted((f.path, f.size, f.mtime_ns) for f in found))


@lru_cache(maxsize=1)
def _row_groups(path: str, listed: tuple) -> list[tuple]:
    """``file, group, rows`` of every row group.  Kept between pages for as long as the files stay the same."""
    files, _ = file_system(path)
    groups = []
    for file in listed:
        with pq.ParquetFile(file[0], filesystem=files) as f:
            groups += [(file, g, f.metadata.row_group(g).num_rows) for g in range(f.metadata.num_row_groups)]
    return groups


@lru_cache(maxsize=1)
def _row_group(path: str, file: tuple, group: int, columns: tuple | None) -> pa.Table:
    """One row group, kept for the next page, which mostly lies in the same one."""
    files, _ = file_system(path)
    with pq.ParquetFile(file[0], filesystem=files, coerce_int96_timestamp_unit="us") as f:
        return f.read_row_group(group, columns=columns)


def parquet_count(options) -> int:
    return sum(rows for _, _, rows in _row_groups(options["path"], _parquet_files(options["path"])))


def parquet_page(options, offset: int, limit: int) -> pa.RecordBatch:
    """Rows ``[offset, offset + limit)`` of a Parquet table, reading only the row groups they span."""
    path = options["path"]
    columns = tuple(c for c in options.get("columns", "").split(",") if c) or None
    start, pieces = 0, []
    for file, group, n in _row_groups(path, _parquet_files(path)):
        lo, hi = max(offset, start), min(offset + limit, start + n)
        if lo < hi:
            pieces.append(_row_group(path, file, group, columns).slice(lo - start, hi - lo))
        start += n
    if not pieces:
        raise ValueError(f"{path} has no rows from {offset} on")
    return pa.concat_tables(pieces).combine_chunks().to_batches()[0]


def paged_read(spark: SparkSession, schema, fetch: str, count: str, page_size: int = DEFAULT_PAGE_SIZE,
               **options: str) -> DataFrame:
    """A DataFrame over a paged remote table."""
    ship_package(spark)
    spark.dataSource.register(PagedSource)
    reader = spark.read.format(FORMAT).schema(schema).option("fetch", fetch).option("count", count)
    reader = reader.option("page_size", str(page_size))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()
