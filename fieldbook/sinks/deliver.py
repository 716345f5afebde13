"""Send table rows to a remote service in chunks, with retry and backoff.

Each task sends its own partition in chunks of ``batch_size`` rows through a
caller-supplied ``send(records, chunk_key) -> accepted_count`` and yields one
receipt per chunk.  ``send`` must be idempotent for a given ``chunk_key``
(partition and chunk number), because a lost executor makes Spark re-run its
task and so re-send its chunks.  A chunk that still fails after ``retries``
attempts fails the task, and thus the job, rather than being skipped.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.session import ship_package
from fieldbook.sinks.files import output_stream

RECEIPT_SCHEMA = "partition int, chunk int, rows long, accepted long, attempts int"
_RECEIPT_ARROW = pa.schema([("partition", pa.int32()), ("chunk", pa.int32()), ("rows", pa.int64()),
                            ("accepted", pa.int64()), ("attempts", pa.int32())])

Sender = Callable[[list[dict], str], int]


def _send_partition(batches: Iterator[pa.RecordBatch], send: Sender, batch_size: int, retries: int,
                    delay: float, backoff: float) -> Iterator[pa.RecordBatch]:
    ctx = TaskContext.get()
    part = ctx.partitionId() if ctx else 0
    chunk_no, pending = 0, []

    def flush(records):
        nonlocal chunk_no
        key = f"{part:05d}-{chunk_no:06d}"
        wait, attempt = delay, 0
        while True:
            attempt += 1
            try:
                accepted = int(send(records, key))
                break
            except Exception:
                if attempt >= retries:
                    raise
                time.sleep(wait)
                wait *= backoff
        receipt = pa.RecordBatch.from_pydict(
            {"partition": [part], "chunk": [chunk_no], "rows": [len(records)], "accepted": [accepted], "attempts": [attempt]},
            schema=_RECEIPT_ARROW,
        )
        chunk_no += 1
        return receipt

    for batch in batches:
        for row in batch.to_pylist():
            pending.append(row)
            if len(pending) >= batch_size:
                yield flush(pending)
                pending = []
    if pending:
        yield flush(pending)


def deliver(df: DataFrame, send: Sender, batch_size: int = 1000, retries: int = 10, delay: float = 1.0,
            backoff: float = 2.0) -> DataFrame:
    """Receipts, one per chunk, of sending every row of ``df``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda it: _send_partition(it, send, batch_size, retries, delay, backoff), RECEIPT_SCHEMA)


def total_receipts(receipts: DataFrame) -> DataFrame:
    """Chunks, rows sent, rows accepted and retries, summed over all chunks."""
    return receipts.agg(
        F.count(F.lit(1)).alias("chunks"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows_sent"),
        F.coalesce(F.sum("accepted"), F.lit(0)).cast("long").alias("rows_accepted"),
        F.coalesce(F.sum(F.col("attempts") - 1), F.lit(0)).cast("long").alias("retries"),
    )


def file_drop_sender(folder: str) -> Sender:
    """A sender that drops each chunk as a JSON-lines file named by its chunk key.

    Writing the same key again replaces the file, so a re-sent chunk is
    accepted once.  ``folder`` must be storage every executor can write.
    """
    def send(records: list[dict], key: str) -> int:
        with output_stream(folder, f"{key}.json") as stream:
            for r in records:
                stream.write((json.dumps(r, ensure_ascii=False, default=str) + "\n").encode())
        return len(records)
    return send
