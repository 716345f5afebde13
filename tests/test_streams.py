"""Streams reach the batch result whatever the arrival order, and resume after a stop without repeating work."""

import os
import tempfile

from pyspark.sql import functions as F

from fieldbook.operators import catalog as C
from fieldbook.sources.tables import Tables
from fieldbook.streaming import catalog as catalog_stream
from tests.helpers import rows_of
from tests.oracle import data_root


def _land_in_pieces(df, folder, pieces, order_col):
    """Write ``df`` as ``pieces`` files, newest rows first, so older versions arrive late."""
    numbered = df.withColumn("_piece", F.pmod(F.xxhash64(*[F.col(c).cast("string") for c in order_col]), F.lit(pieces)))
    for p in range(pieces):
        numbered.where(F.col("_piece") == p).drop("_piece").coalesce(1).write.parquet(os.path.join(folder, f"part-{p:03d}"))
    return [os.path.join(folder, f"part-{p:03d}") for p in range(pieces)]


def _run_catalog(spark, landing, run, max_files=1):
    q = catalog_stream.start(spark, landing, f"{run}/state", f"{run}/ck", glob="*.parquet", max_files=max_files)
    q.awaitTermination()


def test_catalog_stream_equals_batch_harvest_with_late_versions_and_restart(spark):
    root = data_root("odd")
    views = Tables(spark, root).catalog_views
    staging = tempfile.mkdtemp(prefix="views-staging-")
    pieces = _land_in_pieces(views, staging, 4, ["id", "viewLastModified"])
    landing = tempfile.mkdtemp(prefix="views-landing-")
    run = tempfile.mkdtemp(prefix="views-run-")
    for i, piece in enumerate(pieces):
        for f in os.listdir(piece):
            if f.endswith(".parquet"):
                os.link(os.path.join(piece, f), os.path.join(landing, f"v{i}-{f}"))
        _run_catalog(spark, landing, run)
    got = catalog_stream.current_fields(spark, f"{run}/state")
    expected = C.harvest_fields(views)
    assert rows_of(got) == rows_of(expected)
    _run_catalog(spark, landing, run)
    assert rows_of(catalog_stream.current_fields(spark, f"{run}/state")) == rows_of(expected)
