"""What the text operators share: reading document columns, Arrow passes over them, written stages."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldbook.session import scratch_path, ship_package


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One text table under a root folder, as it is."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame, *also: str) -> DataFrame:
    """``doc_id`` as long, ``text`` as UTF-8 bytes, a null text as no bytes, and the columns named; others are left out.

    Texts are mostly read by Python tasks, so this also makes the package importable there.
    """
    ship_package(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b"")).alias("text"),
        *also,
    )


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a stage to the shared scratch folder and read it back.

    Its lineage ends there: whoever reads it twice does not compute it twice, and a lost executor
    costs only the reading.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def record_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """Columns by name, as Arrow arrays, numpy arrays or lists, in the schema's order and types."""
    return pa.RecordBatch.from_arrays(
        [x.cast(f.type) if isinstance(x := columns[f.name], pa.Array) else pa.array(x, f.type) for f in schema],
        schema=schema)


def long_lists(parts: list) -> pa.ListArray:
    """One list of 64-bit numbers per row from numpy arrays, without a Python object for each number."""
    import numpy as np

    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    flat = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def map_texts(docs: DataFrame, make: Callable[..., Iterator[dict]], schema: str, numbered: bool = False, also: tuple = ()) -> DataFrame:
    """Run ``make(ids, texts)`` over the batches of ``id_and_text(docs)``; it yields columns by name.

    ``also`` names columns to hand on as further arguments.  ``numbered`` adds one more: a number for
    each row that no other row has, also where rows repeat.
    """
    target = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        fields = to_arrow_schema(target)
        for batch in batches:
            for columns in make(batch.column(0), batch.column(1).to_pylist(), *batch.columns[2:]):
                yield record_batch(columns, fields)

    texts = id_and_text(docs, *also)
    return (texts.withColumn("row", F.monotonically_increasing_id()) if numbered else texts).mapInArrow(run, target)


def summed_vector(texts: DataFrame, make: Callable[[Iterator[pa.RecordBatch]], "np.ndarray"], parts: int = 64) -> "np.ndarray":
    """Add up one vector from each task over ``texts``, cut in ``parts``; its size must not depend on the data."""
    import numpy as np

    schema = StructType.fromDDL("part int, type string, numbers binary")

    def one(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        cut = np.array_split(make(batches), parts)
        yield record_batch({"part": range(parts), "type": [c.dtype.str for c in cut], "numbers": [c.tobytes() for c in cut]}, to_arrow_schema(schema))

    def add(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, kind, numbers in zip(*(c.to_pylist() for c in batch.columns)):
                sums[part] = sums.get(part, 0) + np.frombuffer(numbers, kind)
        yield record_batch({"part": list(sums), "type": [x.dtype.str for x in sums.values()], "numbers": [x.tobytes() for x in sums.values()]}, to_arrow_schema(schema))

    found = texts.mapInArrow(one, schema).repartition(parts, "part").mapInArrow(add, schema).collect()
    return np.concatenate([np.frombuffer(r.numbers, r.type) for r in sorted(found)]) if found else None
