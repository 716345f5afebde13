"""Keep the harvested fields current while catalog view documents land.

Documents are read as a file stream.  The state holds the latest version of every view, the geo views that
use each layer, and the fields of each dataset.  A micro-batch brings its views up to date, so a late, older
version never wins and an exact copy changes nothing, and then harvests the datasets it touched anew: its
views, and the geo views whose layer is among them.  It reads only the state of these.

The checkpoint records which files were processed; on restart the stream
resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fieldbook.operators.catalog import harvest_fields, latest_views
from fieldbook.plans.catalog import HARVEST_CATALOG_FIELDS_SQL
from fieldbook.schemas import ASSET_FIELDS, CATALOG_VIEWS
from fieldbook.session import cut_lineage, scratch_path
from fieldbook.streaming.state import KeyedState

PARENTS = StructType([StructField("id", StringType()), StructField("parent", StringType())])


def _states(spark: SparkSession, state_dir: str) -> tuple[KeyedState, KeyedState, KeyedState]:
    return (KeyedState(spark, f"{state_dir}/views", "id", CATALOG_VIEWS), KeyedState(spark, f"{state_dir}/parents", "id", PARENTS),
            KeyedState(spark, f"{state_dir}/fields", "systemid", ASSET_FIELDS))


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str) -> None:
    views, parents, fields = _states(spark, state_dir)
    ids = batch.select("id").distinct()
    current = cut_lineage(latest_views(views.of(ids, batch_id).unionByName(batch.select(*CATALOG_VIEWS.names))))
    layer = F.try_element_at("childViews", F.lit(1))
    uses = current.where((F.col("viewType") == "geo") & layer.isNotNull()).select(layer.alias("id"), F.col("id").alias("parent"))
    # A geo view that has turned to another layer is harvested once too often, which changes nothing.
    parents.replace(uses, uses.distinct(), batch_id, by=("id", "parent"))

    using = parents.of(ids, batch_id).select(F.col("parent").alias("id")).join(ids, "id", "left_anti").distinct()
    datasets = current.unionByName(views.of(using, batch_id))
    layers = datasets.where(layer.isNotNull()).select(layer.alias("id")).distinct().join(datasets.select("id"), "id", "left_anti")
    affected = ids.unionByName(using).select(F.col("id").alias("systemid"))
    harvested = harvest_fields(datasets.unionByName(views.of(layers, batch_id))).join(affected, "systemid", "left_semi")
    fields.replace(affected, harvested, batch_id)
    views.replace(ids, current, batch_id)


def current_fields(spark: SparkSession, state_dir: str) -> DataFrame:
    """The harvested fields as of the last committed batch."""
    return _states(spark, state_dir)[2].all()


def start(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint: str, glob: str = "*.parquet",
          available_now: bool = True, max_files: int | None = None):
    """Start the stream over view documents landing as Parquet files in ``landing_dir``."""
    reader = spark.readStream.schema(CATALOG_VIEWS).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    source = reader.parquet(landing_dir)
    writer = source.writeStream.foreachBatch(lambda df, bid: process_batch(spark, df, bid, state_dir)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_catalog_views(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over the landed view documents until caught up and return the current fields."""
    run = scratch_path(spark, "catalog-stream")
    q = start(spark, root, f"{run}/state", f"{run}/checkpoint", glob="catalog_views.parquet")
    q.awaitTermination()
    return current_fields(spark, f"{run}/state")



# --- Reference SQL (DuckDB) -------------------------------------------------
# Once every document has arrived, the stream's result is the batch harvest.

STREAM_CATALOG_VIEWS_SQL = HARVEST_CATALOG_FIELDS_SQL
