"""Session settings the jobs rely on, and where they cut lineage.

All times are UTC, so the session zone is pinned.  Adaptive query execution
re-plans joins at run time from measured shuffle sizes, coalesces small
partitions and splits skewed ones; the jobs lean on it instead of fixed
partition counts.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job expects to an existing session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "fieldbook") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It comes from ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a folder of its own; on a cluster the setting must
    name storage every executor can reach.
    """
    root, context = spark.conf.get("spark.checkpoint.dir", None), spark.sparkContext
    if not context.getCheckpointDir():
        if not root and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="fieldbook-checkpoints-"))
    return (root or context.getCheckpointDir()).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one run's table."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder.

    Used between merges that rewrite the same table, so that a lost executor
    recomputes from the written state rather than the whole chain.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_parent(path: str) -> None:
    if is_local_path(path):
        os.makedirs(os.path.dirname(path.replace("file:", "")) or ".", exist_ok=True)


_SHIPPED_FLAG = "fieldbook.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for jobs that run Python inside tasks).

    The package is zipped once per session into a temporary folder of the
    driver; ``addPyFile`` hands it to every executor over Spark's own file
    service, so no shared folder is needed.  On a cluster where the package
    is installed on every node this is harmless.
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == spark.sparkContext.applicationId:
        return
    import fieldbook
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(fieldbook.__file__))
    target = f"{tempfile.mkdtemp(prefix='fieldbook-package-')}/fieldbook-{uuid.uuid4().hex[:8]}.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_FLAG, spark.sparkContext.applicationId)
