"""A local session without any Spark settings can write and read intermediate tables."""

import os
import subprocess
import sys
import tempfile

SCRIPT = """
from fieldbook.session import cut_lineage, local_session, scratch_path
spark = local_session(cores=1, shuffle_partitions=1)
assert not spark.conf.get("spark.checkpoint.dir", None)
folders = [scratch_path(spark, "stage") for _ in range(2)]
for folder in folders:
    spark.range(3).write.parquet(folder)
assert spark.read.parquet(*folders).count() == 6 and cut_lineage(spark.range(4)).count() == 4
assert len({folder.rsplit("/", 1)[0] for folder in folders}) == 1
"""


def test_stages_without_a_checkpoint_setting():
    environment = os.environ | {"SPARK_CONF_DIR": tempfile.mkdtemp(prefix="no-conf-"), "PYTHONPATH": os.pathsep.join(sys.path)}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=environment, capture_output=True, text=True, timeout=200)
    assert done.returncode == 0, done.stderr[-2000:]
