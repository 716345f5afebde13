"""Workbook codec and review packets: exact round trips.

Cell texts are made up for the tests.
"""

import os
import tempfile
from fieldbook.plans.transfer import deliver_rows
from tests.helpers import master
from tests.oracle import data_root


def test_delivery_writes_to_a_uri(spark):
    folder = tempfile.mkdtemp(prefix="outbox-")
    total = deliver_rows(spark, data_root("odd"), outbox=f"file://{folder}").first()
    assert spark.read.json(folder).count() == total.rows_sent == total.rows_accepted > 0
