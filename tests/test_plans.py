"""Plan shape: the relational jobs run as JVM expressions, read only the columns they need and form no pairs."""

import pytest

from fieldbook.plans import dictionary
from tests.oracle import data_root
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_build_reads_only_needed_columns_and_pushes_filters(spark):
    plan = _plan(dictionary.build_master_dictionary(spark, data_root("sf0.001")))
    assert "PushedFilters: [In(data_type, [geo,tabular])]" in plan
    inventory_scan = [line for line in plan.splitlines() if "asset_inventory.parquet" in line][0]
    assert "publishing_department" not in inventory_scan and "data_steward_email" in inventory_scan
