"""Column profiles and suggested definitions on rows made up for the test, against plain loops."""

import datetime as dt
import os
import random
import tempfile
from collections import defaultdict

from fieldbook.operators.profiles import profile_columns
from fieldbook.plans.profiles import update_profiles
from tests.helpers import master
from tests.oracle import data_root

NAN = float("nan")


def test_profiles_of_odd_values(spark):
    times = [dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1, 0, 0, 0, 5), None, None, None, None]
    rows = list(zip([0.0, -0.0, NAN, NAN, None, 2.5], ["", " \t\n", "é", "e\u0301", "É", None], times, [True, True, False, None, None, None], [[1], [1], None, [2], [3], []]))
    odd = spark.createDataFrame(rows, "x double, s string, t timestamp, b boolean, `a.b` array<int>")
    got = {r.columnid: tuple(r)[1:] for r in profile_columns({"odd": odd, "none": odd.limit(0).select("x", "s")}).collect()}
    nothing = (None,) * 4
    assert got == {
        "odd_x": (6, 3, 0, 2, 2, 0.0, 2.5, None, None),
        "odd_s": (6, 1, 2, 5, 1, *nothing),
        "odd_t": (6, 4, 0, 2, 1, None, None, times[0], times[1]),
        "odd_b": (6, 3, 0, 2, 2, *nothing),
        "odd_a.b": (6, 1, 0, 4, 2, *nothing),
        "none_x": (0, 0, 0, 0, 0, *nothing),
        "none_s": (0, 0, 0, 0, 0, *nothing),
    }


def test_profiles_are_upserted(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="profiles-"), "field_profiles.parquet")
    first = update_profiles(spark, data_root("odd"), path).first()
    kept = spark.read.parquet(path).limit(1).selectExpr("'other_column' columnid", "* except (columnid)")
    kept.write.mode("append").parquet(path)
    again = update_profiles(spark, data_root("odd"), path).first()
    assert again.loaded_rows == first.loaded_rows + 1
    assert spark.read.parquet(path).where("columnid = 'other_column'").count() == 1


def _suggested(rows):
    blank = lambda x: not (x or "").strip()
    votes = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if not blank(r["datasetid"]) and r["datasetid"] != "#N/A" and not r["privateordeleted"] and not blank(r["field_definition"]) and not blank(r["field_name"]):
            votes[r["field_name"].strip().lower(), r["field_type"]][r["field_definition"].strip()].append(r)
    out = []
    for r in rows:
        fits = votes.get(((r["field_name"] or "").strip().lower(), r["field_type"]))
        if fits and not r["privateordeleted"] and r["datasetid"] != "#N/A" and blank(r["field_definition"]) and (blank(r["status"]) or r["status"] == "For Review by Steward"):
            order = lambda d: (len({x["datasetid"] for x in fits[d]}), max((x["date_last_changed"] or dt.datetime.min) for x in fits[d]), d)
            best = max(fits, key=order)
            out.append((r["columnid"], best, order(best)[0], len(fits) - 1))
    return sorted(out)
