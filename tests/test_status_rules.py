"""Every cell of the status table: which jobs may change, count or list a field in each status."""

from datetime import datetime

import pytest

from fieldbook import status as S
from fieldbook.operators import dictionary as D
from fieldbook.operators import intake as I
from tests.helpers import fields, master, sheet

AS_OF = datetime(2027, 1, 1)
STATUSES = ["", S.FOR_REVIEW, S.ENTERED_ON_PORTAL, S.SUBMITTED_BY_STEWARD, S.SUBMITTED_BY_COORDINATOR, S.COMPLETE,
            S.DO_NOT_PROCESS]

# status: (portal text / tombstone may change it, attached dictionary overwrites, a later steward row overwrites,
#          counts as done, listed on the review sheet, marked for review)
TABLE = {
    "": (True, True, True, False, True, True),
    S.FOR_REVIEW: (True, True, True, False, True, True),
    S.ENTERED_ON_PORTAL: (True, True, True, True, True, False),
    S.SUBMITTED_BY_STEWARD: (False, True, True, True, False, False),
    S.SUBMITTED_BY_COORDINATOR: (False, True, True, True, True, False),
    S.COMPLETE: (False, False, False, True, True, False),
    S.DO_NOT_PROCESS: (True, True, False, True, True, False),
}


def _one(spark, status):
    return master(spark, [{"columnid": "ds-1_a", "field_name": "a", "status": status, "data_steward": "one@x.org",
                           "date_last_changed": datetime(2026, 1, 1, 9, 0)}])


@pytest.mark.parametrize("status", STATUSES)
def test_portal_and_tombstone(spark, status):
    m = _one(spark, status)
    described = fields(spark, [{"field_name": "a", "field_description": "Text"}])
    assert (D.portal_definitions(m, described, AS_OF).count() == 1) == TABLE[status][0]
    assert (D.tombstones(m, fields(spark, [{"field_name": "other"}])).count() == 1) == TABLE[status][0]


@pytest.mark.parametrize("status", STATUSES)
def test_attached_dictionary(spark, status):
    rows = [{"path": "attachments/ds-1/d.xlsx", "sheet": "DataDictionary", "row_index": 4, "cells": ["Field Name", "Definition", "x", "y"]},
            {"path": "attachments/ds-1/d.xlsx", "sheet": "DataDictionary", "row_index": 5, "cells": ["a", "Def"]}]
    assert (I.attachment_definition_patch(_one(spark, status), sheet(spark, rows), AS_OF).count() == 1) == TABLE[status][1]


@pytest.mark.parametrize("status", STATUSES)
def test_later_steward_row(spark, status):
    m = _one(spark, status)
    header = ["columnid", "field_definition"]
    rows = sheet(spark, [{"path": "uploads/1_b.xlsx", "sheet": "s", "row_index": 0, "cells": header},
                         {"path": "uploads/1_b.xlsx", "sheet": "s", "row_index": 1, "cells": ["ds-1_a", "Def"]}])
    files = spark.createDataFrame([(1, "2026-01-01T10:00:00Z", "1", "b.xlsx", "1_b.xlsx")],
                                  "response_id bigint, submitted_at string, file_id string, filename string, file_name string")
    matched = I.matched_submissions(I.steward_submission_rows(rows, files), m)
    assert (I.accept_submissions(matched, m).count() == 1) == TABLE[status][2]
