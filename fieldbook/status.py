"""Status values of master dictionary rows and which jobs may change each one.

Each job protects a different set of statuses; they are kept here, together,
so that every rule reads from one place.
"""

BLANK = ""
FOR_REVIEW = "For Review by Steward"
ENTERED_ON_PORTAL = "Entered on Portal"
SUBMITTED_BY_STEWARD = "Submitted by Steward"
SUBMITTED_BY_COORDINATOR = "Submitted by Coordinator"
COMPLETE = "Complete"
DO_NOT_PROCESS = "Do Not Process"

# Statuses whose rows may take a portal description (and may be tombstoned
# when stale, which excludes the submitted and complete ones).
PORTAL_MAY_CHANGE = (BLANK, FOR_REVIEW, ENTERED_ON_PORTAL, DO_NOT_PROCESS)
TOMBSTONE_PROTECTED = (SUBMITTED_BY_STEWARD, SUBMITTED_BY_COORDINATOR, COMPLETE)

# Steward submissions never touch these rows.
SUBMISSION_PROTECTED = (COMPLETE, DO_NOT_PROCESS)
# Rows with these statuses are overwritten by a submission only from a later minute.
SUBMITTED = (SUBMITTED_BY_STEWARD, SUBMITTED_BY_COORDINATOR)

# A field still waiting for a definition; every other status counts as done.
OPEN = (BLANK, FOR_REVIEW)
