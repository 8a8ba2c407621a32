"""Default parameter values for the named queries."""

from __future__ import annotations

from datetime import date, datetime

# Business dates used by the slice, comparison and reload queries.
BUSINESS_DATES = (date(2019, 10, 1), date(2019, 10, 2))

# Timestamp added to published rows, fixed so that query results are deterministic.
RUN_TIME = datetime(2019, 10, 9, 6, 0)

# Customers with no record on or after this date count as inactive.
ACTIVITY_CUT_OFF = date(2019, 7, 1)
