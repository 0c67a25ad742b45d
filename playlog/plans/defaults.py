"""Default job parameters.

The stored data covers January and February 2024, so the defaults place the
report date and the clock at the end of February; every job also takes them
as arguments.
"""

from __future__ import annotations

import datetime as dt

# Report date of the weekly jobs; the week starts at midnight UTC seven days earlier.
AS_OF = dt.date(2024, 2, 29)
# Date of an earlier report, late enough after its week for corrections to have arrived.
SENT_ON = dt.date(2024, 2, 26)
# Days in the report window, and leaderboard length.
DAYS = 7
K = 5
# Subject line of the weekly report.
SUBJECT = "Your weekly listening report"
# Clock of the short-interval catch-up, and its lookback in hours.
NOW = dt.datetime(2024, 2, 29, 12, 0, 0)
LOOKBACK_HOURS = 2
# Target day of the day-collection jobs.
DAY = dt.date(2024, 2, 28)
# Loads at or after this instant form the batch of the append jobs.
SINCE = dt.datetime(2024, 2, 22, 0, 0, 0)
# A play stored more than this many hours after it was played is late.
LATE_HOURS = 6
# A listener whose newest play is older than this many days is stale.
STALE_DAYS = 3
# A page with at least this many items is full, so it may not reach back to the previous poll.
FULL_PAGE = 20
