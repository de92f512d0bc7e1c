"""Business settings shared by several reports and jobs."""

from datetime import date

# The tables were exported at the start of this day. Default for every `as_of` argument.
SNAPSHOT_DATE = date(2006, 2, 15)

# Fee charged for each day beyond a film's allowed rental duration.
LATE_FEE_CENTS_PER_DAY = 100

# A copy is considered lost once it is overdue by more than this multiple of its rental duration.
LOST_AFTER_DURATIONS = 2
