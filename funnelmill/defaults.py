"""Default reporting dates, used when the caller does not pass any.

Fixed dates keep reports reproducible. The scheduled CLI run ignores them and uses the current
date instead.
"""

from datetime import date

TODAY = date(2025, 12, 12)
RUN_DATE = date(2025, 12, 11)
QUARTER_START = date(2025, 10, 1)
HALF_YEAR_START = date(2025, 7, 1)
YEAR_END = date(2025, 12, 31)
