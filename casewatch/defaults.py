"""Default dates for queries and jobs.

Jobs never read the system clock, so reruns with the same arguments are deterministic. The CLI
passes today's date by default.
"""

from datetime import date

RUN_DATE = date(2025, 1, 1)
LATER_RUN_DATE = date(2025, 7, 1)
HISTORY_START = date(2018, 1, 1)
LEDGER_RUN_DATES = tuple(date(2025, month, 1) for month in range(1, 8))
