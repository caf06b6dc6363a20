"""casework: service-request analytics as composable Spark DataFrame operators.

The library cleans and categorises raw request extracts, collapses repeat
reports of one issue, derives completion times and open ages, builds calendar
and area dimensions, merges each new batch into a stored history, and reports
on volume, seasonality, per-capita rates and year-over-year change.
"""

from casework.rules import CALENDAR_DAY, ELAPSED, Rules

__all__ = ["Rules", "ELAPSED", "CALENDAR_DAY"]
