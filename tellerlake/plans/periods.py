"""Default reporting dates for jobs."""

from datetime import date

FEED_START = date(2024, 1, 1)
YEAR_START = date(2025, 1, 1)
REPORT_DATE = date(2025, 6, 30)
