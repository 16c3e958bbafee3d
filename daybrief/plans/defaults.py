"""Default parameters shared across jobs."""

from datetime import date

# Jobs never read the system clock, so reruns are deterministic. This report date is used when the caller does not
# provide one; the CLI passes yesterday's date instead.
REPORT_DATE = date(2024, 3, 31)

# Lookback window in days, ending on the report date, for jobs that report on every date or hour in a range.
HISTORY_DAYS = 60
