"""DuckDB SQL equivalents of the volume jobs."""

from daybrief.plans.common_sql import EVENTS, HOUR, divide_half_even

HOURLY_VOLUME = f"""
SELECT section, {HOUR} AS event_hour, count(*) AS row_count FROM {EVENTS} WHERE event_time IS NOT NULL GROUP BY ALL
"""

VOLUME_BY_TIME_OF_DAY = f"""
SELECT section, CAST(hour(event_time) AS INTEGER) AS hour, strftime({HOUR}, '%H:%M:%S') AS time_of_day,
       count(*) AS row_count
FROM {EVENTS} WHERE event_time IS NOT NULL GROUP BY ALL
"""

DAILY_VOLUME = (
    f"SELECT section, event_date, count(*) AS row_count FROM {EVENTS} GROUP BY ALL"
)

ARRIVALS_BY_REPORT = f"""
SELECT section, report_date, count(*) AS row_count, count(*) FILTER (event_date = report_date) AS for_this_report,
       count(*) FILTER (event_date < report_date) AS for_older_reports
FROM (SELECT *, CAST(loaded_at AS DATE) - 1 AS report_date FROM {EVENTS}) GROUP BY 1, 2
"""


def _join_prior_period_sql(interval: str) -> str:
    return f"""
    SELECT later.*, CAST(later.event_date - INTERVAL {interval} AS DATE) AS earlier_date,
           coalesce(earlier.row_count, 0) AS earlier_rows
    FROM ({DAILY_VOLUME}) later LEFT JOIN ({DAILY_VOLUME}) earlier
      ON earlier.section = later.section AND earlier.event_date = later.event_date - INTERVAL {interval}
    WHERE later.event_date IS NOT NULL
    """


def _volume_change_sql(comparison_sql: str) -> str:
    return f"""
    SELECT section, event_date, {divide_half_even("10000 * (row_count - earlier_rows)", "earlier_rows")} / 100 AS change_pct,
           CASE WHEN change_pct > 0 THEN 'more' WHEN change_pct <= 0 THEN 'less' END AS direction
    FROM ({comparison_sql})
    """


VOLUME_BESIDE_WEEK_AGO = _join_prior_period_sql("7 DAY")
VOLUME_BESIDE_MONTH_AGO = _join_prior_period_sql("1 MONTH")
WEEKLY_VOLUME_CHANGE = _volume_change_sql(VOLUME_BESIDE_WEEK_AGO)
MONTHLY_VOLUME_CHANGE = _volume_change_sql(VOLUME_BESIDE_MONTH_AGO)
