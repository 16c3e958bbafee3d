"""Date helpers for report dates, due times and comparison periods."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

DAY = timedelta(days=1)
WEEK = timedelta(days=7)

# Each daily report is due at 11:00 on the following day.
REPORT_DELAY = timedelta(days=1, hours=11)


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day``."""
    return datetime.combine(day, time.min)


def get_report_date(run_time: datetime) -> date:
    """Return the report date for a run, which is the day before ``run_time``."""
    return run_time.date() - DAY


def get_due_time(report_date: date) -> datetime:
    """Return the time at which the report for ``report_date`` is due."""
    return start_of_day(report_date) + REPORT_DELAY


def subtract_month(day: date) -> date:
    """Return the same day of the previous month, clamped to that month's last day."""
    prev_month_end = day.replace(day=1) - DAY
    return prev_month_end.replace(day=min(day.day, prev_month_end.day))


def start_of_week(day: date) -> date:
    """Return the Monday of the week containing ``day``."""
    return day - day.weekday() * DAY


def window_start(last_date: date, days: int) -> date:
    """Return the first date of a window of ``days`` days ending on ``last_date``, inclusive."""
    if days < 1:
        raise ValueError(f"a window needs at least one day, got {days}")
    return last_date - (days - 1) * DAY


def dates_between(first_date: date, last_date: date) -> list[date]:
    """Return all dates from ``first_date`` to ``last_date``, inclusive."""
    if last_date < first_date:
        raise ValueError(
            f"the last date {last_date} lies before the first date {first_date}"
        )
    return [
        first_date + offset * DAY for offset in range((last_date - first_date).days + 1)
    ]
