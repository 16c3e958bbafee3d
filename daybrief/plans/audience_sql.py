"""DuckDB reference queries for the audience jobs."""

from daybrief.plans.common_sql import (
    AUDIENCE_DAYS,
    AUDIENCES,
    HISTORY_DATES,
    LIKES,
    USER_EVENTS,
    VIEWS,
    seconds,
    segment,
)

APP_AUDIENCE_SPLIT = f"""
SELECT event_date, count(*) FILTER (used = ['feed']) AS feed_only,
       count(*) FILTER (used = ['messenger']) AS messenger_only,
       count(*) FILTER (len(used) = 2) AS both_sections, count(*) AS app_dau
FROM (SELECT event_date, user_id, list(DISTINCT section) AS used FROM {USER_EVENTS} GROUP BY ALL) GROUP BY 1
"""

ROLLING_ACTIVE_USERS = f"""
SELECT calendar.section, calendar.event_date,
       count(DISTINCT user_id) FILTER (days.event_date = calendar.event_date) AS dau,
       count(DISTINCT user_id) FILTER (days.event_date > calendar.event_date - 7) AS wau,
       count(DISTINCT user_id) AS mau, dau / nullif(mau, 0) AS stickiness
FROM (SELECT {AUDIENCES} AS section, event_date FROM {HISTORY_DATES}) calendar
LEFT JOIN {AUDIENCE_DAYS} days
  ON days.section = calendar.section AND days.event_date BETWEEN calendar.event_date - 29 AND calendar.event_date
GROUP BY 1, 2
"""

WEEKLY_GROWTH_ACCOUNTING = f"""
WITH lives AS (
    SELECT section, user_id, list(DISTINCT CAST(date_trunc('week', event_date) AS DATE)) AS weeks
    FROM {AUDIENCE_DAYS} GROUP BY ALL
), states AS (
    SELECT section, week_start, list_contains(weeks, week_start) AS active,
           list_contains(weeks, week_start - 7) AS was_active, list_min(weeks) = week_start AS is_new
    FROM (SELECT {AUDIENCES} AS section, DATE '2024-01-29' + CAST(7 * range AS INTEGER) AS week_start FROM range(9))
    LEFT JOIN lives USING (section)
)
SELECT section, week_start, count(*) FILTER (active) AS active_users, count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (active AND was_active) AS retained_users,
       count(*) FILTER (active AND NOT was_active AND NOT is_new) AS returned_users,
       count(*) FILTER (was_active AND NOT active) AS lost_users
FROM states GROUP BY 1, 2
"""

LAPSED_USERS = f"""
WITH events AS (
    SELECT *, max(event_time) OVER (PARTITION BY user_id) AS last_event
    FROM {USER_EVENTS} WHERE event_date < '2024-04-01'
), lapsed AS (
    SELECT user_id, last_event, list(DISTINCT section) FILTER (event_time = last_event) AS sections,
           count(DISTINCT event_date) AS active_days
    FROM events GROUP BY 1, 2
    HAVING bool_or(event_date BETWEEN '2024-03-18' AND '2024-03-24') AND NOT bool_or(event_date >= '2024-03-25')
)
SELECT user_id, last_event, if(len(sections) = 2, 'both', sections[1]) AS last_section,
       CAST(DATE '2024-03-31' - CAST(last_event AS DATE) AS INTEGER) AS days_silent, active_days,
       (SELECT count(*) FROM message_actions WHERE receiver_id = lapsed.user_id
        AND event_time > last_event AND event_time < '2024-04-01') AS waiting_messages
FROM lapsed
"""

USER_ENGAGEMENT_PROFILE = f"""
WITH events AS (SELECT * FROM {USER_EVENTS} WHERE event_date < '2024-04-01'),
runs AS (
    SELECT user_id, count(DISTINCT event_date) AS days, max(event_date) AS run_end FROM (
        SELECT *, event_date - CAST(dense_rank() OVER (PARTITION BY user_id ORDER BY event_date) AS INTEGER) AS run
        FROM events
    ) GROUP BY user_id, run
), streaks AS (
    SELECT user_id, max(days) AS longest_streak, max(if(run_end = '2024-03-31', days, 0)) AS current_streak
    FROM runs GROUP BY 1
)
SELECT user_id, min(event_date) AS first_date, max(event_date) AS last_date, count(DISTINCT event_date) AS active_days,
       longest_streak, current_streak, {VIEWS} AS views, {LIKES} AS likes, count(receiver_id) AS messages,
       count(DISTINCT receiver_id) AS contacts
FROM events JOIN streaks USING (user_id) GROUP BY ALL
"""

MESSENGER_ADOPTION = f"""
WITH lags AS (
    SELECT min(event_date) FILTER (section = 'feed') AS cohort_date,
           min(event_date) FILTER (section = 'messenger') - cohort_date AS days
    FROM {USER_EVENTS} GROUP BY user_id
)
SELECT cohort_date, count(*) AS cohort_size, count(*) FILTER (days < 0) AS sent_before,
       count(*) FILTER (days = 0) AS sent_same_day, count(*) FILTER (days > 0) AS sent_later,
       count(*) FILTER (days IS NULL) AS never_sent, median(days) FILTER (days > 0) AS median_lag_days
FROM lags WHERE cohort_date IS NOT NULL GROUP BY 1
"""


def _funnel_step_sql(table: str, condition: str, start_column: str) -> str:
    return f"""(
    SELECT min(event_time) FROM {table} step WHERE step.user_id = accounts.user_id AND {condition}
    AND event_time >= {start_column} AND event_time < registered_at + INTERVAL 168 HOUR
    )"""


ACTIVATION_FUNNEL = f"""
WITH viewers AS (
    SELECT *, {_funnel_step_sql("feed_actions", "action = 'view'", "registered_at")} AS viewed_at
    FROM app_users accounts WHERE CAST(registered_at AS DATE) BETWEEN '2024-02-01' AND '2024-03-24'
), likers AS (
    SELECT *, {_funnel_step_sql("feed_actions", "action = 'like'", "viewed_at")} AS liked_at FROM viewers accounts
), writers AS (
    SELECT *, {_funnel_step_sql("message_actions", "receiver_id IS NOT NULL", "liked_at")} AS sent_at FROM likers accounts
)
SELECT CAST(date_trunc('week', registered_at) AS DATE) AS signup_week, {segment("channel")} AS channel,
       count(*) AS registered, count(viewed_at) AS viewed, count(liked_at) AS liked, count(sent_at) AS messaged,
       avg({seconds("registered_at", "sent_at")}) / 3600 AS mean_hours
FROM writers GROUP BY 1, 2
"""


def sessionize_sql(events: str) -> str:
    """Return SQL that sessionizes ``events``, which must have non-null ``user_id`` and ``event_time``."""
    return f"""
    WITH gaps AS (
        SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS gap FROM {events}
    ), numbered AS (
        SELECT *, count(*) FILTER (gap IS NULL OR gap > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY event_time) AS session_no
        FROM gaps
    )
    SELECT user_id, session_no, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
           {VIEWS} AS views, {LIKES} AS likes, count(receiver_id) AS messages
    FROM numbered GROUP BY 1, 2
    """


APP_SESSIONS = sessionize_sql(USER_EVENTS)
