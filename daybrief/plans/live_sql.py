"""DuckDB reference queries for the final output of the streaming jobs."""

from daybrief.plans.audience_sql import sessionize_sql
from daybrief.plans.common_sql import (
    HISTORY_HOURS,
    HOUR,
    MESSENGER_KPIS,
    USER_EVENTS,
    share,
)
from daybrief.plans.kpis_sql import FEED_HOURLY, MESSENGER_HOURLY
from daybrief.plans.retention_sql import COHORT_USER_DAYS

STREAM_FEED_HOURLY = FEED_HOURLY

STREAM_MESSENGER_HOURLY = f"""
WITH judged AS (SELECT *, {HOUR} AS event_hour, loaded_at >= {HOUR} + INTERVAL 2 HOUR AS late FROM message_actions)
SELECT event_hour, {MESSENGER_KPIS}, count(*) FILTER (late) AS late_rows
FROM (SELECT * FROM judged WHERE NOT late UNION ALL BY NAME SELECT event_hour, late FROM judged WHERE late) GROUP BY 1
"""

STREAM_HOURLY_SUMMARY = f"""
WITH in_both AS (
    SELECT {HOUR} AS event_hour, user_id FROM {USER_EVENTS} GROUP BY ALL HAVING count(DISTINCT section) = 2
)
SELECT event_hour, feed_users, senders, count(user_id) AS both_users, likes, views, messages, ctr
FROM ({FEED_HOURLY}) JOIN ({MESSENGER_HOURLY}) USING (event_hour) LEFT JOIN in_both USING (event_hour) GROUP BY ALL
"""

STREAM_FEED_COHORTS = f"""
SELECT *, {share("users", "max(users) OVER (PARTITION BY cohort_date)")} AS retention FROM (
    SELECT cohort_date, period, count(*) AS users FROM ({COHORT_USER_DAYS})
    WHERE section = 'feed' AND period <= 7 GROUP BY ALL
)
"""

STREAM_DROP_RESENDS = """
SELECT DISTINCT user_id, receiver_id, event_time FROM message_actions
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
"""

_FEED_EVENTS = f"(SELECT * FROM {USER_EVENTS} WHERE section = 'feed')"
STREAM_FEED_SESSIONS = (
    f"SELECT * EXCLUDE (session_no, messages) FROM ({sessionize_sql(_FEED_EVENTS)})"
)

STREAM_WEEK_AGO_ALERTS = f"""
WITH hourly AS (
    SELECT event_hour, coalesce(views, 0) AS views FROM {HISTORY_HOURS} LEFT JOIN ({FEED_HOURLY}) USING (event_hour)
)
SELECT later.event_hour, later.views, earlier.views AS views_week_ago,
       100 * (later.views - earlier.views) / earlier.views AS change_pct,
       if(later.views > earlier.views, 'more', 'less') AS direction
FROM hourly later JOIN hourly earlier ON earlier.event_hour = later.event_hour - INTERVAL 168 HOUR
WHERE earlier.views >= 10 AND 2 * abs(later.views - earlier.views) >= earlier.views
"""
