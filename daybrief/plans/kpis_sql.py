"""DuckDB reference queries for the KPI jobs."""

from daybrief.plans.common_sql import (
    CTR,
    FEED,
    FEED_KPIS,
    HISTORY_HOURS,
    HOUR,
    LIKES,
    MESSENGER_KPIS,
    USER_EVENTS,
    VIEWS,
    segment,
)

FEED_HOURLY = f"SELECT {HOUR} AS event_hour, {FEED_KPIS} FROM feed_actions WHERE event_time IS NOT NULL GROUP BY 1"
FEED_HOURLY_EXTRACT = FEED_HOURLY

MESSENGER_HOURLY = f"""
SELECT {HOUR} AS event_hour, {MESSENGER_KPIS} FROM message_actions WHERE event_time IS NOT NULL GROUP BY 1
"""

USER_HOUR_ACTIVITY = f"""
SELECT user_id, {HOUR} AS event_hour, count(*) FILTER (section = 'feed') AS feed_events, {LIKES} AS likes,
       {VIEWS} AS views, count(receiver_id) AS messages, count(DISTINCT receiver_id) AS receivers
FROM {USER_EVENTS} GROUP BY 1, 2
"""


def _period_kpis_sql(source: str, kpis: str) -> str:
    return f"""(
    SELECT grain, CAST(date_trunc(grain, event_time) AS DATE) AS period_start, {kpis}
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {source} WHERE event_time IS NOT NULL)
    GROUP BY 1, 2
    )"""


KPI_CALENDAR_ROLLUP = f"""
SELECT * REPLACE (
    coalesce(feed_users, 0) AS feed_users, coalesce(likes, 0) AS likes, coalesce(views, 0) AS views,
    coalesce(senders, 0) AS senders, coalesce(messages, 0) AS messages, coalesce(contact_pairs, 0) AS contact_pairs
)
FROM {_period_kpis_sql("feed_actions", FEED_KPIS)}
FULL JOIN {_period_kpis_sql("message_actions", MESSENGER_KPIS)} USING (grain, period_start)
"""

KPIS_BY_SEGMENT = f"""
WITH sliced AS (
    SELECT events.*, unnest(['os', 'channel', 'country']) AS dimension, unnest([os, channel, country]) AS attribute
    FROM {USER_EVENTS} events LEFT JOIN app_users USING (user_id)
)
SELECT event_date, dimension, {segment("attribute")} AS segment,
       count(DISTINCT user_id) FILTER (section = 'feed') AS feed_users, {VIEWS} AS views, {LIKES} AS likes,
       {CTR} AS ctr, count(DISTINCT user_id) FILTER (section = 'messenger') AS senders, count(receiver_id) AS messages
FROM sliced GROUP BY 1, 2, 3
"""

DAU_CHANGE_DRIVERS = f"""
WITH days AS (SELECT DISTINCT user_id, event_date FROM {FEED} WHERE user_id IS NOT NULL),
presence AS (
    SELECT * FROM (SELECT user_id, event_date AS report_date, 1 AS later FROM days)
    FULL JOIN (SELECT user_id, event_date + 7 AS report_date, 1 AS earlier FROM days) USING (user_id, report_date)
), changes AS (
    SELECT report_date, {segment("os")} AS os, {segment("channel")} AS channel, {segment("country")} AS country,
           count(later) AS users_current, count(earlier) AS users_week_ago,
           count(*) FILTER (earlier IS NULL) AS gained, count(*) FILTER (later IS NULL) AS lost
    FROM presence LEFT JOIN app_users USING (user_id)
    WHERE report_date BETWEEN '2024-02-08' AND '2024-03-31' GROUP BY 1, 2, 3, 4
)
SELECT *, 100 * (gained - lost) / nullif(sum(users_week_ago) OVER (PARTITION BY report_date), 0) AS contribution_pct,
       CAST(rank() OVER (PARTITION BY report_date ORDER BY abs(gained - lost) DESC) AS INTEGER) AS driver_rank
FROM changes
"""

KPI_ANOMALY_ALERTS = f"""
WITH wide AS (
    SELECT event_hour, unnest(['feed_users', 'senders', 'views', 'likes', 'messages']) AS metric,
           unnest([feed_users, senders, views, likes, messages]) AS counted
    FROM {HISTORY_HOURS} LEFT JOIN ({FEED_HOURLY}) USING (event_hour) LEFT JOIN ({MESSENGER_HOURLY}) USING (event_hour)
), judged AS (
    SELECT metric, event_hour, coalesce(counted, 0) AS value, list_sort(list(coalesce(counted, 0)) OVER (
        PARTITION BY metric, hour(event_hour) ORDER BY event_hour ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
    )) AS past FROM wide
), bounds AS (
    SELECT metric, event_hour, value, past[4] - 3 * (past[11] - past[4]) AS lower_bound,
           past[11] + 3 * (past[11] - past[4]) AS upper_bound
    FROM judged WHERE event_hour >= '2024-02-15'
)
SELECT *, if(value > upper_bound, 'more', 'less') AS direction FROM bounds
WHERE value > upper_bound OR value < lower_bound
"""

LOCAL_HOUR_PROFILE = f"""
WITH zones AS (
    SELECT user_id, time_zone FROM app_users
    WHERE time_zone IN (SELECT name FROM pg_timezone_names()) AND time_zone NOT LIKE 'SystemV/%'
      AND (length(time_zone) <> 3
           OR time_zone IN ('CET', 'EET', 'EST', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'WET'))
), localized AS (
    SELECT user_id, action, timezone(coalesce(time_zone, 'UTC'), timezone('UTC', event_time)) AS local_time
    FROM feed_actions LEFT JOIN zones USING (user_id) WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT CAST(isodow(local_time) AS INTEGER) AS local_weekday, CAST(hour(local_time) AS INTEGER) AS local_hour,
       count(*) AS events, count(DISTINCT user_id) AS feed_users, {VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr
FROM localized GROUP BY 1, 2
"""

USER_ACTIVITY_PERCENTILES = f"""
WITH per_user AS (
    SELECT section, event_date, user_id, {VIEWS} AS views, {LIKES} AS likes, count(receiver_id) AS messages
    FROM {USER_EVENTS} GROUP BY ALL
), sorted AS (
    SELECT event_date, metric, count(*) AS users, list(value ORDER BY value) AS counts FROM (
        SELECT event_date, 'views' AS metric, views AS value FROM per_user WHERE section = 'feed'
        UNION ALL SELECT event_date, 'likes', likes FROM per_user WHERE section = 'feed'
        UNION ALL SELECT event_date, 'messages', messages FROM per_user WHERE section = 'messenger'
    ) GROUP BY ALL
)
SELECT event_date, metric, users, list_avg(counts) AS mean_value, counts[(50 * users + 99) // 100] AS p50,
       counts[(90 * users + 99) // 100] AS p90, counts[(99 * users + 99) // 100] AS p99, counts[users] AS max_value,
       list_sum(counts[users - (users + 99) // 100 + 1:]) / nullif(list_sum(counts), 0) AS top_share
FROM sorted
"""
