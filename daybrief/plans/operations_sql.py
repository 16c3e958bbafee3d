"""DuckDB reference queries for the operations jobs."""

from daybrief.plans.common_sql import (
    CTR,
    EVENTS,
    FEED,
    HISTORY_DATES,
    HISTORY_HOURS,
    HOUR,
    LIKES,
    SECTIONS,
    VIEWS,
)
from daybrief.plans.retention_sql import FEED_COHORTS, MESSENGER_COHORTS

LOG_QUALITY_DAILY = f"""
SELECT section, CAST(loaded_at AS DATE) AS load_date, count(*) AS row_count, count(*) - count(user_id) AS null_users,
       count(*) - count(event_time) AS null_times, count(*) - count(post_id) - count(receiver_id) AS null_targets,
       count(*) FILTER (section = 'feed' AND coalesce(action, '') NOT IN ('view', 'like')) AS other_actions,
       count(*) - count(DISTINCT (user_id, post_id, action, receiver_id, event_time, loaded_at)) AS copies,
       count(*) FILTER (loaded_at >= event_date + INTERVAL 35 HOUR) AS missed_report,
       count(*) FILTER (loaded_at < event_time) AS early_rows,
       count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM app_users)) AS unknown_users
FROM {EVENTS} GROUP BY 1, 2
"""

HOURLY_COVERAGE_GAPS = f"""
WITH counts AS (SELECT section, {HOUR} AS event_hour, count(*) AS events FROM {EVENTS} GROUP BY ALL),
silent AS (
    SELECT *, event_hour - to_hours(row_number() OVER (PARTITION BY section ORDER BY event_hour)) AS run
    FROM (SELECT {SECTIONS} AS section, event_hour FROM {HISTORY_HOURS}) ANTI JOIN counts USING (section, event_hour)
)
SELECT silent.section, min(event_hour) AS first_hour, max(event_hour) AS last_hour, CAST(count(*) AS INTEGER) AS hours,
       CAST(coalesce(sum(events), 0) AS BIGINT) AS other_rows
FROM silent LEFT JOIN counts USING (event_hour) GROUP BY silent.section, run
"""

MISSED_REPORT_DATES = f"""
WITH missed AS (
    SELECT event_date, count(run_id) AS attempts
    FROM {HISTORY_DATES} LEFT JOIN report_runs ON CAST(started_at AS DATE) = event_date + 1
    GROUP BY 1 HAVING count(*) FILTER (outcome = 'success') = 0
)
SELECT event_date AS report_date, attempts, count(DISTINCT user_id) AS dau, {VIEWS} AS views, {LIKES} AS likes,
       {CTR} AS ctr
FROM missed LEFT JOIN {FEED} USING (event_date) GROUP BY 1, 2
"""

RUN_SNAPSHOTS = f"""
WITH attempts AS (
    SELECT run_id, started_at, {SECTIONS} AS section, CAST(started_at AS DATE) - 1 AS event_date
    FROM report_runs WHERE started_at IS NOT NULL
)
SELECT run_id, section, event_date AS report_date, event_date - 7 AS week_ago_date,
       CAST(event_date - INTERVAL 1 MONTH AS DATE) AS month_ago_date,
       count(*) FILTER (loaded_at <= started_at) AS rows_seen,
       count(DISTINCT user_id) FILTER (loaded_at <= started_at) AS users_seen,
       count(loaded_at) AS rows_final, count(DISTINCT user_id) AS users_final
FROM attempts LEFT JOIN {EVENTS} USING (section, event_date) GROUP BY run_id, section, event_date
"""

COHORTS_FROM_FIRST_SEEN = f"""
SELECT 'feed' AS section, * FROM ({FEED_COHORTS}) UNION ALL SELECT 'messenger', * FROM ({MESSENGER_COHORTS})
"""

HOURLY_KPIS_LATE_MERGE = f"""
SELECT {HOUR} AS event_hour, count(DISTINCT user_id) AS feed_users, {LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr,
       if(bool_and(in_first), 'kept', if(bool_or(in_first), 'updated', 'inserted')) AS merge_result,
       if(bool_or(in_first), count(DISTINCT user_id) FILTER (in_first), NULL) AS users_before
FROM (SELECT *, loaded_at < '2024-03-25 11:00:00' AS in_first FROM feed_actions WHERE event_time IS NOT NULL) GROUP BY 1
"""
