"""DuckDB reference queries for the drill-down jobs."""

from daybrief.plans import report_sql
from daybrief.plans.common_sql import (
    CTR,
    EVENTS,
    FEED,
    HOUR,
    LIKES,
    USER_EVENTS,
    VIEWS,
    share,
)
from daybrief.plans.kpis_sql import FEED_HOURLY, MESSENGER_HOURLY
from daybrief.plans.messenger_sql import CONTACT_DAYS, FIRST_CONTACT
from daybrief.plans.operations_sql import COHORTS_FROM_FIRST_SEEN
from daybrief.plans.retention_sql import COHORT_USER_DAYS


def _hourly_aggregate_sql(keys: str, aggregates: str, source: str) -> str:
    return f"SELECT {keys}, {aggregates} FROM {source} WHERE event_time IS NOT NULL GROUP BY ALL"


def _cohort_matrix_sql(source_sql: str, value_col: str) -> str:
    day_cols = ", ".join(
        f"max({value_col}) FILTER (period = {day}) AS day_{day}" for day in range(8)
    )
    return f"SELECT section, cohort_date, {day_cols} FROM ({source_sql}) GROUP BY 1, 2"


_HOUR_AND_USER = f"{HOUR} AS event_hour, user_id"
_ACTION_COUNTS = f"count(*) AS feed_events, {LIKES} AS likes, {VIEWS} AS views"

FEED_EVENTS = "SELECT user_id, action, event_time FROM feed_actions"
MESSAGE_EVENTS = "SELECT user_id, receiver_id, event_time FROM message_actions"
REPORT_DAY_EVENTS = f"SELECT * FROM {EVENTS} WHERE event_date = '2024-03-31'"
WEEK_AGO_EVENTS = f"SELECT * FROM {EVENTS} WHERE event_date = '2024-03-24'"
MONTH_AGO_EVENTS = f"SELECT * FROM {EVENTS} WHERE event_date = '2024-02-29'"

VIEWS_AND_LIKES = f"""
SELECT * FROM {FEED}
WHERE action IN ('view', 'like') AND user_id IS NOT NULL AND event_time IS NOT NULL
"""

USER_HOUR_ACTIONS = _hourly_aggregate_sql(
    _HOUR_AND_USER, _ACTION_COUNTS, "feed_actions"
)
SENDER_HOUR_MESSAGES = _hourly_aggregate_sql(
    _HOUR_AND_USER, "count(receiver_id) AS messages", "message_actions"
)
SENDER_HOUR_RECEIVERS = _hourly_aggregate_sql(
    _HOUR_AND_USER, "count(DISTINCT receiver_id) AS receivers", "message_actions"
)
USER_CTR = f"SELECT user_id, {_ACTION_COUNTS}, {CTR} AS ctr FROM {USER_EVENTS} WHERE section = 'feed' GROUP BY 1"
POST_CTR = f"""
SELECT post_id, {LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr
FROM ({VIEWS_AND_LIKES}) WHERE post_id IS NOT NULL GROUP BY 1
"""
HOURLY_USERS = _hourly_aggregate_sql(
    f"section, {HOUR} AS event_hour", "count(DISTINCT user_id) AS users", EVENTS
)

HOURLY_TOTALS = f"""
SELECT {HOUR} AS event_hour, {LIKES} AS likes, {VIEWS} AS views, count(receiver_id) AS messages,
       count(DISTINCT (user_id, receiver_id)) FILTER (receiver_id IS NOT NULL) AS receivers
FROM {EVENTS} WHERE event_time IS NOT NULL GROUP BY 1
"""

SHARED_HOURS = (
    f"SELECT * FROM ({FEED_HOURLY}) JOIN ({MESSENGER_HOURLY}) USING (event_hour)"
)

COMPARED_METRICS = f"""
SELECT series, hour, feed_users, likes_per_user, views_per_user, ctr, senders, messages_per_sender, contacts_per_sender
FROM ({report_sql.HOURLY_SUMMARY})
"""

ALIGNED_HOURS = f"SELECT * FROM ({report_sql.FEED_COMPARISON}) JOIN ({report_sql.MESSENGER_COMPARISON}) USING (hour)"
ORDERED_LINES = f"SELECT metric, series, hour, value FROM ({report_sql.KPI_CHART_SERIES}) ORDER BY 1, 2, 3"

SERIES_MEANS = f"""
SELECT metric, series, count(value) AS hours, avg(value) AS mean_value FROM ({ORDERED_LINES}) GROUP BY ALL
"""

KPI_SENTENCES = report_sql.KPI_SENTENCES

FIRST_SEEN = f"SELECT section, user_id, min(event_date) AS cohort_date FROM {USER_EVENTS} GROUP BY ALL"
ACTIVE_DAYS = f"SELECT DISTINCT section, user_id, event_date FROM {USER_EVENTS}"
RECENT_NEWCOMERS = f"SELECT * FROM ({FIRST_SEEN}) WHERE cohort_date BETWEEN '2024-03-25' AND '2024-03-31'"

FEED_COHORT_DAYS = f"""
SELECT user_id, event_date, cohort_date, CAST(event_date - cohort_date AS INTEGER) AS period
FROM ({ACTIVE_DAYS}) JOIN ({FIRST_SEEN}) USING (section, user_id) WHERE section = 'feed'
"""

PARTICIPANT_COHORT_DAYS = f"""
SELECT user_id, activity_date AS event_date, first_active AS cohort_date,
       CAST(activity_date - first_active AS INTEGER) AS period
FROM ({CONTACT_DAYS}) JOIN ({FIRST_CONTACT}) USING (user_id)
"""

ALL_COHORT_COUNTS = f"""
SELECT section, cohort_date, activity_date, period, count(*) AS users FROM ({COHORT_USER_DAYS}) GROUP BY ALL
"""

ALL_COHORT_RETENTION = f"""
SELECT *, {share("users", "cohort_size")} AS retention
FROM (SELECT *, max(users) OVER (PARTITION BY section, cohort_date) AS cohort_size FROM ({ALL_COHORT_COUNTS}))
"""

NEXT_DAY_RETENTION = f"""
SELECT section, cohort_date, cohort_size, max(retention) FILTER (period = 1) AS day_1
FROM ({ALL_COHORT_RETENTION}) GROUP BY ALL
"""

USER_DAYS_BY_AGE = f"SELECT section, period, count(*) AS user_days FROM ({COHORT_USER_DAYS}) GROUP BY ALL"
ORDERED_COHORTS = f"SELECT * FROM ({COHORTS_FROM_FIRST_SEEN}) ORDER BY cohort_date, activity_date, section"
COHORT_USER_MATRIX = _cohort_matrix_sql(ORDERED_COHORTS, "users")
COHORT_LABEL_MATRIX = _cohort_matrix_sql(report_sql.RETENTION_HEATMAP, "label")
COHORT_SHADE_MATRIX = _cohort_matrix_sql(report_sql.RETENTION_HEATMAP, "shade")
