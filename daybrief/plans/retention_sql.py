"""DuckDB SQL equivalents of the cohort and retention jobs."""

from daybrief.plans.common_sql import AUDIENCE_DAYS, USER_EVENTS, segment, share


def _recent_cohorts_sql(source_table: str) -> str:
    return f"""
    WITH days AS (
        SELECT DISTINCT user_id, CAST(event_time AS DATE) AS activity_date FROM {source_table}
        WHERE user_id IS NOT NULL AND event_time < '2024-04-01 11:00:00'
    )
    SELECT cohort_date, activity_date, CAST(activity_date - cohort_date AS INTEGER) AS period, count(*) AS users
    FROM days JOIN (SELECT user_id, min(activity_date) AS cohort_date FROM days GROUP BY 1) USING (user_id)
    WHERE cohort_date BETWEEN '2024-03-25' AND '2024-03-31' GROUP BY 1, 2
    """


def _retention_matrix_sql(cohorts_sql: str) -> str:
    cohort_size = "max(users) FILTER (period = 0)"
    day_cols = ", ".join(
        f"{share(f'max(users) FILTER (period = {day})', cohort_size)} AS day_{day}"
        for day in range(8)
    )
    return f"SELECT cohort_date, {cohort_size} AS cohort_size, {day_cols} FROM ({cohorts_sql}) GROUP BY 1"


FEED_COHORTS = _recent_cohorts_sql("feed_actions")
MESSENGER_COHORTS = _recent_cohorts_sql("message_actions")
FEED_RETENTION = _retention_matrix_sql(FEED_COHORTS)
MESSENGER_RETENTION = _retention_matrix_sql(MESSENGER_COHORTS)

MESSENGER_COHORTS_PARTICIPANTS = f"""
SELECT *, {share("users", "max(users) OVER (PARTITION BY cohort_date)")} AS retention
FROM ({_recent_cohorts_sql("(SELECT unnest([user_id, receiver_id]) AS user_id, event_time FROM message_actions)")})
"""

COHORT_USER_DAYS = f"""
SELECT section, user_id, event_date AS activity_date, cohort_date,
       CAST(event_date - cohort_date AS INTEGER) AS period, count(*) AS events
FROM (SELECT *, min(event_date) OVER (PARTITION BY section, user_id) AS cohort_date FROM {USER_EVENTS})
GROUP BY ALL
"""

WEEKLY_COHORT_RETENTION = f"""
WITH weeks AS (
    SELECT DISTINCT section, user_id, CAST(date_trunc('week', event_date) AS DATE) AS monday
    FROM {AUDIENCE_DAYS} WHERE event_date < '2024-04-01'
), counts AS (
    SELECT section, cohort_week, (monday - cohort_week) // 7 AS period, count(*) AS users
    FROM (SELECT *, min(monday) OVER (PARTITION BY section, user_id) AS cohort_week FROM weeks) GROUP BY ALL
), cells AS (
    SELECT section, cohort_week, users AS cohort_size,
           unnest(generate_series(0, (DATE '2024-03-25' - cohort_week) // 7)) AS period
    FROM counts WHERE counts.period = 0
)
SELECT section, cohort_week, CAST(period AS INTEGER) AS period, cohort_size, coalesce(counts.users, 0) AS users,
       {share("coalesce(counts.users, 0)", "cohort_size")} AS retention
FROM cells LEFT JOIN counts USING (section, cohort_week, period)
"""

RETENTION_CURVE_BY_CHANNEL = f"""
WITH lives AS (
    SELECT user_id, min(event_date) AS first_date, max(event_date) AS last_date, list(DISTINCT event_date) AS dates
    FROM {USER_EVENTS} WHERE section = 'feed' AND event_date < '2024-04-01' GROUP BY 1
), aged AS (SELECT *, CAST(unnest(range(29)) AS INTEGER) AS period FROM lives LEFT JOIN app_users USING (user_id))
SELECT {segment("channel")} AS channel, period, count(*) AS eligible_users,
       count(*) FILTER (list_contains(dates, first_date + period)) AS active_users,
       count(*) FILTER (last_date >= first_date + period) AS surviving_users,
       active_users / eligible_users AS retention, surviving_users / eligible_users AS rolling_retention
FROM aged WHERE first_date + period <= '2024-03-31' GROUP BY 1, 2
"""

RETENTION_DECAY_FIT = f"""
WITH counts AS (
    SELECT section, cohort_date, period, count(*) AS users,
           max(count(*)) OVER (PARTITION BY section, cohort_date) AS cohort_size
    FROM ({COHORT_USER_DAYS}) WHERE activity_date < '2024-04-01' GROUP BY 1, 2, 3
), fits AS (
    SELECT section, cohort_date, cohort_size, CAST(count(*) AS INTEGER) AS points,
           regr_intercept(ln(users / cohort_size), ln(period)) AS a,
           regr_slope(ln(users / cohort_size), ln(period)) AS b
    FROM counts WHERE period > 0 GROUP BY 1, 2, 3 HAVING count(*) >= 3
)
SELECT * EXCLUDE (a, b), exp(a) AS day_1, pow(2, b) AS doubling_factor, exp(a) * pow(90, b) AS day_90 FROM fits
"""
