"""DuckDB reference queries for the report jobs."""

from daybrief.plans.common_sql import CTR, FEED, LIKES, VIEWS, divide_half_even
from daybrief.plans.kpis_sql import FEED_HOURLY, MESSENGER_HOURLY
from daybrief.plans.retention_sql import FEED_RETENTION, MESSENGER_RETENTION

_FEED_METRICS = ["feed_users", "likes_per_user", "views_per_user", "ctr"]
_MESSENGER_METRICS = ["senders", "messages_per_sender", "contacts_per_sender"]
_LABELS = [
    "Mean hourly feed users",
    "Likes per user",
    "Views per user",
    "CTR",
    "Mean hourly senders",
    "Messages per sender",
    "Contacts per sender",
]
_ONE_DATE = "(SELECT DATE '2024-03-31' AS report_date)"
_WHOLE_MONTH = (
    "(SELECT DATE '2024-03-01' + CAST(range AS INTEGER) AS report_date FROM range(31))"
)


def _period_summary_sql(report_dates: str) -> str:
    return f"""(
    SELECT report_date, series, event_hour, strftime(event_hour, '%H:%M:%S') AS time_of_day,
           CAST(hour(event_hour) AS INTEGER) AS hour, hourly.* EXCLUDE (event_hour)
    FROM (SELECT * FROM ({FEED_HOURLY}) JOIN ({MESSENGER_HOURLY}) USING (event_hour)) hourly
    JOIN (
        SELECT report_date, unnest(['current', 'week_ago', 'month_ago']) AS series,
               unnest([report_date, report_date - 7, CAST(report_date - INTERVAL 1 MONTH AS DATE)]) AS event_date
        FROM {report_dates}
    ) ON event_date = CAST(event_hour AS DATE)
    )"""


def _metric_values_sql(report_dates: str) -> str:
    metrics = _FEED_METRICS + _MESSENGER_METRICS
    return f"""(
    SELECT report_date, series, hour, unnest({["feed"] * 4 + ["messenger"] * 3}) AS section,
           unnest([1, 2, 3, 4, 1, 2, 3]) AS position, unnest({metrics}) AS metric, unnest({_LABELS}) AS label,
           unnest([{", ".join(metrics)}]) AS value
    FROM (SELECT * FROM {_period_summary_sql(report_dates)} QUALIFY count(*) OVER (PARTITION BY report_date, hour) = 3)
    )"""


def _changes(report_dates: str) -> str:
    return f"""(
    WITH sums AS (
        SELECT report_date, section, position, metric, label, CAST(count(*) // 3 AS INTEGER) AS aligned_hours,
               sum(cents) FILTER (series = 'current') AS current_sum,
               sum(cents) FILTER (series = 'week_ago') AS week_sum,
               sum(cents) FILTER (series = 'month_ago') AS month_sum,
               count(cents) FILTER (series = 'current') AS current_n,
               count(cents) FILTER (series = 'week_ago') AS week_n,
               count(cents) FILTER (series = 'month_ago') AS month_n,
               {divide_half_even("current_sum", "current_n")} AS mean
        FROM (SELECT *, CAST(value * 100 AS BIGINT) AS cents FROM {_metric_values_sql(report_dates)}) GROUP BY 1, 2, 3, 4, 5
    )
    SELECT report_date, section, position, metric, label, aligned_hours, mean / 100 AS current_mean,
           week_sum / (100 * week_n) AS week_mean, month_sum / (100 * month_n) AS month_mean,
           {divide_half_even("10000 * (mean * week_n - week_sum)", "week_sum")} / 100 AS week_pct,
           {divide_half_even("10000 * (mean * month_n - month_sum)", "month_sum")} / 100 AS month_pct,
           CASE WHEN week_pct > 0 THEN 'more' WHEN week_pct <= 0 THEN 'less' END AS week_direction,
           CASE WHEN month_pct > 0 THEN 'more' WHEN month_pct <= 0 THEN 'less' END AS month_direction
    FROM sums
    )"""


def _comparison_sql(metrics: list[str]) -> str:
    series = ("current", "week_ago", "month_ago")
    columns = ", ".join(
        f'"{name}".{metric} AS {metric}_{name}' for metric in metrics for name in series
    )
    current, week_ago, month_ago = (
        f"""(SELECT * FROM summary WHERE series = '{name}') "{name}" """
        for name in series
    )
    return f"""
    WITH summary AS {_period_summary_sql(_ONE_DATE)}
    SELECT hour, {columns} FROM {current} JOIN {week_ago} USING (hour) JOIN {month_ago} USING (hour)
    """


def _section_changes_sql(section: str) -> str:
    return f"""
    SELECT * EXCLUDE (report_date, section, label, aligned_hours) FROM {_changes(_ONE_DATE)} WHERE section = '{section}'
    """


KPI_SENTENCES = f"""
SELECT section, position, metric, concat(
    label, ' = ', coalesce(printf('%.2f', current_mean), 'n/a'), ', ',
    coalesce(printf('%.2f%% %s than', week_pct, week_direction), 'not comparable with'), ' a week ago and ',
    coalesce(printf('%.2f%% %s than', month_pct, month_direction), 'not comparable with'), ' a month ago.'
) AS sentence FROM {_changes(_ONE_DATE)}
"""


def _narrative_sql(section: str) -> str:
    return f"""
    SELECT DATE '2024-03-31' AS report_date, coalesce(string_agg(sentence, ' ' ORDER BY position), 'No data.') AS text
    FROM ({KPI_SENTENCES}) WHERE section = '{section}'
    """


HOURLY_SUMMARY = f"SELECT * EXCLUDE (report_date) FROM {_period_summary_sql(_ONE_DATE)}"
FEED_COMPARISON = _comparison_sql(_FEED_METRICS)
MESSENGER_COMPARISON = _comparison_sql(_MESSENGER_METRICS)
FEED_KPI_CHANGES = _section_changes_sql("feed")
MESSENGER_KPI_CHANGES = _section_changes_sql("messenger")
FEED_NARRATIVE = _narrative_sql("feed")
MESSENGER_NARRATIVE = _narrative_sql("messenger")
REPORT_BACKFILL = f"SELECT * EXCLUDE (position, label, week_direction, month_direction) FROM {_changes(_WHOLE_MONTH)}"

KPI_CHART_SERIES = f"""
SELECT section, metric, series, hour,
       CAST(row_number() OVER (PARTITION BY metric, series ORDER BY hour) AS INTEGER) AS point, value
FROM {_metric_values_sql(_ONE_DATE)}
"""

RETENTION_HEATMAP = f"""
WITH cells AS (
    SELECT section, cohort_date, CAST(unnest(range(8)) AS INTEGER) AS period,
           unnest([day_0, day_1, day_2, day_3, day_4, day_5, day_6, day_7]) AS retention
    FROM (SELECT 'feed' AS section, * FROM ({FEED_RETENTION})
          UNION ALL SELECT 'messenger', * FROM ({MESSENGER_RETENTION}))
), ranges AS (SELECT section, period, min(retention) AS lowest, max(retention) AS highest FROM cells GROUP BY ALL)
SELECT section, cohort_date, period, retention, coalesce(printf('%.1f%%', retention * 100), '') AS label,
       (retention - lowest) / if(highest = lowest, 1, highest - lowest) AS shade
FROM cells JOIN ranges USING (section, period)
"""

DAILY_REPORT = f"""
SELECT DATE '2024-03-31' AS report_date, * FROM (
    SELECT if(section = 'feed', 1, 3) AS position, section, 'chart' AS kind, metric AS panel, series, hour AS x, value,
           CAST(NULL AS VARCHAR) AS text
    FROM ({KPI_CHART_SERIES})
    UNION ALL SELECT 2, 'feed', 'text', 'summary', 'current', 0, NULL, text FROM ({FEED_NARRATIVE})
    UNION ALL SELECT 4, 'messenger', 'text', 'summary', 'current', 0, NULL, text FROM ({MESSENGER_NARRATIVE})
    UNION ALL
    SELECT if(section = 'feed', 5, 6), section, 'heatmap', 'retention', CAST(cohort_date AS VARCHAR), period,
           retention, label
    FROM ({RETENTION_HEATMAP})
)
"""
REPORT_ITEMS = DAILY_REPORT

REPORT_MANIFEST = f"""
SELECT report_date, position, section, kind, count(*) AS row_count FROM ({DAILY_REPORT}) GROUP BY ALL
"""

DAILY_KPIS = f"""
SELECT event_date, count(DISTINCT user_id) AS dau, {VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr
FROM {FEED} WHERE event_date BETWEEN '2024-03-25' AND '2024-03-31' GROUP BY 1
"""
