"""DuckDB reference queries for the content and experiment jobs."""

from daybrief.plans.common_sql import CTR, FEED, LIKES, VIEWS, seconds

TOP_POSTS_DAILY = f"""
WITH daily AS (
    SELECT event_date, post_id, {VIEWS} AS views, count(DISTINCT user_id) FILTER (action = 'view') AS viewers,
           {LIKES} AS likes, {CTR} AS ctr
    FROM {FEED} WHERE post_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
)
SELECT event_date,
       CAST(row_number() OVER (PARTITION BY event_date ORDER BY views DESC, likes DESC, post_id) AS INTEGER) AS place,
       post_id, topic, title, views, viewers, likes, ctr
FROM daily LEFT JOIN (SELECT DISTINCT * FROM feed_posts) USING (post_id) WHERE views > 0 QUALIFY place <= 10
"""

TOPIC_CTR_BY_POST_AGE = f"""
SELECT coalesce(topic, 'unknown') AS topic,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 0 THEN 'before' WHEN age < 3600 THEN 'first_hour'
            WHEN age < 24 * 3600 THEN 'first_day' WHEN age < 168 * 3600 THEN 'first_week' ELSE 'older' END AS age_band,
       {VIEWS} AS views, {LIKES} AS likes, count(DISTINCT user_id) AS users,
       count(DISTINCT post_id) AS posts, {CTR} AS ctr
FROM (
    SELECT *, {seconds("published_at", "event_time")} AS age
    FROM feed_actions LEFT JOIN (SELECT DISTINCT * FROM feed_posts) USING (post_id)
    WHERE user_id IS NOT NULL AND action IN ('view', 'like')
) GROUP BY 1, 2
"""

LIKE_ATTRIBUTION = f"""
WITH events AS (
    SELECT DISTINCT user_id, post_id, action, event_time FROM feed_actions
    WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND event_time IS NOT NULL AND action IN ('view', 'like')
), matched AS (
    SELECT *, (
        SELECT max(seen.event_time) FROM events seen
        WHERE events.action = 'like' AND seen.action = 'view' AND seen.user_id = events.user_id
          AND seen.post_id = events.post_id
          AND seen.event_time BETWEEN events.event_time - INTERVAL 1 HOUR AND events.event_time
    ) AS viewed_at FROM events
), liked AS (SELECT DISTINCT user_id, post_id, 'view' AS action, viewed_at AS event_time, 1 AS hit FROM matched)
SELECT CAST(event_time AS DATE) AS event_date, {VIEWS} AS views, {LIKES} AS likes,
       {LIKES} - count(viewed_at) AS orphan_likes, count(hit) AS liked_views,
       count(hit) / nullif({VIEWS}, 0) AS matched_ctr, avg({seconds("viewed_at", "event_time")}) AS mean_seconds
FROM matched LEFT JOIN liked USING (user_id, post_id, action, event_time) GROUP BY 1
"""

EXPERIMENT_CTR_TEST = f"""
WITH rates AS (
    SELECT exp_group, {LIKES} / {VIEWS} AS ctr FROM feed_actions JOIN app_users USING (user_id)
    WHERE exp_group IS NOT NULL GROUP BY exp_group, user_id HAVING {VIEWS} > 0
), control AS (SELECT ctr FROM rates WHERE exp_group = 0),
wins AS (
    SELECT *, (SELECT count(*) FROM control WHERE control.ctr < rates.ctr)
              + (SELECT count(*) FROM control WHERE control.ctr = rates.ctr) / 2 AS wins
    FROM rates WHERE exp_group <> 0
), tested AS (
    SELECT exp_group, count(*) AS users, (SELECT count(*) FROM control) AS control_users, avg(ctr) AS mean_ctr,
           (SELECT avg(ctr) FROM control) AS control_mean_ctr,
           sqrt(var_samp(ctr) / count(*) + (SELECT var_samp(ctr) / count(*) FROM control)) AS std_error,
           sum(wins) AS u_statistic
    FROM wins GROUP BY 1
)
SELECT * EXCLUDE (u_statistic), (mean_ctr - control_mean_ctr) / nullif(std_error, 0) AS t_statistic, u_statistic
FROM tested
"""
