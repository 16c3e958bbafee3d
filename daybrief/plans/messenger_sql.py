"""DuckDB reference queries for the messenger jobs."""

from daybrief.plans.common_sql import MESSAGES, seconds

_ROLES = f"""(
    SELECT * FROM (SELECT user_id, event_date, true AS sends FROM {MESSAGES}
                   UNION ALL SELECT receiver_id, event_date, false FROM {MESSAGES})
    WHERE user_id IS NOT NULL AND event_date IS NOT NULL
)"""

_USER_TO_USER_MESSAGES = f"""(
    SELECT user_id, receiver_id, event_time, event_date,
           least(user_id, receiver_id) AS low_id, greatest(user_id, receiver_id) AS high_id
    FROM {MESSAGES} WHERE user_id <> receiver_id AND event_time IS NOT NULL
)"""

FIRST_CONTACT = f"""
SELECT user_id, min(event_date) FILTER (sends) AS first_sent, min(event_date) FILTER (NOT sends) AS first_received,
       min(event_date) AS first_active
FROM {_ROLES} GROUP BY 1
"""

CONTACT_DAYS = f"""
SELECT user_id, event_date AS activity_date, bool_or(sends) AS sent, bool_or(NOT sends) AS received
FROM {_ROLES} GROUP BY 1, 2
"""

FIRST_CONTACT_LAG = f"""
SELECT *, CAST(first_sent - first_received AS INTEGER) AS lag_days
FROM (SELECT user_id, min(event_date) AS first_sent FROM {_ROLES} WHERE sends GROUP BY 1)
FULL JOIN (SELECT user_id, min(event_date) AS first_received FROM {_ROLES} WHERE NOT sends GROUP BY 1) USING (user_id)
"""

CONTACT_DAY_COUNTS = f"""
SELECT user_id, event_date AS activity_date, coalesce(sent, 0) AS sent, coalesce(received, 0) AS received
FROM (SELECT user_id, event_date, count(*) AS sent FROM {_ROLES} WHERE sends GROUP BY ALL)
FULL JOIN (SELECT user_id, event_date, count(*) AS received FROM {_ROLES} WHERE NOT sends GROUP BY ALL)
USING (user_id, event_date)
"""

CONVERSATION_PAIRS = f"""
SELECT low_id, high_id, count(*) FILTER (user_id = low_id) AS low_to_high,
       count(*) FILTER (user_id = high_id) AS high_to_low, count(DISTINCT user_id) = 2 AS mutual,
       min(event_time) AS first_message, max(event_time) AS last_message, count(DISTINCT event_date) AS active_days,
       first(user_id ORDER BY event_time, user_id) AS opener_id
FROM {_USER_TO_USER_MESSAGES} GROUP BY 1, 2
"""

REPLY_TIMES = f"""
WITH waits AS (
    SELECT event_date,
           if(lag(user_id) OVER talk <> user_id, {seconds("lag(event_time) OVER talk", "event_time")}, NULL) AS wait
    FROM (SELECT DISTINCT * FROM {_USER_TO_USER_MESSAGES})
    WINDOW talk AS (PARTITION BY low_id, high_id ORDER BY event_time, user_id)
)
SELECT event_date, count(*) AS messages, count(wait) AS replies, count(*) FILTER (wait <= 3600) AS quick_replies,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_seconds,
       list(wait ORDER BY wait NULLS LAST)[(9 * count(wait) + 9) // 10] AS p90_seconds
FROM waits GROUP BY 1
"""

MESSAGE_BURSTS = f"""
WITH sent AS {_USER_TO_USER_MESSAGES},
fan_outs AS (
    SELECT moment.user_id, moment.event_date, moment.event_time, count(DISTINCT sent.receiver_id) AS fan_out
    FROM (SELECT DISTINCT user_id, event_date, event_time FROM sent) moment
    JOIN sent ON sent.user_id = moment.user_id AND sent.event_time <= moment.event_time
             AND sent.event_time > moment.event_time - INTERVAL 600 SECOND
    GROUP BY ALL
)
SELECT user_id, event_date, fan_out AS peak_receivers, event_time AS peak_time, day_receivers
FROM fan_outs JOIN (SELECT user_id, event_date, count(DISTINCT receiver_id) AS day_receivers FROM sent GROUP BY ALL)
USING (user_id, event_date)
WHERE fan_out >= 20 QUALIFY row_number() OVER (PARTITION BY user_id, event_date ORDER BY fan_out DESC, event_time) = 1
"""

CONTACT_GROUPS = """
WITH RECURSIVE contacts AS (
    SELECT user_id, receiver_id FROM message_actions WHERE user_id <> receiver_id
    INTERSECT SELECT receiver_id, user_id FROM message_actions
), reach(user_id, origin) AS (
    SELECT user_id, user_id FROM contacts GROUP BY user_id HAVING user_id < min(receiver_id)
    UNION SELECT receiver_id, origin FROM reach JOIN contacts USING (user_id) WHERE receiver_id > origin
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, contacts
FROM (SELECT user_id, min(origin) AS group_id FROM reach GROUP BY 1)
JOIN (SELECT user_id, count(*) AS contacts FROM contacts GROUP BY 1) USING (user_id)
"""

MESSENGER_ADOPTION_CHAINS = f"""
WITH RECURSIVE senders AS (
    SELECT user_id, first_sent_at, if(received_at < first_sent_at, writer, NULL) AS introducer_id
    FROM (SELECT user_id, min(event_time) AS first_sent_at FROM {_USER_TO_USER_MESSAGES} GROUP BY 1)
    LEFT JOIN (
        SELECT receiver_id, min(event_time) AS received_at, first(user_id ORDER BY event_time, user_id) AS writer
        FROM {_USER_TO_USER_MESSAGES} GROUP BY 1
    ) ON receiver_id = user_id
), chains AS (
    SELECT *, user_id AS root_id, 0 AS depth FROM senders WHERE introducer_id IS NULL
    UNION ALL SELECT senders.*, root_id, depth + 1 FROM senders JOIN chains ON senders.introducer_id = chains.user_id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS tree_size FROM chains
"""
