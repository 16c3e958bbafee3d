"""DuckDB reference queries for the ingestion and export jobs."""

from daybrief.plans.common_sql import EVENTS, FEED, MESSAGES

LOAD_EVENT_LOGS = f"""
SELECT section, CAST(loaded_at AS DATE) AS load_date,
       CASE WHEN event_time IS NULL THEN 'no_time' WHEN user_id IS NULL THEN 'no_user' ELSE 'loaded' END AS status,
       count(*) AS row_count, count(DISTINCT user_id) AS users, min(event_time) AS first_event,
       max(event_time) AS last_event
FROM {EVENTS} GROUP BY 1, 2, 3
"""

WRITE_TSV_EXTRACT = "SELECT user_id, post_id, action, event_time FROM feed_actions"
MESSAGE_TSV_EXTRACT = "SELECT user_id, receiver_id, event_time FROM message_actions"

QUERY_SOURCE = f"""
SELECT event_date, count(*) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (wrote) AS also_senders
FROM {FEED} LEFT JOIN (SELECT DISTINCT event_date, user_id, true AS wrote FROM {MESSAGES}) USING (event_date, user_id)
WHERE action = 'like' AND user_id IS NOT NULL AND event_date <= '2024-03-31' GROUP BY 1
"""

EXPORT_LINES = r"""
WITH split AS (
    SELECT *, string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS lines,
           string_split(lines[1], chr(9)) AS header, if(section = 'feed', 'action', 'reciever_id') AS detail
    FROM action_exports
), responses AS (
    SELECT *, CASE
        WHEN coalesce(body, '') = '' THEN 'empty'
        WHEN section IN ('feed', 'messenger')
         AND list_sort([name FOR name IN header IF name IN (detail, 'time', 'user_id')]) = [detail, 'time', 'user_id']
        THEN 'ok' ELSE 'bad_header' END AS status
    FROM split
), numbered AS (
    SELECT export_id, section, header, detail, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM responses WHERE status = 'ok'
), typed AS (
    SELECT export_id, CAST(line_no AS INTEGER) AS line_no, section, header, string_split(line, chr(9)) AS fields,
           nullif(fields[list_position(header, 'user_id')], '\N') AS user_text,
           nullif(fields[list_position(header, 'time')], '\N') AS time_text,
           nullif(fields[list_position(header, detail)], '\N') AS detail_text,
           if(section = 'messenger', detail_text, NULL) AS receiver_text,
           if(section = 'feed', detail_text, NULL) AS action,
           if(regexp_full_match(user_text, '[0-9]+'), TRY_CAST(user_text AS BIGINT), NULL) AS user_id,
           if(regexp_full_match(receiver_text, '[0-9]+'), TRY_CAST(receiver_text AS BIGINT), NULL) AS receiver_id,
           if(regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
              AND time_text >= '0001', TRY_CAST(time_text AS TIMESTAMP), NULL) AS event_time
    FROM numbered WHERE line_no > 1 AND line <> ''
), judged AS (
    SELECT *, CASE
        WHEN len(fields) <> len(header) THEN 'bad_shape'
        WHEN (user_text IS NULL) <> (user_id IS NULL) OR (receiver_text IS NULL) <> (receiver_id IS NULL) THEN 'bad_id'
        WHEN (time_text IS NULL) <> (event_time IS NULL) THEN 'bad_time' ELSE 'good' END AS verdict
    FROM typed
)
"""

INGEST_TSV_EXPORTS = f"""{EXPORT_LINES}
SELECT export_id, line_no, section, user_id, action, receiver_id, event_time FROM judged WHERE verdict = 'good'
"""

EXPORT_TIMES = f"""{EXPORT_LINES}
SELECT export_id, line_no, time_text, event_time, CAST(event_time AS DATE) AS event_date
FROM judged WHERE verdict <> 'bad_shape'
"""

TSV_EXPORT_AUDIT = f"""{EXPORT_LINES}
SELECT export_id, status, count(*) FILTER (verdict = 'good') AS good_lines,
       count(*) FILTER (verdict = 'bad_shape') AS bad_shape, count(*) FILTER (verdict = 'bad_id') AS bad_id,
       count(*) FILTER (verdict = 'bad_time') AS bad_time,
       if(status = 'ok', nullif(original, export_id), NULL) AS copy_of
FROM (SELECT export_id, status, min(export_id) OVER (PARTITION BY section, body) AS original FROM responses)
LEFT JOIN judged USING (export_id) GROUP BY export_id, status, original
"""
