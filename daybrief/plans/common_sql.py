"""DuckDB SQL fragments shared across job queries. All queries use the default report date."""


def truncated_ratio(dividend: str, divisor: str) -> str:
    """Return SQL for a ratio of integers truncated to two decimals, or null if the divisor is zero."""
    return f"(100 * ({dividend}) // nullif({divisor}, 0)) / 100"


def divide_half_even(dividend: str, divisor: str) -> str:
    """Return SQL for a ratio of integers rounded half-even to an integer, or null if the divisor is zero."""
    return f"CAST(round_even(({dividend}) / nullif({divisor}, 0), 0) AS BIGINT)"


def share(part: str, total: str) -> str:
    """Return SQL for a ratio of integers rounded half-even to three decimals."""
    return f"{divide_half_even(f'1000 * {part}', total)} / 1000"


def segment(column: str) -> str:
    """Return SQL that trims and lowercases an account attribute, using ``unknown`` if it is null or blank."""
    return f"coalesce(nullif(lower(trim({column}, ' ')), ''), 'unknown')"


def seconds(start: str, end: str) -> str:
    """Return SQL for the difference between two timestamps in fractional seconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1000000)"


HOUR = "date_trunc('hour', event_time)"
VIEWS = "count(user_id) FILTER (action = 'view')"
LIKES = "count(user_id) FILTER (action = 'like')"
CTR = truncated_ratio(LIKES, VIEWS)

FEED = "(SELECT *, CAST(event_time AS DATE) AS event_date FROM feed_actions)"
MESSAGES = "(SELECT *, CAST(event_time AS DATE) AS event_date FROM message_actions)"
EVENTS = f"(SELECT 'feed' AS section, * FROM {FEED} UNION ALL BY NAME SELECT 'messenger' AS section, * FROM {MESSAGES})"
USER_EVENTS = (
    f"(SELECT * FROM {EVENTS} WHERE user_id IS NOT NULL AND event_time IS NOT NULL)"
)
AUDIENCE_DAYS = f"""(
    SELECT section, user_id, event_date FROM {USER_EVENTS}
    UNION SELECT 'app', user_id, event_date FROM {USER_EVENTS}
)"""

SECTIONS = "unnest(['feed', 'messenger'])"
AUDIENCES = "unnest(['feed', 'messenger', 'app'])"
HISTORY_DATES = (
    "(SELECT DATE '2024-02-01' + CAST(range AS INTEGER) AS event_date FROM range(60))"
)
HISTORY_HOURS = "(SELECT TIMESTAMP '2024-02-01' + to_hours(range) AS event_hour FROM range(60 * 24))"

FEED_KPIS = f"""
    count(DISTINCT user_id) AS feed_users, {LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr,
    {truncated_ratio(LIKES, "count(DISTINCT user_id)")} AS likes_per_user,
    {truncated_ratio(VIEWS, "count(DISTINCT user_id)")} AS views_per_user
"""

_PAIRS = "count(DISTINCT (user_id, receiver_id)) FILTER (receiver_id IS NOT NULL)"
MESSENGER_KPIS = f"""
    count(DISTINCT user_id) AS senders, count(receiver_id) AS messages, {_PAIRS} AS contact_pairs,
    {truncated_ratio("count(receiver_id)", "count(DISTINCT user_id)")} AS messages_per_sender,
    {truncated_ratio(_PAIRS, "count(DISTINCT user_id)")} AS contacts_per_sender
"""
