"""Small synthetic tables covering the edge cases their schemas allow."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from tests.support import at

HOT_USER = 7
USERS = [None, 0, -5, 2**63 - 1, -(2**63), 5_000_000_000, *range(1, 60)]
POSTS = [None, 0, -1, 2**62, *range(1, 14)]
ACTIONS = ["view"] * 12 + ["like"] * 6
ACTIONS += [
    None,
    "",
    "View",
    "like ",
    "null",
    "\\N",
    "share",
    'a\t"b"\\n\\\r\n',
    "лайк\0",
]
LABELS = [None, "", "  ", "ios", " iOS ", "ÎLE", "île", "Тарквения", "unknown", "\tweb"]
ZONES = [
    *(
        "America/Toronto",
        "Europe/Helsinki",
        "Asia/Kathmandu",
        "Australia/Lord_Howe",
        "America/St_Johns",
        "EST",
        "ROC",
    ),
    *(
        None,
        "",
        "Nowhere/Unset",
        "+02:00",
        "PST",
        "europe/helsinki",
        " Asia/Dubai",
        "GMT+3",
    ),
]
DAYS = [
    "01-20",
    "02-01",
    "02-22",
    "02-29",
    "03-03",
    "03-10",
    "03-17",
    "03-18",
    *(f"03-{day}" for day in range(22, 32)),
]
DAYS += ["03-24", "03-31", "02-29", "04-01", "04-02"]
TIMES_OF_DAY = [
    "00:00",
    "00:30",
    "01:00",
    "02:00",
    "02:30",
    "06:50",
    "10:00",
    "10:30",
    "11:00",
    "23:00",
    "23:30",
    "23:50",
]
TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0, 0, 1e-6, -1e-6, 0.25, 599, 600, 1800, 3600)
]
LOAD_DELAYS = [
    timedelta(hours=hours)
    for hours in (0, 0, 0, 0.5, 1, 2, -1, 11, 12, 24, 35, 168, 400)
]
OLD_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2006, 4, 2, 3, 40),
]

# Deliberately malformed responses, plus a few valid ones.
FEED_HEADER = "user_id\tpost_id\taction\ttime"
MESSENGER_HEADER = "time\treciever_id\tuser_id"
IDS = [
    "1",
    "007",
    "\\N",
    "",
    "-1",
    "+1",
    " 1",
    "1.0",
    "١٢",
    "1\r",
    str(2**63 - 1),
    str(2**63),
    "0" * 30 + "5",
]
TIMES = [
    *(
        "2024-03-10 02:30:00",
        "2024-02-29 23:59:59.123456",
        "2024-03-01 00:00:00.5",
        "1582-10-10 00:00:00",
        "\\N",
    ),
    *(
        "2023-02-29 00:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 10:00:60",
        "2024-03-01T10:00:00",
        "2024-3-1 10:00:00",
    ),
    *(
        "2024-03-01 10:00:00.",
        "2024-03-01 10:00:00.1234567",
        "2024-03-01",
        "2024-03-01 10:00:00Z",
    ),
    *("2024-13-01 00:00:00", "0000-01-01 00:00:00"),
]
BODIES = [
    ("feed", None),
    ("feed", ""),
    ("feed", "\n"),
    ("feed", "Error 503: try again"),
    ("feed", FEED_HEADER),
    ("feed", f"\n{FEED_HEADER}\n1\t2\tview\t{TIMES[0]}"),
    ("feed", f"{FEED_HEADER}\ttime\n1\t2\tview\t{TIMES[0]}\t{TIMES[0]}"),
    ("feed", f"{FEED_HEADER}\tpost_id\t\n1\tx\t\\N\t{TIMES[0]}\t\t\n"),
    (
        "feed",
        f'{FEED_HEADER}\r\n\r\n1\t2\t"vi\\tew \t{TIMES[1]}\r\n1\t2\t\t{TIMES[2]}\r\n \n1\t2\tview\t{TIMES[0]}\r',
    ),
    (
        "feed",
        "\n".join(
            [
                FEED_HEADER,
                *(f"{user}\t2\tlike\t{time}" for user in IDS for time in TIMES),
                "1\t2\tvi",
            ]
        ),
    ),
    ("messenger", FEED_HEADER),
    (
        "messenger",
        "\n".join(
            [
                MESSENGER_HEADER,
                *(
                    f"{TIMES[0]}\t{receiver}\t{sender}"
                    for receiver in IDS
                    for sender in IDS
                ),
            ]
        ),
    ),
    *(
        (section, f"{MESSENGER_HEADER}\taction\n\\N\tx\t1\tview")
        for section in ("feed", "messenger", "other")
    ),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all six tables, keyed by table name."""
    rng = Random(seed)
    pick = rng.choice
    active_periods = {user: sorted(rng.sample(DAYS, 2)) for user in USERS} | {
        HOT_USER: (min(DAYS), max(DAYS))
    }

    def make_event(*column_choices: list) -> tuple:
        user = HOT_USER if rng.random() < 1 / 3 else pick(USERS)
        first, last = active_periods[user]
        time = at(
            f"{pick([day for day in DAYS if first <= day <= last])} {pick(TIMES_OF_DAY)}"
        ) + pick(TIME_OFFSETS)
        return (
            user,
            *map(pick, column_choices),
            time if rng.random() > 0.02 else None,
            time + pick(LOAD_DELAYS),
        )

    feed = [make_event(POSTS, ACTIONS) for _ in range(5000)]
    feed += [
        (user, 1, "view", time, at("03-01 00:00"))
        for user in (1, 2, 3)
        for time in OLD_TIMESTAMPS
    ]
    messages = [make_event(pick([USERS, USERS[:9], [HOT_USER]])) for _ in range(1200)]
    for sender, start, step in (
        (11, "03-24 23:55", 20),
        (12, "03-30 10:00", 30),
        (13, "03-31 10:03", 600 / 19),
    ):
        times = [at(start) + timedelta(seconds=step * i) for i in range(45)]
        messages += [(sender, 100 + i % 26, time, time) for i, time in enumerate(times)]

    def pick_timestamp() -> datetime | None:
        return pick([None] + 9 * [at(f"{pick(DAYS)} {pick(TIMES_OF_DAY)}")])

    def pick_signup_time(user: int) -> datetime | None:
        return pick(
            [
                pick_timestamp(),
                at(f"{active_periods[user][0]} {pick(TIMES_OF_DAY[:3])}"),
            ]
        )

    users = [
        (
            user,
            pick_signup_time(user),
            *rng.choices(LABELS, k=3),
            ZONES[user % len(ZONES)],
            pick([None, 0, 0, 1, -2]),
        )
        for user in USERS[1:-5]
    ]
    users[-1] = (*users[-1][:-1], 9)
    posts = [
        (post, pick_timestamp(), pick(LABELS), pick(ACTIONS)) for post in POSTS[1:-2]
    ]
    runs = [
        (
            run,
            at("03-01 11:00"),
            1,
            pick_timestamp(),
            pick(["success", "failed", "Success", None]),
        )
        for run in range(50)
    ]
    exports = [
        (-i, section, at("03-01 00:00"), body)
        for i, (section, body) in enumerate(BODIES * 3)
    ]
    return {
        "feed_actions": feed + feed[:300],
        "message_actions": messages + messages[:100],
        "app_users": users,
        "feed_posts": posts + posts[:4],
        "action_exports": exports,
        "report_runs": runs + [(100 + run[0], *run[1:]) for run in runs[:5]],
    }
