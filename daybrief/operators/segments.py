"""KPIs by account attributes: operating system, acquisition channel, country and time zone.

Events are pre-aggregated to a few rows per user and day before being joined to accounts, so the join has no hot key
and the accounts never need to be broadcast.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybrief.dates import WEEK
from daybrief.functions.counts import sum_columns
from daybrief.functions.ratios import ctr
from daybrief.functions.text import segment_label
from daybrief.functions.time import tumbling_window_start, timestamp_literal
from daybrief.operators.activity import active_days, filter_valid_events
from daybrief.operators.engagement import count_daily_activity
from daybrief.operators.kpis import count_user_actions

DIMENSIONS = ("os", "channel", "country")

# From this date on, all UTC offsets and offset transitions align to 15-minute boundaries.
QUARTER_HOUR_OFFSETS_SINCE = date(2012, 1, 1)

# IANA zone names missing from Java's available zone ids, mapped to their canonical zones.
ZONE_ALIASES = {
    "EST": "America/Panama",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def with_segments(df: DataFrame, users: DataFrame, *dimensions: str) -> DataFrame:
    """Join normalized account attributes on ``user_id``, defaulting to ``unknown`` if no account matches."""
    joined = df.join(users.select("user_id", *dimensions), "user_id", "left")
    return joined.select(*df.columns, *map(segment_label, dimensions))


def explode_dimensions(*dimensions: str) -> Column:
    """Return a generator expression that unpivots the given columns into ``dimension`` and ``segment``."""
    names = F.lit(list(dimensions))
    values = F.array(*dimensions)
    return F.explode(F.map_from_arrays(names, values)).alias("dimension", "segment")


def compute_daily_kpis_by_segment(events: DataFrame, users: DataFrame) -> DataFrame:
    """Compute daily feed and messenger KPIs for every value of every dimension."""
    user_days = with_segments(count_daily_activity(events), users, *DIMENSIONS)
    segment_counts = user_days.groupBy("event_date", *DIMENSIONS).agg(
        F.count_if(F.col("feed_events") > 0).alias("feed_users"),
        F.count_if(F.col("feed_events") < F.col("events")).alias("senders"),
        *sum_columns("views", "likes", "messages"),
    )
    keys = ["event_date", "dimension", "segment"]
    return (
        segment_counts.select("*", explode_dimensions(*DIMENSIONS))
        .groupBy(*keys)
        .agg(*sum_columns("feed_users", "views", "likes", "senders", "messages"))
        .select(*keys, "feed_users", "views", "likes", ctr(), "senders", "messages")
    )


def compute_weekly_change_by_segment(
    feed: DataFrame, users: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Count users gained and lost week over week per dimension combination, ranked by absolute net change per date."""
    feed_with_lookback = feed.filter(
        F.col("event_date").between(first_date - WEEK, last_date)
    )
    user_days = with_segments(active_days(feed_with_lookback), users, *DIMENSIONS)
    report_dates = F.posexplode(
        F.array("event_date", F.date_add("event_date", 7))
    ).alias("weeks_ago", "report_date")
    activity_flags = (
        user_days.select("user_id", *DIMENSIONS, report_dates)
        .filter(F.col("report_date").between(first_date, last_date))
        .groupBy("user_id", "report_date", *DIMENSIONS)
        .agg(
            F.bool_or(F.col("weeks_ago") == 0).alias("now"),
            F.bool_or(F.col("weeks_ago") == 1).alias("before"),
        )
    )
    is_active = F.col("now")
    was_active = F.col("before")
    changes = activity_flags.groupBy("report_date", *DIMENSIONS).agg(
        F.count_if(is_active).alias("users_current"),
        F.count_if(was_active).alias("users_week_ago"),
        F.count_if(~was_active).alias("gained"),
        F.count_if(~is_active).alias("lost"),
    )
    net_change = F.col("gained") - F.col("lost")
    date_window = Window.partitionBy("report_date")
    return changes.withColumns(
        {
            "contribution_pct": F.try_divide(
                net_change * 100, F.sum("users_week_ago").over(date_window)
            ),
            "driver_rank": F.rank().over(date_window.orderBy(F.abs(net_change).desc())),
        }
    )


def build_local_hour_profile(feed: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate feed activity by weekday and hour in each user's time zone, falling back to UTC if it is unknown."""
    event_time = F.col("event_time")
    time_bucket = F.when(
        event_time >= timestamp_literal(QUARTER_HOUR_OFFSETS_SINCE),
        tumbling_window_start("15 minutes"),
    ).otherwise(event_time)
    zones = users.select("user_id", _valid_time_zone(users.sparkSession).alias("zone"))
    bucket_counts = count_user_actions(
        filter_valid_events(feed), time_bucket.alias("moment")
    ).join(zones, "user_id", "left")

    local_time = F.convert_timezone(
        F.lit("UTC"), F.coalesce("zone", F.lit("UTC")), "moment"
    )
    per_user = bucket_counts.groupBy(
        (F.weekday(local_time) + 1).alias("local_weekday"),
        F.hour(local_time).alias("local_hour"),
        "user_id",
    ).agg(*sum_columns("feed_events", "views", "likes"))
    return (
        per_user.groupBy("local_weekday", "local_hour")
        .agg(
            F.sum("feed_events").alias("events"),
            F.count("*").alias("feed_users"),
            *sum_columns("views", "likes"),
        )
        .select("*", ctr())
    )


def _valid_time_zone(spark: SparkSession) -> Column:
    """Return ``time_zone`` if it is an IANA name, else null. Spark itself also accepts offsets and abbreviations."""
    java = spark._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    zone_literals = ", ".join(
        f"'{name}'" for name in sorted(zone_ids) if not name.startswith("SystemV/")
    )
    alias_clauses = " ".join(
        f"WHEN time_zone = '{alias}' THEN '{name}'"
        for alias, name in ZONE_ALIASES.items()
    )
    return F.expr(
        f"CASE WHEN time_zone IN ({zone_literals}) THEN time_zone {alias_clauses} END"
    )
