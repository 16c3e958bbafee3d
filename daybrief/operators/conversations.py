"""Messenger conversation metrics: user pairs, reply times and message burst detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief.functions.counts import sum_if, sum_columns
from daybrief.functions.time import (
    interval_literal,
    seconds_between,
    tumbling_window_start,
)
from daybrief.operators.activity import filter_valid_events, explode_participants
from daybrief.operators.histograms import compute_exact_percentiles
from daybrief.operators.skew import lookup_join
from daybrief.storage.workspace import materialize

QUICK_REPLY_SECONDS = 3600
BURST_MINUTES = 10
BURST_RECEIVERS = 20


def filter_user_to_user_messages(messages: DataFrame) -> DataFrame:
    """Keep messages between two different users and add the unordered pair key, ``low_id`` and ``high_id``."""
    return messages.filter(F.col("user_id") != F.col("receiver_id")).withColumns(
        {
            "low_id": F.least("user_id", "receiver_id"),
            "high_id": F.greatest("user_id", "receiver_id"),
        }
    )


def get_first_contact_dates(messages: DataFrame) -> DataFrame:
    """Return each participant's first date as a sender, as a receiver and in either role."""
    is_sender = F.col("is_sender")
    event_date = F.col("event_date")
    return (
        explode_participants(messages)
        .groupBy("user_id")
        .agg(
            F.min(F.when(is_sender, event_date)).alias("first_sent"),
            F.min(F.when(~is_sender, event_date)).alias("first_received"),
            F.min(event_date).alias("first_active"),
        )
    )


def count_daily_sent_and_received(messages: DataFrame) -> DataFrame:
    """Count the rows ``sent`` and ``received`` per user and active date."""
    is_sender = F.col("is_sender")
    return (
        explode_participants(messages)
        .groupBy("user_id", F.col("event_date").alias("activity_date"))
        .agg(
            F.count_if(is_sender).alias("sent"),
            F.count_if(~is_sender).alias("received"),
        )
    )


def get_contact_days(messages: DataFrame) -> DataFrame:
    """Return each date on which a user sent or received a message, with a flag for each role."""
    return count_daily_sent_and_received(messages).withColumns(
        {role: F.col(role) > 0 for role in ("sent", "received")}
    )


def summarize_conversation_pairs(messages: DataFrame) -> DataFrame:
    """Summarize each user pair's message counts by direction, time range and first sender."""
    is_from_low = F.col("user_id") == F.col("low_id")
    event_time = F.col("event_time")
    daily_stats = (
        filter_user_to_user_messages(filter_valid_events(messages))
        .groupBy("low_id", "high_id", "event_date")
        .agg(
            F.count_if(is_from_low).alias("low_to_high"),
            F.count_if(~is_from_low).alias("high_to_low"),
            F.min(event_time).alias("earliest"),
            F.min(F.when(is_from_low, event_time)).alias("earliest_from_low"),
            F.max(event_time).alias("latest"),
        )
    )
    low_sent_first = F.min("earliest_from_low") == F.min("earliest")
    return daily_stats.groupBy("low_id", "high_id").agg(
        *sum_columns("low_to_high", "high_to_low"),
        (F.least(F.sum("low_to_high"), F.sum("high_to_low")) > 0).alias("mutual"),
        F.min("earliest").alias("first_message"),
        F.max("latest").alias("last_message"),
        F.count("*").alias("active_days"),
        F.when(low_sent_first, F.col("low_id"))
        .otherwise(F.col("high_id"))
        .alias("opener_id"),
    )


def compute_reply_times(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and, for replies, set ``wait`` to the seconds since the other user's preceding message.

    To limit skew, conversations are sorted within one-minute slots. Only the first and last message of each slot
    are then sorted across slots, so even a high-volume pair is spread over many tasks.
    """
    pair_keys = ["low_id", "high_id"]
    order_cols = ["event_time", "user_id"]
    deduplicated = (
        filter_user_to_user_messages(filter_valid_events(messages))
        .select(*pair_keys, *order_cols)
        .distinct()
    )
    slot_window = Window.partitionBy(*pair_keys, "slot").orderBy(*order_cols)
    bucketed = deduplicated.withColumn(
        "slot", tumbling_window_start("1 minute")
    ).withColumns(
        {
            "previous": F.lag(F.struct(*order_cols)).over(slot_window),
            "next_sender": F.lead("user_id").over(slot_window),
        }
    )
    is_interior = F.col("previous").isNotNull() & F.col("next_sender").isNotNull()
    boundary_window = Window.partitionBy(
        *pair_keys, F.when(is_interior, F.col("slot"))
    ).orderBy(*order_cols)
    lagged = bucketed.withColumn(
        "previous",
        F.coalesce("previous", F.lag(F.struct(*order_cols)).over(boundary_window)),
    )
    wait = seconds_between(F.col("previous.event_time"), F.col("event_time")).cast(
        "double"
    )
    return lagged.select(
        *pair_keys,
        *order_cols,
        F.when(F.col("previous.user_id") != F.col("user_id"), wait).alias("wait"),
    )


def summarize_daily_reply_times(messages: DataFrame) -> DataFrame:
    """Compute daily message and reply counts, with the exact median and 90th percentile reply time."""
    histogram = materialize(
        compute_reply_times(messages)
        .groupBy(
            F.col("event_time").cast("date").alias("event_date"),
            F.col("wait").alias("value"),
        )
        .agg(F.count("*").alias("weight"))
    )
    is_reply = F.col("value").isNotNull()
    counts = histogram.groupBy("event_date").agg(
        F.sum("weight").alias("messages"),
        sum_if(is_reply, "weight").alias("replies"),
        sum_if(F.col("value") <= QUICK_REPLY_SECONDS, "weight").alias("quick_replies"),
    )
    percentiles = compute_exact_percentiles(
        histogram.filter(is_reply),
        ["event_date"],
        {"median_seconds": 50, "p90_seconds": 90},
    )
    return counts.join(percentiles, "event_date", "left")


def detect_message_bursts(
    messages: DataFrame, min_receivers: int = BURST_RECEIVERS
) -> DataFrame:
    """Find senders and dates with at least ``min_receivers`` distinct receivers in a sliding ten-minute window."""
    sent = filter_user_to_user_messages(filter_valid_events(messages)).select(
        "user_id",
        "receiver_id",
        "event_time",
        tumbling_window_start(f"{BURST_MINUTES} minutes").alias("slot"),
    )
    # Prefilter senders: a window overlaps at most two slots, so a burst needs at least half the threshold in one.
    slot_counts = sent.groupBy("user_id", "slot").agg(F.count("*").alias("messages"))
    candidate_senders = materialize(
        slot_counts.filter(F.col("messages") * 2 >= min_receivers)
        .select("user_id")
        .distinct()
    )
    contacts = materialize(
        lookup_join(sent, candidate_senders, "user_id")
        .groupBy("user_id", "receiver_id", "slot")
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )

    event_date = F.col("slot").cast("date").alias("event_date")
    earliest_peak = F.min(F.struct((-F.col("fan_out")).alias("rank"), "time"))
    peaks = (
        _count_rolling_receivers(contacts)
        .filter(F.col("fan_out") >= min_receivers)
        .groupBy("user_id", event_date)
        .agg(
            F.max("fan_out").alias("peak_receivers"),
            earliest_peak["time"].alias("peak_time"),
        )
    )
    daily_receivers = contacts.groupBy("user_id", event_date).agg(
        F.count_distinct("receiver_id").alias("day_receivers")
    )
    return peaks.join(daily_receivers, ["user_id", "event_date"])


def _count_rolling_receivers(contacts: DataFrame) -> DataFrame:
    """Count each sender's distinct receivers over the trailing ten minutes.

    The count is evaluated at the first message to each receiver in each slot, as no other message can increase it.
    Within a slot, a receiver is counted from the slot start until their last message from the previous slot
    expires, and again from their first message onward. A running sum of these deltas gives the count, so each
    window partition holds only one sender's slot.
    """
    duration = interval_literal(minutes=BURST_MINUTES)
    slot = F.col("slot")
    first_time = F.col("first")
    expiry = F.col("expires")
    current_contacts = contacts.select(
        "user_id", "receiver_id", "slot", F.col("first_time").alias("first")
    )
    previous_contacts = contacts.select(
        "user_id",
        "receiver_id",
        (slot + duration).alias("slot"),
        (F.col("last_time") + duration).alias("expires"),
    )
    receiver_intervals = (
        current_contacts.unionByName(previous_contacts, allowMissingColumns=True)
        .groupBy("user_id", "receiver_id", "slot")
        .agg(F.max("first").alias("first"), F.max("expires").alias("expires"))
    )
    has_gap = ~F.coalesce(first_time < expiry, F.lit(False))
    deltas = [
        (F.when(expiry.isNotNull(), slot), F.lit(1), False),
        (F.when(has_gap, expiry), F.lit(-1), False),
        (first_time, has_gap.cast("int"), True),
    ]
    structs = (
        F.struct(ts.alias("time"), delta.alias("step"), F.lit(is_send).alias("sends"))
        for ts, delta, is_send in deltas
    )
    net_deltas = (
        receiver_intervals.select("user_id", "slot", F.inline(F.array(*structs)))
        .filter(F.col("time").isNotNull())
        .groupBy("user_id", "slot", "time")
        .agg(*sum_columns("step"), F.bool_or("sends").alias("sends"))
    )
    running_count = F.sum("step").over(
        Window.partitionBy("user_id", "slot").orderBy("time")
    )
    return net_deltas.withColumn("fan_out", running_count).filter("sends")
