"""Messenger analytics jobs: participants, conversations and the contact graph."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.operators import conversations, network
from daybrief.plans.defaults import REPORT_DATE
from daybrief.sources.tables import Tables
from daybrief.storage.partitions import replace_table
from daybrief.storage.workspace import output_folder


def first_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's first sent and first received dates, including send-only and receive-only users."""
    return conversations.get_first_contact_dates(Tables(spark, data_dir).messages)


def contact_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each user sent or received a message, with a flag for each role."""
    return conversations.get_contact_days(Tables(spark, data_dir).messages)


def first_contact_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each participant's days from first received to first sent message, or null if either is missing."""
    lag = F.datediff("first_sent", "first_received").alias("lag_days")
    return first_contact(spark, data_dir).select(
        "user_id", "first_sent", "first_received", lag
    )


def contact_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent and received message rows per user and active date."""
    return conversations.count_daily_sent_and_received(Tables(spark, data_dir).messages)


def conversation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each conversation pair: message count per direction, the initiator and whether they got a reply."""
    return conversations.summarize_conversation_pairs(Tables(spark, data_dir).messages)


def reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily reply counts and response times."""
    return conversations.summarize_daily_reply_times(Tables(spark, data_dir).messages)


def message_bursts(
    spark: SparkSession,
    data_dir: str,
    min_receivers: int = conversations.BURST_RECEIVERS,
) -> DataFrame:
    """Detect senders who message many distinct users within ten minutes, which inflates the per-sender KPIs."""
    return conversations.detect_message_bursts(
        Tables(spark, data_dir).messages, min_receivers
    )


def contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into connected components of the mutual contact graph."""
    return network.assign_contact_groups(
        network.find_mutual_contacts(Tables(spark, data_dir).messages)
    )


def contact_community_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a community. Users connected only to hubs, such as support accounts, are singletons."""
    return network.assign_communities(
        network.find_mutual_contacts(Tables(spark, data_dir).messages)
    )


def contact_communities(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Detect communities in the mutual contact graph and report the cohesion, activity and retention of each.

    Writes community assignments to the ``members`` table and metrics to the ``circles`` table, and returns the latter.
    """
    output_dir = output_folder(spark, output, "contact_communities")
    messages = Tables(spark, data_dir).messages
    contacts = network.find_mutual_contacts(messages)
    members = replace_table(
        network.assign_communities(contacts), f"{output_dir}/members"
    )
    return replace_table(
        network.build_community_report(members, contacts, messages, report_date),
        f"{output_dir}/circles",
    )


def messenger_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a PageRank-style influence score for each user in the message graph."""
    return network.compute_influence_scores(Tables(spark, data_dir).messages)


def messenger_adoption_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace messenger adoption by linking each sender to the user who first messaged them, up to the chain's root."""
    return network.build_adoption_chains(Tables(spark, data_dir).messages)
