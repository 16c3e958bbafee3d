"""Messenger graph analytics: connected components, communities, influence and adoption chains."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.functions.counts import count_messages, sum_columns
from daybrief.operators import graph
from daybrief.operators.activity import filter_valid_events
from daybrief.operators.conversations import filter_user_to_user_messages
from daybrief.operators.skew import lookup_join
from daybrief.storage.workspace import materialize


def find_mutual_contacts(messages: DataFrame) -> DataFrame:
    """Return the pairs of users who have messaged each other, as a materialized table."""
    is_mutual = (F.min("user_id") < F.max("user_id")).alias("mutual")
    pairs = (
        filter_user_to_user_messages(messages)
        .groupBy("low_id", "high_id")
        .agg(is_mutual)
    )
    return materialize(pairs.filter("mutual").drop("mutual"))


def assign_contact_groups(contacts: DataFrame) -> DataFrame:
    """Assign each user to a connected component of the mutual contact graph, identified by its smallest user id."""
    members = _assign_group_ids(graph.find_connected_components(contacts), "group")
    return members.join(
        graph.compute_degrees(contacts).toDF("user_id", "contacts"), "user_id"
    )


def assign_communities(contacts: DataFrame) -> DataFrame:
    """Assign each user to a densely connected community of mutual contacts, identified by its smallest user id."""
    return _assign_group_ids(graph.detect_communities(contacts), "community")


def build_community_report(
    members: DataFrame, contacts: DataFrame, messages: DataFrame, report_date: date
) -> DataFrame:
    """Compute activity, retention and cohesion for each community with at least two members.

    ``members`` is the materialized output of ``assign_communities``. ``retention`` is the share of the previous
    week's senders who sent again in the week ending on the report date. ``cohesion`` is the share of the members'
    contacts that are in the same community.
    """
    weeks_ago = F.floor(F.datediff(F.lit(report_date), "event_date") / 7)
    senders = (
        filter_valid_events(messages, report_date)
        .groupBy("user_id")
        .agg(
            count_messages(),
            F.bool_or(weeks_ago == 0).alias("now"),
            F.bool_or(weeks_ago == 1).alias("before"),
        )
    )
    activity = (
        members.filter(F.col("community_size") > 1)
        .join(senders, "user_id", "left")
        .groupBy("community_id")
        .agg(
            F.count("*").alias("members"),
            *sum_columns("messages"),
            F.count_if("before").alias("active_week_before"),
            F.count_if("now").alias("active_last_week"),
            F.try_divide(
                F.count_if(F.col("before") & F.col("now")), F.count_if("before")
            ).alias("retention"),
        )
    )
    return activity.join(_compute_cohesion(members, contacts), "community_id")


def _compute_cohesion(members: DataFrame, contacts: DataFrame) -> DataFrame:
    internal_endpoints = F.count_if(F.col("low_circle") == F.col("high_circle"))
    return (
        graph.with_endpoint_attribute(
            contacts,
            members.selectExpr("user_id AS node", "community_id AS circle"),
            "circle",
        )
        .withColumn("community_id", F.explode(F.array("low_circle", "high_circle")))
        .groupBy("community_id")
        .agg(
            (internal_endpoints / 2).cast("bigint").alias("links"),
            (internal_endpoints / F.count("*")).alias("cohesion"),
        )
    )


def compute_influence_scores(messages: DataFrame) -> DataFrame:
    """Compute each user's PageRank and received message count from user-to-user messages."""
    edges = materialize(
        filter_user_to_user_messages(messages)
        .groupBy(F.col("user_id").alias("source"), F.col("receiver_id").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    received_counts = edges.groupBy(F.col("target").alias("user_id")).agg(
        F.sum("weight").alias("messages_received")
    )
    scores = graph.compute_page_rank(edges).withColumnRenamed("node", "user_id")
    return scores.join(received_counts, "user_id", "left").fillna(
        0, ["messages_received"]
    )


def build_adoption_chains(messages: DataFrame) -> DataFrame:
    """Find each sender's introducer and the root of their adoption chain.

    The introducer is the first user to message them, provided that was before their own first message.
    """
    first_messages = (
        filter_user_to_user_messages(filter_valid_events(messages))
        .groupBy("user_id", "receiver_id")
        .agg(F.min("event_time"))
    )
    participants = first_messages.toDF("sender", "receiver", "time").select(
        F.explode(F.array("sender", "receiver")).alias("user_id"), "sender", "time"
    )
    is_sender = F.col("user_id") == F.col("sender")
    first_sent = F.min(F.when(is_sender, F.col("time")))
    first_received = F.min(F.when(~is_sender, F.struct("time", "sender")))
    introducer = F.when(first_received["time"] < first_sent, first_received["sender"])
    senders = materialize(
        participants.groupBy("user_id")
        .agg(first_sent.alias("first_sent_at"), introducer.alias("introducer_id"))
        .filter(F.col("first_sent_at").isNotNull())
    )
    chains = graph.find_roots(
        senders.selectExpr("user_id AS node", "introducer_id AS parent")
    )
    chains = chains.selectExpr("node AS user_id", "root AS root_id", "depth")
    tree_sizes = chains.groupBy("root_id").agg(F.count("*").alias("tree_size"))
    return senders.join(lookup_join(chains, tree_sizes, "root_id"), "user_id")


def _assign_group_ids(labels: DataFrame, prefix: str) -> DataFrame:
    groups = labels.groupBy("label").agg(
        F.min("node").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    return lookup_join(labels, groups, "label").select(
        F.col("node").alias("user_id"), f"{prefix}_id", f"{prefix}_size"
    )
