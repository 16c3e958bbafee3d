"""Model jobs. Predictive models hold out the week ending on the report date and return actual outcomes with scores.

Training jobs save the model to ``model``, score with the saved model and write the results to ``scores``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.dates import DAY, WEEK, window_start
from daybrief.models import (
    automation,
    behaviour,
    campaign,
    churn,
    forecast,
    likes,
    nowcast,
    return_visits,
)
from daybrief.models.logistic import with_probability
from daybrief.operators import engagement, kpis
from daybrief.operators.activity import filter_valid_events
from daybrief.plans.defaults import REPORT_DATE
from daybrief.sources.tables import Tables
from daybrief.storage.partitions import replace_table
from daybrief.storage.workspace import materialize, output_folder

# The first and the last day of the latest sign-up campaign.
CAMPAIGN_START = date(2024, 3, 12)
CAMPAIGN_END = date(2024, 3, 13)


def new_user_return_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Predict whether a new feed user returns within a week, based on their first day of activity.

    Scores the last seven cohorts with a complete one-week label window. Trains on cohorts whose label window ended
    before the first scored cohort.
    """
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output, "new_user_return_model")
    examples = materialize(
        return_visits.build_first_day_examples(tables.events, tables.users)
    )
    cohort_date = F.col("cohort_date")
    holdout_end = report_date - WEEK
    holdout_start = window_start(holdout_end, 7)
    return_visits.MODEL.train(
        examples.filter(cohort_date < holdout_start - WEEK), f"{folder}/model"
    )
    scored = with_probability(
        examples.filter(cohort_date.between(holdout_start, holdout_end)),
        f"{folder}/model",
    )
    return replace_table(
        scored.select("user_id", "cohort_date", "returned", "probability"),
        f"{folder}/scores",
    )


def churn_risk_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    report_date: date = REPORT_DATE,
    training_weeks: int = 2,
) -> DataFrame:
    """Score each recently active user's risk of being inactive for the week ending on the report date.

    Trains on the preceding ``training_weeks`` weeks, with one labelled example per active user per week. Features use
    the full history. To score a future week, pass its last day as ``report_date``.
    """
    folder = output_folder(spark, output, "churn_risk_model")
    cutoff = report_date - WEEK
    cutoffs = [cutoff - weeks * WEEK for weeks in range(training_weeks + 1)]
    examples = materialize(
        churn.build_churn_examples(Tables(spark, data_dir).events, cutoffs)
    )
    churn.MODEL.train(examples.filter(F.col("cutoff") < cutoff), f"{folder}/model")
    scored = with_probability(
        examples.filter(F.col("cutoff") == cutoff), f"{folder}/model", "risk"
    )
    return replace_table(
        scored.select("user_id", "days_silent", "churned", "risk"), f"{folder}/scores"
    )


def like_probability_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    report_date: date = REPORT_DATE,
    training_weeks: int = 1,
) -> DataFrame:
    """Predict the like probability of each user-post pair first viewed in the last week, to estimate expected CTR.

    Trains on views from the preceding ``training_weeks`` weeks, labelled as of the start of the holdout week.
    Features use all history before each example.
    """
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output, "like_probability_model")
    pairs = materialize(likes.build_viewed_pairs(tables.feed))
    holdout_start = window_start(report_date, 7)
    snapshot = likes.snapshot_pairs_before(pairs, holdout_start)
    training_start = window_start(holdout_start - DAY, 7 * training_weeks)
    training = likes.build_view_examples(
        snapshot, tables.users, tables.posts, training_start, holdout_start - DAY
    )
    likes.MODEL.train(materialize(training), f"{folder}/model")
    holdout = likes.build_view_examples(
        pairs, tables.users, tables.posts, holdout_start, report_date
    )
    scored = with_probability(holdout, f"{folder}/model")
    return replace_table(
        scored.select("user_id", "post_id", "liked", "probability"), f"{folder}/scores"
    )


def hourly_users_forecast(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Forecast a week of hourly active users, as a better baseline than the same hour a week ago."""
    tables = Tables(spark, data_dir)
    return forecast.forecast_week(
        tables.feed, tables.messages, window_start(report_date, 7)
    )


def late_data_nowcast(
    spark: SparkSession,
    data_dir: str,
    first_date: date | None = None,
    last_date: date = REPORT_DATE,
) -> DataFrame:
    """Estimate each date's final KPIs from the rows loaded by its report's due time. Defaults to month to date."""
    tables = Tables(spark, data_dir)
    return nowcast.nowcast(
        tables.feed, tables.messages, first_date or last_date.replace(day=1), last_date
    )


def user_behaviour_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster users into five segments by their views, likes, messages and return visits."""
    folder = output_folder(spark, output, "user_behaviour_segments")
    counts = materialize(
        engagement.count_lifetime_activity(Tables(spark, data_dir).events)
    )
    behaviour.train(counts, f"{folder}/model")
    return replace_table(
        behaviour.with_segment(counts, f"{folder}/model"), f"{folder}/scores"
    )


def campaign_effect_estimate(
    spark: SparkSession,
    data_dir: str,
    campaign_start: date = CAMPAIGN_START,
    campaign_end: date = CAMPAIGN_END,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Estimate the incremental users a sign-up campaign acquired and retained, per segment, with 95% intervals."""
    tables = Tables(spark, data_dir)
    return campaign.estimate_campaign_effect(
        tables.events, tables.users, campaign_start, campaign_end, report_date
    )


def automated_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for bot-like activity based on its volume, timing and contacts."""
    tables = Tables(spark, data_dir)
    return automation.score_accounts(tables.feed, tables.messages)


def daily_kpis_by_automation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all eleven daily KPIs separately for human and automated accounts, to show how much bots distort them."""
    tables = Tables(spark, data_dir)
    flags = materialize(
        automation.score_accounts(tables.feed, tables.messages).select(
            "user_id", "is_automated"
        )
    )
    return kpis.compute_daily_kpis_by(
        filter_valid_events(tables.feed),
        filter_valid_events(tables.messages),
        flags,
        "is_automated",
    )
