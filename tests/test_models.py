"""Test models against held-out outcomes and synthetic effects, and check for data leakage."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from daybrief.models.logistic import LogisticModel, with_probability
from daybrief.plans import predictions
from daybrief.plans.common_sql import (
    EVENTS,
    FEED,
    FEED_KPIS,
    HOUR,
    LIKES,
    MESSAGES,
    MESSENGER_KPIS,
    SECTIONS,
    USER_EVENTS,
    VIEWS,
)
from daybrief.sources.schemas import TABLES
from tests.support import (
    account,
    action,
    assert_matches_sql,
    at,
    message,
    collect_sorted_rows,
    run_sql,
    sample_data,
    write_tables,
)

# Reference queries for each model's expected output, excluding the prediction column.
NEW_USERS = f"""
SELECT user_id, cohort_date, bool_or(event_date - cohort_date BETWEEN 1 AND 7) AS returned,
       count(*) FILTER (event_date = cohort_date) AS first_day_rows
FROM (SELECT *, min(event_date) OVER (PARTITION BY user_id) AS cohort_date FROM {FEED} WHERE user_id IS NOT NULL)
WHERE cohort_date BETWEEN '2024-03-18' AND '2024-03-24' GROUP BY 1, 2
"""
RETURNS = f"SELECT * EXCLUDE (first_day_rows) FROM ({NEW_USERS})"
RECENT_USERS = f"""
SELECT user_id, CAST(DATE '2024-03-24' - max(event_date) FILTER (event_date < '2024-03-25') AS INTEGER) AS days_silent,
       max(event_date) < '2024-03-25' AS churned
FROM {USER_EVENTS} WHERE event_date BETWEEN '2024-03-11' AND '2024-03-31' GROUP BY 1 HAVING days_silent IS NOT NULL
"""
VIEWED_POSTS = f"""
SELECT user_id, post_id, {LIKES} > 0 AS liked FROM {USER_EVENTS} WHERE post_id IS NOT NULL GROUP BY 1, 2
HAVING min(event_date) FILTER (action = 'view') BETWEEN '2024-03-25' AND '2024-03-31'
"""
HOUR_USERS = f"SELECT count(DISTINCT user_id) FROM {USER_EVENTS} WHERE section = week.section AND {HOUR} = event_hour"
FORECAST_HOURS = f"""
SELECT *, ({HOUR_USERS}) AS actual_users, ({HOUR_USERS} - INTERVAL 7 DAY) AS week_ago_users FROM (
    SELECT {SECTIONS} AS section, TIMESTAMP '2024-03-25' + to_hours(range) AS event_hour FROM range(168)
) week
"""
USER_COUNTS = f"""
SELECT user_id, {VIEWS} AS views, {LIKES} AS likes, count(receiver_id) AS messages,
       count(DISTINCT event_date) AS active_days
FROM {USER_EVENTS} GROUP BY 1
"""
SEEN_AND_FINAL = f"""
WITH days AS (
    SELECT event_date AS report_date, in_time, count(DISTINCT user_id) FILTER (section = 'feed') AS feed_users,
           count(DISTINCT user_id) FILTER (section = 'messenger') AS senders, {VIEWS} AS views, {LIKES} AS likes,
           count(receiver_id) AS messages
    FROM (SELECT *, unnest([true, false]) AS in_time FROM {EVENTS})
    WHERE NOT in_time OR loaded_at < event_date + INTERVAL 35 HOUR GROUP BY 1, 2
)
SELECT report_date, metric, coalesce(max(value) FILTER (in_time), 0) AS seen_value, coalesce(max(value), 0) final_value
FROM (
    SELECT DATE '2024-03-01' + CAST(range AS INTEGER) AS report_date,
           unnest(['feed_users', 'senders', 'views', 'likes', 'messages']) AS metric FROM range(31)
) LEFT JOIN (UNPIVOT days ON * EXCLUDE (report_date, in_time) INTO NAME metric VALUE value) USING (report_date, metric)
GROUP BY 1, 2
"""


def auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def normalized_log_loss(labels: pd.Series, probabilities: pd.Series) -> float:
    def log_loss(predicted):
        return -np.mean(np.log(np.where(labels, predicted, 1 - predicted)))

    assert probabilities.between(0, 1, inclusive="neither").all()
    return log_loss(probabilities) / log_loss(labels.mean())


def copy_sample_excluding(
    output_dir, condition: str, filtered_tables=("feed_actions", "message_actions")
) -> str:
    """Copy the sf0.01 sample tables, excluding events that match the condition, and return the output path."""
    for table in TABLES:
        where_clause = (
            f"WHERE ({condition}) IS NOT TRUE" if table in filtered_tables else ""
        )
        run_sql(
            f"COPY (FROM {table} {where_clause}) TO '{output_dir}/{table}.parquet'",
            sample_data("sf0.01"),
        )
    return str(output_dir)


@pytest.mark.parametrize(
    ("job", "prediction", "rows"),
    [
        pytest.param(
            predictions.new_user_return_model, "probability", RETURNS, id="return"
        ),
        pytest.param(predictions.churn_risk_model, "risk", RECENT_USERS, id="churn"),
        pytest.param(
            predictions.like_probability_model, "probability", VIEWED_POSTS, id="like"
        ),
        pytest.param(
            predictions.hourly_users_forecast,
            "forecast_users",
            FORECAST_HOURS,
            id="forecast",
        ),
        pytest.param(
            predictions.user_behaviour_segments, "segment", USER_COUNTS, id="segments"
        ),
        pytest.param(
            predictions.late_data_nowcast, "estimate", SEEN_AND_FINAL, id="nowcast"
        ),
    ],
)
def test_each_edge_case_row_gets_one_prediction(
    spark, awkward_data, job, prediction, rows
):
    scored_df = job(spark, awkward_data)
    assert assert_matches_sql(scored_df.drop(prediction), rows, awkward_data) > 0
    assert all(
        0 <= value < np.inf for (value,) in collect_sorted_rows(scored_df, prediction)
    )


def test_return_model_on_held_out_cohorts(spark):
    logs = sample_data("sf0.1")
    scored_df = predictions.new_user_return_model(spark, logs)
    assert_matches_sql(scored_df.drop("probability"), RETURNS, logs)
    users = scored_df.toPandas().merge(
        run_sql(NEW_USERS, logs).df()[["user_id", "first_day_rows"]]
    )
    assert auc(users.returned, users.probability) >= auc(
        users.returned, users.first_day_rows
    )
    assert normalized_log_loss(users.returned, users.probability) < 1


def test_return_model_ignores_events_after_a_users_first_day(spark, tmp_path):
    def score_first_cohort(logs):
        scored_df = predictions.new_user_return_model(spark, logs).where(
            "cohort_date = '2024-03-18'"
        )
        return collect_sorted_rows(scored_df, "user_id", "probability")

    assert (
        score_first_cohort(
            copy_sample_excluding(tmp_path, "event_time >= '2024-03-19'")
        )
        == score_first_cohort(sample_data("sf0.01"))
        != []
    )


def test_churn_model_on_held_out_week(spark):
    logs = sample_data("sf0.01")
    scored_df = predictions.churn_risk_model(spark, logs)
    assert_matches_sql(scored_df.drop("risk"), RECENT_USERS, logs)
    users = scored_df.toPandas()
    assert auc(users.churned, users.risk) >= auc(users.churned, users.days_silent)
    assert normalized_log_loss(users.churned, users.risk) <= 0.9


def test_like_model_on_held_out_week(spark):
    logs = sample_data("sf0.01")
    scored_df = predictions.like_probability_model(spark, logs)
    assert_matches_sql(scored_df.drop("probability"), VIEWED_POSTS, logs)
    views = scored_df.toPandas()
    assert normalized_log_loss(views.liked, views.probability) <= 0.97


def test_like_model_ignores_likes_in_scoring_week(spark, tmp_path):
    logs = sample_data("sf0.01")
    filtered_logs = copy_sample_excluding(
        tmp_path, "action = 'like' AND event_time >= '2024-03-25'", ["feed_actions"]
    )
    scores = [
        collect_sorted_rows(
            predictions.like_probability_model(spark, data_dir).drop("liked")
        )
        for data_dir in (logs, filtered_logs)
    ]
    assert scores[0] == scores[1]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, scale):
    logs = sample_data(scale)
    forecast_df = predictions.hourly_users_forecast(spark, logs)
    assert_matches_sql(forecast_df.drop("forecast_users"), FORECAST_HOURS, logs)
    for _, hours in forecast_df.toPandas().groupby("section"):
        errors = (
            hours[["forecast_users", "week_ago_users"]]
            .sub(hours.actual_users, axis=0)
            .abs()
            .mean()
        )
        assert (
            hours.forecast_users >= 0
        ).all() and errors.forecast_users < errors.week_ago_users


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (predictions.churn_risk_model, "churned"),
        (predictions.hourly_users_forecast, "actual_users"),
    ],
)
def test_held_out_week_does_not_leak_into_predictions(spark, tmp_path, job, outcome):
    training_logs = copy_sample_excluding(tmp_path, "event_time >= '2024-03-25'")
    assert collect_sorted_rows(
        job(spark, training_logs).drop(outcome)
    ) == collect_sorted_rows(job(spark, sample_data("sf0.01")).drop(outcome))


def test_forecast_recovers_weekly_seasonality_despite_outage_and_spike(spark, tmp_path):
    def get_baseline_users(time):
        return {9: 10, 18: 30}.get(time.hour, 0) * (2 if time.weekday() >= 5 else 1)

    hours = [at("02-19 00:00") + timedelta(hours=hour) for hour in range(35 * 24)]
    anomaly_factors = {date(2024, 3, 12): 4, date(2024, 3, 19): 0}
    feed = [
        action(user, "view", time)
        for time in hours
        for user in range(
            get_baseline_users(time) * anomaly_factors.get(time.date(), 1)
        )
    ]
    forecast_df = predictions.hourly_users_forecast(
        spark, write_tables(tmp_path, feed_actions=feed)
    )
    for section, time, users in collect_sorted_rows(
        forecast_df, "section", "event_hour", "forecast_users"
    ):
        assert users == pytest.approx(
            get_baseline_users(time) if section == "feed" else 0
        )


def test_saved_model_recovers_true_probabilities(spark, tmp_path):
    examples_df = (
        spark.range(20_000)
        .selectExpr(
            "id", "id % 5 / 2 AS amount", "if(id % 3 = 0, 'it\\'s', 'other') AS kind"
        )
        .selectExpr("*", "1 / (1 + exp(1 - amount + int(kind = 'other'))) AS planted")
        .selectExpr("*", "pmod(xxhash64(id), 1000) < planted * 1000 AS outcome")
    )
    LogisticModel("outcome", ("amount",), ("kind",)).train(
        examples_df.where("id >= 15"), str(tmp_path)
    )
    for row in with_probability(examples_df.where("id < 15"), str(tmp_path)).collect():
        assert row.probability == pytest.approx(row.planted, abs=0.03)


def test_model_learns_effect_of_rarest_of_500_categories(spark, tmp_path):
    common_df = spark.range(49_900).selectExpr(
        "string(id % 499) AS kind", "id DIV 499 % 5 = 0 AS outcome"
    )
    rare_df = spark.range(60).selectExpr("'rare' AS kind", "id % 10 > 0 AS outcome")
    LogisticModel("outcome", (), ("kind",)).train(
        common_df.union(rare_df), str(tmp_path)
    )
    scores = dict(
        collect_sorted_rows(
            with_probability(
                common_df.union(rare_df).select("kind").distinct(), str(tmp_path)
            )
        )
    )
    assert scores.pop("rare") > 0.7
    assert list(scores.values()) == pytest.approx([0.2] * 499, abs=0.01)


def test_forecast_has_unbounded_lookback(spark, tmp_path):
    feed = [
        action(user, "view", at("01-01 09:00") + timedelta(days=day))
        for day in range(14)
        for user in range(8)
    ]
    forecast_df = predictions.hourly_users_forecast(
        spark, write_tables(tmp_path, feed_actions=feed)
    )
    mornings_df = forecast_df.where("section = 'feed' AND hour(event_hour) = 9")
    assert [row.forecast_users for row in mornings_df.collect()] == pytest.approx(
        [8] * 7
    )


def test_campaign_baseline_has_unbounded_lookback(spark, tmp_path):
    days = [at("01-01 12:00") + timedelta(days=day) for day in range(20)] * 3 + [
        at("03-12 12:00")
    ] * 10
    logs = write_tables(
        tmp_path, app_users=[account(user, day) for user, day in enumerate(days)]
    )
    effects_df = predictions.campaign_effect_estimate(spark, logs).where(
        "dimension = 'app'"
    )
    assert collect_sorted_rows(effects_df, "outcome", "extra_users") == [
        ("signed_up", pytest.approx(4))
    ]


@pytest.mark.parametrize(
    "job", [predictions.churn_risk_model, predictions.like_probability_model]
)
def test_training_window_is_configurable(spark, job):
    one_week_rows, four_week_rows = (
        collect_sorted_rows(job(spark, sample_data("sf0.001"), training_weeks=weeks))
        for weeks in (1, 4)
    )
    assert [row[:-1] for row in one_week_rows] == [
        row[:-1] for row in four_week_rows
    ] and one_week_rows != four_week_rows


def test_nowcast_has_lower_error_than_observed_value(spark):
    logs = sample_data("sf0.1")
    nowcast_df = predictions.late_data_nowcast(spark, logs)
    assert assert_matches_sql(nowcast_df.drop("estimate"), SEEN_AND_FINAL, logs) == 155
    days = nowcast_df.where("final_value >= 500").toPandas()
    errors = (
        (days[["estimate", "seen_value"]].div(days.final_value, axis=0) - 1)
        .abs()
        .median()
    )
    assert (
        days.estimate >= days.seen_value
    ).all() and errors.estimate <= 0.5 * errors.seen_value


def test_nowcast_ignores_rows_loaded_after_report_cutoff(spark, tmp_path):
    def collect_estimates(logs):
        return collect_sorted_rows(
            predictions.late_data_nowcast(
                spark, logs, last_date=date(2024, 3, 20)
            ).drop("final_value")
        )

    assert collect_estimates(
        copy_sample_excluding(tmp_path, "loaded_at >= '2024-03-21 11:00'")
    ) == collect_estimates(sample_data("sf0.01"))


def test_segmentation_recovers_synthetic_clusters(spark, tmp_path):
    profiles = {
        1: (1, 0, 0),
        2: (200, 0, 0),
        3: (1, 0, 100),
        4: (200, 100, 0),
        5: (200, 100, 100),
    }
    expected = {
        segment * 100 + i: segment
        for segment in profiles
        for i in range(35 - 5 * segment)
    }
    feed, messages = [], []
    for user, segment in expected.items():
        views, likes, sent = (
            count + count * (user % 7) // 10 for count in profiles[segment]
        )
        feed += [
            action(user, name, "03-01 10:00")
            for name in ["view"] * views + ["like"] * likes
        ]
        messages += [message(user, 0, "03-01 10:00")] * sent
    logs = write_tables(tmp_path, feed_actions=feed, message_actions=messages)
    assert (
        dict(
            collect_sorted_rows(
                predictions.user_behaviour_segments(spark, logs), "user_id", "segment"
            )
        )
        == expected
    )


def test_model_trained_on_single_class_returns_valid_probabilities(spark, tmp_path):
    examples_df = spark.range(50).selectExpr("id", "'a' AS kind", "true AS outcome")
    LogisticModel("outcome", ("id",), ("kind",)).train(examples_df, str(tmp_path))
    unseen_df = spark.range(-1, 2).selectExpr("id * 1e9 AS id", "'b' AS kind")
    assert all(
        0 < row.probability < 1
        for row in with_probability(unseen_df, str(tmp_path)).collect()
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_are_compact_stable_and_numbered_by_size(spark, tmp_path, scale):
    logs = sample_data(scale)
    segmented_df = predictions.user_behaviour_segments(spark, logs, str(tmp_path))
    assert_matches_sql(segmented_df.drop("segment"), USER_COUNTS, logs)

    users = segmented_df.toPandas()
    features = np.log1p(users[["views", "likes", "messages", "active_days"]])
    sizes = users.groupby("segment").size()
    sq_distances = (
        (
            features.to_numpy()[:, None]
            - features.groupby(users.segment).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(users)), users.segment - 1]
    assert list(sizes.index) == [1, 2, 3, 4, 5] and sizes.is_monotonic_decreasing
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.97
    assert (
        assigned_sq_distances.sum()
        <= 0.35 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    centroids_df = spark.read.parquet(f"{tmp_path}/user_behaviour_segments/model")
    assert collect_sorted_rows(centroids_df, "segment", "users") == list(sizes.items())


def test_campaign_uplift_accounts_for_rising_trend(spark, tmp_path):
    signups = []
    for day_offset in range(30):
        day = at("02-13 12:00") + timedelta(days=day_offset)
        signups += [
            (day, channel, True)
            for channel in ("organic", "ads")
            for _ in range(5 + day_offset)
        ]
        signups += [
            (day, " Ads", i % 4 == 0) for i in range(100 if day_offset >= 28 else 0)
        ]
    accounts = [
        account(user, day, channel=channel)
        for user, (day, channel, _) in enumerate(signups)
    ]
    first_visits = [
        action(user, "view", day) for user, (day, _, _) in enumerate(signups)
    ]
    return_visits = [
        message(user, 0, day + timedelta(days=8))
        for user, (day, _, is_retained) in enumerate(signups)
        if is_retained
    ]
    logs = write_tables(
        tmp_path,
        app_users=accounts,
        feed_actions=first_visits,
        message_actions=return_visits,
    )

    effects_df = predictions.campaign_effect_estimate(spark, logs).where(
        "dimension IN ('app', 'channel')"
    )

    expected_uplift = {"signed_up": 200, "active_week_1": 200, "active_week_2": 50}
    assert {
        (row.segment, row.outcome): row.extra_users for row in effects_df.collect()
    } == pytest.approx(
        {
            (segment, outcome): uplift * (segment != "organic")
            for segment in ("all", "ads", "organic")
            for outcome, uplift in expected_uplift.items()
        },
        abs=1e-6,
    )


def test_ads_is_only_known_channel_with_significant_uplift(spark):
    effects_df = predictions.campaign_effect_estimate(spark, sample_data("sf0.1"))
    significant_df = effects_df.where(
        "dimension = 'channel' AND outcome = 'signed_up' AND extra_low > 0"
    )
    # Some campaign accounts have a missing channel, so "unknown" also shows an uplift.
    assert collect_sorted_rows(significant_df, "segment") == [("ads",), ("unknown",)]


@pytest.fixture(scope="module")
def people_and_machines(tmp_path_factory):
    """Write logs for 50 humans with two-way chats and four bots (negative IDs) with distinct automation signals."""
    rng, start = Random(4), at("03-01 00:00")

    def sample_event_time():
        return start + timedelta(days=rng.randrange(10), hours=rng.uniform(15, 22))

    feed = [
        action(user, "view", sample_event_time())
        for user in range(50)
        for _ in range(1 + 10 * user)
    ]
    feed += [
        action(-1, "view", start + timedelta(hours=hour + rng.random()))
        for hour in range(240)
    ]
    feed += [
        action(-2, "view", start + timedelta(days=day, hours=3, minutes=15))
        for day in range(30)
    ]
    feed += [
        action(-3, "like", start + timedelta(seconds=second)) for second in range(3000)
    ]
    messages = [message(-4, receiver, "03-05 10:07") for receiver in range(50)]
    messages += [
        message(*edge, "03-05 18:20")
        for friend in range(1, 40)
        for edge in ((0, friend), (friend, 0))
    ]
    return write_tables(
        tmp_path_factory.mktemp("machines"), feed_actions=feed, message_actions=messages
    )


def test_flags_every_bot_type_without_false_positives(spark, people_and_machines):
    scores_df = predictions.automated_account_scores(spark, people_and_machines)
    assert collect_sorted_rows(scores_df.where("is_automated"), "user_id") == [
        (-4,),
        (-3,),
        (-2,),
        (-1,),
    ]
    assert scores_df.where("score BETWEEN 0 AND 1").count() == 54


def test_kpis_are_reported_separately_for_humans_and_bots(spark, people_and_machines):
    day = date(2024, 3, 5)
    kpis_df = predictions.daily_kpis_by_automation(spark, people_and_machines).where(
        f"event_date = '{day}'"
    )
    expected_sql = f"""
    FROM (SELECT user_id < 0 AS is_automated, {FEED_KPIS} FROM {FEED} WHERE event_date = '{day}' GROUP BY 1)
    JOIN (SELECT user_id < 0 AS is_automated, {MESSENGER_KPIS} FROM {MESSAGES} WHERE event_date = '{day}' GROUP BY 1)
    USING (is_automated)
    """
    assert (
        assert_matches_sql(
            kpis_df.drop("event_date"), expected_sql, people_and_machines
        )
        == 2
    )
