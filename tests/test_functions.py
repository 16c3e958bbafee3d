"""Tests for ratios, rounding, formatting and date arithmetic, checked against exact fractions and Python dates."""

from datetime import date, datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybrief import dates
from daybrief.functions import ratios, text, time
from daybrief.storage.workspace import create_small_dataframe
from tests.support import collect_sorted_rows


def evaluate(spark, column, pairs):
    return [
        row[0]
        for row in create_small_dataframe(spark, pairs, "a bigint, b bigint")
        .select(column)
        .collect()
    ]


def evaluate_scalar(spark, column):
    return spark.range(1).select(column).first()[0]


def test_ratios_are_truncated_not_rounded(spark):
    pairs = [(2, 3), (29, 100), (7, 2), (0, 5), (1, 0)]
    assert evaluate(spark, ratios.truncated_ratio("a", "b"), pairs) == [
        0.66,
        0.29,
        3.5,
        0.0,
        None,
    ]


def test_shares_round_half_to_even(spark):
    pairs = [(1, 16), (3, 16), (2, 3), (1, 0), (None, 2)]
    assert evaluate(spark, ratios.rounded_share("a", "b"), pairs) == [
        0.062,
        0.188,
        0.667,
        None,
        None,
    ]


def test_divide_half_even_matches_exact_fraction_rounding(spark):
    pairs = [
        (dividend, divisor) for dividend in range(-60, 61) for divisor in range(1, 25)
    ]
    expected = [round(Fraction(*pair)) for pair in pairs]
    assert (
        evaluate(spark, ratios.divide_half_even(F.col("a"), F.col("b")), pairs)
        == expected
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 10**17), st.integers(10**7, 10**17)),
        min_size=20,
        max_size=50,
    )
)
def test_percent_change_is_exact_for_large_counts(spark, pairs):
    expected = [
        round(Fraction(10_000 * (value - baseline), baseline)) / 100
        for value, baseline in pairs
    ]
    assert (
        evaluate(spark, ratios.percent_change(F.col("a"), F.col("b")), pairs)
        == expected
    )


def test_small_decrease_formats_as_unsigned_zero(spark):
    formatted = text.format_fixed_point(
        ratios.percent_change(F.col("a"), F.col("b")), 2
    )
    assert evaluate(spark, formatted, [(999_999, 1_000_000), (1, 3), (12_346, 1)]) == [
        "0.00",
        "-66.67",
        "1234500.00",
    ]


def test_direction_is_more_only_for_positive_change(spark):
    changes = [(1, 0), (0, 0), (-1, 0), (None, 0)]
    assert evaluate(spark, text.direction(F.col("a")), changes) == [
        "more",
        "less",
        "less",
        None,
    ]


def test_null_share_formats_as_empty_string(spark):
    label = text.format_percent(ratios.rounded_share("a", "b"))
    assert evaluate(spark, label, [(1, 16), (1, 1), (1, 9999), (None, 1)]) == [
        "6.2%",
        "100.0%",
        "0.0%",
        "",
    ]


def test_timestamps_in_session_timezone_dst_gap_are_unchanged(spark):
    before_gap = time.timestamp_literal(datetime(2024, 3, 10, 1))
    in_gap = time.timestamp_literal(datetime(2024, 3, 10, 2, 30, 5, 1))
    assert collect_sorted_rows(
        spark.range(1).select(in_gap.alias("event_time")).select(time.event_hour())
    ) == [(datetime(2024, 3, 10, 2),)]
    assert evaluate_scalar(spark, time.time_of_day(in_gap)) == "02:30:05"
    assert (
        str(evaluate_scalar(spark, time.seconds_between(before_gap, in_gap)))
        == "5405.000001"
    )


def test_subtract_month_clamps_to_month_end_in_python_and_spark(spark):
    assert dates.subtract_month(date(2024, 3, 31)) == date(2024, 2, 29)
    assert dates.subtract_month(date(2023, 3, 31)) == date(2023, 2, 28)
    date_spine_df = time.build_date_spine(spark, date(2023, 1, 1), date(2024, 12, 31))
    pairs = collect_sorted_rows(
        date_spine_df.withColumn("earlier", time.subtract_month_col("event_date"))
    )
    assert len(pairs) == 731
    assert all(
        dates.subtract_month(day) == month_earlier for day, month_earlier in pairs
    )


def test_report_date_is_day_before_run():
    assert dates.get_report_date(datetime(2024, 3, 1, 11)) == date(2024, 2, 29)
    assert dates.get_due_time(date(2024, 2, 29)) == datetime(2024, 3, 1, 11)


def test_rejects_empty_date_ranges():
    with pytest.raises(ValueError, match="lies before"):
        dates.dates_between(date(2024, 3, 2), date(2024, 3, 1))
    with pytest.raises(ValueError, match="at least one day"):
        dates.window_start(date(2024, 3, 2), 0)
