"""Tests for source schema validation and TSV reading and writing."""

from datetime import date
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from daybrief.plans import report
from daybrief.sources.schemas import FEED_ACTIONS, SchemaError
from daybrief.sources.tables import Tables, table_path
from daybrief.sources.tsv import publish_tsv, read_tsv
from daybrief.storage.files import first_data_file
from daybrief.storage.workspace import create_small_dataframe
from tests.support import (
    action,
    add_file,
    at,
    list_data_files,
    message,
    collect_sorted_rows,
    write_tables,
)

HEADER = "user_id\tpost_id\taction\tevent_time\tloaded_at"
TIME = "2024-03-01 10:00:00"


@pytest.mark.parametrize("read", [Tables.read, Tables.stream])
def test_schema_error_lists_missing_columns_and_type_mismatches(
    spark, awkward_data, tmp_path, read
):
    feed_df = (
        Tables(spark, awkward_data)
        .feed.drop("action")
        .withColumn("user_id", F.col("user_id").cast("string"))
    )
    feed_df.write.parquet(f"{tmp_path}/feed_actions.parquet")
    with pytest.raises(
        SchemaError, match="user_id is string, not bigint; action is missing"
    ):
        read(Tables(spark, str(tmp_path)), "feed_actions")


@pytest.mark.parametrize("job", [report.daily_report, report.hourly_summary])
@pytest.mark.parametrize(
    ("log", "column", "mistyped"),
    [
        ("feed_actions", "action", False),
        ("feed_actions", "event_time", False),
        ("message_actions", "user_id", False),
        ("message_actions", "receiver_id", True),
    ],
)
def test_schema_mismatch_in_second_file_fails_before_publishing(
    spark, tmp_path, job, log, column, mistyped
):
    rows = {
        "feed_actions": [action(1, "view", "03-31 10:00")],
        "message_actions": [message(1, 2, "03-31 10:00")],
    }
    input_dir = write_tables(tmp_path / "logs", **rows)
    add_file(input_dir, log, rows[log])
    sampled_path = first_data_file(spark, table_path(input_dir, log)).path
    (second_file,) = (
        file
        for file in list_data_files(table_path(input_dir, log))
        if not sampled_path.endswith(file.name)
    )
    arrow_table = pq.read_table(second_file).drop_columns(column)
    pq.write_table(
        arrow_table.append_column(column, [["2"]]) if mistyped else arrow_table,
        second_file,
    )

    with pytest.raises(
        Exception,
        match=(
            f"(?s){second_file.name}.*{column}" if mistyped else f"{column} is missing"
        ),
    ):
        job(spark, input_dir, str(tmp_path / "output"))
    assert list_data_files(tmp_path / "output") == set()


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Tables(spark, str(tmp_path)).read("feed_actions")


@settings(max_examples=5, deadline=None, database=None)
@given(
    texts=st.lists(
        st.none() | st.text("\\Nnt0r\t\n\r\0\"' #,é\u2028\x85😀", max_size=8),
        min_size=50,
        max_size=100,
    )
)
@example(
    texts=[
        None,
        "",
        " ",
        "null",
        "\\N",
        "\\\\N",
        '""',
        '"a',
        "\r\n",
        "\\\\t",
        "\ufeff",
        "x" * 2_000_000,
    ]
)
def test_tsv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    df = create_small_dataframe(
        spark, list(enumerate(texts)), "id bigint, text string"
    ).select("text", "id", F.reverse("text"))
    df = df.toDF("first", "id", "last")
    assert collect_sorted_rows(
        publish_tsv(df, str(tmp_path_factory.mktemp("text")))
    ) == collect_sorted_rows(df)


def test_tsv_round_trip_preserves_blank_rows(spark, tmp_path):
    df = create_small_dataframe(
        spark, [("", ""), (" ", ""), (None, ""), ("a", "b")], "a string, b string"
    )
    assert collect_sorted_rows(publish_tsv(df, str(tmp_path))) == collect_sorted_rows(
        df
    )
    assert collect_sorted_rows(
        publish_tsv(df.select("a"), str(tmp_path))
    ) == collect_sorted_rows(df, "a")


# These files are deliberately malformed.
@pytest.mark.parametrize(
    "content",
    [
        f"post_id\tuser_id\taction\tevent_time\tloaded_at\n1\t2\tview\t{TIME}\t{TIME}\n",
        f"1\t2\tview\t{TIME}\t{TIME}\n",
        f"{HEADER}\n1\t2\tview\t{TIME}\n",
        f"{HEADER}\n1\t2\tview\t{TIME}\t{TIME}\textra\n",
        f"{HEADER}\n1\tx\tview\t{TIME}\t{TIME}\n",
        f"{HEADER}\n1\t\tview\t{TIME}\t{TIME}\n",
        f"{HEADER}\n1\t2\tview\t2024-02-30 10:00:00\t{TIME}\n",
    ],
)
def test_malformed_tsv_header_or_row_fails_regardless_of_selected_columns(
    spark, tmp_path, content
):
    Path(tmp_path, "good.tsv").write_text(f"{HEADER}\n1\t2\tview\t{TIME}\t{TIME}\n")
    assert read_tsv(spark, str(tmp_path), FEED_ACTIONS).count() == 1
    Path(tmp_path, "bad.tsv").write_text(content)
    with pytest.raises(Exception, match="(?i)malformed|header"):
        read_tsv(spark, str(tmp_path), FEED_ACTIONS).select("action").collect()
