"""Parse and validate raw TSV responses from an external event store, line by line.

Each response starts with its own header. Malformed input never fails a job: anything that cannot be parsed is
tagged with a rejection reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybrief.operators.activity import FEED, MESSENGER
from daybrief.operators.skew import lookup_join
from daybrief.sources.tsv import NULL
from daybrief.storage.workspace import materialize

# Source column names. The misspelled "reciever_id" matches the event store.
USER_COLUMN = "user_id"
TIME_COLUMN = "time"
ACTION_COLUMN = "action"
RECEIVER_COLUMN = "reciever_id"

LINE_END = r"\r?\n"
ID_PATTERN = r"\A[0-9]+\z"
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"

OK, GOOD = "ok", "good"
LINE_REJECT_REASONS = ("bad_shape", "bad_id", "bad_time")
EVENT_COLUMNS = (
    "export_id",
    "line_no",
    "section",
    "user_id",
    "action",
    "receiver_id",
    "event_time",
)


def parse_id(text: Column) -> Column:
    """Parse ASCII digits as a 64-bit integer, returning null for invalid input."""
    return F.when(text.rlike(ID_PATTERN), text.try_cast("bigint"))


def parse_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` with up to six fractional digits as ``timestamp_ntz``; return null if invalid."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_headers(exports_df: DataFrame) -> DataFrame:
    """Add each response's ``status`` (``ok``, ``empty`` or ``bad_header``) and the indices of its required columns."""
    section, body = F.col("section"), F.col("body")
    # Spark inlines this expression into every filter on the status, so it must decode only the first line.
    first_line = F.left(body, F.length(F.substring_index(body, "\n", 1)) + 1)
    column_names = F.split(F.regexp_replace(first_line, LINE_END, ""), "\t")
    detail_column = F.when(section == FEED, ACTION_COLUMN).when(
        section == MESSENGER, RECEIVER_COLUMN
    )

    def get_column_index(name: Column) -> Column:
        position = F.array_position("names", name)
        reverse_position = F.array_position(F.reverse("names"), name)
        is_unique = position + reverse_position == F.size("names") + 1
        return F.when(is_unique, position - 1).cast("int")

    indexed_df = exports_df.withColumn("names", column_names).withColumns(
        {
            "width": F.size("names"),
            "user_at": get_column_index(F.lit(USER_COLUMN)),
            "time_at": get_column_index(F.lit(TIME_COLUMN)),
            "detail_at": get_column_index(detail_column),
        }
    )
    has_valid_header = (
        F.col("user_at").isNotNull()
        & F.col("time_at").isNotNull()
        & F.col("detail_at").isNotNull()
    )
    status = (
        F.when(body.isNull() | (body == ""), "empty")
        .when(has_valid_header, OK)
        .otherwise("bad_header")
    )
    return indexed_df.withColumn("status", status).drop("names")


def split_lines(responses_df: DataFrame) -> DataFrame:
    """Explode ``ok`` responses from ``parse_headers`` into non-empty data lines and extract the required raw fields."""
    lines_df = (
        responses_df.filter(F.col("status") == OK)
        .select("*", F.posexplode(F.split("body", LINE_END)).alias("index", "line"))
        .filter((F.col("index") > 0) & (F.col("line") != ""))
        .withColumn("fields", F.split("line", "\t"))
    )

    def extract_field(field: str) -> Column:
        return F.nullif(F.get("fields", f"{field}_at"), F.lit(NULL)).alias(
            f"{field}_text"
        )

    return lines_df.select(
        "export_id",
        (F.col("index") + 1).alias("line_no"),
        "section",
        "line",
        (F.size("fields") == F.col("width")).alias("fits_header"),
        *map(extract_field, ("user", "time", "detail")),
    )


def validate_lines(responses_df: DataFrame) -> DataFrame:
    """Parse ``split_lines`` output into typed columns and add a ``verdict``: ``good`` or the first failed check."""
    section = F.col("section")
    detail_text = F.col("detail_text")
    receiver_text = F.when(section == MESSENGER, detail_text)
    parsed_df = split_lines(responses_df).withColumns(
        {
            "user_id": parse_id(F.col("user_text")),
            "action": F.when(section == FEED, detail_text),
            "receiver_id": parse_id(receiver_text),
            "event_time": parse_time(F.col("time_text")),
        }
    )

    def is_malformed(text: Column, parsed_column: str) -> Column:
        return text.isNotNull() & F.col(parsed_column).isNull()

    verdict = (
        F.when(~F.col("fits_header"), "bad_shape")
        .when(
            is_malformed(F.col("user_text"), "user_id")
            | is_malformed(receiver_text, "receiver_id"),
            "bad_id",
        )
        .when(is_malformed(F.col("time_text"), "event_time"), "bad_time")
        .otherwise(GOOD)
    )
    return parsed_df.select(*EVENT_COLUMNS, "line", verdict.alias("verdict"))


def select_valid_events(lines_df: DataFrame) -> DataFrame:
    """Select the valid, typed events from the output of ``validate_lines``."""
    return lines_df.filter(F.col("verdict") == GOOD).select(*EVENT_COLUMNS)


def select_rejected_records(responses_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return rejected lines and responses with their ``reason`` and raw text. Responses have a null ``line_no``."""
    rejected_lines_df = lines_df.filter(F.col("verdict") != GOOD).selectExpr(
        "export_id", "section", "line_no", "verdict AS reason", "line AS text"
    )
    rejected_responses_df = responses_df.filter(F.col("status") != OK).selectExpr(
        "export_id", "section", "status AS reason", "body AS text"
    )
    return rejected_lines_df.unionByName(
        rejected_responses_df, allowMissingColumns=True
    )


def audit_exports(exports_df: DataFrame) -> DataFrame:
    """Return each response's status, line counts by ``verdict``, and the earliest response it exactly duplicates."""
    responses_df = parse_headers(exports_df)
    verdict = F.col("verdict")
    line_counts_df = (
        validate_lines(responses_df)
        .groupBy("export_id")
        .agg(
            F.count_if(verdict == GOOD).alias("good_lines"),
            *(
                F.count_if(verdict == reason).alias(reason)
                for reason in LINE_REJECT_REASONS
            ),
        )
    )
    # Compare SHA-256 digests to avoid shuffling the response bodies.
    digest = F.when(
        F.col("status") == OK, F.sha2(F.concat_ws("\n", "section", "body"), 256)
    )
    digests_df = materialize(
        responses_df.select("export_id", "status", digest.alias("digest"))
    )
    originals_df = (
        digests_df.groupBy("digest")
        .agg(F.min("export_id").alias("original"), F.count("*").alias("fetches"))
        .filter(F.col("fetches") > 1)
    )
    copy_of = F.nullif(F.col("original"), F.col("export_id")).alias("copy_of")
    return (
        lookup_join(digests_df, originals_df, "digest", "left")
        .join(line_counts_df, "export_id", "left")
        .fillna(0, ["good_lines", *LINE_REJECT_REASONS])
        .select("export_id", "status", "good_lines", *LINE_REJECT_REASONS, copy_of)
    )
