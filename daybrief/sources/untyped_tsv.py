"""Read third-party TSV files, taking column names from their headers and inferring types from their values.

Spark's built-in schema inference matches columns by position and reads only one header, so lines are parsed here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybrief.operators.skew import lookup_join
from daybrief.sources.schemas import SchemaError
from daybrief.sources.tsv import NULL
from daybrief.storage.workspace import materialize

# Candidate types in inference order, each with the regex its values must match. The fallback type is string.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d+)?",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?)?",
}
_CANDIDATE_TYPES = (*_TYPE_PATTERNS, "string")

# Allowed type widenings as (narrower, wider) pairs. Any other mix of types falls back to string.
_WIDENINGS = {("bigint", "double"), ("date", "timestamp_ntz")}


def read_untyped_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per data line, casting each column to the first type that matches its values across all files.

    Column order may vary between files; the result follows the first file by name. ``\\N``, empty and missing
    fields are null, and empty lines are skipped. All-null columns are typed as string. Mismatched column names, and
    lines with more fields than their header, raise a ``SchemaError`` eagerly rather than at query time.
    """
    metadata_exprs = (
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
    )
    lines_df = (
        spark.read.text(path)
        .selectExpr(*metadata_exprs, "value")
        .filter(F.col("value") != "")
    )
    # A file's blocks are scanned in order, so the first row is always the header of one of the files.
    if (first_row := lines_df.first()) is None:
        raise SchemaError(f"{path}: no file has a header")
    summary_df = materialize(_summarize_lines(lines_df, first_row.value.split("\t")))
    column_names = _resolve_column_names(
        summary_df.filter("has_header"), path, first_row.file
    )
    positions = F.array(
        *(
            F.array_position(F.split("header", "\t"), name).cast("int") - 1
            for name in column_names
        )
    )
    summary_df = summary_df.withColumn("positions", positions)
    headers_df = summary_df.filter("has_header")
    stats_df = summary_df.filter("data_lines > 0")
    column_types = _infer_column_types(stats_df, len(column_names), path)

    joined_df = lookup_join(
        lines_df.drop("block"), headers_df.select("file", "header", "positions"), "file"
    )
    # Filtering out headers also drops data lines identical to them, so restore those lines from their counts.
    repeats_df = stats_df.filter("value = header").withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "data_lines"))
    )
    data_df = (
        joined_df.filter("value != header")
        .select("value", "positions")
        .union(repeats_df.select("value", "positions"))
    )
    typed_columns = (
        _field(F.col("positions")[index]).cast(dtype)
        for index, dtype in enumerate(column_types)
    )
    return (
        data_df.withColumn("fields", F.split("value", "\t"))
        .select(*typed_columns)
        .toDF(*column_names)
    )


def _summarize_lines(lines_df: DataFrame, column_names: list[str]) -> DataFrame:
    """Compute each file's ``header`` and each block's max field count and per-column type rank range in one pass.

    A line is a header candidate only if it contains exactly ``column_names``, in any order. Candidates are grouped
    separately by ``value``, so a header never counts as data. ``header`` is null if a file starts with any other line.
    """
    fields = F.col("fields")
    is_header_candidate = fields[0].isin(column_names) & (
        F.sort_array(fields) == F.sort_array(F.lit(column_names))
    )
    split_df = lines_df.withColumns(
        {"fields": F.split("value", "\t"), "place": F.monotonically_increasing_id()}
    )
    # Inside aggregates, each column's type checks compile separately. A single projection is too large for the JIT.
    type_ranks = [_type_rank(_field(index)) for index in range(len(column_names))]
    summary_df = split_df.groupBy(
        "file", "block", F.when(is_header_candidate, F.col("value")).alias("value")
    ).agg(
        F.count("*").alias("lines"),
        F.min("place").alias("place"),
        F.max(F.size(fields)).alias("width"),
        F.array(*map(F.min, type_ranks)).alias("lowest"),
        F.array(*map(F.max, type_ranks)).alias("highest"),
    )
    file_window = Window.partitionBy("file").orderBy("block", "place")
    summary_df = summary_df.withColumns(
        {
            "header": F.first("value").over(file_window),
            "has_header": F.row_number().over(file_window) == 1,
        }
    )
    return summary_df.withColumn(
        "data_lines", F.col("lines") - F.col("has_header").cast("int")
    )


def _resolve_column_names(
    headers_df: DataFrame, path: str, reference_file: str
) -> list[str]:
    mismatched_file_col = F.when(F.col("header").isNull(), F.col("file"))
    header, mismatched_file = headers_df.agg(
        F.min_by("header", "file"), F.min(mismatched_file_col)
    ).first()
    if mismatched_file:
        raise SchemaError(
            f"{path}: the headers of {reference_file} and {mismatched_file} do not name the same columns"
        )
    column_names = header.split("\t")
    if len(set(column_names)) < len(column_names):
        raise SchemaError(f"{path}: a column is named twice in {column_names}")
    return column_names


def _infer_column_types(stats_df: DataFrame, num_columns: int, path: str) -> list[str]:
    """Infer each column's type from the summary statistics of the data lines."""
    positions = (F.col("positions")[index] for index in range(num_columns))
    range_exprs = (
        F.array(F.min(F.get("lowest", pos)), F.max(F.get("highest", pos)))
        for pos in positions
    )
    max_fields, *rank_ranges = stats_df.agg(F.max("width"), *range_exprs).first()
    if max_fields and max_fields > num_columns:
        raise SchemaError(
            f"{path}: a line has {max_fields} fields, but its header only {num_columns}"
        )
    return [
        (
            "string"
            if min_rank is None
            else _common_type(_CANDIDATE_TYPES[min_rank], _CANDIDATE_TYPES[max_rank])
        )
        for min_rank, max_rank in rank_ranges
    ]


def _common_type(min_type: str, max_type: str) -> str:
    return (
        max_type
        if min_type == max_type or (min_type, max_type) in _WIDENINGS
        else "string"
    )


def _field(position: Column | int) -> Column:
    field = F.get("fields", position)
    return F.when(~field.isin(NULL, ""), field)


def _type_rank(value: Column) -> Column:
    """Return the index of the first matching type in ``_CANDIDATE_TYPES``, or null for a null value."""
    rank = F.when(value.isNull(), None)
    for index, dtype in enumerate(_TYPE_PATTERNS):
        rank = rank.when(_matches_type(value, dtype), index)
    return rank.otherwise(_CANDIDATE_TYPES.index("string"))


def _matches_type(value: Column, dtype: str) -> Column:
    """Check whether a value parses as ``dtype``. The regex runs first because failed casts are slow."""
    return (
        value.rlike(rf"\A(?:{_TYPE_PATTERNS[dtype]})\z")
        & value.try_cast(dtype).isNotNull()
    )
