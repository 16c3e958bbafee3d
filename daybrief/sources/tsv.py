"""Lossless reading and writing of TSV files with a header.

Every record is one line, so files of any size are splittable. There is no quoting: ``\\N`` is null, and a backslash
escapes itself, tabs, line breaks and NUL, as most databases expect of this format.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

NULL = "\\N"
BACKSLASH = "\\"

# Characters that must be escaped within a field, mapped to their escape sequences.
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r", "\0": "\\0"}

# Readers skip blank lines, so all-blank records are prefixed with this escape, which decodes to an empty string.
EMPTY_ESCAPE = "\\&"

_CSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "encoding": "UTF-8",
    "quote": "",
    "comment": "\0",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_tsv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as TSV, writing one file per partition, each with a header."""
    encoded_df = df.select(*(_encode(field).alias(field.name) for field in df.schema))
    if all(isinstance(field.dataType, StringType) for field in df.schema):
        first_col = df.columns[0]
        is_blank = F.concat(*df.columns).rlike(r"\A[\x00- ]*\z")
        encoded_df = encoded_df.withColumn(
            first_col, F.concat(F.when(is_blank, EMPTY_ESCAPE).otherwise(""), first_col)
        )
    encoded_df.write.mode("overwrite").options(**_CSV_OPTIONS, emptyValue="").csv(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read TSV files with an explicit schema. An invalid header, field count or value fails the query."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    reader = spark.read.schema(string_schema).options(
        **_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False
    )
    raw_df = reader.option("columnPruning", False).csv(path).fillna("")
    is_malformed = reduce(
        or_, ((F.col(field.name) != NULL) & _decode(field).isNull() for field in schema)
    )
    error = F.raise_error(
        F.concat(F.lit(f"malformed line in {path}: "), F.concat_ws("\t", *schema.names))
    )
    validated_df = raw_df.filter(F.when(is_malformed, error).otherwise(True))
    return validated_df.select(*(_decode(field).alias(field.name) for field in schema))


def publish_tsv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as TSV and read it back with the same schema."""
    write_tsv(df, path)
    return read_tsv(df.sparkSession, path, df.schema)


def _encode(field: StructField) -> Column:
    text = F.col(field.name).cast("string")
    if isinstance(field.dataType, StringType):
        for character, escape in {BACKSLASH: BACKSLASH * 2, **ESCAPES}.items():
            text = F.replace(text, F.lit(character), F.lit(escape))
    return F.coalesce(text, F.lit(NULL))


def _decode(field: StructField) -> Column:
    text = F.nullif(F.col(field.name), F.lit(NULL))
    if not isinstance(field.dataType, StringType):
        return text.try_cast(field.dataType)
    # Split on escaped backslashes first so the second backslash cannot start another escape sequence.
    pieces = F.transform(F.split(text, r"\\\\"), _unescape)
    return F.when(text.contains(BACKSLASH), F.array_join(pieces, BACKSLASH)).otherwise(
        text
    )


def _unescape(piece: Column) -> Column:
    for character, escape in {**ESCAPES, "": EMPTY_ESCAPE}.items():
        piece = F.replace(piece, F.lit(escape), F.lit(character))
    return piece
