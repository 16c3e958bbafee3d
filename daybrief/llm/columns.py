"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_URL_PATTERN = "://([^/?#]*)([^?#]*)"


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_hash() -> Column:
    """Hash the sanitized text. Combined with ``doc_id``, it distinguishes rows even if IDs are null or duplicated."""
    return F.xxhash64(sanitize_text())


def select_hashed_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and the sanitized ``text``."""
    return documents.select(
        "doc_id", text_hash().alias("text_hash"), sanitize_text().alias("text")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII strings use ``lower``, which is equivalent and much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def url_host() -> Column:
    """Extract the lowercased host from ``url``, or an empty string if there is none.

    The host is everything between the first ``://`` and the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(F.regexp_extract(sanitize_text("url"), _URL_PATTERN, 1))


def url_path() -> Column:
    """Extract the path from ``url``: everything after the host up to a ``?`` or ``#``."""
    return F.regexp_extract(sanitize_text("url"), _URL_PATTERN, 2)
