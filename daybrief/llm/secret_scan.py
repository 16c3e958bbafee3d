"""Scans texts for credentials, using a trigram index to select the candidate texts for each rule's regex."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from daybrief.llm.batches import map_texts
from daybrief.llm.columns import sanitize_text
from daybrief.llm.trigrams import IndexSegment, build_trigram_query, build_trigram_mask

SEGMENT_BYTES = 2 << 20


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. A match is reported if its ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def compiled(self) -> re.Pattern:
        """Compile the pattern with ASCII-only character classes and case folding."""
        return re.compile(self.pattern, re.ASCII)

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Return the spans of the leftmost non-overlapping matches that satisfy ``min_length``."""
        matches = self.compiled().finditer(text)
        return (
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        )


# Values assigned to credential-like names, access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", "-----BEGIN (?:[A-Z0-9]+ )?PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bauthorization: *(?:bearer|basic) +[\w.~+/=-]{16,}"),
    SecretRule(
        "url_login",
        r"\b(?:https?|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s:/@]*:[^\s/@]+@",
    ),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
)


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = GENERIC_RULES + FORMAT_RULES
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``).

    Spans are sorted by start, then by rule order, and spans from different rules may overlap. Offsets are in code
    points, with an exclusive end. The index is partitioned by document: each segment is built and queried in the task
    that reads its texts, so there is no shuffle and posting lists are bounded by the segment size. A rule with no
    required trigram falls back to a full scan.

    Null and empty texts have no spans, and long texts are not truncated. Null and duplicate ids are preserved. Empty
    input returns no rows; other columns are ignored.
    """
    queries = [build_trigram_query(rule.compiled()) for rule in rules]
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )

    def scan_segment(texts: pa.Array) -> list:
        segment = IndexSegment(texts, build_trigram_mask(queries))
        strings = texts.to_pylist()
        spans_by_row = [[] for _ in strings]
        for rule, query in zip(rules, queries, strict=True):
            for row_index in segment.candidates(query):
                spans_by_row[row_index] += [
                    (rule.kind, *span) for span in rule.spans(strings[row_index])
                ]
        return [
            pa.array(
                [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row],
                spans_type,
            )
        ]

    sanitized = documents.select("doc_id", sanitize_text().alias("text"))
    return map_texts(
        sanitized,
        scan_segment,
        "spans array<struct<kind: string, start: long, end: long>>",
        SEGMENT_BYTES,
    )
