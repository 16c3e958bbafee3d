"""A trigram inverted index, and translation of regular expressions into Boolean index queries (Cox, 2012).

A trigram is three UTF-8 bytes with ASCII letters lowercased. Queries may have false positives but no false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybrief.llm.words import to_padded_bytes

# A subpattern that expands to more literals than this is not selective enough to be worth an index lookup.
MAX_LITERAL_VARIANTS = 32


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query: the AND of ``terms`` if ``every`` is true, otherwise their OR. Terms are trigrams or subqueries."""

    every: bool
    terms: frozenset[bytes | TrigramQuery]

    def trigrams(self) -> set[bytes]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, bytes) else term.trigrams()
                for term in self.terms
            )
        )


FULL_SCAN = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: re.Pattern) -> TrigramQuery:
    """Build a query that every text matching ``pattern`` satisfies, or ``FULL_SCAN`` if no trigram is required."""
    return _and_literals(
        *_analyze_sequence(_parser.parse(pattern.pattern, pattern.flags), pattern.flags)
    )


class IndexSegment:
    """An inverted index over a batch of texts, mapping each trigram in ``trigram_mask`` to sorted row indices."""

    def __init__(self, texts: pa.Array, trigram_mask: np.ndarray):
        data, byte_offsets = to_padded_bytes(pc.ascii_lower(texts))
        codes = np.ndarray(byte_offsets[-1], "<u4", data, strides=(1,)) & np.uint32(
            0xFFFFFF
        )
        positions = np.flatnonzero(trigram_mask[codes])
        row_indices = np.searchsorted(byte_offsets, positions, "right") - 1
        in_bounds = positions + 3 <= byte_offsets[row_indices + 1]
        self._entries = np.unique(
            codes[positions[in_bounds]].astype(np.int64) << 32 | row_indices[in_bounds]
        )
        self._size = len(texts)

    def postings(self, trigram: bytes) -> np.ndarray:
        """Return the row indices of the texts that contain an indexed trigram."""
        base_key = int.from_bytes(trigram, "little") << 32
        start, end = np.searchsorted(self._entries, [base_key, base_key + self._size])
        return self._entries[start:end] - base_key

    def candidates(self, query: TrigramQuery) -> np.ndarray:
        """Return the row indices that satisfy ``query``, using posting list intersections and unions."""
        posting_lists = (
            self.postings(term) if isinstance(term, bytes) else self.candidates(term)
            for term in query.terms
        )
        if not query.every:
            return reduce(np.union1d, posting_lists, np.arange(0))
        row_indices = np.arange(self._size)
        for postings in posting_lists:
            row_indices = np.intersect1d(row_indices, postings, assume_unique=True)
            if not len(row_indices):
                break
        return row_indices


def build_trigram_mask(queries: Iterable[TrigramQuery]) -> np.ndarray:
    """Build a Boolean mask over all possible trigrams, so that only those used by ``queries`` are indexed."""
    mask = np.zeros(1 << 24, bool)
    mask[
        [
            int.from_bytes(trigram, "little")
            for query in queries
            for trigram in query.trigrams()
        ]
    ] = True
    return mask


def _all_of(terms: Iterable[bytes | TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(terms) - {FULL_SCAN})


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(terms)
    return FULL_SCAN if FULL_SCAN in terms else TrigramQuery(False, terms)


def _and_literals(literals: set[bytes] | None, query: TrigramQuery) -> TrigramQuery:
    """Extend ``query`` to require all trigrams of at least one literal. Trigrams common to all are looked up once."""
    trigram_sets = [
        {literal[i : i + 3] for i in range(len(literal) - 2)}
        for literal in literals or [b""]
    ]
    common = set.intersection(*trigram_sets)
    return _all_of(
        [
            query,
            *common,
            _any_of(_all_of(trigrams - common) for trigrams in trigram_sets),
        ]
    )


def _analyze_sequence(
    nodes: Iterable[tuple], flags: int
) -> tuple[set[bytes] | None, TrigramQuery]:
    """Return all literals a regex node sequence can match (None if unknown), and a query its matches also satisfy."""
    prefixes, query, is_exact = {b""}, FULL_SCAN, True
    for opcode, value in nodes:
        literals, node_query = _analyze_node(opcode.name, value, flags)
        query = _all_of([query, node_query]) if node_query != FULL_SCAN else query
        if literals and len(prefixes) * len(literals) <= MAX_LITERAL_VARIANTS:
            prefixes = {prefix + literal for prefix in prefixes for literal in literals}
        else:
            prefixes, query, is_exact = (
                literals or {b""},
                _and_literals(prefixes, query),
                False,
            )
    return (prefixes, query) if is_exact else (None, _and_literals(prefixes, query))


def _analyze_node(
    opcode: str, value, flags: int
) -> tuple[set[bytes] | None, TrigramQuery]:
    match opcode:
        case "LITERAL":
            return _expand_characters([value], flags), FULL_SCAN
        case "IN" if all(member.name in ("LITERAL", "RANGE") for member, _ in value):
            ranges = [
                (item, item) if isinstance(item, int) else item for _, item in value
            ]
            if sum(last - first + 1 for first, last in ranges) <= MAX_LITERAL_VARIANTS:
                return (
                    _expand_characters(
                        [
                            code
                            for first, last in ranges
                            for code in range(first, last + 1)
                        ],
                        flags,
                    ),
                    FULL_SCAN,
                )
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return {b""}, FULL_SCAN
        case "SUBPATTERN":
            _, added_flags, removed_flags, nodes = value
            return _analyze_sequence(nodes, (flags | added_flags) & ~removed_flags)
        case "BRANCH":
            return _analyze_alternation(
                [_analyze_sequence(nodes, flags) for nodes in value[1]]
            )
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_count, max_count, nodes = value
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation(
                    [_analyze_sequence(nodes, flags), _analyze_sequence([], flags)]
                )
            literals, query = _analyze_sequence(list(nodes) * min(min_count, 3), flags)
            return (
                (literals, query)
                if min_count == max_count <= 3
                else (None, _and_literals(literals, query))
            )
    return None, FULL_SCAN


def _analyze_alternation(
    branches: list[tuple[set[bytes] | None, TrigramQuery]],
) -> tuple[set[bytes] | None, TrigramQuery]:
    literal_sets = [literals for literals, _ in branches if literals]
    if (
        len(literal_sets) == len(branches)
        and len(all_literals := set().union(*literal_sets)) <= MAX_LITERAL_VARIANTS
    ):
        return all_literals, FULL_SCAN
    return None, _any_of(_and_literals(*branch) for branch in branches)


def _expand_characters(code_points: list[int], flags: int) -> set[bytes] | None:
    """Return the code points as ASCII-lowercased UTF-8 literals, or None if that could miss a match.

    With Unicode case folding, i, k, s and non-ASCII letters can match characters that the index treats as distinct.
    """
    chars = [chr(code).encode(errors="surrogatepass").lower() for code in code_points]
    unicode_casefold = flags & re.IGNORECASE and flags & re.UNICODE
    return (
        None
        if unicode_casefold
        and any(not char.isascii() or char in b"iks" for char in chars)
        else set(chars)
    )
