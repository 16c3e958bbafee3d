"""Test the trigram-indexed secret scan against a full regex scan. All credentials in this file are fake."""

import re
from collections import Counter
from hashlib import sha256

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from daybrief.llm import jobs
from daybrief.llm.secret_scan import FORMAT_RULES, GENERIC_RULES, find_secrets
from daybrief.llm.trigrams import (
    FULL_SCAN,
    IndexSegment,
    build_trigram_query,
    build_trigram_mask,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    query_sample_corpus,
    count_rows,
    random_text,
)
from tests.support import collect_sorted_rows

RULES = GENERIC_RULES + FORMAT_RULES
TEXTS_WITH_SECRETS = [
    '😀 API_KEY\' :  "abc.def" and ApiKey=123456, token=short, \u017fecret=abcdefgh, token=token=abcdef',
    "AKIA" + "X" * 15 + " AKIAAKIA" + "7" * 12,
    "secret=" + "0f" * 12 + " " + "a" * 23,
    "-----BEGIN TEST PRIVATE KEY-----",
    "Authorization: Bearer " + ".".join(["eyJ" + "x" * 9] * 3),
    "see postgresql://reader:made-up@db.example/app",
    " ".join(prefix + "x" * 36 for prefix in ("ghp_", "xoxb-", "sk_live_", "AIza")),
    random_text(1, 400_000) + " passwd:letmein",
]

TEXTS = st.lists(st.sampled_from([*"aAbBk\u212aéÉ ", "abk"]), max_size=8).map("".join)
ATOMS = st.sampled_from(
    ["a", "B", "k", "é", "abk", "[aB]", "[^a]", ".", r"\b", "(?=a)", "(?!ab)"]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.lists(inner, min_size=2, max_size=5).map("".join)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds("(?i:{})".format, inner)
    | st.builds(
        "(?:{}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{0}", "{1,2}", "{4,}?"]),
    ),
    max_leaves=8,
)


def candidates(pattern: re.Pattern, texts: list[str]) -> set[int]:
    query = build_trigram_query(pattern)
    return set(
        IndexSegment(
            pa.array(texts, pa.string()), build_trigram_mask([query])
        ).candidates(query)
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(PATTERNS, st.lists(TEXTS, min_size=20))
def test_index_has_no_false_negatives(pattern, texts):
    assert candidates(re.compile(pattern), texts) >= {
        i for i, text in enumerate(texts) if re.search(pattern, text)
    }


def test_index_prunes_candidates_for_rules_with_trigrams():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.compiled()) == FULL_SCAN
    ] == ["hex"]
    texts = ["a TOKEN", "tok", "en", "broken pass", "tok oke ken", ""]
    assert candidates(GENERIC_RULES[0].compiled(), texts) == {0, 4}


def test_spans_match_full_scan(spark):
    def find_spans(text):
        return tuple(
            sorted(
                ((rule.kind, *span) for rule in RULES for span in rule.spans(text)),
                key=lambda s: s[1],
            )
        )

    rows = [*edge_case_rows(), *enumerate(TEXTS_WITH_SECRETS, 100)]
    assert count_rows(find_secrets(documents(spark, rows))) == Counter(
        (doc_id, find_spans(text or "")) for doc_id, text in rows
    )
    assert {kind for text in TEXTS_WITH_SECRETS for kind, *_ in find_spans(text)} == {
        rule.kind for rule in RULES
    }
    assert find_secrets(documents(spark, [])).isEmpty()


def test_generic_rule_counts_and_digests_match_reference(spark, tmp_path):
    reference_rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    rows = [
        *enumerate(TEXTS_WITH_SECRETS, -100),
        *query_sample_corpus("SELECT doc_id, text FROM documents ORDER BY 1"),
    ]
    expected = []
    for doc_id, text in rows:
        spans_by_rule = [
            [
                (kind, *match.span())
                for match in re.finditer(pattern, text)
                if len(match[group]) >= min_length
            ]
            for kind, (pattern, group, min_length) in reference_rules.items()
        ]
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span)
            for span in sorted(sum(spans_by_rule, []), key=lambda span: span[1])
        )
        expected.append(
            (
                doc_id,
                *map(len, spans_by_rule),
                sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        collect_sorted_rows(jobs.secret_spans(spark, str(tmp_path)).drop("spans"))
        == expected
    )
