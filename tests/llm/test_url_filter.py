"""Tests for URL rule edge cases and model predictions on unseen URLs."""

import re
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from daybrief.llm import jobs, url_filter
from daybrief.llm.url_filter import UrlModel, UrlRule, classify_urls
from tests.llm.corpus import pages, random_words, table, count_rows
from tests.support import get_physical_plan, collect_sorted_rows

BLOCK_ALL_MODEL = UrlModel([0.0, 1.0])
CASES = {
    "HTTP://WWW.Example.COM/en/A?x=/y#z": (
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    "https://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "https://awww.example.com/en/#": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "https://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "https://example.com?to=http://a.net/es/": ("example.com", "", None, "block"),
    "https://example.com:80/en/": ("example.com:80", "/en/", None, "block"),
    "://ÉA.net/fr/a\nb": ("Éa.net", "/fr/a\nb", "net/fr/", "block"),
    "x://com/" + "é" * 100_000: ("com", "/" + "é" * 100_000, "com/", "allow"),
    "example.com/": ("", "", None, "block"),
    "": ("", "", None, "block"),
    None: ("", "", None, "block"),
}


def make_labelled_urls(spark, rows):
    return table(spark, rows, url=pa.string(), blocked=pa.int32())


def collect_verdicts(spark, model, urls):
    classified_df = classify_urls(
        pages(spark, [(page_id, url, None) for page_id, url in enumerate(urls)]), model
    )
    return [
        verdict
        for _, verdict in collect_sorted_rows(classified_df, "page_id", "verdict")
    ]


def test_applies_longest_matching_rule_with_model_fallback(spark):
    rows = [(page_id, url, None) for url in CASES for page_id in (1, 1, None)]
    classified_df = classify_urls(pages(spark, rows), BLOCK_ALL_MODEL, jobs.URL_RULES)
    assert count_rows(classified_df.drop("block_probability")) == Counter(
        (page_id, *CASES[url]) for page_id, url, _ in rows
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(classified_df))
    assert classify_urls(pages(spark, []), BLOCK_ALL_MODEL).isEmpty()


def test_first_rule_takes_precedence_on_equal_length(spark):
    rules = [UrlRule("allow", "a.example", "/"), UrlRule("block", "example", "/bc")]
    pages_df = pages(spark, [(1, "https://a.example/bc", None)])
    for ordered_rules in (rules, rules[::-1]):
        assert collect_sorted_rows(
            classify_urls(pages_df, BLOCK_ALL_MODEL, ordered_rules), "verdict"
        ) == [(ordered_rules[0].verdict,)]


def test_learns_host_and_path_patterns_separately(spark):
    rng, rows = Random(1), []
    for host, segment in zip(random_words(1, 500), random_words(2, 500)):
        host_marker = rng.choice(["zqxv", "wkjy", ""])
        path_marker = rng.choice(["zqxv", "wkjy", ""])
        rows.append(
            (
                f"https://{host}{host_marker}.example/{path_marker}{segment}",
                int(host_marker == "zqxv" or path_marker == "wkjy"),
            )
        )
    model = url_filter.train(
        make_labelled_urls(
            spark, [*rows[:400], (None, 1), ("https://a.example/", None)]
        ),
        max_examples=300,
    )
    urls, labels = zip(*rows[400:])
    assert (
        sum(
            (verdict == "block") == label
            for verdict, label in zip(collect_verdicts(spark, model, urls), labels)
        )
        >= 97
    )


def test_job_trains_on_supplied_labels_and_rules_override_model(spark, tmp_path):
    rows = [
        (f"https://{host}{'zqxv' * blocked}.org/", blocked)
        for host in random_words(1, 50)
        for blocked in (0, 1)
    ]
    make_labelled_urls(spark, rows).write.parquet(f"{tmp_path}/known")
    urls = ["https://newzqxv.org/", "https://new.org/", "https://newzqxv.com/"]
    pages(
        spark, [(page_id, url, None) for page_id, url in enumerate(urls)]
    ).write.parquet(f"{tmp_path}/pages.parquet")
    classified_df = jobs.url_verdicts(spark, str(tmp_path), f"{tmp_path}/known")
    assert collect_sorted_rows(classified_df, "page_id", "verdict") == [
        (0, "block"),
        (1, "allow"),
        (2, "allow"),
    ]


@pytest.mark.parametrize("rows", [[], [("https://a.example/", None)]])
def test_allows_all_urls_without_labels(spark, rows):
    assert (
        collect_verdicts(
            spark,
            url_filter.train(make_labelled_urls(spark, rows)),
            ["https://a.example/", None],
        )
        == ["allow"] * 2
    )
