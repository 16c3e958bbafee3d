"""Extracts the main text of web pages by removing boilerplate that repeats across a site."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybrief.llm.article import extract_article_text
from daybrief.llm.batches import map_texts, slice_batches
from daybrief.llm.columns import url_host, url_path, sanitize_text
from daybrief.llm.markup import parse
from daybrief.operators.skew import lookup_join, lookup_joins
from daybrief.storage.workspace import materialize

# Minimum number and fraction of a site's distinct pages that must contain a subtree for it to count as template.
MIN_PAGES = 4
MIN_SHARE = 0.1

# Sentinel added to each page's subtrees so the same aggregation counts pages per site. Real hashes are positive.
_ANY_PAGE = -1


def detect_site_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return each ``site`` that has a ``template``: its recurring subtrees and the ``share`` of pages containing each.

    Every host is a site, and so is each of its top-level directories, such as ``one.example/de/``, because a section
    or language has its own boilerplate even when it is only a small part of the host.

    Pages are deduplicated by article text so that copies of an article are not mistaken for a template. Grouping by
    both site and subtree avoids skew from large sites. A template has at most ``1 / min_share`` times as many subtrees
    as the site's average page, regardless of the page count. Pages without a host are skipped.
    """

    def fingerprint_pages(texts: pa.Array) -> list:
        article_hashes, subtree_hashes = [], []
        for page in map(parse, texts.to_pylist()):
            article_hashes.append(
                xxhash.xxh3_64_intdigest(extract_article_text(page).encode()) >> 1
            )
            subtree_hashes.append(
                [
                    _ANY_PAGE,
                    *{element.digest for element in page.elements if element.is_block},
                ]
            )
        return [
            pa.array(article_hashes, pa.int64()),
            pa.array(subtree_hashes, pa.list_(pa.int64())),
        ]

    pages_with_host = pages.select(
        *_site_columns(), sanitize_text("html").alias("text")
    ).filter("host != ''")
    fingerprints = map_texts(
        pages_with_host, fingerprint_pages, "article long, subtrees array<long>"
    )
    site_pages = fingerprints.withColumn(
        "site", F.explode(F.array("host", "section"))
    ).filter("site IS NOT NULL")
    occurrences = site_pages.select(
        "site", "article", F.explode("subtrees").alias("subtree")
    ).distinct()
    counts = materialize(
        occurrences.groupBy("site", "subtree")
        .count()
        .filter(F.col("count") >= min_pages)
    )
    site_totals = counts.filter(F.col("subtree") == _ANY_PAGE).selectExpr(
        "site", "count AS pages"
    )
    subtree_stats = lookup_join(
        counts.filter(F.col("subtree") != _ANY_PAGE), site_totals, "site"
    )
    recurring = subtree_stats.withColumn("share", F.expr("count / pages")).filter(
        F.col("share") >= min_share
    )
    return recurring.groupBy("site").agg(
        F.collect_list(F.struct("subtree", "share")).alias("template")
    )


def extract_main_texts(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``.

    ``templates`` defaults to ``detect_site_templates(pages)``. The page's host and section templates are removed,
    along with elements marked up as menus, adverts, forms, comments or similar, since those often vary between pages.
    If the markup identifies an article, only that is extracted. Character references are decoded, and whitespace
    between words and blocks is collapsed to a single space.

    Null and empty pages produce empty text; malformed, deeply nested and long pages are parsed in full. A page that
    consists entirely of template content keeps its text. Null and duplicate ids are preserved. Empty input returns no
    rows; other columns are ignored.
    """

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = []
            for row in batch.select(
                ["text", "host_template", "section_template"]
            ).to_pylist():
                shares = {
                    entry["subtree"]: entry["share"]
                    for entry in row["host_template"] or ()
                }
                for entry in row["section_template"] or ():
                    shares[entry["subtree"]] = max(
                        entry["share"], shares.get(entry["subtree"], 0)
                    )
                texts.append(extract_article_text(parse(row["text"]), shares))
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, batch["text"].type)
            )

    site_pages = pages.select(
        "page_id", "url", sanitize_text("html").alias("text"), *_site_columns()
    )
    templates_df = (
        materialize(detect_site_templates(pages)) if templates is None else templates
    )
    lookups = {
        key: templates_df.selectExpr(f"site AS {key}", f"template AS {key}_template")
        for key in ("host", "section")
    }
    return lookup_joins(site_pages, lookups, "left").mapInArrow(
        extract_partition, site_pages.drop(*lookups).schema
    )


def _site_columns() -> tuple[Column, Column]:
    """Derive ``host`` and ``section`` (host plus top-level directory, or null if there is none) from ``url``."""
    top_dir = F.nullif(F.regexp_extract(url_path(), "^/[^/]+/", 0), F.lit(""))
    return url_host().alias("host"), F.concat(url_host(), top_dir).alias("section")
