"""Main content extraction: select the text runs that make up a page's article."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable, Mapping

import numpy as np

from daybrief.llm.batches import lengths_to_offsets
from daybrief.llm.markup import ARTICLE, MAIN, SURROUNDING, Element, Page

# Distinct articles occasionally share a line, so a prose element only counts as template if it appears on at least
# half of a site's pages, and an element inside a marked-up article only if it appears on nearly all of them.
MIN_SHARE_OF_PROSE = 0.5
MIN_SHARE_IN_ARTICLE = 0.9
_PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre tr th td".split())

# Treat template paragraphs as content if they are more than this many times as long as the rest of a marked-up article.
MAX_TEMPLATE_RATIO = 10

# Outside a marked-up article, a block whose link density exceeds this threshold is treated as a menu.
MENU_LINK_DENSITY = 0.8


def extract_article_text(
    page: Page, template: Mapping[int, float] | None = None
) -> str:
    """Extract the article text, removing boilerplate and subtrees that belong to the site's ``template``.

    ``template`` maps each subtree digest to the fraction of the site's pages that contain it. If template removal would
    drop all the text, or most of a marked-up article, the pages are treated as versions of one text and it is skipped.
    """
    run_lengths = np.array([len(run.strip()) for run in page.runs], np.int64)
    content_mask = ~_element_mask(page, _find_boilerplate(page, run_lengths))
    article_mask = content_mask & _element_mask(
        page, (element for element in page.elements if element.role == ARTICLE)
    )
    main_mask = content_mask & _element_mask(
        page, (element for element in page.elements if element.role == MAIN)
    )
    if has_article := run_lengths[article_mask].any():
        content_mask = article_mask | main_mask & _tag_mask(page, "h1")
    else:
        content_mask = main_mask if run_lengths[main_mask].any() else content_mask
        content_mask &= ~_element_mask(
            page, _find_menus(page, run_lengths * content_mask)
        )
    if template:

        def is_template(element: Element) -> bool:
            min_share = (
                MIN_SHARE_IN_ARTICLE
                if has_article
                else MIN_SHARE_OF_PROSE if element.tag in _PROSE_TAGS else 0
            )
            return template.get(element.digest, -1) >= min_share

        non_template_mask = content_mask & ~_element_mask(
            page, filter(is_template, page.elements)
        )
        template_prose_length = run_lengths[
            content_mask & ~non_template_mask & _tag_mask(page, "p")
        ].sum()
        if run_lengths[non_template_mask].any() and not (
            has_article
            and template_prose_length
            > MAX_TEMPLATE_RATIO * run_lengths[non_template_mask].sum()
        ):
            content_mask = non_template_mask
    if not has_article and (
        container := _find_main_container(page, run_lengths * content_mask)
    ):
        content_mask &= _element_mask(page, [container])
    output_mask = content_mask | (run_lengths == 0)
    return " ".join(
        "".join(
            run for run, keep in zip(page.runs, output_mask, strict=True) if keep
        ).split()
    )


def _element_mask(page: Page, elements: Iterable[Element]) -> np.ndarray:
    """Return a boolean mask of the text runs inside any of ``elements``."""
    depth_deltas = [0] * (len(page.runs) + 1)
    for element in elements:
        depth_deltas[element.start] += 1
        depth_deltas[element.end] -= 1
    return np.cumsum(depth_deltas[:-1]) > 0


def _tag_mask(page: Page, tag: str) -> np.ndarray:
    return _element_mask(
        page, (element for element in page.elements if element.tag == tag)
    )


def _find_boilerplate(page: Page, run_lengths: np.ndarray) -> list[Element]:
    """Return elements marked as boilerplate, except forms and divs that wrap the page's title and most of its text."""
    text_offsets = lengths_to_offsets(run_lengths)
    title_starts = sorted(
        element.start for element in page.elements if element.tag in ("h1", "main")
    )

    def wraps_page(container: Element) -> bool:
        contains_title = bisect(title_starts, container.start) < bisect(
            title_starts, container.end - 1
        )
        return (
            contains_title
            and 2 * (text_offsets[container.end] - text_offsets[container.start])
            > text_offsets[-1]
        )

    candidates = (element for element in page.elements if element.role == SURROUNDING)
    return [
        element
        for element in candidates
        if not (element.tag in ("form", "div") and wraps_page(element))
    ]


def _find_menus(page: Page, run_lengths: np.ndarray) -> list[Element]:
    """Return the innermost blocks whose link density exceeds ``MENU_LINK_DENSITY``."""
    text_offsets = lengths_to_offsets(run_lengths)
    link_offsets = lengths_to_offsets(run_lengths * _tag_mask(page, "a"))
    menus = []
    for block in (
        element for element in page.elements if element.is_block and element.tag != "h1"
    ):
        contains_menu = menus and menus[-1].start >= block.start
        link_density = (link_offsets[block.end] - link_offsets[block.start]) / max(
            text_offsets[block.end] - text_offsets[block.start], 1
        )
        if link_density > MENU_LINK_DENSITY and not contains_menu:
            menus.append(block)
    return menus


def _find_main_container(page: Page, run_lengths: np.ndarray) -> Element | None:
    """Return the innermost ``div`` or ``td`` that contains the page's title and most of its body text, if any."""
    is_title = _tag_mask(page, "h1")
    title_offsets = lengths_to_offsets(run_lengths * is_title)
    body_offsets = lengths_to_offsets(run_lengths * ~is_title)
    candidates = (
        element
        for element in page.elements
        if element.tag in ("div", "td")
        and title_offsets[element.end] > title_offsets[element.start]
    )
    return next(
        (
            element
            for element in candidates
            if 2 * (body_offsets[element.end] - body_offsets[element.start])
            > body_offsets[-1]
        ),
        None,
    )
