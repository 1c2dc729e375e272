"""Extract the main text of web pages using tag-path ratios.

A block's *path* is the sequence of tags and classes from the root to that block. Article blocks
share a few paths with long, well-punctuated text, while the rest of the page uses other paths
(Wu, Li, Hu and Wu, Web news extraction via path ratios, CIKM 2013). For each page:

1. **Aggregate** each path's text length and punctuation count, averaged over its containers.
2. **Smooth** both ratios across nearby paths, so that headings and lists are boosted by the
   surrounding paragraphs, and short sections of an ``<article>`` by its highest ratios.
3. **Combine** them into one score, which decays with the path's distance from the headline, or
   from the ``<article>`` that contains it.
4. **Threshold** the scores against the page's maximum, and those in that article against the
   article's maximum.

Elements marked up as boilerplate, such as menus or comments, are excluded.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from rolodisc.llm.html_blocks import HEADINGS, Block, Element, Page, parse_page
from rolodisc.llm.rows import map_texts

# Tags, and words in class names, ids and roles, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline
    comment commentlist comments complementary consent contentinfo cookie cookies copyright
    disclaimer discussion disqus footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo recommended related replies reply respond responses
    share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar""".split()
)
# Words that identify a header as part of the article.
ARTICLE_WORDS = frozenset("article entry post story".split())
# Captions that can appear at the start of a boilerplate container.
BOILERPLATE_CAPTION = re.compile(
    r"\W*(\d+ )?(advertisement|sponsored|(readers?'? )?comments?|replies|responses"
    r"|leave a (comment|reply)|related( \w+)?|most (read|popular))\W*(\d+\W*)?",
    re.IGNORECASE,
)
# Layout tags, as opposed to tags that structure text. Multi-block table cells are containers too.
CONTAINER_TAGS = frozenset("article body center div form html main section".split())
# Blocks that articles often wrap in a separate container.
EMBEDDED_CONTENT_TAGS = frozenset("blockquote caption figcaption pre td th".split())
PUNCTUATION = ".,;:!?。，、；：！？،؟।"
# Fraction of a path's ratios propagated to the paths in a nested container.
NESTED_SHARE = 0.25
# Weight for interpolating an article section's ratios towards the article's maximum.
ARTICLE_BOOST = 0.75
# Score multiplier applied for each step away from the headline.
DISTANCE_DECAY = 0.2
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")


class _ElementLocation(NamedTuple):
    """An element's location in the DOM. ``path`` is an integer path id.

    ``distance`` increases by two for each container exited on the way from the headline, and by
    one if the element precedes the headline. Containers inside the headline's article don't count,
    but entering a nested article does.
    """

    path: int
    distance: int
    container: Element
    article: Element | None


@dataclass
class _PathStats:
    leaf: Element
    length: int = 0
    marks: int = 0
    containers: set[Element] = field(default_factory=set)

    def ratios(self) -> tuple[float, float]:
        return self.length / len(self.containers), self.marks / len(self.containers)


def extract_main_text(
    pages: DataFrame,
    keep_cols: Sequence[str] = ("page_id", "url"),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``keep_cols`` and a ``text`` column with the article extracted from ``html``.

    Blocks are output in document order, one per line, with HTML entities decoded and whitespace
    collapsed. A null page, or one without content, yields an empty string. Malformed HTML is
    parsed on a best-effort basis. Paths scoring at least ``threshold`` times the maximum score are
    classified as content.
    """

    def extract_batch(htmls: list[str]) -> list[tuple[str]]:
        return [(extract_article_text(html, threshold),) for html in htmls]

    return map_texts(pages, "html", keep_cols, extract_batch, "text string")


def extract_article_text(html: str, threshold: float = 0.5) -> str:
    page = parse_page(html)
    boilerplate = _find_boilerplate(page)
    blocks = [
        x
        for x in page.blocks
        if x.element not in boilerplate and not _is_mostly_links(x)
    ]
    if not blocks:
        return ""
    headline = _find_headline(blocks, page.title)
    anchor = (headline or _find_opening_block(page, blocks)).element
    locations = _places(page, anchor)
    body = [block for block in blocks if block is not headline]

    paths = _aggregate_path_stats(body, locations)
    article = locations[anchor].article
    in_article = {
        key
        for key, x in paths.items()
        if article and locations[x.leaf].article is article
    }
    distances = {
        key: 0 if key in in_article else locations[x.leaf].distance
        for key, x in paths.items()
    }
    scores = _score_paths(_smooth_ratios(paths, locations, in_article), distances)
    content = set()
    for candidates in (paths, in_article):
        min_score = threshold * max((scores[key] for key in candidates), default=0)
        content |= {key for key in candidates if scores[key] >= min_score}
    return "\n".join(
        x.text for x in blocks if x is headline or locations[x.element].path in content
    )


def _aggregate_path_stats(
    blocks: list[Block], locations: dict[Element, _ElementLocation]
) -> dict[int, _PathStats]:
    paths: dict[int, _PathStats] = {}
    for block in blocks:
        location = locations[block.element]
        stats = paths.get(location.path) or paths.setdefault(
            location.path, _PathStats(block.element)
        )
        stats.length += block.unlinked
        stats.marks += sum(map(block.text.count, PUNCTUATION))
        stats.containers.add(location.container)
    return paths


def _smooth_ratios(
    paths: dict[int, _PathStats],
    locations: dict[Element, _ElementLocation],
    in_article: set[int],
) -> dict[int, list[float]]:
    """Assign each path its container's summed ratios, plus a share of the parent container's.

    Paths in the headline's article (``in_article``) are instead interpolated towards the article's
    maximum ratios. Labels get a smaller weight: a label is unpunctuated text that precedes the
    headline or sits directly in its own container.
    """

    def get_pool_key(element: Element) -> int:
        return locations[locations[element].container].path

    pools: dict[int, list[float]] = defaultdict(lambda: [0.0, 0.0])
    for stats in paths.values():
        pool_key = get_pool_key(stats.leaf)
        pools[pool_key] = [
            acc + ratio for acc, ratio in zip(pools[pool_key], stats.ratios())
        ]
    maxima = [
        max(ratios)
        for ratios in zip(*(pools[get_pool_key(paths[key].leaf)] for key in in_article))
    ]
    smoothed = {}
    for key, stats in paths.items():
        _, distance, container, article = locations[stats.leaf]
        pool_key, parent_key = get_pool_key(stats.leaf), get_pool_key(
            container.parent or container
        )
        if key in in_article:
            is_label = (
                distance > 0 and not stats.marks and stats.leaf.tag not in HEADINGS
            )
            _, punct_ratio = base_ratios = (
                stats.ratios() if is_label else pools[pool_key]
            )
            is_bare_text = stats.leaf is container and container is not article
            weight = (
                NESTED_SHARE
                if is_label or is_bare_text and not punct_ratio
                else ARTICLE_BOOST
            )
            smoothed[key] = [
                base + weight * (top - base) for base, top in zip(base_ratios, maxima)
            ]
            continue
        is_subsection = container.tag == "section" and not container.names
        share = (
            1
            if is_subsection or stats.leaf.tag in EMBEDDED_CONTENT_TAGS
            else NESTED_SHARE
        )
        share *= parent_key != pool_key
        smoothed[key] = [
            base + share * parent
            for base, parent in zip(pools[pool_key], pools[parent_key])
        ]
    return smoothed


def _score_paths(
    ratios: dict[int, list[float]], distances: dict[int, int]
) -> dict[int, float]:
    """Score each path as a weighted geometric mean of its ratios, decayed by distance rank.

    The punctuation ratio is offset so that unpunctuated text does not score zero.
    """
    ranks = {
        distance: rank for rank, distance in enumerate(sorted(set(distances.values())))
    }
    return {
        key: length**0.75
        * (punct_ratio + 0.25) ** 0.25
        * DISTANCE_DECAY ** ranks[distances[key]]
        for key, (length, punct_ratio) in ratios.items()
    }


def _places(page: Page, anchor: Element) -> dict[Element, _ElementLocation]:
    subdivided = {element.parent for element in page.elements}
    subdivided |= {
        prev.element
        for prev, curr in pairwise(page.blocks)
        if prev.element is curr.element
    }
    containers = {
        x
        for x in page.elements
        if x.tag in CONTAINER_TAGS or x.tag == "td" and x in subdivided
    }
    enclosing = [x for x in _self_and_ancestors(anchor) if x in containers]
    article = next((x for x in enclosing if x.tag == "article"), None)
    article_level = enclosing.index(article) if article else 0
    distances = {
        x: 2 * max(level - article_level, 0) for level, x in enumerate(enclosing)
    }
    root, path_ids = page.elements[0], {}
    locations = {root: _ElementLocation(-1, distances[root], root, None)}
    is_before = anchor is not root
    for element in page.elements[1:]:
        parent_location = locations[element.parent]
        is_before &= element is not anchor
        distance = distances.get(element, parent_location.distance // 2 * 2 + is_before)
        if article and element.tag == "article" and parent_location.article is article:
            distance += 2
        path_key = (parent_location.path, element.tag, element.classes, distance)
        locations[element] = _ElementLocation(
            path_ids.setdefault(path_key, len(path_ids)),
            distance,
            element if element in containers else parent_location.container,
            element if element.tag == "article" else parent_location.article,
        )
    return locations


def _find_headline(blocks: list[Block], title: str) -> Block | None:
    """Return the longest heading that matches the title, or the first ``h1`` with non-link text."""
    headings = [block for block in blocks if block.element.tag in ("h1", "h2")]
    title_matches = [
        x for x in headings if x.text in title or title and x.text.startswith(title)
    ]
    h1_blocks = (
        block for block in headings if block.element.tag == "h1" and block.unlinked
    )
    return max(
        title_matches, key=lambda block: len(block.text), default=next(h1_blocks, None)
    )


def _find_opening_block(page: Page, blocks: list[Block]) -> Block:
    """Return the first block of the container with the most non-link text, preferring articles.

    Used as the fallback anchor when the page has no headline.
    """
    locations = _places(page, page.elements[0])
    lengths = Counter()
    for block in blocks:
        lengths[locations[block.element].container] += block.unlinked

    def sort_key(block: Block) -> tuple[bool, int]:
        location = locations[block.element]
        return location.article is not None, lengths[location.container]

    return max(blocks, key=sort_key)


def _find_boilerplate(page: Page) -> set[Element]:
    """Return boilerplate elements and their descendants, excluding whole-page wrappers."""
    lengths = Counter()
    first_indices = {}
    main_ancestors = set()
    for index, block in reversed(list(enumerate(page.blocks))):
        lengths[block.element] += block.unlinked
        first_indices[block.element] = index
    for element in reversed(page.elements):
        lengths[element.parent] += lengths[element]
        if (first := first_indices.get(element)) is not None:
            first_indices[element.parent] = min(
                first, first_indices.get(element.parent, first)
            )
        if element.tag in ("h1", "main") or element in main_ancestors:
            main_ancestors.add(element.parent)

    boilerplate, in_main = set(), set()
    for element in page.elements[1:]:
        words = {word.lower() for word in _NAME_WORD.findall(element.names)}
        signals = words & BOILERPLATE_WORDS | {element.tag} & BOILERPLATE_TAGS
        is_landmark = element.tag in ("article", "main")
        if is_landmark or element.parent in in_main:
            in_main.add(element)
        if element in in_main or words & ARTICLE_WORDS:
            signals.discard("header")
        if (
            element.tag in CONTAINER_TAGS
            and element in first_indices
            and element not in main_ancestors
        ):
            if BOILERPLATE_CAPTION.fullmatch(page.blocks[first_indices[element]].text):
                signals.add("caption")
        wraps_page = element in main_ancestors and (
            is_landmark or 2 * lengths[element] > lengths[None]
        )
        is_exempt = (
            element.tag == "body" or wraps_page and element.tag in CONTAINER_TAGS
        )
        if element.parent in boilerplate or signals and not is_exempt:
            boilerplate.add(element)
    return boilerplate


def _is_mostly_links(block: Block) -> bool:
    is_sentence = (
        block.element.tag == "p" and block.unlinked and block.text[-1] in PUNCTUATION
    )
    is_exempt = is_sentence or block.element.tag in HEADINGS
    return 3 * block.unlinked < len(block.text) and not is_exempt


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
