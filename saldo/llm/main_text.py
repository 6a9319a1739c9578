"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Articles have many characters per tag and few links, while boilerplate has the opposite. Each
element gets a density score, and the element with the highest sum of child densities is the
primary content region. The minimum density on the path from that element to the body is the
threshold for additional regions. Prose such as notices and user comments can also be boilerplate;
when the markup identifies it as such, it is counted as link text and excluded.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.arrays import slices
from saldo.llm.markup import INLINE_TAGS, Element, parse

# Tags that can contain a whole article, rather than just one of its paragraphs or lists.
CONTAINERS = frozenset("article body center div form main section td".split())
# Tags, and keywords in class, id and role attributes, that identify boilerplate.
BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select svg".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Minimum link text ratio for a list or container to be a menu. A single link must be all its text.
MENU_LINK_SHARE = 0.8
# Density multiplier near a headline, so a long comment thread does not outscore its article.
HEADLINE_WEIGHT = 5
# Additional regions must reach this fraction of the best region's density sum.
REGION_SHARE = 0.25

_NAMES = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN = re.compile(
    r"""\shidden(?:=|\s*$|\s+[\w-]+=)|aria-hidden=["']?true|display\s*:\s*none""",
    re.IGNORECASE,
)
_MAIN_ROLE = re.compile(r"""(?<![\w-])role\s*=\s*["']?main\b""", re.IGNORECASE)
# Names like "has-sidebar" and "comments-open" describe an element's state, not its purpose.
_STATE = re.compile(
    r"(?<![\w-])(?:(?:has|with|without|no|tag|category)[_-][\w-]+|comments[_-](?:open|closed))"
)
_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    result: set[Element] = set()
    for element in elements:
        while element and element not in result:
            result.add(element)
            element = element.parent
    return result


def _with_descendants(
    roots: Iterable[Element], elements: list[Element]
) -> set[Element]:
    result = set(roots)
    for element in elements:
        if element.parent in result:
            result.add(element)
    return result


def _has_boilerplate_name(attributes: str) -> bool:
    names = _STATE.sub("", " ".join(_NAMES.findall(attributes)))
    return any(word.lower() in BOILERPLATE_WORDS for word in _WORD.findall(names))


def _find_article_headers(elements: list[Element]) -> set[Element]:
    """Find likely article headers, as opposed to page headers, on pages without article markup.

    A candidate contains the last ``h1``, has no links and is not a direct child of the body. The
    ``h1`` must be followed by a paragraph before any ``h2``.
    """
    outline = [element for element in elements if element.tag in ("h1", "h2", "p")]
    last_h1_pair = [pair for pair in pairwise(outline) if pair[0].tag == "h1"][-1:]
    candidates = _with_ancestors(
        h1 for h1, following in last_h1_pair if following.tag == "p"
    )
    link_ancestors = _with_ancestors(
        element for element in elements if element.tag == "a"
    )
    return {
        element
        for element in candidates - link_ancestors
        if element.parent is not elements[0]
    }


def _classify_by_markup(elements: list[Element]) -> tuple[set[Element], list[Element]]:
    """Return the elements marked up as boilerplate (with descendants) and as main content."""
    h1_ancestors = _with_ancestors(
        element for element in elements if element.tag == "h1"
    )
    articles = [element for element in elements if element.tag == "article"]
    mains = [e for e in elements if e.tag == "main" or _MAIN_ROLE.search(e.attributes)]
    h1_articles = [article for article in articles if article in h1_ancestors]
    content = h1_articles or mains
    in_article = _with_descendants(articles + mains, elements) or _find_article_headers(
        elements
    )
    # Articles nested inside the article with the headline are treated as comments.
    nested = (
        _with_descendants(h1_articles, elements) - h1_ancestors
        if articles[1:]
        else set()
    )
    # Ignore names like "sidebar-left" on elements that wrap the headline and its paragraphs.
    wrappers = _with_ancestors(content) or h1_ancestors & _with_ancestors(
        [
            max(
                (e for e in elements if e.tag == "p"),
                key=lambda e: e.chars,
                default=None,
            )
        ]
    )

    def is_boilerplate(element: Element) -> bool:
        if element.tag in BOILERPLATE_TAGS or _HIDDEN.search(element.attributes):
            return True
        if element.tag == "header":
            return element not in in_article
        if element in wrappers or (element in h1_ancestors and element in in_article):
            return False
        if element.tag == "form" or (element.tag == "article" and element in nested):
            return True
        return _has_boilerplate_name(element.attributes)

    return _with_descendants(filter(is_boilerplate, elements), elements), content


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, boosted where link density is low relative to the page."""
    if chars == link_chars:
        return 0.0
    tags = tags or 1
    link_penalty = chars / (chars - link_chars) * link_chars + page_link_ratio * chars
    inverse_link_density = chars / (link_chars or 1) * tags / (link_tags or 1)
    return (
        chars / tags * math.log(inverse_link_density, math.log(link_penalty + math.e))
    )


def _compute_densities(elements: list[Element], boilerplate: set[Element]) -> None:
    """Populate each element's counts, density and sum of child densities in place."""
    direct_text_lengths = [
        (e, e.chars) for e in elements if e.chars and e.tag in CONTAINERS
    ]
    for element in reversed(elements[1:]):
        is_link = element.tag == "a" or element in boilerplate
        if is_link:
            element.link_chars = element.chars
        parent = element.parent
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.tags += element.tags + 1
        parent.link_tags += element.link_tags + is_link
    link_ratio = (elements[0].link_chars or 1) / (elements[0].chars or 1)
    for e in elements:
        e.density = composite_density(
            e.chars, e.tags, e.link_chars, e.link_tags, link_ratio
        )
        if e.parent:
            e.parent.density_sum += e.density
    # Text directly inside a container counts as one additional child.
    for element, chars in direct_text_lengths:
        element.density_sum += composite_density(chars, 0, 0, 0, link_ratio)


def _heading_container(heading: Element) -> Element:
    """Return the heading's parent, or its grandparent if the parent is just a header wrapper."""
    container = heading.parent
    is_header = container.tag == "header" or container.chars == heading.chars
    return container.parent if is_header and container.parent else container


def _find_headlines(
    elements: list[Element], candidates: set[Element]
) -> dict[Element, Element]:
    """Return the ``h1`` headings, keyed by their container.

    If no ``h1`` has text outside a link (e.g. a linked site name), the first ``h2`` is included too.
    """
    headings = [e for e in elements if e.tag in ("h1", "h2") and e in candidates]
    headlines = [e for e in headings if e.tag == "h1"]
    if all(headline.chars == headline.link_chars for headline in headlines):
        headlines = [e for e in headings if e.tag == "h2"][:1] + headlines
    return {_heading_container(heading): heading for heading in headlines}


def _continues(best: Element, other: Element) -> bool:
    """Check whether ``other`` continues the article: a matching sibling with several text blocks."""
    return (
        (other.tag, other.attributes, other.parent)
        == (best.tag, best.attributes, best.parent)
        and other.tags > 1
        and other.density_sum >= REGION_SHARE * best.density_sum
        # Containers without attributes all match, so require no links to rule out comment threads.
        and bool(other.attributes or not other.link_tags)
    )


def _find_content_regions(
    elements: list[Element], boilerplate: set[Element], content: list[Element]
) -> set:
    """Return the elements whose subtrees make up the article."""
    content = [e for e in content if e.chars and e not in boilerplate] or elements[:1]
    candidates = _with_descendants(content, elements) - boilerplate
    headlines = _find_headlines(elements, candidates)

    def score(element: Element) -> float:
        near_headline = element in headlines or element.parent in headlines
        return element.density_sum * (HEADLINE_WEIGHT if near_headline else 1)

    best = max(
        (e for e in reversed(elements) if e.tag in CONTAINERS and e in candidates),
        key=score,
    )
    path = list(_self_and_ancestors(best))
    threshold = min(element.density for element in path)
    pruned = _with_descendants((e for e in elements if e.density < threshold), elements)
    child_tags = {e.tag for e in elements if e.parent is best}
    similar_containers = {
        e.parent for e in elements[1:] if e.tag in child_tags
    } - pruned
    regions = {best, *(e for e in similar_containers if _continues(best, e))}

    # Short paragraphs and the headline have low density but are still part of the article.
    regions.update([e for e in path if e.tag == "article"][:1])
    enclosing = next((e for e in path if e.chars > best.chars), None)
    if enclosing in headlines and best not in headlines:
        block_count = sum(
            e.parent is best and e.tag not in INLINE_TAGS for e in elements
        )
        headline = headlines[enclosing]
        regions.add(
            enclosing if block_count <= 1 or best.tag == "section" else headline
        )
        intro = (
            e for e in elements if headline.last <= e.first and e.last <= best.first
        )
        regions.update(
            e for e in intro if e.tag == "p" and e not in pruned and not e.link_tags
        )
    return regions


def _is_menu(element: Element) -> bool:
    return (
        element.tag in ("div", "ol", "section", "table", "ul")
        and element.link_tags > 0
        and element.link_chars
        >= (MENU_LINK_SHARE if element.link_tags > 1 else 1) * element.chars
    )


def main_text(html: str | None) -> str:
    """Extract a page's article text in document order, collapsing whitespace to single spaces."""
    elements, fragments = parse(html or "")
    boilerplate, content = _classify_by_markup(elements)
    _compute_densities(elements, boilerplate)
    regions = _find_content_regions(elements, boilerplate, content)
    # Boilerplate counts as link text, so exempt its ancestors from being classified as menus.
    menu_exempt = _with_ancestors([*regions, *(e for e in boilerplate if e.chars)])
    excluded = boilerplate.union(
        e for e in elements if e not in menu_exempt and _is_menu(e)
    )

    output = [" "] * len(fragments)
    for roots, source in ((regions, fragments), (excluded, [""] * len(fragments))):
        cursor = 0
        for element in elements:
            if element in roots and element.first >= cursor:
                cursor = element.last
                output[element.first : cursor] = source[element.first : cursor]
    return " ".join("".join(output).split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column by applying :func:`main_text` to the full ``html``, without a shuffle.

    Null, empty and boilerplate-only pages produce empty text. Rows are processed independently,
    so ids and duplicate rows do not affect the result.
    """

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        text_chunks = (
            map(main_text, html[chunk].to_pylist()) for chunk in slices(html)
        )
        return pa.concat_arrays([pa.array(texts, pa.string()) for texts in text_chunks])

    return pages.withColumn("text", extract("html"))
