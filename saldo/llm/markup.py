"""A lenient HTML parser that runs in linear time, even on malformed or deeply nested markup."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

# Void elements (no end tag) and inline elements (no line break) from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# The open elements that each start tag implicitly closes. Any block element closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "option": ("option",),
    **dict.fromkeys(
        [*INLINE_TAGS, *(VOID_TAGS - {"hr"}), "button", "select", "svg"], ()
    ),
}

# Capture groups: skipped non-text element, end tag slash, tag name, attributes.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
       | (script|style|title|textarea|template|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
       | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
       | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
# Python rejects integer strings with thousands of digits, and no code point needs this many.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element. Its text is ``fragments[first:last]``; the counts include descendants."""

    tag: str
    attributes: str
    parent: Element | None
    first: int
    last: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def parse(html: str) -> tuple[list[Element], list[str]]:
    """Parse HTML into elements (body first, in document order) and decoded text fragments.

    A space fragment marks a block boundary. Of each element's counts, only ``chars`` is populated,
    and it covers only the text directly inside the element.
    """
    body = Element("body", "", None, 0)
    elements, fragments = [body], []
    stack = [body]
    block_stack = [body]
    open_tags = defaultdict(int)

    def close_tag(tag: str) -> None:
        while True:
            element = stack.pop()
            element.last = len(fragments)
            open_tags[element.tag] -= 1
            if element is block_stack[-1]:
                block_stack.pop()
                fragments.append(" ")
            if element.tag == tag:
                return

    tokens = [None, None, None, None, *_MARKUP.split(html)]
    for slash, tag, attributes, text in zip(
        tokens[1::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        tag = tag and tag.lower()
        if tag in (None, "html", "head", "body"):
            pass
        elif slash and open_tags[tag]:
            close_tag(tag)
        elif slash:
            fragments.append("" if tag in INLINE_TAGS else " ")
        else:
            while block_stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                close_tag(block_stack[-1].tag)
            element = Element(tag, attributes, stack[-1], len(fragments))
            if tag not in INLINE_TAGS:
                block_stack.append(element)
                fragments.append(" ")
            elements.append(element)
            stack.append(element)
            open_tags[tag] += 1
            if tag in VOID_TAGS or (open_tags["svg"] and attributes.endswith("/")):
                close_tag(tag)
        if text:
            if "&" in text:
                text = unescape(_OVERSIZED_CHAR_REF.sub("�", text))
            fragments.append(text)
            stack[-1].chars += len(text.strip())
    close_tag("body")
    return elements, fragments
