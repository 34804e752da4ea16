"""A small tolerant reader of HTML: elements and runs of text, with what a browser would close closed."""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

# Elements that don't end a line of text. Others start a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr img br".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# The content of these is not markup.
RAW = {tag: re.compile(rf"</{tag}\b[^>]*>?", re.I) for tag in "script style textarea title iframe xmp noembed".split()}
# An opening tag ends open elements of the first kind, if none of the second kind is open inside.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
# A stray end tag doesn't reach out of these.
BOUNDS = frozenset(("article", "main", "table", "td", "th", "body"))
# Elements nested deeper than this are read as part of the one around them; no text is lost.
DEPTH = 200

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.S,
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


class Element:
    """A tag with its names (class, id and role), and the elements and texts in it."""

    __slots__ = ("tag", "kind", "inline", "children", "linked")

    def __init__(self, tag: str, kind: str, inline: bool = False):
        self.tag, self.kind, self.inline = tag, kind, inline
        self.children: list[Element | str] = []
        # Characters of own text that lie in links.
        self.linked = 0


@lru_cache(maxsize=50_000)
def kind_of(tag: str, attributes: str) -> str:
    """The tag, and its names in alphabetical order after dots. Names with digits differ by page and are left out."""
    names = {n for value in NAMES.findall(attributes) for n in re.split(r"[\s\"'/]+", value) if n}
    return ".".join([tag, *sorted(n for n in names if not any(c.isdigit() for c in n))])


def parse(html: str, notable) -> Element:
    """The tree of a page. Inline elements leave no trace, except those whose kind is ``notable``."""
    root = Element("", "")
    stack, run, linked, in_link = [root], [], 0, False

    def close_run() -> None:
        nonlocal run, linked
        if run:
            text = "".join(run)
            if text and not text.isspace():
                stack[-1].children.append(text)
                stack[-1].linked += linked
            run, linked = [], 0

    def close_from(at: int) -> None:
        close_run()
        del stack[at:]

    at = 0
    while at < len(html):
        token = TOKEN.search(html, at)
        start = token.start() if token else len(html)
        if start > at:
            run.append(unescape(html[at:start]))
            linked += in_link * (start - at)
        if not token:
            break
        at = token.end()
        closing, tag, attributes = token.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            in_link = in_link and tag != "a"
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    close_from(i)
                    break
                if stack[i].tag in BOUNDS and tag not in BOUNDS and tag != "html":
                    break
            continue
        kind = kind_of(tag, attributes) if attributes else tag
        inline = tag in INLINE
        if tag == "a":
            in_link = True
        if tag == "br":
            run.append(" ")
        if inline and (tag in EMPTY or not notable(kind)):
            continue
        close_run()
        if not inline:
            in_link = False
            inner = next((i for i in range(len(stack) - 1, 0, -1) if not stack[i].inline), 0)
            if stack[inner].tag == "p":
                close_from(inner)
        if tag in ENDS:
            ended, limits = ENDS[tag]
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in ended:
                    close_from(i)
                    break
                if stack[i].tag in limits:
                    break
        element = Element(tag, kind, inline)
        stack[-1].children.append(element)
        if tag in RAW:
            end = RAW[tag].search(html, at)
            at = end.end() if end else len(html)
        elif tag not in EMPTY and len(stack) < DEPTH and not attributes.endswith("/"):
            stack.append(element)
    close_run()
    return root
