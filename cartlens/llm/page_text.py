"""The main text of web pages, by wrappers that are inferred from all pages of a host.

A wrapper is the common pattern of the pages: elements in order, some optional, some repeated, with
texts that are always the same and slots whose text varies. Aligning the pages of a host one after
another gives its wrapper. It shows which part of the page holds the articles, and which texts in it
belong to the site.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.common import read_table, written
from cartlens.llm.markup import Element, parse
from cartlens.llm.url_filter import host_of

# Elements that never hold the text of an article.
ASIDE_TAGS = frozenset(
    "aside audio button canvas dialog embed footer form head iframe input map menu nav noembed noscript object script"
    " select style svg template textarea title video xmp".split()
)
# Words in the class, id or role of an element that say the same.
ASIDE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist comments"
    " complementary"
    " consent contentinfo cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice notices"
    " notification overlay pager pagination popup promo promoted promotion related replies reply search share sharing"
    " sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Elements that make up running text, so the ones beside them belong to the same text.
PROSE = HEADINGS | frozenset("blockquote dd dl dt figure li ol p pre table ul".split())

# A text that is the same on at least this many pages, among others that vary, belongs to the site.
SITE_PAGES = 5
# Longest group of different siblings that is recognized as repeated.
PATTERN = 8
# Wrappers that a task holds before it passes them on.
HELD_HOSTS = 5_000
# Rules of at most this many bytes in all are broadcast to the pages.
BROADCAST_BYTES = 32 << 20

VARIES = -1
TEXT = "#"


@lru_cache(maxsize=50_000)
def _is_aside(kind: str) -> bool:
    """Whether the names of an element say that it stands beside the article."""
    names = kind.partition(".")[2]
    return bool(names) and not ASIDE_WORDS.isdisjoint(
        w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)
    )


@lru_cache(maxsize=50_000)
def _is_header(kind: str) -> bool:
    tag, _, names = kind.partition(".")
    return tag == "header" or "header" in re.split(r"[^a-z]+", names.lower())


class Part:
    """A part of a wrapper: an element, a text (kind ``#``) or a group of siblings (kind in brackets)."""

    __slots__ = ("kind", "parts", "text", "pages", "chars", "linked", "optional", "many")

    def __init__(self, kind, parts=(), text=0, pages=1, chars=0, linked=0, optional=False, many=False):
        self.kind, self.parts, self.text = kind, list(parts), text
        self.pages, self.chars, self.linked = pages, chars, linked
        self.optional, self.many = optional, many

    @property
    def tag(self) -> str:
        return self.kind.partition(".")[0]

    def packed(self) -> list:
        return [self.kind, [p.packed() for p in self.parts], self.text, self.pages, self.chars, self.linked,
                self.optional, self.many]

    @classmethod
    def unpacked(cls, row: list) -> Part:
        return cls(row[0], [cls.unpacked(p) for p in row[1]], *row[2:])

    def absorb(self, other: Part, same_page: bool = False) -> None:
        """Widen this part so that it also covers ``other``."""
        self.pages = max(self.pages, other.pages) if same_page else self.pages + other.pages
        self.chars += other.chars
        self.linked += other.linked
        self.optional |= other.optional
        self.many |= other.many
        if self.text != other.text:
            self.text = VARIES
        self.parts = _aligned(self.parts, other.parts, same_page)


def _aligned(ours: list[Part], theirs: list[Part], same_page: bool) -> list[Part]:
    """Both lists as one: parts of equal kind unite, in order, and the rest becomes optional."""
    if [p.kind for p in ours] == [p.kind for p in theirs]:
        for a, b in zip(ours, theirs, strict=True):
            a.absorb(b, same_page)
        return ours
    # common[i][j]: most parts that ours[i:] and theirs[j:] share.
    common = [[0] * (len(theirs) + 1) for _ in range(len(ours) + 1)]
    for i in range(len(ours) - 1, -1, -1):
        for j in range(len(theirs) - 1, -1, -1):
            same = ours[i].kind == theirs[j].kind
            common[i][j] = common[i + 1][j + 1] + 1 if same else max(common[i + 1][j], common[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(ours) or j < len(theirs):
        if i < len(ours) and j < len(theirs) and ours[i].kind == theirs[j].kind:
            ours[i].absorb(theirs[j], same_page)
            out.append(ours[i])
            i, j = i + 1, j + 1
            continue
        if j == len(theirs) or (i < len(ours) and common[i + 1][j] >= common[i][j + 1]):
            part, i = ours[i], i + 1
        else:
            part, j = theirs[j], j + 1
        part.optional = True
        out.append(part)
    return out


def _folded(parts: list[Part]) -> list[Part]:
    """The same siblings with repeats in a row as one repeated part or group."""
    kinds = [p.kind for p in parts]
    out, at = [], 0
    while at < len(parts):
        for length in range(1, min(PATTERN, (len(parts) - at) // 2) + 1):
            pattern = kinds[at : at + length]
            end = at + length
            while kinds[end : end + length] == pattern:
                end += length
            if end > at + length:
                break
        else:
            out.append(parts[at])
            at += 1
            continue
        first = parts[at] if length == 1 else Part(f"({' '.join(pattern)})", parts[at : at + length])
        for i in range(at + length, end, length):
            first.absorb(parts[i] if length == 1 else Part(first.kind, parts[i : i + length]), same_page=True)
        first.many = True
        out.append(first)
        at = end
    return out


def text_key(text: str) -> int:
    return zlib.crc32(" ".join(text.split()).encode("utf-8", "replace"))


def page_wrapper(element: Element) -> Part:
    """The wrapper of a single page."""
    parts = []
    for child in element.children:
        if isinstance(child, str):
            parts.append(Part(TEXT, text=text_key(child), chars=len(child)))
        elif child.tag not in ASIDE_TAGS:
            parts.append(page_wrapper(child))
    return Part(element.kind, _folded(parts), linked=element.linked)


class Rule:
    """Where the pages of a host keep their articles."""

    def __init__(self, root: str, aside: Iterable[str], site_texts: Iterable[int]):
        self.root, self.aside, self.site_texts = root, frozenset(aside), frozenset(site_texts)

    def packed(self) -> str:
        return json.dumps([self.root, sorted(self.aside), sorted(self.site_texts)])


def infer_rule(wrapper: Part) -> Rule:
    """Find the part of a wrapper that holds the articles, and what in it does not belong to them."""
    # Varying text counts; on a single page, or if all pages are equal, any text does.
    varying = any(p.text == VARIES for _, p in _walk(wrapper, ""))

    def mass(part: Part) -> int:
        if part.kind == TEXT:
            return part.chars if part.text == VARIES or not varying else 0
        return sum(mass(p) for p in part.parts)

    total = mass(wrapper)
    aside, found = set(), {"article": [], "main": []}

    def look(part: Part, path: str) -> None:
        for child in part.parts:
            if child.kind == TEXT:
                continue
            here = path if child.kind.startswith("(") else f"{path}/{child.kind}"
            # A page's outer elements may name what stands beside the article, as in "with-sidebar".
            if _is_aside(child.kind) and (child.tag not in ("html", "body", "main") and 2 * mass(child) <= total):
                aside.add(here)
                continue
            if child.tag in found and mass(child):
                found[child.tag].append((mass(child), here))
            look(child, here)

    look(wrapper, "")
    best = max(found["article"] or found["main"], default=None)
    root = best[1] if best else _densest(wrapper, aside, mass)
    inside = [(path, part) for path, part in _walk(wrapper, "") if f"{path}/".startswith(f"{root}/")]
    if not best:
        # Without a tag that marks the article, lists of links beside the text are menus.
        aside |= {
            path for path, part in inside
            if path != root and part.tag in ("div", "section", "ul", "table") and 2 * _linked(part) > _chars(part) > 0
        }
    site = {
        part.text for path, part in inside
        if part.kind == TEXT and part.text != VARIES and part.pages >= SITE_PAGES
        and path.rpartition("/")[2].partition(".")[0] not in HEADINGS
    } if any(part.text == VARIES for _, part in inside) else set()
    return Rule(root, (p for p in aside if p.startswith(root)), site)


def _walk(part: Part, path: str) -> Iterator[tuple[str, Part]]:
    """All parts below one with the paths of their elements; a text has the path of its element."""
    for child in part.parts:
        here = path if child.kind[0] in "(#" else f"{path}/{child.kind}"
        yield here, child
        yield from _walk(child, here)


def _chars(part: Part) -> int:
    return part.chars + sum(_chars(p) for p in part.parts)


def _linked(part: Part) -> int:
    return part.linked + sum(_linked(p) for p in part.parts)


def _densest(wrapper: Part, aside: set[str], mass) -> str:
    """Go down while one element holds most of the text and no running text stands beside it."""
    part, path = wrapper, ""
    while True:
        inner = [(mass(c), i) for i, c in enumerate(part.parts) if f"{path}/{c.kind}" not in aside and mass(c)]
        if not inner:
            return path
        most, i = max(inner)
        best = part.parts[i]
        prose = any(part.parts[j].tag in PROSE or part.parts[j].kind[0] in "(#" for _, j in inner)
        if prose or best.many or 3 * most < 2 * sum(m for m, _ in inner):
            return path
        part, path = best, f"{path}/{best.kind}"


def blocks(element: Element, path: str, rule: Rule, headings_only: bool = False) -> Iterator[str]:
    """The blocks of text of an element, in page order, without what stands beside the article."""
    run: list[str] = []
    for child in element.children:
        if isinstance(child, str):
            if not headings_only and not (rule.site_texts and text_key(child) in rule.site_texts):
                run.append(child)
            continue
        here = f"{path}/{child.kind}"
        dropped = child.tag in ASIDE_TAGS or here in rule.aside
        if dropped and child.inline:
            continue
        if run:
            yield " ".join("".join(run).split())
            run = []
        if not dropped:
            only = (headings_only or _is_header(child.kind)) and child.tag not in HEADINGS
            yield from blocks(child, here, rule, only)
    if run:
        yield " ".join("".join(run).split())


def _roots(element: Element, path: str, root: str) -> Iterator[tuple[Element, str]]:
    if path == root:
        yield element, path
        return
    for child in element.children:
        if isinstance(child, Element) and f"{root}/".startswith(f"{path}/{child.kind}/"):
            yield from _roots(child, f"{path}/{child.kind}", root)


@lru_cache(maxsize=1_000)
def _read_rule(packed: str) -> Rule:
    return Rule(*json.loads(packed))


def extract(html: str | None, packed_rule: str | None) -> str:
    """The main text of a page by its host's rule, or by the page alone without one that fits."""
    if not html:
        return ""
    page = parse(html, _is_aside)
    rule = _read_rule(packed_rule) if packed_rule else None
    roots = list(_roots(page, "", rule.root)) if rule else []
    if not roots:
        rule = infer_rule(page_wrapper(page))
        roots = list(_roots(page, "", rule.root))
    return "\n\n".join(b for element, path in roots for b in blocks(element, path, rule) if b)


def _wrappers_of_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, Part] = {}
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            for row in batch.slice(at, 256).to_pylist():
                page = page_wrapper(parse(row["html"] or "", _is_aside))
                if row["host"] in held:
                    held[row["host"]].absorb(page)
                else:
                    held[row["host"]] = page
            if len(held) > HELD_HOSTS:
                yield _packed(held)
                held = {}
    yield _packed(held)


def _packed(held: dict[str, Part]) -> pa.RecordBatch:
    columns = [pa.array(held, pa.string()), pa.array([json.dumps(p.packed()) for p in held.values()], pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["host", "wrapper"])


def _united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host, of rows sorted by host."""
    host, wrapper = None, None
    for batch in batches:
        for row in batch.to_pylist():
            part = Part.unpacked(json.loads(row["wrapper"]))
            if row["host"] == host:
                wrapper.absorb(part)
            else:
                if wrapper:
                    yield _packed({host: wrapper})
                host, wrapper = row["host"], part
    if wrapper:
        yield _packed({host: wrapper})


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of each ``host``, of all its pages (``host``, ``html``).

    Each task aligns its own pages. The partial wrappers of a host then unite in two steps, so that
    a large host's don't all meet in one task.
    """
    schema = "host string, wrapper string"
    partial = pages.mapInArrow(_wrappers_of_pages, schema)
    spread = partial.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(32)))
    united = spread.repartition("host", "part").sortWithinPartitions("host", "wrapper").select("host", "wrapper")
    united = united.mapInArrow(_united, schema)
    return united.repartition("host").sortWithinPartitions("host", "wrapper").mapInArrow(_united, schema)


def host_rules(pages: DataFrame) -> DataFrame:
    """Columns ``host`` and ``rule``: where each host keeps its articles."""

    def infer(batches):
        for batch in batches:
            rules = [infer_rule(Part.unpacked(json.loads(w))).packed() for w in batch.column("wrapper").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(rules, pa.string())], ["host", "rule"])

    return written(host_wrappers(pages).mapInArrow(infer, "host string, rule string"), "page_rules")


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each page (``page_id``, ``url``, ``html``): ``page_id``, ``url``, ``text``, ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are left
    out, and so are texts in the article's place that all pages of a host share. The rest is whole:
    character references are decoded, white space inside a block is one space, and an empty line
    separates blocks. A null or empty page has an empty text. Pages without a host in their URL are
    read each by itself. Repeated rows have equal texts, and other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    rules = host_rules(pages.where("host != ''").select("host", "html"))
    size = rules.agg(F.sum(F.length("rule") + F.length("host"))).first()[0] or 0
    known = pages.join(F.broadcast(rules) if size <= BROADCAST_BYTES else rules, "host", "left")

    def read(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                pairs = zip(rows.column("html").to_pylist(), rows.column("rule").to_pylist(), strict=True)
                texts = pa.array([extract(html, rule) for html, rule in pairs], pa.string())
                yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), texts], ["page_id", "url", "text"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    texts = known.select("page_id", "url", "html", "rule").mapInArrow(
        read, f"page_id {kinds['page_id']}, url {kinds['url']}, text string"
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages"))
