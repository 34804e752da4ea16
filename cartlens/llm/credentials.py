"""Search for credentials: single secrets, and weaker parts that only count next to their counterparts."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.common import read_table, texts

# Secrets that count on their own: pattern, group that must be long enough, and its least length.
SINGLE = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I
        ),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}"), 0, 32),
}

# A wrapped key goes on after a line break, real or written as \\n, with lines of its own.
_BREAK = r"(?:\r?\n[ \t]*+|(?:\\r)?\\n)"
_LINE_END = r"""(?=[ \t]*+(?:[\r\n]|\Z)|["'\\])"""
_LAST_LINE = rf"""{_BREAK}(?:(?=[A-Za-z+/_-]*+[0-9=])[A-Za-z0-9+/_=-]{{1,19}}+{_LINE_END}|[A-Za-z0-9+/_=-]{{1,19}}+(?=["']|{_BREAK}-----END))"""

# Parts that are weak evidence: an account name, an address, or a long mixed string.
WEAK = {
    "identifier": re.compile(
        r"""\b(?:user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}"""
        r"""|(?<=://)[\w.+-]+(?=:[^\s/@]+@)""",
        re.A | re.I,
    ),
    "endpoint": re.compile(
        r"""\b(?:[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]{4,}|(?:host(?:name)?|endpoint|server)["']?\x20*[:=]\x20*["']?[\w.:/-]{4,})""",
        re.A | re.I,
    ),
    "random": re.compile(
        r"(?:(?<![A-Za-z0-9+/_=-])(?!(?<=\\)n)|(?<=\\n))[A-Za-z0-9+/_=-]{20,}+"
        rf"(?:{_BREAK}[A-Za-z0-9+/_=-]{{20,}}+{_LINE_END})*+(?:{_LAST_LINE})?+"
    ),
}

# What stands before a string and says that it is a secret: a field's name, a key block or the account in an address.
SAYS_SECRET = re.compile(
    r"""(?:(?:key|secret|credential|passw|passphrase|pwd|token|auth|bearer)[\w.-]*["']?[\s:=(]*["']?(?:bearer\s+|basic\s+)?"""
    rf"""|KEY-----{_BREAK}|://[^\s/@:]*:)\Z""",
    re.A | re.I,
)
# And what says that it is something else.
SAYS_OTHER = re.compile(
    r"""(?:public_?key|_?id|etag|trace|span|request|session|version|revision|commit|build|image|img|photo|avatar|icon|file|document"""
    r"""|name|path|src|href|url|link|hash|digest|checksum|sha-?\d*|md5|base64)[\w.-]*["']?[\s:=(,]*["']?\Z""",
    re.A | re.I,
)
# Code points before a string that are searched for either.
BEFORE = 80
# A random string changes between capitals, small letters, digits and signs at about two of three
# places, a name made of words at fewer than one of three.
SCRAMBLED = 0.45

KINDS = (*SINGLE, *WEAK)
ROLES = {
    "assign": "secret",
    "access": "identifier",
    "hex": "secret",
    "identifier": "identifier",
    "endpoint": "endpoint",
    "random": "secret",
}
# A weak part counts only if a part of one of these roles is near.
COMPLEMENTS = {"secret": ("identifier", "endpoint"), "identifier": ("secret",), "endpoint": ("secret",)}

# Within a blank-line-separated section, parts belong together if they are in different fields of it,
# or at most this many code points apart.
REACH = 200
FIELD = re.compile(r"""(?:^[ \t]*+(?:-[ \t]++)?|[{,;&?][ \t]*+)["']?[\w.-]++["']?[ \t]*+[:=](?!//)""", re.M)

SPAN_TYPE = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def single_secrets(text: str) -> list[Span]:
    found = []
    for kind, (pattern, group, least) in SINGLE.items():
        found += [Span(kind, *m.span()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return found


def _mixed(value: str) -> bool:
    return any(c.isupper() for c in value) and any(c.islower() for c in value) and any(c.isdigit() for c in value)


def _scrambled(value: str) -> bool:
    classes = ["a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else c for c in value]
    return sum(a != b for a, b in zip(classes, classes[1:])) >= SCRAMBLED * len(value)


def possible_partners(text: str, span: Span) -> tuple[str, ...]:
    """The roles that can complete a part.

    A string that is called a secret goes with an account or an address. One without a telling name
    only goes with an account, and only if it looks random; one that is called an id, a file, an image
    or a digest goes with nothing.
    """
    partners = COMPLEMENTS[ROLES[span.kind]]
    if span.kind not in ("random", "hex"):
        return partners
    before, value = text[max(0, span.start - BEFORE) : span.start], text[span.start : span.end]
    name, sign, rest = value.partition("=")
    if rest.strip("="):
        # The string brings its own name along.
        before, value = before + name + sign, rest
    if SAYS_OTHER.search(before):
        return ()
    if SAYS_SECRET.search(before):
        return partners
    return ("identifier",) if span.kind == "hex" or _scrambled(value) else ()


def weak_parts(text: str, known: list[Span]) -> list[Span]:
    """Weak candidates that don't overlap a known secret."""
    known = sorted(known, key=lambda s: s.start)
    starts, ends = [s.start for s in known], list(accumulate((s.end for s in known), max))
    found = []
    for kind, pattern in WEAK.items():
        for m in pattern.finditer(text):
            before = bisect_right(starts, m.end() - 1)
            if (not before or ends[before - 1] <= m.start()) and (kind != "random" or _mixed(m[0])):
                found.append(Span(kind, *m.span()))
    return found


def _overlapped(spans: list[Span], others: list[Span]) -> set[Span]:
    """Those of ``spans`` that share a code point with one of ``others``."""
    others = sorted(others, key=lambda s: s.start)
    starts, ends = [s.start for s in others], list(accumulate((s.end for s in others), max))
    return {s for s in spans if (n := bisect_right(starts, s.end - 1)) and ends[n - 1] > s.start}


def linked_parts(text: str, known: list[Span], weak: list[Span], reach: int = REACH) -> list[Span]:
    """The weak parts with a complementary part in their section: an interval join by binary search.

    Parts are keyed by section, role and the role that they can complement. A string inside an address
    or account name is no secret beside parts of that role, so neither a lone address nor a list of
    them counts. With starts sorted and ends as a running maximum, one search tells whether any part
    lies within reach, and the first and last field of a key whether one lies in another field; so no
    pairs are listed.
    """
    breaks = [m.start() for m in re.finditer(r"\n[^\S\n]*\n", text)]
    fields = [m.start() for m in FIELD.finditer(text)]
    possible = {s: possible_partners(text, s) for s in [*known, *weak]}
    strings = [s for s in weak if ROLES[s.kind] == "secret"]
    inside = {r: _overlapped(strings, [s for s in weak if ROLES[s.kind] == r]) for r in COMPLEMENTS["secret"]}

    def partners(span: Span) -> list[str]:
        return [r for r in possible[span] if span not in inside.get(r, ())]

    def place(span: Span) -> tuple[int, int]:
        """Section and field; a part before the section's first field is in none, -1."""
        section, field = bisect_right(breaks, span.start), bisect_right(fields, span.start) - 1
        return section, field if field >= 0 and (not section or fields[field] > breaks[section - 1]) else -1

    places: dict[tuple[str, str, int], list[Span]] = {}
    for span in sorted([*known, *weak], key=lambda s: s.start):
        for partner in partners(span):
            places.setdefault((ROLES[span.kind], partner, place(span)[0]), []).append(span)
    index = {}
    for key, spans in places.items():
        held = [f for s in spans if (f := place(s)[1]) >= 0]
        index[key] = [s.start for s in spans], list(accumulate((s.end for s in spans), max)), {*held[:1], *held[-1:]}

    def linked(span: Span, role: str) -> bool:
        section, field = place(span)
        starts, ends, held = index.get((role, ROLES[span.kind], section), ((), (), set()))
        before = bisect_right(starts, span.end + reach)
        return (before > 0 and ends[before - 1] >= span.start - reach) or (field >= 0 and bool(held - {field}))

    return [s for s in weak if any(linked(s, role) for role in partners(s))]


def find_secrets(text: str) -> list[Span]:
    """All secrets of a text, by start and then kind."""
    known = single_secrets(text)
    weak = weak_parts(text, known)
    if weak:
        known += linked_parts(text, known, weak)
    return sorted(known, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def redact(text: str, spans: list[Span], mark: str = "[SECRET]") -> str:
    """The text with each run of overlapping spans replaced by a mark."""
    out, at = [], 0
    for span in spans:
        if span.start >= at:
            out += [text[at : span.start], mark]
        at = max(at, span.end)
    return "".join([*out, text[at:]])


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Columns ``doc_id`` and ``spans`` (kind, start, end in code points) for each row of ``documents``.

    Whole texts are searched; a null or empty text has no spans. Only ``doc_id`` (null allowed) and
    ``text`` are read, and a repeated row gives a repeated result.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[s._asdict() for s in find_secrets(t)] for t in texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(SPAN_TYPE))], ["doc_id", "spans"])

    source = documents.select(F.col("doc_id").cast("long"), "text")
    return source.mapInArrow(scan, "doc_id long, spans array<struct<kind string, start long, end long>>")


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by a mark, and ``n_chars`` (if present) to match.

    All rows and columns stay; null texts stay null.
    """

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            old = batch.column(at)
            new = [
                None if missing else redact(t, find_secrets(t))
                for t, missing in zip(texts(old), old.is_null().to_pylist(), strict=True)
            ]
            yield batch.set_column(at, batch.schema.field(at), pa.array(new, old.type))

    out = documents.mapInArrow(clean, documents.schema)
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.char_length("text").cast(kind)))
    return out


def _span_list(spans) -> str:
    return ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in spans)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of those that stand alone, and the list of all."""
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, spans in zip(batch.column("doc_id").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                base = [s for s in spans if s["kind"] in SINGLE]
                n = Counter(s["kind"] for s in base)
                digest = hashlib.sha256(_span_list(base).encode()).hexdigest()
                rows.append((doc_id, *(n[k] for k in SINGLE), digest, _span_list(spans)))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return scan_secrets(read_table(spark, data_dir, "documents")).mapInArrow(report, schema)
