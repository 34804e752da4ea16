"""Main text of pages that the tests build from known articles. All pages and texts here are made up."""

import random
from html import escape

from cartlens.llm import page_text
from cartlens.llm.markup import parse

SCHEMA = "host string, page_id long, url string, html string, text int, rule string"


def extract(spark, pages):
    rows = [("x", i, url, html, 1, "y") for i, (url, html) in enumerate(pages)]
    found = page_text.extract_text(spark.createDataFrame(rows, SCHEMA).repartition(3)).orderBy("page_id").collect()
    assert [r["url"] for r in found] == [url for url, _ in pages]
    assert [r["n_chars"] for r in found] == [len(r["text"]) for r in found]
    return [r["text"] for r in found]


def sentence(rng, n=12):
    return " ".join("".join(rng.choices("abcdefgé&<", k=rng.randint(2, 8))) for _ in range(n)) + "."


def plain_site(rng, title, paragraphs):
    body = "".join(f"<p>{escape(p)}" + rng.choice(["</p>", "\n", "</p>\n"]) for p in paragraphs)
    comments = "".join(f'<li class="comment"><p>{sentence(rng)}</p></li>' for _ in range(rng.randint(0, 3)))
    return f"""<!doctype html><html><head><title>{escape(title)}</title><style>p > b {{}}</style>
      <script>if (a < b) document.write("<article><p>no</p></article>")</script></head><body class="with-sidebar">
      <header><h1>The Site</h1></header><nav><ul><li><a href="/">{sentence(rng, 2)}</a></ul></nav>
      <div class="cookie-notice">We use cookies {rng.random()}</div>
      <article id="post-{rng.randint(1, 99)}"><h1>{escape(title)}</h1>{body}
      <div class="ad">{sentence(rng)}</div><form><input name=q><button>Send</button></form>
      <section id="comments"><h3>Comments</h3><ul>{comments}</ul></section></article>
      <aside>{sentence(rng)}</aside><footer>&copy; {rng.random()}</footer>""" + rng.choice(["", "</body></html>"])


def unnamed_site(rng, title, paragraphs):
    """A site without telling tags or names: only the wrapper shows where the articles are."""
    body = "".join(f"<p>{escape(p)}</p>" for p in paragraphs)
    menu = "".join(f'<div><a href="{i}">{sentence(rng, 2)}</a></div>' for i in range(4))
    return f"""<div class="x1">{menu}</div><div class="x2"><div class="q"><h2>{escape(title)}</h2>{body}
      <div class="z">Write to us at any time with your questions</div></div></div><div class="x3">All rights reserved</div>"""


def test_articles_come_back_whole(spark):
    rng = random.Random(4)
    pages, expected = [], []
    for i in range(60):
        title, paragraphs = sentence(rng, 4), [sentence(rng, 40) for _ in range(rng.randint(2, 6))]
        site = (plain_site, unnamed_site)[i % 2]
        pages.append((f"https://{site.__name__}.example/{i}", site(rng, title, paragraphs)))
        expected.append("\n\n".join([title, *paragraphs]))
    assert extract(spark, pages) == expected


def test_odd_pages(spark):
    long_text = "word " * 300_000
    cases = [
        (None, "<p>a  b&amp;c<br>d</p>", "a b&c d"),
        ("no host", "<article>one<p>two<p>three <b>f</b>our</article>", "one\n\ntwo\n\nthree four"),
        ("http://e.example/1", None, ""),
        ("http://e.example/2", "", ""),
        ("http://e.example/3", "just text, 1 < 2 &lt; 3", "just text, 1 < 2 < 3"),
        ("http://f.example/", "<div>" * 5_000 + "deep", "deep"),
        ("http://g.example/", f"<main><p>{long_text}</main>", long_text.strip()),
        ("http://h.example/", "<!-- <p>gone</p> --><p title='a>b' class=x>kept</p><script>never closed", "kept"),
        ("http://i.example/", "<nav><a href=/>menu</a></nav>", ""),
    ]
    assert extract(spark, [c[:2] for c in cases]) == [c[2] for c in cases]
    assert extract(spark, []) == []


def test_equal_pages_keep_their_text(spark):
    page = "<body><article><h1>Same</h1><div>again and again</div></article><footer>end</footer></body>"
    assert set(extract(spark, [("http://copies.example/", page)] * 40)) == {"Same\n\nagain and again"}


def test_wrappers_find_optional_and_repeated_parts():
    def wrapper(html):
        return page_text.page_wrapper(parse(html, page_text._is_aside))

    both = wrapper("<dl><dt>a<dd>b<dt>c<dd>d</dl><h1>x</h1><p>same</p>")
    both.absorb(wrapper("<dl><dt>a<dd>b<dt>c<dd>d<dt>e<dd>f</dl><p>same</p><p>other</p><hr>"))
    dl, h1, p, hr = both.parts
    assert dl.parts[0].many and dl.parts[0].kind == "(dt dd)"
    assert h1.optional and hr.optional and not p.optional and p.many
    assert p.parts[0].text == page_text.VARIES != h1.parts[0].text
