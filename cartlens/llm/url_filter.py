"""URL filter: allow and block rules by host and path, and a list of blocked pages behind a Bloom filter.

Everything here is DataFrame and SQL functions.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.common import read_table

RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

# Words in a host name that put its pages on the list of blocked pages.
LISTED_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")

# The filter has this many blocks of four 64-bit words at most, about 3 MB, however long the list is.
FILTER_BLOCKS = 65_536


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; empty without one."""
    host = F.regexp_extract(_after_scheme(F.coalesce(url, F.lit(""))), "^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(F.coalesce(url, F.lit(""))), "^[^/?#]*([^?#]*)", 1)


def canonical(host: Column, path: Column) -> Column:
    """One spelling for the variants of a page: no scheme, www or mobile host, query, fragment or page suffix."""
    page = F.regexp_replace(path, r"(/index)?(\.html?)?/*$", "")
    return F.when(host != "", F.concat(F.regexp_replace(host, r"^(www|m)\.|:(80|443)$", ""), page))


def matching_rule(host: Column, path: Column, rules) -> Column:
    """The longest rule that holds for the host or a parent domain and starts the path, else null."""
    found = [F.lit(None).cast("string")]
    for _, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*reversed(found))


def _block_and_masks(key: Column, blocks: int) -> list[Column]:
    """The filter block of a key and the two bits that it sets in each of the four words."""
    bits = F.xxhash64(F.lit("bits"), key)
    masks = []
    for word in range(4):
        one, two = (F.shiftrightunsigned(bits, 12 * word + shift).bitwiseAND(63) for shift in (0, 6))
        set_bit = [F.call_function("shiftleft", F.lit(1).cast("long"), b.cast("int")) for b in (one, two)]
        masks.append(set_bit[0].bitwiseOR(set_bit[1]).alias(f"mask{word}"))
    return [F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block"), *masks]


def bloom_filter(listed: DataFrame, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """A blocked Bloom filter of column ``page``: a row of four words for each block that has a key."""
    keyed = listed.select(*_block_and_masks(F.col("page"), blocks))
    return keyed.groupBy("block").agg(*(F.bit_or(f"mask{w}").alias(f"word{w}") for w in range(4)))


def judge_urls(pages: DataFrame, listed: DataFrame, rules=RULES, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """Judge each row of ``pages`` (``page_id``, ``url``; other columns are ignored).

    The longest rule that fits decides. Without one, a page is blocked if ``listed`` (one column,
    ``page``, of canonical URLs; nulls and repeats do no harm) holds its canonical URL, else
    allowed. A broadcast Bloom filter of bounded size lets most unlisted pages pass at once; only
    the possible hits meet the list in a hash join, which removes the false ones. A null URL, or one
    without ``://``, has an empty host and path and is allowed. Repeated rows are judged alike.
    """
    host, path = F.col("host"), F.col("path")
    judged = (
        pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        .withColumn("rule", matching_rule(host, path, rules))
        .withColumn("page", F.when(F.col("rule").isNull(), canonical(host, path)))
    )
    listed = listed.where("page IS NOT NULL").distinct()
    probed = judged.select("*", *_block_and_masks(F.col("page"), blocks)).join(
        F.broadcast(bloom_filter(listed, blocks)), "block", "left"
    )
    inside = [F.col(f"word{w}").bitwiseAND(F.col(f"mask{w}")) == F.col(f"mask{w}") for w in range(4)]
    possible = F.coalesce(reduce(Column.__and__, inside) & F.col("page").isNotNull(), F.lit(False))

    by_rule = reduce(
        lambda chain, rule: chain.when(F.col("rule") == rule[1], rule[0]),
        rules[1:],
        F.when(F.col("rule") == rules[0][1], rules[0][0]),
    ) if rules else F.lit(None)
    passed = probed.where(~possible).select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, F.lit("allow")).alias("verdict")
    )
    known = listed.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    hits = probed.where(possible).join(known, "page", "left")
    verdict = F.when(F.col("listed"), "block").otherwise("allow").alias("verdict")
    return passed.unionByName(hits.select("page_id", "host", "path", "rule", verdict))


def pages_of_listed_hosts(pages: DataFrame, words=LISTED_HOST_WORDS) -> DataFrame:
    """Canonical URLs of the pages whose host name has one of the words between dots or dashes."""
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    return pages.where(host.rlike(rf"(^|[.-])({'|'.join(words)})[.-]")).select(canonical(host, path).alias("page"))


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages, pages_of_listed_hosts(pages))


# The same verdicts in DuckDB, over a view of the pages.
FILTER_PAGES_SQL = r"""
WITH parts AS (
    SELECT page_id, CASE WHEN instr(url, '://') > 0 THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest
    FROM pages
), split AS (
    SELECT page_id,
        translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM parts
), keyed AS (
    SELECT *, regexp_replace(host, '^(www|m)\.|:(80|443)$', '', 'g')
        || regexp_replace(path, '(/index)?(\.html?)?/*$', '') AS page
    FROM split
), ruled AS (
    SELECT *, CASE
        WHEN (host = 'example.org' OR host LIKE '%.example.org') AND path LIKE '/en/1%' THEN 'example.org/en/1'
        WHEN (host = 'example.org' OR host LIKE '%.example.org') AND path LIKE '/es/%' THEN 'example.org/es/'
        WHEN (host = 'com' OR host LIKE '%.com') AND path LIKE '/fr/%' THEN 'com/fr/'
        WHEN (host = 'com' OR host LIKE '%.com') AND path LIKE '/de/%' THEN 'com/de/'
        WHEN (host = 'org' OR host LIKE '%.org') AND path LIKE '/%' THEN 'org/'
        END AS rule
    FROM keyed
)
SELECT page_id, host, path, rule, CASE
    WHEN rule IN ('org/', 'com/fr/') THEN 'allow'
    WHEN rule IS NOT NULL THEN 'block'
    WHEN host != '' AND page IN (
        SELECT page FROM ruled WHERE regexp_matches(host, '(^|[.-])(ads|adult|bets|casino|pills|spam)[.-]')
    ) THEN 'block'
    ELSE 'allow' END AS verdict
FROM ruled
"""
