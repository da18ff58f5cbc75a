"""Main text of web pages, by deducing the template that a host's pages share.

A page is a sequence of tokens: text blocks with the tags around them.  Tokens of
a host that occur equally often on each of its pages share an occurrence vector;
such an equivalence class, if it is large and occurs on nearly all pages, may belong
to the template.  Classes whose tokens keep their order and that lie within one
another's slots are nested into the template.  What fills its slots is page content.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.storage import text_slices

#: Elements without page text, and elements around an article but not of it.
SILENT = frozenset("script style noscript template svg iframe object canvas textarea select head title".split())
#: Of these, an unclosed one hides what follows.
OPAQUE = frozenset("script style textarea title noscript".split())
AROUND = frozenset("nav header footer aside button menu dialog".split())
ARTICLE = frozenset(("article", "main"))
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
#: Words in class, id or role attributes that mark parts around an article.
AROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|sidebar|footer|masthead|"
    r"comments?|disqus|respons\w*|cookies?|consent|notice|popup|modal|newsletter|subscri\w*|share|sharing|social|"
    r"related|recommend\w*|widget|login|signup|search|contentinfo|complementary|navigation|header)(?:$|[\s_-])", re.IGNORECASE)
#: Names of parts that hold articles of their own, such as comments or teasers; a layout's name only mentions them ("no-sidebar").
OTHER_ARTICLES = re.compile(r"(?:^|\s)(?:comments?|disqus|related|recommend\w*|sidebar|widget|ads?|promo\w*|sponsor\w*|footer)(?:$|[\s_-])", re.IGNORECASE)
#: A tag that is not closed ends where the next one begins, so no part of a page is read over and over.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^<>]*>"
    r"|<(/?)([A-Za-z][^\s/<>]*+)((?:[^<>\"']|<(?![A-Za-z/!?])|\"[^\"]*\"|'[^']*')*+)>", re.DOTALL)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
SPACE = re.compile(r"\s+")

#: A class is template if it has at least so many tokens and occurs on such a share of at least so many pages.
LEAST_TOKENS, LEAST_SHARE, LEAST_PAGES = 2, 0.9, 5
#: Hosts with more pages are dealt to several tasks.  The number grows with the corpus, so that there are never over MOST_HOT such hosts.
PART_PAGES, MOST_HOT = 200, 100_000


class Block(NamedTuple):
    """A text block, a digest of the path of tags to it, and whether it lies in an article or in a part around one."""

    text: str
    path: str
    article: bool
    around: bool


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, with character references decoded and white space collapsed.

    Unclosed and misnested tags are tolerated: an end tag closes the nearest open
    element of its name, and is ignored without one.  Names and forms mark no part
    around an article if the element is or holds the article.
    """
    from xxhash import xxh3_64_hexdigest

    found: list[Block] = []
    open_tags: list[tuple[str, str, bool, bool, int]] = []  # tag, path, in article, around it, nearest of the named
    named: list[list[int]] = []  # the next one outside, what it must hold to count as layout, and holds: 1 an article, 2 the main part
    nearest: list[int] = []  # of every block
    parts: list[str] = []
    opened: Counter[str] = Counter()
    endless: set[str] = set()  # elements without another end tag
    at = 0

    def flush() -> None:
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            _, path, article, around, name = open_tags[-1] if open_tags else ("", "", False, False, -1)
            found.append(Block(text, path, article, around))
            nearest.append(name)

    while True:
        m = TOKEN.search(page, at)
        parts.append(page[at: m.start() if m else len(page)])
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag not in INLINE:
            flush()
        if m[1]:
            if opened[tag]:
                while True:
                    closed = open_tags.pop()[0]
                    opened[closed] -= 1
                    if closed == tag:
                        break
        elif tag in SILENT and not m[3].endswith("/"):
            end = None if tag in endless else re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            if end:
                at = end.end()
            elif tag in OPAQUE:
                at = len(page)
            else:
                endless.add(tag)
        elif tag not in VOID and tag not in INLINE:
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and open_tags and open_tags[-1][0] == tag:
                open_tags.pop()
                opened[tag] -= 1
            _, path, article, around, name = open_tags[-1] if open_tags else ("", "", False, False, -1)
            names = " ".join("".join(x) for x in NAMES.findall(m[3]))
            inside = article or tag in ARTICLE
            out = around or (tag in AROUND and not (tag == "header" and article))
            if tag in ARTICLE:
                holder, holds = name, 2 if tag == "main" else 1
                while holder >= 0 and named[holder][2] < holds:
                    named[holder][2] = holds
                    holder = named[holder][0]
            elif tag == "form" or tag not in ("html", "body") and names and AROUND_NAMES.search(names):
                named.append([name, 2 if OTHER_ARTICLES.search(names) else 1, 0])
                name = len(named) - 1
            open_tags.append((tag, xxh3_64_hexdigest(f"{path}/{tag}".encode("utf-8", "replace")), inside, out, name))
            opened[tag] += 1
    flush()
    apart: list[bool] = []
    for outside, least, holds in named:
        apart.append(holds < least or outside >= 0 and apart[outside])
    marked = [b._replace(around=True) if name >= 0 and apart[name] else b for b, name in zip(found, nearest, strict=True)]
    # Names that leave nothing of a page are wrong about its article.
    return marked if any(not b.around for b in marked) else [b if b.article else m for b, m in zip(found, marked, strict=True)]


def token_hashes(found: list[Block]) -> list[int]:
    """One number per block for its path and text."""
    from xxhash import xxh3_64_intdigest

    return [xxh3_64_intdigest(f"{b.path}\n{b.text}".encode("utf-8", "replace")) >> 1 for b in found]


def host_of(url: Column) -> Column:
    """The host of an address in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def page_tokens(pages: DataFrame) -> DataFrame:
    """(host, token, times, first place, page) for every distinct token of every page, without those in a marked article."""
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            found = [np.unique(np.array(token_hashes([b for b in blocks(page or "") if not b.article]), np.int64), return_index=True, return_counts=True)
                     for page in batch.column(2).to_pylist()]
            owner = pa.array(np.repeat(np.arange(len(found)), [len(t) for t, _, _ in found]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owner), batch.column(1).take(owner),
                 *(pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found, strict=True))], ["page", "host", "token", "place", "times"])

    return pages.select("page", "host", "html").mapInArrow(tokens, "page long, host string, token long, place long, times long")


def host_templates(pages: DataFrame) -> DataFrame:
    """The classes of every host that shows a template, each with its tokens in page order: (host, template array).

    An occurrence vector is folded into one number that does not depend on the
    order of pages, so it is built by partial aggregation; a host with a third of
    all pages makes no hot task.  Tokens that keep their order on all pages have the
    same order in the sums of their first places.
    """
    vectors = page_tokens(pages).groupBy("host", "token").agg(
        F.count(F.lit(1)).alias("support"), F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.sum("place").alias("place"))
    classes = vectors.filter(F.col("support") >= LEAST_PAGES).groupBy("host", "vector", "support").agg(
        F.sort_array(F.collect_list(F.struct("place", "token"))).getField("token").alias("tokens"))
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("n_pages"))
    return (classes.filter(F.size("tokens") >= LEAST_TOKENS).join(sizes, "host").filter(F.col("support") >= LEAST_SHARE * F.col("n_pages"))
            .groupBy("host").agg(F.collect_list("tokens").alias("template")))


def nested_template(tokens: Sequence[int], classes: Collection[Sequence[int]]) -> list[bool]:
    """Which of a page's tokens belong to the template that its valid classes form.

    A class is valid if its tokens come in their order, once or over and over, and each
    such round lies within one slot of any other class around it.  Of two classes that
    cross, the one with fewer tokens is left out; its tokens are content.
    """
    ordered = list(classes)
    role = {token: (c, n) for c, members in enumerate(ordered) for n, token in enumerate(members)}
    valid, due = [True] * len(ordered), [0] * len(ordered)
    unfinished: list[int] = []  # classes within a round, the innermost last
    for token in tokens:
        c, n = role.get(token, (-1, 0))
        if c < 0 or not valid[c]:
            continue
        if n != due[c]:
            valid[c] = False
            continue
        if n == 0:
            unfinished.append(c)
        while unfinished[-1] != c:
            inner = unfinished[-1]
            if valid[inner] and len(ordered[inner]) > len(ordered[c]):
                valid[c] = False
                break
            valid[inner] = False
            unfinished.pop()
        if valid[c]:
            due[c] = (n + 1) % len(ordered[c])
            if not due[c]:
                unfinished.pop()
    return [token in role and valid[role[token][0]] and not due[role[token][0]] for token in tokens]


def slot_text(page: str, template: Collection[Sequence[int]]) -> str:
    """Text of the page's content slots, one line per block.

    Blocks of the template and of parts around the article are left out.  If the
    page marks its article, only that counts, and all of it: a host may serve many
    near copies of one article.
    """
    found = blocks(page)
    article = [b.text for b in found if b.article and not b.around]
    if article:
        return "\n".join(article)
    outside = [b for b in found if not b.article]
    shared = nested_template(token_hashes(outside), template) if template else [False] * len(outside)
    return "\n".join(b.text for b, fixed in zip(outside, shared, strict=True) if not fixed and not b.around)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page, from its whole HTML; null counts as empty.

    Pages without address form one host.  Repeated rows are each returned.
    """
    slim = pages.select(F.col("page_id").cast("long").alias("page"), "url", host_of(F.col("url")).alias("host"), F.col("html").cast("string"))
    # The pages of large hosts are spread over parts of equal size, each with its own copy of the short template.
    part_pages = max(PART_PAGES, slim.count() // MOST_HOT)
    large = F.broadcast(slim.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / part_pages).cast("int").alias("parts")).filter("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    spread = slim.join(large, "host", "left").withColumn("part", F.pmod(F.xxhash64("page", "url"), parts).cast("int"))
    templates = host_templates(slim).join(large, "host", "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    joined = spread.join(templates, ["host", "part"], "left").select("page", "url", "html", "template")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [slot_text(page or "", template or ()) for page, template in
                     zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return joined.mapInArrow(extract, "page_id long, url string, text string")


def run_extract_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    found = extract_main_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
