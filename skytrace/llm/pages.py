"""Main text of web pages, by deducing each host's template and extracting the slots that hold prose.

Pages of one host are filled from a template, so the template's tokens occur equally often on every
page. A token is a container element with its place among the containers around and before it, or a block of text with
the kinds of containers around it. For each host, tokens with the same occurrence vector over all pages form a class. Pages with
the same texts count as one, so copies of a page do not look like a template. Vectors are compared by the
number of pages and the combined hashes of (page, count), which tasks combine before the shuffle; so a
host with a third of all pages is no burden. Classes of several tokens on most pages are valid. Their places
nest in each other and so make up the template; a slot is what lies in one of its places and in none further in.

Slots differ in what they are filled with. Summed over the host, prose makes long texts with few links; menus are
links, and adverts and footers are short. The slots with prose are the page's content, without blocks
that the template itself repeats. Text inside navigation, notices, forms, reader comments and the like is left out
by the names of their containers too, unless such a container holds the article. A page's article or main
element, if it has one, is the check on the slots: what it holds is content, and nothing else is.

Pages meet their host's template by a broadcast if there are few hosts. Else pages of one host are spread by a salt.

Results on odd input: null and empty html, and pages without content, give empty text; a null url is a
host of its own; repeated rows give repeated results; unclosed elements end with what contains them; on hosts with
too few pages for a template only the names of containers decide.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skytrace.functions.lookups import row_count_at_most
from skytrace.llm.store import read, stored

#: A template class has this many tokens and is on this many pages, and this share of them, at least.
CLASS_TOKENS, CLASS_PAGES, CLASS_SHARE = 3, 4, 0.5
#: A slot holds prose if it has this share of the text of the host's longest one, and at most this share in links.
PROSE_SHARE, LINK_SHARE = 0.2, 0.5
#: Most hosts whose templates are broadcast, and the parts in which each host is joined beyond that.
BROADCAST_HOSTS, SALTS = 20_000, 64

# Quantifiers never give back what they took and stop at the next tag, so unclosed tags cost no more than others.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^<>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^<>]*+>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
CONTAINERS = frozenset("body article main nav header footer aside form section div ul ol table dialog menu".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dl dt dd tr td th caption pre blockquote figure figcaption address hr details summary button fieldset".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ASIDE = frozenset("nav footer aside form menu dialog button".split())
#: Whole names in a container's class, id or role that mark it as no part of the article.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer login menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo promotion related replies search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)


@dataclass(eq=False)
class Container:
    """A container element; ``aside`` tells whether it is no part of the article.

    ``place`` is a hash of its path with the element's number among its like, ``kind`` of the path alone.
    """

    name: str
    place: int
    kind: int
    above: Container | None = None
    aside: bool = False
    article: bool = False
    size: int = 0
    links: int = 0

    def path(self) -> Iterator[Container]:
        """The container and all that it is in, from the inside out."""
        at: Container | None = self
        while at:
            yield at
            at = at.above


@dataclass
class Page:
    """A page's containers, outer ones first, and its blocks of text with the container that each is in."""

    containers: list[Container]
    blocks: list[tuple[Container, str]]


def _token(text: str) -> int:
    """A token as a signed 64-bit number."""
    return xxh64_intdigest(text) - (1 << 63)


def free_article(page: Page) -> None:
    """Clear the marks around the article, or else around the text of a page that is one form.

    Comments and teasers can be article elements too, so one inside marked containers is the page's
    article only if it is longer than all text outside of them.
    """
    marked, sizes = {id(None): False}, {id(c): c.size for c in page.containers}
    for c in page.containers:
        marked[id(c)] = c.aside or marked[id(c.above)]
    for c in reversed(page.containers):
        if c.above:
            sizes[id(c.above)] += sizes[id(c)]
    outside = sum(len(text) for c, text in page.blocks if not marked[id(c)])
    for names in (("article", "main"), ("form",)):
        inside = [c for c in page.containers if c.name in names and marked[id(c)]]
        longest = max(inside, key=lambda c: sizes[id(c)], default=None)
        if longest and sizes[id(longest)] > outside:
            for container in longest.path():
                container.aside = False
            return


def parsed(text: str) -> Page:
    """The containers and the blocks of text of a page, in order and in linear time."""
    root = Container("", 0, 0)
    page, parts, position, in_link = Page([root], []), [], 0, 0
    open_: list[tuple[str, Container]] = [("", root)]
    names_open: Counter[str] = Counter()
    siblings: Counter[int] = Counter()

    def close_block() -> None:
        nonlocal in_link
        block = " ".join(html.unescape("".join(parts)).split())
        if block:
            holder = open_[-1][1]
            page.blocks.append((holder, block))
            holder.size += len(block)
            holder.links += min(in_link, len(block))
        parts.clear()
        in_link = 0

    link = False
    for match in _MARKUP.finditer(text):
        parts.append(text[position : match.start()])
        in_link += len(parts[-1]) * link
        position = match.end()
        name = (match[3] or "").lower()
        if name == "br":
            parts.append(" ")
        elif name == "a":
            link = not match[2]
        if name not in BLOCKS:
            continue
        close_block()
        if match[2]:
            while names_open[name]:
                closed = open_.pop()[0]
                names_open[closed] -= 1
                if closed == name:
                    break
        elif name in CONTAINERS:
            names = [name.lower() for value in _NAMES.findall(match[4]) for name in value.strip("\"'").split()]
            parent = open_[-1][1]
            label = f"{name} {' '.join(names)}"
            like = _token(f"{parent.place} {label}")
            siblings[like] += 1
            if name in ("article", "main"):
                for holder in parent.path():
                    if holder.article:
                        break
                    holder.aside = holder.aside and holder.name != "form"
            aside = name in ASIDE or name == "header" and not parent.article or not ASIDE_WORDS.isdisjoint(names)
            article = parent.article or name in ("article", "main")
            page.containers.append(Container(name, _token(f"{like} {siblings[like]}"), _token(f"{parent.kind} {label}"), parent, aside and name != "body", article))
            if not match[4].endswith("/"):
                open_.append((name, page.containers[-1]))
                names_open[name] += 1
    parts.append(text[position:])
    close_block()
    free_article(page)
    for c in page.containers[1:]:
        c.aside = c.aside or c.above.aside
    return page


def main_text(text: str | None, template: dict[int, bool] | None = None) -> str:
    """The content of a page, its blocks joined by an empty line.

    ``template`` has the tokens of the host's template: for a place whether its slot holds prose.
    """
    page, template = parsed(text or ""), template or {}
    slots: dict[int, bool] = {}
    for c in page.containers:
        slots[id(c)] = template.get(c.place, slots.get(id(c.above), True))
    article = [block for c, block in page.blocks if c.article and not c.aside]
    prose = [block for c, block in page.blocks if slots[id(c)] and not c.aside and _token(f"{c.kind} {block}") not in template]
    return "\n\n".join(article or prose)


def templates(pages: DataFrame) -> DataFrame:
    """(host, template): each host's template as a map from token to whether it is a slot with prose."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, text in zip(*(column.to_pylist() for column in batch.columns)):
                page = parsed(text or "")
                # What the page says apart from its menus and adverts, which may differ between copies.
                key = _token("\n".join(block for c, block in page.blocks if not c.aside))
                rows += [(host, key, c.place, 1, c.size, c.links) for c in page.containers]
                texts = Counter(_token(f"{c.kind} {block}") for c, block in page.blocks if not c.aside)
                rows += [(host, key, token, count, 0, 0) for token, count in texts.items()]
            kinds = (pa.string(), *[pa.int64()] * 5)
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            if columns:
                yield pa.RecordBatch.from_arrays(columns, ["host", "page", "token", "count", "size", "links"])

    seen = pages.select("host", "html").mapInArrow(run, "host string, page long, token long, count long, size long, links long")
    # Copies can differ in their menus: the highest count of a token stands for all of them.
    seen = seen.groupBy("host", "page", "token").agg(*(F.max(name).alias(name) for name in ("count", "size", "links")))
    vectors = seen.groupBy("host", "token").agg(
        F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page", "count")).alias("vector"), F.sum("size").alias("size"), F.sum("links").alias("links")
    )
    tokens = F.collect_list(F.struct("token", "size", "links")).alias("tokens")
    classes = vectors.where(F.col("pages") >= CLASS_PAGES).groupBy("host", "pages", "vector").agg(tokens)
    classes = stored(classes, "classes")
    # Every page has the root, so the largest class tells how many pages there are.
    sizes = classes.groupBy(F.col("host").alias("_host")).agg(F.max("pages").alias("all"))
    valid = classes.where(F.size("tokens") >= CLASS_TOKENS).join(sizes, F.col("host").eqNullSafe(F.col("_host")))
    valid = valid.where(F.col("pages") >= CLASS_SHARE * F.col("all"))
    found = valid.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("tokens"))
    found = found.withColumn("longest", F.array_max(F.transform("tokens", lambda token: token["size"] - token["links"])))
    prose = lambda t: (t["size"] - t["links"] >= PROSE_SHARE * F.col("longest")) & (t["links"] <= LINK_SHARE * t["size"])
    return found.select("host", F.map_from_entries(F.transform("tokens", lambda t: F.struct(t["token"], prose(t)))).alias("template"))


def extracted(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page (page_id, url, html)."""
    hosted = pages.select("page_id", "url", "html", F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1)), F.lit("")).alias("host"))
    found = stored(templates(hosted), "templates")
    if row_count_at_most(found, BROADCAST_HOSTS):
        joined = hosted.join(F.broadcast(found), "host", "left")
    else:
        found = found.select("*", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
        salted = hosted.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int"))
        joined = salted.join(found, ["host", "salt"], "left")

    @F.arrow_udf("string")
    def text(page: pa.Array, template: pa.Array) -> pa.Array:
        return pa.array([main_text(p, dict(t or ())) for p, t in zip(page.to_pylist(), template.to_pylist())], pa.string())

    return joined.select("page_id", "url", text("html", "template").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extracted(read(spark, folder, "pages"))
