"""Extract the main text of web pages with a wrapper induced from the pages of each host.

Each page's elements form a tree. Its text is read block by block, without
elements that are marked as menus, adverts, comments and the like. Blocks of
one kind in an element form a group, such as its paragraphs or its table cells;
inside an article, all blocks of an element do. Groups of a host's pages are
aligned by the names of the elements around them, and the pages that have the
same text in the same place are counted. The texts that many pages repeat are
the host's wrapper, so pages of other layouts or with missing parts take nothing
away from it. The main text of a page is all its text but the wrapper's.

A text belongs to the wrapper if a tenth of the host's pages have it, and five
pages at least, or all if there are fewer. Pages with equal text count once, so
copies of an article don't make it a part of the wrapper. All pages take part.
Text inside an article element is never the wrapper's: articles may repeat each
other's sections.

Names such as "reviews", and form elements, mark what isn't the article, unless
such an element takes up over half of the page and holds its heading or its only
article: then the whole page stands in it.

If a page has no other text than the wrapper's, nothing can be told from
differences and all of it is returned. NULL and empty pages give an empty text;
pages with a NULL or odd url share a host without a name. Unclosed and badly
nested tags are closed as browsers do it. Other columns of the input are ignored.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from html import unescape
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.llm.common import stored
from gazetteer.session import ship_package
from gazetteer.sources.tables import read_raw

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |<[/!?a-z][^>]*>""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|["'\s])hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
CLASSES = re.compile(r"""\bclass\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym audio b bdi bdo big cite code data del dfn em font i img ins kbd label map mark meter nobr "
                   "object output picture progress q rb rp rt rtc ruby s samp slot small source span strike strong sub sup time "
                   "track tt u var video wbr".split())
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre blockquote figcaption".split()) | INLINE
CLOSED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
HOLDERS = frozenset("article main section div table ul ol dl body td blockquote".split())
MARGINS = frozenset("nav aside footer form button menu dialog head".split())
MARGIN_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner\w*|cookie\w*|consent|gdpr|notice\w*|alert\w*|popup|modal|"
    r"nav\w*|menu\w*|breadcrumb\w*|sidebar\w*|side|widget\w*|footer\w*|comment\w*|disqus|respond|replies|reviews|share\w*|"
    r"sharing|social\w*|related|recommend\w*|newsletter|subscribe\w*|signup|login|search\w*|toolbar|pagination|pager|"
    r"contentinfo|complementary|navigation)(?:$|[\s_-])", re.I)
KINDS = {f"h{i}": "h" for i in range(1, 7)} | {"th": "td", "dt": "dd"}
LEAST_SHARE, LEAST_PAGES = 0.1, 5  # of a host's pages that repeat a text of its wrapper


class Node:
    """An element: its name with class and id, and its texts and elements in page order."""
    __slots__ = ("tag", "label", "margin", "in_article", "may_frame", "parts")

    def __init__(self, tag: str, attributes: str = "", inside_article: bool = False):
        names = " ".join(filter(None, (x for m in NAMES.findall(attributes) for x in m))) if attributes else ""
        self.tag = tag
        self.in_article = inside_article
        self.label = f"{tag} {re.sub(r'[0-9]+', '', names)}".strip()
        always = tag in MARGINS and tag != "form" or tag == "header" and not inside_article
        can_be_named = bool(attributes) and tag not in ("body", "html", "article", "main")
        always = always or can_be_named and bool(HIDDEN.search(CLASSES.sub("", attributes)))
        self.may_frame = not always and (tag == "form" or can_be_named and bool(MARGIN_NAMES.search(names)))
        self.margin = always or self.may_frame
        self.parts: list[Node | str] = []


def parse(html: str) -> Node:
    root = Node("html")
    stack, at = [root], 0
    opened: dict[str, list[int]] = {}  # positions in the stack of the open elements of each name
    begun: dict[str, int] = {}  # how many elements of each name have begun
    frames = {}  # for open elements that may hold the whole page: where they begin, and what had begun by then

    def last(tags) -> int:
        return max((opened[t][-1] for t in tags if opened.get(t)), default=0)

    def close(position: int, end: int) -> None:
        while len(stack) > position:
            node = stack.pop()
            opened[node.tag].pop()
            if node.may_frame:
                start, before = frames.pop(len(stack))
                held = {tag: begun.get(tag, 0) - before.get(tag, 0) for tag in ("h1", "main", "article", "p")}
                framed = held["h1"] or held["main"] or held["article"] == 1 or node.tag == "form" and held["p"]
                node.margin = not framed or 2 * (end - start) <= len(html)

    for token in TOKEN.finditer(html):
        if token.start() > at:
            stack[-1].parts.append(unescape(html[at:token.start()]))
        at = token.end()
        tag = token["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if token["end"]:
            if position := last((tag,)):
                close(position, at)
            continue
        if tag in ("html", "!doctype"):
            continue
        if tag not in INLINE and tag not in EMPTY:  # a new block ends an open paragraph, and list items and cells their like
            closes = CLOSED_BY.get(tag, ()) + ("p",)
            position = last(closes)
            if position and position > last(HOLDERS.difference(closes)):
                close(position, token.start())
        node = Node(tag, token["attributes"], stack[-1].in_article or stack[-1].tag in ("article", "main"))
        stack[-1].parts.append(node)
        if tag not in EMPTY:
            if node.may_frame:
                frames[len(stack)] = token.start(), dict(begun)
            begun[tag] = begun.get(tag, 0) + 1
            opened.setdefault(tag, []).append(len(stack))
            stack.append(node)
    if at < len(html):
        stack[-1].parts.append(unescape(html[at:]))
    close(1, len(html))
    return root


def kind(node: Node) -> str:
    """What a text block is grouped by: headings of all levels are one kind, and so are all cells."""
    tag, _, names = node.label.partition(" ")
    return f"{KINDS.get(tag, tag)} {names}"


def groups(root: Node) -> list[tuple[str, int, int | None]]:
    """(text, group, place) of the text blocks in page order, without margins.

    ``place`` is a hash of the names of the elements around the group, None inside an article.
    """
    found, line = [], []
    places: list[int | None] = [0]
    known = {}

    def end_block(group: int) -> None:
        if text := " ".join("".join(line).split()):
            found.append((text, group, places[group]))
        line.clear()

    open_nodes = [(iter(root.parts), 0, False)]  # what is left of each open element, its group, and whether it ends a block
    while open_nodes:
        parts, group, ends = open_nodes[-1]
        part = next(parts, None)
        if part is None:
            if ends:
                end_block(group)
            open_nodes.pop()
        elif isinstance(part, str):
            line.append(part)
        elif part.margin:
            continue
        elif part.tag in INLINE:
            open_nodes.append((iter(part.parts), group, False))
        else:
            end_block(group)
            own = group
            if part.tag != "body" and (part.tag not in TEXT_BLOCKS or not part.in_article):
                own = len(places)
                if part.tag in TEXT_BLOCKS:
                    own = known.setdefault((group, kind(part)), own)
                if own == len(places):
                    outer = places[group]
                    places.append(None if outer is None or part.tag == "article" else crc32(KINDS.get(part.tag, part.tag).encode(), outer))
            open_nodes.append((iter(part.parts), own, True))
    end_block(0)
    return found


def group_hashes(found: list[tuple[str, int, int | None]]) -> dict[int, int]:
    """A hash of each group's place and whole text."""
    hashes: dict = {}
    for text, group, place in found:
        if group not in hashes:
            hashes[group] = blake2b(str(place).encode(), digest_size=8)
        hashes[group].update(b"\n" + text.encode("utf-8", "replace"))
    return {group: int.from_bytes(h.digest(), "big", signed=True) for group, h in hashes.items()}


def main_text(html: str, wrapper: frozenset[int]) -> str:
    """The text of the page without the groups that its host's wrapper has."""
    found = groups(parse(html))
    hashes = group_hashes(found)
    own = [text for text, group, place in found if place is None or hashes[group] not in wrapper]
    return "\n".join(own or [text for text, _, _ in found])


def host_wrappers(pages: DataFrame) -> DataFrame:
    """host and wrapper (hashes of repeated groups) from all ``pages`` (host, html)."""
    @F.pandas_udf("array<long>")
    def read(html: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(group_hashes(groups(parse(h))).values())) for h in html], dtype=object)

    read = read.asNondeterministic()  # or Spark reads each page once more for the filter
    texts = pages.filter("html != ''").select("host", read("html").alias("groups")).filter("size(groups) > 0").distinct()
    # A NULL beside the groups of each page counts the pages.
    counts = stored(texts.select("host", F.explode(F.concat("groups", F.array(F.lit(None).cast("long")))).alias("part"))
                    .groupBy("host", "part").agg(F.count("*").alias("n")).filter("n > 1"), "counts")
    totals = counts.filter("part IS NULL").select("host", F.col("n").alias("pages"))
    least = F.least("pages", F.greatest(F.lit(LEAST_PAGES), F.col("pages") * LEAST_SHARE))
    return (counts.filter("part IS NOT NULL").join(totals, "host").filter(F.col("n") >= least)
            .groupBy("host").agg(F.sort_array(F.collect_list("part")).alias("wrapper")))


def with_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of all ``pages``."""
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    wrappers = stored(host_wrappers(pages.select("host", "html")), "wrappers")

    @F.pandas_udf("string")
    def extract(html: pd.Series, wrapper: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, frozenset(() if known is None else known)) if page else ""
                          for page, known in zip(html, wrapper)], dtype=object)

    return pages.join(wrappers, "host", "left").select("page_id", "url", extract("html", "wrapper").alias("text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    return with_main_text(read_raw(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
