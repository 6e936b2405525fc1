"""Main text of web pages, without what a site repeats on its pages.

Every element subtree of a page gets a hash of its tags and text.  Spark counts
on how many pages of a host each subtree occurs, and subtrees that recur on many of
them are templates: menus, notices and footers that no tag gives away.  They are
deleted along with elements that name themselves as page furniture, and what
remains of the article is returned as text.  An element that holds most of a page's
prose is no furniture, whatever it is called: some sites wrap whole pages in a form.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.llm.html_tree import BLOCK, RAW, Element, parse
from reelcast.llm.shared import written

#: A template occurs on at least so many pages of a host, and on this share of them,
#: but on no host does it need more than ``ENOUGH_PAGES``.
MIN_PAGES = 5
MIN_SHARE = 0.1
ENOUGH_PAGES = 50
FURNITURE = frozenset("aside button canvas datalist dialog footer form head header input label menu nav object select "
                      "svg".split()) | RAW
#: A class, id or role of these words, and of none but these and ``PLACES``, marks page furniture.
FURNITURE_MARKS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice notices notification pagination popup promo promoted related replies respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe subscription toolbar widget".split())
#: Marks that hold even for an element with an article in it: readers' comments often are articles.
COMMENT_MARKS = frozenset("comment comments discussion disqus related replies respond".split())
PLACES = frozenset("area bar bottom box block button buttons center container footer global group header inner items "
                   "left link links list main message outer page post posts primary right secondary section site text "
                   "top wrap wrapper".split())
_PIECES = re.compile(r"[^a-z0-9]+")
#: Elements that hold the prose of an article; recurring prose is quoted, not template.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li td th dd dt figcaption".split())
HEADED = frozenset("p h1 h2 h3".split())
TABLE_PARTS = frozenset("thead tbody tfoot tr".split())
_SPACE = re.compile(r"\s+")


def host_of(url: Column) -> Column:
    """Host name of a URL in lower case, without user and port; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


@functools.lru_cache(4096)
def furniture_words(marks: str) -> frozenset[str]:
    """The words by which a class, id and role mark page furniture; ``share-price`` has none."""
    found: set[str] = set()
    for name in marks.split():
        pieces = {p for p in _PIECES.split(name) if p and not p.isdigit()}
        if pieces <= FURNITURE_MARKS | PLACES:
            found |= pieces & FURNITURE_MARKS
    return frozenset(found)


def is_furniture(element: Element, in_article: bool) -> bool:
    """Whether an element's tag, class, id or role says that it is no part of the article."""
    if element.hidden or element.tag in FURNITURE and not (in_article and element.tag == "header"):
        return True
    if not element.marks or element.tag in ("html", "body", "main"):
        return False
    words = furniture_words(element.marks)
    if not words:
        return False
    return in_article or not COMMENT_MARKS.isdisjoint(words) or not any(e.tag in ("article", "main") for e in element.elements() if e is not element)


def prose_sizes(root: Element) -> dict[int, tuple[int, int]]:
    """Characters outside links, and paragraphs and headings, of every element by its ``id()``."""
    sizes: dict[int, tuple[int, int]] = {}
    for element in reversed(list(root.elements())):  # children come before their parents
        if element.tag in RAW or element.tag == "a" or element.hidden:
            sizes[id(element)] = (0, 0)
            continue
        chars, blocks = 0, element.tag in HEADED
        for child in element.children:
            if isinstance(child, str):
                chars += len(child) if child.strip() else 0
            else:
                more = sizes[id(child)]
                chars, blocks = chars + more[0], blocks + more[1]
        sizes[id(element)] = (chars, int(blocks))
    return sizes


def subtree_hashes(root: Element) -> tuple[dict[int, int], str]:
    """Hash of every element with text, by its ``id()``, and the longest run of prose."""
    hashes: dict[int, int] = {}
    longest = ""
    order = [e for e in root.elements() if e.tag not in RAW]
    for element in reversed(order):  # children come before their parents
        parts, own = [element.tag], []
        for child in element.children:
            if isinstance(child, str):
                if text := _SPACE.sub(" ", child).strip():
                    parts.append(text)
                    own.append(text)
            elif id(child) in hashes:
                parts.append(f"\0{hashes[id(child)]}")
        if len(parts) > 1:
            hashes[id(element)] = xxhash.xxh3_64_intdigest("\n".join(parts).encode("utf-8", "replace")) >> 1
            if len(text := " ".join(own)) > len(longest):
                longest = text
    return hashes, longest


def removable(root: Element) -> Iterator[Element]:
    """Elements that may turn out to be templates.

    In an article or main part, lists, tables and boxes go as a whole or not at all:
    a single paragraph, item or cell that recurs is quoted.  Words marked within a
    sentence stay with it everywhere.
    """
    prose: set[int] = set()  # elements that are or hold prose; children come before their parents
    for element in reversed(list(root.elements())):
        if element.tag in PROSE or any(id(c) in prose for c in element.children):
            prose.add(id(element))
    waiting = [(root, False, False)]
    while waiting:
        element, inside, in_prose = waiting.pop()
        own = element.tag in ("article", "main")
        block = element.tag in BLOCK
        part = in_prose and (not block or inside and id(element) not in prose)
        quoted = inside and (element.tag in PROSE or element.tag in TABLE_PARTS)
        if element.tag not in ("html", "body") and not own and not part and not quoted:
            yield element
        in_prose = element.tag in PROSE or in_prose and not block
        waiting += [(c, inside or own, in_prose) for c in element.children if isinstance(c, Element)]


def subtrees(pages: DataFrame) -> DataFrame:
    """``page``, ``host``, ``subtree`` and ``context`` of each removable subtree of the pages.

    Subtree 0 stands for the page itself.  The context is the page's longest run of prose.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, contexts = [], [], []
            for row, page in enumerate(batch.column("html").to_pylist()):
                root = parse(page or "")
                hashes, longest = subtree_hashes(root)
                own = {0} | {hashes[id(e)] for e in removable(root) if id(e) in hashes}
                rows += [row] * len(own)
                found += own
                contexts += [xxhash.xxh3_64_intdigest(longest.encode("utf-8", "replace")) >> 1] * len(own)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("page").take(at), batch.column("host").take(at), pa.array(found, pa.int64()),
                                              pa.array(contexts, pa.int64())], names=["page", "host", "subtree", "context"])

    return pages.select("page", "host", "html").mapInArrow(run, "page long, host string, subtree long, context long")


def templates(held: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE,
              enough_pages: int = ENOUGH_PAGES) -> DataFrame:
    """``host`` and ``subtree``, the hash of each subtree that recurs there.

    Pages are told apart by their context, so copies of one page count once and never make
    its text a template.
    """
    counted = (held.select("host", "subtree", "context").distinct().groupBy("host", "subtree")
               .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages))
    counted = written(counted, "recurring-subtrees")
    totals = counted.where("subtree = 0").select("host", F.col("n").alias("total"))
    needed = F.least(F.col("total") * min_share, F.lit(enough_pages))
    return counted.where("subtree != 0").join(totals, "host").where(F.col("n") >= needed).select("host", "subtree")


def main_text(page: str | None, recurring: frozenset[int] = frozenset()) -> str:
    """The article of a page: its blocks in order, one per line, white space made single."""
    root = parse(page or "")
    hashes = subtree_hashes(root)[0] if recurring else {}
    gone = {id(e) for e in removable(root) if hashes.get(id(e)) in recurring} if recurring else set()
    sizes = prose_sizes(root)

    def holds_most(element: Element) -> bool:
        chars, blocks = sizes[id(element)]
        return blocks > 1 and 2 * chars > sizes[id(root)][0] and not element.hidden and element.tag not in RAW

    def unwanted(element: Element, in_article: bool) -> bool:
        return id(element) in gone or is_furniture(element, in_article) and not (
            holds_most(element) and COMMENT_MARKS.isdisjoint(furniture_words(element.marks)))

    def collect(wanted: tuple[str, ...]) -> list[Element]:
        kept, waiting = [], [root]
        while waiting:
            element = waiting.pop()
            if unwanted(element, False):
                continue
            if element.tag in wanted or "main" in wanted and "main" in element.marks.split():
                kept.append(element)
            else:
                waiting += [c for c in reversed(element.children) if isinstance(c, Element)]
        return kept

    def prose(elements: list[Element]) -> int:
        """Characters of prose that would stay."""
        total, waiting = 0, list(elements)
        while waiting:
            element = waiting.pop()
            if element.tag != "a" and not unwanted(element, True):
                total += sum(len(c) for c in element.children if isinstance(c, str) and c.strip())
                waiting += [c for c in element.children if isinstance(c, Element)]
        return total

    # An article or main element is the main part unless most of the prose lies beside it.
    kept = collect(("article",))
    if not kept or 2 * prose(kept) < prose([root]):
        main = collect(("main",))
        kept = main if main and 2 * prose(main) >= prose([root]) else [root]
    in_article = kept[0] is not root  # where a header may hold the title
    blocks: list[str] = []
    line: list[str] = []

    def close() -> None:
        if text := _SPACE.sub(" ", "".join(line)).strip():
            blocks.append(text)
        line.clear()

    waiting: list[Element | str | None] = list(reversed(kept))
    while waiting:
        item = waiting.pop()
        if item is None:
            close()
        elif isinstance(item, str):
            line.append(item)
        elif item.tag == "br":
            line.append(" ")
        elif not unwanted(item, in_article):
            block = item.tag in BLOCK
            if block:
                close()
                waiting.append(None)
            waiting += reversed(item.children)
    close()
    return "\n".join(blocks)


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url`` and ``text`` of every page.

    A null or empty page has an empty text.  Pages without a host form one group.
    Repeated rows are extracted each, but count as one page of their host.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"),
                        host_of(F.col(url)).alias("host"))
    # Equal pages of a host hold the same templates, so a page is known by its content.
    rows = rows.withColumn("page", F.xxhash64("host", "html"))
    # Written first, so that Spark can broadcast small tables.
    held = written(subtrees(rows), "subtrees")
    found = written(templates(held), "site-templates")
    theirs = held.join(found, ["host", "subtree"]).groupBy("page").agg(F.collect_set("subtree").alias("templates"))
    joined = rows.join(written(theirs, "page-templates"), "page", "left").select("key", "url", "html", "templates")
    schema = joined.select(F.col("key").alias(key), F.col("url").alias(url), F.lit("").alias("text")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, frozenset(recurring or ())) for page, recurring in
                     zip(batch.column("html").to_pylist(), batch.column("templates").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("url"), pa.array(texts, pa.string())],
                                             names=[key, url, "text"])

    return joined.mapInArrow(run, schema)
