"""Main text of web pages by consensus of the pages of a host.

Each page's containers are scored by the running text they hold, and the page
votes for the path of its best one: the tags and classes from the body down, with
numbers generalised.  Votes are added up per host.  Then every page is extracted
again from the paths that its host agreed on, so that a page whose own best guess
is wrong, say a long sidebar beside a short article, follows the others.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.workspace import stored

#: As in browsers, a quote opens a value only behind "=", and anything else up to ">" belongs
#: to the tag.  A value whose quote is never closed does not swallow the page.
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+(?=>)|[^>]*)>""", re.S
)
#: What a tag may begin with; any other "<" is text.
TAG_START = re.compile(r"<[/!?a-zA-Z]")
#: Name and value; values are consumed, so that no word in them counts as a name.
ATTRIBUTE = re.compile(r"([^\s/>=]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
NAME_PARTS = re.compile(r"[a-z]+|\d+")

CONTAINERS = frozenset("body main article section div table center td".split())
#: Elements whose content is not text of the page.
RAW = frozenset("script style title textarea template noscript svg math iframe object canvas audio video".split())
#: Containers nested deeper than this count as part of the one they are in, as in browsers.
DEEPEST = 512
#: Elements that hold no article text.
ASIDE = frozenset("nav footer aside menu dialog button select fieldset".split())
#: Tags that neither begin nor end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Parts of class names and ids that mark such elements.
ASIDE_NAMES = frozenset(
    "nav navbar navigation menu header footer sidebar ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner "
    "cookie cookies consent gdpr notice notices alert comment comments disqus respond replies share sharing social related recommended breadcrumb "
    "breadcrumbs newsletter subscribe subscription popup modal overlay pagination pager login signup widget toolbar".split()
)
#: Marks of readers' comments, which may well be longer than the article.
COMMENT_NAMES = frozenset("comment comments disqus respond replies".split())
#: Names with one of these tell the state of a page or post, not what an element is.
STATES = frozenset("open closed enabled disabled".split())
#: The only marks that count on a paragraph.
ADVERT_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A marked container is text after all if it holds more than this share of the
#: page's running text: one whose name says only that, such as "sidebar", or a form
#: deep in the page; and one whose name has other words too, such as
#: "layout-sidebar-right", or a form directly in the body, which often wraps the page.
PLAIN_MARK, PART_MARK = 0.9, 0.5
#: The share of elements that are never text.
NEVER = 1.0
#: A header of one of these holds the title and is part of the text.
TITLED = frozenset("article post entry story content page title".split())


@dataclass
class Element:
    """An element that may hold blocks; ``home`` is the container that gets them.

    ``mark`` is the share of :func:`aside_mark`, and ``aside`` the path of the
    innermost element around the blocks that is no text by its mark.
    """

    tag: str
    parent: Element | None
    path: str
    skipped: bool = False
    home: Element | None = None
    depth: int = 0
    text: int = 0
    total: int = 0
    mark: float = 0.0
    aside: str = ""
    blocks: list[tuple[int, str]] = field(default_factory=list)


def attributes_of(source: str) -> dict[str, str]:
    """Attributes of a tag by lower-case name; the first of a name counts."""
    found: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), value[1:-1] if value[:1] in ("'", '"') else value)
    return found


def aside_mark(tag: str, attributes: dict[str, str], inside: Element) -> float:
    """How surely an element is a menu, advert, notice, comment or the like: the
    share of the page's running text above which it is text all the same.  0 for
    an element without any such sign."""
    if tag in ASIDE or "hidden" in attributes or HIDDEN.search(attributes.get("style", "")) or attributes.get("aria-hidden") == "true":
        return NEVER
    if attributes.get("role") in ("navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert"):
        return NEVER
    if tag == "header":
        return 0.0 if "article" in inside.path or "main" in inside.path else NEVER
    if tag in ("body", "main", "html") or tag in HEADINGS or tag in INLINE:
        return 0.0
    mark = 0.0 if tag != "form" else PLAIN_MARK if inside.parent else PART_MARK
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".lower().split():
        parts = NAME_PARTS.findall(name)
        words = {p for p in parts if not p.isdigit()}
        marks = words & ASIDE_NAMES
        if not marks or {"no", "has", "with", "without"} & words or marks == {"header"} and TITLED & words:
            continue
        if tag == "p":
            mark = NEVER if words <= ADVERT_NAMES else mark
        elif tag not in CONTAINERS and tag != "form" or marks & COMMENT_NAMES and not STATES & words:
            return NEVER
        else:
            mark = max(mark, PLAIN_MARK if marks == words else PART_MARK)
    return mark


def step(tag: str, attributes: dict[str, str]) -> str:
    """Tag and classes of a container, without what changes from page to page."""
    names = sorted({re.sub(r"\d+", "#", name) for name in attributes.get("class", "").lower().split()})
    return ".".join([tag, *names])


def parse(source: str) -> list[Element]:
    """The page's containers in order, each with its own blocks of text.

    A block is the text between two block-level tags; white space in it is one
    space.  Each comes with its position on the page.
    """
    root = Element("body", None, "body")
    containers, at, pieces, link, count = [root], root, [], 0, 0
    opened = Counter()  # tags of the open elements from ``at`` up
    linked, last, skip_to = 0, 0, 0
    unclosed: set[str] = set()  # tags of which no closing one follows
    paths: dict[str, str] = {}  # equal paths are kept once

    def flush() -> None:
        nonlocal pieces, linked, count
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            pieces = []
            if text:
                holder = at.home or at
                holder.blocks.append((count, text))
                holder.text += max(0, len(text) - linked)
                count += 1
        linked = 0

    for found in TAG.finditer(source, 0, source.rfind(">") + 1):
        if found.start() < skip_to:
            continue
        if not at.skipped and found.start() > last:
            piece = source[last : found.start()]
            pieces.append(piece)
            if link:
                linked += len(piece)
        last = found.end()
        if not found[2]:
            continue
        tag, closing = found[2].lower(), bool(found[1])
        if tag == "a":
            link = 0 if closing else 1
        if tag in RAW and not closing:
            end = None if tag in unclosed else re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, last)
            if end:
                last = skip_to = end.end()
            elif tag in ("script", "style"):
                last = len(source)
                break
            else:
                unclosed.add(tag)
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        if tag not in INLINE:
            flush()
            link = 0
            if at.tag == "p" and not closing:
                opened["p"] -= 1
                at = at.parent  # a paragraph ends where the next block begins
        if closing:
            while opened[tag]:
                opened[at.tag] -= 1
                at, closed = at.parent, at.tag
                if closed == tag:
                    break
            continue
        if tag in VOID or tag in ("html", "body"):
            continue
        attributes = attributes_of(found[3]) if found[3] and not at.skipped else {}
        mark = NEVER if at.skipped else aside_mark(tag, attributes, at)
        if mark == NEVER or mark == PLAIN_MARK and at.depth == DEEPEST:
            # Inside, all blocks are followed, so that each closing tag finds its own element.
            if at.skipped and tag in INLINE and not opened[tag]:
                continue
            at = Element(tag, at, at.path, True, at.home or at, at.depth)
        elif tag in CONTAINERS and at.depth == DEEPEST:
            at = Element(tag, at, at.path, False, at.home or at, at.depth)
        elif tag in CONTAINERS or mark and at.depth < DEEPEST:
            path = f"{at.path}/{step(tag, attributes)}"
            at = Element(tag, at, paths.setdefault(path, path), depth=at.depth + 1, mark=mark)
            containers.append(at)
        else:
            continue
        opened[tag] += 1
    if not at.skipped:
        tail = TAG_START.search(source, last)
        pieces.append(source[last : tail.start() if tail else len(source)])
    flush()
    weigh(containers)
    return containers


def weigh(containers: list[Element]) -> None:
    """Sum up the running text of containers, without those that are no text.

    The surest marks are judged first, so that a long sidebar does not count as
    text of the page when a form or a loosely named container is compared with it.
    """
    for mark in (PLAIN_MARK, PART_MARK, 0.0):
        if mark and not any(c.mark == mark for c in containers):
            continue
        for c in containers:
            c.total = c.text
        for c in reversed(containers[1:]):
            if c.mark <= mark:
                c.parent.total += c.total
        for c in containers:
            if c.mark == mark and c.total > mark * containers[0].total:
                c.mark = 0.0
    for c in containers[1:]:
        c.aside = c.path if c.mark else c.parent.aside


def best_path(containers: list[Element]) -> tuple[str, int]:
    """Path and text length of the container that most likely holds the article."""
    containers = [c for c in containers if not c.aside]
    score = {id(c): float(c.text) for c in containers}
    for c in reversed(containers):
        if c.parent:
            score[id(c.parent)] += score[id(c)] / 2
    best = max(containers, key=lambda c: score[id(c)])
    above = best
    while above.parent:
        # An article's title and lead often stand beside the container of its body.
        if above.tag in ("article", "main") or above.parent.path != "body" and above.parent.total <= 1.3 * max(best.total, 1):
            best = above if above.tag in ("article", "main") else above.parent
        above = above.parent
    return best.path, best.total


def text_at(containers: list[Element], votes: Mapping[str, int] | Iterable[str]) -> str:
    """Blocks, in page order, inside the path that holds most text, weighed by the square
    of its votes; those of the page's own best container if no path holds any.

    The square lets a path that nearly all pages agree on keep a short article beside a
    long box, while a path with half as many votes still wins with a long one.  Paths
    without votes count alike.

    Marked elements inside the path are left out; one around it is not, since the
    host's pages agreed that the text is there.
    """
    within = lambda path, outer: path == outer or path.startswith(outer + "/")

    def blocks_in(path: str) -> list[tuple[int, str]]:
        return [b for c in containers if within(c.path, path) and (not c.aside or within(path, c.aside)) for b in c.blocks]

    votes = votes if isinstance(votes, Mapping) else dict.fromkeys(votes, 1)
    found = [(n * n * sum(len(text) for _, text in blocks), blocks) for path, n in votes.items() if (blocks := blocks_in(path))]
    blocks = max(found, key=lambda f: f[0])[1] if found else blocks_in(best_path(containers)[0])
    return "\n".join(text for _, text in sorted(blocks))


def host_of(url: Column) -> Column:
    """Host name of an address in lower case; NULL if there is none."""
    return F.lower(F.nullif(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def host_paths(pages: DataFrame, source: str, least_share: float = 0.1) -> DataFrame:
    """``host, paths``: the paths with at least ``least_share`` of the host's votes and
    their number ``n``, the most voted first (ties by name).  At most ``1 / least_share``
    per host."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [best_path(parse(s.as_py() or "")) for s in batch.column(source)]
            columns = [batch.column("host"), pa.array([p for p, _ in found]), pa.array([n for _, n in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "path", "length"])

    votes = pages.select("host", source).where("host is not null").mapInArrow(vote, "host string, path string, length long")
    counted = stored(votes.where("length > 0").groupBy("host", "path").agg(F.count(F.lit(1)).alias("n")), "path-votes")
    total = counted.groupBy("host").agg(F.sum("n").alias("total"))
    agreed = counted.join(total, "host").where(F.col("n") >= least_share * F.col("total"))
    ranked = agreed.groupBy("host").agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "path"))).alias("paths"))
    return ranked.select("host", F.transform("paths", lambda p: F.struct(p["path"].alias("path"), (-p["n"]).alias("n"))).alias("paths"))


def main_text(pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """``pages`` with ``text``, the article's blocks joined by line breaks, instead
    of ``source``.  Empty for a NULL or empty page and one without article text;
    a page without a host follows its own best container."""
    hosted = pages.drop("host", "text", "paths").withColumn("host", host_of(F.col(url)))
    agreed = stored(host_paths(hosted, source), "host-paths")
    kept = [f for f in hosted.schema.fields if f.name not in (source, "host")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [{p["path"]: p["n"] for p in paths or []} for paths in batch.column("paths").to_pylist()]
            texts = [text_at(parse(s.as_py() or ""), v) for s, v in zip(batch.column(source), votes)]
            names = [f.name for f in kept]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(texts, pa.string())], names=[*names, "text"])

    return hosted.join(agreed, "host", "left").mapInArrow(extract, T.StructType([*kept, T.StructField("text", T.StringType())]))
