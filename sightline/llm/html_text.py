"""Main text of web pages, with each site's layout learned from all of its pages.

Every page scores its containers by the running text they hold and votes for the best one, named by its path
of tags and classes with numbers left out.  Spark counts the votes of each host.  The pages are then read
again and the text is taken from the container that won on their host, which is steadier than one page's
own guess: a page with little text or long menus follows its siblings.  A page that is built otherwise takes
the next container its host voted for, or its own best one.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.frames import settle, with_results, without

#: Comments, elements whose content is no text, and tags.  Quotes count only after an equals sign, as browsers read them.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|title)(?=[\s/>])[^>]*>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>|<[!?][^>]*>""", re.S | re.I)
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Tags that stand inside running text and neither begin nor end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Other tags without content.
VOID = set("area base col embed hr link meta param source track".split())
#: An opening tag ends an open one of its group, as browsers read it.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Blocks that also end an open paragraph.
CLOSE_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

#: Tags that never hold an article's text.
ASIDE_TAGS = set("head nav button select dialog menu".split())
#: Whole classes, ids or roles of parts that are no article text; numbers at the end don't count.
ASIDE_NAMES = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar
navigation breadcrumb breadcrumbs cookie cookies consent gdpr popup modal overlay newsletter subscribe signup login
comment comments respond replies disqus share sharing social related recommended widget pagination pager complementary
ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper banner-ad cookie-banner cookie-bar cookie-consent cookie-notice
comment-form comment-list comments-area comments-section main-menu main-nav main-navigation nav-bar nav-menu post-navigation
primary-menu site-nav site-navigation top-nav related-articles related-posts share-buttons social-links social-share
newsletter-signup search-form widget-area""".split())
#: These belong to the page unless they stand inside the article.
FRAME_NAMES = set("header footer masthead contentinfo copyright site-header site-footer page-header page-footer".split())
#: So do these, which as the id of a section are also its subject.
TOPIC_NAMES = set("alert discussion notice notices responses search".split())


class Block(NamedTuple):
    text: str
    container: int          # the innermost one around it
    linked: int             # characters inside links
    heading: bool           # the page's or article's title

    @property
    def running(self) -> int:
        """Characters of running text; a list of links has none."""
        return max(0, len(self.text) - 2 * self.linked)


class Page:
    """The containers of a page as a tree, so that time and memory follow the page's length however deep it nests.

    Containers are numbered in page order, the page itself first.  Those with equal paths share a ``kind``.
    """

    def __init__(self) -> None:
        self.parents, self.tags, self.kinds, self.depths = [0], [""], [0], [1]
        self.known: dict[tuple[int, str], int] = {}   # (kind around, tag and classes) to kind

    def add(self, parent: int, tag: str, name: str) -> int:
        self.parents.append(parent)
        self.tags.append(tag)
        self.kinds.append(self.known.setdefault((self.kinds[parent], name), len(self.known) + 1))
        self.depths.append(self.depths[parent] + 1)
        return len(self.parents) - 1

    def chain(self, container: int) -> list[int]:
        """The container and those around it, outermost first."""
        found = [container]
        while found[-1]:
            found.append(self.parents[found[-1]])
        return found[::-1]

    def path(self, container: int) -> str:
        names = {kind: name for (_, name), kind in self.known.items()}
        return ">".join(names[self.kinds[c]] for c in self.chain(container)[1:])

    def kind_of(self, path: str) -> int | None:
        """The kind of containers with this path; None if the page has none."""
        kind = 0
        for name in path.split(">") if path else []:
            kind = self.known.get((kind, name))
            if kind is None:
                return None
        return kind

    def sums(self, blocks: list[Block], weigh) -> list[int]:
        """For each container, the total of its blocks' weights."""
        total = [0] * len(self.parents)
        for b in blocks:
            total[b.container] += weigh(b)
        for c in range(len(total) - 1, 0, -1):
            total[self.parents[c]] += total[c]
        return total

    def inside(self, chosen) -> list[bool]:
        """For each container, whether it or one around it is chosen."""
        found = [bool(chosen(c)) for c in range(len(self.parents))]
        for c in range(1, len(found)):
            found[c] = found[c] or found[self.parents[c]]
        return found


def _is_aside(tag: str, attributes: str, article: bool) -> bool:
    """Whether an element is named as a menu, advert or the like."""
    names, ids = set(), set()
    for kind, *value in NAMES.findall(attributes or ""):
        (ids if kind.lower() == "id" else names).update(re.sub(r"[\d_-]+$", "", x).replace("_", "-") for x in "".join(value).lower().split())
    # The id of a heading, or of a section of the article, is the target of links to it.
    if tag == "section":
        ids = set() if article else ids - TOPIC_NAMES
    if tag not in HEADINGS:
        names |= ids
    return tag in ("aside", "form") or bool(names & ASIDE_NAMES) or not article and bool(names & (FRAME_NAMES | TOPIC_NAMES))


def _without_asides(blocks: list[Block], page: Page, asides: set[int], articles: set[int]) -> list[Block]:
    """Blocks outside of ``asides``.

    One that holds most of the running text is the article's own frame and stays, unless the article begins elsewhere;
    so does one in which the article begins, if nothing else is left.
    """
    if not asides:
        return blocks
    held = page.sums(blocks, lambda b: b.running)
    most = {c for c in asides if 2 * held[c] > held[0]}
    out = page.inside(asides.__contains__)
    rest = any(b.running and not b.heading and not out[b.container] for b in blocks)
    if most or not rest:
        article = page.inside(articles.__contains__)
        begin = next((b for b in blocks if article[b.container]), None) or next((b for b in blocks if b.heading), None)
        around = asides.intersection(page.chain(begin.container)) if begin else set()
        asides = asides - ((around & most if rest else around) or (set() if begin and rest else most))
        out = page.inside(asides.__contains__)
    return [b for b in blocks if not out[b.container]]


def read_blocks(html: str) -> tuple[list[Block], Page]:
    """Blocks of text outside of menus and the like, in page order, and the page's containers."""
    blocks, page = [], Page()
    stack, open_tags = [("", 0, False, False)], {}  # tag, container, left out, inside an article
    text, linked, in_link, drawing, at = [], 0, False, False, 0
    asides, articles = set(), set()

    def flush():
        nonlocal linked
        line = " ".join(unescape("".join(text)).split())
        if line and not stack[-1][2]:
            blocks.append(Block(line, stack[-1][1], linked, stack[-1][0] == "h1"))
        text.clear()
        linked = 0

    for m in TOKEN.finditer(html):
        if m.start() > at and not drawing:
            text.append(html[at:m.start()])
            linked += (m.start() - at) * in_link
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "svg":
            # Pictures end at their own end tag, or where a block begins.
            drawing = not m[2] and not m[4].endswith("/")
            continue
        if tag in INLINE:
            in_link = not m[2] if tag == "a" else in_link
            if tag == "br":
                text.append(" ")
            continue
        if drawing and tag != "p" and tag not in CLOSE_P:
            continue
        drawing = False
        flush()
        in_link = False
        if m[2]:
            while open_tags.get(tag):
                name = stack.pop()[0]
                open_tags[name] -= 1
                if name == tag:
                    break
            continue
        if tag in VOID:
            continue
        if tag in ENDS and stack[-1][0] in ENDS[tag] or tag in CLOSE_P and stack[-1][0] == "p":
            open_tags[stack.pop()[0]] -= 1
            if tag == "tr" and stack[-1][0] == "tr":
                open_tags[stack.pop()[0]] -= 1
        _, parent, out, article = stack[-1]
        if m[4] and (c := CLASS.search(m[4])):
            name = tag + "".join("." + x for x in sorted(set(re.sub(r"\d+", "0", "".join(filter(None, c.groups())).lower().replace(">", "")).split())))
        else:
            name = tag
        own = page.add(parent, tag, name)
        if not out:
            article = article or tag in ("article", "main")
            out = tag in ASIDE_TAGS or not article and tag in ("header", "footer")
            if tag == "article":
                articles.add(own)
            if tag not in ("html", "body", "article", "main") and _is_aside(tag, m[4], article):
                asides.add(own)
        stack.append((tag, own, out, article))
        open_tags[tag] = open_tags.get(tag, 0) + 1
    if not drawing:
        text.append(html[at:])
    flush()
    return _without_asides(blocks, page, asides, articles), page


def _own_container(blocks: list[Block], page: Page) -> list[int] | None:
    """The page's best container, with those around it, outermost first; None without running text.

    It starts from the innermost container with nearly all running text, or an article with most of it, and
    grows until nothing that belongs to the same part of the page is left outside.
    """
    held = page.sums([b for b in blocks if not b.heading] or blocks, lambda b: b.running)
    total = held[0]
    if not total:
        return None
    tags = page.tags
    is_frame = lambda c: tags[c] not in ENDS and tags[c] not in HEADINGS and tags[c] not in ("pre", "blockquote")
    fit = [c for c, n in enumerate(held) if 2 * n >= total and is_frame(c) and n >= (0.5 if tags[c] in ("article", "main") else 0.9) * total]
    around = page.chain(max(fit, key=lambda c: (page.depths[c], -c)))
    top = [c for c in around if tags[c] in ("", "html", "body")]
    if len(top) == len(around):
        return around
    text = [b for b in blocks if b.running or b.heading]
    # A title or paragraph that stands in no part of the page belongs to what follows it.
    if any(page.parents[b.container] == top[-1] and b.container and tags[b.container] in HEADINGS | {"p"} for b in text):
        return top
    many = page.sums(text, lambda b: 1)
    own = next((k for k, c in enumerate(around) if tags[c] == "article"), len(around) - 1)
    while own > len(top) and not (is_frame(around[own]) and many[around[own]] == many[around[len(top)]]):
        own -= 1
    return around[:own + 1]


def best_container(html: str) -> str | None:
    """Path of the container with the page's article; None without any running text."""
    blocks, page = read_blocks(html)
    own = _own_container(blocks, page)
    return page.path(own[-1]) if own else None


def main_text(html: str, ranked: list[str] | None) -> str:
    """Text of all containers with the first of the ``ranked`` paths that fits the page; blocks are lines.

    A path fits if it holds the page's own best container.  Where the page's text is spread over several parts
    of the body, a path with a fifth of it will do.  If none fits, the page's own best container is taken.
    """
    blocks, page = read_blocks(html)
    own = _own_container(blocks, page)
    total = sum(b.running for b in blocks)
    spread = own and page.tags[own[-1]] in ("", "html", "body")
    mine = {page.kinds[c] for c in own or []}
    for kind in [*map(page.kind_of, ranked or []), *([page.kinds[own[-1]]] if own else [])]:
        if kind is None or own and kind not in mine and not spread:
            continue
        wanted = page.inside(lambda c: page.kinds[c] == kind)
        found = [b for b in blocks if wanted[b.container]]
        if found and (not own or kind in mine or 5 * sum(b.running for b in found) >= total):
            return "\n".join(b.text for b in found)
    return ""


#: Percent of a host's votes that a path needs, for the host's pages to try it before they take their own.
FAIR_SHARE = 1
#: Characters of winning paths that are broadcast at most; more are joined by host.
MOST_BROADCAST = 32 << 20


def extract_text(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """Add ``text``, the article of each page, and ``container``, the path that won on its host.

    White space inside a block is one blank, blocks are joined by line feeds, character references are
    decoded.  A null or empty page, or one of menus only, has the empty text.  Pages without url vote among
    themselves.  A page that the winning path doesn't fit is read as :func:`main_text` says.  Ties go to the shorter path, then the first in order.  Existing ``text`` and ``container``
    columns are replaced.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url_col), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    pages = without(pages, ["text", "container"]).withColumn("_host", host)
    votes = with_results(pages.select("_host", F.col(html_col).alias("html")), "html", "vote string",
                         lambda b: [pa.array([best_container(h) if h else None for h in b.column("html").to_pylist()], pa.string())])
    counts = votes.where("vote is not null").groupBy("_host", "vote").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("_host").orderBy(F.desc("n"), F.length("vote"), "vote"))
    share = 100 * F.col("n") >= FAIR_SHARE * F.sum("n").over(Window.partitionBy("_host"))
    ranked = counts.withColumn("place", place).withColumn("fair", share).where("fair").groupBy(F.col("_host").alias("_site"))
    winners = settle(ranked.agg(F.sort_array(F.collect_list(F.struct("place", "vote")))["vote"].alias("_paths")), "containers")
    size = winners.agg(F.sum(F.length(F.array_join("_paths", " ")) + F.length("_site") + 50)).first()[0] or 0
    named = pages.join(F.broadcast(winners) if size <= MOST_BROADCAST else winners, F.col("_host") == F.col("_site"), "left").drop("_host", "_site")
    named = named.withColumn("container", F.get("_paths", F.lit(0)))
    read = lambda b: [pa.array([main_text(h, p) if h else "" for h, p in zip(b.column(html_col).to_pylist(), b.column("_paths").to_pylist())], pa.string())]
    return with_results(named, html_col, "text string", read).drop("_paths")
