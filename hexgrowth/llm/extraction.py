"""Main text of web pages, from the containers that the pages of a host agree on.

Each page names the container that holds its text best.  Its path of tags and classes, without digits, is a vote;
Spark counts the votes of each host, and every page's text is then taken from the host's winning path.  A page
without that path keeps the container that it named itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexgrowth.llm.text import written

#: Comments, elements whose content is no text, tags, and text; whatever is left open ends with the page.
PARTS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*\"[^\"]*(?:\"|\Z)|=\s*'[^']*(?:'|\Z)|=)*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
CLASSES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

#: Elements that can hold a page's main text, and others that end a block of text.
CONTAINERS = frozenset("body main article section div td ul ol dl table aside nav header footer form menu dialog figure".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr th blockquote pre hr address figcaption caption html head".split())

#: Elements, and words in classes, ids and roles, that mark what does not belong to an article.
FOREIGN = frozenset("nav aside footer form menu dialog button".split())
FOREIGN_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|sponsored|promos?|banners?|menus?|nav|navbar|navigation|breadcrumbs?|sidebars?"
    r"|footers?|site-header|page-header|masthead|cookies?|consent|notices?|popups?|modals?|newsletter|subscribe|share|sharing|social|related"
    r"|comments?|commentlist|replies|disqus|search|login|signup|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Classes of readers' comments, in the last step of a path.
COMMENTS = re.compile(r"\.(?:comments?|commentlist|replies|disqus)(?:[_-][^./]*)?(?:\.[^/]*)?$", re.IGNORECASE)
DIGITS = re.compile(r"\d+")

#: Elements nested deeper belong to the one at this depth, as browsers have it, so pages of unclosed tags stay flat.
DEEPEST = 256

#: Elements that end an earlier one of their kind in the same table.
CELLS = frozenset(["td"])

#: Share of a page's text outside of links that its main container holds at least.
NEARLY_ALL = 0.9


@dataclass
class Container:
    """An element around text: its path, its place in the tree, and what speaks against its text."""

    tag: str
    path: str
    parent: int
    outside: bool
    named: bool
    length: int = 0


#: Blocks of text in page order: the paths of the containers around each, outermost first, its text, and its length without links.
Blocks = list[tuple[tuple[str, ...], str, int]]


def around(containers: list[Container], at: int) -> list[int]:
    """A container and those around it, innermost first."""
    found = [at]
    while at:
        found.append(at := containers[at].parent)
    return found


def wrappers(containers: list[Container]) -> set[int]:
    """Containers that a word in their class, id or role does not make foreign: such words also name layouts and topics.

    These are article and main elements, whatever is around the one with the page's text, and what holds most of its
    text, or most of the page's text if there is none.  Readers' comments stay foreign, however long.
    """
    marked = [i for i, c in enumerate(containers) if c.tag in ("article", "main") and not c.outside]
    written = [i for i in marked if not any(COMMENTS.search(containers[j].path) for j in around(containers, i))]
    least = max(containers[0].length / 4, max((containers[i].length for i in written), default=0) / 2)
    core = min((i for i in written if containers[i].length >= least), key=lambda i: (containers[i].length, i), default=0)
    most = containers[core].length / 2
    inner = [i for i, c in enumerate(containers) if c.named and c.length > most and not COMMENTS.search(c.path) and core in around(containers, i)]
    return {*marked, *around(containers, core), *inner}


def blocks_of(html: str | None) -> Blocks:
    """Blocks of text that are not foreign to the article."""
    containers = [Container("", "", 0, False, False)]
    found: list[tuple[int, str, int]] = []
    text: list[str] = []
    stack, in_link, linked, deeper = [0], False, 0, 0

    def end_block() -> None:
        nonlocal linked
        if not containers[stack[-1]].outside and (block := " ".join(unescape("".join(text)).split())):
            found.append((stack[-1], block, max(len(block) - linked, 0)))
        text.clear()
        linked = 0

    for _, closing, tag, attributes, plain in PARTS.findall(html or ""):
        if plain:
            text.append(plain)
            linked += len(plain) if in_link else 0
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not closing
        if tag == "br":
            text.append(" ")
        if tag not in BLOCKS and tag not in FOREIGN:
            continue
        end_block()
        if tag not in CONTAINERS and tag not in FOREIGN:
            continue
        if tag in CELLS and not closing:
            at = next((i for i in range(len(stack) - 1, 0, -1) if containers[stack[i]].tag in ("table", tag)), 0)
            if containers[stack[at]].tag == tag:
                del stack[at:]
        if deeper and closing:
            deeper -= 1
        elif closing:
            if (depth := next((i for i in range(len(stack) - 1, 0, -1) if containers[stack[i]].tag == tag), 0)):
                del stack[depth:]
        elif len(stack) > DEEPEST:
            deeper += 1
        else:
            names = " ".join(filter(None, (x for m in CLASSES.findall(attributes) for x in m)))
            in_article = any(containers[i].tag in ("article", "main") for i in stack)
            around_it = containers[stack[-1]]
            outside = tag != "body" and (around_it.outside or tag in FOREIGN or tag == "header" and not in_article)
            path = f"{around_it.path}/{tag}" + "".join("." + DIGITS.sub("", c) for c in names.split()[:3])
            containers.append(Container(tag, path, stack[-1], outside, tag != "body" and bool(FOREIGN_WORDS.search(names))))
            stack.append(len(containers) - 1)
    end_block()

    for at, block, _ in found:
        containers[at].length += len(block)
    for c in reversed(containers[1:]):
        containers[c.parent].length += c.length
    kept = wrappers(containers) if any(c.named for c in containers) else set()
    foreign, paths = [False], [("",)]
    for i, c in enumerate(containers[1:], 1):
        foreign.append(c.tag != "body" and (foreign[c.parent] or c.named and i not in kept))
        paths.append((*paths[c.parent], c.path))
    return [(paths[at], block, own) for at, block, own in found if not foreign[at]]


def best_path(blocks: Blocks) -> str:
    """Path of the container that holds the page's text best.

    An article or main element with at least half of the text wins over what is around it.  Without one it is the
    innermost container with nearly all text outside of links: lists of links and short lines beside an article
    do not make what is around both the better one.
    """
    score: dict[str, float] = {}
    plain: dict[str, int] = {}
    for paths, block, own in blocks:
        for path in set(paths):
            score[path] = score.get(path, 0) + len(block)
            plain[path] = plain.get(path, 0) + own
    total = score.get("", 0)
    marked = lambda path: re.match(r"article|main", path.rpartition("/")[2]) is not None
    best = max(score, key=lambda p: (score[p] + 0.5 * total * marked(p), p.count("/"), p), default="")
    if marked(best) or not plain.get(""):
        return best
    return max((p for p in plain if plain[p] >= NEARLY_ALL * plain[""]), key=lambda p: (p.count("/"), plain[p], p))


def main_text(html: str | None, path: str | None) -> str:
    """Text of the containers with that path, or of the page's own best one if it has none; blocks on lines of their own."""
    blocks = blocks_of(html)
    if not any(path in paths for paths, _, _ in blocks):
        path = best_path(blocks)
    return "\n".join(block for paths, block, _ in blocks if path in paths)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page ``(page_id, url, html)``; one row ``(page_id, url, text)`` each, other columns ignored.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and readers' comments are left out.
    Character references are decoded and white space within a block is one space.  A NULL or empty page has an
    empty text.  Pages with a NULL url share one host.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", F.col("html").cast("string"), host.alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = pa.array([best_path(blocks_of(h.as_py())) for h in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), paths], ["host", "path"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string").where("path <> ''")
    counts = votes.groupBy("host", "path").count()
    winners = written(counts.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), p.as_py()) for h, p in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    voted = pages.join(winners, "host", "left").select("page_id", "url", "html", "path")
    return voted.mapInArrow(extract, voted.select("page_id", "url", F.lit("").alias("text")).schema)
