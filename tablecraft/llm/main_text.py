"""Main text of web pages, by paths that a host's pages agree on.

Each page is read twice. First its containers are scored by the text that
they hold, and the best one's path of generalised tags and classes (such as
``body>div.post-#``) is a vote for its host. Then every page is extracted from the
path that won on its host; a page without that path uses its own best one.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
and reader comments are left out by element, role, and words of class and id.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablecraft.llm.frames import stored, table
from tablecraft.llm.url_filter import host_and_path
from tablecraft.session import ship_package

#: Elements that never hold article text. A header inside an article is part of it.
SKIPPED_TAGS = frozenset(
    "aside button canvas dialog footer head header iframe menu nav noscript object option "
    "script select style svg template textarea title".split())
CONTROL_TAGS = frozenset("button input select textarea".split())
#: Words of class, id or role that mark such parts in other elements.
SKIPPED_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted "
    "share sharing sidebar signup sponsored subscribe toolbar widget widgets".split())
#: Words that mark such a part only if it is mostly links or has controls; articles are about these, too.
DOUBTFUL_WORDS = frozenset("consent promotion recommended related replies respond social sponsor".split())
#: Beside one of these words, "header" speaks of an article's own header.
ARTICLE_WORDS = frozenset("article blog content entry news page post story".split())
#: Elements whose class speaks of the page around them, not of themselves.
KEPT_TAGS = frozenset("html body article main h1 h2 h3 h4 h5 h6".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINER_TAGS = frozenset("body main article section div table tbody tr td center blockquote".split())
#: Elements that a new one closes if they are open, and the elements that this doesn't reach out of.
#: Any other new block closes an open paragraph.
CLOSING = {"li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "table tr"),
           "th": ("td th", "table tr")}

#: The share of a page's unlinked text that its article's container holds at least.
NEARLY_ALL = 0.95

_RAW = re.compile(r"<(script|style|textarea|title|noscript|iframe|template)\b", re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_ATTRIBUTES = re.compile(r"(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>")
_COMMENT_END = re.compile(r"--!?>")
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _tokens(page: str) -> Iterator[tuple[str, str, str, bool]]:
    """Text, then tag name, attributes and whether it is an end tag, through the page; each character is read a fixed number of times.

    A tag ends at the first ">" outside of quotes. Once quotes are found to stay open up to the page's end,
    they don't count any more.
    """
    start, at, quotes, closers = 0, 0, True, {}
    while (at := page.find("<", at)) >= 0:
        if page.startswith("<!--", at):
            short = next((n for n in (5, 6) if page[at + 4:at + n] in (">", "->")), None)
            end = None if short else _COMMENT_END.search(page, at + 4)
            after = at + short if short else end.end() if end else len(page)
            yield page[start:at], "", "", False
        elif tag := _TAG.match(page, at):
            found = _ATTRIBUTES.match(page, tag.end()) if quotes else None
            quotes = found is not None
            close = found.end() if found else page.find(">", tag.end()) + 1
            if not close:
                break
            name, after = tag[2].lower(), close
            if not tag[1] and _RAW.match(page, at):
                if name not in closers:
                    closers[name] = re.compile(rf"</{name}\s*>", re.I)
                end = closers[name].search(page, close)
                after = end.end() if end else len(page)
                yield page[start:at], "", name, False
            else:
                yield page[start:at], name, page[tag.end():close - 1], bool(tag[1])
        elif page[at + 1:at + 2] in ("!", "?", "/") and (after := page.find(">", at) + 1):
            yield page[start:at], "", "", False
        elif page[at + 1:at + 2] in ("!", "?", "/"):
            break  # no ">" is left
        else:
            at += 1
            continue
        start = at = after
    yield page[start:], "", "", False


def _element(tag: str, attrs: str, in_article: bool) -> tuple[str, str]:
    """An element's generalised name, and how it speaks for leaving it out: "always", "form", "word", "doubtful" or ""."""
    names = {k.lower(): v.strip("\"'") for k, v in reversed(_NAMES.findall(attrs))} if attrs else {}
    first = (names.get("class") or names.get("id") or "").split()
    name = tag + ("." + re.sub(r"\d+", "#", first[0]) if first else "")
    if tag in SKIPPED_TAGS and not (tag == "header" and in_article):
        return name, "always"
    if tag == "form" or tag in KEPT_TAGS:
        return name, "form" if tag == "form" else ""
    doubtful = False
    for value in names.values():
        for token in value.split():
            words = {word.lower() for word in _WORDS.findall(token)}
            if words & SKIPPED_WORDS - ({"header"} if in_article or words & ARTICLE_WORDS else set()):
                return name, "word"
            doubtful |= bool(words & DOUBTFUL_WORDS)
    return name, "doubtful" if doubtful else ""


class Page:
    """A page's text blocks in order, each with its container, and the tree of containers by generalised path."""

    def __init__(self, page: str):
        self.names, self.parents, self.children = [""], [0], {}  # container 0 is the whole page
        self.blocks: list[tuple[int, str, int, bool]] = []  # container, text, characters in links, heading or not
        parts = [[-1, "", 0, 0, 0, 0]]  # parts that may be left out: outer part, why, characters, linked, controls, main headings
        part_of: list[int] = []
        # Open elements: tag, container, part, left out, in a link, in a heading, in an article.
        stack: list[tuple[str, int, int, bool, bool, bool, bool]] = [("", 0, 0, False, False, False, False)]
        places: dict[str, list[int]] = defaultdict(list)  # where each tag is on the stack; "" for all but inline ones
        words: list[str] = []
        linked = 0

        def cut(depth: int) -> None:
            for tag, *_ in stack[depth:]:
                places[tag].pop()
                if tag not in INLINE_TAGS:
                    places[""].pop()
            del stack[depth:]

        def flush() -> None:
            nonlocal linked
            text = " ".join("".join(words).split())
            if text:
                _, where, part, _, _, heading, _ = stack[-1]
                self.blocks.append((where, text, min(linked, len(text)), heading))
                part_of.append(part)
            words.clear()
            linked = 0

        for piece, tag, attrs, end in _tokens(page):
            _, where, part, outside, in_link, in_heading, in_article = stack[-1]
            if piece and not outside:
                words.append(html.unescape(piece))
                linked += len(piece) * in_link
            if not tag:
                parts[part][4] += attrs in CONTROL_TAGS
                if attrs:
                    flush()
                continue
            if tag not in INLINE_TAGS and tag != "br":
                flush()
            if tag == "br":
                words.append(" ")
            elif end:
                if places[tag]:
                    cut(places[tag][-1])
            elif tag in VOID_TAGS:
                parts[part][4] += tag in CONTROL_TAGS and "hidden" not in attrs
            else:
                if tag not in INLINE_TAGS:
                    closed, limits = CLOSING.get(tag, ("p", ""))
                    last = max((places[t][-1] for t in closed.split() if places[t]), default=0)
                    if last and last >= max((places[t][-1] for t in limits.split() or [""] if places[t]), default=0):
                        cut(last)
                        _, where, part, outside, in_link, in_heading, in_article = stack[-1]
                name, why = _element(tag, attrs, in_article)
                parts[part][4] += tag in CONTROL_TAGS
                if why not in ("", "always") and not outside:
                    parts.append([part, why, 0, 0, 0, 0])
                    part = len(parts) - 1
                parts[part][5] += tag == "h1"
                if tag in CONTAINER_TAGS:
                    if (where, name) not in self.children:
                        self.children[where, name] = len(self.names)
                        self.names.append(name)
                        self.parents.append(where)
                    where = self.children[where, name]
                if not (attrs.endswith("/") and tag in ("svg", "path")):
                    places[tag].append(len(stack))
                    if tag not in INLINE_TAGS:
                        places[""].append(len(stack))
                    stack.append((tag, where, part, outside or why == "always", in_link or tag == "a", in_heading or tag in ("h1", "h2"),
                                  in_article or tag in ("article", "main")))
        flush()
        self._leave_out(parts, part_of)

    def _leave_out(self, parts: list[list], part_of: list[int]) -> None:
        """Drop the blocks of parts that are no article text. A part with most of the page's text and its headline holds the article."""
        for (_, text, linked, _), part in zip(self.blocks, part_of):
            parts[part][2] += len(text)
            parts[part][3] += linked
        for part in reversed(parts[1:]):  # inner parts come after outer ones
            for i in range(2, 6):
                parts[part[0]][i] += part[i]
        total, out = parts[0][2], [False]
        for outer, why, chars, linked, controls, headings in parts[1:]:
            most = 2 * chars > total and (headings or why == "form")
            out.append(out[outer] or not most and (why != "doubtful" or 2 * linked > chars or controls > 0))
        self.blocks = [block for block, part in zip(self.blocks, part_of) if not out[part]]

    def path(self, where: int) -> str:
        names = []
        while where:
            names.append(self.names[where])
            where = self.parents[where]
        return ">".join(reversed(names))

    def container(self, path: str) -> int | None:
        """The container at a path, if the page has it."""
        where: int | None = 0
        for name in path.split(">") if path else []:
            where = self.children.get((where, name))
            if where is None:
                return None
        return where

    def best(self) -> int | None:
        """The container that holds the page's article, 0 for the whole page; None without unlinked text.

        An ``article`` or ``main`` with a third of the unlinked text is taken
        (the one with most text, the innermost of equals). Otherwise the search goes inwards from the whole page as long as
        one container holds nearly all unlinked text and the headline, and there is no text beside it in the same element.
        """
        size = len(self.names)
        held, headline, own, depth = [0] * size, [False] * size, [False] * size, [0] * size
        for where, text, linked, heading in self.blocks:
            held[where] += len(text) - linked
            headline[where] |= heading
            own[where] |= 2 * linked < len(text)
        for where in range(size - 1, 0, -1):  # containers come after those around them
            held[self.parents[where]] += held[where]
            headline[self.parents[where]] |= headline[where]
        for where in range(1, size):
            depth[where] = depth[self.parents[where]] + 1
        total = held[0]
        if not total:
            return None
        named = [w for w in range(1, size) if re.match(r"(article|main)\b", self.names[w]) and 3 * held[w] >= total]
        if named:
            return max(named, key=lambda w: ("article" in self.names[w], held[w], depth[w], self.names[w]))
        best = 0
        for where in range(1, size):
            if self.parents[where] == best and held[where] >= NEARLY_ALL * total:
                if own[best] or headline[best] and not headline[where]:
                    break
                best = where
        return best

    def text_at(self, path: str | None) -> str:
        """The blocks in the container at ``path``, one a line; from the page's own best container if there are none."""
        for chosen in (path is not None and self.container(path), self.best()):
            if chosen is not None and chosen is not False:
                inside = [not chosen] + [False] * (len(self.names) - 1)
                for where in range(1, len(inside)):
                    inside[where] = where == chosen or inside[self.parents[where]]
                found = [text for where, text, _, _ in self.blocks if inside[where]]
                if found:
                    return "\n".join(found)
        return "\n".join(text for _, text, _, _ in self.blocks)


def best_path(page: str) -> str | None:
    """The path of a page's best container, its vote for the host; None without unlinked text."""
    read = Page(page)
    best = read.best()
    return None if best is None else read.path(best)


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Replace the page column by ``text``, the main text of each page.

    All rows and other columns are kept (an existing ``text`` is replaced).
    A NULL or empty page, or one without article text, gives an empty text.
    Pages without a host don't vote and use their own best path. The winning
    paths are one row for each host; Spark broadcasts them while that table
    is small and otherwise joins by host.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def vote(column: pa.Array) -> pa.Array:
        return pa.array([best_path(x.as_py() or "") for x in column], pa.string())

    @F.arrow_udf("string")
    def extract(column: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([Page(x.as_py() or "").text_at(path.as_py()) for x, path in zip(column, paths)],
                        pa.string())

    host = host_and_path(F.col(url_col))[0]
    votes = (pages.select(host.alias("__host"), vote(html_col).alias("__path"))
             .filter("__host != '' and __path is not null").groupBy("__host", "__path").count())
    winners = stored(votes.groupBy("__host").agg(F.max_by("__path", F.struct("count", "__path")).alias("__path")),
                     "host-paths")
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    return (pages.withColumn("__host", host).join(winners, "__host", "left")
            .select(*kept, extract(html_col, "__path").alias("text")))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
