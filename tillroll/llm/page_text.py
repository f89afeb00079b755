"""The main text of web pages, found by the agreement of each site's pages.

Pages of one site mostly share a template.  Every page proposes the container that seems to hold its
article, as a path of tags and classes.  The pages of a host vote on these paths, and all of them are
then read again at the paths that won.  So a short page whose own proposal would be wrong still gets
the right container.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import send_package, stored
from tillroll.llm.url_terms import split_url

#: A comment, a declaration, a tag with its attributes, or a tag that the end of the page cuts off.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-zA-Z][^<>]*\Z""",
    re.DOTALL,
)
CLASS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Tags whose content is no markup.
RAW_TAGS = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track"}
#: Tags inside a line of text.
INLINE_TAGS = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
    "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
CONTAINER_TAGS = {"html", "body", "main", "article", "section", "div", "center", "table", "tbody", "tr", "td"}
#: Tags that end an open paragraph only by their own start, and so can't hold themselves.
SINGLE_TAGS = {"p", "li", "dt", "dd", "option", "h1", "h2", "h3", "h4", "h5", "h6"}

#: Tags around text that is no part of an article.
ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
NOISE_TAGS = ASIDE_TAGS | {"head", "noscript", "template", "svg", "canvas", "object", "button", "select", "fieldset"}
#: Words in a class, id or role that mark such text.
NOISE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus", "footer",
    "gdpr", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
    "pagination", "popup", "promo", "promotion", "related", "replies", "search", "share", "sharing", "sidebar", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Containers nested more deeply count as parts of the one above.
DEEPEST = 50
#: A class such as `has-sidebar` tells of something else on the page.
ABOUT_OTHERS = {"has", "no", "with", "without", "hide", "show"}


def _is_noise(names: str) -> bool:
    for name in names.split():
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
        if words and words[0] not in ABOUT_OTHERS and not NOISE_WORDS.isdisjoint(words):
            return True
    return False


class Page:
    """The elements and text blocks of a page.

    Elements are numbered as they open, so an element comes after the one that holds it.
    """

    def __init__(self, source: str):
        self.parents, self.tags, self.paths, self.noise = [0], [""], [""], [False]
        self.headed = [False]
        #: (element, text, characters in links)
        self.blocks: list[tuple[int, str, int]] = []
        self._stack, self._text, self._linked, self._in_link = [0], [], 0, False
        self._read(source)
        self._finish_noise()

    def _read(self, source: str) -> None:
        at = 0
        while found := MARKUP.search(source, at):
            self._add(source[at : found.start()])
            at = found.end()
            tag = (found[2] or "").lower()
            if not tag:
                continue
            if tag == "a":
                self._in_link = not found[1]
            elif found[1]:
                self._close(tag)
            elif tag in RAW_TAGS:
                end = re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE).search(source, at)
                at = end.start() if end else len(source)
            elif tag not in INLINE_TAGS:
                self._open(tag, found[3])
        self._add(source[at:])
        self._end_block()

    def _add(self, text: str) -> None:
        if text:
            text = html.unescape(text)
            self._text.append(text)
            self._linked += len(text) if self._in_link else 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._stack[-1], text, min(self._linked, len(text))))
        self._text, self._linked, self._in_link = [], 0, False

    def _open(self, tag: str, attributes: str) -> None:
        self._end_block()
        if self.tags[self._stack[-1]] in SINGLE_TAGS and (tag in SINGLE_TAGS or self.tags[self._stack[-1]] == "p"):
            self._stack.pop()
        if tag in VOID_TAGS:
            return
        parent = self._stack[-1]
        named = {k.lower(): a or b or c for k, a, b, c in CLASS.findall(attributes)}
        first = (named.get("class") or "").split()[:1]
        label = tag + "".join("." + re.sub(r"\d+", "0", name) for name in first)
        self.parents.append(parent)
        self.tags.append(tag)
        placed = tag in CONTAINER_TAGS and tag != "html" and self.paths[parent].count(">") < DEEPEST
        self.paths.append(f"{self.paths[parent]}>{label}" if placed else self.paths[parent])
        self.noise.append(tag in NOISE_TAGS or (tag not in ("html", "body", "main") and _is_noise(" ".join(named.values()))))
        self.headed.append(tag == "h1")
        self._stack.append(len(self.tags) - 1)

    def _close(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            return
        self._end_block()
        for depth in range(len(self._stack) - 1, 0, -1):
            if self.tags[self._stack[depth]] == tag:
                del self._stack[depth:]
                return

    def _finish_noise(self) -> None:
        """Marks all that lies in noise.  A menu or form around an article is one that wasn't closed or
        that wraps the page, and a header in an article holds its title."""
        for n in range(len(self.tags) - 1, 0, -1):
            if self.tags[n] in ("article", "main") and not self.noise[n]:
                while n := self.parents[n]:
                    if self.tags[n] in ASIDE_TAGS:
                        self.noise[n] = False
        in_article = [False] * len(self.tags)
        for n in range(1, len(self.tags)):
            parent = self.parents[n]
            in_article[n] = in_article[parent] or self.tags[n] == "article"
            titled = self.tags[n] == "header" and in_article[n]
            self.noise[n] = self.noise[parent] or (self.noise[n] and not titled)

    def likely_path(self, share: float = 0.9) -> str:
        """The path of the innermost container that has nearly all text outside links.

        Text in `article` and `main` counts three times.  The search ends at an `article`, and where a
        smaller container would leave the page's `h1` or a paragraph beside it out.
        """
        score, headed = [0] * len(self.tags), [h and not n for h, n in zip(self.headed, self.noise, strict=True)]
        for element, text, linked in self.blocks:
            if not self.noise[element]:
                weight = 3 if ">article" in self.paths[element] or ">main" in self.paths[element] else 1
                score[element] += weight * (len(text) - linked)
        inner: dict[int, int] = {}
        for n in range(len(self.tags) - 1, 0, -1):
            parent = self.parents[n]
            score[parent] += score[n]
            headed[parent] = headed[parent] or headed[n]
            if parent not in inner or score[n] >= score[inner[parent]]:
                inner[parent] = n
        whole = {self.parents[n] for n, tag in enumerate(self.tags) if tag == "p" and score[n] > 0}
        whole = {n for n in whole if self.tags[n] not in ("", "html", "body")}
        at = best = 0
        while at in inner and at not in whole and self.tags[at] != "article":
            child = inner[at]
            if score[child] < max(1, share * score[0]) or headed[child] != headed[at]:
                break
            at = child
            best = at if self.tags[at] in CONTAINER_TAGS else best
        return self.paths[best]

    def text_at(self, path: str) -> str:
        """The text of all containers with this path, less the noise in them, in page order."""
        inside = [path == ""] * len(self.tags)
        for n in range(1, len(self.tags)):
            inside[n] = inside[self.parents[n]] or self.paths[n] == path
        return " ".join(text for n, text, _ in self.blocks if inside[n] and not self.noise[n])


def article_text(source: str, winners: list[str]) -> tuple[str, str]:
    """The page's text and path: the first of the host's paths where it has any, else its own proposal."""
    page = Page(source)
    for path in [*winners, page.likely_path()]:
        if text := page.text_at(path):
            return text, path
    return "", ""


def host_paths(pages: DataFrame, least_share: float = 0.1) -> DataFrame:
    """host and paths: those that at least a tenth of the host's pages propose, most votes first, ties to the longer path.

    Votes are counted before they move, so a large host sends a few rows from each task.
    """

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts = [split_url(url)[0] for url in batch.column(0).to_pylist()]
            paths = [Page(source.as_py() or "").likely_path() for source in batch.column(1)]
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.string())], ["host", "path"])

    votes = pages.select("url", "html").mapInArrow(propose, "host string, path string").where("host != ''")
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("votes"))
    share = F.col("votes") / F.sum("votes").over(Window.partitionBy("host"))
    ranked = counted.withColumn("share", share).where(F.col("share") >= least_share)
    # An array of structs sorts by the first field, then by the next.
    place = F.struct((-F.col("votes")).alias("votes"), (-F.length("path")).alias("depth"), "path")
    ordered = F.array_sort(F.collect_list(place))
    return ranked.groupBy("host").agg(F.transform(ordered, lambda x: x["path"]).alias("paths"))


def extract_articles(pages: DataFrame) -> DataFrame:
    """page_id, url, text, n_chars and path of every page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are
    left out, wherever they lie.  Character references are decoded, white space inside a block becomes
    one space, and blocks are joined by one space.  Nothing is cut off.

    A null or empty page has an empty text, as has one without any text outside those parts.  Pages
    without a host follow their own proposal.  Rows that share a `page_id` are read each.  Other columns
    are not read.
    """
    send_package(pages.sparkSession)
    # The size of a stored table is known, so Spark sends it to all tasks if it is small.
    winners = stored(host_paths(pages), "host-paths")
    # `split_url` lower-cases A-Z only, as does this.
    host = F.translate(
        F.regexp_extract("url", r"^(?s:.*?)://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    located = pages.select("page_id", "url", "html", host.alias("host")).join(winners, "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                article_text(source.as_py() or "", paths.as_py() or [])
                for source, paths in zip(batch.column(2), batch.column(3), strict=True)
            ]
            texts = [text for text, _ in found]
            added = [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            added.append(pa.array([path for _, path in found], pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *added], ["page_id", "url", "text", "n_chars", "path"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return located.select("page_id", "url", "html", "paths").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long, path string"
    )
