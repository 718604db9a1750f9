"""Main text of web pages by the distribution of text over their lines.

Markup is stripped and every block becomes a line.  Lines of menus, adverts, forms and
the like count as empty, and so does everything outside the article if the page marks
one.  Text lengths are summed over a sliding window of lines: where the sum surges the
main text begins, where it dives the text ends, and the lines between are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duka.sources.tables import read_table

_MAIN = {"article", "main"}
_NEVER_TEXT = {
    "aside", "button", "dialog", "footer", "form", "head", "header", "iframe", "menu", "nav", "noscript", "object",
    "script", "select", "style", "svg", "template", "textarea",
}
_BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "br", "caption", "center", "dd", "details", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "legend",
    "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_ROWS = {"tr", "tbody", "thead", "tfoot"}
#: Elements whose end tag may be left out: what starts after them, what may hold more of them inside, and whose end ends them.
_OPEN_ENDED = {
    "p": (_BLOCKS - {"br"}, set(), _BLOCKS - {"br", "p"}),
    "li": ({"li"}, {"ul", "ol", "menu"}, set()),
    "dt": ({"dt", "dd"}, {"dl"}, set()),
    "dd": ({"dt", "dd"}, {"dl"}, set()),
    "td": ({"td", "th"} | _ROWS, {"table"}, _ROWS),
    "th": ({"td", "th"} | _ROWS, {"table"}, _ROWS),
    "tr": (_ROWS, {"table"}, _ROWS - {"tr"}),
}
#: Words in a class, id or role that mark what isn't the article.
_ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "share",
    "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar",
}
_WINDOW = 3
_LEAST_SHARE = 0.1  # of the densest window, on pages that mark no article
_PARAGRAPH = 300  # characters; longer lines count as this many there, so that a huge one doesn't outweigh ordinary paragraphs


class _Lines(HTMLParser):
    """Lines of a page as (text, whether it may belong to the article, its characters outside links)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool, int]] = []
        self.parts: list[str] = []
        self.plain = self.links = self.main = 0
        self.skipped, self.depth = "", 0  # element whose content is left out, and how many are open inside that matter for its end
        self.marked = False

    def end_line(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.lines.append((text, self.main > 0, self.plain))
            self.parts, self.plain = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped:
            if self.skipped not in _OPEN_ENDED:
                self.depth += tag == self.skipped
                return
            next_ones, holders, _ = _OPEN_ENDED[self.skipped]
            if self.depth or tag not in next_ones:
                self.depth += tag in holders
                return
            self.skipped = ""
        if tag in _BLOCKS:
            self.end_line()
        if tag in _VOID:
            return
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        aside = named and tag not in ("html", "body", "main") and not _ASIDE_WORDS.isdisjoint(re.split("[^a-z]+", named))
        if tag in _NEVER_TEXT or (aside and not (self.main and tag in _HEADINGS)):
            self.skipped, self.depth = tag, int(tag not in _OPEN_ENDED)
        elif tag in _MAIN:
            self.main += 1
            self.marked = True
        elif tag == "a":
            self.links = 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self.skipped and tag in _BLOCKS:
            self.end_line()

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if self.skipped not in _OPEN_ENDED:
                self.depth -= tag == self.skipped
                if not self.depth:
                    self.skipped = ""
                return
            _, holders, ends = _OPEN_ENDED[self.skipped]
            if self.depth:
                self.depth -= tag in holders
                return
            if tag != self.skipped and tag not in holders | ends:
                return
            self.skipped = ""
        if tag in _BLOCKS:
            self.end_line()
        if tag in _MAIN:
            self.main = max(0, self.main - 1)
        elif tag == "a":
            self.links = 0

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)
            if not self.links:
                self.plain += len(data.strip())


def text_between_surges(lengths: list[int], least: float) -> list[tuple[int, int]]:
    """(surge, dive) of every stretch of lines whose windows hold ``least`` characters or more.

    A window reaches back and forth, so a short line beside long ones stays with them;
    empty lines at either end are left off.
    """
    sums = [sum(lengths[max(0, i - _WINDOW // 2) : i + _WINDOW // 2 + 1]) for i in range(len(lengths))]
    edges, inside = [], False
    for i, total in enumerate([*sums, 0]):
        if (total >= least and total > 0) != inside:
            inside = not inside
            edges.append(i)
    found = []
    for surge, dive in zip(edges[::2], edges[1::2]):
        full = [i for i in range(surge, dive) if lengths[i]]
        found.append((full[0], full[-1] + 1))
    return found


def main_text(html: str | None) -> str:
    """The article's blocks, one a line.  A null page, or one without text, gives an empty text.

    Character references are decoded and white space inside a block becomes one space.
    """
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    if page.marked:
        lengths, least = [len(text) if main else 0 for text, main, _ in page.lines], 1.0
    else:
        lengths = [plain for _, _, plain in page.lines]
        capped = [min(n, _PARAGRAPH) for n in lengths]
        least = _LEAST_SHARE * max((sum(capped[i : i + _WINDOW]) for i in range(len(capped))), default=0)
    kept = [line for surge, dive in text_between_surges(lengths, least) for line in page.lines[surge:dive]]
    return "\n".join(text for text, main, _ in kept if main or not page.marked)


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """The pages with ``text`` in place of the ``html`` column; no row is dropped.

    A column that is already named like ``text`` is replaced.
    """

    @F.pandas_udf("string")
    def extracted(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in columns:
            yield column.map(main_text)

    return pages.withColumn(text, extracted(html)).drop(*{html} - {text})


def page_texts_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
