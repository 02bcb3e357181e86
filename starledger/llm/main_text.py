"""The main text of web pages.

A page's markup says which part is the article and what around or inside it
isn't text to read: menus, headers, footers, sidebars, forms, scripts, and
containers whose class or id names them as adverts, notices, comments and the
like. What remains is cut into blocks at block-level tags.

Inside an article only whole class names count, and ids that name comments:
``related-work`` or ``header-files`` is what a section is about. An article's own
header element is left out like the page's.

Such names also say how a page looks, as in ``has-sidebar`` or ``nav-open``. So
they don't count on the page's body, on an article itself, or on a container
that holds the article: the one within the fewest named containers, unless the
text outside of them is longer.

Edge cases: a null or empty page has empty text; markup may be unclosed or end
in the middle of a page; a page without an article is taken whole, without the
parts named above; repeated rows are each extracted; an empty table gives no
rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.batches import slices
from starledger.llm.tables import read_table

TEXT_BYTES = 4 << 20

ARTICLE = {"article", "main"}
# Elements whose content is never main text.
LEFT_OUT = {
    "nav", "header", "footer", "aside", "form", "script", "style", "noscript", "template", "button", "select",
    "textarea", "iframe", "svg", "head", "title", "dialog", "menu",
}
# Elements that start and end a block of text.
BLOCKS = {
    "p", "div", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "tr", "td", "th",
    "caption", "thead", "tbody", "tfoot", "blockquote", "pre", "section", "figure", "figcaption", "address", "hr",
    "body", "html", "details", "summary",
} | ARTICLE | LEFT_OUT
# Elements without an end tag, or whose end tag is often missing; they don't nest other containers.
UNNESTED = {"p", "li", "dt", "dd", "tr", "td", "th", "hr", "h1", "h2", "h3", "h4", "h5", "h6", "thead", "tbody", "tfoot"}
# Words in a container's class, id or role that mark it as something else than main text.
NAMES = (
    r"(?:ads?|adverts?|advertisement|banner|sponsored|promo|cookies?|consent|notice|popup|modal|newsletter"
    r"|comments?|disqus|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|header|share|social|related)"
)
NOT_TEXT = re.compile(rf"(?:^|[\s_-]){NAMES}(?:$|[\s_-])", re.IGNORECASE)
# The same as whole names, for containers inside an article, and the ids that count there.
WHOLE_NAME = re.compile(rf"(?:^|\s){NAMES}(?:$|\s)", re.IGNORECASE)
COMMENTS_ID = re.compile(r"comments?|disqus(?:_thread)?", re.IGNORECASE)
# Elements that are never left out for their names.
UNNAMED = {"html", "body", "main"}
# How much more a named container around an article counts against it than the article's own name.
CONTAINER = 2


class _Page(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Containers: name and the state around them.
        self.open: list[tuple[str, tuple[bool, int, bool, int, bool]]] = []
        self.state = (False, 0, False, 0, False)
        self.articles = 0
        self.elements: set[int] = set()  # articles that aren't just a main element
        self.blocks: list[tuple[int, int, str]] = []  # article or 0, names around it, text
        self.parts: list[str] = []

    @property
    def state(self) -> tuple[bool, int, bool, int, bool]:
        return self.left_out, self.named, self.aside, self.article, self.nested

    @state.setter
    def state(self, value: tuple[bool, int, bool, int, bool]) -> None:
        # Whether text is left out; CONTAINER for each named container around, and 1 for a named article;
        # whether the text is in a named container but no article in it; the number of the article, from 1;
        # whether that is an article element.
        self.left_out, self.named, self.aside, self.article, self.nested = value

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.blocks.append((self.article, self.named, text))

    def begin_article(self, tag: str) -> None:
        self.articles += 1
        self.article, self.aside = self.articles, False
        if tag != "main":
            self.elements.add(self.article)

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        if tag not in BLOCKS:
            return
        self.end_block()
        if tag == "h1" and self.aside and not self.left_out:  # the page's heading marks its article as well
            self.begin_article(tag)
        if tag in UNNESTED:
            return
        if tag == "body":  # whatever the head left open ends here
            self.open, self.state = [], (False, 0, False, 0, False)
        self.open.append((tag, self.state))
        self.left_out = self.left_out or tag in LEFT_OUT
        named = tag not in UNNAMED and self.has_name(attrs)
        if tag in ARTICLE and not self.nested:
            self.begin_article(tag)
            self.nested = tag == "article"
            self.named += named
        elif named and self.nested:
            self.left_out = True
        elif named:
            self.named, self.aside = self.named + CONTAINER, True

    def has_name(self, attrs) -> bool:
        """Whether a container's names say that it holds something else than main text."""
        if self.nested:
            return any(v and (k in ("class", "role") and WHOLE_NAME.search(v) or k == "id" and COMMENTS_ID.fullmatch(v)) for k, v in attrs)
        return any(k in ("class", "id", "role") and v and NOT_TEXT.search(v) for k, v in attrs)

    def handle_startendtag(self, tag, attrs):
        if tag in BLOCKS:  # nothing is in it, but what follows is a block of its own
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")

    def handle_endtag(self, tag):
        if tag not in BLOCKS:
            return
        self.end_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self.state = self.open[k][1]
                del self.open[k:]
                return

    def handle_data(self, data):
        if not self.left_out and not self.aside:
            self.parts.append(data)

    def text(self) -> list[str]:
        """The blocks of the main text."""
        taken, levels = [b for b in self.blocks if not b[0]], set()
        for named in sorted({b[1] for b in self.blocks if b[0]}):
            sizes = Counter()
            for article, level, text in self.blocks:
                if article and level == named:
                    sizes[article] += len(text)
            if (named < CONTAINER and not levels) or max(sizes.values()) > sum(len(b[2]) for b in taken):
                levels.add(named)
                taken = [b for b in self.blocks if b[0] and b[1] in levels]
            if self.elements & sizes.keys():  # articles further in are comments or teasers
                break
        return [b[2] for b in taken]


def main_text(html: str | None) -> str:
    """The blocks of a page's main text, in page order, two newlines between them."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    return "\n\n".join(page.text())


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the column ``html_col`` replaced by ``text_col``, the page's main text."""
    keep = [c for c in pages.columns if c not in (html_col, text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html_col, TEXT_BYTES):
            texts = pa.array([main_text(h) for h in batch.column(html_col).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), texts], names=[*keep, text_col])

    return pages.select(*keep, html_col).mapInArrow(run, pages.select(*keep, F.lit("").alias(text_col)).schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
