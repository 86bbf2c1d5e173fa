"""Main text of web pages: flat text blocks, classified by a small decision tree."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.common import python_ready, read_table

#: Elements that begin and end a text block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split())
#: Elements whose content is never shown as text of the page.
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist head iframe math noembed noframes noscript object option script select style svg "
    "template textarea title video".split())
#: Elements around the article rather than in it.
FURNITURE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
#: Words in class, id or role that tell the same.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disclaimer footer gdpr header login menu modal nav navbar navigation newsletter "
    "notice popup promo promoted related share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split())
#: Words that mean furniture around an article, but a part of it inside.
ARTICLE_PARTS = frozenset({"header"})
#: Elements that end an open one of their kind; any block ends an open paragraph.
SIBLING_TAGS = frozenset("dd dt li tbody td tfoot th thead tr".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: What the classifier sees of a block.  Links are the share of its words inside links.
FEATURES = ("in article", "in furniture", "words", "links", "words before", "links before", "words after",
            "links after")
#: Typical blocks of web pages, labelled by hand; the last column says main text (1) or not (0).
LABELLED_BLOCKS = (
    # Article pages: headline, long and very short paragraphs, a paragraph with links.
    (1, 0, 8, 0.0, 12, 0.0, 60, 0.0, 1), (1, 0, 60, 0.0, 8, 0.0, 2, 0.0, 1), (1, 0, 2, 0.0, 60, 0.0, 90, 0.1, 1),
    (1, 0, 90, 0.1, 2, 0.0, 40, 0.0, 1), (1, 0, 1, 0.0, 40, 0.0, 9, 0.0, 1), (1, 0, 30, 0.4, 1, 0.0, 4, 1.0, 1),
    (1, 0, 5, 1.0, 30, 0.0, 45, 0.0, 1), (1, 0, 9, 0.0, 0, 0.0, 0, 0.0, 1), (1, 0, 250, 0.0, 7, 1.0, 14, 0.0, 1),
    # Furniture inside an article: adverts, forms, share bars, comments of readers.
    (1, 1, 12, 0.0, 60, 0.0, 80, 0.0, 0), (1, 1, 4, 1.0, 90, 0.0, 4, 1.0, 0), (1, 1, 70, 0.0, 60, 0.0, 55, 0.0, 0),
    (1, 1, 140, 0.1, 90, 0.0, 30, 0.0, 0), (1, 1, 1, 0.0, 30, 0.0, 20, 0.0, 0),
    # Furniture around it: menus, notices, sidebars, footers.
    (0, 1, 1, 1.0, 0, 0.0, 1, 1.0, 0), (0, 1, 1, 1.0, 1, 1.0, 12, 0.0, 0), (0, 1, 12, 0.0, 1, 1.0, 8, 0.0, 0),
    (0, 1, 15, 0.0, 70, 0.0, 0, 0.0, 0), (0, 1, 80, 0.0, 12, 0.0, 60, 0.0, 0), (0, 1, 45, 0.6, 100, 0.0, 2, 1.0, 0),
    # Pages without such marks: running text, and short paragraphs beside it.
    (0, 0, 80, 0.0, 6, 0.0, 50, 0.0, 1), (0, 0, 50, 0.1, 80, 0.0, 3, 0.0, 1), (0, 0, 25, 0.0, 3, 1.0, 70, 0.0, 1),
    (0, 0, 4, 0.0, 50, 0.0, 60, 0.0, 1), (0, 0, 7, 0.0, 2, 1.0, 80, 0.0, 1), (0, 0, 3, 0.0, 45, 0.1, 30, 0.0, 1),
    (0, 0, 16, 0.0, 22, 0.0, 0, 0.0, 1), (0, 0, 40, 0.0, 0, 0.0, 0, 0.0, 1),
    # Unmarked menus, link lists and scraps between them.
    (0, 0, 1, 1.0, 0, 0.0, 1, 1.0, 0), (0, 0, 2, 1.0, 2, 1.0, 3, 1.0, 0), (0, 0, 3, 1.0, 2, 1.0, 7, 0.0, 0),
    (0, 0, 6, 0.9, 60, 0.0, 5, 1.0, 0), (0, 0, 12, 0.8, 5, 1.0, 14, 0.9, 0), (0, 0, 40, 0.9, 3, 1.0, 2, 1.0, 0),
    (0, 0, 3, 0.0, 2, 1.0, 2, 1.0, 0), (0, 0, 4, 0.0, 4, 1.0, 0, 0.0, 0), (0, 0, 2, 0.5, 3, 1.0, 1, 0.0, 0),
)


def fit_tree(rows: np.ndarray, labels: np.ndarray) -> tuple | int:
    """Grow a decision tree until every leaf is pure: (feature, threshold, low, high) or a label."""
    if len(set(labels.tolist())) == 1:
        return int(labels[0])
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= threshold
            impurity = sum(part.size * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            best = min(best, (impurity, feature, float(threshold)))
    _, feature, threshold = best
    low = rows[:, feature] <= threshold
    if low.all() or not low.any():
        return int(labels.mean() >= 0.5)
    return feature, threshold, fit_tree(rows[low], labels[low]), fit_tree(rows[~low], labels[~low])


def trained_tree() -> tuple | int:
    table = np.array(LABELLED_BLOCKS, float)
    return fit_tree(table[:, :-1], table[:, -1])


def is_main(tree: tuple | int, features: tuple) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if features[feature] <= threshold else high
    return bool(tree)


class BlockReader(HTMLParser):
    """Cut a page into flat blocks: [text, words in links, in article, in furniture]."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, bool, bool]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.open: list[tuple[str, bool, bool]] = []  # tag, in article, in furniture
        self.links = 0
        self.hidden: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            article, furniture = self.open[-1][1:] if self.open else (False, False)
            self.blocks.append((text, self.linked, article, furniture))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.hidden = []
        if tag in HIDDEN_TAGS:
            self.hidden.append(tag)
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.parts.append(" ")
        if tag not in BLOCK_TAGS:
            return
        self._end_block()
        if self.open and (self.open[-1][0] == "p" or tag in SIBLING_TAGS and self.open[-1][0] == tag):
            self.open.pop()
        if tag in VOID_TAGS:
            return
        article, furniture = self.open[-1][1:] if self.open else (False, False)
        names = {word for name, value in attrs if name in ("class", "id", "role") and value
                 for word in re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value).lower())}
        hidden = any(name in ("hidden", "aria-hidden") and value != "false" for name, value in attrs)
        around = tag in FURNITURE_TAGS
        if article:
            names, around = names - ARTICLE_PARTS, around and tag not in ARTICLE_PARTS
        if tag in ("article", "main") and not article:
            # Whatever stands around an article, it is no furniture itself.
            article, furniture = True, hidden
        elif tag not in ("html", "body"):
            furniture = furniture or around or hidden or bool(names & FURNITURE_WORDS)
        self.open.append((tag, article, furniture))

    def handle_endtag(self, tag: str) -> None:
        if tag in self.hidden:
            del self.hidden[self.hidden.index(tag):]
        elif tag == "a":
            self.links = 0
        if tag in BLOCK_TAGS:
            self._end_block()
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.split())

    def read(self, html: str) -> list[tuple[str, int, bool, bool]]:
        last = html.rfind("<")
        if re.match(r"<[/!?a-zA-Z][^>]*\Z|<\Z", html[last:]) and last >= 0:
            html = html[:last]  # the page was cut off inside a tag
        self.feed(html)
        self.close()
        self._end_block()
        return self.blocks


def main_text(html: str | None, tree: tuple | int) -> str:
    """Text of the blocks that the tree takes for main text, joined by spaces."""
    blocks = BlockReader().read(html or "")
    sizes = [(0, 0.0)]
    for text, linked, _, _ in blocks:
        words = text.count(" ") + 1
        sizes.append((words, min(1.0, linked / words)))
    sizes.append((0, 0.0))
    return " ".join(
        text for i, (text, _, article, furniture) in enumerate(blocks, 1)
        if is_main(tree, (article, furniture, *sizes[i], *sizes[i - 1], *sizes[i + 1])))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add the main text of every page, and its length in characters.

    Returns struct `page` (the columns of `pages` without `html`), text and n_chars.

    The page is cut into blocks at block-level elements.  A decision tree, fitted to
    LABELLED_BLOCKS, judges each by its words and link density, by those
    of its neighbours, and by whether it stands in an article or in page
    furniture.  Character references are decoded and white space inside a
    block becomes one space.

    Null, empty and text-free pages give an empty text.  Broken or cut-off markup
    is read as far as it goes.  Repeated pages are extracted alike.
    """
    tree = trained_tree()

    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, tree) for page in pages], dtype=object)

    rest = F.struct(*[F.col(c) for c in pages.columns if c != html]).alias("page")
    return (pages.select(rest, F.pandas_udf(texts, "string")(F.col(html)).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    python_ready(spark)
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page.page_id", "page.url", "text", "n_chars")
