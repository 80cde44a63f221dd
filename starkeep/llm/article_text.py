"""The main text of web pages, found block by block.

A page becomes a flat list of text blocks.  What tells article text from the rest is how many
words a block has and how many of them are links, for the block and its two neighbours, and
whether the page's own markup puts it inside an article or inside something else.  A decision
tree weighs these; it is trained on a small table of labelled blocks from typical layouts,
``LABELLED``.

Whole pages are read.  Scripts, styles and comments in the markup are no text.  Broken markup is
read as browsers do: an open comment, script or tag runs to the end, other open elements end with
the one around them.  A null or empty page, or one without an article, has an empty text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.llm.common import struct_array, text_slices

PLAIN, ARTICLE, OTHER, ASIDE = range(4)  # where the markup puts a block; OTHER may hold an article

SKIPPED = "script|style|noscript|template|textarea|title|svg|iframe|select|button|object|video|audio|canvas"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SKIPPED})\b[^>]*+(?:\Z|>.*?(?:</\1\b[^>]*+(?:>|\Z)|\Z))|<[!?][^>]*+(?:>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-z][^\s/>]*+)([^>]*+)(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
#: Elements that don't end a block of text.
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Block elements that need no end tag or hold text only.
LEAVES = set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th br hr pre option link meta input source col".split())
ASIDE_ELEMENTS = {"nav", "aside", "footer", "menu", "dialog", "head"}
#: Words in an element's class, id or role.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar footer comment comments commentlist disqus respond cookie cookies consent gdpr newsletter "
    "subscribe signup login share sharing social related recommended widget popup modal pagination pager copyright "
    "complementary contentinfo".split()
)
OTHER_WORDS = {"header", "masthead", "banner", "notice", "notices", "alert", "search", "toolbar", "disclaimer"}
ARTICLE_WORDS = {"article", "articlebody", "post", "entry", "story", "content", "main"}
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none""", re.IGNORECASE)

#: Labelled blocks by page layout.  Each block: where the markup puts it, its words, how many of them
#: are links, and whether it is article text.
LABELLED = {
    "marked-up news page": [
        (ASIDE, 1, 1, 0), (ASIDE, 2, 2, 0), (ASIDE, 1, 1, 0), (ASIDE, 9, 0, 0), (ARTICLE, 11, 0, 1), (ARTICLE, 38, 0, 1),
        (ARTICLE, 1, 0, 1), (ARTICLE, 64, 3, 1), (ARTICLE, 5, 0, 1), (ARTICLE, 120, 0, 1), (ASIDE, 14, 2, 0),
    ],
    "marked-up page with long asides": [
        (OTHER, 4, 1, 0), (ASIDE, 35, 0, 0), (ARTICLE, 6, 0, 1), (ARTICLE, 25, 0, 1), (ARTICLE, 4, 4, 1), (ARTICLE, 80, 6, 1),
        (ASIDE, 48, 1, 0), (ASIDE, 60, 0, 0), (ASIDE, 22, 0, 0), (OTHER, 30, 2, 0),
    ],
    "marked-up dialogue": [
        (ASIDE, 1, 1, 0), (OTHER, 5, 0, 0), (ARTICLE, 4, 0, 1), (ARTICLE, 4, 0, 1), (ARTICLE, 3, 0, 1), (ARTICLE, 2, 0, 1),
        (ARTICLE, 5, 0, 1), (ARTICLE, 1, 0, 1), (ARTICLE, 3, 3, 1), (ARTICLE, 2, 2, 1), (ARTICLE, 8, 0, 1), (ASIDE, 6, 0, 0),
    ],
    "marked-up recipe": [
        (ASIDE, 2, 2, 0), (ARTICLE, 3, 0, 1), (ARTICLE, 2, 0, 1), (ARTICLE, 3, 1, 1), (ARTICLE, 2, 0, 1), (ARTICLE, 4, 0, 1),
        (ARTICLE, 30, 0, 1), (ARTICLE, 2, 0, 1), (ASIDE, 40, 0, 0), (ASIDE, 3, 0, 0),
    ],
    "short note": [(ASIDE, 3, 3, 0), (OTHER, 12, 0, 0), (ARTICLE, 3, 0, 1), (ARTICLE, 7, 0, 1), (ASIDE, 8, 0, 0)],
    "plain page": [
        (PLAIN, 1, 1, 0), (PLAIN, 2, 2, 0), (PLAIN, 1, 1, 0), (PLAIN, 9, 0, 1), (PLAIN, 45, 0, 1), (PLAIN, 70, 4, 1),
        (PLAIN, 6, 0, 1), (PLAIN, 52, 0, 1), (PLAIN, 3, 3, 0), (PLAIN, 4, 4, 0), (PLAIN, 7, 2, 0),
    ],
    "plain page with link lists": [
        (PLAIN, 3, 0, 0), (PLAIN, 5, 5, 0), (PLAIN, 6, 6, 0), (PLAIN, 4, 4, 0), (PLAIN, 7, 0, 1), (PLAIN, 33, 2, 1),
        (PLAIN, 28, 0, 1), (PLAIN, 90, 9, 1), (PLAIN, 12, 12, 0), (PLAIN, 15, 14, 0), (PLAIN, 5, 0, 0), (PLAIN, 8, 8, 0),
    ],
    "plain list of links": [(PLAIN, 2, 0, 0), (PLAIN, 8, 8, 0), (PLAIN, 10, 9, 0), (PLAIN, 7, 7, 0), (PLAIN, 4, 0, 0)],
    "plain essay": [(PLAIN, 5, 0, 1), (PLAIN, 60, 0, 1), (PLAIN, 12, 0, 1), (PLAIN, 75, 1, 1), (PLAIN, 40, 0, 1)],
    "plain page of short paragraphs": [
        (PLAIN, 1, 1, 0), (PLAIN, 2, 2, 0), (PLAIN, 8, 0, 1), (PLAIN, 22, 0, 1), (PLAIN, 31, 0, 1), (PLAIN, 17, 1, 1),
        (PLAIN, 26, 0, 1), (PLAIN, 4, 0, 1), (PLAIN, 34, 2, 1), (PLAIN, 19, 0, 1), (PLAIN, 6, 6, 0), (PLAIN, 4, 0, 0),
    ],
    "plain page with a notice": [
        (PLAIN, 9, 2, 0), (PLAIN, 2, 2, 0), (PLAIN, 3, 3, 0), (PLAIN, 10, 0, 1), (PLAIN, 24, 0, 1), (PLAIN, 29, 0, 1),
        (PLAIN, 21, 0, 1), (PLAIN, 36, 0, 1), (PLAIN, 9, 5, 0), (PLAIN, 10, 1, 0), (PLAIN, 3, 0, 0),
    ],
}
MAX_DEPTH = 6


@lru_cache(4096)
def place(tag: str, attributes: str) -> int:
    """Where an element's own markup puts its text."""
    words = {w for found in NAMES.findall(attributes) for w in re.findall("[a-z]+", found.lower())} if attributes else set()
    if tag in ("html", "body"):
        return PLAIN
    if tag in ASIDE_ELEMENTS or HIDDEN.search(attributes):
        return ASIDE
    if words & ASIDE_WORDS and not words & {"has", "no", "with", "without"}:
        return ASIDE
    if tag in ("article", "main") or words & ARTICLE_WORDS:
        return ARTICLE
    return OTHER if tag in ("header", "form") or words & OTHER_WORDS else PLAIN


def inside(around: int, tag: str, own: int) -> int:
    """The same for an element within another one."""
    if around == ASIDE or own == PLAIN:
        return around
    if around == ARTICLE and own == OTHER:
        return ASIDE if tag == "form" else ARTICLE  # an article's own header belongs to it
    return own


def text_blocks(html: str) -> list[tuple[str, int, int, int]]:
    """The blocks of a page: text, place, words and words in links."""
    blocks, parts, linked, in_link = [], [], [], False
    open_elements, around, here, at = [], PLAIN, PLAIN, 0

    def close() -> None:
        if parts and (words := unescape("".join(parts)).split()):
            blocks.append((" ".join(words), here, len(words), len(unescape("".join(linked)).split())))
        parts.clear()
        linked.clear()

    for found in MARKUP.finditer(html):
        if found.start() > at:
            parts.append(html[at : found.start()])
            if in_link:
                linked.append(parts[-1])
        at = found.end()
        tag = (found[3] or found[6] or "").lower()
        if not tag:
            continue
        ends = bool(found[2] or found[5])
        if tag == "a":
            in_link = not ends
            linked.append(" ")
        elif tag == "br":
            parts.append(" ")
        elif tag not in INLINE:
            close()
            if tag in LEAVES:
                here = around if ends else inside(around, tag, place(tag, found[4] or found[7] or ""))
                continue
            if not ends:
                open_elements.append((tag, around))
                around = inside(around, tag, place(tag, found[4] or found[7] or ""))
            elif any(tag == name for name, _ in open_elements):
                while (last := open_elements.pop())[0] != tag:
                    pass
                around = last[1]
            here = around
    parts.append(html[at:])
    close()
    return blocks


def features(blocks: list[tuple[int, int, int]]) -> np.ndarray:
    """A row for each block (place, words, linked words) of one page: inside an article, inside
    something else, then words and share of links of the block and of its neighbours."""
    places, words, linked = np.array(blocks, float).reshape(-1, 3).T
    share = linked / np.maximum(words, 1)
    around = lambda x: [x, np.pad(x, 1)[:-2], np.pad(x, 1)[2:]]
    return np.stack([places == ARTICLE, places >= OTHER, *around(words), *around(share)], axis=1)


@dataclass
class Tree:
    """A decision on one feature with a branch on either side, or an answer."""

    answer: bool
    feature: int = 0
    limit: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, depth: int = MAX_DEPTH) -> Tree:
        """Splits where the Gini impurity falls most, down to pure leaves or ``depth``."""
        answer = bool(labels.mean() >= 0.5)
        impurity = lambda part: 2 * part.sum() * (1 - part.mean()) if len(part) else 0.0
        best = (impurity(labels) - 1e-9, None, None)
        for feature in range(rows.shape[1]) if depth else ():
            values = np.unique(rows[:, feature])
            for limit in (values[1:] + values[:-1]) / 2:
                low = rows[:, feature] <= limit
                best = min(best, (impurity(labels[low]) + impurity(labels[~low]), feature, limit), key=lambda x: x[0])
        _, feature, limit = best
        if feature is None:
            return cls(answer)
        low = rows[:, feature] <= limit
        fit = lambda part: cls.fit(rows[part], labels[part], depth - 1)
        return cls(answer, feature, limit, fit(low), fit(~low))

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.low is None:
            return np.full(len(rows), self.answer)
        low = rows[:, self.feature] <= self.limit
        out = np.empty(len(rows), bool)
        out[low], out[~low] = self.low.predict(rows[low]), self.high.predict(rows[~low])
        return out


def trained(labelled: dict[str, list[tuple[int, int, int, int]]] = LABELLED) -> Tree:
    """The tree for a table of labelled blocks."""
    rows = np.concatenate([features([block[:3] for block in page]) for page in labelled.values()])
    return Tree.fit(rows, np.array([block[3] for page in labelled.values() for block in page]))


def with_article(pages: DataFrame, tree: Tree | None = None, out: str = "article") -> DataFrame:
    """``pages`` with a struct column ``out``: the main text of ``html``, its blocks joined by an
    empty line, and the numbers of blocks kept and found."""
    tree = tree or trained()

    @F.arrow_udf("text string, n_blocks long, n_found long")
    def extract(htmls: pa.Array) -> pa.Array:
        texts, kept, found = [], [], []
        for html in (html for part in text_slices(htmls) for html in part):
            blocks = text_blocks(html.decode())
            chosen = tree.predict(features([block[1:] for block in blocks]))
            texts.append("\n\n".join(block[0] for block, is_text in zip(blocks, chosen) if is_text))
            kept.append(int(chosen.sum()))
            found.append(len(blocks))
        integers = lambda values: pa.array(values, pa.int64())
        return struct_array(text=pa.array(texts, pa.string()), n_blocks=integers(kept), n_found=integers(found))

    return pages.withColumn(out, extract("html"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    pages = with_article(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
    return pages.select(
        "page_id", "url", "article.text", F.char_length("article.text").cast("long").alias("n_chars"),
        "article.n_blocks", "article.n_found",
    )
