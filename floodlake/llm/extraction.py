"""Main text of web pages: flat text blocks, classified by a small decision tree.

A page is cut into text blocks at its block-level tags.  Each block is described by its
words and link density, those of its neighbours, and what the tags and names around it say,
weighed by how much of the page's text they cover.  A decision tree trained on the small
table below says which blocks belong to the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from floodlake.session import prepare, read_table

FEATURES = ("marked", "apart", "words", "links", "words_before", "links_before", "words_after", "links_after")

# How much text, in words, it takes to doubt what a tag or a name says about it.
DOUBT_WORDS = 50

# Labelled blocks: the features above, then 1 for article text and 0 for anything else.
LABELLED_BLOCKS = [
    # Inside the article that the page marks.
    (1.0, 0.0, 9, 0.0, 12, 0.0, 60, 0.0, 1), (1.0, 0.0, 60, 0.0, 9, 0.0, 45, 0.1, 1), (0.9, 0.0, 45, 0.1, 60, 0.0, 3, 0.0, 1),
    (1.0, 0.0, 3, 0.0, 45, 0.1, 80, 0.0, 1), (0.8, 0.0, 1, 0.0, 80, 0.0, 2, 0.0, 1), (1.0, 0.0, 2, 0.0, 1, 0.0, 8, 0.5, 1),
    (1.0, 0.0, 1, 0.0, 5, 1.0, 0, 0.0, 1), (1.0, 0.0, 12, 0.9, 40, 0.0, 50, 0.0, 1), (0.6, 0.0, 2, 1.0, 90, 0.0, 70, 0.0, 1),
    (1.0, 0.0, 400, 0.0, 7, 0.0, 12, 0.0, 1), (1.0, 0.0, 30, 0.0, 0, 0.0, 0, 0.0, 1), (0.6, 0.0, 5, 0.0, 3, 1.0, 12, 0.0, 1),
    (1.0, 0.0, 2, 0.0, 60, 0.0, 4, 1.0, 1), (0.8, 0.0, 1, 0.0, 9, 0.0, 3, 1.0, 1), (0.6, 0.0, 2, 0.0, 3, 1.0, 5, 1.0, 1),
    # In elements that never hold the article.
    (0.0, 2.0, 5, 1.0, 0, 0.0, 1, 1.0, 0), (-1.0, 2.0, 1, 1.0, 5, 1.0, 1, 1.0, 0), (-1.0, 2.0, 14, 0.0, 1, 1.0, 9, 0.0, 0),
    (1.0, 2.0, 120, 0.0, 60, 0.0, 10, 0.0, 0), (0.0, 2.0, 40, 0.1, 12, 0.0, 90, 0.0, 0), (-1.0, 2.0, 12, 0.1, 70, 0.0, 0, 0.0, 0),
    (0.0, 2.0, 3, 0.0, 1, 1.0, 8, 0.0, 0), (0.0, 2.0, 300, 0.0, 0, 0.0, 0, 0.0, 0), (1.0, 2.0, 25, 0.0, 80, 0.0, 30, 0.0, 0),
    # In small parts that are named like menus, notices, adverts or comments.
    (1.0, 0.9, 7, 0.0, 60, 0.0, 45, 0.0, 0), (1.0, 0.9, 25, 0.0, 80, 0.0, 0, 0.0, 0), (0.0, 0.9, 14, 0.0, 3, 1.0, 60, 0.0, 0),
    (0.0, 1.0, 3, 1.0, 0, 0.0, 50, 0.0, 0), (-1.0, 0.9, 12, 0.0, 4, 1.0, 9, 0.0, 0), (0.0, 0.8, 30, 0.1, 60, 0.0, 5, 0.0, 0),
    (-1.0, 0.8, 90, 0.0, 5, 1.0, 60, 0.0, 0), (1.0, 0.8, 40, 0.0, 25, 0.0, 30, 0.0, 0), (0.0, 0.8, 70, 0.8, 60, 0.0, 5, 0.5, 0),
    # Long text with few links, in parts with such a name.
    (1.0, 1.0, 70, 0.0, 9, 0.0, 60, 0.0, 1), (0.0, 1.0, 80, 0.0, 4, 0.0, 60, 0.0, 1), (0.0, 0.9, 120, 0.1, 60, 0.0, 0, 0.0, 1),
    (1.0, 0.9, 150, 0.0, 60, 0.0, 3, 0.0, 1), (0.0, 0.8, 60, 0.0, 70, 0.0, 80, 0.0, 1), (1.0, 0.7, 90, 0.1, 0, 0.0, 5, 0.0, 1),
    # In parts with such a name that hold most of the page's text.
    (1.0, 0.2, 5, 0.0, 3, 1.0, 60, 0.0, 1), (1.0, 0.3, 50, 0.0, 5, 0.0, 3, 0.0, 1), (0.0, 0.2, 60, 0.0, 6, 0.0, 50, 0.0, 1),
    (0.0, 0.3, 4, 0.0, 60, 0.0, 70, 0.0, 1), (0.0, 0.2, 4, 1.0, 0, 0.0, 5, 1.0, 0),
    # Beside the article that the page marks.
    (-1.0, 0.0, 8, 0.0, 5, 1.0, 60, 0.0, 0), (-0.8, 0.0, 60, 0.0, 2, 1.0, 9, 0.0, 0), (-1.0, 0.0, 2, 1.0, 60, 0.0, 2, 1.0, 0),
    (-1.0, 0.0, 20, 0.5, 70, 0.0, 0, 0.0, 0), (-0.6, 0.0, 150, 0.0, 40, 0.0, 10, 0.0, 0), (-0.9, 0.0, 1, 0.0, 0, 0.0, 3, 0.0, 0),
    # The page marks no article, or only a small part of its text.
    (0.0, 0.0, 60, 0.0, 8, 0.0, 55, 0.1, 1), (-0.1, 0.0, 55, 0.1, 60, 0.0, 4, 0.0, 1), (0.0, 0.0, 30, 0.0, 5, 1.0, 40, 0.0, 1),
    (-0.2, 0.0, 18, 0.0, 60, 0.0, 3, 1.0, 1), (0.0, 0.0, 7, 0.0, 3, 1.0, 60, 0.0, 1), (-0.2, 0.0, 3, 0.0, 50, 0.0, 70, 0.0, 1),
    (0.0, 0.0, 4, 0.0, 70, 0.0, 35, 0.1, 1), (0.0, 0.0, 90, 0.2, 0, 0.0, 0, 0.0, 1), (0.0, 0.0, 16, 0.1, 25, 0.0, 20, 0.0, 1),
    (0.0, 0.0, 4, 1.0, 0, 0.0, 3, 1.0, 0), (-0.1, 0.0, 3, 1.0, 4, 1.0, 5, 0.0, 0), (0.0, 0.0, 2, 0.0, 3, 1.0, 4, 1.0, 0),
    (0.0, 0.0, 25, 0.9, 3, 1.0, 60, 0.0, 0), (0.1, 0.0, 40, 0.8, 60, 0.0, 4, 0.7, 0), (0.0, 0.0, 5, 0.8, 70, 0.0, 2, 1.0, 0),
    (0.0, 0.0, 6, 0.0, 2, 1.0, 3, 0.0, 1), (-0.1, 0.0, 4, 0.0, 6, 0.0, 0, 0.0, 1), (0.1, 0.0, 8, 0.2, 4, 1.0, 5, 0.5, 0),
    (0.0, 0.0, 60, 0.0, 2, 0.0, 4, 1.0, 1), (0.0, 0.0, 90, 0.1, 60, 0.0, 3, 1.0, 1), (0.0, 0.0, 45, 0.0, 3, 1.0, 5, 1.0, 1),
    (0.0, 0.0, 12, 0.0, 60, 0.0, 4, 1.0, 1), (0.1, 0.0, 25, 0.1, 30, 0.0, 3, 1.0, 1), (0.0, 0.0, 8, 0.0, 0, 0.0, 4, 1.0, 1),
    (0.0, 0.0, 2, 0.0, 0, 0.0, 60, 0.0, 1), (0.0, 0.0, 1, 0.0, 60, 0.0, 50, 0.0, 1), (-0.1, 0.0, 2, 0.0, 60, 0.0, 0, 0.0, 1),
    (0.0, 0.0, 2, 0.0, 1, 1.0, 60, 0.0, 1), (-0.1, 0.0, 1, 0.0, 3, 1.0, 40, 0.1, 1), (0.0, 0.0, 3, 0.0, 4, 1.0, 9, 0.0, 1),
    (0.0, 0.0, 3, 0.0, 0, 0.0, 6, 0.0, 1), (0.0, 0.0, 6, 0.0, 3, 0.0, 0, 0.0, 1), (0.0, 0.0, 5, 0.0, 0, 0.0, 0, 0.0, 1),
]

# Elements whose content is never text of the page.
SKIPPED = "script|style|title|noscript|template|textarea|select|option|iframe|svg|math|object|audio|video|canvas"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SKIPPED})(?=[\s/>])[^>]*(?:(?<=/)>|>.*?(?:</\1\s*>|\Z))"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|</?[a-z!?][^>]*(?:>|\Z)",
    re.I | re.S,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr",
}
# Elements that a following one of the same kind, or the end of what holds them, closes.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
APART_TAGS = {"nav", "footer", "aside", "button", "dialog", "menu"}
# Words in class, id or role that mark menus, notices, adverts and reader comments.
APART_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner",
    "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "footer", "masthead", "comment", "comments",
    "disqus", "respond", "reply", "replies", "cookie", "cookies", "consent", "gdpr", "notice", "notices", "popup", "modal",
    "newsletter", "subscribe", "subscription", "related", "recommended", "share", "sharing", "social", "widget", "toolbar",
    "pagination", "pager", "contentinfo", "complementary", "search", "dialog", "alert", "skip", "login", "signup",
}
# Names that consist of these words alone are those of a sidebar or of reader comments, however long.
BESIDE_WORDS = {"sidebar", "comment", "comments", "disqus", "respond", "replies"}
PLACE_WORDS = {
    "", "area", "block", "body", "box", "content", "div", "inner", "left", "list", "main", "page", "post", "primary", "reader",
    "right", "secondary", "section", "text", "thread", "user", "wrapper",
}
LINK_TAG = re.compile(r"<(/?)a(?=[\s/>])", re.I)


def named_apart(tag: str, attributes: str) -> int:
    """2 if the element is named as a sidebar or reader comments, 1 if it looks like another part
    beside the article, else 0; some pages wrap all their text in such an element."""
    if tag == "form":
        return 1
    if "=" not in attributes or tag in ("html", "body", "main"):
        return 0
    names = " ".join(filter(None, (x for m in NAMED.finditer(attributes) for x in m.groups()))).split()
    words = [set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower())) for name in names]
    if any(w & BESIDE_WORDS and w <= BESIDE_WORDS | PLACE_WORDS for w in words):
        return 2
    return int(any(w & APART_WORDS for w in words))


def text_blocks(html: str) -> list[tuple[float, float, str, float]]:
    """The page's text blocks in order: ``marked``, ``apart``, text and link density.

    ``marked`` is above 0 inside an article that the page marks and below 0 beside it.  It is
    the nearer to 0 the more of the page's text stands beside the marked articles.  ``apart``
    is 2 in elements that never hold the article.  In a part that is only named like one it is
    1 or less, the nearer to 0 the more of the page's text that part holds.  A sidebar or
    comment section counts as never holding the article if the page's text or its main heading
    stands elsewhere.  Character references are decoded and each run of white space is one space.
    """
    found: list[tuple[int, bool, str, int]] = []
    # Part 0 is the page, part 1 all elements that never hold the article; others have a name.
    around = [0, 0]
    beside: set[int] = set()
    titled: set[int] = set()
    stack: list[tuple[str, int, bool]] = []
    pieces: list[str] = []
    linked = at = links = 0
    link_ends = False

    def end_block() -> None:
        nonlocal linked
        if text := " ".join("".join(pieces).split()):
            _, part, inside = stack[-1] if stack else ("", 0, False)
            found.append((part, inside, text, linked))
        pieces.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            pieces.append(unescape(raw))
            linked += len(pieces[-1].split()) if links else 0

    for token in TOKEN.finditer(html):
        add(html[at : token.start()])
        at = token.end()
        if not token[3]:
            continue
        closing, tag = token[2], token[3].lower()
        if tag == "a":
            links = 0 if closing or "href" not in token[4].lower() else 1
            # Blocks inside a link belong to it only if the link is closed at all.
            link_ends = bool(links and (after := LINK_TAG.search(html, at)) and after[1])
        if tag == "br":
            pieces.append(" ")
        if tag in VOID - {"hr"}:
            continue
        plain = tag in INLINE
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if not plain or depth is not None:
                end_block()
            if depth is not None:
                del stack[depth:]
            continue
        named = named_apart(tag, token[4])
        if plain and not named:
            continue
        end_block()
        links = links if plain or link_ends else 0
        if tag == "hr":
            continue
        if stack and stack[-1][0] in SELF_CLOSING and (stack[-1][0] == tag or stack[-1][0] == "p"):
            stack.pop()
        _, part, inside = stack[-1] if stack else ("", 0, False)
        if tag in APART_TAGS or tag == "header" and not inside:
            part = 1
        elif named and part != 1:
            around.append(part)
            part = len(around) - 1
            if named == 2:
                beside.add(part)
        if tag == "h1" and part != 1:
            titled.add(part)
        stack.append((tag, part, inside or tag in ("article", "main") and part != 1))
    add(html[at:])
    end_block()
    return weigh(found, around, beside, titled)


def weigh(
    found: list[tuple[int, bool, str, int]], around: list[int], beside_parts: set[int], titled: set[int]
) -> list[tuple[float, float, str, float]]:
    """``text_blocks`` from each block's part, whether an article holds it, text and linked words.

    ``around`` has for each part the one that holds it, ``beside_parts`` those named as sidebars
    or comments, ``titled`` those with a main heading.
    """
    sizes = [len(text.split()) for _, _, text, _ in found]
    held = [0] * len(around)
    for (part, _, _, linked), size in zip(found, sizes, strict=True):
        held[part] += max(0, size - linked)
    # A part comes after the one that holds it.
    for part in range(len(around) - 1, 0, -1):
        held[around[part]] += held[part]
    apart = [1 - words / (held[0] + DOUBT_WORDS) for words in held]
    apart[:2] = 0.0, 2.0
    holds_title = set(titled)
    for part in range(len(around) - 1, 1, -1):
        if part in holds_title:
            holds_title.add(around[part])
    for part in range(2, len(around)):
        elsewhere = titled or held[0] - held[part] >= DOUBT_WORDS
        if apart[around[part]] == 2 or part in beside_parts and part not in holds_title and elsewhere:
            apart[part] = 2.0
    inside = beside = 0
    any_marked = False
    for (part, marked, _, linked), size in zip(found, sizes, strict=True):
        if apart[part] < 0.5:
            any_marked |= marked
            inside += max(0, size - linked) if marked else 0
            beside += 0 if marked else max(0, size - linked)
    trust = 1 - beside / (inside + beside + DOUBT_WORDS) if any_marked else 0.0
    return [
        (trust if marked else -trust, apart[part], text, linked / size)
        for (part, marked, text, linked), size in zip(found, sizes, strict=True)
    ]


def features(blocks: list[tuple[float, float, str, float]]) -> list[tuple]:
    """Each block's numbers for the tree; neighbours that never hold the article count as none."""
    sizes = [(len(text.split()), density) for _, _, text, density in blocks]
    near = [(0, 0.0), *((0, 0.0) if b[1] == 2 else size for b, size in zip(blocks, sizes, strict=True)), (0, 0.0)]
    return [(*b[:2], *sizes[i], *near[i], *near[i + 2]) for i, b in enumerate(blocks)]


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | bool:
    """A decision tree: ``(feature, threshold, below, above)``, or a leaf's answer.

    Each split is the one with the least Gini impurity, the first feature on a tie.
    """
    if depth == 0 or labels.min() == labels.max():
        return bool(labels.mean() >= 0.5)
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[:-1] + values[1:]) / 2:
            below = rows[:, feature] < threshold
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[below], labels[~below]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(threshold), below
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, feature, threshold, below = best
    return (
        feature, threshold, grow_tree(rows[below], labels[below], depth - 1), grow_tree(rows[~below], labels[~below], depth - 1),
    )


def train(table: list[tuple] = LABELLED_BLOCKS) -> tuple | bool:
    rows = np.array(table, float)
    return grow_tree(rows[:, :-1], rows[:, -1])


def classify(tree: tuple | bool, row: tuple) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, below, above = tree
        tree = below if row[feature] < threshold else above
    return tree


def main_text(html: str, tree: tuple | bool) -> str:
    """The page's article blocks; a page with nothing but signs has none."""
    blocks = text_blocks(html)
    text = "\n\n".join(b[2] for b, row in zip(blocks, features(blocks), strict=True) if classify(tree, row))
    return text if any(c.isalnum() for c in text) else ""


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: its id, the columns named in ``keep``, and ``text``.

    The whole page is read.  A null page, or one without an article, has an empty text;
    repeated rows each get their own result; other columns are not read.
    """
    prepare(pages.sparkSession)
    tree = train()
    rows = pages.select(id_col, *keep, F.col(html_col).alias("text"))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x or "", tree) for x in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], batch.schema.names)

    return rows.mapInArrow(extract, rows.schema)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_text(read_table(spark, sf_dir, "pages"), keep=("url",))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
