"""Main-text extraction from web pages.

A page is read as a flat list of text blocks. Each block has its word count and link density, those
of its two neighbours, and whether it stands in an article or in a part that holds menus, notices
and the like. A decision tree trained on the small labelled table below tells main text from the
rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.tables import batch_of, rows_of

# Columns: words, link density, words and link density of the block before, the same of the block
# after, in an article (1) or not, in a side part (1) or not; then the label: 1 for main text.
LABELLED_BLOCKS = [
    # headings and paragraphs of articles, long and short
    (9, 0.0, 4, 0.0, 60, 0.0, 1, 0, 1), (60, 0.0, 9, 0.0, 45, 0.1, 1, 0, 1), (2, 0.0, 80, 0.0, 70, 0.0, 1, 0, 1),
    (1, 0.0, 3, 0.0, 0, 0.0, 1, 0, 1), (45, 0.1, 60, 0.0, 2, 0.0, 1, 0, 1), (3, 1.0, 60, 0.0, 50, 0.0, 1, 0, 1),
    (12, 0.4, 2, 0.0, 9, 1.0, 1, 0, 1), (5, 0.0, 6, 1.0, 7, 0.0, 1, 0, 1), (150, 0.0, 12, 0.0, 6, 0.0, 1, 0, 1),
    (8, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1), (4, 1.0, 5, 0.9, 4, 1.0, 1, 0, 1), (20, 0.6, 30, 0.0, 20, 0.5, 1, 0, 1),
    # side parts, inside an article and outside
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 0), (1, 1.0, 1, 1.0, 9, 0.0, 0, 1, 0), (9, 0.0, 1, 1.0, 9, 0.0, 0, 1, 0),
    (8, 0.0, 60, 0.0, 0, 0.0, 0, 1, 0), (70, 0.0, 6, 0.0, 40, 0.0, 0, 1, 0), (40, 0.0, 70, 0.0, 0, 0.0, 1, 1, 0),
    (12, 0.0, 50, 0.0, 45, 0.0, 1, 1, 0), (3, 1.0, 45, 0.0, 4, 1.0, 1, 1, 0), (25, 0.2, 3, 1.0, 80, 0.0, 1, 1, 0),
    (120, 0.0, 30, 0.0, 90, 0.0, 0, 1, 0), (4, 0.5, 2, 0.0, 5, 0.0, 0, 1, 0), (55, 0.0, 2, 1.0, 60, 0.0, 1, 1, 0),
    # pages without an article element: running text
    (60, 0.0, 9, 0.0, 45, 0.1, 0, 0, 1), (35, 0.1, 40, 0.0, 3, 1.0, 0, 0, 1), (90, 0.0, 2, 1.0, 5, 0.0, 0, 0, 1),
    (18, 0.0, 50, 0.0, 30, 0.0, 0, 0, 1), (25, 0.2, 4, 0.0, 60, 0.0, 0, 0, 1), (12, 0.0, 14, 0.0, 40, 0.0, 0, 0, 1),
    (7, 0.0, 2, 1.0, 60, 0.0, 0, 0, 1), (4, 0.0, 55, 0.0, 48, 0.0, 0, 0, 1), (5, 0.0, 35, 0.0, 70, 0.1, 0, 0, 1),
    (6, 0.0, 1, 1.0, 35, 0.0, 0, 0, 1), (3, 0.0, 70, 0.0, 25, 0.0, 0, 0, 1), (16, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1),
    # pages without an article element: menus, link lists, stray labels
    (2, 1.0, 1, 1.0, 2, 1.0, 0, 0, 0), (3, 1.0, 60, 0.0, 2, 1.0, 0, 0, 0), (9, 1.0, 8, 1.0, 7, 1.0, 0, 0, 0),
    (30, 0.9, 2, 1.0, 40, 0.0, 0, 0, 0), (14, 0.7, 20, 0.0, 3, 1.0, 0, 0, 0), (1, 1.0, 30, 0.0, 50, 0.0, 0, 0, 0),
    (2, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0), (4, 0.0, 30, 0.0, 0, 0.0, 0, 0, 0), (5, 0.0, 2, 1.0, 4, 0.0, 0, 0, 0),
    (3, 0.0, 40, 0.1, 1, 1.0, 0, 0, 0), (6, 0.0, 3, 0.0, 5, 0.0, 0, 0, 0), (22, 0.6, 25, 0.8, 60, 0.0, 0, 0, 0),
]

_HIDDEN = {"script", "style", "noscript", "template", "svg", "textarea", "title", "iframe", "select", "object", "head"}
_RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark math mfrac mi mn mo mover mrow ms msqrt msub msubsup msup mtext munder q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_HEAD_TAGS = set("base basefont bgsound head link meta noframes noscript script style template title".split())
_SIDE_TAGS = set("nav footer aside menu dialog button".split())
_MAIN_TAGS = {"article", "main"}
_SIDE_WORD = (
    r"(?:ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|cookies?|consent|notice|alert|popup|modal|overlay|side-?bar|menu|nav|navbar|navigation|breadcrumbs?"
    r"|comments?|replies|disqus|footer|related|recommend[a-z]*|share|sharing|social|newsletter|subscribe|login|signup|search|widget|pagination|pager)"
)
_PLACE = r"(?:site|global|main|primary|secondary|top|bottom)[_-]+"
_PART = r"(?:area|bar|block|body|box|buttons?|container|form|inner|items?|links?|list|posts?|section|slot|unit|wrapper|\d+)"
#: Whole class names and ids. Names such as has-sidebar or post-header say something else about their element.
_SIDE_NAME = re.compile(rf"(?:{_PLACE})?{_SIDE_WORD}(?:[_-]+(?:{_SIDE_WORD}|{_PART}))*", re.I)
_HEADER_NAME = re.compile(rf"(?:{_PLACE})?(?:header|masthead)(?:[_-]+{_PART})*", re.I)
_SIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "alert", "dialog", "form", "menu"}
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>""")
_ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)


@dataclass
class _Named:
    """An element that looks like a side part by its name, or a form; ``around`` is the next such element around it.

    ``depth`` counts the names up to here, without forms, since some sites wrap whole pages in one.
    """

    around: _Named | None
    depth: int
    side: bool = True


@dataclass
class _Element:
    tag: str
    side: bool
    named: _Named | None
    main: bool
    hidden: bool
    link: bool


@dataclass
class Block:
    """A run of text between block-level tags."""

    main: bool = False
    side: bool = False
    named: _Named | None = None
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def _element(tag: str, attributes: str, parent: _Element) -> _Element:
    side, main, hidden = parent.side or tag in _SIDE_TAGS, parent.main or tag in _MAIN_TAGS, parent.hidden or tag in _HIDDEN
    side |= tag == "header" and not parent.main  # an article's own header holds its headline
    named = False
    if "=" in attributes or "hidden" in attributes:
        for name, *values in _ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values)
            if name == "role":
                side |= value.lower() in _SIDE_ROLES
                main |= value.lower() == "main"
            elif name == "itemprop":
                main |= value == "articleBody"
            elif name in ("hidden", "aria-hidden"):
                hidden |= name == "hidden" or value == "true"
            elif tag not in ("body", "html", "article", "main") and not (tag == "header" and parent.main):
                named |= any(_SIDE_NAME.fullmatch(n) or not parent.main and _HEADER_NAME.fullmatch(n) for n in value.split())
    around = parent.named
    if named or tag == "form":
        around = _Named(around, named + (around.depth if around else 0))
    return _Element(tag, side, around, main, hidden, parent.link or tag == "a")


def _settle_names(named: list[_Named], articles: list[_Element]) -> None:
    """Decide which named elements, outer ones first, are side parts.

    Those around a main element are not, nor those around the articles that lie in the fewest of
    them. Further articles within are comments or teasers.
    """
    depths = [a.named.depth if a.named else 0 for a in articles]
    least = min((d for a, d in zip(articles, depths) if a.tag != "main"), default=0)
    for article, depth in zip(articles, depths):
        around = article.named if article.tag == "main" or depth == least else None
        while around and around.side:
            around.side, around = False, around.around
    for element in named:
        element.side |= element.around is not None and element.around.side


def text_blocks(page: str) -> list[Block]:
    """The page's visible text blocks in order, character references decoded; empty ones are left out.

    Unclosed elements end with their parent, and the head with the first thing that can't stand in it. What follows an unclosed comment or tag is no text.
    """
    root = _Element("", False, None, False, False, False)
    open_elements, blocks, block = [root], [], Block()
    named, articles = [], []

    def add(text: str) -> None:
        if open_elements[-1].tag == "head" and text and not text.isspace():
            open_elements.pop()
        top = open_elements[-1]
        if text and not top.hidden:
            text = html.unescape(text)
            if not block.parts:
                block.main, block.side, block.named = top.main, top.side, top.named
            block.parts.append(text)
            block.linked += top.link * len(text.split())
            if text.isspace() and len(block.parts) == 1:
                block.parts.clear()

    at = 0
    while at < len(page):
        start = page.find("<", at)
        if start < 0:
            add(page[at:])
            break
        add(page[at:start])
        follows = page[start + 1 : start + 2]
        if follows in ("!", "?") or follows == "/" and not page[start + 2 : start + 3].isalpha():
            mark = "-->" if page.startswith("<!--", start) else ">"
            end = page.find(mark, start + 2)
            at = len(page) if end < 0 else end + len(mark)
            continue
        if not (follows == "/" or follows.isascii() and follows.isalpha()):
            add("<")
            at = start + 1
            continue
        tag = _TAG.match(page, start)
        if not tag:
            break
        at, name = tag.end(), tag[2].lower()
        if name == "br":
            add(" ")
            continue
        if name not in _INLINE and block.parts:
            blocks.append(block)
            block = Block()
        if tag[1]:
            for depth in range(len(open_elements) - 1, 0, -1):
                if open_elements[depth].tag == name:
                    del open_elements[depth:]
                    break
                if name in _INLINE and open_elements[depth].tag not in _INLINE:
                    break
        elif name not in _VOID:
            if name not in _INLINE:  # inline elements left open don't reach into the next block
                while open_elements[-1].tag in _INLINE or open_elements[-1].tag == name in ("p", "li", "option"):
                    open_elements.pop()
            if name == "body":
                del open_elements[1:]
            elif open_elements[-1].tag == "head" and name not in _HEAD_TAGS:
                open_elements.pop()
            parent, element = open_elements[-1], _element(name, tag[3], open_elements[-1])
            open_elements.append(element)
            if element.named is not parent.named:
                named.append(element.named)
            if not element.side and not element.hidden and (name in _MAIN_TAGS or element.main and not parent.main):
                articles.append(element)
            if name in _RAW:
                end = re.compile(f"</{name}(?=[\\s/>])", re.I).search(page, at)
                at = end.start() if end else len(page)
    if block.parts:
        blocks.append(block)
    _settle_names(named, articles)
    for block in blocks:
        block.side |= block.named is not None and block.named.side
    return [b for b in blocks if b.text]


def block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """The columns of LABELLED_BLOCKS, without the label, of each block of a page."""
    own = [(float(n := len(b.text.split())), min(1.0, b.linked / n)) for b in blocks]
    none = (0.0, 0.0)
    return [
        (*me, *before, *after, float(b.main), float(b.side))
        for b, me, before, after in zip(blocks, own, [none, *own], [*own[1:], none])
    ]


def train_tree(spark: SparkSession, labelled: list[tuple] = LABELLED_BLOCKS) -> tuple:
    """Fit a decision tree to the labelled blocks; nested (feature, threshold, left, right), leaves are labels."""
    rows = spark.createDataFrame([(Vectors.dense(row[:-1]), float(row[-1])) for row in labelled], ["features", "label"])
    model = DecisionTreeClassifier(maxDepth=8, minInstancesPerNode=1, seed=1).fit(rows.coalesce(1))

    def node(n):
        if n.subtreeDepth() == 0:
            return n.prediction()
        return n.split().featureIndex(), n.split().threshold(), node(n.leftChild()), node(n.rightChild())

    return node(model._java_obj.rootNode())


def is_main(features: tuple[float, ...], tree) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, left, right = tree
        tree = left if features[feature] <= threshold else right
    return tree == 1.0


def extract_text(pages: DataFrame, tree: tuple | None = None) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html): page_id, url, text.

    Blocks are joined by one line feed. Null and empty pages, and pages without main text, give an
    empty string. Repeated rows are kept, and other columns of ``pages`` are ignored.
    """
    tree = tree or train_tree(pages.sparkSession)
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def main_text(page: str | None) -> str:
        blocks = text_blocks(page or "")
        return "\n".join(b.text for b, x in zip(blocks, block_features(blocks)) if is_main(x, tree))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch_of(((page, url, main_text(source)) for page, url, source in rows_of(batch)), schema)

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string")
