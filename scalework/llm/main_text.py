"""Main text of web pages: flat text blocks, each kept or dropped by a small decision tree."""

from __future__ import annotations

import re
from functools import cache
from html import unescape

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

from scalework.llm.batches import map_texts

# Comments, elements of raw text with their content, tags, and declarations.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|title|textarea)\b[^>]*+>.*?(?:</\1\s*>|\Z)"""
                     r"""|<(/?)([a-z][a-z0-9-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S | re.I)
# Elements whose content is never shown as text, or is a form control.
_SILENT = frozenset("noscript template head svg iframe object select button".split())
# Elements that do not end a block.
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_CONTAINERS = frozenset("div section article main nav header footer aside form ul ol dl table figure details dialog menu".split())
_BESIDE = frozenset("nav footer aside dialog menu".split())
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Words that name parts beside the main text, and words that name the main text.
_BESIDE_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|comments?|respond|replies|disqus|sidebar|side|menu|nav\w*|breadcrumbs?|footer|related|recommend\w*|share|sharing|social|login|search|widget|complementary|contentinfo)(?:$|[\s_\d-])", re.I)
_HEAD_NAMES = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_\d-])", re.I)
_MAIN_NAMES = re.compile(r"(?:^|[\s_-])(?:article|main|content|post|entry|story|text|body)(?:$|[\s_\d-])", re.I)
# Names that tell of a page's state or topic ("has-sidebar", "tag-search"), and of frames around columns ("content-sidebar-wrap").
_STATE_NAME = re.compile(r"(?:has|with|without|no|is|category|tag)[_-]", re.I)
_FRAME_NAME = re.compile(r"(?!.*(?:comment|respond|replies|disqus)).*[_-](?:wrap|wrapper|layout|container|page)", re.I)
# In the main part an id is often a heading's text ("related-work"); beside are only those made of nothing but such words.
_PART_WORDS = frozenset("post posts article articles story stories link links item items list section area box block bar button buttons icon icons form wrap wrapper container inner slot unit top bottom left right primary secondary content main page site".split())
_MAIN_PART = re.compile(r"""(?<![\w-])(?:role|id)\s*=\s*["']?(?:main|content|main-content)(?=["'\s]|\Z)""", re.I)

# Labelled blocks: words, share of linked words, the same two for the block before and the one after,
# place (1 in the main part, 0 unknown, -1 beside it), and whether the block is main text.
LABELLED_BLOCKS = (
    (12, 0.0, 8, 0.0, 60, 0.0, 1, 1), (60, 0.0, 12, 0.0, 45, 0.0, 1, 1), (1, 0.0, 60, 0.0, 80, 0.0, 1, 1), (2, 0.0, 1, 0.0, 1, 0.0, 1, 1),
    (5, 0.0, 30, 0.0, 9, 0.0, 1, 1), (9, 1.0, 40, 0.0, 35, 0.0, 1, 1), (3, 1.0, 1, 1.0, 20, 0.1, 1, 1), (150, 0.1, 0, 0.0, 7, 0.0, 1, 1),
    (2, 0.0, 9, 1.0, 40, 0.0, 1, 1), (2, 0.0, 3, 1.0, 3, 1.0, 1, 1), (3, 0.0, 2, 1.0, 0, 0.0, 1, 1), (5, 0.0, 6, 0.8, 6, 0.8, 1, 1),
    (1, 0.0, 1, 1.0, 1, 1.0, 1, 1), (4, 0.0, 12, 0.9, 70, 0.0, 1, 1), (2, 1.0, 2, 1.0, 2, 1.0, 1, 1), (14, 1.0, 3, 0.0, 2, 0.0, 1, 1),
    (35, 0.3, 20, 0.0, 3, 1.0, 1, 1), (4, 0.0, 0, 0.0, 0, 0.0, 1, 1), (1, 0.0, 0, 0.0, 6, 0.5, 1, 1), (300, 0.0, 5, 0.0, 4, 0.0, 1, 1),
    (1, 1.0, 0, 0.0, 1, 1.0, -1, 0), (1, 1.0, 1, 1.0, 1, 1.0, -1, 0), (3, 1.0, 1, 1.0, 9, 0.0, -1, 0), (8, 0.0, 1, 1.0, 12, 0.0, -1, 0),
    (25, 0.0, 2, 1.0, 10, 0.0, -1, 0), (60, 0.0, 40, 0.0, 50, 0.0, -1, 0), (14, 0.4, 90, 0.0, 0, 0.0, -1, 0), (6, 0.0, 120, 0.0, 0, 0.0, -1, 0),
    (120, 0.0, 15, 0.0, 30, 0.0, -1, 0), (2, 0.0, 50, 0.0, 60, 0.0, -1, 0), (40, 0.1, 3, 0.0, 2, 0.0, -1, 0), (18, 0.0, 0, 0.0, 70, 0.0, -1, 0),
    (45, 0.0, 10, 0.0, 60, 0.0, 0, 1), (80, 0.1, 45, 0.0, 30, 0.0, 0, 1), (30, 0.0, 80, 0.0, 25, 0.1, 0, 1), (22, 0.0, 35, 0.0, 3, 1.0, 0, 1),
    (10, 0.0, 4, 1.0, 50, 0.0, 0, 1), (12, 0.0, 60, 0.0, 55, 0.0, 0, 1), (7, 0.0, 45, 0.0, 40, 0.0, 0, 1), (200, 0.0, 2, 1.0, 2, 1.0, 0, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0), (4, 1.0, 1, 1.0, 3, 1.0, 0, 0), (6, 0.9, 30, 0.0, 5, 1.0, 0, 0), (15, 0.8, 10, 0.9, 40, 0.0, 0, 0),
    (3, 0.0, 2, 1.0, 2, 1.0, 0, 0), (5, 0.0, 3, 1.0, 0, 0.0, 0, 0), (20, 0.7, 3, 1.0, 5, 1.0, 0, 0), (30, 0.9, 50, 0.0, 45, 0.0, 0, 0),
)


def _is_topic(name: str) -> bool:
    """Whether an id has words that name neither a part beside the main text nor a piece of a page."""
    return any(w and w.lower() not in _PART_WORDS and not _BESIDE_NAMES.search(w) for w in re.split(r"[\s_\d-]+", name))


def _side(names: list[tuple[str, str]], place: int) -> str:
    """What an element's names tell: "beside", "frame" if it may as well be a frame around the whole page, or nothing."""
    telling = [x for kind, x in names if _BESIDE_NAMES.search(x) and not _STATE_NAME.match(x) and not (kind == "id" and place == 1 and _is_topic(x))]
    return "" if not telling else "frame" if all(map(_FRAME_NAME.fullmatch, telling)) else "beside"


def blocks(html: str | None) -> list[tuple[str, int, int, int]]:
    """Text blocks of a page in order: text, words, linked words, and place (1 main part, 0 unknown, -1 beside it).

    A block ends at every tag that isn't inline. Character references are
    decoded and white space becomes single spaces. The innermost element that
    tells by its tag or names decides the place. Three are judged by their
    words once the page is read: forms and frames are beside the main part
    unless they hold most of the page, and an article in a container that only
    its names put beside is main text unless there is more of that elsewhere.
    """
    html = html or ""
    found, parts, linked = [], [], 0
    stack, place, in_link, silent, at = [], 0, 0, "", 0
    # Elements judged at the end: the one around it, first block, block after the last, and kind.
    judged, within, inside = [], -1, []
    firm = False  # in an element that its tag puts beside the main part

    @cache
    def last_end(name: str) -> int:
        return max((m.start() for m in re.finditer(rf"</{name}\b" + (r"|<body\b" if name == "head" else ""), html, re.I)), default=-1)

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append((text, text.count(" ") + 1, linked, place))
            inside.append(within)
        parts.clear()
        linked = 0

    for tag in _MARKUP.finditer(html):
        name = (tag[3] or "").lower()
        if silent:
            if tag[2] and name == silent or silent == "head" and name == "body":
                silent, at = "", tag.end()
            if name != "body":
                continue
        if at < tag.start():
            text = unescape(html[at : tag.start()])
            parts.append(text)
            linked += len(text.split()) if in_link else 0
        at = tag.end()
        if not name:
            continue
        if name in _INLINE:
            if name == "a":
                in_link = not tag[2]
            elif name in ("br", "img"):
                parts.append(" ")
            continue
        if name in _SILENT and not tag[2]:
            # An element that is never closed hides nothing.
            if not tag[4].endswith("/") and tag.end() <= last_end(name):
                silent = name
            continue
        close()
        if name not in _CONTAINERS:
            continue
        if not tag[2]:
            stack.append((name, place, within, firm))
            names = [(kind.lower(), x) for kind, *values in _NAMES.findall(tag[4]) for x in "".join(values).split()] if "=" in tag[4] else []
            side = _side(names, place) if names else ""
            if name in _BESIDE or name == "header" and place < 1:
                place, firm = -1, True
            elif name == "main" or _MAIN_PART.search(tag[4]):
                place, within = (place, within) if firm else (1, -1)
            elif side == "beside" or place < 1 and any(_HEAD_NAMES.search(x) and not _STATE_NAME.match(x) for _, x in names):
                place = -1
            elif name == "article":
                if not firm and all(x[0] != "article" for x in stack[:-1]):
                    if place == -1 or within > -1 and judged[within][3] == "frame":
                        judged.append([-1, len(found), None, name])
                        within = len(judged) - 1
                    else:
                        within = -1
                    place = 1
            elif name == "form" or side:
                judged.append([within, len(found), None, side or name])
                within = len(judged) - 1
            elif place == 0 and any(_MAIN_NAMES.search(x) for _, x in names):
                place = 1
        elif any(name == x[0] for x in stack):
            while True:
                open_name, place, outer, firm = stack.pop()
                if within != outer and within > -1:
                    judged[within][2] = len(found)
                within = outer
                if open_name == name:
                    break
    if not silent and at < len(html):
        parts.append(unescape(html[at:]))
    close()
    if not judged:
        return found
    total, main = sum(b[1] for b in found), sum(b[1] for b, k in zip(found, inside) if b[3] == 1 and k == -1)
    kept = []
    for around, start, end, kind in judged:
        words = sum(b[1] for b in found[start:end])
        kept.append((around == -1 or kept[around]) and (words >= main if kind == "article" else 2 * words > total))
    return [b if k == -1 or kept[k] else (*b[:3], -1) for b, k in zip(found, inside)]


def fit_tree(spark: SparkSession, labelled=LABELLED_BLOCKS, depth: int = 5) -> tuple:
    """A decision tree over labelled blocks, as nested (feature, threshold, left, right); a leaf is True for main text."""
    table = spark.createDataFrame([(Vectors.dense(row[:-1]), float(row[-1])) for row in labelled], ["features", "label"]).coalesce(1)
    model = DecisionTreeClassifier(maxDepth=depth, maxBins=64, seed=1).fit(table)

    def plain(node):
        if node.subtreeDepth() == 0:
            return node.prediction() == 1.0
        split = node.split()
        return split.featureIndex(), split.threshold(), plain(node.leftChild()), plain(node.rightChild())

    return plain(model._java_obj.rootNode())


def is_main(tree, row: tuple) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, left, right = tree
        tree = left if row[feature] <= threshold else right
    return tree


def main_text(html: str | None, tree) -> str:
    """The blocks that the tree takes for main text, joined by line ends."""
    found = blocks(html)
    sizes = [(0, 0.0), *[(words, linked / words) for _, words, linked, _ in found], (0, 0.0)]
    return "\n".join(b[0] for i, b in enumerate(found) if is_main(tree, (*sizes[i + 1], *sizes[i], *sizes[i + 2], b[3])))


def extract(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """The main ``text`` of every page and its length ``n_chars``; null, empty and all-boilerplate pages have an empty one.

    The tree is trained on ``LABELLED_BLOCKS`` first. Rows with a null or repeated id are kept; other columns are ignored.
    """
    tree = fit_tree(pages.sparkSession)

    def start():
        def run(html: str | None) -> tuple[str, int]:
            text = main_text(html, tree)
            return text, len(text)

        return run

    return map_texts(pages, id_column, html_column, start, "text string, n_chars long")
