"""Main text of web pages, found by message passing over their element trees."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkpi.llm.common import small_batches
from fleetkpi.llm.labelled_pages import labelled_pages

HIDDEN = "script|style|template|noscript|textarea|select|iframe|svg|title"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|$)|<(?P<hidden>{HIDDEN})(?=[\s/>]).*?(?:</(?P=hidden)\s*>|$)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*(?:\"|$)|'[^']*(?:'|$))*)(?:>|$)"
    r"|<[!?/][^>]*(?:>|$)", re.I | re.S)
NAMES = re.compile(r"""\b(class|id|role|data-main)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
             "sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where another of their kind, or a block, begins.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
SECTIONS = {"article", "main", "section"}
SCOPES = {"ul", "ol", "dl", "table", "body", "article", "section", "div"}


# Letters by which names are told apart: "comments" and "commentlist" are the same.
STEM = 6


class Page:
    """Element tree of a page with its pieces of text as leaves, in page order; parents come before children.

    ``blocks`` lists the pieces of each text block with their leaves. An inline
    element with a class, id or role has a node and pieces of its own, so an
    advert inside a paragraph can be told from the rest of it. White space
    between pieces belongs to no leaf. ``tied`` holds the nodes that share
    their parent's fate: leaves, and elements that are alone in their parent.
    """

    def __init__(self, source: str):
        self.parents, self.kinds, self.marked = [-1], [()], [False]
        self.blocks, self.tied = [], set()
        open_tags, open_nodes, text, block, linked = ["page"], [0], [], [], [0, 0, 0]

        def add_node(kinds: tuple[str, ...], mark: bool | None = None) -> int:
            self.parents.append(open_nodes[-1])
            self.kinds.append(kinds)
            self.marked.append(self.marked[open_nodes[-1]] if mark is None else mark)
            return len(self.parents) - 1

        def end_piece() -> None:
            piece = "".join(text)
            if piece:
                block.append((None if piece.isspace() else add_node(()), piece))
            text.clear()

        def end_block() -> None:
            end_piece()
            own = [leaf for leaf, _ in block if leaf]
            if own:
                words = "".join(piece for _, piece in block).split()
                share = math.ceil(2 * min(1, linked[1] / max(1, linked[0])))
                look = ("row of links" if share == 2 and linked[2] > 1 else f"linked {share}", *["long"] * (len(words) > 7))
                for leaf in own:
                    self.kinds[leaf] = look
                self.tied.update(own)
                self.blocks.append(block.copy())
            block.clear()
            linked[:] = [0, 0, 0]

        def add(piece: str) -> None:
            if piece:
                piece = html.unescape(piece)
                text.append(piece)
                size = len(piece.strip())
                linked[0] += size
                linked[1] += size * in_link

        def close(depth: int) -> None:
            del open_tags[depth:], open_nodes[depth:]

        at = in_link = 0
        for found in MARKUP.finditer(source):
            add(source[at:found.start()])
            at = found.end()
            tag = (found["tag"] or "").lower()
            if not tag or tag == "wbr":
                continue
            if tag == "br":
                text.append(" ")
                continue
            # Inline elements still open here; they end with the block that holds them.
            outer = len(open_tags)
            while open_tags[outer - 1] in INLINE:
                outer -= 1
            if tag in INLINE:
                if tag == "a":
                    in_link = int(not found["close"])
                    linked[2] += in_link
                if not found["close"]:
                    names, mark = self.names(found["rest"])
                    if names or mark is not None:
                        end_piece()
                        open_nodes.append(add_node(names, mark))
                    else:
                        open_nodes.append(open_nodes[-1])
                    open_tags.append(tag)
                elif tag in open_tags[outer:]:
                    depth = len(open_tags) - 1 - open_tags[::-1].index(tag)
                    if open_nodes[depth - 1] != open_nodes[-1]:
                        end_piece()
                    close(depth)
                continue
            end_block()
            in_link = 0
            if found["close"]:
                if tag in open_tags:
                    close(max(1, len(open_tags) - 1 - open_tags[::-1].index(tag)))
                continue
            if tag in EMPTY:
                continue
            if open_tags[outer - 1] == "p":
                close(outer - 1)
            for depth in range(len(open_tags) - 1, 0, -1):
                if open_tags[depth] in CLOSED_BY.get(tag, ()):
                    close(depth)
                    break
                if open_tags[depth] in SCOPES:
                    break
            names, mark = self.names(found["rest"])
            # The header of an article belongs to it; that of a page is furniture.
            plain = tag == "div" or tag == "header" and not SECTIONS.isdisjoint(open_tags)
            open_nodes.append(add_node(names if plain else (f"<{tag}>", *names), mark))
            open_tags.append(tag)
        add(source[at:])
        end_block()
        children = Counter(self.parents)
        self.tied.update(node for node, parent in enumerate(self.parents) if children[parent] == 1)

    @staticmethod
    @lru_cache(10_000)
    def names(attributes: str) -> tuple[tuple[str, ...], bool | None]:
        """Beginnings of the words in an element's class, id and role, and its mark as main text, if it has one."""
        found = NAMES.findall(attributes)
        words = {word for name, value in found if name.lower() != "data-main"
                 for word in re.findall(r"[a-z]+", value.lower())}
        mark = next((value.strip("\"'") != "no" for name, value in found if name.lower() == "data-main"), None)
        return tuple(sorted({word[:STEM].rstrip("s") for word in words})), mark


class ContentModel:
    """Tree-structured model: each node is main text or not, given its own features and its parent's state.

    An element counts as main text if any text in it does. How states follow
    each other down the tree is counted in the labelled pages. The weight of each feature is then raised or lowered until the
    marginals of those pages agree with their labels; ``decay`` keeps features
    seen once from weighing as much as common ones.
    """

    def __init__(self, pages: Sequence[str], prior: float = 0.5, passes: int = 150, rate: float = 1.0,
                 decay: float = 0.02):
        trees, links = [Page(page) for page in pages], Counter()
        for page in trees:
            for node in range(len(page.parents) - 1, 0, -1):
                page.marked[page.parents[node]] |= page.marked[node]
            for node, (parent, state) in enumerate(zip(page.parents, page.marked)):
                if node:
                    links[node in page.tied, page.marked[parent], state] += 1
        # Tied nodes follow their parents more closely than others do.
        self.links = [[[(links[leaf, a, b] + prior) / (links[leaf, a, 0] + links[leaf, a, 1] + 2 * prior) for b in (0, 1)]
                       for a in (0, 1)] for leaf in (0, 1)]
        weights, size = Counter(), Counter()
        self.odds: dict[str, float] = {}
        for _ in range(passes):
            slope = Counter({kind: -decay * weight for kind, weight in weights.items()})
            for page in trees:
                for kinds, state, odds in zip(page.kinds, page.marked, self.marginals(page)):
                    for kind in kinds:
                        slope[kind] += state - odds / (1 + odds)
            for kind, step in slope.items():
                size[kind] += step * step
                weights[kind] += rate * step / math.sqrt(size[kind] + 1e-9)
            self.odds = {kind: math.exp(weight) for kind, weight in weights.items()}

    def marginals(self, page: Page) -> list[float]:
        """Odds that each node is main text, by one sum-product pass up the tree and one down."""
        bounded = lambda value: min(1e60, max(1e-60, value))
        links = [self.links[node in page.tied] for node in range(len(page.parents))]
        belief = [bounded(math.prod([self.odds.get(kind, 1.0) for kind in kinds])) for kinds in page.kinds]
        upward = [1.0] * len(belief)
        for node in range(len(belief) - 1, 0, -1):
            odds, link = belief[node], links[node]
            upward[node] = (link[1][0] + link[1][1] * odds) / (link[0][0] + link[0][1] * odds)
            belief[page.parents[node]] = bounded(belief[page.parents[node]] * upward[node])
        for node in range(1, len(belief)):
            rest, link = belief[page.parents[node]] / upward[node], links[node]
            belief[node] = bounded(belief[node] * (link[0][1] + link[1][1] * rest) / (link[0][0] + link[1][0] * rest))
        return belief

    def text(self, source: str) -> str:
        """Blocks of main text in page order, one a line."""
        page = Page(source)
        odds = self.marginals(page)
        kept = (" ".join("".join(piece for leaf, piece in block if leaf is None or odds[leaf] > 1).split())
                for block in page.blocks)
        return "\n".join(filter(None, kept))


@lru_cache(1)
def trained_model() -> ContentModel:
    """The model of the labelled pages; training takes a few seconds."""
    return ContentModel(labelled_pages())


def main_text(pages: DataFrame, model: ContentModel | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page: its main text and that text's length in characters.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line breaks. Pages are read whole, broken
    markup included. A null or empty page, or one without main text, gives an
    empty text. Repeated rows give repeated results, other columns are not
    read, and an empty table gives an empty result.
    """
    model = model or trained_model()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html"):
            texts = [model.text(source or "") for source in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))
