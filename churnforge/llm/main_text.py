"""Main text of web pages by composite text density.

Prose has many characters for each tag, and few of them in links.  Every node
of a page gets such a density; the node whose children have the largest sum of
densities holds the article.  What stands beside it on the way up to the body
belongs to the article too if it is as dense as the least dense node on that way,
or is prose, a heading or a short text right beside it.  Where the densest node
lies in an <article> or <main>, all such elements of the page are the article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never hold the article's text.
_SKIPPED = frozenset("head title script style noscript template svg iframe object canvas audio video button select textarea".split())
# Those that frame an article, as long as it isn't inside them.
_FRAMES = frozenset("nav header footer aside form dialog menu".split())
# What may stand in a page's head; anything else ends it.
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
# Elements whose content is text up to their own end tag.
_RAW = frozenset("script style title textarea noscript iframe".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that start a new block of text.
_BLOCKS = frozenset(
    "address article blockquote body br caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Open elements that each tag ends.
_ENDS = {"a": {"a"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ENDS_P = _BLOCKS - {"br", "caption", "td", "th", "tr", "tbody", "thead", "tfoot", "html", "body"}
# Words that mark what isn't part of an article, where a class, id or role consists of them and of the neutral ones.
_ASIDE = frozenset(
    "ad ads advert adverts advertisement adsense sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb"
    " breadcrumbs sidebar footer masthead topbar toolbar share sharing social widget pagination pager".split()
)
# Those of parts that can be long prose.
_REMARKS = frozenset(
    "cookie cookies consent gdpr notice popup modal newsletter subscribe comment comments disqus respond related recommended".split()
)
_NEUTRAL = frozenset(
    "area bar block bottom box buttons container content form global left links list main page post posts primary right secondary section site"
    " slot thread top unit wrap wrapper".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that say that their text is prose.
_PROSE = _HEADINGS | frozenset("blockquote p pre".split())
_ARTICLE = frozenset(("article", "main"))

# As in browsers, a quote counts only after an equals sign, and what is never closed goes on to the end of the page.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))|[^>])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_LABELS = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


class _Node:
    __slots__ = ("aside", "chars", "children", "density", "link_chars", "link_tags", "name", "parent", "tags")

    def __init__(self, name: str, parent: _Node | None, aside: frozenset | None = None):
        self.name, self.parent, self.children, self.aside = name, parent, [], aside
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


def _aside(name: str, attributes: str) -> frozenset | None:
    """The words that mark an element as no part of an article, if any do."""
    for words in (_REMARKS, _ASIDE):
        for kind, *values in _LABELS.findall(attributes):
            if kind.lower() == "id" and (name in _HEADINGS or name == "section"):
                continue  # names the topic
            for label in "".join(values).lower().split():
                parts = set(re.split("[_-]+", label))
                if parts & words and parts <= _ASIDE | _REMARKS | _NEUTRAL:
                    return words
    return None


def _tree(page: str) -> _Node:
    """Elements and texts of a page, without elements that never hold an article."""
    root = here = _Node("body", None)
    opened: Counter[str] = Counter()  # open elements by name, so that none is looked for in vain
    skipped: list[str] = []  # open elements inside one that is left out, itself first
    at = 0
    while at < len(page):
        tag = _TAG.search(page, at)
        end = tag.start() if tag else len(page)
        if end > at and not skipped:
            here.children.append(page[at:end])
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = tag.group(1), (tag.group(2) or "").lower(), tag.group(3) or ""
        if not name:
            continue
        if closing:
            if name in skipped:
                del skipped[len(skipped) - 1 - skipped[::-1].index(name) :]
                continue
            if opened[name]:  # ends what was left open inside it too
                while here.name != name:
                    opened[here.name] -= 1
                    here = here.parent
                opened[name] -= 1
                here, skipped = here.parent, []
            continue
        if skipped == ["head"] and name not in _IN_HEAD:
            skipped = []
        if skipped and skipped[-1] in _ENDS.get(name, {"p"} if name in _ENDS_P else ()):
            skipped.pop()
        if name in _RAW and not attributes.endswith("/"):
            close = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
            at = close.end() if close else len(page)
            continue
        if name in _VOID or attributes.endswith("/"):
            if not skipped:
                here.children.append(_Node(name, here))
            continue
        if skipped:
            skipped.append(name)
            continue
        if name in ("html", "body"):
            continue
        if name in _SKIPPED:
            skipped = [name]
            continue
        ends = _ENDS.get(name, frozenset()) | ({"p"} if name in _ENDS_P else frozenset())
        node = here
        if any(opened[e] for e in ends):
            while node.parent and node.name not in ends and (node.name not in _BLOCKS or node.name == "p"):
                node = node.parent
        if node.parent and node.name in ends:
            while here is not node.parent:
                opened[here.name] -= 1
                here = here.parent
        framing = name in _FRAMES and not (name == "header" and _inside_article(here))
        node = _Node(name, here, _FRAMES if framing else _aside(name, attributes))
        here.children.append(node)
        opened[name] += 1
        here = node
    return root


def _inside_article(node: _Node | None) -> bool:
    while node and node.name not in _ARTICLE:
        node = node.parent
    return node is not None


def _in_order(root: _Node) -> list[_Node]:
    """All nodes, parents before their children."""
    nodes, stack = [], [root]
    while stack:
        node = stack.pop()
        nodes.append(node)
        stack += [c for c in reversed(node.children) if not isinstance(c, str)]
    return nodes


def _measure(nodes: list[_Node]) -> None:
    """Characters and tags below every node, then its density."""
    for node in reversed(nodes):
        node.chars = sum(len(c.strip()) if isinstance(c, str) else c.chars for c in node.children)
        inner = [c for c in node.children if not isinstance(c, str)]
        node.tags = sum(c.tags + 1 for c in inner)
        if node.name == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        else:
            node.link_chars, node.link_tags = sum(c.link_chars for c in inner), sum(c.link_tags for c in inner)
    body = nodes[0]
    of_links = body.link_chars / max(body.chars, 1)
    for node in nodes:
        if node.chars:
            plain = max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / plain * node.link_chars + of_links * node.chars + math.e)
            ratio = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
            node.density = max(0.0, node.chars / max(node.tags, 1) * math.log(max(ratio, 1.0)) / math.log(max(base, 1.0) + 1))


def _holders(nodes: list[_Node], names: frozenset) -> set[_Node]:
    """Nodes with an element of these names inside them."""
    found = set()
    for node in nodes:
        if node.name in names:
            node = node.parent
            while node and node not in found:
                found.add(node)
                node = node.parent
    return found


def _without_asides(root: _Node) -> list[_Node]:
    """Nodes of the page without the parts that are marked as no article.

    A mark speaks of the layout, not of the part, where the article is inside:
    a part around an <article> or <main> stays.  So do parts with paragraphs that make
    up most of the text, alone or together, unless they stand beside such an element.
    Comments and notices can be longer than the article, so they must hold nearly everything to stay.
    """
    nodes = _in_order(root)
    for kind, share in ((_REMARKS, 0.95), (_FRAMES, 0.6), (_ASIDE, 0.6)):
        if any(n.aside is kind for n in nodes):
            _measure(nodes)
            around, prose = _holders(nodes, _ARTICLE), _holders(nodes, _PROSE)
            plain = lambda n: n.chars - n.link_chars
            least = share * plain(root)
            marked = [n for n in nodes if n.aside is kind and n not in around]
            likely = [n for n in marked if n in prose and (not around or _inside_article(n))]
            large = {n for n in likely if plain(n) > least}
            rest, covered = set(likely) - large, set()
            for node in nodes:
                if node.parent in rest or node.parent in covered:
                    covered.add(node)
            kept = set(likely) if sum(plain(n) for n in rest - covered) > least else large
            gone = set(marked) - kept
            for node in nodes:
                node.children = [c for c in node.children if isinstance(c, str) or c not in gone]
            nodes = _in_order(root)
    _measure(nodes)
    return nodes


def _pieces(children: list[_Node | str]) -> Iterator[list[_Node | str]]:
    """Children in pieces: each block, and each run of text and inline elements between blocks."""
    run = []
    for child in children:
        if isinstance(child, str) or child.name not in _BLOCKS:
            run.append(child)
            continue
        if run:
            yield run
        yield [child]
        run = []
    if run:
        yield run


def _is_one_of(piece: list[_Node | str], names: frozenset) -> bool:
    return not isinstance(piece[0], str) and piece[0].name in names


def _beside(children: list[_Node | str], near: bool, least: float) -> list[list[_Node | str]]:
    """The pieces beside the densest node that belong to the article.

    Those are dense ones, paragraphs and headings, and right beside that node
    any other text.  Mere links never belong to it.
    """
    kept = []
    for piece in _pieces(children):
        inner = [c for c in piece if not isinstance(c, str)]
        chars = sum(len(c.strip()) if isinstance(c, str) else c.chars for c in piece)
        plain = chars - sum(c.link_chars for c in inner)
        dense = len(piece) == 1 and bool(inner) and inner[0].density >= least
        if chars and (dense or (2 * plain > chars and (near or _is_one_of(piece, _PROSE)))):
            kept.append(piece)
    return kept


def _article(nodes: list[_Node]) -> list[_Node]:
    """The nodes that make up the article, in page order."""
    sums = [sum(c.density for c in n.children if not isinstance(c, str)) for n in nodes]
    best = nodes[max(range(len(nodes)), key=sums.__getitem__)]
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    marked = [node for node in path if node.name in _ARTICLE]
    if marked:  # a page that says where its article is means all of it, but not mere links to others
        return [n for n in _outermost(nodes[0]) if n is marked[-1] or 2 * n.link_chars < n.chars]
    least = min(node.density for node in path)
    before, after = [], []
    for below, up in zip(path, path[1:]):
        at = next(k for k, c in enumerate(up.children) if c is below)
        before += reversed(_beside(up.children[:at], below is best, least))
        after += _beside(up.children[at + 1 :], below is best, least)
    while after and _is_one_of(after[-1], _HEADINGS):  # what it heads was left out
        after.pop()
    whole = _Node("body", None)
    for piece in [*reversed(before), [best], *after]:
        whole.children += piece
    return [whole]


def _outermost(root: _Node) -> list[_Node]:
    """The elements of a page that say they are its article, none inside another."""
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        if node.name in _ARTICLE:
            found.append(node)
        else:
            stack += [c for c in reversed(node.children) if not isinstance(c, str)]
    return found


def _blocks(node: _Node) -> list[str]:
    """Texts of the blocks below a node, white space made one."""
    pieces, stack = [], [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            pieces.append(html.unescape(item))
        elif item is None:
            pieces.append(None)
        else:
            edge = [None] if item.name in _BLOCKS else []
            stack += [*edge, *reversed(item.children), *edge]
    blocks, block = [], []
    for piece in [*pieces, None]:
        if piece is None:
            text = " ".join("".join(block).split())
            blocks += [text] if text else []
            block = []
        else:
            block.append(piece)
    return blocks


def main_text(page: str) -> str:
    """The article of one page: a line for each block."""
    nodes = _without_asides(_tree(page))
    if not nodes[0].chars:
        return ""
    return "\n".join(line for node in _article(nodes) for line in _blocks(node))


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` (main text) in place of the column of markup.

    A null or empty page, or one with nothing but menus and the like, has the
    empty text.  Every row is read by itself and whole; repeated rows give
    repeated results.  A column named text is replaced.
    """
    base = pages.withColumn("__html", F.coalesce(F.col(html_col), F.lit(""))).drop("text", html_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):  # a row at a time: pages can be long
                one = batch.slice(row, 1)
                text = main_text(one.column(one.num_columns - 1)[0].as_py())
                yield pa.RecordBatch.from_arrays([*one.columns[:-1], pa.array([text], pa.string())], [*one.schema.names[:-1], "text"])

    plain = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in base.schema[:-1])
    return base.mapInArrow(run, f"{plain}, text string")
