"""Main text of web pages by tag-path ratios.

Text blocks of a page that share a root-to-leaf tag path, such as the
paragraphs of an article, belong together however short one of them is.  For
each path the text length and the punctuation per block are averaged, smoothed
along the page, fused into one value and compared with the page's best path:
running prose scores high, lists of links and labels score low.  Paths inside
navigation, forms, adverts and other page furniture never count as content.

Open elements and tag paths are nodes of a tree, so the work grows with the
length of a page, however deeply its elements are nested.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickwise.llm.frames import annotate

# Share of the best path's value from which a path is content.
CONTENT_SHARE = 0.2

# Text blocks of this many characters with punctuation are prose.
PROSE_CHARS = 80

# Text blocks of this many characters with punctuation are prose.
PROSE_CHARS = 80

RAW_TAGS = ("script", "style", "noscript", "template", "textarea", "iframe", "svg")
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE_TAGS = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd
    label mark q s samp small span strike strong sub sup time tt u var wbr""".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Elements that divide prose further: lists, tables, quotations.
PART_TAGS = frozenset("ul ol li dl dt dd table thead tbody tr td th blockquote pre figure".split())
ARTICLE_TAGS = frozenset(("article", "main"))
HEAD_TAGS = frozenset(("head", "title", "base", "link", "meta"))
FURNITURE_TAGS = frozenset("""head title nav header footer aside button select menu dialog
    object audio video canvas""".split())
# Elements that hold the whole page, whatever they are called.
PAGE_TAGS = frozenset(("html", "body", "main"))
ADVERT_NAMES = frozenset("""ad ads advert advertisement advertising adsense sponsor sponsored
    promo promotion""".split())
# Names in class, id or role attributes that mark page furniture.
FURNITURE_NAMES = ADVERT_NAMES | frozenset("""banner cookie cookies consent gdpr notice alert
    newsletter subscribe popup modal comment comments disqus reply replies sidebar widget menu nav
    navbar navigation breadcrumb breadcrumbs footer header masthead related recommended share
    sharing social login signup search toolbar pagination copyright""".split())
# Words that may stand beside them in a name, as in "comments-area".
BOX_WORDS = frozenset("area box container list section slot unit wrap wrapper".split())

# A quote that does not end before white space or the tag's end is a stray one.
_PIECES = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>" + "|".join(RAW_TAGS) + r")\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)"
    r"(?P<attributes>(?:\"[^\"]*\"(?=[\s/>])|'[^']*'(?=[\s/>])|[^>])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)|(?P<text>[^<]+|<)", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？¿¡]")


def _named(attributes: str, meant: frozenset[str]) -> bool:
    """Whether a whole name means one of these: "ad-banner" does, "has-sidebar" does not."""
    if "=" not in attributes:
        return False
    names = (set(_WORDS.findall(name)) - BOX_WORDS for found in _NAMES.findall(attributes)
             for name in "".join(found).lower().split())
    return any(words and words <= FURNITURE_NAMES and not words.isdisjoint(meant) for words in names)


class TagPaths:
    """Root-to-leaf tag paths as numbered nodes; 0 is the root."""

    def __init__(self):
        self.parent, self.tag, self.article = [0], [""], [0]
        self.nodes: dict[tuple[int, str], int] = {}

    def below(self, node: int, tag: str) -> int:
        """The path one element longer.  ``article`` is its innermost article's."""
        found = self.nodes.setdefault((node, tag), len(self.tag))
        if found == len(self.tag):
            self.parent.append(node)
            self.tag.append(tag)
            self.article.append(found if tag in ARTICLE_TAGS else self.article[node])
        return found

    def branches(self, top: int) -> list[int]:
        """Per path the node right below ``top`` that it runs through, ``top``
        for itself, or -1 if it runs elsewhere."""
        found = [-1] * len(self.tag)
        found[top] = top
        for node in range(max(1, top + 1), len(self.tag)):  # parents come first
            parent = self.parent[node]
            found[node] = node if parent == top else found[parent]
        return found


class Element(NamedTuple):
    """An open element: its path, whether it is furniture, and its form's number."""
    tag: str
    path: int
    furniture: bool
    form: int


class Block(NamedTuple):
    path: int
    text: str
    linked: bool  # mostly links
    form: int


class PageReader:
    """Splits a page into text blocks.

    Inline tags do not end a block; ``br`` counts as white space.  Unclosed
    tags, stray end tags and pages cut off anywhere are accepted."""

    def __init__(self, page: str):
        self.paths = TagPaths()
        self.blocks: list[Block] = []
        self.open = [Element("", 0, False, 0)]
        self.count: Counter[str] = Counter()  # open elements by tag
        self.forms, self.page_forms = 0, set()
        self.articles = 0
        self.pieces: list[tuple[str, int, bool]] = []  # (text, inline furniture, in a link)
        # Open inline elements from the first named one on: (tag, 1 or 2 for adverts, depth)
        self.inline: list[tuple[str, int, int]] = []
        self.links = 0
        for piece in _PIECES.finditer(page):
            if piece["text"]:
                kind = self.inline[-1][1] if self.inline else 0
                self.pieces.append((piece["text"], kind, self.links > 0))
            elif piece["tag"]:
                tag = piece["tag"].lower()
                if tag in INLINE_TAGS:
                    self.inline_tag(tag, bool(piece["close"]), piece["attributes"])
                elif piece["close"]:
                    self.end_block()
                    self.close(tag)
                else:
                    self.end_block()
                    self.start(tag, piece["attributes"])
        self.end_block()

    def end_block(self) -> None:
        """Adverts inside a sentence go; other named words stay unless they are all there is."""
        pieces, self.pieces = self.pieces, []
        if self.open[-1].furniture or not any(not kind and text.strip() for text, kind, _ in pieces):
            return
        text = " ".join(html.unescape("".join(t for t, kind, _ in pieces if kind < 2)).split())
        if text:
            linked = sum(len(t) for t, _, link in pieces if link)
            self.blocks.append(Block(self.open[-1].path, text, 2 * linked > len(text), self.open[-1].form))

    def inline_tag(self, tag: str, close: bool, attributes: str) -> None:
        if tag == "br":
            self.pieces.append((" ", 0, False))
        elif tag == "a":
            self.links = 0 if close else 1
        if tag in VOID_TAGS:
            return
        if not close:
            kind = (2 if _named(attributes, ADVERT_NAMES) else
                    1 if _named(attributes, FURNITURE_NAMES) else 0)
            if kind or self.inline:
                outer = self.inline[-1][1] if self.inline else 0
                self.inline.append((tag, max(kind, outer), len(self.open)))
        elif self.inline and self.inline[-1][0] == tag:
            self.inline.pop()

    def close(self, tag: str) -> None:
        """Close the innermost element of this tag and all inside it, if one is open."""
        if self.count[tag]:
            while self.pop() != tag:
                pass

    def pop(self) -> str:
        tag = self.open.pop().tag
        self.count[tag] -= 1
        while self.inline and self.inline[-1][2] > len(self.open):
            self.inline.pop()
        return tag

    def start(self, tag: str, attributes: str) -> None:
        if tag not in HEAD_TAGS:
            self.close("head")  # its end tag may be left out
        last = self.open[-1].tag
        if last == "p" or last == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
            self.pop()
        if tag in VOID_TAGS:
            return
        outer, form = self.open[-1], self.open[-1].form
        if tag == "form":
            self.forms += 1
            form = self.forms
        furniture = outer.furniture or bool(self.inline) or self.is_furniture(tag, attributes)
        if tag in ARTICLE_TAGS and not furniture:
            self.page_forms.add(form)
            self.articles += tag == "article"
        self.open.append(Element(tag, self.paths.below(outer.path, tag), furniture, form))
        self.count[tag] += 1

    def is_furniture(self, tag: str, attributes: str) -> bool:
        """The first article is content whatever its name; later ones may be comments."""
        if tag in PAGE_TAGS or tag == "article" and not self.articles:
            return False
        in_article = self.count["article"] or self.count["main"]
        return (tag in FURNITURE_TAGS and not (tag == "header" and in_article)
                or _named(attributes, FURNITURE_NAMES))

    def content_blocks(self) -> list[Block]:
        """The blocks outside forms.  A form that holds an article or most of
        the page's prose is the page itself, as some web frameworks make it."""
        prose: Counter[int] = Counter()
        for block in self.blocks:
            if len(block.text) >= PROSE_CHARS and _PUNCTUATION.search(block.text):
                prose[block.form] += len(block.text)
        kept = {0, *self.page_forms, *(f for f in prose if 2 * prose[f] > prose.total())}
        return [block for block in self.blocks if block.form in kept]


def path_values(blocks: list[Block]) -> dict[int, float]:
    """Per tag path the smoothed, fused text and punctuation ratio."""
    totals: dict[int, list[float]] = {}
    for block in blocks:
        total = totals.setdefault(block.path, [0, 0, 0])
        total[0] += 1
        total[1] += len(block.text)
        total[2] += len(_PUNCTUATION.findall(block.text))
    fused = [totals[b.path][1] / totals[b.path][0] * (0.5 + totals[b.path][2] / totals[b.path][0])
             for b in blocks]
    values = dict.fromkeys(totals, 0.0)
    for at, block in enumerate(blocks):
        before, after = fused[max(0, at - 1)], fused[min(len(fused) - 1, at + 1)]
        values[block.path] += (before + 2 * fused[at] + after) / 4 / totals[block.path][0]
    return values


def main_text(page: str | None) -> str:
    """The content blocks of a page in page order, one per line; "" if none.

    A page with an ``article`` or ``main`` element looks for content inside it.
    Everything in the container of the best path is content, headings and
    short paragraphs included, and so is every path that scores near it.  The
    body of a page is no such container: there, only headings beside the best
    path and the lists, tables and quotations after it belong to it."""
    if not page:
        return ""
    reader = PageReader(page)
    paths, blocks = reader.paths, reader.content_blocks()
    blocks = [block for block in blocks if paths.article[block.path]] or blocks
    if not blocks:
        return ""
    values = path_values(blocks)
    best = max(values, key=values.get)
    around = paths.article[best] or paths.parent[best]
    while paths.tag[around] in PART_TAGS:
        around = paths.parent[around]
    loose = paths.tag[around] in ("", "html", "body")
    branches = paths.branches(around)
    texts, begun = [], False
    for block in blocks:
        branch = branches[block.path]
        if values[block.path] >= CONTENT_SHARE * values[best] or branch == branches[best]:
            begun = True
        elif branch < 0 or loose and not (
                block.path == branch and paths.tag[branch] in HEADINGS
                or begun and paths.tag[branch] in PART_TAGS and not block.linked):
            continue
        texts.append(block.text)
    return "\n".join(texts)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page its main text and the text's number of characters.

    Null, empty and text-less pages give "" and 0; repeated rows are each
    returned."""
    def start():
        return lambda pages: {"text": [
            main_text(page.decode("utf-8", "replace") if page else None) for page in pages]}
    kind = StructType([StructField("text", StringType())])
    text = F.col("main.text")
    return annotate(pages, "html", ["page_id", "url"], "main", kind, start).select(
        "page_id", "url", text.alias("text"), F.length(text).cast("bigint").alias("n_chars"))
