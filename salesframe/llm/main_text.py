"""The main text of web pages, found by scoring the page's tree.

Paragraphs earn points for length and commas and pass them to the elements
around them, half as many with each level; links discount an element. What
stands around the best container is kept too, except clutter and link lists.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salesframe.sources.tables import read_table

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.S)
_NAMING = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?<![\w-])hidden(?![\w-])|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "annotation", "select", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
PARAGRAPHS = {"p", "pre", "blockquote", "li", "dt", "dd", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6", "figcaption"}
BLOCKS = PARAGRAPHS | {"html", "body", "div", "article", "main", "section", "ul", "ol", "dl", "table", "thead", "tbody",
                       "tfoot", "tr", "caption", "figure", "address", "details", "summary", "center", "fieldset", "hr",
                       "header", "hgroup", "nav", "footer", "aside", "form", "dialog", "menu", "button"}
CLUTTER_TAGS = {"header", "nav", "footer", "aside", "form", "dialog", "menu", "button"}
CLUTTER_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "form", "gdpr",
    "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notification", "pager",
    "pagination", "popup", "promo", "related", "replies", "respond", "search", "share", "sharing", "sidebar", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Words that ids of clutter hold beside its name, as in "comments-list". An id with any other word
# may come from a heading, as in "related-work", and says nothing.
PLACE_NAMES = {"area", "bar", "block", "bottom", "box", "container", "content", "inner", "left", "links", "list", "main", "outer",
               "primary", "right", "secondary", "section", "site", "top", "wrap", "wrapper"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_SENTENCE_END = re.compile(r"[.!?…。！？][\"'”’»)\]]*\Z")
#: An opening tag ends these open elements, up to the nearest element that holds them.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


class _Element:
    __slots__ = ("tag", "parent", "clutter", "parts", "points", "chars", "linked", "holds_article", "says")

    def __init__(self, tag: str, parent: _Element | None, clutter: bool = False):
        self.tag, self.parent, self.clutter = tag, parent, clutter
        self.parts: list = []  # texts and elements in page order
        self.points = self.chars = self.linked = 0
        self.holds_article = self.says = False  # ``says``: holds a sentence outside clutter


def _is_clutter(tag: str, attributes: str) -> bool:
    if tag in CLUTTER_TAGS:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    names = CLUTTER_NAMES if tag != "article" else {"comment", "comments", "reply", "related", "sponsored"}
    return _is_named(tag, attributes, names) or bool(_HIDDEN.search(attributes))


def _in_article(element: _Element | None) -> bool:
    while element and element.tag != "article":
        element = element.parent
    return element is not None


def _is_named(tag: str, attributes: str, names: set[str]) -> bool:
    """Whether a class or role has a word of ``names``, or an id such a word and otherwise only places."""
    for attribute, *values in _NAMING.findall(attributes):
        words = {part.lower() for part in _NAME_PARTS.findall(" ".join(values))}
        if words & names and (attribute.lower() != "id" or (tag not in HEADINGS and words <= names | PLACE_NAMES)):
            return True
    return False


def _parse(html: str) -> list[_Element]:
    """The page's elements, each before those inside it. Inline tags are no elements of their own."""
    elements = [_Element("html", None)]
    top, at, in_link, linked, text = elements[0], 0, False, 0, []

    def end_text():
        nonlocal linked
        words = " ".join(unescape("".join(text)).split())
        text.clear()
        if words:
            top.parts.append(words)
            top.chars += len(words)
            top.linked += min(linked, len(words))
        linked = 0

    def close(tags, barrier=frozenset()):
        """Ends the innermost open element of ``tags`` with all that is open inside it."""
        nonlocal top
        found = top
        while found.parent and found.tag not in tags:
            if found.tag in barrier:
                return
            found = found.parent
        if found.parent:
            end_text()
            top = found.parent

    for match in _MARKUP.finditer(html):
        if match.start() < at:
            continue  # inside a script or the like
        text.append(html[at:match.start()])
        linked += (match.start() - at) * in_link
        at = match.end()
        tag, ending = (match[2] or "").lower(), bool(match[1])
        if tag == "a":
            in_link = not ending
        if ending:
            close({tag})
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?![\w-])[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag:
            clutter = tag not in VOID and _is_clutter(tag, match[3]) and not (tag == "header" and _in_article(top))
            if tag == "br":
                text.append(" ")
            if tag not in BLOCKS and not clutter:
                continue
            if tag in BLOCKS:
                close({"p"}, BLOCKS - {"p"})
            if tag in ENDED_BY:
                close(*ENDED_BY[tag])
            end_text()
            if tag not in ("hr", "html"):
                top = _Element(tag, top, clutter)
                top.parent.parts.append(top)
                elements.append(top)
    text.append(html[at:])
    end_text()
    return elements


def _score(elements: list[_Element]) -> None:
    """Fills in each element's points, and the sizes of all text and linked text inside it."""
    for element in reversed(elements):
        parent = element.parent
        if element.tag in ("article", "main") or element.holds_article:
            # A wrapper named after what stands beside the article is no clutter.
            element.clutter = element.clutter and element.tag == "article"
            if parent and not element.clutter:
                parent.holds_article = True
        if element.clutter:
            element.points = element.chars = element.linked = 0
            element.says = False
            continue
        texts = [part for part in element.parts if isinstance(part, str)]
        element.says = element.says or any(_SENTENCE_END.search(text) for text in texts)
        earned = sum(1 + text.count(",") + min(len(text) / 100, 3) for text in texts if len(text) >= 25)
        if element.tag in PARAGRAPHS and parent:
            parent.points += earned + element.points
        else:
            element.points += earned
            if parent:
                parent.points += element.points / 2
        if parent:
            parent.chars += element.chars
            parent.linked += element.linked
            parent.says = parent.says or (element.says and not _is_link_list(element))


def _worth(element: _Element) -> float:
    return element.points * (1 - element.linked / max(1, element.chars))


def _is_link_list(element: _Element) -> bool:
    return element.tag not in PARAGRAPHS and element.linked > element.chars / 2


def _holds_sentences(part: str | _Element) -> bool:
    if isinstance(part, str):
        return len(part) >= 25 or bool(_SENTENCE_END.search(part))
    return not part.clutter and not _is_link_list(part) and (part.says or part.chars - part.linked >= 25)


def _blocks(element: _Element, link_lists: bool = True) -> list[str]:
    """The texts inside an element in page order, without clutter."""
    found, waiting = [], [element]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            found.append(part)
        elif not part.clutter and (link_lists or part is element or not _is_link_list(part)):
            waiting.extend(reversed(part.parts))
    return found


def main_text(html: str | None) -> str:
    """The article of a page, one block a line; empty where there is none.

    Menus, page headers and footers, sidebars, notices, adverts, forms, scripts
    and readers' comments are left out. Null and empty pages have no text.
    """
    elements = _parse(html or "")
    _score(elements)
    best = max(elements, key=_worth)
    holder = best
    while holder.parent and holder.tag not in ("article", "main"):
        holder = holder.parent
    if holder.parent:
        return "\n".join(_blocks(holder))
    if not best.chars:
        return ""
    if not best.parent:
        return "\n".join(_blocks(best))
    # An article may be spread over several elements: their common parent holds it.
    holder = inner = best.parent
    while inner.parent:
        if any(part is not inner and _holds_sentences(part) for part in inner.parent.parts):
            holder = inner.parent
        inner = inner.parent
    return "\n".join(_blocks(holder, link_lists=False))


def main_text_column(html: Column) -> Column:
    """:func:`main_text` of a column of pages."""
    @F.arrow_udf(StringType())
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extract(html)


def run_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = read_table(spark, folder, "pages")
    return (pages.select("page_id", "url", main_text_column(F.col("html")).alias("text"))
                 .withColumn("n_chars", F.length("text").cast("long")))
