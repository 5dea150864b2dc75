"""Extracts the main text of web pages.

Every paragraph passes points to the elements around it: more for its length and commas,
fewer the more of it is links. The element with the most points holds the article.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

_SKIPPED = "script|style|noscript|template|svg|math|iframe|object|canvas|select|textarea|title"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|$)|<({_SKIPPED})\b[^>]*(?:/>|>.*?(?:</\1\s*>|$))|<[!?][^>]*>|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.I | re.S)
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base col embed hr input link meta param source track".split())
_BOILERPLATE = frozenset("nav header footer aside form menu dialog button fieldset".split())
_ASIDE = frozenset("nav footer aside menu dialog button".split())
_DISCUSSION = re.compile(r"comment|disqus|repl(?:y|ies)", re.I)
#: Names such as has-sidebar say what is in an element, not what it is.
_HOLDS = re.compile(r"(?<!\S)(?:has|with|without|no)[_-]\S*", re.I)
_NAMED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|login|masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|repl(?:y|ies)|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
_ROLES = re.compile(r"\b(?:navigation|banner|contentinfo|complementary|search|dialog|alert)\b", re.I)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


class _Element:
    __slots__ = ("tag", "parent", "boilerplate", "discussion", "dropped", "points", "free", "main", "article")

    def __init__(self, tag, parent, attributes=""):
        self.tag, self.parent, self.dropped, self.discussion = tag, parent, False, False
        self.points = self.free = 0.0  # of all its text, and of that outside boilerplate in it
        self.boilerplate = tag in _BOILERPLATE and not (tag == "header" and parent.within("article"))
        named = False
        for name, value in _NAMES.findall(attributes) if attributes and tag not in ("body", "html") else ():
            value = value.strip("\"'")
            named |= bool(_ROLES.search(value) if name.lower() == "role" else _NAMED.search(_HOLDS.sub("", value)))
            self.discussion |= bool(_DISCUSSION.search(value))
        self.main, self.article = tag == "main", tag == "article" and not named  # whether it is or holds one
        self.boilerplate |= named and tag not in ("article", "main")

    def within(self, tag):
        at = self
        while at is not None and at.tag != tag:
            at = at.parent
        return at is not None


def _points(text: str, links: float) -> float:
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links)


def _drop_boilerplate(elements: list[_Element], blocks: list[tuple[_Element, str, float]]) -> None:
    """Mark what lies in boilerplate as dropped. An element that only looks like it stays:
    one around the main element, or around the article or nearly all text of the page."""
    for element, text, links in blocks:
        points = _points(text, links)
        element.points += points
        element.free += points
    root, loose_article = elements[0], False
    for e in reversed(elements[1:]):
        e.parent.points += e.points
        e.parent.free += 0 if e.boilerplate else e.free
        e.parent.main |= e.main
        e.parent.article |= e.article
    outside = {root}
    for e in elements[1:]:
        if e.parent in outside and not e.boilerplate:
            outside.add(e)
            loose_article |= e.tag == "article" and e.article
    rest = root.free
    for e in elements[1:]:
        e.dropped = e.parent.dropped
        if e.boilerplate and not e.dropped:
            around_article = e.article and not loose_article and e.points >= rest
            around_text = e.points > root.points / 2 and rest <= (0 if e.discussion else e.points / 4)
            e.dropped = not (e.main or e.tag not in _ASIDE and (around_article or around_text))
            rest += 0 if e.dropped else e.free


def _blocks(html: str) -> list[tuple[_Element, str, float]]:
    """The blocks of text in page order: their element, text and share of links."""
    at, text, blocks, linked, in_link, end = _Element("", None), [], [], 0, False, 0
    elements = [at]

    def close_block():
        nonlocal linked
        if text:
            if joined := " ".join("".join(text).split()):
                blocks.append((at, joined, min(1.0, linked / len(joined))))
            text.clear()
        linked = 0

    for m in _MARKUP.finditer(html):
        if m.start() > end:
            text.append(unescape(html[end:m.start()]))
            linked += len(text[-1]) * in_link
        end = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in _INLINE:
            if tag == "a":
                in_link = not m[2]
            elif tag == "br":
                text.append(" ")
            continue
        close_block()
        in_link = False
        if tag in _VOID:
            continue
        if at.tag == "p" and (not m[2] or tag != "p"):
            at = at.parent  # a block ends an open paragraph
        if not m[2]:
            if tag in ("li", "tr", "td", "th", "dt", "dd", "option") and at.tag == tag:
                at = at.parent
            at = _Element(tag, at, m[4])
            elements.append(at)
        elif at.within(tag):
            while at.tag != tag:
                at = at.parent
            at = at.parent
    if len(html) > end:
        text.append(unescape(html[end:]))
    close_block()
    _drop_boilerplate(elements, blocks)
    return [b for b in blocks if not b[0].dropped]


def main_text(html: str) -> str:
    """The article of a page: its blocks, parted by an empty line. Empty if there is none."""
    blocks = _blocks(html)
    if not blocks:
        return ""
    passed: dict[_Element, float] = {}
    for element, text, links in blocks:
        points = _points(text, links)
        to, part = element.parent if element.tag in ("p", "li", "td", "pre", "blockquote", "h1", "h2", "h3", "h4", "h5", "h6") else element, 1.0
        while to is not None and part > 0.1:
            passed[to] = passed.get(to, 0.0) + points * part
            to, part = to.parent, part / 2
    for element in passed:
        passed[element] *= 3 if element.tag in ("article", "main") else 1
    best = max(passed, key=passed.get)
    while best.parent is not None and best.parent.within("article"):
        best = best.parent  # parts of an article belong together
    enough = 0.2 * passed.get(best, 0.0)
    length, linked = Counter(), Counter()  # of the text of each element beside the best
    for element, text, links in blocks:
        while element is not None and element.parent is not best.parent:
            element = element.parent
        length[element] += len(text)
        linked[element] += len(text) * links

    def kept(element, text, links):
        at = element
        while at is not None:
            if at is best:
                return True
            if at.parent is best.parent and best.parent is not None:
                # Next to the best: other large parts of it and, where no element says what
                # the article is, all that isn't mostly links.
                return passed.get(at, 0.0) >= max(enough, 10) or linked[at] < 0.5 * length[at] and best.tag not in ("article", "main")
            at = at.parent
        return False

    return "\n\n".join(text for element, text, links in blocks if kept(element, text, links))


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text (the main text) and n_chars (its code points) of every row of
    ``pages`` (page_id, url, html; others are ignored). A null html is an empty page."""
    def run(batches):
        for batch in batches:
            texts = [main_text(h.as_py() or "") for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])
    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
