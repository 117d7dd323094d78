"""Reading fields out of stored job-board HTML.

The pages are not well-formed XML (unclosed ``p``, pages cut off mid-download,
scripts holding markup in strings), so they are parsed with the standard library's
forgiving ``html.parser`` into a small element tree. Selectors are data: a class
token, or an anchor id followed by steps of (tag, 1-based sibling position).

Text is rendered the way a browser shows it, approximately: tags removed, entities
decoded, scripts and styles left out; div, p, li, br and article boundaries end a
line; white space inside a line collapses to one space; lines are trimmed and empty
ones dropped.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
        "param", "source", "track", "wbr"}
SKIP_TEXT = {"script", "style", "template", "noscript"}
LINE_BREAKING = {"div", "p", "li", "br", "article"}
# A new block closes an open paragraph, as HTML parsing does.
CLOSES_P = {"address", "article", "aside", "div", "dl", "fieldset", "footer", "form",
            "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav",
            "ol", "p", "pre", "section", "table", "ul"}
_SPACE = re.compile(r"\s+")


class Element:
    """Holds its children but not its parent, so a page's tree is freed with its last use."""

    __slots__ = ("tag", "attrs", "children", "closed")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.closed = False

    @property
    def classes(self):
        return (self.attrs.get("class") or "").split()

    def iter(self):
        """This element and its descendants, in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                stack.extend(reversed(node.children))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def _close_to(self, index):
        for el in self.stack[index:]:
            el.closed = True
        del self.stack[index:]

    def _open_index(self, tag, stop=()):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                return i
            if self.stack[i].tag in stop:
                return None
        return None

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            i = self._open_index("p", stop={"div", "li", "td", "article", "section"})
            if i is not None:
                self._close_to(i)
        if tag == "li":
            i = self._open_index("li", stop={"ul", "ol"})
            if i is not None:
                self._close_to(i)
        el = Element(tag, {k: (v or "") for k, v in attrs})
        self.stack[-1].children.append(el)
        if tag in VOID:
            el.closed = True
        else:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self._close_to(len(self.stack) - 1)

    def handle_endtag(self, tag):
        i = self._open_index(tag)
        if i is not None:
            self._close_to(i)

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Element:
    """Element tree of a page; elements still open at the end stay ``closed=False``."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def text_of(el: Element | None, skip: Element | None = None) -> str | None:
    """Rendered text of an element (``skip`` leaves one descendant out)."""
    if el is None:
        return None
    lines, current = [], []
    todo = [el]  # a stack, as pages may nest deeper than Python's calls; None ends a line
    while todo:
        node = todo.pop()
        if node is None:
            lines.append("".join(current))
            current.clear()
        elif isinstance(node, str):
            current.append(node)
        elif node is not skip and node.tag not in SKIP_TEXT:
            ends = [None] if node.tag in LINE_BREAKING else []
            todo += [*ends, *reversed(node.children), *ends]
    lines.append("".join(current))
    out = [_SPACE.sub(" ", ln).strip() for ln in lines]
    return "\n".join(ln for ln in out if ln)


def by_class(root: Element, token: str) -> Element | None:
    """First element in document order whose class tokens include ``token``."""
    for el in root.iter():
        if token in el.classes:
            return el
    return None


def by_class_attr(root: Element, tag: str, value: str) -> Element | None:
    """First ``tag`` element whose class attribute equals ``value`` exactly."""
    for el in root.iter():
        if el.tag == tag and el.attrs.get("class") == value:
            return el
    return None


def by_path(root: Element, anchor_id: str, steps, anchor_tag: str | None = None):
    """First element reached from the element with ``id=anchor_id`` by ``steps``.

    Each step is ``(tag, position)``: children with that tag, and when ``position``
    is given only the one at that 1-based place among its same-tag siblings.
    """
    anchor = next(
        (el for el in root.iter()
         if el.attrs.get("id") == anchor_id and (anchor_tag is None or el.tag == anchor_tag)),
        None,
    )
    if anchor is None:
        return None
    current = [anchor]
    for tag, position in steps:
        nxt = []
        for el in current:
            same = [c for c in el.children if isinstance(c, Element) and c.tag == tag]
            if position is None:
                nxt.extend(same)
            elif len(same) >= position:
                nxt.append(same[position - 1])
        current = nxt
        if not current:
            return None
    return current[0]


def path(spec: str):
    """Steps from a compact spec such as ``div/article/div[2]``."""
    steps = []
    for part in spec.split("/"):
        m = re.fullmatch(r"([a-z0-9]+)(?:\[(\d+)\])?", part)
        steps.append((m.group(1), int(m.group(2)) if m.group(2) else None))
    return steps
