"""A small HTML tree and CSS-selector matcher used inside Arrow tasks.

Pages are parsed with the standard library's ``html.parser`` into a light tree
that follows the lenient rules of common scraping parsers: void tags never hold
children, an end tag closes the nearest open element of its name (and any left
open inside it), an end tag without an open element is ignored, and unclosed
elements run to the end of the page. Entities are decoded in text and
attribute values. Element text joins the text of all descendants, without the
content of ``script``, ``style`` and ``template`` elements and without
comments.

Selectors support tag names, ``*``, ``.class``, ``#id``, ``[attr]``,
``[attr="value"]`` (a ``class`` value compares with the whole class list joined
by single spaces), ``:nth-child(n)`` and the descendant and ``>`` combinators.
Selecting inside an element returns only its descendants, while the
ancestor parts of the selector may match the element itself or anything above
it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that never have content.
VOID_TAGS = frozenset([
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link",
    "menuitem", "meta", "param", "source", "track", "wbr", "basefont", "bgsound",
    "command", "frame", "image", "isindex", "nextid", "spacer"])
# Elements whose text is not part of the visible text.
HIDDEN_TEXT_TAGS = frozenset(["script", "style", "template", "rt", "rp"])

TEXT, HIDDEN, COMMENT = 0, 1, 2


class Element:
    __slots__ = ("tag", "attrs", "classes", "class_text", "parent", "children", "position",
                 "order", "end", "element_count")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None", order: int):
        self.tag = tag
        self.attrs = attrs
        cls = attrs.get("class")
        self.classes = tuple(cls.split()) if cls else ()
        self.class_text = " ".join(self.classes)
        self.parent = parent
        self.children: list = []
        self.position = 0
        self.element_count = 0
        self.order = order
        self.end = order + 1


class Text:
    __slots__ = ("data", "kind")

    def __init__(self, data: str, kind: int):
        self.data = data
        self.kind = kind


class Document:
    """A parsed page: ``root`` holds the top-level nodes, ``elements`` all elements in order.

    ``index`` has the elements of every tag (``p``), class (``.name``), id (``#name``)
    and whole class list (``=a b``), in order.
    """

    def __init__(self, root: Element, elements: list[Element], index: dict[str, list[Element]]):
        self.root = root
        self.elements = elements
        self.index = index


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None, -1)
        self.stack = [self.root]
        self.elements: list[Element] = []
        self.index: defaultdict[str, list[Element]] = defaultdict(list)
        self.hidden = 0

    def _add(self, node) -> None:
        parent = self.stack[-1]
        if isinstance(node, Text) and parent.children and isinstance(parent.children[-1], Text) \
                and parent.children[-1].kind == node.kind:
            parent.children[-1].data += node.data
            return
        parent.children.append(node)

    def _open(self, tag: str, attrs) -> Element:
        parent = self.stack[-1]
        values = {}
        for name, value in attrs:
            values[name] = "" if value is None else value
        el = Element(tag, values, parent, len(self.elements))
        parent.element_count += 1
        el.position = parent.element_count
        self.elements.append(el)
        self.index[tag].append(el)
        for cls in set(el.classes):
            self.index[f".{cls}"].append(el)
        if "class" in values:
            self.index[f"={el.class_text}"].append(el)
        if "id" in values:
            self.index[f"#{values['id']}"].append(el)
        parent.children.append(el)
        return el

    def handle_starttag(self, tag, attrs):
        el = self._open(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append(el)
            if tag in HIDDEN_TEXT_TAGS:
                self.hidden += 1

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                while len(self.stack) > i:
                    self._close(self.stack.pop())
                return

    def _close(self, el: Element) -> None:
        el.end = len(self.elements)
        if el.tag in HIDDEN_TEXT_TAGS:
            self.hidden -= 1

    def handle_data(self, data):
        self._add(Text(data, HIDDEN if self.hidden else TEXT))

    def handle_comment(self, data):
        self._add(Text(data, COMMENT))

    def finish(self) -> Document:
        self.close()
        while len(self.stack) > 1:
            self._close(self.stack.pop())
        return Document(self.root, self.elements, dict(self.index))


def parse(html: str) -> Document:
    builder = _TreeBuilder()
    builder.feed(html)
    return builder.finish()


def text_of(node) -> str:
    """Visible text of a node: all descendant text, scripts, styles and comments left out."""
    if isinstance(node, Text):
        return node.data if node.kind == TEXT else ""
    out: list[str] = []
    stack = [iter(node.children)]
    while stack:
        for child in stack[-1]:
            if isinstance(child, Text):
                if child.kind == TEXT:
                    out.append(child.data)
            else:
                stack.append(iter(child.children))
                break
        else:
            stack.pop()
    return "".join(out)


# --- selectors --------------------------------------------------------------

@dataclass(frozen=True)
class Compound:
    tag: str | None
    ids: tuple
    classes: tuple
    attrs: tuple          # (name, value or None)
    nth: int | None


@dataclass(frozen=True)
class Selector:
    compounds: tuple      # left to right
    combinators: tuple    # between compounds: " " or ">"


_TOKEN = re.compile(r"""
    (?P<ws>\s*>\s*|\s+)
  | (?P<tag>\*|[A-Za-z][-\w]*)
  | \.(?P<cls>-?[_A-Za-z][-\w]*)
  | \#(?P<id>[-\w]+)
  | \[\s*(?P<an>[-\w:]+)\s*(?:=\s*(?:"(?P<dq>[^"]*)"|'(?P<sq>[^']*)'|(?P<uq>[-\w]+))\s*)?\]
  | :nth-child\(\s*(?P<nth>\d+)\s*\)
""", re.X)


def compile_selector(css: str) -> Selector:
    """Compile a selector of the supported subset; raises ValueError otherwise."""
    compounds, combinators = [], []
    parts: dict = {}
    pos, text = 0, css.strip()

    def flush():
        if not parts:
            raise ValueError(f"empty compound in selector {css!r}")
        compounds.append(Compound(parts.get("tag"), tuple(parts.get("ids", ())),
                                  tuple(parts.get("classes", ())),
                                  tuple(parts.get("attrs", ())), parts.get("nth")))
        parts.clear()

    while pos < len(text):
        m = _TOKEN.match(text, pos)
        if not m:
            raise ValueError(f"unsupported selector {css!r} at {pos}")
        pos = m.end()
        if m.group("ws") is not None:
            flush()
            combinators.append(">" if ">" in m.group("ws") else " ")
        elif m.group("tag") is not None:
            if parts:
                raise ValueError(f"tag must start a compound in {css!r}")
            parts["tag"] = None if m.group("tag") == "*" else m.group("tag").lower()
            parts.setdefault("typed", True)
        elif m.group("cls") is not None:
            parts.setdefault("classes", []).append(m.group("cls"))
        elif m.group("id") is not None:
            parts.setdefault("ids", []).append(m.group("id"))
        elif m.group("an") is not None:
            value = next((v for v in (m.group("dq"), m.group("sq"), m.group("uq"))
                          if v is not None), None)
            parts.setdefault("attrs", []).append((m.group("an").lower(), value))
        else:
            parts["nth"] = int(m.group("nth"))
    flush()
    return Selector(tuple(compounds), tuple(combinators))


def _order(el: Element) -> int:
    return el.order


def _index_keys(c: Compound) -> list[str]:
    """The index entries that hold every element a compound can match."""
    whole = [f"={value}" for name, value in c.attrs if name == "class" and value is not None]
    return [*[f"#{i}" for i in c.ids], *whole, *[f".{cls}" for cls in c.classes], *([c.tag] if c.tag else [])]


def _matches_compound(el: Element, c: Compound) -> bool:
    if c.tag is not None and el.tag != c.tag:
        return False
    for cls in c.classes:
        if cls not in el.classes:
            return False
    for i in c.ids:
        if el.attrs.get("id") != i:
            return False
    for name, value in c.attrs:
        if name == "class":
            if "class" not in el.attrs or (value is not None and el.class_text != value):
                return False
        else:
            have = el.attrs.get(name)
            if have is None or (value is not None and have != value):
                return False
    return c.nth is None or el.position == c.nth


def matches(el: Element, sel: Selector, i: int | None = None) -> bool:
    """Whether ``el`` matches ``sel`` (ancestors are looked up without limit)."""
    i = len(sel.compounds) - 1 if i is None else i
    if not _matches_compound(el, sel.compounds[i]):
        return False
    if i == 0:
        return True
    parent = el.parent
    if sel.combinators[i - 1] == ">":
        return parent is not None and parent.order >= 0 and matches(parent, sel, i - 1)
    while parent is not None and parent.order >= 0:
        if matches(parent, sel, i - 1):
            return True
        parent = parent.parent
    return False


def select(doc: Document, sel: Selector, scope: Element | None = None,
           first: bool = False) -> list[Element]:
    """Elements under ``scope`` (the whole page by default) matching ``sel``, in order.

    Only elements with the id, class or tag that the selector ends in are tried.
    """
    candidates = min((doc.index.get(key, []) for key in _index_keys(sel.compounds[-1])),
                     key=len, default=doc.elements)
    lo, hi = 0, len(candidates)
    if scope is not None and scope.order >= 0:
        lo, hi = (bisect_left(candidates, order, key=_order) for order in (scope.order + 1, scope.end))
    out = []
    for k in range(lo, hi):
        el = candidates[k]
        if matches(el, sel):
            out.append(el)
            if first:
                break
    return out
