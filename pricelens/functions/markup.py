"""A minimal HTML element tree for the listing extractors.

Built on the standard library's tolerant ``html.parser``. It supports only
what the extractors need: tags, class tokens, attributes, descendants, an
element's own text, and whether an element was closed before the document
ended. Used inside ``mapInPandas`` tasks, one page at a time.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}


class Node:
    __slots__ = ("tag", "attrs", "children", "texts", "closed")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node] = []
        self.texts: list[str] = []
        self.closed = tag in VOID

    @property
    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def has(self, *classes: str) -> bool:
        return set(classes) <= self.classes

    def own_text(self) -> str:
        return "".join(self.texts).strip()

    def all_text(self) -> str:
        parts = list(self.texts)
        for c in self.children:
            parts.append(c.all_text())
        return "".join(parts).strip()

    def iter(self):
        """Descendants in document order (pre-order)."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.children))

    def find_all(self, pred) -> list["Node"]:
        return [n for n in self.iter() if pred(n)]

    def find(self, pred) -> "Node | None":
        for n in self.iter():
            if pred(n):
                return n
        return None


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        node.closed = True
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                # Only the element whose end tag this is counts as closed;
                # elements left open inside it end implicitly.
                self.stack[i].closed = True
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].texts.append(data)


def parse(html: str) -> Node:
    builder = _Builder()
    try:
        builder.feed(html)
        builder.close()
    except Exception:
        pass
    return builder.root


def tag_is(name: str, *classes: str):
    return lambda n: n.tag == name and n.has(*classes)


def has_class(*classes: str):
    return lambda n: n.has(*classes)
