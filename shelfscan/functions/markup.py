"""Per-page element selection over raw HTML.

This is the one piece of per-row Python in the library. Spark hands it pages
in Arrow batches (see ``shelfscan.operators.extract``); it walks each page once
with the standard library's lenient ``html.parser`` and answers every
configured selector in that single pass.

Selection rules:

* Tag names and attribute names compare case-insensitively.
* A one-word class matches any of the element's class tokens; a class with
  spaces must equal the element's whole class token list, in order.
* A selector may be limited to descendants of the page's first element that
  matches a container (tag, class). Without such a container it matches nothing.
* Markup is read leniently: void tags never contain others, an end tag closes
  any unclosed elements inside it, and a stray end tag is ignored.

Element text is every descendant text node concatenated, with entities decoded,
leaving out comments, scripts and styles. A text node made only of ASCII
whitespace becomes one newline if it holds one, else one space (except inside
``pre`` and ``textarea``).
"""

from __future__ import annotations

from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that never have children in HTML.
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
# Elements whose text is never part of the page text.
SILENT_TAGS = frozenset({"script", "style"})
# Elements whose whitespace is kept as written.
PRESERVE_TAGS = frozenset({"pre", "textarea"})
ASCII_SPACES = " \n\t\x0c\r"


@dataclass(frozen=True)
class Selector:
    """What to find in a page.

    name: output column name.
    tag: element name.
    cls: class to match (see module rules); None matches any element of the tag.
    within: optional (tag, class) of a container; only descendants of the page's
        first matching container count.
    attrs: attribute names to keep; None keeps every attribute.
    text: whether to collect the element's text.
    first: keep only the first match.
    """

    name: str
    tag: str
    cls: str | None = None
    within: tuple[str, str | None] | None = None
    attrs: tuple[str, ...] | None = None
    text: bool = True
    first: bool = False


def class_matches(wanted: str | None, class_attr: str | None) -> bool:
    """True when an element whose class attribute is ``class_attr`` matches ``wanted``."""
    if wanted is None:
        return True
    if class_attr is None:
        return False
    tokens = class_attr.split()
    wanted_tokens = wanted.split()
    if len(wanted_tokens) > 1:
        return tokens == wanted_tokens
    return wanted in tokens


class _Node:
    __slots__ = ("tag", "buffers", "containers")

    def __init__(self, tag: str):
        self.tag = tag
        self.buffers: list[list[str]] = []
        self.containers: list[tuple[str, str | None]] = []


class _Walker(HTMLParser):
    def __init__(self, selectors: tuple[Selector, ...]):
        super().__init__(convert_charrefs=True)
        self.selectors = selectors
        self.results: dict[str, list[tuple[list[str] | None, dict[str, str]]]] = {
            s.name: [] for s in selectors
        }
        self.stack: list[_Node] = []
        self.pending: list[str] = []
        self.active: list[list[str]] = []
        self.preserve = 0
        # Container state: absent = not seen yet, True = open, False = closed.
        self.container_open: dict[tuple[str, str | None], bool] = {}
        self.by_tag: dict[str, list[Selector]] = {}
        for sel in selectors:
            self.by_tag.setdefault(sel.tag, []).append(sel)
        self.containers_by_tag: dict[str, list[tuple[str, str | None]]] = {}
        for cont in {s.within for s in selectors if s.within is not None}:
            self.containers_by_tag.setdefault(cont[0], []).append(cont)

    # -- text -----------------------------------------------------------------
    def _flush(self, keep: bool = True) -> None:
        if not self.pending:
            return
        text = "".join(self.pending)
        self.pending = []
        if not keep or not self.active or not text:
            return
        if self.stack and self.stack[-1].tag in SILENT_TAGS:
            return
        if not self.preserve and text.strip(ASCII_SPACES) == "":
            text = "\n" if "\n" in text else " "
        for buf in self.active:
            buf.append(text)

    def handle_data(self, data: str) -> None:
        self.pending.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a marked section that the parser does not know, up to its end, as browsers do."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            self._flush()
            end = self.rawdata.find(">", i)
            return -1 if end < 0 else end + 1

    def handle_comment(self, data: str) -> None:
        self._flush()

    def handle_decl(self, decl: str) -> None:
        self._flush()

    def handle_pi(self, data: str) -> None:
        self._flush()

    def unknown_decl(self, data: str) -> None:
        self._flush()
        if data.upper().startswith("CDATA["):
            self.pending.append(data[len("CDATA["):])
            self._flush()

    # -- elements -------------------------------------------------------------
    def _open(self, tag: str, attrs: list[tuple[str, str | None]]) -> _Node:
        self._flush()
        node = _Node(tag)
        wanted = self.by_tag.get(tag)
        conts = self.containers_by_tag.get(tag)
        if wanted is None and conts is None:
            return node
        attr_map: dict[str, str] = {}
        for key, value in attrs:
            attr_map[key] = "" if value is None else value
        klass = attr_map.get("class")
        for sel in wanted or ():
            if sel.within is not None and self.container_open.get(sel.within) is not True:
                continue
            if not class_matches(sel.cls, klass):
                continue
            found = self.results[sel.name]
            if sel.first and found:
                continue
            kept = attr_map if sel.attrs is None else {k: attr_map[k] for k in sel.attrs if k in attr_map}
            buf: list[str] | None = [] if sel.text else None
            found.append((buf, kept))
            if buf is not None:
                node.buffers.append(buf)
                self.active.append(buf)
        for cont in conts or ():
            if cont not in self.container_open and class_matches(cont[1], klass):
                self.container_open[cont] = True
                node.containers.append(cont)
        return node

    def _close(self, node: _Node) -> None:
        for buf in node.buffers:
            self.active.remove(buf)
        for cont in node.containers:
            self.container_open[cont] = False
        if node.tag in PRESERVE_TAGS:
            self.preserve -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        node = self._open(tag, attrs)
        if tag in PRESERVE_TAGS:
            self.preserve += 1
        if tag in VOID_TAGS:
            self._close(node)
            return
        self.stack.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        node = self._open(tag, attrs)
        if tag in PRESERVE_TAGS:
            self.preserve += 1
        self._close(node)

    def handle_endtag(self, tag: str) -> None:
        self._flush()
        if tag in VOID_TAGS:
            return
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth].tag == tag:
                break
        else:
            return
        while len(self.stack) > depth:
            self._close(self.stack.pop())

    def finish(self) -> dict[str, list[tuple[str | None, dict[str, str]]]]:
        self.close()
        self._flush()
        while self.stack:
            self._close(self.stack.pop())
        return {
            name: [("".join(buf) if buf is not None else None, attrs) for buf, attrs in found]
            for name, found in self.results.items()
        }


def select(html: str | None, selectors: tuple[Selector, ...]) -> dict[str, list[tuple[str | None, dict[str, str]]]]:
    """Run every selector over one page; returns name -> [(text, attrs), ...] in document order."""
    walker = _Walker(selectors)
    if html:
        walker.feed(html)
    return walker.finish()


class _PathWalker(_Walker):
    """Collects the path of every element instead of answering selectors."""

    def __init__(self) -> None:
        super().__init__(())
        self.paths: set[str] = set()
        self.open_paths: list[str] = []

    def _open(self, tag: str, attrs: list[tuple[str, str | None]]) -> _Node:
        node = super()._open(tag, attrs)
        del self.open_paths[len(self.stack):]
        klass = dict(attrs).get("class")
        step = f"{tag}.{klass}" if klass else tag
        self.open_paths.append(f"{self.open_paths[-1]}/{step}" if self.open_paths else step)
        self.paths.add(self.open_paths[-1])
        return node


def element_paths(html: str | None) -> list[str]:
    """The distinct paths of a page's elements: tags with their classes from the outermost element on, as in ``html/body/main.pdp``."""
    walker = _PathWalker()
    if html:
        walker.feed(html)
    walker.finish()
    return sorted(walker.paths)
