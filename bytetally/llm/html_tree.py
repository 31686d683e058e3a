"""A fault-tolerant HTML parser and element tree for real-world pages.

Parsing is iterative and reads each character only a few times, so no page can stall a task. The standard
library's parser takes minutes on some kinds of malformed markup, and raises on others.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

# HTML tags grouped by parsing and layout behaviour.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("body head html".split())
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe script style textarea title".split()
}

# Matches a tag, comment or declaration. If unterminated, it runs to the end of the page, as in browsers.
_MARKUP = re.compile(
    r"""<(?: (?P<closes>/)? (?P<tag>[A-Za-z][^\s/>]*+) (?P<attributes>(?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+)*+) >?
           | !-- (?:-?> | .*?(?:--!?>|\Z))
           | [!?/][^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Eight digits already exceed the Unicode range, and thousands of digits would make the decoder raise.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Maps a start tag to (open tags it implicitly closes, boundary tags that limit the search for them).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("menu", "ol", "ul")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
} | dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, ()))


class Element:
    """An HTML element with its tag, attributes and children (elements and decoded text)."""

    def __init__(self, tag: str, attributes: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children: list[Element | str] = []

    def elements(self) -> list["Element"]:
        """Return the child elements, excluding text nodes."""
        return [child for child in self.children if not isinstance(child, str)]

    def walk(self) -> Iterator["Element"]:
        """Yield this element and its descendants in document order. Children are read after their parent is yielded."""
        stack = [self]
        while stack:
            yield (element := stack.pop())
            stack += reversed(element.elements())

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, nearest first."""
        element = self
        while element:
            yield element
            element = element.parent


def extract_text(nodes: list[Element | str]) -> str:
    """Return the nodes' text, collapsing whitespace, line breaks and block boundaries to single spaces."""
    fragments, stack = [], nodes[::-1]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            fragments.append(node)
        else:
            separator = " " if node.tag in BLOCK_TAGS or node.tag == "br" else ""
            stack += (separator, *reversed(node.children), separator)
    return " ".join("".join(fragments).split())


class _TreeBuilder:
    def __init__(self):
        self.open = [Element("body", {}, None)]
        self.depths: dict[str, list[int]] = defaultdict(list)

    def _innermost(self, tags) -> int:
        return max(
            (self.depths[tag][-1] for tag in tags if self.depths[tag]), default=0
        )

    def _end(self, tags, boundary_tags=()) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(boundary_tags):
            while len(self.open) > depth:
                self.depths[self.open.pop().tag].pop()

    def start_tag(self, tag: str, raw_attributes: str) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._end(("p",), ("button", "noscript", "object", "template"))
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        element = Element(tag, attributes, self.open[-1])
        self.open[-1].children.append(element)
        if tag not in _VOID_TAGS and not f" {raw_attributes}".endswith(
            (" /", '"/', "'/")
        ):
            self.depths[tag].append(len(self.open))
            self.open.append(element)

    def end_tag(self, tag: str) -> None:
        if tag in ("br", "p") and not self.depths[tag]:
            self.text(" ")
        elif tag in BLOCK_TAGS or tag == self.open[-1].tag:
            self._end(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        else:
            # A mismatched inline end tag must not close its enclosing section.
            self._end((tag,), ("article", "main", "section", "td"))

    def text(self, text: str) -> None:
        if text:
            self.open[-1].children.append(
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
            )


def parse(html: str) -> Element:
    """Parse a page into a single ``body`` element. Scripts, styles and other raw-text elements are left empty."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.text(html[position : markup.start()])
        tag = (markup["tag"] or "").lower()
        position = markup.end()
        if markup["closes"]:
            builder.end_tag(tag)
        elif tag:
            builder.start_tag(tag, markup["attributes"])
            if tag in _RAW_TEXT_ENDS and builder.open[-1].tag == tag:
                position = _RAW_TEXT_ENDS[tag].search(html, position).start()
    builder.text(html[position:])
    return builder.open[0]
