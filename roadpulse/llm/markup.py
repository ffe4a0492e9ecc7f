"""Parse HTML into text blocks with their tag paths. Accepts any string and runs in linear time."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

from roadpulse.llm.words import WHITE_SPACE

# Elements whose content is neither parsed as markup nor rendered as page text.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes"
_ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP_RE = re.compile(
    rf"<(?:(?P<raw>{_RAW_TEXT_TAGS})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))"
    rf"|(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?"
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PARTS_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Whitespace other than a single space.
_EXTRA_WHITESPACE_RE = re.compile(rf"[\x09-\x0D](?:{WHITE_SPACE})?| {WHITE_SPACE}")
_NUMERIC_CHARREF_RE = re.compile("&#0*([0-9]{1,8})[0-9]*")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby s "
    "samp select small span strike strong sub sup svg time tt u var wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p> and <head>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}


@dataclass(eq=False)
class TagPath:
    """A group of elements whose paths from the root have the same tags and class, id and role tokens (``names``).

    A ``div`` or ``td`` that has no such tokens and contains other blocks gets its own path, flagged ``is_box``.
    Otherwise an article would be indistinguishable from an adjacent sidebar.
    """

    parent: TagPath | None = field(repr=False)
    tag: str
    names: frozenset[str]
    elements: int = 0
    is_box: bool = False


@dataclass
class TextBlock:
    path: TagPath
    text: str
    link_chars: int


@dataclass
class _OpenElement:
    """A parser stack entry. ``block`` indexes the innermost open block, possibly itself; only blocks have a path."""

    tag: str
    block: int
    is_hidden: bool
    path: TagPath | None = None


class ParsedPage:
    """A parsed HTML page. ``paths`` lists parents before their children, and ``blocks`` is in document order.

    Inline elements belong to their enclosing block. Text is skipped in hidden elements and in inline elements with
    a class, id or role token in ``unwanted``.
    """

    def __init__(self, source: str, unwanted: frozenset[str] = frozenset()):
        self.paths = [TagPath(None, "", frozenset(), 1)]
        self.blocks = []
        self._unwanted, self._children = unwanted, {}
        self._open = [_OpenElement("", 0, False, self.paths[0])]
        self._open_counts = {}
        self._parts, self._link_chars, position = [], 0, 0
        for match in _MARKUP_RE.finditer(source):
            self._add_text(source[position : match.start()])
            position = match.end()
            if match["slash"]:
                self._end(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"])
        self._add_text(source[position:])
        self._end_block()

    @property
    def _block(self) -> _OpenElement:
        return self._open[self._open[-1].block]

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].is_hidden:
            self._parts.append(
                html.unescape(_NUMERIC_CHARREF_RE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._link_chars += (
                len(self._parts[-1].strip()) if self._open_counts.get("a") else 0
            )

    def _end_block(self) -> None:
        if self._parts:
            text = _EXTRA_WHITESPACE_RE.sub(" ", "".join(self._parts)).strip(" ")
            if text and not text.isspace():
                self.blocks.append(
                    TextBlock(self._block.path, text, min(self._link_chars, len(text)))
                )
            self._parts, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            return self._add_text(" ")
        is_inline = tag in _INLINE_TAGS
        if not is_inline and tag not in ("meta", "link", "base"):
            while (enclosing_tag := self._block.tag) in (
                "p",
                "head",
            ) or enclosing_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(enclosing_tag)
            if enclosing_tag in ("div", "td") and not (
                self._block.path.names or self._block.path.is_box
            ):
                self._make_box()
            self._end_block()
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag in _NON_TEXT_TAGS):
            return None
        names, hidden_by_attribute = (
            _parse_attributes(attributes) if attributes else (frozenset(), False)
        )
        is_hidden = (
            self._open[-1].is_hidden or hidden_by_attribute or tag in _NON_TEXT_TAGS
        )
        if is_inline:
            self._open.append(
                _OpenElement(
                    tag, self._open[-1].block, is_hidden or bool(names & self._unwanted)
                )
            )
        else:
            self._open.append(
                _OpenElement(
                    tag, len(self._open), is_hidden, self._child_path(tag, names)
                )
            )
        self._open_counts[tag] = self._open_counts.get(tag, 0) + 1

    def _child_path(self, tag: str, names: frozenset[str]) -> TagPath:
        key = self._block.path, tag, names
        if key not in self._children:
            self.paths.append(self._children.setdefault(key, TagPath(*key)))
        self._children[key].elements += 1
        return self._children[key]

    def _make_box(self) -> None:
        shared_path = self._block.path
        shared_path.elements -= 1
        self._block.path = TagPath(
            shared_path.parent,
            shared_path.tag,
            shared_path.names,
            elements=1,
            is_box=True,
        )
        self.paths.append(self._block.path)

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its open descendants. An inline end tag never closes a block."""
        if tag not in _INLINE_TAGS:
            self._end_block()
        while self._open_counts.get(tag) and (
            tag not in _INLINE_TAGS or self._open[-1].tag in _INLINE_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the lowercase tokens in an element's class, id and role, and whether the element is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes)
    }
    names = _NAME_PARTS_RE.findall(
        f"{values.get('class', '')} {values.get('id', '')} {values.get('role', '')}"
    )
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_RE.search(values.get("style", ""))
    )
    return frozenset(map(str.lower, names)), bool(is_hidden)
