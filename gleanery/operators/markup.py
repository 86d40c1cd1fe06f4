"""Executor-side helper for ``elements`` that parses one HTML page into a list of elements.

It follows browser error recovery rules where they determine which element a text node belongs to: implied
and unmatched end tags, void and raw-text elements, unclosed and misnested formatting elements, misplaced
table content (foster parenting), and truncated pages. Open elements are indexed by tag, so the time per
tag is roughly constant regardless of nesting depth.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection
from html import unescape
from html.entities import html5


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_VISIBLE_RAW_TEXT_TAGS = _tag_set("textarea title")
_RAW_TEXT_TAGS = _VISIBLE_RAW_TEXT_TAGS | _tag_set(
    "iframe noembed noframes script style template xmp"
)
_FORMATTING_TAGS = _tag_set("a b big code em font i nobr s small strike strong tt u")
_HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = _HEADING_TAGS | _tag_set(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure
    footer form header hgroup hr li main menu nav ol p pre section summary table ul"""
)
_CELLS = _tag_set("caption td th")
_SECTIONS = _tag_set("colgroup tbody tfoot thead")
_TABLE = _tag_set("table")
_TABLE_PART_TAGS = _CELLS | _SECTIONS | {"tr"}
# Table structure elements, and the tags allowed directly inside them without foster parenting.
_GRID = _TABLE | _SECTIONS | {"tr"}
_IN_GRID = _TABLE_PART_TAGS | _tag_set("col script style template")
_DEFAULT_SCOPE = _CELLS | _TABLE | _tag_set("applet marquee object")
_SPECIAL_TAGS = (
    _BLOCK_TAGS
    | _DEFAULT_SCOPE
    | _TABLE_PART_TAGS
    | _tag_set("body button head html select")
)
_LIST_ITEM_SCOPE = _SPECIAL_TAGS - _tag_set("address div p")

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for one).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _LIST_ITEM_SCOPE),
    "option": ({"option"}, _SPECIAL_TAGS),
    "body": ({"head"}, _DEFAULT_SCOPE),
    "tr": ({"tr"}, _TABLE),
    "table": (_TABLE, _CELLS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _LIST_ITEM_SCOPE)),
    **dict.fromkeys(_HEADING_TAGS, (_HEADING_TAGS, _SPECIAL_TAGS | _FORMATTING_TAGS)),
    **dict.fromkeys(_SECTIONS, (_SECTIONS, _TABLE)),
}
# End tag -> scope boundaries it cannot cross. For unlisted tags, every special element is a boundary.
_END_TAG_SCOPES = {
    **dict.fromkeys(_SPECIAL_TAGS, _DEFAULT_SCOPE),
    **dict.fromkeys(_TABLE_PART_TAGS | _TABLE, _TABLE),
    "li": _DEFAULT_SCOPE | {"ol", "ul"},
}

# A start or end tag with its attributes, a comment, or a declaration; each may be truncated by the end of the page.
_TOKEN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+) )*+) (>?)
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | (?: [!?] | /(?=.) ) [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_SCRIPT_TOKEN = re.compile(r"<!(?=--)|-->|</?script[\s/>]", re.ASCII | re.IGNORECASE)
_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&#[xX]?[0-9A-Fa-f]+;?|&([A-Za-z0-9]++(?:;|(?!=)))")
# Python rejects very long integer strings. Like "&#0", these entities decode to the replacement character.
_OVERLONG_ENTITY = re.compile(r"&#[0-9]{100,}")


class Element:
    """An HTML element. Its descendants are ``elements[index + 1 : end]`` of its page."""

    __slots__ = (
        "tag",
        "source",
        "children",
        "siblings",
        "depth",
        "parent",
        "index",
        "end",
        "text_start",
        "text_end",
    )

    def __init__(self, tag: str, source: str):
        self.tag = tag
        self.source = source
        self.children = []
        self.depth = 0

    def attach(self, siblings: list, depth: int) -> None:
        self.siblings, self.depth = siblings, depth
        siblings.append(self)


def parse_attributes(
    source: str, names: Collection[str] | None = None
) -> dict[str, str]:
    """Parse the attributes in an element's ``source``, optionally only ``names``. For duplicates, keep the first."""
    raw_attrs = {
        key.lower(): "".join(value_groups)
        for key, *value_groups in reversed(_ATTRIBUTE.findall(source))
    }
    return {
        key: _ENTITY.sub(_decode_attribute_entity, raw_attrs[key])
        for key in raw_attrs
        if names is None or key in names
    }


def _decode_attribute_entity(match: re.Match) -> str:
    """Decode an entity in an attribute value, leaving query strings such as ``?a=1&copy=2&notes`` unchanged."""
    return unescape(match[0]) if match[1] is None or match[1] in html5 else match[0]


class Page:
    """A parsed page: an unnamed root, the elements in document order, and the text nodes outside scripts and styles."""

    def __init__(self, html: str):
        self.root = Element("", "")
        self.elements: list[Element] = []
        self.texts: list[str] = []
        # The stack of open elements, whose depths increase but may have gaps, and those depths indexed by tag.
        self._open = [self.root]
        self._depths = defaultdict(lambda: [0])
        # Formatting elements that were implicitly closed with their parent, to be reopened at the next text node.
        self._interrupted: list[Element] = []
        # Keyed by depth: for a table, its foster-parented content; for a cell, the formatting to reopen after it.
        self._outside: dict[int, list] = {}
        self._read(
            _OVERLONG_ENTITY.sub("&#0", html.replace("\r\n", "\n").replace("\r", "\n"))
        )
        self._number()

    def _read(self, html: str) -> None:
        position = 0
        while token := _TOKEN.search(html, position):
            if token.start() > position:
                self._add_text(html[position : token.start()])
            position = token.end()
            is_end_tag, tag, source, is_complete_tag = token.groups()
            if not is_complete_tag:
                continue
            tag = tag.lower()
            if is_end_tag:
                self._end_tag(tag)
                continue
            self._start_tag(tag, source)
            if tag in _RAW_TEXT_TAGS and self._open[-1].tag == tag:
                start = position
                position = _find_raw_text_end(html, position, tag)
                if tag in _VISIBLE_RAW_TEXT_TAGS:
                    self._open[-1].children.append(unescape(html[start:position]))
        if position < len(html):
            self._add_text(html[position:])

    def _number(self) -> None:
        """Flatten the finished tree into ``elements`` and ``texts``, assigning indices in document order."""
        elements = self.elements
        texts = self.texts
        stack = [(None, iter([self.root]))]
        while stack:
            parent, children = stack[-1]
            for child in children:
                if isinstance(child, str):
                    texts.append(child)
                    continue
                if isinstance(child, Element):
                    child.parent, child.index, child.text_start = (
                        parent or child,
                        len(elements),
                        len(texts),
                    )
                    elements.append(child)
                    stack.append((child, iter(child.children)))
                else:
                    stack.append((parent, iter(child)))
                break
            else:
                if stack.pop()[0]:
                    parent.end, parent.text_end = len(elements), len(texts)

    def _add_text(self, text: str) -> None:
        if self._open[-1].tag in _GRID and not text.strip("\t\n\f "):
            self._open[-1].children.append(text)
        else:
            self._resume_formatting()
            self._place_in(self._open[-1], "").append(unescape(text))

    def _start_tag(self, tag: str, source: str) -> None:
        if tag == "image" and not self._depth_of(("svg",), _SPECIAL_TAGS):
            tag = "img"
        if tag in _TABLE_PART_TAGS:
            if not (table_context_depth := self._depth_of(_GRID, ())):
                return
            self._close_within(table_context_depth)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in ("tr", "td", "th"):
            self._close(("colgroup",), _TABLE)
            if self._open[-1].tag == "table":
                self._push("tbody", "")
            if tag != "tr" and self._open[-1].tag != "tr":
                self._push("tr", "")
        elif tag in _BLOCK_TAGS:
            self._close(("p",), _SPECIAL_TAGS)
        elif tag not in _IN_GRID:
            if tag == "a":
                self._end_formatting("a")
            self._resume_formatting()
        self._push(tag, source)
        if tag in _VOID_TAGS or (
            source.endswith("/") and self._depth_of(("svg", "math"), _SPECIAL_TAGS)
        ):
            self._pop()

    def _end_tag(self, tag: str) -> None:
        if tag in _FORMATTING_TAGS:
            self._end_formatting(tag)
        elif tag not in ("body", "html"):
            self._close(
                _HEADING_TAGS if tag in _HEADING_TAGS else (tag,),
                _END_TAG_SCOPES.get(tag, _SPECIAL_TAGS),
            )

    def _end_formatting(self, tag: str) -> None:
        if pending := [element for element in self._interrupted if element.tag == tag]:
            self._interrupted.remove(pending[0])
        elif not self._close((tag,), _SPECIAL_TAGS) and (
            depth := self._depth_of((tag,), _DEFAULT_SCOPE)
        ):
            start = bisect_left(self._open, depth, key=lambda element: element.depth)
            # Browsers limit the adoption agency algorithm to eight iterations.
            for _ in range(8):
                block_indices = (
                    index
                    for index in range(start, len(self._open))
                    if self._open[index].tag in _SPECIAL_TAGS
                )
                if not (block_index := next(block_indices, None)):
                    self._close((tag,), ())
                    break
                start = self._lift_block(start, block_index + 1)

    def _lift_block(self, start: int, end: int) -> int:
        """Move an open block out of a formatting element, wrapping its content in a clone of that element.

        Return the clone's index in the stack of open elements.
        """
        formatting, *between, block = old_nodes = self._open[start:end]
        retained = [
            *(element for element in between[-3:] if element.tag in _FORMATTING_TAGS),
            block,
            formatting,
        ]
        for element in set(between).difference(retained):
            del self._depths[element.tag][
                bisect_left(self._depths[element.tag], element.depth)
            ]
        new_nodes = [
            element if element is block else Element(element.tag, element.source)
            for element in retained
        ]
        block.siblings.pop()
        new_nodes[-1].children, block.children = block.children, []
        for parent, original, element, depth in zip(
            [self._open[start - 1], *new_nodes],
            retained,
            new_nodes,
            [e.depth for e in old_nodes],
        ):
            self._depths[element.tag][
                bisect_left(self._depths[element.tag], original.depth)
            ] = depth
            element.attach(self._place_in(parent, element.tag), depth)
        self._open[start:end] = new_nodes
        return start + len(new_nodes) - 1

    def _resume_formatting(self) -> None:
        while self._interrupted:
            element = self._interrupted.pop()
            self._push(element.tag, element.source)

    def _place_in(self, parent: Element, tag: str) -> list:
        needs_foster_parent = parent.tag in _GRID and tag not in _IN_GRID
        return (
            self._outside[self._depths["table"][-1]]
            if needs_foster_parent
            else parent.children
        )

    def _push(self, tag: str, source: str) -> None:
        siblings = self._place_in(self._open[-1], tag)
        depth = self._open[-1].depth + 1
        if tag == "table":
            self._outside[depth] = []
            siblings.append(self._outside[depth])
        elif tag in _CELLS:
            self._outside[depth], self._interrupted = self._interrupted, []
        self._open.append(Element(tag, source))
        self._open[-1].attach(siblings, depth)
        self._depths[tag].append(depth)

    def _pop(self) -> Element:
        element = self._open.pop()
        self._depths[element.tag].pop()
        if element.tag in _CELLS:
            self._interrupted = self._outside[element.depth]
        return element

    def _depth_of(self, tags, scope) -> int:
        """Return the depth of the innermost open element in ``tags``; 0 if none, or a ``scope`` tag is open in it."""
        if self._open[-1].tag in tags:
            return self._open[-1].depth
        depth = max([self._depths[tag][-1] for tag in tags])
        return (
            0
            if depth and any(self._depths[tag][-1] > depth for tag in scope)
            else depth
        )

    def _close(self, tags, scope) -> bool:
        if depth := self._depth_of(tags, scope):
            self._close_within(depth)
            self._pop()
        return depth > 0

    def _close_within(self, depth: int) -> None:
        """Close all elements deeper than ``depth`` and queue the formatting elements among them to be reopened.

        At most three with the same tag and attributes are queued.
        """
        counts = defaultdict(int)
        while self._open[-1].depth > depth:
            if (element := self._pop()).tag in _FORMATTING_TAGS:
                counts[
                    key := (
                        element.tag,
                        frozenset(parse_attributes(element.source).items()),
                    )
                ] += 1
                self._interrupted += [element] if counts[key] <= 3 else []


def _find_raw_text_end(html: str, start: int, tag: str) -> int:
    """Return the offset of the end tag. Inside a comment in a script, skip an end tag that follows a nested start tag."""
    if tag != "script":
        return (
            re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
            .search(html, start)
            .start()
        )
    in_comment = is_nested = False
    for token in _SCRIPT_TOKEN.finditer(html, start):
        if token[0] in ("<!", "-->"):
            in_comment = token[0] == "<!"
            is_nested &= in_comment
        elif token[0][1] == "/" and not is_nested:
            return token.start()
        else:
            is_nested = in_comment and token[0][1] != "/"
    return len(html)
