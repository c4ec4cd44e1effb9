"""Lenient HTML parser that finds elements in a single page. Used by ``functions.elements``.

It implements the browser rules that registrar pages rely on: omitted end tags, case-insensitive
names, entities, comments, scripts and inline SVG. It closes misnested formatting elements where a
browser would, but does not reopen them or move misplaced table content. Runtime is linear in the
size of the page.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from html.entities import html5

# Tag categories from the HTML standard's parsing rules.
_VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
_CHILDLESS_TAGS = _VOID_TAGS | {""}
_IGNORED_END_TAGS = ("/body", "/html")
_RAW_TEXT_TAG_PATTERN = (
    "script|style|title|textarea|xmp|iframe|noembed|noframes|noscript"
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = _HEADING_TAGS | {
    *"address article aside blockquote center dd details div dl dt fieldset figure footer".split(),
    *"form header hr li main menu nav ol p pre section table ul".split(),
}
_CELL_TAGS = {"td", "th", "caption"}
_SCOPE_TAGS = _CELL_TAGS | {"table", "select", "object", "button"}
_ROW_GROUP_TAGS = ("tbody", "thead", "tfoot")
_FORMATTING_TAGS = {*"a b big code em font i nobr s small strike strong tt u".split()}
_FOREIGN_TAGS = {"svg", "math"}
_HTML_INTEGRATION_TAGS = {*"desc foreignobject title mi mn mo ms mtext".split()}
_FOREIGN_BREAKOUT_TAGS = _HEADING_TAGS | {
    *"b big blockquote body br center code dd div dl dt em embed head hr i img li menu".split(),
    *"meta nobr ol p pre ruby s small span strike strong sub sup table tt u ul var".split(),
}

# Required ancestors of each table part within its table. A group's first tag is implied if missing.
_TABLE_PARENTS = {
    **dict.fromkeys([*_ROW_GROUP_TAGS, "caption", "colgroup"], ()),
    "tr": (_ROW_GROUP_TAGS,),
    **dict.fromkeys(["td", "th"], (_ROW_GROUP_TAGS, ("tr",))),
}
# Tag -> (open elements that it closes, scope boundaries that stop the search).
_LIST_ITEM_SCOPE_TAGS = (_SCOPE_TAGS | _BLOCK_TAGS) - {"address", "div", "p"}
_IMPLIED_END_RULES = {
    "a": ({"a"}, _SCOPE_TAGS),
    "li": ({"li"}, _LIST_ITEM_SCOPE_TAGS),
    "table": ({"table"}, _CELL_TAGS),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _LIST_ITEM_SCOPE_TAGS)),
    **dict.fromkeys(["option", "optgroup"], ({"option"}, _SCOPE_TAGS)),
    **dict.fromkeys(["input", "select"], ({"select"}, _SCOPE_TAGS)),
    **{f"/{tag}": ({tag}, _SCOPE_TAGS) for tag in _BLOCK_TAGS | _SCOPE_TAGS},
    **{f"/{tag}": ({tag}, {"table"}) for tag in [*_TABLE_PARENTS, "table"]},
    **{f"/{tag}": (_HEADING_TAGS, _SCOPE_TAGS) for tag in _HEADING_TAGS},
    "/li": ({"li"}, _SCOPE_TAGS | {"ol", "ul"}),
}
_INLINE_SCOPE_TAGS = _SCOPE_TAGS | _BLOCK_TAGS
_TAGS_WITH_RULES = {*_IMPLIED_END_RULES, *_TABLE_PARENTS, *_BLOCK_TAGS}

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_TOKEN, _FOREIGN_TOKEN = (
    re.compile(
        rf"""((?:[^<]++|<(?![a-z!?/]))*+)                                   # text, and then
        (?: <({raw_tags})(?=[\s/>])({_ATTRIBUTE_LIST_PATTERN})>(.*?)(?=</\2[\s/>]|\Z)   # a script or the like,
          | <(/?[a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>                             # a tag,
          | <!--(?:-?>|.*?--!?>|.*) | <[!?/][^>]*+>                         # a comment
          | .* )                                                            # or a cut-off end""",
        re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
    )
    for raw_tags in (_RAW_TEXT_TAG_PATTERN, "(?!)")
)
_FOREIGN_START_PATTERN = re.compile("<(?:svg|math)", re.IGNORECASE)
_NUMERIC_REFERENCE_PATTERN = re.compile("&#([0-9]+|[xX][0-9A-Fa-f]+);?")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_PATTERN = re.compile(r"&(#\w+;?|[A-Za-z0-9]+[;=]?)", re.ASCII)


class _FlatDom:
    """A DOM stored as flat lists. Each element spans a range of descendants and of text nodes."""

    def __init__(self, html: str):
        texts = self.texts = []
        starts = self.starts = []
        ends = self.ends = {}
        # Stack of open elements as (index, tag), outermost first, plus their indexes by tag.
        stack = self._opened = [(-1, "")]
        open_by_tag = self._open_by_tag = defaultdict(list)
        html = html.replace("\r\n", "\n").replace("\r", "\n")
        tokens = (
            self._mixed_tokens(html)
            if _FOREIGN_START_PATTERN.search(html)
            else _TOKEN.findall(html)
        )
        for text, raw_tag, raw_attributes, raw_text, tag, attributes in tokens:
            if text:
                texts.append(_decode_entities(text) if "&" in text else text)
            tag = (tag or raw_tag).lower()
            if tag[:1] != "/":
                if tag in _TAGS_WITH_RULES and not self._make_room(tag):
                    continue
                index = len(starts)
                starts.append((tag, attributes or raw_attributes, len(texts)))
                if tag in _CHILDLESS_TAGS:
                    ends[index] = (index + 1, len(texts))
                else:
                    stack.append((index, tag))
                    open_by_tag[tag].append(index)
                if raw_text:
                    texts.append(
                        _decode_entities(raw_text)
                        if tag in ("title", "textarea")
                        else raw_text
                    )
            elif tag in _IGNORED_END_TAGS:
                continue
            elif tag[1:] == stack[-1][1]:
                ends[open_by_tag[stack.pop()[1]].pop()] = (len(starts), len(texts))
            else:
                self._end(tag)
        self._close(1)

    def text(self, index: int) -> str:
        return "".join(self.texts[self.starts[index][2] : self.ends[index][1]])

    def first_child_text(self, index: int) -> str:
        if self.ends[index][0] == index + 1:
            return self.text(index)
        leading_texts = self.texts[self.starts[index][2] : self.starts[index + 1][2]]
        return "".join(leading_texts) if leading_texts else self.text(index + 1)

    def _mixed_tokens(self, html: str) -> Iterator[tuple[str, ...]]:
        """Tokenize a page with SVG or MathML, where ``/>`` closes an element and no text is raw."""
        position = 0
        while position < len(html):
            is_foreign = self._is_foreign()
            token = (_FOREIGN_TOKEN if is_foreign else _TOKEN).match(html, position)
            position = token.end()
            tag = (token[5] or "").lower()
            while tag in _FOREIGN_BREAKOUT_TAGS and (is_foreign := self._is_foreign()):
                self._close_nearest(_FOREIGN_TAGS, ())
            yield token.groups("")
            if tag and (is_foreign or tag in _FOREIGN_TAGS) and token[6].endswith("/"):
                self._end(f"/{tag}")

    def _is_foreign(self) -> bool:
        index = self._innermost(_FOREIGN_TAGS)
        return index >= 0 and index > self._innermost(_HTML_INTEGRATION_TAGS)

    def _make_room(self, tag: str) -> bool:
        """Apply the tags implied before a start tag. Return False if the tag should be ignored."""
        if tag in _TABLE_PARENTS:
            parents = _TABLE_PARENTS[tag]
            return (
                bool(parents)
                and self._opened[-1][1] in parents[-1]
                or self._enter(parents)
            )
        if tag in _IMPLIED_END_RULES:
            self._close_nearest(*_IMPLIED_END_RULES[tag])
        if tag in _BLOCK_TAGS:
            self._close_nearest({"p"}, _SCOPE_TAGS)
            if tag in _HEADING_TAGS and self._opened[-1][1] in _HEADING_TAGS:
                self._close(len(self._opened) - 1)
        elif tag == "optgroup":
            self._close_nearest({tag}, _SCOPE_TAGS)
        return True

    def _end(self, tag: str) -> None:
        """Handle an end tag that does not match the innermost open element."""
        closed = self._close_nearest(
            *_IMPLIED_END_RULES.get(tag, ({tag[1:]}, _INLINE_SCOPE_TAGS))
        )
        if not closed and tag in ("/p", "/br"):
            self._imply(tag[1:])
            self._close(len(self._opened) - 1)
        elif not closed and tag[1:] in _FORMATTING_TAGS:
            self._end_before_block(self._innermost([tag[1:]]))

    def _end_before_block(self, index: int) -> None:
        """Close a formatting element at the start of the first block still open inside it."""
        if index <= self._innermost(_SCOPE_TAGS):
            return
        start_depth = block_depth = bisect_left(self._opened, (index,))
        while self._opened[block_depth][1] not in _BLOCK_TAGS:
            block_depth += 1
        block_index = self._opened[block_depth][0]
        for inline_index, tag in self._opened[start_depth:block_depth]:
            self.ends[inline_index] = (block_index, self.starts[block_index][2])
            del self._open_by_tag[tag][
                bisect_left(self._open_by_tag[tag], inline_index)
            ]
        del self._opened[start_depth:block_depth]

    def _enter(self, parents: tuple[tuple[str, ...], ...]) -> bool:
        """Unwind to ``parents`` in the innermost table, opening any that are missing.

        Return False if no table is open.
        """
        stack = self._opened
        open_tables = self._open_by_tag["table"]
        if not open_tables:
            return False
        depth = bisect_left(stack, (open_tables[-1],)) + 1
        for allowed_tags in parents:
            if depth == len(stack) or stack[depth][1] not in allowed_tags:
                self._close(depth)
                self._imply(allowed_tags[0])
            depth += 1
        self._close(depth)
        return True

    def _imply(self, tag: str) -> None:
        self._opened.append((len(self.starts), tag))
        self._open_by_tag[tag].append(len(self.starts))
        self.starts.append((tag, "", len(self.texts)))

    def _close(self, depth: int) -> None:
        while len(self._opened) > depth:
            index = self._open_by_tag[self._opened.pop()[1]].pop()
            self.ends[index] = (len(self.starts), len(self.texts))

    def _close_nearest(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        """Close the innermost of ``tags``, unless one of ``scope_tags`` is open inside it."""
        index = self._innermost(tags)
        if (
            index < 0
            or index != self._opened[-1][0]
            and index < self._innermost(scope_tags)
        ):
            return False
        self._close(bisect_left(self._opened, (index,)))
        return True

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the index of the innermost open element among ``tags``, or -1 if there is none."""
        return max(
            [indexes[-1] for indexes in map(self._open_by_tag.get, tags) if indexes],
            default=-1,
        )


def _decode_entities(text: str) -> str:
    """Decode entities. ``unescape`` alone drops control characters and fails on long numbers."""
    if "&#" not in text:
        return unescape(text)
    parts = _NUMERIC_REFERENCE_PATTERN.split(text)
    parts[::2], parts[1::2] = map(unescape, parts[::2]), map(
        _decode_numeric_reference, parts[1::2]
    )
    return "".join(parts)


def _decode_numeric_reference(number: str) -> str:
    # Eight digits already exceed the Unicode range in either base, so the rest can be truncated.
    code_point = int("0" + number.lstrip("xX0")[:8], 16 if number[0] in "xX" else 10)
    return unescape(f"&#{code_point};") or chr(code_point)


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode only complete entities in attribute values, so that ``?a=1&copy=2`` stays intact."""
    return (
        _decode_entities(entity[0])
        if entity[1][0] == "#" or entity[1] in html5
        else entity[0]
    )


class _AttributeCache(dict):
    """Cache of parsed start tag attributes, keyed by their source text, which pages often repeat."""

    def __missing__(self, source: str) -> dict[str, str]:
        attributes = self[source] = {}
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_PATTERN.findall(
            source
        ):
            value = double_quoted or single_quoted or unquoted
            attributes.setdefault(
                name.lower(), _ENTITY_PATTERN.sub(_decode_attribute_entity, value)
            )
        return attributes


def find_elements(
    html: str,
    tags: frozenset[str],
    container: tuple[str, str, str] | None,
    revisit: bool,
) -> list[tuple[str, dict[str, str], str, str]]:
    """Return ``(tag, attributes, text, first child's text)`` for each element matching ``tags``.

    ``container`` is ``(tag or "", "id" or "class", name)``. With ``revisit``, an element inside
    several nested containers is listed once per container.
    """
    dom = _FlatDom(html)
    attribute_cache = _AttributeCache()
    spans = [range(len(dom.starts))]
    if container:
        spans, (container_tag, attribute, name) = [], container
        for index, (tag, source, _) in enumerate(dom.starts):
            if source and container_tag in ("", tag):
                value = attribute_cache[source].get(attribute, "")
                names = (
                    re.split(r"[ \t\n\f\r]", value) if attribute == "class" else [value]
                )
                if name in names and (revisit or not spans or index not in spans[-1]):
                    spans.append(range(index + 1, dom.ends[index][0]))
    return [
        (tag, attribute_cache[source], dom.text(index), dom.first_child_text(index))
        for span in spans
        for index, (tag, source, _) in zip(span, dom.starts[span.start : span.stop])
        if tag in tags
    ]
