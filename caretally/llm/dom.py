"""A lenient HTML parser that keeps only what extraction needs: block elements and text runs."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from caretally.llm.part_names import is_inline_insert

TEXT = "#text"
ROOT = "#root"

# Element categories, based on the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CODE_TAGS = {"script", "style"}
_RAW_TEXT_TAGS = _CODE_TAGS | set(
    "iframe noembed noframes noscript textarea title".split()
)
_NON_RENDERED_TAGS = _RAW_TEXT_TAGS | set(
    "audio canvas datalist object svg template video".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img ins kbd label link "
    "mark meta nobr picture q rp rt ruby s samp select small source span strike strong sub sup "
    "time tt u var wbr".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre search section summary table tbody td tfoot th thead tr ul".split()
)
_CONTROL_TAGS = {"button", "label", "select"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_TEXT_BLOCK_TAGS = _HEADING_TAGS | set(
    "caption dd dt figcaption li p pre summary td th".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "p": _HEADING_TAGS,
} | dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS)

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"""|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_OPEN_OR_CLOSE_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?![^\s/>])", re.I) for tag in _NON_RENDERED_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Python rejects very long integer strings. Eight significant digits already exceed Unicode's range.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass
class Forest:
    """DOM nodes of several pages in document order, one list per property. A root's parent is -1.

    Inline elements are flattened into the surrounding text unless they are hidden, form controls or
    adverts. The text nodes on either side of such an element share a block number. Unknown elements
    don't break a block either, and become nodes only outside running text. ``echoes`` lists the
    elements with the same tag and attributes as their parent, and ``ended`` lists those closed by
    an explicit end tag.
    """

    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    attributes: list[dict[str, str]] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    linked_chars: list[int] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)
    echoes: list[int] = field(default_factory=list)
    ended: list[int] = field(default_factory=list)

    @classmethod
    def parse(cls, pages: list[str]) -> "Forest":
        """Parse complete pages. Every string yields a tree, even if the HTML is malformed."""
        forest = cls()
        for page in pages:
            _TreeBuilder(forest).read(page)
        return forest


class _TreeBuilder:
    """Builds a page's tree using a stack of open nodes, with a stack of non-rendered tags on top."""

    def __init__(self, forest: Forest) -> None:
        self._forest = forest
        self._open: list[int] = []
        self._unshown: list[tuple[str, bool]] = []
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._in_link = False
        self._in_sentence = False
        self._linked = 0
        self._block = 0
        self._open.append(self._add(ROOT, {}))

    def read(self, page: str) -> None:
        pos = 0
        while markup := _MARKUP.search(page, pos):
            if markup.start() > pos:
                self._text(page[pos : markup.start()])
            pos = markup.end()
            is_end_tag, tag, attributes = markup.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in _NON_RENDERED_TAGS:
                pos = self._start_unshown(tag, attributes.endswith("/"), page, pos)
            else:
                self._start(tag, attributes)
        self._text(page[pos:])
        self._flush()

    def _text(self, raw_text: str) -> None:
        if self._unshown:
            return
        text = (
            unescape(_DECIMAL_REFERENCE.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._run.append(text)
        self._in_sentence |= not text.isspace()
        if self._in_link:
            self._linked += len(text.strip())

    def _start_unshown(
        self, tag: str, is_self_closing: bool, page: str, pos: int
    ) -> int:
        """Open a non-rendered element and return the position at which to resume parsing.

        Raw text elements are skipped through their end tag. The others contain markup, so they are
        pushed onto the stack with a flag for whether they may contain block elements. An element
        missing its end tag may not.
        """
        next_same_tag = _OPEN_OR_CLOSE_PATTERNS[tag].search(page, pos)
        has_end_tag = bool(next_same_tag and next_same_tag[1])
        if is_self_closing and (tag == "svg" or not has_end_tag):
            return pos
        if tag in _CODE_TAGS or (tag in _RAW_TEXT_TAGS and has_end_tag):
            return _END_TAG_PATTERNS[tag].search(page, pos).end()
        allows_blocks = (
            bool(next_same_tag) if tag == "template" else has_end_tag and tag != "svg"
        )
        self._hide(tag, allows_blocks)
        return pos

    def _hide(self, tag: str, allows_blocks: bool) -> None:
        self._unshown.append((tag, allows_blocks))
        self._open_tags[tag] += 1

    def _start(self, tag: str, raw_attributes: str) -> None:
        while self._unshown and tag in _BLOCK_TAGS and not self._unshown[-1][1]:
            self._close()
        is_unknown = (
            tag not in _INLINE_TAGS and tag not in _BLOCK_TAGS and tag not in _VOID_TAGS
        )
        if tag in ("html", "head") or (is_unknown and raw_attributes.endswith("/")):
            return
        if self._unshown:
            if tag not in _VOID_TAGS:
                self._hide(tag, self._unshown[-1][1] or tag == "foreignobject")
            return
        if tag == "br":
            self._run.append(" ")
            return
        self._in_link |= tag == "a" and "href" in raw_attributes.lower()
        attributes = _parse_attributes(raw_attributes) if raw_attributes else {}
        if is_unknown:
            attributes["is"] = tag
        is_inline = self._is_within_sentence() if is_unknown else tag in _INLINE_TAGS
        if not is_inline or _is_embedded_widget(tag, attributes):
            self._open_node(tag, attributes)

    def _is_within_sentence(self) -> bool:
        return (
            self._in_sentence or self._forest.tags[self._open[-1]] in _TEXT_BLOCK_TAGS
        )

    def _open_node(self, tag: str, attributes: dict[str, str]) -> None:
        forest = self._forest
        self._flush()
        if tag in _BLOCK_TAGS:
            self._break_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                innermost := forest.tags[self._open[-1]]
            ) == "p" or innermost in tags_to_close:
                self._close()
        parent = self._open[-1]
        node = self._add(tag, attributes)
        if forest.tags[parent] == tag and forest.attributes[parent] == attributes:
            forest.echoes.append(node)
        if tag not in _VOID_TAGS:
            self._open.append(node)
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_tags[tag]:
            while self._unshown:
                if self._close() == tag:
                    return
            self._flush()
            while self._forest.tags[self._open[-1]] != tag:
                self._close()
            self._forest.ended.append(self._open[-1])
            self._close()
        elif tag == "p" and not self._unshown:
            self._flush()
            self._break_block()
        elif tag in _INLINE_TAGS:
            # The inline element was flattened, but its end tag closes anything left open inside it.
            while self._unshown and not self._unshown[-1][1]:
                self._close()

    def _close(self) -> str:
        if self._unshown:
            tag, _ = self._unshown.pop()
        elif (tag := self._forest.tags[self._open.pop()]) in _BLOCK_TAGS:
            self._break_block()
            self._in_link = False
        self._open_tags[tag] -= 1
        return tag

    def _break_block(self) -> None:
        self._block += 1
        self._in_sentence = False

    def _flush(self) -> None:
        """Emit the buffered text as a node. Whitespace-only text carries over to the next run."""
        if text := "".join(self._run):
            if not text.isspace():
                self._add(TEXT, {}, text, self._linked)
            self._run, self._linked = [" "] if text.isspace() else [], 0

    def _add(
        self,
        tag: str,
        attributes: dict[str, str],
        text: str = "",
        linked_chars: int = 0,
    ) -> int:
        forest = self._forest
        forest.parents.append(self._open[-1] if self._open else -1)
        forest.depths.append(forest.depths[self._open[-1]] + 1 if self._open else 0)
        forest.tags.append(tag)
        forest.attributes.append(attributes)
        forest.texts.append(text)
        forest.linked_chars.append(linked_chars)
        forest.blocks.append(self._block)
        return len(forest.tags) - 1


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse an element's attributes, adding ``hidden`` if ARIA or an inline style hides it."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(raw_attributes)
    }
    if attributes.get("aria-hidden") == "true" or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    ):
        attributes["hidden"] = ""
    return attributes


def _is_embedded_widget(tag: str, attributes: dict[str, str]) -> bool:
    has_widget_marker = "hidden" in attributes or (
        "class" in attributes and is_inline_insert(attributes)
    )
    return tag not in _VOID_TAGS and (tag in _CONTROL_TAGS or has_widget_marker)
