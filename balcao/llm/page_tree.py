"""Lenient HTML parser that builds a tree of block elements with text runs as leaves."""

import re
from collections import defaultdict
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Inline elements do not break a text run, void elements have no end tag, and non-text elements never render as prose.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist math noscript object select svg template video".split()
)
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dd dt td th pre blockquote caption figcaption".split()
)
# Tags, ARIA roles, and class or id keywords that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner "
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar search "
    "masthead footer contentinfo copyright sidebar complementary widget related recommended share sharing social "
    "comment comments reply replies cookie cookies consent gdpr notice alert dialog modal popup "
    "newsletter subscribe signup login".split()
)

_ATTRIBUTE_LIST_PATTERN = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (script|style|textarea|title|iframe)(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
            | (/?)([a-z][^\s/>]*)({_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)
            | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}


class ElementKind(NamedTuple):
    """An element's classification. Tree alignment only matches elements of the same kind."""

    tag: str
    name: str = ""
    unseen: bool = False
    furniture: bool = False
    header: bool = False
    article: bool = False
    main: bool = False


TEXT_KIND = ElementKind("#text")


class Node:
    """A block element or text run. ``shape`` is a structural hash that ignores consecutive repeats of a child."""

    __slots__ = ("kind", "children", "text", "linked", "size", "headed", "shape")

    def __init__(self, kind: ElementKind, text: str = "", link_chars: int = 0) -> None:
        self.kind = kind
        self.text = text
        self.linked = link_chars
        self.children: list[Node] = []
        self.size, self.shape = len(text), 0
        self.headed = kind.main or kind.tag == "h1"


def parse(html: str) -> Node:
    """Parse a page into a tree, dropping scripts, styles, comments, hidden elements and elements without text."""
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            builder.text(html[position : markup.start()])
        position = markup.end()
        _, closing_slash, tag, attributes = markup.groups()
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(html[position:])
    return builder.finish()


class _OpenElement(NamedTuple):
    tag: str
    block: Node
    owns_block: bool
    muted: bool
    in_link: bool
    embedded: bool


class _TreeBuilder:
    def __init__(self) -> None:
        self._stack = [
            _OpenElement("#page", Node(ElementKind("#page")), True, False, False, False)
        ]
        # Track the stack positions of open blocks, and of open elements by tag, to avoid scanning the stack.
        self._block_depths = [0]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._run: list[str] = []
        self._linked = 0

    def text(self, raw_text: str) -> None:
        top = self._stack[-1]
        if not top.muted:
            self._run.append(text := unescape(raw_text))
            self._linked += len(text.strip()) if top.in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        kind = _classify_element(tag, attributes)
        is_inline = (
            tag in INLINE_TAGS or tag in NON_TEXT_TAGS or self._stack[-1].embedded
        )
        if tag in VOID_TAGS or is_inline and attributes.endswith(("'/", '"/', " /")):
            self.text(" " if tag in ("br", "hr") else "")
            return
        while not is_inline and (
            (block_tag := self._stack[-1].block.kind.tag) == "p"
            or block_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.end(block_tag)
        if tag == "a":
            self.end(tag)
        top = self._stack[-1]
        self._depths[tag].append(len(self._stack))
        if is_inline:
            skip_text = top.muted or kind.unseen or kind.furniture
            in_link = top.in_link or tag == "a" and "href" in attributes
            self._stack.append(
                _OpenElement(
                    tag,
                    top.block,
                    False,
                    skip_text,
                    in_link,
                    top.embedded or tag in NON_TEXT_TAGS,
                )
            )
        else:
            self._end_run()
            self._block_depths.append(len(self._stack))
            self._stack.append(
                _OpenElement(
                    tag, Node(kind), True, top.muted or kind.unseen, top.in_link, False
                )
            )

    def end(self, tag: str) -> None:
        if not (depths := self._depths.get(tag)):
            self.text("" if tag in INLINE_TAGS else " ")
        elif (
            tag not in INLINE_TAGS or tag == "a" or depths[-1] > self._block_depths[-1]
        ):
            self._close_from(depths[-1])

    def finish(self) -> Node:
        self._close_from(1)
        self._end_run()
        return finalize_node(self._stack[0].block)

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            if self._stack[-1].owns_block:
                self._end_run()
                self._block_depths.pop()
            closed = self._stack.pop()
            self._depths[closed.tag].pop()
            if closed.owns_block and closed.block.children:
                self._stack[-1].block.children.append(finalize_node(closed.block))

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._stack[-1].block.children.append(
                    Node(TEXT_KIND, text, self._linked)
                )
            self._run, self._linked = [], 0


def finalize_node(node: Node) -> Node:
    """Set ``size``, ``headed`` and ``shape`` from the children and return ``node``. Call after adding all children."""
    child_shapes = []
    for child in node.children:
        node.size += child.size
        node.headed |= child.headed
        if not child_shapes or child_shapes[-1] != child.shape:
            child_shapes.append(child.shape)
    node.shape = hash((node.kind, *child_shapes))
    return node


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> ElementKind:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = attrs.get("class", "")
    role = attrs.get("role", "").lower()
    words = {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(
            f"{classes} {attrs.get('id', '')} {role}"
        )
    }
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    return ElementKind(
        tag,
        name="".join(_NAME_WORD_PATTERN.findall(classes.strip().partition(" ")[0])),
        unseen=tag in NON_TEXT_TAGS or bool(is_hidden),
        furniture=tag in BOILERPLATE_TAGS or not words.isdisjoint(BOILERPLATE_WORDS),
        header=tag == "header" or "header" in words,
        article="article" in (tag, role) or attrs.get("itemprop") == "articleBody",
        main="main" in (tag, role),
    )
