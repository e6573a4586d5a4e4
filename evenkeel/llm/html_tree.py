"""Parse a web page into a tree of block-level elements and their visible text blocks."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags, grouped by their role in the page layout.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup hr li ol p pre summary table tbody tfoot th thead"
    " tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav search section td".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
RAW_TEXT_TAGS = frozenset("iframe noscript script style textarea title".split())
# Open elements that a start tag implicitly closes, innermost first. Any block-level tag also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and keywords in classes, ids and roles, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs"
    " comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer"
    " footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice overlay pager"
    " pagination paywall popup promo recommended related replies reply respond responses search share sharing side"
    " sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Position prefixes and layout suffixes that form compounds with those keywords, such as "topnav" or "cookiebar".
_POSITION_PREFIXES = "bottom global left main page right side site sub top user".split()
_LAYOUT_SUFFIXES = (
    "area bar block box container left links list right slot unit wrap wrapper".split()
)
_COMPOUNDS = {
    compound: word
    for word in sorted(BOILERPLATE_WORDS - {"side"})
    for compound in (
        *(prefix + word for prefix in _POSITION_PREFIXES),
        *(word + suffix for suffix in _LAYOUT_SUFFIXES),
    )
    if compound != "subheader"
}
CONTENT_WORDS = frozenset("article content entry main post story".split())
# Modifier classes such as "has-sidebar" or "tag-social" describe a property of an element, not its role.
_MODIFIER_CLASS = re.compile(r"(?<![^\s_-])(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Matches a comment, a tag (capturing its slash, name and attributes) or a declaration. Each may be truncated at end of
# input, so matching never backtracks. The standard library parser raises errors or takes quadratic time on such pages.
_MARKUP = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
    | <(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    | <(?:[!?/][^>]*+>?|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"(?=</{tag}\b)|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# Python refuses to parse integers with thousands of digits. Eight digits already exceed the maximum code point.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element; ``words`` holds the tokens from its classes, id and role."""

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    words: frozenset[str] = frozenset()


class Block(NamedTuple):
    """A run of text uninterrupted by block-level tags, with whitespace collapsed."""

    text: str
    link_chars: int
    owner: Element


class Page(NamedTuple):
    """A page's elements and text blocks, both in document order. The first element is the root."""

    elements: list[Element]
    blocks: list[Block]


class _OpenTag(NamedTuple):
    tag: str
    element: Element
    in_link: bool
    is_unread: bool


def parse_page(html: str) -> Page:
    """Parse any string as HTML, tolerating unclosed, unmatched and arbitrarily nested tags."""
    html = _LONG_REFERENCE.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        (slash, tag, attributes), position = markup.groups(""), markup.end()
        tag = tag.lower()
        is_self_closing = attributes.endswith("/")
        if slash:
            builder.end(tag)
        elif tag in RAW_TEXT_TAGS:
            position = (
                position
                if is_self_closing
                else _RAW_TEXT_END[tag].search(html, position).end()
            )
        elif tag and not (is_self_closing and tag in IGNORED_TAGS):
            builder.start(
                tag,
                {
                    name.lower(): value.strip("\"'")
                    for name, value in _ATTRIBUTE.findall(attributes)
                },
            )
    builder.add_text(html[position:])
    builder.end_block()
    return builder.page


class _TreeBuilder:
    def __init__(self):
        self.page = Page([Element("")], [])
        self._stack = [_OpenTag("", self.page.elements[0], False, False)]
        # Maps each tag to the stack indices where it is open.
        self._open = defaultdict(list)
        self._pieces = []
        self._link_chars = 0
        self._after_break = False

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        is_block = tag in PROSE_TAGS or tag in CONTAINER_TAGS
        if is_block:
            for implied_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self._stack[-1].element.tag == implied_tag:
                    self.end(implied_tag)
            self.end_block()
        elif tag == "br":
            self._break_line()
        if tag in VOID_TAGS:
            return

        if tag in HEADINGS:
            # A heading's id is only a link anchor that repeats its text.
            attributes.pop("id", None)
        words = _extract_name_words(attributes)
        parent = self._stack[-1]
        element = parent.element
        is_ignored = parent.is_unread or tag in IGNORED_TAGS or _is_hidden(attributes)
        if is_block:
            element = Element(tag, parent.element, attributes.get("class", ""), words)
            self.page.elements.append(element)
        elif tag != "html" and not self._open["code"] and not self._open["pre"]:
            is_ignored |= not words.isdisjoint(BOILERPLATE_WORDS)
        self._open[tag].append(len(self._stack))
        self._stack.append(
            _OpenTag(
                tag,
                element,
                parent.in_link or (tag == "a" and "href" in attributes),
                is_ignored,
            )
        )

    def end(self, tag: str) -> None:
        """Close a tag and its open descendants. As in a browser, a formatting-only tag never closes a block."""
        if not self._open[tag]:
            return
        stack_index = self._open[tag][-1]
        parent, open_tag = self._stack[stack_index - 1 : stack_index + 1]
        if (
            open_tag == parent._replace(tag=tag)
            and open_tag.element is not self._stack[-1].element
        ):
            return
        while len(self._stack) > stack_index:
            if self._stack[-1].element is not self._stack[-2].element:
                self.end_block()
            self._open[self._stack.pop().tag].pop()

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].is_unread:
            self._pieces.append(text := unescape(raw_text))
            self._after_break &= text.isspace()
            if self._stack[-1].in_link:
                self._link_chars += len(text.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.page.blocks.append(
                Block(text, min(self._link_chars, len(text)), self._stack[-1].element)
            )
        self._pieces, self._link_chars = [], 0

    def _break_line(self) -> None:
        """Treat a single line break as whitespace, and two consecutive ones as a paragraph break."""
        if self._after_break:
            self.end_block()
        self._pieces.append(" ")
        self._after_break = True


def _extract_name_words(attributes: dict[str, str]) -> frozenset[str]:
    names = " ".join(
        attributes[name]
        for name in ("class", "id", "role", "itemprop")
        if name in attributes
    )
    words = (
        map(str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names)))
        if names
        else ()
    )
    return frozenset(_COMPOUNDS.get(word, word) for word in words)


def _is_hidden(attributes: dict[str, str]) -> bool:
    if "style" in attributes and _HIDDEN_STYLE.search(attributes["style"]):
        return True
    return "hidden" in attributes or attributes.get("aria-hidden") == "true"
