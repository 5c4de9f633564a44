"""Parse an HTML page into blocks of visible text, each with its DOM path."""

import html
import re
import zlib
from collections import Counter
from itertools import chain, count
from typing import NamedTuple

# Block-level tags, which end the current block: text elements and structural containers.
TEXT_TAGS = """
    address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p
    pre summary ul
""".split()
CONTAINER_TAGS = """
    article aside body button center details dialog div fieldset footer form header html main menu
    nav search section table tbody td tfoot th thead tr
""".split()

# Semantic tags that identify the role of a page section.
LANDMARKS = {
    "main": ["<article>", "<main>"],
    "menu": ["<nav>", "<menu>"],
    "header": ["<header>"],
    "footer": ["<footer>"],
    "sidebar": ["<aside>"],
    "notice": ["<dialog>"],
    "advert": [],
    "form": ["<form>", "<button>", "<search>"],
    "comments": [],
}
BOILERPLATE_ROLES = [role for role in LANDMARKS if role != "main"]

# Keywords in class, id and role attributes that identify the same roles.
ROLE_WORDS = {
    "main": "article body content entry main post story text".split(),
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pagination toolbar".split(),
    "header": "banner header masthead topbar".split(),
    "footer": "colophon contentinfo copyright foot footer legal".split(),
    "sidebar": "aside complementary related share side sidebar social widget".split(),
    "notice": "alert consent cookie cookies dialog modal notice popup".split(),
    "advert": "ad ads advert advertisement promo sponsor sponsored".split(),
    "form": "form login newsletter search signup subscribe".split(),
    "comments": "comment comments discussion replies reply".split(),
}

# A path is a bitmask: one bit per tag and role word above, plus hash buckets for all other words.
# Bit 0 is set when the innermost element with a role is marked as main text.
INSIDE_MAIN = 1
_PATH_MARKERS = [
    "",
    *(f"<{tag}>" for tag in TEXT_TAGS + CONTAINER_TAGS),
    *chain(*ROLE_WORDS.values()),
]
_MARKER_TO_BIT = {marker: bit for bit, marker in enumerate(_PATH_MARKERS)}
_SHARED_BITS = 32
PATH_BITS = len(_PATH_MARKERS) + _SHARED_BITS

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)

# Opening one of these tags implicitly closes an open sibling.
_SIBLINGS = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_SIBLINGS |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(
    ("dd", "dt"), {"dd", "dt"}
)

# Matches text and the markup after it. Every branch accepts end of input, to avoid backtracking.
_TOKEN_PATTERN = re.compile(
    r"""((?:[^<]++|<(?![a-z/!?]))*+)
    (?: <(script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\2[^>]*+>?|\Z)
      | <(/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
      | <!--(?:-?>|.*?(?:--!?>|\Z))
      | <[^>]*+>?
      | \Z )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """Text between block-level tags, with its path bitmask, link density and container id."""

    text: str
    path: int
    linked: float
    container: int


def encode_path(*markers: str) -> int:
    """Encode tags (written as `<p>`) and attribute words as a path bitmask."""
    bits = {
        _MARKER_TO_BIT.get(
            m, len(_PATH_MARKERS) + zlib.crc32(m.encode()) % _SHARED_BITS
        )
        for m in markers
    }
    return sum(1 << bit for bit in bits)


def encode_roles(*roles: str) -> int:
    """Return the bitmask of all landmarks and keywords for the given roles."""
    return encode_path(
        *(marker for role in roles for marker in LANDMARKS[role] + ROLE_WORDS[role])
    )


_TAG_PATHS = {tag: encode_path(f"<{tag}>") for tag in TEXT_TAGS + CONTAINER_TAGS}
_CONTAINERS = frozenset(CONTAINER_TAGS)
_MAIN_ROLE = encode_roles("main")
_OTHER_ROLES = encode_roles(*BOILERPLATE_ROLES)


def extend_path(path: int, marker_bits: int) -> int:
    """Add a child element's marker bits to the path and update the `INSIDE_MAIN` flag."""
    if marker_bits & _OTHER_ROLES:
        return (path | marker_bits) & ~INSIDE_MAIN
    return path | marker_bits | (INSIDE_MAIN if marker_bits & _MAIN_ROLE else 0)


def parse_blocks(page: str | None) -> list[Block]:
    """Return a page's blocks in order, with HTML entities decoded and whitespace collapsed.

    Scripts, styles, comments and hidden elements are skipped. Missing and unmatched end tags are
    tolerated. Runs in time linear in the length of the page.
    """
    parser = _BlockParser()
    for text, _, closing_slash, tag, attributes in _TOKEN_PATTERN.findall(
        (page or "").removeprefix("\ufeff")
    ):
        if text:
            parser.add_text(text)
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Tracks buffered text and a stack of open elements as (tag, path, visible, container id)."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [("", 0, True, 0)]
        self._open_tags = Counter()
        self._numbers = count(1)
        self._pieces = []
        self._linked = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if self._stack[-1][2]:
            self._pieces.append(_decode_entities(text) if "&" in text else text)
            self._linked += len(text) * self._in_link

    def open(self, tag: str, attributes: str) -> None:
        if tag in _TAG_PATHS:
            self.end_block()
            if self._open_tags["p"] and tag != "button":
                self._pop("p")
            while self._stack[-1][0] in _SIBLINGS.get(tag, ()):
                self._pop(self._stack[-1][0])
            skip_attributes = tag in ("html", "body") or not attributes
            attribute_bits, is_visible = (
                (0, True) if skip_attributes else _parse_attributes(attributes)
            )
            self._push(tag, _TAG_PATHS[tag] | attribute_bits, is_visible)
        elif tag == "a":
            self._in_link = True
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag not in _VOID_TAGS and not attributes.endswith("/"):
            if (
                tag in _SKIPPED_TAGS
                or self._open_tags[tag]
                or not _parse_attributes(attributes)[1]
            ):
                self._push(tag, 0, False)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            if tag in _TAG_PATHS:
                self.end_block()
                self._in_link = False
            self._pop(tag)

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                _, path, _, container_id = self._stack[-1]
                self.blocks.append(
                    Block(text, path, min(1, self._linked / len(text)), container_id)
                )
            self._pieces, self._linked = [], 0

    def _push(self, tag: str, marker_bits: int, is_visible: bool) -> None:
        _, path, parent_visible, container_id = self._stack[-1]
        container_id = next(self._numbers) if tag in _CONTAINERS else container_id
        self._stack.append(
            (
                tag,
                extend_path(path, marker_bits),
                parent_visible and is_visible,
                container_id,
            )
        )
        self._open_tags[tag] += 1

    def _pop(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._stack.pop()[0]
            self._open_tags[closed_tag] -= 1


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return the path bitmask for an element's class, id and role, and whether it is visible."""
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or _HIDDEN_STYLE_PATTERN.search(
        values.get("style", "").lower()
    )
    return (
        encode_path(*map(str.lower, _NAME_WORD_PATTERN.findall(names))),
        not is_hidden,
    )


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating numeric ones to stay within Python's integer digit limit."""
    return html.unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )
