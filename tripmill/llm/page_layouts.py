"""Generate labelled pages for training the block classifier without manual annotation.

Some pages identify their main content with semantic markup, which provides labels for their blocks.
Their paragraphs are also reused in synthetic layouts with fewer markup hints and different
boilerplate, so that the classifier learns to recognise an article from its text and context.
"""

from itertools import count
from random import Random

from tripmill.llm.html_blocks import (
    CONTAINER_TAGS,
    BOILERPLATE_ROLES,
    INSIDE_MAIN,
    LANDMARKS,
    ROLE_WORDS,
    Block,
    extend_path,
    encode_path,
    encode_roles,
)

LabelledPage = list[tuple[Block, bool]]

# Common phrases for each boilerplate role.
_BOILERPLATE_PHRASES = {
    "menu": ["Home", "News", "About us", "Contact", "Next page", "Skip to content"],
    "header": ["Sign in", "Welcome to our site", "Menu"],
    "footer": ["© All rights reserved.", "Privacy policy", "Terms of use"],
    "sidebar": ["Related articles", "Most read", "Share this", "Read more"],
    "notice": [
        "We use cookies to improve your experience.",
        "Accept all",
        "Enable JavaScript",
    ],
    "advert": ["Advertisement", "Sponsored", "Buy now and save"],
    "form": ["Subscribe to our newsletter", "Email address", "Search", "Submit"],
    "comments": ["Comments", "Leave a reply", "Reply", "Posted by a reader"],
}

# A whole page may be wrapped in a form, or in an element with a name like `has-sidebar`.
_WRAPPERS = [("<form>",), ("<form>", "form"), ("<div>", "sidebar"), ("<div>", "nav")]

_ARTICLE_PATH = encode_path(*LANDMARKS["main"])
_HEADLINE_PATH = encode_path("<article>", "<h1>")
_HEADER_PATH = encode_path("<header>", "header")
_BOILERPLATE_PATH = encode_roles(*BOILERPLATE_ROLES)
_WRAPPER_PATH = encode_path(*(marker for markers in _WRAPPERS for marker in markers))
_CONTAINER_PATH = encode_path(*(f"<{tag}>" for tag in CONTAINER_TAGS))

_LIST_ITEM = ("<ul>", "<li>")
_TABLE_CELL = ("<table>", "<tbody>", "<tr>", "<td>")
_OTHER_ELEMENTS = [
    *[(f"<h{level}>",) for level in range(2, 7)],
    _LIST_ITEM,
    ("<ol>", "<li>"),
    ("<dl>", "<dt>"),
    ("<dl>", "<dd>"),
    _TABLE_CELL,
    ("<table>", "<thead>", "<tr>", "<th>"),
    ("<table>", "<caption>"),
    ("<figure>", "<figcaption>"),
    ("<details>", "<summary>"),
    ("<blockquote>",),
    ("<blockquote>", "<p>"),
    ("<section>", "<p>"),
    ("<div>", "<p>"),
    ("<pre>",),
]


def label_by_landmarks(blocks: list[Block]) -> LabelledPage:
    """Label blocks using HTML landmarks. Return an empty list if no block is main content."""

    def is_main_content(path: int) -> bool:
        exempt_mask = _HEADER_PATH if path & _HEADLINE_PATH == _HEADLINE_PATH else 0
        exempt_mask |= _WRAPPER_PATH if path & INSIDE_MAIN else 0
        return (
            bool(path & _ARTICLE_PATH) and not path & _BOILERPLATE_PATH & ~exempt_mask
        )

    page = [(block, is_main_content(block.path)) for block in blocks]
    return page if any(is_main for _, is_main in page) else []


class LayoutGenerator:
    """Generates synthetic pages with random layouts from the given paragraphs."""

    def __init__(self, paragraphs: list[str], seed: int):
        self._paragraphs = paragraphs
        self._random = Random(seed)
        self._numbers = count()

    def page(self) -> LabelledPage:
        """Generate a page of leading boilerplate, usually an article, and trailing boilerplate."""
        root_path = encode_path("<html>", "<body>") if self._chance(0.9) else 0
        if self._chance(0.4):
            root_path |= encode_path(
                *self._pick([("<div>", self._name()), ("<div>",), _TABLE_CELL])
            )
        hint_prob = self._pick([0, 0.6, 1, 1])
        if hint_prob == 1 and self._chance(0.15):
            root_path |= encode_path(*self._pick(_WRAPPERS))
        column_path = (
            extend_path(root_path, self._holder(hint_prob))
            if self._chance(0.3)
            else root_path
        )
        leading_roles = ["notice", "header", "menu", "advert", "sidebar"]
        page = self._some_furniture(leading_roles, root_path, column_path, hint_prob)
        if self._chance(0.95):
            page += self._article(
                extend_path(column_path, self._holder(hint_prob)), hint_prob
            )
        trailing_roles = [
            "advert",
            "comments",
            "form",
            "sidebar",
            "menu",
            "footer",
            "notice",
        ]
        return page + self._some_furniture(
            trailing_roles, root_path, column_path, hint_prob
        )

    def _holder(self, hint_prob: float) -> int:
        """Encode an article container that has a role hint with probability `hint_prob`."""
        generic_path = (
            encode_path(*self._pick([("<div>",), ("<div>",), ("<section>",), ()]))
            | self._styling()
        )
        if not self._chance(hint_prob):
            return generic_path
        if self._chance(0.45):
            return encode_path(self._pick(LANDMARKS["main"]))
        return generic_path | encode_path(
            *self._random.sample(ROLE_WORDS["main"], self._pick([1, 1, 2]))
        )

    def _article(self, path: int, hint_prob: float) -> LabelledPage:
        page, article_container_id = [], next(self._numbers)

        def add_block(text: str, element_path: int, link_density: float = 0) -> None:
            container_id = (
                next(self._numbers)
                if element_path & _CONTAINER_PATH
                else article_container_id
            )
            page.append(
                (
                    Block(
                        text,
                        extend_path(path, element_path),
                        link_density,
                        container_id,
                    ),
                    True,
                )
            )

        if self._chance(0.85):
            in_header = path & encode_path("<article>") and self._chance(0.3)
            add_block(
                self._prose(12), encode_path("<h1>", *["<header>"] * bool(in_header))
            )
        default_tags = self._pick([("<p>",)] * 6 + [("<div>",), ()])
        for _ in range(self._pick([1, 1, 2, 3, 5, 8, 13, 21])):
            if self._chance(0.8):
                text, tags = self._pick(self._paragraphs), default_tags
            else:
                text, tags = self._prose(self._pick([4, 12, 60])), self._pick(
                    _OTHER_ELEMENTS
                )
            link_density = self._random.random() ** 3 if self._chance(0.2) else 0
            add_block(text, encode_path(*tags) | self._styling(), link_density)
            if self._chance(0.15 * hint_prob):
                page += self._furniture(
                    self._pick(BOILERPLATE_ROLES), path, declared=True
                )
        return page

    def _some_furniture(
        self, roles: list[str], root_path: int, column_path: int, hint_prob: float
    ) -> LabelledPage:
        page = []
        density = self._pick([0, 0.3, 0.5, 0.5, 0.7])
        for role in roles:
            if self._chance(density):
                declared = self._chance(hint_prob)
                parent_path = (
                    column_path if declared and self._chance(0.5) else root_path
                )
                page += self._furniture(role, parent_path, declared)
        return page

    def _furniture(self, role: str, parent_path: int, declared: bool) -> LabelledPage:
        """Generate boilerplate. Unless `declared`, only links, text and position identify it."""
        markers = self._pick([["<div>"], ["<div>"], ["<section>"], []])
        if declared and LANDMARKS[role] and self._chance(0.4):
            markers = [self._pick(LANDMARKS[role])]
        elif declared:
            markers.append(self._pick(ROLE_WORDS[role]))
        path = extend_path(parent_path, encode_path(*markers) | self._styling())
        if (
            declared
            and not path & _WRAPPER_PATH & _BOILERPLATE_PATH
            and self._chance(0.25)
        ):
            path = extend_path(
                path, encode_path(self._pick(["<article>", *ROLE_WORDS["main"]]))
            )
        has_links = (
            role == "menu"
            or role in ("sidebar", "footer", "advert")
            and self._chance(0.5)
        )
        page, container_id = [], next(self._numbers)
        if has_links and self._chance(0.3):
            link_text = " | ".join(
                self._prose(2) for _ in range(self._random.randint(2, 8))
            )
            return [
                (
                    Block(link_text, path, self._random.uniform(0.5, 1), container_id),
                    False,
                )
            ]
        leaf_tags = (
            _LIST_ITEM
            if has_links and self._chance(0.7)
            else self._pick([("<p>",), ()])
        )
        for position in range(
            self._random.randint(1, 6 if has_links or role == "comments" else 2)
        ):
            is_author = role == "comments" and position % 2 == 0 and self._chance(0.8)
            container_id = next(self._numbers) if is_author else container_id
            allow_long_text = declared or role == "comments"
            text = self._prose(
                5
                if has_links or is_author
                else self._pick([15, 15 + 185 * allow_long_text])
            )
            if self._chance(0.25):
                text = self._pick(
                    _BOILERPLATE_PHRASES[role]
                ) + f" {text}" * self._chance(0.5)
            tags = (
                self._pick([("<h1>",), *_OTHER_ELEMENTS])
                if self._chance(0.15)
                else leaf_tags
            )
            page.append(
                (
                    Block(
                        text, path | encode_path(*tags), float(has_links), container_id
                    ),
                    False,
                )
            )
        return page

    def _prose(self, max_words: int) -> str:
        return " ".join(
            self._pick(self._paragraphs).split()[: self._random.randint(1, max_words)]
        )

    def _styling(self) -> int:
        return encode_path(self._name()) if self._chance(0.3) else 0

    def _name(self) -> str:
        return f"style{self._random.randrange(1000)}"

    def _pick(self, options: list):
        return self._random.choice(options)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
