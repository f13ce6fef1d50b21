"""Parse an HTML page into containers and text blocks, and score each container as a main content candidate."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh64_intdigest

from funnelmill.llm.page_labels import (
    ARTICLE_WORDS,
    BOILERPLATE_WORDS,
    FIXED_POSITION_WORDS,
    STORY_WORDS,
    read_labels,
)

# HTML tag categories: possible article containers, block-level elements, and void elements (no end tag).
CONTAINER_TAGS = frozenset("main article section div td".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address aside blockquote body caption center dd details dialog dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li menu nav ol p pre summary table th tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements implicitly closed by a sibling with the same tag, elements with no readable content, and boilerplate.
IMPLICITLY_CLOSED_TAGS = frozenset("p li dd dt td th tr".split())
NON_CONTENT_TAGS = frozenset(
    """title script style noscript noframes template iframe object svg audio video canvas
    button select datalist textarea""".split()
)
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
HIDING_STYLE = re.compile(
    r"(?<![-\w])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE
)
# Boilerplate that some sites use to wrap the whole page. An article inside it is selected only as a fallback.
WRAPPERS = frozenset(("form", "sidebar"))
FALLBACK_WEIGHT = 1e-6

# Fraction of a container's text score propagated to its parent, which favours the smallest enclosing container.
OUTWARD_SHARE = 0.75
# Maximum number of path segments stored verbatim. The path hash still covers all segments.
MAX_PATH_STEPS = 8


@dataclass(eq=False)
class Container:
    """An element that may contain the article. ``path`` holds the trailing normalised segments of its DOM path.

    ``standing`` is its eligibility given the enclosing boilerplate: fully eligible, fallback only, or excluded.
    ``trail`` is a running hash of all ``depth`` segments.
    """

    parent: "Container | None"
    path: tuple[str, ...]
    weight: float
    is_furniture: bool = False
    standing: float = 1.0
    classes: str = ""
    prose: float = 0.0

    def __post_init__(self):
        self.depth = self.parent.depth + 1 if self.parent else 1
        self.trail = xxh64_intdigest(
            self.path[-1].encode(), seed=self.parent.trail if self.parent else 0
        )

    @property
    def score(self) -> float:
        return self.weight * self.prose

    @property
    def name(self) -> str:
        return ">".join(self.path)

    @property
    def key(self) -> str:
        """Identifier for the full path: ``name``, prefixed with the path hash if the path was truncated."""
        return (
            self.name
            if self.depth <= MAX_PATH_STEPS
            else f"{self.trail:016x}>{self.name}"
        )


class Layout(NamedTuple):
    """A page's containers (parents first) and its text blocks in document order, each with its innermost container."""

    containers: list[Container]
    blocks: list[tuple[Container, str]]

    def text_of(self, selected: list[Container]) -> str:
        """Join the text blocks in the selected containers with blank lines, excluding nested boilerplate."""
        included = set(selected)
        included.update(
            child
            for child in self.containers
            if child.parent in included and not child.is_furniture
        )
        return "\n\n".join(
            text for container, text in self.blocks if container in included
        )


def lay_out(html: str) -> Layout:
    """Parse possibly malformed HTML and score each container by its non-link text.

    As in a browser, an unterminated tag or comment consumes the rest of the page.
    """
    parser = _LayoutParser()
    # HTMLParser raises on unknown marked sections and on character references with thousands of digits.
    html = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html.replace("<![", "<! ["))
    # The trailing space flushes buffered text. Calling close() would reparse unterminated markup in quadratic time.
    parser.feed(re.sub("<!---?>", "<!---->", html).replace("--!>", "-->") + " ")
    parser.end_block()
    for container in reversed(parser.layout.containers[1:]):
        # Treat link-only containers as navigation, regardless of their labels.
        container.is_furniture |= not container.prose and not container.path[
            -1
        ].startswith("td")
        if not container.is_furniture:
            container.parent.prose += container.prose * (
                1 if container.path[-1].startswith("section") else OUTWARD_SHARE
            )
    return parser.layout


def _element_weight(tag: str, words: frozenset[str], eligibility: float) -> float:
    if tag == "article":
        return 2.0 * eligibility
    if tag == "main" or words & ARTICLE_WORDS:
        return 1.5 * eligibility
    return 1.0 if eligibility == 1.0 else 0.0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "style" in attributes
        and bool(HIDING_STYLE.search(attributes["style"]))
    )


class _OpenElement(NamedTuple):
    tag: str
    container: Container
    unseen: bool


class _LayoutParser(HTMLParser):
    def __init__(self):
        super().__init__()
        body = Container(None, ("body",), 1.0)
        self.layout = Layout([body], [])
        self._open = [_OpenElement("", body, False)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS or tag == "br" and self._after_break:
            self.end_block()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in BLOCK_TAGS:
            self._close("p")
        if tag == "a" or tag in IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        attributes = {name: value or "" for name, value in attrs}
        is_named_anchor = (
            tag == "a" and "name" in attributes and "href" not in attributes
        )
        if (
            tag not in VOID_TAGS
            and tag not in ("html", "head", "body")
            and not is_named_anchor
        ):
            self._enter(tag, attributes)

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data):
        if not self._open[-1].unseen:
            self._pieces.append(data)
            # Don't count an article's headline as link text, since it often links to the article itself.
            if self._open_tags["a"] and not (
                self._open_tags["h1"] and self._open_tags["article"]
            ):
                self._link_chars += len(data)
            self._after_break &= data.isspace()

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            container = self._open[-1].container
            container.prose += max(len(text) - 2 * self._link_chars, 0)
            self.layout.blocks.append((container, text))
        self._pieces, self._link_chars = [], 0

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        _, parent, hidden = self._open[-1]
        classes = attributes.get("class", "")
        words, segment = read_labels(
            tag, classes, attributes.get("id", ""), attributes.get("role", "")
        )
        boilerplate = self._furniture(tag, words)
        hidden = (
            hidden
            or tag in NON_CONTENT_TAGS
            or _is_hidden(attributes)
            or bool(boilerplate)
            and tag not in BLOCK_TAGS
        )

        container = parent
        if not hidden and (boilerplate or tag in CONTAINER_TAGS):
            path = (*parent.path[1 - MAX_PATH_STEPS :], segment)
            if boilerplate:
                eligibility = min(
                    parent.standing,
                    (
                        FALLBACK_WEIGHT
                        if boilerplate <= WRAPPERS or words & FIXED_POSITION_WORDS
                        else 0.0
                    ),
                )
                container = Container(
                    parent, path, 0.0, is_furniture=True, standing=eligibility
                )
            else:
                eligibility = 1.0 if tag == "main" else parent.standing
                container = Container(
                    parent,
                    path,
                    _element_weight(tag, words, eligibility),
                    standing=eligibility,
                    classes=classes,
                )
            self.layout.containers.append(container)
        self._open.append(_OpenElement(tag, container, hidden))
        self._open_tags[tag] += 1

    def _furniture(self, tag: str, words: frozenset[str]) -> frozenset[str]:
        """Return the boilerplate categories that apply to an element in its current context.

        Inline elements in code blocks are exempt, since a ``comment`` class there marks part of the code.
        """
        if (
            tag == "main"
            or words
            and (self._open_tags["pre"] or self._open_tags["code"])
            and tag not in BLOCK_TAGS
        ):
            return frozenset()
        categories = (words & BOILERPLATE_WORDS) | ({tag} & BOILERPLATE_TAGS)
        is_article_header = "header" in categories and (
            self._open_tags["article"] or words & STORY_WORDS
        )
        return categories - {"header"} if is_article_header else categories

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._open[-1].tag in BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
