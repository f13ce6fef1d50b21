"""Infer an HTML element's purpose from its class, id and role attributes."""

import re
from functools import lru_cache
from typing import NamedTuple

# Keywords that indicate boilerplate, and keywords that indicate an article or its surrounding content area.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead menu modal
    nav navigation newsletter notice pager pagination popup promo related replies reply respond share sharing sidebar
    signup social sponsor sponsored subscribe toolbar widget""".split()
)
STORY_WORDS = frozenset("article entry post story".split())
ARTICLE_WORDS = STORY_WORDS | {"content", "main"}
# Labels such as sticky-header appear on headers, but also on the wrapper of a page that has one.
FIXED_POSITION_WORDS = frozenset(("fixed", "sticky"))

# A keyword may have a position prefix or a layout suffix with no separator, as in topnav and commentlist.
_COMPOUND_LABEL = re.compile(
    "(?:top|bottom|left|right|side|main|sub|site|page|global|user|reader)?"
    f"({'|'.join(sorted(BOILERPLATE_WORDS | ARTICLE_WORDS | FIXED_POSITION_WORDS))})"
    "(?:area|bar|block|body|box|container|links|list|section|slot|unit|wrap|wrapper)?"
)
# Modifiers such as has-sidebar or comments-open describe adjacent or nested content, not the element itself.
_MODIFIER_LABEL = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S+|(?<!\S)\S+[-_](?:open|closed|enabled|disabled|free)(?!\S)"
)
# The number in a grid column class is its width, which distinguishes an article from the adjacent column.
_GRID_COLUMN = re.compile(r"(?:col|grid|span|small|medium|large)[-_a-z]*\d\d?")


class Labels(NamedTuple):
    """An element's recognised keywords (``words``) and its path segment (``step``), comparable across a host's pages."""

    words: frozenset[str]
    step: str


@lru_cache(maxsize=1024)
def read_labels(tag: str, classes: str, element_id: str, role: str) -> Labels:
    """Extract an element's keywords and its path segment: the tag and classes with serial numbers stripped.

    A ``div`` or ``td`` without a class uses its id, unless the id contains a digit and so may vary between pages.
    Heading ids are ignored because they only repeat the heading text.
    """
    labels = (
        f"{classes} {role}"
        if re.fullmatch("h[1-6]", tag)
        else f"{classes} {element_id} {role}"
    )
    kebab_case = re.sub("(?<=[a-z])(?=[A-Z])", "-", labels).lower()
    matches = map(
        _COMPOUND_LABEL.fullmatch,
        re.findall("[a-z]+", _MODIFIER_LABEL.sub("", f"{kebab_case} {labels.lower()}")),
    )

    normalised_classes = {
        name if _GRID_COLUMN.fullmatch(name) else re.sub(r"\d+", "", name)
        for name in classes.lower().split()
    }
    segment = ".".join([tag, *sorted(normalised_classes - {""})])
    if segment in ("div", "td") and re.fullmatch(r"\D+", element_id):
        segment += f"#{element_id.lower()}"
    return Labels(frozenset(match[1] for match in matches if match), segment)
