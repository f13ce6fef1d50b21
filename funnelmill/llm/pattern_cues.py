"""Extract required literals (cues) from a regular expression, so a substring prefilter can rule out most texts."""

import re

# Escapes other than the basic classes, inline flags and named groups can change the meaning of subsequent letters.
_UNSUPPORTED_SYNTAX = re.compile(r"\\[^bdswBDSW\W]|\(\?(?![:=!]|<[=!])")
_INNERMOST_GROUP = re.compile(
    r"\((?:\?:|(?P<looks>\?<?[=!]))?(?P<body>[^()]*)\)(?P<optional>[?*{])?"
)


def cues_of(pattern: str) -> set[str]:
    """Return a set of a-z literals such that every match of the pattern contains at least one of them.

    If no required literal can be determined, the set includes the empty string, which matches every text.
    """
    simplified = re.sub(r"\[[^\[\]]+\]", " ", re.sub(r"(?s)\\.|/", " ", pattern))
    if _UNSUPPORTED_SYNTAX.search(pattern) or "[" in simplified or "]" in simplified:
        return {""}
    while _INNERMOST_GROUP.search(simplified):
        simplified = _INNERMOST_GROUP.sub(_extract_group_cues, simplified)
    return set(_extract_branch_cues(simplified).split("/"))


def _extract_group_cues(group: re.Match) -> str:
    return (
        " "
        if group["looks"] or group["optional"]
        else f" {_extract_branch_cues(group['body'])} "
    )


def _extract_branch_cues(alternation: str) -> str:
    """Return the longest cues of each branch, formatted as ``a/b``. Nested groups must already be in that format."""
    branch_candidates = (
        re.findall("[a-z/]+", re.sub("[a-z][?*{]", " ", branch))
        for branch in alternation.split("|")
    )
    return "/".join(
        max(candidates, key=lambda cues: min(map(len, cues.split("/"))), default="")
        for candidates in branch_candidates
    )
