"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Sentence patterns match normalised text: lowercase words and version numbers separated by single spaces,
with the ``EQUIVALENT_PHRASES`` replacements applied. A rule is a pattern over sentence identifiers.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)
PUBLIC_DOMAIN, PERMISSIVE, WEAK_COPYLEFT, COPYLEFT, RESTRICTED, PROPRIETARY = CATEGORIES

# Keywords that mark a sentence as legal text, which should be reviewed if no pattern matches it.
LEGAL_WORDS = (
    *(
        "licen",
        "copyright",
        "rights",
        "permi",
        "warrant",
        "redistribut",
        "liab",
        "endorse",
    ),
    *("domain", "commons", "gpl", "cc by", "cc-by", "cc0", "advertising materials"),
)

# Phrases that introduce a licence grant.
GRANT_PHRASES = (
    r"\b(?:licensed|released|distributed|published|available|provided|modify it) under|\bgoverned by",
    r"\bsubject to(?= the terms of)|\bspdx license identifier|^license(?= )",
)

# (pattern, canonical form) pairs for equivalent spellings. Removing a phrase must not merge adjacent words.
EQUIVALENT_PHRASES = (
    (r"\blicenc", "licens"),
    (r"\b(?:gnu )?affero (?:general public license|gpl)", "agpl"),
    (r"\b(?:gnu )?(?:lesser|library) (?:general public license|gpl)", "lgpl"),
    (r"\b(?:gnu )?general public license", "gpl"),
    (r"\bmozilla public license", "mpl"),
    (r"\beclipse public license", "epl"),
    (r"\bcreative commons attribution", "cc by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
    (r" as published by the free software foundation(?: either)?\b", ""),
    (r"\bgnu |\b(?:version |v ?)(?=\d)", ""),
    (r"(?<=gpl)v(?=\d)", " "),
    (r"(?<=\d)\.0\b", ""),
    *[(phrase, "grant") for phrase in GRANT_PHRASES],
)


class Rule(NamedTuple):
    """A licence rule. ``sentences`` lists identifiers in order; ``a|b`` matches either, and ``a?`` is optional."""

    licence: str
    category: str
    sentences: str


_GNU_LICENCES = {
    **dict.fromkeys(("GPL-2.0", "GPL-3.0", "AGPL-3.0"), COPYLEFT),
    **dict.fromkeys(("LGPL-2.1", "LGPL-3.0"), WEAK_COPYLEFT),
}
_CC_TERMS = {
    "BY": PERMISSIVE,
    "BY-SA": COPYLEFT,
    **dict.fromkeys(("BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"), RESTRICTED),
}
# Licences that a single sentence can grant by name, keyed by SPDX identifier.
_NAMED_LICENCES = {
    **dict.fromkeys(("CC0-1.0", "Unlicense"), PUBLIC_DOMAIN),
    **dict.fromkeys(
        ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "Zlib"), PERMISSIVE
    ),
    **dict.fromkeys(("MPL-2.0", "EPL-1.0", "EPL-2.0"), WEAK_COPYLEFT),
    **_GNU_LICENCES,
    **{
        f"CC-{terms}-{version}": category
        for terms, category in _CC_TERMS.items()
        for version in ("2.0", "3.0", "4.0")
    },
}
# Title patterns that match the start of full licence texts.
_TITLES = (
    ("CC0-1.0", PUBLIC_DOMAIN, "cc0 1 universal$"),
    ("Apache-2.0", PERMISSIVE, "apache license 2 january 2004"),
    ("LGPL-2.0", WEAK_COPYLEFT, "lgpl 2 june 1991"),
    ("LGPL-2.1", WEAK_COPYLEFT, r"lgpl 2\.1 february 1999"),
    ("LGPL-3.0", WEAK_COPYLEFT, "lgpl 3 29 june 2007"),
    ("GPL-1.0", COPYLEFT, "gpl 1 february 1989"),
    ("GPL-2.0", COPYLEFT, "gpl 2 june 1991"),
    ("GPL-3.0", COPYLEFT, "gpl 3 29 june 2007"),
    ("AGPL-3.0", COPYLEFT, "agpl 3 19 november 2007"),
    ("GFDL-1.2", COPYLEFT, r"free documentation license 1\.2 november 2002"),
    ("GFDL-1.3", COPYLEFT, r"free documentation license 1\.3 3 november 2008"),
)


def _grant_pattern(licence: str) -> str:
    """Build a regex for a sentence that grants ``licence`` by name, excluding negated grants."""
    name_pattern = "(?: license)? ".join(
        licence.lower().removesuffix(".0").replace(".", r"\.").split("-")
    )
    return rf"grant\b(?<!\wgrant|not grant|never grant|no longer grant).{{0,80}}? {name_pattern}(?![\w.])"


SENTENCE_PATTERNS = {
    **{f"grant:{licence}": _grant_pattern(licence) for licence in _NAMED_LICENCES},
    **{f"title:{licence}": f"^{title}" for licence, _, title in _TITLES},
    "sample_holder": r"copyright c (?:year|yyyy|19yy) name of author",
    "or_later": r"\b(?:any later version|gpl [\d.]+ or later)\b",
    "gnu_no_warranty": r"distributed in the hope that it will be useful but without any warranty",
    "gnu_details": r"see the [al]?gpl for more details",
    "gnu_copy": r"you should have received a copy of the [al]?gpl",
    "asf_grant": r"the asf licenses this file to you under the apache license 2\b",
    "apache_compliance": r"you may not use this file except in compliance with the license",
    "apache_copy": r"you may obtain a copy of the license at",
    "apache_as_is": r"is distributed on an as is basis without warranties or conditions of any kind",
    "apache_details": r"see the license for the specific language governing permissions",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": r"the above copyright notice and this permission notice .{0,40}shall be included in all copies",
    "isc_permission": r"permission to use copy modify and (?:or )?distribute this software for any purpose",
    "isc_notice": r"provided that the above copyright notice and this permission notice appear in all copies",
    "bsd_permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "zlib_permission": r"permission is granted to anyone to use this software for any purpose including commercial",
    "boost_permission": r"permission is hereby granted free of charge to any person or organization obtaining a copy",
    "boost_notice": r"the copyright notices in the software and this entire statement",
    "psf_notice": r"provided however that psf s license agreement and psf s notice of copyright",
    "unlicense_release": r"this is free and unencumbered software released into the public domain",
    "public_domain": r"\b(?:dedicated to|placed in|released into|work is in) the public domain",
    "as_is": r"\bsoftware is provided (?:by .{1,120} )?as is\b",
    "not_liable": r"\bin no event (?:shall|will) .{1,120} be (?:held )?liable",
    "rights_reserved": r"\ball rights reserved\b",
    "copyright": r"\bcopyright (?:c|\d{4})\b",
}

# Rules consume sentences in order, so a longer notice must precede any shorter notice it contains.
RULES = (
    Rule(
        "BSD-4-Clause",
        PERMISSIVE,
        "bsd_permission bsd_source bsd_binary bsd_advertising bsd_endorsement as_is? not_liable?",
    ),
    Rule(
        "BSD-3-Clause",
        PERMISSIVE,
        "bsd_permission bsd_source bsd_binary bsd_endorsement as_is? not_liable?",
    ),
    Rule(
        "BSD-2-Clause",
        PERMISSIVE,
        "bsd_permission bsd_source bsd_binary as_is not_liable?",
    ),
    Rule("MIT", PERMISSIVE, "mit_permission mit_notice as_is? not_liable?"),
    Rule("ISC", PERMISSIVE, "isc_permission isc_notice as_is? not_liable?"),
    Rule("0BSD", PERMISSIVE, "isc_permission as_is not_liable?"),
    Rule("Zlib", PERMISSIVE, "as_is not_liable zlib_permission"),
    Rule("BSL-1.0", PERMISSIVE, "boost_permission boost_notice as_is? not_liable?"),
    # The PSF licence quotes the copyright notice within its grant.
    Rule("PSF-2.0", PERMISSIVE, "psf_notice rights_reserved? copyright?"),
    Rule("Unlicense", PUBLIC_DOMAIN, "unlicense_release public_domain"),
    Rule(
        "Apache-2.0",
        PERMISSIVE,
        "asf_grant|grant:Apache-2.0 apache_compliance apache_copy? apache_as_is? apache_details?",
    ),
    # The sample notice at the end of a full licence text names no holder, so it is not an "or later" grant.
    *[
        Rule(licence, category, f"sample_holder copyright grant:{licence} or_later")
        for licence, category in _GNU_LICENCES.items()
    ],
    *[
        Rule(
            f"{licence}-or-later",
            category,
            f"grant:{licence} or_later gnu_no_warranty? gnu_details? gnu_copy?",
        )
        for licence, category in _GNU_LICENCES.items()
    ],
    *[
        Rule(licence, category, f"grant:{licence}")
        for licence, category in _NAMED_LICENCES.items()
    ],
    *[Rule(licence, category, f"title:{licence}") for licence, category, _ in _TITLES],
    Rule("Public-Domain", PUBLIC_DOMAIN, "public_domain"),
    Rule("All-Rights-Reserved", PROPRIETARY, "rights_reserved"),
)
# Optional copyright headers, matched as part of the following notice: a holder may reserve rights, then grant them.
COPYRIGHT_HOLDER_SEQUENCES = ("copyright rights_reserved", "rights_reserved copyright")
