"""Tests for licence detection. The copyright holders in these notices are fictional."""

import re

import pytest

from funnelmill.llm.licence_rules import PERMISSIVE, SENTENCE_PATTERNS, Rule
from funnelmill.llm.licences import scan_licences
from funnelmill.llm.pattern_cues import cues_of
from funnelmill.llm.queries import document_licences
from tests.comparison import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.scale import get_physical_plan

MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software, to deal in it.",
    "The above copyright notice and this permission notice shall be included in all\n * copies of the Software.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
BSD = """# Copyright (c) 2020, Acme Inc. and friends. All rights reserved.
#
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
#
# 1. Redistributions of source code must retain the above copyright notice.
# 2. Redistributions in binary form must reproduce the above copyright notice.
{}#
# THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED."""
NO_ENDORSEMENT_CLAUSE = """# 3. Neither the name of Acme nor others may be used to endorse or promote
#    products derived from this software without permission.
"""
GPL = """// This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General
// Public License as published by the Free Software Foundation, either version {} of the License,
// or (at your option) any later version."""
ADVERTISING_CLAUSE = "# 3. All advertising materials mentioning features or use of this software must display our name.\n"
GPL_TITLE = "      GNU GENERAL PUBLIC LICENSE\n         Version 3, 29 June 2007\n\n"
PLACEHOLDER_COPYRIGHT = "    Copyright (C) <year>  <name of author>\n\n"
ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages. Permission is granted to anyone to use this software for any purpose, including commercial
applications."""
BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software
to use it. The copyright notices in the Software and this entire statement must be included in all copies."""
PSF = """PSF hereby grants a license, provided, however, that PSF's License Agreement and PSF's notice of copyright,
i.e., "Copyright (c) 2001 Acme; All Rights Reserved" are retained."""

NOTICES = {
    "/* Copyright 2021 Ada Quill. All rights reserved.\n *\n * "
    + "\n *\n * ".join(MIT): (["MIT"], "permissive"),
    " ".join(reversed(MIT)): ([], None),
    f"{MIT[0]} The weather was fine. {MIT[1]}": ([], None),
    BSD.format(""): (["BSD-2-Clause"], "permissive"),
    BSD.format(NO_ENDORSEMENT_CLAUSE): (["BSD-3-Clause"], "permissive"),
    BSD.format(ADVERTISING_CLAUSE + NO_ENDORSEMENT_CLAUSE): (
        ["BSD-4-Clause"],
        "permissive",
    ),
    BSD.format("").replace("2020, ", ""): (["BSD-2-Clause"], "permissive"),
    ZLIB: (["Zlib"], "permissive"),
    BOOST: (["BSL-1.0"], "permissive"),
    PSF: (["PSF-2.0"], "permissive"),
    "   Apache License\n Version 2.0, January 2004\n\n TERMS AND CONDITIONS": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\nStatement of Purpose": (
        ["CC0-1.0"],
        "public_domain",
    ),
    "CC0 1.0 Universal is popular. So is the GNU General Public License, version 2, June 1991.": (
        [],
        None,
    ),
    GPL_TITLE + PLACEHOLDER_COPYRIGHT + GPL.format("", 3): (["GPL-3.0"], "copyleft"),
    GPL.format("", 3): (["GPL-3.0-or-later"], "copyleft"),
    GPL.format("Lesser ", 2.1): (["LGPL-2.1-or-later"], "weak_copyleft"),
    "// SPDX-License-Identifier: GPL-2.0-only\nint main;": (["GPL-2.0"], "copyleft"),
    "This code is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "Available under a Creative Commons Attribution-ShareAlike 4.0 Licence.": (
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    "Released under GPLv3. Released under the MIT licence. Released under MIT.": (
        ["GPL-3.0", "MIT"],
        "copyleft",
    ),
    "This is not licensed under the MIT License. We discussed the Apache License, Version 2.0.": (
        [],
        None,
    ),
    f"{prose(1, 220_000)}\nAll rights reserved.": (
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    **dict.fromkeys(EDGE_CASE_TEXTS, ([], None)),
}
STATEMENTS = {
    "All rights reserved.": "All-Rights-Reserved",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Released under the MIT License.": "MIT",
}


def test_query_detects_exactly_the_declared_licences_without_a_shuffle(spark, corpus):
    result_df = document_licences(spark, corpus)
    licences_by_doc = dict(rows_of(result_df, "doc_id", "licences"))
    for doc_id, text in read_stored_rows(corpus, "documents", "doc_id", "text"):
        expected = [
            licence for statement, licence in STATEMENTS.items() if statement in text
        ]
        if expected or not re.search("(?i)licens|rights", text):
            assert licences_by_doc[doc_id] == ",".join(expected)
    assert set(STATEMENTS.values()) <= set(licences_by_doc.values())
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))


def test_identifies_notices_by_sentence_sequence(spark):
    rows = [*enumerate(NOTICES), (None, "License: ISC"), (None, "License: ISC")]
    actual = rows_of(
        scan_licences(with_conflicting_columns(documents(spark, rows))),
        "doc_id",
        "licences",
        "category",
    )
    assert [row[1:] for row in actual] == [
        *NOTICES.values(),
        *[(["ISC"], "permissive")] * 2,
    ]


def test_detects_every_grant_phrase_and_licence_combination(spark):
    verbs = (
        "Released",
        "Distributed",
        "Published",
        "Available",
        "Provided",
        "You may modify it",
    )
    phrases = [
        *[f"{verb} under" for verb in verbs],
        "Governed\n * by",
        "Subject to the terms of",
    ]
    licence_names = [
        name.removeprefix("grant:")
        for name in SENTENCE_PATTERNS
        if name.startswith("grant:")
    ]
    grants = {
        f"{phrase} {name}.": [name] for phrase in phrases for name in licence_names
    }
    grants["Available under MPL 2.0."] = ["MPL-2.0"]
    result_df = scan_licences(documents(spark, enumerate(grants)))
    assert rows_of(result_df, "doc_id", "licences") == list(enumerate(grants.values()))


def test_builtin_patterns_match_without_legal_keywords_and_ignore_prose(spark):
    texts = [
        'The software is provided "as is".',
        "They won a grant from MIT.",
        "The software is under the desk.",
    ]
    result_df = scan_licences(documents(spark, enumerate(texts)))
    assert rows_of(result_df, "doc_id", "sentences") == [
        (0, ["as_is"]),
        (1, []),
        (2, []),
    ]


@pytest.mark.parametrize(
    "pattern", ["buy me a (?:beer|coffee)", r"(?i)BUY \p{L}+ A BEER"]
)
def test_custom_patterns_match_without_legal_keywords(spark, pattern):
    documents_df = documents(spark, [(1, "Buy me a beer."), (2, "Buy me a hat.")])
    result_df = scan_licences(
        documents_df, {"beer": pattern}, [Rule("Beerware", PERMISSIVE, "beer")]
    )
    assert rows_of(result_df, "doc_id", "licences", "n_unknown") == [
        (1, ["Beerware"], 0),
        (2, [], 0),
    ]


def test_extracts_required_literals_from_patterns():
    expected = {
        r"\bcolou?r|hues*": {"colo", "hue"},
        "(?:entirely )?free(?! of anything)": {"free"},
        "a (?:lesser|(?:public|private) use) b": {"lesser", "public", "private"},
        "[abcdef]{0,2}x(?:long|)": {"x"},
        r"word|\d+": {"word", ""},
        **dict.fromkeys([r"\x61bc", "(?x)a b", "[a[b]cde]"], {""}),
    }
    assert {pattern: cues_of(pattern) for pattern in expected} == expected


def test_counts_unknown_legal_sentences(spark):
    result_df = scan_licences(
        documents(spark, [(1, f"Hello. {MIT[0]} You need a licence for this. Bye.")])
    )
    assert rows_of(result_df, "sentences", "n_unknown") == [
        (["mit_permission", "unknown"], 1)
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(documents(spark, [])).isEmpty()
