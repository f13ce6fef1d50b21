"""Licence detection by sentence matching (German, Manabe and Inoue, 2010).

Each text is converted to a sequence of sentence identifiers, and ordered rules rewrite matching spans into
licences. Notices are identified by sentence content and order, regardless of line wrapping or comment syntax,
and a mere mention of a licence does not match. Uses only DataFrame functions and requires no shuffle.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from funnelmill.llm.corpus import select_texts
from funnelmill.llm.licence_rules import (
    CATEGORIES,
    EQUIVALENT_PHRASES,
    GRANT_PHRASES,
    COPYRIGHT_HOLDER_SEQUENCES,
    LEGAL_WORDS,
    RULES,
    SENTENCE_PATTERNS,
    Rule,
)
from funnelmill.llm.pattern_cues import cues_of

# Sentences end at terminal punctuation (except after abbreviations and list numbers) or at a blank or empty comment line.
SENTENCE_END = r"[.!?](?<!\binc\.|\bltd\.|\bv\.|[\n#*/] {0,8}\d\.)\s|\n[ \t\r#*/;-]*+\n"
UNKNOWN, PROSE = "unknown", "prose"


def scan_licences(
    documents: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``licences`` and most restrictive ``category`` (null if none).

    The ``sentences`` column lists the identifiers of the row's legal sentences in order, and ``n_unknown``
    counts the legal sentences that match no pattern and need manual review.

    Null or empty texts have no licence, and long texts are never truncated. Licences are deduplicated within
    each row. Duplicate rows and rows with a null id each get an output row. Empty input returns no rows.
    Other columns are ignored.
    """
    text = col("text")
    keywords = _prefilter_keywords(sentences)
    segments = when(_contains_any(text, keywords), split(text, SENTENCE_END)).otherwise(
        array()
    )
    raw_sentences = F.filter(segments, lambda sentence: sentence.rlike(r"\p{L}"))
    normalised = transform(
        raw_sentences,
        lambda sentence: when(
            _contains_any(sentence, keywords), _normalise_sentence(sentence)
        ),
    )
    sentence_ids = flatten(
        transform(normalised, lambda sentence: _match_sentence_ids(sentence, sentences))
    )
    legal_ids = array_remove("identifiers", PROSE)
    return (
        select_texts(documents)
        .withColumn("text", lower(text))
        .select("doc_id", sentence_ids.alias("identifiers"))
        .select(
            "doc_id",
            legal_ids.alias("sentences"),
            _match_licences(col("identifiers"), rules).alias("licences"),
        )
        .select(
            "doc_id",
            "licences",
            _most_restrictive_category(col("licences"), rules).alias("category"),
            "sentences",
            (size("sentences") - size(array_remove("sentences", UNKNOWN)))
            .cast("long")
            .alias("n_unknown"),
        )
    )


def _prefilter_keywords(sentences: Mapping[str, str]) -> list[str]:
    """Return the prefilter keywords. A sentence with none of them is not legal text and cannot match a pattern.

    A pattern's required literals either appear in the raw sentence or come from a phrase replacement.
    """
    replaced_phrases = [
        phrase for phrase, replacement in EQUIVALENT_PHRASES if replacement.strip()
    ]
    keywords = set(LEGAL_WORDS).union(
        *map(cues_of, [*sentences.values(), *replaced_phrases])
    )
    return sorted(
        keyword
        for keyword in keywords
        if not any(other in keyword for other in keywords - {keyword})
    )


def _contains_any(text: Column, keywords: Iterable[str]) -> Column:
    conditions = [text.contains(keyword) for keyword in keywords]
    # Combine conditions pairwise to keep the expression tree shallow even with many sentence patterns.
    while len(conditions) > 1:
        conditions = [
            reduce(or_, conditions[start : start + 2])
            for start in range(0, len(conditions), 2)
        ]
    return conditions[0]


def _normalise_sentence(sentence: Column) -> Column:
    """Return a struct of the normalised ``form``, ``is_legal`` and ``may_grant`` (can grant a licence by name).

    Outside legal text, the word "grant" alone is not a licence grant, as in "a grant from MIT".
    """
    cleaned = trim(
        regexp_replace(
            regexp_replace(sentence, r"(?<!\d)\.|\.(?!\d)", " "), r"[^\p{L}\d.]+", " "
        )
    )
    normalised = reduce(
        lambda text, substitution: regexp_replace(text, *substitution),
        EQUIVALENT_PHRASES,
        cleaned,
    )
    is_legal = _contains_any(sentence, LEGAL_WORDS)
    may_grant = is_legal | cleaned.rlike("|".join(GRANT_PHRASES))
    return struct(
        normalised.alias("form"),
        is_legal.alias("is_legal"),
        may_grant.alias("may_grant"),
    )


def _match_sentence_ids(normalised: Column, sentences: Mapping[str, str]) -> Column:
    """Return the ids of all matching patterns in ``sentences`` order, or ``UNKNOWN`` or ``PROSE`` if none match."""

    def matches_pattern(name: str) -> Column:
        matches = normalised["form"].rlike(sentences[name])
        grants_by_name = name.startswith("grant:") and sentences[
            name
        ] == SENTENCE_PATTERNS.get(name)
        return normalised["may_grant"] & matches if grants_by_name else matches

    matched_ids = concat_ws(
        " ", *[when(matches_pattern(name), name) for name in sentences]
    )
    fallback_id = when(normalised["is_legal"], UNKNOWN).otherwise(PROSE)
    return split(
        when(normalised.isNull(), PROSE).otherwise(
            regexp_replace(matched_ids, lit("^$"), fallback_id)
        ),
        " ",
    )


def _match_licences(sentence_ids: Column, rules: Sequence[Rule]) -> Column:
    """Find licences by applying the rules in order to ``<a><b><c>``, replacing each match with ``[licence]``."""
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    rewrites = array(
        *[array(lit(_rule_pattern(rule)), lit(f"[{rule.licence}]")) for rule in rules]
    )
    rewritten = aggregate(
        rewrites,
        sequence,
        lambda text, rewrite: regexp_replace(text, rewrite[0], rewrite[1]),
    )
    licences = sort_array(
        array_distinct(regexp_extract_all(rewritten, lit(r"\[(.+?)\]")))
    )
    return when(size(sentence_ids) > 0, licences).otherwise(array())


def _rule_pattern(rule: Rule) -> str:
    return f"(?:{'|'.join(map(_sequence_pattern, COPYRIGHT_HOLDER_SEQUENCES))})?{_sequence_pattern(rule.sentences)}"


def _sequence_pattern(sentences: str) -> str:
    terms = [
        (map(re.escape, term.removesuffix("?").split("|")), term.endswith("?"))
        for term in sentences.split()
    ]
    return "".join(
        f"(?:<(?:{'|'.join(names)})>){'?' * optional}" for names, optional in terms
    )


def _most_restrictive_category(licences: Column, rules: Sequence[Rule]) -> Column:
    licences_by_category = {
        category: [rule.licence for rule in rules if rule.category == category]
        for category in CATEGORIES
    }
    cases = [
        when(arrays_overlap(licences, lit(names)), category)
        for category, names in licences_by_category.items()
        if names
    ]
    return coalesce(*reversed(cases))
