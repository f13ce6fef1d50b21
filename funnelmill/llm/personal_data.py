"""Information-theoretic sanitisation of personal data (Sanchez and Batet, 2016).

Redacting an address is not enough if a name that always co-occurs with it remains. Each identifier and each
caller-protected word is treated as an entity c, and corpus statistics measure how much a term t discloses about it:

    disclosure(t, c) = PMI(t, c) / IC(c) = log(p(t, c) / (p(t) p(c))) / -log p(c)

Probabilities are relative document frequencies, and t and c co-occur if they fall within a context window.
Documents where they co-occur in an identical context are treated as duplicates and counted once. A score of 1
means the term fully discloses the entity. A term that meets the threshold is sanitised wherever it occurs: it is
generalised to its stem if the stem scores below the threshold, and redacted otherwise.

The texts are never shuffled. They are scanned three times: to detect entities, count co-occurring terms, and
locate disclosing terms.
"""

import re
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    format_string,
    inline,
    left,
    length,
    lit,
    log2,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from funnelmill.errors import InvalidParameter
from funnelmill.llm.bloom import BloomFilter
from funnelmill.llm.chunks import Columns, count_in_chunks, map_chunks
from funnelmill.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    nest_rows_with_key,
    select_keyed_texts,
    checkpoint_to_parquet,
    clean_text,
    join_findings,
)
from funnelmill.llm.identifiers import (
    KINDS,
    Identifier,
    find_identifiers,
    may_contain_identifiers,
)
from funnelmill.llm.words import NOT_ALPHANUMERIC, hash_strings, split_words
from funnelmill.operators.checkpoints import Checkpoint, join_by_pointer
from funnelmill.session import written

PROTECTED, TERM = "protected", "term"
SPAN_KINDS = (*KINDS, PROTECTED, TERM)
REMOVED, STEM_MARK = "[REDACTED]", "*"
MENTIONS_SCHEMA = """doc_id long, text_hash long, spans array<struct<kind: string, start: long, end: long>>,
    entities array<long>, neighbours array<struct<entity: long, term: string, context: long>>"""
OCCURRENCES_SCHEMA = "doc_id long, text_hash long, term string, start long, end long"

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@dataclass(frozen=True)
class Policy:
    """Configuration for protected words and disclosure detection.

    A term co-occurs with an entity if it is within ``reach`` words. At least ``min_contexts`` distinct contexts are
    required, so a chance co-occurrence or a duplicated page cannot flag a term. ``protected`` words must be lowercase.
    """

    threshold: float = 0.9
    reach: int = 10
    min_contexts: int = 3
    stem_chars: int = 3
    protected: frozenset[str] = frozenset()

    def __post_init__(self):
        if (
            self.threshold <= 0
            or min(self.reach, self.min_contexts, self.stem_chars) < 1
        ):
            raise InvalidParameter(
                "the threshold and the sizes of a policy must be positive"
            )


def find_personal_data(documents: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and ``spans`` (``kind``, ``start``, ``end``, ``replacement``).

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by kind in ``SPAN_KINDS``
    order. Spans of different kinds may overlap, but a term never starts inside an entity.

    Null and empty texts have no spans; long texts are never truncated. An entity that appears in every document
    has zero information content, so no term discloses it. Duplicate rows and rows with a null id are all counted,
    and each produces an output row. Empty input returns no rows. Other columns are ignored.
    """
    texts = select_keyed_texts(documents)
    mentions = _checkpoint_mentions(texts, policy)
    terms = written(_find_disclosing_terms(texts, mentions, policy))
    locate_terms = partial(_locate_terms, BloomFilter.of(terms, xxhash64("term")))
    occurrences = checkpoint_to_parquet(
        map_chunks(texts, "text", locate_terms, OCCURRENCES_SCHEMA)
    )
    spans_agg = collect_set(
        struct(lit(TERM).alias("kind"), "start", "end", "replacement")
    )
    term_spans = (
        join_by_pointer(occurrences.rows, occurrences.size, terms, "term")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(spans_agg.alias("terms"))
    )

    def add_replacement(entity: Column) -> Column:
        return entity.withField(
            "replacement", format_string("[%s]", upper(entity["kind"]))
        )

    spans = concat(transform("spans", add_replacement), coalesce("terms", array()))
    findings = join_findings(
        mentions.rows.select(*DOCUMENT_KEY_COLUMNS, "spans"), term_spans
    )
    return findings.select(*DOCUMENT_KEY_COLUMNS, _in_order(spans).alias("spans"))


def disclosing_terms(documents: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return each ``term`` that meets the threshold, with its maximum ``disclosure`` and ``replacement``, for review."""
    texts = select_keyed_texts(documents)
    return _find_disclosing_terms(texts, _checkpoint_mentions(texts, policy), policy)


def sanitise(documents: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Replace the spans detected by ``find_personal_data`` in each text, preserving all other columns.

    Overlapping spans are merged and use the first span's replacement. Texts without spans are unchanged.
    """
    findings = written(
        find_personal_data(documents, policy).where(size("spans") > 0).distinct()
    )
    rows = join_findings(nest_rows_with_key(documents), findings).select(
        "row", "spans", clean_text("row.text").alias("text")
    )
    redacted = map_chunks(
        rows,
        "text",
        _replace_spans,
        rows.drop("spans").schema.toDDL().replace(" NOT NULL", ""),
    )
    text = coalesce("text", "row.text")
    return redacted.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _checkpoint_mentions(texts: DataFrame, policy: Policy) -> Checkpoint:
    return checkpoint_to_parquet(
        map_chunks(texts, "text", partial(_find_mentions, policy), MENTIONS_SCHEMA)
    )


def _find_disclosing_terms(
    texts: DataFrame, mentions: Checkpoint, policy: Policy
) -> DataFrame:
    pairs = checkpoint_to_parquet(
        mentions.rows.select(inline("neighbours"))
        .groupBy("entity", "term")
        .agg(count("*").alias("together"), count_distinct("context").alias("contexts"))
        .where(col("contexts") >= policy.min_contexts)
    )
    count_terms = partial(
        _count_terms, BloomFilter.of(pairs.rows, xxhash64("term")), policy.stem_chars
    )
    term_counts = count_in_chunks(
        texts.select("text"), "text", count_terms, "term"
    ).withColumnRenamed("count", "with_term")
    entity_counts = (
        mentions.rows.select(explode("entities").alias("entity"))
        .groupBy("entity")
        .count()
    )

    duplicate_count = col("together") - col("contexts")
    information_content = log2(
        (mentions.size - duplicate_count) / (col("count") - duplicate_count)
    )
    pmi = information_content + log2(
        col("contexts") / (col("with_term") - duplicate_count)
    )
    pair_stats = checkpoint_to_parquet(
        join_by_pointer(pairs.rows, pairs.size, term_counts, "term")
    )
    risky_terms = checkpoint_to_parquet(
        join_by_pointer(pair_stats.rows, pair_stats.size, entity_counts, "entity")
        .groupBy("term")
        .agg(F.max(try_divide(pmi, information_content)).alias("disclosure"))
        .where(col("disclosure") >= policy.threshold)
    )

    is_stem = col("term").endswith(STEM_MARK)
    stem = concat(left("term", lit(policy.stem_chars)), lit(STEM_MARK))
    risky_stems = risky_terms.rows.where(is_stem).select(
        col("term").alias("stem"), lit(True).alias("stem_discloses")
    )
    can_generalise = col("stem_discloses").isNull() & (
        length("term") > policy.stem_chars
    )
    words = join_by_pointer(
        risky_terms.rows.where(~is_stem).withColumn("stem", stem),
        risky_terms.size,
        risky_stems,
        "stem",
        "left",
    )
    replacement = when(can_generalise, col("stem")).otherwise(REMOVED)
    return words.select("term", "disclosure", replacement.alias("replacement"))


def _in_order(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        return struct(
            span["start"],
            array_position(lit(list(SPAN_KINDS)), span["kind"]),
            span.alias("span"),
        )

    return sort_array(transform(spans, add_sort_key))["span"]


def _find_mentions(policy: Policy, chunk: pa.RecordBatch) -> Columns:
    mentions = {name: [[]] * len(chunk) for name in ("spans", "entities", "neighbours")}
    texts = pc.ascii_lower(chunk["text"])
    for row in np.flatnonzero(
        may_contain_identifiers(texts) | _contains_any(texts, policy.protected)
    ):
        text = texts[row].as_py()
        entities = list(find_identifiers(text))
        words = list(_WORD.finditer(text)) if entities or policy.protected else []
        entities += [
            Identifier(PROTECTED, *word.span(), word[0])
            for word in words
            if word[0] in policy.protected
        ]
        mentions["spans"][row] = [entity[:3] for entity in entities]
        mentions["entities"][row] = list(
            {_hash_words([entity.kind, entity.value]) for entity in entities}
        )
        mentions["neighbours"][row] = _find_cooccurrences(words, entities, policy)
    return {name: chunk[name] for name in DOCUMENT_KEY_COLUMNS} | mentions


def _contains_any(texts: pa.Array, wanted: frozenset[str]) -> np.ndarray:
    has_match = np.zeros(len(texts), bool)
    if wanted:
        words = split_words(texts, NOT_ALPHANUMERIC)
        is_wanted = pc.is_in(words.vocabulary, pa.array(wanted, pa.string())).to_numpy(
            zero_copy_only=False
        )
        has_match[words.owners[is_wanted[words.ids]]] = True
    return has_match


def _find_cooccurrences(
    words: list[re.Match], entities: list[Identifier], policy: Policy
) -> list[tuple[int, str, int]]:
    """Return one (entity hash, term or stem, context hash) tuple per distinct co-occurring pair in a document."""
    non_entity_words = _exclude_entity_words(words, entities)
    contexts = {}
    for entity in entities:
        position = bisect_left(non_entity_words, entity.start, key=re.Match.start)
        window = [
            word[0]
            for word in non_entity_words[
                max(position - policy.reach, 0) : position + policy.reach
            ]
        ]
        entity_hash, context_hash = _hash_words(
            [entity.kind, entity.value]
        ), _hash_words(window)
        for term in window + [word[: policy.stem_chars] + STEM_MARK for word in window]:
            contexts.setdefault((entity_hash, term), context_hash)
    return [(*pair, context_hash) for pair, context_hash in contexts.items()]


def _exclude_entity_words(
    words: Iterable[re.Match], entities: Iterable[Identifier]
) -> list[re.Match]:
    entity_offsets = {
        offset for entity in entities for offset in range(entity.start, entity.end)
    }
    return [word for word in words if word.start() not in entity_offsets]


def _hash_words(words: Iterable[str]) -> int:
    return xxh3_64_intdigest(" ".join(words).encode()) >> 1


def _count_terms(
    wanted: BloomFilter, stem_chars: int, chunk: pa.RecordBatch
) -> Columns:
    """Compute the per-chunk document frequency of each word and stem that passes the Bloom filter."""
    words = split_words(pc.ascii_lower(chunk["text"]), NOT_ALPHANUMERIC)
    prefixes = pc.utf8_slice_codeunits(words.vocabulary, 0, stem_chars)
    stems = pc.binary_join_element_wise(prefixes, STEM_MARK, "").dictionary_encode()
    terms, counts = [], []
    for vocabulary, ids in (words.vocabulary, words.ids), (
        stems.dictionary,
        stems.indices.to_numpy()[words.ids],
    ):
        positions = np.flatnonzero(wanted.may_hold(hash_strings(vocabulary))[ids])
        term_doc_keys = pc.unique(
            ids[positions].astype(np.int64) * len(chunk) + words.owners[positions]
        ).to_numpy()
        term_ids, doc_counts = np.unique(
            term_doc_keys // len(chunk), return_counts=True
        )
        terms.append(vocabulary.take(term_ids))
        counts.append(doc_counts)
    return {"term": pa.concat_arrays(terms), "count": np.concatenate(counts)}


def _locate_terms(wanted: BloomFilter, chunk: pa.RecordBatch) -> Columns:
    """Return the offsets of words that pass the Bloom filter. Only texts containing one are scanned word by word."""
    texts = pc.ascii_lower(chunk["text"])
    words = split_words(texts, NOT_ALPHANUMERIC)
    is_candidate = wanted.may_hold(hash_strings(words.vocabulary))
    terms, row_indices, matches = (
        set(words.vocabulary.filter(is_candidate).to_pylist()),
        [],
        [],
    )
    for row in np.unique(words.owners[is_candidate[words.ids]]):
        text = texts[row].as_py()
        occurrences = _exclude_entity_words(
            (word for word in _WORD.finditer(text) if word[0] in terms),
            find_identifiers(text),
        )
        row_indices += [row] * len(occurrences)
        matches += occurrences
    return {
        **{
            name: chunk[name].take(np.array(row_indices, np.int64))
            for name in DOCUMENT_KEY_COLUMNS
        },
        "term": [word[0] for word in matches],
        "start": [word.start() for word in matches],
        "end": [word.end() for word in matches],
    }


def _replace_spans(chunk: pa.RecordBatch) -> Columns:
    texts = [None] * len(chunk)
    for row, spans in enumerate(chunk["spans"].to_pylist()):
        if spans:
            text = chunk["text"][row].as_py()
            parts = []
            cursor = 0
            for span in spans:
                if span["start"] >= cursor:
                    parts += [text[cursor : span["start"]], span["replacement"]]
                cursor = max(cursor, span["end"])
            texts[row] = "".join(parts) + text[cursor:]
    return {"row": chunk["row"], "text": texts}
