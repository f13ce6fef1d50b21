"""Queries that run each operator with its production parameters on the full tables in a directory.

The directory contains ``documents.parquet`` (doc_id, text), ``pages.parquet`` (page_id, url, html) and
``benchmark.parquet`` (item_id, text). Results have flat schemas, with digests in place of long arrays.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from funnelmill.llm.contamination import find_contamination
from funnelmill.llm.corpus import read_table
from funnelmill.llm.identifiers import KINDS
from funnelmill.llm.licences import scan_licences
from funnelmill.llm.line_runs import delete_repeated_lines
from funnelmill.llm.main_text import extract_main_text
from funnelmill.llm.near_duplicates import group_near_duplicates
from funnelmill.llm.packing import pack_documents
from funnelmill.llm.personal_data import find_personal_data
from funnelmill.llm.repetition import measure_repetition
from funnelmill.llm.shingles import SimilarityConfig
from funnelmill.llm.token_files import read_token_files, write_token_files
from funnelmill.llm.url_filter import (
    ALLOW,
    BLOCK,
    BLOCKED_PATTERNS,
    classify_urls,
    build_rule_table,
)
from funnelmill.session import new_scratch_path

SEQUENCE_TOKENS = 1024
# End-of-document token ids for token files and packed sequences, respectively.
FILE_END_ID, SEQUENCE_END_ID = 2, 0
# Site-specific rules, which take precedence over the general URL patterns.
SITE_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)


def repetition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    return measure_repetition(read_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", _n_chars(), "path", "by_consensus")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose 4-word shingles have a Jaccard similarity of at least 0.8."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def token_file_index(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write token files (to the shared scratch directory by default) and read back each document's offset."""
    path = path or new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), path, FILE_END_ID)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", _ids_crc32()
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document identifier counts by kind, a digest of their spans, and all spans including sensitive terms."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        sha2(serialize_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    licences = scan_licences(read_table(spark, data_dir, "documents"))
    return licences.withColumns(
        {name: array_join(name, ",") for name in ("licences", "sentences")}
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching items."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its matching site ``rule``, falling back to the blocked URL patterns."""
    rules = build_rule_table(
        spark, SITE_RULES, [(BLOCK, pattern) for pattern in BLOCKED_PATTERNS]
    )
    classified = classify_urls(read_table(spark, data_dir, "pages"), rules)
    return classified.select(
        "page_id", "host", "path", col("site").alias("rule"), "verdict", "pattern"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    texts = delete_repeated_lines(read_table(spark, data_dir, "documents"))
    return texts.select("doc_id", "text", _n_chars(), "n_deleted")


def read_packed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return build_training_segments(read_table(spark, data_dir, "documents")).drop("ids")


def build_training_segments(documents: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token ids and checksums."""
    segments = pack_documents(documents, SEQUENCE_TOKENS, SEQUENCE_END_ID)
    return segments.select(
        "doc_id",
        "start",
        "length",
        _ids_crc32(),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _n_chars() -> Column:
    return length("text").cast("long").alias("n_chars")


def _ids_crc32() -> Column:
    return crc32("ids").alias("ids_crc32")
