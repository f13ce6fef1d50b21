"""Main text extraction from web pages, using per-host consensus on the DOM path of the content.

A long comment thread or teaser can outscore a short article on one page, but not across a host. Each page
votes for the generalised path of its top-scoring container, votes are counted per host, and a second pass extracts
text using the host's consensus paths. Votes are aggregated before the shuffle. A host can have any number of
consensus paths, so only the few major ones are joined to all its pages; minor ones go to pages with text at them.
"""

from collections.abc import Mapping
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    map_from_entries,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from funnelmill.llm.chunks import Columns, map_chunks
from funnelmill.llm.corpus import checkpoint_to_parquet, clean_text
from funnelmill.llm.page_layout import Container, Layout, lay_out
from funnelmill.llm.urls import url_host
from funnelmill.operators.checkpoints import with_group_totals
from funnelmill.operators.skew import skew_join
from funnelmill.session import written

MIN_VOTES = 3
# Paths with at least this vote share are joined to all pages of their host. Affects join strategy, never the result.
MAJOR_SHARE = 0.25


def select_consensus_paths(pages: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Return each ``host`` with ``winners``, a map from consensus path to vote count.

    Every path with at least ``min_votes`` votes qualifies. Pages without a host or text do not vote.
    """
    consensus_paths = _collect_path_votes(
        _count_votes(_compute_page_votes(pages), min_votes), "winners", "host"
    )
    return consensus_paths.withColumn("winners", map_from_entries("winners"))


def extract_main_text(
    pages: DataFrame, consensus_paths: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text``, container ``path`` and ``by_consensus`` flag.

    ``consensus_paths`` is the output of ``select_consensus_paths``, computed from ``pages`` by default. A page with
    no text at any of its host's consensus paths falls back to its top-scoring container, taking the first on ties.
    Menus, page headers, footers, sidebars, notices, adverts, forms, comments, scripts and markup are removed. HTML
    entities are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.

    Null or empty HTML yields empty text. HTML of any length or depth is parsed in full, even if malformed. A null
    URL has no host. Duplicate rows and rows with a null id each vote and get an output row. Empty input returns no
    rows. Other columns are ignored.
    """
    page_votes = checkpoint_to_parquet(_compute_page_votes(pages))
    hot_hosts = page_votes.hot_keys("host")
    if consensus_paths is None:
        vote_counts = _count_votes(page_votes.rows, MIN_VOTES)
    else:
        vote_counts = consensus_paths.select(
            "host", explode("winners").alias("path", "count")
        )
    vote_counts = written(
        with_group_totals(vote_counts, "host", F.sum("count").alias("turnout"))
    )
    is_major = col("count") >= MAJOR_SHARE * col("turnout")
    major_by_host = written(
        _collect_path_votes(vote_counts.where(is_major), "major", "host")
    )

    text_paths = page_votes.rows.select(
        "host", "page", explode("filled").alias("path_hash")
    )
    minor_paths = vote_counts.where(~is_major).withColumn(
        "path_hash", shiftrightunsigned(xxhash64("path"), 1)
    )
    minor_by_page = written(
        _collect_path_votes(
            skew_join(
                text_paths, minor_paths, ["host", "path_hash"], hot_hosts, "inner"
            ),
            "minor",
            "host",
            "page",
        )
    )

    pages_with_paths = skew_join(
        skew_join(_with_host_and_page_hash(pages), major_by_host, "host", hot_hosts),
        minor_by_page,
        ["host", "page"],
        hot_hosts,
    )
    pages_with_paths = pages_with_paths.withColumns(
        {name: map_from_entries(name) for name in ("major", "minor")}
    )
    schema = "page_id long, url string, text string, path string, by_consensus boolean"
    return map_chunks(pages_with_paths, "html", _extract_chunk, schema)


def _with_host_and_page_hash(pages: DataFrame) -> DataFrame:
    url = col("url").cast("string")
    pages_with_host = pages.select(
        col("page_id").cast("long"),
        url,
        url_host(url).alias("host"),
        clean_text("html"),
    )
    return pages_with_host.withColumn("page", xxhash64("html"))


def _compute_page_votes(pages: DataFrame) -> DataFrame:
    """Return each voting page's top-scoring ``path`` and, in ``filled``, the hashes of all its paths with text."""
    schema = "host string, page long, path string, filled array<long>"
    page_votes = map_chunks(
        _with_host_and_page_hash(pages).select("host", "page", "html"),
        "html",
        _vote_chunk,
        schema,
    )
    return page_votes.where((col("host") != "") & col("path").isNotNull())


def _count_votes(page_votes: DataFrame, min_votes: int) -> DataFrame:
    return page_votes.groupBy("host", "path").count().where(col("count") >= min_votes)


def _collect_path_votes(
    vote_counts: DataFrame, output_column: str, *keys: str
) -> DataFrame:
    return vote_counts.groupBy(*keys).agg(
        collect_set(struct("path", "count")).alias(output_column)
    )


def _vote_chunk(chunk: pa.RecordBatch) -> Columns:
    columns = {"path": [], "filled": []}
    for layout in map(lay_out, chunk["html"].to_pylist()):
        selected = _select_by_page_score(layout)
        columns["path"].append(selected[0].key if selected else None)
        columns["filled"].append(
            list(
                {
                    _hash_path(container.key)
                    for container in layout.containers
                    if container.score
                }
            )
        )
    return {"host": chunk["host"], "page": chunk["page"], **columns}


def _hash_path(path: str) -> int:
    """Return the upper 63 bits of the path's hash, matching Spark's ``xxhash64``."""
    return xxh64_intdigest(path.encode(), seed=42) >> 1


def _extract_chunk(chunk: pa.RecordBatch) -> Columns:
    columns = {"text": [], "path": [], "by_consensus": []}
    for html, major_paths, minor_paths in zip(
        *(chunk[name].to_pylist() for name in ("html", "major", "minor"))
    ):
        layout = lay_out(html)
        consensus_containers = _select_by_host_consensus(
            layout, dict(major_paths or ()) | dict(minor_paths or ())
        )
        selected = consensus_containers or _select_by_page_score(layout)
        columns["text"].append(layout.text_of(selected))
        columns["path"].append(selected[0].name if selected else None)
        columns["by_consensus"].append(bool(consensus_containers))
    return {"page_id": chunk["page_id"], "url": chunk["url"], **columns}


def _select_by_page_score(layout: Layout) -> list[Container]:
    best = max(layout.containers, key=attrgetter("score"))
    return [best] if best.score else []


def _select_by_host_consensus(
    layout: Layout, votes_by_path: Mapping[str, int]
) -> list[Container]:
    """Return the container with the highest vote-weighted score, plus any others with the same path and classes.

    Classes that differ only in a number are equivalent across pages, but identify different elements within a page.
    """
    candidates = [
        container
        for container in layout.containers
        if container.score and container.key in votes_by_path
    ]
    best = max(
        candidates,
        key=lambda container: votes_by_path[container.key] * container.score,
        default=None,
    )
    return [
        container
        for container in candidates
        if (container.key, container.classes) == (best.key, best.classes)
    ]
