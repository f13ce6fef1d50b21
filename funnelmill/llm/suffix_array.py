"""A suffix array and its longest common prefix (LCP) intervals over symbol sequences, using only DataFrame operations.

A symbol that occurs once cannot be part of a repeat, so unique symbols only split documents into
segments, and each suffix ends at its segment boundary. The ``rank`` of a suffix is the number of suffixes that
sort before it: its index in the suffix array, which it shares with ``size - 1`` identical suffixes.

A third of all suffixes may be identical, so to avoid skew no step collects a whole group in one partition. Groups
are counted with salted keys, cumulative sums run in two stages, and the array is searched block by block.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    reverse,
    row_number,
    struct,
    when,
)

from funnelmill.llm.corpus import DOCUMENT_KEY_COLUMNS, checkpoint_to_parquet
from funnelmill.operators.checkpoints import Checkpoint
from funnelmill.operators.combine import union_by_name, sum_by
from funnelmill.operators.skew import skew_join
from funnelmill.session import written

POSITION_KEY = (*DOCUMENT_KEY_COLUMNS, "position")
# Number of suffix array parts (rank ranges) merged into one block in each search round.
BLOCK_PARTS = 128


def find_longest_previous_matches(symbols: DataFrame) -> DataFrame:
    """Compute ``match``, the length of the longest previous match, at each position whose symbol is repeated.

    ``symbols`` has one row per ``POSITION_KEY``, with consecutive positions in each document. Symbols are identified
    by a uniformly distributed 64-bit ``hash`` and a ``check``. "Previous" refers to ``POSITION_KEY`` order.
    Other columns are passed through, and ``symbol`` is a numeric id shared by all occurrences of a symbol.
    """
    passthrough_cols = [
        name for name in symbols.columns if name not in ("hash", "check")
    ]
    levels = rank_by_prefix_doubling(symbols)
    suffixes = build_suffix_array(levels)
    # Deduplicate identical suffixes: all but the first match in full, so only the first needs to be searched.
    entries = written(
        suffixes.groupBy("rank", "size", "symbol", "shared").agg(
            F.min(struct(*POSITION_KEY)).alias("first")
        )
    )
    entry_matches = _find_deepest_lcp_intervals(_with_lcp(entries, levels)).select(
        "first.*", "match"
    )
    match = coalesce("match", col("end") - col("position"))
    return suffixes.join(entry_matches, list(POSITION_KEY), "left").select(
        *passthrough_cols, "symbol", match.alias("match")
    )


def rank_by_prefix_doubling(symbols: DataFrame) -> dict[int, DataFrame]:
    """Rank suffixes by prefixes of length 1, 2, 4, ... until no tie can be broken, returning one level per length.

    A segment is dropped from later levels once it is shorter than the prefix length. ``shared`` is the last
    prefix length at which a suffix was tied with its predecessor in the array.
    """
    prefix_len = 1
    level = _checkpoint_level(_rank_by_symbol(symbols), 1)
    levels = {prefix_len: level.rows}
    bucket_size = math.isqrt(level.size) + 1
    while level.pending:
        refined = _break_ties(
            level.rows.where(col("length") >= prefix_len), prefix_len, bucket_size
        )
        prefix_len *= 2
        level = _checkpoint_level(refined, prefix_len)
        levels[prefix_len] = level.rows
    return levels


def build_suffix_array(levels: dict[int, DataFrame]) -> DataFrame:
    """Build the suffix array, taking each suffix's rank from the last level that contains it."""
    max_len = max(levels)
    return union_by_name(
        *[
            df.where(col("length") < prefix_len)
            for prefix_len, df in levels.items()
            if prefix_len < max_len
        ],
        levels[max_len],
    )


def _rank_by_symbol(symbols: DataFrame) -> DataFrame:
    """Rank suffixes by first symbol and add their segment's ``end`` and ``length``. The rank is also the ``symbol`` id."""
    positions = checkpoint_to_parquet(symbols)
    repeated = positions.rows.groupBy("hash", "check").count().where(col("count") > 1)
    bucketed_counts = repeated.withColumn(
        "cell", pmod("hash", math.isqrt(positions.size) + 1)
    )
    ranks = _with_cumulative_counts(bucketed_counts, [], ["hash", "check"]).select(
        "hash", "check", "size", "lower"
    )
    ranked = skew_join(
        positions.rows, ranks, ["hash", "check"], positions.hot_keys("hash"), "inner"
    )

    segment_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "segment")
    return (
        ranked.withColumn(
            "segment", col("position") - row_number().over(_document_window())
        )
        .withColumns(
            {
                "end": F.max("position").over(segment_window) + 1,
                "length": count("*").over(segment_window),
            }
        )
        .withColumns({"symbol": col("lower"), "rank": col("lower"), "shared": lit(0)})
        .drop("hash", "check", "segment", "lower")
    )


def _checkpoint_level(suffixes: DataFrame, prefix_len: int) -> Checkpoint:
    """Checkpoint suffixes with ``later``: the rank of the suffix ``prefix_len`` positions ahead, or -1 if none."""
    next_rank = when(
        col("position") + prefix_len < col("end"),
        lead("rank", prefix_len).over(_document_window()),
    ).otherwise(-1)
    return checkpoint_to_parquet(
        suffixes.withColumn("later", next_rank), pending=_is_tied(prefix_len)
    )


def _is_tied(prefix_len: int) -> Column:
    return (col("size") > 1) & (col("end") - col("position") >= prefix_len)


def _break_ties(suffixes: DataFrame, prefix_len: int, bucket_size: int) -> DataFrame:
    """Re-rank each group of tied suffixes by ``later``, within the group's range of the suffix array."""
    salt = pmod(F.hash(*POSITION_KEY), ceil(col("size") / bucket_size))
    tied = suffixes.where(_is_tied(prefix_len)).withColumn("piece", salt)
    join_keys = ["rank", "later", "piece"]
    bucketed_counts = (
        tied.groupBy(*join_keys)
        .count()
        .withColumn("cell", expr(f"later div {bucket_size}"))
    )
    refined = tied.drop("size").join(
        _with_cumulative_counts(bucketed_counts, ["rank"], ["later"]), join_keys
    )
    updates = {
        "rank": col("rank") + col("lower"),
        "shared": when(col("lower") > 0, prefix_len).otherwise(col("shared")),
    }
    return union_by_name(
        suffixes.where(~_is_tied(prefix_len)),
        refined.withColumns(updates).select(*suffixes.columns),
    )


def _with_cumulative_counts(
    counts: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Sum ``count`` per group over preceding (``lower``) and tied (``size``) rows, by ``cell`` and ``order_cols``.

    One window runs within each bucket (``cell``) and another over the bucket totals. With as many buckets
    as rows per bucket, each window partition holds about sqrt(n) of the n rows.
    """
    bucket_window = Window.partitionBy(*group_cols, "cell").orderBy(*order_cols)
    peer_window = bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    summed = counts.withColumns(
        {
            "running": F.sum("count").over(bucket_window),
            "size": F.sum("count").over(peer_window),
        }
    )
    bucket_offset = F.sum("total").over(
        Window.partitionBy(*group_cols).orderBy("cell")
    ) - col("total")
    buckets = (
        summed.groupBy(*group_cols, "cell")
        .agg(F.max("running").alias("total"))
        .withColumn("before", bucket_offset)
    )
    preceding_count = col("before") + col("running") - col("size")
    return summed.join(buckets, [*group_cols, "cell"]).select(
        *counts.columns, "size", preceding_count.alias("lower")
    )


def _with_lcp(entries: DataFrame, levels: dict[int, DataFrame]) -> DataFrame:
    """Compute the LCP array: each entry's common prefix length with its neighbours, ``to_left`` and ``to_right``.

    The LCP of two neighbours is at least ``shared`` and less than twice that. Each smaller prefix length
    is then added if both suffixes have the same rank in that level at the offset matched so far.
    """
    predecessors = entries.select(
        (col("rank") + col("size")).alias("rank"),
        col("rank").alias("other_rank"),
        col("first").alias("other"),
    )
    neighbours = written(entries.where(col("shared") > 0).join(predecessors, "rank"))
    pairs = neighbours.limit(0)
    for prefix_len in sorted(levels, reverse=True)[2:]:
        pairs = union_by_name(pairs, neighbours.where(col("shared") == 2 * prefix_len))
        for side in ("first", "other"):
            pairs = _with_rank_at_offset(pairs, side, levels[prefix_len])
        lcp = col("shared") + when(
            col("first_reached") == col("other_reached"), prefix_len
        ).otherwise(0)
        pairs = pairs.withColumn("shared", lcp).select(*neighbours.columns)

    explode_pair_sql = """inline(array(
        named_struct('rank', rank, 'first', first, 'to_left', shared, 'to_right', 0),
        named_struct('rank', other_rank, 'first', other, 'to_left', 0, 'to_right', shared)))"""
    lcp_rows = union_by_name(pairs, neighbours.where(col("shared") == 1)).selectExpr(
        "symbol", explode_pair_sql
    )
    return sum_by(
        ["symbol", "rank", "first"], entries.select("symbol", "rank", "first"), lcp_rows
    )


def _with_rank_at_offset(pairs: DataFrame, side: str, level: DataFrame) -> DataFrame:
    lookup_key = {name: col(side)[name] for name in DOCUMENT_KEY_COLUMNS} | {
        "position": col(side)["position"] + col("shared")
    }
    ranks = level.select(*POSITION_KEY, col("rank").alias(f"{side}_reached"))
    return (
        pairs.withColumns(lookup_key)
        .join(ranks, list(POSITION_KEY), "left")
        .drop(*POSITION_KEY)
    )


def _find_deepest_lcp_intervals(entries: DataFrame) -> DataFrame:
    """Set each entry's ``match`` to the depth of its deepest LCP interval that also contains an earlier entry.

    Each entry searches its own block of the array. It is resolved once no interval crossing the block boundary
    is deeper than its match. It can then leave the search, because the entry it matched is an equally good
    candidate for the others. The few unresolved entries are searched again in progressively larger blocks.
    """
    resolved = []
    part_size = 1
    unresolved = entries.withColumn("match", lit(0).cast("long"))
    may_improve = greatest("to_left", "to_right") > col("match")
    while True:
        checkpoint = checkpoint_to_parquet(
            _search_blocks(unresolved, part_size), pending=may_improve
        )
        resolved.append(checkpoint.rows.where(~may_improve))
        if not checkpoint.pending:
            return union_by_name(*resolved)
        unresolved = checkpoint.rows.where(may_improve)
        part_size = part_size * BLOCK_PARTS


def _search_blocks(entries: DataFrame, part_size: int) -> DataFrame:
    """Update ``match``, ``to_left`` and ``to_right`` to cover each entry's whole block rather than just its part."""
    block_window = Window.partitionBy("symbol", "block").orderBy("rank")
    boundary_lcps = (lag("to_right").over(block_window), "to_left")
    previous_part = lag("part").over(block_window)
    # The LCP of two entries in the same part is at least the LCP of either with any entry beyond the other.
    previous_lcp = when(
        previous_part == col("part"), greatest(*boundary_lcps)
    ).otherwise(least(*boundary_lcps))
    preceding = block_window.rowsBetween(Window.unboundedPreceding, -1)
    following = block_window.rowsBetween(1, Window.unboundedFollowing)
    scans = {
        "leftward": _scan_lcp_intervals(
            reverse(collect_list(struct("first", "to_previous")).over(preceding)),
            "to_previous",
        ),
        "rightward": _scan_lcp_intervals(
            collect_list(struct("first", "to_next")).over(following), "to_next"
        ),
    }
    return (
        entries.withColumns(
            {
                "part": expr(f"rank div {part_size}"),
                "block": expr(f"rank div {part_size * BLOCK_PARTS}"),
            }
        )
        .withColumn("to_previous", previous_lcp)
        .withColumn(
            "to_next", coalesce(lead("to_previous").over(block_window), "to_right")
        )
        .withColumns(scans)
        .select(
            "symbol",
            "rank",
            "first",
            col("leftward.depth").alias("to_left"),
            col("rightward.depth").alias("to_right"),
            greatest("match", "leftward.match", "rightward.match").alias("match"),
        )
    )


def _scan_lcp_intervals(neighbours: Column, lcp_col: str) -> Column:
    """Scan outward with a running minimum LCP, returning the final ``depth`` and the longest previous ``match``."""

    def merge(acc: Column, entry: Column) -> Column:
        candidate = when(entry["first"] < col("first"), acc["depth"])
        depth = least(acc["depth"], entry[lcp_col])
        match = greatest(acc["match"], candidate)
        return struct(depth.alias("depth"), match.alias("match"))

    return aggregate(
        neighbours,
        struct(col(lcp_col).alias("depth"), lit(0).cast("long").alias("match")),
        merge,
    )


def _document_window():
    return Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("position")
