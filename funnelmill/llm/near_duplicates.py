"""Near-duplicate document detection using LSH banding over min-max hash signatures.

Produces the same groups as verifying every pair in every bucket, without enumerating those pairs:

1. Collapse documents with identical shingle sets.
2. Compare each bucket member with the bucket's pivot. This links nearly all duplicates.
3. In buckets that still span multiple components, prune members that share too few shingles with other
   components. This eliminates documents that only have a passage in common.
4. Compare the remaining members with their bucket's core, the member with the least unique text. This links
   duplicates that are similar to their original but not to each other.
5. Compare the rest in bounded-size tiles, emitting only edges that merge two components.
"""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from funnelmill.functions.numbers import total
from funnelmill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from funnelmill.llm.bloom import BloomFilter
from funnelmill.llm.chunks import Columns, map_chunks, map_groups
from funnelmill.llm.corpus import (
    nest_rows_with_key,
    checkpoint_to_parquet,
    select_texts,
)
from funnelmill.llm.shingles import SimilarityConfig, band_buckets, shingle_sets
from funnelmill.operators.checkpoints import Checkpoint, join_by_pointer
from funnelmill.operators.combine import union_by_name
from funnelmill.operators.components import connected_components
from funnelmill.operators.skew import skew_join
from funnelmill.session import written

# A tile compares two blocks. These set the target block size and the per-document overhead, both in shingles.
BLOCK_SHINGLES = 1 << 17
DOCUMENT_SHINGLES = 128
# Member kinds within a merged bucket, in block order. See _replicate_to_tiles.
ROOMY, CRAMPED, HEAVY = range(3)


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    ``kept`` flags the document with that id. Text is split on ASCII whitespace, with A-Z lowercased. Every edge
    is verified against the full shingle sets, and the similarity threshold is inclusive.

    Null, empty and blank texts have no shingles or edges; long texts are never truncated. Rows that share an id
    each produce an output row and share all of their edges. Rows with a null id have no edges or component and
    are kept. Empty input returns no rows. Other columns are ignored.
    """
    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    signatures = checkpoint_to_parquet(
        map_chunks(
            select_texts(documents),
            "text",
            partial(_compute_signatures, similarity),
            schema,
        )
    )
    eligible = signatures.rows.where(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )
    unique_sets = checkpoint_to_parquet(
        eligible.groupBy("digest", "buckets").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
    )
    canonical_ids = unique_sets.rows.where(col("copies") > 1).select(
        "digest", col("doc_id").alias("other_id")
    )
    exact_edges = join_by_pointer(
        eligible.select("doc_id", "digest"), signatures.size, canonical_ids, "digest"
    ).drop("digest")

    members = _bucket_members(unique_sets, similarity.bands)
    shingles = _compute_member_shingles(documents, members.rows, similarity)
    components = written(
        connected_components(
            union_by_name(exact_edges, _links_to_pivots(members, shingles, similarity))
        )
    )
    unresolved = _members_of_mixed_buckets(members, components)
    if unresolved.size:
        candidates = _filter_by_overlap_bound(unresolved, shingles, similarity)
        merges = written(
            connected_components(_links_to_cores(candidates, shingles, similarity))
        )
        remaining = _merge_buckets_by_component(
            checkpoint_to_parquet(
                _relabel_components(candidates.rows, candidates.size, merges)
            )
        )
        tiled = _replicate_to_tiles(_prune_unmatchable_members(remaining), shingles)
        tile_edges = map_groups(
            tiled,
            ["heaviest", "tile"],
            partial(_link_tile, similarity),
            "node long, component long",
        )
        components = _merge_components(
            components, connected_components(union_by_name(merges, tile_edges))
        )

    component = coalesce("component", "doc_id")
    return signatures.rows.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` group, even if its id is duplicated. All columns are preserved."""
    grouped = group_near_duplicates(documents, similarity).where(
        col("doc_id").isNotNull()
    )
    affected_ids = written(
        grouped.groupBy("doc_id", "kept")
        .count()
        .where(~col("kept") | (col("count") > 1))
    )
    rows = nest_rows_with_key(documents)
    duplicate_id_rows = rows.join(affected_ids.where("kept"), "doc_id", "left_semi")
    deduplicated = duplicate_id_rows.groupBy("doc_id").agg(
        min_by("row", "text_hash").alias("row")
    )
    return union_by_name(
        rows.join(affected_ids, "doc_id", "left_anti"), deduplicated
    ).select("row.*")


def _compute_signatures(similarity: SimilarityConfig, chunk: pa.RecordBatch) -> Columns:
    doc_shingles = shingle_sets(chunk["text"], similarity.shingle_words)
    sizes = np.array(list(map(len, doc_shingles)))
    buckets = band_buckets(
        [shingles for shingles in doc_shingles if len(shingles)], similarity
    )
    return {
        "doc_id": chunk["doc_id"],
        "n_shingles": sizes,
        "digest": list(map(xxh3_128_digest, doc_shingles)),
        "buckets": to_list_array(
            buckets.ravel(), lengths_to_offsets((sizes > 0) * similarity.bands)
        ),
    }


def _bucket_members(unique_sets: Checkpoint, bands: int) -> Checkpoint:
    """Return each ``bucket`` and ``doc_id`` with the bucket's ``pivot`` (smallest id), omitting the pivot's own row."""
    members = unique_sets.rows.select("doc_id", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("size")
    )
    collisions = join_by_pointer(
        members, unique_sets.size * bands, buckets.where(col("size") > 1), "bucket"
    )
    return checkpoint_to_parquet(collisions.where(col("doc_id") != col("pivot")))


def _compute_member_shingles(
    documents: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute full shingle sets for members and pivots. The map-side Bloom filter admits a few false positives."""
    ids = members.select(explode(array("doc_id", "pivot")).alias("doc_id"))
    shingle_chunk = partial(
        _shingle_selected_documents,
        BloomFilter.of(ids, xxhash64("doc_id")),
        similarity.shingle_words,
    )
    texts = select_texts(documents).withColumn("id_hash", xxhash64("doc_id"))
    doc_shingles = map_chunks(
        texts,
        "text",
        shingle_chunk,
        "doc_id long, n_shingles long, shingles array<long>",
    )
    return written(doc_shingles.distinct())


def _shingle_selected_documents(
    ids: BloomFilter, shingle_words: int, chunk: pa.RecordBatch
) -> Columns:
    chunk = chunk.filter(ids.may_hold(chunk["id_hash"].to_numpy()))
    doc_shingles = [
        shingles.view(np.int64)
        for shingles in shingle_sets(chunk["text"], shingle_words)
    ]
    return {
        "doc_id": chunk["doc_id"],
        "n_shingles": list(map(len, doc_shingles)),
        "shingles": doc_shingles,
    }


def _links_to_pivots(
    members: Checkpoint, shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs = members.rows.select("doc_id", "pivot").distinct()
    return _verify_candidates(pairs, shingles, similarity).withColumnRenamed(
        "pivot", "other_id"
    )


def _verify_candidates(
    candidates: DataFrame, shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the (``doc_id``, ``pivot``) pairs whose full shingle sets meet the threshold, preserving other columns."""
    pairs = checkpoint_to_parquet(candidates)
    pivot_shingles = shingles.toDF("pivot", "n_pivot_shingles", "pivot_shingles")
    pivot_shingles = pivot_shingles.join(
        pairs.rows.select("pivot").distinct(), "pivot", "left_semi"
    )
    joined = skew_join(
        pairs.rows.join(shingles, "doc_id"),
        pivot_shingles,
        "pivot",
        pairs.hot_keys("pivot"),
        "inner",
    )
    overlap = size(array_intersect("shingles", "pivot_shingles")).cast("long")
    is_similar = similarity.is_reached(
        overlap, col("n_shingles"), col("n_pivot_shingles")
    )
    return joined.where(is_similar).select(*candidates.columns)


def _members_of_mixed_buckets(members: Checkpoint, components: DataFrame) -> Checkpoint:
    """Return the members of buckets that span multiple components, labelled with their ``component``."""
    labelled = checkpoint_to_parquet(
        members.rows.where(col("size") > 2)
        .join(components.toDF("doc_id", "component"), "doc_id", "left")
        .select("bucket", "doc_id", coalesce("component", "doc_id").alias("component"))
    )
    return checkpoint_to_parquet(
        _filter_multi_component_groups(labelled.rows, labelled.size, "bucket")
    )


def _filter_multi_component_groups(
    df: DataFrame, row_count: int, key: str
) -> DataFrame:
    mixed_keys = (
        df.groupBy(key)
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .where("mixed")
    )
    return join_by_pointer(df, row_count, mixed_keys.select(key), key, "left_semi")


def _filter_by_overlap_bound(
    members: Checkpoint, shingles: DataFrame, similarity: SimilarityConfig
) -> Checkpoint:
    """Keep members that could still match another component, adding ``weight``, ``need`` and ``room``.

    A document's overlap with such a match is bounded by how many of its shingles occur in other components.
    ``need`` is the document's contribution to the overlap required by the threshold, proportional to its size.
    ``room`` is the scaled bound minus its own ``need``. Two documents can match only if each one's ``room``
    is at least the other's ``need``.
    """
    member_shingles = written(
        members.rows.select("doc_id", "component").distinct().join(shingles, "doc_id")
    )
    (shingle_count,) = member_shingles.agg(F.sum("n_shingles")).first()
    occurrences = member_shingles.withColumn("shingle", explode("shingles")).drop(
        "shingles"
    )
    shared_counts = (
        _filter_multi_component_groups(occurrences, shingle_count, "shingle")
        .groupBy("doc_id", "n_shingles")
        .count()
    )
    required_overlap = similarity.percent * col("n_shingles")
    candidates = (
        shared_counts.where(
            100 * col("count") >= similarity.percent * col("n_shingles")
        )
        .groupBy("doc_id")
        .agg(
            F.sum(col("n_shingles") + DOCUMENT_SHINGLES).alias("weight"),
            F.min(required_overlap).alias("need"),
            F.max((100 + similarity.percent) * col("count") - required_overlap).alias(
                "room"
            ),
        )
    )
    return checkpoint_to_parquet(members.rows.join(candidates, "doc_id"))


def _links_to_cores(
    members: Checkpoint, shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return component edges for members that match their bucket's core, the member with the largest ``room - need``."""
    core = struct(col("room") - col("need"), "doc_id", "component", "need", "room")
    cores = members.rows.groupBy("bucket").agg(F.max(core).alias("core"))
    pairs = (
        join_by_pointer(members.rows, members.size, cores, "bucket")
        .where(
            "component != core.component AND room >= core.need AND core.room >= need"
        )
        .selectExpr(
            "doc_id", "component", "core.doc_id AS pivot", "core.component AS other"
        )
    )
    return _verify_candidates(pairs.distinct(), shingles, similarity).select(
        "component", "other"
    )


def _merge_buckets_by_component(members: Checkpoint) -> Checkpoint:
    """Merge buckets with the same ``heaviest`` component to avoid repeating comparisons in every band."""
    component_weights = members.rows.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    buckets = component_weights.groupBy("bucket").agg(
        F.max(struct("weight", "component"))["component"].alias("heaviest"),
        count("*").alias("components"),
    )
    mixed_members = join_by_pointer(
        members.rows, members.size, buckets.where(col("components") > 1), "bucket"
    )
    return checkpoint_to_parquet(mixed_members.drop("bucket", "components").distinct())


def _prune_unmatchable_members(members: Checkpoint) -> Checkpoint:
    """Keep members that satisfy the overlap bound against the best-case partner in their merged bucket.

    Members of the heaviest component can only pair with minority members, i.e. those outside it.
    """
    is_minority = col("component") != col("heaviest")

    def best_case_bounds(condition: Column) -> Column:
        required_overlap = when(condition, col("need"))
        slack = when(condition, col("room"))
        return struct(F.min(required_overlap).alias("need"), F.max(slack).alias("room"))

    partner_bounds = members.rows.groupBy("heaviest").agg(
        best_case_bounds(lit(True)).alias("of_all"),
        best_case_bounds(is_minority).alias("of_strays"),
    )
    return checkpoint_to_parquet(
        join_by_pointer(members.rows, members.size, partner_bounds, "heaviest")
        .withColumn(
            "offer", when(is_minority, col("of_all")).otherwise(col("of_strays"))
        )
        .where("room >= offer.need AND offer.room >= need")
        .select(*members.rows.columns)
    )


def _replicate_to_tiles(members: Checkpoint, shingles: DataFrame) -> DataFrame:
    """Hash-partition members into blocks and replicate each shingle set to every ``tile`` involving its block.

    Only ``ROOMY`` blocks are compared with their own kind. ``HEAVY`` members already share the heaviest component,
    and ``CRAMPED`` members (outside it, with ``room < need``) cannot match each other. Cost is therefore linear
    for a large duplicate group with a few outliers, and for many near misses with only a few possible partners.
    """
    kind = when(col("component") == col("heaviest"), HEAVY).when(
        col("room") < col("need"), CRAMPED
    )
    classified = members.rows.withColumn("kind", kind.otherwise(ROOMY))
    block_counts = [
        ceil(total("weight", where=col("kind") == kind_id) / BLOCK_SHINGLES)
        for kind_id in (ROOMY, CRAMPED, HEAVY)
    ]
    block_offsets = classified.groupBy("heaviest").agg(
        array(*accumulate(block_counts, initial=lit(0))).alias("bounds")
    )
    start = get("bounds", "kind")
    end = get("bounds", col("kind") + 1)
    assignments = (
        join_by_pointer(classified, members.size, block_offsets, "heaviest")
        .withColumns(
            {"first": start, "block": start + pmod(F.hash("doc_id"), end - start)}
        )
        .withColumn("skipped", when(col("kind") == ROOMY, 0).otherwise(end - start))
        .withColumn("partners", array_max("bounds") - col("skipped"))
        .where(col("partners") > 0)
        .groupBy("doc_id", "component")
        .agg(
            collect_list(
                struct("heaviest", "block", "partners", "first", "skipped")
            ).alias("places")
        )
    )
    partner_block = col("number") + when(
        col("number") >= col("first"), col("skipped")
    ).otherwise(0)
    return (
        assignments.join(shingles, "doc_id")
        .select("component", "shingles", inline("places"))
        .withColumn("number", explode(sequence(lit(0), col("partners") - 1)))
        .select(
            "heaviest",
            _tile_id(col("block"), partner_block).alias("tile"),
            "component",
            "shingles",
        )
    )


def _tile_id(block: Column, partner_block: Column) -> Column:
    return shiftleft(least(block, partner_block), 32) + greatest(block, partner_block)


def _link_tile(similarity: SimilarityConfig, tile: pa.RecordBatch) -> Columns:
    """Link a tile's components through similar documents. Returns a spanning forest, with fewer edges than components."""
    sizes = tile["shingles"].value_lengths().to_numpy().astype(np.int64)
    components = tile["component"].to_numpy().copy()
    _, shingle_ids, shingle_counts = np.unique(
        tile["shingles"].flatten(), return_inverse=True, return_counts=True
    )
    is_shared = shingle_counts[shingle_ids] > 1
    shingle_ids = shingle_ids[is_shared]
    doc_indices = offsets_to_parent_indices(lengths_to_offsets(sizes))[is_shared]
    offsets = np.searchsorted(doc_indices, np.arange(len(sizes) + 1))

    component_ids, component_sizes = np.unique(components, return_counts=True)
    edges = {"node": [], "component": []}
    for doc_index in np.flatnonzero(
        components != component_ids[component_sizes.argmax()]
    ):
        in_document = np.zeros(len(shingle_counts), bool)
        in_document[shingle_ids[offsets[doc_index] : offsets[doc_index + 1]]] = True
        overlaps = np.diff(lengths_to_offsets(in_document[shingle_ids])[offsets])
        component = components[doc_index]
        matched = np.unique(
            components[
                similarity.is_reached(overlaps, sizes, sizes[doc_index])
                & (components != component)
            ]
        )
        components[np.isin(components, matched)] = component
        edges["node"] += matched.tolist()
        edges["component"] += [component] * len(matched)
    return edges


def _merge_components(components: DataFrame, component_merges: DataFrame) -> DataFrame:
    """Apply merges to the component assignments, adding any merged documents that were previously singletons."""
    merges = written(component_merges)
    return union_by_name(
        _relabel_components(components, components.count(), merges), merges
    ).distinct()


def _relabel_components(df: DataFrame, row_count: int, merges: DataFrame) -> DataFrame:
    joined = join_by_pointer(
        df, row_count, merges.toDF("component", "merged"), "component", "left"
    )
    return joined.withColumn("component", coalesce("merged", "component")).select(
        *df.columns
    )
