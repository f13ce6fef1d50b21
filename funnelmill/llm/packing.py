"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

Documents are hash-partitioned by id and text into bounded-size pools, so neither a hot source nor a group
of duplicates causes skew. Each pool is tokenized and packed in one task, so texts are shuffled once and
token ids are never shuffled. The result does not depend on how the input is partitioned.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from funnelmill.errors import InvalidParameter
from funnelmill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from funnelmill.llm.chunks import Columns, map_groups
from funnelmill.llm.corpus import select_texts
from funnelmill.llm.differencing import pack_windows
from funnelmill.llm.tokens import TOKEN_TYPE, encode, broadcast_tokenizer
from funnelmill.session import shuffle_partitions

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
# Per-row overhead added to the text size, so that a pool of empty texts is also bounded.
ROW_BYTES = 64
SEQUENCES_PER_POOL = 1 << 32


def pack_documents(
    documents: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer_path: str | None = None,
    padding: float = 0.01,
    pool_bytes: int = 2 << 20,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and pack the token ids into sequences of at most ``capacity`` tokens.

    Returns one row per piece. ``ids`` holds ``length`` token ids (little-endian uint32), taken from position
    ``start`` in ``doc_id`` (which has ``doc_tokens`` tokens) and placed at ``offset`` in ``sequence_id``.
    Sequence ids are unique but not consecutive. A pool's sequence count exceeds the minimum needed for its
    tokens by at most the fraction ``padding``. Documents are split at multiples of the capacity, and further
    only when needed to meet that bound.

    A null or empty text yields only ``end_id``; long texts are never truncated. Duplicate rows and rows with
    a null id are all packed. Ties are broken by id, then text. Empty input returns no pieces. Other columns
    are ignored.
    """
    if capacity < 1 or padding < 0 or pool_bytes < 1:
        raise InvalidParameter(
            "capacity and pool size must be positive, and padding cannot be negative"
        )
    spark = documents.sparkSession
    texts = select_texts(documents)
    (total_bytes,) = texts.agg(
        F.sum(octet_length("text") + lit(ROW_BYTES).cast("long"))
    ).first()
    num_pools = math.ceil((total_bytes or 1) / pool_bytes)
    pool_id = pmod(xxhash64("doc_id", "text"), num_pools).cast("int")
    # Assign pools to partitions round-robin. Hash partitioning would give some partitions several times their share.
    pooled = texts.withColumn("pool", pool_id).repartitionById(
        min(num_pools, shuffle_partitions(spark)), "pool"
    )
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    return map_groups(
        pooled,
        ["pool"],
        partial(_pack_pool, tokenizer, end_id, capacity, padding),
        PIECE_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate the pieces of each ``sequence_id``, returning its ``n_tokens``, piece ``offsets`` and token ``ids``.

    Sequences are padded to ``capacity`` unless their token count is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded = rpad(
        token_ids,
        padded_length * TOKEN_TYPE.itemsize,
        lit(np.array(pad_id, TOKEN_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def plan_sequences(
    doc_offsets: np.ndarray, capacity: int, padding: float
) -> tuple[np.ndarray, list[list[int]]]:
    """Split documents into pieces and return the piece offsets and the piece indices of each sequence.

    Each full-length piece is its own sequence, and the rest are bin-packed by differencing. If that needs too
    many windows (e.g. when every piece is just over half the capacity), the rest are split at half the capacity,
    then at a quarter, and so on. The resulting short remainders balance the windows.
    """
    piece_counts = -(-np.diff(doc_offsets) // capacity)
    piece_offsets = np.append(
        np.repeat(doc_offsets[:-1], piece_counts)
        + capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts),
        doc_offsets[-1],
    )
    max_windows = int(
        -(-doc_offsets[-1] // capacity) * (1 + padding)
    ) - np.count_nonzero(np.diff(piece_offsets) == capacity)
    max_length = capacity
    while True:
        lengths = np.diff(piece_offsets)
        short_pieces = np.flatnonzero(lengths < capacity)
        windows = pack_windows(lengths[short_pieces].tolist(), capacity, max_windows)
        if windows is not None:
            full_sequences = [[piece] for piece in np.flatnonzero(lengths == capacity)]
            return piece_offsets, full_sequences + [
                sorted(short_pieces[window]) for window in windows
            ]
        max_length -= max_length // 2
        piece_offsets = np.union1d(
            piece_offsets,
            piece_offsets[short_pieces[lengths[short_pieces] > max_length]]
            + max_length,
        )


def _pack_pool(
    tokenizer: Broadcast,
    end_id: int,
    capacity: int,
    padding: float,
    pool: pa.RecordBatch,
) -> Columns:
    pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    token_ids, doc_offsets = encode(tokenizer, pool["text"], end_id)
    piece_offsets, sequences = plan_sequences(doc_offsets, capacity, padding)
    lengths = np.diff(piece_offsets)
    doc_indices = np.searchsorted(doc_offsets, piece_offsets[:-1], "right") - 1

    packed_order = np.concatenate(sequences)
    sequence_offsets = lengths_to_offsets([len(pieces) for pieces in sequences])
    sequence_indices = offsets_to_parent_indices(sequence_offsets)
    packed_offsets = lengths_to_offsets(lengths[packed_order])
    relative_offsets = (
        packed_offsets[:-1] - packed_offsets[sequence_offsets[sequence_indices]]
    )
    inverse_order = np.argsort(packed_order)
    return {
        "doc_id": pool["doc_id"].take(doc_indices),
        "start": piece_offsets[:-1] - doc_offsets[doc_indices],
        "length": lengths,
        "doc_tokens": np.diff(doc_offsets)[doc_indices],
        "sequence_id": pool["pool"][0].as_py() * SEQUENCES_PER_POOL
        + sequence_indices[inverse_order],
        "offset": relative_offsets[inverse_order],
        "ids": to_binary_array(token_ids, piece_offsets),
    }
