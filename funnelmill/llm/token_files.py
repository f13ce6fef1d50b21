"""Read and write a corpus as files of Simple-8b encoded token ids, sorted by ascending ``doc_id``.

Each file is a shard: a ``doc_id`` range stored as a series of frames. A frame holds whole documents: their ids
and lengths, and the four buffers of ``simple8b.PackedIds``. Uncompressed Parquet is the container format,
so that Spark commits the files on any storage system and failed or retried tasks leave no partial output.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from funnelmill.llm.arrays import to_binary_array, lengths_to_offsets, split_by_size
from funnelmill.llm.chunks import Columns, map_chunks
from funnelmill.llm.corpus import select_texts
from funnelmill.llm.simple8b import PackedIds, pack, unpack
from funnelmill.llm.tokens import TOKEN_TYPE, encode, broadcast_tokenizer
from funnelmill.session import shuffle_partitions

TOKENS_PER_FRAME = 1 << 17
ROW_GROUP_BYTES = 16 << 20
FRAME_SCHEMA = """shard int, shard_offset long, first_doc_id long, last_doc_id long, doc_ids array<long>, lengths array<long>,
    n_ids long, words binary, escapes binary, word_offsets binary, escape_offsets binary"""


def write_token_files(
    documents: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shards: int | None = None,
) -> None:
    """Tokenize each row, append ``end_id``, and write up to ``shards`` files to the new directory ``path``.

    A null or empty text encodes to just ``end_id``; long texts are never truncated. Null ids sort
    first. Duplicate rows are preserved, and rows with the same id are ordered by text. An
    empty table produces a directory with no frames. Other columns are ignored.
    """
    spark = documents.sparkSession
    sorted_docs = (
        select_texts(documents)
        .repartitionByRange(shards or shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", spark_partition_id())
    )
    frames = map_chunks(
        sorted_docs,
        "text",
        _ShardEncoder(broadcast_tokenizer(spark, tokenizer_path), end_id),
        FRAME_SCHEMA,
    )
    write_options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.enable.dictionary": False,
    }
    frames.write.options(**write_options).parquet(path, compression="none")


def read_token_files(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read the stored documents, optionally filtered to the inclusive ``doc_id_range``.

    Returns ``doc_id``, ``start`` (the token offset in the full corpus), ``n_tokens`` and ``ids``, as
    little-endian unsigned 32-bit integers. Frames and blocks outside the range are not decoded.
    """
    frames = spark.read.schema(FRAME_SCHEMA).parquet(path)
    sizes = frames.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    # The unpartitioned window sees only one row per file.
    shard_starts = sizes.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - col("size")).alias("start"),
    )
    if doc_id_range:
        overlaps = (col("last_doc_id") >= doc_id_range[0]) & (
            col("first_doc_id") <= doc_id_range[1]
        )
        frames = frames.where(overlaps | col("first_doc_id").isNull())
    frames_with_start = frames.join(broadcast(shard_starts), "shard")
    return map_chunks(
        frames_with_start,
        "words",
        partial(_decode, doc_id_range),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class _ShardEncoder:
    """Encodes a shard's chunks as frames. Each task attempt gets its own copy, starting at offset zero."""

    def __init__(self, tokenizer: Broadcast, end_id: int):
        self._tokenizer = tokenizer
        self._end_id = end_id
        self._offset = 0

    def __call__(self, chunk: pa.RecordBatch) -> Columns:
        ids, offsets = encode(self._tokenizer, chunk["text"], self._end_id)
        doc_ids = chunk["doc_id"].to_pylist()
        lengths = np.diff(offsets)
        frames = [
            {
                "shard": chunk["shard"][0].as_py(),
                "shard_offset": self._offset + offsets[start],
                "first_doc_id": doc_ids[start],
                "last_doc_id": doc_ids[end - 1],
                "doc_ids": doc_ids[start:end],
                "lengths": lengths[start:end],
                **pack(ids[offsets[start] : offsets[end]])._asdict(),
            }
            for start, end in split_by_size(lengths, TOKENS_PER_FRAME)
        ]
        self._offset += len(ids)
        return {name: [frame[name] for frame in frames] for name in frames[0]}


def _decode(wanted: tuple[int, int] | None, chunk: pa.RecordBatch) -> Columns:
    doc_ids = []
    starts = []
    lengths = []
    ids = [np.empty(0, TOKEN_TYPE)]
    for frame in chunk.to_pylist():
        doc_indices = [
            i
            for i, doc_id in enumerate(frame["doc_ids"])
            if _is_in_doc_range(doc_id, wanted)
        ]
        if doc_indices:
            start = doc_indices[0]
            end = doc_indices[-1] + 1
            offsets = lengths_to_offsets(frame["lengths"])
            doc_ids += frame["doc_ids"][start:end]
            starts += (
                frame["start"] + frame["shard_offset"] + offsets[start:end]
            ).tolist()
            lengths += frame["lengths"][start:end]
            ids.append(
                unpack(
                    PackedIds(*map(frame.get, PackedIds._fields)),
                    offsets[start],
                    offsets[end],
                )
            )
    lengths = np.array(lengths, np.int64)
    ids_by_document = to_binary_array(np.concatenate(ids), lengths_to_offsets(lengths))
    return {
        "doc_id": doc_ids,
        "start": starts,
        "n_tokens": lengths,
        "ids": ids_by_document,
    }


def _is_in_doc_range(doc_id: int | None, wanted: tuple[int, int] | None) -> bool:
    return not wanted or doc_id is not None and wanted[0] <= doc_id <= wanted[1]
