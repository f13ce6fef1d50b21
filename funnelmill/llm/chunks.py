"""Run NumPy and Arrow functions on the executors over size-bounded chunks of text."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import funnelmill
from funnelmill.files import Folder
from funnelmill.llm.arrays import split_by_size
from funnelmill.session import get_shared_dir

# Intermediate arrays use roughly 30 times the chunk size in memory.
CHUNK_BYTES = 1 << 20
COUNT_BUFFER_BYTES = 16 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, object]

_sessions_with_library = WeakSet()


def map_chunks(
    df: DataFrame, text_col: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to chunks of consecutive rows with about ``CHUNK_BYTES`` in ``text_col``. Values are never split."""
    arrow_schema = _prepare_arrow_map(df.sparkSession, schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(func(chunk), arrow_schema)
            for chunk in _iter_chunks(batches, text_col)
        )

    return df.mapInArrow(map_partition, schema)


def count_in_chunks(
    df: DataFrame, text_col: str, func: Callable[[pa.RecordBatch], Columns], key: str
) -> DataFrame:
    """Sum the per-chunk ``count`` from ``func`` by the string column ``key``, pre-aggregating within each partition."""

    def sum_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(partial_counts, arrow_schema).group_by(
            key, use_threads=False
        )
        return (
            grouped.aggregate([("count", "sum")])
            .rename_columns(arrow_schema.names)
            .to_batches()
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts, buffered_bytes = [], 0
        for chunk in _iter_chunks(batches, text_col):
            partial_counts.append(pa.RecordBatch.from_pydict(func(chunk), arrow_schema))
            buffered_bytes += partial_counts[-1].nbytes
            if buffered_bytes > COUNT_BUFFER_BYTES:
                yield from sum_counts(partial_counts)
                partial_counts, buffered_bytes = [], 0
        yield from sum_counts(partial_counts)

    schema = f"{key} string, count long"
    arrow_schema = _prepare_arrow_map(df.sparkSession, schema)
    return (
        df.mapInArrow(count_partition, schema)
        .groupBy(key)
        .agg(F.sum("count").alias("count"))
    )


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare_arrow_map(df.sparkSession, schema)

    def apply_to_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(
            func(pa.concat_batches(group.to_batches())), arrow_schema
        )

    return df.groupBy(*keys).applyInArrow(apply_to_group, schema)


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], text_col: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in split_by_size(
            pc.binary_length(batch[text_col]).to_numpy(), CHUNK_BYTES
        ):
            yield batch[start:end]


def _prepare_arrow_map(spark: SparkSession, schema: str) -> pa.Schema:
    # By default, an Arrow batch of text can reach 64 MB, held off-heap by both the JVM and the Python worker.
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, CHUNK_BYTES * 7 // 8)
    if spark.sparkContext not in _sessions_with_library:
        _ship_library(spark)
        _sessions_with_library.add(spark.sparkContext)
    return to_arrow_schema(StructType.fromDDL(schema))


def _ship_library(spark: SparkSession) -> None:
    """Distribute the library as a zip to current and future executors, so it need not be installed on them."""
    package_dir = Path(funnelmill.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    shared_dir = Folder(spark, get_shared_dir(spark))
    zip_name = f"{shared_dir.new_name('funnelmill-')}.zip"
    shared_dir.write_bytes(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(shared_dir.path(zip_name))
