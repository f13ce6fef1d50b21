"""Reader for raw JSON Lines export files named ``<object>_<YYYY-MM-DD>T<HH>_<MM>.jsonl``."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    initcap,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    regexp_extract,
    xxhash64,
)

from funnelmill.functions.numbers import or_zero
from funnelmill.functions.times import time_bucket
from funnelmill.session import materialize

_FILE_NAME_REGEX = r"^([A-Za-z]+)_(\d{4}-\d{2}-\d{2}T\d{2})_(\d{2})"

# Size of the line ID range reserved for each export minute. Each file's IDs start in the lower half of the range.
IDS_PER_EXPORT = 2**36


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the raw lines of all non-hidden files in ``folder`` into the ``crm_exports`` schema.

    The object name and export time are parsed from the file name. If it does not match the pattern, both are
    null and the lines are quarantined downstream. ``line_id`` increases with export time and position in the file.
    A file's starting ID depends only on its name and contents, so IDs are stable regardless of how files
    are batched into loads, and copies of a file are deduplicated. In the rare case that two files from the
    same minute have overlapping IDs, ``file_name`` disambiguates their lines.

    Large files are read in parallel blocks; assigning line IDs needs only one summary row per block.
    """
    block_key = ["file_path", "file_block_start"]
    raw_df = spark.read.options(recursiveFileLookup=True).text(folder)
    lines = materialize(
        raw_df.select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            "_metadata.file_name",
            col("value").alias("payload"),
            monotonically_increasing_id().alias("position"),
        )
    )

    object_name, hour, minute = (
        regexp_extract("file_name", _FILE_NAME_REGEX, group) for group in (1, 2, 3)
    )
    file_window = Window.partitionBy("file_path")
    preceding_blocks_window = file_window.orderBy("file_block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    export_bucket = or_zero(time_bucket("exported_at", timedelta(minutes=1)))
    file_start_id = export_bucket * IDS_PER_EXPORT + pmod(
        "file_hash", IDS_PER_EXPORT // 2
    )
    blocks = (
        lines.groupBy(*block_key, "file_name")
        .agg(
            count("*").alias("lines"),
            F.min("position").alias("first_position"),
            F.sum(F.hash("payload")).alias("checksum"),
        )
        .withColumns(
            {
                "exported_at": concat_ws(":", hour, minute).try_cast("timestamp_ntz"),
                "file_hash": xxhash64("file_name", F.sum("checksum").over(file_window)),
                "lines_before": or_zero(F.sum("lines").over(preceding_blocks_window)),
            }
        )
        .withColumn(
            "first_copy",
            F.min("file_path").over(Window.partitionBy("file_name", "file_hash")),
        )
        .where(col("file_path") == col("first_copy"))
        .select(
            *block_key,
            nullif(initcap(object_name), lit("")).alias("object_name"),
            "exported_at",
            (file_start_id + col("lines_before") - col("first_position")).alias(
                "shift"
            ),
        )
    )
    line_id = (col("position") + col("shift")).alias("line_id")
    return lines.join(blocks, block_key).select(
        line_id, "file_name", "object_name", "exported_at", "payload"
    )
