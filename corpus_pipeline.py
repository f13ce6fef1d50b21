"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve the input columns. See the docstring of each stage's operator for how it handles nulls, duplicate
rows, empty tables and extra columns. This module is part of ``funnelmill.llm``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from funnelmill.files import Folder
from funnelmill.llm.contamination import drop_contaminated
from funnelmill.llm.corpus import read_table
from funnelmill.llm.line_runs import drop_repeated_lines
from funnelmill.llm.near_duplicates import drop_near_duplicates
from funnelmill.llm.packing import assemble_sequences
from funnelmill.llm.queries import (
    SEQUENCE_END_ID,
    SEQUENCE_TOKENS,
    build_training_segments,
)
from funnelmill.llm.repetition import drop_repetitive
from funnelmill.session import build_session, new_scratch_path, transient_tables


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, too repetitive or missing text."""
    return drop_repetitive(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence.

    Documents that contain only duplicate runs are dropped. ``n_chars`` is recomputed if present.
    """
    deduped_df = drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share at least 80% of their 5-word shingles, keeping the first.

    All empty documents are retained.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-grams from the benchmark.

    Empty documents are retained.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and return the token IDs as segments of 1024-token sequences.

    An empty document produces only its end token ID.
    """
    return build_training_segments(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(
    spark: SparkSession, sf_dir: str, checkpoint_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output as Parquet under the stage name.

    Checkpoints are written to ``checkpoint_dir``, which defaults to a new directory under the shared scratch
    directory. Each is published under its final name only after the write completes. Stages with an existing
    checkpoint are skipped, so an interrupted run can resume, but a different input requires a different directory.
    Each stage's intermediate tables are released before the next stage starts.
    """
    checkpoints = Folder(spark, checkpoint_dir or new_scratch_path(spark, "stages"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not checkpoints.exists(name):
            temp_name = checkpoints.new_name(f"unfinished-{name}-")
            with transient_tables(spark):
                stage(spark, docs, sf_dir).write.parquet(checkpoints.path(temp_name))
            checkpoints.publish(temp_name, name)
        docs = spark.read.parquet(checkpoints.path(name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into padded training sequences."
    )
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--stages",
        help="keeps the result of each stage; name it again to resume a stopped run",
    )
    options = parser.parse_args()
    pieces = run(build_session(), options.folder, options.stages)
    assemble_sequences(pieces, SEQUENCE_TOKENS, pad_id=SEQUENCE_END_ID).write.parquet(
        options.output
    )
