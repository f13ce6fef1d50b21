"""Line deduplication: find repeated runs of lines with a suffix array and remove all but the first occurrence.

The length threshold applies to the whole run, so menus and signatures are removed even if each line is short.
A short line in only a few documents may be a coincidence and is kept; one in many is removed as boilerplate.
Uses only DataFrame functions. Texts are read twice and shuffled at most once; intermediate stages process
only hashes, positions and ranks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    flatten,
    greatest,
    lag,
    length,
    lit,
    posexplode,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

from funnelmill.errors import InvalidParameter
from funnelmill.functions.numbers import or_zero
from funnelmill.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    nest_rows_with_key,
    select_keyed_texts,
    checkpoint_to_parquet,
    join_findings,
)
from funnelmill.llm.suffix_array import POSITION_KEY, find_longest_previous_matches
from funnelmill.operators.checkpoints import join_by_pointer
from funnelmill.session import written

WHITE_SPACE = " \t\n\v\f\r"
# Blank lines stay attached to the preceding line, so they do not break a run and are deleted with it.
LINE_BREAK = r"\n(?=[ \t\x0B\f\r]*+\S)"


def find_repeated_runs(
    documents: DataFrame, min_chars: int = 50, min_documents: int = 5
) -> DataFrame:
    """Return maximal duplicate runs as ``doc_id``, ``text_hash`` and a zero-based line range ``[start, end)``.

    A run is one or more consecutive lines totalling at least ``min_chars`` characters. Lines are
    trimmed before they are compared and measured. A run is a duplicate if it also starts in a document
    with a smaller id, or earlier in the same document; texts that share an id are ordered by hash.
    It is maximal if no other duplicate run contains it. Maximal runs may overlap.

    A line found in at least ``min_documents`` documents counts as a run regardless of length, so shorter
    sequences shared by that many documents are also detected, line by line.
    """
    if min(min_chars, min_documents) < 1:
        raise InvalidParameter(
            "a run has at least one character and lies in at least one document"
        )
    line = btrim("line", lit(WHITE_SPACE))
    lines = (
        select_keyed_texts(documents.where(col("doc_id").isNotNull()))
        .select(
            *DOCUMENT_KEY_COLUMNS,
            posexplode(split("text", LINE_BREAK)).alias("position", "line")
        )
        .select(
            *POSITION_KEY,
            xxhash64(line).alias("hash"),
            F.hash(line).alias("check"),
            length(line).alias("chars")
        )
        .distinct()
    )
    matches = checkpoint_to_parquet(
        find_longest_previous_matches(lines.where(col("chars") > 0))
    )
    common_lines = written(
        matches.rows.where(col("chars") < min_chars)
        .groupBy("symbol")
        .agg(
            (count_distinct(*DOCUMENT_KEY_COLUMNS) >= min_documents).alias("is_common")
        )
        .where("is_common")
    )

    doc_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS)
    preceding_window = doc_window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    min_run_window = doc_window.orderBy("chars_before").rangeBetween(0, min_chars - 1)
    meets_min_chars = (col("run_chars") >= min_chars) & (
        col("run_lines") <= col("match")
    )
    return (
        join_by_pointer(
            matches.rows.where(col("match") > 0),
            matches.size,
            common_lines,
            "symbol",
            "left",
        )
        .withColumn("chars_before", or_zero(F.sum("chars").over(preceding_window)))
        .withColumns(
            {
                "run_chars": F.sum("chars").over(min_run_window),
                "run_lines": count("*").over(min_run_window),
            }
        )
        .where(meets_min_chars | col("is_common"))
        .withColumn(
            "end",
            (col("position") + when(meets_min_chars, col("match")).otherwise(1)).cast(
                "int"
            ),
        )
        .withColumn(
            "is_maximal", col("end") > or_zero(F.max("end").over(preceding_window))
        )
        .where("is_maximal")
        .select(*DOCUMENT_KEY_COLUMNS, col("position").alias("start"), "end")
    )


def delete_repeated_lines(
    documents: DataFrame, min_chars: int = 50, min_documents: int = 5
) -> DataFrame:
    """Remove the lines found by ``find_repeated_runs``; return ``doc_id``, ``text`` and the line count ``n_deleted``.

    Texts with nothing to delete, including null or empty ones, are unchanged; fully deleted texts become
    empty. Long texts are never truncated. Duplicate rows count as one document and get the same result.
    Rows with a null id cannot be ordered, so they pass through unchanged and do not affect other rows.
    Empty input returns no rows. Other columns are ignored.
    """
    return _rewrite_texts(documents, min_chars, min_documents).select(
        "doc_id", "text", "n_deleted"
    )


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = 50, min_documents: int = 5
) -> DataFrame:
    """Deduplicate lines like ``delete_repeated_lines``, but keep all columns and drop rows that become blank."""
    is_emptied = (col("n_deleted") > 0) & ~col("text").rlike(r"\S")
    deduplicated = _rewrite_texts(documents, min_chars, min_documents).where(
        ~is_emptied
    )
    return deduplicated.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _rewrite_texts(
    documents: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    non_overlapping_start = greatest(
        "start",
        lag("end").over(Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("start")),
    )
    deleted_positions = (
        find_repeated_runs(documents, min_chars, min_documents)
        .withColumn("positions", sequence(non_overlapping_start, col("end") - 1))
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(flatten(collect_list("positions")).alias("gone"))
    )
    # Bind the lines as a lambda argument so the split runs once, wherever the optimizer moves this expression.
    deduplicated_text = transform(
        array(split("row.text", LINE_BREAK)), _remaining_text
    )[0]
    return join_findings(
        nest_rows_with_key(documents), written(deleted_positions)
    ).withColumns(
        {
            "text": when(col("gone").isNotNull(), deduplicated_text).otherwise(
                col("row.text")
            ),
            "n_deleted": coalesce(array_size("gone"), lit(0)).cast("long"),
        }
    )


def _remaining_text(lines: Column) -> Column:
    remaining_positions = array_except(sequence(lit(0), array_size(lines) - 1), "gone")
    return array_join(
        transform(remaining_positions, lambda position: lines[position]), "\n"
    )
