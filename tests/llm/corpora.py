"""Small test corpora. All texts are synthetic."""

import re
import string
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparison import assert_same_rows
from tests.tables import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "one",
    "Ünï Çödé no-break   em\u0085space 漢字。かな 🙂🙂 İstanbul",
    "a\r\nb\r\n\r\nb\r\n",
    "nul\x00byte it's , don't.  Two  spaces \n\n <|endoftext|> end.",
    "x" * 3000,
]
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    rng = Random(seed)
    return " ".join(
        _number_to_word(rng.randrange(vocabulary)) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows with three partitions."""
    return make_df(
        spark, {"doc_id": "bigint", "text": "string"}, list(rows)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal column names."""
    column_names = "row text_hash hash kept count position spans lines gone host path token pool shard ids _piece a.b".split()
    return df.withColumns({name: lit("other") for name in column_names})


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def assert_matches_corpus_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(words: list, n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def _number_to_word(number: int) -> str:
    return "".join(
        ("ba", "ce", "di", "fo", "gu", "ha", "ké", "li", "mo", "nu")[int(digit)]
        for digit in str(number)
    )
