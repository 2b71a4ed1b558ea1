"""Helpers for building small synthetic test corpora."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' temporary columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "doc",
    "key",
    "words",
    "salt",
    "part",
    "node",
    "start",
    "rank",
    "a.b",
    "c `d`",
)

_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text[, source]) plus conflicting columns."""
    table = pa.Table.from_pylist(
        [dict(zip(_DOCUMENT_SCHEMA.names, row)) for row in rows], _DOCUMENT_SCHEMA
    )
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def assert_clashing_columns_preserved(df: DataFrame) -> None:
    """Assert that the conflicting columns are still present with their original values."""
    for row in df.toArrow().select(CONFLICTING_COLUMN_NAMES).to_pylist():
        assert tuple(row.values()) == CONFLICTING_COLUMN_NAMES


def generate_words(seed: object, length: int) -> list[str]:
    """Generate random words that share no phrases with those from a different seed."""
    rng = Random(str(seed))
    return [f"w{rng.randrange(10**6)}" for _ in range(length)]


def replace_words(
    words: list[str], positions: Iterable[int], prefix: object = "x"
) -> list[str]:
    """Return a copy of ``words`` with new tokens at the given positions."""
    position_set = set(positions)
    return [
        f"{prefix}y{n}" if n in position_set else word for n, word in enumerate(words)
    ]


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into tokens on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    """Return the distinct word n-grams of length ``width``."""
    return set(zip(*(words[offset:] for offset in range(width))))


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))
