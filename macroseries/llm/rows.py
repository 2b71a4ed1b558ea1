"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64


def document_key() -> Column:
    """Return a document's join key: a struct of ``doc_id`` and a hash of the text.

    Joins compare struct fields null-safely, so rows with a null id still match.
    Duplicate texts with different ids get different keys, so they do not create a hot key.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def pack_rows(rows: DataFrame, **derived: Column) -> DataFrame:
    """Pack all columns into a struct named ``row``, and add the ``derived`` columns next to it."""
    return rows.select(struct("*").alias("row"), *_alias_columns(derived))


def unpack_rows(packed: DataFrame, **added: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``added``, replacing any columns of the same name."""
    names = packed.schema["row"].dataType.names
    original_cols = (
        col("row")[name].alias(name) for name in names if name.lower() not in added
    )
    return packed.select(*original_cols, *_alias_columns(added))


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
