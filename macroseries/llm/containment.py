"""Word shingles in the JVM, and the exact check of how much of a passage a document contains."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from macroseries.llm.rows import document_key
from macroseries.operators.layout import prevent_filter_pushdown
from macroseries.operators.saved import Saved
from macroseries.warehouse.scratch import write_through

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def tokenize_words(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by ``words``: its runs of letters and digits in lower case; none if null."""
    words = regexp_extract_all(lower(coalesce("text", lit(""))), lit(_WORD_PATTERN), 0)
    return prevent_filter_pushdown(
        rows.withColumn("words", words).drop("text"), "words"
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Each row's key, as ``doc``, and its ``words``."""
    return tokenize_words(docs.select(document_key().alias("doc"), "text"))


def shingle_hash(start: Column, width: int) -> Column:
    """The hash of the ``width`` words from position ``start`` on."""
    return xxhash64(*(get("words", start + offset) for offset in range(width)))


def shingle_starts(width: int | Column, step: int = 1) -> Column:
    """Every ``step``-th position at which ``width`` words are left."""
    last = size("words") - width
    return when(last >= 0, sequence(lit(0), last, lit(step))).otherwise(array())


def distinct_shingles() -> Column:
    """The distinct shingles of ``words``, spelled out. The column ``width`` gives their length."""

    def spelled(start: Column) -> Column:
        positions = sequence(start, start + col("width") - 1)
        return array_join(transform(positions, lambda at: get("words", at)), " ")

    return array_distinct(transform(shingle_starts(col("width")), spelled))


def min_shared_shingles(threshold: float) -> Column:
    """How many of a passage's ``shingles`` make up the share ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError(f"The threshold must lie in (0, 1]; got {threshold}.")
    return ceil(F.round(size("shingles") * threshold, 9)).cast("int")


def verify_containment(
    docs: DataFrame, candidates: DataFrame, passages: Saved, inside: str
) -> DataFrame:
    """The candidates (``doc``, ``passage``) whose document has enough of the passage's shingles.

    ``passages`` has ``passage``, ``width``, ``shingles`` and ``needed``. The result keeps its other
    columns, and adds the ``shared`` shingles and their share as ``containment``. A document is
    shingled once, however many candidates it has.
    """
    candidates = write_through(candidates.distinct(), inside)
    pairs = passages.join_to(candidates, ["passage"], spread_by="doc")
    texts = docs.select(document_key().alias("doc"), "text")
    texts = Saved(pairs.select("doc", "width").distinct(), inside).join_to_few(
        texts, ["doc"]
    )
    held = tokenize_words(texts).select(
        "doc", explode(distinct_shingles()).alias("shingle")
    )

    each_shingle = explode("shingles").alias("shingle")
    known = Saved(passages.rows.select(each_shingle), inside)
    if known.fits_broadcast:
        held = known.join_to(held, ["shingle"], "left_semi")
    wanted = pairs.select("*", size("shingles").alias("total"), each_shingle).drop(
        "shingles"
    )
    return (
        wanted.join(held, ["doc", "shingle"], "left_semi")
        .groupBy(*wanted.drop("shingle").columns)
        .agg(collect_list("shingle").alias("shared"))
        .filter("size(shared) >= needed")
        .withColumn("containment", size("shared") / col("total"))
    )
