"""Corpus-wide deduplication of repeated line sequences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from macroseries.llm.rows import document_key, pack_rows, unpack_rows
from macroseries.operators.layout import prevent_filter_pushdown
from macroseries.operators.saved import Saved
from macroseries.warehouse.scratch import temporary_working_dir, write_through

_WHITESPACE_CHARS = " \t\r\f\v"


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove lines covered by a duplicate sliding window of ``window_lines`` lines.

    Windows skip blank lines and ignore leading and trailing whitespace. The first occurrence of a
    window by ``doc_id`` (nulls last) and position is kept; later ones are duplicates, even within
    the same text. Duplicate lines are merged into spans, which include any blank lines inside them.

    Every row is returned with its updated ``text``, ``removed_spans`` (zero-based ``first`` and
    ``last`` line) and ``lines_removed`` count. Null texts and texts shorter than a window are
    unchanged, and a fully duplicated text becomes empty. Rows with the same ID and text are treated
    as one document and get the same result. Different texts with the same ID are ordered by hash.
    """
    if window_lines < 1:
        raise ValueError(f"A window needs a line at least; got {window_lines}.")
    with temporary_working_dir(docs.sparkSession) as working_dir:
        windows = write_through(_hash_line_windows(docs, window_lines), working_dir)
        sort_key = "struct(doc.doc_id IS NULL, doc, start)"
        first_occurrences = windows.groupBy("high", "low").agg(
            expr(f"min({sort_key}) AS first"), expr("count(*) AS occurrences")
        )
        duplicate_hashes = Saved(
            first_occurrences.filter("occurrences > 1").drop("occurrences"), working_dir
        )
        matched_windows = duplicate_hashes.join_to(
            windows, ["high", "low"], spread_by="doc"
        )
        starts = sort_array(collect_set("start")).alias("starts")
        duplicate_starts = Saved(
            matched_windows.filter(f"{sort_key} > first").groupBy("doc").agg(starts)
        )
    docs_with_starts = duplicate_starts.join_to_few(
        pack_rows(docs, doc=document_key()), ["doc"], "left"
    )
    return _remove_duplicate_spans(docs_with_starts, window_lines)


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return each window's 128-bit hash and ``start`` index among the document's non-blank lines."""
    non_blank_lines = array_remove(
        transform(split("text", "\n"), _strip_line), ""
    ).alias("filled")
    line_cols = [get("filled", col("start") + offset) for offset in range(window_lines)]
    return (
        prevent_filter_pushdown(
            docs.select(document_key().alias("doc"), non_blank_lines), "filled"
        )
        .filter(size("filled") >= window_lines)
        .select(
            "*", explode(sequence(lit(0), size("filled") - window_lines)).alias("start")
        )
        .select(
            "doc",
            "start",
            xxhash64(*line_cols).alias("high"),
            xxhash64(lit(1), *line_cols).alias("low"),
        )
    )


def _remove_duplicate_spans(
    docs_with_starts: DataFrame, window_lines: int
) -> DataFrame:
    """Merge duplicate windows into spans and rebuild the text without them, in O(lines) time."""
    line_indices = sequence(lit(0), size("lines") - 1)
    spans_sql = f"""zip_with(
        filter(starts, (s, i) -> i = 0 OR s > get(starts, i - 1) + {window_lines}),
        filter(starts, (s, i) -> i = size(starts) - 1 OR get(starts, i + 1) > s + {window_lines}),
        (head, tail) -> struct(filled[head] AS first, filled[tail + {window_lines - 1}] AS last))"""
    gaps_sql = """zip_with(array_prepend(spans.last, -1), array_append(spans.first, size(lines)),
        (ended, begun) -> IF(begun > ended + 1, sequence(ended + 1, begun - 1), array()))"""
    docs_with_spans = (
        docs_with_starts.withColumn(
            "lines", when(col("starts").isNotNull(), split("row.text", "\n"))
        )
        .withColumn(
            "filled",
            F.filter(line_indices, lambda i: _strip_line(get("lines", i)) != ""),
        )
        .withColumn("spans", expr(spans_sql))
    )
    remaining_lines = transform(flatten(expr(gaps_sql)), lambda i: get("lines", i))
    removed_count = expr(
        "aggregate(spans, 0, (total, span) -> total + span.last - span.first + 1)"
    )
    return unpack_rows(
        docs_with_spans,
        text=when(col("spans").isNull(), col("row.text")).otherwise(
            array_join(remaining_lines, "\n")
        ),
        removed_spans=coalesce("spans", array()),
        lines_removed=coalesce(removed_count, lit(0)),
    )


def _strip_line(line: Column) -> Column:
    return btrim(line, lit(_WHITESPACE_CHARS))
