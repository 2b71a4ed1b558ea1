"""Operators that tune partitioning and physical execution without changing query results."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from itertools import accumulate
from math import ceil
from threading import Lock
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr

SLICE_COLUMN = "slice_no"

# Spark's default minimum split size for file scans.
_SMALLEST_SPLIT_BYTES = 4 * 2**20

# The size that Spark reports for a relation that is not backed by files.
_UNKNOWN_SIZE_BYTES = 2**63 - 1

# Beyond this many tasks, the overhead of tiny shuffle blocks outweighs the cost of spilling.
_MAX_TASKS = 2**15

# Below the minimum, a separate task and file aren't worthwhile. The maximum sorts in about 150 MB.
_MIN_ROWS_PER_TASK = 20_000
_MOST_TASK_ROWS = 500_000

# Observations take about 20 times more space in a sort than in Parquet.
_SORTED_SPLIT_BYTES = 16 * 2**20
_SPLIT_SIZE_CONFIG_KEY = "spark.sql.files.maxPartitionBytes"

_split_lock = Lock()
_split_ref_counts: Counter[SparkSession] = Counter()
_original_split_sizes: dict[SparkSession, str] = {}


def spread(rows: DataFrame, key: str = "file_id") -> DataFrame:
    """Repartition a small input by ``key`` so that parsing runs on every core.

    Raw files and records compress so well that a single split can be expensive to parse. A scan
    whose file sizes already give enough splits is unchanged, so large inputs are never shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return (
        rows
        if size_bytes >= num_cores * _SMALLEST_SPLIT_BYTES
        else rows.repartition(num_cores, key)
    )


def repartition_by_input_size(rows: DataFrame, *key: str | Column) -> DataFrame:
    """Repartition by ``key`` into one partition for every few megabytes of input files.

    An aggregate that selects whole rows sorts its input. Directly after a scan it would sort an
    entire split, and splits grow with the table. Repartitioning first makes the number of tasks
    scale with the input instead of their size.
    """
    return rows.repartition(estimate_task_count(rows), *key)


def estimate_task_count(rows: DataFrame, splits_per_task: int = 1) -> int:
    """Estimate one task per ``splits_per_task`` minimum-size input splits, at least one per core."""
    num_splits = _estimate_input_bytes(rows) / _SMALLEST_SPLIT_BYTES
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, min(ceil(num_splits / splits_per_task), _MAX_TASKS))


def group_hash_expr(group_cols: Iterable[str]) -> str:
    """Return SQL for the hash that identifies a row's group in :func:`repartition_into_slices`."""
    return f"xxhash64({', '.join(group_cols) or 'NULL'})"


def repartition_into_slices(
    rows: DataFrame,
    group_cols: Sequence[str],
    colocate_cols: Sequence[str],
    group_sizes: Mapping[int, int] | None = None,
) -> DataFrame:
    """Repartition into equal slices small enough to sort in memory, numbered in ``SLICE_COLUMN``.

    ``group_cols`` must have low cardinality. Groups are assigned contiguous offset ranges, so a
    slice holds part of a large group or several small ones. Within a group, rows with the same
    ``colocate_cols`` share a slice. Only the group sizes are computed up front, whereas range
    partitioning would compute all rows twice in order to sample them. Pass ``group_sizes``, keyed
    by :func:`group_hash_expr`, to skip that count as well.
    """
    group_id_expr = group_hash_expr(group_cols)
    if group_sizes is None:
        group_sizes = dict(rows.groupBy(expr(group_id_expr)).count().collect())
    group_sizes = dict(sorted(group_sizes.items())) or {0: 1}
    total_rows = sum(group_sizes.values())
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_slices = max(
        min(num_cores, total_rows // _MIN_ROWS_PER_TASK),
        ceil(total_rows / _MOST_TASK_ROWS),
    )

    def lookup_expr(values: Iterable[int]) -> str:
        map_entries = ", ".join(
            f"{group_id}L, {value}L" for group_id, value in zip(group_sizes, values)
        )
        return f"map({map_entries})[{group_id_expr}]"

    offset = lookup_expr(accumulate(group_sizes.values(), initial=0))
    size = lookup_expr(group_sizes.values())
    position = f"{offset} + pmod(xxhash64({', '.join(colocate_cols)}), {size})"
    slice_id = expr(f"int(({position}) DIV {ceil(total_rows / num_slices)})")
    return rows.withColumn(SLICE_COLUMN, slice_id).repartitionById(
        num_slices, SLICE_COLUMN
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's split size so that tasks can sort without spilling.

    Spark has no per-scan option for this. The override is reference-counted, and the original value
    is restored when the last thread exits. A value that is already small enough is not changed.
    """
    with _split_lock:
        current_split_size = spark.conf.get(_SPLIT_SIZE_CONFIG_KEY)
        if _parse_byte_size(current_split_size) > _SORTED_SPLIT_BYTES:
            _original_split_sizes[spark] = current_split_size
            spark.conf.set(_SPLIT_SIZE_CONFIG_KEY, _SORTED_SPLIT_BYTES)
        _split_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _split_lock:
            _split_ref_counts[spark] -= 1
            if not _split_ref_counts[spark]:
                del _split_ref_counts[spark]
                if spark in _original_split_sizes:
                    spark.conf.set(
                        _SPLIT_SIZE_CONFIG_KEY, _original_split_sizes.pop(spark)
                    )


def scan_in_small_splits(
    spark: SparkSession, scan: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return a file ``scan`` that is read in small splits by any later action.

    A task buffers its entire split while sorting it or writing it to a wide shuffle. The split size
    comes from the session that opened the files, so large tables are opened in a copy of ``spark``
    and shared through a global temp view. The configuration of ``spark`` is not modified.
    """
    rows = scan(spark)
    input_bytes = _estimate_input_bytes(rows)
    target_split_bytes = max(_SORTED_SPLIT_BYTES, ceil(input_bytes / _MAX_TASKS))
    bytes_per_core = input_bytes / spark.sparkContext.defaultParallelism
    current_split_bytes = min(
        bytes_per_core, _parse_byte_size(spark.conf.get(_SPLIT_SIZE_CONFIG_KEY))
    )
    # Skip cached tables, because dropping the view would uncache them.
    if (
        current_split_bytes <= target_split_bytes
        or rows.storageLevel != StorageLevel.NONE
    ):
        return rows

    scan_session = spark.newSession()
    for conf_key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        # A session also lists cluster configs supplied too late to take effect. Those can't be set.
        with suppress(AnalysisException):
            scan_session.conf.set(conf_key, value)
    scan_session.conf.set(_SPLIT_SIZE_CONFIG_KEY, target_split_bytes)
    view_name = f"scan_{uuid4().hex}"
    scan(scan_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def prevent_filter_pushdown(rows: DataFrame, column: str) -> DataFrame:
    """Make downstream filters on ``column`` reuse its value instead of repeating its parsing.

    The optimizer inlines a projection's expressions into any filter pushed below it. Routing the
    column through a generator prevents this, as filters on a generator's output aren't pushed down.
    """
    return rows.withColumn(column, explode(array(column)))


def _estimate_input_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return sum(size for size in sizes if size < _UNKNOWN_SIZE_BYTES)


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*([0-9]+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
