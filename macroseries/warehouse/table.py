"""A table stored as partitioned, sorted Parquet. Updates rewrite only the affected partitions."""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr

from macroseries.operators.frames import conform_to_schema, create_empty_df, union_all
from macroseries.operators.layout import (
    group_hash_expr,
    repartition_into_slices,
    small_splits,
)
from macroseries.schemas import Schema, to_ddl
from macroseries.warehouse.layouts import UNPARTITIONED, TableLayout
from macroseries.warehouse.versions import VersionedDirectory

ObservedMetrics = Mapping[str, Any]
"""Aggregate values collected while counting or writing rows, keyed by metric name."""


class Table:
    """A table stored at ``path``. Updates match rows on ``key``, which need not be unique.

    Until the first write, reads return ``seed``, if provided. The first write includes all seed
    rows, so the table no longer depends on the seed afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str] = (),
        layout: TableLayout = UNPARTITIONED,
        seed: DataFrame | None = None,
    ) -> None:
        self.schema = schema
        self.key = list(key)
        self.order = list(dict.fromkeys([*layout.partitions, *layout.order, *key]))
        self.versions = VersionedDirectory(spark, path, len(layout.partitions))
        self._spark = spark
        self._layout = layout
        self._seed = seed

    def is_written(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.versions.current() is not None

    def exists(self) -> bool:
        """Return whether the table has seed data or at least one commit."""
        return self._seed is not None or self.is_written()

    def notes(self) -> Mapping[str, int]:
        """Return the metadata recorded with the latest commit."""
        current = self.versions.current()
        return current.notes if current else {}

    def partitions_of(
        self, df: DataFrame, *measures: Column
    ) -> dict[str, ObservedMetrics]:
        """Return statistics for each partition that ``df`` maps to, keyed by partition path.

        Each entry includes the row count (``rows``) and any named aggregates in ``measures``.
        """
        layout = self._layout
        stats_df = df.groupBy(*layout.columns().values()).agg(
            layout.folder().alias("folder"),
            expr(group_hash_expr(layout.partitions.values())).alias("group"),
            count("*").alias("rows"),
            *measures,
        )
        return {
            stats.folder: stats.asDict() for stats in stats_df.collect() if stats.rows
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot with a plain scan; later writes don't affect the result.

        If ``partitions`` is given, return only the rows that rewriting them would replace: the rows
        in those partitions, or the entire seed before the first write. A missing table is empty.
        """
        return self._scan(partitions).selectExpr(*self.schema)

    def read_where(self, condition: Column) -> DataFrame:
        """Read the rows matching ``condition``, which may use partition columns for pruning."""
        return self._scan(None).filter(condition).selectExpr(*self.schema)

    def arrange(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        partition_stats: Iterable[ObservedMetrics],
    ) -> DataFrame:
        """Add the partition columns and repartition into evenly sized slices of each partition.

        Within a partition, rows with the same ``group_cols`` go to the same task.
        ``partition_stats`` holds the :meth:`partitions_of` results for ``df``. It may have several
        entries per partition if the rows were counted in separate batches.
        """
        layout, row_counts = self._layout, Counter()
        for stats in partition_stats:
            row_counts[stats["group"]] += stats["rows"]
        keyed_df = df.withColumns(layout.columns())
        return repartition_into_slices(
            keyed_df, list(layout.partitions), group_cols, row_counts
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        self.rewrite(None, df)
        return self.read()

    def update(self, df: DataFrame, clear: DataFrame | None = None) -> None:
        """Upsert by key: delete stored rows whose key is in ``df`` or ``clear``, then insert ``df``.

        Both inputs are evaluated more than once, so they should be cheap to compute.
        """
        if not self.exists():
            self.rewrite(None, df)
            return
        changes_df = df if clear is None else union_all([df, clear.select(*self.key)])
        if affected := self.partitions_of(changes_df):
            join_cond = expr(
                " AND ".join(f"old.{name} <=> new.{name}" for name in self.key)
            )
            keys_df = changes_df.select(*self.key).distinct().alias("new")
            unchanged_df = (
                self.read(affected).alias("old").join(keys_df, join_cond, "left_anti")
            )
            self.rewrite(
                affected, unchanged_df.union(conform_to_schema(df, self.schema))
            )

    def rewrite(
        self,
        partitions: Collection[str] | None,
        df: DataFrame,
        carried: DataFrame | None = None,
        measures: Sequence[Column] = (),
        notes: Callable[[ObservedMetrics], Mapping[str, int]] | None = None,
        arranged: bool = False,
    ) -> ObservedMetrics:
        """Atomically overwrite ``partitions`` with ``df``, or the whole table if it is ``None``.

        ``carried`` holds unchanged rows from those partitions, which are copied without a shuffle.
        ``measures`` are named aggregates over ``df``, observed during the write and returned.
        ``notes`` optionally converts those metrics into commit metadata for the next writer.
        ``arranged`` means ``df`` was repartitioned by :meth:`arrange` and needs no further shuffle.
        """
        layout = self._layout
        current = self.versions.current()
        observation = Observation()
        if current is None and carried is not None:
            # Seed rows don't follow the table layout yet, so they can't be copied as is.
            df = union_all([df, carried])
            carried = None
            arranged = False
        # Recomputing the partition columns would make Spark lose track of the existing sort order.
        df = self._conformed(df) if arranged else self._with_partitions(df)
        if layout.gathered and not arranged:
            df = df.hint("rebalance", *layout.partitions)
        if measures:
            df = df.observe(observation, *measures)
        if carried is not None:
            df = union_all([df, self._with_partitions(carried)])
        version = self._write(df)

        existing = current.partitions if current and partitions is not None else {}
        retained = {
            name: stored_version
            for name, stored_version in existing.items()
            if name not in partitions
        }
        metrics = observation.get if measures else {}
        self.versions.commit(version, retained, notes(metrics) if notes else {})
        return metrics

    def _scan(self, partitions: Collection[str] | None) -> DataFrame:
        current = self.versions.current()
        if current is None and self._seed is not None:
            return self._with_partitions(self._seed)
        paths = [
            f"{self.versions.path}/{version}{partition}"
            for partition, version in (current.partitions.items() if current else ())
            if partitions is None or partition in partitions
        ]
        if not paths:
            return self._with_partitions(create_empty_df(self._spark, self.schema))
        reader = self._spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.versions.path
        )
        # Spark writes empty strings to the null partition, so restore them on read.
        fill_values = {
            name: ""
            for name in self._layout.partitions
            if self.schema.get(name) == "string"
        }
        df = reader.parquet(*paths)
        return df.fillna(fill_values) if fill_values else df

    def _conformed(self, df: DataFrame) -> DataFrame:
        extra_cols = [name for name in df.columns if name not in self.schema]
        return conform_to_schema(df, self.schema, keep=extra_cols)

    def _with_partitions(self, df: DataFrame) -> DataFrame:
        return self._conformed(df).withColumns(self._layout.columns())

    def _write(self, df: DataFrame) -> str:
        partition_cols = self._layout.partitions
        version = self.versions.unused_name()
        df = df.selectExpr(*{**self.schema, **partition_cols})
        if partition_cols:
            df = df.sortWithinPartitions(*partition_cols, *self._layout.order)
        with small_splits(self._spark):
            writer = df.write.partitionBy(*partition_cols)
            writer.parquet(f"{self.versions.path}/{version}", compression="zstd")
        return version
