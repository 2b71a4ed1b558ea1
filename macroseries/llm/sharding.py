"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam).

Each shard has many virtual nodes on a hash ring. A key is assigned to the next node clockwise
whose shard has spare capacity. All keys on the arc before a node share a probe sequence, so
overflow is computed from per-arc row counts alone, and each row only needs its rank on its arc.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from macroseries.llm.rows import pack_rows, unpack_rows
from macroseries.llm.running_totals import with_running_total
from macroseries.operators.saved import Saved
from macroseries.warehouse.scratch import temporary_working_dir, write_through

# Maximum rows with the same id and group to number in one task; hotter keys use several tasks.
_DUPLICATES_PER_TASK = 1024


class ArcSegment(NamedTuple):
    """A range of rows on an arc, from rank ``first``, in groups of at least ``2 ** tier`` rows."""

    tier: int
    arc: int
    rows: int
    first: int = 0


class HashRing:
    """The virtual nodes of all shards in clockwise order. Adding a shard moves no existing node."""

    def __init__(self, shards: int, virtual_nodes: int) -> None:
        nodes = sorted(
            (_ring_position(f"{shard}/{node}"), shard)
            for shard in range(shards)
            for node in range(virtual_nodes)
        )
        self.positions = np.array([position for position, _ in nodes], np.int64)
        self.owners = [shard for _, shard in nodes]

    def arc(self, position_col: str) -> Column:
        """Return the index of the first node at or after each ring position."""
        node_positions = self.positions

        @arrow_udf("long")
        def find_next_node(positions: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(node_positions, positions.to_numpy())
                % len(node_positions)
            )

        return find_next_node(position_col)

    def clockwise(self, arc: int) -> Iterator[int]:
        """Iterate over each node's shard in one clockwise pass of the ring, starting at ``arc``."""
        return (
            self.owners[(arc + step) % len(self.owners)]
            for step in range(len(self.owners))
        )

    def place(
        self, segments: Sequence[ArcSegment], capacities: Sequence[int]
    ) -> list[tuple]:
        """Assign segments to shards, returning ``(tier, arc, rows, first, shard, first_slot)`` rows.

        Larger groups are placed first. Within a tier, segments that fit their primary shard go
        before those that overflow. Overflowing groups stay intact as long as some shard can hold
        them, and single rows fill the remaining capacity.
        """
        free_slots, placements = list(capacities), []

        def allocate(segment: ArcSegment, shard: int) -> ArcSegment:
            n_rows = min(segment.rows, free_slots[shard])
            placements.append(
                (
                    *segment._replace(rows=n_rows),
                    shard,
                    capacities[shard] - free_slots[shard],
                )
            )
            free_slots[shard] -= n_rows
            return segment._replace(
                rows=segment.rows - n_rows, first=segment.first + n_rows
            )

        for tier, tier_segments in groupby(
            sorted(segments, reverse=True), lambda s: s.tier
        ):
            overflow = []
            for segment in tier_segments:
                if segment.rows <= free_slots[self.owners[segment.arc]]:
                    allocate(segment, self.owners[segment.arc])
                else:
                    overflow.append(segment)
            for remainder in overflow:
                while remainder.rows:
                    required = min(remainder.rows, max(free_slots)) if tier else 1
                    candidates = (
                        shard
                        for shard in self.clockwise(remainder.arc)
                        if free_slots[shard] >= required
                    )
                    remainder = allocate(remainder, next(candidates))
        return placements


def assign_shards(
    docs: DataFrame,
    shards: int,
    group_col: str = "text",
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add a zero-based ``shard`` and a zero-based, contiguous ``slot`` within that shard.

    Each shard holds at most ``1 + slack`` times the mean row count, rounded up. With zero slack,
    row counts differ by at most one; with positive slack, fewer rows move when a shard is added.

    Rows with the same ``group_col`` value, including null, hash to the same position and share a
    shard unless no shard has capacity for them: the load bound takes precedence. Duplicate rows
    each get their own slot. The result depends only on the ids and groups, not on input order or
    partitioning.
    """
    if min(shards, virtual_nodes) < 1 or slack < 0:
        raise ValueError(
            "There must be a shard and a virtual node, and no negative slack."
        )
    spark = docs.sparkSession
    ring = HashRing(shards, virtual_nodes)
    packed = pack_rows(
        docs, key=struct(xxhash64(group_col).alias("position"), "doc_id")
    )
    with temporary_working_dir(spark) as work_dir:
        keys = write_through(_assign_ring_arcs(packed, ring, work_dir), work_dir)
        # Safe to collect: at most one row per virtual node and power-of-two tier.
        counts = keys.groupBy("tier", "arc").agg(F.sum("copies")).collect()
        ranked = with_running_total(keys, ["tier", "arc"], ["key"], "copies", work_dir)
        ranks = Saved(
            ranked.withColumnRenamed("before", "first_rank"), most=F.max("copies")
        )

    segments = [ArcSegment(*row) for row in counts]
    base_capacity, remainder = divmod(
        math.ceil(sum(s.rows for s in segments) * (1 + slack)), shards
    )
    placements = spark.createDataFrame(
        ring.place(
            segments, [base_capacity + (shard < remainder) for shard in range(shards)]
        ),
        "tier int, arc long, rows long, first long, shard int, first_slot long",
    )
    assigned = (
        _number_duplicates(packed, ranks)
        .withColumn("rank", col("first_rank") + col("before"))
        .join(broadcast(placements), ["tier", "arc"])
        .filter("rank >= first AND rank < first + rows")
    )
    return unpack_rows(
        assigned, shard=col("shard"), slot=expr("first_slot + rank - first")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _assign_ring_arcs(packed: DataFrame, ring: HashRing, work_dir: str) -> DataFrame:
    """Return each distinct key with its row count (``copies``), ``arc`` and group-size ``tier``."""
    keys = packed.groupBy("key").agg(count("*").alias("copies"))
    keys = write_through(keys.select("*", "key.position"), work_dir)
    tiers = keys.groupBy("position").agg(expr("int(log2(sum(copies))) AS tier"))
    tiered = Saved(tiers.filter("tier > 0"), work_dir).join_to(
        keys, ["position"], "left", "key"
    )
    return (
        tiered.fillna({"tier": 0})
        .withColumn("arc", ring.arc("position"))
        .drop("position")
    )


def _number_duplicates(packed: DataFrame, ranks: Saved) -> DataFrame:
    """Join rows to their key's rank and add ``before``, a zero-based row number per key."""
    max_copies = ranks.totals["most"] or 1
    row_number = (
        F.row_number().over(Window.partitionBy("key").orderBy("key"))
        if max_copies > 1
        else lit(1)
    )
    offset = row_number.cast("long") - 1
    if max_copies <= _DUPLICATES_PER_TASK:
        return ranks.join_to(packed, ["key"]).withColumn("before", offset)
    ranked = ranks.join_to(packed, ["key"], spread_by="key")
    is_hot = col("copies") > _DUPLICATES_PER_TASK
    hot_rows = ranked.filter(is_hot).withColumns(
        {"origin": spark_partition_id(), "one": lit(1)}
    )
    hot_rows = with_running_total(hot_rows, ["key"], ["origin"], "one").drop(
        "origin", "one"
    )
    return ranked.filter(~is_hot).withColumn("before", offset).unionByName(hot_rows)


def _ring_position(name: str) -> int:
    return int.from_bytes(
        hashlib.blake2b(name.encode(), digest_size=8).digest(), signed=True
    )
