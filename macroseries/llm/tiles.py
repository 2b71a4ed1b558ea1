"""Pairwise comparison of the shingle sets that share a pivot, in tiles of bounded size.

A pivot's sets are split into core members, which need no comparison with each other, and non-core
members. Both are hash-partitioned into blocks, and a tile pairs one non-core block with one later
block. Each tile is first screened using sketches only. Full sets are fetched and verified only for
the remaining candidate pairs, and a tile emits only the edges needed to connect the matches.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, expr

from macroseries.llm.hyperminhash import NUM_BUCKETS, may_reach_threshold
from macroseries.operators.saved import Saved

# A set of up to this many shingles occupies one slot in a block; a larger set occupies several.
_SHINGLES_PER_SLOT = 4096
_TILE_KEY = ["pivot", "left_block", "right_block"]


def places(size_col: str) -> Column:
    """Return the number of block slots a set occupies, given its shingle count."""
    return ceil(col(size_col) / _SHINGLES_PER_SLOT).cast("int")


def sketch_matrix(registers: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Deserialize sketches into a matrix with one sketch per row."""
    return np.frombuffer(b"".join(registers.to_pylist()), np.uint16).reshape(
        -1, NUM_BUCKETS
    )


def assign_tiles(members: DataFrame, slots_per_block: int, inside: str) -> DataFrame:
    """Explode each member (``pivot, node, component, places, is_core``) into one row per tile."""
    block_counts = members.groupBy("pivot").agg(
        expr(f"ceil(sum(IF(is_core, 0, places)) / {slots_per_block}) AS outer_blocks"),
        expr(f"ceil(sum(IF(is_core, places, 0)) / {slots_per_block}) AS core_blocks"),
    )
    return (
        Saved(block_counts.filter("outer_blocks > 0"), inside)
        .join_to(members, ["pivot"], spread_by="node")
        .selectExpr(
            "*",
            """IF(is_core, outer_blocks + pmod(xxhash64(node), core_blocks),
                  pmod(xxhash64(node), outer_blocks)) AS block""",
            "explode(sequence(0, outer_blocks + IF(is_core, 0, core_blocks) - 1)) AS other",
        )
        .filter("block <> other")
        .selectExpr(
            "pivot",
            "least(block, other) AS left_block",
            "greatest(block, other) AS right_block",
            "node",
            "component",
            "block < other AS is_left",
            # Pairs within a non-core block are compared in its tile with the first core block.
            "block > other OR other = outer_blocks AS is_right",
        )
    )


def screen_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    """Filter tile rows to candidate pairs using their ``registers``, and add ``partners``."""

    def screen_tile(tile: pa.Table) -> pa.Table:
        nodes, components, sizes, is_left, is_right = (
            tile[name].to_numpy()
            for name in ("node", "component", "n_shingles", "is_left", "is_right")
        )
        sketches = sketch_matrix(tile["registers"])
        partners = [nodes[:0]] * len(nodes)
        is_candidate = np.zeros(len(nodes), bool)
        for row in np.flatnonzero(is_left):
            is_eligible = (
                is_right
                & (components != components[row])
                & (~is_left | (nodes > nodes[row]))
            )
            candidates = np.flatnonzero(is_eligible)
            candidates = candidates[
                may_reach_threshold(
                    threshold,
                    sketches[row],
                    sizes[row],
                    sketches[candidates],
                    sizes[candidates],
                )
            ]
            if len(candidates):
                partners[row] = nodes[candidates]
                is_candidate[candidates] = is_candidate[row] = True
        projected = tile.select([*_TILE_KEY, "node", "component"])
        return projected.append_column("partners", pa.array(partners)).filter(
            is_candidate
        )

    base_schema = ", ".join(
        f"{name} long" for name in [*_TILE_KEY, "node", "component"]
    )
    return tiles.groupBy(*_TILE_KEY).applyInArrow(
        screen_tile, f"{base_schema}, partners array<long>"
    )


def verify_candidates(screened: DataFrame, threshold: float) -> DataFrame:
    """Verify pairs by exact Jaccard similarity of ``shingles``; return edges between components."""
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        components = tile["component"].to_numpy().copy()
        sets, sizes, n_distinct = _to_dense_ids(tile["shingles"].to_pylist())
        initial_components = components.copy()
        in_current_set = np.zeros(n_distinct, bool)
        for row, partners in enumerate(tile["partners"].to_numpy()):
            candidates = np.flatnonzero(
                np.isin(nodes, partners) & (components != components[row])
            )
            if not len(candidates):
                continue
            in_current_set[sets[row]] = True
            hits = in_current_set[
                np.concatenate([sets[candidate] for candidate in candidates])
            ]
            in_current_set[sets[row]] = False
            intersection = np.add.reduceat(
                hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
            )
            union = sizes[row] + sizes[candidates] - intersection
            linked = components[
                [row, *candidates[intersection * denominator >= numerator * union]]
            ]
            components[np.isin(components, linked)] = linked.min()
        is_merged = components != initial_components
        return pa.table(
            {"node": initial_components[is_merged], "parent": components[is_merged]}
        )

    return screened.groupBy(*_TILE_KEY).applyInArrow(
        verify_tile, "node long, parent long"
    )


def _to_dense_ids(
    serialized_sets: list[bytes],
) -> tuple[list[np.ndarray], np.ndarray, int]:
    """Encode hashes as dense ids; return the encoded sets, their sizes and the number of ids."""
    hashes, dense_ids = np.unique(
        np.frombuffer(b"".join(serialized_sets), np.uint64), return_inverse=True
    )
    sizes = np.array([len(blob) // hashes.itemsize for blob in serialized_sets])
    return np.split(dense_ids, np.cumsum(sizes)[:-1]), sizes, len(hashes)
