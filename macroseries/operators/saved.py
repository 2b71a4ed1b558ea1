"""Intermediate tables materialized on shared storage, and skew-tolerant joins against them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from macroseries.warehouse.scratch import write_through

MAX_BROADCAST_BYTES = 16 * 2**20

# Fraction of rows sampled to detect hot keys. It affects a join's partitioning, not its result.
_SKEW_SAMPLE_FRACTION = 0.02

# Maximum 64-bit words in a Bloom filter. With their indexes, they fill the broadcast limit.
_FILTER_WORDS = MAX_BROADCAST_BYTES // 16
# With more keys than this, the false positive rate would exceed 50%.
_MAX_BLOOM_FILTER_KEYS = 32 * _FILTER_WORDS


class Saved:
    """A DataFrame materialized to scratch storage, with metrics collected during the write.

    It is written under the ``inside`` directory if given, or else to the shared one. Writing
    truncates the lineage, so losing an executor only reruns its running tasks. ``count`` and
    ``bytes`` are the row count and estimated in-memory size, and ``totals`` holds any additional
    aggregates by name.
    """

    def __init__(
        self, rows: DataFrame, inside: str | None = None, **totals: Column
    ) -> None:
        row_bytes = sum(
            _estimate_value_bytes(col(field.name), field.dataType)
            for field in rows.schema
        )
        metrics = {"count": count("*"), "bytes": F.sum(row_bytes), **totals}
        observation = Observation()
        observed_df = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        self.rows = write_through(observed_df, inside)
        self.totals = observation.get
        self.count: int = self.totals["count"]
        self.bytes: int = self.totals["bytes"] or 0
        self.fits_broadcast = self.bytes <= MAX_BROADCAST_BYTES
        self._inside = inside

    def join_to(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        spread_by: str | None = None,
    ) -> DataFrame:
        """Join ``rows`` with this table, broadcasting it only if its measured size is small enough.

        If the join key may be skewed, set ``spread_by`` to a column that varies within a key. A
        shuffle join then salts each hot key across tasks in proportion to its share of the rows.
        """
        if self.fits_broadcast:
            return rows.join(broadcast(self.rows), list(on), how)
        if spread_by is None:
            return rows.join(self.rows.hint("merge"), list(on), how)
        return salted_join(rows, self.rows, on, how, spread_by, self._inside)

    def join_to_few(
        self, rows: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join like :meth:`join_to`, optimized for wide ``rows`` that mostly have no match.

        If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
        only the rows that pass it are shuffled. Left and anti joins add the rest in a second scan.
        """
        if self.fits_broadcast or self.count > _MAX_BLOOM_FILTER_KEYS:
            return self.join_to(rows, on, how)
        word_index, bitmask = _bloom_filter_position(
            [col(k).cast(self.rows.schema[k].dataType) for k in on]
        )
        bloom_df = self.rows.groupBy(word_index.alias("filter_word")).agg(
            bit_or(bitmask).alias("set_bits")
        )
        bloom_df = broadcast(write_through(bloom_df, self._inside))
        might_match = (word_index == col("filter_word")) & (
            bitmask.bitwiseAND(col("set_bits")) == bitmask
        )
        joined_df = self.join_to(rows.join(bloom_df, might_match, "left_semi"), on, how)
        if how in ("inner", "left_semi"):
            return joined_df
        return joined_df.unionByName(
            rows.join(bloom_df, might_match, "left_anti"), allowMissingColumns=True
        )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: str,
    inside: str | None = None,
) -> DataFrame:
    """Run an inner or left join, salting the hot keys in ``rows`` across tasks by ``spread_by``.

    The salt also includes the source partition ID, which separates rows with the same ``spread_by``
    value and is stable across task retries. The ``lookup_df`` rows for a hot key are replicated to
    each of its salts. Hot keys are detected eagerly, in a separate pass over the join keys.
    """
    hot_keys = broadcast(write_through(_find_hot_keys(rows, on), inside))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        flagged_df = df.join(hot_keys, xxhash64(*on) == col("hot_key"), "left")
        return flagged_df.withColumn("salt", expr(salt_expr)).drop("hot_key", "salts")

    salt_hash_expr = f"shiftright(xxhash64({spread_by}), 1) + spark_partition_id()"
    left = add_salt(rows, f"pmod({salt_hash_expr}, coalesce(salts, 1))")
    right = add_salt(lookup_df, "explode(sequence(0L, coalesce(salts, 1) - 1))")
    return left.join(right.hint("merge"), [*on, "salt"], how).drop("salt")


def _find_hot_keys(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key with more rows than an average shuffle partition.

    There are always fewer such keys than shuffle partitions.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_df = rows.select(xxhash64(*key_cols).alias("hot_key")).sample(
        _SKEW_SAMPLE_FRACTION, seed=0
    )
    rows_per_partition = max(sample_df.count() / num_partitions, 1)
    num_salts = ceil(count("*") / rows_per_partition).alias("salts")
    return sample_df.groupBy("hot_key").agg(num_salts).filter("salts > 1")


def _bloom_filter_position(key_cols: Sequence[Column]) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and the mask of the three bits it sets."""
    key_hash = xxhash64(*key_cols)
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
        for position in (
            shiftrightunsigned(key_hash, shift) % 64 for shift in (46, 52, 58)
        )
    )
    return pmod(key_hash, lit(_FILTER_WORDS)), bit1.bitwiseOR(bit2).bitwiseOR(bit3)


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the size of a value in bytes in Spark's internal row format."""
    if isinstance(dtype, StructType):
        return 16 + sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in dtype
        )
    if isinstance(dtype, ArrayType):
        zero = lit(0).cast("long")
        payload_bytes = aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
    elif isinstance(dtype, (StringType, BinaryType)):
        payload_bytes = octet_length(value).cast("long")
    else:
        return lit(8)
    return 16 + coalesce(payload_bytes, lit(0))
