"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.sources.workspace import materialize

MAX_BROADCAST_ROWS = 200_000

# The Bloom filter uses blocks of eight 64-bit words. A key sets one bit in each word of its block.
_BLOCK_WORDS = 8
_KEYS_PER_BLOCK = 40
_MIN_BLOCKS, _MAX_BLOCKS = 1 << 17, 1 << 22


def join_summary(
    rows: DataFrame, summary_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a DataFrame that is already aggregated by the join keys.

    Adaptive query execution (AQE) broadcasts the summary if it is small at runtime, and otherwise
    splits skewed partitions. Skew splitting requires a dedicated shuffle on both sides of the join,
    but an aggregate is already partitioned by its keys. The rebalance hint adds that shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return rows.join(summary_df.hint("rebalance"), keys, how)


def broadcast_if_small(table: DataFrame, row_count_bound: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count bound is within the limit."""
    return F.broadcast(table) if row_count_bound <= MAX_BROADCAST_ROWS else table


def materialize_with_broadcast_hint(table: DataFrame) -> DataFrame:
    """Materialize and count a narrow table, adding a broadcast hint if it is small."""
    table = materialize(table)
    return broadcast_if_small(table, table.count())


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Left or inner join to a narrow lookup table without sending a whole hot key to one task.

    The lookup is counted, so it should be cheap to read twice. A small lookup is broadcast.
    Otherwise, keys with more rows than an average shuffle partition are salted by ``salt_columns``
    and their lookup rows are replicated for each salt. There are fewer hot keys than partitions, so
    the list is broadcast. Null keys never match but are also salted. Does not require AQE.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup is a left or an inner join, not {how!r}")
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_df), key, how)

    partition_count = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = materialize(rows.groupBy(F.col(key).alias("_hot")).count())
    avg_partition_rows = max(
        (key_counts.agg(F.sum("count")).first()[0] or 0) / partition_count, 1
    )
    hot_keys = key_counts.select(
        "_hot", F.ceil(F.col("count") / avg_partition_rows).alias("_salts")
    ).filter("_salts > 1")
    salt_count = F.coalesce("_salts", F.lit(1))

    def add_salt(table: DataFrame, salt: Column) -> DataFrame:
        joined_df = table.join(
            F.broadcast(hot_keys), F.col(key).eqNullSafe(F.col("_hot")), "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_hot", "_salts")

    salted_df = add_salt(rows, F.pmod(F.xxhash64(*salt_columns), salt_count))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), salt_count - 1)))
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


class KeyBloomFilter:
    """A Bloom filter over the rows of ``keys_df``, to prefilter a large table before a shuffle.

    It has no false negatives, and a false positive rate below 1% for up to five million keys. If
    ``key_count`` is given, it is sized to maintain that rate for up to 170 million keys. The bit
    array is capped at 8 MB or 256 MB respectively, so it can always be broadcast. Columns are
    matched by name and must have the same types.
    """

    def __init__(self, keys_df: DataFrame, key_count: int = 0) -> None:
        block_count = min(max(key_count // _KEYS_PER_BLOCK, _MIN_BLOCKS), _MAX_BLOCKS)
        key_hash = f"xxhash64({', '.join(keys_df.columns)})"
        self._block = F.expr(f"pmod(xxhash64({key_hash}), {block_count})")
        self._bits = {
            f"_word{word}": F.expr(
                f"shiftleft(1L, int(({key_hash} >> {6 * word}) & 63))"
            )
            for word in range(_BLOCK_WORDS)
        }
        words = (F.bit_or(bit).alias(name) for name, bit in self._bits.items())
        self._blocks = F.broadcast(
            keys_df.groupBy(self._block.alias("_filter_block")).agg(*words)
        )

    @classmethod
    def sized_for(cls, keys_df: DataFrame) -> KeyBloomFilter:
        """Build a filter sized for ``keys_df``, which is counted and so should be cheap to read."""
        return cls(keys_df, keys_df.count())

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key matches the filter, including false positives."""
        return rows.join(self._blocks, self._is_set(), "left_semi")

    def failing(self, rows: DataFrame) -> DataFrame:
        """Return the complement of :meth:`passing`. Equal keys always get the same result."""
        return rows.join(self._blocks, self._is_set(), "left_anti")

    def _is_set(self) -> Column:
        bit_checks = (
            F.col(name).bitwiseAND(bit) != 0 for name, bit in self._bits.items()
        )
        return reduce(and_, bit_checks, self._block == F.col("_filter_block"))
