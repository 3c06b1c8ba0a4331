"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring. Rows are assigned in ring order, each to the
first shard clockwise from its key that has spare capacity. No shard can exceed its capacity, and
adding a shard or a few rows causes little reassignment.

All rows on the arc between two virtual nodes probe the same shards in the same order. The row count
per arc therefore determines which row numbers map to which shard, so each row only needs its row
number along the ring. All row-level work uses DataFrame expressions, and rows are shuffled once.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.columns import (
    count_at_most,
    long_array,
    pack_columns,
    unpack_columns,
)
from tillwatch.sources.workspace import materialize

OUTPUT_COLUMNS = ("shard", "slot")

# For row numbering, the ring is also split into 2 ** 16 equal cells. A skewed cell, with more than
# four times the mean row count, is salted into blocks unless it fits the minimum block size.
_CELL_BITS = 16
_CELLS_PER_BLOCK = 4
_MIN_BLOCK_SIZE = 256


class SlotRange(NamedTuple):
    """A range of ring row numbers, starting at ``first_turn``, mapped to consecutive shard slots."""

    first_turn: int
    shard: int
    first_slot: int


@dataclass(frozen=True)
class Ring:
    """A consistent hash ring with ``virtual_nodes`` virtual nodes per shard.

    ``slack`` is the fraction by which a shard may exceed the mean load. With no slack, shard row
    counts differ by at most one. With slack, fewer rows overflow to another shard.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs shards, virtual nodes and a slack of 0 or more"
            )

    @cached_property
    def points(self) -> list[tuple[int, int]]:
        """Sorted ``(position, shard)`` of each virtual node. Adding shards does not move them."""
        return sorted(
            (
                int.from_bytes(
                    hashlib.sha256(b"%d/%d" % node).digest()[:8], signed=True
                ),
                node[0],
            )
            for node in itertools.product(range(self.shards), range(self.virtual_nodes))
        )

    def capacities(self, num_rows: int) -> list[int]:
        """Return each shard's maximum row count, given ``num_rows`` rows in total."""
        if self.slack:
            return [math.ceil((1 + self.slack) * num_rows / self.shards)] * self.shards
        base_capacity, remainder = divmod(num_rows, self.shards)
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]

    def runs(self, arc_counts: Sequence[int]) -> list[SlotRange]:
        """Compute slot ranges from the row counts before each virtual node and after the last."""
        capacities = self.capacities(sum(arc_counts))
        loads = [0] * self.shards
        slot_ranges, row_number, node_idx = [], 0, 0
        for arc, remaining in enumerate(arc_counts):
            node_idx = max(node_idx, arc)
            while remaining:
                shard = self.points[node_idx % len(self.points)][1]
                num_assigned = min(remaining, capacities[shard] - loads[shard])
                if not num_assigned:
                    node_idx += 1
                    continue
                slot_ranges.append(SlotRange(row_number, shard, loads[shard]))
                loads[shard] += num_assigned
                row_number += num_assigned
                remaining -= num_assigned
        return slot_ranges or [SlotRange(0, 0, 0)]


def assign_shards(
    df: DataFrame, ring: Ring, key_column: str = "doc_id", id_column: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    Rows with the same key share a shard until it is full, then overflow clockwise; null is treated
    as a regular key. The id salts hot keys across tasks and breaks ties, so the result does not
    depend on partitioning. Duplicate rows each get a slot. Empty input gives empty output, and
    existing columns with the output names are overwritten. The key and id are scanned three times,
    so they must be deterministic.
    """
    positioned_df = pack_columns(
        df, OUTPUT_COLUMNS, position=F.xxhash64(key_column), id=F.col(id_column)
    )
    positioned_df = positioned_df.withColumns(
        {
            "arc": count_at_most(
                [position for position, _ in ring.points], F.col("position")
            ),
            "cell": F.shiftright("position", 64 - _CELL_BITS),
        }
    )
    cell_counts_df = materialize(positioned_df.groupBy("arc", "cell").count())
    counts_by_arc = dict(cell_counts_df.groupBy("arc").agg(F.sum("count")).collect())
    arc_counts = [counts_by_arc.get(arc, 0) for arc in range(len(ring.points) + 1)]

    range_starts, shards, first_slots = zip(*ring.runs(arc_counts))
    range_idx = F.col("run")
    row_number = F.col("turn")
    assigned_df = (
        _with_ring_row_numbers(positioned_df, cell_counts_df, arc_counts)
        .withColumn("run", count_at_most(range_starts, row_number) - 1)
        .withColumn("shard", long_array(shards)[range_idx].cast("int"))
        .withColumn(
            "slot",
            long_array(first_slots)[range_idx]
            + row_number
            - long_array(range_starts)[range_idx],
        )
    )
    return unpack_columns(assigned_df, OUTPUT_COLUMNS)


def assign_copies(
    documents: DataFrame,
    ring: Ring,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Apply :func:`assign_shards` to a data mix that may hold a few copies of each document.

    The shard key combines the document hash with its copy number, so a trainer does not read the
    copies consecutively. Numbering the copies costs one extra shuffle.
    """
    packed_df = pack_columns(
        documents, OUTPUT_COLUMNS, document=F.xxhash64(id_column, text_column)
    )
    copy_number = F.row_number().over(
        Window.partitionBy("document").orderBy("document")
    )
    keyed_df = packed_df.withColumn("copy", F.xxhash64("document", copy_number))
    return unpack_columns(assign_shards(keyed_df, ring, "copy", "copy"), OUTPUT_COLUMNS)


def _with_ring_row_numbers(
    positioned_df: DataFrame, cell_counts_df: DataFrame, arc_counts: Sequence[int]
) -> DataFrame:
    """Add ``turn``, the zero-based row number along the ring, numbering each block independently.

    The ring size bounds both broadcasts: there are at most arcs + 1.25 * 2 ** 16 blocks.
    """
    block_size = max(
        _MIN_BLOCK_SIZE, math.ceil(_CELLS_PER_BLOCK * sum(arc_counts) / 2**_CELL_BITS)
    )
    skewed_cells_df = cell_counts_df.filter(F.col("count") > block_size).select(
        "arc", "cell", F.ceil(F.col("count") / block_size).alias("salts")
    )
    salted_df = positioned_df.join(
        F.broadcast(skewed_cells_df), ["arc", "cell"], "left"
    ).withColumn("salt", F.pmod(F.hash("id"), F.coalesce("salts", F.lit(1))))
    block_keys = ["arc", "cell", "salt"]
    arc_offset = long_array(itertools.accumulate(arc_counts, initial=0))[F.col("arc")]
    running_count = F.sum("count").over(
        Window.partitionBy("arc").orderBy("cell", "salt")
    )
    block_offsets_df = (
        salted_df.groupBy(*block_keys)
        .count()
        .select(
            *block_keys, (arc_offset + running_count - F.col("count")).alias("start")
        )
    )
    idx_in_block = (
        F.row_number().over(Window.partitionBy(*block_keys).orderBy("position", "id"))
        - 1
    )
    return salted_df.join(F.broadcast(block_offsets_df), block_keys, "left").withColumn(
        "turn", F.col("start") + idx_in_block
    )
