"""Verify candidate pairs by exact Jaccard similarity, without shuffling a text for every pair.

Pairs with the same ``anchor`` share most of their documents, so they are verified together in
tiles. As in a hash join, a task holds the shingles of a tile's build side (``one``) in memory, with
a bounded total size. Each probe-side (``other``) document is streamed once per tile, regardless of
how many pairs it belongs to.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.distributed.joins import KeyBloomFilter, broadcast_if_small, join_summary
from tillwatch.llm.shingles import shingle_set
from tillwatch.sources.workspace import materialize

_TILE_SHINGLES = 200_000
_TILE_RESIDENTS = 100


def verified_links(
    pairs: DataFrame, nodes: DataFrame, texts: DataFrame, words: int, percent: int
) -> DataFrame:
    """Return the (``one``, ``other``) pairs with a Jaccard similarity of at least ``percent``.

    ``pairs`` must also contain ``anchor`` and ``one_size``, the shingle count of ``one``. ``nodes``
    maps each ``node`` to its ``document``, and ``texts`` maps each document to its ``text``.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_tile, build_side = None, {}
        for batch in batches:
            links = []
            for request, text in zip(
                batch.drop_columns("text").to_pylist(), batch["text"]
            ):
                if request["tile"] != current_tile:
                    current_tile, build_side = request["tile"], {}
                shingles = shingle_set(text.as_py(), words)
                if not request["partners"]:
                    build_side[request["node"]] = shingles
                for partner in request["partners"]:
                    overlap = len(shingles & build_side[partner])
                    if 100 * overlap >= percent * (
                        len(shingles) + len(build_side[partner]) - overlap
                    ):
                        links.append({"one": partner, "other": request["node"]})
            if links:
                yield pa.RecordBatch.from_pylist(links)

    pairs = materialize(pairs)
    requests = materialize(
        _build_tile_requests(pairs).join(nodes.select("node", "document"), "node")
    )
    return (
        KeyBloomFilter(requests.select("document"))
        .passing(texts)
        .join(broadcast_if_small(requests, pairs.count()), "document")
        .select("tile", "node", "partners", F.col("text").cast("binary"))
        .repartition("tile")
        .sortWithinPartitions("tile", F.size("partners"))
        .mapInArrow(verify_partition, "one long, other long")
    )


def _build_tile_requests(pairs: DataFrame) -> DataFrame:
    """List each ``node`` a ``tile`` needs, with its ``partners`` (empty for build-side nodes)."""
    weight = F.greatest("one_size", F.lit(_TILE_SHINGLES // _TILE_RESIDENTS))
    tile_counts = (
        pairs.select("anchor", "one", "one_size")
        .distinct()
        .groupBy("anchor")
        .agg(F.ceil(F.sum(weight) / _TILE_SHINGLES).alias("tiles"))
    )
    tile_id = F.xxhash64("anchor", F.pmod(F.hash("one"), F.col("tiles")))
    endpoints = F.posexplode(F.array("one", "other")).alias("visits", "node")
    return (
        join_summary(pairs, tile_counts, "anchor", "inner")
        .select(tile_id.alias("tile"), "one", endpoints)
        .groupBy("tile", "visits", "node")
        .agg(
            F.collect_list(F.when(F.col("visits") == 1, F.col("one"))).alias("partners")
        )
    )
