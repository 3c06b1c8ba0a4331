"""Near-duplicate detection with bottom-k MinHash sketches (Broder, 1997).

1. Sketch each document as its k smallest shingle hashes under a single hash function. Documents
   with identical shingle sets are collapsed into one node.
2. Build an inverted index of the sketch values to find overlapping nodes. Nodes in a posting list
   that is too long to be selective are reindexed by their full shingle sets, whose bounds are exact
   and much tighter. Posting lists are never truncated.
3. Compare each node with one pivot, which merges most of a duplicate group in linear time. Only
   pairs from different groups remain to be compared. If there are many, as with templated texts,
   the closest pairs are compared first, which eliminates most of the others.
4. To compare a pair, estimate its similarity from the bottom k of the union of both sketches. Pairs
   that pass are verified with the exact Jaccard similarity of their shingles.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.distributed.components import connected_components
from tillwatch.distributed.joins import (
    KeyBloomFilter,
    join_summary,
    materialize_with_broadcast_hint,
)
from tillwatch.llm import inverted_lists, shingles
from tillwatch.llm.batches import small_batches
from tillwatch.llm.columns import document_key, pack_columns, unpack_columns
from tillwatch.llm.verification import verified_links
from tillwatch.sources.workspace import materialize, written

# Verify each node's closest pairs first if the average pair count per node exceeds the threshold.
_CLOSEST_PAIRS_PER_NODE = 3
_PAIRS_PER_NODE_THRESHOLD = 4 * _CLOSEST_PAIRS_PER_NODE


@dataclass(frozen=True)
class SimilarityConfig:
    """Configuration for matching documents by the Jaccard similarity of their shingles.

    ``words`` is the shingle length and ``percent`` is the similarity threshold. The other fields
    only tune the search. ``miss_chance`` is the false negative probability for a pair exactly at
    the threshold; more similar pairs are missed far less often. There are no false positives.
    """

    words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-6
    longest_list: int = 256

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingles need a word, and percent lies between 1 and 100")
        if not self.least_shared:
            raise ValueError("the sketch is too small for this percent and miss_chance")

    @property
    def least_shared(self) -> int:
        """Minimum overlap in the union's bottom k values for a pair to proceed to verification."""
        k, p = self.sketch_size, self.percent / 100
        binomial_pmf = (math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        return sum(
            cdf <= self.miss_chance for cdf in itertools.accumulate(binomial_pmf)
        )

    def needed_of(self, values: Column) -> Column:
        """Return the minimum overlap required to match a set of ``values`` shingles."""
        return F.ceil(values * self.percent / 100).cast("int")

    def needed_in_sketch(self, values: Column) -> Column:
        """Return the minimum sketch overlap for a match. A small set fits fully in its sketch."""
        return F.least(self.needed_of(values), F.lit(self.least_shared))


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Null
    texts and texts without words never match. Texts are compared in full, without truncation.
    Duplicate rows get the same result, null ids sort last, and a hash of the text breaks ties
    between equal ids. Other columns are ignored, and empty input produces empty output.
    """
    return _find_representatives(documents, similarity, id_column, text_column).select(
        F.col("document.id").alias(id_column),
        "n_shingles",
        F.col("leader.id").alias("component_id"),
        (F.col("document") == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the input rows, unchanged, that :func:`find_near_duplicate_groups` marks as kept.

    Repeated rows are deduplicated, except for rows without words, which never count as duplicates.
    """
    duplicate_keys = (
        _find_representatives(documents, similarity, id_column, text_column)
        .filter("n_shingles > 0")
        .groupBy("document", (F.col("document") == F.col("leader")).alias("kept"))
        .count()
    )
    duplicate_keys = materialize_with_broadcast_hint(
        duplicate_keys.filter("NOT kept OR count > 1")
    )
    rows = pack_columns(documents, document=document_key(id_column, text_column))
    deduplicated = rows.join(
        duplicate_keys.filter("kept"), "document", "semi"
    ).dropDuplicates(["document"])
    return unpack_columns(
        rows.join(duplicate_keys, "document", "anti").unionByName(deduplicated)
    )


def _find_representatives(
    documents: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    with small_batches(documents.sparkSession):
        return _NearDuplicateSearch(
            documents, similarity, id_column, text_column
        ).leaders()


class _NearDuplicateSearch:
    """A single near-duplicate search over document texts and their persisted sketches."""

    def __init__(
        self,
        documents: DataFrame,
        similarity: SimilarityConfig,
        id_column: str,
        text_column: str,
    ) -> None:
        self.similarity = similarity
        self.texts = documents.select(
            document_key(id_column, text_column).alias("document"),
            F.col(text_column).alias("text"),
        )
        sketches = _compute_sketches(
            self.texts, similarity.words, similarity.sketch_size
        )
        self.sketches = written(
            sketches.withColumn("node", F.monotonically_increasing_id()), "sketches"
        )

    def leaders(self) -> DataFrame:
        """Return each ``document`` with ``n_shingles`` and its group representative, ``leader``."""
        exact_duplicates = materialize_with_broadcast_hint(self._equal_sets())
        postings = self._lists(
            self.sketches.filter("n_shingles > 0").join(
                exact_duplicates, "node", "anti"
            )
        )
        size = F.col("n_shingles")
        similarity = self.similarity
        max_unmatched = F.least(
            size, F.lit(similarity.sketch_size)
        ) - similarity.needed_in_sketch(size)
        profiles = self.sketches.select(
            "node", size, "signature", "outline", max_unmatched.alias("spare_values")
        )

        pivot_pairs = inverted_lists.find_pivot_pairs(
            postings, profiles, similarity.percent
        )
        pivot_roots = self._joined(materialize(pivot_pairs), [])
        postings = _replace_with_roots(
            postings.withColumn("group", F.col("node")), "group", pivot_roots
        )
        pairs = materialize(
            inverted_lists.find_remaining_pairs(postings, profiles, similarity.percent)
        )
        root_maps = [pivot_roots]
        if _exceeds_pair_threshold(pairs):
            closest_pairs = inverted_lists.select_closest_pairs(
                pairs, _CLOSEST_PAIRS_PER_NODE
            )
            root_maps.append(self._joined(materialize(closest_pairs), root_maps))
            cross_group_pairs = _with_groups(pairs, root_maps).filter(
                "one_group != other_group"
            )
            pairs = materialize(cross_group_pairs.select(pairs.columns))
        root_maps.append(self._joined(pairs, root_maps))

        members = self.sketches.select(
            "document", "n_shingles", F.col("node").alias("group")
        )
        for root_map in (exact_duplicates, *root_maps):
            members = _replace_with_roots(members, "group", root_map)
        min_key = F.min(F.struct(F.isnull("document.id"), "document"))["document"]
        return join_summary(
            members, members.groupBy("group").agg(min_key.alias("leader")), "group"
        )

    def _equal_sets(self) -> DataFrame:
        """Map each duplicate ``node`` to its ``root``, the smallest node with the same shingles."""
        fingerprints = self.sketches.filter("n_shingles > 0").select(
            "fingerprint", "node"
        )
        roots = fingerprints.groupBy("fingerprint").agg(
            F.min("node").alias("root"), F.count("*").alias("copies")
        )
        duplicates = join_summary(
            fingerprints, roots.filter("copies > 1"), "fingerprint", "inner"
        )
        return duplicates.filter("node > root").select("node", "root")

    def _lists(self, nodes: DataFrame) -> DataFrame:
        """Build an inverted index in which any two matching nodes share a posting list."""
        min_overlap = self.similarity.needed_in_sketch(F.col("n_shingles"))
        sets = nodes.select(
            "node", min_overlap.alias("needed"), F.col("sketch").alias("values")
        )
        null_columns = dict.fromkeys(["size", "reach"], F.lit(None).cast("long"))
        sketch_index = written(
            inverted_lists.build_prefix_index(sets).drop(*null_columns), "sketch-lists"
        )
        sketch_index = sketch_index.withColumns(null_columns)
        list_lengths = sketch_index.groupBy("value").count()
        hot_keys = materialize_with_broadcast_hint(
            list_lengths.filter(F.col("count") > self.similarity.longest_list)
        )
        if hot_keys.isEmpty():
            return sketch_index.withColumn("relisted", F.lit(False))

        hot_key_nodes = (
            sketch_index.join(hot_keys, "value", "semi").select("node").distinct()
        )
        hot_key_nodes = materialize_with_broadcast_hint(
            self.sketches.select("node", "document").join(hot_key_nodes, "node")
        )
        short_lists = (
            sketch_index.join(hot_keys, "value", "anti")
            .join(hot_key_nodes, "node", "left")
            .select(*sketch_index.columns, F.isnotnull("document").alias("relisted"))
        )
        return short_lists.unionByName(self._whole_set_lists(hot_key_nodes))

    def _whole_set_lists(self, nodes: DataFrame) -> DataFrame:
        """Index full shingle sets. Values are bit-inverted to avoid colliding with sketch values."""
        texts = (
            KeyBloomFilter(nodes.select("document"))
            .passing(self.texts)
            .join(nodes, "document")
        )
        texts = texts.select("node", "text").dropDuplicates(["node"])
        sets = written(_hash_shingles(texts, self.similarity.words), "shingles")
        sets = sets.withColumn(
            "needed", self.similarity.needed_of(F.size("values").cast("long"))
        )
        postings = written(inverted_lists.build_prefix_index(sets), "set-lists")
        return postings.withColumns(
            {"value": F.bitwise_not("value"), "relisted": F.lit(False)}
        )

    def _joined(self, pairs: DataFrame, root_maps: Sequence[DataFrame]) -> DataFrame:
        """Verify materialized pairs and return a root mapping that merges the groups they link."""
        edges = _with_groups(self._links(pairs), root_maps)
        return materialize_with_broadcast_hint(
            connected_components(edges, "one_group", "other_group")
        )

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Filter (``one``, ``other``) pairs by estimated and then exact Jaccard similarity."""
        similarity = self.similarity
        if pairs.isEmpty():
            return pairs
        node_filter = KeyBloomFilter(
            pairs.select(F.explode(F.array("one", "other")).alias("node"))
        )
        nodes = node_filter.passing(self.sketches).withColumn(
            "set", F.struct("n_shingles", "sketch")
        )
        sketch_pair = F.col("one_set.sketch"), F.col("other_set.sketch")
        union_sketch = F.slice(
            F.sort_array(F.array_union(*sketch_pair)), 1, similarity.sketch_size
        )
        overlap = F.array_intersect(union_sketch, F.array_intersect(*sketch_pair))
        candidates = (
            inverted_lists.join_node_column(pairs, nodes, "set")
            .filter(
                F.size(overlap) >= similarity.needed_in_sketch(F.size(union_sketch))
            )
            .select(*pairs.columns, F.col("one_set.n_shingles").alias("one_size"))
        )
        return verified_links(
            candidates, self.sketches, self.texts, similarity.words, similarity.percent
        )


def _exceeds_pair_threshold(pairs: DataFrame) -> bool:
    endpoints = pairs.select(F.explode(F.array("one", "other")).alias("node"))
    return endpoints.agg(
        F.count("*") > 2 * _PAIRS_PER_NODE_THRESHOLD * F.approx_count_distinct("node")
    ).first()[0]


def _with_groups(pairs: DataFrame, root_maps: Sequence[DataFrame]) -> DataFrame:
    """Add ``one_group`` and ``other_group`` by applying the root mappings in order to both nodes."""
    pairs = pairs.withColumns(
        {"one_group": F.col("one"), "other_group": F.col("other")}
    )
    for root_map in root_maps:
        pairs = _replace_with_roots(
            _replace_with_roots(pairs, "one_group", root_map), "other_group", root_map
        )
    return pairs


def _replace_with_roots(rows: DataFrame, column: str, root_map: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmapped nodes unchanged."""
    roots = root_map.withColumnRenamed("node", column)
    remapped = rows.join(roots, column, "left").withColumn(
        column, F.coalesce("root", column)
    )
    return remapped.drop("root")


def _compute_sketches(texts: DataFrame, words: int, sketch_size: int) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = shingles.sketches(batch["text"], words, sketch_size)
            yield pa.record_batch({"document": batch["document"], **columns})

    key_type = texts.schema["document"].dataType.simpleString()
    array_fields = "sketch array<long>, signature array<long>, outline array<long>"
    sketch_fields = f"n_shingles long, fingerprint binary, {array_fields}"
    return texts.mapInArrow(sketch_batches, f"document {key_type}, {sketch_fields}")


def _hash_shingles(texts: DataFrame, words: int) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(
                shingles.shingle_hashes(batch["text"], words), pa.list_(pa.int64())
            )
            yield pa.record_batch({"node": batch["node"], "values": values})

    return texts.mapInArrow(hash_batches, "node long, values array<long>")
