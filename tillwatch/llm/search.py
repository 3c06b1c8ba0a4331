"""Exact top-k inner-product search using MaxScore (Turtle and Flood, 1995).

Vectors are sparse lists of terms with integer weights, which may be negative. The corpus is
hash-partitioned into shards of bounded size. Each task indexes its shard once and streams queries
against the index. The first shard is searched before the others: each query's k-th score there
becomes its threshold for the remaining shards, which can then prune more and return only hits that
could still reach the top k. Nothing is broadcast or collected.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.distributed.ordering import top_n_per_group
from tillwatch.session import ship_package
from tillwatch.sources.workspace import written

_INT64_INFO = np.iinfo(np.int64)

# Sums that may exceed this use Python's arbitrary-precision integers to avoid overflow.
_MAX_SAFE_SUM = 2**62


def quantize_embeddings(
    embeddings: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Convert dense vectors to ``id``, ``terms`` (positions) and ``weights`` (floor(scale * x)).

    Rows with a null id or vector, or with a null or non-finite component, are dropped. All others
    are kept regardless of magnitude, since weights are integer-valued doubles. Shorter vectors are
    treated as zero-padded.
    """

    def quantize(component: Column) -> Column:
        scaled = component * scale
        # Doubles with a magnitude of at least 2 ** 52 are already integers.
        return F.when(
            F.abs(scaled) < 2**52, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    vectors = embeddings.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    return vectors.filter(F.col("id").isNotNull() & is_finite).select(
        "id",
        F.transform("vector", lambda _, position: position.cast("long")).alias("terms"),
        F.transform("vector", quantize).alias("weights"),
    )


def top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    exclude_own_id: bool = False,
    shard_rows: int = 1 << 17,
    block_rows: int = 4096,
    shard_postings: int = 1 << 20,
) -> DataFrame:
    """Return each query's top ``k`` hits as ``query_id``, 1-based ``rank``, ``id`` and ``score``.

    Both inputs need an ``id``, distinct ``terms`` and matching ``weights``, all integer-valued.
    Other columns are ignored, as are rows with nulls in these. Every corpus row is a candidate,
    even if it shares no terms with the query. Ties are broken by ascending id. Duplicate corpus
    rows are separate hits. Queries are deduplicated by id, keeping the vector that sorts first.
    If either input is empty, the result is empty.

    Scores are exact at any magnitude. If a score in the result overflows a long, the job fails
    with an error identifying the query and the corpus row.

    A shard holds about ``shard_rows`` rows or ``shard_postings`` weights, whichever limit is
    tighter, and its index uses 16 bytes per weight. Every query is replicated to every shard, so
    make shards as large as task memory allows. The first shard is searched by one task per
    ``block_rows`` queries.
    """
    if min(k, shard_rows, block_rows, shard_postings) < 1:
        raise ValueError("k and the sizes of shards and blocks must be positive")
    ship_package(corpus.sparkSession)
    corpus = _complete(corpus)
    queries = (
        _complete(queries)
        .groupBy("id")
        .agg(F.min(F.struct("terms", "weights")).alias("v"))
    )
    queries = written(queries.select("id", "v.*"), "queries")
    num_rows, num_postings = corpus.agg(F.count("*"), F.sum(F.size("terms"))).first()
    num_shards = max(
        1,
        math.ceil(num_rows / shard_rows),
        math.ceil((num_postings or 0) / shard_postings),
    )
    num_blocks = max(1, math.ceil(queries.count() / block_rows))

    first_shard = _replicate_across_tasks(
        corpus.filter(_hash_partition_id(num_shards) == 0), 0, num_blocks
    )
    task_queries = queries.withColumns(
        {"task": _hash_partition_id(num_blocks), "threshold": F.lit(None).cast("long")}
    )
    hits = _searched(first_shard, task_queries, k, exclude_own_id, num_blocks)
    if num_shards > 1:
        hits = written(hits, "first-hits")
        other_shards = corpus.withColumn("task", _hash_partition_id(num_shards)).filter(
            "task > 0"
        )
        task_queries = _replicate_across_tasks(
            queries.join(_compute_top_k_thresholds(hits, k), "id", "left"),
            1,
            num_shards,
        )
        hits = hits.union(
            _searched(other_shards, task_queries, k, exclude_own_id, num_shards - 1)
        )
    top_hits = top_n_per_group(hits, ["query_id"], [F.desc("score"), "id"], k, "rank")
    overflow_msg = F.format_string(
        "the score of %d for query %d does not fit a long", "id", "query_id"
    )
    score = F.when(F.col("overflows") == 0, F.col("score")).otherwise(
        F.raise_error(overflow_msg)
    )
    return top_hits.select("query_id", "rank", "id", score.alias("score"))


def _complete(vectors: DataFrame) -> DataFrame:
    has_no_nulls = F.forall(F.concat("terms", "weights"), lambda x: x.isNotNull())
    sizes_match = F.size("terms") == F.size("weights")
    return vectors.filter(F.col("id").isNotNull() & has_no_nulls & sizes_match).select(
        "id", "terms", "weights"
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int")


def _replicate_across_tasks(vectors: DataFrame, start: int, stop: int) -> DataFrame:
    return vectors.withColumn(
        "task", F.explode(F.sequence(F.lit(start), F.lit(stop - 1)))
    )


def _compute_top_k_thresholds(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's k-th best score, or null unless it has ``k`` hits without overflow."""
    kth_score = F.when(F.count_if(F.col("overflows") == 0) == k, F.min("score"))
    return hits.groupBy(F.col("query_id").alias("id")).agg(kth_score.alias("threshold"))


def _searched(
    corpus: DataFrame, queries: DataFrame, k: int, exclude_own_id: bool, tasks: int
) -> DataFrame:
    """Return each query's top hits at or above its ``threshold`` within its ``task`` partition."""

    def search_batch(shard: Shard, query_batch: pa.StructArray) -> pa.RecordBatch:
        hits = []
        for query in query_batch.to_pylist():
            excluded_id = query["id"] if exclude_own_id else None
            threshold = query["threshold"]
            ids, scores = shard.search(
                query["terms"], query["weights"], k, excluded_id, threshold
            )
            clipped = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
            hits.append(
                np.stack(
                    [np.full_like(ids, query["id"]), ids, clipped, clipped != scores]
                )
            )
        return pa.record_batch(
            list(np.hstack(hits)), ["query_id", "id", "score", "overflows"]
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector_batches, shard = [], None
        for batch in batches:
            query_batch = batch["query"].drop_null()
            if shard is None:
                vector_batches.append(
                    pa.RecordBatch.from_struct_array(batch["vector"].drop_null())
                )
                if not len(query_batch):
                    continue
                shard = Shard(pa.Table.from_batches(vector_batches))
                vector_batches = []
            yield search_batch(shard, query_batch)

    vector_rows = corpus.select(
        "task", F.struct("id", "terms", "weights").alias("vector")
    )
    query_rows = queries.select(
        "task", F.struct("id", "terms", "weights", "threshold").alias("query")
    )
    return (
        vector_rows.unionByName(query_rows, allowMissingColumns=True)
        .repartitionById(tasks, "task")
        .sortWithinPartitions(F.isnull("vector"))
        .mapInArrow(
            search_partition, "query_id long, id long, score long, overflows long"
        )
    )


class Postings(NamedTuple):
    """A term's posting list in a shard: ascending row indices, weights, and min and max weight."""

    rows: np.ndarray
    weights: np.ndarray
    least: int
    greatest: int

    def bound(self, query_weight: int) -> int:
        """Return the term's maximum score contribution. Rows without the term contribute 0."""
        return max(0, query_weight * self.least, query_weight * self.greatest)

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Look up the term's weight in each of the given rows, returning 0 where it is absent."""
        positions = self.rows[:-1].searchsorted(rows)
        return self.weights[positions] * (self.rows[positions] == rows)

    def unbounded(self) -> Postings:
        """Return a copy with arbitrary-precision weights that cannot overflow."""
        return self._replace(weights=np.array(list(map(int, self.weights)), object))

    @classmethod
    def of(cls, rows: np.ndarray, weights: np.ndarray) -> Postings:
        """Build a posting list from integer-valued weights, casting them to int64 when safe."""
        min_weight = int(weights.min())
        max_weight = int(weights.max())
        fits_int64 = max(-min_weight, max_weight) < _MAX_SAFE_SUM
        return cls(
            rows,
            weights.astype(np.int64) if fits_int64 else weights,
            min_weight,
            max_weight,
        )


class Shard:
    """An inverted index over a shard's vectors. ``touched`` counts postings read by searches."""

    def __init__(self, vectors: pa.Table) -> None:
        vectors = vectors.sort_by("id")
        self.ids = vectors["id"].to_numpy()
        self.touched = 0
        terms = pc.list_flatten(vectors["terms"]).to_numpy()
        order = np.argsort(terms, kind="stable")
        rows = pc.list_parent_indices(vectors["terms"]).to_numpy()[order]
        weights = pc.list_flatten(vectors["weights"]).to_numpy()[order]
        unique_terms, starts = np.unique(terms[order], return_index=True)
        posting_lists = zip(
            unique_terms.tolist(),
            np.split(rows, starts[1:]),
            np.split(weights, starts[1:]),
        )
        self.postings = {
            term: Postings.of(*entries) for term, *entries in posting_lists
        }

    def search(
        self,
        terms: list[int],
        weights: list[int],
        k: int,
        excluded_id: int | None = None,
        least_score: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows that score at least ``least_score``.

        Terms are non-essential if the sum of their upper bounds is below the threshold. A row with
        no essential term cannot reach the top k, so only essential posting lists are traversed.
        The rest are probed in descending bound order for rows that can still reach the threshold.
        """
        query = zip(terms, map(int, weights))
        dtype = np.int64
        posting_lists = [
            (self.postings[t], w) for t, w in query if w and t in self.postings
        ]
        if (
            sum(abs(w) * max(-p.least, p.greatest, 1) for p, w in posting_lists)
            >= _MAX_SAFE_SUM
        ):
            posting_lists, dtype = [
                (postings.unbounded(), w) for postings, w in posting_lists
            ], object
        posting_lists.sort(key=lambda entry: entry[0].bound(entry[1]))
        prefix_bounds = [
            0,
            *itertools.accumulate(postings.bound(w) for postings, w in posting_lists),
        ]
        eligible = self.ids != excluded_id
        partial_scores = np.zeros(len(self.ids), dtype)
        seen = np.zeros(len(self.ids), bool)

        # Raise the threshold each time the number of traversed posting lists doubles.
        threshold, remaining, step = (
            -math.inf if least_score is None else least_score,
            len(posting_lists),
            1,
        )
        while remaining > (
            non_essential := max(0, bisect.bisect_left(prefix_bounds, threshold) - 1)
        ):
            stop = max(non_essential, remaining - step)
            for postings, weight in posting_lists[stop:remaining]:
                partial_scores[postings.rows] += weight * postings.weights
                seen[postings.rows] = True
                self.touched += len(postings.rows)
            remaining, step = stop, 2 * step
            top_rows = np.flatnonzero(seen & eligible)
            if len(top_rows) >= k:
                top_rows = top_rows[np.argpartition(partial_scores[top_rows], -k)[-k:]]
                residual = sum(
                    w * self._probe(postings, top_rows)
                    for postings, w in posting_lists[:remaining]
                )
                threshold = max(
                    threshold, int((partial_scores[top_rows] + residual).min())
                )

        rows = np.flatnonzero(eligible & seen if threshold > 0 else eligible)
        scores = partial_scores[rows]
        for index in reversed(range(remaining)):
            competitive = scores >= threshold - prefix_bounds[index + 1]
            rows = rows[competitive]
            scores = scores[competitive]
            postings, weight = posting_lists[index]
            scores += weight * self._probe(postings, rows)
        rows = rows[scores >= threshold]
        scores = scores[scores >= threshold]
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return self.ids[rows[top_indices]], scores[top_indices]

    def _probe(self, postings: Postings, rows: np.ndarray) -> np.ndarray:
        self.touched += len(rows)
        is_dense = len(postings.rows) == len(self.ids)
        return postings.weights[rows] if is_dense else postings.probe(rows)
