"""Find all word pairs at edit distance 1 (one insertion, deletion or substitution).

Each word is represented as a point: its vector of letter counts. One edit decrements at most one
count and increments at most one, so matching words are within an L1 distance of 2. For each pair of
lengths that differ by at most one, a k-d tree range search finds candidates by pruning bounding
boxes. Letter order is then verified, so the result is exact.

The top levels of each length's tree partition the words into cells, which Spark distributes across
tasks. Each word is indexed in one cell and sent as a query to cells whose bounding box is in range.
A task builds the lower levels for one cell at a time and streams the queries through them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.kd_tree import MAX_COUNT, KdTree
from tillwatch.session import ship_package

# Code points map to axes modulo this value. A to Z get distinct axes, as do the letters of most
# other alphabets. Collisions only reduce distances, so they cannot cause false negatives.
AXES = 32

# Approximate total number of letters across the words in one cell.
MAX_LETTERS_PER_CELL = 1_000_000

# Sample size used to choose cell boundaries. As in range partitioning, the sample only balances
# the tasks and does not affect the result.
_SAMPLES_PER_CELL = 256
_MAX_SAMPLE_SIZE = 1_000_000

# Maximum number of letters or word pairs materialized in arrays at once.
_BATCH_SIZE = 1 << 19

# A word's role in a cell. Members (indexed words) sort before queries. A sibling is a query that is
# indexed in another part of the same box.
_MEMBER, _SIBLING, _SAME_LENGTH, _LONGER = range(4)

_CELL_KEY = ["length", "box", "part"]
_PLACEMENT_SCHEMA = (
    "length long, box long, part long, role long, anagram long, word string, n long"
)
_PAIR_SCHEMA = "word string, n long, other string, other_n long"


def find_near_pairs(
    vocabulary: DataFrame, cell_letters: int = MAX_LETTERS_PER_CELL
) -> DataFrame:
    """Return ``word``, ``n``, ``other`` and ``other_n`` for each pair at edit distance 1.

    Each pair appears once, in either order. ``vocabulary`` must have unique, non-null, non-empty
    ``word`` values with their counts ``n``. It is scanned three times, so it should be persisted.
    """
    spark = vocabulary.sparkSession
    ship_package(spark)
    words = vocabulary.select("word", F.col("n").cast("long"))
    total_letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    layouts = spark.sparkContext.broadcast(
        _build_partition_layouts(words, total_letters, cell_letters)
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, 4 * total_letters // MAX_LETTERS_PER_CELL
    )
    return (
        words.mapInArrow(
            lambda batches: _placed(batches, layouts.value), _PLACEMENT_SCHEMA
        )
        .repartition(num_partitions, *_CELL_KEY)
        .sortWithinPartitions(*_CELL_KEY, "role", "anagram")
        .drop("anagram")
        .mapInArrow(_searched, _PAIR_SCHEMA)
    )


def _code_points(words: pa.Array) -> np.ndarray:
    """Convert equal-length words to a matrix of code points with one row per word."""
    encoded = "".join(words.to_pylist()).encode("utf-32-le")
    return np.frombuffer(encoded, dtype=np.uint32).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """Return the letter count vector for each row of code points."""
    flat_indices = np.arange(len(letters))[:, None] * AXES + letters % AXES
    counts = np.bincount(flat_indices.ravel(), minlength=len(letters) * AXES)
    return counts.clip(max=MAX_COUNT).astype(np.int8).reshape(-1, AXES)


def _hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Return a 31-bit hash of each row."""
    factors = np.random.default_rng(0).integers(
        2**64, size=matrix.shape[1], dtype=np.uint64
    )
    return (matrix.astype(np.uint64) @ factors >> np.uint64(33)).astype(np.int64)


def _split_by_key(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield (key, batch slice) for each run of consecutive rows with the same key."""
    boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
    for start, stop in pairwise([0, *boundaries, len(batch)] if len(batch) else []):
        yield tuple(keys[start].tolist()), batch.slice(start, stop - start)


def _by_length(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        lengths = pc.utf8_length(batch["word"]).to_numpy()
        order = np.argsort(lengths, kind="stable")
        for (length,), words in _split_by_key(batch.take(order), lengths[order, None]):
            yield length, words


def _iter_range_batches(
    starts: np.ndarray, sizes: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Expand ranges into (range ids, element indices) arrays of at most ``batch_size`` entries."""
    ends = np.cumsum(sizes)
    for offset in range(0, int(sizes.sum()), batch_size):
        counts = ends.clip(offset, offset + batch_size) - (ends - sizes).clip(
            offset, offset + batch_size
        )
        range_ids = np.repeat(np.arange(len(sizes)), counts)
        yield range_ids, np.arange(offset, offset + len(range_ids)) + (
            starts + sizes - ends
        )[range_ids]


@dataclass(frozen=True)
class _PartitionLayout:
    """The top tree levels for one word length, and the number of ``parts`` in each box.

    Anagrams share a point, so the tree cannot split them. A box that they make oversized is
    hash-partitioned by word, and its queries are replicated to every part.
    """

    tree: KdTree
    parts: np.ndarray

    @classmethod
    def of(cls, sample: np.ndarray, samples_per_cell: float) -> _PartitionLayout:
        tree = KdTree.of(sample, samples_per_cell).covering()
        return cls(tree, np.ceil(tree.size / samples_per_cell).astype(np.int64))

    def cells_near(
        self, points: np.ndarray, more: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (rows, boxes, parts) for cells within one deletion and ``more`` insertions."""
        for rows, boxes in self.tree.leaves_near(points, 1, more):
            for hits, parts in _iter_range_batches(
                np.zeros_like(rows), self.parts[boxes], _BATCH_SIZE
            ):
                yield rows[hits], boxes[hits], parts


def _build_partition_layouts(
    words: DataFrame, total_letters: int, cell_letters: int
) -> dict[int, _PartitionLayout]:
    """Build a partition layout for each word length that has too many words for one cell."""
    rate = min(
        _SAMPLES_PER_CELL / cell_letters, _MAX_SAMPLE_SIZE / max(total_letters, 1)
    )

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for length, group in _by_length(batches):
            counts = letter_counts(_code_points(group["word"]))
            yield pa.record_batch({"length": [length], "points": [counts.tobytes()]})

    is_sampled = F.pmod(F.xxhash64("word"), F.lit(2**52)) < F.length("word") * (
        rate * 2**52
    )
    sample = (
        words.filter(is_sampled)
        .mapInArrow(vectorize_batches, "length long, points binary")
        .collect()
    )
    layouts = {}
    for length, rows in groupby(sorted(sample), itemgetter(0)):
        sample_points = np.frombuffer(
            b"".join(row.points for row in rows), np.int8
        ).reshape(-1, AXES)
        samples_per_cell = max(cell_letters / length, 1) * min(rate * length, 1)
        if len(sample_points) > samples_per_cell:
            layouts[length] = _PartitionLayout.of(sample_points, samples_per_cell)
    return layouts


def _placed(
    batches: Iterator[pa.RecordBatch], layouts: Mapping[int, _PartitionLayout]
) -> Iterator[pa.RecordBatch]:
    """Emit each word once for the cell that indexes it and once for every cell it must query."""
    single_cell_layout = _PartitionLayout.of(np.zeros((1, AXES), np.int8), 1)
    for length, words in _by_length(batches):
        letters = _code_points(words["word"])
        points = letter_counts(letters)
        anagram_hashes = _hash_rows(points)
        layout, shorter_layout = (
            layouts.get(size, single_cell_layout) for size in (length, length - 1)
        )
        for rows, *cell_and_role in _assign_cells(
            letters, points, layout, shorter_layout
        ):
            keys = [
                np.full(len(rows), key, np.int64)
                for key in (*cell_and_role, anagram_hashes[rows])
            ]
            names = [*_CELL_KEY, "role", "anagram", *words.schema.names]
            yield pa.record_batch([*keys, *words.take(rows).columns], names)


def _assign_cells(
    letters: np.ndarray,
    points: np.ndarray,
    layout: _PartitionLayout,
    shorter_layout: _PartitionLayout,
) -> Iterator[tuple]:
    """Yield (rows, cell length, box, part, role) assignments for words of equal length."""
    length = letters.shape[1]
    member_box = layout.tree.leaves_of(points)
    member_part = _hash_rows(letters) % layout.parts[member_box]
    yield np.arange(len(letters)), length, member_box, member_part, _MEMBER
    for rows, boxes, parts in layout.cells_near(points, more=1):
        # Matching is symmetric, so only the word in the lower-numbered box needs to be replicated.
        is_sibling = (boxes == member_box[rows]) & (parts != member_part[rows])
        should_query = (boxes > member_box[rows]) | is_sibling
        roles = np.where(is_sibling[should_query], _SIBLING, _SAME_LENGTH)
        yield rows[should_query], length, boxes[should_query], parts[
            should_query
        ], roles
    for rows, boxes, parts in shorter_layout.cells_near(points, more=0):
        yield rows, length - 1, boxes, parts, _LONGER


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find pairs in rows sorted by cell and role, keeping only one cell's index in memory."""
    runs = (
        run
        for batch in batches
        for run in _split_by_key(
            batch.select(["word", "n"]), np.column_stack(batch.columns[:4])
        )
    )
    indexed_cell_key, index = None, None
    for (*cell_key, role), group_runs in groupby(runs, itemgetter(0)):
        word_batches = (words for _, words in group_runs)
        if role == _MEMBER:
            indexed_cell_key = cell_key
            index = _CellIndex(pa.Table.from_batches(word_batches))
            word_batches = [index.words]
        if cell_key == indexed_cell_key:
            for words in word_batches:
                yield from index.pairs_with(words, is_mutual=role <= _SIBLING)


class _CellIndex:
    """An index of one cell's words, forming the lower tree levels. Each leaf holds an anagram set."""

    def __init__(self, words: pa.Table) -> None:
        (self.words,) = words.combine_chunks().to_batches()
        self._letters = _code_points(self.words["word"])
        points = letter_counts(self._letters)
        self._tree = KdTree.of(points)
        keys = self._tree.leaves_of(points) << 31 | self._half_hashes(self._letters)
        self._orders = np.argsort(keys, axis=1)
        self._keys = np.take_along_axis(keys, self._orders, axis=1)

    def pairs_with(
        self, queries: pa.RecordBatch, is_mutual: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield pairs of query words and indexed words at edit distance 1.

        If ``is_mutual``, each pair is found in both directions, so only ``word < other`` is kept.
        """
        letters = _code_points(queries["word"])
        half_hashes = self._half_hashes(letters)
        for rows, leaves in self._leaves_near(letters):
            matches = list(self._in_order(letters, half_hashes, rows, leaves))
            if not matches:
                continue
            query_rows, member_rows = map(np.concatenate, zip(*matches, strict=True))
            columns = [
                *queries.take(query_rows).columns,
                *self.words.take(member_rows).columns,
            ]
            pairs = pa.record_batch(columns, ["word", "n", "other", "other_n"])
            yield (
                pairs.filter(pc.less(pairs["word"], pairs["other"]))
                if is_mutual
                else pairs
            )

    def _leaves_near(
        self, letters: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query rows, leaves) for leaves within one edit. Anagrams share one search."""
        points = letter_counts(letters)
        as_bytes = points.view(f"S{AXES}").ravel()
        order = np.argsort(as_bytes)
        _, starts, sizes = np.unique(
            as_bytes[order], return_index=True, return_counts=True
        )
        max_increase = int(letters.shape[1] == self._letters.shape[1])
        for groups, leaves in self._tree.leaves_near(
            points[order[starts]], 1, max_increase
        ):
            for hits, positions in _iter_range_batches(
                starts[groups], sizes[groups], _BATCH_SIZE
            ):
                yield order[positions], leaves[hits]

    def _in_order(
        self,
        letters: np.ndarray,
        half_hashes: np.ndarray,
        rows: np.ndarray,
        leaves: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Verify letter order in candidate leaves and yield matching (query rows, member rows).

        A single edit leaves one half of a word unchanged, so a query is compared only with the
        anagrams in a leaf that share its prefix or suffix.
        """
        query_length = letters.shape[1]
        member_length = self._letters.shape[1]
        for half, (keys, order) in enumerate(
            zip(self._keys, self._orders, strict=True)
        ):
            lookup_keys = leaves << 31 | half_hashes[half, rows]
            starts = np.searchsorted(keys, lookup_keys)
            hits = np.flatnonzero(keys.take(starts, mode="clip") == lookup_keys)
            sizes = np.searchsorted(keys, lookup_keys[hits], "right") - starts[hits]
            for hit_ids, positions in _iter_range_batches(
                starts[hits], sizes, 1 + _BATCH_SIZE // query_length
            ):
                query_rows = rows[hits[hit_ids]]
                member_rows = order[positions]
                queries = letters[query_rows]
                members = self._letters[member_rows]
                prefix_len = _common_prefix_lengths(queries, members)
                suffix_len = _common_prefix_lengths(queries[:, ::-1], members[:, ::-1])
                is_match = (prefix_len + suffix_len >= query_length - 1) & (
                    prefix_len < query_length
                )
                is_new = (prefix_len < member_length // 2) == bool(half)
                yield query_rows[is_match & is_new], member_rows[is_match & is_new]

    def _half_hashes(self, letters: np.ndarray) -> np.ndarray:
        """Hash each word's prefix and suffix, sized to match the two halves of the indexed words."""
        length = self._letters.shape[1]
        prefixes = letters[:, : length // 2]
        suffixes = letters[:, length // 2 - length :]
        return np.stack([_hash_rows(prefixes), _hash_rows(suffixes)])


def _common_prefix_lengths(words: np.ndarray, shorter_words: np.ndarray) -> np.ndarray:
    """Return the length of the common prefix for each pair of rows."""
    is_equal = words[:, : shorter_words.shape[1]] == shorter_words
    return np.where(
        is_equal.all(axis=1), shorter_words.shape[1], is_equal.argmin(axis=1)
    )
