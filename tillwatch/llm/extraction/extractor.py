"""Train the node classifier and use it to extract main text.

The boosted trees predict the log-odds that each node (element or text block) contains main text.
Thresholding nodes independently could select a paragraph inside a rejected sidebar, so decoding
finds the most likely selection in which every selected node has a selected parent and every
selected element has a selected child.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import text_slices
from tillwatch.llm.columns import pack_columns, unpack_columns
from tillwatch.llm.extraction.boosting import BoostedTrees, Boosting
from tillwatch.llm.extraction.dom import Forest
from tillwatch.llm.extraction.features import node_features
from tillwatch.session import ship_package

OUTPUT_COLUMNS = ("text", "n_chars")

_SLICE_BYTES = 1 << 20


def extract_main_text(
    pages: DataFrame, model: BoostedTrees, html_column: str = "html"
) -> DataFrame:
    """Add ``text`` (main text blocks in document order, one per line) and its length ``n_chars``.

    Character references are decoded and whitespace within a block is collapsed. The whole page is
    parsed regardless of size, nesting depth or malformed markup. Null or empty HTML and pages
    without main text yield an empty string, and ties (zero log-odds) drop the node. Duplicate rows
    get the same text, empty input gives empty output, and existing output columns are overwritten.
    """

    @F.arrow_udf("string")
    def extract_batch(batch: pa.Array) -> pa.Array:
        texts = [pa.array([], pa.string())]
        for chunk in text_slices(batch, _SLICE_BYTES):
            forest = Forest(chunk.to_pylist())
            selected = decode(forest, model.log_odds(node_features(forest)))
            texts.append(pa.array(forest.page_texts(selected), pa.string()))
        return pa.concat_arrays(texts)

    ship_package(pages.sparkSession)
    extracted = pack_columns(pages, OUTPUT_COLUMNS, text=extract_batch(html_column))
    return unpack_columns(
        extracted.withColumn("n_chars", F.length("text").cast("long")), OUTPUT_COLUMNS
    )


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximises total log-odds under the parent-child constraints.

    A bottom-up pass computes each node's gain, the best score of its subtree if it is selected: its
    own log-odds, plus its best child's gain, plus the positive gains of its other children. A
    top-down pass then recovers the selection.
    """
    gain = log_odds.astype(np.float64)
    max_child_gain = np.full(len(gain), -np.inf)
    positive_gain = np.zeros(len(gain))
    for level in reversed(forest.levels):
        elements = level[forest.chars[level] == 0]
        gain[elements] += positive_gain[elements] + np.minimum(
            max_child_gain[elements], 0
        )
        children = level[forest.depth[level] > 0]
        np.maximum.at(max_child_gain, forest.parent[children], gain[children])
        np.add.at(positive_gain, forest.parent[children], gain[children].clip(0))
    mask = gain > 0
    for level in forest.levels[1:]:
        parent = forest.parent[level]
        mask[level] = mask[parent] & (
            mask[level] | (gain[level] == max_child_gain[parent])
        )
    return mask


def fit_extractor(
    examples: DataFrame, boosting: Boosting = Boosting(), max_nodes: int = 120_000
) -> BoostedTrees:
    """Fit the classifier on ``html`` pages labelled with ``main_text`` (one block per line).

    Up to ``max_nodes`` distinct nodes are sampled by hash and collected to the driver. Nulls are
    treated as empty strings. With no examples, the model selects no nodes.
    """

    def build_training_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets = iter(batch["main_text"])
            for chunk in text_slices(batch["html"], _SLICE_BYTES):
                forest = Forest(chunk.to_pylist())
                labels = _label_nodes(
                    forest, [next(targets).as_py() or "" for _ in range(len(chunk))]
                )
                rows = np.vstack([labels, node_features(forest)]).T
                yield pa.record_batch({"node": [row.tobytes() for row in rows]})

    ship_package(examples.sparkSession)
    nodes = examples.select("html", "main_text").mapInArrow(
        build_training_rows, "node binary"
    )
    sample = (
        nodes.distinct().orderBy(F.xxhash64("node")).limit(max_nodes).toArrow()["node"]
    )
    if not len(sample):
        return BoostedTrees(())
    rows = (
        np.frombuffer(b"".join(sample.to_pylist()), np.float32)
        .reshape(len(sample), -1)
        .T
    )
    return boosting.fit(rows[1:], rows[0])


def _label_nodes(forest: Forest, main_texts: Sequence[str]) -> np.ndarray:
    """Label nodes that contain main text by aligning its lines with leaves, longest match first."""
    is_main = np.zeros(len(forest.texts), bool)
    for root, main_text in zip(forest.roots, main_texts, strict=True):
        leaves = root + np.flatnonzero(forest.chars[root : forest.end[root]])
        blocks = [forest.texts[leaf] for leaf in leaves]
        matcher = SequenceMatcher(a=blocks, b=main_text.split("\n"), autojunk=False)
        for start, _, length in matcher.get_matching_blocks():
            is_main[leaves[start : start + length]] = True
    return forest.subtree_sums(is_main) > 0
