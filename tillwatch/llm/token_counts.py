"""Token counts from an exact histogram of encoded lengths.

Each text is tokenized once, and documents are counted by length before the shuffle. Suffix sums
over the histogram then give totals, quantiles and the tokens retained under any context limit,
without rescanning the texts.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.distributed.ordering import with_running_totals
from tillwatch.session import ship_package
from tillwatch.sources.workspace import materialize

# Pre-tokenization pattern for byte-level BPE. Rank files do not include it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches whitespace runs long enough to cause a stack overflow in tiktoken's pre-tokenizer.
_LONG_WHITESPACE = re.compile(r"(?<!\s)\s{10000}")

TokenCounter = Callable[[str], int]


def _load_tiktoken_counter(content: bytes) -> TokenCounter:
    import regex
    import tiktoken

    pairs = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count_tokens(text: str) -> int:
        if len(text) < 100_000 or not _LONG_WHITESPACE.search(text):
            return len(encoding.encode_ordinary(text))
        no_split_encoding = tiktoken.Encoding(
            "pieces", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        matches = regex.finditer(SPLIT_PATTERN, text)
        return sum(
            len(no_split_encoding.encode_ordinary(match[0])) for match in matches
        )

    return count_tokens


def _load_json_counter(content: bytes) -> TokenCounter:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece_counter(content: bytes) -> TokenCounter:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


# Loaders import lazily so that each file format requires only its own library.
_COUNTER_LOADERS = {
    ".tiktoken": _load_tiktoken_counter,
    ".json": _load_json_counter,
    ".model": _load_sentencepiece_counter,
}


def length_histogram(
    documents: DataFrame, tokenizer_file: str | Path, text_column: str = "text"
) -> DataFrame:
    """Return one row per distinct encoded length ``n_tokens``, with the number of ``documents``.

    ``documents_at_least`` and ``tokens_at_least`` sum over that length and all greater ones.
    ``share_at_most`` is the cumulative fraction of documents up to that length, and
    ``truncated_tokens`` is the number of tokens retained under a context limit of that length.
    ``total_tokens`` and ``total_documents`` are corpus totals.

    The tokenizer is a ``.tiktoken``, ``.json`` or ``.model`` file, which is broadcast to the
    executors. Texts are encoded without truncation, and special tokens are treated as plain text.
    Null and empty texts have length 0, duplicate rows are each counted, other columns are ignored,
    and empty input gives an empty histogram.
    """
    path = Path(tokenizer_file)
    if path.suffix not in _COUNTER_LOADERS:
        raise ValueError(
            f"a tokenizer file ends in one of {', '.join(_COUNTER_LOADERS)}: {path}"
        )
    ship_package(documents.sparkSession)
    load_counter = _COUNTER_LOADERS[path.suffix]
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        path.read_bytes()
    )

    def compute_token_lengths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count_tokens = load_counter(tokenizer_broadcast.value)
        for batch in batches:
            lengths = [count_tokens(text.as_py() or "") for text in batch.column(0)]
            yield pa.record_batch({"n_tokens": pa.array(lengths, pa.int64())})

    length = F.col("n_tokens")
    counts_df = materialize(
        documents.select(text_column)
        .mapInArrow(compute_token_lengths, "n_tokens long")
        .groupBy(length)
        .agg(F.count("*").alias("documents"), F.sum(length).alias("tokens"))
    )
    documents_at_least = F.col("running_documents")
    tokens_at_least = F.col("running_tokens")
    documents_at_most = (
        F.col("total_documents") - documents_at_least + F.col("documents")
    )
    return with_running_totals(
        counts_df, [], [length.desc()], ["documents", "tokens"]
    ).select(
        length,
        "documents",
        documents_at_least.alias("documents_at_least"),
        tokens_at_least.alias("tokens_at_least"),
        (documents_at_most / F.col("total_documents")).alias("share_at_most"),
        (F.col("total_tokens") - tokens_at_least + length * documents_at_least).alias(
            "truncated_tokens"
        ),
        "total_documents",
        "total_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return, per ``share``, the smallest ``n_tokens`` that covers that fraction of documents."""
    probability = F.explode(
        F.lit(list(map(float, probabilities))).cast("array<double>")
    )
    return (
        histogram.select("n_tokens", "share_at_most", probability.alias("share"))
        .filter(F.col("share_at_most") >= F.col("share"))
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``documents_cut``, ``tokens_lost`` and ``tokens_kept`` for each ``context_limit``.

    Only the suffix sums at the first length above each limit are needed.
    """
    limit = F.col("context_limit")

    def sum_above_limit(suffix_sum_column: str):
        return F.max(
            F.when(F.col("n_tokens") > limit, F.col(suffix_sum_column)).otherwise(0)
        )

    tokens_lost = sum_above_limit("tokens_at_least") - limit * sum_above_limit(
        "documents_at_least"
    )
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )
        .groupBy(limit)
        .agg(
            sum_above_limit("documents_at_least").alias("documents_cut"),
            tokens_lost.alias("tokens_lost"),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
        )
    )
