"""Test token counts against a reference that encodes each text individually."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import create_df_with_conflicting_columns, generate_text
from tests.support import assert_same_rows
from tillwatch.llm import queries, token_counts

TEXTS = [
    None,
    "",
    "same",
    "same",
    "a <|endoftext|> b",
    "値札 🙂",
    generate_text("long", 20_000),
]
TEXTS += [generate_text(n, n) for n in range(30)] + ["x" + " " * 120_000 + "y"]


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def expected_token_counts(name):
    if name.endswith(".model"):
        encode = SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode
    else:
        tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
        tokenizer.encode_special_tokens = True
        encode = tokenizer.encode
    return np.array([len(encode(text or "")) for text in TEXTS])


def build_length_histogram(spark, name):
    documents = create_df_with_conflicting_columns(
        spark, enumerate(TEXTS), also=["n_tokens", "documents"]
    )
    return token_counts.length_histogram(documents, get_tokenizer_path(name))


@pytest.mark.parametrize(
    "name", [queries.TOKENIZER, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_histogram_matches_reference_token_counts(spark, name):
    lengths = expected_token_counts(name)
    expected = [
        (
            int(n),
            int((lengths == n).sum()),
            int((lengths >= n).sum()),
            int(lengths[lengths >= n].sum()),
            float((lengths <= n).mean()),
            int(lengths.clip(max=n).sum()),
            len(lengths),
            int(lengths.sum()),
        )
        for n in set(lengths)
    ]
    assert_same_rows(build_length_histogram(spark, name), expected)


def test_derives_quantiles_and_truncated_totals_from_histogram(spark):
    histogram = build_length_histogram(spark, queries.TOKENIZER)
    lengths = expected_token_counts(queries.TOKENIZER)
    probabilities = [0, 0.25, 0.5, 0.99, 1]
    context_limits = [0, 1, 17, 2048, 10**9]
    quantiles = np.quantile(lengths, probabilities, method="inverted_cdf").tolist()
    assert_same_rows(
        token_counts.length_quantiles(histogram, probabilities),
        zip(probabilities, quantiles),
    )
    totals = [
        np.array(
            [
                n,
                (lengths > n).sum(),
                (lengths - n).clip(0).sum(),
                lengths.clip(max=n).sum(),
            ]
        )
        for n in context_limits
    ]
    assert_same_rows(
        token_counts.truncated_totals(histogram, context_limits),
        np.array(totals).tolist(),
    )


def test_empty_corpus_yields_empty_histogram(spark, tmp_path):
    create_df_with_conflicting_columns(spark, []).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert queries.token_length_histogram(spark, str(tmp_path)).collect() == []
