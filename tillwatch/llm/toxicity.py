"""Toxicity scoring with a subsequence string-kernel support vector machine (SVM).

Scores are max-pooled from words to sentences to documents, so one insult in a long text is not
diluted. The model is trained on labelled sentences with multiple-instance learning (Andrews,
Tsochantaridis and Hofmann, 2002): every word of a clean sentence must score below the margin, and
one word of each toxic sentence, its witness, must score above it. So must obfuscated spellings of
the common witnesses. For toxic texts that no single word explains, bigrams are also considered,
and the kernel treats each bigram as one string.

Spark counts the words, labels the sentences and mines the clean vocabulary for hard negatives.
Only a bounded number of hard negatives and sentences is collected to the driver.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence, Set
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.distributed.joins import join_summary
from tillwatch.llm.batches import prepare_workers, text_slices
from tillwatch.llm.columns import pack_columns, unpack_columns
from tillwatch.llm.shingles import shingle_hashes
from tillwatch.llm.string_kernel import (
    KernelMachine,
    SubsequenceKernel,
    fit_kernel_machine,
)
from tillwatch.sources.workspace import create_small_dataframe, written

OUTPUT_COLUMNS = ("score", "predicted")

_LETTERS = re.compile(r"[^\W\d_]+")
_SPACED_LETTERS = re.compile(r" [^\W\d_](?: [^\W\d_]\b){2,}")
_MASKED_WORD = re.compile(r"\W*+[^\W\d_]{1,12}+[*#$@!%_\d][^\W\d_]{1,12}+\W*+")
_REPEATED_LETTERS = re.compile(r"([^\W\d_])\1\1+")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")

# Longer runs of letters are not single words, so they are split by a sliding window with stride 1.
_MAX_WORD_LENGTH = 20
_WINDOW_SIZE = 14

# Minimum length and toxic document frequency for a word or bigram not to be treated as noise.
_MIN_LETTERS = 4
_MIN_TEXTS = 5

_MAX_OBFUSCATED_WORDS = 500
_OBFUSCATION_WEIGHT_SHARE = 0.1

_SLICE_BYTES = 1 << 20
_WORD_CACHE_SIZE = 200_000


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The last four fields bound all data collected to the driver.

    ``cost`` is the penalty for a margin violation; it is increased if the total weight of the toxic
    sentences would fall below ``least_toxic_weight``. Each of the ``rounds`` reselects the witnesses
    and adds the ``hard_words`` highest-scoring clean words as hard negatives.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    cost: float = 1.0
    least_toxic_weight: float = 500.0
    rounds: int = 2
    landmarks: int = 512
    hard_words: int = 1000
    max_suspects: int = 20_000
    max_sentences: int = 20_000


def words_of(text: str, anchors: Set[str] = frozenset()) -> set[str]:
    """Tokenize text into lowercase runs of letters, plus the bigrams that contain an anchor word.

    Runs separated by symbols and letters separated by single spaces are also joined. A single mask
    character inside a word, such as an asterisk, is expanded to every letter from a to z.
    """
    lowered = text.lower()
    tokens = set(lowered.split())
    words = set(filter(str.isalpha, tokens))
    for raw_token in [
        *(tokens - words),
        *_SPACED_LETTERS.findall(" " + lowered.replace("\n", "\n ")),
    ]:
        fragments = _LETTERS.findall(raw_token)
        words.update(fragments)
        if len(fragments) > 1:
            words.add("".join(fragments))
        if len(fragments) == 2 and _MASKED_WORD.fullmatch(raw_token):
            words.update(letter.join(fragments) for letter in ascii_lowercase)
    if not words.isdisjoint(anchors):
        words.update(
            " ".join(bigram)
            for bigram in _extract_bigrams(lowered)
            if not anchors.isdisjoint(bigram)
        )
    for word in [word for word in words if len(word) > _MAX_WORD_LENGTH]:
        words.remove(word)
        words.update(
            word[i : i + _WINDOW_SIZE] for i in range(len(word) - _WINDOW_SIZE + 1)
        )
    return words


def _extract_bigrams(text: str) -> set[tuple[str, str]]:
    sentences = _SENTENCE_END.split(text.lower())
    return {
        bigram
        for sentence in sentences
        for bigram in pairwise(_LETTERS.findall(sentence))
    }


def _select_anchor_words(phrases: Iterable[str]) -> frozenset[str]:
    """Select the words used to look up each bigram: the longer one, and the other if long enough."""
    bigrams = [phrase.split() for phrase in phrases if " " in phrase]
    long_words = (
        word for bigram in bigrams for word in bigram if len(word) >= _MIN_LETTERS
    )
    return frozenset([*long_words, *(max(bigram, key=len) for bigram in bigrams)])


def compute_word_margins(model: KernelMachine, words: Sequence[str]) -> np.ndarray:
    """Return each word's highest margin, with or without its repeated letters collapsed."""
    margins = model.margins(words)
    elongated_indices = [
        i for i, word in enumerate(words) if _REPEATED_LETTERS.search(word)
    ]
    for replacement in (r"\1", r"\1\1"):
        collapsed_margins = model.margins(
            [_REPEATED_LETTERS.sub(replacement, words[i]) for i in elongated_indices]
        )
        margins[elongated_indices] = np.maximum(
            margins[elongated_indices], collapsed_margins
        )
    return margins


def score_toxicity(
    documents: DataFrame, model: KernelMachine, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, and ``predicted``, which is 1 when ``score >= 0.5``.

    Texts are scored without truncation. Null texts and texts with no words get the minimum score,
    and duplicate rows get identical scores. Empty input gives empty output, and existing columns
    with the output names are overwritten.
    """

    @F.arrow_udf("double")
    def compute_max_margin(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        margin_cache: dict[str, float] = {}
        for texts in batches:
            margins = []
            for chunk in text_slices(texts, _SLICE_BYTES):
                if len(margin_cache) > _WORD_CACHE_SIZE:
                    margin_cache.clear()
                bags = [words_of(text, model.anchors) for text in chunk.to_pylist()]
                uncached_words = [
                    word for word in set().union(*bags) if word not in margin_cache
                ]
                margin_cache.update(
                    zip(
                        uncached_words,
                        compute_word_margins(model, uncached_words).tolist(),
                    )
                )
                margins += [
                    max(map(margin_cache.get, bag), default=model.bias) for bag in bags
                ]
            yield pa.array(margins, pa.float64())

    prepare_workers(documents.sparkSession)
    score = F.round(1 / (1 + F.exp(-3 * compute_max_margin(text_column))), 4)
    scored_df = pack_columns(documents, OUTPUT_COLUMNS, score=score)
    return unpack_columns(
        scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int")),
        OUTPUT_COLUMNS,
    )


def drop_toxic(
    documents: DataFrame, model: KernelMachine, text_column: str = "text"
) -> DataFrame:
    """Return the input rows, unchanged, that :func:`score_toxicity` predicts to be clean."""
    scored_df = score_toxicity(pack_columns(documents, text=F.col(text_column)), model)
    return unpack_columns(scored_df.filter("predicted = 0"))


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    max_per_class: int = 8000,
    id_column: str = "doc_id",
) -> DataFrame:
    """Sample up to ``max_per_class`` ids per class by hash, returning ``text`` and ``toxic``.

    Labels other than 0 and 1 are ignored, and an id with both labels is treated as toxic.
    """
    valid_labels_df = (
        labels.filter("toxic IN (0, 1)")
        .groupBy(id_column)
        .agg(F.max("toxic").alias("toxic"))
    )
    clean_df, toxic_df = (
        valid_labels_df.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64(id_column))
        .limit(max_per_class)
        for label in (0, 1)
    )
    texts_df = documents.select(id_column, "text")
    return texts_df.join(F.broadcast(clean_df.union(toxic_df)), id_column).select(
        "text", "toxic"
    )


def fit_toxicity(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> KernelMachine:
    """Fit the model on rows of ``text`` (a sentence or longer) and ``toxic`` (0 or 1).

    All sentences of a clean text are labelled clean. In a toxic text, sentences containing a word
    significantly associated with toxicity are labelled toxic, falling back to the highest-scoring
    sentence; the rest stay unlabelled. Near-duplicates count once, and rows with a null are ignored.
    If either class has no examples, the model predicts everything as clean.
    """
    prepare_workers(examples.sparkSession)
    texts_df = written(_deduplicate_examples(examples), "toxicity-examples")
    vocabulary_df = written(
        _build_vocabulary(texts_df, words_of), "toxicity-vocabulary"
    )
    vocabulary_size, toxic_total, clean_total = vocabulary_df.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not toxic_total or not clean_total:
        return KernelMachine(config.kernel)
    significance_test = _SignificanceTest(
        toxic_total / (toxic_total + clean_total), vocabulary_size
    )
    candidate_scores = _select_candidate_words(
        vocabulary_df, significance_test, config.max_suspects
    )
    significant_words = {
        word for word, (is_significant, _) in candidate_scores.items() if is_significant
    }
    if anchors := _select_anchor_words(
        _find_toxic_bigrams(
            texts_df, significant_words, significance_test, config.max_suspects
        )
    ):
        vocabulary_df = written(
            _build_vocabulary(texts_df, partial(words_of, anchors=anchors)),
            "toxic-pairs",
        )
        candidate_scores = _select_candidate_words(
            vocabulary_df, significance_test, config.max_suspects
        )
    sentence_counts = _count_toxic_sentences(
        texts_df, candidate_scores, anchors, config.max_sentences
    )
    clean_words_df = vocabulary_df.filter(~significance_test.is_suspect())
    negatives = _collect_top_words(clean_words_df, F.col("clean"), config.hard_words)
    if not sentence_counts or not negatives:
        return KernelMachine(config.kernel)

    candidates = sorted({word for words in sentence_counts for word in words})
    witnesses = _count_witnesses(sentence_counts, dict.fromkeys(candidates, 0))
    model = _fit_iteration(witnesses, negatives, None, config)
    for _ in range(config.rounds):
        negatives |= _collect_top_words(
            clean_words_df, _margin(model, "word"), config.hard_words
        )
        witnesses = _count_witnesses(
            sentence_counts, dict(zip(candidates, model.margins(candidates)))
        )
        model = _fit_iteration(witnesses, negatives, model, config)
    witnesses += _generate_obfuscations(witnesses, negatives.keys())
    # Obfuscations raise the score of any word resembling an insult, so double the negative weights.
    upweighted_negatives = {word: 2 * count for word, count in negatives.items()}
    return replace(
        _fit_iteration(witnesses, upweighted_negatives, model, config), anchors=anchors
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one text per class and MinHash, so near-duplicates do not inflate rare word counts."""

    @F.arrow_udf("long")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashes[:1].sum() for hashes in shingle_hashes(texts, 5)], pa.int64()
        )

    return (
        examples.select("text", "toxic")
        .filter("text IS NOT NULL AND toxic IN (0, 1)")
        .withColumn("least_hash", compute_minhash("text"))
        .groupBy("toxic", "least_hash")
        .agg(F.min("text").alias("text"))
    )


def _build_vocabulary(
    texts_df: DataFrame, tokenize: Callable[[str], set[str]]
) -> DataFrame:
    """Return each ``word`` with its document frequency in ``toxic`` and ``clean`` texts."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = iter(batch["toxic"].to_pylist())
            for chunk in text_slices(batch["text"], _SLICE_BYTES):
                clean_counts, toxic_counts = Counter(), Counter()
                for text in chunk.to_pylist():
                    (toxic_counts if next(labels) else clean_counts).update(
                        tokenize(text)
                    )
                if words := list(clean_counts.keys() | toxic_counts.keys()):
                    counts = [
                        [counter[word] for word in words]
                        for counter in (toxic_counts, clean_counts)
                    ]
                    yield pa.record_batch([words, *counts], ["word", "toxic", "clean"])

    return (
        texts_df.mapInArrow(count_words, "word string, toxic long, clean long")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )


@dataclass(frozen=True)
class _SignificanceTest:
    """Likelihood-ratio test of ``toxic`` and ``clean`` counts against the toxic base rate."""

    toxic_share: float
    vocabulary_size: int

    def is_suspect(self) -> Column:
        """Return whether the toxic fraction is at least halfway from the base rate to 1."""
        return 2 * F.col("toxic") >= (1 + self.toxic_share) * (
            F.col("toxic") + F.col("clean")
        )

    def evidence(self) -> Column:
        """Return a candidate's log-likelihood ratio against the base rate."""
        toxic, clean = F.col("toxic"), F.col("clean")
        clean_term = clean * F.log(clean / (toxic + clean) / (1 - self.toxic_share))
        return toxic * F.log(toxic / (toxic + clean) / self.toxic_share) + F.zeroifnull(
            clean_term
        )

    def is_decisive(self) -> Column:
        """Return whether the ratio is significant after correcting for the vocabulary size."""
        return self.evidence() > math.log(self.vocabulary_size)


def _select_candidate_words(
    vocabulary_df: DataFrame, chance: _SignificanceTest, limit: int
) -> dict[str, tuple[bool, float]]:
    """Map each top candidate word to whether it is significant on its own, and to its score.

    The score adds the evidence of the word's strongest character 4-gram, which helps rank rare words.
    """
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    ngrams_df = vocabulary_df.withColumn(
        "piece",
        F.explode(
            F.array_distinct(F.regexp_extract_all(padded, F.lit("(?=(.{3,4}))")))
        ),
    )
    ngram_scores_df = (
        ngrams_df.groupBy("piece")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(chance.is_suspect())
        .select("piece", chance.evidence().alias("borrowed"))
    )
    score = F.max(chance.evidence() + F.zeroifnull("borrowed"))
    ranked_df = (
        join_summary(ngrams_df.filter(chance.is_suspect()), ngram_scores_df, "piece")
        .groupBy("word")
        .agg(F.max(chance.is_decisive()).alias("decisive"), score.alias("suspicion"))
        .orderBy(F.desc("decisive"), F.desc("suspicion"), "word")
    )
    return {
        word: (is_significant, score)
        for word, is_significant, score in ranked_df.take(limit)
    }


def _find_toxic_bigrams(
    texts_df: DataFrame,
    significant_words: Set[str],
    chance: _SignificanceTest,
    limit: int,
) -> list[str]:
    """Find significant bigrams in the toxic texts that contain no significant word."""

    def extract_candidate_bigrams(text: str) -> set[str]:
        return (
            set()
            if significant_words & words_of(text)
            else set(map(" ".join, _extract_bigrams(text)))
        )

    frequent_df = _build_vocabulary(
        texts_df.filter("toxic = 1"), extract_candidate_bigrams
    ).filter(F.col("toxic") >= _MIN_TEXTS)
    toxic_counts = {
        row.word: row.toxic
        for row in frequent_df.orderBy(F.desc("toxic"), "word").take(limit)
    }
    if not toxic_counts:
        return []

    def match_candidate_bigrams(text: str) -> set[str]:
        return toxic_counts.keys() & map(" ".join, _extract_bigrams(text))

    counts_df = create_small_dataframe(
        texts_df.sparkSession, toxic_counts.items(), "word string, toxic long"
    )
    clean_counts_df = _build_vocabulary(
        texts_df.filter("toxic = 0"), match_candidate_bigrams
    ).drop("toxic")
    counts_df = counts_df.join(clean_counts_df, "word", "left").fillna(0)
    return [
        row.word
        for row in counts_df.filter(
            chance.is_suspect() & chance.is_decisive()
        ).collect()
    ]


def _count_toxic_sentences(
    texts_df: DataFrame,
    candidate_scores: dict[str, tuple[bool, float]],
    anchors: Set[str],
    limit: int,
) -> dict[tuple[str, ...], int]:
    """Count toxic sentences, keyed by their candidate words from highest to lowest ranked."""

    def select_toxic_sentences(text: str) -> list[list[str]]:
        raw_sentences = _SENTENCE_END.split(text)
        bags = (
            sorted(words_of(sentence, anchors) & candidate_scores.keys())
            for sentence in raw_sentences
        )
        sentences = [
            sorted(bag, key=candidate_scores.get, reverse=True) for bag in bags if bag
        ]
        sentences.sort(key=lambda words: candidate_scores[words[0]], reverse=True)
        return [
            words for words in sentences if candidate_scores[words[0]][0]
        ] or sentences[:1]

    @F.arrow_udf("array<array<string>>")
    def select_toxic_sentences_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(select_toxic_sentences, batch.to_pylist()),
            pa.list_(pa.list_(pa.string())),
        )

    counts_df = (
        texts_df.filter("toxic = 1")
        .select(F.explode_outer(select_toxic_sentences_udf("text")).alias("words"))
        .groupBy("words")
        .count()
        .dropna()
        .orderBy(F.desc("count"), "words")
    )
    return {tuple(words): count for words, count in counts_df.take(limit)}


def _margin(model: KernelMachine, column: str) -> Column:
    @F.arrow_udf("double")
    def compute_margin(words: pa.Array) -> pa.Array:
        return pa.array(model.margins(words.to_pylist()))

    return F.round(compute_margin(column), 4)


def _collect_top_words(
    vocabulary_df: DataFrame, priority: Column, count: int
) -> dict[str, int]:
    """Collect the top ``count`` words by priority, each with its clean document frequency."""
    ranked_df = vocabulary_df.withColumn("priority", priority).orderBy(
        F.desc("priority"), "word"
    )
    return {row.word: row.clean for row in ranked_df.take(count)}


def _count_witnesses(
    sentence_counts: dict[tuple[str, ...], int], margins: dict[str, float]
) -> Counter[str]:
    """Count the sentences in which each word has the top margin, breaking ties by candidate rank."""
    witnesses: Counter[str] = Counter()
    for words, count in sentence_counts.items():
        witnesses[max(words, key=margins.get)] += count
    return witnesses


def _generate_obfuscations(
    witnesses: Counter[str], clean_words: Set[str]
) -> Counter[str]:
    """Generate variants of the most common witnesses by deleting or inserting one interior letter.

    Variants in ``clean_words`` are skipped. A word's variants share a fraction of its weight, and
    each is capped at the weight of one real sentence.
    """
    rng, obfuscations = random.Random(0), Counter()
    for word, count in witnesses.most_common(_MAX_OBFUSCATED_WORDS):
        if count >= _MIN_TEXTS and len(word) > _MIN_LETTERS:
            positions = range(1, len(word))
            variants = [word[:i] + word[i + 1 :] for i in positions[:-1]]
            variants += [
                word[:i] + rng.choice(ascii_lowercase) + word[i:] for i in positions
            ]
            weight = min(1, _OBFUSCATION_WEIGHT_SHARE * count / len(variants))
            obfuscations.update(
                {variant: weight for variant in variants if variant not in clean_words}
            )
    return obfuscations


def _fit_iteration(
    witnesses: Counter[str],
    negatives: dict[str, int],
    previous_model: KernelMachine | None,
    config: TrainingConfig,
) -> KernelMachine:
    """Fit the model once, using the most common witnesses and hardest negatives as landmarks."""
    hard_negatives = list(negatives)
    if previous_model:
        hard_negatives = [
            hard_negatives[i]
            for i in np.argsort(-previous_model.margins(hard_negatives), kind="stable")
        ]
    cost = max(config.cost, config.least_toxic_weight / witnesses.total())
    landmarks = [
        word for word, _ in witnesses.most_common(config.landmarks // 2)
    ] + hard_negatives
    signed_costs = cost * np.array(
        [*witnesses.values(), *(-count for count in negatives.values())]
    )
    words = [*witnesses, *negatives]
    return fit_kernel_machine(
        config.kernel, landmarks[: config.landmarks], words, signed_costs
    )
