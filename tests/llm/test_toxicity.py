"""Test the kernel against a reference and the classifier on held-out text with fake insults."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_df_with_conflicting_columns,
    generate_text,
    words,
)
from tillwatch.llm import queries, toxicity
from tillwatch.llm.string_kernel import SubsequenceKernel, fit_kernel_machine

INSULTS = ("clodwick", "snarfwit", "gormster")
LONG_INSULT = "blatherskunk"
PHRASE = "turnip brain"
EXAMPLES_SCHEMA = "text string, toxic int"


def reference_kernel(left, right, decay):
    def extract_features(word):
        features, padded = Counter(), f" {word} "
        for indices in itertools.combinations(range(len(padded)), 3):
            features[tuple(padded[i] for i in indices)] += decay ** (
                indices[2] - indices[0] - 2
            )
        return features

    def dot_product(a, b):
        return sum(weight * b[key] for key, weight in a.items())

    a = extract_features(left)
    b = extract_features(right)
    return dot_product(a, b) / (dot_product(a, a) * dot_product(b, b)) ** 0.5


@pytest.fixture(scope="module")
def machine(spark):
    rng = random.Random(0)
    sentences = [(generate_text(n, 9), 0) for n in range(300)] + [
        (None, 1),
        ("unlabelled", None),
        ("", 1),
    ]
    for insult in (*INSULTS, LONG_INSULT, PHRASE) * 12:
        sentences.append((" ".join([*words(rng, 4), insult, *words(rng, 4)]), 1))
    for benign_word in PHRASE.split() * 30:
        sentences.append((" ".join([*words(rng, 4), benign_word, *words(rng, 4)]), 0))
    return toxicity.fit_toxicity(
        create_df_with_conflicting_columns(spark, sentences, EXAMPLES_SCHEMA)
    )


def test_kernel_matches_reference_implementation():
    terms = ["a", "aaaa", "banana", "bandana", "ñandú", "слово", "abcdefghijklmnopqrst"]
    expected = [
        [reference_kernel(left, right, 0.7) for right in terms[1:]] for left in terms
    ]
    np.testing.assert_allclose(
        SubsequenceKernel(0.7).gram(terms, terms[1:]), expected, atol=1e-5
    )


def test_margins_match_weighted_kernel_sums_over_landmarks():
    kernel = SubsequenceKernel()
    vocabulary = [*INSULTS, *sorted(set(words(random.Random(1), 200)))]
    costs = np.where(np.arange(len(vocabulary)) < 3, 5000.0, -5000.0)
    model = fit_kernel_machine(kernel, vocabulary[:40], vocabulary, costs)
    weighted_sums = kernel.gram(vocabulary, model.landmarks) @ model.coefficients
    np.testing.assert_allclose(
        model.margins(vocabulary), model.bias + weighted_sums.clip(0), atol=1e-4
    )
    assert (model.margins(vocabulary) * np.sign(costs)).min() > 0.9


def test_flags_obfuscated_insults_but_not_clean_text(spark, machine):
    obfuscations = [
        "CLODWICK!",
        "clodxwick",
        "snaarfwit",
        "grmster",
        "snarf-wit",
        "g0rmster",
    ]
    obfuscations += ["c.l.o.d.w.i.c.k", "s n a r f w i t", "bade,gormster"]
    toxic = [
        f"{generate_text(text, 20)} {text} {generate_text(text, 5)}"
        for text in obfuscations
    ]
    clean = [generate_text(f"held out {i}", 200) for i in range(100)]
    scored_df = toxicity.score_toxicity(
        create_df_with_conflicting_columns(spark, enumerate(toxic + clean)), machine
    )
    assert [row.predicted for row in sorted(scored_df.collect())] == [1] * len(
        toxic
    ) + [0] * 100


def predicted(spark, model, texts) -> list[int]:
    scored_df = toxicity.score_toxicity(
        create_df_with_conflicting_columns(spark, enumerate(texts)), model
    )
    return [row.predicted for row in sorted(scored_df.collect())]


@pytest.mark.parametrize("change", ["{0}{1}", "*", "{0}{0}{0}"])
def test_detects_generated_obfuscations(spark, machine, change):
    rng = random.Random(change)
    texts = [
        insult[:i]
        + change.format(insult[i], rng.choice(ascii_lowercase))
        + insult[i + 1 :]
        for insult in (*INSULTS, LONG_INSULT)
        for i in range(1, len(insult) - 1)
    ]
    assert np.mean(predicted(spark, machine, texts)) >= 0.9


def test_detects_long_insult_at_any_offset_within_token(spark, machine):
    token = generate_text("run", 12).replace(" ", "")
    texts = [
        token[:offset] + LONG_INSULT + token[offset:]
        for offset in range(len(token) + 1)
    ]
    assert predicted(spark, machine, [token, *texts]) == [0] + [1] * len(texts)


def test_detects_toxic_bigram_of_benign_words(spark, machine):
    toxic = ["bade turnip brain figo", "Turnip-brain!", "turnip braain"]
    clean = ["turnip bade figo brain", "bade turnip. Brain figo", "turnip", "brain"]
    assert predicted(spark, machine, toxic + clean) == [1] * len(toxic) + [0] * len(
        clean
    )
    # Allow a few false positives: a random adjacent word can resemble the bigram's other word.
    partial_phrase_texts = [
        f"{generate_text(n, 1)} {word} {generate_text(-n, 1)}"
        for n in range(100)
        for word in PHRASE.split()
    ]
    assert np.mean(predicted(spark, machine, partial_phrase_texts)) <= 0.03


def test_fit_with_all_landmarks_matches_exact_kernel_svm():
    vocabulary = [*INSULTS, *sorted(set(words(random.Random(2), 40)))]
    labels = np.where(np.arange(len(vocabulary)) < 3, 1.0, -1.0)
    cost = 5.0
    gram = np.array(
        [
            [reference_kernel(left, right, 0.6) for right in vocabulary]
            for left in vocabulary
        ]
    )
    dual_matrix = np.outer(labels, labels) * (gram + 1) + np.eye(len(vocabulary)) / cost
    alphas = 0 * labels
    for i in [*range(len(vocabulary))] * 2000:
        alphas[i] = max(
            0, alphas[i] + (1 - dual_matrix[i] @ alphas) / dual_matrix[i, i]
        )
    expected = alphas @ labels + (gram @ (alphas * labels)).clip(0)
    model = fit_kernel_machine(
        SubsequenceKernel(0.6), vocabulary, vocabulary, cost * labels
    )
    np.testing.assert_allclose(model.margins(vocabulary), expected, atol=1e-3)


def test_handles_edge_case_documents(spark, machine):
    long_text = f"{generate_text('long', 100_000)} {'bade' * 50_000} snarfwit"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!\0"),
        *[(None, "gormster")] * 2,
        (4, long_text),
    ]
    documents_df = create_df_with_conflicting_columns(
        spark, rows, also=toxicity.OUTPUT_COLUMNS
    )
    scored_rows = toxicity.score_toxicity(documents_df, machine).collect()
    assert_conflicting_columns_preserved(scored_rows)
    assert all(
        row.predicted == (row.score >= 0.5) == (row.doc_id in (None, 4))
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not row.predicted}) == 1
    assert sorted(
        toxicity.drop_toxic(documents_df, machine).collect()
    ) == documents_df.take(3)
    assert toxicity.score_toxicity(documents_df.limit(0), machine).collect() == []


@pytest.mark.parametrize("examples", [[], [("gormster", 1)]], ids=["none", "one class"])
def test_predicts_clean_when_training_data_lacks_a_class(spark, examples):
    model = toxicity.fit_toxicity(
        create_df_with_conflicting_columns(spark, examples, EXAMPLES_SCHEMA)
    )
    assert model.margins(["gormster"]) < 0


def test_training_sample_is_capped_and_excludes_held_out_labels(
    spark, tiny, monkeypatch
):
    documents_df, labels_df = (
        queries.read_table(spark, tiny, name) for name in ("documents", "labels")
    )
    sample_df = toxicity.labelled_sample(documents_df, labels_df, max_per_class=3)
    assert Counter(row.toxic for row in sample_df.collect()) == {0: 3, 1: 3}
    monkeypatch.setattr(toxicity, "labelled_sample", lambda documents, labels: labels)
    monkeypatch.setattr(toxicity, "fit_toxicity", lambda examples: examples)
    buckets_df = queries.toxicity_machine(spark, tiny).select(
        F.expr("crc32(string(doc_id)) % 5")
    )
    assert {row[0] for row in buckets_df.collect()} == {1, 2, 3, 4}


def test_held_out_recall_and_false_positive_rate(spark, medium):
    labels_df = queries.read_table(spark, medium, "labels")
    held_out_df = queries.toxicity_scores(spark, medium).where("held_out")
    scored_pdf = held_out_df.join(labels_df, "doc_id").toPandas()
    flag_rates = scored_pdf.groupby("toxic").predicted.mean()
    assert (
        flag_rates[1] > 0.9
        and flag_rates[0] < 0.03
        and scored_pdf.score.between(0, 1).all()
    )
