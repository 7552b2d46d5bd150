"""Test the toxicity and quality classifiers on held-out data. All texts and insults are synthetic."""

import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from farflung.llm import toxicity
from farflung.llm.frames import labelled_examples
from farflung.llm.learning import sigmoid
from farflung.llm.quality import Network, fit_quality, score_quality
from farflung.llm.toxicity import drop_toxic, fit_severity, score_severity
from farflung.llm.word_vectors import learn_word_vectors
from farflung.llm.words import NON_SPACE, Words
from tests.llm.support import (
    split_ascii_words,
    create_documents_df,
    generate_words,
    make_edge_case_rows,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id long, label int"
INSULTS = [[], ["wuzzle", "wibble"], ["jorkface", "jaxhead"], ["zzyxer", "qwoph"]]


def test_predicts_severity_of_held_out_texts(spark):
    def make_text(i):
        words = generate_words(40, i) + INSULTS[i % 4][i // 4 % 2 :][:1]
        return " ".join(random.Random(i).sample(words, len(words)))

    long_toxic_text = make_edge_case_rows()[4][1] + " QWOPH!"
    docs = create_documents_df(
        spark,
        [
            *((i, make_text(i)) for i in range(800)),
            (803, long_toxic_text),
            *make_edge_case_rows()[:4],
        ],
    )
    grades = [*((i, i % 4) for i in range(600)), (1, None), (None, 3), (2, 0)]
    model = fit_severity(
        docs, create_df(spark, grades, LABELS_SCHEMA), max_examples=500
    )
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()

    held_out = (
        score_severity(docs, model).where("doc_id NOT BETWEEN 0 AND 599").collect()
    )
    assert np.mean([row.grade == max(row.doc_id, 0) % 4 for row in held_out]) > 0.97
    assert all(
        row.grade == 3 * (row.doc_id > 0)
        for row in held_out
        if not 0 <= row.doc_id < 800
    )
    for row in held_out:
        assert sum(row.probabilities) == pytest.approx(1)
        assert row.expected_severity == pytest.approx(
            np.dot(row.probabilities, range(4))
        )
    filtered_df = drop_toxic(docs.where("doc_id < 8"), model, max_severity=1.5)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        -4,
        -3,
        -2,
        -1,
        0,
        1,
        4,
        5,
    ]


def test_predicts_quality_of_held_out_texts(spark):
    def make_text(i):
        words = generate_words(30 + i % 50, i)
        repetitive_text = " ".join(word for word in words[:6] for _ in range(9))
        return {0: " | ".join(words), 1: repetitive_text}.get(
            i % 5, " ".join(words) + "."
        )

    docs = create_documents_df(
        spark, [(i, make_text(i)) for i in range(600)] + make_edge_case_rows()
    )
    model = fit_quality(
        docs, create_df(spark, [(i, int(i % 5 > 1)) for i in range(400)], LABELS_SCHEMA)
    )
    scores = score_quality(docs, model).collect()
    scores_by_id = dict(scores)
    assert (
        np.mean([(scores_by_id[i] > 0.5) == (i % 5 > 1) for i in range(400, 600)])
        > 0.97
    )
    assert len(scores) == 610 and all(0 <= score <= 1 for _, score in scores)
    assert (
        scores_by_id[-1] == scores_by_id[-2]
        and scores_by_id[-7] == scores_by_id[2**63 - 1]
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 1))
    labels = rng.random(20_000) < sigmoid(features[:, 0])
    overconfident_model = Network(
        0, 1, np.array([[1.0, -1.0]]), 0, np.array([3.0, -3.0]), 0
    )
    assert overconfident_model.calibrated(
        features, labels
    ).temperature == pytest.approx(3, rel=0.1)


def test_words_with_same_context_get_same_vector(spark):
    rows = list(enumerate(["the cat sat", "the dog sat", "sat bird the"]))
    vectors = learn_word_vectors(create_documents_df(spark, rows))
    cat, dog, bird = vectors.pool(pa.array(["cat", "dog", "bird"]))[:, :-3]
    assert cat @ dog == pytest.approx(1, abs=1e-5) and cat @ bird < 0.5
    assert (
        learn_word_vectors(create_documents_df(spark, rows[::-1], 1)).table
        == vectors.table
    ).all()


def test_no_usable_labels_yields_zero_severity_and_neutral_quality(spark):
    docs = create_documents_df(spark, make_edge_case_rows())
    labels = create_df(spark, [(-1, None), (99, 1)], LABELS_SCHEMA)
    severities = score_severity(docs, fit_severity(docs, labels))
    assert [row.expected_severity for row in severities.collect()] == [0] * 10
    assert [
        row.score for row in score_quality(docs, fit_quality(docs, labels)).collect()
    ] == [0.5] * 10


def test_deduplicates_examples_and_fits_on_single_example(spark):
    docs = create_documents_df(spark, make_edge_case_rows())
    labels = create_df(spark, [(-7, 0), (2**63 - 1, 1)], LABELS_SCHEMA)
    assert [row.label for row in labelled_examples(docs, labels, 10).collect()] == [1]
    assert (
        score_severity(docs, fit_severity(docs, labels))
        .where("expected_severity < 1")
        .count()
        == 10
    )


def hash_of(word):
    return int(Words.split(pa.array([word], pa.binary()), NON_SPACE).hashes()[0])


def compute_numerical_gradient(loss, parameter):
    """Approximate the gradient of ``loss`` with respect to ``parameter`` by central differences."""
    gradient = np.empty_like(parameter)
    for idx in np.ndindex(parameter.shape):
        losses = []
        for step in 1e-6, -2e-6, 1e-6:
            parameter[idx] += step
            losses.append(loss())
        gradient[idx] = (losses[0] - losses[1]) / 2e-6
    return gradient


def test_severity_probabilities_match_reference_sum_over_words_and_stems():
    texts = [text or "" for _, text in make_edge_case_rows()]
    features = [
        {
            word.encode()[:n]
            for word in split_ascii_words(text.lower())
            for n in (4, 6, None)
        }
        for text in texts
    ]
    terms = sorted(sorted(features[4] | features[7])[::7], key=hash_of)
    weights = np.random.default_rng(0).random(len(terms)) / 500
    vocabulary = toxicity.Vocabulary(np.array([*map(hash_of, terms)], np.uint64))
    actual = toxicity.SeverityModel(
        vocabulary, weights, np.array([-1.0, 2.0])
    ).probabilities(pa.array(texts))
    for probs, doc_features in zip(actual, features):
        score = sum(
            weight for feature, weight in zip(terms, weights) if feature in doc_features
        )
        tail_probs = [
            1,
            *(1 / (1 + np.exp(threshold - score)) for threshold in (-1, 2)),
            0,
        ]
        assert probs == pytest.approx([a - b for a, b in pairwise(tail_probs)])


def test_severity_fit_minimises_penalised_negative_log_likelihood():
    rng = np.random.default_rng(0)
    has_feature = rng.random((400, 5)) < 0.3
    grades = np.digitize(
        has_feature @ [3, 2, 1, 0, -1] + rng.logistic(size=400), [0.5, 2, 3.5]
    )
    weights, thresholds = toxicity._fit(
        *np.nonzero(has_feature), grades, 5, sparsity=0.5
    )

    def loss():
        bounds = np.array([-np.inf, *thresholds, np.inf])
        scores = has_feature @ weights
        probs = sigmoid(bounds[grades + 1] - scores) - sigmoid(bounds[grades] - scores)
        return 0.5 * weights.sum() - np.log(probs).sum()

    weight_gradient = compute_numerical_gradient(loss, weights)
    assert weights[4] == 0 and (weight_gradient[weights == 0] > 0).all()
    assert (
        np.abs(
            [
                *weight_gradient[weights > 0],
                *compute_numerical_gradient(loss, thresholds),
            ]
        ).max()
        < 0.01
    )


def test_word_vectors_and_pooled_features_match_reference(spark):
    rows = [(doc_id, text and text[:40_000]) for doc_id, text in make_edge_case_rows()]
    word_pattern = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")
    hashed_texts = [
        [*map(hash_of, word_pattern.findall((text or "").encode()))] for _, text in rows
    ]
    sums = np.zeros((64, 8))
    for left, right in (pair for hashes in hashed_texts for pair in pairwise(hashes)):
        for word_hash, context_bits in (
            (right, left),
            (right, left >> 10),
            (left, right >> 20),
            (left, right >> 30),
        ):
            sums[word_hash >> 58, context_bits % 1024 // 2 % 8] += (
                -1 if context_bits % 2 else 1
            )
    directions = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    directions -= directions.mean(axis=0)
    expected_table = directions / np.linalg.norm(directions, axis=1, keepdims=True)
    vectors = learn_word_vectors(create_documents_df(spark, rows), n_rows=64, dim=8)
    assert vectors.table == pytest.approx(expected_table, abs=1e-5)

    for pooled, hashes in zip(
        vectors.pool(pa.array([text or "" for _, text in rows])), hashed_texts
    ):
        embeddings = [expected_table[word_hash >> 58] for word_hash in hashes] or [
            np.zeros(8)
        ]
        mean = np.mean(embeddings, axis=0)
        cosine = np.mean([a @ b for a, b in pairwise(embeddings)] or 0)
        assert pooled == pytest.approx(
            [*mean, np.linalg.norm(mean), cosine, np.log1p(len(hashes))], abs=1e-4
        )


def test_network_gradients_match_numerical_gradients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(30, 4))
    labels = rng.random(30) < 0.5
    w1, b1, w2, b2 = parameters = [
        rng.normal(size=shape) for shape in ((4, 3), 3, 3, 1)
    ]

    def loss():
        probs = sigmoid(np.maximum((features - 1) / 2 @ w1 + b1, 0) @ w2 + b2)
        l2_penalty = 1e-4 / 2 * ((w1**2).sum() + (w2**2).sum())
        return l2_penalty - np.log(np.where(labels, probs, 1 - probs)).mean()

    for parameter, gradient in zip(
        parameters, Network(1, 2, *parameters)._gradients(features, labels)
    ):
        assert gradient == pytest.approx(
            compute_numerical_gradient(loss, parameter), abs=1e-6
        )
