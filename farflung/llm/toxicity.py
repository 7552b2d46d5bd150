"""Toxicity severity scoring using cumulative-link ordinal regression (McCullagh, 1980).

A text's score is the sum of the weights of the words and word stems that it contains. All grades
share those weights: ``P(grade > g) = sigmoid(score - thresholds[g])``. Weights are non-negative, so
adding benign text cannot lower the score of a toxic document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, sqrt

from farflung.arguments import require_positive
from farflung.llm.arrays import (
    list_array,
    matrix_to_list_array,
    split_text_batches,
    ragged_indices,
)
from farflung.llm.frames import (
    labelled_examples,
    scratch_table,
    select_doc_texts,
    exclude_docs,
)
from farflung.llm.learning import Adam, sigmoid
from farflung.llm.words import ALPHANUMERIC, Words

_SCORED_SCHEMA = (
    "doc_id long, probabilities array<double>, expected_severity double, grade int"
)
_STEM_BYTES = (4, 6)
_MAX_GRADES = 100
_MIN_EXAMPLES_PER_FEATURE = 2
_PREFILTER_SHIFT = 44
_STEPS = 600


@dataclass(frozen=True)
class Vocabulary:
    """The sorted hashes of a model's features."""

    hashes: np.ndarray

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and feature indices of distinct matches, sorted by text, then feature."""
        prefilter = np.zeros(1 << 64 - _PREFILTER_SHIFT, bool)
        prefilter[self.hashes >> _PREFILTER_SHIFT] = True
        rows, hashes = _extract_features(texts)
        candidates = np.flatnonzero(
            prefilter[(hashes >> _PREFILTER_SHIFT).view(np.int64)]
        )
        columns = np.minimum(
            self.hashes.searchsorted(hashes[candidates]), len(self.hashes) - 1
        )
        pairs = np.unique(
            (rows[candidates] << 32 | columns)[
                self.hashes[columns] == hashes[candidates]
            ]
        )
        return pairs >> 32, pairs & 0xFFFFFFFF


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model with one weight per feature and ascending thresholds between grades."""

    vocabulary: Vocabulary
    weights: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade for each text."""
        rows, columns = self.vocabulary.find(texts)
        scores = np.bincount(rows, self.weights[columns], len(texts))
        return np.diff(sigmoid(self.thresholds - scores[:, None]), prepend=0, append=1)


def fit_severity(
    docs: DataFrame,
    grades: DataFrame,
    max_examples: int = 40_000,
    n_features: int = 2048,
    sparsity: float = 0.5,
) -> SeverityModel:
    """Fit the model to ``grades`` (``doc_id, label``), where labels start at 0 for non-toxic.

    Trains on at most ``max_examples`` documents, sampled by id and deduplicated by text, keeping
    the highest grade. Spark selects the ``n_features`` features most associated with toxic texts,
    and an L1 penalty of ``sparsity`` zeroes the redundant ones. Null grades are ignored. If no
    grade is above 0, the model predicts every text as non-toxic.
    """
    require_positive(n_features=n_features)
    with scratch_table(
        labelled_examples(docs, grades, max_examples), "examples"
    ) as examples:
        agg_exprs = "count(*)", "count_if(label > 0)", "min(label)", "max(label)"
        n_examples, n_toxic, min_grade, max_grade = examples.selectExpr(
            *agg_exprs
        ).first()
        if n_examples and not 0 <= min_grade <= max_grade < _MAX_GRADES:
            raise ValueError(f"grades must lie from 0 to {_MAX_GRADES - 1}")
        if not max_grade:
            return SeverityModel(
                Vocabulary(np.empty(0, np.uint64)), np.empty(0), np.empty(0)
            )
        vocabulary = _select_features(examples, n_examples, n_toxic, n_features)

        def featurize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                rows, columns = vocabulary.find(batch["text"])
                offsets = rows.searchsorted(np.arange(len(batch) + 1))
                features = list_array(offsets, columns.astype(np.int32))
                yield batch.drop_columns("text").append_column("features", features)

        encoded = examples.mapInArrow(
            featurize_batches, "key long, label long, features array<int>"
        )
        sample = encoded.toArrow().sort_by("key")

    features = sample["features"].combine_chunks()
    rows, _ = ragged_indices(features.value_lengths().to_numpy())
    columns = features.flatten().to_numpy().astype(np.int64)
    labels = sample["label"].to_numpy()
    return SeverityModel(
        vocabulary, *_fit(rows, columns, labels, len(vocabulary.hashes), sparsity)
    )


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return ``doc_id, probabilities, expected_severity`` and the most likely ``grade`` per row.

    A text without words scores the same as one with only out-of-vocabulary words. Identical texts
    get the same score. Rows with null or duplicate ids are also scored.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            probs = model.probabilities(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "probabilities": matrix_to_list_array(probs),
                    "expected_severity": (probs * np.arange(probs.shape[1])).sum(
                        axis=1
                    ),
                    "grade": probs.argmax(axis=1).astype(np.int32),
                }
            )

    return select_doc_texts(docs).mapInArrow(score_batches, _SCORED_SCHEMA)


def drop_toxic(docs: DataFrame, model: SeverityModel, max_severity: float) -> DataFrame:
    """Drop rows whose id has an expected severity above ``max_severity``, keeping all columns."""
    scores = score_severity(docs, model)
    return exclude_docs(docs, scores.where(col("expected_severity") > max_severity))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every occurrence of a lowercased word or stem."""
    words = Words.split(pc.utf8_lower(texts), ALPHANUMERIC)
    hashes = [words.hashes(), *map(words.hashes, _STEM_BYTES)]
    return np.tile(words.owners, len(hashes)), np.concatenate(hashes)


def _select_features(
    examples: DataFrame, n_examples: int, n_toxic: int, n: int
) -> Vocabulary:
    """Select the ``n`` features most overrepresented in texts above grade 0, by z-score."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, 2 << 20):
            rows, hashes = _extract_features(batch["text"])
            dict_encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
            pairs = np.sort(rows << 32 | dict_encoded.indices.to_numpy())
            pairs = pairs[np.diff(pairs, prepend=-1) > 0]
            codes = pairs & 0xFFFFFFFF
            is_toxic = batch["label"].to_numpy()[pairs >> 32] > 0
            doc_freq = np.bincount(codes)
            toxic_freq = np.bincount(codes[is_toxic], minlength=len(doc_freq))
            yield pa.record_batch(
                {"feature": dict_encoded.dictionary, "n": doc_freq, "toxic": toxic_freq}
            )

    n_texts = F.sum("n")
    excess_toxic = F.sum("toxic") - n_texts * (n_toxic / n_examples)
    z_score = excess_toxic / sqrt(n_texts * (1 - n_texts / (n_examples + 1)))
    top_features = (
        examples.mapInArrow(count_features, "feature long, n long, toxic long")
        .groupBy("feature")
        .agg(z_score.alias("z_score"), n_texts.alias("n"))
        .where((col("z_score") > 0) & (col("n") >= _MIN_EXAMPLES_PER_FEATURE))
        .orderBy(desc("z_score"), "feature")
        .limit(n)
    )
    return Vocabulary(
        np.sort(top_features.toArrow()["feature"].to_numpy().view(np.uint64))
    )


def _fit(
    rows: np.ndarray,
    columns: np.ndarray,
    grades: np.ndarray,
    n_features: int,
    sparsity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by projected gradient descent on the L1-penalised log loss."""
    n_grades = grades.max() + 1
    prior_cdf = (np.bincount(grades) + 0.5).cumsum()[:-1] / (
        len(grades) + 0.5 * n_grades
    )
    weights = np.zeros(n_features)
    thresholds = np.log(prior_cdf / (1 - prior_cdf))
    optimizer = Adam([weights, thresholds], rate=0.1, n_steps=_STEPS)
    for _ in range(_STEPS):
        scores = np.bincount(rows, weights[columns], len(grades))
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        p_below = sigmoid(bounds[grades] - scores)
        p_above = sigmoid(scores - bounds[grades + 1])
        # P(grade) = (1 - p_below) * (1 - p_above) * (1 - exp(-width)), where width is the gap
        # between the grade's two thresholds.
        grad_width = 1 / np.expm1(np.maximum(np.diff(bounds), 1e-3))[grades]
        grad_upper = np.bincount(grades, -p_above - grad_width, n_grades)[:-1]
        grad_lower = np.bincount(grades, p_below + grad_width, n_grades)[1:]
        grad_weights = (
            np.bincount(columns, (p_above - p_below)[rows], n_features) + sparsity
        )
        optimizer.descend([grad_weights, grad_upper + grad_lower])
        np.maximum(weights, 0, out=weights)
        thresholds.sort()
    return weights, thresholds
