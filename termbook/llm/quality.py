"""Interpretable text quality classifier based on an additive model with pairwise interactions.

The log-odds of a text are a sum of table lookups, one per feature and one per selected feature pair
(Lou, Caruana, Gehrke and Hooker, 2013). The tables are learned by cyclic boosting of shallow trees,
one term at a time, with a low learning rate so that effects are spread across correlated features.

Features are extracted from full texts on the executors. Training uses a bounded sample of feature
rows; scoring is a single pass with no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from termbook.llm.arrays import parent_indices, find_runs, count_values_per_list
from termbook.llm.corpus import bounded_sample, select_texts
from termbook.llm.words import hash_words, hash_shingles, in_slices, get_utf8_buffers

# Each byte class defines a feature: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
_WORD_FEATURES = (
    "words",
    "word_length",
    "short_words",
    "long_words",
    "distinct_words",
    "word_concentration",
    "stutter",
    "distinct_trigrams",
)
FEATURES = (*_BYTE_CLASSES, *_WORD_FEATURES)

_BINS = 32
_LEARNING_RATE = 0.1
_L2_PENALTY = 1.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """Bin ``edges`` for each of :data:`FEATURES`, and log-odds ``tables`` keyed by feature indices."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each feature row."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.ravel()[_cell_indices(bins, term)]
        return _sigmoid(log_odds)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    n_rounds: int = 40,
    n_pairs: int = 6,
) -> AdditiveModel:
    """Train a model on the ``docs`` that have a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_rows`` labelled documents are used, sampled by id hash. Other label values and
    null ids are ignored, rows are deduplicated, and conflicting labels resolve to the minimum.
    With no labels, the model scores every text 0.5.
    """
    labelled = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(
        "doc_id"
    )
    labelled = labelled.agg(expr("int(min(quality)) AS quality"))
    sample_df = bounded_sample(labelled, max_rows, population=lit(labelled.count()))

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            features = pa.array(list(extract_text_features(batch["text"])))
            yield batch.select(["doc_id", "quality"]).append_column(
                "features", features
            )

    training_data = (
        select_texts(docs)
        .join(broadcast(sample_df), "doc_id")
        .mapInArrow(
            featurize_batches, "doc_id long, quality int, features array<double>"
        )
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = training_data["features"].combine_chunks().flatten().to_numpy()
    return fit_boosted_model(
        features.reshape(-1, len(FEATURES)),
        training_data["quality"].to_numpy(),
        n_rounds,
        n_pairs,
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of good quality, for every row of ``docs``.

    Null text is scored as empty text, whose features are all zero. Rows with null or duplicate ids
    are scored normally, and extra columns are ignored.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            scores = model.probabilities(extract_text_features(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return select_texts(docs).mapInArrow(score_batches, "doc_id long, score double")


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in :data:`FEATURES` order."""
    data, offsets = get_utf8_buffers(texts)
    text_buffers = np.split(data, offsets[1:-1])
    histograms = np.array([np.bincount(text, minlength=256) for text in text_buffers])
    n_bytes = np.maximum(np.diff(offsets), 1)
    features = {
        name: histograms[:, list(byte_class)].sum(1) / n_bytes
        for name, byte_class in _BYTE_CLASSES.items()
    }

    words = hash_words(texts)
    text_indices = parent_indices(words.counts)
    n_words = np.maximum(words.counts, 1)

    def mean_per_word(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)) / n_words

    vocab_text_indices, _, occurrences = count_values_per_list(
        words.hashes, words.counts
    )
    run_starts, run_lengths = find_runs(words.hashes, text_indices)
    features |= {
        "words": words.counts,
        "word_length": mean_per_word(text_indices, words.lengths),
        "short_words": mean_per_word(text_indices[words.lengths <= 3]),
        "long_words": mean_per_word(text_indices[words.lengths > 20]),
        "distinct_words": mean_per_word(vocab_text_indices),
        "word_concentration": mean_per_word(
            vocab_text_indices, occurrences * (occurrences - 1)
        )
        / n_words,
        "stutter": mean_per_word(text_indices[run_starts], run_lengths - 1),
        "distinct_trigrams": hash_shingles(words, 3)[1]
        / np.maximum(words.counts - 2, 1),
    }
    return np.column_stack([features[name] for name in FEATURES])


def fit_boosted_model(
    features: np.ndarray, labels: np.ndarray, n_rounds: int, n_pairs: int
) -> AdditiveModel:
    """Fit the main effects, then the ``n_pairs`` interactions that best explain the residuals."""
    edges = [_bin_edges(column) for column in features.T]
    bins = _bin_features(features, edges)
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)
    tables: dict[Term, np.ndarray] = {}

    def fit_tree(term: Term) -> tuple[np.ndarray, float]:
        probs = _sigmoid(log_odds)
        shape = (_BINS,) * len(term)
        cells = _cell_indices(bins, term)
        gradient, hessian = (
            np.bincount(cells, weights, _BINS ** len(term)).reshape(shape)
            for weights in (labels - probs, probs * (1 - probs))
        )
        leaf_values = _fit_best_split(gradient, hessian)
        return leaf_values, (leaf_values * gradient).sum()

    def boost_terms(terms: list[Term]) -> None:
        for term in terms * n_rounds:
            step = _LEARNING_RATE * fit_tree(term)[0]
            tables[term] = tables.get(term, 0) + step
            log_odds[:] += step.ravel()[_cell_indices(bins, term)]

    boost_terms(list(combinations(range(len(edges)), 1)))
    boost_terms(
        sorted(combinations(range(len(edges)), 2), key=lambda pair: -fit_tree(pair)[1])[
            :n_pairs
        ]
    )
    return AdditiveModel(edges, intercept, tables)


def _fit_best_split(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Return the per-bin Newton steps of the best tree with one split per histogram axis."""

    def sum_by_leaf(histogram: np.ndarray) -> np.ndarray:
        sums = [histogram]
        for axis in range(histogram.ndim):
            left_sums = [part.cumsum(axis) for part in sums]
            sums = left_sums + [part.take([-1], axis) - part for part in left_sums]
        return np.reshape(sums, (len(sums), -1))

    leaf_gradients = sum_by_leaf(gradient)
    steps = leaf_gradients / (sum_by_leaf(hessian) + _L2_PENALTY)
    best_split = (steps * leaf_gradients).sum(0).argmax()
    thresholds = np.unravel_index(best_split, gradient.shape)
    bins = np.indices(gradient.shape)
    leaf_indices = sum(
        (bins[axis] > threshold) * 2**axis for axis, threshold in enumerate(thresholds)
    )
    return steps[leaf_indices, best_split]


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return approximate quantile bin edges, at midpoints between adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    bin_ends = np.flatnonzero(
        np.diff((np.cumsum(counts) - counts / 2) * _BINS // max(len(values), 1))
    )
    return (distinct[bin_ends] + distinct[bin_ends + 1]) / 2


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.searchsorted(column_edges, column)
        for column_edges, column in zip(edges, features.T)
    ]


def _cell_indices(bins: list[np.ndarray], term: Term) -> np.ndarray:
    return bins[term[0]] if len(term) == 1 else bins[term[0]] * _BINS + bins[term[1]]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
