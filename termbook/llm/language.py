"""Word-level language identification with a linear-chain conditional random field.

Each word is scored per language from its affixes, byte n-grams and lexicon entry, and learned
transition weights model dependencies between adjacent words (Lafferty, McCallum and Pereira, 2001).
The forward-backward algorithm computes each word's marginal probabilities given the whole text, so
code-switched text is labelled span by span.

Labels are only available per document, so training builds synthetic code-switched sequences from
spans of a bounded sample of labelled documents. Inference is a single pass without a shuffle.

A word is a whitespace-delimited token, lowercased and reduced to its letters and combining marks.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    struct,
)

from termbook.llm.arrays import (
    splitmix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from termbook.llm.corpus import bounded_sample, select_texts
from termbook.llm.words import read_uint64, in_slices, get_utf8_buffers, wrap_texts
from termbook.operators.joins import join_group_summary

UNDETERMINED = "und"

_SLOT_BITS = 18
_AFFIX_BYTES = (2, 3, 5)
_GRAM_BYTES = (1, 2, 3)

# Minimum count and share of a word's occurrences in a language to add it to that lexicon.
_LEXICON_MIN_COUNT = 3
_LEXICON_MIN_SHARE = 0.8

_SPAN_WORDS = 40
_SPANS_PER_DOCUMENT = 3
_SPANS_PER_SEQUENCE = 3
_SPANS_PER_STEP = 192
_LEARNING_RATE = 0.15

# Features are extracted for this many words at a time to bound memory usage.
_WORDS_PER_PASS = 8192

_PREDICTION_SCHEMA = """struct<lang_pred: string, score: double,
    stretches: array<struct<lang: string, first_word: long, words: long>>>"""


@dataclass(frozen=True)
class LanguageModel:
    """Hashed feature weights and transition weights, with one column per language."""

    languages: list[str]
    lexicon: pa.Array
    lexicon_languages: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_model(
    docs: DataFrame, max_documents: int = 4_000, steps: int = 80, seed: int = 0
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``max_documents`` documents.

    The sample is balanced across languages, and each sampled document contributes three random
    spans of up to 40 words. Rows with a null id, a null ``lang`` or no letters are ignored, and
    duplicate rows count once. A model with no training data labels every text as undetermined.
    """
    spans = _sample_spans(docs, max_documents, seed).toArrow().sort_by("draw")
    vocabulary, word_ids, counts = _split(spans["text"].combine_chunks())
    span_languages = spans["lang"].to_numpy()[counts > 0]
    languages, labels = np.unique(span_languages, return_inverse=True)
    counts = counts[counts > 0]
    labels = np.repeat(labels, counts)

    frequencies = np.zeros((len(vocabulary), len(languages)))
    np.add.at(frequencies, (word_ids, labels), 1)
    thresholds = np.maximum(
        _LEXICON_MIN_COUNT, _LEXICON_MIN_SHARE * frequencies.sum(1, keepdims=True)
    )
    lexicon_word_ids, lexicon_languages = np.nonzero(frequencies >= thresholds)
    model = LanguageModel(
        languages.tolist(),
        vocabulary.take(lexicon_word_ids),
        lexicon_languages,
        weights=np.zeros((2**_SLOT_BITS, len(languages)), np.float32),
        transitions=np.zeros((len(languages),) * 2, np.float32),
    )
    if len(languages) > 1:
        _train(model, vocabulary, word_ids, labels, counts, steps, seed)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``stretches`` for every row of ``docs``.

    ``lang_pred`` is the language with the largest expected share of the words, with ties broken
    alphabetically, and ``score`` is that share. ``stretches`` lists the contiguous single-language
    spans. A text that is null or has no letters is labelled ``und`` with score 0. Rows with null or
    duplicate ids are labelled like any other, and extra columns are ignored.
    """
    sorted_docs = _sort_by_length(select_texts(docs))
    return sorted_docs.select(
        "doc_id", _prediction_column(model).alias("label")
    ).select("doc_id", "label.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` predicted as one of ``languages`` with at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all of the model's languages.
    Undetermined texts are always dropped.
    """
    allowed_languages = list(model.languages if languages is None else languages)
    sorted_docs = _sort_by_length(docs.select(struct("*").alias("row")), "row.text")
    labelled = sorted_docs.select(
        "row", _prediction_column(model, "row.text").alias("label")
    )
    score = col("label.score")
    is_accepted = (
        col("label.lang_pred").isin(allowed_languages)
        & (score >= min_score)
        & (score > 0)
    )
    return labelled.where(is_accepted).select("row.*")


def _sort_by_length(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Sort each partition by text length, since batched inference is fastest on similar lengths."""
    return docs.sortWithinPartitions(octet_length(text_col))


def _sample_spans(docs: DataFrame, max_documents: int, seed: int) -> DataFrame:
    labelled = docs.selectExpr("doc_id", "string(lang) AS lang", "text").dropna(
        subset=["doc_id", "lang"]
    )
    with_counts = join_group_summary(
        labelled.drop("text"), labelled.groupBy("lang").count(), "lang"
    )
    sampled_ids = bounded_sample(with_counts, max_documents, col("count"), seed).select(
        "doc_id"
    )
    draws = f"transform(sequence(1, {_SPANS_PER_DOCUMENT}), n -> xxhash64({seed}, doc_id, n))"
    first_word = f"1 + int(pmod(draw, greatest(size(words) - {_SPAN_WORDS - 1}, 1)))"
    return (
        labelled.join(broadcast(sampled_ids), "doc_id", "semi")
        .selectExpr("doc_id", "lang", r"split(coalesce(text, ''), r'\s+') AS words")
        .selectExpr("lang", "words", f"explode({draws}) AS draw")
        .groupBy("draw", "lang")
        .agg(
            expr(
                f"min(array_join(slice(words, {first_word}, {_SPAN_WORDS}), ' ')) AS text"
            )
        )
    )


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize ``texts`` into a vocabulary, each word's vocabulary index and per-text word counts."""
    tokens = pc.utf8_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    lowercased = pc.utf8_lower(encoded.dictionary)
    token_ids = encoded.indices.to_numpy()
    is_word = pc.match_substring_regex(lowercased, r"\pL").to_numpy(
        zero_copy_only=False
    )[token_ids]
    counts = np.bincount(
        pc.list_parent_indices(tokens).to_numpy()[is_word], minlength=len(texts)
    )
    return (
        pc.replace_substring_regex(lowercased, r"[^\pL\pM]+", ""),
        token_ids[is_word],
        counts,
    )


class _Features:
    """Hashed feature indices into the weight matrix for each word in a vocabulary."""

    def __init__(self, vocabulary: pa.Array, model: LanguageModel) -> None:
        data, offsets = get_utf8_buffers(wrap_texts(vocabulary, "<", ">"))
        self.starts = offsets[:-1]
        self.sizes = np.diff(offsets)
        lexicon_indices = (
            pc.index_in(vocabulary, model.lexicon).fill_null(-1).to_numpy()
        )
        word_features = [np.append(model.lexicon_languages, -1)[lexicon_indices]]
        for size in (np.minimum(1 + affix, self.sizes) for affix in _AFFIX_BYTES):
            word_features += [
                read_uint64(data, self.starts, size),
                read_uint64(data, offsets[1:] - size, size),
            ]
        positions = np.arange(len(data))
        remaining_bytes = np.repeat(offsets[1:], self.sizes) - positions
        ngrams = [
            read_uint64(data, positions, np.minimum(size, remaining_bytes))
            for size in _GRAM_BYTES
        ]
        slots = [
            (splitmix64(values + (template << 56)) >> np.uint64(64 - _SLOT_BITS)).view(
                np.int64
            )
            for template, values in enumerate(word_features + ngrams)
        ]
        self.word_slots = slots[: len(word_features)]
        self.gram_slots = slots[len(word_features) :]
        # Overlapping n-grams are highly correlated, so scale down their weight in long words.
        self.gram_scale = (self.sizes[:, None] ** -0.5).astype(np.float32)

    def potentials(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's exponentiated score per language, relative to its maximum score."""
        ngram_scores = sum(weights.take(slots, axis=0) for slots in self.gram_slots)
        scores = self.gram_scale * np.add.reduceat(ngram_scores, self.starts)
        scores += sum(weights.take(slots, axis=0) for slots in self.word_slots)
        return np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30))

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """Compute the feature weight gradient from each word's observed minus expected counts."""
        slots = np.concatenate(self.word_slots + self.gram_slots)
        ngram_errors = np.repeat(errors * self.gram_scale, self.sizes, axis=0)
        slot_errors = np.concatenate(
            [errors] * len(self.word_slots) + [ngram_errors] * len(self.gram_slots)
        )
        return np.column_stack(
            [np.bincount(slots, column, 2**_SLOT_BITS) for column in slot_errors.T]
        )


def _compute_potentials(vocabulary: pa.Array, model: LanguageModel) -> np.ndarray:
    starts = range(0, len(vocabulary), _WORDS_PER_PASS)
    chunks = (vocabulary.slice(start, _WORDS_PER_PASS) for start in starts)
    return np.concatenate(
        [_Features(chunk, model).potentials(model.weights) for chunk in chunks]
    )


def forward_backward(
    potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute forward and backward messages for a batch of sequences, each normalized to sum to 1.

    ``potentials`` has one row per word, with the sequences concatenated, and ``lengths`` holds the
    sequence lengths. Words are packed by position, longest sequence first, so that each time step
    is vectorized across all sequences.
    """
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    positions = concat_ranges(0, lengths)
    step_offsets = counts_to_offsets(np.bincount(positions))
    packed_indices = step_offsets[positions] + np.repeat(rank, lengths)
    emissions = np.empty_like(potentials)
    emissions[packed_indices] = potentials
    ones = np.ones_like(transitions)
    forward = emissions / (emissions @ ones)
    backward = np.full_like(emissions, 1 / len(ones))
    step_slices = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, (start, end) in zip(
            step_offsets.tolist(), pairwise(step_offsets[1:].tolist())
        )
    ]
    for prev_step, next_step in step_slices:
        message = forward[prev_step] @ transitions * emissions[next_step]
        forward[next_step] = message / (message @ ones)
    for prev_step, next_step in reversed(step_slices):
        message = backward[next_step] * emissions[next_step] @ transitions.T
        backward[prev_step] = message / (message @ ones)
    del emissions, positions
    forward = forward.take(packed_indices, axis=0)
    return forward, backward.take(packed_indices, axis=0)


def _compute_marginals(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    joint = forward * backward
    return joint / np.einsum("ij->i", joint)[:, None]


def _train(
    model: LanguageModel,
    vocabulary: pa.Array,
    word_ids: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    steps: int,
    seed: int,
) -> None:
    """Train ``model`` in place with Adagrad, maximizing the likelihood of synthetic sequences.

    Each step samples a new batch of sequences by concatenating randomly cropped spans.
    """
    rng = np.random.default_rng(seed)
    starts = counts_to_offsets(counts)
    parameters = (model.weights, model.transitions)
    squared_grad_sums = [np.ones_like(param) for param in parameters]
    for _ in range(steps):
        span_ids = rng.integers(len(counts), size=_SPANS_PER_STEP)
        crop_lengths = rng.integers(counts[span_ids]) + 1
        batch_indices = concat_ranges(
            starts[span_ids] + rng.integers(counts[span_ids] - crop_lengths + 1),
            crop_lengths,
        )
        lengths = crop_lengths.reshape(-1, _SPANS_PER_SEQUENCE).sum(1)
        features = _Features(vocabulary.take(word_ids[batch_indices]), model)
        potentials = features.potentials(model.weights)
        transitions = np.exp(model.transitions)
        forward, backward = forward_backward(potentials, lengths, transitions)

        targets = np.eye(len(transitions))[labels[batch_indices]]
        next_indices = np.flatnonzero(concat_ranges(0, lengths))
        prev_messages = forward[next_indices - 1]
        next_messages = (potentials * backward)[next_indices]
        prev_messages /= (prev_messages @ transitions * next_messages).sum(
            1, keepdims=True
        )
        gradients = (
            features.gradient(targets - _compute_marginals(forward, backward)),
            targets[next_indices - 1].T @ targets[next_indices]
            - transitions * (prev_messages.T @ next_messages),
        )
        for param, gradient, squared_grad_sum in zip(
            parameters, gradients, squared_grad_sums
        ):
            squared_grad_sum += gradient**2
            param += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)


def _prediction_column(model: LanguageModel, text_col: str = "text") -> Column:
    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_label(texts: pa.Array) -> pa.Array:
        chunk_bytes = (16 << 20) // max(len(model.languages), 4)
        chunks = in_slices([pa.record_batch({"text": texts})], chunk_bytes)
        return pa.concat_arrays(
            [_predict_batch(chunk["text"], model) for chunk in chunks]
        )

    # Mark the UDF as nondeterministic so that filtering on its output does not evaluate it twice.
    return predict_label.asNondeterministic()(coalesce(text_col, lit("")))


def _predict_batch(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    vocabulary, word_ids, counts = _split(texts)
    label_names = pa.array([UNDETERMINED, *model.languages])
    shares = np.zeros((len(texts), len(label_names)))
    text_indices, word_labels = np.zeros((2, 0), np.int64)
    if len(word_ids) and model.languages:
        potentials = _compute_potentials(vocabulary, model).take(word_ids, axis=0)
        marginals = _compute_marginals(
            *forward_backward(potentials, counts, np.exp(model.transitions))
        )
        text_indices = parent_indices(counts)
        word_labels = 1 + marginals.argmax(1)
        for language, probs in enumerate(marginals.T, 1):
            shares[:, language] = np.bincount(
                text_indices, probs, len(texts)
            ) / np.maximum(counts, 1)

    starts, lengths = find_runs(word_labels, text_indices)
    spans = pa.StructArray.from_arrays(
        [
            label_names.take(word_labels[starts]),
            starts - counts_to_offsets(counts)[text_indices[starts]],
            lengths,
        ],
        ["lang", "first_word", "words"],
    )
    span_offsets = counts_to_offsets(
        np.bincount(text_indices[starts], minlength=len(texts))
    )
    return pa.StructArray.from_arrays(
        [
            label_names.take(shares.argmax(1)),
            np.minimum(shares.max(1), 1),
            pa.ListArray.from_arrays(span_offsets, spans),
        ],
        ["lang_pred", "score", "stretches"],
    )
