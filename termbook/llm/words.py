"""Words and shingles of a whole Arrow batch of texts at once, for use inside tasks.

A word is a run of characters other than space, tab and the line breaks ``\\x0A`` to ``\\x0D``, with
A-Z lower-cased. A shingle is a run of consecutive words; a text with fewer words has them all as
its only shingle, and a text without words has none. Texts must not be null.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termbook.llm.arrays import (
    splitmix64,
    counts_to_offsets,
    concat_ranges,
    count_values_per_list,
)
from termbook.llm.memory import release_memory

_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The 64-bit hash and byte length of every word, and the number of words in every text."""

    hashes: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def in_slices(
    batches: Iterable[pa.RecordBatch], size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``size`` bytes of ``text``, which bounds working memory."""
    for batch in batches:
        ends = counts_to_offsets(pc.binary_length(batch["text"]).to_numpy())[1:]
        cuts = np.flatnonzero(np.diff(ends // size, prepend=-1))
        for start, end in pairwise([*cuts, len(batch)]):
            yield batch.slice(start, end - start)
    # Python workers are reused, and would keep what this task has freed.
    release_memory()


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts``, without copying them, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def read_uint64(data: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ``counts`` bytes from each start, at most eight, as one integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return eights[starts] & _BYTE_MASKS[np.minimum(counts, 8)]


def hash_words(texts: pa.Array) -> Words:
    """Find and hash all words, eight bytes at a time."""
    data, offsets = get_utf8_buffers(pc.ascii_lower(wrap_texts(texts, "", " ")))
    blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    hashes = splitmix64(read_uint64(data, starts, lengths)) + lengths.view(np.uint64)

    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    word = np.repeat(long, further)
    skipped = 8 * concat_ranges(1, further)
    rest = read_uint64(data, starts[word] + skipped, lengths[word] - skipped)
    np.add.at(hashes, word, splitmix64(rest + splitmix64(skipped)))
    return Words(splitmix64(hashes), lengths, np.diff(np.searchsorted(starts, offsets)))


def wrap_texts(texts: pa.Array, before: str, after: str) -> pa.Array:
    """Each text between ``before`` and ``after``."""
    before, after, nothing = (
        pa.scalar(mark, texts.type) for mark in (before, after, "")
    )
    return pc.binary_join_element_wise(before, texts, after, nothing)


def hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 64-bit shingle hashes of each text in rising order, and their numbers."""
    columns, counts = _shingle_columns(words.hashes, words.counts, width)
    hashes = next(columns)
    for column in columns:
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += column
    return _deduplicate_lists(splitmix64(hashes), counts)


def encode_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`hashed_shingles`, but with small numbers that only equal shingles share."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(split.flatten(), "")
    owners = pc.list_parent_indices(split).filter(is_word).to_numpy()
    words = 1 + _dictionary_encode(split.flatten().filter(is_word))
    columns, counts = _shingle_columns(
        words, np.bincount(owners, minlength=len(texts)), width
    )
    numbers = next(columns)
    for column in columns:
        numbers = _dictionary_encode(pa.array(numbers << 32 | column))
    return _deduplicate_lists(numbers, counts)


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _shingle_columns(
    words: np.ndarray, counts: np.ndarray, width: int
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """The first, second, ... words of all shingles, with 0 for a missing word."""
    offsets = counts_to_offsets(counts + width)
    spaced = np.zeros(offsets[-1], words.dtype)
    spaced[concat_ranges(offsets[:-1], counts)] = words
    shingles = np.maximum(counts - width + 1, counts > 0)
    starts = concat_ranges(offsets[:-1], shingles)
    return (spaced[shift:][starts] for shift in range(width)), shingles


def _deduplicate_lists(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    owners, distinct, _ = count_values_per_list(values, counts)
    return distinct, np.bincount(owners, minlength=len(counts))
