"""Batch encoding of texts into token ids."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from termbook.llm.arrays import counts_to_offsets
from termbook.llm.memory import release_memory
from termbook.llm.words import get_utf8_buffers

# Split pattern used by the tokenizers library's byte-level pre-tokenizer.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_WORDS_PER_CALL = 256

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def load_encoder(tokenizer_file: str) -> Encoder:
    """Return a picklable function that maps texts to flattened token ids and per-text counts.

    The ids match ``Tokenizer.encode(text, add_special_tokens=False)``. Plain byte-level BPE is
    several times faster: it never merges across the space after a word, so each distinct word is
    encoded only once, with tiktoken applying the merges.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    definition = json.loads(tokenizer.to_str())
    fallback_encoder = partial(_encode_texts, tokenizer.to_str())
    if not _is_plain_byte_bpe(definition):
        return fallback_encoder
    # The vocabulary keeps visible bytes as they are and remaps the rest to code points from 256 up.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    vocabulary = definition["model"]["vocab"].items()
    special_tokens = {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary
        if token not in special_tokens
    }
    return partial(_encode_by_word, ranks, special_tokens, fallback_encoder)


def _is_plain_byte_bpe(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_features = [
        definition["normalizer"],
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel"),
        pre_tokenizer.get("add_prefix_space") or not pre_tokenizer.get("use_regex"),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            " " in t["content"] or t["lstrip"] or t["rstrip"]
            for t in definition["added_tokens"]
        ),
    ]
    if any(unsupported_features):
        return False
    merged_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    return merged_ids == sorted(set(merged_ids))


def _encode_texts(definition: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokenizer = Tokenizer.from_str(definition)
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
        map(len, ids), np.int64
    )


def _encode_by_word(
    ranks: dict[bytes, int], special: dict[str, int], plainly: Encoder, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    encoding = tiktoken.Encoding(
        "", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens=special
    )
    token_lengths = np.zeros(encoding.n_vocab, np.int64)
    token_lengths[[*ranks.values(), *special.values()]] = [
        *map(len, [*ranks, *map(str.encode, special)])
    ]

    def encode_chunk(chunk: str) -> np.ndarray:
        # tiktoken's regex engine can overflow its stack on a very long word.
        if len(chunk) > 100_000:
            return plainly(pa.array([chunk]))[0]
        return encoding.encode_to_numpy(chunk, allowed_special="all")

    words, text_offsets = _dictionary_encode_words(texts)
    release_memory()
    encoded = _tokenize_words(words.dictionary, encode_chunk, token_lengths).take(
        words.indices
    )
    return encoded.values.to_numpy(), np.diff(encoded.offsets.to_numpy()[text_offsets])


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words, with leading spaces, and each text's word offset."""
    data, offsets = get_utf8_buffers(texts)
    is_boundary = _find_word_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _split_at_offsets(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a space follows a known non-whitespace character."""
    is_visible = (data > 0x20) & (data < 0x7F)
    # Two-byte characters from U+00C0 upward are never whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (data[1:] == 0x20)
    return is_boundary


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def _tokenize_words(
    words: pa.Array, encode: Callable[[str], np.ndarray], token_lengths: np.ndarray
) -> pa.LargeListArray:
    """Encode ``words`` in chunks, then split the ids by word using each token's byte length."""
    data, offsets = get_utf8_buffers(words)
    is_chunk_boundary = ~_find_word_boundaries(data)[offsets]
    is_chunk_boundary[::_WORDS_PER_CALL] = True
    chunks = filter(
        None, _split_at_offsets(data, offsets[is_chunk_boundary]).to_pylist()
    )
    ids = np.concatenate([np.zeros(0, np.uint32), *map(encode, chunks)])
    return pa.LargeListArray.from_arrays(
        np.searchsorted(counts_to_offsets(token_lengths[ids]), offsets), ids
    )
