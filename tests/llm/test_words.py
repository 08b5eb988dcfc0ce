"""Tests comparing the batch word, shingle and token helpers with reference implementations."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termbook.llm.tokens import load_encoder
from termbook.llm.words import hash_words, hash_shingles, in_slices, encode_shingles
from tests.llm.support import generate_text, tokenizer_file

ALPHABET = [*"aAbÉé \t\n\x0b\x00\xa0\u2003\x1c\x85😀'1."]
ALPHABET += ["  ", "'s", "longerthaneight", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(ALPHABET), max_size=40).map("".join), min_size=1
)


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


@settings(max_examples=200)
@given(TEXTS, st.integers(1, 5))
def test_shingle_intersection_sizes_match_reference(texts, width):
    sliced = pa.array(["left out", *texts])[1:]
    expected = [shingle_set(text, width) for text in texts]
    hashed = hash_shingles(hash_words(sliced), width)
    for values, sizes in (hashed, encode_shingles(sliced, width)):
        sets = [set(part) for part in np.split(values, np.cumsum(sizes)[:-1])]
        assert [len(a & b) for a in sets for b in sets] == [
            len(a & b) for a in expected for b in expected
        ]


def test_slices_cover_every_row_once():
    texts = ["", "x" * 50, "", "ab", "cd", "y" * 9, ""]
    batches = [pa.record_batch({"text": texts}), pa.record_batch({"text": texts})[:0]]
    slices = [part["text"].to_pylist() for part in in_slices(batches, 10)]
    assert sum(slices, []) == texts and len(slices) > 2


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    file = Path(tokenizer_file()).with_name(name)
    rng = np.random.default_rng(0)
    texts = [
        "".join(ALPHABET[n] for n in rng.integers(len(ALPHABET), size=30))
        for _ in range(500)
    ]
    texts += [
        "",
        " ",
        generate_text(1, 500, "bb"),
        "",
        generate_text(2, 500, "cc"),
        "z" * 5000,
        " " * 150_000,
    ]
    texts += [" ".join(map(chr, range(start, 0x3400, 50))) for start in range(50)]
    tokenizer = Tokenizer.from_file(str(file))
    for batch in (texts, [""]):
        ids, counts = load_encoder(str(file))(pa.array(batch))
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
