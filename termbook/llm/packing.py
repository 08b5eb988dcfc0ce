"""Pack documents into training sequences so that related documents share a context window.

A seed document is used to query a BM25 index of the whole corpus, and its unused neighbours fill
the window in rank order. The neighbour that overflows is split, and its remainder seeds the next
window, so no space is wasted.

Many chains of windows are built together so that their seed queries can be batched. The driver,
which stores only a few numbers per document, assigns documents to the chains round-robin. A seed
is queried again once its results are exhausted, so it always gets the best unused document in the
corpus.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termbook.llm.arrays import counts_to_offsets, parent_indices, concat_ranges
from termbook.llm.corpus import select_texts
from termbook.llm.memory import with_memory_release
from termbook.llm.retrieval import CorpusIndex, stored_rows
from termbook.llm.tokens import load_encoder

# Use one chain per _CHAIN_LENGTH windows or documents, whichever are fewer, up to _BLOCK chains.
_CHAIN_LENGTH, _BLOCK = 32, 2048

# Number of neighbours fetched per seed query.
_PAGE = 256

_PIECE_SCHEMA = """doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    token_ids binary"""


class Layout(NamedTuple):
    """Each document's ``chain`` and ``start`` token offset in it, plus total ``tokens`` per chain."""

    chain: np.ndarray
    start: np.ndarray
    tokens: np.ndarray


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize ``docs``, append ``end_id`` to each, and split them into chunks that fill sequences.

    Each output row is a chunk with its ``doc_id``, its ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, and its
    ``token_ids`` as little-endian unsigned 32-bit integers. The upper 32 bits of ``sequence_id``
    hold the chain index. Trailing partial windows are concatenated into one extra chain, so every
    sequence except the last has ``window`` tokens. A seed's query consists of all its words; if it
    matches no unused document in the corpus, packing falls back to the lowest unused id.

    Null text is treated as empty and yields only ``end_id``. Long texts span multiple sequences.
    Ties are broken by lowest id, and rows with null or duplicate ids are packed as separate
    documents. Extra columns are ignored, and empty input returns an empty DataFrame. The result is
    independent of input partitioning and of ``shard_bytes``, the amount of text that a task
    processes at a time.
    """
    encode = load_encoder(tokenizer_file)

    def encode_with_eos(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_ids, counts = encode(texts)
        return np.insert(token_ids, counts_to_offsets(counts)[1:], end_id), counts + 1

    index = CorpusIndex(select_texts(docs), encode_with_eos, shard_bytes)
    layout_bc = docs.sparkSession.sparkContext.broadcast(_build_layout(index, window))
    doc_indices_bc = index.numbers

    def split_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in stored_rows(batches):
            yield _split_documents(
                shard,
                doc_indices_bc.value[shard["shard"].as_py()],
                layout_bc.value,
                window,
            )

    tokens_df = index.shards.select("shard", "doc_ids", "doc_tokens", "token_ids")
    return tokens_df.mapInArrow(with_memory_release(split_shards), _PIECE_SCHEMA)


def iter_packing_order(
    index: CorpusIndex, n_chains: int, window: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(chain index, document index)`` for every document, in assignment order."""
    lengths = index.doc_tokens
    is_unused = np.ones(len(lengths), bool)
    fallback_docs = (doc_idx for doc_idx in range(len(lengths)) if is_unused[doc_idx])
    seeds = [None] * n_chains
    window_offsets = [0] * n_chains
    pages = {None: np.zeros(0, np.int64)}
    ready_chains = deque(range(n_chains))
    n_restarts = 0
    n_remaining = len(lengths)
    while n_remaining:
        if not ready_chains:
            # Prefetch for upcoming fallback ids to avoid one pass per document without neighbours.
            prefetch_docs = np.flatnonzero(is_unused)[
                : min(2 * n_restarts, _BLOCK) if n_remaining > _PAGE else n_remaining
            ]
            query_docs = np.union1d(seeds, prefetch_docs)
            pages = dict(
                zip(query_docs.tolist(), index.neighbours(query_docs, is_unused, _PAGE))
            )
            ready_chains = deque(range(n_chains))
            n_restarts = 0
        chain = ready_chains.popleft()
        if (page := pages.get(seeds[chain])) is None:
            continue
        candidates = page[is_unused[page]]
        if not len(candidates) and len(page) == _PAGE:
            continue
        doc_idx = int(candidates[0]) if len(candidates) else next(fallback_docs)
        yield chain, doc_idx
        n_restarts += not len(candidates) and seeds[chain] is not None
        if (
            not len(candidates)
            or window_offsets[chain] == 0
            or window_offsets[chain] + lengths[doc_idx] > window
        ):
            seeds[chain] = doc_idx
            ready_chains.append(chain)
        else:
            ready_chains.appendleft(chain)
        is_unused[doc_idx], window_offsets[chain] = (
            False,
            (window_offsets[chain] + lengths[doc_idx]) % window,
        )
        n_remaining -= 1


def _build_layout(index: CorpusIndex, window: int) -> Layout:
    lengths = index.doc_tokens
    n_chains = int(
        np.clip(min(lengths.sum() // window, len(lengths)) // _CHAIN_LENGTH, 1, _BLOCK)
    )
    layout = Layout(
        np.zeros(len(lengths), np.int32),
        np.zeros_like(lengths),
        np.zeros(n_chains, int),
    )
    for chain, doc_idx in iter_packing_order(index, n_chains, window):
        layout.chain[doc_idx], layout.start[doc_idx] = chain, layout.tokens[chain]
        layout.tokens[chain] += lengths[doc_idx]
    return layout


def _split_documents(
    shard: dict, doc_indices: np.ndarray, layout: Layout, window: int
) -> pa.RecordBatch:
    """Split a shard's documents into chunks at window boundaries."""
    doc_tokens = shard["doc_tokens"].values.to_numpy()
    local_indices, positions, lengths = _split_spans(
        layout.start[doc_indices], doc_tokens, window
    )
    chains = layout.chain[doc_indices][local_indices].astype(np.int64)

    # Concatenate the trailing partial windows and split their chunks at the new boundaries.
    n_full_windows, remainders = np.divmod(layout.tokens, window)
    in_partial_window = positions // window == n_full_windows[chains]
    positions = np.where(
        in_partial_window,
        counts_to_offsets(remainders)[chains] + positions % window,
        positions,
    )
    chains[in_partial_window] = len(layout.tokens)
    span_indices, positions, lengths = _split_spans(positions, lengths, window)
    local_indices = local_indices[span_indices]
    chunk_offsets = counts_to_offsets(lengths)

    buffers = [
        None,
        pa.py_buffer(4 * chunk_offsets),
        pa.py_buffer(shard["token_ids"].astype("<u4")),
    ]
    token_ids = pa.Array.from_buffers(pa.large_binary(), len(local_indices), buffers)
    return pa.record_batch(
        {
            "doc_id": shard["doc_ids"].values.take(local_indices),
            "start": chunk_offsets[:-1] - counts_to_offsets(doc_tokens)[local_indices],
            "length": lengths,
            "doc_tokens": doc_tokens[local_indices],
            "sequence_id": (chains[span_indices] << 32) + positions // window,
            "offset": positions % window,
            "token_ids": token_ids.cast(pa.binary()),
        }
    )


def _split_spans(
    starts: np.ndarray, lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split spans at multiples of ``window`` and return ``(span index, start, length)`` arrays."""
    ends = starts + lengths
    chunk_counts = (ends - 1) // window - starts // window + 1
    span_indices = parent_indices(chunk_counts)
    window_starts = window * concat_ranges(starts // window, chunk_counts)
    chunk_starts = np.maximum(starts[span_indices], window_starts)
    return (
        span_indices,
        chunk_starts,
        np.minimum(ends[span_indices], window_starts + window) - chunk_starts,
    )
