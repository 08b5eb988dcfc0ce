"""Exact BM25 search over a full corpus, using its own documents as queries (seeds).

The inverted index is stored in size-bounded shards. Each batch of seeds is scored against every
shard and the top-k matches are merged, so the cost is O(seeds * documents). Weights are quantized
to integers, which makes their sums order-independent and the rankings independent of sharding.
Document frequencies are counted in a fixed number of hash buckets.

As documents are consumed, the index is compacted to drop them, so later searches read less data.
Texts with the same top term (their most frequent word) tend to share a language, and therefore many
other terms. Seeds and documents are clustered by top term. This only affects how scores are
accumulated: every seed cluster is still scored against every document cluster.
"""

from __future__ import annotations

import io
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, xxhash64

from termbook.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    count_values_per_list,
)
from termbook.llm.memory import SMALL_BATCH_CONF, release_memory, with_memory_release
from termbook.llm.tokens import Encoder
from termbook.llm.words import hash_words, in_slices
from termbook.workspace import materialize, session_settings

_HASH_BUCKETS = 1 << 18
_HASH_BUCKET_PARTS = 512

# Per-document overhead counted toward shard size, which caps the number of tiny documents.
_DOCUMENT_BYTES = 256

# Standard BM25 parameters for term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75
_WEIGHT_UNIT = 2.0**-24

# Weights have float32 precision, which leaves these low bits of a float64 for a document position.
_POSITION_MASK = (1 << 29) - 1

# A term is common if more than 1 in this many (seed, document) pairs share it.
_COMMON_TERM_THRESHOLD = 64

# Number of postings per block. Each block is copied as a unit.
_BLOCK_SIZE = 4

# Minimum seeds for a top term to get its own cluster. All other texts go to a fallback cluster.
_MIN_CLUSTER_SIZE = 48

# Working memory limits: seeds scored together, buffered postings, dense matrix cells, and posting
# blocks scanned at a time.
_SEED_GROUP_SIZE = 128
_BUFFER_LIMIT = 4 << 20
_DENSE_CELLS = 4 << 20
_POSTING_SCAN_LIMIT = 1 << 13

# Per-document buffer overhead, in postings, which caps the number of tiny documents buffered.
_DOCUMENT_POSTINGS = 256

# Compact the postings once live documents account for less than this fraction of their tokens.
_LIVE_SHARE = 0.4

# Results larger than this many bytes are merged on the executors before being collected.
_COLLECTED_BYTES = 128 << 20

_SHARD_SCHEMA = """doc_ids array<long>, digests array<long>, doc_tokens array<long>, token_ids binary,
    words binary, holders binary, posted binary, frequency binary, damping binary, leads binary"""
_POSTING_COLUMNS = [
    "shard",
    "words",
    "holders",
    "posted",
    "frequency",
    "damping",
    "leads",
]

# Keep row groups small: Spark buffers a whole row group in memory, and each shard is one large row.
_SHARD_WRITE_OPTIONS = {
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
_SHARD_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


class CorpusStatistics(NamedTuple):
    """The ``idf`` of each hash bucket and the mean document length in words."""

    idf: np.ndarray
    mean_words: float


class _QueryCluster(NamedTuple):
    """The flattened query ``terms`` of a seed cluster, with per-seed ``offsets``.

    ``usual`` lists the frequent terms, and ``shares`` the fraction of seeds containing each.
    """

    terms: np.ndarray
    offsets: np.ndarray
    usual: np.ndarray
    shares: np.ndarray


class _QueryBatch(NamedTuple):
    """The vocabulary (``words``) and ``idf`` of a batch of seeds. Term ids index into both.

    ``families`` holds one cluster per top term in ``leads``, followed by the fallback cluster.
    """

    words: np.ndarray
    idf: np.ndarray
    leads: np.ndarray
    families: list[_QueryCluster]


class _IndexSegment(NamedTuple):
    """An in-memory index segment: document ``numbers`` and their postings, stored in ``blocks``.

    ``starts`` and ``sizes`` locate each term's blocks, the last of which is zero-padded. Each
    posting packs a BM25 weight and the document's position in the segment into eight bytes.
    """

    numbers: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    blocks: np.ndarray


class CorpusIndex:
    """Inverted index and token ids for ``(doc_id, text)`` rows, materialized as one row per shard.

    Documents are numbered from 0 in id order, nulls last. ``doc_tokens`` holds token counts by
    document number, and the broadcast ``numbers`` maps each shard to its document numbers. Texts
    are never collected to the driver.
    """

    def __init__(self, texts_df: DataFrame, encode: Encoder, shard_bytes: int) -> None:
        spark = texts_df.sparkSession
        corpus_stats = _compute_corpus_statistics(texts_df)

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for docs in _rebatch_into_shards(batches, shard_bytes):
                yield _index_shard(docs, encode, corpus_stats)

        shards_df = texts_df.withColumn("digest", xxhash64("text")).mapInArrow(
            with_memory_release(build_shards), _SHARD_SCHEMA
        )
        with session_settings(spark, _SHARD_WRITE_OPTIONS | SMALL_BATCH_CONF):
            self.shards = materialize(
                shards_df.withColumn("shard", monotonically_increasing_id())
            )

        sort_keys = ["doc_ids", "digests", "doc_tokens"]
        metadata = self.shards.select("shard", *sort_keys).toArrow()
        docs = pa.table({key: pc.list_flatten(metadata[key]) for key in sort_keys})
        order = pc.sort_indices(
            docs, [(key, "ascending") for key in sort_keys]
        ).to_numpy()
        shard_ends = np.cumsum(pc.list_value_length(metadata["doc_ids"]).to_numpy())
        docs_by_shard = zip(
            metadata["shard"].to_pylist(), np.split(np.argsort(order), shard_ends)
        )
        self._context = spark.sparkContext
        self.doc_tokens = docs["doc_tokens"].to_numpy()[order]
        self.numbers = self._context.broadcast(dict(docs_by_shard))
        self._idf = corpus_stats.idf
        self._whole = self._live = self.shards.select(_POSTING_COLUMNS), np.ones(
            len(order), bool
        )

    def neighbours(
        self, seeds: np.ndarray, unused_mask: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return the top ``k`` unused documents for each of the distinct ``seeds``.

        Results are sorted by descending score, with ties broken by lower document number. A seed
        gets fewer than ``k`` results only if no other unused document shares a term with it.
        """
        docs_by_shard = self.numbers
        num_tasks = self._context.defaultParallelism
        postings_df = self._postings_of(seeds, unused_mask)
        query_batch, seed_order = self._queries(postings_df, seeds)
        query_broadcast = self._context.broadcast((query_batch, unused_mask))

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            queries, is_unused = query_broadcast.value
            segments = _iter_segments(
                stored_rows(batches), docs_by_shard.value, is_unused, queries
            )
            return _serialize_matches(_search_segments(segments, queries, k))

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _serialize_matches(_merge_top_k(batches, k))

        schema = "seed_group long, matches binary"
        matches_df = postings_df.coalesce(num_tasks).mapInArrow(
            with_memory_release(search_partition), schema
        )
        if 16 * k * len(seeds) * num_tasks > _COLLECTED_BYTES:
            matches_df = matches_df.repartition("seed_group").mapInArrow(
                merge_partition, schema
            )
        top_k = _merge_top_k(_collect_as_arrow(matches_df).to_batches(), k)
        query_broadcast.destroy()
        ranked = (row[::-1] for group in sorted(top_k) for row in np.sort(top_k[group]))
        neighbour_lists = [-row.imag[row.real > 0].astype(np.int64) for row in ranked]
        neighbours_by_seed = dict(zip(seed_order.tolist(), neighbour_lists))
        return [
            neighbours_by_seed.get(seed, np.zeros(0, np.int64))
            for seed in seeds.tolist()
        ]

    def _postings_of(self, seeds: np.ndarray, unused_mask: np.ndarray) -> DataFrame:
        """Return postings covering the seeds and unused documents, compacting them if needed."""
        docs_by_shard = self.numbers
        live_mask = unused_mask.copy()
        live_mask[seeds] = True
        postings_df, indexed_mask = self._live
        if not indexed_mask[live_mask].all():
            postings_df, indexed_mask = self._whole
        if (
            self.doc_tokens[live_mask].sum()
            >= _LIVE_SHARE * self.doc_tokens[indexed_mask].sum()
        ):
            return postings_df

        def prune_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in stored_rows(batches):
                yield _prune_shard(
                    shard, live_mask[docs_by_shard.value[shard["shard"].as_py()]]
                )

        coalesced_df = postings_df.coalesce(self._context.defaultParallelism)
        with session_settings(
            postings_df.sparkSession, _SHARD_WRITE_OPTIONS | _SHARD_BATCH_CONF
        ):
            postings_df = materialize(
                coalesced_df.mapInArrow(prune_shards, postings_df.schema)
            )
        self._live = postings_df, live_mask
        return postings_df

    def _queries(
        self, postings_df: DataFrame, seeds: np.ndarray
    ) -> tuple[_QueryBatch, np.ndarray]:
        """Read the seeds' terms from the index and return the query batch and its seed order."""
        docs_by_shard = self.numbers

        def fetch_seed_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in stored_rows(batches):
                doc_numbers = docs_by_shard.value[shard["shard"].as_py()]
                doc_indices = shard["posted"]
                is_seed = np.isin(doc_numbers, seeds)
                selected = np.flatnonzero(is_seed.take(doc_indices))
                hashes = shard["words"][
                    np.searchsorted(counts_to_offsets(shard["holders"]), selected + 1)
                    - 1
                ]
                hashes = hashes[np.argsort(doc_indices[selected], kind="stable")]
                offsets = counts_to_offsets(
                    np.bincount(doc_indices[selected], minlength=len(doc_numbers))[
                        is_seed
                    ]
                )
                hash_lists = pa.ListArray.from_arrays(offsets, hashes)
                top_terms = shard["leads"][is_seed]
                yield pa.record_batch(
                    {
                        "seed": doc_numbers[is_seed],
                        "lead": top_terms,
                        "words": hash_lists,
                    }
                )

        postings_df = postings_df.select("shard", "words", "holders", "posted", "leads")
        postings_df = postings_df.coalesce(self._context.defaultParallelism)
        seed_terms = _collect_as_arrow(
            postings_df.mapInArrow(
                fetch_seed_terms, "seed long, lead long, words array<long>"
            )
        )
        return _cluster_queries(seed_terms, self._idf)


def stored_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict, deserializing binary columns into NumPy arrays."""

    def deserialize(value: pa.Scalar) -> np.ndarray | pa.Scalar:
        return (
            np.load(io.BytesIO(value.as_py()))
            if isinstance(value, pa.BinaryScalar)
            else value
        )

    for batch in batches:
        for row in zip(*batch.columns):
            yield dict(zip(batch.schema.names, map(deserialize, row)))


def _collect_as_arrow(df: DataFrame) -> pa.Table:
    """Collect ``df`` as an Arrow table, sending shards to the Python workers one at a time."""
    pa.default_memory_pool().release_unused()
    with session_settings(df.sparkSession, _SHARD_BATCH_CONF):
        return df.toArrow()


def _serialize_array(values: np.ndarray) -> bytes:
    np.save(buffer := io.BytesIO(), values)
    return buffer.getvalue()


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _rebatch_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, current_shard, total_bytes = [], 0, 0
    for batch in batches:
        doc_bytes = pc.binary_length(batch["text"]).to_numpy() + _DOCUMENT_BYTES
        byte_offsets = total_bytes + counts_to_offsets(doc_bytes)
        shard_ids = byte_offsets[:-1] // shard_bytes
        total_bytes = byte_offsets[-1]
        for start, length in zip(*find_runs(shard_ids)):
            if shard_ids[start] != current_shard:
                yield pa.concat_batches(buffer)
                buffer, current_shard = [], shard_ids[start]
            buffer.append(batch.slice(start, length))
    if buffer:
        yield pa.concat_batches(buffer)


def _index_shard(
    docs: pa.RecordBatch, encode: Encoder, corpus_stats: CorpusStatistics
) -> pa.RecordBatch:
    """Build a single shard row with the token ids and inverted index of ``docs``."""
    token_ids, token_counts = encode(docs["text"])
    token_ids = _downcast_counts(token_ids)
    release_memory()
    list_columns = {
        "doc_ids": docs["doc_id"],
        "digests": docs["digest"],
        "doc_tokens": token_counts,
    }
    arrays = {"token_ids": token_ids} | _build_postings(docs, corpus_stats)
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(docs)], values)
            for name, values in list_columns.items()
        }
        | {name: [_serialize_array(values)] for name, values in arrays.items()}
    )


def _build_postings(
    docs: pa.RecordBatch, corpus_stats: CorpusStatistics
) -> dict[str, np.ndarray]:
    """Build the posting arrays for ``docs`` by column name, counting terms one slice at a time."""
    slice_counts = (_count_terms(batch["text"]) for batch in in_slices([docs]))
    hashes, term_freqs, distinct_counts, doc_lengths, top_terms = map(
        np.concatenate, zip(*slice_counts)
    )
    term_order = np.argsort(hashes)
    hashes = hashes[term_order]
    starts, doc_freqs = find_runs(hashes)
    return {
        "words": hashes[starts],
        "holders": _downcast_counts(doc_freqs),
        "posted": _downcast_counts(np.arange(len(docs))).repeat(distinct_counts)[
            term_order
        ],
        "frequency": term_freqs[term_order],
        "damping": _K1 * (1 - _B + _B * doc_lengths / corpus_stats.mean_words),
        "leads": top_terms,
    }


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each text's term hashes, term frequencies, distinct count, length and top term."""
    words = hash_words(texts)
    doc_indices, hashes, term_freqs = count_values_per_list(
        words.hashes.view(np.int64), words.counts
    )
    max_freqs, top_terms = np.zeros((2, len(texts)), np.int64)
    np.maximum.at(max_freqs, doc_indices, term_freqs)
    top_indices = np.flatnonzero(term_freqs == max_freqs[doc_indices])
    top_terms[doc_indices[top_indices]] = hashes[top_indices]
    distinct_counts = np.bincount(doc_indices, minlength=len(texts))
    return (
        hashes,
        _downcast_counts(term_freqs),
        distinct_counts,
        words.counts,
        top_terms,
    )


def _prune_shard(shard: dict, live_mask: np.ndarray) -> pa.RecordBatch:
    """Return a shard row containing only the postings of documents selected by ``live_mask``."""
    selected = np.flatnonzero(live_mask.take(shard["posted"]))
    hashes = np.repeat(shard["words"], shard["holders"])[selected]
    starts, doc_freqs = find_runs(hashes)
    arrays = {
        "words": hashes[starts],
        "holders": _downcast_counts(doc_freqs),
        "posted": shard["posted"][selected],
        "frequency": _downcast_counts(shard["frequency"][selected]),
        "damping": shard["damping"],
        "leads": shard["leads"],
    }
    serialized = {name: [_serialize_array(values)] for name, values in arrays.items()}
    return pa.record_batch({"shard": [shard["shard"].as_py()]} | serialized)


def _lookup_indices(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return each value's index in ``sorted_keys``, or ``len(sorted_keys)`` if it is missing."""
    indices = np.searchsorted(sorted_keys, values).astype(np.int32)
    if len(sorted_keys):
        indices[sorted_keys.take(indices, mode="clip") != values] = len(sorted_keys)
    return indices


def _cluster_queries(
    seeds: pa.Table, idf: np.ndarray
) -> tuple[_QueryBatch, np.ndarray]:
    """Cluster ``(seed, lead, words)`` rows by top term. Return the queries and their seed order."""
    encoded = pc.list_flatten(seeds["words"]).dictionary_encode().combine_chunks()
    vocabulary, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    term_ids = inverse.astype(np.int32)[encoded.indices.to_numpy()]
    offsets = counts_to_offsets(pc.list_value_length(seeds["words"]).to_numpy())
    term_lists = pa.ListArray.from_arrays(offsets, term_ids)

    def build_cluster(members: np.ndarray) -> _QueryCluster:
        member_terms = term_lists.take(members)
        seed_fractions = np.bincount(member_terms.values.to_numpy()) / len(members)
        frequent_terms = np.flatnonzero(seed_fractions * _COMMON_TERM_THRESHOLD > 1)
        return _QueryCluster(
            member_terms.values.to_numpy(),
            member_terms.offsets.to_numpy(),
            frequent_terms,
            seed_fractions[frequent_terms],
        )

    top_terms, seed_counts = np.unique(seeds["lead"].to_numpy(), return_counts=True)
    top_terms = top_terms[seed_counts >= _MIN_CLUSTER_SIZE]
    cluster_ids = _lookup_indices(seeds["lead"].to_numpy(), top_terms)
    cluster_members = [
        np.flatnonzero(cluster_ids == cluster_id)
        for cluster_id in np.unique(cluster_ids)
    ]
    queries = _QueryBatch(
        vocabulary,
        idf[_hash_bucket(vocabulary)],
        top_terms,
        list(map(build_cluster, cluster_members)),
    )
    return queries, seeds["seed"].to_numpy()[np.concatenate(cluster_members)]


def _iter_segments(
    shards: Iterable[dict],
    docs_by_shard: dict[int, np.ndarray],
    unused_mask: np.ndarray,
    queries: _QueryBatch,
) -> Iterator[_IndexSegment]:
    """Yield all unused documents as single-cluster segments, combining as many shards as fit.

    Every query term is looked up once per segment, however few documents remain in each shard.
    """
    buffers = defaultdict(list)
    buffer_sizes = Counter()

    def flush_largest_buffer() -> _IndexSegment:
        buffer_sizes.pop(cluster_id := max(buffer_sizes, key=buffer_sizes.get))
        return _build_segment(buffers.pop(cluster_id), len(queries.words))

    def buffer_shard(shard: dict, doc_numbers: np.ndarray) -> None:
        is_unused = unused_mask[doc_numbers]
        cluster_ids = _lookup_indices(shard["leads"], queries.leads)
        term_ids, doc_indices, weights = _compute_bm25_weights(
            shard, is_unused, queries
        )
        posting_clusters = _downcast_counts(cluster_ids).take(doc_indices)
        for cluster_id in np.unique(cluster_ids[is_unused]).tolist():
            is_member = is_unused & (cluster_ids == cluster_id)
            selected = np.flatnonzero(posting_clusters == cluster_id)
            positions = sum(
                len(part[0]) for part in buffers[cluster_id]
            ) + counts_to_offsets(is_member)
            postings = weights[selected].view(np.int64) | positions.take(
                doc_indices[selected]
            )
            buffers[cluster_id].append(
                (doc_numbers[is_member], term_ids[selected], postings)
            )
            buffer_sizes[cluster_id] += (
                len(selected) + _DOCUMENT_POSTINGS * is_member.sum()
            )

    for shard in shards:
        buffer_shard(shard, docs_by_shard[shard["shard"].as_py()])
        while buffer_sizes.total() >= _BUFFER_LIMIT:
            yield flush_largest_buffer()
    while buffer_sizes:
        yield flush_largest_buffer()


def _build_segment(
    parts: list[tuple[np.ndarray, ...]], num_terms: int
) -> _IndexSegment:
    """Merge term-sorted ``(doc_numbers, term_ids, postings)`` parts, copying each posting once."""
    doc_freqs = np.zeros(num_terms, np.int32)
    for _, term_ids, _ in parts:
        np.add.at(doc_freqs, term_ids, np.int32(1))
    block_counts = -(-doc_freqs // _BLOCK_SIZE)
    block_starts = counts_to_offsets(block_counts).astype(np.int32)
    blocks = np.zeros((block_starts[-1], _BLOCK_SIZE), np.int64)
    write_offsets = _BLOCK_SIZE * block_starts
    for _, term_ids, postings in parts:
        run_starts, run_lengths = find_runs(term_ids)
        distinct_terms = term_ids[run_starts]
        blocks.reshape(-1)[
            concat_ranges(write_offsets[distinct_terms], run_lengths)
        ] = postings
        write_offsets[distinct_terms] += run_lengths
    return _IndexSegment(
        np.concatenate([part[0] for part in parts]), block_starts, block_counts, blocks
    )


def _compute_bm25_weights(
    shard: dict, doc_mask: np.ndarray, queries: _QueryBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(term_ids, doc_indices, weights)`` for query terms in the selected documents."""
    term_ids = np.repeat(
        _lookup_indices(shard["words"], queries.words), shard["holders"]
    )
    selected = np.flatnonzero(
        doc_mask.take(shard["posted"]) & (term_ids < len(queries.words))
    )
    term_ids = term_ids[selected]
    doc_indices = shard["posted"][selected]
    term_freqs = shard["frequency"][selected]
    weights = queries.idf.take(term_ids) * term_freqs * (_K1 + 1)
    weights /= term_freqs + shard["damping"].take(doc_indices)
    return (
        term_ids,
        doc_indices,
        np.ceil(weights / _WEIGHT_UNIT).astype(np.float32).astype(np.float64),
    )


def _search_segments(
    segments: Iterable[_IndexSegment], queries: _QueryBatch, k: int
) -> dict[int, np.ndarray]:
    """Return each seed's top ``k`` matches across all ``segments``, keyed by seed group."""
    top_k = {}
    for segment in segments:
        group_scores = chain.from_iterable(
            _score_segment(segment, cluster) for cluster in queries.families
        )
        for group, scores in enumerate(group_scores):
            top_k[group] = _update_top_k(top_k.get(group), scores, segment.numbers, k)
            del scores
        # Release this segment so it is not kept in memory while the next one is built.
        del segment
    return top_k


def _score_segment(
    segment: _IndexSegment, cluster: _QueryCluster
) -> Iterator[np.ndarray]:
    """Yield a seed-by-document score matrix for each seed group in ``cluster``.

    Posting lists of common terms are expanded into dense rows with one column per document. Summing
    these rows is much faster than scanning postings, so a query can use every term of its seed.
    """
    num_docs = len(segment.numbers)
    block_counts = segment.sizes.copy()
    scan_costs = _BLOCK_SIZE * block_counts[cluster.usual] * cluster.shares
    common_terms = np.flatnonzero(scan_costs * _COMMON_TERM_THRESHOLD > num_docs)
    common_terms = cluster.usual[
        common_terms[
            np.argsort(-scan_costs[common_terms])[
                : _DENSE_CELLS // max(num_docs, _SEED_GROUP_SIZE)
            ]
        ]
    ]
    dense_weights = np.zeros((len(common_terms), num_docs))
    _accumulate_postings(
        dense_weights,
        segment,
        common_terms,
        block_counts[common_terms],
        np.arange(len(common_terms) + 1),
    )
    # Encode dense row indices as negative counts, so one lookup separates dense and sparse terms.
    block_counts[common_terms] = ~np.arange(len(common_terms))

    for group_start in range(0, len(cluster.offsets) - 1, _SEED_GROUP_SIZE):
        offsets = cluster.offsets[group_start : group_start + _SEED_GROUP_SIZE + 1]
        term_ids = cluster.terms[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        counts = block_counts.take(term_ids)
        query_matrix = np.zeros((len(offsets) - 1, len(dense_weights)))
        dense_indices = np.flatnonzero(counts < 0)
        query_matrix[
            parent_indices(np.diff(np.searchsorted(dense_indices, offsets))),
            ~counts[dense_indices],
        ] = 1
        scores = query_matrix @ dense_weights
        sparse_indices = np.flatnonzero(counts > 0)
        _accumulate_postings(
            scores,
            segment,
            term_ids[sparse_indices],
            counts[sparse_indices],
            np.searchsorted(sparse_indices, offsets),
        )
        yield scores


def _accumulate_postings(
    scores: np.ndarray,
    segment: _IndexSegment,
    term_ids: np.ndarray,
    block_counts: np.ndarray,
    offsets: np.ndarray,
) -> None:
    """Add posting weights to ``scores`` in place. ``offsets`` delimits each row's ``term_ids``."""
    block_offsets = counts_to_offsets(block_counts)
    shifts = segment.starts.take(term_ids) - block_offsets[:-1]
    row_bounds = block_offsets[offsets]
    chunk_starts = find_runs(row_bounds[:-1] // _POSTING_SCAN_LIMIT)[0]
    offsets = offsets.tolist()
    row_bounds = row_bounds.tolist()
    for start_row, end_row in pairwise([*chunk_starts.tolist(), len(scores)]):
        term_slice = slice(offsets[start_row], offsets[end_row])
        block_indices = shifts[term_slice].repeat(block_counts[term_slice])
        block_indices += np.arange(row_bounds[start_row], row_bounds[end_row])
        postings = segment.blocks.take(block_indices, axis=0).reshape(-1)
        positions = postings & _POSITION_MASK
        postings ^= positions
        weights, bounds = postings.view(np.float64), row_bounds[start_row : end_row + 1]
        for row, (start, end) in enumerate(
            pairwise(_BLOCK_SIZE * (n - bounds[0]) for n in bounds), start_row
        ):
            np.add.at(scores[row], positions[start:end], weights[start:end])


def _update_top_k(
    top_k: np.ndarray | None, scores: np.ndarray, doc_numbers: np.ndarray, k: int
) -> np.ndarray:
    """Merge ``scores`` into each seed's top ``k`` matches, with the lowest-ranked match first.

    A match is encoded as the complex number ``score - doc_number * 1j``, which NumPy orders by
    score and then by descending document number.
    """
    top_k = np.zeros((len(scores), k), complex) if top_k is None else top_k
    min_scores = np.maximum(top_k[:, :1].real, 1)
    if (bucket_size := len(doc_numbers) // (2 * k)) and not top_k[:, 0].real.all():
        # At least k of the 2k bucket maxima reach their median, so lower scores can be pruned.
        bucket_maxima = (
            scores[:, : bucket_size * 2 * k]
            .reshape(len(scores), bucket_size, -1)
            .max(axis=1)
        )
        min_scores = np.maximum(min_scores, np.partition(bucket_maxima, k)[:, [k]])
    flat_indices = np.flatnonzero(scores >= min_scores)
    seed_indices, doc_indices = np.divmod(flat_indices, len(doc_numbers))
    counts = np.bincount(seed_indices, minlength=len(scores))
    candidates = np.zeros((len(scores), counts.max()), complex)
    candidates[seed_indices, concat_ranges(0, counts)] = (
        scores[seed_indices, doc_indices] - 1j * doc_numbers[doc_indices]
    )
    return _select_top_k([top_k, candidates], k)


def _select_top_k(matches: list[np.ndarray], k: int) -> np.ndarray:
    return np.partition(np.hstack(matches), -k)[:, -k:].copy()


def _merge_top_k(batches: Iterable[pa.RecordBatch], k: int) -> dict[int, np.ndarray]:
    top_k = {}
    for row in stored_rows(batches):
        group = row["seed_group"].as_py()
        matches = row["matches"]
        top_k[group] = (
            _select_top_k([top_k[group], matches], k) if group in top_k else matches
        )
    return top_k


def _serialize_matches(top_k: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for group, matches in top_k.items():
        yield pa.record_batch(
            {"seed_group": [group], "matches": [_serialize_array(matches)]}
        )


def _compute_corpus_statistics(texts_df: DataFrame) -> CorpusStatistics:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_HASH_BUCKETS + 2, np.int64)
        doc_freqs, totals = np.split(counters, [_HASH_BUCKETS])
        for batch in in_slices(batches):
            words = hash_words(batch["text"])
            np.add.at(
                doc_freqs,
                _hash_bucket(count_values_per_list(words.hashes, words.counts)[1]),
                1,
            )
            totals += len(batch), len(words.hashes)
        yield to_record_batch(
            dict(enumerate(np.array_split(counters, _HASH_BUCKET_PARTS)))
        )

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                sums[part] += counts.values.to_numpy()
        if sums:
            yield to_record_batch(sums)

    def to_record_batch(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch({"part": list(parts), "counts": list(parts.values())})

    # Each task pre-aggregates into one fixed-size vector, and the vectors are then summed by part.
    schema = "part long, counts array<long>"
    counters = np.zeros(_HASH_BUCKETS + 2, np.int64)
    counts_df = (
        texts_df.mapInArrow(count_partition, schema)
        .repartition("part")
        .mapInArrow(sum_counts, schema)
    )
    with session_settings(texts_df.sparkSession, SMALL_BATCH_CONF):
        collected_counts = pc.list_flatten(
            counts_df.toArrow().sort_by("part")["counts"]
        ).to_numpy()
    counters[: len(collected_counts)] = collected_counts
    doc_freqs, (num_docs, num_words) = np.split(counters, [_HASH_BUCKETS])
    idf = np.log1p((np.maximum(num_docs - doc_freqs, 0) + 0.5) / (doc_freqs + 0.5))
    return CorpusStatistics(idf, max(num_words, 1) / max(num_docs, 1))


def _hash_bucket(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_HASH_BUCKETS - 1)
