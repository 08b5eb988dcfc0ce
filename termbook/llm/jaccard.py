"""Exact Jaccard self-join on word shingles with pigeonhole filtering (Deng, Li, Wen and Feng, 2015).

Within a size band, shingles are hash-partitioned into segments. Matching sets differ in at most H
shingles, so if segments are assigned budgets of 0, 1 or 2 that sum to H + 1, some segment differs
in fewer shingles than its budget: it is identical, or identical after one deletion. Each set
allocates its budget to the segments with the shortest posting lists, which avoids boilerplate.

The join handles the cheapest cases first and never enumerates the pairs within a duplicate group.

1. Prune sets that can allocate their entire budget to segments no other set shares. This covers
   most of a corpus.
2. Cluster the remaining sets around the document they share the most segments with, and verify
   each such neighbourhood in cells of bounded size.
3. Prune sets that can allocate their entire budget to segments unique to their verified group.
4. Index the rest with their one-deletion neighbourhoods and allocate budgets by cost. When a probe
   matches another group, verify the two cells together.

Hashes are only used for candidate generation; every match is verified against the actual words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, octet_length

from termbook.llm.arrays import splitmix64, counts_to_offsets, concat_ranges, find_runs
from termbook.llm.corpus import select_texts
from termbook.llm.memory import SMALL_BATCH_CONF, with_memory_release
from termbook.llm.segments import IndexEntries, SignatureScheme
from termbook.llm.words import in_slices
from termbook.operators.graph import connected_components, find_roots
from termbook.operators.joins import join_group_summary
from termbook.workspace import materialize, session_settings, get_shuffle_partitions

# Bytes of text whose signatures are compared in one task, without and with deletion signatures.
_BUCKET_BYTES = 32 << 20
_INDEX_BUCKET_BYTES = 4 << 20

# Per-document overhead added to the text size, which limits the number of tiny documents per cell.
_DOCUMENT_BYTES = 256

_CELL_INDEX_SCHEMA = (
    "signature long, whole boolean, cell long, side_min long, side_max long"
)


def jaccard_components(
    docs: DataFrame, percent: int = 80, width: int = 5, cell_bytes: int = 2 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two documents match if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``percent`` / 100. ``component_id`` is the smallest id in a document's connected component.
    ``cell_bytes`` is roughly how much text is verified at a time; it does not affect the result.

    A text shorter than ``width`` words is a single shingle. Texts that are null or have no words
    match nothing. Rows with a null id also match nothing and get a null component. Rows with the
    same id are treated as one document with the matches of all its texts. Extra columns are
    ignored, and empty input returns no rows.
    """
    scheme = SignatureScheme(percent, width)
    with session_settings(docs.sparkSession, SMALL_BATCH_CONF):
        prefiltered = materialize(_prefilter_candidates(select_texts(docs), scheme))
    candidates = prefiltered.where("text IS NOT NULL")

    def with_texts(members: DataFrame) -> DataFrame:
        return members.join(candidates.select("doc_id", "text"), "doc_id").distinct()

    members = materialize(
        _assign_neighbourhoods(prefiltered.where("bytes > 0"), cell_bytes)
    )
    local_components = materialize(
        connected_components(
            _verify_candidates(with_texts(_assign_initial_cells(members)), scheme)
        )
    )
    members = materialize(
        _assign_components(members, local_components).withColumn(
            "group", expr("IF(slices = 1, root, component)")
        )
    )
    shared_counts = _count_shared_segments(
        with_texts(members.select("doc_id", "group")), scheme, members
    )
    unresolved = join_group_summary(members, shared_counts, "group").where(
        "coalesce(shared, 0) > slack"
    )
    unresolved = materialize(
        with_texts(_reassign_cells(materialize(unresolved), cell_bytes))
    )
    tiles = _find_candidate_tiles(unresolved, scheme)
    cross_group_edges = _verify_candidates(unresolved.join(tiles, "cell"), scheme)
    components = connected_components(cross_group_edges.union(local_components))
    return _assign_components(prefiltered, components).selectExpr(
        "doc_id", "n_shingles", "component AS component_id"
    )


def _assign_components(docs: DataFrame, components: DataFrame) -> DataFrame:
    labelled = join_group_summary(
        docs, components.withColumnRenamed("node", "doc_id"), "doc_id"
    )
    return labelled.withColumn("component", coalesce("component", "doc_id"))


def _prefilter_candidates(texts: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Compute ``n_shingles`` for every row; ``text`` and ``bytes`` are null for non-candidates."""

    def prefilter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            shingles, sizes = scheme.sets(batch["text"])
            slack = scheme.slack(shingles, sizes)
            is_candidate = (sizes > 0) & (
                batch["shared"].fill_null(0).to_numpy() > slack
            )
            is_candidate &= batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            text = batch["text"].take(
                pa.array(np.arange(len(batch)), mask=~is_candidate)
            )
            columns = [batch["doc_id"], batch["hub"], sizes, slack, text]
            yield pa.record_batch(
                columns, ["doc_id", "hub", "n_shingles", "slack", "text"]
            )

    keyed_texts = texts.where("doc_id IS NOT NULL").selectExpr(
        "doc_id AS group", "text"
    )
    shared_counts = _count_shared_segments(
        keyed_texts, scheme, keyed_texts.selectExpr("octet_length(text) AS bytes")
    )
    return (
        join_group_summary(
            texts, shared_counts.withColumnRenamed("group", "doc_id"), "doc_id"
        )
        .mapInArrow(
            prefilter, "doc_id long, hub long, n_shingles long, slack long, text string"
        )
        .withColumn("bytes", octet_length("text") + _DOCUMENT_BYTES)
    )


def _count_shared_segments(
    texts: DataFrame, scheme: SignatureScheme, sizes: DataFrame
) -> DataFrame:
    """Return an upper bound, ``shared``, on the segments each ``group`` shares with other groups.

    Each shared segment votes for the lowest group id that contains it. If at least a quarter of a
    group's votes go to other groups, the one with the most votes becomes its ``hub``. Signatures
    are shuffled as packed 32-bit keys; collisions can only increase the count.
    """
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
    num_buckets = max(get_shuffle_partitions(texts), total_bytes // _BUCKET_BYTES)

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 4 << 20):
            segmentations = list(scheme.cut(*scheme.sets(batch["text"])))
            if segmentations:
                signatures = np.concatenate(
                    [seg.sums[seg.filled] for seg in segmentations]
                )
                row_indices = np.concatenate(
                    [seg.owners[seg.filled] for seg in segmentations]
                )
                yield _pack_by_bucket(
                    *_salt_signatures(
                        signatures, batch["group"].to_numpy()[row_indices]
                    ),
                    num_buckets,
                )

    # Sorting keeps the batches, and therefore the salts, deterministic across task retries.
    votes = (
        texts.select("group", "text")
        .sortWithinPartitions("group", "text")
        .mapInArrow(emit_signatures, "bucket int, keys array<int>, groups array<long>")
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(with_memory_release(_count_segment_votes), "group long, hub long")
        .groupBy("group", "hub")
        .count()
    )
    totals = votes.groupBy("group").agg(
        expr("sum(count) AS shared"),
        expr("sum(count) FILTER (WHERE hub < group) AS for_others"),
        expr("max_by(hub, struct(count, ~hub)) FILTER (WHERE hub < group) AS hub"),
    )
    return totals.selectExpr(
        "group", "shared", "IF(4 * for_others >= shared, hub, NULL) AS hub"
    )


def _salt_signatures(
    signatures: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Emit each signature once per batch, plus a common salted key for the groups that share it."""
    order = np.lexsort((groups, signatures))
    order = order[find_runs(signatures[order], groups[order])[0]]
    signatures = signatures[order]
    groups = groups[order]
    starts, counts = find_runs(signatures)
    is_shared = np.repeat(counts > 1, counts)
    salted = signatures[is_shared] + splitmix64(
        np.repeat(groups[starts], counts)[is_shared]
    )
    return splitmix64(np.append(signatures[starts], salted)), np.append(
        groups[starts], groups[is_shared]
    )


def _pack_by_bucket(
    signatures: np.ndarray, groups: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    bucket_ids = (
        (signatures >> np.uint64(32)).view(np.int64) * num_buckets >> 32
    ).astype(np.int32)
    order = np.lexsort((groups, bucket_ids))
    starts, counts = find_runs(bucket_ids[order])
    keys, groups = (
        pa.ListArray.from_arrays(counts_to_offsets(counts), values[order])
        for values in (signatures.astype(np.int32), groups)
    )
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]], "keys": keys, "groups": groups}
    )


def _count_segment_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        bucket = pa.Table.from_batches(batch_list)
        keys, groups = (
            pc.list_flatten(bucket[name]).to_numpy() for name in ("keys", "groups")
        )
        order = np.argsort(keys)
        groups, (starts, counts) = groups[order], find_runs(keys[order])
        min_groups = np.minimum.reduceat(groups, starts)
        is_shared = min_groups != np.maximum.reduceat(groups, starts)
        sharing_groups = groups[concat_ranges(starts[is_shared], counts[is_shared])]
        hubs = min_groups[is_shared].repeat(counts[is_shared])
        yield pa.record_batch({"group": sharing_groups, "hub": hubs})


def _assign_neighbourhoods(candidates: DataFrame, cell_bytes: int) -> DataFrame:
    """Follow each document's hub pointers to its ``root`` and add that root's ``slices`` count."""
    members = candidates.groupBy("doc_id", "hub").agg(
        expr("min(slack) AS slack"), expr("max(bytes) AS bytes")
    )
    roots = find_roots(members.selectExpr("doc_id AS node", "hub AS parent"))
    with_roots = members.drop("hub").join(
        roots.selectExpr("node AS doc_id", "root"), "doc_id"
    )
    return _with_slices(with_roots, ["root"], cell_bytes)


def _with_slices(members: DataFrame, keys: list[str], cell_bytes: int) -> DataFrame:
    slice_counts = members.groupBy(*keys).agg(
        expr(f"ceil(sum(bytes) / {cell_bytes}) AS slices")
    )
    return join_group_summary(members.drop("slices"), slice_counts, keys)


def _assign_initial_cells(members: DataFrame) -> DataFrame:
    """Hash documents to slices, replicating one in eight to a second to connect large groups."""
    salts = "IF(xxhash64(doc_id) % 8 = 0, array(1, 2), array(1))"
    tiles = f"transform({salts}, salt -> xxhash64(root, pmod(xxhash64(doc_id, salt), slices)))"
    return members.selectExpr(
        "doc_id", "doc_id AS component", f"explode({tiles}) AS tile"
    )


def _reassign_cells(members: DataFrame, cell_bytes: int) -> DataFrame:
    """Assign dedicated cells to large groups and shared cells to a neighbourhood's small groups.

    ``side`` is a group identifier with the log-scale size in its high bits, so that much larger
    groups sort higher.
    """
    sized_members = _with_slices(members, ["group"], cell_bytes).selectExpr(
        "*",
        "IF(slices > 1, group, NULL) AS party",
        "shiftleft(floor(log2(slices)), 57) + shiftrightunsigned(xxhash64(group), 7) AS side",
    )
    slice_expr = "pmod(xxhash64(IF(party IS NULL, group, doc_id)), slices)"
    cell_expr = f"xxhash64(root, party IS NULL, party, {slice_expr}) AS cell"
    pooled_members = _with_slices(sized_members, ["root", "party"], cell_bytes)
    return pooled_members.selectExpr("doc_id", "component", "side", cell_expr)


def _find_candidate_tiles(members: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return the cell pairs in which a probe matches another group, as ``(tile, cell)`` rows.

    Verification runs on whole cells, so the texts in a cell share their posting list entries, and
    the cost of a posting list is its length. Every text must contain at least one word.
    """

    def select_probes(cell: pa.Table, list_stats: pa.Table) -> pa.Table:
        def look_up(signatures: np.ndarray, column: str) -> pa.ChunkedArray:
            return list_stats[column].take(
                pc.index_in(signatures.view(np.int64), list_stats["signature"])
            )

        def get_cost(signatures: np.ndarray, whole: bool) -> np.ndarray:
            return (
                look_up(signatures, "wholes" if whole else "deletions")
                .fill_null(0)
                .to_numpy()
            )

        cell_probes = _aggregate_by_list_and_cell(
            cell, scheme.probes(cell["text"].combine_chunks(), get_cost)
        )
        largest = look_up(cell_probes["signature"].to_numpy(), "largest")
        return cell_probes.append_column("largest", largest).drop_null()

    texts = members.select("cell", "side", "text")
    with session_settings(members.sparkSession, SMALL_BATCH_CONF):
        inverted_index = materialize(_build_inverted_index(texts, scheme))
    cogrouped = texts.groupBy("cell").cogroup(inverted_index.groupBy("cell"))
    probes = cogrouped.applyInArrow(
        select_probes, f"{_CELL_INDEX_SCHEMA}, largest long"
    )

    # Avoid joining a posting list's largest group to its own cells, which may be most of the corpus.
    join_keys = ["signature", "whole"]
    cell_struct = "struct(cell, side_min, side_max)"
    probe_df = probes.selectExpr(
        *join_keys, f"{cell_struct} AS probe", "side_min = largest AS for_largest"
    )
    for_largest_expr = "explode(IF(side_min = largest, array(false), array(false, true))) AS for_largest"
    index_df = inverted_index.selectExpr(
        *join_keys, f"{cell_struct} AS found", for_largest_expr
    )
    matches = probe_df.join(index_df, [*join_keys, "for_largest"]).where(
        "least(probe.side_min, found.side_min) < greatest(probe.side_max, found.side_max)"
    )
    pairs = matches.selectExpr(
        "array_distinct(sort_array(array(probe.cell, found.cell))) AS cells"
    )
    return pairs.distinct().selectExpr(
        "xxhash64(cells) AS tile", "explode(cells) AS cell"
    )


def _build_inverted_index(texts: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return the entries of the candidate posting lists, each with its list's statistics.

    Most one-deletion signatures match nothing, so entries are packed by bucket and shuffled once,
    and only lists that span multiple groups are stored. Each task scans its bucket twice, first to
    compute the statistics and then to emit the entries, so it holds one row per posting list
    regardless of the list's length.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = total_bytes // _INDEX_BUCKET_BYTES + 1

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            entries = _aggregate_by_list_and_cell(
                pa.table(batch), scheme.postings(batch["text"])
            )
            bucket_ids = (entries["signature"].to_numpy() % num_buckets).astype(
                np.int32
            )
            unique_buckets, counts = np.unique(bucket_ids, return_counts=True)
            sorted_entries = (
                entries.take(np.argsort(bucket_ids)).to_struct_array().combine_chunks()
            )
            packed = pa.ListArray.from_arrays(counts_to_offsets(counts), sorted_entries)
            yield pa.record_batch({"bucket": unique_buckets, "entries": packed})

    stats_schema = "wholes long, deletions long, largest long"
    return (
        texts.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(
            emit_postings, f"bucket int, entries array<struct<{_CELL_INDEX_SCHEMA}>>"
        )
        .repartitionById(num_buckets, "bucket")
        .selectExpr("entries", "explode(array(1, 2)) AS sweep")
        .sortWithinPartitions("sweep")
        .mapInArrow(
            with_memory_release(_scan_index_buckets),
            f"{_CELL_INDEX_SCHEMA}, {stats_schema}",
        )
    )


def _scan_index_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        b.slice(*run) for b in batches for run in zip(*find_runs(b["sweep"].to_numpy()))
    )
    for pass_number, pass_chunks in groupby(
        chunks, key=lambda chunk: chunk["sweep"][0].as_py()
    ):
        entry_tables = (
            pa.Table.from_struct_array(chunk["entries"].flatten())
            for chunk in pass_chunks
        )
        if pass_number == 1:
            list_stats = _find_candidate_lists(entry_tables)
        else:
            for entries in entry_tables:
                matches = entries.join(
                    list_stats, "signature", join_type="inner", use_threads=False
                )
                yield from matches.to_batches()


def _find_candidate_lists(entry_tables: Iterable[pa.Table]) -> pa.Table:
    """Return statistics for posting lists that contain a whole segment and more than one group."""
    aggregations = {
        "wholes": "sum",
        "deletions": "sum",
        "smallest": "min",
        "largest": "max",
    }

    def merge_partials(partials: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(partials).group_by("signature", use_threads=False)
        return grouped.aggregate(list(aggregations.items())).rename_columns(
            ["signature", *aggregations]
        )

    partials: list[pa.Table] = []
    for entries in entry_tables:
        is_whole = entries["whole"].to_numpy().astype(np.int64)
        columns = [
            entries["signature"],
            is_whole,
            1 - is_whole,
            entries["side_min"],
            entries["side_max"],
        ]
        partials.append(pa.table(columns, ["signature", *aggregations]))
        if sum(map(len, partials)) > 3 * len(partials[0]):
            partials = [merge_partials(partials)]
    is_candidate = (pc.field("wholes") > 0) & (
        pc.field("smallest") < pc.field("largest")
    )
    return merge_partials(partials).filter(is_candidate).drop_columns("smallest")


def _aggregate_by_list_and_cell(
    cells: pa.Table, entries: Iterable[IndexEntries]
) -> pa.Table:
    """Aggregate ``entries`` to one row per posting list and cell, with the min and max ``side``."""
    entry_tables = (
        cells.select(["cell", "side"])
        .take(row_indices)
        .append_column("signature", [signatures.view(np.int64)])
        .append_column("whole", [np.full(len(row_indices), is_whole)])
        for row_indices, signatures, is_whole in entries
    )
    grouped = pa.concat_tables(entry_tables).group_by(
        ["signature", "whole", "cell"], use_threads=False
    )
    return grouped.aggregate([("side", "min"), ("side", "max")])


def _verify_candidates(candidates: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return edges connecting the components that have verified matches within each ``tile``."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        old_labels = tile["component"].to_numpy()
        new_labels = scheme.connect(tile["text"].combine_chunks(), old_labels)
        return pa.table({"node": old_labels, "other": new_labels}).filter(
            old_labels != new_labels
        )

    tiles = candidates.select("tile", "component", "text").groupBy("tile")
    return tiles.applyInArrow(verify_tile, "node long, other long")
