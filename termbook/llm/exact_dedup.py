"""Exact deduplication of a stream of Parquet files using only built-in functions.

Spark's RocksDB state store holds one small entry per digest, with no expiry: the id, file path and
row index of the first document with that digest. Texts are never stored in the state. When a later
document matches an entry, both texts are read from their source files and compared in full, so
hash collisions cannot affect the result. Each batch appends its results to a ledger exactly once.

Duplicates are partially aggregated before the shuffle to the state store. A heavily duplicated
text is read once, and its comparisons are spread over as many tasks as needed.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    current_timestamp,
    expr,
    lit,
    regexp_replace,
    sha2,
    struct,
)

from termbook.operators.joins import join_group_summary
from termbook.sinks.store import TableStore
from termbook.workspace import (
    materialize,
    scratch_folder,
    scratch_scope,
    session_settings,
)

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # RocksDB would otherwise preallocate megabytes of disk for every partition, however small.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # An open store holds native memory that later jobs on the executor need.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


class StreamingDeduplicator:
    """Deduplicates the documents (``doc_id``, ``text``) in the Parquet files at ``source_path``.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
    space; null is treated as empty. The checkpoint and ledger are stored in ``folder``, and a new
    instance resumes from them. Source files must stay in place once they have arrived. The state
    key is the first ``key_bytes`` bytes of the SHA-256 digest: a shorter key reduces state size and
    causes more comparisons, but produces the same report.
    """

    def __init__(
        self, spark: SparkSession, source_path: str, folder: str, key_bytes: int = 32
    ) -> None:
        self._spark = spark
        self._feed = source_path
        self._folder = folder
        self._key = expr(f"unhex(left(text_sha256, {2 * key_bytes})) AS key")
        self._schema = spark.read.parquet(source_path).select("doc_id", "text").schema

    def catch_up(self, files_per_batch: int = 10_000) -> None:
        """Process all files that have arrived since the last call."""
        reader = self._spark.readStream.schema(self._schema)
        source_df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            self._feed
        )
        hashed_docs = source_df.select(
            "doc_id",
            _locator(source_df),
            sha2(_normalize_whitespace(), 256).alias("text_sha256"),
        ).select("*", self._key)
        # The batch timestamp is the first struct field, so later batches never replace an entry.
        by_key = hashed_docs.withColumn("seen", current_timestamp()).groupBy("key")
        first_seen = by_key.agg(expr("min(struct(seen, doc_id, locator)) AS first"))
        writer = hashed_docs.unionByName(
            first_seen, allowMissingColumns=True
        ).writeStream
        with session_settings(self._spark, _ROCKSDB_STATE_CONF):
            query = (
                writer.outputMode("update")
                .foreachBatch(self._record)
                .option("checkpointLocation", f"{self._folder}/_progress")
                .trigger(availableNow=True)
                .start()
            )
        query.awaitTermination()

    def ledger(self) -> DataFrame:
        """Return every row processed so far, with the ``first_id`` stored in the state for its key.

        ``other_text`` is null except on a key collision, where the row's text differs from that of
        the first document.
        """
        return TableStore(self._spark, self._folder).read("ledger")

    def report(self) -> DataFrame:
        """Return the deduplication result for each input row.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and
        ``locator``. Each duplicate group keeps the row with the smallest id, regardless of arrival
        order. Null ids sort last, and ties are broken by file path and row index. Extra source
        columns are ignored, and empty files produce no rows.
        """
        ledger_df = self.ledger()
        group_keys = ["key", "other_text"]
        groups = ledger_df.groupBy(*group_keys).agg(
            expr("min(struct(doc_id IS NULL, doc_id, locator)) AS keep"),
            expr("count(*) AS group_size"),
        )
        return join_group_summary(ledger_df, groups, group_keys).selectExpr(
            "doc_id",
            "keep.doc_id AS keep_id",
            "group_size",
            "locator = keep.locator AS kept",
            "text_sha256",
            "locator",
        )

    def kept_rows(self) -> DataFrame:
        """Return the source rows that :meth:`report` marks as kept, with all their columns."""
        source_df = self._spark.read.parquet(self._feed)
        rows = source_df.select(_locator(source_df), struct("*").alias("row"))
        return rows.join(self.report().where("kept"), "locator", "semi").select("row.*")

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self._spark):
            # Evaluating the batch updates the state, so even a replayed batch must be materialized.
            rows = materialize(batch_df, self._spark)
            store = TableStore(self._spark, self._folder)
            if batch_id <= store.notes.get("batch", -1):
                return
            first_seen = rows.where("first IS NOT NULL").select("key", "first")
            matched = materialize(
                join_group_summary(
                    rows.where("first IS NULL").drop("first"), first_seen, "key"
                )
            )
            write_table = store.append if store.version else store.write
            write_table(
                "ledger", _verify_matches(matched, materialize(self._fetch(matched)))
            )
            store.commit(batch=batch_id)

    def _fetch(self, matched: DataFrame) -> DataFrame:
        """Read both texts of each candidate pair, scanning only the files that contain them."""
        candidates = matched.where("locator != first.locator")
        locators = candidates.selectExpr(
            "explode(array(locator, first.locator)) AS locator"
        ).distinct()
        paths = [
            _uri_to_path(row.file)
            for row in locators.select("locator.file").distinct().collect()
        ]
        if not paths:
            return locators.withColumn("text", lit(""))
        source_df = self._spark.read.schema(self._schema).parquet(*paths)
        texts = source_df.select(_locator(source_df), "text").join(
            locators, "locator", "semi"
        )
        return texts.withColumn("text", _normalize_whitespace())


def deduplicate(docs: DataFrame) -> StreamingDeduplicator:
    """Stream all of ``docs`` through a new deduplicator in scratch space.

    A plain Parquet read is streamed from its source files; any other input is staged first.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "dedup")
    source_path = _get_parquet_source(docs)
    if source_path is None:
        source_path = f"{folder}/feed"
        docs.write.parquet(source_path)
    deduplicator = StreamingDeduplicator(spark, source_path, folder)
    deduplicator.catch_up()
    return deduplicator


def _verify_matches(matched: DataFrame, texts: DataFrame) -> DataFrame:
    columns = ["doc_id", "locator", "text_sha256", "key", "first.doc_id AS first_id"]
    originals = texts.selectExpr("locator AS original", "text AS original_text")
    candidates = matched.where("locator != first.locator").join(texts, "locator")
    candidates = candidates.join(originals, expr("first.locator = original"))
    compared = candidates.selectExpr(
        *columns, "nullif(text, original_text) AS other_text"
    )
    return compared.union(
        matched.where("locator = first.locator").selectExpr(*columns, "NULL")
    )


def _normalize_whitespace() -> Column:
    # Single spaces are already normalized; skipping them saves a replacement for nearly every word.
    pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return regexp_replace(coalesce("text", lit("")), pattern, " ")


def _locator(source_df: DataFrame) -> Column:
    metadata = source_df.metadataColumn("_metadata")
    locator = struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )
    return locator.alias("locator")


def _uri_to_path(uri: str) -> str:
    return _escape_glob(unquote(uri))


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def _get_parquet_source(docs: DataFrame) -> str | None:
    """Return a source glob if ``docs`` is a plain read of one Parquet path, otherwise None."""
    plan = docs._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    root_paths = plan.relation().location().rootPaths()
    if root_paths.size() != 1 or not docs.inputFiles():
        return None
    # File streams accept a directory or glob but not a single file; braces make any name a glob.
    parent, name = _escape_glob(root_paths.head().toString()).rsplit("/", 1)
    pattern = f"{parent}/{{{name}}}"
    return (
        pattern
        if docs.sparkSession.read.parquet(pattern).schema == docs.schema
        else None
    )
