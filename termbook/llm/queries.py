"""Queries that run each operator with production parameters on a directory of ``<table>.parquet``.

The tables are ``documents(doc_id, text, lang, source)``, ``labels(doc_id, quality, toxic)``,
``conversations(conv_id, turn, role, text)``, ``embeddings(vec_id, embedding)`` and
``pages(page_id, url)``. The public SQL constants are DuckDB reference versions of some queries.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, regexp_extract, size

from termbook.llm.chat import rotate_perspectives
from termbook.llm.exact_dedup import deduplicate
from termbook.llm.jaccard import jaccard_components
from termbook.llm.language import fit_language_model, identify_languages
from termbook.llm.mixing import MixtureConfig, mix_sources
from termbook.llm.packing import pack_by_retrieval
from termbook.llm.quality import fit_quality_model, score_quality
from termbook.llm.secret_scan import scan_secrets
from termbook.llm.top_k import quantize_embeddings, top_k_inner_products
from termbook.llm.url_filter import Rule, classify_urls
from termbook.operators.joins import join_group_summary

# Documents have no domain column, so length is a proxy for genre. Word count is used as token count.
_DOMAIN_SQL = """CASE WHEN octet_length(text) >= 8000 THEN 'long_form'
    WHEN octet_length(text) >= 1000 THEN 'article' ELSE 'note' END"""
_WORD_COUNT_SQL = r"regexp_count(coalesce(text, ''), r'[^\x20\x09-\x0D]+')"

PRETRAINING_MIX = MixtureConfig(
    levels=(_DOMAIN_SQL, "lang", "source"),
    tokens=_WORD_COUNT_SQL,
    weights={("article",): 60, ("long_form",): 33, ("note",): 7, ("*", "en"): 3},
    max_epochs=3,
)

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality with a model trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _fold_id(3) == 1
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents with a model trained on four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _fold_id(5) == 0
    return identify_languages(
        docs, fit_language_model(docs.where(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("stretches").alias("n_stretches"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingled AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)]) AS shingle
    FROM worded
), sized AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingled USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingled a JOIN shingled b USING (shingle) GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other
    FROM shared JOIN sized a ON a.doc_id = shared.doc_id JOIN sized b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sized JOIN reached USING (doc_id) GROUP BY ALL
"""


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized mixture with balanced sources, one row per sampled document and epoch."""
    metadata_df = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"{_DOMAIN_SQL} AS domain",
        "lang",
        "source",
        f"bigint({_WORD_COUNT_SQL}) AS n_tokens",
    )
    return mix_sources(
        metadata_df,
        replace(PRETRAINING_MIX, levels=MixtureConfig.levels, tokens="n_tokens"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return one row per chunk."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Pack ``docs`` using the 50k byte-level BPE vocabulary and list chunks with token checksums."""
    tokenizer_file = (
        f"{tokenizer_folder or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    return pack_by_retrieval(docs, tokenizer_file, end_id=1).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exact deduplication on all documents and report whether each is kept or dropped."""
    return (
        deduplicate(read_table(spark, data_dir, "documents")).report().drop("locator")
    )


EXACT_DUPLICATES_SQL = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM normalized WINDOW same AS (PARTITION BY text)
"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all documents for secrets, treating each as a repository owned by its source."""

    def build_spans_expr(findings_expr: str) -> str:
        span_expr = "concat_ws(':', f.kind, f.start, f.end)"
        return f"array_join(transform({findings_expr}, f -> {span_expr}), ',')"

    def build_count_exprs(field: str, *values: str) -> list[str]:
        return [
            f"bigint(size(filter(findings, f -> f.{field} = '{v}'))) AS n_{v}"
            for v in values
        ]

    docs = read_table(spark, data_dir, "documents")
    return scan_secrets(docs, repository="doc_id", owner="source").selectExpr(
        "doc_id",
        *build_count_exprs("kind", "assign", "access", "hex"),
        f"sha2({build_spans_expr('filter(findings, f -> f.certain)')}, 256) AS base_sha256",
        f"{build_spans_expr('findings')} AS spans",
        *build_count_exprs("verdict", "live", "shared", "example", "placeholder"),
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 matches by inner product for every 100th quantized embedding."""
    vectors_df = quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return top_k_inner_products(vectors_df.where("vec_id % 100 = 0"), vectors_df, k=10)


BEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, held.vec_id,
        list_inner_product(asked.vector, held.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors held ON asked.vec_id != held.vec_id WHERE asked.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using the allow/block rules and host reputation.

    A page is marked bad if its path ends in the id of a document labelled low quality or toxic.
    """
    doc_id = regexp_extract("url", r"^[^?#]*/(\d+)(\.\w+|/)?([?#]|$)", 1).try_cast(
        "long"
    )
    pages_df = read_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    labels_by_doc = (
        read_table(spark, data_dir, "labels")
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    bad_flags_df = labels_by_doc.agg(expr("max(greatest(1 - quality, toxic)) AS bad"))
    return classify_urls(
        join_group_summary(pages_df, bad_flags_df, "doc_id"), URL_RULES
    )


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
