"""Executor-side encryption of rows before writing, using a caller-supplied secret.

Consecutive rows are compressed into blocks, and each block is encrypted with AES-256-GCM.
Ciphertext does not compress, so encrypting individual rows or values would take many times the
space, and their lengths would leak values such as ``Fixed`` and ``Rolling``. The row count and
compressed length of each block remain visible.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    array,
    col,
    concat,
    expr,
    from_json,
    inline,
)
from pyspark.sql.types import StructField, StructType

_BLOCK_ROWS = 2048

# Each block is prefixed with its row count, which is plaintext but authenticated as AAD.
_COUNT_BYTES = 4

# JSON truncates timestamps to milliseconds by default.
_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}


class WrongSecretError(ValueError):
    """Raised when the secret does not match the one used to encrypt the data."""


class EncryptionKey:
    """An encryption key derived from a secret and a salt using scrypt."""

    def __init__(self, secret: str, salt: bytes | None = None) -> None:
        if not secret:
            raise ValueError("the secret must not be empty")
        self._salt = salt or secrets.token_bytes(16)
        key_material = hashlib.scrypt(
            secret.encode(), salt=self._salt, n=2**15, r=8, p=1, maxmem=2**26, dklen=64
        )
        self._key = key_material[:32]
        self._proof = key_material[32:]

    @classmethod
    def unlock(cls, key_info: Mapping[str, str], secret: str | None) -> EncryptionKey:
        """Re-derive the key for ``key_info``, rejecting a wrong secret before any row is read."""
        key = cls(secret, bytes.fromhex(key_info["salt"])) if secret else None
        if key is None or not hmac.compare_digest(key.lock["proof"], key_info["proof"]):
            raise WrongSecretError("the secret does not open this export")
        return key

    @property
    def lock(self) -> dict[str, str]:
        """The salt and verifier stored with the data to re-derive the key. Neither reveals it."""
        return {"salt": self._salt.hex(), "proof": self._proof.hex()}

    def column(self, spark: SparkSession) -> Column:
        """Return the key as a scalar subquery. Literals leak into query plans and event logs."""
        return spark.createDataFrame(pa.table({"key": [self._key]})).scalar()


def encrypt_rows(df: DataFrame, key: EncryptionKey) -> DataFrame:
    """Encrypt ``df`` into blocks in a single binary column, ``sealed``, preserving row order.

    Encryption is randomized, so identical blocks produce different ciphertexts.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_ROWS):
                block = batch.slice(start, _BLOCK_ROWS)
                buffer = pa.BufferOutputStream()
                with pa.ipc.new_stream(buffer, block.schema, options=options) as writer:
                    writer.write_batch(block)
                count = len(block).to_bytes(_COUNT_BYTES, "big")
                yield pa.record_batch(
                    {"count": [count], "block": [buffer.getvalue().to_pybytes()]}
                )

    blocks_df = df.toDF(*_compact_schema(df.schema).names).mapInArrow(
        serialize_blocks, "count binary, block binary"
    )
    ciphertext = aes_encrypt("block", key.column(df.sparkSession), aad=col("count"))
    return blocks_df.select(concat("count", ciphertext).alias("sealed"))


def unprotect(sealed: DataFrame, key: EncryptionKey, schema: StructType) -> DataFrame:
    """Decrypt the output of :func:`encrypt_rows`. The read fails if a block was tampered with."""

    def deserialize_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        for batch in batches:
            for block in batch["block"]:
                yield from pa.ipc.open_stream(block.as_py(), options=options)

    count = expr(f"substring(sealed, 1, {_COUNT_BYTES})")
    ciphertext = expr(f"substring(sealed, {_COUNT_BYTES + 1})")
    block = aes_decrypt(ciphertext, key.column(sealed.sparkSession), aad=count).alias(
        "block"
    )
    return (
        sealed.select(block)
        .mapInArrow(deserialize_blocks, _compact_schema(schema))
        .toDF(*schema.names)
    )


def count_encrypted_rows(sealed: DataFrame) -> DataFrame:
    """Sum the block counts from :func:`encrypt_rows` into one ``row_count``. No key is needed."""
    count_sql = f"bigint(conv(hex(substring(sealed, 1, {_COUNT_BYTES})), 16, 10))"
    return sealed.selectExpr(f"coalesce(sum({count_sql}), 0) AS row_count")


def unprotect_single_rows(
    sealed: DataFrame, key: EncryptionKey, schema: StructType
) -> DataFrame:
    """Decrypt legacy exports that encrypt each row separately as JSON. See :func:`unprotect`."""
    plaintext = aes_decrypt("sealed", key.column(sealed.sparkSession)).cast("string")
    row = from_json(plaintext, _compact_schema(schema), {"mode": "FAILFAST"})
    return sealed.select(inline(array(row))).toDF(*schema.names)


def _compact_schema(schema: StructType) -> StructType:
    """Replace field names with their positions to avoid repeating the names in serialized data."""
    return StructType(
        [StructField(str(i), field.dataType) for i, field in enumerate(schema)]
    )
