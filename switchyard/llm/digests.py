"""Digests of rows that follow one another."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa

from pyspark.sql import DataFrame

NOTHING_SHA256 = hashlib.sha256().hexdigest()


def joined_sha256(rows: DataFrame, key: str, value: str, separator: str) -> DataFrame:
    """For each key, the SHA-256 of its values joined by a separator: columns key and sha256.

    The rows of a key must follow one another in one partition, in the order wanted. They are hashed
    one by one, so a key of any size takes no memory. Null values count as empty.
    """
    mark = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for k, v in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                if digest is None or k != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = k, hashlib.sha256()
                else:
                    digest.update(mark)
                digest.update(v or b"")
            yield as_batch(done, batch.schema[0].type)
        if digest is not None:
            yield as_batch([(current, digest.hexdigest())], batch.schema[0].type)

    def as_batch(done: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        keys, digests = zip(*done) if done else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(keys, key_type), pa.array(digests, pa.string())], ["key", "sha256"])

    key_type = rows.schema[key].dataType.simpleString()
    return rows.select(key, value).mapInArrow(run, f"key {key_type}, sha256 string").toDF(key, "sha256")
