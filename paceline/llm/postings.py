"""Which documents share a key: postings dealt out by key as packed arrays.

A posting is a 64-bit key (the fingerprint of an n-gram or a passage) and the
document that has it. A corpus has nearly as many as it has words, so each chunk of
documents packs its postings into one row per bucket of keys. Spark shuffles and
groups these few rows, and a task sorts its bucket's keys as plain arrays. A key
that every document has adds one posting per document and chunk to a bucket that
holds thousands of keys; pairs of documents are never formed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.rolling import mixed

POSTINGS = "bucket int, ids array<long>, counts array<int>, keys array<long>"
#: The same, compressed.
SMALL_POSTINGS = "bucket int, ids binary, counts binary, keys binary"

#: Buckets for each shuffle partition, so that partitions get even shares.
BUCKETS_PER_PARTITION = 4


def bucket_count(spark: SparkSession) -> int:
    return BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def starts_of_runs(*columns: np.ndarray) -> np.ndarray:
    """Where the values of any of the columns change, the first position included."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    changes = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.concatenate([[0], np.flatnonzero(changes) + 1])


def lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """Lists of consecutive values that begin at `starts`."""
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values))


def compact(values: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """Lists as `lists` makes them, each compressed. The first bytes of all numbers stand together, then the second ones, and so on."""
    width, ends = values.itemsize, np.append(starts[1:], len(values))
    parts = [values[a:b].view(np.uint8).reshape(-1, width).T.tobytes() for a, b in zip(starts.tolist(), ends.tolist())]
    head = width.to_bytes(1, "little")
    return pa.array([head + len(p).to_bytes(4, "little") + pa.compress(p, "zstd", asbytes=True) for p in parts], pa.binary())


def numbers(part: bytes) -> np.ndarray:
    """A list that `compact` has compressed."""
    width, size = part[0], int.from_bytes(part[1:5], "little")
    data = np.frombuffer(pa.decompress(part[5:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(data.reshape(width, -1).T).view(f"i{width}").ravel()


def packed(ids: np.ndarray, rows: np.ndarray, keys: np.ndarray, buckets: int, small: bool = False, **notes: np.ndarray) -> pa.RecordBatch:
    """Postings of a chunk, one row per bucket. rows: for each key, the position of its document in ids.

    notes: more columns with a number for each document, dealt out as the ids are.
    small: compress the columns, and keep only the lower half of each key, which suits a
    search that compares what it finds; the upper half has chosen the bucket.
    """
    bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.uint16 if buckets < 1 << 16 else np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket, rows, keys = bucket[order], rows[order], keys[order]
    documents = starts_of_runs(bucket, rows)
    groups = starts_of_runs(bucket[documents])
    column, keys = (compact, keys.astype(np.uint32).view(np.int32)) if small else (lists, keys.view(np.int64))
    counts = np.diff(np.append(documents, len(keys))).astype(np.int32)
    return pa.record_batch(
        [
            pa.array(bucket[documents][groups], pa.int32()),
            column(ids[rows[documents]], groups),
            column(counts, groups),
            column(keys, documents[groups]),
            *(column(note[rows[documents]], groups) for note in notes.values()),
        ],
        names=["bucket", "ids", "counts", "keys", *notes],
    )


def flat(table: pa.Table, name: str) -> np.ndarray:
    """All values of a column of lists, compressed or not."""
    if pa.types.is_binary(table[name].type):
        return np.concatenate([np.zeros(0, np.int64), *map(numbers, table[name].to_pylist())])
    return np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy(zero_copy_only=False) for c in table[name].chunks)]).astype(np.int64)


def unpacked(bucket: pa.Table, *notes: str) -> tuple[np.ndarray, ...]:
    """The postings of a bucket: documents, keys, and what is noted of each document."""
    counts = flat(bucket, "counts")
    return np.repeat(flat(bucket, "ids"), counts), flat(bucket, "keys").view(np.uint64), *(np.repeat(flat(bucket, n), counts) for n in notes)


def _sharing(earlier: bool, kind: type) -> Callable[[pa.Table], pa.Table]:
    def find(bucket: pa.Table) -> pa.Table:
        ids, keys = unpacked(bucket)
        order = np.argsort(keys)
        ids, keys = ids[order], keys[order]
        starts = starts_of_runs(keys)
        sizes = np.diff(np.append(starts, len(keys)))
        least = np.minimum.reduceat(ids, starts)
        if earlier:
            found = ids > np.repeat(least, sizes)
        else:
            found = np.repeat(np.maximum.reduceat(ids, starts) > least, sizes)
        ids, keys = ids[found], keys[found]
        order = np.argsort(ids, kind="stable")
        ids, keys = ids[order], keys[order]
        starts = starts_of_runs(ids)
        return pa.table({"id": ids[starts], "keys": lists(keys.view(np.int64).astype(kind), starts)})

    return find


def shared_keys(postings: DataFrame, earlier: bool = False) -> DataFrame:
    """For each document, its keys that another document has too: (id, keys).

    With earlier, only keys that a document with a smaller id has. Small postings give the
    lower halves of keys.
    """
    small = dict(postings.dtypes)["keys"] == "binary"
    found = postings.groupBy("bucket").applyInArrow(_sharing(earlier, np.int32 if small else np.int64), f"id long, keys array<{'int' if small else 'long'}>")
    return found.groupBy("id").agg(F.flatten(F.collect_list("keys")).alias("keys"))


def held(rows: np.ndarray, keys: np.ndarray, own: pa.ListArray) -> np.ndarray:
    """Whether the list of each key's row has the key, or its lower half if the lists hold halves; a null list has none."""
    sizes = own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    if not sizes.any():
        return np.zeros(len(keys), bool)
    salt = mixed(np.arange(1, len(own) + 1, dtype=np.uint64))
    listed = own.flatten().to_numpy(zero_copy_only=False)
    listed, keys = (listed.view(np.uint32), keys.astype(np.uint32)) if listed.itemsize == 4 else (listed.view(np.uint64), keys)
    listed = np.repeat(salt, sizes) ^ listed
    out = sizes[rows] > 0
    out[out] = np.isin(salt[rows[out]] ^ keys[out], listed)
    return out
