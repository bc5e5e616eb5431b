"""Repeated passages: remove what an earlier document already says, word by word.

Seed and extend. Seeds are winnowed anchors: of every passage of `length` words, the
n-gram with the least fingerprint, so equal passages have the same anchor. Documents
meet on their anchors; anchors of one document alone end there, which leaves most of
a corpus out of all later steps. Around each shared anchor the match is extended to
both sides, to every passage of `length` words that chose this anchor, and each of
these is looked up among the same extensions in all other documents. Adjoining
matches join into maximal repeats.

No pair of documents is formed, so a passage that a third of all documents share
costs as many postings as it has occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.postings import POSTINGS, bucket_count, held, lists, packed, shared_keys
from paceline.llm.rolling import Rolling, Words, anchors, chunks, least_grams, remaining
from paceline.llm.tables import id_key, own_id, read_corpus_table

#: Words in a seed; shorter seeds are fewer but meet by chance more often.
SEED_WORDS = 5

CLEANED = "id long, n_words long, repeats array<struct<start:long,stop:long>>, kept string"


def _seeds(batches: Iterator[pa.RecordBatch], length: int, seed: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        words = Words(batch["text"])
        grams = Rolling(words.hashes).grams(seed)
        at = anchors(grams, remaining(words.first), seed, length)
        yield packed(batch["id"].to_numpy(), words.rows[at], grams[at], buckets)


def _extensions(batches: Iterator[pa.RecordBatch], length: int, seed: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        words = Words(batch["text"])
        rolling, rows = Rolling(words.hashes), words.rows
        chosen = least_grams(rolling.grams(seed), seed, length)
        whole = np.flatnonzero(remaining(words.first)[: len(chosen)] >= length)
        at = whole[held(rows[whole], chosen[whole], batch["keys"])]
        yield packed(batch["id"].to_numpy(), rows[at], rolling.grams(length)[at], buckets)


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of `total` items lie in a stretch of `length` items that begins at one of `starts`."""
    depth = np.zeros(total + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + length, -1)
    return np.cumsum(depth[:-1]) > 0


def stretches(marked: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """For each row, the maximal runs of marked items, counted from the row's first item."""
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    before = np.concatenate([[False], marked[:-1] & (rows[1:] == rows[:-1])]) if len(marked) else marked
    after = np.append(marked[1:] & (rows[1:] == rows[:-1]), False) if len(marked) else marked
    starts, stops = np.flatnonzero(marked & ~before), np.flatnonzero(marked & ~after) + 1
    base = first[rows[starts]]
    offsets = np.searchsorted(starts, first)
    runs = pa.StructArray.from_arrays([pa.array(starts - base, pa.int64()), pa.array(stops - base, pa.int64())], ["start", "stop"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs)


def _joined(words: Words, keep: np.ndarray) -> pa.Array:
    """For each row, its kept words with one space between them."""
    kept, rows = np.flatnonzero(keep), words.rows[keep]
    starts = words.starts[kept]
    sizes = words.ends[kept] - starts
    spaced = np.append(rows[1:] == rows[:-1], False) if len(rows) else np.zeros(0, bool)
    pieces = sizes + spaced
    ends = np.cumsum(pieces)
    data = np.append(words.data, np.uint8(0x20))[np.repeat(starts - ends + pieces, pieces) + np.arange(pieces.sum())]
    data[ends[spaced] - 1] = 0x20
    offsets = np.append(0, ends)[np.searchsorted(rows, np.arange(len(words.first)))]
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _cleaned(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        words = Words(batch["text"])
        passages = Rolling(words.hashes).grams(length)
        whole = np.flatnonzero(remaining(words.first)[: len(passages)] >= length)
        at = whole[held(words.rows[whole], passages[whole], batch["keys"])]
        repeated = covered(at, length, len(words.starts))
        yield pa.record_batch(
            [batch["id"], pa.array(np.diff(words.first)), stretches(repeated, words.first), _joined(words, ~repeated)],
            names=["id", "n_words", "repeats", "kept"],
        )


def remove_repeated_passages(
    docs: DataFrame, length: int = 13, seed: int = SEED_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove each word inside a passage of `length` words that a document with a smaller id has too.

    Words are runs of characters other than the space and U+0009 to U+000D; case and
    punctuation count. Passages are judged on the texts as given, not on what is left.

    Returns one row per input row: the id column, n_words, n_removed, repeats (the
    maximal removed runs as word positions [start, stop)) and kept (the other words,
    one space between them). A null or empty text has no words and an empty `kept`. A
    row without an id counts as later than all others. Rows that repeat an id are each
    judged against smaller ids only. Other columns are not read.
    """
    buckets = bucket_count(docs.sparkSession)
    texts = docs.select(id_key(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    seeds = texts.mapInArrow(partial(_seeds, length=length, seed=seed, buckets=buckets), POSTINGS)
    seeded = texts.join(shared_keys(seeds), "id")
    extended = seeded.mapInArrow(partial(_extensions, length=length, seed=seed, buckets=buckets), POSTINGS)
    cleaned = texts.join(shared_keys(extended, earlier=True), "id", "left").mapInArrow(partial(_cleaned, length=length), CLEANED)
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, run: n + run["stop"] - run["start"])
    return cleaned.select(own_id("id").alias(id_col), "n_words", removed.alias("n_removed"), "repeats", "kept")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 13-word passages of earlier documents, with a digest of what is kept."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), F.size("repeats").alias("n_repeats"))
