"""Repeated strings of bytes, found by sorting suffixes with a difference cover.

Only a string near a winnowed anchor that another document has too can repeat, so
anchors meet first, and the stretches around shared ones are dealt out by anchor: all
places where a string of `length` bytes occurs lie in one bucket. Each task joins the
distinct stretches of its bucket and sorts their suffixes: those at positions 1 and 2
modulo 3 by their first three symbols, whose ranks form the text of the next level,
until the ranks cover `length` bytes; the others follow from these in one merge.
Strings that repeat are then neighbours with equal prefixes.

A full suffix array of the corpus would need several sorts of 16 bytes or more for
each byte of text; this way only text that may repeat is sorted. A task sorts its bucket
in parts of whole anchors, so its memory does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.passages import stretches
from paceline.llm.postings import SMALL_POSTINGS, bucket_count, compact, flat, held, lists, numbers, packed, shared_keys, starts_of_runs
from paceline.llm.rolling import CHUNK_BYTES, Rolling, anchors, byte_values, chunks, least_grams, remaining, text_bytes
from paceline.llm.tables import id_key, own_id, read_corpus_table

#: Bytes in an anchor; shorter anchors are fewer but meet by chance more often.
ANCHOR_BYTES = 16
#: Bytes of text sorted at once, to the end of an anchor's stretches; larger parts leave the processor's cache.
PART_BYTES = 1 << 17

STRETCHES = "bucket int, size long, texts binary, lengths binary, which binary, ids binary, marks binary, starts binary"
CLEANED = "id long, n_bytes long, repeats array<struct<start:long,stop:long>>, kept binary"


def _ranked(columns: list[np.ndarray]) -> np.ndarray:
    """Dense ranks, from 1, of rows of non-negative numbers; equal rows share a rank."""
    if max((int(c.max()) for c in columns if len(c)), default=0) < 1 << 21:
        key = columns[0] << 42 | columns[1] << 21 | columns[2]
        order = np.argsort(key)
        starts = starts_of_runs(key[order])
    else:
        order = np.lexsort(columns[::-1])
        starts = starts_of_runs(*(c[order] for c in columns))
    names = np.zeros(len(order), np.int64)
    names[starts] = 1
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(names)
    return ranks


def _merged(before: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of two sorted sequences in their merger. before: for each item of the first, how many of the `count` others precede it.

    Only items that are equal as far as they are sorted can disagree on that, and these may stand in any order.
    """
    before = np.maximum.accumulate(before) if len(before) else before
    return np.arange(len(before)) + before, np.arange(count) + np.cumsum(np.bincount(before, minlength=count + 1))[:count]


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of a text in the order of their suffixes' first `depth` symbols at least.

    Symbols are non-negative, and the text ends with `depth` zeros that belong to no
    string of interest. Suffixes with equal first symbols are neighbours, in any order.
    """
    n = len(text)
    ahead = np.concatenate([text, np.zeros(3, np.int64)])
    ones, twos = np.arange(1, n, 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    names = _ranked([ahead[sample], ahead[sample + 1], ahead[sample + 2]])
    if depth > 3 and len(names) and names.max() < len(names):
        deeper = -(-depth // 3)
        gap = np.zeros(deeper, np.int64)
        order = suffix_order(np.concatenate([names[: len(ones)], gap, names[len(ones) :], gap]), deeper)
        order = order[(order < len(ones)) | ((order >= len(ones) + deeper) & (order < len(names) + deeper))]
        order = np.where(order < len(ones), order, order - deeper)
    else:
        order = np.argsort(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(order) + 1)

    # A suffix at 0 modulo 3 is a symbol and a ranked suffix. Merge these with the suffixes
    # at 1 by that key; the merged ranks then compare them with those at 2 the same way.
    count = n + 2
    key = lambda at, following: ahead[at] * count + following[at + 1]
    rest = np.arange(0, n, 3)
    keys = key(rest, rank)
    by_key = np.argsort(keys)
    rest, keys = rest[by_key], keys[by_key]
    first = order < len(ones)
    sample = sample[order]
    before = np.empty(len(order), np.int64)
    before[first] = np.searchsorted(keys, key(sample[first], rank))
    merged = np.zeros(n + 1, np.int64)
    for place, at in zip(_merged(before[first], len(rest)), (sample[first], rest)):
        merged[at] = place + 1
    before[~first] = np.searchsorted(key(rest, merged), key(sample[~first], merged))
    out = np.empty(n, np.int64)
    for place, at in zip(_merged(before, len(rest)), (sample, rest)):
        out[place] = at
    return out


def same_prefix(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether the string of `length` bytes at each position equals the one at the position before it in the order."""
    width = min(8, length)
    words = np.ndarray(len(data) - width + 1, f"V{width}" if width < 8 else np.uint64, data, strides=(1,))
    same = np.ones(max(0, len(order) - 1), bool)
    for at in sorted({*range(0, length - width, width), length - width}):
        part = words[order + at]
        same &= part[1:] == part[:-1]
    return same


def _seeds(batches: Iterator[pa.RecordBatch], length: int, anchor: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        data, first = text_bytes(batch["text"])
        grams = Rolling(byte_values(data)).grams(anchor)
        at = anchors(grams, remaining(first), anchor, length)
        yield packed(batch["id"].to_numpy(), np.searchsorted(first, at, "right") - 1, grams[at], buckets, small=True)


def _marks(rolling: Rolling, first: np.ndarray) -> np.ndarray:
    """A fingerprint of each whole text; it tells rows apart that repeat an id."""
    return rolling.stretch(first[:-1], first[1:]).view(np.int64).astype(np.int32)


def _pieces(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of several stretches, one after the other."""
    return data[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def _stretches(batches: Iterator[pa.RecordBatch], length: int, anchor: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """For each bucket of anchors, the distinct stretches whose strings chose a shared anchor, and where they occur."""
    for batch in chunks(batches):
        data, first = text_bytes(batch["text"])
        rolling, rows = Rolling(byte_values(data)), np.repeat(np.arange(len(first) - 1), np.diff(first))
        chosen = least_grams(rolling.grams(anchor), anchor, length)
        whole = np.flatnonzero(remaining(first)[: len(chosen)] >= length)
        # Neighbouring strings mostly choose the same anchor, which is looked up once.
        runs = starts_of_runs(rows[whole], chosen[whole])
        shared = held(rows[whole[runs]], chosen[whole[runs]], batch["keys"])
        at = whole[np.repeat(shared, np.diff(np.append(runs, len(whole))))]
        if not len(at):
            continue
        runs = starts_of_runs(at - np.arange(len(at)), chosen[at], rows[at])
        starts, sizes = at[runs], np.diff(np.append(runs, len(at))) + length - 1
        bucket = ((chosen[starts] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        _, one, which = np.unique(rolling.stretch(starts, starts + sizes), return_index=True, return_inverse=True)
        one, which = one[np.argsort(bucket[one], kind="stable")], np.argsort(np.argsort(bucket[one], kind="stable"))[which]
        order = np.argsort(bucket, kind="stable")
        ids, marks = batch["id"].to_numpy(), _marks(rolling, first)
        for k in np.unique(bucket):
            own = one[slice(*np.searchsorted(bucket[one], [k, k + 1]))]
            places = order[slice(*np.searchsorted(bucket[order], [k, k + 1]))]
            texts, row = _pieces(data, starts[own], sizes[own]).tobytes(), rows[starts[places]]
            places = {"lengths": sizes[own], "which": which[places] - np.searchsorted(bucket[one], k), "ids": ids[row], "marks": marks[row], "starts": starts[places] - first[row]}
            columns = [compact(v if name == "ids" else v.astype(np.int32), np.array([0])) for name, v in places.items()]
            yield pa.record_batch(
                [pa.array([k], pa.int32()), pa.array([len(texts)], pa.int64()), pa.array([pa.compress(texts, "zstd", asbytes=True)], pa.binary()), *columns],
                names=["bucket", "size", "texts", *places],
            )


def _distinct(bucket: pa.Table, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """The distinct stretches of a bucket in the order of their anchors: bytes, sizes and anchors; and which of them each place has."""
    lengths = [numbers(x) for x in bucket["lengths"].to_pylist()]
    before = np.cumsum([0, *map(len, lengths)])
    which = np.concatenate([numbers(x) + n for x, n in zip(bucket["which"].to_pylist(), before)])
    rows, found = np.cumsum(bucket["size"].to_numpy()) // CHUNK_BYTES, []
    cuts = [*starts_of_runs(rows), len(rows)]
    for start, stop in zip(cuts, cuts[1:]):
        part = bucket.slice(start, stop - start)
        data = b"".join(pa.decompress(t, size, "zstd", asbytes=True) for t, size in zip(part["texts"].to_pylist(), part["size"].to_pylist()))
        data, sizes = np.frombuffer(data, np.uint8), np.concatenate(lengths[start:stop]).astype(np.int64)
        rolling, ends = Rolling(byte_values(data)), np.cumsum(sizes)
        found.append((data, sizes, rolling.stretch(ends - sizes, ends), least_grams(rolling.grams(anchor), anchor, length)[ends - sizes]))
    data, sizes, prints, chosen = map(np.concatenate, zip(*found))
    _, one, same = np.unique(prints, return_index=True, return_inverse=True)
    order = np.argsort(chosen[one], kind="stable")
    one, place = one[order], np.argsort(order)
    return _pieces(data, (np.cumsum(sizes) - sizes)[one], sizes[one]), sizes[one], chosen[one], place[same][which]


def _least_owners(data: np.ndarray, sizes: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """For each string of `length` bytes in some stretches, the least owner of a stretch that has it."""
    # One text with a zero after each stretch; every symbol of a stretch is above zero.
    starts = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(len(data) + len(sizes) + length, np.int64)
    inside = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(len(data))
    text[inside] = data.astype(np.int64) + 1
    windows = sizes - length + 1
    at = _pieces(np.arange(len(text)), starts, windows)
    strings = np.full(len(text), -1)
    strings[at] = np.arange(len(at))
    order = suffix_order(text, length)
    order = order[strings[order] >= 0]
    padded = np.zeros(len(text), np.uint8)
    padded[inside] = data
    groups = starts_of_runs(np.cumsum(np.append(True, ~same_prefix(padded, order, length))))
    order, owners = strings[order], np.repeat(owner, windows)
    least = np.empty(len(at), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(owners[order], groups), np.diff(np.append(groups, len(order))))
    return least


def _repeats(bucket: pa.Table, length: int, anchor: int) -> pa.Table:
    """Runs of strings that an earlier document has: for each document, a mark, a start and a stop for each run."""
    data, sizes, chosen, which = _distinct(bucket, length, anchor)
    ids = flat(bucket, "ids")
    owner = np.full(len(sizes), np.iinfo(np.int64).max)
    np.minimum.at(owner, which, ids)

    # All places of a string have one anchor, so the stretches of different anchors are sorted apart.
    ends = np.cumsum(sizes)
    anchors_at = starts_of_runs(chosen)
    cuts = [*anchors_at[starts_of_runs(ends[anchors_at] // PART_BYTES)], len(sizes)]
    least = [_least_owners(data[ends[a] - sizes[a] : ends[b - 1]], sizes[a:b], owner[a:b], length) for a, b in zip(cuts, cuts[1:])]
    least, windows = np.concatenate(least), sizes - length + 1
    counts = windows[which]
    place = np.repeat(np.arange(len(which)), counts)
    offset = np.arange(len(place)) - np.repeat(np.cumsum(counts) - counts, counts)
    found = np.flatnonzero(least[(np.cumsum(windows) - windows)[which][place] + offset] < ids[place])
    if not len(found):
        return pa.table({"id": pa.array([], pa.int64()), "keys": pa.array([], pa.list_(pa.int32()))})
    place, at = place[found], flat(bucket, "starts")[place[found]] + offset[found]
    runs = starts_of_runs(place, at - np.arange(len(at)))
    stops = at[np.append(runs[1:], len(at)) - 1] + length
    place = place[runs]
    triples = np.stack([flat(bucket, "marks")[place], at[runs], stops], axis=1).astype(np.int32)
    order = np.argsort(ids[place], kind="stable")
    own = starts_of_runs(ids[place][order])
    return pa.table({"id": ids[place][order][own], "keys": lists(triples[order].ravel(), 3 * own)})


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        data, first = text_bytes(batch["text"])
        marks = _marks(Rolling(byte_values(data)), first)
        sizes = batch["keys"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        found = batch["keys"].flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, 3)
        row = np.repeat(np.arange(len(sizes)), sizes // 3)
        own = found[:, 0] == marks[row]
        row, found = row[own], found[own]
        depth = np.zeros(len(data) + 1, np.int64)
        np.add.at(depth, first[row] + found[:, 1], 1)
        np.add.at(depth, first[row] + found[:, 2], -1)
        repeated = np.cumsum(depth[:-1]) > 0
        offsets = np.append(0, np.cumsum(~repeated))[first].astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data[~repeated])])
        yield pa.record_batch([batch["id"], pa.array(np.diff(first)), stretches(repeated, first), kept], names=["id", "n_bytes", "repeats", "kept"])


def remove_repeated_strings(
    docs: DataFrame, length: int = 50, anchor: int = ANCHOR_BYTES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove each byte inside a string of `length` bytes that a document with a smaller id has too.

    Texts are their UTF-8 bytes, and strings are judged on the texts as given, not on what
    is left. A string never crosses documents.

    Returns one row per input row: the id column, n_bytes, n_removed, repeats (the maximal
    removed runs as byte positions [start, stop)) and kept (the other bytes; as a run may
    end inside a character, they need not be valid UTF-8). A null text is empty. A row
    without an id counts as later than all others, and rows that repeat an id are each
    judged against smaller ids only. Other columns are not read.
    """
    if anchor > length:
        raise ValueError("an anchor is no longer than the strings to find")
    buckets = bucket_count(docs.sparkSession)
    texts = docs.select(id_key(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    seeds = texts.mapInArrow(partial(_seeds, length=length, anchor=anchor, buckets=buckets), SMALL_POSTINGS)
    near = texts.join(shared_keys(seeds), "id").mapInArrow(partial(_stretches, length=length, anchor=anchor, buckets=buckets), STRETCHES)
    found = near.groupBy("bucket").applyInArrow(lambda bucket: _repeats(bucket, length, anchor), "id long, keys array<int>")
    found = found.groupBy("id").agg(F.flatten(F.collect_list("keys")).alias("keys"))
    cleaned = texts.join(found, "id", "left").mapInArrow(_cleaned, CLEANED)
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, run: n + run["stop"] - run["start"])
    return cleaned.select(own_id("id").alias(id_col), "n_bytes", removed.alias("n_removed"), "repeats", "kept")


def repeated_strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 50-byte strings of earlier documents, with a digest of what is kept."""
    cleaned = remove_repeated_strings(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
