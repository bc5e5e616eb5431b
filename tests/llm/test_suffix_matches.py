"""Repeated byte strings against a brute-force search, and the suffix order against sorting."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from paceline.llm import suffix_matches
from paceline.llm.suffix_matches import remove_repeated_strings, suffix_order


def brute_force(rows, length):
    last = float("inf")
    texts = [(last if d is None else d, (t or "").encode()) for d, t in rows]
    first = {}
    for d, t in texts:
        for i in range(len(t) - length + 1):
            first[t[i : i + length]] = min(first.get(t[i : i + length], last), d)
    out = []
    for d, t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if first[t[i : i + length]] < d:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((None if d == last else d, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=repr)


def odd_rows():
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("ab é日\n\0") for _ in range(n))
    shared = text(300)
    rows = [(i, text(rng.randrange(120))) for i in range(30)]
    for i in range(30, 60):
        at, n = rng.randrange(250), rng.randrange(10, 50)
        rows.append((i, text(9) + shared[at : at + n] + text(3) + shared[:n]))
    rows += [(60, None), (61, ""), (None, shared), (None, None), (5, rows[5][1]), (5, shared[20:90])]
    return rows + [(70, "x" * 900), (71, "x" * 60), (72, shared), (73, shared * 40)]


@pytest.mark.parametrize("length, anchor", [(8, 3), (20, 9), (50, 16)])
def test_equals_brute_force(spark, length, anchor):
    rows = odd_rows()
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, id int, keys string").repartition(5)
    found = remove_repeated_strings(docs, length=length, anchor=anchor).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, len(r.repeats), bytes(r.kept)) for r in found), key=repr) == brute_force(rows, length)


@pytest.mark.parametrize("symbols", [1, 2, 5, 3_000_000])
def test_suffix_order(symbols):
    rng = np.random.default_rng(symbols)
    for n in (1, 2, 3, 10, 500):
        for depth in (3, 7, 50):
            text = np.concatenate([rng.integers(1, symbols + 1, n), np.zeros(depth, np.int64)])
            order = suffix_order(text, depth)
            assert sorted(order) == list(range(len(text)))
            prefixes = [tuple(text[i : i + depth]) for i in order if i < n]
            assert prefixes == sorted(prefixes)


def test_empty_table(spark):
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_bucket_is_sorted_in_bounded_parts_of_compressed_text(monkeypatch):
    rng = random.Random(6)
    texts = ["".join(rng.choice("abcdefgh") for _ in range(20_000)) for _ in range(60)]
    docs = pa.record_batch({"id": pa.array(range(120), pa.int64()), "text": texts + texts})
    seeds = pa.Table.from_batches(list(suffix_matches._seeds(iter([docs]), 50, 16, 1)))
    keys = np.unique(suffix_matches.flat(seeds, "keys")).astype(np.int32)
    assert seeds.nbytes < 6 * len(suffix_matches.flat(seeds, "keys"))
    docs = docs.append_column("keys", pa.array([keys] * 120, pa.list_(pa.int32())))
    bucket = pa.Table.from_batches(list(suffix_matches._stretches(iter([docs]), 50, 16, 1)))
    sizes, order = [], suffix_matches.suffix_order
    monkeypatch.setattr(suffix_matches, "suffix_order", lambda text, depth: sizes.append(len(text)) or order(text, depth))
    found = suffix_matches._repeats(bucket, 50, 16)
    assert set(found["id"].to_pylist()) == set(range(60, 120))
    assert len(sizes) > 8 and max(sizes) < 2 * suffix_matches.PART_BYTES


def test_suffixes_that_are_equal_as_far_as_they_are_sorted():
    rng = np.random.default_rng(2)
    for _ in range(300):
        depth, size, symbols = rng.integers(1, 30), rng.integers(1, 80), rng.integers(1, 4)
        text = np.concatenate([rng.integers(1, symbols + 1, size), np.zeros(depth, np.int64)])
        order = suffix_order(text, depth)
        assert sorted(order) == list(range(len(text)))
        beginnings = [tuple(text[i : i + depth]) for i in order if i < size]
        assert beginnings == sorted(beginnings)
