"""Repeated passages against a brute-force search."""

from __future__ import annotations

import random
import re

import pytest

from paceline.llm.passages import remove_repeated_passages

WORDS = r"[^\x20\x09-\x0D]+"


def brute_force(rows, length):
    words = [(d, re.findall(WORDS, t or "")) for d, t in rows]
    first = {}
    for d, w in words:
        for i in range(len(w) - length + 1):
            key = tuple(w[i : i + length])
            first[key] = min(first.get(key, float("inf")), float("inf") if d is None else d)
    out = []
    for d, w in words:
        gone = [False] * len(w)
        for i in range(len(w) - length + 1):
            if first[tuple(w[i : i + length])] < (float("inf") if d is None else d):
                gone[i : i + length] = [True] * length
        out.append((d, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    return sorted(out, key=repr)


def odd_rows():
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "bé", "c", "dd", "e,", "日本", "G"]) + str(rng.randrange(40))
    passage = [word() for _ in range(40)]
    rows = [(i, " ".join(word() for _ in range(rng.randrange(60)))) for i in range(30)]
    for i in range(30, 60):
        at, n = rng.randrange(30), rng.randrange(3, 12)
        rows.append((i, "\n".join([word(), *passage[at : at + n], word(), *passage[:n], word()])))
    rows += [(60, None), (61, ""), (62, " \t\n"), (None, " ".join(passage)), (None, None), (5, rows[5][1]), (5, " ".join(passage[:9]))]
    rows += [(70, "x " * 500), (71, "x " * 30), (72, " ".join(passage)), (73, " ".join(passage * 300))]
    return rows


@pytest.mark.parametrize("length", [5, 7, 13])
def test_equals_brute_force(spark, length):
    rows = odd_rows()
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, kept string, id int").repartition(5)
    found = remove_repeated_passages(docs, length=length).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in found), key=repr) == brute_force(rows, length)
    for r in found:
        assert sum(x.stop - x.start for x in r.repeats) == r.n_removed


def test_very_regular_words_differ(spark):
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    rest = " ".join(f"w{k}" for k in range(12))
    docs = spark.createDataFrame([(1, f"{word} {rest}"), (2, f"{word.translate({97: 98, 98: 97})} {rest}")], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_passages(docs).collect()] == [0, 0]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).collect() == []
