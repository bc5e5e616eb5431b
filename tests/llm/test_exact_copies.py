"""Exact copies against grouping in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from paceline.llm.exact_copies import OwnerTrie, exact_copies, without_copies


def odd_rows():
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice("ab") for _ in range(rng.randrange(5)))) for i in range(60)]
    rows += [(100 + i, "long é " * 3000 + str(i % 3)) for i in range(9)]
    rows += [(200, None), (201, ""), (None, "only without id"), (None, "only without id"), (None, "ab"), (5, rows[5][1]), (5, "other")]
    return rows + [(300, "twice"), (300, "twice"), (299, "twice"), (-(2**63), "least id"), (0, "least id"), (301, "ab\0"), (302, "ab\0")]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_equals_grouping(spark, keep):
    rows = odd_rows()
    docs = spark.createDataFrame([(d, t, 1, 2) for d, t in rows], "doc_id long, text string, size int, owner int").repartition(6)
    found = exact_copies(docs, keep=keep).collect()
    groups = defaultdict(list)
    for d, t in rows:
        groups[hashlib.sha256((t or "").encode()).hexdigest()].append(d)
    best = {k: (min if keep == "smallest" else max)((d for d in v if d is not None), default=None) for k, v in groups.items()}
    assert Counter((r.doc_id, r.text_sha256) for r in found) == Counter((d, k) for k, v in groups.items() for d in v)
    assert all((r.keep_id, r.group_size) == (best[r.text_sha256], len(groups[r.text_sha256])) for r in found)
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)
    left = without_copies(docs, keep=keep)
    assert left.columns == docs.columns
    assert sorted(((r.doc_id, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in left.collect()), key=repr) == sorted(((r.doc_id, r.text_sha256) for r in kept), key=repr)


def test_trie_holds_only_the_open_path():
    trie, out = OwnerTrie(), []
    for i, text in enumerate(sorted([b"a", b"ab", b"abc", b"abd", b"b", b"b", b"", b"ba" * 99])):
        out += trie.insert(text, i, 1, 1)
        assert len(trie.path) <= 5
    out += trie.close(-1)
    assert sorted(t for t, *_ in out) == sorted({b"a", b"ab", b"abc", b"abd", b"b", b"", b"ba" * 99})
    assert next(r for r in out if r[0] == b"b")[2] == 2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_copies(docs).collect() == [] and without_copies(docs).collect() == []
