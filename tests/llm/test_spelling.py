"""Spelling variants against generating and looking up all edits in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from paceline.llm.spelling import LETTERS, corpus_words, spelling_variants, vocabulary

ALPHABET = [*map(chr, LETTERS)]


def edits(word):
    found = {word[:p] + word[p + 1 :] for p in range(len(word))}
    found |= {word[:p] + a + word[p + k :] for p in range(len(word) + 1) for a in ALPHABET for k in (0, 1)}
    return found - {word}


def variants(counts, ratio=10):
    near = {w: [v for v in edits(w) if v in counts] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and counts[v] >= ratio * counts[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(13)
    found = {"".join(rng.choice("abéz") for _ in range(rng.randrange(1, 6))): rng.choice([1, 2, 3, 30, 400, 5000]) for _ in range(400)}
    # Made up for the test: a chain of ever more usual forms, doubled letters, a tie and a very long word.
    chain = {"separatee": 2, "separate": 30, "seperate": 400, "desperate": 9, "bookeeper": 1, "bookkeeper": 10}
    return found | chain | {"colour": 1, "colours": 50, "coloura": 50, "x" * 300: 1, "x" * 301: 10}


@pytest.mark.parametrize("slice_words", [1 << 22, 100])
def test_equals_all_edits(spark, counts, slice_words):
    rows = spark.createDataFrame([(w, n, 1, "x") for w, n in counts.items()], "word string, n long, near int, length string")
    found = spelling_variants(rows, slice_words=slice_words)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(variants(counts), key=repr)


def test_words_of_texts(spark):
    texts = ["Straße, ÉCOLE naïve_x 12ab", None, "", "a" * 100_000 + " ok", "Ωmega İab ab"]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)] + [(None, "No Id", "w")], "doc_id long, text string, word string")
    words = corpus_words(docs, least_length=2)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    expected = Counter(run.translate(lower) for t in [*texts, "No Id"] for run in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(run) > 1)
    assert {r.word: r.n for r in vocabulary(words, 1).collect()} == expected
    assert {r.word: r.n for r in vocabulary(words).collect()} == {w: n for w, n in expected.items() if n > 1}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "word string, n long"), ratio=1)
