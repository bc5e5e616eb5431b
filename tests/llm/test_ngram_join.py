"""Near-duplicate groups against comparing all pairs, and connected components."""

from __future__ import annotations

import random
import re

import pytest

from paceline.llm.components import components
from paceline.llm.ngram_join import PrefixTree, similar_documents

WORDS = r"[^\x20\x09-\x0D]+"


def shingles(text, n=5):
    words = re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def brute_force(rows, percent=75):
    sets = [shingles(t) for _, t in rows]
    ids = [float("inf") if d is None else d for d, _ in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i in range(len(rows)):
        least[find(i)] = min(least.get(find(i), float("inf")), ids[i])
    known = lambda x: None if x == float("inf") else x
    return sorted(((known(ids[i]), len(sets[i]), known(least[find(i)])) for i in range(len(rows))), key=repr)


def odd_rows():
    rng = random.Random(8)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(60))
    rows = []
    for _ in range(6):
        text = [word() for _ in range(rng.randrange(8, 90))]
        for _ in range(12):
            edited = list(text)
            for _ in range(rng.randrange(4)):
                edited[rng.randrange(len(edited))] = word()
            rows.append((rng.randrange(10**6), " ".join(edited[rng.randrange(3) :])))
    base = [word() for _ in range(200)]
    rows += [(10**6 + i, " ".join(base[i : i + 100])) for i in range(0, 90, 3)]  # a chain: neighbours link, the ends do not
    rows += [(0, None), (1, ""), (2, "\n"), (3, "Two words"), (4, "two  WORDS"), (5, "é É"), (6, "É é"), (None, "two words"), (None, None)]
    return rows + [(None, "nobody else writes these very words"), (rows[0][0], rows[0][1]), (rows[0][0], "one id and two texts"), (9, "again " * 900), (8, "again " * 7)]


@pytest.mark.parametrize("tile", [4, 256])
def test_equals_all_pairs(spark, tile):
    rows = odd_rows()
    docs = spark.createDataFrame([(d, t, 1, 2) for d, t in rows], "doc_id long, text string, root int, class int").repartition(4)
    found = similar_documents(docs, tile=tile)
    assert sorted((tuple(r[:3]) for r in found.collect()), key=repr) == brute_force(rows)


def test_very_regular_words_differ(spark):
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    docs = spark.createDataFrame([(1, word), (2, word.translate({97: 98, 98: 97}))], "doc_id long, text string")
    assert sorted(r.component_id for r in similar_documents(docs).collect()) == [1, 2]


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_prefix_tree_finds_all_similar_sets():
    rng = random.Random(1)
    sets = [sorted(rng.sample(range(14), rng.randrange(1, 12))) for _ in range(200)]
    tree = PrefixTree(60)
    for i, items in enumerate(sets):
        expected = [j for j, other in enumerate(sets[:i]) if 100 * len({*items} & {*other}) >= 60 * len({*items} | {*other})]
        assert sorted(tree.similar(items)) == expected
        tree.insert(i, items)


def test_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(50), rng.randrange(50)) for _ in range(30)] + [(7, 7), (99, 99)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {x: x for link in links for x in link}
    for _ in range(len(links)):
        for a, b in links:
            expected[a] = expected[b] = min(expected[a], expected[b])
    assert found == {k: v for k, v in expected.items() if any(k in x and x[0] != x[1] for x in links)}
