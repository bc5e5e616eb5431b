"""Benchmark leaks against edit distances computed cell by cell."""

from __future__ import annotations

import random

from paceline.llm.benchmark_leaks import Item, LeakFinder, benchmark_leaks, plain, without_leaks


def least_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
    return min(row)


def edited(rng, text, count):
    chars = list(text)
    for _ in range(count):
        at = rng.randrange(len(chars))
        chars[at] = rng.choice(["", "x", chars[at] + "y"])
    return "".join(chars)


def test_equals_edit_distance():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcd") for _ in range(rng.randrange(1, 8)))
    items = [(k, plain(" ".join(word() for _ in range(20)))) for k in range(20)]
    finder = LeakFinder(items, 0.1)
    for number, item in items:
        for count in range(0, 14, 2):
            text = plain(" ".join(word() for _ in range(9)) + " " + edited(rng, item, count) + " " + " ".join(word() for _ in range(9)))
            assert Item(0, item, 0.1).nearest(text)[0] == least_distance(item, text)
            expected = {k for k, other in items if least_distance(other, text) <= int(0.1 * len(other))}
            assert {leak[0] for leak in finder.leaks(text)} == expected


def test_tables(spark):
    item = "Which of these rivers, the longest of its continent, flows north into the sea?"
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (None, "x" * 99), (3, "short"), (4, "")], "item_id long, text string")
    rows = [
        (1, "Before. " + item.upper() + " After."), (2, item.replace("longest", "largest").replace(" ", "\n")), (3, "short"), (4, None), (5, ""),
        (6, item[:40]), (10, "It is Short, they say."), (11, "a shorter one"), (None, item), (1, "again " + item), (7, "words " * 50_000 + item), (8, "x" * 99), (9, item[::-1]),
    ]
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, item string")
    found = benchmark_leaks(docs, benchmark)
    assert sorted((r.doc_id or 0, r.item) for r in found.collect()) == [(0, 1), (1, 1), (1, 1), (2, 1), (3, 3), (7, 1), (10, 3)]
    clean = without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [4, 5, 6, 9, 11]
    assert benchmark_leaks(docs.limit(0), benchmark).collect() == []
    assert benchmark_leaks(docs, benchmark.limit(0)).collect() == [] and without_leaks(docs, benchmark.limit(0)).count() == len(rows)
