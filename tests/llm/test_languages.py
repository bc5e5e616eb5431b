"""Languages of documents and words: accuracy on texts not learned from, and exact messages."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from paceline.llm import languages
from paceline.llm.languages import LanguageModel, WORDS, document_languages_job, fit_languages, label_languages, messages, word_probabilities


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return fit_languages(spark.read.parquet(f"{medium_dir}/documents.parquet").where("doc_id % 2 = 0"), sample_docs=60)


def test_held_out_accuracy(spark, medium_dir):
    found = document_languages_job(spark, medium_dir).join(spark.read.parquet(f"{medium_dir}/documents.parquet"), "doc_id")
    rows = found.where("held_out and lang is not null").collect()
    assert len(rows) > 150 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_code_switched_text(spark, medium_dir, model):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").where("doc_id % 2 = 1 and n_chars > 600").collect()
    texts = {language: next(r.text for r in docs if r.lang == language) for language in ("en", "de", "fr")}
    words = [(language, w) for language, text in texts.items() for w in WORDS.findall(text.lower())[:40]]
    first = np.zeros(len(words), bool)
    first[0] = True
    found = word_probabilities(model, model.scores([w for _, w in words]), first).argmax(1)
    assert np.mean([model.languages[k] == language for k, (language, _) in zip(found, words)]) > 0.9


def test_scores_do_not_depend_on_the_other_words(model):
    words = ["the", "a", "häuser", "𝒳yz", "rue", "x" * 3000]
    assert np.allclose(model.scores(words), np.concatenate([model.scores([w]) for w in words]))


def test_probabilities_equal_the_sum_over_all_paths():
    rng = np.random.default_rng(1)
    model = LanguageModel(["a", "b", "c"])
    model.moves = rng.normal(size=(3, 3))
    scores = rng.normal(size=(7, 3))
    first = np.array([True, False, False, False, False, True, False])
    expected = np.zeros((7, 3))
    for begin, end in ((0, 5), (5, 7)):
        for path in itertools.product(range(3), repeat=end - begin):
            weight = np.exp(sum(scores[begin + k, s] for k, s in enumerate(path)) + sum(model.moves[a, b] for a, b in itertools.pairwise(path)))
            for k, s in enumerate(path):
                expected[begin + k, s] += weight
    assert np.allclose(word_probabilities(model, scores, first), expected / expected.sum(1, keepdims=True))


def test_messages_over_many_rows():
    rng = np.random.default_rng(2)
    scores, moves, first = rng.random((2000, 3)), rng.random((3, 3)), rng.random(2000) < 0.001
    first[0] = True
    now, expected = None, []
    for score, fresh in zip(scores, first):
        now = (np.ones(3) if fresh else now @ moves) * score
        now = now / now.sum()
        expected.append(now)
    assert np.allclose(messages(scores, moves, first), expected)


def test_odd_rows(spark, model):
    rows = [(1, None, "x"), (1, "", "x"), (None, "12 ½ --", "x"), (2, "the " * 90_000, None), (3, "the and that", "x"), (3, "the and that", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = label_languages(docs, model)
    assert found.columns == ["doc_id", "text", "lang_pred", "score"]
    assert [r.lang_pred for r in found.collect()] == ["und", "und", "und", "en", "en", "en"]
    assert label_languages(docs.limit(0), model).collect() == []
    unlearned = fit_languages(spark.createDataFrame([(None, "a"), ("en", None)], "lang string, text string"))
    assert {r.lang_pred for r in label_languages(docs, unlearned).collect()} == {"und"}


def test_sample_of_different_texts_and_places(spark, monkeypatch):
    monkeypatch.setattr(languages, "fit", lambda samples: samples)
    rows = [("en", f"copy {k % 3}") for k in range(300)] + [("en", f"text {k}") for k in range(20)]
    chosen = fit_languages(spark.createDataFrame(rows, "lang string, text string"), sample_docs=23)
    assert sorted(chosen) == sorted(set(rows))
    rows = [("en", "header " * 1000 + f"{k} " + "body " * 1400) for k in range(40)]
    chosen = fit_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert len(chosen) == 40 and all(len(text) == languages.SAMPLE_CHARS for _, text in chosen)
    assert 5 < sum("body" in text for _, text in chosen) and 5 < sum("header" in text for _, text in chosen)
