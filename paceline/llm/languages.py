"""Languages of texts, word by word, with a linear-chain conditional random field.

Each word has features: its beginning and end, the character n-grams inside it, and
whether the lexicon of a language has it. The model weighs them for each language, and
learned transitions say how readily a text goes over from one language to another, so
words of a code-switched text are labelled by what stands around them as well. Forward
and backward messages give each word's probability of each language; a document gets
the language with the largest mean.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from paceline.llm.rolling import chunks, mixed
from paceline.llm.tables import read_corpus_table
from paceline.llm.workers import lean

#: Label of a text without letters.
UNDETERMINED = "und"
#: Labelled documents to learn from, for each language, and characters of each.
SAMPLE_DOCS, SAMPLE_CHARS = 150, 2000
#: Weights for each language; features share them by hash.
FEATURES = 1 << 16
#: Words in a training sequence, and passes over all sequences.
SEQUENCE, EPOCHS = 32, 3
#: Words whose scores a worker remembers.
REMEMBERED = 200_000
#: Longer runs of letters are not learned from.
LONGEST = 40
#: Words that the messages cross in one step.
STRIDE = 256

WORDS = re.compile(r"[^\W\d_]+")


class LanguageModel:
    """Weights, transitions and lexicon of a conditional random field over words."""

    def __init__(self, languages: list[str]):
        self.languages, self.lexicon = languages, {}
        self.weights = np.zeros((FEATURES, len(languages)), np.float32)
        self.moves = np.zeros((len(languages), len(languages)))

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Features of all words, and the position of the word that has each.

        With marks around a word, the two and three characters at its ends are n-grams
        like those inside; four characters count at the ends only.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        chars = np.frombuffer("".join([f"^{word}$" for word in words]).encode("utf-32-le"), np.uint32).astype(np.uint64)
        owner = np.repeat(np.arange(len(words)), sizes)
        last = np.cumsum(sizes) - 1
        # A character has 21 bits at most, so two or three fit into one number.
        pairs = chars[:-1] << np.uint64(21) | chars[1:]
        triples = pairs[:-1] << np.uint64(21) | chars[2:]
        two, three = owner[:-1] == owner[1:], owner[:-2] == owner[2:]
        long = np.flatnonzero(sizes > 3)
        begin, end = last[long] - sizes[long] + 1, last[long] - 3
        ends = mixed(triples[np.concatenate([begin, end])]) + chars[np.concatenate([begin, end]) + 3]
        known = np.array([self.lexicon.get(word, -1) + 1 for word in words], np.uint64)
        keys = np.concatenate([pairs[two], triples[three], ends, known])
        return (mixed(keys) % np.uint64(FEATURES)).astype(np.int64), np.concatenate([owner[:-1][two], owner[:-2][three], long, long, np.arange(len(words))])

    def scores(self, words: list[str]) -> np.ndarray:
        """The weight of each language for each word."""
        features, owner = self.features(words)
        return np.stack([np.bincount(owner, weights[features], len(words)) for weights in self.weights.T], axis=1)


def messages(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Normalised forward messages of many texts, one after the other; first marks where a text begins.

    The words are laid out in rows of STRIDE that advance together: once with a message
    for each state a row may begin in, and, when these have settled how each row does
    begin, once more with that message.
    """
    count, states = scores.shape
    rows = -(-count // STRIDE)
    laid, begins = np.ones((rows * STRIDE, states)), np.zeros(rows * STRIDE, bool)
    laid[:count], begins[:count] = scores, first
    laid, begins = laid.reshape(rows, STRIDE, states), begins.reshape(rows, STRIDE)

    def advance(now: np.ndarray, step: int) -> np.ndarray:
        at = laid[:, step] if now.ndim == 2 else laid[:, step, None]
        fresh = begins[:, step].reshape(-1, *[1] * (now.ndim - 1))
        now = np.where(fresh, 1.0, now @ moves) * at
        return now / now.sum(tuple(range(1, now.ndim)), keepdims=True)

    across = np.broadcast_to(np.eye(states), (rows, states, states))
    for step in range(STRIDE):
        across = advance(across, step)
    now = np.full((rows, states), 1 / states)
    for k in range(1, rows):
        now[k] = now[k - 1] @ across[k - 1]
        now[k] /= now[k].sum()
    out = np.empty((rows, STRIDE, states))
    for step in range(STRIDE):
        now = out[:, step] = advance(now, step)
    return out.reshape(-1, states)[:count]


def word_probabilities(model: LanguageModel, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability of each language for each word, given its whole text."""
    likely = np.exp(scores - scores.max(1, keepdims=True)) + 1e-12
    moves = np.exp(model.moves - model.moves.max())
    last = np.append(first[1:], True)
    both = messages(likely, moves, first) * messages(likely[::-1], moves.T, last[::-1])[::-1] / likely
    return both / both.sum(1, keepdims=True)


def fit(samples: list[tuple[str, str]], seed: int = 0) -> LanguageModel:
    """Learn from (language, text) pairs, by stochastic gradients on the log-likelihood.

    Training sequences join stretches of different texts, so they switch languages as
    code-switched texts do.
    """
    rng = np.random.default_rng(seed)
    model = LanguageModel(sorted({language for language, _ in samples}))
    number = {language: k for k, language in enumerate(model.languages)}
    texts = [(number[language], [word for word in WORDS.findall(text.lower()) if len(word) <= LONGEST]) for language, text in samples]
    spread = defaultdict(Counter)
    for language, words in texts:
        for word in set(words):
            spread[word][language] += 1
    for word, found in spread.items():
        language, most = found.most_common(1)[0]
        if most >= 5 and most >= 0.9 * found.total():
            model.lexicon[word] = language

    stretches = []
    for language, words in texts:
        at = 0
        while at < len(words):
            size = int(rng.integers(4, SEQUENCE + 1))
            stretches.append([(language, word) for word in words[at : at + size]])
            at += size
    flat = [pair for k in rng.permutation(len(stretches)) for pair in stretches[k]]
    flat += flat[: -len(flat) % SEQUENCE]
    if len(model.languages) < 2 or len(flat) < SEQUENCE:
        return model
    known = {word: k for k, word in enumerate(sorted({word for _, word in flat}))}
    found, owner = model.features(list(known))
    order = np.argsort(owner, kind="stable")
    found, owner, counts = found[order], owner[order], np.bincount(owner)
    widest = counts.max()
    table = np.full((len(known), widest), FEATURES)
    table[owner, np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]] = found
    labels = np.array([language for language, _ in flat]).reshape(-1, SEQUENCE)
    words = np.array([known[word] for _, word in flat]).reshape(-1, SEQUENCE)

    states = len(model.languages)
    weights, seen = np.zeros((FEATURES + 1, states)), np.full((FEATURES + 1, states), 1e-8)
    moves, moved = model.moves, np.full((states, states), 1e-8)
    one = np.eye(states)
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(len(words)), -(-len(words) // 64)):
            features, truth = table[words[batch]], one[labels[batch]]
            scores = weights[features].sum(2)
            likely, change = np.exp(scores - scores.max(2, keepdims=True)), np.exp(moves)
            ahead, back = likely.copy(), np.ones_like(likely)
            ahead[:, 0] /= ahead[:, 0].sum(1, keepdims=True)
            for t in range(1, SEQUENCE):
                ahead[:, t] *= ahead[:, t - 1] @ change
                ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
            for t in range(SEQUENCE - 2, -1, -1):
                back[:, t] = (likely[:, t + 1] * back[:, t + 1]) @ change.T
                back[:, t] /= back[:, t].sum(1, keepdims=True)
            found = ahead * back
            found /= found.sum(2, keepdims=True)
            pairs = ahead[:, :-1, :, None] * change * (likely * back)[:, 1:, None, :]
            pairs /= pairs.sum((2, 3), keepdims=True)
            slope = np.zeros_like(weights)
            np.add.at(slope, features.reshape(-1, widest), np.repeat((truth - found).reshape(-1, 1, states), widest, 1))
            slope[FEATURES] = 0
            seen += slope**2
            weights += 0.2 * slope / np.sqrt(seen)
            slope = np.einsum("bti,btj->ij", truth[:, :-1], truth[:, 1:]) - pairs.sum((0, 1))
            moved += slope**2
            moves += 0.2 * slope / np.sqrt(moved)
    model.weights = weights[:FEATURES].astype(np.float32)
    return model


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Fit a model on at most sample_docs different texts of each language, chosen by hash.

    Of a long text it takes SAMPLE_CHARS characters from a place that also goes by hash, so
    a beginning that many texts share does not weigh more than the rest.
    """
    texts = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).where("lang is not null and text is not null")
    texts = texts.withColumn("place", F.xxhash64("text"))
    first = Window.partitionBy("lang").orderBy("place")
    chosen = texts.select("lang", "place").distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= sample_docs)
    begin = F.pmod(F.xxhash64("place"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    part = F.substring("text", begin.cast("int"), F.lit(SAMPLE_CHARS))
    chosen = texts.join(F.broadcast(chosen), ["lang", "place"]).groupBy("lang", "n").agg(F.min(part).alias("text"))
    return fit([(r["lang"], r["text"]) for r in chosen.orderBy("lang", "n").collect()])


@lean
def _labelled(batches: Iterator[pa.RecordBatch], model, text: str, schema: list[str]) -> Iterator[pa.RecordBatch]:
    model = model.value
    places, table = {}, np.zeros((REMEMBERED, len(model.languages)), np.float32)
    for batch in chunks(batches, text):
        texts = [WORDS.findall((t or "").lower()) for t in batch[text].to_pylist()]
        used = set().union(*texts)
        new = used.difference(places)
        if len(places) + len(new) > len(table):
            places, new = {}, used
            table = np.zeros((max(REMEMBERED, len(new)), len(model.languages)), np.float32)
        # A run of numerals such as fractions is no word.
        words = [word for word in new if word.isalpha() or any(map(str.isalpha, word))]
        if words and model.languages:
            table[len(places) : len(places) + len(words)] = model.scores(words)
        fresh = dict(zip(words, range(len(places), len(places) + len(words))))
        places |= dict.fromkeys(new, -1) | fresh
        rows = np.repeat(np.arange(len(texts)), [*map(len, texts)])
        at = np.fromiter(map(places.__getitem__, chain.from_iterable(texts)), np.int64, len(rows))
        counts, at = np.bincount(rows[at >= 0], minlength=len(texts)), at[at >= 0]
        chosen, share = np.full(len(texts), -1), np.zeros(len(texts))
        full = np.flatnonzero(counts)
        if len(full) and model.languages:
            starts = (np.cumsum(counts) - counts)[full]
            first = np.zeros(len(at), bool)
            first[starts] = True
            mean = np.add.reduceat(word_probabilities(model, table[at].astype(float), first), starts) / counts[full, None]
            chosen[full], share[full] = mean.argmax(1), mean.max(1).clip(0, 1)
        names = np.array([*model.languages, UNDETERMINED], object)
        found = {"lang_pred": pa.array(names[chosen], pa.string()), "score": pa.array(share)}
        yield pa.record_batch([found[c] if c in found else batch[c] for c in schema], names=schema)


def label_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add lang_pred and score, the language of each text and the mean probability of its words.

    A null text or one without letters is `und` with score 0, and so is every text if the
    model has learned no language. Columns of these names are replaced; all others and all
    rows stay as they are.
    """
    added = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    kept = [c for c in docs.columns if c not in added.names or c == text_col]
    schema = StructType([docs.schema[c] for c in kept] + added.fields)
    labelled = partial(_labelled, model=docs.sparkSession.sparkContext.broadcast(model), text=text_col, schema=schema.names)
    return docs.select(*kept).mapInArrow(labelled, schema)


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    held_out marks the documents that the model never saw.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return label_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
