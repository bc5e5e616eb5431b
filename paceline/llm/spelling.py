"""Spelling variants: the words of a corpus that are one edit apart, and the usual form of each.

Few of the edits that a word allows are words, so each word generates its edits and
probes them against Bloom filters of the vocabulary, one filter for each word length.
Only those that pass are shuffled, to a join with the vocabulary that removes what
passed by chance. A filter's key is a polynomial hash, so that the hash of an edit
follows from that of the word and all edits of many words are probed at once.

Filters are broadcast, so a vocabulary of any size is probed in slices of at most some
SLICE_WORDS words, whose filters take FILTER_BITS each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.postings import bucket_count
from paceline.llm.rolling import mixed
from paceline.llm.tables import staged

#: What a word consists of once A to Z are in lower case.
LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
#: Words whose filters are broadcast together, and the bits that each word takes there.
SLICE_WORDS = 1 << 22
FILTER_BITS = 16
#: Words whose edits a task probes at once.
PROBED_WORDS = 1 << 13

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BASE = 0x9E3779B97F4A7C15


def corpus_words(docs: DataFrame, least_length: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The words of all texts, one row for each occurrence: the id column and word.

    A word is a maximal run of A to Z, a to z and U+00C0 to U+00FF with at least
    least_length letters; only A to Z are lower-cased. Null texts have none.
    """
    runs = F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(f"([A-Za-z\\u00C0-\\u00FF]{{{least_length},}})"), F.lit(1))
    return docs.select(F.col(id_col), F.explode(runs).alias("word")).select(id_col, F.translate("word", _UPPER, _LOWER).alias("word"))


def vocabulary(words: DataFrame, least_count: int = 2) -> DataFrame:
    """How often each word occurs: (word, n), without words that occur less than least_count times."""
    return words.where("word is not null").groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _hashes(letters: np.ndarray) -> np.ndarray:
    """One hash for each row of code points; the powers of an odd base weigh the places."""
    return (letters.astype(np.uint64) * _weights(letters.shape[1])).sum(1, dtype=np.uint64)


def _weights(length: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(length, _BASE, np.uint64)) if length else np.zeros(0, np.uint64)


def _marks(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit block of each key in a filter, and the five bits that it sets there."""
    spread = mixed(keys)
    bits = np.zeros(keys.shape, np.uint64)
    for shift in range(0, 30, 6):
        bits |= np.uint64(1) << (spread >> np.uint64(shift) & np.uint64(63))
    return ((spread >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64), bits


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words of one length each: the length, where they stand, and their code points."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(sizes):
        at = np.flatnonzero(sizes == length)
        text = "".join(words[i] for i in at).encode("utf-32-le")
        yield int(length), at, np.frombuffer(text, np.uint32).reshape(len(at), length)


def _filter(words: pa.Table) -> pa.Table:
    """The filter of the words of one slice and length."""
    blocks = max(1, words.num_rows * FILTER_BITS // 64)
    table = np.zeros(blocks, np.uint64)
    for _, _, letters in _by_length(words["word"].to_pylist()):
        np.bitwise_or.at(table, *_marks(_hashes(letters), blocks))
    return pa.table({"slice": words["slice"][:1], "length": words["length"][:1], "bits": pa.array([table.tobytes()], pa.binary())})


def _edits(letters: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Edits of words of one length, place by place: (length, place, letters put in, keys of words x letters).

    The letter 0 deletes the place. No letter is inserted: the longer of two words deletes it.
    """
    length, keys = letters.shape[1], _hashes(letters)
    weights, values = _weights(length), letters.astype(np.uint64)
    put = np.array(LETTERS, np.uint64)
    # What the letters from a place on add to the key, and what those behind it add one place further ahead.
    rest, moved = np.zeros((2, len(letters)), np.uint64)
    for place in reversed(range(length)):
        here = values[:, place] * weights[place]
        rest = rest + here
        yield length - 1, place, np.zeros(1, np.uint64), (keys - rest + moved)[:, None]
        yield length, place, put, (keys - here)[:, None] + put * weights[place]
        moved = moved + values[:, place] * weights[place - 1]


def _candidates(batches: Iterator[pa.RecordBatch], filters) -> Iterator[pa.RecordBatch]:
    tables = {length: np.frombuffer(bits, np.uint64) for length, bits in filters.value.items()}
    for batch in batches:
        for start in range(0, batch.num_rows, PROBED_WORDS):
            words = batch["word"].slice(start, PROBED_WORDS).to_pylist()
            found, near = [], []
            for _, at, letters in _by_length(words):
                for length, place, put, keys in _edits(letters):
                    if length in tables:
                        blocks, bits = _marks(keys, len(tables[length]))
                        # Of two words that differ in one letter, the one with the smaller letter finds the other.
                        passed = (tables[length][blocks] & bits == bits) & ((put == 0) | (letters[:, place, None] < put))
                        for row, letter in zip(*np.nonzero(passed)):
                            word = words[at[row]]
                            found.append(word)
                            near.append(word[:place] + (chr(put[letter]) if put[letter] else "") + word[place + 1 :])
            yield pa.record_batch([pa.array(found, pa.string()), pa.array(near, pa.string())], names=["word", "near"])


def near_words(words: DataFrame, slice_words: int = SLICE_WORDS) -> DataFrame:
    """All pairs of words that one inserted, deleted or replaced letter turns into each other.

    words has one row for each word, with its count n; letters other than LETTERS are
    deleted but not put in. Returns (word, n, near, near_n), each pair in both directions.
    slice_words sets how many words' filters are broadcast at once, not the result.
    """
    spark = words.sparkSession
    slices = max(1, -(-words.count() // slice_words))
    dealt = words.select("word", F.length("word").alias("length"), F.pmod(F.xxhash64("word"), F.lit(slices)).alias("slice"))
    filters = staged(dealt.groupBy("slice", "length").applyInArrow(_filter, "slice long, length int, bits binary"), "word-filters")
    probes = staged(words.select("word").repartition(bucket_count(spark), "word"), "words-to-probe")
    passed = []
    for k in range(slices):
        bits = spark.sparkContext.broadcast({r.length: bytes(r.bits) for r in filters.where(F.col("slice") == k).collect()})
        passed.append(staged(probes.mapInArrow(partial(_candidates, filters=bits), "word string, near string"), "word-candidates"))
    candidates = passed[0]
    for more in passed[1:]:
        candidates = candidates.unionByName(more)
    # Deleting either of two equal letters gives one word, so pairs can repeat.
    pairs = candidates.distinct().join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    pairs = staged(pairs.join(words.select("word", "n"), "word").select("word", "n", "near", "near_n"), "near-words")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last: (word, root). Each is ratio times as frequent as the one before, so paths are short."""
    roots = staged(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, ratio: int = 10, slice_words: int = SLICE_WORDS) -> DataFrame:
    """Group spelling variants under the form that is usual for them.

    words has one row for each word (string) and its count n. A word's form is the most
    frequent word one edit away (ties: the first in code-point order), if it occurs at least
    ratio times as often; its root is the last of the forms that follow each other, or the
    word itself. Returns word, form, root, n, n_near (how many words are one edit away) and
    form_n. A word without form has null form and form_n. Other columns are not read.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could go in circles")
    words = staged(words.select("word", "n"), "vocabulary")
    best = near_words(words, slice_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.first("n").alias("n"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best")
    )
    usual = -F.col("best.rank") >= ratio * F.col("n")
    best = staged(best.select("word", "n_near", F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n")), "word-forms")
    roots = _roots(best.where("form is not null"))
    return words.join(best, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
