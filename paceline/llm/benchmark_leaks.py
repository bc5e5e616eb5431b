"""Passages of benchmark items inside documents, found with a budget of edits.

An item of n characters may differ in a share of them, k. Split into k + 1 pieces, it
leaves one piece unharmed wherever it occurs with at most k edits, so only places where
a piece stands exactly need a closer look. One automaton finds all pieces of all items
in one pass over a text; Myers' bit-parallel algorithm then gives the edit distance of
the whole item at that place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.rolling import chunks
from paceline.llm.tables import read_corpus_table
from paceline.llm.workers import lean

#: Share of an item's characters that may be edited.
EDITS = 0.06
#: Shorter items would match by chance if edited, and are found only as they are, as whole words.
LEAST_CHARS = 40
#: Characters of items searched for in one pass over the documents.
BLOCK_CHARS = 1 << 25

BETWEEN_WORDS = re.compile(r"[\W_]+")
LEAKS = "item long, distance int, length int, start int"


def plain(text: str | None) -> str:
    """Lower-case words with one space between them."""
    return BETWEEN_WORDS.sub(" ", (text or "").lower()).strip()


class Item:
    """An item with its bit masks for Myers' algorithm."""

    def __init__(self, number: int, text: str, edits: float):
        self.number, self.text, self.short = number, text, len(text) < LEAST_CHARS
        self.budget = 0 if self.short else int(edits * len(text))
        self.masks: dict[str, int] = {}
        for k, char in enumerate(text):
            self.masks[char] = self.masks.get(char, 0) | 1 << k

    def pieces(self) -> Iterator[tuple[int, str]]:
        """budget + 1 pieces of nearly equal length, and where they begin."""
        count = self.budget + 1
        cuts = [k * len(self.text) // count for k in range(count + 1)]
        return ((a, self.text[a:b]) for a, b in zip(cuts, cuts[1:]))

    def nearest(self, text: str) -> tuple[int, int]:
        """The least edit distance of the item to any part of a text, and where that part ends."""
        full, high = (1 << len(self.text)) - 1, 1 << (len(self.text) - 1)
        up, down, distance = full, 0, len(self.text)
        best = distance, 0
        for end, char in enumerate(text, 1):
            equal = self.masks.get(char, 0)
            vertical = equal | down
            across = (((equal & up) + up) ^ up) | equal
            more, less = down | ~(across | up) & full, up & across
            distance += bool(more & high) - bool(less & high)
            more, less = more << 1 & full, less << 1 & full
            up, down = less | ~(vertical | more) & full, more & vertical
            if distance < best[0]:
                best = distance, end
        return best


class LeakFinder:
    def __init__(self, items: list[tuple[int, str]], edits: float):
        self.items = [Item(number, text, edits) for number, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for k, item in enumerate(self.items):
            for at, piece in item.pieces():
                places.setdefault(piece, []).append((k, at))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        if places:
            self.automaton.make_automaton()

    def leaks(self, text: str | None) -> Iterator[tuple[int, int, int, int]]:
        """For each item that the text holds: its number, edit distance, length and place in the plain text."""
        if not self.items:
            return
        text, seen, found = plain(text), set(), {}
        for end, (size, places) in self.automaton.iter(text):
            for k, at in places:
                item, start = self.items[k], end + 1 - size - at
                if item.short:
                    if text[start - 1 : start] in ("", " ") and text[end + 1 : end + 2] in ("", " "):
                        found.setdefault(k, (0, start))
                    continue
                # Starts that differ by less than the budget lie in one window.
                window = start // (item.budget + 1)
                if (k, window) in seen or k in found and found[k][0] == 0:
                    continue
                seen.add((k, window))
                low = max(0, window * (item.budget + 1) - item.budget)
                distance, stop = item.nearest(text[low : low + len(item.text) + 3 * item.budget + 1])
                if distance <= item.budget and distance < found.get(k, (len(text) + 1,))[0]:
                    found[k] = distance, max(0, low + stop - len(item.text))
        for k, (distance, start) in found.items():
            yield self.items[k].number, distance, len(self.items[k].text), start


@lean
def _leaks(batches: Iterator[pa.RecordBatch], items, edits: float) -> Iterator[pa.RecordBatch]:
    finder = LeakFinder(items.value, edits)
    for batch in chunks(batches):
        found = [(k, *leak) for k, text in enumerate(batch["text"].to_pylist()) for leak in finder.leaks(text)]
        if found:
            rows, numbers, distances, lengths, starts = zip(*found)
            columns = [batch["id"].take(pa.array(rows)), pa.array(numbers, pa.int64()), *(pa.array(c, pa.int32()) for c in (distances, lengths, starts))]
            yield pa.record_batch(columns, names=["id", "item", "distance", "length", "start"])


@lean
def _clean(batches: Iterator[pa.RecordBatch], items, edits: float, text: str) -> Iterator[pa.RecordBatch]:
    finder = LeakFinder(items.value, edits)
    for batch in chunks(batches, text):
        yield batch.filter(pa.array([next(finder.leaks(t), None) is None for t in batch[text].to_pylist()], pa.bool_()))


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about BLOCK_CHARS characters, each small enough to broadcast."""
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).distinct().collect()
        yield [(r["item"], text) for r in rows if (text := plain(r["text"]))]


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, edits: float = EDITS, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Documents that hold a benchmark item with at most a share `edits` of its characters edited.

    Case, punctuation and the kind of white space are ignored. Returns one row for each
    document and item found in it: the id column, item, distance (edits needed), length
    (of the item) and start (where it begins), both counted in plain text. Clean documents
    have no row. Items under LEAST_CHARS characters are found only unedited and as whole
    words. Null and empty texts match nothing, and items without an id are not searched
    for; rows that repeat are each judged. Other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = None
    for items in _blocks(benchmark.where(F.col(item_col).isNotNull()), item_col, item_text_col):
        more = texts.mapInArrow(partial(_leaks, items=docs.sparkSession.sparkContext.broadcast(items), edits=edits), f"id {kind}, {LEAKS}")
        found = more if found is None else found.unionByName(more)
    return found.withColumnRenamed("id", id_col)


def without_leaks(
    docs: DataFrame, benchmark: DataFrame, edits: float = EDITS, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The rows of docs, with all their columns, whose text holds no benchmark item, with or without an id."""
    for items in _blocks(benchmark, item_col, item_text_col):
        docs = docs.mapInArrow(partial(_clean, items=docs.sparkSession.sparkContext.broadcast(items), edits=edits, text=text_col), docs.schema)
    return docs


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place and how many edits it took."""
    return benchmark_leaks(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))
