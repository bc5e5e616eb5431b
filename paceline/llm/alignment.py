"""Alignment of two tokenizers: which tokens of one cover the bytes of which of the other.

Two tokens with the same bytes that stand alone against each other are the usual case.
An array holds for each token of the first vocabulary the one of the second with its
bytes, and such links are counted in a vector as long as the vocabulary. Only what is
left, tokens that cut the text in different places, is counted as pairs of ids through a
shuffle.

Both tokenizers begin a new token wherever a space follows a word, so texts are cut there
and a worker encodes a piece once for many documents. The tokens are written, read once to
count links and once to look the counts up; documents are never shuffled. The pairs that
two vocabularies can form are bounded, though by a large number, so the lookup takes them
in slices of at most some SLICE_PAIRS.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.bpe import byte_names
from paceline.llm.postings import lists, starts_of_runs
from paceline.llm.rolling import chunks, text_bytes
from paceline.llm.tables import read_corpus_table, staged, tokenizer_file
from paceline.llm.workers import lean, worker_cache

# A text is cut before each space that follows anything but white space.
PIECES = re.compile(r"\s*\S+(?:(?! )\s+\S*)*|\s+")
#: Pieces that a worker remembers, and the characters they may have in all.
REMEMBERED, REMEMBERED_CHARS = 150_000, 1 << 24
#: Pairs of ids whose counts are broadcast at once; each takes 17 bytes.
SLICE_PAIRS = 1 << 21
#: Tokens that are aligned at once; a document with more is aligned alone.
CHUNK_TOKENS = 1 << 18

TOKENS = "a array<int>, b array<int>"
COUNTED = "same array<long>, pairs array<long>, counts array<long>"
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class Vocabularies:
    """A byte-level vocabulary (a) and a sentence-piece one (b), and the bytes of their tokens."""

    def __init__(self, spec_a: str, spec_b: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        self.a, self.b = Tokenizer.from_str(spec_a), SentencePieceProcessor(model_proto=spec_b)
        self.a.encode_special_tokens = True
        self.a.no_padding()
        self.a.no_truncation()
        names, model = byte_names(), json.loads(spec_a)
        vocab = {t["content"]: t["id"] for t in model["added_tokens"]} | model["model"]["vocab"]
        special = {t["content"] for t in model["added_tokens"]}
        self.bytes_a = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.bytes_a[i] = token.encode() if token in special else bytes(names[c] for c in token)
        self.bytes_b = [self._piece(i) for i in range(self.b.get_piece_size())]
        if any(b" " in token.lstrip(b" ") for token in self.bytes_b):
            raise ValueError("a token of the second vocabulary has a space behind other characters, so texts cannot be cut at spaces")
        own = {token: i for i, token in reversed([*enumerate(self.bytes_b)]) if token and not self.b.is_byte(i)}
        own = {token: i for i, token in enumerate(self.bytes_b) if token} | own
        self.same = np.array([own.get(token, -1) for token in self.bytes_a])
        self.space = [self.b.piece_to_id("▁")]

    def _piece(self, i: int) -> bytes:
        """The bytes of a token; none for control tokens, which no text has."""
        piece = self.b.id_to_piece(i)
        if self.b.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if self.b.is_control(i) or self.b.is_unknown(i) else piece.replace("▁", " ").encode()

    def encode(self, pieces: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """The ids of both for pieces that each begin with a space, and how many each piece has."""
        gc.disable()  # the many lists made here hold no cycles, and looking for some takes a fifth of the time
        ours = [found.ids for found in self.a.encode_batch_fast(pieces, add_special_tokens=False)]
        theirs = self.b.encode([piece[1:] for piece in pieces], num_threads=1)
        if " " in pieces:
            theirs[pieces.index(" ")] = self.space
        sizes = [np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (ours, theirs)]
        found = tuple((np.fromiter(chain.from_iterable(ids), np.int32, n.sum()), n) for ids, n in zip((ours, theirs), sizes))
        gc.enable()
        return found


def same_bytes(ids: np.ndarray, counts: np.ndarray, labels: pa.Array, pieces: pa.Array) -> np.ndarray:
    """Whether the labels of each piece's ids join to the piece."""
    (joined, ends), (data, starts) = text_bytes(labels.take(pa.array(ids))), text_bytes(pieces)
    ends = ends[np.append(0, np.cumsum(counts))]
    fits = np.diff(ends) == np.diff(starts)
    sizes = np.diff(starts)[fits]
    # Compare all pieces of the right length at once: where they are, less where they come to lie.
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    differ = joined[within + np.repeat(ends[:-1][fits], sizes)] != data[within + np.repeat(starts[:-1][fits], sizes)]
    fits[np.flatnonzero(fits)[np.repeat(np.arange(len(sizes)), sizes)[differ]]] = False
    return fits


class Encoder:
    """Encodes texts with both vocabularies and remembers the tokens of their pieces."""

    def __init__(self, vocabularies: Vocabularies):
        self.words = vocabularies
        self.labels = pa.array(vocabularies.bytes_a, pa.large_binary()), pa.array(vocabularies.bytes_b, pa.large_binary())
        self.clear()

    def clear(self) -> None:
        """Forget all pieces. rows: the row of each, -1 if it has no tokens; sizes and ids: their tokens of a and b."""
        self.rows, self.chars = {}, 0
        self.sizes = [np.zeros(0, np.int64)] * 2
        self.ids = [np.zeros(0, np.int32)] * 2

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For a and b, the ids of all texts one after the other and how many each text has.

        A text has none if one of its pieces does not join to the same bytes again.
        """
        if len(self.rows) > REMEMBERED or self.chars > REMEMBERED_CHARS:
            self.clear()
        texts = [PIECES.findall(f" {text}") if text else [] for text in texts]
        new = [*set().union(*texts).difference(self.rows)]
        if new:
            self.add(new)
        texts = [[*map(self.rows.__getitem__, pieces)] for pieces in texts]
        texts = [[] if -1 in rows else rows for rows in texts]
        ends = np.cumsum([0, *map(len, texts)])
        rows = np.fromiter(chain.from_iterable(texts), np.int64, ends[-1])
        for ids, sizes in zip(self.ids, self.sizes):
            taken, starts = sizes[rows], (np.cumsum(sizes) - sizes)[rows]
            stops = np.append(0, np.cumsum(taken))
            yield ids[np.repeat(starts - stops[:-1], taken) + np.arange(stops[-1])], np.diff(stops[ends])

    def add(self, pieces: list[str]) -> None:
        self.chars += sum(map(len, pieces))
        tokens, texts = self.words.encode(pieces), pa.array(pieces, pa.string())
        whole = np.logical_and(*(same_bytes(*side, labels, texts) for side, labels in zip(tokens, self.labels)))
        rows = np.where(whole, np.cumsum(whole) - 1 + len(self.sizes[0]), -1)
        self.rows.update(zip(pieces, rows.tolist()))
        for side, (ids, n) in enumerate(tokens):
            self.ids[side] = np.concatenate([self.ids[side], ids[np.repeat(whole, n)]])
            self.sizes[side] = np.concatenate([self.sizes[side], n[whole]])


@worker_cache
def encoder(spec_a: str, spec_b: bytes) -> Encoder:
    """One encoder for all tasks of a worker."""
    return Encoder(Vocabularies(spec_a, spec_b))


def _encoded(batches: Iterator[pa.RecordBatch], specs) -> Iterator[pa.RecordBatch]:
    encode = encoder(*specs.value).encode
    for batch in chunks(batches):
        sides = [lists(ids, np.cumsum(n) - n) for ids, n in encode(batch["text"].to_pylist())]
        yield pa.record_batch([batch["id"], *sides], names=["id", "a", "b"])


class Links:
    """The links and groups of a batch of token lists, all documents one after the other.

    lengths: the bytes of each token of a and of b; same: for each token of a the one of b
    with its bytes. pairs: the two ids of each link as a * (tokens of b) + b; regular:
    whether it is one to one between tokens that `same` joins; rows: counts of n_a, n_b,
    n_groups and n_links for each document.
    """

    def __init__(self, batch: pa.RecordBatch, lengths: tuple[np.ndarray, np.ndarray], same: np.ndarray):
        (a, self.n_a), (b, self.n_b) = ((batch[c].flatten().to_numpy(), batch[c].value_lengths().to_numpy()) for c in "ab")
        self.a, self.b = a, b
        is_end = np.zeros((2, lengths[0][a].sum() + 1), bool)
        for side, ids, sizes in zip(is_end, (a, b), lengths):
            side[np.cumsum(sizes[ids])] = True
        # No token ends inside the stretch between two neighbouring ends, so it is one link.
        ends = np.flatnonzero(is_end[0] | is_end[1])
        ends_a, ends_b = is_end[:, ends]
        self.at_a, self.at_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        self.cut = ends_a & ends_b
        left, right = a[self.at_a], b[self.at_b]
        self.pairs = left * np.int64(len(lengths[1])) + right
        self.regular = self.cut & np.append(True, self.cut[:-1])[: len(self.cut)] & (same[left] == right)
        # A document ends with the link of its last token.
        last = np.append(0, np.flatnonzero(ends_a) + 1)[np.append(0, np.cumsum(self.n_a))]
        self.stops = last
        groups = np.append(0, np.cumsum(self.cut))[last]
        self.rows = np.stack([self.n_a, self.n_b, np.diff(groups), np.diff(last)])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sums of a value of each link over each document."""
        return np.diff(np.append(0, np.cumsum(values))[self.stops])

    def groups(self, texts: pa.Array, width_a: int, width_b: int) -> list[str]:
        """The groups of each document as text.

        texts: all ids of a with a comma, with a bar, and all of b with a comma, with a semicolon.
        """
        group = np.cumsum(self.cut) - self.cut
        first_a, first_b = (np.append(True, at[1:] != at[:-1])[: len(at)] for at in (self.at_a, self.at_b))
        group_a, group_b = group[first_a], group[first_b]
        total = int(self.cut.sum())
        sizes_a, sizes_b = np.bincount(group_a, minlength=total), np.bincount(group_b, minlength=total)
        order = np.empty(len(self.a) + len(self.b), np.int64)
        last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (group_a, group_b))
        # Tokens of b come behind those of a of their own group and all before it.
        order[np.arange(len(self.a)) + (np.cumsum(sizes_b) - sizes_b)[group_a]] = self.a + width_a * last_a
        order[np.arange(len(self.b)) + np.cumsum(sizes_a)[group_b]] = self.b + width_b * last_b + 2 * width_a
        data, starts = text_bytes(texts.take(pa.array(order)))
        text, stops = data.tobytes().decode("ascii"), starts[np.append(0, np.cumsum(self.n_a + self.n_b))].tolist()
        return [text[start : max(start, stop - 1)] for start, stop in zip(stops, stops[1:])]


def _token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends, start = np.cumsum(batch["a"].value_lengths().to_numpy()), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_TOKENS, "right")))
            yield batch.slice(start, stop - start)
            start = stop


@lean
def _counted(batches: Iterator[pa.RecordBatch], known) -> Iterator[pa.RecordBatch]:
    lengths, same = known.value
    vector, pairs, times = np.zeros(len(same), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def counts() -> pa.RecordBatch:
        return pa.record_batch([pa.array([c], pa.list_(pa.int64())) for c in (vector, pairs, times)], names=["same", "pairs", "counts"])

    for batch in _token_chunks(batches):
        links = Links(batch, lengths, same)
        vector += np.bincount(links.pairs[links.regular] // len(lengths[1]), minlength=len(same))
        found = np.sort(links.pairs[~links.regular])
        starts = starts_of_runs(found)
        pairs, times = np.concatenate([pairs, found[starts]]), np.concatenate([times, np.diff(np.append(starts, len(found)))])
        order = np.argsort(pairs, kind="stable")
        pairs, times = pairs[order], times[order]
        starts = starts_of_runs(pairs)
        pairs, times = pairs[starts], np.add.reduceat(times, starts) if len(starts) else times
        if len(pairs) > SLICE_PAIRS:
            yield counts()
            vector, pairs, times = np.zeros_like(vector), pairs[:0], times[:0]
    if vector.any() or len(pairs):
        yield counts()


@lean
def _scored(batches: Iterator[pa.RecordBatch], known, counts, last: bool) -> Iterator[pa.RecordBatch]:
    (lengths, same), (pairs, times, best) = known.value, counts.value
    width_a, width_b = map(len, lengths)
    # The usual links are looked up in a vector, the others in the sorted pairs.
    usual = np.zeros((2, width_a), np.int64)
    listed = pairs % width_b == same[pairs // width_b]
    usual[:, pairs[listed] // width_b] = best[listed], times[listed]
    texts = pa.array([f"{i}{end}" for width, ends in ((width_a, ",|"), (width_b, ",;")) for end in ends for i in range(width)], pa.large_string())
    for batch in _token_chunks(batches):
        links = Links(batch, lengths, same)
        values = usual[:, links.pairs // width_b]
        odd = np.flatnonzero(~links.regular)
        at = np.searchsorted(pairs, links.pairs[odd]).clip(max=max(0, len(pairs) - 1))
        hit = pairs[at] == links.pairs[odd] if len(pairs) else np.zeros(len(odd), bool)
        values[:, odd] = 0
        values[:, odd[hit]] = best[at[hit]], times[at[hit]]
        scores = {name: pa.array(links.sums(v) + batch[name].to_numpy()) for name, v in zip(("n_best", "count_sum"), values)}
        if last:
            columns = {"id": batch["id"]} | dict(zip(("n_a", "n_b", "n_groups", "n_links"), map(pa.array, links.rows.astype(np.int64)))) | scores
            columns["groups"] = pa.array(links.groups(texts, width_a, width_b), pa.string())
        else:
            columns = {name: batch[name] for name in ("id", "a", "b")} | scores
        yield pa.record_batch([*columns.values()], names=[*columns])


def link_counts(tokens: DataFrame, known, same: np.ndarray, width: int) -> DataFrame:
    """How many links of the corpus hold each pair of ids: (pair, n, best).

    pair is a * width + b; best tells whether no other pair with this b has more.
    """
    counted = staged(tokens.select("a", "b").mapInArrow(partial(_counted, known=known), COUNTED), "token-links")
    partners = tokens.sparkSession.createDataFrame(pa.table({"a": np.arange(len(same)), "pair": np.arange(len(same)) * width + same}))
    vectors = counted.select(F.posexplode("same").alias("a", "n")).where("n > 0").groupBy("a").agg(F.sum("n").alias("n"))
    vectors = vectors.join(partners, "a").select("pair", "n")
    pairs = counted.select(F.inline(F.arrays_zip("pairs", "counts"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("counts").alias("n"))
    # Tokens with one pair of ids can stand one to one here and in a larger group there.
    totals = vectors.unionByName(pairs).groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", F.col("pair") % width)
    totals = staged(totals, "token-pairs")
    most = totals.groupBy("b").agg(F.max("n").alias("most"))
    return totals.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokens(
    docs: DataFrame, tokenizer_a: str, tokenizer_b: str, id_col: str = "doc_id", text_col: str = "text", slice_pairs: int = SLICE_PAIRS
) -> DataFrame:
    """Align the tokens of two vocabularies in every text, with a space put in front of it.

    tokenizer_a is the path of a byte-level JSON file on the driver, tokenizer_b that of a
    sentence-piece model. Offsets where tokens of both end cut a text into groups; two
    tokens whose bytes overlap are linked. The count of a link is how many links of the
    whole corpus hold the same two ids.

    Returns one row per input row: the id column, n_a and n_b (tokens), n_groups, n_links,
    n_best (links whose count is the highest for their token of b, ties included),
    count_sum (over all links) and groups (`a1,a2|b1;a3|b2,b3`). Special tokens written in a
    text are plain text. A text that is null or empty, or that either vocabulary cannot
    give back byte for byte, has no tokens. Repeated rows each count; other columns are not
    read. slice_pairs sets how many pairs are broadcast at once, not the result.
    """
    spark = docs.sparkSession
    with open(tokenizer_a, encoding="utf-8") as a, open(tokenizer_b, "rb") as b:
        files = a.read(), b.read()
    words, specs = Vocabularies(*files), spark.sparkContext.broadcast(files)
    lengths = tuple(np.array([*map(len, tokens)]) for tokens in (words.bytes_a, words.bytes_b))
    known = spark.sparkContext.broadcast((lengths, words.same))
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    tokens = staged(texts.mapInArrow(partial(_encoded, specs=specs), f"id {kind}, {TOKENS}"), "tokens-of-both")
    counts = staged(link_counts(tokens, known, words.same, len(words.bytes_b)), "token-pair-counts")
    slices = max(1, -(-counts.count() // slice_pairs))
    zero = F.lit(0).cast("long")
    rows = tokens.select("id", "a", "b", zero.alias("n_best"), zero.alias("count_sum"))
    for k in range(slices):
        part = counts.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == k).toArrow().sort_by("pair")
        arrays = spark.sparkContext.broadcast(tuple(part[c].to_numpy() for c in ("pair", "n", "best")))
        last = k == slices - 1
        schema = f"id {kind}, {ALIGNED}" if last else f"id {kind}, {TOKENS}, n_best long, count_sum long"
        rows = rows.mapInArrow(partial(_scored, known=known, counts=arrays, last=last), schema)
        rows = rows if last else staged(rows, "token-alignment")
    return rows.withColumnRenamed("id", id_col)


def token_alignment_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The alignment of two public vocabularies in every document, with a digest of its groups."""
    files = (tokenizer_file(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_tokens(read_corpus_table(spark, data_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
