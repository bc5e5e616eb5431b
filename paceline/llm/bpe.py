"""Byte-pair encoding and decoding with a tokenization automaton.

The merges of a vocabulary compile into a deterministic automaton over tokens. Its
states are named by the token read last, and each merge of u and v into w adds one
gadget: a state w with the arcs that state v has so far, arcs to w from wherever u can
be read, and no arc v in state u any more. Paths from the start are then exactly the
encodings that applying the merges in order gives, and no other. A gadget stores whom
it copies and when instead of copying up to one arc per token, and arcs that have been
asked for go into a transition table.

Encoding a word walks the table over its bytes; decoding emits the bytes that label
the arcs of a path.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.postings import lists
from paceline.llm.rolling import chunks, text_bytes
from paceline.llm.tables import read_corpus_table, tokenizer_file
from paceline.llm.workers import worker_cache

# The pattern that splits a text into words for this kind of vocabulary.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# No word has white space after anything else, so a text can be cut wherever white space begins.
PIECES = regex.compile(r"\s*\S+|\s+")
# Scripts past these blocks still gain letters, and libraries differ in how many they know.
RECENT = regex.compile(r"[^\0-ԯ -⁯]")
#: Pieces whose tokens a worker remembers.
REMEMBERED = 200_000
#: Pairs of tokens of which a worker remembers whether they may meet, and rows decoded at once.
REMEMBERED_ARCS, DECODED_ROWS = 500_000, 256


def byte_names() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary: itself if it can be seen, else the next from U+0100 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + k): b for k, b in enumerate(hidden)}


def token_labels(spec: str) -> tuple[dict[int, bytes], dict[str, int]]:
    """The bytes that each id stands for, and the ids of special tokens."""
    tokenizer, names = json.loads(spec), byte_names()
    special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    labels = {i: bytes(names[c] for c in token) for token, i in tokenizer["model"]["vocab"].items() if token not in special}
    return labels | {i: token.encode() for token, i in special.items()}, special


class MergeAutomaton:
    """A deterministic automaton over the tokens of a byte-level vocabulary."""

    def __init__(self, spec: str):
        self.labels, self.special = token_labels(spec)
        model = json.loads(spec)["model"]
        vocab = model["vocab"]
        self.tokens = {label: i for i, label in self.labels.items() if i not in self.special.values()}
        self.prefixes = {label[:n] for label in self.tokens for n in range(1, len(label) + 1)}
        self.born = dict.fromkeys(self.labels, -1)
        self.parts, self.merged, self.arcs = {}, {}, {}
        for when, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.gadget(vocab[left], vocab[right], vocab[left + right], when)

    def gadget(self, left: int, right: int, new: int, when: int) -> None:
        self.parts[new], self.born[new], self.merged[left, right] = (left, right), when, when

    def arc(self, state: int, token: int) -> bool:
        """Whether token may follow in a state, from the gadget that made the younger of the two."""
        pair = state << 32 | token
        found = self.arcs.get(pair)
        if found is None:
            now, s, t = len(self.merged), state, token
            while found is None:
                if self.merged.get((s, t), now + 1) <= now:
                    found = False
                elif self.born[s] < 0 and self.born[t] < 0:
                    found = True
                elif self.born[t] >= self.born[s]:
                    now, t = self.born[t], self.parts[t][0]
                else:
                    now, s = self.born[s] - 1, self.parts[s][1]
            if len(self.arcs) >= REMEMBERED_ARCS:
                self.arcs.clear()
            self.arcs[pair] = found
        return found

    def candidates(self, word: bytes, at: int) -> list[int]:
        """Tokens that the bytes from a position on begin with, the longest last."""
        found, end = [], at + 1
        while end <= len(word) and (part := word[at:end]) in self.prefixes:
            if part in self.tokens:
                found.append(self.tokens[part])
            end += 1
        return found

    def encode(self, word: bytes) -> list[int]:
        """The one path whose labels join to the word.

        Each beginning of a word has one path at most, so a position that led nowhere is
        not tried again, and the walk takes time in proportion to the word.
        """
        if word in self.tokens:
            return [self.tokens[word]]
        path, at, tried, open_ = [], 0, set(), [self.candidates(word, 0)]
        while at < len(word):
            if not open_[-1]:
                open_.pop()
                at -= len(self.labels[path.pop()])
                continue
            token = open_[-1].pop()
            end = at + len(self.labels[token])
            if end not in tried and (not path or self.arc(path[-1], token)):
                tried.add(end)
                path.append(token)
                open_.append(self.candidates(word, end))
                at = end
        return path


class Encoder:
    """Splits texts into words and remembers the tokens of frequent pieces."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.automaton, self.pieces = MergeAutomaton(spec), {}
        self.splitter = Tokenizer.from_str(spec).pre_tokenizer
        self.special = regex.compile("|".join(map(regex.escape, sorted(self.automaton.special, key=len, reverse=True))) or r"(?!)")

    def words(self, piece: str) -> list[str]:
        if RECENT.search(piece):
            return [piece[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(piece)]
        return WORDS.findall(piece)

    def piece(self, piece: str) -> bytes:
        found = self.pieces.get(piece)
        if found is None:
            found = np.array([i for word in self.words(piece) for i in self.automaton.encode(word.encode())], np.int32).tobytes()
            if len(self.pieces) >= REMEMBERED:
                self.pieces.clear()
            self.pieces[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit numbers."""
        out, at = [], 0
        for special in self.special.finditer(text):
            out += map(self.piece, PIECES.findall(text, at, special.start()))
            out.append(np.int32(self.automaton.special[special[0]]).tobytes())
            at = special.end()
        out += map(self.piece, PIECES.findall(text, at))
        return b"".join(out)


@worker_cache
def encoder(spec: str) -> Encoder:
    """One encoder for all tasks of a worker."""
    return Encoder(spec)


def _encoded(batches: Iterator[pa.RecordBatch], spec) -> Iterator[pa.RecordBatch]:
    encode = encoder(spec.value).encode
    for batch in chunks(batches):
        texts = [encode(text or "") for text in batch["text"].to_pylist()]
        ends = np.cumsum([0, *map(len, texts)]) // 4
        yield pa.record_batch([batch["id"], lists(np.frombuffer(b"".join(texts), np.int32), ends[:-1])], names=["id", "token_ids"])


def _decoded(batches: Iterator[pa.RecordBatch], spec) -> Iterator[pa.RecordBatch]:
    labels, _ = token_labels(spec.value)
    labels = pa.array([labels.get(i) for i in range(max(labels) + 1)], pa.large_binary())
    for batch in (whole.slice(k, DECODED_ROWS) for whole in batches for k in range(0, whole.num_rows, DECODED_ROWS)):
        ids = batch["token_ids"]
        ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
        data, starts = text_bytes(labels.take(ids.flatten()))
        texts = [data[a:b].tobytes().decode(errors="replace") for a, b in zip(starts[ends[:-1]], starts[ends[1:]])]
        yield pa.record_batch([batch["id"], ids, pa.array(texts, pa.string())], names=["id", "token_ids", "decoded"])


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text with a byte-level vocabulary: the id column and token_ids.

    tokenizer is the path of its JSON file on the driver. Special tokens written in a text
    become their ids; none are added. A null or empty text has no tokens. Rows stay as they
    are, repeated ones too, and other columns are not read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(partial(_encoded, spec=spec), f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """Add `decoded`, the text that each row's token_ids stand for; a null list stands for an empty text."""
    with open(tokenizer, encoding="utf-8") as file:
        spec = encoded.sparkSession.sparkContext.broadcast(file.read())
    kind = encoded.schema[id_col].dataType.simpleString()
    ids = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("token_ids"))
    return ids.mapInArrow(partial(_decoded, spec=spec), f"id {kind}, token_ids array<int>, decoded string").withColumnRenamed("id", id_col)


def token_round_trip_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, with digests of its ids and of the decoded text."""
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    decoded = decode_ids(encode_texts(read_corpus_table(spark, data_dir, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
