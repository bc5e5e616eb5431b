"""Token ids of a corpus in compressed files that decode in parallel.

Documents stand in the order of their ids, cut into blocks of whole documents. A block
is coded by a range asymmetric numeral system with static frequencies, which all blocks
share: LANES states take turns over its ids, so each step codes LANES ids at once as
arrays. Blocks are independent, and within a block the states are saved every
CHECKPOINT steps, so decoding can begin at any checkpoint. A checksum guards each block.

The files are two Parquet tables that any store can hold: `blocks`, with one row per
block and the documents it holds, and `frequencies`.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceline.llm.postings import compact, lists, numbers
from paceline.llm.rolling import chunks
from paceline.llm.tables import id_key, own_id, read_corpus_table, staged, tokenizer_file
from paceline.llm.workers import lean, return_memory, worker_cache
from paceline.session import new_output_dir, path_join
from paceline.sources.store import write_table

#: Ids in a block, to the end of its last document.
BLOCK_IDS = 1 << 18
#: States that take turns in a block.
LANES = 1024
#: Steps from one checkpoint to the next.
CHECKPOINT = 64
#: Frequencies add up to 2 ** SCALE; at least as many as there are different ids.
SCALE = 20
#: States lie in [2 ** 31, 2 ** 63) and move 32 bits at a time.
LOW = 1 << 31
#: Words whose ids a worker remembers, and as many older ones; and words encoded at once.
REMEMBERED, TOGETHER = 200_000, 500
#: Stands between words that are encoded at once.
MARK = "|"

#: Blocks before they are coded. Their ids are compressed, as Spark needs far more memory for long arrays.
PLAIN = "shard int, block int, start long, docs array<long>, lengths array<int>, ids binary"
BLOCKS = "shard int, block int, start long, docs array<long>, lengths array<int>, states array<binary>, places array<int>, words binary, checksum long"


class Frequencies:
    """Shared frequency tables, from how often each id occurs."""

    def __init__(self, counts: np.ndarray):
        used = np.count_nonzero(counts)
        if used > 1 << SCALE:
            raise ValueError(f"more than {1 << SCALE} different ids")
        total = max(1, int(counts.sum()))
        parts = np.array([int(c) * ((1 << SCALE) - used) // total for c in counts], np.int64) + (counts > 0)
        self.filler = int(np.argmax(counts))
        parts[self.filler] += (1 << SCALE) - parts.sum()
        self.share = parts.astype(np.uint64)
        self.below = (np.cumsum(parts) - parts).astype(np.uint64)
        self.ids = np.repeat(np.arange(len(parts), dtype=np.int32), parts)


def encode_block(ids: np.ndarray, table: Frequencies) -> tuple[list[bytes], list[int], bytes]:
    """States and word positions at each checkpoint, and the words that the states gave off."""
    steps = -(-len(ids) // LANES)
    padded = np.full(steps * LANES, table.filler, np.int64)
    padded[: len(ids)] = ids
    share, below = (part[padded].reshape(steps, LANES) for part in (table.share, table.below))
    limit = share << np.uint64(63 - SCALE)
    x, out, given, marks = np.full(LANES, LOW, np.uint64), [], 0, []
    for step in range(steps - 1, -1, -1):
        full = x >= limit[step]
        out.append(x[full].astype(np.uint32))
        given += len(out[-1])
        x[full] >>= np.uint64(32)
        whole, rest = np.divmod(x, share[step])
        x = (whole << np.uint64(SCALE)) + rest + below[step]
        if step % CHECKPOINT == 0:
            marks.append((x.tobytes(), given))
    return [state for state, _ in marks[::-1]], [given - place for _, place in marks[::-1]], np.concatenate([np.zeros(0, np.uint32), *out[::-1]]).tobytes()


def decode_block(states: list[bytes], places: list[int], words: bytes, count: int, table: Frequencies, first: int = 0) -> np.ndarray:
    """The ids of a block from position `first` to `count`, starting at the last checkpoint before."""
    mark = first // (CHECKPOINT * LANES)
    begin, steps = mark * CHECKPOINT, -(-count // LANES)
    if first >= count:
        return np.zeros(0, np.int32)
    x, data, at = np.frombuffer(states[mark], np.uint64).copy(), np.frombuffer(words, np.uint32), places[mark]
    out = np.empty((steps - begin, LANES), np.int32)
    for step in range(steps - begin):
        slot = x & np.uint64((1 << SCALE) - 1)
        ids = out[step] = table.ids[slot]
        x = table.share[ids] * (x >> np.uint64(SCALE)) + slot - table.below[ids]
        low = np.flatnonzero(x < LOW)
        x[low] = x[low] << np.uint64(32) | data[at : at + len(low)]
        at += len(low)
    return out.ravel()[first - begin * LANES : count - begin * LANES]


class WordEncoder:
    """Encodes texts with a vocabulary whose tokens never cross white space, word by word."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from tokenizers import Tokenizer

        self.tokenizer, self.words, self.older = Tokenizer.from_str(spec), {}, {}
        self.mark = self.ids([MARK])[0]

    def ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(coded.ids, np.int32).tobytes() for coded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def together(self, words: list[str]) -> list[bytes]:
        """The ids of each word, encoded as one text with marks between the words, which costs less than a text for each."""
        if len(self.mark) == 4:
            (coded,) = self.ids([f" {MARK} ".join(words)])
            marks = (np.flatnonzero(np.frombuffer(coded, np.int32) == np.frombuffer(self.mark, np.int32)) * 4).tolist()
            # Each mark between words gives its id, so there are more of them only if a word gives it too.
            if len(marks) == len(words) - 1:
                return [coded[a:b] for a, b in zip([0, *(m + 4 for m in marks)], [*marks, len(coded)])]
        return self.ids(words)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit numbers. New words are encoded once, and words that have not come up for long are forgotten."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        found = set().union(*split)
        if len(self.words) + len(found) > REMEMBERED:
            self.words, self.older = {}, self.words
        missing = []
        for word in found.difference(self.words):
            coded = self.older.get(word)
            if coded is None:
                missing.append(word)
            else:
                self.words[word] = coded
        marked = [word for word in missing if MARK in word]
        plain = [word for word in missing if MARK not in word]
        for words, encode in ((marked, self.ids), (plain, self.together)):
            for k in range(0, len(words), TOGETHER):
                some = words[k : k + TOGETHER]
                self.words.update(zip(some, encode(some)))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@worker_cache
def word_encoder(spec: str) -> WordEncoder:
    """One encoder for all tasks of a worker."""
    return WordEncoder(spec)


def _plain_blocks(batches: Iterator[pa.RecordBatch], spec, end_id: int) -> Iterator[pa.RecordBatch]:
    encode, end = word_encoder(spec.value).encode, np.int32(end_id).tobytes()
    docs, parts, held, block, start, shard = [], [], 0, 0, 0, 0

    def row() -> pa.RecordBatch:
        lengths = np.array([len(p) // 4 for p in parts], np.int32)
        values = [pa.array([v], t) for v, t in ((shard, pa.int32()), (block, pa.int32()), (start, pa.int64()), (docs, pa.list_(pa.int64())))]
        values += [lists(lengths, np.array([0])), compact(np.frombuffer(b"".join(parts), np.int32), np.array([0]))]
        return pa.record_batch(values, names=["shard", "block", "start", "docs", "lengths", "ids"])

    for batch in chunks(batches):
        shard = batch["shard"][0].as_py()
        for doc, ids in zip(batch["id"].to_pylist(), encode([text or "" for text in batch["text"].to_pylist()])):
            docs.append(doc)
            parts.append(ids + end)
            held += len(parts[-1]) // 4
            if held >= BLOCK_IDS:
                yield row()
                docs, parts, held, block, start = [], [], 0, block + 1, start + held
    if docs:
        yield row()
    return_memory()


@lean
def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for ids in (block.as_py() for batch in batches for block in batch["ids"]):
        more = np.bincount(numbers(ids), minlength=len(counts))
        more[: len(counts)] += counts
        counts = more
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(used, pa.int32()), pa.array(counts[used], pa.int64())], names=["token", "count"])


@lean
def _coded_blocks(batches: Iterator[pa.RecordBatch], table) -> Iterator[pa.RecordBatch]:
    table = table.value
    for batch in batches:
        for k in range(batch.num_rows):
            ids = numbers(batch["ids"][k].as_py())
            states, places, words = encode_block(ids, table)
            values = [([states], pa.list_(pa.binary())), ([places], pa.list_(pa.int32())), ([words], pa.binary()), ([zlib.crc32(ids.astype("<u4").tobytes())], pa.int64())]
            names = ["shard", "block", "start", "docs", "lengths"]
            yield pa.record_batch([*(batch[c].slice(k, 1) for c in names), *(pa.array(v, t) for v, t in values)], names=[*names, "states", "places", "words", "checksum"])


@lean
def _read_blocks(batches: Iterator[pa.RecordBatch], table) -> Iterator[pa.RecordBatch]:
    table = table.value
    for batch in batches:
        for block in batch.to_pylist():
            lengths = np.array(block["lengths"], np.int64)
            ids = decode_block(block["states"], block["places"], block["words"], int(lengths.sum()), table)
            if zlib.crc32(ids.astype("<u4").tobytes()) != block["checksum"]:
                raise ValueError(f"block {block['block']} of shard {block['shard']} does not match its checksum")
            begins = np.cumsum(lengths) - lengths
            yield pa.record_batch([pa.array(block["docs"], pa.int64()), pa.array(begins + block["before"] + block["start"]), lists(ids, begins)], names=["id", "start", "token_ids"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts, append end_id to each, and write them to a new folder in ascending order of their ids.

    tokenizer is the path of a vocabulary on the driver whose tokens never cross white
    space. A null or empty text is its end id alone. Rows without an id come last; rows that
    repeat an id follow each other in the order of their texts. Other columns are not read.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())
    texts = docs.select(id_key(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text").select(F.spark_partition_id().alias("shard"), "id", "text")
    plain = staged(ordered.mapInArrow(partial(_plain_blocks, spec=spec, end_id=end_id), PLAIN), "plain-ids")
    counts = plain.select("ids").mapInArrow(_counted, "token int, count long").groupBy("token").agg(F.sum("count").alias("count"))
    counts = write_table(counts.coalesce(1), path_join(path, "frequencies"))
    plain.mapInArrow(partial(_coded_blocks, table=_table(counts)), BLOCKS).write.parquet(path_join(path, "blocks"))


def _table(counts: DataFrame):
    """Broadcast the tables of all ids; there is at most one row for each id of the vocabulary."""
    rows = counts.collect()
    found = np.zeros(max((r["token"] for r in rows), default=0) + 1, np.int64)
    for r in rows:
        found[r["token"]] = r["count"]
    return counts.sparkSession.sparkContext.broadcast(Frequencies(found))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: id, start (how many ids stand before it) and token_ids."""
    blocks = spark.read.schema(BLOCKS).parquet(path_join(path, "blocks"))
    shards = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x)).alias("size"))
    before = shards.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))
    table = _table(spark.read.schema("token int, count long").parquet(path_join(path, "frequencies")))
    return blocks.join(F.broadcast(before), "shard").mapInArrow(partial(_read_blocks, table=table), "id long, start long, token_ids array<int>").withColumn("id", own_id("id"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [zlib.crc32(ids.values.to_numpy().astype("<u4").tobytes()) for ids in batch["token_ids"]]
        yield pa.record_batch([batch["id"], batch["start"], batch["token_ids"].value_lengths().cast(pa.int64()), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_files_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place and checksum."""
    path = out_dir or new_output_dir(spark, "token-files")
    write_token_files(read_corpus_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=2)
    return read_token_files(spark, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
