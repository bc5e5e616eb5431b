"""Exact copies: which document of each group of equal texts stays.

Texts are compared whole, in Patricia tries whose terminal nodes store who owns a
text. Rows are dealt out by length and content hash, so equal texts meet in one
partition and their trie; each input partition first merges its own copies the same
way, so a text that a third of all documents share reaches its owner as one row per
partition. Spark hands a trie its texts in byte order: once the order leaves a
subtree, its owners are final and leave memory, and only the open path is held.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.rolling import CHUNK_BYTES, chunks
from paceline.llm.tables import LAST_ID, read_corpus_table, staged
from paceline.llm.workers import lean

OWNED = "text string, owner long, size long, ties long"


def common_length(a: bytes, b: bytes) -> int:
    """How many leading bytes are equal."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class OwnerTrie:
    """The open path of a Patricia trie over texts that arrive in byte order.

    A node is [depth, owner, size, ties]: how many bytes lead to it and, if a text ends
    there, the least identifier among its rows, how many rows it has, and how many of
    these have that identifier. A node that only branches has size 0.
    """

    def __init__(self):
        self.text, self.path = b"", [[0, LAST_ID, 0, 0]]

    def close(self, depth: int) -> Iterator[tuple[bytes, int, int, int]]:
        """Give up all nodes below `depth`, and yield the texts that end there."""
        while self.path and self.path[-1][0] > depth:
            end, *owner = self.path.pop()
            if owner[1]:
                yield self.text[:end], *owner
        if depth >= 0 and self.path[-1][0] < depth:
            self.path.append([depth, LAST_ID, 0, 0])

    def insert(self, text: bytes, owner: int, size: int, ties: int) -> Iterator[tuple[bytes, int, int, int]]:
        yield from self.close(common_length(self.text, text))
        self.text = text
        if self.path[-1][0] < len(text):
            self.path.append([len(text), LAST_ID, 0, 0])
        node = self.path[-1]
        if not node[2] or owner < node[1]:
            node[1], node[3] = owner, ties
        elif owner == node[1]:
            node[3] += ties
        node[2] += size


@lean
def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie, found, held = OwnerTrie(), [], 0

    def rows() -> pa.RecordBatch:
        text, *numbers = zip(*found)
        return pa.record_batch([pa.array(text, pa.binary()).cast(pa.string()), *map(pa.array, numbers)], names=["text", "owner", "size", "ties"])

    for batch in chunks(batches):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        for row in zip(texts, *(batch[c].to_pylist() for c in ("owner", "size", "ties"))):
            for owned in trie.insert(*row):
                found.append(owned)
                held += len(owned[0])
        if held > CHUNK_BYTES:
            yield rows()
            found, held = [], 0
    found += trie.close(-1)
    if found:
        yield rows()


def _text(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def _rank(id_col: str, keep: str) -> Column:
    """The id so that the row to keep has the least; a null id comes last. ~x reverses the order of x and is its own inverse."""
    number = F.col(id_col).cast("long")
    return F.coalesce(F.bitwise_not(number) if keep == "largest" else number, F.lit(LAST_ID))


def text_owners(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text: text_sha256, owner (see `_rank`), size and ties, written to the work folder."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    rows = docs.select(_text(text_col).alias("text"), _rank(id_col, keep).alias("owner"), *(F.lit(1).cast("long").alias(c) for c in ("size", "ties")))
    merged = rows.sortWithinPartitions("text").mapInArrow(_owners, OWNED)
    dealt = merged.repartition(F.octet_length("text"), F.xxhash64("text"))
    owned = dealt.sortWithinPartitions("text").mapInArrow(_owners, OWNED)
    return staged(owned.select(F.sha2("text", 256).alias("text_sha256"), "owner", "size", "ties"), "text-owners")


def exact_copies(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents with equal texts and say which row of each group stays.

    Returns one row per input row: the id column, keep_id (the smallest or largest id of
    the group), group_size (rows with this text), kept and text_sha256. Null counts as
    the empty text. A row without an id stays only where no row of its group has one.
    Of rows that repeat both id and text, one is kept. Other columns are not read.
    """
    owners = text_owners(docs, keep, id_col, text_col)
    back = F.bitwise_not("owner") if keep == "largest" else F.col("owner")
    owners = owners.withColumn("keep_id", F.when(F.col("owner") != LAST_ID, back))
    keepers = owners.select(F.col("keep_id").alias(id_col), "keep_id", F.col("size").alias("group_size"), F.explode(F.sequence(F.lit(1), "ties")).alias("nth"), "text_sha256")
    keepers = keepers.withColumn("kept", F.col("nth") == 1)
    shared = owners.where("size > ties")
    others = docs.select(F.col(id_col), _rank(id_col, keep).alias("rank"), F.sha2(_text(text_col), 256).alias("text_sha256"))
    others = others.join(shared, "text_sha256").where("rank != owner").select(id_col, "keep_id", F.col("size").alias("group_size"), F.lit(False).alias("kept"), "text_sha256")
    return keepers.select(id_col, "keep_id", "group_size", "kept", "text_sha256").unionByName(others)


def without_copies(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that `exact_copies` keeps, with all their columns."""
    copied = text_owners(docs, keep, id_col, text_col).where("size > 1").select(F.col("text_sha256").alias("_sha256"), "owner", "ties")
    copied = copied.select("_sha256", F.struct("owner", "ties").alias("_owner"))
    marked = docs.withColumn("_sha256", F.sha2(_text(text_col), 256)).join(copied, "_sha256", "left")
    first = marked.where(F.col("_owner").isNull() | ((_rank(id_col, keep) == F.col("_owner.owner")) & (F.col("_owner.ties") == 1)))
    repeated = marked.where((_rank(id_col, keep) == F.col("_owner.owner")) & (F.col("_owner.ties") > 1)).dropDuplicates(["_sha256"])
    return first.unionByName(repeated).select(docs.columns)


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the largest id among those of the same text, which stays."""
    return exact_copies(read_corpus_table(spark, data_dir, "documents"), keep="largest")
