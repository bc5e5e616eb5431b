"""Token files: exact round trips, partial reads, and damage that must not pass."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from paceline.llm import token_files
from paceline.llm.postings import compact
from paceline.llm.tables import tokenizer_file
from paceline.llm.token_files import Frequencies, WordEncoder, decode_block, encode_block, read_token_files, token_files_job, write_token_files


def test_block_round_trip():
    rng = np.random.default_rng(3)
    for ids in (rng.zipf(1.3, 200_000) % 50_000, np.array([7]), np.zeros(3000, int), np.zeros(0, int), rng.integers(0, 50_000, 70_000)):
        table = Frequencies(np.bincount(ids, minlength=2))
        coded = encode_block(ids, table)
        for first in (0, 1, len(ids) // 2, max(0, len(ids) - 1), len(ids)):
            assert np.array_equal(decode_block(*coded, len(ids), table, first), ids[first:])


def test_tables(spark, scratch):
    path = tokenizer_file("word_bpe_49k.json")
    library, rng = Tokenizer.from_file(path), random.Random(6)
    parts = ["The", "É", "ΑΣ", "Σ ", " ", "\n", "\x1c", " ", "é", " ́", "日本", "12", "don't", "<|endoftext|>", "!?"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(30))) for i in range(60)] + [(70, None), (71, ""), (None, "last"), (5, "a second text"), (-4, "first"), (80, "word " * 30_000)]
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, start int").repartition(4)
    write_token_files(docs, f"{scratch}/files", path, end_id=2)
    found = sorted(read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    last = float("inf")
    rows.sort(key=lambda r: (last if r[0] is None else r[0], r[1] or ""))
    start = 0
    for r, (doc, text) in zip(found, rows, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.id, r.start, r.token_ids) == (doc, start, ids)
        start += len(ids)


def test_damage_is_noticed(spark, scratch):
    path = tokenizer_file("word_bpe_49k.json")
    write_token_files(spark.createDataFrame([(1, "some words to code")], "doc_id long, text string"), f"{scratch}/files", path, end_id=2)
    # Made up for the test: the same files with another checksum.
    blocks = spark.read.parquet(f"{scratch}/files/blocks").selectExpr("* except (checksum)", "checksum + 1 as checksum")
    blocks.write.parquet(f"{scratch}/damaged/blocks")
    spark.read.parquet(f"{scratch}/files/frequencies").write.parquet(f"{scratch}/damaged/frequencies")
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, f"{scratch}/damaged").collect()


def test_empty_table(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/files", tokenizer_file("word_bpe_49k.json"), end_id=2)
    assert read_token_files(spark, f"{scratch}/files").collect() == []


def test_places_and_checksums(spark, small_dir):
    library, start = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), 0
    found = {r.doc_id: r for r in token_files_job(spark, small_dir).collect()}
    for row in spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [2]
        assert tuple(found[row.doc_id]) == (row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def vocabulary() -> str:
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_frequent_words_are_encoded_once(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 40)
    encoder, asked = WordEncoder(vocabulary()), []
    library = encoder.tokenizer

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder.tokenizer = Recorder()
    for k in range(30):
        text = " ".join(["club", *(f"new{k}x{n}" for n in range(9))])
        assert encoder.encode([text]) == [np.array(library.encode(text, add_special_tokens=False).ids, np.int32).tobytes()]
        assert len(encoder.words) + len(encoder.older) <= 80
    assert sum(text.split(" ").count("club") for text in asked) == 1


def test_words_that_hold_the_mark():
    encoder = WordEncoder(vocabulary())
    texts = ["a | b || c|d", "|", "plain words  only", "", "<|endoftext|> x<|endoftext|>y |", "ｆｕｌｌ｜width \u0301 ΑΣ"]
    expected = [np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, np.int32).tobytes() for text in texts]
    assert encoder.encode(texts) == expected
    # A word that gives the id of the mark without holding it.
    encoder.mark = encoder.ids(["only"])[0]
    assert encoder.together(["plain", "only", "words"]) == encoder.ids(["plain", "only", "words"])


def test_counting_frees_the_encoder():
    token_files.word_encoder(vocabulary())
    ids = pa.record_batch([compact(np.array([3, 1, 3, 1, 3], np.int32), np.array([0, 3, 3]))], names=["ids"])
    (counts,) = token_files._counted(iter([ids, ids]))
    assert counts.to_pydict() == {"token": [1, 3], "count": [4, 6]}
    assert token_files.word_encoder.cache_info().currsize == 0
