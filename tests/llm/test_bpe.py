"""The tokenization automaton against the tokenizers library."""

from __future__ import annotations

import hashlib
import random

import pytest
from tokenizers import Tokenizer

from paceline.llm.bpe import Encoder, decode_ids, encode_texts, token_round_trip_job
from paceline.llm.tables import tokenizer_file


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(7)
    parts = ["the", "ing", " ", "  ", "\n", "\t ", "aaaa", "don't", "'ll", "é", "日本語", "🙂", "\x1c", " ", "　", "123", "!!", "--", "<|endoftext|>", "\U00012550", "́", "ſ", "x"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(400)]
    texts += ["".join(rng.choice("abcdeilnorst") for _ in range(rng.randrange(60))) for _ in range(400)]
    return texts + ["", " ", "=" * 999, "ab" * 20_000, "".join(map(chr, range(1, 0xD7FF, 7)))]


def test_equals_the_library(path):
    library, own = Tokenizer.from_file(path), Encoder(open(path, encoding="utf-8").read())
    for text in odd_texts():
        assert memoryview(own.encode(text)).cast("i").tolist() == library.encode(text, add_special_tokens=False).ids, text[:200]


def test_tables(spark, path):
    texts = [*odd_texts()[:50], None, "", "<|endoftext|>"]
    docs = spark.createDataFrame([(i // 2 if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    rows = decode_ids(encode_texts(docs, path), path).collect()
    assert sorted(r.decoded for r in rows) == sorted(t or "" for t in texts)
    assert all(r.token_ids == [] for r in rows if not r.decoded)
    empty = spark.createDataFrame([], docs.schema)
    assert decode_ids(encode_texts(empty, path), path).collect() == []


def test_digests(spark, path, small_dir):
    library = Tokenizer.from_file(path)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in token_round_trip_job(spark, small_dir).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
