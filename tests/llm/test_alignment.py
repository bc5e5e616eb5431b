"""Token alignment against comparing the byte ranges of all tokens in plain Python."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from paceline.llm import alignment
from paceline.llm.bpe import byte_names
from paceline.llm.tables import read_corpus_table

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in FILES]


def spans(ids, labels):
    out, at = [], 0
    for i in ids:
        out.append((i, at, at + len(labels[i])))
        at += len(labels[i])
    return out


def expected(texts):
    """Encode whole texts, and link all tokens whose byte ranges overlap."""
    path_a, path_b = paths()
    a, b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    with open(path_a, encoding="utf-8") as file:
        vocab = json.load(file)["model"]["vocab"]
    names = byte_names()
    bytes_a = {i: bytes(names[c] for c in token) for token, i in vocab.items() if all(c in names for c in token)}
    bytes_b = {i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in range(b.get_piece_size())}
    found, counts = [], Counter()
    for text in texts:
        ours, theirs = [], []
        if text:
            ours, theirs = spans(a.encode(" " + text, add_special_tokens=False).ids, bytes_a), spans(b.encode(text), bytes_b)
            whole = (" " + text).encode()
            if any(b"".join(labels[i] for i, *_ in side) != whole for side, labels in ((ours, bytes_a), (theirs, bytes_b))):
                ours, theirs = [], []
        links, k = [], 0
        for i, start, stop in ours:
            while k and theirs[k - 1][2] > start:
                k -= 1
            while k < len(theirs) and theirs[k][1] < stop:
                if theirs[k][2] > start:
                    links.append((i, theirs[k][0]))
                k += 1
        cuts = sorted({stop for *_, stop in ours} & {stop for *_, stop in theirs})
        groups = [([], []) for _ in cuts]
        for side, tokens in enumerate((ours, theirs)):
            k = 0
            for i, _, stop in tokens:
                while stop > cuts[k]:
                    k += 1
                groups[k][side].append(str(i))
        counts.update(links)
        found.append((len(ours), len(theirs), links, len(cuts), ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups)))
    most = defaultdict(int)
    for (_, i), n in counts.items():
        most[i] = max(most[i], n)
    return [
        (n_a, n_b, n_groups, len(links), sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links), groups)
        for n_a, n_b, links, n_groups, groups in found
    ]


ODD = [
    None, "", " ", "  ", "a", " a  b ", "a\n b\t c\r\n", "\n", "trailing  ", "tab\t\tx", "x  y", "one ▁ mark", "<s> </s> <|endoftext|> <0x0A>",
    "naïve Ελλάδα 漢字かな 🙂🙂 é", "word" * 5000, "0123456789 3.14,15", "same same same same", "same same same same", "\x1c a\x1f b\x85 c　 d", "can't  won't 'll",
]


@pytest.mark.parametrize("slice_pairs", [1 << 21, 40])
def test_odd_texts(spark, slice_pairs):
    rows = [(i, t, 7, "x") for i, t in enumerate(ODD)] + [(None, "no id", 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_best int, groups string").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in alignment.align_tokens(docs, *paths(), slice_pairs=slice_pairs).collect()}
    assert found == dict(zip([*range(len(ODD)), None], expected([*ODD, "no id"])))


def test_documents(spark, small_dir):
    docs = read_corpus_table(spark, small_dir, "documents")
    rows = docs.collect()
    found = {r[0]: tuple(r)[1:] for r in alignment.align_tokens(docs, *paths()).collect()}
    assert found == dict(zip([r.doc_id for r in rows], expected([r.text for r in rows])))


def test_a_full_encoder_forgets_and_goes_on(monkeypatch):
    files = [open(path, mode).read() for path, mode in zip(paths(), ("r", "rb"))]
    encoder = alignment.Encoder(alignment.Vocabularies(*files))
    texts = ["one two three", "four five six seven", "one two", "", "one ▁", "eight one"]
    together = [(ids.tolist(), n.tolist()) for ids, n in encoder.encode(texts)]
    monkeypatch.setattr(alignment, "REMEMBERED", 3)
    apart = [[(ids.tolist(), n.tolist()) for ids, n in encoder.encode([text])] for text in texts]
    assert together == [(sum((row[side][0] for row in apart), []), sum((row[side][1] for row in apart), [])) for side in (0, 1)]


def test_empty_table(spark):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *paths()).collect() == []
