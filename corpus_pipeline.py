"""A corpus made ready for training, stage by stage.

Each stage takes the documents that the one before has kept, and `run` writes its result
as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.benchmark_leaks import without_leaks
from paceline.llm.bpe import decode_ids, encode_texts
from paceline.llm.exact_copies import without_copies
from paceline.llm.languages import UNDETERMINED, fit_languages, label_languages
from paceline.llm.ngram_join import similar_documents
from paceline.llm.tables import read_corpus_table, staged, tokenizer_file

#: Least mean probability of a document's language; below, its words belong to none.
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that the corpus labels; without labels, all that have letters."""
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    own = {c: f"own {c}" for c in ("lang_pred", "score") if c in docs.columns}
    labelled = label_languages(docs.withColumnsRenamed(own), model)
    known = labelled.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SCORE)).drop("lang_pred", "score")
    return known.withColumnsRenamed({name: c for c, name in own.items()}).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the smallest id."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    first = similar_documents(docs).where("doc_id <=> component_id").select("doc_id", "text_hash").distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["doc_id"]) & F.xxhash64(docs["text"]).eqNullSafe(first["text_hash"]), "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return without_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and the text that they stand for."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    return decode_ids(encode_texts(docs, tokenizer), tokenizer)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of a data folder through all stages."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
