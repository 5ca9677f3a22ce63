"""Corpus jobs over the tables of a data folder.

Each job is a function of (spark, data folder) that reads its whole table and
returns one DataFrame. Tokenizer files are taken from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm import (
    bpe,
    html_text,
    language,
    licenses,
    multi_index,
    packing,
    quality,
    sharding,
    simhash,
    toxicity,
    warc,
)
from fareflow.llm.samples import held_out
from fareflow.workspace import run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract(_table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by id."""
    return multi_index.search(_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0")


def toxic_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    found = toxicity.score(docs, toxicity.fit_on(docs, labels))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, and read every record back through the index."""
    return warc.archive(_table(spark, data_dir, "pages"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; token counts, and digests of ids and decoded text."""
    return bpe.round_trip(_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the verdict for every document."""
    docs = _table(spark, data_dir, "documents")
    return quality.assess(docs, quality.fit_on(docs, _table(spark, data_dir, "labels")))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    found = language.identify(docs, language.fit(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, packed into sequences of 4096."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _vocabulary("word_bpe_49k.json"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in all documents."""
    return licenses.scan(_table(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents, whole, to 40 shards of equal row counts; size and checksum of what each shard holds."""
    dealt = sharding.deal(_table(spark, data_dir, "documents"), "doc_id", 40)
    path = run_folder(spark, "shards")
    sharding.write_shards(dealt, path, file_rows=100_000)
    text = F.coalesce("text", F.lit(""))
    return sharding.read_shards(spark, path, dealt.schema).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
