"""The corpus operators applied to whole tables in a folder of Parquet tables.

Each function takes a session and the folder and returns one row per document (or piece, pair, conversation), with
the parameters meant for production. Rows held out from training are told by a hash of their id, so that they are
the same everywhere.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.llm import chat, decontaminate, hmm, language, packing, quality, simhash, tokens, toxicity, warc
from supplyline.model import read_table
from supplyline.session import work_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def tokenizer_file(name: str = BYTE_VOCABULARY) -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remainder(modulus: int) -> Column:
    """Remainder of the CRC-32 of ``doc_id`` as text."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the rows that are not held out (a quarter is)."""
    docs = read_table(spark, folder, "documents")
    held_out = remainder(4) == 2
    model = language.train(docs.where(~held_out))
    labelled = docs.select("doc_id", held_out.alias("held_out"), language.label_text(model)("text").alias("found"))
    return labelled.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                           F.size("found.spans").alias("n_spans"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and the smallest id of its group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.judge(read_table(spark, folder, "documents")).select(
        "doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "base_failed", "kept", "failed")])


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain an item of the benchmark, with the share of it that tiles cover."""
    leaks = decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return leaks.select("doc_id", "item_id", "coverage", F.size("tiles").alias("n_tiles"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of being toxic for every document; a fifth of the labels is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(remainder(5) != 0))
    scored = docs.select("doc_id", (remainder(5) == 0).alias("held_out"), toxicity.score_text(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    packed = packing.pack(read_table(spark, folder, "documents"), tokenizer_file())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under the language model; a seventh is held out."""
    scored = hmm.score_texts(read_table(spark, folder, "documents"), "crc32(cast(doc_id as string)) % 7 != 2")
    return scored.withColumn("learnt", ~F.col("learnt")).withColumnRenamed("learnt", "held_out")


def render_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every logged conversation that no longer one continues."""
    return chat.render(read_table(spark, folder, "conversations"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``TOKEN_LIMIT`` tokens."""
    counted = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens.count_tokens(tokenizer_file())("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC archives to a new folder of the shared one, and what the archives hold of each."""
    place = work_dir(spark, f"archives-{uuid.uuid4().hex}")
    warc.write_archives(read_table(spark, folder, "pages"), place)
    return warc.read_archives(spark, place, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
