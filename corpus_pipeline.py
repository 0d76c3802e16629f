"""From raw documents to packed training sequences, one operator per stage.

Every stage takes the documents that the stage before it kept. ``run`` writes each result as Parquet in the cluster's
shared folder and reads it back, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.llm import decontaminate, language, packing, quality, simhash
from supplyline.llm.queries import tokenizer_file
from supplyline.model import read_table
from supplyline.session import work_dir


# Columns of a document that stages read. All others pass through a filtering stage unread.
READ = ("doc_id", "text", "lang")


def filtering(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A stage that returns some of its documents, with all their columns, whatever those are called.

    Columns outside ``READ`` travel in one struct, so their names can't clash with those a stage makes up.
    """

    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        others = [c for c in docs.columns if c not in READ]
        if not others:
            return stage(spark, docs, folder)
        packed = docs.select(*[c for c in docs.columns if c in READ], F.struct(*[F.col(f"`{c}`") for c in others]).alias("others"))
        return stage(spark, packed, folder).select(*[c if c in READ else F.col(f"others.`{c}`") for c in docs.columns])

    return run


@filtering
def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are in no language; fill in a missing ``lang``. Learns from the rows that have one.

    Null texts and texts without a letter are in none. Repeated rows all stay. If no row has a ``lang``, none is
    filled in. An empty table stays empty.
    """
    labelled = docs.withColumn("__found", language.label_text(language.train(docs))("text"))
    kept = labelled.where(~F.col("__found.lang").eqNullSafe(language.UNDETERMINED))
    return kept.withColumn("lang", F.coalesce("lang", "__found.lang")).select(docs.columns)


@filtering
def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that fail a quality rule, null and empty ones included. Repeated rows share one verdict."""
    return quality.judge(docs, out="__quality").where("__quality.kept").select(docs.columns)


@filtering
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest ``doc_id``.

    Of exactly repeated rows one stays. Null and empty texts are one group. A document without an id stays only if no
    document of its group has one.
    """
    return simhash.keep_one_of_each(docs)


@filtering
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that contain an item of the folder's ``benchmark`` table.

    Rows that share an id are judged by their own texts. Null and empty texts contain no item.
    """
    return decontaminate.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all remaining texts, packed into sequences. A null or empty text packs as its end token alone."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("identify languages", identify_languages),
    ("apply quality rules", apply_quality_rules),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to ``documents`` of the folder. Results of the stages stay in a new folder of their own."""
    docs = read_table(spark, folder, "documents")
    place = work_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        path = os.path.join(place, name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
