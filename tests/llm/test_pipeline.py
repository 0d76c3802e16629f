"""The corpus pipeline, stage by stage and as a whole, on small made-up documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from supplyline.llm import tokens
from supplyline.llm.queries import tokenizer_file

ENGLISH = "the a of and to in that it was for with river house morning window garden letter bridge winter market".split()
GERMAN = "der die und nicht mit von dem ein ist auf Fluss Haus Morgen Fenster Garten Brief Brücke Winter Markt Straße".split()
ITEM = "which seven amber lanterns hung above the quiet harbour gate before midnight"
# Names that stages use for columns of their own.
CLASHES = ["__found", "__quality", "__id", "__hash", "__fingerprint", "others", "a.b"]


def prose(words: list[str], seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(words, k=n))


# doc_id, text, lang
DOCS = [(i, prose(ENGLISH, i), "en") for i in range(12)] + [(i, prose(GERMAN, i), "de") for i in range(20, 32)] + [
    (40, prose(GERMAN, 40), None), (41, None, "en"), (42, "", None), (43, "12 -- 34", "en"), (44, "too short", "en"),
    (45, prose(ENGLISH, 3), "en"), (45, prose(ENGLISH, 3), "en"),   # a copy of document 3, twice
    (46, f"{prose(ENGLISH, 46)} {ITEM} {prose(ENGLISH, 47)}", "en"), (46, prose(ENGLISH, 48), "en"),  # an id used twice
    (None, prose(ENGLISH, 49), "en"), (50, prose(ENGLISH, 50, 20_000), "en"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(DOCS, "doc_id long, text string, lang string")
    return rows.select("*", *[F.lit(i).alias(name) for i, name in enumerate(CLASHES)])


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def left(spark, stage, docs, folder) -> list[tuple]:
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    rows = found.collect()
    assert all(tuple(r)[3:] == tuple(range(len(CLASHES))) for r in rows)
    assert stage(spark, docs.limit(0), folder).count() == 0
    return sorted((tuple(r)[:3] for r in rows), key=str)


def without(*places: int) -> list[tuple]:
    return sorted((row for i, row in enumerate(DOCS) if i not in places), key=str)


def place(doc_id: int) -> int:
    return next(i for i, row in enumerate(DOCS) if row[0] == doc_id)


def test_texts_in_no_language_go_and_missing_languages_are_filled_in(spark, docs, folder):
    filled = (*DOCS[place(40)][:2], "de")
    expected = without(*[place(i) for i in (40, 41, 42, 43)]) + [filled]
    assert left(spark, pipeline.identify_languages, docs, folder) == sorted(expected, key=str)


def test_poor_texts_go(spark, docs, folder):
    found = left(spark, pipeline.apply_quality_rules, docs, folder)
    gone = {row[0] for row in DOCS} - {row[0] for row in found}
    assert {41, 42, 43, 44} <= gone <= {41, 42, 43, 44, 50}


def test_one_document_of_each_group_stays(spark, docs, folder):
    copies = place(45), place(45) + 1
    # Null and empty texts are one group.
    assert left(spark, pipeline.drop_near_duplicates, docs, folder) == without(*copies, place(42))


def test_texts_with_benchmark_items_go(spark, docs, folder):
    assert left(spark, pipeline.drop_benchmark_leaks, docs, folder) == without(place(46))


def test_the_whole_pipeline_packs_what_the_stages_keep(spark, folder):
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
    encode = tokens.encoder(tokenizer_file()).ids
    expected = sorted(len(encode(r.text)) // 4 + 1 for r in kept.select("text").collect())
    pieces = pipeline.run(spark, folder)
    whole = pieces.where("start = 0").select("doc_tokens").collect()
    assert sorted(r.doc_tokens for r in whole) == expected
    assert pieces.agg(F.sum("length")).first()[0] == sum(expected)
