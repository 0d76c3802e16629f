"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from supplyline.llm import variants


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(words: list[str], min_letters: int, min_count: int, factor: int) -> list[tuple]:
    n = {w: k for w, k in Counter(w for w in words if w and len(w) >= min_letters).items() if k >= min_count}
    others = {w: [v for v in n if near(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in others.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= factor * n[w]}
    root = lambda w: root(form[w]) if w in form else w
    return sorted((w, form.get(w, ""), root(w), n[w], len(others[w]), n.get(form.get(w), 0)) for w in n)


def found(spark, words, **options):
    table = spark.createDataFrame([(w, "extra") for w in words], "word string, near string")
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in variants.group_variants(table, **options).collect())


@pytest.mark.parametrize("subtree_words", [10, 60, 50_000])
def test_variants_equal_those_of_all_pairs(spark, subtree_words):
    rng = random.Random(2)
    base = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(3, 7))) for _ in range(60)]
    words = [w for w in base for _ in range(rng.choice([1, 4, 50]))]
    for w in base:
        for _ in range(6):
            i = rng.randrange(len(w))
            words += [w[:i] + rng.choice(["", "a", "é", "zb"]) + w[i + rng.randrange(2):]] * rng.choice([1, 2, 5])
    options = {"min_letters": 3, "min_count": 2, "factor": 3}
    assert found(spark, words, subtree_words=subtree_words, **options) == plain_variants(words, **options)


def test_odd_words(spark):
    assert found(spark, []) == []
    long = "lang" * 5_000
    words = [None, "", "short", *["letters"] * 200, *["leters"] * 20, *["lettters"] * 20, *["letttters"] * 2, *[long] * 20, *[long + "e"] * 2, *["once-only"]]
    assert found(spark, words) == plain_variants(words, 7, 2, 10)


def test_words_are_whole_runs_of_letters(spark):
    texts = spark.createDataFrame([("Straßen-ÜBERgang x2abcdefg Çedille_seven77sevens", ), (None,), ("",)], "text string")
    words = texts.select(F.explode(variants.find_words(F.col("text")))).collect()
    assert [w[0] for w in words] == ["straßen", "Übergang", "abcdefg", "Çedille"]
