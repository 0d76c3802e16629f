"""Language, toxicity and likelihood models on texts made up for the tests, with held-out accuracy and exact sums."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from supplyline.llm import hmm, kernels, language, toxicity

SYLLABLES = {"en": "the ing ter and ou sh th ea".split(), "es": "ción os la ado ue ñi ra el".split(),
             "ru": "ов ени ка ро ст на".split()}


def prose(lang: str, n: int, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(1)
    rows = [(lang, prose(lang, 60, rng)) for lang in SYLLABLES for _ in range(30)]
    rows += [(None, "nothing to learn"), ("en", None), ("en", ""), ("en", "12 ..")]
    return language.train(spark.createDataFrame(rows, "lang string, text string"))


def test_languages_and_spans_of_odd_texts(spark, languages):
    rng = random.Random(2)
    mixed = [prose("en", 40, rng), prose("es", 80, rng), prose("en", 30, rng)]
    texts = [None, "", "12 – « 34 »", prose("ru", 5, rng), prose("es", 500, rng), " ".join(mixed), "中文", "中文 123"]
    rows = spark.createDataFrame(list(enumerate(texts)), "lang int, text string")
    found = [r.found for r in rows.select("lang", language.label_text(languages)("text").alias("found")).orderBy("lang").collect()]
    assert [f.lang for f in found[:6]] == ["und", "und", "und", "ru", "es", "es"]
    assert all(f.lang in SYLLABLES for f in found[6:]) and all(0 <= f.score <= 1 for f in found)
    assert [s.lang for s in found[5].spans] == ["en", "es", "en"]
    assert abs(found[5].spans[1].start - len(mixed[0]) - 1) < 20 and found[5].spans[-1].end == len(texts[5]) - 1
    assert found[0].spans == [] and len(found[4].spans) == 1


def test_best_path_beats_all_others():
    rng = np.random.default_rng(4)
    for _ in range(30):
        scores, penalty = rng.normal(size=(6, 3)) * 3, 2.0

        def value(path, scores=scores):
            return scores[range(6), path].sum() - penalty * sum(a != b for a, b in zip(path, path[1:]))

        best = max(value(list(p)) for p in itertools.product(range(3), repeat=6))
        assert value(list(language.best_path(scores, penalty))) == pytest.approx(best)
        constant = scores.sum(axis=0).argmax()
        if not language.may_switch(scores, np.array([0, 6]), np.array([constant]), penalty)[0]:
            assert value([constant] * 6) == pytest.approx(best)


def test_result_does_not_depend_on_neighbouring_texts(languages):
    column = pa.array(["the ter", "ción os", "the and", None, "os la"])
    alone = [list(language._label(t, languages, 15.0))[0] for x in column for _, t in kernels.slices(pa.array([x], pa.string()))]
    together = [row for _, t in kernels.slices(column) for row in language._label(t, languages, 15.0)]
    assert [r[0] for r in alone] == [r[0] for r in together]
    assert [r[1] for r in alone] == pytest.approx([r[1] for r in together], abs=1e-5)


def test_toxic_forms_are_found_in_held_out_texts(spark):
    rng = random.Random(5)

    def text(toxic: bool) -> str:  # "grumf..." words stand for insults
        words = prose("en", rng.choice([8, 60, 600]), rng).split()
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), "grumf" + rng.choice(SYLLABLES["en"]))
        return " ".join(words)

    rows = [(i, i % 4 == 0, text(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "x") for i, _, t in rows] + [(600, None, "x"), (601, "", "x"), (602, "...", "x")],
                                 "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(y)) for i, y, _ in rows if i < 400] + [(None, 1), (5000, 1), (3, None)],
                                   "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r.p for r in docs.select("doc_id", toxicity.score_text(model)("text").alias("p")).collect()}
    assert all(0 <= p <= 1 for p in scores.values())
    assert np.mean([(scores[i] >= 0.5) == y for i, y, _ in rows[400:]]) > 0.97
    assert max(scores[i] for i in (600, 601, 602)) < 0.5


def test_toxic_texts_are_found_by_words_that_ordinary_texts_have_seldom(spark):
    rng = random.Random(8)

    def text(toxic: bool) -> str:  # words made up for the test; "réeux..." are frequent in toxic texts only
        return " ".join(("réeux" if rng.random() < (0.05 if toxic else 0.002) else "") + prose("es", 1, rng) for _ in range(200))

    rows = [(i, int(i % 5 == 0), text(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, toxic int, text string")
    model = toxicity.train(docs, docs.where("doc_id < 400").select("doc_id", "toxic"))
    found = docs.where("doc_id >= 400").select("toxic", (toxicity.score_text(model)("text") >= 0.5).alias("found")).collect()
    assert np.mean([r.found for r in found if r.toxic]) > 0.8
    assert np.mean([r.found for r in found if not r.toxic]) < 0.05


def tokens_of(text):
    return (text or "").encode().lower().split() + [None]


TEXTS = ["the cat sat", "The cat\tran", "a dog ran", None, "", "the cat sat", "zebra zebra yak", "new words only", "a a a"]


def test_scores_follow_their_definition(spark):
    rows = [(i, t, i) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], 99), (None, "the", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score long")
    found = hmm.score_texts(docs, "doc_id not in (6, 7)").collect()
    learnt = [t for i, t, _ in rows if i is not None and i not in (6, 7)]
    counts = Counter(w for t in learnt for w in tokens_of(t))
    total, types = sum(counts.values()), len(counts)
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for i, t, _ in rows:
        r, words = by_id[i], tokens_of(t)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in words))
        assert r.score < 0 and math.isfinite(r.score)
    assert hmm.score_texts(docs.limit(0)).count() == 0


def test_scores_do_not_depend_on_partitions(spark):
    rng = random.Random(7)
    docs = spark.createDataFrame([(i, prose(rng.choice(["en", "es"]), rng.randrange(150), rng)) for i in range(120)], "doc_id long, text string")
    one, many = ({r.doc_id: r.score for r in hmm.score_texts(docs.repartition(n), "doc_id % 5 > 0").collect()} for n in (1, 24))
    assert one == pytest.approx(many, abs=1e-6)


def test_expected_counts_equal_those_of_all_paths():
    rng = np.random.default_rng(4)
    model = hmm._refit(np.arange(3, dtype=np.uint64), rng.random(2), rng.random((2, 2)), rng.random((5, 2)))
    marks, begins = np.array([0, 3, 4, 4, 1, 2, 0, 1, 1, 4], np.int32), np.array([0, 3, 4, 10])
    starts, moves, emitted = np.zeros(2), np.zeros((2, 2)), np.zeros((5, 2))
    for a, b in zip(begins, begins[1:]):
        seen, paths = marks[a:b], list(itertools.product(range(2), repeat=b - a))
        chances = np.array([model.start[p[0]] * np.prod([model.moves[x, y] for x, y in zip(p, p[1:])]) * np.prod(model.emissions[seen, list(p)]) for p in paths])
        for path, chance in zip(paths, chances / chances.sum()):
            starts[path[0]] += chance
            np.add.at(emitted, (seen, list(path)), chance)
            np.add.at(moves, (list(path[:-1]), list(path[1:])), chance)
    for found, exact in zip(hmm._expected(marks, begins, model), (starts, moves, emitted)):
        assert found == pytest.approx(exact)


def test_forward_recursion_is_exact_and_training_helps():
    rng = np.random.default_rng(3)
    model = hmm._refit(np.arange(3, dtype=np.uint64), rng.random(2), rng.random((2, 2)), rng.random((5, 2)))
    marks = np.array([0, 3, 4, 1, 4, 2, 2, 0, 1, 4], np.int32)
    begins = np.array([0, 3, 5, 10])
    exact = []
    for a, b in zip(begins, begins[1:]):
        seen = marks[a:b]
        exact.append(math.log10(sum(
            model.start[p[0]] * np.prod([model.moves[x, y] for x, y in zip(p, p[1:])]) * np.prod(model.emissions[seen, list(p)])
            for p in itertools.product(range(2), repeat=b - a))))
    assert hmm.log_likelihoods(marks, begins, model) == pytest.approx(exact)
    long = np.tile(np.array([0, 1, 0, 1, 3, 2, 2, 2, 4], np.int32), 200)
    bounds = np.array([0, len(long)])
    before = hmm.log_likelihoods(long, bounds, model)[0]
    for _ in range(5):
        model = hmm._refit(model.frequent, *hmm._expected(long, bounds, model))
        after = hmm.log_likelihoods(long, bounds, model)[0]
        assert after > before
        before = after


@pytest.mark.parametrize("labels, toxic", [([], False), ([(1, 0), (2, 0)], False), ([(1, 1), (2, 1)], True)])
def test_toxicity_without_both_classes_scores_all_texts_alike(spark, labels, toxic):
    docs = spark.createDataFrame([(1, "a plain text"), (2, None), (3, "other words")], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = {r.score for r in docs.select(toxicity.score_text(model)("text").alias("score")).collect()}
    assert len(scores) == 1 and (scores.pop() >= 0.5) == toxic
