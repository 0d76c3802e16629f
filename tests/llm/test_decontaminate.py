"""Benchmark passages in documents, also reordered ones, and greedy tiles against their definition."""

from __future__ import annotations

import random

import numpy as np

from supplyline.llm import decontaminate

ITEM = "Which river flows through the old town, and how many bridges cross it before it reaches the open sea?"
WORDS = ITEM.split()
SWAPPED = " ".join(WORDS[10:] + ["then"] + WORDS[:10])


def test_whole_and_reordered_passages_are_found(spark):
    filler = " ".join(f"w{i}" for i in range(3000))
    docs = [(1, f"{filler} {ITEM.upper()} {filler}", "a"), (2, f"intro {SWAPPED} outro", "b"), (3, filler, "c"),
            (4, " ".join(WORDS[:9]) + " something else", "d"), (5, None, "e"), (6, "", "f"), (None, ITEM, "g"), (1, "clean text", "h"),
            (1, f"{filler} {ITEM.upper()} {filler}", "a")]
    items = [(10, ITEM, "x"), (11, "too short", "x"), (12, None, "x"), (13, "la la la la la la la la la la", "x"), (10, ITEM, "y")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id long, text string, doc_id string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(docs, bench).collect()}
    assert set(found) == {(1, 10), (2, 10), (None, 10)}
    assert found[2, 10].coverage == 1 and len(found[2, 10].tiles) == 2 and found[1, 10].tiles[0].doc_start == 3000
    assert sorted(r.item_id for r in decontaminate.drop_leaks(docs, bench).collect()) == ["c", "d", "e", "f", "h"]
    assert decontaminate.find_leaks(docs, bench.limit(0)).count() == 0
    assert decontaminate.find_leaks(docs.limit(0), bench).count() == 0


def test_case_of_letters_beyond_ascii_does_not_matter(spark):
    item = "Übung Ärger Élan Öfen Ñandú Çelik Åse Ørsted Žižek Šik"
    docs = spark.createDataFrame([(1, f"before {item.lower()} after")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.coverage for r in decontaminate.find_leaks(docs, bench).collect()] == [1.0]


def greedy(item, text, least):
    """The longest common stretch of free words again and again, by trying all pairs of places."""
    free_item, free_text, covered = [True] * len(item), [True] * len(text), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and free_item[i + n] and free_text[j + n] and item[i + n] == text[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return covered
        free_item[i:i + n], free_text[j:j + n] = [False] * n, [False] * n
        covered += n


def test_tiles_match_plain_greedy_search():
    rng = random.Random(9)
    for _ in range(60):
        item = rng.choices(range(1, 9), k=rng.randint(5, 30))
        text = [w for _ in range(3) for a in [rng.randrange(len(item))] for w in item[a:a + rng.randint(2, 15)] + [rng.randint(1, 9)]]
        tiles = decontaminate.tile(np.array(item, np.int64), np.array(text, np.int64), 3)
        for i, j, n in tiles:
            assert n >= 3 and item[i:i + n] == text[j:j + n]
        used = [i + k for i, _, n in tiles for k in range(n)]
        assert len(used) == len(set(used)) and max((n for *_, n in tiles), default=0) == max(
            (n for i in range(len(item)) for j in range(len(text)) for n in range(3, 31) if item[i:i + n] == text[j:j + n] and i + n <= len(item) and j + n <= len(text)), default=0)
        assert abs(len(used) - greedy(item, text, 3)) <= 4  # ties between equally long stretches may fall either way
