"""Near-duplicate groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from supplyline.llm import simhash
from supplyline.llm.components import connected_components


def groups_of(links, ids) -> dict[int, int]:
    """Smallest id reachable from each id, by repeated relabelling."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def brute_groups(values, distance):
    values = sorted(set(values))
    near = [(a, b) for k, a in enumerate(values) for b in values[k + 1:] if ((a ^ b) % 2**64).bit_count() <= distance]
    return groups_of(near, values)


def signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def near_copies(seed: int, centres: int, copies: int) -> list[int]:
    rng = random.Random(seed)
    found = {0, -1}
    for _ in range(centres):
        centre = rng.getrandbits(64)
        for _ in range(copies):
            value = centre
            for _ in range(rng.randint(0, 4)):
                value ^= 1 << rng.randrange(64)
            found.add(signed(value))
    return sorted(found)


def plain_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return signed(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))


def test_fingerprint_matches_bitwise_counting():
    rng = random.Random(3)
    texts = [None, "", " \t", "One", "one  TWO", "É é x y z",
             *(" ".join(rng.choices(["a", "B", "cc", "d,", "é"], k=k)) for k in (3, 4, 254, 257, 258, 900))]
    assert [simhash.fingerprint_of(t) for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("most", [16, 20_000])
def test_links_connect_what_close_pairs_connect(spark, most):
    values = near_copies(5, 4, 150) + near_copies(6, 150, 2)
    values = sorted(set(values))
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in values], "f long"), 2, most).collect()
    assert groups_of(links, values) == brute_groups(values, 2)


def test_walk_finds_every_close_pair():
    values = np.array(sorted(v % 2**64 for v in near_copies(8, 3, 60)), np.uint64)
    a, b = simhash.close_pairs(values, np.array([[0, len(values), 0, len(values)]]), 3)
    apart = np.bitwise_count(values[:, None] ^ values)
    expected = {(i, j) for i, j in zip(*np.nonzero(apart <= 3)) if i < j}
    assert sorted(map(tuple, map(sorted, zip(a.tolist(), b.tolist())))) == sorted(expected)


def test_components_of_chain_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, k) for k in range(8, 40)] + [(3, 3), (None, 5), (1, None), (8, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "x long, y long")).collect()))
    assert found == {**{i: 100 for i in range(100, 161)}, **{k: 7 for k in range(7, 40)}}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


ROWS = [(4, "one two three four five six seven", "a"), (2, "one two three four five six seven", "b"),
        (2, "one two three four five six seven", "b"), (9, "ONE two three four five six seven", None),
        (5, None, "c"), (6, "", "d"), (None, "something else altogether here", "e"), (None, " ", "f"),
        (7, "a text of its own with other words", "g"), (7, "the same id but quite another text than that", "h")]


def test_near_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, fingerprint string")
    found = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert found == sorted([(4, 2), (2, 2), (2, 2), (9, 2), (5, 5), (6, 5), (None, None), (None, 5), (7, 7), (7, 7)], key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, fingerprint string")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.fingerprint for r in kept.collect())) == ["b", "c", "e", "g", "h"]
