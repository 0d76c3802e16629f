"""Spelling variants: words that differ in one letter from a far more frequent one, found without comparing all pairs.

The letters are dealt into a few groups of about equal use, and a word is arranged in a trie by how often it has letters
of the first group, of the second, and so on. One inserted letter adds one to a single count, a dropped one takes one
away, and a replaced one does at most both. So a word's neighbours lie where a depth-first search gets to that may go
one up once (the surplus) and one down once (the deficit). The words at the leaves it reaches are compared letter by
letter.

Spark deals out the trie by its first levels: every word is sent to the subtree it lies in, and as a visitor to the ones
its surplus and deficit can reach. How many levels are used for this grows with the vocabulary, so that a subtree fits
a task. A pair in different subtrees meets in the later one only.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyline.session import shared_dir

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LETTERS = 7
MIN_COUNT = 2
# A form is this many times as frequent as its variants.
FACTOR = 10

LEVELS = 12
# Words of a subtree that one task holds.
SUBTREE_WORDS = 50_000
# Letters compared at once.
LETTERS_AT_ONCE = 1 << 22
# Each form has ``FACTOR`` times the count of its variant, so 2 ** 5 steps reach beyond any 64-bit count.
DOUBLINGS = 5


def find_words(text: Column, min_letters: int = MIN_LETTERS) -> Column:
    """The maximal runs of at least so many letters of a text, with A-Z in lower case; none for a null text."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(f"{LETTERS}{{{min_letters},}}"), 0)


def _letter_groups(words: DataFrame) -> list[str]:
    """The letters of all words in ``LEVELS`` groups of about equal use. An alphabet is small, so it meets here."""
    used = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count().collect()
    groups, load = [""] * LEVELS, [0] * LEVELS
    for letter, count in sorted(used, key=lambda row: (-row[1], row[0])):
        least = load.index(min(load))
        groups[least] += letter
        load[least] += count
    return groups


def _steps(levels: int) -> list[tuple[int, ...]]:
    """Changes of the first counts by one surplus and one deficit at most, to the same or a later subtree."""
    up = [(i, levels) for i in range(levels)]
    both = itertools.combinations(range(levels), 2)
    return [(0,) * levels, *[tuple((k == i) - (k == j) for k in range(levels)) for i, j in (*up, *both)]]


class _Letters:
    """The letters of a list of words as numbers, one word after the other."""

    def __init__(self, words: pa.Array):
        raw = "".join(words.to_pylist()).encode("utf-32-le")
        self.codes = np.frombuffer(raw, np.uint32)
        self.lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        # A letter has less than 21 bits, so three fit in one number. Short words have no such ends.
        self.short = self.lengths < 6
        ends = self.starts, self.starts + self.lengths - 3
        self.first, self.last = (sum(self.codes[np.where(self.short, 0, at) + k].astype(np.int64) << (21 * k) for k in range(3))
                                 if len(self.codes) > 2 else np.zeros(len(at), np.int64) for at in ends)

    def counts(self, groups: list[str]) -> np.ndarray:
        known = np.array(sorted(ord(c) for g in groups for c in g), np.uint32)
        group_of = np.array([next(i for i, g in enumerate(groups) if chr(c) in g) for c in known])
        owner = np.repeat(np.arange(len(self.lengths)), self.lengths)
        cell = owner * len(groups) + group_of[np.searchsorted(known, self.codes)]
        return np.bincount(cell, minlength=len(self.lengths) * len(groups)).reshape(-1, len(groups))


def _ends_agree(letters: _Letters, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """False where both the first and the last three letters differ, which takes more than one changed letter."""
    return (letters.first[a] == letters.first[b]) | (letters.last[a] == letters.last[b]) | letters.short[a] | letters.short[b]


def _one_letter_apart(letters: _Letters, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words a[i] and b[i] differ by exactly one inserted, dropped or replaced letter."""
    shorter = letters.lengths[a] > letters.lengths[b]
    a, b = np.where(shorter, b, a), np.where(shorter, a, b)
    size, extra = letters.lengths[a], letters.lengths[b] - letters.lengths[a]
    owner = np.repeat(np.arange(len(a)), size)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
    one, other = letters.codes[letters.starts[a][owner] + at], letters.starts[b][owner] + at
    differs = one != letters.codes[other]
    unlike = np.bincount(owner[differs], minlength=len(a))
    # With one letter more, the words are equal up to it, and equal after it if moved by one.
    first = size.copy()
    np.minimum.at(first, owner[differs], at[differs])
    moved = (at >= first[owner]) & (one != letters.codes[np.minimum(other + 1, len(letters.codes) - 1)])
    return np.where(extra == 0, unlike == 1, (extra == 1) & (np.bincount(owner[moved], minlength=len(a)) == 0))


class _Trie:
    """Members arranged by successive counts. A table per level gives the child of a node for each count, or -1.

    Counts over ``MOST`` count as that: words with more of a letter group share a branch, and are told apart at the leaf.
    """

    MOST = 15

    def __init__(self, counts: np.ndarray):
        counts = np.minimum(counts, self.MOST)
        self.order = np.lexsort(counts.T[::-1])
        self.width = self.MOST + 3
        node, nodes, self.children = np.zeros(len(counts), np.int64), 1, []
        for level in counts[self.order].T:
            keys, node = np.unique(node * self.width + level + 1, return_inverse=True)
            table = np.full(nodes * self.width, -1, np.int32)
            table[keys] = np.arange(len(keys))
            self.children.append(table)
            nodes = len(keys)
        self.first = np.searchsorted(node, np.arange(nodes + 1))

    def step(self, level: int, nodes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The children with the given counts, and where in ``nodes`` they exist."""
        found = self.children[level][nodes * self.width + counts + 1]
        there = np.flatnonzero(found >= 0)
        return found[there].astype(np.int64), there

    def search(self, counts: np.ndarray, words: np.ndarray, nodes: np.ndarray, level: int, surplus: int, deficit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Depth first from ``nodes``: (word, leaf) for all leaves within the rest of the budget. ``counts`` is by level."""
        if not len(words):
            return
        if level == len(counts):
            yield words, nodes
            return
        own = counts[level][words]
        for change in (0, *(1,) * surplus, *(-1,) * deficit):
            found, there = self.step(level, nodes, own + change)
            yield from self.search(counts, words[there], found, level + 1, surplus - (change == 1), deficit - (change == -1))


def _near_pairs(table: pa.Table, groups: list[str], steps: list[tuple[int, ...]]) -> pa.Table:
    """Pairs of near words of some subtrees: ``step`` tells members (-1) from visitors and how these got there."""
    words, n, step = pa.concat_arrays(table["word"].chunks), table["n"], table["step"].to_numpy()
    letters = _Letters(words)
    counts = letters.counts(groups)
    members = np.flatnonzero(step < 0)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    if len(members):
        trie = _Trie(counts[members])
        by_level = np.ascontiguousarray(np.minimum(counts, trie.MOST).T)
        for i, changes in enumerate(steps):
            visitors = np.flatnonzero(step == i)
            nodes = np.zeros(len(visitors), np.int64)
            for level, change in enumerate(changes):
                nodes, there = trie.step(level, nodes, np.minimum(counts[visitors, level] + change, trie.MOST))
                visitors = visitors[there]
            for word, leaf in trie.search(by_level, visitors, nodes, len(changes), 1 - changes.count(1), 1 - changes.count(-1)):
                sizes = trie.first[leaf + 1] - trie.first[leaf]
                # Leaves are compared in portions, whatever their number of words.
                portion = np.cumsum(sizes * (letters.lengths[word] + 1)) // LETTERS_AT_ONCE
                for cut in np.split(np.arange(len(word)), np.flatnonzero(np.diff(portion)) + 1):
                    owner = np.repeat(cut, sizes[cut])
                    inside = np.arange(len(owner)) - np.repeat(np.cumsum(sizes[cut]) - sizes[cut], sizes[cut])
                    a, b = word[owner], members[trie.order[trie.first[leaf[owner]] + inside]]
                    alike = _ends_agree(letters, a, b)
                    a, b = a[alike], b[alike]
                    near = _one_letter_apart(letters, a, b)
                    found.append((a[near], b[near]))
    a, b = (np.concatenate([pair[k] for pair in found]) if found else np.zeros(0, np.int64) for k in (0, 1))
    return pa.table({"word": words.take(pa.array(a)), "near": words.take(pa.array(b)), "n": n.take(pa.array(a)), "near_n": n.take(pa.array(b)),
                     "own": pa.array((step[a] == 0))})


def near_words(words: DataFrame, subtree_words: int = SUBTREE_WORDS) -> DataFrame:
    """``word``, ``near``, ``n`` and ``near_n`` for every ordered pair of ``words`` (``word``, ``n``) one letter apart."""
    groups = _letter_groups(words)
    count = lambda letters: F.length("word") - F.length(F.translate("word", letters, "")) if letters else F.lit(0)
    levels, largest = 0, subtree_words + 1
    while largest > subtree_words and levels < LEVELS:
        levels += 1
        largest = words.groupBy(*[count(g).alias(f"c{i}") for i, g in enumerate(groups[:levels])]).count().agg(F.max("count")).first()[0] or 0
    steps = _steps(levels)
    own = [count(g) for g in groups[:levels]]
    sent = [F.struct(F.lit(i).alias("step"), F.array(*[c + change for c, change in zip(own, changes)]).alias("subtree"))
            for i, changes in enumerate([(0,) * levels, *steps], start=-1)]
    spark = words.sparkSession
    tasks = F.lit(max(int(spark.conf.get("spark.sql.shuffle.partitions")), words.count() * len(sent) // (4 * subtree_words)))
    dealt = words.select("word", "n", F.inline(F.array(*sent))).withColumn("bucket", F.pmod(F.xxhash64("subtree"), tasks)).drop("subtree")
    pairs = dealt.groupBy("bucket").applyInArrow(lambda table: _near_pairs(table, groups, steps),
                                                 "word string, near string, n long, near_n long, own boolean")
    # Two words of one subtree find each other; of those in different ones, only the visitor finds the other.
    turned = pairs.where("not own").select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("near_n").alias("n"), F.col("n").alias("near_n"))
    return pairs.drop("own").unionByName(turned)


def group_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, factor: int = FACTOR,
                   subtree_words: int = SUBTREE_WORDS) -> DataFrame:
    """One row per word of the column ``word`` with enough letters and occurrences; its form is how it is likely meant.

    ``n`` counts the word's rows and ``n_near`` the words one letter apart. ``form`` is the most frequent of these (on a
    tie the first by code points) if it has at least ``factor`` times the word's count, else null; ``form_n`` is its
    count. ``root`` is where following forms ends, the word itself if it has none. Nulls are no words; an empty table
    gives no rows.
    """
    shared_dir(words.sparkSession)
    counts = (words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= min_count).checkpoint())
    best = near_words(counts, subtree_words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best"))
    known = counts.join(best, "word", "left").withColumn("_is_form", -F.col("best.n") >= factor * F.col("n")).select(
        "word", F.when(F.col("_is_form"), F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("_is_form"), -F.col("best.n")).alias("form_n")).checkpoint()
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(DOUBLINGS):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("_further", "root").alias("root")).checkpoint()
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
