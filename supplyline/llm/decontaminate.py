"""Benchmark passages inside documents, found also if their parts come in another order.

Coverage is measured by greedy string tiling: the longest stretch of words that a document shares with a benchmark
item is marked again and again, never using a word twice, until no stretch of ``MIN_TILE`` words is left.

No tile can lie outside runs of words whose every ``MIN_TILE``-word window occurs in the benchmark. One pass over the
documents keeps just these runs. It needs only a bitmap of the benchmark's windows, whose size is fixed: with a
huge benchmark more runs pass it, but none is lost. Runs and items then meet by joining on shared windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyline.llm import kernels
from supplyline.session import shared_dir

MIN_TILE = 5
MIN_COVERAGE = 0.8
BITMAP_BITS = 1 << 24

# Types as objects, since reading them from text needs a session.
_LONGS = T.ArrayType(T.LongType())
_TILES = T.ArrayType(T.StructType([T.StructField(n, T.IntegerType()) for n in ("item_start", "doc_start", "length")]))
_RUNS = "array<struct<start:int,tokens:array<long>>>"


def _hashed(texts: kernels.Texts) -> tuple[np.ndarray, np.ndarray]:
    words = kernels.find_words(texts, kernels.PUNCTUATION)
    return kernels.hash_words(texts, words), words.bounds


@F.arrow_udf(_LONGS)
def _tokens(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        found = []
        for _, texts in kernels.slices(column):
            hashes, bounds = _hashed(texts)
            found += [hashes[a:b].view(np.int64) for a, b in zip(bounds, bounds[1:])]
        yield pa.array(found, pa.list_(pa.int64()))


def _windows(tokens: np.ndarray) -> np.ndarray:
    return kernels.hash_windows(tokens.view(np.uint64), MIN_TILE).view(np.int64)


@F.arrow_udf(_LONGS)
def _seeds(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Distinct windows of token lists."""
    for column in columns:
        yield pa.array([np.unique(_windows(np.array(t, np.int64))) for t in column.to_pylist()], pa.list_(pa.int64()))


def _bits(seeds: np.ndarray | Column) -> list:
    """The two bits of the bitmap that stand for a window."""
    return [seeds & (BITMAP_BITS - 1), (seeds >> 32) & (BITMAP_BITS - 1)]


def _bitmap(items: DataFrame) -> np.ndarray:
    """A bitmap with the bits of all windows; at most ``BITMAP_BITS / 32`` rows reach the driver."""
    seed = F.col("seed")
    places = F.array(seed.bitwiseAND(BITMAP_BITS - 1), F.shiftright(seed, 32).bitwiseAND(BITMAP_BITS - 1))
    rows = (items.select(F.explode("seeds").alias("seed")).select(F.explode(places).alias("bit"))
            .groupBy(F.shiftright("bit", 5).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 as int))")).alias("bits")).toPandas())
    bitmap = np.zeros(BITMAP_BITS // 32, np.uint32)
    bitmap[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).astype(np.uint32)
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)


def _find_runs(bitmap: np.ndarray) -> Callable[[str], Column]:
    """A column function for the runs of a text in which every window is in ``bitmap``."""
    packed = np.packbits(bitmap)

    @F.arrow_udf(_RUNS)
    def runs(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = np.unpackbits(packed).view(bool)
        for column in columns:
            result: list[list] = [[] for _ in range(len(column))]
            for first, texts in kernels.slices(column):
                hashes, bounds = _hashed(texts)
                one, two = _bits(kernels.hash_windows(hashes, MIN_TILE).view(np.int64))
                hits = np.flatnonzero(known[one] & known[two])
                text = np.searchsorted(bounds, hits, "right") - 1
                inside = hits + MIN_TILE <= bounds[text + 1]
                hits, text = hits[inside], text[inside]
                if not len(hits):
                    continue
                cuts = np.flatnonzero((np.diff(hits) > 1) | (np.diff(text) > 0)) + 1
                for run, i in zip(np.split(hits, cuts), text[np.concatenate([[0], cuts])]):
                    result[first + i].append({"start": run[0] - bounds[i],
                                              "tokens": hashes[run[0]:run[-1] + MIN_TILE].view(np.int64)})
            yield pa.array(result, pa.list_(pa.struct([("start", pa.int32()), ("tokens", pa.list_(pa.int64()))])))

    return runs


def tile(item: np.ndarray, text: np.ndarray, least: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in ``item``, start in ``text``, length) of two token arrays; a token 0 never matches.

    Running Karp-Rabin: windows of a search length are hashed in both arrays and equal ones extended to maximal
    matches. These are marked longest first; the search length then halves.
    """
    free_item, free_text = item != 0, text != 0
    tiles: list[tuple[int, int, int]] = []
    size = min(len(item), len(text))
    while size >= least:
        hashed_text = kernels.hash_windows(text.view(np.uint64), size)
        hashed_item = kernels.hash_windows(item.view(np.uint64), size)
        open_item = np.flatnonzero(_all_free(free_item, size))
        wanted = np.flatnonzero(_all_free(free_text, size) & np.isin(hashed_text, hashed_item[open_item]))
        places: dict[int, list[int]] = {}
        for j in wanted.tolist():
            places.setdefault(int(hashed_text[j]), []).append(j)
        matches = []
        for i in open_item.tolist():
            for j in places.get(int(hashed_item[i]), ()):
                if i and j and free_item[i - 1] and free_text[j - 1] and item[i - 1] == text[j - 1]:
                    continue  # part of the match that begins one word earlier
                n = size
                while (i + n < len(item) and j + n < len(text) and free_item[i + n] and free_text[j + n]
                       and item[i + n] == text[j + n]):
                    n += 1
                matches.append((-n, i, j))
        hidden = False
        for n, i, j in sorted(matches):
            n = -n
            if free_item[i:i + n].all() and free_text[j:j + n].all():
                free_item[i:i + n] = free_text[j:j + n] = False
                tiles.append((i, j, n))
            else:
                hidden = True  # what is left of it may still be long enough
        if not hidden:
            size = size // 2 if size // 2 > least else least if size > least else 0
    return tiles


def _all_free(free: np.ndarray, size: int) -> np.ndarray:
    """Whether all of the ``size`` places from each one on are free."""
    count = np.concatenate([[0], np.cumsum(free)])
    return count[size:] - count[:-size] == size


@F.arrow_udf(_TILES)
def _tiles(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    kind = pa.list_(pa.struct([("item_start", pa.int32()), ("doc_start", pa.int32()), ("length", pa.int32())]))
    for items, runs in pairs:
        result = []
        for item, parts in zip(items.to_pylist(), runs.to_pylist()):
            text = np.concatenate([np.array([*p["tokens"], 0], np.int64) for p in parts])
            place = np.concatenate([p["start"] + np.arange(len(p["tokens"]) + 1) for p in parts])
            result.append([{"item_start": i, "doc_start": place[j], "length": n}
                           for i, j, n in tile(np.array(item, np.int64), text)])
        yield pa.array(result, kind)


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = MIN_COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item of which tiles cover at least the share ``least``.

    Gives ``doc_id``, ``item_id``, ``coverage``, ``tiles`` (places and lengths in words) and ``text_hash`` (Spark's
    ``xxhash64`` of the text, to tell rows with the same id apart). Words are runs of letters and digits; case and
    punctuation don't matter. Items of under ``MIN_TILE`` words, null texts and empty tables match nothing. Rows that
    are exact repeats give one row.
    """
    shared_dir(docs.sparkSession)
    items = benchmark.select("item_id", _tokens(F.lower("text")).alias("item")).where(F.size("item") >= MIN_TILE).distinct()
    items = items.withColumn("seeds", _seeds("item")).checkpoint()
    runs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _find_runs(_bitmap(items))(F.lower("text")).alias("runs"))
    runs = runs.where(F.size("runs") > 0).distinct().withColumn(
        "doc", F.xxhash64("doc_id", "text_hash")).checkpoint()
    seeds = runs.select("doc", F.explode(F.array_distinct(_seeds_of_runs("runs"))).alias("seed"))
    # A tile of n words has n - 4 windows, at least a fifth of n: pairs with fewer can't reach the coverage. An item
    # that repeats a window is tried anyway, as its windows are counted once.
    enough = F.when(F.size("seeds") == F.size("item") - (MIN_TILE - 1), F.lit(least) * F.size("item") / MIN_TILE).otherwise(1)
    shared = seeds.join(items.select("item_id", F.explode("seeds").alias("seed")), "seed").groupBy("doc", "item_id").agg(
        F.count("*").alias("n"))
    pairs = shared.join(items, "item_id").where(F.col("n") >= enough).select("doc", "item_id", "item")
    tiled = pairs.join(runs, "doc").withColumn("tiles", _tiles("item", "runs"))
    covered = F.aggregate("tiles", F.lit(0), lambda total, t: total + t["length"])
    return tiled.withColumn("coverage", covered / F.size("item")).where(F.col("coverage") >= least).select(
        "doc_id", "item_id", "coverage", "tiles", "text_hash")


@F.arrow_udf(_LONGS)
def _seeds_of_runs(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        yield pa.array([np.concatenate([_windows(np.array(run["tokens"], np.int64)) for run in runs])
                        for runs in column.to_pylist()], pa.list_(pa.int64()))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: float = MIN_COVERAGE) -> DataFrame:
    """``docs`` without the rows that contain a benchmark item."""
    leaks = find_leaks(docs, benchmark, least).select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))
    same = docs["doc_id"].eqNullSafe(F.col("__id")) & (F.xxhash64(docs["text"]) == F.col("__hash"))
    return docs.join(leaks.distinct(), same, "left_anti")
