"""Near-duplicate documents by the Hamming distance of 64-bit SimHash fingerprints.

Fingerprints within a few bits of each other are found by joining a binary trie with itself: pairs of nodes are
visited together, the bits in which their paths differ are added up, and a pair is dropped as soon as it has more
than the allowed number. Visiting from the first bit would keep almost all pairs alive for many levels. So the
fingerprints are laid out once per block of bits, with that block in front: two fingerprints that differ in at most
``k`` bits agree on at least one of ``k + 1`` blocks, and below it few pairs stay alive.

A task gets the nodes below one block value. Where too many fingerprints share it, as those of a large group of near
copies do, Spark itself walks on: the node splits into the pairs of its descendants that are still close enough,
each of them a task's share. So no group ever has to fit one task, and every link is found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyline.llm.components import connected_components
from supplyline.session import shared_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# A pair of trie nodes with more fingerprints than this is split before it goes to a task.
NODE_FINGERPRINTS = 20_000
# Bits by which such a pair is split at a time.
STEP = 4

# For each byte, eight lanes of a 64-bit number that hold its bits; lanes count up to 255 rows without overflow.
_LANES = np.array([sum(((byte >> bit) & 1) << (8 * bit) for bit in range(8)) for byte in range(256)], np.uint64)


def fingerprint_of(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a text: each bit is set if over half of the shingles' hashes have it."""
    words = (text or "").encode().lower().split()  # of bytes: only A-Z change, only ASCII white space parts words
    if not words:
        return 0
    last = max(1, len(words) - shingle + 1)
    hashed = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), HASH_SEED) for i in range(last)], "<u8")
    lanes = np.add.reduceat(_LANES[hashed.view(np.uint8).reshape(-1, 8)], np.arange(0, last, 255), axis=0)
    counts = lanes.astype("<u8").view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > last, bitorder="little").view("<i8")[0])


def fingerprint(shingle: int = SHINGLE_WORDS) -> Callable[[str], Column]:
    """A column function for the fingerprint of whole texts; 0 for a text that is null or has no word."""

    @F.arrow_udf("long")
    def of(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([fingerprint_of(text, shingle) for text in column.to_pylist()], pa.int64())

    # So marked, it isn't moved below a join that leaves few rows to fingerprint.
    return of.asNondeterministic()


def close_pairs(values: np.ndarray, ranges: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of ``values`` within ``distance`` bits, by walking pairs of trie nodes.

    A node is a range of sorted values with a common prefix. ``ranges`` [n, 4] holds the pairs to begin with, each
    as two ranges, equal ones or apart; the values of a range must be distinct.
    """
    left, right = [], []
    pairs, apart = ranges, np.zeros(len(ranges), np.int8)
    for bit in range(63, -2, -1):
        a, a_end, b, b_end = pairs.T
        single = (a_end - a == 1) & (b_end - b == 1) & (a != b)
        x, y = a[single], b[single]
        near = np.bitwise_count(values[x] ^ values[y]) <= distance
        left.append(x[near])
        right.append(y[near])
        alive = ~single & ~((a == b) & (a_end - a < 2))
        if not alive.any():
            break
        a, a_end, b, b_end, apart = a[alive], a_end[alive], b[alive], b_end[alive], apart[alive]
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        a_cut, b_cut = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        other = a != b
        pairs = np.concatenate([
            np.column_stack([a, a_cut, b, b_cut]), np.column_stack([a_cut, a_end, b_cut, b_end]),
            np.column_stack([a, a_cut, b_cut, b_end]), np.column_stack([a_cut, a_end, b, b_cut])[other]])
        apart = np.concatenate([apart, apart, apart + 1, apart[other] + 1])
        kept = (apart <= distance) & (pairs[:, 0] < pairs[:, 1]) & (pairs[:, 2] < pairs[:, 3])
        pairs, apart = pairs[kept], apart[kept]
    return np.concatenate(left), np.concatenate(right)


def spanning_links(left: np.ndarray, right: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect the same ones of ``n`` positions: each to the first of its component."""
    low = np.arange(n)
    while True:
        least = np.minimum(low[left], low[right])
        new = low.copy()
        np.minimum.at(new, low[left], least)
        np.minimum.at(new, low[right], least)
        new = new[new]
        if np.array_equal(new, low):
            break
        low = new
    linked = np.flatnonzero(low != np.arange(n))
    return linked, low[linked]


def _links_of_nodes(distance: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links of the node pairs of a partition, whose rows come in order of node pair, side and bits."""

    def links(table: pa.Table) -> pa.RecordBatch:
        node, side, bits, value = (table.column(c).to_numpy() for c in ("node", "side", "bits", "value"))
        new = np.flatnonzero(np.concatenate([[True], (node[1:] != node[:-1]) | (side[1:] != side[:-1])]))
        ends = np.append(new[1:], len(node))
        whole = side[new] == 0
        first = np.flatnonzero(side[new] == 1)
        first = first[first + 1 < len(new)]
        first = first[node[new[first]] == node[new[first + 1]]]
        ranges = np.concatenate([np.column_stack([new[whole], ends[whole]] * 2),
                                 np.column_stack([new[first], ends[first], new[first + 1], ends[first + 1]])])
        a, b = close_pairs(bits.view(np.uint64), ranges, distance)
        a, b = spanning_links(a, b, len(value))
        return pa.record_batch({"a": pa.array(value[a]), "b": pa.array(value[b])})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= 4 * NODE_FINGERPRINTS:  # work on all node pairs but the last, which may go on
                table = pa.Table.from_batches(held)
                node = table.column("node").to_numpy()
                cut = int(np.flatnonzero(node != node[-1])[-1]) + 1 if node[0] != node[-1] else 0
                if cut:
                    yield links(table.slice(0, cut))
                    held = table.slice(cut).to_batches()
                    size = len(table) - cut
        if size:
            yield links(pa.Table.from_batches(held))

    return run


def _blocks(distance: int) -> list[tuple[int, int]]:
    """First bit and width of ``distance + 1`` blocks that cover all 64 bits."""
    cuts = [64 * k // (distance + 1) for k in range(distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _prefix(bits: Column, length: Column) -> Column:
    """The first ``length`` bits (1 or more), as a number."""
    return F.call_function("shiftrightunsigned", bits, (64 - length).cast("int"))


def _split(rows: DataFrame, distance: int) -> DataFrame:
    """Each row of a crowded node pair, once for every pair of descendants that it belongs to."""
    own = _prefix(F.col("bits"), F.col("depth") + STEP).bitwiseAND((1 << STEP) - 1)
    rows = rows.withColumn("own", own.cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit((1 << STEP) - 1))))
    rows = rows.withColumn("apart", F.col("apart") + F.bit_count(F.col("own").bitwiseXOR(F.col("other")))).where(
        F.col("apart") <= distance)
    same, swap = F.col("side") == 0, F.col("side") == 2
    low = F.when(same, F.least("own", "other")).when(swap, F.col("other")).otherwise(F.col("own"))
    high = F.when(same, F.greatest("own", "other")).when(swap, F.col("own")).otherwise(F.col("other"))
    side = F.when(same, F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1)
                  .otherwise(2)).otherwise(F.col("side"))
    return rows.select("value", "bits", F.xxhash64("node", low, high).alias("node"), side.cast("int").alias("side"),
                       (F.col("depth") + STEP).alias("depth"), F.col("apart").cast("int").alias("apart"))


def close_fingerprints(fingerprints: DataFrame, distance: int = MAX_DISTANCE, most: int = NODE_FINGERPRINTS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits of each other.

    ``fingerprints`` has one integer column of distinct values. The links are enough to reach every fingerprint
    from every other one that a chain of close pairs connects; they aren't all the close pairs.
    """
    if most < 16:
        raise ValueError("a node must be allowed 16 fingerprints, as its last bits are not split")
    shared_dir(fingerprints.sparkSession)
    name = F.col(fingerprints.columns[0])
    layouts = F.array(*[F.struct(F.lit(k).alias("block"), F.lit(width).alias("depth"),
                                 (F.shiftleft(name, first).bitwiseOR(F.shiftrightunsigned(name, 64 - first))
                                  if first else name).alias("bits"))
                        for k, (first, width) in enumerate(_blocks(distance))])
    rows = fingerprints.select(name.alias("value"), F.inline(layouts))
    rows = rows.select("value", "bits", F.xxhash64("block", _prefix(F.col("bits"), F.col("depth"))).alias("node"),
                       F.lit(0).alias("side"), "depth", F.lit(0).alias("apart"))
    ready = None
    while True:
        crowded = rows.groupBy("node").agg(F.count("*").alias("n")).where(F.col("n") > most).select("node").checkpoint()
        if crowded.isEmpty():
            break
        quiet = rows.join(crowded, "node", "left_anti").select(rows.columns)
        ready = quiet if ready is None else ready.union(quiet)
        rows = _split(rows.join(crowded, "node", "left_semi").select(rows.columns), distance).checkpoint()
    ready = rows if ready is None else ready.union(rows)
    # Sorted with the sign bit flipped, so that the bits are in unsigned order: that of the trie's leaves.
    ordered = (ready.select("node", "side", "bits", "value").repartition("node")
               .sortWithinPartitions("node", "side", F.col("bits").bitwiseXOR(F.lit(-1 << 63))))
    return ordered.mapInArrow(_links_of_nodes(distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (64-bit integer) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that a chain of fingerprints within ``distance`` bits reaches, the
    document itself included. Null and wordless texts share the fingerprint 0 and are linked like any other. Rows
    with a null ``doc_id`` are grouped too, but never name a group: one of them alone has a null ``component_id``.
    """
    shared_dir(docs.sparkSession)
    found = docs.select("doc_id", fingerprint(shingle)("text").alias("fingerprint")).checkpoint()
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_fingerprints(distinct.select("fingerprint"), distance))
    groups = groups.withColumnRenamed("id", "fingerprint")
    named = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = named.select("fingerprint", "component").join(
        named.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    return found.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each group of near duplicates is kept.

    It is the one with the smallest ``doc_id``; of exact repeats of its row, one stays.
    """
    groups = near_duplicates(docs, shingle, distance).checkpoint()
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    ids = groups.groupBy("doc_id").agg(F.count("*").alias("n"), F.bool_or(first).alias("first"))
    # An id on one row says all; only rows that share an id, or have none, are told apart by their fingerprint.
    leave = ids.where("doc_id is not null and (n > 1 or not first)").select("doc_id")
    kept = docs.where("doc_id is not null").join(leave, "doc_id", "left_anti").select(docs.columns)
    shared = ids.where("doc_id is null or n > 1").select(F.col("doc_id").alias("__id"))
    if shared.isEmpty():
        return kept
    unclear = docs.join(shared, docs["doc_id"].eqNullSafe(F.col("__id")), "left_semi")
    unclear = unclear.withColumn("__fingerprint", fingerprint(shingle)("text")).dropDuplicates(["doc_id", "__fingerprint"])
    chosen = groups.where(first).select(F.col("doc_id").alias("__id"), F.col("fingerprint").alias("__chosen")).distinct()
    match = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__fingerprint") == F.col("__chosen"))
    return kept.union(unclear.join(chosen, match, "left_semi").select(docs.columns))
