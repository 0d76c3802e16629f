"""The trie of conversation beginnings: which conversations start alike, and how many tokens sharing them would save.

Every distinct sequence of a conversation's first turns is a node. Conversations are sorted by their turns, so that
those with a common beginning are neighbours, and the number of first turns that each shares with the one before it
(its LCP) is kept. All conversations below a node then form one interval, whose ends are where the LCP falls under the
node's depth. A sparse table answers the smallest LCP of any range at once; each node finds both ends by binary search
in it, independent of all others.

Spark sorts the conversations by range, each as digests of its turns; equal ones count as one with their number. Tasks
take runs of them. A node that touches the edge of a run may go on in the next, so tasks give only their part of it;
there are no more of these than the first and last conversation of a run have turns. Parts of one node are added up,
and the same interval search over these few nodes completes their sums.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyline.llm.kernels import mixed
from supplyline.session import shared_dir

# Turns that a task holds at once.
RUN_TURNS = 1 << 20

WORD = r"[^\x20\x09-\x0D]+"

NODE = ("key_a long, key_b long, parent_a long, parent_b long, conv_id long, depth long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, words long, sequence binary, started long, complete boolean")
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "sequence"]


def digest_turns(conversations: DataFrame, order: list[str | Column]) -> DataFrame:
    """``conv_id``, ``place`` (how turns sort), ``digest`` and ``words`` of every turn; null roles and texts are empty.

    ``order`` sorts the turns of a conversation; nulls come first. Turns that tie are put in order of their digests.
    Later steps need nothing else of a turn, so whole texts are never shuffled.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct(*order).alias("place"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).alias("words"))


def sequences(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``turns`` (digests and word counts in order) and ``sequence``, equal for equal conversations.

    ``conv_ids`` may name conversations without any turn. A conversation is held in one row, at about 20 bytes a turn.
    """
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "digest", "words"))).alias("turns"))
    if conv_ids is not None:
        whole = conv_ids.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(whole, "conv_id", "left")
    digests = F.coalesce(F.col("turns.digest"), F.array().cast("array<binary>"))
    return whole.select("conv_id", digests.alias("digests"), F.coalesce(F.col("turns.words"), F.array().cast("array<int>")).alias("words"),
                        F.unhex(F.md5(F.array_join(F.transform(digests, F.hex), ""))).alias("sequence"))


class Minima:
    """Smallest value of any range of an array, by a table of the minima of all stretches of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.table = [values]
        while 2 << (len(self.table) - 1) <= len(values):
            below, half = self.table[-1], 1 << (len(self.table) - 1)
            self.table.append(np.minimum(below[:-half], below[half:]))

    def over(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum of values[first..last], both included."""
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        found = np.empty(len(first), self.table[0].dtype)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.table[k][first[at]], self.table[k][last[at] - (1 << int(k)) + 1])
        return found

    def right(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The last position up to which all values after ``start`` are at least ``least``."""
        for k in reversed(range(len(self.table))):
            inside = start + (1 << k) < len(self.table[0])
            ahead = self.table[k][np.where(inside, start + 1, 0)]
            start = np.where(inside & (ahead >= least), start + (1 << k), start)
        return start

    def left(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first position such that all values after it, up to ``start``, are at least ``least``."""
        for k in reversed(range(len(self.table))):
            inside = start - (1 << k) >= 0
            behind = self.table[k][np.where(inside, start - (1 << k) + 1, 0)]
            start = np.where(inside & (behind >= least), start - (1 << k), start)
        return start


class Run(NamedTuple):
    digests: np.ndarray   # turns x 2, all conversations one after the other
    words: np.ndarray
    offsets: np.ndarray   # conversation i has the turns offsets[i] to offsets[i + 1]
    conv_ids: np.ndarray  # smallest id of those that are equal
    copies: np.ndarray
    sequence: pa.Array


def _shared(digests: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the one before it; -1 for the first."""
    lengths = np.diff(offsets)
    lcp = np.zeros(len(lengths), np.int64)
    live = np.arange(1, len(lengths))
    depth = 0
    while len(live):
        live = live[np.minimum(lengths[live], lengths[live - 1]) > depth]
        live = live[(digests[offsets[live] + depth] == digests[offsets[live - 1] + depth]).all(axis=1)]
        depth += 1
        lcp[live] = depth
    lcp[0] = -1
    return lcp


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i the numbers starts[i] to ends[i] - 1, in one array, and i for each of them."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner], owner


def _prefix_keys(run: Run) -> np.ndarray:
    """128 bits that tell the first d turns of a conversation from all others, for each d from 0 to its length."""
    turn, owner = _ranges(run.offsets[:-1], run.offsets[1:])
    place = (turn - run.offsets[owner] + 1).astype(np.uint64)
    running = np.zeros((len(turn) + 1, 2), np.uint64)
    np.cumsum(mixed(run.digests ^ mixed(place)[:, None]), axis=0, out=running[1:])
    keys = np.zeros((len(turn) + len(run.copies), 2), np.uint64)
    keys[turn + owner + 1] = running[1:] - running[run.offsets[owner]]
    return keys


def _nodes(run: Run, number: int) -> pa.RecordBatch:
    """All nodes of a run of sorted conversations, parents before children; those on its edge hold only their part."""
    lengths, lcp, n = np.diff(run.offsets), _shared(run.digests, run.offsets), len(run.copies)
    minima = Minima(lcp)
    # A conversation starts a node at each depth that the one before it does not share.
    depth, owner = _ranges(lcp + 1, lengths + 1)
    first_node = np.concatenate([[0], np.cumsum(lengths - lcp)])
    last = minima.right(owner, depth)
    members = np.concatenate([[0], np.cumsum(run.copies)])
    n_convs = members[last + 1] - members[owner]
    smallest = Minima(run.conv_ids)
    conv_id = smallest.over(owner, last)
    # A parent is the interval one turn less deep around the same conversation.
    child = depth > 0
    above = np.where(child, depth - 1, 0)
    parent_first = minima.left(owner, above)
    parent = np.where(child, first_node[parent_first] + above - lcp[parent_first] - 1, -1)
    turn = np.where(child, run.offsets[owner] + depth - 1, 0)
    words = np.where(child, run.words[turn] if len(run.words) else 0, 0)
    keys = _prefix_keys(run)
    key = keys[run.offsets[owner] + owner + depth]
    # The part of a node on the edge can't be completed here.
    open_ = (owner == 0) | (last == n - 1)
    end = first_node[last + 1]
    n_children = np.bincount(parent[child], minlength=len(depth))

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[end] - total[np.arange(len(values))]

    leaves = below(((n_children == 0) & ~open_).astype(np.int64))
    saved = below(np.where(open_, 0, (n_convs - 1) * words))
    inner = open_ & child
    # What hangs below a deeper node of the edge counts there.
    for sums in (leaves, saved):
        np.subtract.at(sums, parent[inner], sums[inner].copy())
    n_children = n_children - np.bincount(parent[inner], minlength=len(depth))
    parent_open = open_[np.where(child, parent, 0)]
    ends = pa.array(np.where(depth == lengths[owner], owner, -1))
    return pa.RecordBatch.from_arrays([
        *(pa.array(x.view(np.int64)) for x in (key[:, 0].copy(), key[:, 1].copy())),
        *(pa.array(keys[np.where(child, run.offsets[owner] + owner + above, 0)][:, k].copy().view(np.int64), mask=~child) for k in (0, 1)),
        pa.array(conv_id), pa.array(depth), pa.array(conv_id[np.where(child, parent, 0)], mask=~child | parent_open), pa.array(n_convs),
        pa.array(n_children), pa.array(leaves), pa.array(saved), pa.array(words),
        run.sequence.take(pa.array(np.asarray(ends), mask=np.asarray(ends) < 0)),
        pa.array(number + np.arange(len(depth))), pa.array(~open_)],
        names=[c.split()[0] for c in NODE.split(", ")])


def _read_run(batches: list[pa.RecordBatch]) -> Run:
    table = pa.Table.from_batches(batches).combine_chunks()
    column = lambda name: table[name].combine_chunks() if table[name].num_chunks != 1 else table[name].chunk(0)
    digests = column("digests")
    raw = b"".join(digests.flatten().to_pylist())
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(digests).to_numpy(zero_copy_only=False))]).astype(np.int64)
    return Run(np.frombuffer(raw, np.uint64).reshape(-1, 2), column("words").flatten().to_numpy(zero_copy_only=False).astype(np.int64), offsets,
               column("conv_id").to_numpy(), column("copies").to_numpy(), column("sequence"))


def _nodes_of_partition(batches: Iterator[pa.RecordBatch], run_turns: int) -> Iterator[pa.RecordBatch]:
    number, held, turns = TaskContext.get().partitionId() << 46, [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            turns += len(batch["words"].flatten()) + batch.num_rows
        if turns >= run_turns:
            yield _nodes(_read_run(held), number)
            number, held, turns = number + (1 << 28), [], 0
    if held:
        yield _nodes(_read_run(held), number)


def _complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the sums of the nodes on the edges of runs; they come in one task, parents before children."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    nodes = pa.Table.from_batches(held).to_pandas()
    depth, at = nodes["depth"].to_numpy(), np.arange(len(nodes))
    minima = Minima(depth)
    end = minima.right(at, depth + 1) + 1
    parent = minima.left(at, depth)
    child = depth > 0
    nodes["n_children"] += np.bincount(parent[child], minlength=len(nodes))
    nodes["n_leaves"] += nodes["n_children"] == 0
    nodes["saved_tokens"] += (nodes["n_convs"] - 1) * nodes["words"]
    for name in ("n_leaves", "saved_tokens"):
        total = np.concatenate([[0], np.cumsum(nodes[name].to_numpy())])
        nodes[name] = total[end] - total[at]
    nodes["parent_conv_id"] = nodes["conv_id"].to_numpy()[parent]
    nodes["parent_conv_id"] = nodes["parent_conv_id"].astype("Int64").where(child)
    yield pa.RecordBatch.from_pandas(nodes, preserve_index=False)


def build(conversations: DataFrame, run_turns: int = RUN_TURNS) -> DataFrame:
    """The nodes of the trie of ``sequences``: one row per distinct sequence of first turns, the empty one included.

    A node's members are the conversations that begin with it. ``conv_id`` is the smallest of them, so the node's last
    turn is turn number ``depth`` of that conversation; ``parent_conv_id`` is its parent's (null for the root).
    ``n_convs`` counts members, ``n_children`` the nodes one turn longer, ``n_leaves`` the childless nodes from this one
    down. ``saved_tokens`` sums, from this node down, the words of each node's last turn once for every member but one:
    what a model saves if it reads shared beginnings once. ``sequence`` is that of the conversations that end here, null
    if none does. No conversations give no rows. ``run_turns`` bounds what a task holds and does not change the result.
    """
    spark = conversations.sparkSession
    shared_dir(spark)
    distinct = conversations.groupBy("sequence", "digests", "words").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored once: sorting anew could cut the runs elsewhere.
    nodes = (distinct.repartitionByRange(tasks, "digests").sortWithinPartitions("digests")
             .mapInArrow(functools.partial(_nodes_of_partition, run_turns=run_turns), NODE).checkpoint())
    parts = nodes.where("not complete").groupBy("key_a", "key_b", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("sequence").alias("sequence"), F.min("started").alias("started"))
    shape = "key_a long, key_b long, depth long, words long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, sequence binary, started long, parent_conv_id long"
    edge = parts.repartition(1).sortWithinPartitions("started").mapInArrow(_complete, shape).checkpoint()
    above = edge.select(F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("conv_id").alias("_above"))
    inner = nodes.where("complete").join(above, ["parent_a", "parent_b"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above"))
    return inner.select(RESULT).unionByName(edge.select(RESULT))


# Ids that are joined to one text before those of a long list meet.
IDS_AT_A_TIME = 4096


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each sequence; a list passes piece by piece and is never held whole."""
    current, running = None, None
    for batch in batches:
        keys, values = [], []
        for sequence, ids in zip(batch["sequence"].to_pylist(), batch["ids"].to_pylist()):
            if sequence == current:
                running.update(b"," + ids.encode())
                continue
            if running:
                keys.append(current)
                values.append(running.hexdigest())
            current, running = sequence, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(values, pa.string())], names=["sequence", "ids_sha256"])
    if running:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([running.hexdigest()])], names=["sequence", "ids_sha256"])


def hash_members(conversations: DataFrame) -> DataFrame:
    """``sequence`` and ``ids_sha256``, the SHA-256 of the ids of all equal conversations, ascending and comma-joined."""
    pieces = conversations.groupBy("sequence", F.floor(F.col("conv_id") / IDS_AT_A_TIME).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (pieces.repartition("sequence").sortWithinPartitions("sequence", "piece").select("sequence", "ids")
            .mapInArrow(_hash_lists, "sequence binary, ids_sha256 string"))
