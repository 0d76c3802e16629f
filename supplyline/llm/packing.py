"""Packing examples into training sequences under several limits at once.

A sequence may hold so many tokens, so many segments and so many loss-bearing tokens. Examples are placed by the
dot-product heuristic for vector bin packing: the sequence being filled takes the example whose needs, weighed by
what the sequence has left of each, are largest. Where nothing fits any more, one example is cut to fill the gap.

Every task packs the rows of its own partition, so nothing is shuffled and only the last sequences of a task can
have a gap. A task's result depends only on its rows and their order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyline.llm.tokens import encoder

# Examples that wait for a place while sequences are filled: the choice the heuristic has, and a task's memory.
POOL_EXAMPLES = 512
# Sequences' worth of tokens left waiting until more rows come.
RESERVE_SEQUENCES = 16

RESULT = ("id {}, start long, length long, ids binary, doc_tokens long, loss_tokens long, sequence_id long, "
          "offset long")


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold. Segments are the pieces of examples in it."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class Packer:
    """Fills sequences from a pool of examples. A piece is (example, start, end, sequence, offset)."""

    def __init__(self, limits: Limits, first_sequence: int = 0):
        self.limits, self.sequence = limits, first_sequence
        self.most = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        if self.most.min() < 1:
            raise ValueError("each limit must be at least 1")
        self.keys = np.zeros(0, np.int64)
        self.spans = np.zeros((0, 3), np.int64)  # start, end, and where the loss-bearing tokens begin

    def add(self, keys: np.ndarray, lengths: np.ndarray, prompts: np.ndarray) -> None:
        """Examples with their tokens, the first ``prompts`` of which bear no loss."""
        self.keys = np.concatenate([self.keys, keys])
        self.spans = np.vstack([self.spans, np.column_stack([np.zeros_like(lengths), lengths, prompts])])

    def _needs(self) -> np.ndarray:
        start, end, loss = self.spans.T
        return np.column_stack([end - start, np.ones_like(start), end - np.clip(loss, start, end)]).astype(float)

    def fill(self, last: bool) -> Iterator[tuple[int, int, int, int, int]]:
        """Fill sequences until few tokens wait, or none if no more examples will come."""
        needs = self._needs()
        waiting = needs[:, 0].sum()
        least = 0 if last else RESERVE_SEQUENCES * self.limits.tokens
        while waiting > least:
            room = self.most.copy()
            if waiting < room[0]:  # the last tokens of all: a sequence whose length is a power of two has no padding
                room[0] = 1 << int(waiting).bit_length() - 1
            offset = 0
            while room.min() > 0:
                score = needs @ (room / self.most ** 2)
                score[(needs > room).any(axis=1) | (needs[:, 0] == 0)] = -1
                k = int(score.argmax())
                take = int(needs[k, 0])
                if score[k] < 0:
                    k, take = self._cut(needs, room)
                    if not take:
                        break
                start, end, loss = self.spans[k]
                yield int(self.keys[k]), int(start), int(start) + take, self.sequence, offset
                room -= (take, 1, max(0, start + take - max(loss, start)))
                self.spans[k, 0] = start + take
                needs[k] = (end - start - take, 1, end - max(loss, start + take))
                waiting -= take
                offset += take
            self.sequence += 1
        kept = needs[:, 0] > 0
        self.keys, self.spans = self.keys[kept], self.spans[kept]

    def _cut(self, needs: np.ndarray, room: np.ndarray) -> tuple[int, int]:
        """The example to cut, and how many of its tokens fill the gap best."""
        start, end, loss = self.spans.T
        fits = np.minimum(end - start, np.minimum(room[0], np.maximum(loss - start, 0) + room[2])).astype(np.int64)
        k = int(np.lexsort((needs[:, 0], fits))[-1])
        return k, int(fits[k])


def pack(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int = 1, key: str = "doc_id",
         text: str = "text", prompt: str | None = None) -> DataFrame:
    """Tokenize and pack all rows of ``docs``; one row per piece of an example.

    ``tokenizer`` is the path of the tokenizer file on every machine. Each text is followed by ``end_id``; a null
    text is an empty one, so it packs as that id alone. ``prompt`` names a column with text that precedes ``text``
    in the example and bears no loss; without it, every token bears loss. ``key`` is carried along: it may be
    null or repeat. An empty table gives no rows.

    Gives ``key``, ``start`` and ``length`` (the piece's place in its example), ``ids`` (little-endian 32-bit),
    ``doc_tokens`` and ``loss_tokens`` of the example, ``sequence_id``, and ``offset`` in the sequence. Pieces of a
    sequence leave no gap. A sequence is to be padded to ``limits.tokens`` unless its length is a power of two.
    """
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"),
                         (F.col(prompt) if prompt else F.lit(None).cast("string")).alias("prompt"))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).ids
        packer = Packer(limits, TaskContext.get().partitionId() << 33)
        waiting: dict[int, tuple] = {}
        n = 0

        def placed(last: bool) -> pa.RecordBatch:
            rows = []
            for k, a, b, sequence, offset in packer.fill(last):
                name, ids, unlearnt = waiting[k]
                total = len(ids) // 4
                rows.append((name, a, b - a, ids[4 * a:4 * b], total, total - unlearnt, sequence, offset))
            kept = set(packer.keys.tolist())
            for k in [k for k in waiting if k not in kept]:
                del waiting[k]
            columns = list(zip(*rows)) or [[]] * len(types)
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        names = ["id", "start", "length", "ids", "doc_tokens", "loss_tokens", "sequence_id", "offset"]
        types = [pa.null(), pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
        for batch in batches:
            types[0] = batch.schema.field("id").type
            for low in range(0, len(batch), POOL_EXAMPLES):
                lengths, prompts = [], []
                part = batch.slice(low, POOL_EXAMPLES)
                for name, body, before in zip(*(part.column(c).to_pylist() for c in ("id", "text", "prompt"))):
                    first = encode(before) if before else b""
                    ids = first + (encode(body) if body else b"") + end
                    waiting[n + len(lengths)] = (name, ids, len(first) // 4)
                    lengths.append(len(ids) // 4)
                    prompts.append(len(first) // 4)
                packer.add(np.arange(n, n + len(lengths)), np.array(lengths), np.array(prompts))
                n += len(lengths)
                yield placed(last=False)
        if n:
            yield placed(last=True)

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, RESULT.format(kind)).withColumnRenamed("id", key)


def ids_crc32(ids: str = "ids") -> Column:
    """Unsigned CRC-32 of a piece's ids."""
    return F.crc32(F.col(ids))
