"""Language-model scores from a hidden Markov model over words.

Latent states stand for kinds of text; each has its own distribution over the frequent words, one mark for all rare
words and one for the end of a text. A rare word's own share of that mark comes from its count in the whole
training corpus. Baum-Welch trains the model: in every round each partition of the whole training corpus sums up
expected counts, and Spark adds them together. A text is scored by the scaled forward recursion over all its words,
which gives its exact likelihood.

Words are counted over all training rows first. The ``MAX_FREQUENT`` most frequent go to the tasks as a table; the
others, which no text has many of, are joined to their counts, so how rows are partitioned does not change a score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyline.llm import kernels
from supplyline.session import shared_dir

STATES = 8
MAX_FREQUENT = 1 << 15
# Different words that a task counts before it hands them on.
COUNTED_AT_ONCE = 1 << 20
# Rounds of Baum-Welch, each over the whole training corpus.
ROUNDS = 6
# Training takes longer texts in pieces of the last length, and pieces of about one length together. Only a text's first
# piece begins with the model's start. Scoring never cuts a text.
PIECE_LENGTHS = (8, 24, 64)
SMOOTHING = 0.05


@dataclass(frozen=True)
class Hmm:
    frequent: np.ndarray   # sorted hashes of the frequent words; marks are their places, then rare, then end
    start: np.ndarray      # [states]
    moves: np.ndarray      # [states, states]
    emissions: np.ndarray  # [marks, states]

    @property
    def rare(self) -> int:
        return len(self.frequent)


def _marks(texts: kernels.Texts, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The marks of all texts one after the other, each with its end; where each text begins; the words' hashes."""
    words = kernels.find_words(texts)
    hashes = kernels.hash_words(texts, words)
    place = np.searchsorted(frequent, hashes)
    if len(frequent):
        place[frequent[np.minimum(place, len(frequent) - 1)] != hashes] = len(frequent)
    ends = words.bounds[1:]
    return np.insert(place, ends, len(frequent) + 1).astype(np.int32), words.bounds + np.arange(len(words.bounds)), hashes


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts in a partition; a word can come several times."""
    found, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    pack = lambda: pa.record_batch({"word": pa.array(found.view(np.int64)), "n": pa.array(counts)})
    for batch in batches:
        parts, part_counts = [found], [counts]
        for _, texts in kernels.slices(batch.column("text")):
            words, n = np.unique(kernels.hash_words(texts, kernels.find_words(texts)), return_counts=True)
            parts.append(words)
            part_counts.append(n)
        found, where = np.unique(np.concatenate(parts), return_inverse=True)
        counts = np.bincount(where, np.concatenate(part_counts), len(found)).astype(np.int64)
        if len(found) >= COUNTED_AT_ONCE:
            yield pack()
            found, counts = found[:0], counts[:0]
    yield pack()


def _pieces(begins: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the marks of pieces of similar length (steps x pieces, -1 after a piece's end), and which begin a text."""
    longest, lengths = PIECE_LENGTHS[-1], np.diff(begins)
    n = -(-lengths // longest)
    text = np.repeat(np.arange(len(n)), n)
    number = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    first = begins[text] + number * longest
    sizes = np.minimum(begins[text + 1] - first, longest)
    shorter = 0
    for length in PIECE_LENGTHS:
        chosen = np.flatnonzero((sizes > shorter) & (sizes <= length))
        shorter = length
        if len(chosen):
            steps = np.arange(length)[:, None]
            yield np.where(steps < sizes[chosen], first[chosen] + steps, -1), number[chosen] == 0


def _expected(marks: np.ndarray, begins: np.ndarray, model: Hmm) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of the sequences ``marks[begins[i]:begins[i + 1]]``."""
    states = len(model.start)
    # One more mark stands for steps after a piece's end. Every state is certain of it, so it changes nothing before it.
    emissions, marks = np.vstack([model.emissions, np.ones(states)]), np.append(marks, len(model.emissions))
    emitted = np.zeros(emissions.shape)
    starts, moves = np.zeros(states), np.zeros((states, states))
    usual = np.linalg.matrix_power(model.moves, 64).mean(axis=0)
    for places, begin in _pieces(begins):
        part = marks[places]
        steps, n = part.shape
        seen, ended = emissions[part], (places < 0).any(axis=1)
        forward, scale = np.empty((steps, n, states)), np.empty((steps, n, 1))
        now = np.where(begin[:, None], model.start, usual)
        for t in range(steps):
            now = (now if t == 0 else now @ model.moves) * seen[t]
            scale[t] = now.sum(axis=1, keepdims=True)
            now = forward[t] = now / scale[t]
        back = np.ones((n, states))
        for t in range(steps - 1, -1, -1):
            weight = forward[t] * back
            later = seen[t] * back / scale[t]
            if t:
                moves += forward[t - 1].T @ (later * (places[t] >= 0)[:, None] if ended[t] else later)
            forward[t] = weight
            back = later @ model.moves.T
        starts += forward[0][begin].sum(axis=0)
        for s in range(states):
            emitted[:, s] += np.bincount(part.ravel(), forward[:, :, s].ravel(), len(emitted))
    return starts, moves * model.moves, emitted[:-1]


def _refit(frequent: np.ndarray, starts: np.ndarray, moves: np.ndarray, emitted: np.ndarray) -> Hmm:
    starts, moves, emitted = starts + 1, moves + 1, emitted + SMOOTHING
    return Hmm(frequent, starts / starts.sum(), moves / moves.sum(axis=1, keepdims=True), emitted / emitted.sum(axis=0))


def _train(texts: DataFrame, frequent: np.ndarray, counts: np.ndarray) -> Hmm:
    """A model of the texts. ``counts`` says how often they have each mark."""
    marks = len(counts)
    # States begin with different shares of each word, told by the word alone.
    shares = np.random.default_rng(0).gamma(0.5, size=(marks, STATES)) + 0.05
    model = _refit(frequent, np.ones(STATES), np.eye(STATES) * 50, (counts[:, None] + 0.5) * shares)
    # The marks are found once and read in every round.
    marked = texts.select("text").mapInArrow(_mark_texts(frequent), "marks binary").checkpoint()
    for _ in range(ROUNDS):
        rows = marked.mapInArrow(_sum_up(model), "mark int, expected array<double>")
        total = rows.groupBy("mark").agg(*[F.sum(F.col("expected")[s]).alias(f"s{s}") for s in range(STATES)]).toPandas()
        expected = total.set_index("mark").reindex(range(-1 - STATES, marks), fill_value=0).to_numpy(float)
        model = _refit(frequent, expected[0], expected[1:1 + STATES], expected[1 + STATES:])
    return model


def _mark_texts(frequent: np.ndarray):
    """The marks of some texts in a row: how many each has, after the number of texts, then all marks, in 32 bits each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in kernels.slices(batch.column("text")):
                marks, begins, _ = _marks(texts, frequent)
                lengths = np.diff(begins).astype(np.int32)
                yield pa.record_batch({"marks": pa.array([np.concatenate([[np.int32(len(lengths))], lengths, marks]).astype(np.int32).tobytes()], pa.binary())})

    return run


def _sum_up(model: Hmm):
    """Expected counts of a partition: a row per mark; starts and moves come as the negative marks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 + STATES + len(model.emissions), STATES))
        for batch in batches:
            for row in batch.column("marks"):
                held = np.frombuffer(row.as_buffer(), np.int32)
                n = held[0] + 1
                total += np.vstack(_expected(held[n:], np.concatenate([[0], np.cumsum(held[1:n])]), model))
        seen = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch({"mark": pa.array(seen - 1 - STATES, pa.int32()), "expected": pa.array(list(total[seen]), pa.list_(pa.float64()))})

    return run


def log_likelihoods(marks: np.ndarray, begins: np.ndarray, model: Hmm) -> np.ndarray:
    """log10 of the exact probability of each sequence ``marks[begins[i]:begins[i + 1]]``; none may be empty."""
    lengths = np.diff(begins)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = begins[:-1][order], lengths[order]
    result = np.zeros(len(order))
    now = np.broadcast_to(model.start, (len(order), len(model.start)))
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    for t, n in enumerate(active.tolist()):
        now = (now[:n] if t == 0 else now[:n] @ model.moves) * model.emissions[marks[first[:n] + t]]
        scale = now.sum(axis=1)
        now = now / scale[:, None]
        result[:n] += np.log10(scale)
    found = np.empty_like(result)
    found[order] = result
    return found


_FIGURES = ("n_tokens", "n_rare", "frequent_base", "likelihood")
_SCORED = "n_tokens long, n_rare long, frequent_base double, likelihood double, rare array<struct<word:long,n:int>>"


def _score(model: Hmm, counts: np.ndarray):
    """Per text: numbers of tokens, the sum of log10(count + 1) of its frequent ones, its likelihood, its rare words."""
    logs = np.log10(counts + 1.0)
    logs[model.rare] = 0

    @F.arrow_udf(_SCORED)
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            marks, begins, rare, sizes, at = [], [np.zeros(1, np.int64)], [], [], 0
            for _, texts in kernels.slices(column):
                found, bounds, hashes = _marks(texts, model.frequent)
                marks.append(found)
                begins.append(bounds[1:] + at)
                at += len(found)
                is_rare = found == model.rare
                sizes.append(np.add.reduceat(is_rare, bounds[:-1], dtype=np.int64))
                rare.append(hashes[is_rare[found != model.rare + 1]])
            if not marks:
                marks, rare, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            marks, begins, rare, sizes = map(np.concatenate, (marks, begins, rare, sizes))
            # One entry per text and word.
            text = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((rare, text))
            text, rare = text[order], rare[order]
            new = np.flatnonzero(np.concatenate([[True], (np.diff(text) > 0) | (rare[1:] != rare[:-1])])[:len(rare)])
            entries = pa.StructArray.from_arrays([
                pa.array(rare[new].view(np.int64)), pa.array(np.diff(np.append(new, len(rare))), pa.int32())], ["word", "n"])
            offsets = np.searchsorted(text[new], np.arange(len(sizes) + 1)).astype(np.int32)
            yield pa.StructArray.from_arrays([
                pa.array(np.diff(begins)), pa.array(sizes),
                pa.array(np.add.reduceat(logs[marks], begins[:-1]) if len(sizes) else np.zeros(0)),
                pa.array(log_likelihoods(marks, begins, model)), pa.ListArray.from_arrays(pa.array(offsets), entries),
            ], names=["n_tokens", "n_rare", "frequent_base", "likelihood", "rare"])

    return score


def score_texts(docs: DataFrame, learns: str = "true") -> DataFrame:
    """Score all rows of ``docs`` (``doc_id``, ``text``) with a model trained on those for which ``learns`` holds.

    ``learns`` is a SQL condition on ``doc_id``. Words are parted by ASCII white space; A-Z count as a-z; each text
    ends with one more token, and a null text is an empty one. Gives ``doc_id``, ``learnt``, ``n_tokens``, ``n_known``
    (tokens the training texts have), ``train_tokens``, ``base_score`` (log10 probability under word counts with one
    added to each) and ``score`` (log10 probability under the model). An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.expr(learns), F.lit(False)).alias("learnt"))
    learnt = docs.where("learnt").select("text")
    words = learnt.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("count")).checkpoint()
    types, tokens = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("count"), F.lit(0))).first()
    top = words.orderBy(F.desc("count"), "word").limit(MAX_FREQUENT).toPandas()
    order = np.argsort(top["word"].to_numpy(np.int64).view(np.uint64))
    frequent, known = top["word"].to_numpy(np.int64).view(np.uint64)[order], top["count"].to_numpy(np.int64)[order]
    n_texts = learnt.count()
    rare_total, rare_types, ends = int(tokens - known.sum()), types - len(frequent), int(n_texts > 0)
    counts = np.concatenate([known, [rare_total, n_texts]])
    model = _train(learnt, frequent, counts)
    scored = docs.select("doc_id", "learnt", F.xxhash64("doc_id", "text").alias("doc"), _score(model, counts)("text").alias("s"))
    # Each text also has one row of its own, with its figures; a text without rare words has only that.
    own = F.array(F.struct(F.xxhash64("doc").alias("word"), F.lit(0).alias("n")))
    rows = scored.select("doc", "learnt", "doc_id", "s", F.inline(F.concat("s.rare", own))).select(
        "doc", "word", "n", F.when(F.col("n") == 0, F.struct("doc_id", "learnt", *[f"s.{c}" for c in _FIGURES])).alias("text"))
    count = F.coalesce("count", F.lit(0))
    texts = rows.join(words, "word", "left").groupBy("doc").agg(
        F.sum(F.col("n") * F.log10(count + 1)).alias("rare_base"), F.sum(F.when(count > 0, F.col("n")).otherwise(0)).alias("rare_known"),
        F.collect_list("text").alias("texts"))
    total = int(tokens) + n_texts
    # Rows that are exact repeats share ``doc``, so its sums hold each of them.
    copies = F.size("texts")
    texts = texts.select((F.col("rare_base") / copies).alias("rare_base"), (F.col("rare_known") / copies).cast("long").alias("rare_known"),
                         F.inline("texts"))
    return texts.select(
        "doc_id", "learnt", "n_tokens", (F.col("n_tokens") - F.col("n_rare") - (1 - ends) + F.col("rare_known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent_base") + F.col("rare_base") - F.col("n_tokens") * math.log10(total + types + ends + 1)).alias("base_score"),
        (F.col("likelihood") + F.col("rare_base") - F.col("n_rare") * math.log10(rare_total + rare_types + 1)).alias("score"))
