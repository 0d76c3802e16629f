"""Toxicity scores from two Kneser-Ney letter models, one of toxic and one of ordinary texts.

Both models discount the n-grams they have seen and hand the rest to one shared lower order, built from how many
different n-grams end in the same letters. What neither class has seen cancels out, so rare words count for
nothing, while new forms of a toxic word are recognised by its letters. Two features tell a toxic text: its worst
word, the one whose log-likelihoods differ most per letter, and how many of its words are telling. The second finds
texts whose words are each found in ordinary texts too, but seldom. A logistic curve turns both into a probability.

The models are fitted on a sample of labelled texts of bounded size and sent to the tasks as a fixed-size table.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyline.llm import kernels

ORDER = 4            # letters of an n-gram, 16 bits each; n-grams don't reach back beyond the blank before a word
DISCOUNT = 0.75
TELLING = 3.0        # a word is telling if its log-likelihoods differ by more
FEW_WORDS = 20       # added to a text's words, so that one telling word in a short text isn't a large share
MAX_SAMPLE = 20_000  # labelled texts to learn from
MAX_GRAMS = 1 << 19  # distinct n-grams kept of them, the most frequent ones
SLOTS = 1 << 21      # of the table that tasks look n-grams up in

_BLANK = 32
_LETTER = np.uint64(16)  # bits of a letter
_LAST = np.uint64((1 << 16) - 1)
_CONTEXT = np.uint64(0xFFFF << 48)  # marks a context; no letter has this code


def _letter_code(code: int) -> int:
    """Code of the small letter; a blank for digits, white space, punctuation and ASCII symbols."""
    letter = chr(code)
    if not letter.isalpha() if code < 128 else unicodedata.category(letter)[0] in "NPZ":
        return _BLANK
    small = letter.lower()
    return ord(small) if len(small) == 1 else code


_CODES = np.array([_letter_code(code) for code in range(1 << 16)], np.uint16)
_BLANKS = np.arange(1 << 16) == _BLANK


@dataclass(frozen=True)
class ToxicityModel:
    keys: np.ndarray      # [SLOTS] the n-gram or context in each slot
    evidence: np.ndarray  # [SLOTS] log toxic minus log ordinary probability of the letter
    weights: tuple[float, ...] = (1.0, 0.0, 0.0)  # of the worst word, of the telling words, and the offset


def _letters(texts: kernels.Texts) -> kernels.Texts:
    """The same texts with one number per character instead of UTF-8 bytes."""
    data = texts.data
    codes = _CODES[data]
    first = np.flatnonzero(data >= 0xC0)
    following = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int64) & 63
    lead, second, third, fourth = data[first].astype(np.int64), *(following[first + k] for k in (1, 2, 3))
    short = np.where(lead < 0xE0, (lead & 31) << 6 | second, (lead & 15) << 12 | second << 6 | third)
    # Characters of four bytes go to the codes for private use.
    codes[first] = np.where(lead < 0xF0, _CODES[short], 0xE000 | third << 6 | fourth)
    starts = (data & 0xC0) != 0x80
    return kernels.Texts(codes[starts], np.concatenate([[0], np.cumsum(starts)])[texts.offsets])


def _grams(texts: kernels.Texts) -> np.ndarray:
    """The n-gram that ends in each letter, as a number; 0 elsewhere. ``texts`` are letters."""
    inside = ~_BLANKS[texts.data]
    place = np.arange(len(inside))
    before = np.maximum.accumulate(np.where(inside, -1, place))
    sizes = np.diff(texts.offsets)
    before = np.maximum(before, np.repeat(texts.offsets[:-1], sizes) - 1)
    letters = np.concatenate([np.full(ORDER - 1, _BLANK, np.uint64), texts.data.astype(np.uint64)])
    grams = np.zeros(len(inside), np.uint64)
    for k in range(ORDER):
        back = ORDER - 1 - k  # letters between this one and the end of the n-gram
        in_word = place - back
        value = np.where(in_word > before, letters[k:k + len(grams)], np.where(in_word == before, np.uint64(_BLANK), np.uint64(0)))
        grams = (grams << _LETTER) | value
    return grams * inside


def _slot(grams: np.ndarray) -> np.ndarray:
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = pd.DataFrame({"gram": np.zeros(0, np.int64), "toxic": np.zeros(0, np.int64), "n": np.zeros(0, np.int64)})
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for first, texts in kernels.slices(batch.column("text")):
            texts = _letters(texts)
            grams = _grams(texts)
            of_letter = np.repeat(toxic[first:first + len(texts.offsets) - 1], np.diff(texts.offsets))
            for value in (0, 1):
                gram, n = np.unique(grams[(of_letter == value) & (grams > 0)], return_counts=True)
                found = pd.concat([found, pd.DataFrame({"gram": gram.astype(np.int64), "toxic": value, "n": n})])
        found = found.groupby(["gram", "toxic"], as_index=False)["n"].sum()
    yield pa.RecordBatch.from_pandas(found, preserve_index=False)


def _kneser_ney(grams: np.ndarray, counts: np.ndarray) -> ToxicityModel:
    """The table for distinct ``grams`` and their ``counts`` [2, grams] in ordinary and toxic texts."""
    contexts, of = np.unique(grams >> _LETTER, return_inverse=True)
    total = np.array([np.bincount(of, c, len(contexts)) for c in counts])
    types = np.array([np.bincount(of, c > 0, len(contexts)) for c in counts])
    # The shared lower order: how many different n-grams end in these letters, within their own context.
    endings, ending, extensions = np.unique(grams & np.uint64((1 << 16 * (ORDER - 1)) - 1), return_inverse=True, return_counts=True)
    _, group = np.unique(endings >> _LETTER, return_inverse=True)
    alphabet = max(1, len(np.unique(grams & _LAST)))
    shared = (extensions + 1 / alphabet) / (np.bincount(group, extensions) + 1)[group]
    unseen = np.where(total > 0, DISCOUNT * types / np.maximum(total, 1), 1)
    seen = np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[:, of] + unseen[:, of] * shared[ending]
    keys = np.concatenate([contexts | _CONTEXT, grams])
    evidence = np.concatenate([np.diff(np.log(unseen), axis=0)[0], np.diff(np.log(seen), axis=0)[0]])
    strongest_last = np.argsort(np.abs(evidence), kind="stable")  # of entries in one slot, the last stays
    table = ToxicityModel(np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.float32))
    slots = _slot(keys[strongest_last])
    table.keys[slots], table.evidence[slots] = keys[strongest_last], evidence[strongest_last]
    return table


def _evidence(texts: kernels.Texts, model: ToxicityModel) -> np.ndarray:
    """[texts, 2] evidence per letter in the most toxic word, and root of the share of telling words; 0 without letters."""
    result = np.zeros((len(texts.offsets) - 1, 2))
    texts = _letters(texts)
    words = kernels.find_words(texts, _BLANKS)
    if not len(words.starts):
        return result
    grams = _grams(texts)
    slot = _slot(grams)
    known = model.keys[slot] == grams
    value = np.where(known, model.evidence[slot], 0)
    rest = np.flatnonzero(~known & (grams > 0))
    contexts = (grams[rest] >> _LETTER) | _CONTEXT
    slot = _slot(contexts)
    value[rest] = np.where(model.keys[slot] == contexts, model.evidence[slot], 0)
    of_word = np.add.reduceat(value, words.starts, dtype=float)
    n_words = np.diff(words.bounds)
    some = np.flatnonzero(n_words)
    result[some, 0] = np.maximum.reduceat(of_word / (words.ends - words.starts), words.bounds[some])
    telling = np.add.reduceat(of_word > TELLING, words.bounds[some], dtype=float)
    result[some, 1] = np.sqrt(telling / (n_words[some] + FEW_WORDS))
    return result


def score_text(model: ToxicityModel) -> Callable[[str], Column]:
    """A column function giving whole texts a probability of being toxic; null counts as an empty text."""

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [_evidence(texts, model) for _, texts in kernels.slices(column)]
            x = np.concatenate([np.zeros((0, 2)), *found]) @ model.weights[:-1] + model.weights[-1]
            yield pa.array(1 / (1 + np.exp(-np.clip(x, -500, 500))))

    return score


def _measure(model: ToxicityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_evidence(texts, model) for _, texts in kernels.slices(batch.column("text"))]
            worst, telling = np.concatenate([np.zeros((0, 2)), *found]).T
            yield pa.record_batch({"toxic": batch.column("toxic"), "worst": pa.array(worst), "telling": pa.array(telling)})

    return measure


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights and offset of a slightly damped logistic regression on the columns of ``x``, by Newton's method."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    design = np.column_stack([(x - mean) / spread, np.ones(len(x))])
    weights, damping = np.zeros(design.shape[1]), np.eye(design.shape[1]) * 0.1
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -500, 500)))
        gradient = design.T @ (y - p) - damping @ weights
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + damping, gradient)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    slopes = weights[:-1] / spread
    return (*slopes.tolist(), float(weights[-1] - slopes @ mean))


def train(docs: DataFrame, labels: DataFrame, sample: int = MAX_SAMPLE) -> ToxicityModel:
    """Fit on at most ``sample`` labelled texts, picked by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; other values are left
    out). Three quarters of the sample train the letter models, the rest fits the logistic curve. If the
    sample lacks one of the classes, nothing tells texts apart: all get one score, low unless all labels are toxic.
    """
    picked = (labels.where("doc_id is not null and toxic in (0, 1)")
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("draw"))
              .orderBy("draw", "toxic").limit(sample))
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").withColumn("fits", F.pmod("draw", F.lit(4)) > 0)
    counts = (texts.where("fits").select("toxic", "text").mapInArrow(_count, "gram long, toxic long, n long")
              .groupBy("gram").agg(F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("ordinary"),
                                   F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"))
              .orderBy(F.desc(F.col("ordinary") + F.col("toxic")), "gram").limit(MAX_GRAMS).toPandas())
    if not (counts["ordinary"].any() and counts["toxic"].any()):
        toxic, ordinary = (picked.where(F.col("toxic") == label).count() for label in (1, 0))
        return ToxicityModel(np.zeros(SLOTS, np.uint64), np.zeros(SLOTS), (0.0, 0.0, float(np.log((toxic + 0.5) / (ordinary + 1.5)))))
    counts = counts.sort_values("gram")
    model = _kneser_ney(counts["gram"].to_numpy().astype(np.uint64), counts[["ordinary", "toxic"]].to_numpy(float).T)
    tried = texts.where("not fits").select("toxic", "text").mapInArrow(
        _measure(model), "toxic int, worst double, telling double").toPandas()
    if tried["toxic"].nunique() < 2:
        return model
    return replace(model, weights=_logistic(tried[["worst", "telling"]].to_numpy(), tried["toxic"].to_numpy(float)))
