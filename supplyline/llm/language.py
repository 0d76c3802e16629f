"""Language identification that labels the spans of mixed-language text.

Each word is scored for every language by its letter trigrams. The script a word is written in narrows the
languages that may claim it, and a Viterbi search with a penalty for switching joins the words into spans.

Only counts are learned: a table of ``BUCKETS`` hashed trigrams by language, whose size does not depend on the
corpus, is summed over all training rows by Spark and sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyline.llm import kernels

BUCKETS = 1 << 16
UNDETERMINED = "und"

# In nats: what a change of language costs, and what a language loses on a word in a script it does not use.
SWITCH_PENALTY = 15.0
FOREIGN_SCRIPT_PENALTY = 50.0
# A language uses a script if at least this share of its training words is written in it.
SCRIPT_SHARE = 0.01
SMOOTHING = 0.5

_NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])

# Script of a character by the first byte of its UTF-8 form: 0 Latin, 1 Greek, 2 Cyrillic, 3 Armenian and
# Hebrew, 4 Arabic and neighbours, 5 South and South-East Asian, 6 kana and ideographs, 7 Hangul.
_SCRIPTS = np.zeros(256, np.uint8)
for _first, _last, _script in ((0xCD, 0xCF, 1), (0xD0, 0xD3, 2), (0xD4, 0xD7, 3), (0xD8, 0xDF, 4),
                               (0xE0, 0xE0, 5), (0xE3, 0xE9, 6), (0xEA, 0xED, 7)):
    _SCRIPTS[_first:_last + 1] = _script
N_SCRIPTS = 8

RESULT = "lang string, score double, spans array<struct<start:int,end:int,lang:string>>"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    trigrams: np.ndarray  # [BUCKETS, languages] log probabilities
    scripts: np.ndarray   # [N_SCRIPTS, languages] what a word in the script adds to each language's score


def _trigrams(texts: kernels.Texts) -> np.ndarray:
    """The bucket of the three bytes around each position; texts and words are framed by blanks."""
    lower = np.where(_NOT_LETTERS, 32, np.arange(256) | np.where(np.arange(256) < 128, 32, 0)).astype(np.uint32)
    here = lower[texts.data]
    before, after = np.empty_like(here), np.empty_like(here)
    before[1:], after[:-1] = here[:-1], here[1:]
    inner = np.diff(texts.offsets) > 0
    before[texts.offsets[:-1][inner]] = 32
    after[texts.offsets[1:][inner] - 1] = 32
    return ((before << 16 | here << 8 | after) * np.uint32(2654435761)) >> np.uint32(16)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for first, texts in kernels.slices(batch.column("text")):
            words = kernels.find_words(texts, _NOT_LETTERS)
            if not len(words.starts):
                continue
            names = sorted(set(langs[first:first + len(texts.offsets) - 1]))
            codes = np.searchsorted(names, langs[first:first + len(texts.offsets) - 1])
            letters = ~_NOT_LETTERS[texts.data]
            of_byte = np.repeat(codes, np.diff(texts.offsets))[letters]
            found = np.bincount(of_byte * BUCKETS + _trigrams(texts)[letters], minlength=len(names) * BUCKETS)
            written = np.maximum.reduceat(_SCRIPTS[texts.data], words.starts)
            of_word = np.repeat(codes, np.diff(words.bounds))
            scripts = np.bincount(of_word * N_SCRIPTS + written, minlength=len(names) * N_SCRIPTS)
            for k, name in enumerate(names):
                total = counts.setdefault(name, np.zeros(BUCKETS + N_SCRIPTS, np.int64))
                total[:BUCKETS] += found[k * BUCKETS:(k + 1) * BUCKETS]
                total[BUCKETS:] += scripts[k * N_SCRIPTS:(k + 1) * N_SCRIPTS]
    for name, total in counts.items():
        seen = np.flatnonzero(total)
        yield pa.record_batch({"lang": pa.array([name] * len(seen), pa.string()),
                               "bucket": pa.array(seen, pa.int32()), "n": pa.array(total[seen], pa.int64())})


def train(docs: DataFrame) -> LanguageModel:
    """Learn from all rows of ``docs`` (``text``, ``lang``) that have both; without any, it knows no language."""
    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    counts = (labelled.mapInArrow(_count_batches, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(set(counts["lang"])))
    table = np.zeros((BUCKETS + N_SCRIPTS, len(languages)))
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    trigrams, scripts = table[:BUCKETS] + SMOOTHING, table[BUCKETS:]
    uses = scripts >= SCRIPT_SHARE * scripts.sum(axis=0)
    uses |= ~uses.any(axis=1, keepdims=True)  # nobody's script rules nobody out
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32),
                         np.where(uses, 0, -FOREIGN_SCRIPT_PENALTY).astype(np.float32))


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path through ``scores`` [words, languages]."""
    rows = scores.tolist()
    value, tops, stays = rows[0], [], []
    for row in rows[1:]:
        top = max(value)
        tops.append(value.index(top))
        floor = top - penalty
        stays.append([v >= floor for v in value])
        value = [(v if v >= floor else floor) + s for v, s in zip(value, row)]
    path = [value.index(max(value))]
    for top, stay in zip(reversed(tops), reversed(stays)):
        path.append(path[-1] if stay[path[-1]] else top)
    return np.array(path[::-1])


def may_switch(scores: np.ndarray, bounds: np.ndarray, best: np.ndarray, penalty: float) -> np.ndarray:
    """Which texts might have more than one span.

    Leaving the language that is best for the whole text pays only if some run of words gains more than one
    penalty with another language. ``bounds`` must hold no text without words.
    """
    sizes = np.diff(bounds)
    gain = np.cumsum(scores - np.take_along_axis(scores, np.repeat(best, sizes)[:, None], 1), axis=0, dtype=float)
    start = np.vstack([np.zeros((1, gain.shape[1])), gain[bounds[1:-1] - 1]])
    gain -= np.repeat(start, sizes, axis=0)
    # Each text lies wholly below the one before it, so a running minimum never looks back into another text.
    level = np.repeat(np.arange(len(sizes)) * (np.ptp(gain) + 1.0), sizes)[:, None]
    lowest = np.minimum(np.minimum.accumulate(gain - level, axis=0), -level)
    return np.maximum.reduceat(gain - level - lowest, bounds[:-1]).max(axis=1) > penalty


def _has_letter(texts: kernels.Texts, i: int) -> bool:
    return any(map(str.isalpha, bytes(texts.data[texts.offsets[i]:texts.offsets[i + 1]]).decode(errors="replace")))


def _label(texts: kernels.Texts, model: LanguageModel, penalty: float) -> Iterator[tuple]:
    """(language, score, spans) of each text."""
    n = len(texts.offsets) - 1
    words = kernels.find_words(texts, _NOT_LETTERS)
    plain = np.concatenate([[0], np.cumsum((texts.data < 128) & ~_NOT_LETTERS[texts.data])])[texts.offsets]
    known = np.diff(words.bounds) > 0
    for i in np.flatnonzero(known & (np.diff(plain) == 0)):
        known[i] = _has_letter(texts, i)
    results: list[tuple] = [(UNDETERMINED, 0.0, [])] * n
    if not known.any():
        return iter(results)
    if not model.languages:
        return iter([(None, 0.0, []) if k else r for k, r in zip(known, results)])
    # Sums over the bytes of a word; the trigram of the byte after it carries its last letters.
    scores = np.add.reduceat(model.trigrams[_trigrams(texts)] * ~_NOT_LETTERS[texts.data][:, None], words.starts)
    scores += model.scripts[np.maximum.reduceat(_SCRIPTS[texts.data], words.starts)]
    some = np.flatnonzero(np.diff(words.bounds))
    bounds = np.append(words.bounds[some], len(words.starts))
    totals = np.add.reduceat(scores, bounds[:-1], dtype=float)
    best = totals.argmax(axis=1)
    sure = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
    mixed = may_switch(scores, bounds, best, penalty)
    position = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    for k, i in enumerate(some):
        if not known[i]:
            continue
        a, b = bounds[k], bounds[k + 1]
        zero = position[texts.offsets[i]]
        if not mixed[k]:
            name = model.languages[best[k]]
            span = {"start": position[words.starts[a]] - zero, "end": position[words.ends[b - 1]] - zero, "lang": name}
            results[i] = (name, float(sure[k]), [span])
            continue
        path = best_path(scores[a:b], penalty)
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1, [b - a]])
        letters = np.bincount(path, words.ends[a:b] - words.starts[a:b], len(model.languages))
        spans = [{"start": position[words.starts[a + x]] - zero, "end": position[words.ends[a + y - 1]] - zero,
                  "lang": model.languages[path[x]]} for x, y in zip(cuts[:-1], cuts[1:])]
        results[i] = (model.languages[letters.argmax()], float(letters.max() / letters.sum()), spans)
    return iter(results)


def label_text(model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Callable[[str], Column]:
    """A column function that labels whole texts: ``label_text(model)("text")``.

    Gives ``lang`` (the language with most letters; ``und`` for a null text or one without a letter), ``score``
    (0 to 1: the share of letters in it, or how sure it is where the text has one span) and ``spans`` (character
    offsets and language; an empty list for ``und``). If the model knows no language, ``lang`` is null for texts with
    letters. Ties go to the language first in alphabetical order.
    """

    @F.arrow_udf(RESULT)
    def label(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = [row for _, texts in kernels.slices(column) for row in _label(texts, model, penalty)]
            lang, score, spans = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))],
                names=["lang", "score", "spans"])

    # So marked, it runs once per text, also where a filter and a projection both use its result.
    return label.asNondeterministic()
