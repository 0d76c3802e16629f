"""Token ids against the tokenizers' own libraries, packing as an exact round trip, and quality measures by plain loops."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from supplyline.llm import packing, quality, tokens

WORDS = "The thing, über a don't 12 -- (x) naïve\n ok. <|endoftext|> 漢字 🙂 thing thing".split(" ")


def texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    made = [rng.choice([" ", " ", " ", "  ", "\n", "\t "]).join(rng.choices(WORDS, k=k)) for k in (1, 5, 40, 300) for _ in range(8)]
    return [*made, "", " ", " lead", "trail ", "a" * 3000, "no blank" * 400, " ".join(["word"] * 2000)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_ids_equal_the_librarys_for_any_chunk_size(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = tokens.Encoder(path)
    for chunk, overlap in ((1 << 16, 1 << 10), (200, 40)):
        encoder = tokens.Encoder(path, chunk, overlap)
        for text in texts(chunk):
            assert np.array_equal(np.frombuffer(encoder.ids(text), "<u4"), whole.encode(text)[0]), text[:80]


def test_packed_pieces_restore_every_example(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i, t, "Say: " * (i % 3), "x") for i, t in enumerate(texts(5))] + [(1000, None, None, "x"), (None, "no id", "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prompt string, ids string").repartition(3)
    limits = packing.Limits(tokens=256, segments=4, loss_tokens=200)
    found = packing.pack(docs, path, limits, prompt="prompt").collect()
    encode, pieces, sequences = tokens.encoder(path).ids, defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append((r.start, bytes(r.ids), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length, max(0, r.start + r.length - max(r.start, r.doc_tokens - r.loss_tokens))))
    assert set(pieces) == {r[0] for r in rows}
    for i, text, prompt, _ in rows:
        ids = encode(prompt or "") + encode(text or "") + np.array([1], "<u4").tobytes()
        assert b"".join(p for _, p, _ in sorted(pieces[i])) == ids and pieces[i][0][2] == len(ids) // 4
    for parts in sequences.values():
        offsets, lengths, loss = zip(*sorted(parts))
        assert list(offsets) == [sum(lengths[:k]) for k in range(len(lengths))]
        assert sum(lengths) <= 256 and len(lengths) <= 4 and sum(loss) <= 200
    assert packing.pack(docs.limit(0), path).count() == 0


def measures(text: str | None) -> tuple:
    text = text or ""
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_quality_measures_and_verdicts(spark):
    good = "The old house by the river was sold in the spring, and a new family moved in with their dog."
    junk = "zx## qq%% ww&& ee** rr|| tt<< yy>> uu$$ ii## oo%% pp&& aa**"
    rows = [good, junk, None, "", "\n\n", "one two", " ".join(["a b c d e f"] * 9), "same line\nsame line\n" * 3 + good,
            "é ü " * 12, good + "\n" + good, *texts(7)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)] + [(0, rows[0], "x")], "doc_id long, text string, n_words string")
    found = quality.judge(docs).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        q = r.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words, q.base_failed) == measures(rows[r.doc_id])
        assert q.kept == (not q.base_failed and not q.failed)
    by_id = {r.doc_id: r.quality for r in found}
    assert by_id[0].kept and not by_id[1].kept and "symbols" in by_id[1].failed and not by_id[2].kept
    assert quality.judge(docs.limit(0)).count() == 0


def test_stop_words_are_asked_of_long_texts_in_listed_languages_only(spark):
    russian = " ".join(f"слово{i}" for i in range(80))
    headline = "Heavy rain floods several mountain villages; hundreds leave homes overnight"
    no_prose = " ".join(f"word{i}" for i in range(80))
    rows = [(russian, "ru", True), (russian, None, True), (headline, "en", True), (no_prose, "en", False), (no_prose, "en-GB", False)]
    docs = spark.createDataFrame(rows, "text string, lang string, clean boolean")
    for r in quality.judge(docs).collect():
        assert r.quality.kept == r.clean and r.quality.failed == ([] if r.clean else ["stop_words"])
