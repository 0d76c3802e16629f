"""Token ids and token counts exactly as a tokenizer file's own library gives them, for texts of any length.

Encoding a huge text in one call needs memory many times its size. Such a text is encoded in overlapping chunks
with offsets, and two neighbouring chunks are spliced at a boundary that is proven stable: a single blank between
two characters that are not blank, where both chunks start a token and agree on every token from there to the end
of the overlap's trusted part. If an overlap has no such boundary, it is widened, up to the whole text.

The same boundaries let byte-level vocabularies encode each distinct word form once per Python worker and reuse
its ids, which matters because most of a corpus is made of words seen before.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters per chunk of a text that is too long for one call, and the overlap to begin with.
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
# Word forms that a worker keeps with their ids, about 200 bytes each. Later forms are encoded when they come.
REMEMBERED_FORMS = 600_000

_STABLE = re.compile(r"(?<=\S)(?= \S)")

# A form made of Latin letters, ASCII punctuation (but no apostrophe, which binds letters) and lone line breaks
# parts further at each change between them; a blank goes with what follows it.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = r'!"#$%&()*+,\-./:;=?@\[\]^_`{}~'
_SIMPLE = re.compile(f" ?(?:[{_LETTERS}{_MARKS}]|(?<=[{_LETTERS}{_MARKS}])\n(?=[{_LETTERS}{_MARKS}]))+")
_PARTS = re.compile(f" ?[{_LETTERS}]+| ?[{_MARKS}]+|\n")

# Byte-level vocabularies write printable bytes as themselves and the others as the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_SYMBOLS = dict(zip([b for b in range(256) if b not in _PRINTABLE], range(256, 512)))


class Encoder:
    """Encodes whole texts with the tokenizer file at ``path``: ``.json`` or (sentencepiece) ``.model``."""

    def __init__(self, path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.chunk, self.overlap = chunk, overlap
        self.forms: dict[str, bytes] = {}   # of words with a blank before them
        self.joined: dict[str, bytes] = {}  # of parts without one
        if path.endswith(".model"):
            import sentencepiece

            self.pieces, self.by_form = sentencepiece.SentencePieceProcessor(model_file=path), False
            return
        from tokenizers import Tokenizer

        self.pieces, self.library = None, Tokenizer.from_file(path)
        self.merges = self.library.model
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        before = rules.get("pre_tokenizer") or {}
        self.by_form = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                        and not before.get("add_prefix_space") and not rules.get("normalizer")
                        and not any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"]
                                    for t in rules["added_tokens"]))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids and the character where each token starts, from one call of the library."""
        if self.pieces is not None:
            found = self.pieces.encode(text, return_type="proto").pieces
            character = np.cumsum((np.frombuffer(text.encode() + b" ", np.uint8) & 0xC0) != 0x80) - 1
            return np.array([p.id for p in found], np.uint32), character[[p.begin for p in found]]
        found = self.library.encode(text, add_special_tokens=False)
        return np.array(found.ids, np.uint32), np.array([a for a, _ in found.offsets], np.int64)

    def _chunk(self, text: str, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        ids, starts = self.encode(text[begin:end])
        return ids, starts + begin

    def encode_long(self, text: str) -> np.ndarray:
        """Ids of a text of any length, from overlapping chunks."""
        kept, begin, end, wide = [], 0, min(len(text), self.chunk), self.overlap
        ids, starts = self._chunk(text, begin, end)
        while end < len(text):
            after = max(begin, end - wide)
            new_end = min(len(text), after + max(self.chunk, 2 * wide))
            new_ids, new_starts = self._chunk(text, after, new_end)
            cut = _splice(text, ids, starts, new_ids, new_starts, after, end)
            if cut:
                i, j, begin = cut
                kept.append(ids[:i])
                ids, starts, end, wide = new_ids[j:], new_starts[j:], new_end, self.overlap
            elif after > begin:
                wide *= 4
            else:  # not one stable boundary since ``begin``: a longer chunk must find it
                end = min(len(text), begin + 2 * (end - begin))
                ids, starts = self._chunk(text, begin, end)
        return np.concatenate([*kept, ids])

    def _encoded(self, text: str) -> bytes:
        return self.encode(text)[0].astype("<u4").tobytes()

    def _run(self, run: str) -> bytes:
        """Ids of text without blanks inside."""
        if not _SIMPLE.fullmatch(run):
            return self._encoded(run)
        return b"".join(map(self._part, _PARTS.findall(run)))

    def _remember(self, known: dict[str, bytes], form: str, ids: bytes) -> bytes:
        if len(self.forms) + len(self.joined) < REMEMBERED_FORMS:
            known[form] = ids
        return ids

    def _form(self, word: str) -> bytes:
        """Ids of a blank and ``word``, which neither begins nor ends with white space."""
        if not word or word[0].isspace() or word[-1].isspace():
            raise _UnevenBlanks
        return self._remember(self.forms, word, self._run(" " + word))

    def _part(self, part: str) -> bytes:
        """Ids of a part that the tokenizer's own pattern keeps whole, so its merge rules apply directly."""
        known, form = (self.forms, part[1:]) if part[0] == " " else (self.joined, part)
        if form in known:
            return known[form]
        symbols = part.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
        ids = np.array([token.id for token in self.merges.tokenize(symbols)], "<u4").tobytes()
        return self._remember(known, form, ids)

    def ids(self, text: str) -> bytes:
        """The ids of a whole text as little-endian 32-bit numbers."""
        if not text:
            return b""
        if len(text) > self.chunk:
            return self.encode_long(text).astype("<u4").tobytes()
        if not self.by_form:
            return self._encoded(text)
        known, form = self.forms.get, self._form
        first, *words = text.split(" ")
        try:
            if not first or first[-1].isspace():
                raise _UnevenBlanks
            return self._run(first) + b"".join([known(w) or form(w) for w in words])
        except _UnevenBlanks:
            first, *words = _STABLE.split(text)
            last = [self._encoded(words.pop())] if words else []
            return b"".join([self._encoded(first), *[known(w[1:]) or form(w[1:]) for w in words], *last])


class _UnevenBlanks(Exception):
    """Some blank of a text has white space or nothing beside it, so it is no stable boundary."""


def _stable(text: str, starts: np.ndarray, low: int, high: int) -> dict[int, int]:
    """Stable boundaries between two characters, each with the position of the token that starts there."""
    found = {}
    first = int(np.searchsorted(starts, low))
    for k, at in enumerate(starts[first:int(np.searchsorted(starts, high))].tolist(), first):
        at -= text[at] != " "  # some vocabularies leave the blank out of the token
        if at > low and text[at] == " " and not text[at - 1].isspace() and not text[at + 1:at + 2].isspace():
            found.setdefault(at, k)
    return found


def _splice(text: str, ids: np.ndarray, starts: np.ndarray, new_ids: np.ndarray, new_starts: np.ndarray,
            after: int, end: int) -> tuple[int, int, int] | None:
    """Where two overlapping chunks meet: token position in each, and the character.

    They meet at the first stable boundary they share, if they also agree on all tokens up to the last one.
    """
    old, new = _stable(text, starts, after, end - 1), _stable(text, new_starts, after, end - 1)
    shared = [at for at in old if at in new]
    if len(shared) < 2:
        return None
    first, last = shared[0], shared[-1]
    if not np.array_equal(ids[old[first]:old[last]], new_ids[new[first]:new[last]]):
        return None
    return old[first], new[first], first


_encoders: dict[tuple, Encoder] = {}


def encoder(path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Encoder:
    """This worker's encoder for a tokenizer file; made once."""
    key = (path, chunk, overlap)
    if key not in _encoders:
        _encoders[key] = Encoder(path, chunk, overlap)
    return _encoders[key]


def count_tokens(tokenizer: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Callable[[str], Column]:
    """A column function giving the number of tokens of whole texts; a null text has none.

    ``tokenizer`` is the path of the file on every machine. No begin, end or other special token is added;
    strings of special tokens inside a text are read as the library does by default.
    """

    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder(tokenizer, chunk, overlap).ids
        for column in columns:
            yield pa.array([len(encode(text)) // 4 if text else 0 for text in column.to_pylist()], pa.int64())

    return count
