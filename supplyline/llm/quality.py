"""Quality rules for texts: a table of thresholds compiled into one Spark projection.

Everything is a built-in expression over the text column, so a scan of any size needs no shuffle and no Python.
A word is a run of characters other than ASCII white space.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of a window that is looked for again in the same text.
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Frequent function words by language; counted in lower and title case.
STOP_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he his this are or from at",
    "de": "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine einen auch einer",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur avec",
    "es": "de la que el en y los del se las por un para con no una su al es lo",
}

_BLANK = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A text fails the rule if ``measure`` lies outside ``least`` to ``most``.

    The rule holds for texts of ``min_words`` words or more and, if ``languages`` are given, in one of them only.
    """

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    min_words: int = 0
    languages: tuple[str, ...] = ()


# Shares are of words, or of the lines that have a word.
RULES = (
    Rule("word_length", "word_chars / n_words", 2.5, 12),
    Rule("symbols", "n_symbols / n_words", most=0.1),
    # About a quarter of the words of clean prose are listed: of a million texts of 50 words, one has none of them.
    Rule("stop_words", "n_stop_words / n_words", least=0.02, min_words=50, languages=tuple(STOP_WORDS)),
    Rule("repeated_lines", "n_dup_lines / n_lines", most=0.34),
    Rule("bullet_lines", "n_bullet_lines / n_lines", most=0.9),
    Rule("cut_lines", "n_cut_lines / n_lines", most=0.5),
)


def _bound(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once, though ``then`` uses it several times or in a loop."""
    return F.transform(F.array(value), then)[0]


def _length_without(text: Column, pattern: str) -> Column:
    """Number of characters of ``text`` that ``pattern`` (a repeated character class) doesn't match."""
    return F.length(F.regexp_replace(text, F.lit(pattern), F.lit("")))


def _count_repeated_words(words: Column) -> Column:
    """Number of words inside windows of ``WINDOW`` words that the text has at least twice.

    Windows are compared by a 64-bit hash. The common text, without a repeated window, costs one pass.
    """
    windows = F.transform(F.slice(words, 1, F.greatest(F.lit(0), F.size(words) - (WINDOW - 1))),
                          lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)]))

    def covered(places: Column) -> Column:  # sorted starts of repeated windows
        gaps = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def places(ordered: Column) -> Column:  # windows in order of hash and place: repeated ones are neighbours
        again = F.filter(ordered, lambda w, i: (w["h"] == F.get(ordered, i - 1)["h"]) | (w["h"] == F.get(ordered, i + 1)["h"]))
        return F.sort_array(F.transform(again, lambda w: w["i"]))

    def repeated(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _bound(ordered, lambda o: _bound(places(o), covered)))

    return _bound(windows, repeated)


def _measures(text: Column) -> dict[str, Column]:
    text = F.coalesce(text, F.lit(""))
    stops = sorted({form for words in STOP_WORDS.values() for word in words.split() for form in (word, word.title())})

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"), _count_repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(stops))).cast("long").alias("n_stop_words"))

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.size(F.filter(lines, lambda x: x.rlike(rf"^[{_BLANK}]*[-*•‣]"))).cast("long").alias("n_bullet_lines"),
            F.size(F.filter(lines, lambda x: x.rlike(rf"(\.\.\.|…)[{_BLANK}]*$"))).cast("long").alias("n_cut_lines"))

    words = F.filter(F.split(text, f"[{_BLANK}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{_BLANK}]"))
    return {
        "of_words": _bound(words, of_words), "of_lines": _bound(lines, of_lines),
        "word_chars": _length_without(text, f"[{_BLANK}]+").cast("long"),
        "n_symbols": _length_without(text, f"[^{_SYMBOLS}]+").cast("long"),
    }


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", out: str = "quality",
          lang: str = "lang") -> DataFrame:
    """``docs`` with a struct column ``out``: the measures of each text, ``base_failed``, ``failed`` and ``kept``.

    ``base_failed``: under ``MIN_WORDS`` words, or over ``MAX_REPEATED_PERCENT`` % of them in repeated windows.
    ``failed`` names the rules the text fails; a rule whose measure is undefined (no words, no lines) isn't failed.
    ``kept``: neither. A null text counts as empty and is not kept. A column named ``out`` is replaced.

    Column ``lang`` has the texts' languages as codes such as ``en`` or ``en-GB``; rules for some languages leave out
    texts whose language isn't known.
    """
    measures = _measures(F.col(text))
    language = F.lower(F.regexp_extract(F.col(lang), "^[A-Za-z]+", 0)) if lang in docs.columns else F.lit(None).cast("string")
    names = ["word_chars", "n_symbols"]

    def verdict(m: Column) -> Column:
        values = {n: m[n] for n in names} | {n: m["of_words"][n] for n in ("n_words", "n_repeat_words", "n_stop_words")} | {
            n: m["of_lines"][n] for n in ("n_lines", "n_dup_lines", "n_bullet_lines", "n_cut_lines")}

        def fails(rule: Rule) -> Column:
            above, below = rule.measure.split(" / ")
            value = F.try_divide(values[above], values[below])
            outside = [value < rule.least] * (rule.least is not None) + [value > rule.most] * (rule.most is not None)
            found = outside[0] if len(outside) == 1 else outside[0] | outside[1]
            if rule.min_words:
                found &= values["n_words"] >= rule.min_words
            if rule.languages:
                found &= m["language"].isin(*rule.languages)
            return F.when(found, F.lit(rule.name))

        base = (values["n_words"] < MIN_WORDS) | (100 * values["n_repeat_words"] > MAX_REPEATED_PERCENT * values["n_words"])
        failed = F.array_compact(F.array(*[fails(rule) for rule in rules])) if rules else F.array().cast("array<string>")
        return F.struct(*[v.alias(n) for n, v in values.items()], base.alias("base_failed"), failed.alias("failed"),
                        (~base & (F.size(failed) == 0)).alias("kept"))

    return docs.withColumn(out, _bound(F.struct(*[c.alias(n) for n, c in measures.items()], language.alias("language")), verdict))
