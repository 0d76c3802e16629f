"""Licences of the files of a source tree.

An SPDX identifier is taken at its word. Otherwise known notices are compared by the cosine of TF-IDF vectors with
lines that speak of a licence, and with every passage as long as the notice that begins with the notice's first word,
across line breaks and inside long lines. A file without a notice of its own takes the licence of the nearest
directory above it that has a licence file.

The notices are a fixed table, so joining it to the lines needs no shuffle. Directories are resolved once each,
however many files they hold.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SIMILARITY = 0.6

_GNU = "as published by the Free Software Foundation, either version"

# Telling passages of common licences and of the notices that refer to them. Versions of a licence have the same
# passages but for the version, so that the right one is the most similar. None begins with a frequent word, as a
# passage is cut wherever the first word stands.
NOTICES = {
    "MIT": ["Released under the MIT License", "Licensed under the MIT license", "MIT License (MIT)",
            "Permission is hereby granted, free of charge, to any person obtaining a copy"],
    "ISC": ["Released under the ISC License", "Licensed under the ISC license",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004",
                   'Licensed under the Apache License, Version 2.0 (the "License");'],
    "GPL-2.0": ["Licensed under the GNU General Public License, version 2",
                f"GNU General Public License {_GNU} 2 of the License", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-3.0": ["Licensed under the GNU General Public License, version 3",
                f"GNU General Public License {_GNU} 3 of the License", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1",
                 f"GNU Lesser General Public License {_GNU} 2.1 of the License",
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3",
                 f"GNU Lesser General Public License {_GNU} 3 of the License",
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3",
                 f"GNU Affero General Public License {_GNU} 3 of the License",
                 "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    # Both BSD licences begin alike; of equally similar ones the last by name counts, which has the third clause.
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License",
                     "names of its contributors may be used to endorse or promote products derived from this software"],
    "MPL-2.0": ["Mozilla Public License Version 2.0",
                "Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": ["free and unencumbered software released into the public domain"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}

_SPEAKS_OF_LICENCE = (r"(?i)licen[cs]e|permission (is hereby granted|to use)|redistribution and use|CC BY|Creative Commons"
                      r"|unencumbered software")
# An identifier or several joined by AND, OR and WITH.
_SPDX = r"SPDX-License-Identifier:[ \t]*(\(?[A-Za-z0-9.+-]+\)?(?: (?:AND|OR|WITH) \(?[A-Za-z0-9.+-]+\)?)*)"
_LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([-._].*)?$"
_PARTS_TOKENS = "[^a-z0-9]+"


def _tokens(line: str) -> list[str]:
    return [t for t in re.split(_PARTS_TOKENS, line.lower()) if t]


def _notice_weights(spark: SparkSession) -> tuple[DataFrame, float]:
    """``licence``, ``notice``, ``token``, ``weight`` of unit vectors and the token's ``idf``; the idf of other tokens."""
    notices = [(name, Counter(_tokens(line))) for name, lines in NOTICES.items() for line in lines]
    found = Counter(token for _, counts in notices for token in counts)
    idf = {token: math.log((1 + len(notices)) / (1 + n)) + 1 for token, n in found.items()}
    rows = []
    for k, (name, counts) in enumerate(notices):
        norm = math.sqrt(sum((n * idf[t]) ** 2 for t, n in counts.items()))
        rows += [(name, k, token, n * idf[token] / norm) for token, n in counts.items()]
    by_token = {}
    for name, k, token, weight in rows:
        by_token.setdefault(token, []).append((name, k, weight))
    table = [(token, idf[token], where) for token, where in by_token.items()]
    kind = "token string, idf double, notices array<struct<licence:string,notice:int,weight:double>>"
    return spark.createDataFrame(table, kind), math.log(1 + len(notices)) + 1


def _passages(files: DataFrame) -> DataFrame:
    """``path``, ``pos`` and ``words`` of the passages of each file that may be a notice, as long as the notice."""
    lengths = {}
    for words in (_tokens(line) for lines in NOTICES.values() for line in lines):
        lengths.setdefault(words[0], set()).add(len(words))
    longest = max(n for found in lengths.values() for n in found)
    starts = files.sparkSession.createDataFrame([(w, sorted(n)) for w, n in lengths.items()], "first string, lengths array<int>")
    split = files.select("path", F.filter(F.split(F.lower("text"), _PARTS_TOKENS), lambda t: t != "").alias("all"))
    places = F.filter(F.transform("all", lambda t, i: F.when(t.isin(*lengths), i + 1)), lambda i: i.isNotNull())
    cut = split.select("path", F.explode(F.array_distinct(F.transform(places, lambda i: F.slice("all", i, longest)))).alias("words"))
    sized = cut.join(F.broadcast(starts), F.col("words")[0] == F.col("first")).select("path", "words", F.explode("lengths").alias("n"))
    words = F.slice("words", 1, F.col("n"))
    return sized.select("path", F.xxhash64(words).alias("pos"), words.alias("words")).distinct()


def own_licences(files: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """``path``, ``licence`` and ``similarity`` of files with an SPDX identifier or a passage like a known notice.

    The most similar notice counts. Identifiers stand without ``-only``, ``-or-later`` and ``+``, as notices do.
    """
    notices, rare = _notice_weights(files.sparkSession)
    speaking = files.where(F.col("text").rlike(_SPEAKS_OF_LICENCE))
    spdx = F.regexp_extract("text", _SPDX, 1)
    named = speaking.where(spdx != "").groupBy("path").agg(
        F.max(F.regexp_replace(spdx, r"-only\b|-or-later\b|\+", "")).alias("licence")).withColumn("similarity", F.lit(1.0))
    speaking = speaking.where(spdx == "")
    lines = speaking.select("path", F.explode(F.split("text", "\n")).alias("line")).where(F.col("line").rlike(_SPEAKS_OF_LICENCE))
    lines = lines.select("path", F.xxhash64("line").alias("pos"), F.split(F.lower("line"), _PARTS_TOKENS).alias("words")).distinct()
    tokens = lines.union(_passages(speaking)).select("path", "pos", F.explode("words").alias("token")).where("token != ''")
    # A token's count in its line is taken before the lines' vectors are compared.
    counts = tokens.groupBy("path", "pos", "token").agg(F.count("*").alias("n"))
    weighed = counts.join(F.broadcast(notices), "token", "left").withColumn(
        "weight", F.col("n") * F.coalesce("idf", F.lit(rare)))
    norms = weighed.groupBy("path", "pos").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"),
        F.flatten(F.collect_list(F.transform("notices", lambda x: F.struct(
            x["licence"].alias("licence"), x["notice"].alias("notice"), (x["weight"] * F.col("weight")).alias("part"))))).alias("parts"))
    products = norms.select("path", "pos", "norm", F.explode("parts").alias("p")).groupBy(
        "path", "pos", "p.licence", "p.notice").agg((F.sum("p.part") / F.first("norm")).alias("similarity"))
    best = F.max(F.struct(F.round("similarity", 6).alias("similarity"), "licence"))
    alike = products.where(F.col("similarity") >= least).groupBy("path").agg(best.alias("best")).select(
        "path", "best.licence", "best.similarity")
    return alike.join(named, "path", "left_anti").unionByName(named)


def _directory(path: Column) -> Column:
    """The part of a path before its last slash; empty for a file at the top."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licences(files: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """One row per distinct ``path`` of ``files`` (``path``, ``text``): its licence and where it comes from.

    ``licence`` and ``similarity`` are those of the file's own notice or, if it has none, of the licence file in the
    nearest directory at or above its own, whose directory is ``inherited_from``. All three are null if there is
    neither. If a path or a directory has several licences, the most similar counts, then the last by name. Rows
    with a null path are left out; a null text has no notice.
    """
    files = files.where("path is not null").select("path", "text")
    own = own_licences(files, least)
    name = F.regexp_extract("path", "[^/]*$", 0)
    governed = own.where(name.rlike(_LICENCE_FILE)).groupBy(_directory(F.col("path")).alias("above")).agg(
        F.max(F.struct("similarity", "licence")).alias("given"))
    paths = files.select("path").distinct().join(own, "path", "left").withColumn("directory", _directory(F.col("path")))
    directories = files.select(_directory(F.col("path")).alias("directory")).distinct()
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    nearest = directories.select("directory", F.inline(above)).join(governed, "above").groupBy("directory").agg(
        F.max_by(F.struct("above", "given"), "depth").alias("nearest"))
    joined = paths.join(nearest, "directory", "left")
    inherits = F.col("licence").isNull()
    return joined.select(
        "path", F.when(inherits, F.col("nearest.given.licence")).otherwise(F.col("licence")).alias("licence"),
        F.when(inherits, F.col("nearest.given.similarity")).otherwise(F.col("similarity")).alias("similarity"),
        F.when(inherits, F.col("nearest.above")).alias("inherited_from"))
