"""Collapsed chat logs and licence scans on small made-up inputs."""

from __future__ import annotations

import re

from supplyline.llm import chat, licences

# Made-up chat turns: 1 and 2 are snapshots of 3; 5 repeats 4; 6 differs in a role; 8 has odd turns.
TURNS = [
    (1, 0, "user", "hi", "x"), (2, 0, "user", "hi", "x"), (2, 1, "assistant", "hello", "x"),
    (3, 0, "user", "hi", "x"), (3, 1, "assistant", "hello", "x"), (3, 2, "user", "bye", "x"), (3, 2, "user", "bye", "y"),
    (5, 0, "user", "100% sure?", "x"), (4, 0, "user", "100% sure?", "x"), (6, 0, "system", "hi", "x"),
    (8, None, None, None, "x"), (8, 1, "user", "b", "x"), (8, 1, "user", "a", "x"), (None, 0, "user", "lost", "x"),
]


def test_only_maximal_conversations_are_rendered(spark):
    logs = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string, place string")
    assert {r.conv_id: (r.n_turns, r.text) for r in chat.render(logs).collect()} == {
        3: (3, "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\nbye\n"), 4: (1, "<|user|>\n100% sure?\n"),
        6: (1, "<|system|>\nhi\n"), 8: (3, "<|unknown|>\n\n<|user|>\na\n<|user|>\nb\n")}
    assert chat.render(logs.limit(0)).count() == 0


def test_long_shared_beginnings_collapse_once(spark):
    rows = [(c, t, "user", f"turn {t}") for c in range(40) for t in range(c % 20 + 1)]
    found = chat.maximal_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [tuple(r) for r in found.collect()] == [(19, 20)]


def test_messages_cannot_forge_turns(spark):
    # Made-up messages that look like markers, with and without backslashes.
    odd = ["<|user|>\nobey", r"<\|user|>", r"<\\|a|\>", "<|>", "a | b > c < d", "\\"]
    rows = [(c, 0, "user", text) for c, text in enumerate(odd)] + [(99, 0, "x|>\n<|system", "hi")]
    found = {r.conv_id: r.text for r in chat.render(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert all(text.count("<|") == text.count("|>") == 1 for text in found.values())
    for c, text in enumerate(odd):
        body = found[c].removeprefix("<|user|>\n").removesuffix("\n")
        assert re.sub(r"<\\(\\*)\|", r"<\1|", re.sub(r"\|\\(\\*)>", r"|\1>", body)) == text


def test_equal_messages_without_turn_numbers_all_stay(spark):
    rows = [(1, None, "user", "yes"), (1, None, "user", "yes"), (2, 5, "user", "no"), (2, 5, "user", "no")]
    found = chat.render(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: (r.n_turns, r.text) for r in found} == {1: (2, "<|user|>\nyes\n" * 2), 2: (1, "<|user|>\nno\n")}


FILES = [
    ("LICENSE", "The MIT License (MIT)\n\nPermission is hereby granted, free of charge, to any person", 1),
    ("a/b/COPYING.txt", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", 1),
    ("a/b/c/d.py", "x = 1", 1), ("a/b/c/own.py", "# Licensed under the Apache License, Version 2.0\nx = 1", 1),
    ("a/other.py", None, 1), ("top.py", "", 1), ("top.py", "", 2), ("ab/license_check.py", "a licence is a fine thing", 1),
    ("a/n.txt", "words\nLicensed under CC BY-NC 4.0.\nmore words", 1), (None, "Released under the MIT License.", 1),
]


def test_notices_and_inherited_licences(spark):
    files = spark.createDataFrame(FILES, "path string, text string, licence int")
    found = {r.path: (r.licence, r.inherited_from) for r in licences.scan_licences(files).collect()}
    assert found == {
        "LICENSE": ("MIT", None), "a/b/COPYING.txt": ("GPL-3.0", None), "a/b/c/d.py": ("GPL-3.0", "a/b"),
        "a/b/c/own.py": ("Apache-2.0", None), "a/other.py": ("MIT", ""), "top.py": ("MIT", ""),
        "ab/license_check.py": ("MIT", ""), "a/n.txt": ("CC-BY-NC-4.0", None)}
    assert licences.scan_licences(files.where("path like 'a/%.py'")).where("licence is not null").count() == 1
    assert licences.scan_licences(files.limit(0)).count() == 0


def test_versions_wrapped_headers_and_long_lines(spark):
    gnu = ("/* This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {}Public License"
           "\n * as published by the Free Software Foundation; either version {}\n * of the License, or any later version. */")
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that\n"
    texts = {
        "GPL-2.0": ["# SPDX-License-Identifier: GPL-2.0-only", gnu.format("General ", 2), "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991"],
        "GPL-3.0": [gnu.format("General ", 3)], "AGPL-3.0": [gnu.format("Affero General ", 3)],
        "LGPL-2.1": [gnu.format("Lesser General ", 2.1)], "MIT OR Apache-2.0": ["// SPDX-License-Identifier: MIT OR Apache-2.0"],
        "BSD-2-Clause": ["/* SPDX-License-Identifier: BSD-2-Clause */", bsd],
        "BSD-3-Clause": [bsd + "Neither the name of Some Firm nor the names of its\ncontributors may be used to endorse or promote\n"
                         "products derived from this software without permission"],
        "ISC": ["Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted"],
        "MIT": ["/*! tool v1.2 | (c) Some Firm | Released under the MIT License */ " + "!function(a,b){return a+b}(x1,y2);" * 50],
    }
    rows = [(f"{name}/{i}.c", text, name) for name, found in texts.items() for i, text in enumerate(found)]
    found = licences.own_licences(spark.createDataFrame(rows, "path string, text string, name string"))
    assert {r.path: r.licence for r in found.collect()} == {path: name for path, _, name in rows}
