"""Licences of files by TF-IDF similarity to known notices, inherited down folders.

Every line and paragraph of a file, and the file as a whole, is compared with short licence
notices as sparse TF-IDF vectors, and the whole file also with full licence texts.  Where
licences of one name differ in a version or clause, the text at the best match decides.  A file without a notice of its own takes the licence of the licence
file in its nearest parent folder.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.llm.wordblocks import NOT_ALPHANUMERIC, Block, HashSet, byte_set, mix, struct, text_blocks, text_function

#: Full licence texts, named by SPDX identifier.
TEXTS = Path(__file__).parent / "licenses"
#: Usual notices of common licences, by SPDX identifier where there is one.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org licenses LICENSE-2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version"),
    ("ISC", "Released under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0-or-later", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1; you may not use this file except in compliance with the License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)
#: Licences often have this line, too, so it counts only in texts without one.
RESERVED = (("proprietary", "All rights reserved"),)
THRESHOLD = 0.6
#: Words in a smaller share of the files all weigh as if they were in this share.
RARE = 1e-4
#: Files whose names start or end with such a word, as LICENSE-MIT and UNLICENSE do, hold a
#: folder's licence.  Names are in lower case and without ending.
LICENSE_FILES = r"^(?:copying|licence|license|notice)(?![a-z])|(?:copying|licence|license|notice)$"
_NEWLINE = byte_set("\n")

#: Versions and clauses may stand so many bytes after the words that match.
_REACH = 2000
_VERSION = r"\bv(?:ersions?|\.)?\W*([0-9](?:\.[0-9])?)(?![0-9])"
_GNU = re.compile(rf"(?:{_VERSION}\W+(?:only\W+)?of\W+the\W+)?\bgnu\W+(?:(affero|lesser|library)\W+)?general\W+public\W+licen[sc]e(?:.{{0,200}}?{_VERSION})?", re.S)
_LATER = re.compile(r".{0,100}?\b(?:any\W+later|or\W+later|or\W+newer)\b", re.S)
_NAMED = re.compile(rf"\b(?:apache|mozilla\W+public)\W+licen[sc]e.{{0,40}}?{_VERSION}", re.S)
_CREATIVE = re.compile(
    r"\b(?:creative\W+commons\W+attribution|cc\W+by)((?:\W*(?:non\W?commercial|nc|share\W?alike|sa|no\W?deriv[a-z]*|nd)\b)*)(?:\W+(?:licen[sc]e\W+)?(?:v|version)?\W*([1-4]\.[0-9]))?")


def stated_license(name: str, text: str) -> str:
    """The licence that a text names, if it is like `name` but for a version or clause.

    `text` starts where a notice or licence text was matched.  By their own terms, GNU
    licences without a version can be used in any version.
    """
    text = text.lower()
    if "GPL" in name and (m := _GNU.search(text)):
        family, first = {"affero": ("AGPL", "3"), "lesser": ("LGPL", "2"), "library": ("LGPL", "2")}.get(m[2], ("GPL", "1"))
        version = m[1] or m[3]
        later = not version or _LATER.match(text, m.end())
        version = version or first
        return f"{family}-{version if '.' in version else version + '.0'}-{'or-later' if later else 'only'}"
    if name.startswith(("Apache", "MPL")) and (m := _NAMED.search(text)):
        return f"{name.split('-')[0]}-{m[1] if '.' in m[1] else m[1] + '.0'}"
    if name.startswith("CC-BY") and (m := _CREATIVE.search(text)):
        parts = [short for short, words in (("NC", r"nc|non"), ("ND", r"nd|no\W?deriv"), ("SA", r"sa|share")) if re.search(rf"\b(?:{words})", m[1])]
        return "-".join(["CC-BY", *parts, m[2] or "4.0"])
    if name == "BSD-3-Clause" and "must retain the above" in " ".join(re.findall(r"\w+", text)) and not re.search(r"endorse\W+or\W+promote", text):
        return "BSD-2-Clause"
    return name


def _words(texts: pa.Array) -> tuple[Block, np.ndarray, np.ndarray, np.ndarray]:
    block = Block(texts, lower=True)
    start, end, owner = block.spans(NOT_ALPHANUMERIC)
    return block, start, owner, block.hashes(start, end)


def _once(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """True for the first of each owner's equal words."""
    return ~pd.Series(mix(hashes + mix(owner + 1))).duplicated().to_numpy()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a block each word occurs."""
    for rows in text_blocks(batches, "text"):
        _, _, owner, hashes = _words(rows.column("text"))
        word, n = np.unique(hashes[_once(hashes, owner)], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])


@dataclass
class Templates:
    names: list[str]
    words: HashSet
    vectors: np.ndarray  # words x templates, columns of length 1


@dataclass
class NoticeModel:
    common: HashSet  # all words that are not rare
    weight: np.ndarray  # their inverse document frequencies
    rare: float  # and that of all other words
    notices: Templates | None = None
    texts: Templates | None = None
    reserved: Templates | None = None

    def weigh(self, hashes: np.ndarray) -> np.ndarray:
        out = np.full(len(hashes), self.rare)
        at, word = self.common.find(hashes)
        out[at] = self.weight[word]
        return out

    def templates(self, named: list[tuple[str, str]]) -> Templates:
        _, _, owner, hashes = _words(pa.array([text for _, text in named]))
        words = HashSet(hashes)
        vectors = np.zeros((len(words.values), len(named)))
        vectors[words.find(hashes)[1], owner] = self.weigh(hashes)
        return Templates([name for name, _ in named], words, vectors / np.linalg.norm(vectors, axis=0))

    def compare(self, templates: Templates, hashes: np.ndarray, weight: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The owners whose words can reach the threshold, the cosine of each to its best
        template, and that template.  A repeated word counts once."""
        once = _once(hashes, owner)
        hashes, weight, owner = hashes[once], weight[once], owner[once]
        at, word = templates.words.find(hashes)
        whole = np.bincount(owner, weights=weight**2, minlength=n)
        # The cosine is at most the share of the length that is in known words.
        known = np.bincount(owner[at], weights=weight[at] ** 2, minlength=n)
        chosen = np.flatnonzero((known > 0) & (known >= THRESHOLD**2 * whole))
        place = np.full(n, -1)
        place[chosen] = np.arange(len(chosen))
        some = place[owner[at]] >= 0
        to, word, weight = place[owner[at[some]]], word[some], weight[at[some]]
        best, which = np.zeros(len(chosen)), np.zeros(len(chosen), dtype=np.int64)
        for i in range(len(templates.names)):
            dot = np.bincount(to, weights=templates.vectors[word, i] * weight, minlength=len(chosen))
            which[dot > best] = i
            best = np.maximum(best, dot)
        return chosen, best / np.sqrt(whole[chosen]), which

    def match(self, texts: pa.Array) -> pa.Array:
        """The best licence of each text, by line, by paragraph and as a whole."""
        block, start, owner, hashes = _words(texts)
        weight = self.weigh(hashes)
        line = np.cumsum(block.bytes == ord("\n"))[start]
        new_text = np.diff(owner, prepend=-1) != 0
        step = np.diff(line, prepend=0)
        value, name, begin, end = np.zeros(block.n), np.full(block.n, None, dtype=object), np.zeros(block.n, np.int64), np.zeros(block.n, np.int64)
        lines, paragraphs = new_text | (step > 0), new_text | (step > 1)  # a line without words ends a paragraph
        for templates, first in (
            (self.notices, lines), (self.notices, paragraphs), (self.notices, new_text), (self.texts, new_text), (self.reserved, lines),
        ):
            span, place = np.cumsum(first) - 1, np.flatnonzero(first)
            chosen, cosine, which = self.compare(templates, hashes, weight, span, len(place))
            text = owner[place[chosen]]
            order = np.lexsort((-cosine, text))
            order = order[np.diff(text[order], prepend=-1) != 0]  # the best span of each text
            before = value[text[order]]
            order = order[(cosine[order] > before) & ((templates is not self.reserved) | (before < THRESHOLD))]
            chosen, text = chosen[order], text[order]
            value[text], begin[text] = cosine[order], start[place[chosen]]
            end[text] = np.append(start[place], len(block.bytes))[chosen + 1]
            name[text] = np.array(templates.names, dtype=object)[which[order]]
        for i in np.flatnonzero(value >= THRESHOLD):
            stop = min(end[i] + _REACH, block.offsets[i + 1])
            name[i] = stated_license(name[i], block.bytes[begin[i] : stop].tobytes().decode(errors="replace"))
        return struct(license=pa.array(name, pa.string(), mask=value < THRESHOLD), similarity=value)


def fit_notices(files: DataFrame, text_col: str = "text") -> NoticeModel:
    """Weigh all words by their frequency in the files.

    Words in fewer than one of 1 / RARE files weigh the same.  So a text's similarity
    depends on how common its words are, not on the number of files, and the table
    of weights stays small.
    """
    texts = files.count()
    least = max(RARE * texts, 1)
    counts = files.select(F.col(text_col).alias("text")).mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") > least).toArrow()
    word, n = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()
    model = NoticeModel(HashSet(word), np.log((1 + texts) / (1 + n[np.argsort(word)])) + 1, float(np.log((1 + texts) / (1 + least)) + 1))
    model.notices = model.templates(list(NOTICES))
    model.reserved = model.templates(list(RESERVED))
    model.texts = model.templates([(file.stem, file.read_text()) for file in sorted(TEXTS.glob("*.txt"))])
    return model


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """`files` with the columns license, similarity (of the file's own best notice) and
    license_from: the file's own path, or that of the licence file it inherits from.

    Folders are parted by "/".  The licence is NULL if neither the file nor a parent
    folder has one; a NULL path inherits nothing.  Of several licence files in a folder
    the first in text order counts.  Existing columns of these names are replaced.
    """
    model = fit_notices(files, text_col)
    folder = F.regexp_extract(path_col, r"^(.*)/[^/]*$", 1)
    name = F.lower(F.regexp_extract(path_col, r"([^/.]*)[^/]*$", 1))
    match = lambda some: some.withColumn("_own", text_function(model.match, "license string, similarity double")(text_col)).withColumn("_folder", folder)
    found = match(files)
    licensed = (
        match(files.where(name.rlike(LICENSE_FILES))).where(F.col("_own")["license"].isNotNull())
        .groupBy(F.col("_folder").alias("_parent")).agg(F.min(F.struct(F.col(path_col).alias("path"), F.col("_own")["license"].alias("license"))).alias("_given"))
    )
    # Folders, not files, look for their parents: there are far fewer of them.
    parts = F.split("_folder", "/")
    parents = (
        files.select(folder.alias("_folder")).where("_folder is not null").distinct()
        .withColumn("_depth", F.explode(F.sequence(F.lit(0), F.size(parts))))
        .withColumn("_parent", F.array_join(F.slice(parts, F.lit(1), F.col("_depth")), "/"))
    )
    nearest = parents.join(licensed, "_parent").groupBy("_folder").agg(F.max_by("_given", "_depth").alias("_given"))
    own = F.col("_own")["license"]
    return (
        found.join(nearest, "_folder", "left")
        .withColumn("license", F.coalesce(own, F.col("_given")["license"]))
        .withColumn("similarity", F.col("_own")["similarity"])
        .withColumn("license_from", F.when(own.isNotNull(), F.col(path_col)).otherwise(F.col("_given")["path"]))
        .drop("_own", "_folder", "_given")
    )
