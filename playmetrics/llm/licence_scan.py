"""Find notices that state a licence, and name its family.

A logistic regression over words, pairs and triples of words is trained on notices: the usual sentences
around the usual names of each licence, and passages of the licences themselves. Everyday sentences,
licences without a family here, and notices that deny a licence form the class of unknown ones. A part of
the notices is held out to calibrate the probabilities, and to choose the limit under which a text counts as
unknown. A family is confirmed if the text also holds most of one of its templates. Scoring uses built-in
SQL functions alone.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import product
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 13
WORD = r"[\p{L}\p{N}]+"
UNKNOWN = "unknown"
#: A sentence without any of these is not looked at; every notice has one. Short names count in capitals
#: alone, as "mit" is a German word.
CUE = (r"(?i:licen[sc]|copyright|rights reserved|public domain|permission is hereby|permission to use|redistribut|creative commons)"
       r"|\b(?:CC0|CC[ -]BY|Apache|GNU|BSD|MPL|[AL]?GPL)(?:v[0-9]|(?![a-z]))")
#: Creative Commons conditions: letters and words.
CONDITIONS = {"SA": ("ShareAlike", "Share Alike"), "NC": ("NonCommercial", "Non-Commercial"), "ND": ("NoDerivatives", "NoDerivs")}
#: Names of licences as notices write them, by family.
NAMES = {
    "Apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0", "Apache 2.0 license", "Apache Software License", "Apache License"],
    "MIT": ["MIT License", "terms of the MIT license", "MIT/X11 license", "Expat (MIT) license"],
    "BSD": ["BSD 3-Clause License", "BSD-3-Clause", "BSD 2-Clause License", "BSD-2-Clause", "New BSD License", "BSD-style license", "BSD license"],
    "ISC": ["ISC License", "terms of the ISC license"],
    "MPL": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL-2.0", "MPL 2.0"],
    "GPL": ["GNU General Public License, version 3", "GNU General Public License", "GNU GPL v3", "GPL-3.0-or-later", "GPL-2.0-only", "GPLv2", "GPLv3", "GPL v2", "GPL license"],
    "LGPL": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL v3", "LGPL-2.1-or-later", "LGPLv3", "LGPL license"],
    "AGPL": ["GNU Affero General Public License, version 3", "GNU Affero General Public License", "GNU AGPL v3", "AGPL-3.0-or-later", "AGPLv3", "AGPL license"],
    "public domain": ["CC0 1.0 Universal Public Domain Dedication", "CC0 1.0", "CC0-1.0", "CC0", "Creative Commons Zero license"],
}
for held in ([], ["SA"], ["ND"], ["NC"], ["NC", "SA"], ["NC", "ND"]):
    letters = "-".join(["BY", *held])
    NAMES[f"CC {letters}"] = [f"CC {letters} 4.0", f"CC {letters}", f"CC-{letters}-4.0", f"CC {letters} 3.0"] + [
        f"Creative Commons {'-'.join(['Attribution', *words])}{version} License"
        for words in product(*(CONDITIONS[c] for c in held)) for version in ("", " 4.0 International", " 3.0 Unported")]
#: Sentences around a name.
FRAMES = ["Licensed under the {}", "This work is licensed under a {}", "Released under the {}", "This project is licensed under the {}", "Distributed under {}", "SPDX-License-Identifier: {}",
          "Available under the {}; see the LICENSE file", "The code is covered by the {}", "License: {}", "{}", "published under {}", "You may use this file under the terms of the {}"]
DENIALS = ["This project is not licensed under the {}", "This is not released under the {}", "no longer licensed under the {}", "The code was never available under {}", "It is not covered by the {}",
           "Not under the {}", "This is not under the {}", "We do not use the {}"]
#: Passages of the licences and their usual notices.
PASSAGES = {
    "Apache": ["you may not use this file except in compliance with the License", "You may obtain a copy of the License at http www apache org licenses LICENSE-2.0"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "License: MIT", "SPDX-License-Identifier: MIT", "Licensed under MIT"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "SPDX-License-Identifier: ISC", "License: ISC"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "GPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "LGPL": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "AGPL": ["you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "public domain": ["This work is in the public domain", "Released into the public domain", "Dedicated to the public domain", "This is free and unencumbered software released into the public domain"],
    "all rights reserved": ["All rights reserved", "Copyright 2020, all rights reserved", "Copyright by the authors. All rights reserved",
                            "No part of this publication may be reproduced without permission of the copyright holder"],
    UNKNOWN: ["The driver lost the license last year", "A licensed doctor must sign the form", "She asked for permission to leave", "The fishing license costs ten crowns",
              "The copyright office is closed on Monday", "The shop has a licence to sell wine", "License", "Copyright", "Public domain", "All permissions were checked", "see the license file",
              "The software license expired", "He studied law at MIT", "The GNU is an antelope", "An Apache helicopter landed", "Apache", "GNU", "BSD", "License agreement", "the rights of the people",
              "The attribution of the painting is disputed", "a version of the work under the general public eye", "Copyright law changed in version 3 of the draft", "creative commons",
              "the public license of the city", "Er kam mit der Lizenz nach Hause", "mit License", "avec la licence de la ville", "la licencia de la ciudad"],
}
#: Licences that have no family here.
OTHERS = ["Eclipse Public License", "Boost Software License", "Microsoft Public License", "Example Community License, version 2.0", "Open Font License 1.1", "proprietary license", "Artistic License 2.0", "European Union Public License"]


def grams(text: str) -> list[str]:
    """The distinct words, pairs and triples of neighbouring words of a text in lower case."""
    words = re.findall(r"[^\W_]+", text.lower())
    return list(dict.fromkeys(" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)))


def template(text: str) -> list[str]:
    """What a text has to share with a template: its pairs and triples of words, or its only word."""
    return [t for t in grams(text) if " " in t] or grams(text)


def notices() -> list[tuple[str, str]]:
    """All texts to learn from, with their family."""
    found = [(f.format(n), family) for family, names in NAMES.items() for n in names for f in FRAMES]
    found += [(f.format(n), UNKNOWN) for names in [*NAMES.values(), OTHERS] for n in names for f in DENIALS]
    found += [(f.format(n), UNKNOWN) for n in OTHERS for f in FRAMES]
    return list(dict.fromkeys([*found, *((t, family) for family, texts in PASSAGES.items() for t in texts)]))


@dataclass(frozen=True)
class Classifier:
    """Weights of each bucket, the constants in the last row, for each family; the terms that have a
    weight; and the probability under which a text counts as unknown."""

    families: list[str]
    weights: np.ndarray
    terms: list[str]
    least: float


def fitted(seen: np.ndarray, wanted: np.ndarray, steps: int = 250, rate: float = 0.3, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression by AdaGrad steps over all rows; each family weighs as much as any other."""
    weights, squares = np.zeros((seen.shape[1], wanted.shape[1]), np.float32), np.float32(1e-6)
    share = (1 / wanted.sum(0).clip(1))[wanted.argmax(1), None] / wanted.shape[1]
    for _ in range(steps):
        slope = seen.T @ ((softmax(seen @ weights) - wanted) * share) + np.float32(decay) * weights
        squares = squares + slope ** 2
        weights -= np.float32(rate) * slope / np.sqrt(squares)
    return weights


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True)


@lru_cache(maxsize=1)
def train() -> Classifier:
    """Learn from all notices. One in four is first held out, to fit the temperature of the probabilities and
    the limit for unknown texts: the least at which one in a hundred of those held out gets a wrong family."""
    texts = notices()
    families = [*dict.fromkeys(f for _, f in texts)]
    terms = [grams(t) for t, _ in texts]
    known, places = np.unique([crc32(t.encode()) % BUCKETS for row in terms for t in row], return_inverse=True)
    seen = np.zeros((len(texts), len(known) + 1), np.float32)
    seen[np.repeat(np.arange(len(texts)), [len(row) for row in terms]), places] = 1
    seen[:, -1] = 1
    classes = np.array([families.index(f) for _, f in texts])
    wanted = np.eye(len(families), dtype=np.float32)[classes]

    out = np.array([crc32(t.encode()) % 4 == 0 for t, _ in texts])
    logits = seen[out] @ fitted(seen[~out], wanted[~out])
    right = np.arange(out.sum()), classes[out]
    temperature = min(np.geomspace(0.2, 5, 30), key=lambda t: -np.log(softmax(logits / t)[right] + 1e-9).sum())
    chances = softmax(logits / temperature)
    wrong = (chances.argmax(1) != classes[out]) & (chances.argmax(1) != families.index(UNKNOWN))
    allowed = int(0.01 * len(wrong))
    least = max(0.5, float(np.append(np.sort(chances.max(1)[wrong])[::-1], 0)[min(allowed, wrong.sum())]) + 1e-3)

    weights = np.zeros((BUCKETS + 1, len(families)))
    weights[[*known, BUCKETS]] = fitted(seen, wanted) / temperature
    return Classifier(families, weights, sorted({t for row in terms for t in row}), min(least, 0.95))


def constant(value: object, kind: str) -> Column:
    """A large constant, which Spark parses once."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def sentences(text: Column) -> Column:
    """An array of paragraphs, each an array of its sentences. Blank lines end a paragraph, as do lines of
    marks alone; within it lines are joined, without the marks that they begin with."""
    paragraphs = F.split(text, r"\n[^\p{L}\p{N}\n]*(?=\n)")
    return F.transform(paragraphs, lambda p: F.split(F.trim(F.regexp_replace(F.regexp_replace(p, r"(?m)^[^\p{L}\p{N}\n]+", ""), r"\s+", " ")), r"(?<=[.;!?]) "))


def runs(words: Column, n: int) -> Column:
    """Each word with the n - 1 words after it."""
    starts = F.slice(words, n, F.greatest(F.size(words) - n + 1, F.lit(0)))  # as many as there are runs
    return F.transform(starts, lambda _, i: F.array_join(F.slice(words, i + 1, n), " "))


def ngrams(words: Column) -> Column:
    """The distinct words, pairs and triples of neighbouring words."""
    return F.array_distinct(F.concat(words, runs(words, 2), runs(words, 3)))


def scan(df: DataFrame, text_col: str = "text", keep: list[str] | None = None, least: float | None = None,
         least_share: float = 0.6) -> DataFrame:
    """A row for each sentence that mentions a licence by name or in its usual words. A sentence that names
    several gets the likeliest.

    Columns: ``row`` (a struct of the input's columns, or of those in ``keep``), ``paragraph`` and ``sentence``
    (their numbers, from 0), ``notice`` (the sentence), ``family``, ``probability`` and ``confirmed``. The family is
    ``unknown`` below the probability ``least`` (by default the calibrated limit), or if under ``least_share`` of the
    terms of each of its templates occur. Null and empty texts have no sentences.
    """
    model = train()
    templates = [[template(t) for t in [*NAMES.get(f, []), *PASSAGES.get(f, [])]] if f != UNKNOWN else [] for f in model.families]
    kept = F.struct(*[df[c] for c in (df.columns if keep is None else keep)]).alias("row")
    found = df.where(df[text_col].rlike(CUE)).select(kept, F.posexplode(sentences(df[text_col])).alias("paragraph", "sentences"))
    found = found.select("row", "paragraph", F.posexplode("sentences").alias("sentence", "notice")).where(F.col("notice").rlike(CUE))

    found = found.withColumn("words", F.regexp_extract_all(F.lower("notice"), F.lit(WORD), 0))
    found = settled(found.withColumn("terms", F.array_intersect(ngrams(F.col("words")), constant(model.terms, "array<string>"))).drop("words"))
    buckets = F.transform("terms", lambda t: (F.crc32(t) % BUCKETS + 1).cast("int"))
    weights = constant(np.round(model.weights.T, 4).tolist(), "array<array<double>>")
    logits = F.transform(weights, lambda w: F.aggregate(buckets, F.element_at(w, -1), lambda total, b: total + F.element_at(w, b)))
    found = settled(found.withColumn("logits", logits))
    found = found.withColumn("best", F.array_position("logits", F.array_max("logits")).cast("int"))
    found = found.withColumn("probability", 1 / F.aggregate("logits", F.lit(0.0), lambda s, x: s + F.exp(x - F.array_max("logits"))))
    shares = F.transform(F.element_at(constant(templates, "array<array<array<string>>>"), F.col("best")), lambda t: F.size(F.array_intersect(t, "terms")) / F.size(t))
    limit = model.least if least is None else least
    found = found.withColumn("confirmed", (F.col("probability") >= limit) & (F.coalesce(F.array_max(shares), F.lit(0.0)) >= least_share))
    family = F.when(F.col("confirmed"), F.element_at(constant(model.families, "array<string>"), F.col("best"))).otherwise(UNKNOWN)
    return settled(found.select("row", "paragraph", "sentence", "notice", family.alias("family"), "probability", "confirmed"))


def settled(df: DataFrame) -> DataFrame:
    """The same rows. Spark would copy the formula of a column into each of its later uses, but not past this."""
    return df.select(F.explode(F.array(F.struct(*df.columns))).alias("settled")).select("settled.*")
