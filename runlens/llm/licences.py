"""Licence notices in texts, by similarity to templates.

Texts and templates are normalised to lower-case words.  A passage, which can begin
and end at any word, is compared with a template by the Dice coefficient of their
word bigrams, counted with repeats.  A passage that reaches the threshold lacks few
of a template's bigrams, so it holds one of the template's rarest ones; only the
words around those are compared.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.licence_texts import FULL_TEXTS
from runlens.session import ship_package

#: Licence identifiers and the notices that works carry.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)

_GNU = ("This {kind} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {name} as "
        "published by the Free Software Foundation{comma} either version {version} of the License, or (at your option) any "
        "later version.")
#: GNU licences: identifier, name and versions.
_GNU_NAMES = (("GPL", "General Public License", ("1", "2", "3")), ("AGPL", "Affero General Public License", ("3",)),
              ("LGPL", "Lesser General Public License", ("2.1", "3")), ("LGPL", "Library General Public License", ("2",)),
              ("GFDL", "Free Documentation License", ("1.1", "1.2", "1.3")))
_CC_NAMES = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
             ("BY-ND", "Attribution-NoDerivatives"), ("BY-ND", "Attribution-NoDerivs"),
             ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
             ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"))
#: Other licences: identifier, name, versions (none for a licence without them).
_OTHER_NAMES = (
    ("Apache", "Apache License", ("1.0", "1.1", "2.0")), ("Apache", "Apache Software License", ("1.1", "2.0")),
    ("MPL", "Mozilla Public License", ("1.0", "1.1", "2.0")), ("EPL", "Eclipse Public License", ("1.0", "2.0")),
    ("EUPL", "European Union Public Licence", ("1.1", "1.2")), ("BSL", "Boost Software License", ("1.0",)),
    ("CDDL", "Common Development and Distribution License", ("1.0", "1.1")), ("Artistic", "Artistic License", ("1.0", "2.0")),
    ("OFL", "SIL Open Font License", ("1.0", "1.1")), ("MIT", "MIT License", ()), ("MIT", "MIT", ()), ("ISC", "ISC License", ()),
    ("Unlicense", "Unlicense", ()), ("Zlib", "zlib License", ()), ("BSD", "BSD License", ()),
    ("BSD-2-Clause", "BSD 2-Clause License", ()), ("BSD-2-Clause", "2-Clause BSD License", ()),
    ("BSD-2-Clause", "Simplified BSD License", ()), ("BSD-3-Clause", "BSD 3-Clause License", ()),
    ("BSD-3-Clause", "3-Clause BSD License", ()), ("BSD-3-Clause", "New BSD License", ()), ("0BSD", "Zero-Clause BSD License", ()))


def _named_licences() -> list[tuple[str, str]]:
    """Identifiers with the usual ways to write the licence's name and version."""
    named = [("CC0-1.0", "CC0 1.0"), ("CC0-1.0", "CC0"), ("CC0-1.0", "the Creative Commons Zero v1.0 Universal License"),
             ("CC0-1.0", "the Creative Commons CC0 1.0 Universal Public Domain Dedication")]
    for short, name, versions in (*((s, f"GNU {n}", v) for s, n, v in _GNU_NAMES), *_OTHER_NAMES):
        named += [(short, f"the {name}"), (short, f"the {short}"), (short, short)]
        for version in versions:
            label = f"{short}-{version if '.' in version else version + '.0'}"
            for number in {version, version.removesuffix(".0"), label.rsplit("-", 1)[1]}:
                named += [(label, f"{start} {end}") for start in (f"the {name}", f"the {short}", short)
                          for end in (number, f"v{number}", f"version {number}")]
                named += [(label, f"version {number} of the {name}"), (label, f"the {short}{number}"),
                          (label, f"the {short}v{number}"), (label, f"{short}v{number}"), (label, f"the {name.removesuffix(' License')} {number} License")]
    for code, name in _CC_NAMES:
        named += [(f"CC-{code}", f"a Creative Commons {name} License"), (f"CC-{code}", f"CC {code}")]
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            kind = "International" if version == "4.0" else "Unported" if version == "3.0" else "Generic"
            named += [(f"CC-{code}-{version}", text) for text in (
                f"CC {code} {version}", f"a Creative Commons {name} {version} License", f"Creative Commons {name} {version}",
                f"a Creative Commons {name} {version} {kind} License")]
    return named


#: Names of licences alone.  Others, such as MIT, Apache or Artistic, also name institutions, peoples or ordinary things.
CLEAR_NAMES = frozenset("gnu gpl lgpl agpl gfdl cddl eupl unlicense zlib cc cc0 creative clause".split())


def _is_clear(words: Collection[str]) -> bool:
    """Whether a short notice's words speak of a licence by themselves."""
    return not CLEAR_NAMES.isdisjoint(words) or any("." in word for word in words)


def _grants(verb: str, name: str) -> bool:
    """Whether "<verb> under <name>" speaks of a licence, and not of MIT's or the Apache's doings."""
    words = _words(f"{verb} {name}")
    return _is_clear(words) or "license" in words or verb == "licensed" or bool(verb) and words[1] != "the"


_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
_NUMBER = re.compile(r".*\d$")


def _words(text: str) -> list[str]:
    return [word.replace("licence", "license") for word in _WORD.findall(text.lower())]


TEMPLATES = (
    *NOTICES,
    *((f"{short}-{version if '.' in version else version + '.0'}",
       _GNU.format(kind=kind, mark=mark, name=name, comma=comma, version=version))
      for short, name, versions in _GNU_NAMES[:-1] for version in versions
      for kind, mark, comma in (("program", ":", ","), ("library", ";", ";"))),
    *((label, f"{verb} under {name}") for label, name in _named_licences()
      for verb in ("", "licensed", "released", "distributed") if _grants(verb, name)),
    *((label, f"SPDX-License-Identifier: {label}") for label, _ in _named_licences()),
    *((f"CC-{code}-4.0", f"Creative Commons {name} 4.0 International") for code, name in _CC_NAMES),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted. THE SOFTWARE IS PROVIDED AS IS AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("EPL-1.0", "All rights reserved. This program and the accompanying materials are made available under the terms of the "
                "Eclipse Public License v1.0 which accompanies this distribution"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software. Permission is granted to anyone to use this "
             "software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    *FULL_TEXTS,
)
MIN_SIMILARITY = 0.8
MATCH_TYPE = "array<struct<licence: string, similarity: double, passage: string>>"

#: Words that tell licences apart.  A notice has the same ones as its template, whatever its similarity.
TELLING = frozenset("apache mit isc bsd gnu gpl lgpl agpl gfdl affero lesser library general documentation mozilla mpl eclipse "
                    "epl eupl european boost bsl cddl artistic sil ofl unlicense zlib cc cc0 zero creative attribution by nc nd "
                    "sa noncommercial noderivatives noderivs sharealike clause simplified new".split())
FULL_TEXT_WORDS = 150  # longer templates are told apart by their similarity alone
NAMING_WORDS = 8  # shorter templates hold little more than a licence's name


@dataclass
class Template:
    name: str
    words: frozenset[str]
    grams: Counter
    size: int
    needed: frozenset[str]  # words that a notice must have


class LicenceTemplates:
    """Templates prepared for comparison."""

    def __init__(self, templates: tuple[tuple[str, str], ...], min_similarity: float):
        self.least = min_similarity
        self.templates: list[Template] = []
        for name, words in dict.fromkeys((name, tuple(_words(text))) for name, text in templates):
            grams = Counter(zip(words, words[1:]))
            short = len(words) <= FULL_TEXT_WORDS
            needed = frozenset(w for w in words if short and (w in TELLING or w == "under" or _NUMBER.match(w)))
            if len(words) < NAMING_WORDS and not _is_clear(words):
                # "under the MIT professor" has most of "under the MIT License", but not what makes it a notice.
                needed |= {"license", "licensed"}.intersection(words) or set(words)
            if grams:
                self.templates.append(Template(name, frozenset(words), grams, grams.total(), needed))
        spread = Counter(gram for t in self.templates for gram in t.grams)
        common = Counter(word for t in self.templates if t.size > FULL_TEXT_WORDS for gram in t.grams.elements() for word in gram)
        self.seeds: dict[tuple[str, str], list[int]] = {}
        for number, t in enumerate(self.templates):
            # A similar passage lacks at most so many of the bigrams: one more cannot all be missing.
            missing = t.size - math.ceil(t.size * min_similarity / (2 - min_similarity) - 1e-9)
            for gram in sorted(t.grams, key=lambda g: (min(common[g[0]], common[g[1]]), spread[g], g)):
                self.seeds.setdefault(gram, []).append(number)
                missing -= t.grams[gram]
                if missing < 0:
                    break

    def passages(self, template: Template, words: list[str], first: int, last: int) -> Iterator[tuple[float, float, int, int]]:
        """Runs of words like the template: gain, similarity, and the first and last bigram.

        The gain is zero at the least similarity and grows with the bigrams shared.
        """
        reward, at = 2 / self.least, first
        while at < last:
            seen: Counter = Counter()
            gain, start, best, end, shared, held = 0.0, at, 0.0, at, 0, 0
            while at < last:
                gram = (words[at], words[at + 1])
                same = seen[gram] < template.grams.get(gram, 0)
                if not same and not gain:
                    at += 1
                    start = at
                    continue
                seen[gram] += 1
                shared += same
                gain += reward * same - 1
                if gain > best:
                    best, end, held = gain, at, shared
                at += 1
                if gain <= 0 or gain < best - template.size:
                    break
            if best >= template.size - 1e-9:
                similarity = 2 * held / (end - start + 1 + template.size)
                found = set(words[start:end + 2])
                if template.needed <= found and (not template.needed or found & TELLING <= template.words):
                    yield best - template.size, similarity, start, end
            at = max(end + 1, start + 1) if best else at

    def scan(self, text: str | None) -> list[dict]:
        """Notices from left to right; where some overlap, the one with the most in common with its template."""
        words = _words(text or "")
        near: dict[int, list[int]] = {}
        for at, gram in enumerate(zip(words, words[1:])):
            if gram in self.seeds:
                for number in self.seeds[gram]:
                    near.setdefault(number, []).append(at)
        found = []
        for number, places in near.items():
            template = self.templates[number]
            reach = int(template.size * (2 - self.least) / self.least) + 1
            first = last = 0
            for place in [*places, None]:
                if place is None or place - reach > last:
                    found += [(*p[:2], template.name, *p[2:]) for p in self.passages(template, words, first, last)]
                    first = max(0, (place or 0) - reach)
                last = min(len(words) - 1, (place or 0) + reach)
        taken: list[tuple] = []
        for match in sorted(found, reverse=True):
            if all(match[4] < other[3] or match[3] > other[4] for other in taken):
                taken.append(match)
        spans = [m.span() for m in _WORD.finditer(text.lower())] if taken else []
        return [{"licence": name, "similarity": similarity, "passage": text[spans[start][0]:spans[end + 1][1]]}
                for _, similarity, name, start, end in sorted(taken, key=lambda match: match[3])]


def licence_notices(text: Column, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                    min_similarity: float = MIN_SIMILARITY) -> Column:
    """Licence notices in a text: an array of (licence, similarity, passage).

    The array is empty for null and empty texts.  Of equally similar templates of the
    same length the one whose name sorts last is reported.
    """
    built: list[LicenceTemplates] = []

    @F.pandas_udf(MATCH_TYPE)
    def of_batch(texts: pd.Series) -> pd.Series:
        if not built:
            built.append(LicenceTemplates(templates, min_similarity))
        return pd.Series([built[0].scan(t) for t in texts], dtype=object)

    return of_batch(text)


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per licence notice in the documents table."""
    ship_package(spark)
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = documents.select("doc_id", F.explode(licence_notices(F.col("text"))).alias("notice"))
    return found.select("doc_id", "notice.*")
