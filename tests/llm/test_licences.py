"""Licence notices in made-up texts, and against comparing every run of words."""

import random
from collections import Counter

from pyspark.sql import functions as F

from runlens.llm.licence_texts import FULL_TEXTS
from runlens.llm.licences import MIN_SIMILARITY, NOTICES, TELLING, TEMPLATES, LicenceTemplates, licence_notices

FILLER = "The quick fox of the house ran under the fence. It was a work of art! And so on\n"
PLAIN = LicenceTemplates(NOTICES, MIN_SIMILARITY)


def test_notices(spark):
    mit = TEMPLATES[3][1]
    texts = [
        (1, None, []), (2, "", []), (3, FILLER * 3000, []), (4, FILLER + TEMPLATES[0][1] + " More text.", ["Apache-2.0"]),
        (5, f"{FILLER}released UNDER the MIT-License!\n{FILLER}Licensed under CC BY-NC 4.0.", ["MIT", "CC-BY-NC-4.0"]),
        (6, mit.replace("person", "human").replace("; ", ". "), ["MIT"]), (7, "Licensed under", []),
        (8, "This program is free software. You can redistribute it", []), (5, "x", []), (None, "Released under the MIT License", ["MIT"]),
    ]
    docs = spark.createDataFrame([(i, t, "c") for i, t, _ in texts], "doc_id long, text string, licence string")
    got = docs.withColumn("found", licence_notices(F.col("text"))).collect()
    assert [[n.licence for n in r.found] for r in got] == [names for *_, names in texts]
    assert docs.limit(0).select(licence_notices(F.col("text"))).collect() == []


def test_bounds_lose_no_match():
    rng = random.Random(6)
    words = "licensed under the apache license version 2.0 mit released gnu of work".split()
    hits = 0
    for _ in range(1500):
        sample = [rng.choice(words) for _ in range(rng.randrange(2, 12))]
        if rng.random() < 0.7:
            notice = "licensed under the apache license version 2.0".split()
            notice[rng.randrange(7)] = rng.choice(words)
            sample = ["fox"] * rng.randrange(3) + notice + ["hen"] * rng.randrange(3)
        best = 0.0
        for start in range(len(sample)):
            for end in range(start + 2, len(sample) + 1):
                run = sample[start:end]
                grams = Counter(zip(run, run[1:]))
                best = max([best, *(2 * (grams & t.grams).total() / (grams.total() + t.size) for t in PLAIN.templates
                                    if t.needed <= set(run) and set(run) & TELLING <= t.words)])
        assert bool(PLAIN.scan(" ".join(sample))) == (best >= MIN_SIMILARITY), sample
        hits += best >= MIN_SIMILARITY
    assert hits > 100


def test_notice_inside_a_sentence():
    notice = "licensed under the Apache License, Version 2.0"
    for text in (f"The code in this repository is {notice}.", f"{'and so on ' * 50}{notice}{' and so on' * 50}"):
        assert [n["passage"] for n in PLAIN.scan(text)] == [notice]


def test_near_relatives():
    scanner = LicenceTemplates(TEMPLATES, MIN_SIMILARITY)
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
           "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    texts = {
        gnu.format("General Public License", 2): "GPL-2.0", gnu.format("General Public License", 3): "GPL-3.0",
        gnu.format("Affero General Public License", 3): "AGPL-3.0", gnu.format("Lesser General Public License", 3): "LGPL-3.0",
        "Creative Commons Attribution-NonCommercial 4.0 International": "CC-BY-NC-4.0",
        "Licensed under a Creative Commons Attribution 3.0 Unported License": "CC-BY-3.0",
        "This project is licensed under the MIT License.": "MIT", "Licensed under the ISC License": "ISC", "Licensed under GPLv3": "GPL-3.0",
        "Released under the Unlicense": "Unlicense", "available under CC0 1.0": "CC0-1.0", "SPDX-License-Identifier: MIT": "MIT",
        "under the Eclipse Public License 2.0": "EPL-2.0", "Licensed under the Apache License, Version 1.1": "Apache-1.1",
        "Licensed under the Apache License, Version 7.0": "Apache",
    } | {text: name for name, text in FULL_TEXTS}
    for text, name in texts.items():
        assert [n["licence"] for n in scanner.scan(f"{FILLER}{text}\n{FILLER}")] == [name], text[:100]


def test_sentences_about_other_things():
    scanner = LicenceTemplates(TEMPLATES, MIN_SIMILARITY)
    for text in ("It was staged under the artistic direction of Peter Brook.", "She studied under the MIT professor for years.",
                 "They fought under the Apache chief.", "The album was released under the Apache label.", "Under the Apache 2 men stood.",
                 "Clubs play under the EPL rules.", "Runs under BSD and Linux.", "He got a fishing license under the new law.",
                 "The book was distributed under the MIT Press imprint.", "They met under the Eclipse of 1999."):
        assert scanner.scan(text) == [], text
    for text, name in (("Licensed under MIT.", "MIT"), ("Released under MIT", "MIT"), ("under the MIT licence", "MIT"), ("It is under the GPL.", "GPL"),
                       ("available under the Apache License", "Apache"), ("Licensed under the Artistic License 2.0", "Artistic-2.0"),
                       ("Licensed under Apache 2.0", "Apache-2.0"), ("under BSD-3-Clause License", "BSD-3-Clause")):
        assert [n["licence"] for n in scanner.scan(f"{FILLER}{text}\n{FILLER}")] == [name], text
