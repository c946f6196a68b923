"""Personal data, secrets, licences, language and toxicity of texts.

All addresses, numbers and keys here are made up for the tests.
"""

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from frota.llm import language, licenses, ngrams, personal_data, secrets, toxicity

PERSONAL = [
    "", "a@b.c@d.e x@y", "mail me: jo.doe+x@mail-1.example.com.", "@a.b", "ü@x.org é1@x.yy", "1.2.3.4.5.6.7.8 256.1.1.1 01.002.3.255",
    "4111 1111 1111 1111 and 4111-1111-1111-1112", "card 4111111111111111 4111  1111", "+1 (555) 123-4567 +1 +12 +49 30 1234567.",
    "1" * 3000, "a" * 3000 + "@", "+1" + " " * 2000, "x@" * 500 + "a.bc",
]


def plain_by_rule(text):
    """The fixed rules, as plain patterns."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(part) <= 255 for part in m[0].split("."))]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        if 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0:
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
                    if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_plain_personal_data_follows_the_rules():
    dice = random.Random(4)
    made = ["".join(dice.choices("12345 .-+@ab()", k=200)) for _ in range(300)]
    for text in PERSONAL + made:
        assert [(personal_data.KINDS[k], s, e) for k, s, e in personal_data.plain_spans(text)] == plain_by_rule(text)


def test_wider_forms_are_learned_from_votes(spark):
    rows = [(i, f"Contact: anna{i} [at] host{i} [dot] org or call (030) 555{i:04d}1.") for i in range(60)]
    rows += [(100 + i, f"write to user{i}@mail.example.org") for i in range(60)]
    rows += [(200 + i, f"order 0800 {i:03d} 000 000, total 0123-00000{i:03d}") for i in range(60)]
    docs = spark.createDataFrame([*rows, (999, None), (998, "")], "doc_id long, text string")
    accepted = personal_data.train(docs)
    found = {row.doc_id: row.spans for row in personal_data.find(docs, accepted, ["doc_id"]).select("row.doc_id", "spans").collect()}
    assert all(any(span.kind == "email" and not span.plain for span in found[i]) for i in range(60))
    assert not any(found[i] for i in [*range(200, 260), 998, 999])
    masked = {row.doc_id: row.masked for row in personal_data.mask(docs, accepted).select("row.doc_id", "masked").collect()}
    assert masked[100] == "write to <email>" and "[at]" not in masked[0] and masked[200] == rows[120][1]
    assert personal_data.train(docs.limit(0)) == frozenset()


def test_secrets_follow_the_rules_and_add_random_strings(spark):
    dice = random.Random(6)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(dice.choices(signs, k=40)) for _ in range(40)]
    hexes = ["".join(dice.choices("0123456789abcdef", k=32 + i % 9)) for i in range(20)]
    texts = [f"é key {key} end" for key in keys] + [f"Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1{i}" for i in range(40)]
    texts += [f"x{key}" for key in hexes] + ["token=passwd: abcdefghij", 'API_KEY = "abc.def-12" Token:short', "AKIA" + "B2" * 8,
                                             "xAKIA1234 AKIAAKIAAKIAAKIA", "", None, "thisisaverylongwordwithoutanynumber"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: [(s.kind, s.start, s.end) for s in row.spans] for row in secrets.find(docs).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        named = [(m.start(), 0, m.end()) for m in re.finditer(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A) if len(m[2]) > 7]
        named += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) > 15]
        named += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 31]
        assert [s for s in found[i] if s[0] != "random"] == [(secrets.KINDS[k], a, b) for a, k, b in sorted(named)], text
    assert sum(("random", 6, 46) in found[i] for i in range(40)) >= 38
    assert not any(found[i] for i in range(40, 80))
    assert secrets.find(docs.limit(0)).count() == 0


def test_keys_of_one_case_are_random_strings(spark):
    dice = random.Random(9)
    signs = "abcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(dice.choices(signs, k=40)) for _ in range(40)]
    texts = [f"key {key} end" for key in keys + [key.upper() for key in keys]] + [f"ab1ab1ab1ab1ab1ab1ab1ab1ab1ab{i}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: [tuple(span) for span in row.spans] for row in secrets.find(docs).collect()}
    assert sum(found[i] == [("random", 4, 44)] for i in range(80)) >= 76
    assert not any(found[i] for i in range(80, 120))


def test_ordinary_names_are_seldom_reported_as_random_strings(spark):
    """Names, paths and titles made up for the test, with random keys among them."""
    dice = random.Random(12)
    words = """customer invoice summary winter holiday kitchen garden mountain bicycle history science engine planet letter music
    window market bridge animal doctor school summer coffee travel camera budget quarter financial meeting notes release""".split()

    def name(i):
        parts = [dice.choice(words).capitalize() for _ in range(dice.randrange(3, 7))] + [str(dice.randrange(1, 2030))]
        return dice.choice(["", "-", "/", "_"]).join(parts if i % 2 else [parts[-1], *parts[:-1]])

    names = [found for found in map(name, range(600)) if len(found) >= 20]
    names += ["HelloWorldExample123Test", "docs/Chapter12/Section3/index", "Q3-2024-Financial-Report"]
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(dice.choices(signs, k=44)) for _ in range(60)]
    texts = [f"We saw {text} in the old folder yesterday." for text in names + keys]
    for rows, least in ((texts, 54), (texts[:len(names)], 0)):
        docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
        found = {row.doc_id for row in secrets.find(docs).collect() if row.spans}
        wrong = sum(i < len(names) for i in found)
        assert wrong <= max(3, 0.1 * len(found)) and len(found) - wrong >= least, (wrong, len(found))


def test_licences_follow_ordered_sentences(spark):
    mit = [licenses.SENTENCES["mit-grant"], licenses.SENTENCES["mit-keep"]]
    texts = {1: "Some text\nReleased under the MIT License.", 2: ". ".join(mit), 3: ". ".join(reversed(mit)), 4: None, 5: "",
             6: "A licence of no kind.", 7: "Licensed under the Apache License, Version 2.0. Licensed under CC BY-NC 4.0.",
             8: ".\n".join(licenses.SENTENCES[name] for name in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {row.doc_id: row.licenses for row in licenses.find(docs).collect()} == {
        1: ["MIT"], 2: ["MIT"], 3: [], 4: [], 5: [], 6: [], 7: ["Apache-2.0", "CC-BY-NC-4.0"], 8: ["BSD-3-Clause"]}
    assert all(re.search(licenses._CUE, sentence) for sentence in licenses.SENTENCES.values())


#: Notices as they stand in files, with their punctuation and line breaks.
NOTICES = [
    ("GPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("BSD-2-Clause", BSD := """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""),
    ("BSD-3-Clause", BSD + """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details."),
    ("CC-BY-4.0", "This work is licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-or-later", "The code is released under the GPLv3+."),
    ("GPL-2.0-or-later", """/* This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version. */"""),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License version 2 as
published by the Free Software Foundation."""),
    ("LGPL-2.1-or-later", """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""),
    ("LGPL-3.0-or-later", """This library is free software: you can redistribute it and/or modify
it under the terms of the GNU Lesser General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""),
    ("Apache-2.0", """The ASF licenses this file to You under the Apache License, Version 2.0
(the "License"); you may not use this file except in compliance with
the License."""),
    *((licence, f"SPDX-License-Identifier: {licence}") for licence in licenses.NAMES),
]


def test_licences_of_notices_as_they_are_written(spark):
    docs = spark.createDataFrame([(i, f"Some text.\n\n{text}\n\nMore text.") for i, (_, text) in enumerate(NOTICES)],
                                 "doc_id long, text string")
    found = {row.doc_id: row.licenses for row in licenses.find(docs).collect()}
    assert [(found[i], text) for i, (_, text) in enumerate(NOTICES)] == [([licence], text) for licence, text in NOTICES]
    assert {licence for licence, _ in licenses.RULES} <= {licence for licence, _ in NOTICES}
    others = ["This project is not licensed under the MIT License.", "Licensed under the GNU General Public License.",
              "Available under the bed."]
    docs = spark.createDataFrame(list(enumerate(others)), "doc_id long, text string")
    assert [row.licenses for row in licenses.find(docs).collect()] == [[]] * len(others)


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented words of two languages; some texts hold made-up insults."""
    dice = random.Random(8)
    syllables = {"aa": ["lo", "mi", "ra", "te"], "bb": ["sch", "ung", "kr", "ech"]}
    rows = []
    for i in range(600):
        lang = dice.choice(["aa", "bb"])
        words = ["".join(dice.choices(syllables[lang], k=dice.randrange(1, 5))) for _ in range(dice.randrange(5, 80))]
        toxic = int(dice.random() < 0.3)
        if toxic:
            words[dice.randrange(len(words))] = dice.choice(["blorkhead", "snarfwit"])
        rows.append((i, " ".join(words), lang, toxic))
    rows += [(1000, None, "aa", 0), (1001, "12 34", "bb", 0), (1002, "", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").cache()


def test_language_of_held_out_texts(labelled):
    found = language.identify(labelled, language.train(labelled, per_language=100)).select("row.*", "lang_pred", "score").collect()
    assert all(row.lang_pred == row.lang for row in found if row.doc_id < 1000)
    assert {row.lang_pred for row in found if row.doc_id >= 1000} == {"und"}
    assert all(0 <= row.score <= 1 for row in found)
    untrained = language.train(labelled.limit(0))
    assert {row.lang_pred for row in language.identify(labelled, untrained).select("lang_pred").collect()} == {"und"}


def test_documents_stay_when_no_language_is_known(spark, labelled):
    docs = labelled.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == set(range(600))


def test_toxicity_of_held_out_texts(labelled):
    model = toxicity.train(labelled, labelled.select("doc_id", "toxic"), per_class=200)
    found = toxicity.score(labelled, model).select("row.doc_id", "row.toxic", "score", "predicted").collect()
    right = [row.predicted == row.toxic for row in found if row.toxic is not None]
    assert sum(right) >= 0.98 * len(right) and all(0 <= row.score <= 1 for row in found)
    assert toxicity.train(labelled, labelled.where(F.lit(False)).select("doc_id", "toxic")) is None
    assert {row.score for row in toxicity.score(labelled, None).select("score").collect()} == {0.0}


def test_samples_keep_repeated_ids_apart_by_label(spark):
    """600 rows with one id and two languages are one example of each."""
    rows = [(1, f"text {i}", "de" if i % 2 else "en") for i in range(600)] + [(i, "text", "fr") for i in range(2, 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    chosen = ngrams.sample_per_class(docs, "lang", 50)
    assert {row.lang: row["count"] for row in chosen.groupBy("lang").count().collect()} == {"de": 1, "en": 1, "fr": 50}
    best = sorted(docs.where("lang = 'fr'").selectExpr("xxhash64(doc_id) AS h", "doc_id").collect())[:50]
    assert {row.doc_id for row in chosen.where("lang = 'fr'").collect()} == {row.doc_id for row in best}
    texts = docs.join(chosen, ["doc_id", "lang"])
    assert texts.where("doc_id = 1").count() == 600


def test_notices_of_several_and_of_less_common_licences(spark):
    """Notices as they stand in files; the last ones name no licence."""
    notices = [
        (["Apache-2.0", "MIT"], "// SPDX-License-Identifier: MIT OR Apache-2.0"),
        (["Apache-2.0", "MIT"], "This project is dual-licensed under the MIT License or the Apache License, Version 2.0."),
        (["Apache-2.0", "MIT"], "Licensed under either the Apache License, Version 2.0 or the MIT license, at your option."),
        (["MIT", "GPL-2.0-or-later"], "SPDX-License-Identifier: GPL-2.0-or-later OR MIT"),
        (["MIT"], "The MIT License (MIT)\n\nCopyright (c) 2020 Somebody"),
        (["CC0-1.0"], "This work is licensed under CC0 1.0 Universal."),
        (["EPL-2.0"], """This program and the accompanying materials are made
available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/"""),
        (["BSL-1.0"], "Distributed under the Boost Software License, Version 1.0."),
        (["Unlicense"], "This is free and unencumbered software released into the public domain."),
        (["Zlib"], """Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:"""),
        (["BSD-3-Clause"], "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
        ([], "A driving license or a fishing licence is not permission to fish."), ([], "Licensed under another name or none."),
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(notices)] * 2, "doc_id long, text string")
    found = licenses.find(docs).collect()
    assert len(found) == 2 * len(notices) and {row.doc_id: row.licenses for row in found} == dict(enumerate(own for own, _ in notices))
    assert licenses.find(docs.limit(0)).count() == 0
