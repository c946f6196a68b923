"""Licences of texts, recognised by their sentences.

Each sentence of a text is normalised and looked up among the known sentences
of licence notices; of short notices ("This project is licensed under ...") only
the licence's name is looked up.  The sequence of those found is matched against
ordered rules, one or more for each licence.  Everything runs as Spark SQL
expressions.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GNU = {"GPL": "general public license", "LGPL": "lesser general public license", "AGPL": "affero general public license"}
_GNU_VERSIONS = (("GPL", "3.0"), ("GPL", "2.0"), ("LGPL", "3.0"), ("LGPL", "2.1"), ("AGPL", "3.0"))
_CREATIVE_COMMONS = {
    "BY": "attribution", "BY-SA": "attribution sharealike", "BY-NC": "attribution noncommercial", "BY-ND": "attribution noderivatives",
    "BY-NC-SA": "attribution noncommercial sharealike", "BY-NC-ND": "attribution noncommercial noderivatives",
}


def _gnu_headers() -> dict[str, dict[str, str]]:
    """For each GNU licence the sentences of its file headers, after "This program is free software"."""
    out = {}
    for family, version in _GNU_VERSIONS:
        licence, number = f"{family}-{version}", version.removesuffix(".0").replace(".", " ")
        terms = f"you can redistribute it and or modify it under the terms of the gnu {_GNU[family]}"
        published = "as published by the free software foundation"
        out[f"{licence}-or-later"] = {
            f"{licence}-or-later-header".lower():
                f"{terms} {published} either version {number} of the license or at your option any later version"}
        out[licence] = {f"{licence}-header".lower(): f"{terms} {published} version {number} of the license",
                        f"{licence}-header-version".lower(): f"{terms} version {number} {published}"}
    return out


def _names() -> dict[str, list[str]]:
    """Licences in the order in which they are given, and their names in short notices, as _licence_names leaves them."""
    out = {"Apache-2.0": ["apache license 2 0", "apache license 2", "apache 2 0", "apache 2", "apache software license 2 0"],
           "MIT": ["mit", "expat"]}
    for family, version in _GNU_VERSIONS:
        numbers = {version.replace(".", " "), version.removesuffix(".0").replace(".", " ")}
        names = [f"{gnu}{name} {number}" for gnu in ("gnu ", "") for name in (_GNU[family], family.lower()) for number in sorted(numbers)]
        out |= {f"{family}-{version}": names, f"{family}-{version}-or-later": [f"{name} or later" for name in names]}
    for version in ("4.0", "3.0"):
        for code, name in _CREATIVE_COMMONS.items():
            short, number = code.lower().replace("-", " "), version.replace(".", " ")
            out[f"CC-{code}-{version}"] = [f"{start} {number}{end}" for end in ("", " international", " unported")
                                           for start in (f"cc {short}", f"creative commons {short}", f"creative commons {name}")]
    return out | {"MPL-2.0": ["mozilla public license 2 0", "mozilla public license 2", "mpl 2 0", "mpl 2"],
                  "BSD-3-Clause": ["bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd", "revised bsd"],
                  "BSD-2-Clause": ["bsd 2 clause", "2 clause bsd", "simplified bsd"],
                  "ISC": ["isc"],
                  "CC0-1.0": ["cc0", "cc0 1 0", "cc0 1 0 universal", "creative commons zero", "creative commons zero 1 0",
                              "creative commons cc0 1 0 universal", "creative commons zero 1 0 universal"],
                  "EPL-2.0": ["eclipse public license 2 0", "eclipse public license 2", "epl 2 0"],
                  "BSL-1.0": ["boost software license 1 0", "boost software license", "boost 1 0", "bsl 1 0"],
                  "Unlicense": ["unlicense"],
                  "Zlib": ["zlib", "zlib libpng"]}


NAMES = _names()
_HEADERS = _gnu_headers()

#: Known sentences, normalised: lower case, words and numbers only.
SENTENCES = {
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-notice-the": "licensed under the apache license version 2 0 the license",
    "apache-notice-asf": "the asf licenses this file to you under the apache license version 2 0 the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "mit-notice": "released under the mit license",
    "mit-notice-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                 "documentation files the software to deal in the software without restriction including without limitation "
                 "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and "
                 "to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-keep": "the above copyright notice and this permission notice shall be included in all copies or substantial "
                "portions of the software",
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl3-notice-short": "licensed under the gnu general public license version 3",
    "gpl2-notice": "licensed under the gnu general public license version 2",
    "lgpl3-notice": "licensed under the gnu lesser general public license version 3",
    "cc-by-notice": "licensed under cc by 4 0",
    "cc-by-sa-notice": "licensed under cc by sa 4 0",
    "cc-by-nc-notice": "licensed under cc by nc 4 0",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that "
                 "the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the "
                  "following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
                  "following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                   "promote products derived from this software without specific prior written permission",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
                 "granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby "
                     "granted provided that the above copyright notice and this permission notice appear in all copies",
    "mit-title": "the mit license mit",
    "mit-title-short": "mit license",
    "bsd-style": "use of this source code is governed by a bsd style license that can be found in the license file",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to "
                  "alter it and redistribute it freely subject to the following restrictions",
    **{name: sentence for header in _HEADERS.values() for name, sentence in header.items()},
}

#: Licences and the sentences that name them, in their order; other known sentences may stand between.
RULES = (
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-notice-the", "apache-comply")),
    ("Apache-2.0", ("apache-notice-asf", "apache-comply")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-licensed",)),
    ("MIT", ("mit-grant", "mit-keep")),
    ("GPL-3.0", ("gpl3-notice",)),
    ("GPL-3.0", ("gpl3-notice-short",)),
    ("GPL-2.0", ("gpl2-notice",)),
    ("LGPL-3.0", ("lgpl3-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("MPL-2.0", ("mpl-notice",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("MIT", ("mit-title",)),
    ("MIT", ("mit-title-short",)),
    ("BSD-3-Clause", ("bsd-style",)),
    ("Unlicense", ("unlicense-grant",)),
    ("Zlib", ("zlib-grant",)),
    *((licence, (name,)) for licence, header in _HEADERS.items() for name in header),
    *((licence, (f"{licence.lower()}-named",)) for licence in NAMES),
)

#: Each known sentence has one of these in it, so only sentences with one need to be looked up.
_CUE = r"(?i)licen[sc]|redistribut|permission|unencumbered|(?:released|distributed|published|provided|available)\s+under"
#: A sentence ends at a blank line, a new line after a stop, or a stop before white space; lists number their sentences.
#: The stops of "v. 2.0", "Identifier: MIT" and "; either version 2 of the License" do not end one.
_END = (r"(?:(?<!\b[vV]|Identifier)(?:[.:!?]|;(?!\W+(?:either\W+)?version\W+[0-9.]+\W+of\b))+(?:\s+|$)|\n\s*\n)"
        r"(?:(?:\(?[0-9a-z]\)|[0-9]\.|[*-])\s+)?")

_WORKS = ("work|project|software|program|file|library|package|module|plugin|script|tool|app|application|code|source code|repository|"
          "document|documentation|text|article|book|page|site|website|content|material|image|data|dataset|font")
#: How short notices begin.
_OPENING = (rf"^(?:(?:(?:this|the|our|all) (?:{_WORKS})s? (?:and the accompanying materials )?(?:is|are) |it is )?"
            r"(?:free software |open source (?:software )?)?(?:and )?(?:dual |double )?(?:licensed|released|distributed|published|provided|(?:made )?available) under (?:the terms of )?(?:(?:the|an?) )?"
            r"|spdx license identifier )")
#: What ends a short notice, and what stands between the licences of one that offers several.
_ENDING = r" (?:see (?:the )?license\b.*|https? .*|which (?:is|accompanies) .*|the license|at your option)$"
_BETWEEN = r" (?:or|and) (?!at your option|any |later|newer)(?:the |an? )?"
#: What is taken from a licence's name, in this order, so that one spelling of it is left.
_SPELLINGS = (
    (r"^(?:either )?(?:the |an? )?", ""),
    (r" or (?:at your option )?(?:any )?(?:later|newer)(?: versions?)?$", " or later"),
    (r" ?(?:version|v) ?(?=[0-9])", " "),
    (r"(?: license| only)+$", ""),
)


def normalise(sentence: Column) -> Column:
    """Words and numbers in lower case, with single blanks; "3+" is "3 or later"."""
    plain = F.regexp_replace(F.lower(sentence), r"(?<=[0-9])\+", " or later")
    return F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))


def _licence_names(sentence: Column) -> Column:
    """The names of the licences in a normalised short notice, in order; NULL for other sentences."""
    def plain(name: Column) -> Column:
        return reduce(lambda rest, change: F.regexp_replace(rest, *change), _SPELLINGS, name)

    sentence = F.replace(sentence, F.lit("licence"), F.lit("license"))
    rest = F.regexp_replace(F.regexp_replace(sentence, _OPENING, ""), _ENDING, "")
    return F.when(sentence.rlike(_OPENING), F.transform(F.split(rest, _BETWEEN), plain))


def _identifiers(text: Column) -> Column:
    """The identifiers of the known sentences of a text, in order, each between commas."""
    known = F.create_map(*[F.lit(part) for name, sentence in SENTENCES.items() for part in (sentence, name)])
    named = F.create_map(*[F.lit(part) for licence, names in NAMES.items() for name in names
                           for part in (name, f"{licence.lower()}-named")])

    def name(sentence: Column) -> Column:
        plain = normalise(sentence)
        found = F.array_compact(F.transform(_licence_names(plain), lambda part: F.try_element_at(named, part)))
        return F.coalesce(F.try_element_at(known, plain), F.when(F.size(found) > 0, F.array_join(found, ",")))

    # a notice on a line of its own counts even where the line before has no stop
    sentences = F.concat(F.array(F.lit("")), F.split(text, _END, -1))
    lines = F.flatten(F.transform(sentences, lambda s: F.when(
        s.rlike(_CUE) & s.contains("\n") & name(s).isNull(), F.split(s, r"\n", -1)).otherwise(F.array(s))))
    found = F.array_compact(F.transform(F.filter(lines, lambda s: s.rlike(_CUE)), name))
    return F.concat(F.lit(","), F.array_join(found, ","), F.lit(","))


def find(docs: DataFrame) -> DataFrame:
    """doc_id, `licenses` (in the order of NAMES, each once) and `sentences`, the identifiers found in the text.

    Reads whole texts; NULL, empty and other texts without a notice have empty
    lists.  Of BSD licences only the one with most of its sentences counts.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", F.when(text.rlike(_CUE), _identifiers(text)).otherwise(F.lit(",,")).alias("found"))
    rules = {licence: "|".join("," + ",(?:[^,]+,)*".join(map(re.escape, names)) + "," for own, names in RULES if own == licence)
             for licence in NAMES}
    licences = F.array_compact(F.array(*[F.when(F.col("found").rlike(rule), F.lit(licence)) for licence, rule in rules.items()]))
    licences = F.when(F.array_contains(licences, "BSD-3-Clause"), F.array_remove(licences, "BSD-2-Clause")).otherwise(licences)
    return found.select("doc_id", licences.alias("licenses"),
                        F.filter(F.split("found", ","), lambda name: name != "").alias("sentences"))
