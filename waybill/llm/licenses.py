"""Licence statements in texts, from known sentences and rules over their order.

A text is cut into sentences, each is normalised (small letters, no punctuation) and
looked up among known licence sentences.  Headings and short statements often end without
a stop, so what is not known as a whole is looked up by lines, and by lines in a row for
statements that were wrapped.  The identifiers found, in text order, are
matched with rules: sequences of identifiers that make up a licence.  Longer rules go
first and use up what they match, so the three clauses of one licence are not also taken
for the two of another.

Only Spark functions are used and nothing is shuffled.  Null and empty texts hold no
licence; repeated rows give repeated results.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.corpus import read_table, unpack

# Sentences of the licence texts themselves.
SENTENCES = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-terms": "you may not use this file except in compliance with the License.",
    "gpl-3-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-2-or-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "public-domain": "This is free and unencumbered software released into the public domain.",
    "all-rights": "All rights reserved.",
}
# Names by which other sentences refer to a licence.
NAMES = {
    "MIT": ("the MIT License", "the MIT license", "MIT"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "Apache 2.0"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU General Public License v3.0", "the GPLv3"),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU General Public License v2.0", "the GPLv2"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the LGPLv3"),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the AGPLv3"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-clause BSD license"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-clause BSD license"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC0-1.0": ("CC0 1.0", "CC0"),
}
REFERENCES = ("Licensed under", "Released under", "Distributed under", "Available under", "Published under")
SUBJECTS = ("", "This work is ", "This file is ", "This software is ", "This project is ", "This document is ", "The code is ")
# Sequences of sentences that make up a licence, most particular first.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("apache-grant", "apache-terms")),
    ("Apache-2.0", ("apache-grant",)),
    ("ISC", ("isc-grant",)),
    ("GPL-3.0-or-later", ("gpl-3-or-later",)),
    ("GPL-2.0-or-later", ("gpl-2-or-later",)),
    ("MPL-2.0", ("mpl-2",)),
    ("Unlicense", ("public-domain",)),
    *((name, (f"names-{name}",)) for name in NAMES),
)
# Every known sentence has one of these words.
CUES = ("licen", "permi", "redistribution", "copyright", "rights reserved", "public domain", "under")
_NOISE = r"[^\p{L}\p{N}.]+|\.(?![0-9])"
_SENTENCE_END = r"(?<=[.;!?])\s+|\n\s*\n"


def known_sentences() -> dict[str, str]:
    """Identifier by normalised sentence."""
    clean = lambda s: " ".join(re.sub(r"[^\w.]+|\.(?![0-9])", " ", s.lower()).split())
    found = {}
    for key, sentence in SENTENCES.items():
        parts = re.split(r"(?<=[.;!?])\s+", sentence)
        # A sentence with inner stops is known by its most telling part.
        found[clean(max(parts, key=len))] = key
    for name, titles in NAMES.items():
        for title in titles:
            for verb in REFERENCES:
                for subject in SUBJECTS:
                    found[clean(f"{subject}{verb.lower()} {title}")] = f"names-{name}"
            found[clean(f"SPDX-License-Identifier: {name}")] = f"names-{name}"
    return found


def normalised(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), _NOISE, " "))


def by_lines(piece: Column, known: Callable[[Column], Column]) -> Column:
    """What is known of the lines of a piece, in text order: from each line on, the most
    lines in a row that make up a known sentence.  Lines within an earlier one are its part."""
    longest = max(map(len, known_sentences()))
    openings = "|".join(sorted({s.split()[0] for s in known_sentences()}))

    def starting(lines: Column, i: Column) -> Column:
        # One character more than the longest sentence has: a line cut short fits none.
        rest = F.split(F.substr(F.array_join(F.slice(lines, i + 1, longest), "\n"), F.lit(1), F.lit(longest + 1)), "\n")
        runs = lambda r: F.transform(F.sequence(F.lit(1), F.size(r)), lambda n: F.struct((i + n).alias("end"), known(F.array_join(F.slice(r, 1, n), " ")).alias("name")))
        fits = F.transform(F.array(rest), lambda r: F.filter(runs(r), lambda x: x["name"].isNotNull()))[0]
        return F.when(lines[i].rlike(f"^({openings})( |$)"), F.try_element_at(fits, F.lit(-1)))

    def named(lines: Column) -> Column:
        found = F.filter(F.transform(lines, lambda _, i: F.struct(i.alias("start"), starting(lines, i).alias("run"))), lambda x: x["run"].isNotNull())
        apart = F.transform(F.array(found), lambda all_found: F.filter(all_found, lambda x: ~F.exists(all_found, lambda y: (y["start"] < x["start"]) & (y["run"]["end"] > x["start"]))))[0]
        return F.transform(apart, lambda x: x["run"]["name"])

    lines = F.filter(F.transform(F.split(piece, "\n"), normalised), lambda line: line != "")
    return F.transform(F.array(lines), named)[0]


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with a known licence sentence, with ``sentences`` (their
    identifiers in text order), ``licenses`` and ``unmatched`` (identifiers that fit
    no rule).  Columns of the same name are replaced."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("body"))
    small = F.lower("body")
    rows = rows.where(F.exists(F.array(*map(F.lit, CUES)), lambda cue: F.contains(small, cue)))
    table = F.create_map(*(F.lit(x) for pair in known_sentences().items() for x in pair))
    cued = F.filter(F.split("body", _SENTENCE_END), lambda s: F.lower(s).rlike("|".join(CUES) + "|software|compliance|names|spdx"))
    known = lambda s: F.try_element_at(table, s)
    named = F.flatten(F.transform(cued, lambda s: F.transform(F.array(known(normalised(s))), lambda whole: F.when(whole.isNotNull(), F.array(whole)).otherwise(by_lines(s, known)))[0]))
    found = rows.select("row", named.alias("sentences")).where(F.size("sentences") > 0)
    matched = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    for name, sequence in RULES:
        matched = F.replace(matched, F.lit(" " + "  ".join(sequence) + " "), F.lit(f" ={name} "))
    parts = found.withColumn("parts", F.split(F.trim(matched), " +"))
    licenses = F.array_distinct(F.transform(F.filter("parts", lambda p: p.startswith("=")), lambda p: F.substring(p, 2, 100)))
    result = parts.select("row", "sentences", licenses.alias("licenses"), F.filter("parts", lambda p: ~p.startswith("=")).alias("unmatched"))
    return unpack(result, docs.columns, "sentences", "licenses", "unmatched")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every document that states a licence, with the licences."""
    return find_licenses(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")
