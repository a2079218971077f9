"""Licence texts, short statements and near misses."""

from __future__ import annotations

from waybill.llm.licenses import SENTENCES, find_licenses

MIT = f"Copyright 2020 Somebody\n\n{SENTENCES['mit-grant']}\n\n{SENTENCES['mit-notice']}\n"
BSD2 = "\n".join(f" {i}. {SENTENCES[k]}" if i else SENTENCES[k] + "\n" for i, k in enumerate(("bsd-grant", "bsd-source", "bsd-binary")))
BSD3 = f"{BSD2}\n 3. {SENTENCES['bsd-names']}"


def test_rules(documents):
    cases = {
        1: (MIT, ["MIT"]),
        2: (MIT.replace(" of ", " of\n"), ["MIT"]),
        3: (BSD2, ["BSD-2-Clause"]),
        4: (BSD3, ["BSD-3-Clause"]),
        5: ("Some text.\nReleased under the MIT License.", ["MIT"]),
        6: ("a heading\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        7: ("This work is licensed under the GNU General Public License, version 3. And\nlicensed under the Apache License, Version 2.0.", ["GPL-3.0", "Apache-2.0"]),
        8: (SENTENCES["bsd-source"], []),
        9: (f"{SENTENCES['apache-grant']}\n{SENTENCES['apache-terms']}", ["Apache-2.0"]),
        10: (SENTENCES["gpl-2-or-later"], ["GPL-2.0-or-later"]),
    }
    clean = [(20, "He was licensed under protest."), (21, None), (22, ""), (23, "under " * 20000), (24, "the MIT License is short")]
    docs = documents([(i, t) for i, (t, _) in cases.items()] + clean + [(1, MIT)]).withColumnRenamed("lang", "licenses")
    rows = find_licenses(docs).collect()
    assert len(rows) == len(cases) + 1
    assert {r.doc_id: r.licenses for r in rows} == {i: names for i, (_, names) in cases.items()}
    assert {r.doc_id: r.unmatched for r in rows}[8] == ["bsd-source"]
    assert find_licenses(docs.where("false")).count() == 0


def test_statements_without_a_stop(documents):
    cases = {
        1: ("SPDX-License-Identifier: MIT\nimport os", ["MIT"]),
        2: ("Some page\nLicensed under CC BY 4.0\nContact us", ["CC-BY-4.0"]),
        3: ("# SPDX-License-Identifier: Apache-2.0\n# Copyright 2020 Somebody\nx = 1\nReleased under the MIT License\nend", ["Apache-2.0", "MIT"]),
        4: ("A heading\nThis work is\nlicensed under the\nMIT License\nContact us", ["MIT"]),
        5: (f"Copyright 2020 Somebody\n{SENTENCES['isc-grant'].replace(' and', chr(10) + 'and')}", ["ISC"]),
    }
    rows = find_licenses(documents([(i, t) for i, (t, _) in cases.items()] + [(9, "under the license\n" * 3000)])).collect()
    assert {r.doc_id: r.licenses for r in rows} == {i: names for i, (_, names) in cases.items()}
    assert {r.doc_id: len(r.sentences) for r in rows} == {1: 1, 2: 1, 3: 2, 4: 1, 5: 1}
