"""License notices against the containment of every template in every stretch of text."""

import re

from martkit.llm.licenses import NOTICES, find_licenses, notice_templates, run_document_licenses


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))] if words else []


def plain(docs, notices):
    found, templates = set(), [(name, set(shingles(notice))) for name, notice in notices]
    for doc, text in docs:
        own = shingles(text)
        present = set(own)
        for name, wanted in templates:
            if wanted & present and any(len(wanted & set(own[i:i + len(wanted)])) >= 0.8 * len(wanted) for i in range(len(own))):
                found.add((doc, name))
    return found


def test_documents(spark, data_root):
    for name in ("sf0.01",):
        docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/{name}/documents.parquet").collect()]
        rows = run_document_licenses(spark, f"{data_root}/{name}")
        assert {(r.doc_id, r.license) for r in rows.collect()} == plain(docs, NOTICES) != set()
        assert "Python" not in rows._jdf.queryExecution().toString() and "Arrow" not in rows._jdf.queryExecution().toString()


def test_long_templates_and_odd_rows(spark):
    long = " ".join(f"term{i}" for i in range(150))
    notices = [*NOTICES, ("long", long), ("none", ""), ("short", "Public Domain")]
    changed = " ".join(f"term{i}" if i != 70 else "other" for i in range(150))
    half = " ".join(f"term{i}" for i in range(90))
    docs = [(1, f"{'x ' * 333} {long} y"), (2, changed), (3, half), (4, None), (5, ""), (None, "released under the mit license"), (6, "PUBLIC domain"),
            (7, "word " * 60000 + "Licensed, under the Apache License version 2.0"), (7, "a"), (8, "public domain and more")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, license string")
    got = find_licenses(frame, notice_templates(spark, notices))
    assert {(r.id, r.license) for r in got.collect()} == {(1, "long"), (2, "long"), (None, "MIT"), (6, "short"), (7, "Apache-2.0")}
    assert find_licenses(frame.limit(0), notice_templates(spark, notices)).count() == 0
    assert find_licenses(frame, notice_templates(spark, [("none", "")])).count() == 0


def test_usual_notices(spark):
    gnu = ("{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} Public License as published by "
           "the Free Software Foundation, either version {2} of the License, or (at your option) any later version.")
    expected = [
        ("This project is licensed under the MIT License - see the LICENSE file for details.", {"MIT"}),
        (gnu.format("Foo", "General", "3"), {"GPL", "GPL-3.0"}),
        (gnu.format("This library", "Lesser General", "2.1"), {"LGPL", "LGPL-2.1"}),
        (gnu.format("Foo", "Affero General", "3"), {"AGPL", "AGPL-3.0"}),
        ("You may use it under the GNU General Public License, version 2.", {"GPL", "GPL-2.0"}),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1.", {"BSD"}),
        ("The code is distributed under a 3-clause BSD license.", {"BSD-3-Clause"}),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed", {"MPL-2.0"}),
        ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above "
         "copyright notice and this permission notice appear in all copies.", {"ISC"}),
        ("To the extent possible under law, Jo Doe has waived all copyright and related or neighboring rights to this work.", {"CC0-1.0"}),
        ("Text is available under the Creative Commons Attribution-ShareAlike 4.0 License; additional terms may apply.", {"CC-BY-SA-4.0"}),
        ("Photo: Jo Doe, https://creativecommons.org/licenses/by-sa/3.0/deed.en", {"CC-BY-SA-3.0"}),
        ("The MIT campus has a general public library, and the license plate was free.", set()),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(expected)], "doc_id int, text string")
    found = find_licenses(docs, notice_templates(spark, NOTICES)).collect()
    assert [(text, {r.license for r in found if r.id == i}) for i, (text, _) in enumerate(expected)] == expected


def test_no_notice_stands_for_another_license():
    known = [(name, set(shingles(text))) for name, text in NOTICES]
    mixed = {(a, b) for a, own in known for b, other in known if a != b and len(own & other) >= 0.8 * len(own)}
    assert all(b.startswith(f"{a}-") for a, b in mixed)  # a family's name is part of its versions' names
