"""License notices inside documents, found by MinHash bands and verified by shingles.

A document is read in overlapping windows of word shingles whose length suits the
templates.  Windows and templates with an equal minimum under one of many hash functions
are candidates, and a candidate is a match if the window contains enough of the
template's shingles.  Everything runs as Spark expressions.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.components import stored
from martkit.operators.joins import bounded_broadcast
from martkit.sources.tables import table_path

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.8
# One minimum per band.  A window is at most four times as long as a template that suits it,
# so a window with 0.8 of the template's shingles has a similarity of 0.19 at least, and
# 48 bands miss it with a chance of (1 - 0.19) ** 48, that is 1 in 25,000.
BANDS = 48

# How a notice leads to the name of its license.
LEADS = [
    *(f"{how} under {article}" for how in ("licensed", "released", "distributed", "available", "published", "provided", "offered", "shared", "is", "are")
      for article in ("the", "a", "an")),
    *(f"{verb} {how} under" for verb in ("is", "are") for how in ("licensed", "released", "distributed", "available", "published")),
    "the terms of the", "the conditions of the", "is subject to the", "is governed by the", "is covered by the", "a copy of the",
]

# Names of licenses as notices give them.  A notice that names a version of the GNU licenses is also
# found under the family, as are notices without a version.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache Software License 2.0"],
    "MIT": ["MIT License", "MIT Licence", "MIT/X11 License", "Expat License"],
    "BSD": ["BSD License", "BSD Licence", "BSD-style License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "ISC": ["ISC License", "ISC Licence"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0 License"],
    "MPL-1.1": ["Mozilla Public License Version 1.1", "Mozilla Public License 1.1"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v. 2.0", "Eclipse Public License, Version 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, Version 1.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "GFDL": ["GNU Free Documentation License"],
}
GNU = {"GPL": ("General", "2.0", "3.0"), "LGPL": ("Lesser General", "2.1", "3.0"), "AGPL": ("Affero General", "3.0")}
for short, (kind, *versions) in GNU.items():
    NAMES[short] = [f"GNU {kind} Public License", f"GNU {short}", f"{short} License"]
    for version in versions:
        number = version.removesuffix(".0")
        NAMES[f"{short}-{version}"] = [
            *(f"GNU {kind} Public License {v}{number}" for v in ("version ", "v", "")), f"GNU {short} version {number}", f"GNU {short} v{number}",
            f"GNU {short}v{number}", f"{short} version {number}", f"{short}v{number} License", f"{short} v{number} License", f"{short}-{version} License"]

# Passages by which licenses and their standard notices are known.
PASSAGES = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "The MIT License (MIT) Copyright"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. "
             "In no event will the authors be held liable for any damages arising from the use of this software"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    *((f"{short}-{version}", f"terms of the GNU {kind} Public License {text}") for short, (kind, *versions) in GNU.items() for version in versions for text in (
        f"as published by the Free Software Foundation, either version {version.removesuffix('.0')} of the License, or",
        f"version {version.removesuffix('.0')} as published by the Free Software Foundation")),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("CC0-1.0", "Creative Commons Zero v1.0 Universal"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
]
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
for short, title in CREATIVE_COMMONS.items():
    for version in ("2.0", "2.5", "3.0", "4.0"):
        # Before version 4.0 the title said NoDerivs.
        title = title if version == "4.0" else title.replace("Derivatives", "Derivs")
        texts = [f"Creative Commons {title} {version}", f"creativecommons.org/licenses/{short}/{version}", f"CC {short} {version} License",
                 *(f"{lead} CC {short} {version}" for lead in ("under", "under a", "under the"))]
        PASSAGES += [(f"CC-{short}-{version}", text) for text in texts]


def naming_notices() -> list[tuple[str, str]]:
    """Every lead with every name, without words that aren't needed to tell the notice.

    Eight words are four shingles, all of which must be there, so that another version or
    a longer name isn't taken for this one.
    """
    words = lambda text: re.findall(r"[^\W_]+", text)
    phrases = ((license, words(f"{lead} {name}")[-min(8, max(SHINGLE_WORDS, len(words(name)) + 2)):]) for license, names in NAMES.items() for name in names for lead in LEADS)
    return list(dict.fromkeys((license, " ".join(phrase)) for license, phrase in phrases if len(phrase) >= SHINGLE_WORDS))


NOTICES = [*PASSAGES, *naming_notices()]


def word_shingles(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """A hash for every ``size`` words in a row; fewer words are one shingle, none give an empty array.

    Words are runs of letters and digits, lower-cased.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+"), lambda w: w != "")
    shingles = lambda words: F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, size)))
    return F.get(F.transform(F.array(words), lambda w: F.when(F.size(w) > 0, shingles(w)).otherwise(F.array().cast("array<bigint>"))), F.lit(0))


def band_minima(shingles: Column) -> Column:
    """The smallest hash of the shingles under each band's hash function."""
    lowest = lambda band: F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(band))))
    return F.array(*map(lowest, range(BANDS)))


def notice_templates(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    rows = F.from_json(F.lit(json.dumps([{"license": name, "text": text} for name, text in notices])), "array<struct<license:string,text:string>>")
    return spark.range(1).select(F.inline(rows))


def find_licenses(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  least_contained: float = LEAST_CONTAINED) -> DataFrame:
    """``(id, license, contained, near_word)`` for every document and license found in it.

    ``templates`` has ``license`` and ``text``; several texts can stand for one license.
    ``contained`` is the largest share of a template's shingles inside one window and
    ``near_word`` where the first such window starts.

    Null and empty texts contain nothing and templates without words are never found.
    Rows with one id, null included, are reported together, and other columns are ignored.
    """
    known = templates.select("license", F.array_distinct(word_shingles(F.col("text"))).alias("template")).where("size(template) > 0")
    # A template of up to ``span`` shingles lies whole in one of the windows of twice the span that start every span.
    known = stored(known, "license_templates").withColumn("span", F.pow(2, F.ceil(F.log2(F.size("template")))).cast("int")).withColumn("minima", band_minima(F.col("template")))
    lowest = lambda band: F.array_min(F.transform("template", lambda s: F.struct(F.xxhash64(s, F.lit(band)).alias("h"), s.alias("s"))))["s"]
    # Only a window that holds the shingle with a template's minimum can share that minimum, so others are left out unhashed.
    anchors = known.select("span", F.explode(F.array(*[lowest(b) for b in range(BANDS)])).alias("anchor")).distinct().collect()
    spans = sorted({r.span for r in anchors})
    if not spans:
        return docs.select(F.col(id_col).alias("id"), F.lit("").alias("license"), F.lit(0.0).alias("contained"), F.lit(0).alias("near_word")).limit(0)
    anchored = lambda shingles: F.exists(shingles, lambda s: s.isin([r.anchor for r in anchors]))
    # Through ``inline``, so that the shingles are made once and not again for every use.
    rows = docs.select(F.col(id_col).alias("id"), F.inline(F.array(F.struct(word_shingles(F.col(text_col)).alias("shingles"))))).where(anchored("shingles"))
    windows = rows.select("id", "shingles", F.explode(F.array(*map(F.lit, spans))).alias("span"))
    windows = windows.select("id", "span", "shingles", F.explode(F.sequence(F.lit(0), F.floor((F.size("shingles") - 1) / F.col("span")).cast("int"))).alias("place"))
    windows = windows.select("id", "span", (F.col("place") * F.col("span")).alias("near_word"),
                             F.inline(F.array(F.struct(F.slice("shingles", F.col("place") * F.col("span") + 1, F.col("span") * 2).alias("window"))))).where(anchored("window"))
    bands = windows.select("id", "span", "near_word", "window", F.posexplode(band_minima(F.col("window"))).alias("band", "minimum"))
    wanted = known.select(F.col("span").alias("own_span"), "license", "template", F.posexplode("minima").alias("own_band", "own_minimum"))
    met = bands.join(bounded_broadcast(wanted), (F.col("span") == F.col("own_span")) & (F.col("band") == F.col("own_band")) & (F.col("minimum") == F.col("own_minimum")))
    contained = F.size(F.array_intersect("window", "template")) / F.size("template")
    return (met.withColumn("contained", contained).where(F.col("contained") >= least_contained)
            .groupBy("id", "license").agg(F.max("contained").alias("contained"), F.min("near_word").alias("near_word")))


def run_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in the documents."""
    found = find_licenses(spark.read.parquet(table_path(data_dir, "documents")), notice_templates(spark, NOTICES))
    return found.withColumnRenamed("id", "doc_id")
