"""License notices inside documents, found with DataFrame functions only.

A notice is compared with overlapping windows of the text that are as long as it
is.  Ten random orders of all shingles pick a sample of every notice, its smallest
shingle under each.  Around the places where a text holds one of them, windows at
regular steps are compared first, and near the promising ones every window is.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.75
# A text that holds 0.75 of a long notice lacks its whole sample once in a million times (0.25 ** 10).  A window
# less than a step away from a match lacks at most a step's shingles more, so the first comparison loses no match.
BANDS, STEPS = 10, 8
MAX_NOTICES = 10_000

BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
       "following conditions are met")
BSD_CONDITIONS = (BSD + ": Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                  "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of "
                  "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. ")
GNU = [("GPL", "General Public License", "2.0"), ("GPL", "General Public License", "3.0"),
       ("LGPL", "Library General Public License", "2.0"), ("LGPL", "Lesser General Public License", "2.1"),
       ("LGPL", "Lesser General Public License", "3.0"), ("AGPL", "Affero General Public License", "3.0")]
CREATIVE_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]

# Notices by license (SPDX identifiers).
NOTICES = [
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("Artistic-2.0", "under the terms of the Artistic License 2.0."),
    ("BSD-2-Clause", BSD),  # the sentence alone fits both
    ("BSD-3-Clause", BSD),
    ("BSD-2-Clause", BSD_CONDITIONS + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""),
    ("BSD-3-Clause", BSD_CONDITIONS + "Neither the name of the copyright holder nor the names of its contributors may be used to "
                                      "endorse or promote products derived from this software without specific prior written permission."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "CC0 1.0 Universal (CC0 1.0) Public Domain Dedication"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    ("CDDL-1.0", "subject to the terms of the Common Development and Distribution License, Version 1.0"),
    ("EPL-1.0", "under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "under the terms of the Eclipse Public License 2.0"),
    ("EUPL-1.2", "Licensed under the EUPL, Version 1.2"),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software."),
]
for _short, _name, _version in GNU:
    _number = _version.removesuffix(".0")
    NOTICES += [
        (f"{_short}-{_version}-only", f"This work is licensed under the GNU {_name}, version {_number}."),
        (f"{_short}-{_version}-only", f"under the terms of the GNU {_name} version {_number} as published by the Free Software Foundation"),
        (f"{_short}-{_version}-or-later", f"under the terms of the GNU {_name} as published by the Free Software Foundation, "
                                          f"either version {_number} of the License, or (at your option) any later version."),
    ]
for _short, _name in CREATIVE_COMMONS:
    for _version, _scope in (("3.0", "Unported"), ("4.0", "International")):
        NOTICES += [
            (f"CC-{_short}-{_version}", f"Licensed under CC {_short} {_version}."),
            (f"CC-{_short}-{_version}", f"This work is licensed under a Creative Commons {_name} {_version} {_scope} License."),
        ]


def _words(text: Column) -> Column:
    """Hashes of the words of a text: runs of letters and digits, lower-cased."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _shingles(words: Column) -> Column:
    """Hashes of all runs of five words, in order; null for fewer words."""
    starts = F.when(F.size(words) >= SHINGLE_WORDS, F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]))


def _notices(spark: SparkSession, notices: Iterable[tuple[str, str]]) -> DataFrame:
    """Per notice: ``license, wanted`` (its shingles), ``bands``, its smallest shingle under each order, and ``terms``, its words."""
    rows = spark.createDataFrame(list(notices), "license string, notice string")
    rows = rows.select("license", _words(F.col("notice")).alias("words")).select(
        "license", _shingles(F.col("words")).alias("wanted"), F.col("words").alias("terms"))
    orders = F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda j: F.xxhash64(j))
    bands = F.transform(orders, lambda order: F.struct(order.alias("order"), _smallest(F.col("wanted"), order).alias("shingle")))
    return rows.select(F.monotonically_increasing_id().alias("notice"), "license", "wanted", bands.alias("bands"), "terms")


def _smallest(shingles: Column, order: Column) -> Column:
    return F.array_min(F.transform(shingles, lambda s: s.bitwiseXOR(order))).bitwiseXOR(order)


def _undisputed(matches: Column) -> Column:
    """The matches without those whose passage another license's notice fits better: in shingles, then in its share, then in words."""
    def settled(kept: Column, match: Column) -> Column:
        beaten = F.exists(kept, lambda k: (k.license != match.license) & (k.start < match.stop) & (match.start < k.stop) & (k.fit > match.fit))
        return F.when(beaten, kept).otherwise(F.concat(kept, F.array(match)))

    return F.aggregate(F.sort_array(matches, asc=False), F.slice(matches, 1, 0), settled)


def find_licenses(docs: DataFrame, notices: Iterable[tuple[str, str]] = tuple(NOTICES)) -> DataFrame:
    """Licenses named in documents: ``(doc_id, license, containment, first_word)``, one row per text and license.

    ``notices`` are pairs of a license and a notice of five words or more.  A match
    is a window of the text, as long as the notice, that holds at least 75 % of
    its five-word shingles; the best window counts, the first one on a tie.  Where
    notices of several licenses match one passage, the one that shares most
    shingles with it counts; equally good ones all do.  Null and empty texts match
    nothing.  Repeated rows are reported once each.
    """
    notices = list(notices)
    if len(notices) > MAX_NOTICES:
        raise ValueError(f"more than {MAX_NOTICES} notices")
    table = _notices(docs.sparkSession, notices).collect()
    if any(not row.wanted for row in table):
        raise ValueError(f"a notice needs at least {SHINGLE_WORDS} words")
    table = docs.sparkSession.createDataFrame(
        table, "notice long, license string, wanted array<long>, bands array<struct<order: long, shingle: long>>, terms array<long>")
    keys = sorted({band.shingle for row in table.collect() for band in row.bands})
    known = F.lit(keys)
    words = docs.select("doc_id", F.explode(F.array(_words(F.col("text")))).alias("words"))
    # a generator keeps the filter from being computed together with a second copy of the shingles
    texts = words.select("doc_id", "words", F.explode(F.array(_shingles(F.col("words")))).alias("shingles")).filter(
        F.arrays_overlap("shingles", known))
    found = texts.select("doc_id", "words", "shingles", F.explode(F.array_intersect("shingles", known)).alias("key"))
    by_key = table.select("*", F.explode(F.array_distinct("bands.shingle")).alias("key"))
    pairs = found.join(F.broadcast(by_key), "key")
    first_key = F.get(F.array_intersect("bands.shingle", "shingles"), F.lit(0))
    pairs = pairs.filter(F.col("key") == first_key)  # each text meets a notice once
    size = F.size("wanted")
    step = F.greatest(F.lit(1), F.floor(size / STEPS).cast("int"))
    places = F.filter(F.sequence(F.lit(0), F.size("shingles") - 1),
                      lambda i: F.array_contains("bands.shingle", F.get("shingles", i)))
    starts = F.array_distinct(F.flatten(F.transform(places, lambda i: F.sequence(
        F.greatest(F.lit(0), F.floor((i - size + step) / step).cast("int")) * step, i, step))))
    pairs = pairs.select("doc_id", "license", "words", "terms", "shingles", "wanted", F.size(F.array_distinct("wanted")).alias("distinct"),
                         step.alias("step"), starts.alias("starts"))

    def shared(i: Column) -> Column:
        return F.size(F.array_intersect(F.slice("shingles", i + 1, F.size("wanted")), F.col("wanted")))

    promising = F.filter("starts", lambda i: shared(i) >= CONTAINMENT * F.col("distinct") - F.col("step"))
    near = F.array_distinct(F.flatten(F.transform(promising, lambda i: F.sequence(
        F.greatest(F.lit(0), i - F.col("step")), F.least(i + F.col("step"), F.size("shingles") - 1)))))
    best = F.array_max(F.transform(near, lambda i: F.struct((shared(i) / F.col("distinct")).alias("containment"), (-i).alias("before"))))
    matches = pairs.select("doc_id", "license", "words", "terms", "shingles", "wanted", F.explode(F.array(best)).alias("best"))
    matches = matches.filter(F.col("best.containment") >= CONTAINMENT)
    first = -F.col("best.before")
    window = F.slice("shingles", first + 1, F.size("wanted"))
    held = F.array_intersect(window, F.col("wanted"))
    named = F.size(F.array_intersect(F.slice("words", first + 1, F.size("terms")), F.col("terms")))
    match = F.struct(F.struct(F.size(held), "best.containment", named).alias("fit"), "best.containment", "best.before", "license",
                     (first + F.array_position(window, F.get(held, F.lit(0))) - 1).alias("start"),
                     (first + F.array_position(window, F.element_at(held, -1))).alias("stop"))
    texts = matches.groupBy("doc_id", F.xxhash64("shingles").alias("text")).agg(F.collect_set(match).alias("matches"))
    kept = texts.select("doc_id", "text", F.explode(_undisputed(F.col("matches"))).alias("m")).select("doc_id", "text", "m.*")
    return kept.groupBy("doc_id", "text", "license").agg(
        F.max("containment").alias("containment"),
        (-F.max(F.struct("containment", "before")).before).alias("first_word")).drop("text")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices found in all documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))
