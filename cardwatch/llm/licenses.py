"""Licence notices in texts, found by MinHash over overlapping windows.

Every template has windows of twice its length, each starting one template length
after the last, so an occurrence lies in one of them as a whole. Windows are only
cut around words without which no template can match. Windows and templates that
share a minimum hash are compared: the share of the template's five-word shingles
that the window holds decides. A shorter notice is one shingle as a whole.

Notices of related licences differ in a word or two. A match therefore needs the
template's version numbers and whatever tells it from similar notices of other
licences, and where matches of several licences lie on the same words, the one that
holds most shingles counts.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from itertools import groupby
from math import ceil, log

from pyspark.sql import Column, DataFrame, Window, functions as F

from cardwatch.llm.storage import stored

SHINGLE_WORDS = 5
LEAST_HELD = 0.8
#: How likely a window that holds a template may share no minimum hash with it.
MISSED = 1e-5
#: Words of fewer letters are too common to look for, unless a template has no others.
ANCHOR_LETTERS = 6


def _gnu(name: str, version: str, work: str = "program") -> list[str]:
    """The notices in use for a version of a GNU licence."""
    return [f"This work is licensed under the GNU {name}, version {version}.",
            f"under the GNU {name} version {version}", f"under the GNU {name} v{version}",
            f"under the terms of the GNU {name} version {version}",
            f"under the terms of version {version} of the GNU {name}",
            f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{name} as published by the Free Software Foundation, either version {version} of the License"]


def _creative_commons() -> dict[str, list[str]]:
    words = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    found = {}
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        for version in ("4.0", "3.0", "2.5", "2.0"):
            name = "-".join(words[part] for part in kind.split("-"))
            names = {name, name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")}
            found[f"CC-{kind}-{version}"] = [f"Licensed under CC {kind} {version}.", f"under a CC {kind} {version} license",
                                             f"under the CC {kind} {version} license"] + [
                f"under {article} Creative Commons {n} {version}" for n in sorted(names) for article in ("a", "the")]
    return found


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution. ")
_BSD_DISCLAIMER = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""

_NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.", "under the Apache License, Version 2.0",
        "under the Apache License 2.0", "under the Apache 2.0 license", "under the terms of the Apache License 2.0",
        "under either of Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at"],
    "MIT": [
        *[f"{verb} under the MIT License." for verb in ("Released", "Licensed", "Distributed", "Available")],
        "under the terms of the MIT License", "or the MIT license at your option", "or MIT license at your option",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files"],
    "ISC": [
        *[f"{verb} under the ISC License." for verb in ("Released", "Licensed", "Distributed", "Available")],
        "under the terms of the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.0": _gnu("Library General Public License", "2", "library"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    **{f"GFDL-{version}": [f"under the terms of the GNU Free Documentation License, Version {version}",
                           f"under the GNU Free Documentation License, Version {version}"]
       for version in ("1.1", "1.2", "1.3")},
    **_creative_commons(),
    "CC0-1.0": [
        "under CC0 1.0 Universal", "under the CC0 1.0 license", "under the Creative Commons Zero v1.0",
        "has waived all copyright and related or neighboring rights to", "Creative Commons CC0 1.0 Universal"],
    "MPL-1.1": [
        "under the Mozilla Public License, Version 1.1", "subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": [
        "under the Mozilla Public License, Version 2.0", "under the Mozilla Public License 2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0"],
    "EPL-1.0": ["under the terms of the Eclipse Public License v1.0", "under the Eclipse Public License 1.0"],
    "EPL-2.0": ["under the terms of the Eclipse Public License 2.0", "under the terms of the Eclipse Public License v2.0",
                "under the Eclipse Public License 2.0"],
    "BSL-1.0": ["under the Boost Software License, Version 1.0"],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"],
    "BSD-2-Clause": ["under the BSD 2-Clause License", "under the 2-Clause BSD License", _BSD_CONDITIONS + _BSD_DISCLAIMER],
    "BSD-3-Clause": [
        "under the BSD 3-Clause License", "under the 3-Clause BSD License",
        _BSD_CONDITIONS + "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission. "
        + _BSD_DISCLAIMER],
}


#: Notices by which files and pages state their licence. All names but BSD are SPDX identifiers, which take one line.
TEMPLATES = {"BSD": _NOTICES["BSD"], **{name: [*_NOTICES.get(name, []), f"SPDX-License-Identifier: {name}"]
                                        for name in [*_NOTICES, "MIT-0"] if name != "BSD"}}


def words_of(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingles_of(words: Column, width: Column) -> Column:
    """The shingles of ``width`` words of an array of words, in order; none if it is shorter."""
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(1), F.size(words) - width + 1))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")),
                       lambda i: F.array_join(F.slice(words, i, width), " "))


def hashes_needed(template_words: int) -> int:
    """Minimum hashes after which a window that holds a template is missed with a chance of ``MISSED``."""
    width = min(template_words, SHINGLE_WORDS)
    own = template_words - width + 1
    window = 2 * template_words - width + 1
    held = ceil(LEAST_HELD * own)
    return ceil(log(MISSED) / log(1 - held / (window + own - held)))


def _notice_shingles(notice: str) -> list[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", notice.lower())
    if not words:
        raise ValueError(f"a notice needs a word: {notice!r}")
    return [tuple(words[i:i + SHINGLE_WORDS]) for i in range(max(len(words) - SHINGLE_WORDS, 0) + 1)]


def anchors_of(templates: dict[str, list[str]]) -> list[str]:
    """Words of which every template holds some in over a fifth of its shingles, so no match is without them."""
    open_ones = [_notice_shingles(notice) for notices in templates.values() for notice in notices]
    chosen = set()
    while open_ones:
        counts = Counter(word for shingles in open_ones for word in set().union(*shingles) - chosen)
        chosen.add(max(counts, key=lambda word: (len(word) >= ANCHOR_LETTERS, counts[word], len(word), word)))
        open_ones = [shingles for shingles in open_ones
                     if sum(not chosen.isdisjoint(s) for s in shingles) <= (1 - LEAST_HELD) * len(shingles) + 1e-9]
    return sorted(chosen)


def known_notices(templates: dict[str, list[str]]) -> list[dict]:
    """Each notice with its shingles (``own``) and groups of them (``telling``).

    A match holds a shingle of every group: one group around each number, and one for
    each passage that a similar notice of another licence words differently.
    """
    notices = [(name, _notice_shingles(notice)) for name, own in templates.items() for notice in own]
    found = []
    for nth, (name, own) in enumerate(notices):
        numbers = {i + k for i, s in enumerate(own) for k, word in enumerate(s) if re.search(r"\d", word)}
        telling = {tuple(own[max(0, at - SHINGLE_WORDS + 1):at + 1]) for at in numbers}
        for other, theirs in notices:
            shared = set(own) & set(theirs)
            if other != name and len(shared) >= LEAST_HELD * len(set(own)):
                telling |= {tuple(run) for known, run in groupby(own, shared.__contains__) if not known}
        found.append({"nth_notice": nth, "license": name, "length": len(own) + len(own[0]) - 1,
                      "own": [" ".join(s) for s in dict.fromkeys(own)],
                      "telling": [[" ".join(s) for s in group] for group in sorted(telling)]})
    return found


def _minimum_hashes(table: DataFrame, shingles: str, count: Column) -> DataFrame:
    """``table`` once per minimum hash of its shingles: the hash function's number ``nth`` and the hash ``least``."""
    least = F.transform(F.sequence(F.lit(1), count), lambda k: F.array_min(F.transform("keys", lambda h: F.xxhash64(h, k))))
    return (table.withColumn("keys", F.transform(shingles, lambda s: F.xxhash64(s)))
            .select(*table.columns, F.posexplode(least).alias("nth", "least")))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """The licences that documents state.

    Returns one row per document and licence: ``id_col``, ``license``, ``held`` (the
    best share of a notice's shingles found together) and ``at_word`` (where the
    window with it starts, from 0). Null and empty texts have none; rows that share
    an id are reported as one. Other columns are ignored.
    """
    notices, anchors = known_notices(templates), anchors_of(templates)
    kind = "array<struct<nth_notice:int,license:string,length:int,own:array<string>,telling:array<array<string>>>>"
    known = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(notices)), kind)))
    lengths = sorted({notice["length"] for notice in notices})
    counts = F.create_map(*[F.lit(x) for n in lengths for x in (n, hashes_needed(n))])
    signed = F.broadcast(_minimum_hashes(known, "own", counts[F.col("length")]))

    def windows(length: int) -> Column:
        """Numbers of the windows around anchors; window i starts at word i * length."""
        near = F.flatten(F.transform("anchors", lambda p: F.array(F.floor(p / length), F.floor(p / length) - 1)))
        return F.transform(F.array_distinct(F.filter(near, lambda i: i >= 0)),
                           lambda i: F.struct(F.lit(length).alias("length"), (i * length).cast("int").alias("at_word")))

    places = F.transform("words", lambda word, i: F.when(word.isin(*anchors), i))
    # stored, so that a text is split into words once and not for each of its windows, and keeps its row number
    noted = stored(docs.where(F.lower(F.col(text_col)).rlike("|".join(anchors)))
                   .select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
                   .withColumn("anchors", F.filter(places, lambda i: i.isNotNull())).where(F.size("anchors") > 0)
                   .withColumn("row", F.monotonically_increasing_id()))
    cut = (noted.withColumn("windows", F.concat(*[windows(n) for n in lengths]))
           .withColumn("windows", F.transform("windows", lambda w: F.struct(
               w["length"].alias("length"), w["at_word"].alias("at_word"),
               F.slice("words", w["at_word"] + 1, 2 * w["length"]).alias("words"))))
           .select("row", "id", F.explode("windows").alias("window"))
           .select("row", "id", "window.length", "window.at_word",
                   shingles_of(F.col("window.words"), F.least("window.length", F.lit(SHINGLE_WORDS))).alias("shingles"))
           .where(F.size("shingles") > 0))
    hashed = _minimum_hashes(cut, "shingles", counts[F.col("length")])
    n_held = F.size(F.array_intersect("shingles", "own"))
    at = F.transform("shingles", lambda s, i: F.when(F.array_contains("own", s), F.col("at_word") + i))
    matches = (hashed.join(signed, ["length", "nth", "least"])
               .withColumn("n_held", n_held).withColumn("held", F.col("n_held") / F.size("own"))
               .where((F.col("held") >= LEAST_HELD) & F.forall("telling", lambda group: F.arrays_overlap(group, "shingles")))
               .select("row", "id", "license", "nth_notice", "at_word", "n_held", "held",
                       F.filter(at, lambda i: i.isNotNull()).alias("places"))
               .dropDuplicates(["row", "nth_notice", "at_word"]))
    # a place in the text belongs to the licence whose match there is the largest
    largest = F.max(F.struct("n_held", "held", "license")).over(Window.partitionBy("row", "place"))
    own_places = F.avg((F.col("largest.license") == F.col("license")).cast("int"))
    stated = (matches.withColumn("place", F.explode("places")).withColumn("largest", largest)
              .groupBy("row", "id", "license", "nth_notice", "at_word", "held").agg(own_places.alias("own_places"))
              .where("own_places > 0.5"))
    return (stated.groupBy("id", "license").agg(F.max(F.struct("held", (-F.col("at_word")).alias("place"))).alias("best"))
            .select(F.col("id").alias(id_col), "license", "best.held", (-F.col("best.place")).alias("at_word")))
