"""Known licences in documents, by digests of canonical text.

Texts that differ only in case, punctuation, copyright lines or spelling have the
same canonical form.  Its digest is joined to those of known licences, for the
text as a whole and for each of its lines, where short notices stand.  Longer
notices may run over several lines.
"""

import re
from itertools import product
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TEXTS = Path(__file__).with_name("licence_texts")

# Spellings that do not change what a licence says.
EQUIVALENT_WORDS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "acknowledgement": "acknowledgment",
    "per cent": "percent",
    "whilst": "while",
    "wilful": "willful",
}

# Notices that stand for a licence: its SPDX identifier, or what they reserve.
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "all-rights-reserved",
    "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": "BSD-3-Clause",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.': "Apache-2.0",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.": "MPL-2.0",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.": "MPL-2.0",
}

# Usual names of licences, as they stand in headings and in the sentences of NAMING.
NAMES = {
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License", 'BSD 3-Clause "New" or "Revised" License'],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GPL version 2", "GPLv2"],
    "GPL-2.0-or-later": ["GNU General Public License, version 2 or later", "GPL version 2 or later", "GPLv2+"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPL version 3", "GPLv3"],
    "GPL-3.0-or-later": ["GNU General Public License, version 3 or later", "GPL version 3 or later", "GPLv3+"],
    "ISC": ["ISC License"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1", "LGPL version 2.1", "LGPLv2.1"],
    "LGPL-2.1-or-later": ["GNU Lesser General Public License, version 2.1 or later", "LGPL version 2.1 or later"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPL version 3", "LGPLv3"],
    "LGPL-3.0-or-later": ["GNU Lesser General Public License, version 3 or later", "LGPL version 3 or later"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
}
NAMING = ["Released under", "Licensed under", "Distributed under", "Available under"]
NAMING += [f"This {thing} is {verb} under" for thing in ("work", "project", "program", "software", "library", "file", "code") for verb in ("licensed", "released", "distributed")]

# The notice that the GNU licences ask for, by the licence's name and its versions.
_GNU_NOTICE = (
    "{thing} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public License "
    "as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."
)
_GNU_VERSIONS = {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3")}

NOTICE_LINES = 8


def canonical_line(line: Column) -> Column:
    """One line in canonical form: words in lower case, one blank apart; a copyright line is empty."""
    words = F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}©]+", " "))
    words = F.regexp_replace(words, r"^(copyright|©|c) .*(\d{4}|©|copyright).*$|©", "")
    words = F.concat(F.lit(" "), words, F.lit(" "))
    for other, usual in EQUIVALENT_WORDS.items():
        words = F.replace(words, F.lit(f" {other} "), F.lit(f" {usual} "))
    return F.trim(words)


def canonical_lines(text: str) -> Column:
    return F.filter(F.transform(F.split(text, "\n"), canonical_line), lambda line: line != "")


def whole_digest(lines: Column) -> Column:
    return F.md5(F.array_join(lines, " "))


def known_notices() -> list[tuple[str, str]]:
    """(notice, licence): NOTICES, the usual sentences with each licence's names, SPDX lines and the GNU notices."""
    notices = list(NOTICES.items())
    for licence, names in NAMES.items():
        notices += [(f"{naming} {the}{name}.", licence) for naming, the, name in product(NAMING, ("the ", ""), names)]
    licences = {path.stem.partition("_")[0] for path in _TEXTS.glob("*.txt")} | {*NAMES}
    notices += [(f"SPDX-License-Identifier: {licence}", licence) for licence in sorted(licences)]
    for licence, (kind, version) in _GNU_VERSIONS.items():
        for thing in ("This program", "This library", "This file", "This software"):
            notices.append((_GNU_NOTICE.format(thing=thing, kind=kind, version=version), f"{licence}-or-later"))
    return notices


def known_texts() -> list[tuple[str, str]]:
    """(text, licence) of the texts kept beside this module, with their usual headings and without appendices."""
    texts = []
    for path in sorted(_TEXTS.glob("*.txt")):
        text, licence = path.read_text(encoding="utf-8"), path.stem.partition("_")[0]
        texts.append((text, licence))
        if end := re.search("END OF TERMS AND CONDITIONS", text):
            texts.append((text[: end.end()], licence))
        if licence in ("0BSD", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT"):
            headings = ["", *NAMES[licence], "Copyright (c) The Regents of the University of California."]
            texts += [(f"{heading}\n{reserved}\n{text}", licence) for heading, reserved in product(headings, ("", "All rights reserved."))]
    return texts


def known_licences(spark: SparkSession) -> DataFrame:
    """(digest, licence) of all known texts and notices."""
    known = spark.createDataFrame([*known_texts(), *known_notices()], "text string, licence string").distinct()
    return known.select(whole_digest(canonical_lines("text")).alias("digest"), "licence")


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, licence and notices.

    ``licence`` names the known text that the whole document equals in
    canonical form, else null.  ``notices`` lists, in order of name, those that
    single lines equal, or up to NOTICE_LINES lines in a row.  ``known`` has (digest, licence) and is a fixed list, so it
    is broadcast.  Null and empty texts match nothing.  Rows that share a doc_id
    share their findings; rows without one have none.
    """
    lines = docs.where("doc_id is not null").select("doc_id", canonical_lines("text").alias("lines"))
    unit = lambda is_whole, digest: F.struct(F.lit(is_whole).alias("is_whole"), digest.alias("digest"))
    # Only lines that begin like a notice can begin one that goes on below.
    openings = {" ".join(re.findall(r"\w+", notice.lower())[:2]) for notice, _ in known_notices()}
    begins = F.filter(F.sequence(F.lit(1), F.size("lines")), lambda i: F.get("lines", i - 1).rlike(f"^({'|'.join(sorted(openings))})\\b"))
    begins = F.when(F.size("lines") > 1, begins).otherwise(F.array().cast("array<int>"))
    runs = F.flatten(F.transform(begins, lambda i: F.transform(F.sequence(F.lit(2), F.lit(NOTICE_LINES)), lambda n: unit(False, whole_digest(F.slice("lines", i, n))))))
    units = F.concat(
        F.array(unit(True, whole_digest(F.col("lines")))), F.transform("lines", lambda line: unit(False, F.md5(line))), runs
    )
    found = lines.select("doc_id", F.explode(units).alias("unit")).select("doc_id", "unit.*").join(F.broadcast(known), "digest")
    found = found.groupBy("doc_id").agg(
        F.min(F.when(F.col("is_whole"), F.col("licence"))).alias("licence"),
        F.array_sort(F.collect_set(F.when(~F.col("is_whole"), F.col("licence")))).alias("notices"),
    )
    joined = docs.select("doc_id").join(found, "doc_id", "left")
    return joined.withColumn("notices", F.coalesce("notices", F.array().cast("array<string>")))
