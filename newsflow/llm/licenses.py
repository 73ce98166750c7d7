"""Find known licence texts and notices by the digest of their canonical form.

A text is made canonical first: copyright lines dropped, lower case, punctuation and white
space reduced to single spaces, equivalent spellings unified. Two texts with the same
canonical form have the same SHA-256 digest, so recognising a licence is one hash join
against a table of known digests. Whole documents are looked up, and each of their lines,
since a notice mostly stands on a line of its own, and each paragraph, since file headers
are wrapped over several lines. ``license_texts`` holds the full texts, as ``licence.number.txt``.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.sources.tables import read_table

# Spellings that mean the same in a licence, as (pattern, canonical), applied in this order.
SPELLINGS = (
    ("licence", "license"),
    ("licenced", "licensed"),
    ("sub license", "sublicense"),
    ("non commercial", "noncommercial"),
    ("version ", "v"),
    (r"v(\d+) 0\b", "v$1"),
    (r"\bgnu (affero |lesser )?general public license\b", "$1gpl"),
    (r"\baffero gpl\b", "agpl"),
    (r"\blesser gpl\b", "lgpl"),
    (r"\bgpl (v\d)", "gpl$1"),
    (r"\bcreative commons\b", "cc"),
    (r"\battribution\b", "by"),
    (r"\bnoncommercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?derivatives\b", "nd"),
    (r"\bcc (by(?: nc)?(?: sa| nd)?) v?(\d)", "cc $1 $2"),
    (r"\b(cc by(?: nc)?(?: sa| nd)? \d(?: \d)?)(?: international)?(?: license)?\b", "$1"),
)
# No spelling applies to a text that holds none of these.
SPELLED = ("licence", "sub license", "non commercial", "noncommercial", "version ", " 0", "gnu ", "gpl", "creative commons", "attribution", "share", "derivatives", "cc by")

# Licence, whether training on the text is permitted, and the names it goes by in notices.
LICENSES = (
    ("MIT", True, ("MIT License", "MIT license terms")),
    ("Apache-2.0", True, ("Apache License, Version 2.0", "Apache 2.0 License", "Apache License 2.0")),
    ("BSD-2-Clause", True, ("BSD 2-Clause License", "Simplified BSD License")),
    ("BSD-3-Clause", True, ("BSD 3-Clause License", "New BSD License", "BSD License")),
    ("ISC", True, ("ISC License",)),
    ("MPL-2.0", True, ("Mozilla Public License, Version 2.0", "MPL 2.0")),
    ("GPL-2.0", False, ("GNU General Public License, version 2", "GPL v2")),
    ("GPL-3.0", False, ("GNU General Public License, version 3", "GPL v3")),
    ("LGPL-3.0", False, ("GNU Lesser General Public License, version 3", "LGPL v3")),
    ("AGPL-3.0", False, ("GNU Affero General Public License, version 3", "AGPL v3")),
    ("CC0-1.0", True, ("CC0 1.0", "Creative Commons Zero 1.0")),
    ("CC-BY-4.0", True, ("CC BY 4.0", "Creative Commons Attribution 4.0")),
    ("CC-BY-SA-4.0", True, ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0")),
    ("CC-BY-NC-4.0", False, ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0")),
    ("CC-BY-ND-4.0", False, ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0")),
    ("CC-BY-NC-SA-4.0", False, ("CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0")),
)
NOTICES = (
    "{}", "Licensed under {}", "Licensed under the {}", "Released under the {}", "Released under {}", "Distributed under the {}",
    "Distributed under the terms of the {}", "This work is licensed under the {}", "This work is licensed under {}", "This work is licensed under a {}",
    "Available under the {}", "Published under the {}", "Published under {}", "License: {}", "SPDX-License-Identifier: {}",
)

MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
FULL_TEXTS = (("MIT", "MIT License\n" + MIT_TEXT), ("MIT", "The MIT License (MIT)\n" + MIT_TEXT), ("MIT", MIT_TEXT), ("ISC", "ISC License\n" + ISC_TEXT), ("ISC", ISC_TEXT))

TEXTS = Path(__file__).with_name("license_texts")

# The paragraph of a standard file header that names the licence.
_GNU = """This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2}General Public
License as published by the Free Software Foundation{3} either version {4} of the License, or (at your option) any later version."""
_APACHE = 'Licensed under the Apache License, Version 2.0 (the "License");'
_APACHE_USE = """you may not use this file except in compliance with the License. You may obtain a copy of the License at"""
_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at {}://mozilla.org/MPL/2.0/."""
HEADERS = (
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", f"{_APACHE} {_APACHE_USE}"),
    *(("MPL-2.0", _MPL.format(scheme)) for scheme in ("http", "https")),
    *(
        (name, _GNU.format(what, ":", kind, ",", version))
        for name, kind, version in (("GPL-2.0", "", 2), ("GPL-3.0", "", 3), ("LGPL-3.0", "Lesser ", 3), ("AGPL-3.0", "Affero ", 3))
        for what in ("program", "file", "software", "library")
    ),
)


def full_texts() -> list[tuple[str, str]]:
    """``(licence, text)`` of all full texts, also without what follows the terms, and with
    unwrapped paragraphs: a wrapped line may begin like a copyright line."""
    texts = [*FULL_TEXTS, *((path.name.rsplit(".", 2)[0], path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt")))]
    end = "END OF TERMS AND CONDITIONS"
    texts += [(name, text[: text.index(end) + cut]) for name, text in texts if end in text for cut in (0, len(end))]
    return texts + [(name, re.sub(r"(?<=\S)[ \t]*\n[ \t]*(?=\S)", " ", text)) for name, text in texts]


# A line that begins with a copyright sign, or with "copyright" and a sign, a year or a holder's name. Wrapped
# lines of a licence may begin with the word alone, as in "copyright notice and this permission notice".
COPYRIGHT_LINE = (
    r"(?m)^[ \t]*(?:©|(?i:copyright)[ \t]*(?:\([cC]\)|©)|(?i:copyright|\(c\))[^\n]*\b(?:19|20)\d\d\b"
    r"|Copyright[ \t:]+(?:by[ \t]+)?[\p{Lu}<\[{])[^\n]*$"
)


def canonical(text: Column) -> Column:
    """Canonical form of a licence text; empty for null and for texts without letters or digits."""
    text = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT_LINE, " "))
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))

    def spelled(text: Column) -> Column:
        same = text
        for pattern, spelling in SPELLINGS:
            same = F.regexp_replace(same, pattern, spelling)
        return F.when(reduce(or_, [text.contains(part) for part in SPELLED]), same).otherwise(text)

    # Inside transform, the text has a name and is computed once for all its uses.
    return F.transform(F.array(text), spelled)[0]


def known_digests(spark: SparkSession, more: list[tuple[str, str]] | None = None) -> DataFrame:
    """``digest, license, trainable`` of every known text and notice, and of ``more`` (licence, text) pairs."""
    trainable = {name: ok for name, ok, _ in LICENSES}
    rows = [(name, notice.format(alias)) for name, _, aliases in LICENSES for alias in (*aliases, name) for notice in NOTICES]
    rows = [(name, text, trainable.get(name)) for name, text in [*rows, *HEADERS, *full_texts(), *(more or [])]]
    known = spark.createDataFrame(rows, "license string, text string, trainable boolean")
    return known.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "license", "trainable").dropDuplicates(["digest"])


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences found in ``docs`` (``doc_id, text``): ``doc_id, license, trainable, whole_text, places``.

    ``whole_text`` tells whether the document is nothing but the licence; ``places`` is the number of
    lines, paragraphs or whole texts that carry it. Documents without a known licence have no row,
    null and empty texts included; rows that share an id are looked up as one document's parts.
    """
    text = F.coalesce("text", F.lit(""))
    whole = F.array(F.struct(text.alias("text"), F.lit(True).alias("whole")))
    lines = F.transform(F.split(text, "\n"), lambda x: F.struct(x.alias("text"), F.lit(False).alias("whole")))
    wrapped = F.filter(F.split(text, r"\n[^\p{L}\p{N}\n]*\n"), lambda x: x.contains("\n"))
    paragraphs = F.transform(wrapped, lambda x: F.struct(x.alias("text"), F.lit(False).alias("whole")))
    units = docs.select("doc_id", F.explode(F.concat(whole, paragraphs, lines)).alias("unit")).select("doc_id", "unit.*")
    digests = units.select("doc_id", "whole", F.sha2(canonical(F.col("text")), 256).alias("digest"))
    found = digests.join(F.broadcast(known), "digest")
    return found.groupBy("doc_id", "license", "trainable").agg(F.max("whole").alias("whole_text"), F.count("digest").alias("places"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences in the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    return find_licenses(docs, known_digests(spark))
