"""Licence texts in documents, by digests of a canonical form.

Two copies of a licence differ in case, punctuation, line breaks, the copyright holder and the
spelling of some words.  The canonical form removes those differences, so that equal licences
have equal digests, and finding them is a hash join.  Whole texts are looked up; so is each
line, as many documents carry a one-line notice instead of the text.

Only built-in column functions are used.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.frames import read_table, row_key, unused

# Spellings that licence guidelines treat as equal.
EQUIVALENT_WORDS = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "sublicence": "sublicense", "acknowledgement": "acknowledgment",
    "analogue": "analog", "analyse": "analyze", "artefact": "artifact", "authorisation": "authorization", "authorised": "authorized",
    "cancelled": "canceled", "centre": "center", "emphasised": "emphasized", "favour": "favor", "favourite": "favorite",
    "fulfil": "fulfill", "fulfilment": "fulfillment", "initialise": "initialize", "judgement": "judgment", "labelling": "labeling",
    "labour": "labor", "modelling": "modeling", "noncommercial": "non commercial", "organisation": "organization",
    "organise": "organize", "practise": "practice", "programme": "program", "realise": "realize", "recognise": "recognize", "signalling": "signaling",
    "utilisation": "utilization", "whilst": "while", "wilful": "willful", "https": "http",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the
"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the
above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution.
"""
_BSD_3 = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software
without specific prior written permission.
"""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""


def _full_texts() -> list[tuple[str, str]]:
    """The texts in ``licence_texts``, also without the advice that follows the terms of some."""
    found = []
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        text, end = path.read_text(encoding="utf-8"), "END OF TERMS AND CONDITIONS"
        terms = text.partition(end)[0]
        found += [(path.stem, text)] + ([(path.stem, terms), (path.stem, terms + end)] if end in text else [])
    return found


# Licence identifiers with their texts and usual notices.
KNOWN_TEXTS = [
    ("MIT", _MIT),
    ("MIT", "MIT License\n" + _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", _ISC),
    ("ISC", "ISC License\n" + _ISC),
    ("BSD-2-Clause", _BSD_2 + _BSD_END),
    ("BSD-2-Clause", "BSD 2-Clause License\n" + _BSD_2 + _BSD_END),
    ("BSD-3-Clause", _BSD_2 + _BSD_3 + _BSD_END),
    ("BSD-3-Clause", "BSD 3-Clause License\n" + _BSD_2 + _BSD_3 + _BSD_END),
    *_full_texts(),
    *(
        (licence, f"{start} under the {name}.")
        for start in ("Licensed", "Released", "This work is licensed", "This project is licensed", "This software is licensed")
        for licence, name in (
            ("MIT", "MIT License"), ("ISC", "ISC License"), ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
            ("Apache-2.0", "Apache License, Version 2.0"), ("MPL-2.0", "Mozilla Public License, version 2.0"), ("CC0-1.0", "CC0 1.0"),
            ("GPL-2.0", "GNU General Public License, version 2"), ("GPL-3.0", "GNU General Public License, version 3"),
            ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"), ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
        )
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\")"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
# A line that names a holder; sentences of a licence can start with the same words where a line is broken.
_COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}©(]*(?:copyright\s*(?:\(c\)|©|[:<\[{]|[^\n]*\b\d{4}\b)|©|\(c\)\s*[\d<\[{]).*$"


def canonical_form(text: Column) -> Column:
    """Lower-case words of a text, without copyright lines, in one spelling, joined by spaces."""
    lines = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE + r"|\ball rights reserved\b", " ")
    words = F.split(F.trim(F.regexp_replace(lines, r"[^\p{L}\p{N}]+", " ")), " ")
    spelling = F.create_map(*(F.lit(w) for pair in EQUIVALENT_WORDS.items() for w in pair))
    return F.array_join(F.transform(words, lambda word: F.coalesce(F.element_at(spelling, word), word)), " ")


def known_digests(texts: DataFrame) -> DataFrame:
    """Digests of licence texts given as ``licence string, text string``; repeated ones count once.

    Of licences with equal canonical texts, the first by name stands.
    """
    return texts.dropna().groupBy(F.sha2(canonical_form(F.col("text")), 256).alias("digest")).agg(F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Look every document up among known licences.

    Adds to the columns of ``docs`` ``text_digest string`` (of the canonical text), ``licence string`` (if
    the whole text is a known licence) and ``notices array<string>`` (licences whose text or notice
    is a line, sorted).  Names that ``docs`` has already get underscores.  Null texts count
    as empty and match nothing.
    """
    key, digest, licence, notices = unused(docs, "key", "text_digest", "licence", "notices")
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    keyed = docs.withColumn(key, row_key(id_col, text_col))
    lines = keyed.select(F.col(key).alias("key"), F.explode(F.array_distinct(F.split(text, r"[\r\n]+"))).alias("line"))
    filled = lines.where("line != ''").select("key", F.sha2(canonical_form(F.col("line")), 256).alias("digest"))
    named = filled.join(known, "digest").groupBy("key").agg(F.array_sort(F.collect_set("licence")).alias(notices)).withColumnRenamed("key", key)
    whole = keyed.withColumn(digest, F.sha2(canonical_form(text), 256)).select(*docs.columns, key, digest)
    found = known.select(F.col("digest").alias(digest), F.col("licence").alias(licence))
    return whole.join(found, digest, "left").join(named, key, "left").select(
        *(F.col(f"`{c}`") for c in docs.columns), digest, licence, F.coalesce(notices, F.expr("cast(array() as array<string>)")).alias(notices)
    )


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences of every document: doc_id, text_digest, licence and notices."""
    known = known_digests(spark.createDataFrame(KNOWN_TEXTS, "licence string, text string"))
    # only the digest of a text is carried through the joins
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return find_licences(docs, known).drop("text")
