"""Find licence notices and texts in documents by the Dice coefficient of word bigrams."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.tables import read_table

DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
TWO_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. "
)
GNU = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free "
    "Software Foundation, either version {} of the License, or (at your option) any later version."
)
# Licence texts without their copyright lines. The long texts of Apache-2.0, GPL and AGPL end with the notice given here.
TEXTS = {
    "AGPL-3.0": GNU.format("Affero General Public License", 3),
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "BSD-2-Clause": TWO_CLAUSES + DISCLAIMER,
    "BSD-3-Clause": TWO_CLAUSES + "3. Neither the name of the copyright holder nor the names of its contributors may be used "
    "to endorse or promote products derived from this software without specific prior written permission. " + DISCLAIMER,
    "GPL-2.0": GNU.format("General Public License", 2),
    "GPL-3.0": GNU.format("General Public License", 3),
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-3.0": GNU.format("Lesser General Public License", 3),
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
    "this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "
    '"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT "
    "HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
    "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
}
# Short notices by which works name their licence, under their SPDX identifiers.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def normal_words(text: Column) -> Column:
    """Lower-case words of letters and digits; everything else separates them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def pairs_of(words: Column) -> Column:
    """Pairs of neighbouring words, in order."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))


def bigrams(words: Column) -> Column:
    """Distinct pairs of neighbouring words; a single word stands for itself."""
    return F.when(F.size(words) < 2, words).otherwise(F.array_distinct(pairs_of(words)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def license_matches(
    docs: DataFrame, notices: Iterable[tuple[str, str]] = (*NOTICES.items(), *TEXTS.items()), threshold: float = 0.8
) -> DataFrame:
    """Every passage of a document that resembles a licence notice or text, with the one it is closest to.

    docs: `doc_id`, `text`; notices: pairs of licence and notice. Texts are normalised to lower-case words,
    and passages compared with each notice by 2 * shared / (bigrams of the passage + bigrams of the notice).
    Passages are single lines, and as many words as the notice has from each place on where one of its
    bigrams stands, across line breaks and inside longer lines. The threshold can only be reached in texts
    that hold threshold / (2 - threshold) of the notice's bigrams, which rules out most texts at once. Of
    overlapping passages the closest is kept, then the longest, then the first licence by name. Null, empty
    and unlicensed texts give no row; repeated notices and repeated documents give a row each.

    Returns doc_id, line (from 1) where the passage begins, license, dice, notice (the lines it stands on).
    """
    ratio = (2 - threshold) / threshold
    words = normal_words(F.col("template"))
    templates = (
        docs.sparkSession.createDataFrame(sorted(notices), "license string, template string")
        .select("license", F.size(words).alias("length"), bigrams(words).alias("grams"))
        .collect()
    )
    literal = lambda grams: F.array(*[F.lit(g) for g in grams])
    every = literal(sorted({g for t in templates for g in t["grams"]}))
    single = any(t["length"] < 2 for t in templates)

    def held(shared: Column, template: Row) -> Column:
        return F.size(F.array_intersect(shared, literal(template["grams"]))) >= len(template["grams"]) / ratio

    shared = _once(normal_words(F.col("text")), lambda w: F.array_intersect(F.concat(pairs_of(w), w) if single else pairs_of(w), every))
    docs = docs.select("doc_id", "text").where(F.exists(F.array(shared), lambda c: reduce(or_, [held(c, t) for t in templates])))
    docs = docs.withColumn("lines", F.split("text", "\n")).withColumn("words", normal_words(F.col("text")))
    docs = docs.withColumn("shared", shared).withColumn("pairs", pairs_of(F.col("words")))
    docs = docs.withColumn("line_of", F.flatten(F.transform("lines", lambda x, i: F.array_repeat(i + 1, F.size(normal_words(x))))))
    first = F.transform("line_of", lambda x, i: F.when((i == 0) | (x != F.get("line_of", i - 1)), i + 1))
    docs = docs.withColumn("begins", F.filter(first, lambda i: i.isNotNull()))
    spans = F.transform("begins", lambda b, i: F.struct(b.alias("start"), (F.coalesce(F.get("begins", i + 1), F.size("words") + 1) - b).alias("length")))
    docs = docs.withColumn("spans", spans)
    found = []
    for order, t in enumerate(templates):
        grams, size, length = literal(t["grams"]), len(t["grams"]), t["length"]
        starts = F.transform("pairs" if length > 1 else "words", lambda g, i: F.when(F.array_contains(grams, g), i + 1))
        windows = F.transform(
            F.filter(starts, lambda i: i.isNotNull()),
            lambda i: F.struct(i.alias("start"), F.least(F.lit(length), F.size("words") - i + 1).alias("length")),
        )
        # Repeated pairs make a line longer than its set of bigrams, so only the lower bound holds for words.
        lines = F.filter("spans", lambda s: s["length"] >= size / ratio)

        def rate(span: Column) -> Column:
            dice = _once(bigrams(F.slice("words", span["start"], span["length"])), lambda g: 2 * F.size(F.array_intersect(g, grams)) / (F.size(g) + size))
            return F.struct(
                (-dice).alias("far"), (-span["length"]).alias("short"), F.lit(order).alias("order"),
                span["start"].alias("start"), (span["start"] + span["length"]).alias("end"), F.lit(t["license"]).alias("license"),
            )

        close = F.filter(F.transform(F.concat(windows, lines), rate), lambda m: m["far"] <= -threshold)
        docs = docs.withColumn(f"found_{order}", F.when(held(F.col("shared"), t), close))
        found.append(F.col(f"found_{order}"))
    passages = F.sort_array(F.flatten(F.filter(F.array(*found), lambda f: f.isNotNull())))
    kept = F.aggregate(
        passages, F.slice(passages, 1, 0),
        lambda kept, m: F.when(F.exists(kept, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])), kept).otherwise(F.concat(kept, F.array(m))),
    )
    docs = docs.select("doc_id", "lines", "line_of", F.explode(kept).alias("m"))
    line, last = F.get("line_of", F.col("m.start") - 1), F.get("line_of", F.col("m.end") - 2)
    return docs.select(
        "doc_id", line.alias("line"), "m.license", (-F.col("m.far")).alias("dice"),
        F.array_join(F.slice("lines", line, last - line + 1), "\n").alias("notice"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and texts in all documents."""
    return license_matches(read_table(spark, folder, "documents"))
