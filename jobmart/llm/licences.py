"""Documents whose whole text is a known licence, found by a canonical digest."""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words that licence texts spell in more than one way, with the spelling that counts.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sub license": "sublicense", "non commercial": "noncommercial",
    "copyright owner": "copyright holder", "copyright holders": "copyright holder", "favour": "favor", "organisation": "organization", "per cent": "percent",
}

# Well-known short notices and licences, as (identifier, text).
KNOWN = (
    ("MIT-notice", "Released under the MIT License."),
    ("Apache-2.0-notice", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-NC-4.0-notice", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0-notice", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
)


# What follows "copyright" where a line of a licence's own text happens to begin with it.
PROSE = (
    "notices?|holders?|owners?|laws?|licen[cs]es?|licen[cs]ed|interests?|disclaimers?|statements?|permission|and|or|of|in|to|on|is|as|for|with|"
    "the|this|that|treaty|treaties|act|protection|status|doctrines?|infringement|ownership|permissions?|resulting|under|will|can|applies|rights?|it"
)
# Comment signs may stand before a copyright line; a bare "(c)" also numbers paragraphs, so it needs a year.
COPYRIGHT = (
    rf"(?m)^[^\p{{L}}\p{{N}}\n]{{0,9}}(?:(?:\(c\)|©)[ \t]*)?(?:copyright(?![\p{{L}}])(?![ \t]*$)(?![ \t,.;]+(?:{PROSE})\b)|©|\(c\)(?=[^\n]*\b(?:19|20)[0-9]{{2}}\b))[^\n]*$"
)
TITLE = r"\A\s*(?![^\n]*\b(?:under|is)\b)(?:[^\s]+[ \t]+){0,5}licen[cs]e\b[^\p{L}\n]*(?:\([^)\n]*\))?[^\p{L}\n]*\n(?=\s*\S)"


def known_licences(spark: SparkSession) -> DataFrame:
    """The notices and licences above and the full texts in ``licence_texts``: licence, text.

    Full texts also count without the advice after their terms, and without section numbers.
    """
    files = (f for f in resources.files("jobmart.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt"))
    full = [(f.name.removesuffix(".txt").split("_")[0], f.read_text("utf-8")) for f in files]
    end = "END OF TERMS AND CONDITIONS"
    full += [(name, text[: text.index(end) + more]) for name, text in full if end in text for more in (0, len(end))]
    full += [(name, re.sub(r"(?m)^\s*[0-9]+\. ", "", text)) for name, text in full]
    return spark.createDataFrame([*KNOWN, *full], "licence string, text string")


def canonical(text: Column) -> Column:
    """A text's words without case, punctuation, title, copyright lines and variant spellings."""
    text = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT, " "), TITLE, " ")
    text = F.regexp_replace(F.regexp_replace(text, r"all rights reserved", " "), r"[^\p{L}\p{N}]+", " ")
    text = F.concat(F.lit(" "), text, F.lit(" "))  # the first and last word have variants too
    for other, counts in SPELLINGS.items():
        text = F.replace(text, F.lit(f" {other} "), F.lit(f" {counts} ")) if " " in other else F.replace(text, F.lit(other), F.lit(counts))
    return F.trim(text)


def telling_words(licences: DataFrame) -> str:
    """A pattern that every line with a known text matches: of each text, its longest word.

    Words with a variant spelling may stand otherwise in a line and don't count. One word a
    licence comes to the driver.
    """
    spelled = [word for pair in SPELLINGS.items() for text in pair for word in text.split()]
    words = F.filter(F.split(canonical(F.col("text")), " "), lambda w: ~w.rlike("|".join(spelled)))
    longest = F.array_max(F.transform(words, lambda w: F.struct(F.length(w).alias("length"), w.alias("word"))))
    found = licences.where(canonical(F.col("text")) != "").select(F.coalesce(longest["word"], F.lit("")).alias("word")).distinct().collect()
    return "|".join(sorted(r.word for r in found)) if found else "(?!)"


def find_licences(documents: DataFrame, licences: DataFrame) -> DataFrame:
    """For every document, the licence that its whole text is, and those standing in it as a line.

    ``documents`` needs doc_id (unique) and text, ``licences`` needs licence and text. Both
    are brought to a canonical form and joined by its SHA-256. Returns doc_id, text_sha256
    (null without a word), licence (null if none; of equal texts the first by name) and
    notices, the licences found as single lines. Null and empty texts match nothing, nor do
    empty licences. Empty tables give an empty result or no matches.
    """
    sha = lambda text: F.when(canonical(text) != "", F.sha2(canonical(text), 256))
    known = licences.select(sha(F.col("text")).alias("sha"), "licence").where("sha is not null").groupBy("sha").agg(F.min("licence").alias("licence"))
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    telling = telling_words(licences)
    lines = F.filter(F.split("text", "\n"), lambda line: F.lower(line).rlike(telling))
    lined = texts.where(F.lower("text").rlike(telling)).select("doc_id", F.explode(lines).alias("line"))
    notices = lined.select("doc_id", sha(F.col("line")).alias("sha")).join(known, "sha").groupBy("doc_id").agg(F.sort_array(F.collect_set("licence")).alias("notices"))
    whole = texts.select("doc_id", sha(F.col("text")).alias("text_sha256")).join(known.withColumnRenamed("sha", "text_sha256"), "text_sha256", "left")
    return whole.join(notices, "doc_id", "left").select(
        "doc_id", "text_sha256", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )
