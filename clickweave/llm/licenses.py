"""Licence scans: documents, paragraphs and lines that are a known licence text or notice.

Texts are brought to a canonical form (letter case, punctuation, white space, copyright lines and
equivalent spellings don't count) and looked up by digest, so a scan is one hash join however many
licences are known.
"""

from __future__ import annotations

import json
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.tables import broadcast_within, checkpointed, read_table

#: Spellings that licence texts use for the same word.
SPELLINGS = {"licence": "license", "licenced": "licensed", "licences": "licenses", "sub license": "sublicense", "non commercial": "noncommercial", "http": "https", "organisation": "organization", "v": "version"}
#: Statements that grant a licence, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License 2.0."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License."],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2.", "Licensed under the GNU GPL version 2."],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU GPL version 3."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["Released under CC0 1.0.", "Dedicated to the public domain under CC0 1.0."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "Released under the BSD 3-Clause License."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies."
    ],
}


def canonical(text: Column) -> Column:
    """A licence text without what may differ between its copies; empty if nothing is left."""
    # a line of prose may begin with the word copyright, or be point (c) of a list
    prose = r"(?!\W*(?:holders?|owners?|ownership|notices?|line|disclaimer|interest|laws?|licen[cs]es?|statement|treaty|doctrines|you|under|representations)\b)"
    plain = F.regexp_replace(F.lower(text), rf"(?m)^\W*(?:copyright|\(c\)|©){prose}.*$", " ")
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for spelling, word in SPELLINGS.items():
        plain = F.replace(plain, F.lit(f" {spelling} "), F.lit(f" {word} "))
    return F.trim(plain)


def known_notices(spark: SparkSession) -> DataFrame:
    """The statements of NOTICES, and full licence texts and file headers, as ``license_id`` and ``text``."""
    whole = json.loads(files("clickweave.llm").joinpath("license_texts.json").read_text("utf-8"))
    return spark.createDataFrame([(name, text) for known in (NOTICES, whole) for name, texts in known.items() for text in texts], "license_id string, text string")


def find_licenses(documents: DataFrame, known: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Adds ``licenses``, the sorted ids of all licences that a part of the text states, to the columns ``keep``.

    Parts are the whole text, its paragraphs and its lines; a part counts if it says nothing else. ``known``
    has the columns ``license_id`` and ``text``, of any length; a text known under several ids gives them
    all. A column ``licenses`` is replaced. Null and empty texts state none; repeated rows each stay.
    """
    digest = lambda part: F.when(canonical(part) != "", F.sha2(canonical(part), 256))
    by_digest = known.select(digest(F.col("text")).alias("__known"), "license_id").where("__known is not null")
    by_digest = checkpointed(by_digest.groupBy("__known").agg(F.collect_set("license_id").alias("__ids")))
    kept = [c for c in (documents.columns if keep is None else keep) if c != "licenses"]
    text = F.coalesce("text", F.lit(""))
    parts = F.array_distinct(F.concat(F.array(text), F.split(text, r"\n\s*\n"), F.split(text, "\n")))
    numbered = documents.withColumn("__row", F.monotonically_increasing_id())
    rows = numbered.select("__row", *(F.col(f"`{c}`") for c in kept), F.explode(parts).alias("__part"))
    found = rows.withColumn("__digest", digest(F.col("__part"))).drop("__part").join(broadcast_within(by_digest, 100_000), F.col("__digest") == F.col("__known"), "left")
    first = [F.first(f"`{c}`").alias(c) for c in kept]
    return found.groupBy("__row").agg(*first, F.array_sort(F.array_distinct(F.flatten(F.collect_list("__ids")))).alias("licenses")).drop("__row")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licences that it states."""
    found = find_licenses(read_table(spark, tables_dir, "documents"), known_notices(spark), ["doc_id"])
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), F.array_join("licenses", ",").alias("licenses"))
