"""License statements against a plain search, and how overlapping finds are resolved."""

import re
import time

from pyspark.sql import functions as F

from provena.llm.license_scan import scan_licenses, signature_rules

PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
# Made-up texts: cases, alphabets, look-alike letters, repeated and cut phrases.
TEXTS = [
    "Released under the MIT License.", "mit_license\x00MIT-License mitlicense mit  licenses permit license", "MIT LİCENSE mıt license MIT LICENſE Apache\n\nLicense",
    "GNU Lesser General Public License version 3, or the gnu GENERAL public\tlicense", "", None, "...", "no words on rights", "é mit license é 12 Mit License",
    "\U0001F600mit license mit license\U0001F600 mit license", "license mit license mit license",
]


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(k, label) for k in range(len(words)) for phrase, label in PHRASES.items() if tuple(words[k : k + len(phrase)]) == phrase]
    return len(words), sorted(found)


def finds(spark, texts):
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "id int, text string, licenses string")
    return {row.id: row for row in scan_licenses(docs).collect()}


def test_phrases_equal_a_plain_search(spark):
    for k, row in finds(spark, TEXTS).items():
        assert (row.n_words, sorted((f.start, f.label) for f in row.licenses if f.kind == "phrase")) == plain(TEXTS[k]), TEXTS[k]


def test_the_most_telling_statement_stays(spark):
    rows = finds(spark, [
        "Released under the MIT license.", "SPDX-License-Identifier: Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Mozilla Public License 2.0 and the zlib license", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "The limit permits nothing.",
    ])
    said = {k: [(f.kind, f.label, f.start, f.end) for f in row.licenses if f.kind != "phrase"] for k, row in rows.items()}
    assert said == {
        0: [("released", "mit", 0, 5)], 1: [("identifier", "apache-2.0", 0, 6)], 2: [("text", "apache-2.0", 0, 22)],
        3: [("name", "mpl-2.0", 0, 5), ("name", "zlib", 7, 9)], 4: [("text", "mit", 0, 16)], 5: [],
    }


def test_hundreds_of_rules_with_their_keyword_in_the_pattern():
    rules = signature_rules()
    assert len(rules) > 200 and all(re.compile(rule.pattern) and re.search(rf"\b{rule.keyword}", rule.pattern) for rule in rules)


def test_very_many_statements_take_little_time(spark):
    docs = spark.range(1).select(F.repeat(F.lit("Released under the MIT License. "), 20_000).alias("text"))
    start = time.time()
    row = scan_licenses(docs).select("n_words", F.size("licenses").alias("n")).first()
    assert (row.n_words, row.n) == (100_000, 40_000) and time.time() - start < 60


def test_no_rows(spark):
    assert scan_licenses(spark.createDataFrame([], "text string")).collect() == []
