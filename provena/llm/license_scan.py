"""Find license statements by ordered signature rules.

A text is read as lower-case words with single spaces. Rules are patterns over such words, built from a table of licenses and
a few forms in which a license is named, plus sentences of well-known license texts. A rule is tried only where its keyword
occurs, and no rule at all where a text has none of the few words that every statement needs. Finds overlap: "released
under the mit license" holds "mit license". A find inside another one of the same or a higher priority is dropped, so the most
telling statement stays.

Everything is column expressions. Positions and enclosing finds follow from running sums and maxima over arrays, taken by
doubling steps, so that a text with very many finds takes little more than linear time.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FINDS = "array<struct<start:int,end:int,kind:string,label:string,priority:int,certainty:double>>"
KEYED_RULES = "array<struct<keyword:string,rules:array<struct<pattern:string,kind:string,label:string,priority:int,certainty:double>>>>"

# Phrases that always count, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# label: (keyword, how the license is named, its short identifier), all as words. A version follows as separate digits.
LICENSES = {
    "mit": ("mit", "mit", "mit"),
    "mit-0": ("attribution", "mit no attribution", "mit 0"),
    "expat": ("expat", "expat", "expat"),
    "x11": ("x11", "x11", "x11"),
    "isc": ("isc", "isc", "isc"),
    "apache-1.1": ("apache", "apache(?: software)?(?: license)?(?: version)? 1 1", "apache 1 1"),
    "apache-2.0": ("apache", "apache(?: software)?(?: license)?(?: version)? 2(?: 0)?", "apache 2 0"),
    "gpl-2.0": ("general", "gnu general public license(?: version| v)? (?:2|v2)(?: 0)?", "gpl 2 0(?: only| or later)?"),
    "gpl-3.0": ("general", "gnu general public license(?: version| v)? (?:3|v3)(?: 0)?", "gpl 3 0(?: only| or later)?"),
    "gpl": ("gpl", "(?:gnu )?gplv?[23]?", "gpl"),
    "lgpl-2.1": ("lesser", "gnu lesser general public license(?: version| v)? (?:2|v2)(?: 1)?", "lgpl 2 1(?: only| or later)?"),
    "lgpl-3.0": ("lesser", "gnu lesser general public license(?: version| v)? (?:3|v3)(?: 0)?", "lgpl 3 0(?: only| or later)?"),
    "lgpl": ("lgpl", "(?:gnu )?lgplv?[23]?", "lgpl"),
    "agpl-3.0": ("affero", "gnu affero general public license(?:(?: version| v)? (?:3|v3)(?: 0)?)?", "agpl 3 0(?: only| or later)?"),
    "gfdl": ("documentation", "gnu free documentation license", "gfdl 1 [123](?: only| or later)?"),
    "bsd-2-clause": ("bsd", "(?:simplified|freebsd|2 clause|two clause)(?: bsd)?", "bsd 2 clause"),
    "bsd-3-clause": ("bsd", "(?:new|modified|revised|3 clause|three clause) bsd", "bsd 3 clause"),
    "bsd-4-clause": ("bsd", "(?:original|4 clause|four clause) bsd", "bsd 4 clause"),
    "0bsd": ("0bsd", "0bsd", "0bsd"),
    "bsd": ("bsd", "bsd(?: style)?", "bsd"),
    "mpl-1.1": ("mozilla", "mozilla public license(?: version| v)? 1 1", "mpl 1 1"),
    "mpl-2.0": ("mozilla", "mozilla public license(?:(?: version| v)? 2(?: 0)?)?", "mpl 2 0"),
    "epl-1.0": ("eclipse", "eclipse public license(?: version| v)? 1(?: 0)?", "epl 1 0"),
    "epl-2.0": ("eclipse", "eclipse public license(?:(?: version| v)? 2(?: 0)?)?", "epl 2 0"),
    "cddl-1.0": ("distribution", "common development and distribution license", "cddl 1 0"),
    "cpl-1.0": ("common", "common public license", "cpl 1 0"),
    "eupl-1.2": ("european", "european union public license", "eupl 1 2"),
    "artistic-2.0": ("artistic", "artistic license 2(?: 0)?", "artistic 2 0"),
    "artistic": ("artistic", "artistic", "artistic 1 0"),
    "zlib": ("zlib", "zlib(?: libpng)?", "zlib"),
    "bsl-1.0": ("boost", "boost software", "bsl 1 0"),
    "busl-1.1": ("business", "business source", "busl 1 1"),
    "sspl-1.0": ("server", "server side public", "sspl 1 0"),
    "elastic-2.0": ("elastic", "elastic", "elastic 2 0"),
    "python-2.0": ("python", "python software foundation", "psf 2 0"),
    "php-3.01": ("php", "php", "php 3 01"),
    "ruby": ("ruby", "ruby", "ruby"),
    "postgresql": ("postgresql", "postgresql", "postgresql"),
    "openssl": ("openssl", "openssl", "openssl"),
    "ncsa": ("illinois", "university of illinois(?: ncsa)?(?: open source)?", "ncsa"),
    "unlicense": ("unlicense", "unlicense", "unlicense"),
    "wtfpl": ("wtfpl", "wtfpl", "wtfpl"),
    "ofl-1.1": ("font", "(?:sil )?open font", "ofl 1 1"),
    "odbl-1.0": ("database", "open database", "odbl 1 0"),
    "ms-pl": ("microsoft", "microsoft public", "ms pl"),
    "ms-rl": ("microsoft", "microsoft reciprocal", "ms rl"),
    "cc0-1.0": ("cc0", "cc0(?: 1 0)?(?: universal)?", "cc0 1 0"),
    "cc-by-4.0": ("attribution", "creative commons attribution(?: 4 0)?(?: international)?", "cc by 4 0"),
    "cc-by-sa-4.0": ("sharealike", "creative commons attribution sharealike(?: 4 0)?(?: international)?", "cc by sa 4 0"),
    "cc-by-nc-4.0": ("noncommercial", "creative commons attribution noncommercial(?: 4 0)?(?: international)?", "cc by nc 4 0"),
    "cc-by-nd-4.0": ("noderivatives", "creative commons attribution noderivatives(?: 4 0)?(?: international)?", "cc by nd 4 0"),
}

# kind: (priority, certainty, the form around a license's name). Lower numbers have priority.
NAMED = {
    "licensed": (2, 0.95, "licen[cs]ed under (?:the )?(?:terms of )?(?:the )?{name}(?: licen[cs]e)?"),
    "released": (2, 0.95, "(?:released|distributed|available|published|provided|covered|used|redistributed) under (?:the )?(?:terms of )?(?:the )?{name} licen[cs]e"),
    "file": (2, 0.9, "see (?:the )?(?:file )?licen[cs]e(?: file)? for (?:the )?{name}(?: licen[cs]e)?"),
    "name": (3, 0.8, "{name} licen[cs]e"),
    "heading": (3, 0.7, "licen[cs]e {name}"),
}
IDENTIFIER = (1, 1.0, "spdx license identifier {short}")

# (keyword, label, sentence): openings and clauses that only the text of that license has.
SENTENCES = [
    ("hereby", "mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("hereby", "isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("redistribution", "bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("endorse", "bsd-3-clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("acknowledgement", "bsd-4-clause", "all advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("apache", "apache-2.0", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("redistribute", "gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("redistribute", "lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("mozilla", "mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("misrepresented", "zlib", "the origin of this software must not be misrepresented"),
    ("unencumbered", "unlicense", "this is free and unencumbered software released into the public domain"),
    ("domain", "public-domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("reserved", "all-rights-reserved", "all rights reserved"),
    ("proprietary", "proprietary", "proprietary and confidential"),
]

# Every rule needs one of these words somewhere in the text; they are cheap to look for.
NEEDED = ("licen", "hereby", "redistribut", "endorse", "acknowledgement", "misrepresented", "domain", "unencumbered", "reserved", "proprietary")


@dataclass(frozen=True)
class Rule:
    """``pattern`` over single-spaced lower-case words, tried where ``keyword`` occurs as a word."""

    keyword: str
    pattern: str
    kind: str
    label: str
    priority: int
    certainty: float


def signature_rules() -> list[Rule]:
    """All rules, those with priority first."""
    rules = [Rule(phrase.split()[0], phrase, "phrase", label, 0, 0.8) for phrase, label in PHRASES.items()]
    rules += [Rule(keyword, sentence, "text", label, 1, 1.0) for keyword, label, sentence in SENTENCES]
    for label, (keyword, name, short) in LICENSES.items():
        priority, certainty, form = IDENTIFIER
        rules.append(Rule("spdx", form.format(short=short), "identifier", label, priority, certainty))
        for kind, (priority, certainty, form) in NAMED.items():
            # A name that ends in "license" needs no second one.
            pattern = form.format(name=f"(?:{name})")
            rules.append(Rule(keyword, pattern if "license" not in name else pattern.replace(f"(?:{name}) licen[cs]e", f"(?:{name})"), kind, label, priority, certainty))
    return sorted(rules, key=lambda rule: rule.priority)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sum, maximum or the like of an array: each step combines elements twice as far apart as the last."""

    def scan(values: Column) -> Column:
        apart = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda step: step < F.size(values))
        return F.aggregate(apart, values, lambda so_far, step: F.transform(so_far, lambda x, at: F.when(at >= step, combine(x, F.get(so_far, at - step))).otherwise(x)))

    return _bind(values, scan)


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, rf"{BREAK}++", -1), "")


def _count(words: Column) -> Column:
    """Number of words where each follows a space."""
    return F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit("")))


def _places(text: Column, rule: Column) -> Column:
    """Where a rule matches: first word and the word after the last one."""
    pieces = F.zip_with(
        F.split(text, rule["pattern"], -1), F.regexp_extract_all(text, rule["pattern"], F.lit(0)),
        lambda before, found: F.struct((_count(before) + F.coalesce(_count(found), F.lit(0))).alias("both"), _count(found).alias("found")),
    )

    def add_up(pieces: Column) -> Column:
        ends = running(F.transform(pieces, lambda piece: piece["both"]), lambda a, b: a + b)
        places = F.zip_with(ends, pieces, lambda end, piece: F.struct(
            (end - piece["found"]).alias("start"), end.alias("end"), rule["kind"].alias("kind"), rule["label"].alias("label"),
            rule["priority"].alias("priority"), rule["certainty"].alias("certainty"),
        ))
        return F.filter(places, lambda place: place["start"].isNotNull())

    return _bind(pieces, add_up)


def _outranked(finds: Column) -> Column:
    """Drop finds inside another one of the same or a higher priority; of finds at the same words the first by priority stays."""
    order = F.array_sort(F.transform(finds, lambda f: F.struct(
        f["start"].alias("start"), (-f["end"]).alias("back"), f["priority"].alias("priority"), f["kind"].alias("kind"), f["label"].alias("label"), f["certainty"].alias("certainty"),
    )))

    def keep(ordered: Column) -> Column:
        # How far the finds up to each place reach, for every priority and those above it.
        reach = lambda priority: running(F.transform(ordered, lambda f: F.when(f["priority"] <= priority, -f["back"]).otherwise(-1)), lambda a, b: F.greatest(a, b))
        reaches = F.array(*map(reach, range(4)))
        kept = _bind(reaches, lambda reaches: F.filter(
            ordered, lambda f, at: (f["priority"] == 0) | (at == 0) | (F.get(F.get(reaches, f["priority"]), at - 1) < -f["back"])
        ))
        return F.transform(kept, lambda f: F.struct(f["start"], (-f["back"]).alias("end"), f["kind"], f["label"], f["priority"], f["certainty"])).cast(FINDS)

    return _bind(order, keep)


def license_finds(text: Column, rules: list[Rule]) -> Column:
    """All finds of the rules in a text that are not inside a more telling one, by place."""
    by_keyword: dict[str, list[dict]] = {}
    for rule in rules:
        by_keyword.setdefault(rule.keyword, []).append(asdict(rule) | {"pattern": f" (?:{rule.pattern})(?= |$)"})
    keyed = F.from_json(F.lit(json.dumps([{"keyword": f" {keyword}", "rules": found} for keyword, found in by_keyword.items()])), KEYED_RULES)

    def search(words: Column) -> Column:
        tried = F.flatten(F.transform(F.filter(keyed, lambda entry: F.contains(words, entry["keyword"])), lambda entry: entry["rules"]))
        return _outranked(F.flatten(F.transform(F.filter(tried, lambda rule: F.rlike(words, rule["pattern"])), lambda rule: _places(words, rule))))

    # Each word follows one space.
    words = F.concat(F.lit(" "), F.array_join(split_words(F.translate(text, UPPER, LOWER)), " "))
    needed = _bind(F.lower(text), lambda lower: F.exists(F.array(*map(F.lit, NEEDED)), lambda part: F.contains(lower, part)))
    return F.when(needed, _bind(words, search)).otherwise(F.array().cast(FINDS))


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns with ``n_words`` and ``licenses``, which replace columns of the same name.

    A word is a run of letters and digits, of any alphabet; only A-Z are lower-cased. ``licenses`` lists what was found, by
    place: ``start`` and ``end`` (words from 0, end exclusive), ``kind``, ``label``, ``priority`` and ``certainty`` (0 to 1).
    The plain phrases of kind ``phrase`` are always listed. A null text has no words; rows are judged one by one, so
    repeated rows get equal results.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumns({"n_words": F.size(split_words(text)).cast("long"), "licenses": license_finds(text, signature_rules())})
