"""Allow or block URLs by rules, and by the words of host and path where no rule fits.

Host names run words together. A unigram model of the pages' own words splits each name by Viterbi's
algorithm; multinomial naive Bayes, learned from the URLs that rules decide, then scores the words of host
and path.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provena.llm.scratch import stored

LONGEST_WORD = 24
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, LETTERS, LETTERS.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The most specific rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    chosen = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable words of a name; an unknown word gets less likely with each letter."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            word = name[start:end]
            chance = math.log(counts[word] / total) if word in counts else -math.log(total) - 2.3 * (end - start)
            options.append((best[start][0] + chance, start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def host_words(hosts: DataFrame, texts: DataFrame) -> DataFrame:
    """``host`` and ``words``: each distinct host's names split into words, as ``texts`` (column ``html``) uses them."""
    names = stored(
        hosts.select("host").distinct().select("host", F.explode(F.array_distinct(F.split("host", r"[^a-z]+"))).alias("name")).where("name <> ''"), "host-names"
    )
    spans = F.flatten(F.transform(
        F.sequence(F.lit(1), F.length("name")),
        lambda start: F.transform(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - start + 1)), lambda size: F.substring(F.col("name"), start, size)),
    ))
    parts = names.select("name").distinct().select("name", F.explode(F.array_distinct(spans)).alias("word"))
    wanted = stored(parts.select("word").distinct(), "host-parts")
    visible = F.regexp_replace("html", r"<(?:script|style)\b[^>]*>[^<]*+|<[^>]*+>", " ")
    words = texts.select(F.explode(F.split(F.lower(visible), r"[^\p{L}]+")).alias("word")).where("word <> ''")
    counts = stored(words.join(wanted, "word", "left_semi").groupBy("word").count(), "word-counts")
    known = parts.join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("word", "count")).alias("known"))
    total = counts.agg(F.sum("count").alias("total"))

    def segment(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                split_name(name, {k["word"]: k["count"] for k in (known if known is not None else [])}, int(total))
                for name, known, total in zip(batch["name"], batch["known"], batch["total"])
            ]
            yield pd.DataFrame({"name": batch["name"], "words": found})

    named = names.select("name").distinct().join(known, "name", "left").join(F.broadcast(total)).select(
        "name", "known", F.greatest(F.coalesce("total", F.lit(1)), F.lit(1)).alias("total")
    )
    split = named.mapInPandas(segment, "name string, words array<string>")
    return names.join(split, "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("words"))


def judge_urls(pages: DataFrame, rules: list[Rule], url_col: str = "url", html_col: str = "html") -> DataFrame:
    """All rows and columns with ``host``, ``path``, ``rule`` and ``verdict``, which replace columns of the same name.

    The most specific rule that fits decides; ``rule`` is null where none does, and the words of host and path
    decide. A URL without known words gets the more frequent verdict, and ``allow`` if no rule fits any URL.
    A null URL has an empty host and path, so no rule and no words. Repeated rows all stay, and each counts in the statistics.
    """
    host, path = url_parts(F.col(url_col))
    parsed = pages.withColumns({"host": host, "path": path})
    ruled = longest_rule(rules, F.col("host"), F.col("path"))
    parsed = parsed.withColumn("__ruled", ruled) if rules else parsed.withColumn("__ruled", F.lit(None).cast("struct<rule:string,verdict:string>"))

    segmented = stored(host_words(parsed, pages.select(F.col(html_col).cast("string").alias("html"))), "host-words")
    # Many URLs share their words: each distinct list is counted and scored once. A repeated word counts as often as it is said.
    spoken = F.array_remove(F.split(F.lower("path"), r"[^\p{L}]+"), "")
    urls = parsed.select("host", spoken.alias("said"), F.col("__ruled.verdict").alias("verdict")).groupBy("host", "said").agg(
        F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block")
    )
    urls = stored(urls.join(segmented, "host", "left").withColumn("words", F.coalesce("words", F.array().cast("array<string>"))), "url-words")
    token = F.explode(F.concat(F.transform("words", lambda w: F.concat(F.lit("host "), w)), F.transform("said", lambda w: F.concat(F.lit("path "), w))))
    tokens = urls.select("host", "said", "allow", "block", token.alias("token"))
    learned = tokens.groupBy("token").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")).where("allow + block > 0")
    sums = learned.agg(F.sum("allow").alias("all_allow"), F.sum("block").alias("all_block"), F.count("*").alias("known"))
    share = lambda n, total: F.log((F.col(n) + 1) / (F.col(total) + F.col("known")))
    weights = learned.join(F.broadcast(sums)).select("token", (share("allow", "all_allow") - share("block", "all_block")).alias("weight"))
    weights = stored(weights, "word-weights")  # a join of two plain tables lets Spark split a very common word
    scores = tokens.select("host", "said", "token").join(weights, "token").groupBy("host", "said").agg(F.sum("weight").alias("weight"))
    prior = urls.agg(F.log((F.coalesce(F.sum("allow"), F.lit(0)) + 1) / (F.coalesce(F.sum("block"), F.lit(0)) + 1)).alias("prior"))
    verdicts = urls.select("host", "said").join(scores, ["host", "said"], "left").join(F.broadcast(prior)).select(
        F.col("host").alias("__host"), F.col("said").alias("__said"),
        F.when(F.coalesce("weight", F.lit(0.0)) + F.col("prior") >= 0, "allow").otherwise("block").alias("__judged"),
    )
    verdicts = stored(verdicts, "url-verdicts")
    judged = parsed.withColumn("__words", spoken)
    judged = judged.join(verdicts, (judged["host"] == verdicts["__host"]) & (judged["__words"] == verdicts["__said"]), "left")
    return judged.withColumns({"rule": F.col("__ruled.rule"), "verdict": F.coalesce("__ruled.verdict", "__judged")}).drop(
        "__host", "__said", "__words", "__judged", "__ruled"
    )
