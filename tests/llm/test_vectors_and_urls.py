"""Vector search and deduplication against brute force, and URL rules by hand."""

import collections
import math

import numpy as np
from pyspark.sql import functions as F

from provena.llm.embedding_dedup import _sort_keys, near_duplicate_vectors, passes_needed
from provena.llm.graph_search import nearest_neighbours
from provena.llm.url_filter import Rule, judge_urls, split_name

ODD = [(9001, None), (9002, [0.0] * 16), (9003, [None] + [1.0] * 15), (9004, [float("nan")] * 16), (9005, [float("inf")] * 16), (9006, [])]


def made_up_vectors():
    """Random directions, a dense group, a chain whose ends are not linked, repeats and unusable rows."""
    draw = np.random.default_rng(4)
    rows = draw.standard_normal((600, 16))
    rows[100:300] = rows[100] + 0.05 * draw.standard_normal((200, 16))
    for k in range(301, 330):
        rows[k] = rows[k - 1] + 0.25 * draw.standard_normal(16)
    return rows


def test_linked_vectors_equal_all_pairs(spark):
    rows = made_up_vectors()
    labels = [1 if k < 550 else 2 if k < 590 else None for k in range(600)]
    table = [(k, row.tolist(), labels[k]) for k, row in enumerate(rows)] + [(i, v, 1) for i, v in ODD] + [(None, rows[0].tolist(), 1), (0, rows[0].tolist(), 1)]
    found = near_duplicate_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int"), window=32).collect()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    known = np.array([label or 0 for label in labels])
    near = (unit @ unit.T >= 0.93) & (known[:, None] == known) & (known > 0)
    np.fill_diagonal(near, False)
    lowest = np.arange(600)
    for _ in range(600):
        lowest = np.minimum(lowest, np.where(near, lowest, 600).min(axis=1))
    expected = {k: (near[k].sum(), lowest[k]) for k in range(600)} | {i: (0, i) for i, _ in ODD}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found if r.vec_id is not None} == expected
    assert len(found) == len(table)


def test_passes_grow_until_isolated_pairs_meet():
    draw = np.random.default_rng(6)
    one, noise = draw.standard_normal((2, 12_500, 64))
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1, keepdims=True)
    one = unit(one)
    noise = unit(noise - (noise * one).sum(axis=1, keepdims=True) * one)
    rows = np.concatenate([one, 0.93 * one + np.sqrt(1 - 0.93**2) * noise])
    met, shares = np.zeros(len(one), bool), []
    for turn in range(passes_needed(len(rows), 64, 0.93, 32, 0.999)):
        place = np.empty(len(rows), np.int64)
        place[np.lexsort([draw.random(len(rows)), _sort_keys(rows, turn)])] = np.arange(len(rows))
        met |= np.abs(place[: len(one)] - place[len(one) :]) <= 32
        shares.append(met.mean())
    assert shares[7] < 0.98 and shares[-1] >= 0.998
    assert passes_needed(1000, 64, 0.93, 32, 0.999) < len(shares) < passes_needed(10**8, 64, 0.93, 32, 0.999)


def test_search_finds_nearly_all_nearest(spark):
    rows = made_up_vectors()
    table = [(k, row.tolist()) for k, row in enumerate(rows)] + ODD
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), shard_rows=200, query_block=8, width=64).collect()
    hits = 0
    for query in range(0, 600, 20):
        apart = np.sqrt(((rows - rows[query]) ** 2).sum(axis=1))
        apart[query] = np.inf
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        assert np.allclose([r.score for r in own], apart[[r.vec_id for r in own]]) and sorted(r.score for r in own) == [r.score for r in own]
        hits += len({r.vec_id for r in own} & set(np.argsort(apart)[:10].tolist()))
    assert hits >= 0.9 * 300 and len(found) == 300


def test_search_returns_the_smallest_ids_of_many_copies(spark):
    rows = made_up_vectors()
    rows[100:500] = rows[100]
    draw = np.random.default_rng(2).permutation(600)  # ids in no order
    table = [(int(k), row.tolist()) for k, row in zip(draw, rows)]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    copies = sorted(draw[100:500].tolist())
    asked = [copies[0], copies[5], copies[-1], int(draw[50])]
    found = nearest_neighbours(vectors, vectors.where(F.col("vec_id").isin(asked))).orderBy("rank").collect()
    for query in asked[:3]:
        assert [(r.vec_id, r.score) for r in found if r.query_id == query] == [(i, 0.0) for i in copies if i != query][:10]
    apart = np.sqrt(((rows - rows[50]) ** 2).sum(axis=1))
    others = sorted((gap, i) for gap, i in zip(apart.round(9).tolist(), draw.tolist()) if i != asked[3])
    assert [r.vec_id for r in found if r.query_id == asked[3]] == [i for _, i in others[:10]]


def test_few_vectors_give_all_candidates(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, -1.0])], "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id = 0"))
    assert [(r.rank, r.vec_id) for r in found.orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert nearest_neighbours(vectors.where("false"), vectors).count() == 0


def test_names_split_into_known_words():
    counts = {"news": 50, "paper": 40, "new": 60, "spa": 5, "per": 5, "s": 1}
    assert split_name("newspaper", counts, 161) == ["news", "paper"]
    assert split_name("", counts, 161) == []


def test_rules_decide_first_and_words_decide_the_rest(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "net", "/")]
    urls = ["http://goodnews.com/a", "http://sub.GoodNews.com/b?x=/c", "http://badluck.net/a", "http://other.net/q#/z", "http://badluck.org/1",
            "https://goodnews.org/2", "xcom/a", None, "", "http://notcom", "http://com/"]
    text = "<p>good news good luck bad luck bad news other</p>"
    pages = spark.createDataFrame([(k, u, text if k % 2 else None, "old") for k, u in enumerate(urls)], "page_id int, url string, html string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found[1] == ("sub.goodnews.com", "/b", "com/", "allow") and found[3] == ("other.net", "/q", "net/", "block")
    assert found[4][2:] == (None, "block") and found[5][2:] == (None, "allow")
    assert found[6][:3] == found[7][:3] == found[8][:3] == ("", "", None) and found[9][:3] == ("notcom", "", None) and found[10][2] == "com/"
    assert len(found) == len(urls) and {v for *_, v in found.values()} == {"allow", "block"}
    assert judge_urls(pages.where("false"), rules).count() == 0


def test_url_words_are_scored_as_naive_bayes_scores_them(spark):
    # Made-up URLs: rules decide the first ones, and their words, repeats included, decide the others. Hosts of digits have no words.
    urls = ["http://1.1/tea/tea/news", "http://1.1/tea/casino", "http://2.2/casino/win", "http://2.2/win/win/tea"]
    asked = ["http://3.3/tea/win/win", "http://3.3/tea/tea/win", "http://3.3/casino/news", "http://3.3/", None, "http://3.3/tea/win/win"]
    pages = spark.createDataFrame([(k, url, None) for k, url in enumerate(urls + asked)], "page_id int, url string, html string")
    said = lambda url: [word for word in (url or "").split("/")[3:] if word]
    allow, block = (collections.Counter(word for url in part for word in said(url)) for part in (urls[:2], urls[2:]))
    share = lambda word, words: math.log((words[word] + 1) / (words.total() + len(allow | block)))
    score = lambda url: sum(share(word, allow) - share(word, block) for word in said(url))
    found = {r.page_id: r.verdict for r in judge_urls(pages, [Rule("allow", "1.1", "/"), Rule("block", "2.2", "/")]).collect()}
    assert [found[4 + k] for k in range(len(asked))] == ["allow" if score(url) >= 0 else "block" for url in asked]
    assert found[4] == "block" and found[5] == "allow"
