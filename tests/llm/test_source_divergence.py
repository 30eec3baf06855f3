"""Source divergence against plain exact arithmetic over every term."""

import collections
import re

import pytest

from provena.llm.source_divergence import source_divergence

# Made-up texts: ties, case, accents, digits, nulls, a group without terms and a language without common terms.
WORDS = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)]
ROWS = [("en", f"s{k % 4}", " ".join(WORDS[(k * j) % 300] for j in range(1, 40 + k))) for k in range(60)] + [
    ("en", "s0", "The THE the É é KK 12 the_end " + "wab " * 500), ("en", "empty", "123 ..."), ("en", None, None), (None, "s1", "alone"), (None, "s2", "alone alone"),
    ("de", "s1", None), ("fr", "one", "le la les le"), ("fr", "one", "le la les"), ("fr", "one", "le la"),
] + [("en", "s3", "same words here")] * 3


def plain(rows, least_docs=3, top=200):
    times, docs = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for lang, source, text in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        times[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    result = []
    for lang, source in times:
        kept = [w for w, n in docs[lang].items() if n >= least_docs]
        sources = {s: c for (l, s), c in times.items() if l == lang}
        whole = sum(sources.values(), collections.Counter())
        shares = lambda c: {w: 1 + 10**9 * (c[w] + 1) // (sum(c[x] for x in kept) + len(kept)) for w in kept}
        surplus = lambda p, q: (p - q) ** 2 // q
        own, all_ = shares(sources[source]), shares(whole)
        pairs = [(sum(surplus(own[w], theirs[w]) for w in kept), s) for s in sources if s != source for theirs in [shares(sources[s])]]
        terms = [(surplus(own[w], all_[w]), w) for w in kept if sources[source][w] and own[w] > all_[w]]
        for part, found, most in (("pair", pairs, None), ("term", terms, top)):
            ordered = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
            result += [(lang, source, part, item, value, k) for k, (value, item) in enumerate(ordered, 1)]
    return sorted(result)


@pytest.mark.parametrize("top", [200, 5])
def test_divergence_equals_plain_sums(spark, top):
    docs = spark.createDataFrame([(*row, 7) for row in ROWS], "lang string, source string, text string, value int").repartition(5)
    assert sorted(map(tuple, source_divergence(docs, top_terms=top).collect())) == plain(ROWS, top=top)


def test_no_documents_give_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
