"""Text operators against plain-Python versions, on small rows that include odd ones."""

import collections
import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates, drop_repeated_lines, keep_clear_languages, pack_sequences, redact_personal_data
from provena.llm.bpe import decode_ids, encode_texts
from provena.llm.language import BUCKETS, LanguageModel, fit_language_model, identify_languages
from provena.llm.line_dedup import bits_for, dedup_lines
from provena.llm.minhash_dedup import _differing, _likely, half_count, near_duplicates, sketch
from provena.llm.packing import pack_documents
from provena.llm.privacy import find_personal_data, redact
from provena.llm.queries import bpe_round_trip
from provena.llm.scratch import _next_edges, components, stored
from provena.llm.token_files import read_token_files, write_token_files
from provena.session import new_run_dir

LONG = " ".join(f"word{k % 997} of{k % 89}" for k in range(20_000))
BASE = [f"term{k}" for k in range(120)]
# Made-up texts: repeats, blanks, accents, case, special tokens and a very long one.
TEXTS = [
    (1, "A shared line here\nown line number one\n\nshort"), (2, "  a SHARED line here \nown line number two"), (3, "a shared line here\r"),
    (4, None), (5, ""), (6, "   \n\t\n"), (7, LONG), (8, LONG), (9, " ".join(BASE)), (10, " ".join(BASE[:-3] + ["x", "y", "z"])),
    (11, " ".join(BASE[:60] + ["middle"] * 30 + BASE[60:])), (12, "Été à Zürich, don't 12345 <|endoftext|>  two  spaces 😀"),
    (13, "one two three"), (14, "ONE two  three"), (None, "a shared line here"), (3, "a shared line here\r"), (15, "x" * 5000),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i and i % 2 else None, "s1" if i and i < 9 else None, "taken") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, spans string").repartition(3)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def counted(rows):
    return collections.Counter(map(tuple, rows))


def test_repeated_lines_stay_in_the_first_document_only(docs):
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    holders = collections.defaultdict(set)
    for i, text in TEXTS:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 10:
                holders[key(line)].add(i)
    expected = []
    for i, text in TEXTS:
        lines = (text or "").split("\n")
        kept = [line for line in lines if i is None or min(holders[key(line)], default=i) == i]
        expected.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    # Tiny filters suspect nearly every line; the result must not change.
    for bits in (None, 20):
        result = dedup_lines(docs, filter_bits=bits).select("doc_id", "n_lines", "n_dropped", F.coalesce("text", F.lit("")))
        assert counted(result.collect()) == counted(expected)


def test_line_filters_grow_with_the_lines_up_to_a_bound():
    assert [bits_for(n) for n in (0, 1000, 1 << 25, (1 << 25) + 1, 1 << 28, 1 << 40)] == [27, 27, 27, 28, 30, 31]


def test_near_duplicates_equal_all_pairs(docs):
    sets = {}
    for i, text in TEXTS:
        words = (text or "").encode().lower().split()
        if i is not None and words:
            sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}
    group = {i: i for i, _ in TEXTS if i is not None}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == group
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in found) and len(found) == len(TEXTS)
    assert {r.n_shingles for r in found if r.doc_id in (4, 5, 6)} == {0}


def test_training_texts_at_four_fifths_similarity_are_dropped(spark):
    # Made-up texts of 104 words, so 100 shingles; each second one ends in 10 other words: 90 of 110 shingles are shared.
    rows = []
    for k in range(40):
        words = [f"w{k}x{n}" for n in range(104)]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words[:-10] + [f"other{k}x{n}" for n in range(10)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()) == list(range(0, 80, 2))
    assert near_duplicates(docs).where("not kept").count() == 0
    for percent in (80, 85):
        assert 2 * (1 - (percent / 100) ** 4) ** half_count(percent) <= 3e-4


def test_sketches_are_compared_by_short_conditions(spark):
    rng = np.random.default_rng(5)
    for percent in (80, 85):
        hashes = 8 * half_count(percent)
        left = rng.integers(0, 256, (40, hashes), dtype=np.uint8)
        right = np.where(rng.random((40, hashes)) < np.linspace(0, 1, 40)[:, None], rng.integers(0, 256, (40, hashes), dtype=np.uint8), left)
        pairs = spark.createDataFrame([((sketch(a).tolist(),), (sketch(b).tolist(),)) for a, b in zip(left, right)], "a struct<sketch: array<long>>, b struct<sketch: array<long>>")
        assert [r[0] for r in pairs.select(_differing(hashes)).collect()] == (left != right).sum(axis=1).tolist()
        # The driver compiles the condition, so its length is memory there.
        assert str(_likely(percent)).count("a.sketch") <= hashes // 4


def test_a_round_of_components_reads_its_links_seldom(spark):
    # A chain, a star and a ring.
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(200 + k, 200 + (k + 1) % 9) for k in range(9)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(1, 31)} | {k: 100 for k in range(101, 140)} | {k: 200 for k in range(201, 209)}
    edges = stored(spark.createDataFrame(links, "lo long, hi long").select("hi", "lo"), "links")
    assert _next_edges(edges)._jdf.queryExecution().optimizedPlan().toString().count("Relation") <= 4


def test_codec_equals_the_library_and_round_trips(docs):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        library = Tokenizer.from_file(tokenizer(name))
        expected = []
        for i, text in TEXTS:
            ids = library.encode(text or "", add_special_tokens=False).ids
            expected.append((i, np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)))
        coded = decode_ids(encode_texts(docs, tokenizer(name)), tokenizer(name))
        for result in (coded, encode_texts(docs, tokenizer(name), decode=True)):
            assert counted((r.doc_id, bytes(r.ids), r.decoded) for r in result.collect()) == counted(expected)


def test_round_trip_needs_one_python_worker_a_task(spark, docs):
    folder = new_run_dir(spark, "test-round-trip")
    docs.write.parquet(f"{folder}/documents.parquet")
    found = bpe_round_trip(spark, folder)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan
    library, sha = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), lambda text: hashlib.sha256(text.encode()).hexdigest()
    coded = [(i, library.encode(text or "", add_special_tokens=False).ids) for i, text in TEXTS]
    expected = [(i, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))) for i, ids in coded]
    assert counted(found.collect()) == counted(expected)


def test_token_files_read_back_what_was_written(spark, docs):
    path = new_run_dir(spark, "test-tokens")
    write_token_files(docs, tokenizer("word_bpe_49k.json"), path, end_id=1)
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    encoded = [(i, np.array(library.encode(t or "", add_special_tokens=False).ids + [1], "<u4").tobytes()) for i, t in TEXTS]
    assert counted((r.doc_id, bytes(r.ids)) for r in rows) == counted(encoded)
    assert [r.start for r in rows] == [0, *np.cumsum([len(r.ids) // 4 for r in rows])[:-1]]
    assert [r.doc_id or 0 for r in rows] == sorted(i or 0 for i, _ in TEXTS)


def test_packing_places_every_token_once_without_gaps(docs):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    pieces = pack_documents(docs, tokenizer("byte_bpe_50k.json"), end_id=0, length=64, window=1 << 12).collect()
    place = sorted((r.sequence_id * 64 + r.offset, r.length) for r in pieces)
    assert [at for at, _ in place] == [0, *np.cumsum([size for _, size in place])[:-1]]
    assert all(r.offset + r.length <= 64 for r in pieces)
    total = sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in TEXTS)
    assert sum(r.length for r in pieces) == total
    whole = library.encode(TEXTS[6][1], add_special_tokens=False).ids + [0]
    ids = b"".join(bytes(r.ids) for r in sorted((r for r in pieces if r.doc_id == 7), key=lambda r: r.start))
    assert np.frombuffer(ids, "<u4").tolist() == whole


def test_packing_follows_the_target_mixture(spark):
    rows = [(k, "alpha beta gamma " * 5, "a" if k % 10 else "b") for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = pack_documents(docs, tokenizer("byte_bpe_50k.json"), 0, length=64, shares={"a": 0.5, "b": 0.5}, window=1024).collect()
    early = [r for r in pieces if r.sequence_id < 64]  # while both sources last
    assert sum(r.length for r in early if r.doc_id % 10 == 0) / sum(r.length for r in early) == pytest.approx(0.5, abs=0.05)


def test_packing_keeps_the_mixture_around_a_very_long_document(spark):
    rows = [(0, "alpha beta gamma " * 5000, "a"), (1, "x", "tiny")] + [(k, "alpha beta gamma " * 5, "b") for k in range(2, 1002)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = pack_documents(docs, tokenizer("byte_bpe_50k.json"), 0, length=64, window=1024).collect()
    total = sum(r.length for r in pieces)
    share = sum(r.length for r in pieces if r.doc_id == 0) / total
    for window in range(total // 1024):
        own = sum(r.length for r in pieces if r.doc_id == 0 and r.sequence_id // 16 == window)
        assert abs(own - share * 1024) <= 4
    place = sorted((r.sequence_id * 64 + r.offset, r.length) for r in pieces)
    assert [at for at, _ in place] == [0, *np.cumsum([size for _, size in place])[:-1]]
    for doc in (0, 1, 500):
        own = sorted((r.start, r.length, r.doc_tokens) for r in pieces if r.doc_id == doc)
        assert [start for start, *_ in own] == [0, *np.cumsum([size for _, size, _ in own])[:-1]] and sum(size for _, size, _ in own) == own[0][2]


def test_personal_data_equals_plain_patterns(spark):
    # Made-up values: valid and failing ones of each kind, and runs without end.
    texts = [
        "é a@b.c+d@e.f, _a@b.c._x@d.e.g", "ip 10.0.0.256 1.2.3.4.5.6.7.8 0255.1.1.1", "4539 1488 0343 6467 and 4539148803436468, 4539-1488-0343-6467 1",
        "+41 (44) 555-12-12- +1 2 +1234567890123456", None, "", "x" * 50_000 + "@", "1" * 50_000, "+1" + " 2" * 20_000,
    ]
    luhn = lambda d: sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda value: re.sub("[^0-9]", "", value)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = find_personal_data(docs).withColumn("redacted", redact(F.col("text"), F.col("spans"))).collect()
    for row in found:
        text = texts[row.doc_id] if row.doc_id not in (6,) else ""  # the plain email pattern takes quadratic time there
        expected = [(k, m.start(), m.end(), m[0]) for k, (p, ok) in kinds.items() for m in re.finditer(p, text or "") if ok(m[0])]
        assert [tuple(s) for s in row.spans] == expected
    redacted = {r.doc_id: r.redacted for r in found}
    assert redacted[0] == "é [email][email], [email][email]" and redacted[4] is None and redacted[5] == ""


def test_words_that_give_a_value_away_are_found(spark):
    # Made-up: one nickname occurs with one address only, in different sentences; common words stay.
    rows = [(k, f"Report {'abcdefgh'[k]}: please ask Zorblatt or {'stuvwxyz'[k] * 5} via zed@mail.example today") for k in range(6)]
    rows += [(k, f"Please ask today or via report {k}") for k in range(10, 200)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).where("doc_id < 10")
    text = found.select(redact(F.col("text"), F.col("spans")).alias("t")).first().t
    assert "Zorblatt" not in text and "[email]" in text and "please ask" in text


def test_short_and_distant_words_give_values_away(spark):
    # Made-up: names far from the address, of two letters or characters, and an address in a single text.
    filler = "please ask today or via report " * 20
    rows = [(k, f"Li and 王伟 wrote this. {filler} Mail kim@mail.example now") for k in range(2)] + [(2, f"Kim wrote. {filler} kim@post.example")]
    rows += [(k, f"{filler} and wrote this mail now") for k in range(10, 200)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id int, text string"))
    words = {r.doc_id: {s.value for s in r.spans if s.kind == "word"} for r in found.collect()}
    assert words[0] == words[1] == {"Li", "王伟"} and words[2] == {"Kim", "kim"} and not any(words[k] for k in range(10, 200))
    text = found.where("doc_id = 2").select(redact(F.col("text"), F.col("spans")).alias("t")).first().t
    assert text == f" wrote. {filler} [email]"


def test_long_contact_list_loses_names_and_keeps_ordinary_words(spark):
    # A made-up contact list: every name and address occurs in it alone, and so do ordinary rare words.
    letters = lambda k: "".join(chr(97 + int(digit)) for digit in f"{k:06d}")
    lines = [f"{letters(k)}son, plain{letters(k)}: {letters(k)}son@mail.example or +41 44 555 {k:04d}" for k in range(4000)]
    rows = [(0, "\n".join(lines)), (2, None)] + [(k, f"nothing to see here {k}") for k in range(3, 300)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id int, text string"))
    texts = {r.doc_id: r for r in found.select("doc_id", F.size("spans").alias("n"), redact(F.col("text"), F.col("spans")).alias("text")).collect()}
    expected = "\n".join(f", plain{letters(k)}: [email] or [phone]" for k in range(4000))
    assert texts[0].text == expected and texts[0].n == 16_000  # the name in the address is a find of its own
    stage = redact_personal_data(spark, spark.createDataFrame(rows[:2], "doc_id int, text string").withColumn("n_chars", F.lit(0)), "")
    assert {(r.text, r.n_chars) for r in stage.collect()} == {(expected, len(expected)), (None, None)}
    assert texts[2].n == 0 and texts[2].text is None and texts[5].text == "nothing to see here 5"


def shuffled_rows(plan) -> int:
    """Rows that the shuffles of an executed plan wrote."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_rows(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(shuffled_rows(plan.children().apply(k)) for k in range(plan.children().size()))


def test_texts_without_personal_data_are_not_shuffled(spark):
    # Made-up: 300 texts name the owner of an address, 3,000 hold nothing personal, and one of these shares its id with an owner's.
    name = lambda k: "".join(chr(97 + int(digit)) for digit in f"{k:03d}") + "son"
    rows = [(k, f"{name(k)} wrote from {name(k)}@mail.example") for k in range(300)] + [(k, "nothing to see here") for k in range(300, 3300)]
    rows.append((7, f"ask {name(7)} or {name(8)}"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2500")
    try:
        found = find_personal_data(spark.createDataFrame(rows, "doc_id int, text string"))
        words = collections.Counter((r.doc_id, s.value) for r in found.collect() for s in r.spans if s.kind == "word")
        assert shuffled_rows(found._jdf.queryExecution().executedPlan()) <= 600
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert words == {(k, name(k)): 3 if k == 7 else 2 for k in range(300)}


def test_language_on_held_out_texts(spark):
    words = {"en": "the of and with this that house water is", "de": "der die und nicht haus wasser ist ein mit", "fr": "le la les avec maison eau est une pas"}
    draw = np.random.default_rng(1)
    rows = [(k, " ".join(draw.choice(words[lang].split(), 12)), lang) for k in range(600) for lang in [list(words)[k % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs.where("doc_id < 400"))
    assert (model.weights == 0).mean() > 0.5
    found = identify_languages(docs.where("doc_id >= 400"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97 and all(0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !"), (4, "la maison " * 100_000)], "score int, text string")
    assert [r.lang_pred for r in identify_languages(odd, model).orderBy("text").collect()] == ["und", "und", "und", "fr"]


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("false")
    assert dedup_lines(none).count() == near_duplicates(none).count() == find_personal_data(none).count() == 0
    assert pack_documents(none, tokenizer("byte_bpe_50k.json"), 0).count() == 0
    assert identify_languages(docs, fit_language_model(none)).where("lang_pred <> 'und'").count() == 0


def test_number_signs_are_no_letters():
    model = LanguageModel(["en"], np.ones(BUCKETS), np.zeros((BUCKETS, 1)))
    assert model.predict("½ ² 12 _") == ("und", 0.0) and model.predict("½ a") == ("en", 1.0)


def test_small_sources_are_not_cut_into_crumbs(spark):
    rows = [(k, "alpha beta gamma delta " * 50, "large") for k in range(100)] + [(1000 + k, "one two three four " * 20, "small") for k in range(5)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), tokenizer("byte_bpe_50k.json"), end_id=0, window=1024)
    small = pieces.where("doc_id >= 1000").select("doc_id", "length", "doc_tokens").collect()
    assert sum(p.length for p in small) == sum({p.doc_id: p.doc_tokens for p in small}.values()) and len(small) <= 12


@pytest.mark.parametrize("stage", [keep_clear_languages, drop_repeated_lines, drop_near_duplicates, pack_sequences])
def test_stages_send_texts_to_python_in_small_batches(spark, stage):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    sizes = lambda batches: (pa.RecordBatch.from_pydict({"rows": [batch.num_rows]}) for batch in batches)
    docs = spark.createDataFrame([(1, "one two three", "en", "a"), (2, "uno dos tres", "es", "b")], "doc_id long, text string, lang string, source string")
    before = spark.conf.get(setting)
    try:
        for given, most in ((10_000, 500), (0, 500), (20, 20)):
            spark.conf.set(setting, given)
            stage(spark, docs, "")
            seen = spark.range(1200, numPartitions=1).mapInArrow(sizes, "rows long").collect()
            assert max(row.rows for row in seen) == most and sum(row.rows for row in seen) == 1200
    finally:
        spark.conf.set(setting, before)
