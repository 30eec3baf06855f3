"""Find personal data, and the words around it that give it away.

Emails, IP addresses, payment cards and phone numbers are found by pattern and checked. Then corpus
co-occurrence estimates how much a word tells about such a value: the pointwise mutual information
of word and value, as a share of the value's whole information content. At 1 the word occurs with that value alone, so
whoever reads the word knows the value. Words above the threshold are removed where the value occurs, and the
values themselves are generalised to their kind.

A single document is no evidence of co-occurrence: every rare word in it would seem to tell all. So word and value must meet in
two documents at least. Of a value that only one document holds, the words that spell the name in an address give it away.

Everything is column expressions, joins and aggregations. Patterns use possessive repetition and start only
where a run of characters starts, so that very long texts and runs take linear time; they match
the same as the plain forms beside them. Long lists of finds are handled in chunks, as every step of an aggregation copies its list.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provena.llm.scratch import stored

SPANS = "array<struct<start:int,end:int,value:string>>"
LABELLED = "array<struct<kind:string,start:int,end:int,value:string>>"
CHUNK = 256
WORD_GROUPS = 64
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# kind: (a cheap test that text without a match fails, the pattern)
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    # [0-9]+(\.[0-9]+){3}
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    # [0-9]([ -]?[0-9])+
    "card": (r"[0-9](?:[ -]?[0-9]){15}", r"[0-9](?:[ -]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
}


def _luhn(digits: Column) -> Column:
    """The Luhn checksum holds: from the right, every second digit counts double, less 9 above 9."""
    worth = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, place: F.when(place % 2 == 0, digit.cast("int")).otherwise(digit.cast("int") * 2 - F.when(digit.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(worth, F.lit(0), lambda total, x: total + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _chunks(items: Column) -> Column:
    last = F.greatest(F.floor((F.size(items) - 1) / CHUNK), F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(items, k * CHUNK + 1, CHUNK))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their code point offsets (end exclusive)."""
    pieces = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda before, value: F.struct(before.alias("before"), value.alias("value"))
    )

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["before"])
        end = start + F.length(piece["value"])
        hit = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.when(piece["value"].isNull(), state).otherwise(F.struct(end.alias("at"), F.array_append(state["found"], hit).alias("found")))

    def add_chunk(state: Column, chunk: Column) -> Column:
        found = F.aggregate(chunk, F.struct(state["at"].alias("at"), F.array().cast(SPANS).alias("found")), add)
        return _once(found, lambda part: F.struct(part["at"].alias("at"), F.array_append(state["found"], part["found"]).alias("found")))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("found"))
    return _once(pieces, lambda all_: F.aggregate(_chunks(all_), nothing, add_chunk, lambda state: F.flatten(state["found"])))


def spoken_among(text: Column, words: Column) -> Column:
    """Where the text has one of the words, in any case; words are looked up by hash, so a long list costs little."""
    group = lambda word: F.pmod(F.hash(word), F.lit(WORD_GROUPS))
    grouped = F.transform(F.sequence(F.lit(0), F.lit(WORD_GROUPS - 1)), lambda k: F.filter(words, lambda word: group(word) == k))
    said = lambda groups, word: F.array_contains(F.get(groups, group(word)), word)
    return _once(grouped, lambda groups: F.filter(matches(text, r"\p{L}+"), lambda s: said(groups, F.lower(s["value"]))))


def _labelled(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))


def personal_spans(text: Column) -> Column:
    """Checked emails, IP addresses, cards and phone numbers of a text, by kind and then by start."""
    found = []
    for kind, (hint, pattern) in PATTERNS.items():
        spans = F.filter(matches(text, pattern), lambda s: _valid(kind, s["value"]))
        found.append(F.when(text.rlike(hint), _labelled(kind, spans)).otherwise(F.array().cast(LABELLED)))
    return F.concat(*found)


def _spelled_names(values: Column) -> Column:
    """Words that the name part of an email address may spell, also beside an initial: smith for j.smith, jsmith and smithj."""
    names = F.split(F.array_join(F.transform(F.filter(values, lambda v: v.contains("@")), lambda v: F.lower(F.substring_index(v, "@", 1))), " "), r"[^\p{L}]+")
    beside_initial = lambda cut: F.transform(F.filter(names, lambda name: F.length(name) > 3), cut)
    return F.concat(names, beside_initial(lambda name: F.substring(name, 2, F.length(name))), beside_initial(lambda name: F.left(name, F.length(name) - 1)))


def revealing_words(docs: DataFrame, threshold: float) -> DataFrame:
    """``id`` and ``words``: for documents (id, text) with personal data, the words in them that give it away.

    All distinct words of a document count, wherever they stand and however short they are, except inside the values.
    """
    found = docs.select("id", "text", personal_spans(F.col("text")).alias("spans"))
    # Without a kind, redaction leaves brackets, which separate words.
    outside = redact(F.col("text"), F.transform("spans", lambda s: s.withField("kind", F.lit(""))))
    said = F.array_remove(F.array_distinct(F.split(F.lower(outside), r"[^\p{L}]+")), "")
    values = F.array_distinct(F.transform("spans", lambda s: s["value"]))
    spoken = found.select("id", F.xxhash64("text").alias("source"), values.alias("values"), said.alias("said"))
    frequency = stored(spoken.select(F.explode("said").alias("word")).groupBy("word").agg(F.count("*").alias("n_word")), "word-counts")
    holding = stored(spoken.where("id is not null and size(values) > 0"), "personal-documents")
    texts = holding.dropDuplicates(["id", "source"]).groupBy("source").agg(F.first(F.struct("values", "said")).alias("first"), F.count("*").alias("copies"))
    texts = stored(texts.select("source", "first.*", "copies"), "personal-texts")
    total = F.broadcast(docs.agg(F.count("*").alias("n")))

    def told(both: Column, n_value: Column) -> Column:
        """The word tells at least the threshold's share of the value; ``both`` of the word's documents have the value."""
        return F.log(both / F.col("n_word") * F.col("n") / n_value) >= F.log(F.col("n") / n_value) * threshold

    # Values that the same texts hold are one to the statistics, and so are words: a list of names and addresses has few
    # pairs to look at, however long it is.
    holders = F.bit_xor(F.xxhash64("source"))
    mentions = texts.select("source", "copies", F.explode("values").alias("value"))
    shared = mentions.groupBy("value").agg(F.sum("copies").alias("n_value"), holders.alias("held")).where("n_value > 1")
    shared = stored(shared.select("value", "n_value", F.xxhash64("n_value", "held").alias("values")), "shared-values")
    held = stored(mentions.join(shared, "value").select("source", "values", "n_value").distinct(), "held-values")

    uttered = texts.select("source", "copies", F.explode("said").alias("word"))
    words = uttered.groupBy("word").agg(F.sum("copies").alias("seen"), holders.alias("held")).join(frequency, "word").join(total)
    words = words.where(told(F.col("seen"), F.col("seen")))
    words = stored(words.select("word", "seen", "n_word", "n", F.xxhash64("seen", "n_word", "held").alias("words")), "rare-words")
    rare = stored(uttered.join(words.where("seen > 1"), "word"), "rare-mentions")

    pairs = rare.select("source", "copies", "words", "n_word", "n").distinct().join(held, "source").where(told(F.least("n_word", "n_value"), F.col("n_value")))
    pairs = stored(pairs, "word-pairs")
    telling = pairs.groupBy("values", "words", "n_word", "n_value", "n").agg(F.sum("copies").alias("both")).where("both > 1").where(told(F.col("both"), F.col("n_value")))
    telling = stored(telling.select("values", "words"), "telling-words")
    revealed = rare.join(pairs.join(telling, ["values", "words"]).select("source", "words").distinct(), ["source", "words"]).select("source", "word")

    spelled = texts.select("source", F.explode(F.array_intersect("said", _spelled_names(F.col("values")))).alias("word"))
    spelled = spelled.join(words.where(told(F.lit(1), F.lit(1))), "word").select("source", "word")
    by_text = revealed.union(spelled).groupBy("source").agg(F.collect_set("word").alias("words"))
    by_id = holding.select("id", "source").join(stored(by_text, "words-by-text"), "source").groupBy("id")
    return stored(by_id.agg(F.array_distinct(F.flatten(F.collect_set("words"))).alias("words")), "revealing-words")


def find_personal_data(docs: DataFrame, threshold: float = 0.9, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns with ``spans``: kind, start, end (code points, end exclusive) and value of each find.

    Kinds are email, ip, card, phone and then word. A null text has no spans. Rows with the same id are one document to
    the word statistics; rows without an id get no word spans. ``spans`` replaces a column of that name.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = revealing_words(docs.select(F.col(id_col).alias("id"), text.alias("text")), threshold).withColumnsRenamed({"id": "__id", "words": "__words"})
    # Only rows with values have revealing words, and so do rows that share an id with them. These are few, if any: the
    # other rows, which are most of a corpus, then stay where they are.
    holds = F.size(personal_spans(text)) > 0
    holding, others = docs.where(holds), docs.where(~holds)
    shared = stored(words.join(others.select(F.col(id_col).alias("__id")), "__id", "left_semi"), "shared-ids")

    def with_spans(rows: DataFrame, words: DataFrame, values: Column) -> DataFrame:
        extra = F.when(F.col("__words").isNotNull(), _labelled("word", spoken_among(text, F.col("__words")))).otherwise(F.array().cast(LABELLED))
        return rows.join(words, rows[id_col] == words["__id"], "left").withColumn("spans", F.concat(values, extra)).drop("__id", "__words")

    return with_spans(holding, words, personal_spans(text)).union(with_spans(others, shared, F.array().cast(LABELLED)))


def redact(text: Column, spans: Column) -> Column:
    """The text with personal data generalised to its kind, like ``[email]``, and revealing words removed."""
    # Of spans with the same start the longest comes first: a value that begins with a revealing word keeps its kind.
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind"))))
    by_start = F.transform(ordered, lambda s: F.struct(s["start"].alias("start"), (-s["back"]).alias("end"), s["kind"].alias("kind")))

    def cut(state: Column, span: Column, piece: Column, base: Column) -> Column:
        name = F.when(span["kind"] == "word", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        kept = F.concat(F.substring(piece, state["at"] - base + 1, span["start"] - state["at"]), name)
        # A span that starts inside an earlier one only extends it.
        parts = F.when(span["start"] < state["at"], state["parts"]).otherwise(F.array_append(state["parts"], kept))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    def cut_chunk(state: Column, spans_: Column) -> Column:
        # The text up to the chunk's last span, so that no span searches the whole text for its place.
        piece = F.substring(text, state["at"] + 1, F.greatest(F.element_at(spans_, -1)["start"] - state["at"], F.lit(0)))
        start = F.struct(state["at"].alias("at"), F.array().cast("array<string>").alias("parts"))
        done = _once(piece, lambda p: F.aggregate(spans_, start, lambda inner, span: cut(inner, span, p, state["at"])))
        return _once(done, lambda d: F.struct(d["at"].alias("at"), F.array_append(state["parts"], F.array_join(d["parts"], "")).alias("parts")))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, _once(by_start, lambda ordered_: F.aggregate(_chunks(ordered_), nothing, cut_chunk, rest))).otherwise(text)
