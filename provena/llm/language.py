"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are the TF-IDF weights of a text's one- to three-character n-grams, hashed into a fixed number
of buckets and scaled to length 1. Document frequencies are counted over all training documents; weights
are learned on a bounded sample of them with the follow-the-regularised-leader update and an elastic-net
penalty, which leaves most weights at zero. A temperature fitted on documents kept out of that training
makes the probabilities honest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
SPREAD = np.uint64(0x9E3779B97F4A7C15)
CHUNK = 1 << 20
UNKNOWN = "und"


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket's n-grams occur in the whole text, with all but letters as single blanks."""
    counts = np.zeros(BUCKETS, np.int64)
    words = " ".join(re.findall(r"[^\W\d_]+", text.lower()))
    for start in range(0, len(words), CHUNK):
        letters = np.frombuffer(f" {words[start : start + CHUNK]} ".encode("utf-32-le"), "<u4").astype(np.uint64)
        code = letters
        for size in range(3):
            if size:
                code = (code[:-1] << np.uint64(21)) | letters[size:]
            counts += np.bincount((((code + np.uint64(size)) * SPREAD) >> np.uint64(48)).astype(np.int64), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    """``languages`` with their column of ``weights``; ``rarity`` is each bucket's inverse document frequency."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(counts)
        values = counts[at] * self.rarity[at]
        return at, values / max(np.linalg.norm(values), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability; ``und`` and 0 without letters or languages."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        at, values = self.features(ngram_counts(text))
        chances = _softmax(values @ self.weights[at] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _fit(model: LanguageModel, samples: list[tuple[int, np.ndarray, np.ndarray]], rounds: int, l1: float, l2: float) -> None:
    """Learn the weights by follow-the-regularised-leader updates, then the temperature."""
    rate, smooth = 0.5, 1.0
    pull, push = np.zeros_like(model.weights), np.zeros_like(model.weights)
    held = samples[::5]
    learned = [sample for k, sample in enumerate(samples) if k % 5]
    shuffled = np.random.default_rng(3)
    for _ in range(rounds):
        for k in shuffled.permutation(len(learned)):
            label, at, values = learned[k]
            z, n = pull[at], push[at]
            weights = np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((smooth + np.sqrt(n)) / rate + l2))
            miss = _softmax(values @ weights)
            miss[label] -= 1
            step = values[:, None] * miss
            pull[at] = z + step - (np.sqrt(n + step * step) - np.sqrt(n)) / rate * weights
            push[at] = n + step * step
    model.weights[:] = np.where(np.abs(pull) <= l1, 0, (np.sign(pull) * l1 - pull) / ((smooth + np.sqrt(push)) / rate + l2))
    if held:
        scores = np.array([values @ model.weights[at] for _, at, values in held])
        labels = np.array([label for label, _, _ in held])
        loss = lambda t: -np.log(np.maximum(_softmax(scores / t)[np.arange(len(held)), labels], 1e-12)).mean()
        model.temperature = float(min(np.geomspace(0.05, 5, 60), key=loss))


def fit_language_model(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    docs_per_language: int = 1000, rounds: int = 3, l1: float = 1e-3, l2: float = 1e-3,
) -> LanguageModel:
    """Learn from labelled documents; rows without a label or any letter are left out.

    Document frequencies cover all of them. The weights come from about ``docs_per_language`` documents of
    each language, chosen by a hash of the id, so that training needs the same memory for any corpus.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col), F.lit(1)).alias("draw")
    )

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += ngram_counts(text.as_py()) > 0
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at], pa.int64())], ["bucket", "docs"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, amounts = [], []
            for text in batch.column(1):
                counts = ngram_counts(text.as_py())
                at = np.flatnonzero(counts)
                buckets.append(at.astype("<i4").tobytes())
                amounts.append(counts[at].astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(buckets, pa.binary()), pa.array(amounts, pa.binary())], ["lang", "buckets", "counts"]
            )

    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    found = np.ones(BUCKETS)
    for row in labelled.select("text").mapInArrow(frequencies, "bucket int, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs")).collect():
        found[row["bucket"]] += row["docs"]
    model = LanguageModel(languages, np.log((1 + sum(sizes.values())) / found) + 1, np.zeros((BUCKETS, max(1, len(languages)))))
    if languages:
        share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, docs_per_language / sizes[lang]))])
        chosen = labelled.where(F.pmod("draw", F.lit(1 << 30)) < F.element_at(share, F.col("lang")) * (1 << 30))
        samples = []
        for row in chosen.select("lang", "text").mapInArrow(counted, "lang string, buckets binary, counts binary").toLocalIterator():
            counts = np.zeros(BUCKETS, np.int64)
            counts[np.frombuffer(row["buckets"], "<i4")] = np.frombuffer(row["counts"], "<i4")
            if counts.any():
                samples.append((languages.index(row["lang"]), *model.features(counts)))
        _fit(model, samples, rounds, l1, l2)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All rows and columns with ``lang_pred`` and ``score`` (0 to 1), which replace columns of the same name.

    Only the text counts. A null text and one without letters are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())], ["lang_pred", "score"]
        )

    found = docs.withColumn("__found", predict(text_col))
    return found.withColumns({"lang_pred": F.col("__found.lang_pred"), "score": F.col("__found.score")}).drop("__found")
