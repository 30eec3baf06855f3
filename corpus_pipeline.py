"""Turn raw documents into packed training sequences.

Each stage is ``(spark, docs, folder) -> DataFrame`` and works on all that its predecessor kept. ``run`` writes
every stage's result to shared storage before the next one starts, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provena.llm.language import UNKNOWN, fit_language_model, identify_languages
from provena.llm.line_dedup import dedup_lines
from provena.llm.minhash_dedup import near_duplicates
from provena.llm.packing import pack_documents
from provena.llm.privacy import find_personal_data, redact
from provena.llm.queries import tokenizer_file
from provena.llm.scratch import stored

LEAST_CERTAIN = 0.5
SIMILAR_PERCENT = 80
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 500


def send_few_texts(spark: SparkSession) -> None:
    """Give Python workers whole texts in small batches, as Spark and the worker both hold memory for a full one.

    The setting stays in the session, because a stage's result is computed after the stage returns. A smaller one is kept.
    """
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= TEXTS_PER_BATCH:
        spark.conf.set(BATCH_SETTING, TEXTS_PER_BATCH)


def keep_clear_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those where no language is more likely than all others together."""
    send_few_texts(spark)
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    found = identify_languages(docs, model)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_CERTAIN)).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep a line that several documents hold in the first of them only."""
    send_few_texts(spark)
    kept = dedup_lines(docs).select(docs.columns)
    return _measured(kept)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by texts that share 80 in 100 shingles or more."""
    send_few_texts(spark)
    dropped = near_duplicates(docs, percent=SIMILAR_PERCENT).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data with its kind and remove the words that give it away."""
    found = find_personal_data(docs)
    return _measured(found.withColumn("text", redact(F.col("text"), F.col("spans"))).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences of 1,024 tokens with the sources mixed evenly."""
    send_few_texts(spark)
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


def _measured(docs: DataFrame) -> DataFrame:
    """Bring the character count in line with the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("language", keep_clear_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("privacy", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder: the packed pieces of every document that stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
