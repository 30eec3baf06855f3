"""Ready-made runs of the corpus operators over a folder of tables: ``(spark, folder) -> DataFrame``.

Tokenizer files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provena.llm.bpe import encode_texts
from provena.llm.embedding_dedup import near_duplicate_vectors
from provena.llm.graph_search import nearest_neighbours
from provena.llm.hard_negatives import mine_hard_negatives
from provena.llm.language import fit_language_model, identify_languages
from provena.llm.license_scan import scan_licenses
from provena.llm.line_dedup import dedup_lines
from provena.llm.minhash_dedup import near_duplicates
from provena.llm.packing import pack_documents
from provena.llm.privacy import find_personal_data
from provena.llm.source_divergence import source_divergence
from provena.llm.token_files import read_token_files, write_token_files
from provena.llm.url_filter import Rule, judge_urls
from provena.session import new_run_dir


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after line deduplication: line counts and the digest of what stays."""
    kept = dedup_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written as token-id files and read back: place, length and checksum of each one's ids."""
    path = new_run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("word_bpe_49k.json"), path, end_id=1)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every text encoded and decoded again: token count and digests of the ids and of the decoded text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    coded = encode_texts(docs, tokenizer_file("word_bpe_49k.json"), decode=True, as_array=True)
    decimals = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(decimals, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens: each piece with its place and checksum."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.col("offset")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by similar texts (85 in 100 shingles shared), with the one of each group to keep."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors grouped by cosine similarity of 0.93 or more within a label, with the one of each group to keep."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, by a model that has not seen the documents held out for measuring it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    )
    model = fit_language_model(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL with its host, path, deciding rule and verdict."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text: counts by kind, a digest of these spans, and all spans with revealing words."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    return found.select(
        "doc_id", *counts, F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "word")), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def divergence_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, pair by pair, and the words each one over-uses."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """License statements in every text: how many plain phrases it has and where, all labels, and how certain the surest is."""
    found = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    starts = F.transform(F.filter("licenses", lambda find: find["kind"] == "phrase"), lambda find: find["start"].cast("long"))
    labels = lambda finds: F.array_join(F.array_sort(F.array_distinct(F.transform(finds, lambda find: find["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.filter("licenses", lambda find: find["kind"] == "phrase")).alias("base_labels"), labels("licenses").alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda find: find["certainty"])), F.lit(0.0)).alias("score"),
    )


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector. Every seventh vector has the next label, as if it had been mislabelled."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0, label=label)
