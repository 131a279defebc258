"""The operators of this package applied to whole tables.

Every function takes a session and the folder of the tables and returns the
full result; thresholds are the ones for production use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulestream.llm import quality, toxicity
from rulestream.llm.chat import conversation_checks, format_conversations
from rulestream.llm.decontaminate import benchmark_matches
from rulestream.llm.filter_audit import audit_filters
from rulestream.llm.labelled import remainder, sample_texts
from rulestream.llm.near_duplicates import near_duplicates
from rulestream.llm.packing import cut_documents, pack
from rulestream.llm.neighbours import nearest
from rulestream.llm.secrets import scan_secrets
from rulestream.llm.simhash import simhash_classes
from rulestream.llm.token_files import checksums, read_token_files, write_token_files
from rulestream.llm.urls import judge_urls
from rulestream.session import new_run_dir

ALLOWED = ["com/", "www.example.com/en/"]
BLOCKED = ["example.com/en/", "net/es/", "net/fr/"]
GOOD_QUALITY = 0.3
TOXIC = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document, on shingles of two words."""
    found = near_duplicates(_table(spark, folder, "documents"), shingle_words=2)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read back every document's place,
    length and checksum."""
    path = new_run_dir(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), path, _tokenizer_file())
    rows = read_token_files(spark, path)
    return rows.mapInArrow(checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus packed into sequences of 1024 tokens."""
    pieces = cut_documents(_table(spark, folder, "documents"), _tokenizer_file())
    packed = pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")))
    return packed.drop("filled")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    texts = sample_texts(docs, labels.where(remainder("doc_id", 5) != 0), "quality", quality.SAMPLE_PER_CLASS)
    scored = quality.score_quality(docs, quality.train(*texts))
    return _judged(scored, remainder("id", 5) == 0, GOOD_QUALITY)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out."""
    docs = _table(spark, folder, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, folder))
    return _judged(scored, remainder("id", 3) == 1, TOXIC)


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return toxicity.train(
        *sample_texts(docs, labels.where(remainder("doc_id", 3) != 1), "toxic", toxicity.SAMPLE_PER_CLASS)
    )


def _judged(scored: DataFrame, held_out, least: float) -> DataFrame:
    return scored.select(
        F.col("id").alias("doc_id"), held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets of every document."""
    found = scan_secrets(_table(spark, folder, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    by_form = of_kinds("assign", "access", "hex")
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select(
        F.col("id").alias("doc_id"), *counts, F.sha2(joined(by_form), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans")
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Counts and digests of conversations, read back from their formatted text."""
    return format_conversations(turns).mapInArrow(
        conversation_checks,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judge_urls(_table(spark, folder, "pages"), ALLOWED, BLOCKED).withColumnRenamed("id", "page_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows for every twentieth embedding."""
    return nearest(_table(spark, folder, "embeddings"), F.col("id") % 20 == 0)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order."""
    return audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def fingerprint_classes(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document and the class of documents near it."""
    found = simhash_classes(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
