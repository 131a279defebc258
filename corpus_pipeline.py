"""From raw documents to training sequences, one written table per stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulestream.llm.decontaminate import without_matches
from rulestream.llm.near_duplicates import near_duplicates
from rulestream.llm.packing import cut_documents, pack
from rulestream.llm.queries import TOXIC, toxicity_model
from rulestream.llm.secrets import without_secrets
from rulestream.llm.toxicity import without_toxic
from rulestream.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose most toxic passage stays under the threshold."""
    return without_toxic(docs, toxicity_model(spark, folder), TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class. Rows
    without an id stay."""
    others = near_duplicates(docs).where("id <> component_id").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return without_matches(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def drop_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents without a secret. A hex run alone is none: it can as well
    be a checksum or a long number, and keys in hex are recognised as keys."""
    return without_secrets(docs, ("assign", "access", "token", "key"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return pack(cut_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("secret scan", drop_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``. Each stage's result is
    written to the shared folder, where the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
