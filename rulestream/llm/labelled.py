"""Labelled texts for the classifiers: a bounded sample, the same on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def remainder(id_col: str, parts: int):
    """The part of a document, by the crc32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def sample_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[list[str], list[int]]:
    """Up to ``per_class`` texts of each label 0 and 1, and their labels.

    ``labels`` has ``doc_id`` and the column ``label``; which rows are taken
    depends on a hash of the id alone. Only the chosen ids are sent to the
    tasks that read ``docs``, and only their texts come back.
    """
    rows = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    shuffled = F.xxhash64("doc_id")
    chosen = [rows.where(F.col("label") == k).orderBy(shuffled, "doc_id").limit(per_class) for k in (0, 1)]
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    found = sorted(texts.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label").collect())
    return [r.text for r in found], [r.label for r in found]
