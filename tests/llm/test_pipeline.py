import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(r, n=90):
    return " ".join(r.choice(["river", "stone", "walks", "under", "light", "morning", "table", "cold"]) + r.choice("abcdefgh") for _ in range(n))


@pytest.fixture()
def corpus(spark, folder):
    """Clean documents 0 to 199 and some that one stage each has to drop; all
    insults, credentials and test items are made up."""
    r = random.Random(12)
    item = " ".join(f"question{k}" for k in range(30)) + " the answer is fortytwo exactly here"
    texts = {k: prose(r) for k in range(200)} | {k: prose(r) + " you grumblefink" * 4 for k in range(200, 300)}
    texts |= {300: texts[5], 301: texts[6] + " end", 302: f"{prose(r)} {item} {prose(r)}"}
    texts |= {303: prose(r) + " password = abcdefgh12345", 304: prose(r) + " 1234567890123456", 305: None, 306: ""}
    rows = [(k, text, "en", None if k % 7 else "web", 1) for k, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, int(k >= 200)) for k in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ids(df):
    return {r.doc_id for r in df.collect()}


def test_each_stage_drops_its_own_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    every = ids(docs)
    stages = dict(corpus_pipeline.STAGES)
    dropped = {name: every - ids(stages[name](spark, docs, corpus)) for name in list(stages)[:-1]}
    assert dropped["toxicity"] == set(range(200, 300))
    assert {300, 301} <= dropped["near duplicates"] and not dropped["near duplicates"] & set(range(200))
    assert dropped["benchmark decontamination"] == {302}
    assert dropped["secret scan"] == {303}
    for name in list(stages)[:-1]:
        assert stages[name](spark, docs, corpus).schema == docs.schema


def test_whole_run_packs_what_is_left(spark, corpus, tokenizer_file):
    found = corpus_pipeline.run(spark, corpus)
    assert ids(found) == {*range(200), 304, 305, 306}
    assert max(r.offset + r.length for r in found.collect()) <= 1024


def test_odd_rows_pass_every_filter(spark, corpus):
    rows = spark.createDataFrame([(None, None, None, None, None), (None, "", "x", "y", 2)] * 2, SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert sorted(map(str, stage(spark, rows, corpus).collect())) == sorted(map(str, rows.collect()))
        assert stage(spark, rows.limit(0), corpus).count() == 0

