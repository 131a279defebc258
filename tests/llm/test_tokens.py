import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rulestream.llm.packing import cut_documents, evolve, pack
from rulestream.llm.token_files import checksums, read_token_files, write_token_files
from rulestream.llm.tokens import Encoder

ODD = ["", " ", "  a  b ", "x\n\n y,, z...", "it's 3.14, o'clock", "<|endoftext|> a", "a\0 b c", "é\u00a0 è\u2003x", "tab\t end \n"]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_pieces_give_the_same_ids_as_whole_texts(tokenizer_file):
    r = random.Random(4)
    texts = ODD + ["".join(r.choice(" a\n\té1.'s-,") for _ in range(r.randint(0, 40))) for _ in range(2000)]
    ids, counts = Encoder(tokenizer_file).encode(texts)
    want = [e.ids for e in Tokenizer.from_file(tokenizer_file).encode_batch(texts, add_special_tokens=False)]
    assert [p.tolist() for p in np.split(ids, np.cumsum(counts)[:-1])] == want


def test_token_files_round_trip(spark, documents, tokenizer_file, folder):
    texts = [(k * 3, t) for k, t in enumerate([*ODD, None, "long text " * 20_000])]
    write_token_files(documents(texts[::-1]), folder, tokenizer_file)
    plain = Tokenizer.from_file(tokenizer_file)
    want, start = [], 0
    for i, text in texts:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((i, start, len(ids), crc(ids)))
        start += len(ids)
    rows = read_token_files(spark, folder)
    sums = rows.mapInArrow(checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
    assert sorted(map(tuple, sums.collect())) == want
    assert [r.start for r in read_token_files(spark, folder, F.col("doc_id") == 6).select("start").collect()] == [want[2][1]]


def test_token_files_of_an_empty_table(spark, documents, tokenizer_file, folder):
    write_token_files(documents([]), folder, tokenizer_file)
    assert read_token_files(spark, folder).count() == 0


def test_packing_keeps_every_token_once(spark, documents, tokenizer_file):
    r = random.Random(5)
    texts = [(k, "word " * r.randint(0, 1500)) for k in range(300)] + [(900, None), (900, None)]
    pieces = cut_documents(documents(texts), tokenizer_file).withColumn("filled", F.lit("replaced"))
    rows = pack(pieces, region=64).collect()
    assert sum(r.length for r in rows) == pieces.agg(F.sum("length")).first()[0]
    sequences = {}
    for row in rows:
        assert len(row.tokens) == 4 * row.length and (row.piece == 0 or row.length == 1024)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 1024
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / 1024 + 1
    assert pack(pieces.limit(0)).count() == 0


def test_evolution_does_not_lose_to_best_fit():
    sizes = np.random.default_rng(1).integers(200, 600, 400)
    found = evolve(sizes, 1024)
    assert (np.bincount(found.bins, sizes) + found.room == 1024).all()
    assert len(found.room) <= len(evolve(sizes, 1024, epochs=0).room)
