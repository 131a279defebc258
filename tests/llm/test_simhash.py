import random

import numpy as np
import xxhash

from rulestream.llm import simhash
from rulestream.llm.components import connected_components
from rulestream.llm.simhash import fingerprint, simhash_classes


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def classes(prints):
    """Brute force: the smallest id that each id reaches over links."""
    label = dict(prints)
    label = {i: i for i in label}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if label[a] > label[b] and (x ^ y).bit_count() <= 2:
                    label[a], changed = label[b], True
    return label


def test_fingerprints_and_classes_equal_brute_force(documents):
    r = random.Random(3)
    vocabulary = ["".join(r.choice("abcdef") for _ in range(5)) for _ in range(400)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one"), (6, "one two"), (7, "Two Words")]
    for family in range(6):
        words = r.choices(vocabulary, k=400)
        for _ in range(12):
            changed = list(words)
            changed[r.randrange(400)] = r.choice(vocabulary)
            rows.append((100 + len(rows), " ".join(changed)))
    rows += [(20, rows[10][1]), (9, rows[10][1].upper())]
    rows.append((999, " ".join(r.choices(vocabulary, k=300_000))))
    found = {row["id"]: (row["print"] % 2**64, row["component_id"]) for row in simhash_classes(documents(rows)).collect()}
    prints = [(i, plain_fingerprint(text)) for i, text in rows]
    label = classes(prints)
    assert found == {i: (value, label[i]) for i, value in prints}
    assert len(set(label.values())) < len({value for _, value in prints})


def smallest_reached(ids, prints):
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    label = ids
    while True:
        least = np.where(near, label[None, :], label.max()).min(axis=1)
        if (least == label).all():
            return label
        label = least


def test_crowded_postings_lose_no_link(spark):
    """Thousands of fingerprints around one another, as in a huge family of near copies."""
    r = np.random.default_rng(7)
    middle = np.uint64(0x9C3F00FF12345678)
    flips = np.uint64(1) << r.integers(0, 64, (2500, 4)).astype(np.uint64)
    prints = np.unique(middle ^ np.bitwise_xor.reduce(flips, axis=1))
    prints = np.append(prints, prints[:1] ^ np.uint64(0xFFFF))
    ids = r.permutation(len(prints))
    rows = spark.createDataFrame([(int(i), int(p.view(np.int64))) for i, p in zip(ids, prints)], "id long, print long")
    found = {row.id: row.component for row in connected_components(simhash._links(rows)).collect()}
    label = smallest_reached(ids, prints)
    assert {int(i): found.get(int(i), int(i)) for i in ids} == dict(zip(ids.tolist(), label.tolist()))
    assert len(set(label.tolist())) < len(ids) / 2


def test_large_posting_is_linked_through_its_free_bytes():
    r = np.random.default_rng(9)
    free = r.choice(1 << 16, 1500, replace=False).astype(np.uint64)
    prints = (free & np.uint64(255)) << np.uint64(8) | (free >> np.uint64(8)) << np.uint64(56) | np.uint64(77)
    ids = r.permutation(1500)
    a, b = simhash._classes(ids, prints)
    assert (a == ids).all() and (b == smallest_reached(ids, prints)).all()
    assert 1 < len(np.unique(b)) < 1500


def test_texts_cut_into_parts_have_the_same_fingerprint(monkeypatch):
    text = " ".join(f"w{k % 91}" for k in range(500))
    monkeypatch.setattr(simhash, "_PART_BYTES", 50)
    assert fingerprint(text, 3) % 2**64 == plain_fingerprint(text)


def test_empty_table_and_missing_ids(documents):
    assert simhash_classes(documents([])).count() == 0
    found = simhash_classes(documents([(None, "a b c"), (1, "a b c"), (1, "a b c")])).collect()
    assert [(row["id"], row["component_id"]) for row in found] == [(1, 1), (1, 1)]
