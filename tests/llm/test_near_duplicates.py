import random

import numpy as np

from rulestream.llm.components import connected_components
from rulestream.llm.near_duplicates import near_duplicates, sketch


def words(seed, n):
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghij") for _ in range(6)) for _ in range(n)]


def brute_force(rows, size, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        k = min(size, len(w))
        sets[i] = {tuple(w[j : j + k]) for j in range(len(w) - k + 1)} if w else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_classes_equal_brute_force(spark, documents):
    base = words(1, 60)
    rows = [(100, " ".join(base)), (7, " ".join(base).upper()), (8, None), (9, ""), (10, " \n\t"), (11, "one"), (12, "One")]
    for k in range(40):  # a family of edited copies around the threshold
        r = random.Random(k)
        copy = list(base)
        for _ in range(r.randint(1, 6)):
            copy[r.randrange(60)] = f"edit{k}"
        rows.append((200 + k, " ".join(copy)))
    rows += [(300 + k, " ".join(words(50 + k, 30))) for k in range(10)]
    rows.append((400, " ".join(words(99, 30_000))))
    for size in (2, 5):
        found = near_duplicates(documents(rows), shingle_words=size).collect()
        assert {r.id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, size, 80)
        assert len(found) == len(rows)


def test_copies_meet_behind_earlier_shorter_versions(spark, documents):
    parts = [words(k, 10) for k in range(40)]
    rows = []
    for k in range(80):  # each leads some buckets, and none is near the full text
        kept = sorted(random.Random(k).sample(range(40), 30))
        rows.append((k, " ".join(w for part in kept for w in parts[part])))
    full = [w for part in parts for w in part]
    rows += [(100, " ".join(full)), (101, " ".join([*full[:-4], "other", "last", "few", "words"]))]
    found = {r.id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(rows), shingle_words=2).collect()}
    assert found[101][1] == 100
    assert found == brute_force(rows, 2, 80)


def test_empty_table_and_missing_ids(documents):
    assert near_duplicates(documents([])).count() == 0
    found = near_duplicates(documents([(None, "a b c"), (1, "a b c"), (1, "a b c")])).collect()
    assert [(r.id, r.component_id) for r in found] == [(1, 1), (1, 1)]


def test_sketches_fill_and_estimate_similarity():
    r = np.random.default_rng(2)
    both, one, other = (r.integers(0, 2**63, n, dtype=np.uint64) for n in (600, 200, 200))
    sets = [np.sort(np.concatenate([both, one])), np.sort(np.concatenate([both, other])), both[:1]]
    table = sketch(np.concatenate(sets), np.cumsum([0, 800, 800, 1]), 288)
    assert (table < 2**64 - 1).all()
    assert abs((table[0] == table[1]).mean() - 0.6) < 0.12


def test_components_of_paths_and_cycles(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, 102), (102, 101), (101, 100), (50, 50)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {**{k: 1 for k in range(1, 41)}, 100: 100, 101: 100, 102: 100}
