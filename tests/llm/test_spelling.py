import random
import re
from collections import Counter

from rulestream.llm.spelling import spelling_variants


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(texts):
    found = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", t.encode().lower().decode()))
    n = {w: k for w, k in found.items() if k >= 3 and len(w) >= 5}
    form, many = {}, {}
    for w in n:
        others = [v for v in n if near(v, w)]
        many[w] = len(others)
        best = min(others, key=lambda v: (-n[v], v), default=None)
        if best and n[best] >= 2 * n[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], many[w], n.get(form.get(w))) for w in n}


def result(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def built_texts():
    """Words with misspellings made up for this test, some of them misspelt again."""
    r = random.Random(4)
    texts = [None, "", " 12 ", "Étagère " * 9 + "étagère " * 4 + "Étagere " * 3, "a×b÷cd " * 3, "x" * 30_000 + " ", "letter lettter leter " * 5]
    texts += ["x" * 29_999 + "y "] * 6 + ["x" * 30_000 + "\n"] * 2
    for _ in range(40):
        word = "".join(r.choice("abcdeé") for _ in range(r.randint(5, 8)))
        times = 48
        while times >= 3:
            texts.append(f"{word} " * times)
            at = r.randrange(len(word))
            word = word[:at] + r.choice(["", "a", "zé"]) + word[at + r.randint(0, 1) :]
            times //= 2
    return texts


def test_forms_equal_brute_force(documents):
    texts = built_texts()
    expected = brute_force(texts)
    found = result(spelling_variants(documents(list(enumerate(texts)))))
    assert found == expected
    assert any(form and form != root for form, root, *_ in expected.values())


def test_filters_in_several_parts_find_the_same(documents):
    docs = documents(list(enumerate(built_texts())))
    assert result(spelling_variants(docs, filter_bytes=100)) == result(spelling_variants(docs))


def test_empty_table(documents):
    assert spelling_variants(documents([])).count() == 0
    assert spelling_variants(documents([(1, None), (2, "few words")])).count() == 0
