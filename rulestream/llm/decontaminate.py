"""Finding benchmark items inside training documents.

Test items form an inverted index with BM25 weights. Every window of a document
is a query, and all items above a threshold are wanted, not the best few. As in
block-max WAND, bounds decide what is scored at all: common words alone can
never lift an item over the threshold, so only rarer words open a block of
items, and a block is scored only where its highest weights could suffice. All
windows of a few megabytes of text go through these steps together. What is
retrieved must then hold most of both the question and the answer, in long runs
of words or in order with a few words changed, added or left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulestream.llm.rows import keep_rows
from rulestream.llm.text import IS_SPACE, LOWER, shingles, slices, span_hashes, spans

HALF = 64
ITEMS_PER_INDEX = 50_000
ITEMS_PER_BLOCK = 16
THRESHOLD = 0.5
OVERLAP = 0.6
K1, B = 1.2, 0.75
RUN = 5

_IS_EDGE = IS_SPACE.copy()
_IS_EDGE[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``word_hashes``, without ASCII punctuation at the edges of a word.
    Words of nothing else stay as they are."""
    data = LOWER[data]
    starts, ends = spans(~IS_SPACE[data], offsets)
    first = np.searchsorted(starts, offsets)
    solid = np.flatnonzero(~_IS_EDGE[data])
    a, b = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    some = a < b
    starts[some], ends[some] = solid[a[some]], solid[b[some] - 1] + 1
    return span_hashes(data, starts, ends), first


def kept_in_order(own: np.ndarray, words: np.ndarray) -> float:
    """Share of ``own`` left after the fewest changed, added and missing words
    that turn it into some stretch of ``words``."""
    place = np.arange(len(words) + 1)
    edits = np.zeros(len(words) + 1, dtype=np.int64)
    for word in own:
        after = edits + 1
        np.minimum(after[1:], edits[:-1] + (words != word), out=after[1:])
        edits = np.minimum.accumulate(after - place) + place
    return (len(own) - int(edits.min())) / len(own)


class ItemIndex:
    """BM25 postings of test items, cut into parts of at most ``HALF`` words.

    Weights are divided by what the part scores against itself, so a score is
    the share of a part found in a window and one threshold fits all lengths.
    """

    def __init__(self, ids: list[int], texts: list[str], threshold: float = THRESHOLD) -> None:
        self.threshold = threshold
        self.items, parts = [], []
        for item, text in zip(ids, texts):
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            words, _ = plain_words(data, np.array([0, len(data)]))
            pieces = -(-len(words) // HALF)
            for part in np.array_split(words, pieces) if pieces else []:
                self.items.append(item)
                parts.append(part)
        self.parts = parts
        number = len(parts)
        terms, part, many = [], [], []
        for k, words in enumerate(parts):
            t, n = np.unique(words, return_counts=True)
            terms.append(t), many.append(n), part.append(np.full(len(t), k))
        term, self.part, tf = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (terms, part, many))
        self.vocabulary, where, df = np.unique(term, return_inverse=True, return_counts=True)
        length = np.array([len(p) for p in parts], dtype=float)
        idf = np.log1p((number - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * length / max(length.mean(), 1)) if number else length
        weight = idf[where] * tf * (K1 + 1) / (tf + norm[self.part]) if number else np.zeros(0)
        weight = weight / np.bincount(self.part, weight, number)[self.part] if number else weight
        order = np.argsort(where, kind="stable")
        self.part, self.weight, where = self.part[order], weight[order], where[order]
        self.first = np.searchsorted(where, np.arange(len(self.vocabulary) + 1))
        # common words: the most frequent ones that together stay under half the threshold in every part
        common_sum = np.zeros(number)
        self.opens = np.ones(len(self.vocabulary), dtype=bool)
        for t in np.argsort(-df, kind="stable"):
            at = slice(self.first[t], self.first[t + 1])
            if (common_sum[self.part[at]] + self.weight[at] > threshold / 2).any():
                break
            common_sum[self.part[at]] += self.weight[at]
            self.opens[t] = False
        self.blocks = -(-number // ITEMS_PER_BLOCK)
        key, where_block = np.unique(where * max(self.blocks, 1) + self.part // ITEMS_PER_BLOCK, return_inverse=True)
        self.key = key
        self.key_first = np.searchsorted(where_block, np.arange(len(key) + 1))  # postings lie by word, then by part
        self.block = key % max(self.blocks, 1)
        self.block_weight = np.zeros(len(key))
        np.maximum.at(self.block_weight, where_block, self.weight)
        self.block_first = np.searchsorted(key // max(self.blocks, 1), np.arange(len(self.vocabulary) + 1))
        self.rest = np.zeros(max(self.blocks, 1))
        np.maximum.at(self.rest, np.arange(number) // ITEMS_PER_BLOCK, common_sum)

    def search(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float, int, int]]:
        """(row, part, score, first word, end word) of every window and part
        that reach the threshold."""
        if not len(self.vocabulary) or not len(words):
            return
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words
        row = np.repeat(np.arange(len(first) - 1), np.diff(first))
        halves = np.maximum(-(-np.diff(first) // HALF), 1)
        base = np.cumsum(halves) - halves
        half = base[row] + (np.arange(len(words)) - first[row]) // HALF
        opening = np.flatnonzero(known & self.opens[at])
        term, place = at[opening], half[opening]
        fresh = np.unique(place * len(self.vocabulary) + term)  # a word counts once per half window
        place, term = fresh // len(self.vocabulary), fresh % len(self.vocabulary)
        many = self.block_first[term + 1] - self.block_first[term]
        source = np.repeat(self.block_first[term] - (np.cumsum(many) - many), many) + np.arange(many.sum())
        window, block, weight = np.repeat(place, many), self.block[source], self.block_weight[source]
        has_before = window > base[np.searchsorted(base, window, side="right") - 1]
        keys = np.concatenate([window, window[has_before] - 1]) * self.blocks + np.concatenate([block, block[has_before]])
        found, where = np.unique(keys, return_inverse=True)
        bound = np.bincount(where, np.concatenate([weight, weight[has_before]]), len(found))
        passing = found[bound + self.rest[found % self.blocks] >= self.threshold]
        of_window, starts = np.unique(passing // self.blocks, return_index=True)
        for w, blocks in zip(of_window.tolist(), np.split(passing % self.blocks, starts[1:])):
            doc = int(np.searchsorted(base, w, side="right")) - 1
            a = int(first[doc]) + (w - int(base[doc])) * HALF
            b = min(a + 2 * HALF, int(first[doc + 1]))
            terms = np.unique(at[a:b][known[a:b]])
            wanted = (terms[:, None] * self.blocks + blocks).ravel()
            lists = np.minimum(np.searchsorted(self.key, wanted), len(self.key) - 1)
            lists = lists[self.key[lists] == wanted]
            many = self.key_first[lists + 1] - self.key_first[lists]
            source = np.repeat(self.key_first[lists] - (np.cumsum(many) - many), many) + np.arange(many.sum())
            parts, place = np.unique(self.part[source], return_inverse=True)
            score = np.bincount(place, self.weight[source], len(parts))
            for k in np.flatnonzero(score >= self.threshold).tolist():
                yield doc, int(parts[k]), float(score[k]), a, b

    def overlap(self, part: int, words: np.ndarray) -> tuple[float, float]:
        """Shares of the question and of the answer that are in ``words``.

        Items are plain text, so the last quarter counts as the answer. A share
        is that of the five-word runs, which may be apart, or that of the words
        kept in order, which a few edits hardly lower; the larger one counts.
        For the latter an answer has five words at least, and parts too short
        for two such pieces are one. Parts of fewer words must occur as a whole.
        """
        own = self.parts[part]
        size = min(RUN, len(own))
        question = answer = 0.0
        if len(words) >= size:
            runs, _ = shingles(own, np.array([0, len(own)]), size)
            there = np.isin(runs, shingles(words, np.array([0, len(words)]), size)[0])
            cut = max(1, len(runs) * 3 // 4)
            question, answer = float(there[:cut].mean()), float(there[cut:].mean() if cut < len(runs) else there.mean())
        if len(own) < RUN or min(question, answer) == 1:
            return question, answer
        cut = min(len(own) * 3 // 4, len(own) - RUN)
        pieces = (own[:cut], own[cut:]) if cut >= RUN else (own, own)
        return max(question, kept_in_order(pieces[0], words)), max(answer, kept_in_order(pieces[1], words))


def _indexes(items: DataFrame, threshold: float) -> Iterator:
    """Indexes over all items, each small enough to be sent to every task."""
    context = items.sparkSession.sparkContext
    rows = items.select("item_id", "text").where("item_id is not null and text is not null").orderBy("item_id", "text")
    for start in range(0, max(rows.count(), 1), ITEMS_PER_INDEX):
        part = rows.offset(start).limit(ITEMS_PER_INDEX).collect()
        yield context.broadcast(ItemIndex([r.item_id for r in part], [r.text for r in part], threshold))


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
    overlap: float = OVERLAP,
) -> DataFrame:
    """Documents that contain items of a benchmark (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``score`` (share of the item's BM25 weight
    in the best window), ``question`` and ``answer`` (shares of them found there),
    one row per document and item. A match needs ``threshold`` and, for both
    question and answer, ``overlap``. Null and blank texts and items match
    nothing; rows without an id are left out; other columns are not read. Items
    of more than 64 words are cut into parts, and one part found is a match.

    The index is sent to every task. It holds at most 50,000 items; a longer
    list is searched in several passes.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    schema = "doc_id long, item_id long, score double, question double, answer double"
    hits = [texts.mapInArrow(_matching(index, overlap), schema) for index in _indexes(items, threshold)]
    found = reduce(DataFrame.union, hits)
    return found.groupBy("doc_id", "item_id").agg(
        *(F.max(c).alias(c) for c in ("score", "question", "answer"))
    )


def _matches(items: ItemIndex, texts: pa.Array, overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
    """(row, item, score, question, answer) of every confirmed part of an item."""
    for row, _, data, offsets in slices(texts):
        words, first = plain_words(data, offsets)
        for doc, part, score, a, b in items.search(words, first):
            question, answer = items.overlap(part, words[a:b])
            if min(question, answer) >= overlap:
                yield row + doc, items.items[part], score, question, answer


def _matching(index, overlap: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "item_id", "score", "question", "answer"]
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
        for batch in batches:
            out = [(batch.column(0)[row].as_py(), *found) for row, *found in _matches(index.value, batch.column(1), overlap)]
            columns = list(zip(*out)) if out else [[]] * 5
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return run


def without_matches(
    docs: DataFrame, items: DataFrame, *, text_col: str = "text", threshold: float = THRESHOLD, overlap: float = OVERLAP
) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that contain no benchmark item."""
    for index in _indexes(items, threshold):

        def clean(texts: pa.Array, index=index) -> np.ndarray:
            keep = np.ones(len(texts), dtype=bool)
            keep[[row for row, *_ in _matches(index.value, texts, overlap)]] = False
            return keep

        docs = keep_rows(docs, text_col, clean)
    return docs
