"""Toxicity of documents from subword-bag embeddings and a linear softmax.

Every word is the bag of its character n-grams, borders included, and every
n-gram has a vector in a hashed table. A text is the average of its vectors, on
which a softmax over two classes is linear. Vectors and softmax are trained
jointly, so an unseen misspelling shares most vectors with the word it hides.

Documents are scored by their most toxic passage: a few abusive lines in a long
text would vanish in an average over the whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulestream.llm.rows import keep_rows
from rulestream.llm.text import IS_SPACE, LOWER, slices, span_hashes, spans

ORDERS = (3, 5, 7)
BUCKETS = 1 << 18
SIZE = 8
PASSAGE_WORDS = 48
SAMPLE_PER_CLASS = 2500
LEAST_GRAMS = 150
PRIOR = 4.0
DECAY = 0.002

SLICE = 1 << 18
OVERLAP_BYTES = 2048
#: Weights are whole multiples of this, so sums do not depend on their order.
_UNIT = 2.0**-24

_codes = np.random.default_rng(11).integers(0, 2**32, (max(ORDERS), 256), dtype=np.uint32)


def _grams(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the table rows of the n-grams that start at each byte and
    which of them lie within one word and its borders."""
    data = LOWER[data]
    blank = IS_SPACE[data]
    data[blank] = 32
    code = _codes[0][data]
    valid = np.ones(len(data), dtype=bool)
    for n in range(2, max(ORDERS) + 1):
        code = code[:-1] ^ _codes[n - 1][data[n - 1 :]]
        if n > 2:
            valid = valid[: len(code)] & ~blank[n - 2 : len(data) - 1]
        if n in ORDERS:
            rows = (code ^ (code >> np.uint32(15))) & np.uint32(BUCKETS - 1)
            yield rows, valid[: len(code)]


def _repeats(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first_of_text: np.ndarray) -> np.ndarray:
    """Bytes of words that only repeat the word before them in the same text."""
    words = span_hashes(LOWER[data], starts, ends)
    again = np.flatnonzero((words[1:] == words[:-1]) & ~first_of_text[1:]) + 1
    change = np.zeros(len(data) + 1, dtype=np.int8)
    change[starts[again] - 1] += 1  # n-grams may begin at the border before a word
    change[ends[again]] -= 1
    return np.cumsum(change[:-1], dtype=np.int8) > 0


def _parts(data: np.ndarray) -> Iterator[np.ndarray]:
    """Cut a long text at white space, where there is some, into parts that
    share the words at their borders."""
    blank = np.flatnonzero(IS_SPACE[data])
    at = 0
    while at < len(data):
        end = at + SLICE
        if end >= len(data):
            yield data[at:]
            return
        cut = np.searchsorted(blank, [end - OVERLAP_BYTES, end])
        if cut[0] < cut[1]:
            yield data[at : blank[cut[1] - 1]]
            at = int(blank[cut[0]])
        else:
            yield data[at:end]
            at = end - OVERLAP_BYTES


@dataclass
class ToxicityModel:
    """What scoring needs: the toxic part of each n-gram vector, and the scale
    that turns a document's highest passage value into a probability."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def __post_init__(self) -> None:
        self.units = np.rint(self.weights / _UNIT).astype(np.int64)

    def values(self, column: pa.Array) -> np.ndarray:
        """The value of the most toxic passage of each text, whatever texts are
        around it. Texts of more than a slice are read in overlapping parts."""
        out = np.zeros(len(column))
        for row, end, data, offsets in slices(column, SLICE):
            if len(data) <= SLICE:
                out[row:end] = self._highest(data, offsets)
            else:
                out[row] = max(self._highest(part, np.array([0, len(part)]))[0] for part in _parts(data))
        return out

    def _highest(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        data = np.insert(data, offsets, 32)  # the border before the first and after the last word
        offsets = offsets + np.arange(len(offsets))
        total, many = np.zeros(len(data) + 1, dtype=np.int64), np.zeros(len(data) + 1, dtype=np.int32)
        for grams, valid in _grams(data):
            total[1 : len(grams) + 1] += self.units[grams] * valid
            many[1 : len(grams) + 1] += valid
        starts, ends = spans(~IS_SPACE[data], offsets)
        first = np.searchsorted(starts, offsets)
        first_of_text = np.zeros(len(starts) + 1, dtype=bool)
        first_of_text[first] = True
        repeated = _repeats(data, starts, ends, first_of_text[:-1])
        total[1:][repeated], many[1:][repeated] = 0, 0
        total, many = np.cumsum(total), np.cumsum(many)
        words = np.diff(first)
        half = PASSAGE_WORDS // 2
        passages = np.maximum(-(-words // half) - 1, 1)
        doc = np.repeat(np.arange(len(words)), passages)
        before = np.cumsum(passages) - passages
        k = np.arange(len(doc)) - before[doc]
        edges = np.append(starts, len(data))
        a = np.where(k > 0, edges[np.minimum(first[doc] + k * half, len(starts))], offsets[doc])
        last = first[doc] + k * half + PASSAGE_WORDS
        b = np.where(last < first[doc + 1], edges[np.minimum(last, len(starts))], offsets[doc + 1])
        a = np.minimum(a, b)
        mean = (total[b] - total[a]) * _UNIT / np.maximum(many[b] - many[a], LEAST_GRAMS)
        return self.bias + np.maximum.reduceat(mean, before)

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.values(column) + self.shift, -30, 30)))


def train(texts: list[str], labels: list[int], *, epochs: int = 8, rate: float = 300.0, seed: int = 5) -> ToxicityModel:
    """Fit vectors and softmax by stochastic gradient steps over small batches.

    Texts count by label so that both labels weigh the same. Without examples
    of both labels the model gives every text the share of label 1.
    """
    label = np.array(labels, dtype=np.int64)
    if len(set(labels)) < 2:
        share = float(np.clip(label.mean() if len(label) else 0.0, 0.01, 0.99))
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    bags = []
    for text in texts:
        data = np.frombuffer(f" {text} ".encode(), dtype=np.uint8)
        rows = np.unique(np.concatenate([grams[valid] for grams, valid in _grams(data)]))
        bags.append((rows.astype(np.int32), np.full(len(rows), 1 / max(len(rows), LEAST_GRAMS), np.float32)))
    vectors = np.zeros((BUCKETS, SIZE), np.float32)
    layer = rng.normal(0, 0.5, (2, SIZE)).astype(np.float32)
    bias = np.array([PRIOR / 2, -PRIOR / 2], np.float32)
    weight = np.where(label == 1, len(label) / (2 * label.sum()), len(label) / (2 * (label == 0).sum()))
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(bags)), max(1, len(bags) // 32)):
            rows = np.concatenate([bags[i][0] for i in batch])
            share = np.concatenate([bags[i][1] for i in batch])
            owner = np.repeat(np.arange(len(batch)), [len(bags[i][0]) for i in batch])
            mean = np.stack([np.bincount(owner, share * vectors[rows, d], len(batch)) for d in range(SIZE)], axis=1)
            logits = mean @ layer.T + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(batch)), label[batch]] -= 1
            p *= weight[batch, None]
            back = (p @ layer).astype(np.float32)
            used, where = np.unique(rows, return_inverse=True)
            step = np.stack([np.bincount(where, share * back[owner, d], len(used)) for d in range(SIZE)], axis=1)
            vectors[used] -= rate * step + DECAY * vectors[used]
            layer -= (0.1 * p.T @ mean / len(batch)).astype(np.float32)
    model = ToxicityModel((vectors @ (layer[1] - layer[0])).astype(np.float32), float(bias[1] - bias[0]))
    model.slope, model.shift = _scale(model.values(pa.array(texts, pa.large_string())), label)
    return model


def _scale(values: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on one value, by Newton steps. Both
    labels weigh the same."""
    weight = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean()))
    centre, spread = values.mean(), values.std() + 1e-9
    x = np.stack([(values - centre) / spread, np.ones(len(values))], axis=1)
    w = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(2) * 0.5
        w -= np.linalg.solve(curve, x.T @ (weight * (p - label)) + 0.5 * w)
    return float(w[0] / spread), float(w[1] - w[0] * centre / spread)


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1) of every row of ``docs``.

    Only the text is looked at, and a text's score does not depend on other rows.
    Null and empty texts score as a text without any toxic word; repeated rows
    are scored each; an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one megabyte

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(shared.value.score(batch.column(1)))], names=["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float, *, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that score under ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_rows(docs, text_col, lambda texts: shared.value.score(texts) < threshold)
