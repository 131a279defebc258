"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features describe its characters and words and
those of the lines around it; transitions let a doubtful line lean on its
neighbours. Forward and backward sums give each line's probability of being
good, and a document's quality is their mean weighted by line length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulestream.llm.text import IS_SPACE, LOWER, slices, span_hashes, spans

SAMPLE_PER_CLASS = 600
_KINDS = np.zeros((5, 256), dtype=bool)  # capitals, small letters, digits, other ASCII signs, stops and commas
_KINDS[0, 65:91] = _KINDS[1, 97:123] = _KINDS[2, 48:58] = True
_KINDS[3, 33:127] = ~(_KINDS[:3].any(axis=0)[33:127])
_KINDS[4, [44, 46]] = True
_KINDS[3, [44, 46]] = False


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines of a slice that are not blank, their lengths in
    bytes, and the place of each row's first line (one more than rows)."""
    starts, ends = spans(data != 10, offsets)
    words, word_ends = spans(~IS_SPACE[data], offsets)
    a, b = np.searchsorted(words, starts), np.searchsorted(words, ends)
    full = b > a
    starts, ends, a, b = starts[full], ends[full], a[full], b[full]
    first = np.searchsorted(starts, offsets)
    size, many = (ends - starts).astype(float), (b - a).astype(float)
    columns = []
    for kind in _KINDS:
        sums = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        columns.append((sums[ends] - sums[starts]) / size)
    hashes = span_hashes(LOWER[data], words, word_ends)
    same = np.concatenate([[0, 0], np.cumsum(hashes[1:] == hashes[:-1])]) if len(hashes) else np.zeros(1)
    columns.append((same[b] - same[np.minimum(a + 1, b)]) / many)
    signs = np.concatenate([[0], np.cumsum(_KINDS[3][data[word_ends - 1]])]) if len(words) else np.zeros(1)
    columns.append((signs[b] - signs[a]) / many)
    columns.append(np.minimum(size / many / 10, 2))
    columns.append(np.log1p(many) / 5)
    columns.append(_repeated_lines(LOWER[data], starts, ends, first))
    x = np.stack(columns, axis=1) if len(size) else np.zeros((0, len(columns)))
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:], after[:-1] = x[:-1], x[1:]
    edge = np.zeros((len(x), 2))
    heads = first[:-1][np.diff(first) > 0]
    tails = first[1:][np.diff(first) > 0] - 1
    before[heads], after[tails], edge[heads, 0], edge[tails, 1] = 0, 0, 1, 1
    return np.hstack([x, np.square(x), before, after, edge, np.ones((len(x), 1))]), size, first


def _repeated_lines(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """1 for lines that occur again in their document."""
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    key = span_hashes(data, starts, ends) + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, where, many = np.unique(key, return_inverse=True, return_counts=True)
    return (many[where] > 1).astype(float)


@dataclass
class QualityModel:
    """Weights of the features for a good line, and scores of the four
    transitions from bad or good to bad or good."""

    weights: np.ndarray
    steps: np.ndarray

    def marginals(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and of each pair of states with
        the line before. Documents advance together, line by line."""
        emit = np.zeros((len(x), 2))
        emit[:, 1] = x @ self.weights
        count = np.diff(first)
        order = np.argsort(-count, kind="stable")
        start, count = first[:-1][order], count[order]
        ahead, back = emit.copy(), np.zeros_like(emit)
        longest = int(count[0]) if len(count) else 0
        active = np.searchsorted(-count, -np.arange(longest + 1), side="left")  # documents longer than t lines
        for t in range(1, longest):
            i = start[: active[t]] + t
            m = ahead[i - 1][:, :, None] + self.steps
            ahead[i] += np.logaddexp(m[:, 0], m[:, 1])
            ahead[i] -= ahead[i].max(axis=1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            i = start[: active[t + 1]] + t
            m = self.steps + (emit[i + 1] + back[i + 1])[:, None, :]
            back[i] = np.logaddexp(m[:, :, 0], m[:, :, 1])
            back[i] -= back[i].max(axis=1, keepdims=True)
        odds = ahead + back
        good = 1 / (1 + np.exp(np.clip(odds[:, 0] - odds[:, 1], -500, 500)))
        later = np.ones(len(x), dtype=bool)
        later[first[:-1][np.diff(first) > 0]] = False
        i = np.flatnonzero(later)
        pair = ahead[i - 1][:, :, None] + self.steps + (emit[i] + back[i])[:, None, :]
        pair = np.exp(pair - pair.max(axis=(1, 2), keepdims=True))
        return good, pair / pair.sum(axis=(1, 2), keepdims=True)

    def score(self, column: pa.Array) -> np.ndarray:
        """Quality of each text; without any line it is that of an empty line."""
        out = np.zeros(len(column))
        for row, end, data, offsets in slices(column):
            x, size, first = line_features(data, offsets)
            good, _ = self.marginals(x, first)
            doc = np.repeat(np.arange(end - row), np.diff(first))
            length = np.bincount(doc, size, end - row)
            nothing = 1 / (1 + np.exp(-np.clip(self.weights[-3:].sum(), -500, 500)))
            out[row:end] = np.where(length > 0, np.bincount(doc, size * good, end - row) / np.maximum(length, 1), nothing)
        return np.clip(out, 0, 1)


def train(texts: list[str], labels: list[int], *, rounds: int = 80, rate: float = 0.1, penalty: float = 1e-3) -> QualityModel:
    """Fit the field by gradient steps on the likelihood of the line labels.

    Lines take the label of their document. Documents weigh the same whatever
    their length, and so do both labels.
    """
    parts = [line_features(d, o) for *_, d, o in slices(pa.array(texts, pa.large_string()), 1 << 40)]
    if not parts or not len(parts[0][0]):
        return QualityModel(np.zeros(line_features(np.zeros(0, np.uint8), np.zeros(1, np.int64))[0].shape[1]), np.zeros((2, 2)))
    x, _, first = parts[0]
    count = np.diff(first)
    label = np.array(labels)
    share = np.clip(np.bincount(label, minlength=2) / len(label), 1e-9, 1)
    line_label = np.repeat(label, count)
    weight = np.repeat(0.5 / share[label] / np.maximum(count, 1) / len(label), count)
    later = np.ones(len(x), dtype=bool)
    later[first[:-1][count > 0]] = False
    seen = np.zeros((int(later.sum()), 2, 2))
    seen[np.arange(len(seen)), line_label[later], line_label[later]] = 1
    model = QualityModel(np.zeros(x.shape[1]), np.zeros((2, 2)))
    fast, slow = [np.zeros(x.shape[1]), np.zeros((2, 2))], [np.zeros(x.shape[1]), np.zeros((2, 2))]
    for turn in range(1, rounds + 1):
        good, pair = model.marginals(x, first)
        slopes = [
            x.T @ (weight * (good - line_label)) + penalty * model.weights,
            np.tensordot(weight[later], pair - seen, 1) + 10 * penalty * model.steps,
        ]
        for k, (name, slope) in enumerate(zip(("weights", "steps"), slopes)):
            fast[k] = 0.9 * fast[k] + 0.1 * slope
            slow[k] = 0.99 * slow[k] + 0.01 * np.square(slope)
            move = fast[k] / (1 - 0.9**turn) / (np.sqrt(slow[k] / (1 - 0.99**turn)) + 1e-8)
            setattr(model, name, getattr(model, name) - rate * move)
    return model


def score_quality(docs: DataFrame, model: QualityModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher is better) of every row of ``docs``.

    Only the text is looked at. Null, empty and blank texts get the score of an
    empty line; repeated rows are scored each; an empty table gives none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(model.score(batch.column(1)))], names=["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, score double")
