r"""Conversations as training texts, put together as columns of bytes.

A turn is ``<|role|>``, its text and ``</s>``. Texts may hold such control
strings, or those of other templates; a backslash after their first character
makes them plain text, and one more is added where there are some already, so
the original can always be restored.

Formatting computes where every header, text and end mark goes, then copies all
of them into one buffer that becomes the result column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulestream.llm.text import slices

_TAILS = r"\||/?s>|/?INST\]|/?SYS>>"
_ESCAPE = rf"([<\[|])(\\*)({_TAILS}|>)"
_UNESCAPE = re.compile(rf"([<\[|])\\(\\*)({_TAILS}|>)")
_TURN = re.compile(r"<\|(.*?)\|>(.*?)</s>", re.DOTALL)
END = "</s>"


def escape(column: pa.Array) -> pa.Array:
    """Break the control strings of each text; null becomes empty."""
    return pc.replace_substring_regex(column.cast(pa.large_string()).fill_null(""), _ESCAPE, r"\1\\\2\3")


def unescape(text: str) -> str:
    return _UNESCAPE.sub(lambda m: m[1] + m[2] + m[3], text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _scatter(out: np.ndarray, column: pa.Array, at: np.ndarray) -> None:
    """Copy every text of ``column`` to its place in ``out``. Places of single
    bytes are worked out for a few megabytes at a time; a long text is copied whole."""
    for row, end, values, offsets in slices(column):
        if end - row == 1:
            out[at[row] : at[row] + len(values)] = values
        else:
            out[np.repeat(at[row:end] - offsets[:-1], np.diff(offsets)) + np.arange(len(values))] = values


def assemble(turns: pa.Table, trained: str) -> pa.RecordBatch:
    """One row per conversation from rows (id, role, text) in order."""
    turns = turns.combine_chunks()
    ids, role, text = (turns.column(k).combine_chunks() for k in range(3))
    opening, closing, nothing = (pa.scalar(mark, pa.large_string()) for mark in ("<|", "|>", ""))
    header = pc.binary_join_element_wise(opening, escape(role), closing, nothing)
    body = escape(text)
    end = pa.array([END] * len(body), pa.large_string())
    lengths = np.stack([np.asarray(pc.binary_length(c)) for c in (header, body, end)], axis=1).astype(np.int64)
    places = np.concatenate([[0], np.cumsum(lengths)])
    buffer = np.empty(places[-1], dtype=np.uint8)
    for k, column in enumerate((header, body, end)):
        _scatter(buffer, column, places[:-1][k::3])
    key = np.asarray(ids.fill_null(-(2**63)))
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    bounds = np.append(first, len(ids))
    offsets = places[bounds * 3]
    formatted = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(buffer)])
    points = np.stack([np.asarray(pc.utf8_length(c)) for c in (header, body, end)], axis=1).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(points)])
    start = starts[1::3] - np.repeat(starts[bounds[:-1] * 3], np.diff(bounds))
    learned = np.asarray(pc.equal(role, trained).fill_null(False))
    spans = np.stack([start, start + points[:, 1]], axis=1)[learned].astype(np.int32).ravel()
    many = np.concatenate([[0], np.cumsum(learned)])[bounds] * 2
    loss = pa.ListArray.from_arrays(pa.array(many.astype(np.int32)), pa.array(spans))
    return pa.record_batch([ids.take(pa.array(first)), formatted.cast(pa.string()), loss], names=["conv_id", "formatted", "loss"])


def format_conversations(turns: DataFrame, *, trained: str = "assistant") -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``formatted`` and ``loss``: starts and ends, in code
    points, of the texts of role ``trained``, on which a model is to learn.
    Turns go by number, then by role and text; all repeated rows are kept. Null
    roles and texts are empty, a null turn comes first, and rows without a
    conversation id form one conversation. Other columns are not read. Rows are
    sorted and streamed, so a task holds no more than one batch and the
    conversation it ends in.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            key = np.asarray(batch.column(0).fill_null(-(2**63)))
            cut = int(np.searchsorted(key, key[-1]))
            if cut or (open_ and open_[-1].column(0)[-1] != batch.column(0)[0]):
                done = pa.Table.from_batches([*open_, batch.slice(0, cut)])
                open_ = []
                yield assemble(done, trained)
            open_.append(batch.slice(cut))
        if open_:
            yield assemble(pa.Table.from_batches(open_), trained)

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, "conv_id long, formatted string, loss array<int>")


def conversation_checks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read formatted conversations back into counts and digests."""
    for batch in batches:
        rows = []
        for conv, text, loss in zip(*(c.to_pylist() for c in batch.columns)):
            turns = read_turns(text)
            learned = [unescape(text[a:b]) for a, b in zip(loss[::2], loss[1::2])]
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append(
                {
                    "conv_id": conv,
                    "n_turns": len(turns),
                    "turns_sha256": sha256(whole.encode()).hexdigest(),
                    "loss_chars": sum(map(len, learned)),
                    "loss_sha256": sha256("".join(learned).encode()).hexdigest(),
                    "formatted_chars": len(text),
                }
            )
        yield pa.RecordBatch.from_pylist(rows, schema=CHECKS)


CHECKS = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string())]
    + [("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)
