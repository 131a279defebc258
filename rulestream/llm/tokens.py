"""Token ids of whole texts, encoding each distinct piece once per task.

A byte-level BPE file always splits text where white space follows a non-blank
character, and where a comma or full stop follows a letter or digit. So a text
can be cut there, each distinct piece encoded once by the tokenizers library,
and the ids put together again. Other cuts are undone before encoding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

END_ID = 2
KNOWN_PIECES = 200_000
GROUP_BYTES = 1 << 19


class _Places(dict):
    """Numbers pieces in the order in which they are first asked for."""

    def __missing__(self, piece: str) -> int:
        self.fresh.append(piece)
        place = self[piece] = len(self)
        return place


class Encoder:
    """Encodes texts as ``tokenizer_file`` does, without special tokens added."""

    def __init__(self, tokenizer_file: str, known_pieces: int = KNOWN_PIECES) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known_pieces = known_pieces
        added = self.tokenizer.get_added_tokens_decoder()
        self.bytes_of = np.zeros(self.tokenizer.get_vocab_size(), dtype=np.int64)
        for token, i in self.tokenizer.get_vocab().items():  # one character stands for one byte
            self.bytes_of[i] = len(token.encode()) if i in added else len(token)
        self._forget()

    def _forget(self) -> None:
        """Start over with an empty table of known pieces, to bound memory."""
        self.place = _Places()
        self.place.fresh = []
        self.ids = np.zeros(0, dtype=np.uint32)
        self.start = np.zeros(0, dtype=np.int64)
        self.length = np.zeros(0, dtype=np.int64)
        self.kind = np.zeros(0, dtype=np.uint8)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` end to end, and the number of ids of each."""
        if len(self.place) > self.known_pieces:
            self._forget()
        pieces = [_cut(text) for text in texts]
        at, bounds = self._places(pieces)
        kind = self.kind[at]
        wrong = np.zeros(len(at), dtype=bool)
        wrong[1:] = np.where(kind[1:] & _STARTS_BLANK, kind[:-1] & _ENDS_BLANK, ~kind[:-1] & _ENDS_WORD) > 0
        wrong[bounds[:-1][bounds[:-1] < len(at)]] = False
        if wrong.any():
            for doc in np.unique(np.searchsorted(bounds, np.flatnonzero(wrong), side="right") - 1):
                joined: list[str] = []
                for piece, undo in zip(pieces[doc], wrong[bounds[doc] : bounds[doc + 1]].tolist()):
                    if undo:
                        joined[-1] += piece
                    else:
                        joined.append(piece)
                pieces[doc] = joined
            at, bounds = self._places(pieces)
        length = self.length[at]
        ends = np.cumsum(length)
        source = np.repeat(self.start[at] - (ends - length), length)
        source += np.arange(len(source))
        return self.ids[source], np.diff(np.concatenate([[0], ends])[bounds])

    def _places(self, pieces: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece of each text is in the table of known pieces."""
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))])
        at = np.fromiter(map(self.place.__getitem__, chain.from_iterable(pieces)), np.int64, bounds[-1])
        if self.place.fresh:
            self._learn(self.place.fresh)
            self.place.fresh = []
        return at, bounds

    def _learn(self, fresh: list[str]) -> None:
        """Encode new pieces, thousands in one text.

        Pieces that may follow each other are joined. As ids stand for bytes,
        the running number of bytes tells where each piece ends.
        """
        kind = np.fromiter(map(_kind, fresh), np.uint8, len(fresh))
        alone = ~((kind & _STARTS_BLANK > 0) & (kind & _ENDS_BLANK == 0))
        order = np.concatenate([np.flatnonzero(~alone), np.flatnonzero(alone)])
        joined = len(fresh) - int(alone.sum())
        groups = ["".join([fresh[i] for i in order[k : min(k + 4096, joined)]]) for k in range(0, joined, 4096)]
        groups += [fresh[i] for i in order[joined:]]
        found = [np.array(e.ids, dtype=np.uint32) for e in self.tokenizer.encode_batch_fast(groups, add_special_tokens=False)]
        ids = np.concatenate(found)
        ends = np.cumsum(np.fromiter((len(fresh[i].encode()) for i in order), np.int64, len(fresh)))
        last = np.searchsorted(np.cumsum(self.bytes_of[ids]), ends) + 1
        length = np.empty(len(fresh), dtype=np.int64)
        start = np.empty(len(fresh), dtype=np.int64)
        length[order] = np.diff(last, prepend=0)
        start[order] = len(self.ids) + last - length[order]
        self.start = np.concatenate([self.start, start])
        self.length = np.concatenate([self.length, length])
        self.ids = np.concatenate([self.ids, ids])
        self.kind = np.concatenate([self.kind, kind])


_STARTS_BLANK, _ENDS_BLANK, _ENDS_WORD = 1, 2, 4


def _kind(piece: str) -> int:
    last = piece[-1]
    return (piece[0] in " \n") * _STARTS_BLANK + last.isspace() * _ENDS_BLANK + last.isalnum() * _ENDS_WORD


def _cut(text: str) -> list[str]:
    """Cut a text before each space, line feed, comma and full stop."""
    if "\0" in text:
        return [text]
    for mark in " \n,.":
        text = text.replace(mark, "\0" + mark)
    pieces = text.split("\0")
    return pieces if pieces[0] else pieces[1:]


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, known_pieces: int) -> Encoder:
    """The encoder of this Python worker, kept between its tasks."""
    return Encoder(tokenizer_file, known_pieces)


def encoded(
    batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int | None, known_pieces: int = KNOWN_PIECES
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Encode record batches of (id, text), a few megabytes of text at a time.

    Yields the ids of the documents, all their token ids end to end (with
    ``end_id`` after each document) and the bounds of each document in them.
    A worker remembers ``known_pieces``: more save time and cost memory.
    """
    encoder = _encoder(tokenizer_file, known_pieces)
    for batch in batches:
        keys, column = batch.column(0), batch.column(1)
        sizes = np.cumsum(np.asarray(pc.binary_length(column).fill_null(0)), dtype=np.int64)
        row = 0
        while row < len(keys):
            before = sizes[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(sizes, before + GROUP_BYTES, side="right")))
            texts = [t or "" for t in column.slice(row, end - row).to_pylist()]
            ids, counts = encoder.encode(texts)
            if end_id is not None:
                ids = np.insert(ids, np.cumsum(counts), np.uint32(end_id))
                counts = counts + 1
            yield keys.slice(row, end - row), ids, np.concatenate([[0], np.cumsum(counts)])
            row = end
