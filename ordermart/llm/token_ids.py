"""Token ids of many texts with a tokenizer file of the ``tokenizers`` library.

A byte-level tokenizer works on pieces of a text that never cross a single space
between two visible characters.  Texts share most of their pieces, so each batch
is cut there, every piece that the task has not met is encoded once, and the ids
are put together with array operations.  The result is the one of encoding each
text as a whole: this is checked by turning all ids back into bytes, and a batch
that differs is encoded text by text.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from ordermart.llm.text_arrays import Texts, per_text_sum, span_hashes

KNOWN_PIECES = 1_500_000  # kept by a worker at a time, about 60 MB
JOINED_PIECES = 256       # new pieces encoded in one call


def _ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices of runs that begin at ``starts`` and have ``counts`` elements."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


def _byte_characters() -> dict[str, int]:
    """The character that a byte-level vocabulary writes for each byte: itself if
    it is visible, else the next free one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(rest)}


def _visible(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a character surely is visible, by its first and by its last byte."""
    ascii_ = (data > 0x20) & (data < 0x7F)
    latin = data == 0xC3  # the letters from U+00C0 to U+00FF
    return ascii_ | latin, ascii_ | np.concatenate([[False], latin[:-1]])


class PieceEncoder:
    """Encodes texts and remembers the ids of pieces between calls."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        added = {i: t.content.encode() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        size = max([*vocabulary.values(), *added]) + 1
        byte_of = _byte_characters()
        tokens = [b""] * size
        for token, i in vocabulary.items():
            tokens[i] = added.get(i) or bytes(byte_of[c] for c in token)
        for i, content in added.items():
            tokens[i] = content
        self.token_lengths = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, counts.sum()), counts

    def _learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               joinable: np.ndarray) -> None:
        raw = data.tobytes()
        order = np.concatenate([np.flatnonzero(joinable), np.flatnonzero(~joinable)])
        keys, starts, ends = keys[order], starts[order], ends[order]
        n = int(joinable.sum())
        pieces = [raw[s:e] for s, e in zip(starts.tolist(), ends.tolist())]
        calls = [b"".join(pieces[i:min(i + JOINED_PIECES, n)]) for i in range(0, n, JOINED_PIECES)]
        ids, _ = self._encode([c.decode() for c in calls + pieces[n:]])
        # tokens never cross pieces, so their byte lengths tell which piece they are of
        token_ends = np.cumsum(self.token_lengths[ids])
        until = np.searchsorted(token_ends, np.cumsum(ends - starts), "right")
        counts = np.diff(until, prepend=0)
        if len(self.keys) + len(keys) > KNOWN_PIECES:
            self._forget()
            raise _Forgotten
        new_starts = len(self.ids) + until - counts
        all_keys = np.concatenate([self.keys, keys])
        order = np.argsort(all_keys, kind="stable")
        self.keys = all_keys[order]
        self.starts = np.concatenate([self.starts, new_starts])[order]
        self.counts = np.concatenate([self.counts, counts.astype(np.int32)])[order]
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        data, offsets = texts.data, texts.offsets
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        begins, finishes = _visible(data)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-2] = finishes[:-2] & (data[1:-1] == 0x20) & begins[2:]
        inner = cut.copy()
        for near in (offsets - 1, offsets):  # both neighbours must be of the same text
            inner[near[(near >= 0)]] = False
        cut = inner.copy()
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        starts, ends = bounds[:-1], bounds[1:]
        hashes = span_hashes(data, starts, ends)
        keys, index, piece = np.unique(hashes, return_index=True, return_inverse=True)
        ids, counts = self._look_up(data, keys, starts[index], ends[index], inner)
        piece_counts = counts[1][piece].astype(np.int64)
        ids = ids[_ragged(counts[0][piece], piece_counts)]
        first_piece = np.searchsorted(starts, offsets)
        per_text = per_text_sum(piece_counts, first_piece)
        lengths = self.token_lengths[ids]
        if lengths.sum() == len(data) and np.array_equal(
                self.token_bytes[_ragged(self.token_starts[ids], lengths)], data):
            return ids, per_text
        raw = data.tobytes()
        return self._encode([raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])])

    def _look_up(self, data, keys, starts, ends, inner):
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        if len(self.keys):
            known = self.keys[np.minimum(at, len(self.keys) - 1)] == keys
        new = ~known
        if new.any():
            try:
                self._learn(data, keys[new], starts[new], ends[new],
                            inner[starts[new]] & inner[ends[new]])
            except _Forgotten:
                self._learn(data, keys, starts, ends, inner[starts] & inner[ends])
            at = np.searchsorted(self.keys, keys)
        return self.ids, (self.starts[at], self.counts[at])


class _Forgotten(Exception):
    """The remembered pieces were dropped to bound the worker's memory."""


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str) -> PieceEncoder:
    """The worker's encoder; later tasks of the same worker find it warm."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
    return PieceEncoder(tokenizer_file)


def with_end_id(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text, and where each text ends."""
    ends = np.cumsum(counts + 1)
    out = np.full(len(ids) + len(counts), end_id, np.uint32)
    keep = np.ones(len(out), bool)
    keep[ends - 1] = False
    out[keep] = ids
    return out, ends
