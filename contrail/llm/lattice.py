"""Probabilities of words as sums over all their splits into subword pieces.

A piece vocabulary splits a word in many ways. Instead of trusting the best
split, the forward recursion adds up the probabilities of all, in log space, for
many words of one length at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece

#: Stands before a word's first byte, as the word mark does in the vocabulary.
START = 1
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20
#: Cells of a group of words that are worked on at once.
_CELLS = 1 << 18


@dataclass
class Pieces:
    """Pieces by the hash of their bytes, with natural log probabilities."""

    hashes: np.ndarray
    logs: np.ndarray
    longest: int

    def __post_init__(self):
        self.present = np.zeros(1 << _FILTER_BITS, bool)
        self.present[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    @classmethod
    def load(cls, path: str) -> Pieces:
        """The vocabulary of a SentencePiece model.

        Its scores are ranks; a piece's probability falls with its rank by Zipf's
        law. Single bytes are always pieces, so every word has a split.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        scores = {bytes([b]): float(-model.get_piece_size()) for b in range(256)}
        for i in range(model.get_piece_size()):
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)):
                scores[model.id_to_piece(i).replace("▁", chr(START)).encode()] = model.get_score(i)
        pieces = sorted(scores)
        mass = 1 / (2 - np.array([scores[p] for p in pieces]))
        hashes = np.array([_hash(p) for p in pieces], np.uint64)
        order = np.argsort(hashes)
        return cls(hashes[order], np.log(mass / mass.sum())[order], max(map(len, pieces)))

    def reweighted(self, counts: np.ndarray, prior: float = 1000.0) -> Pieces:
        """The same pieces with probabilities from expected counts; ``prior`` counts keep the old ones alive."""
        mass = counts + prior * np.exp(self.logs)
        return Pieces(self.hashes, np.log(mass / mass.sum()), self.longest)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each hash among the pieces, -1 if it is none."""
        out = np.full(hashes.shape, -1, np.int32)
        maybe = self.present[hashes >> np.uint64(64 - _FILTER_BITS)]
        asked = hashes[maybe]
        at = np.minimum(np.searchsorted(self.hashes, asked), len(self.hashes) - 1)
        out[maybe] = np.where(self.hashes[at] == asked, at, -1)
        return out


def _hash(piece: bytes) -> int:
    h = 0
    for b in piece:
        h = (h * int(_BASE) + b + 1) % (1 << 64)
    return h


def _log_sum(terms: list[np.ndarray]) -> np.ndarray:
    stacked = np.stack(terms)
    top = stacked.max(0)
    return top + np.log(np.exp(stacked - top).sum(0))


def _groups(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(indexes, bytes)`` of words of one length, each led by the start mark."""
    words = words.cast(pa.large_binary())
    _, ends, raw = words.buffers()
    offsets = np.frombuffer(ends, np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    sizes = np.diff(offsets)
    order = np.argsort(sizes, kind="stable")
    i = 0
    while i < len(order):
        size = sizes[order[i]]
        j = min(int(np.searchsorted(sizes[order], size, "right")), i + max(1, _CELLS // (int(size) + 1)))
        own = order[i:j]
        text = np.full((j - i, size + 1), START, np.uint8)
        text[:, 1:] = data[offsets[own][:, None] + np.arange(size)]
        yield own, text
        i = j


def _lattice(pieces: Pieces, text: np.ndarray) -> list[np.ndarray]:
    """For each length, which piece starts at each position."""
    h, out = np.zeros(text.shape, np.uint64), []
    for size in range(1, min(pieces.longest, text.shape[1]) + 1):
        n = text.shape[1] - size + 1
        h = h[:, :n] * _BASE + text[:, size - 1 :] + np.uint64(1)
        out.append(pieces.find(h))
    return out


def _forward(found: list[np.ndarray], logs: list[np.ndarray], n: int) -> list[np.ndarray]:
    """Log probability of all splits of the first ``i`` bytes, for each ``i``."""
    reach = [np.zeros(len(found[0]))]
    for i in range(1, n + 1):
        reach.append(_log_sum([reach[i - s] + logs[s - 1][:, i - s] for s in range(1, min(len(logs), i) + 1)]))
    return reach


def word_logs(pieces: Pieces, words: pa.Array) -> np.ndarray:
    """Natural log of each word's probability summed over its splits."""
    out = np.zeros(len(words))
    padded = np.append(pieces.logs, -np.inf)
    for own, text in _groups(words):
        found = _lattice(pieces, text)
        out[own] = _forward(found, [padded[f] for f in found], text.shape[1])[-1]
    return out


def expected_counts(pieces: Pieces, words: pa.Array) -> np.ndarray:
    """How often each piece is used by the words, all splits weighted by their probability."""
    counts = np.zeros(len(pieces.logs) + 1)
    padded = np.append(pieces.logs, -np.inf)
    for _, text in _groups(words):
        n = text.shape[1]
        found = _lattice(pieces, text)
        logs = [padded[f] for f in found]
        before = _forward(found, logs, n)
        after = [np.zeros(len(text))]
        for i in range(n - 1, -1, -1):
            after.append(_log_sum([logs[s - 1][:, i] + after[-s] for s in range(1, min(len(logs), n - i) + 1)]))
        after.reverse()
        for s, (which, log) in enumerate(zip(found, logs), 1):
            share = np.exp(np.stack(before[: n - s + 1], 1) + log + np.stack(after[s:], 1) - before[-1][:, None])
            used = which >= 0
            counts += np.bincount(which[used], share[used], len(counts))
    return counts[:-1]
