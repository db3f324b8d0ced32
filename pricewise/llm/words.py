"""Hashes of the words and word windows of many texts, as flat NumPy arrays.

A word is a run of characters other than space and ``\\t\\n\\v\\f\\r``.  Equal
words and equal windows have equal 64-bit hashes on every machine; unequal
ones collide with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 1 << 16), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order is as good as random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for each pair, from one running sum."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(base, len(values) + 1)[:len(values)], out=sums[1:])
    back = _power_table(pow(base, -1, 1 << 64), len(values) + 1)
    return mixed((sums[ends] - sums[starts]) * back[starts])


class Words:
    """The words of some texts: ``hashes`` of all words in a row, and per text its range."""

    def __init__(self, texts: Sequence[str | None]):
        self.tokens = [(text or "").encode("utf-8", "replace").split() for text in texts]
        counts = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))
        self.bounds = np.concatenate([[0], np.cumsum(counts)])
        buffer = np.frombuffer(b"".join(b"".join([b" ".join(words), b" "]) for words in self.tokens if words),
                               np.uint8)
        ends = np.flatnonzero(buffer == 32)
        starts = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64) if len(ends) else ends
        self.hashes = range_hashes(buffer.astype(np.uint64) + np.uint64(1), starts, ends, _BYTE_BASE)
        self.texts = np.repeat(np.arange(len(self.tokens)), counts)

    def whole(self, text: int) -> np.ndarray:
        """One hash of all words of a text in their order, or none if it has no words."""
        start, end = self.bounds[text:text + 2]
        return range_hashes(self.hashes, np.array([start]), np.array([end]), _WORD_BASE)[:end - start]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Word positions where ``size`` consecutive words of one text start, and their hashes."""
        starts = np.arange(max(0, len(self.hashes) - size + 1))
        starts = starts[starts + size <= self.bounds[1:][self.texts[starts]]]
        return starts, range_hashes(self.hashes, starts, starts + size, _WORD_BASE)


def small_batches(batches: Iterable[pa.RecordBatch], column: int | str = "text",
                  size: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``size`` bytes of text, to bound a worker's memory."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column % batch.num_columns if isinstance(column, int) else column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            held = int(ends[start - 1]) if start else 0
            end = max(start + 1, int(np.searchsorted(ends, held + size, side="right")))
            yield batch.slice(start, end - start)
            start = end
