"""Splitting texts into words inside tasks.

Texts arrive as Arrow batches and are handled as UTF-8 bytes:
``bytes.split()`` cuts exactly at space, tab, newline, vertical tab, form feed
and carriage return, and ``bytes.lower()`` changes A-Z only.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 3_000_000
TABLE_SIZE = 300_000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def release() -> None:
    """Gives freed memory back to the system; a Python worker that lives on would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def pieces(batches: Iterator[pa.RecordBatch], size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``size`` bytes of ``text`` each.

    Bounds what a task holds as Python objects; a longer text stands alone.  Freed memory
    goes back to the system at the end.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    batch = None
    release()


def utf8(column: pa.Array) -> list[bytes]:
    """The texts as bytes, null as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def split(column: pa.Array, at: str | None = None) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of texts as codes into their distinct words, and where each text's codes begin and end.

    Cuts at runs of ASCII white space, or at every ``at``; empty words are left out.
    """
    column = pc.fill_null(column.cast(pa.string()), "")
    lists = pc.ascii_split_whitespace(column) if at is None else pc.split_pattern(column, at)
    bounds = lists.offsets.to_numpy().astype(np.int64)
    table = lists.flatten().dictionary_encode()
    codes, bounds, words = table.indices.to_numpy(), bounds - bounds[0], table.dictionary
    empty = pc.index(words, "").as_py()
    if empty >= 0:
        full = codes != empty
        bounds = np.concatenate([[0], np.cumsum(full)])[bounds]
        codes = codes[full]
        codes = codes - (codes > empty)
        words = words.filter(pc.not_equal(words, ""))
    return codes, bounds, words


def texts(column: pa.Array) -> list[str]:
    """The strings of an array, faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


class IdTable:
    """Token ids of distinct words, each found once; begun anew when it holds ``size`` words."""

    def __init__(self, find: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], size: int = TABLE_SIZE):
        self.find, self.size = find, size
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.ids, self.starts, self.lengths = [np.empty(0, np.int32)], np.empty(0, np.int64), np.empty(0, np.int64)
        self.total = 0

    def join(self, codes: np.ndarray, bounds: np.ndarray, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, joined by position, and where each text's ids begin and end."""
        if len(self.index) > self.size:
            self.clear()
        rows = list(map(self.index.get, words))
        if new := [w for w, row in zip(words, rows) if row is None and w]:
            ids, lengths = self.find(new)
            self.starts = np.concatenate([self.starts, self.total + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids.append(ids.astype(np.int32))
            self.total += len(ids)
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
            rows = list(map(self.index.get, words))
        if len(self.ids) > 1:
            self.ids = [np.concatenate(self.ids)]
        at = np.array(rows, float)[codes].astype(np.int64)
        lengths = self.lengths[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[0][np.repeat(self.starts[at] - ends[:-1], lengths) + np.arange(ends[-1])], ends[bounds]


def hashes(words: list[str]) -> np.ndarray:
    """64-bit hashes of words, equal on all executors.

    Python's own string hash is used; PySpark starts every worker with one
    PYTHONHASHSEED, as its hash partitioning of RDDs needs.
    """
    if "PYTHONHASHSEED" not in os.environ:
        raise RuntimeError("PYTHONHASHSEED must be set to the same value on all executors")
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` consecutive word hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * GOLDEN + words[k : k + n]
    return mix(out)
