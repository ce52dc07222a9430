"""Whole texts of an Arrow batch as flat byte arrays, so that numpy handles all words at once.

Words are runs of bytes outside space and ``\\t\\n\\v\\f\\r``; UTF-8 never uses those bytes inside a
character, so cutting bytes cuts texts correctly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20
_CHUNK = 1 << 18
_U64 = np.uint64


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    v = values.astype(_U64, copy=True)
    v ^= v >> _U64(30)
    v *= _U64(0xBF58476D1CE4E5B9)
    v ^= v >> _U64(27)
    v *= _U64(0x94D049BB133111EB)
    v ^= v >> _U64(31)
    return v


_BYTE_CODES = mix(np.arange(1, 257, dtype=_U64) * _U64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, _U64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _CHUNK + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _CHUNK + 1)


@dataclass
class Texts:
    """Bytes of all texts on end; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Null texts count as empty."""
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        return cls(raw[offsets[0]:offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> Spans:
        """Runs of bytes that are not white space, none across two texts."""
        inside = ~_SPACE[self.data]
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside
        bounds = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        before[bounds] = False
        after[bounds - 1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def lines(self) -> Spans:
        """Pieces between ``\\n``; every text has one at least."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate((self.offsets[:-1], breaks + 1)), kind="stable")
        ends = np.sort(np.concatenate((breaks, self.offsets[1:])), kind="stable")
        counts = np.searchsorted(breaks, self.offsets) + np.arange(len(self.offsets))
        return Spans(self.data, starts, ends, counts)


@dataclass
class Spans:
    """Byte ranges; those of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def owner(self) -> np.ndarray:
        """Index of the text of each span."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """64-bit hash of each span's bytes: a polynomial from prefix sums, then mixed."""
        out = np.zeros(len(self), _U64)
        at = 0
        while at < len(self):
            low = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, low + _CHUNK, "right")))
            if self.ends[to - 1] - low > _CHUNK:
                out[at] = _long_hash(self.data[low:self.ends[at]])
                at += 1
                continue
            piece = self.data[low:self.ends[to - 1]]
            sums = np.zeros(len(piece) + 1, _U64)
            np.cumsum(_BYTE_CODES[piece] * _UP[:len(piece)], out=sums[1:])
            start, end = self.starts[at:to] - low, self.ends[at:to] - low
            out[at:to] = (sums[end] - sums[start]) * _DOWN[start] + (end - start).astype(_U64)
            at = to
        return mix(out)


def _long_hash(data: np.ndarray) -> np.uint64:
    total = 0
    for at in range(0, len(data), _CHUNK):
        piece = data[at:at + _CHUNK]
        total = (total * 0x2545F4914F6CDD1D + int((_BYTE_CODES[piece] * _UP[:len(piece)]).sum(dtype=_U64))) % (1 << 64)
    return _U64((total + len(data)) % (1 << 64))


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` spans inside one text, and the span each run starts at."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, _U64), np.zeros(0, np.int64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total *= _U64(_BASE)
        total += hashes[k:k + n]
    whole = np.ones(n, bool)
    ends = first[1:-1]
    for k in range(1, size):
        at = ends - k
        whole[at[(at >= 0) & (at < n)]] = False
    # A text shorter than the run marks starts of its neighbours too, which cross its bounds as well.
    starts = np.flatnonzero(whole)
    return mix(total[starts]), starts


def occurs_again(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each range."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[ends] - total[starts]


def counts(mask: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of true values in each range; quick for masks that are mostly false."""
    hits = np.flatnonzero(mask)
    return np.searchsorted(hits, ends) - np.searchsorted(hits, starts)


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text, one row at least."""
    if not batch.num_rows:
        return
    offsets = Texts.of(batch.column(text)).offsets
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def add_columns(
    df: DataFrame,
    make: Callable[[pa.RecordBatch], dict[str, pa.Array | np.ndarray | list]],
    schema: str,
    text: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Append computed columns to ``df``; a column of ``df`` with the same name is replaced."""
    added = T._parse_datatype_string(schema)
    names = {f.name.lower() for f in added}
    kept = [f for f in df.schema if f.name.lower() not in names]
    kept_names = [f.name for f in kept]
    types = {f.name: f.dataType for f in added}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        def extended(part: pa.RecordBatch) -> pa.RecordBatch:
            made = make(part)
            columns = [part.column(c) for c in kept_names]
            columns += [made[c] if isinstance(made[c], pa.Array) else pa.array(made[c], to_arrow_type(types[c])) for c in types]
            return pa.RecordBatch.from_arrays(columns, kept_names + list(types))

        for batch in batches:
            yield from map(extended, slices(batch, text, limit))
            # Spark keeps its Python workers for later stages; Arrow would keep what this batch took
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, T.StructType(kept + list(added)))
