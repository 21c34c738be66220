"""Texts of an Arrow batch as one byte array, with vectorised words, rolling hashes and window minima.

Spark hands tasks whole Arrow batches; these helpers cut them into slices of bounded size, so
that the working arrays of a task stay at a few dozen MB however many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

#: What lower-casing A-Z does to each byte value.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of a word in lower-cased text: digits, a-z and everything outside ASCII.
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts hold at most ``limit`` bytes together; a longer text comes alone.

    A column of structs is measured by its first field.
    """
    for batch in batches:
        texts = batch.column(column)
        texts = pc.struct_field(texts, 0) if pa.types.is_struct(texts.type) else texts
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after another, and the n + 1 positions that bound them; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in lower-cased bytes, and the n + 1 word numbers that bound the texts."""
    inside = IN_WORD[data]
    change = np.empty(len(data) + 1, dtype=bool)
    change[0] = len(data) > 0 and inside[0]
    change[-1] = len(data) > 0 and inside[-1]
    np.not_equal(inside[1:], inside[:-1], out=change[1:-1])
    edges = np.flatnonzero(change)
    starts, ends = edges[::2], edges[1::2]
    cuts = bounds[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts - 1]]  # a word may not run on into the next text
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, bounds)


def _power_sequence(base: int, n: int) -> np.ndarray:
    held = _powers.get(base)
    if held is None or len(held) < n:
        size = max(n, SLICE_BYTES + 1)
        held = np.full(size, base, dtype=np.uint64)
        held[0] = 1
        np.multiply.accumulate(held, out=held)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = held
    return held[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose results look random in every bit."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_sequence(_BASE, len(values)), out=sums[1:])
    return sums


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, the same wherever the span stands."""
    sums = _prefix_sums(_BYTE_VALUES[data])
    return mixed((sums[ends] - sums[starts]) * _power_sequence(_INVERSE, len(sums))[starts])


def gram_hashes(values: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash of every k consecutive values (bytes, or hashes of words), by their first position."""
    if len(values) < k:
        return np.zeros(0, dtype=np.uint64)
    sums = _prefix_sums(_BYTE_VALUES[values] if values.dtype == np.uint8 else values)
    return mixed((sums[k:] - sums[:-k]) * _power_sequence(_INVERSE, len(sums) - k))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, by doubling."""
    if len(values) < width:
        return values[:0]
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values
