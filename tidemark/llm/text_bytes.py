"""Texts of an Arrow batch as byte arrays in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_slices(texts: pa.Array, max_bytes: int = 1 << 20,
                max_rows: int = 128) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, offsets, rows): lower-cased UTF-8 of one or more texts, ``offsets`` around each.

    A text longer than ``max_bytes`` comes in several slices, cut at a space
    where it has one nearby; null texts are empty.
    """
    lowered = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_string())
    offsets = np.frombuffer(lowered.buffers()[1], np.int64)[lowered.offset:lowered.offset + len(texts) + 1]
    data = (np.frombuffer(lowered.buffers()[2], np.uint8) if lowered.buffers()[2] and offsets[-1]
            else np.zeros(0, np.uint8))
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first), first + max_rows, len(texts))
        if last > first:
            yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], np.arange(first, last)
            first = last
            continue
        start, end = int(offsets[first]), int(offsets[first + 1])
        while start < end:
            stop = min(end, start + max_bytes)
            if stop < end:
                spaces = np.nonzero(data[stop - 4096:stop] == 32)[0]
                stop = stop - 4096 + int(spaces[-1]) + 1 if len(spaces) else stop
            yield data[start:stop], np.array([0, stop - start]), np.array([first])
            start = stop
        first += 1
