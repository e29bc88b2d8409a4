"""Columns of text as flat UTF-8 byte arrays, so that numpy can work on whole batches inside tasks.

Words are runs of bytes other than the ASCII white space characters (space and
0x09 to 0x0D), so every letter outside ASCII belongs to a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Bytes of text handled at once; one longer text is still handled whole.
SLICE_BYTES = 2 << 20


class TextSlice(NamedTuple):
    """Some rows of a batch: ``data[offsets[i]:offsets[i + 1]]`` is the text of row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into runs of rows of about ``max_bytes``; a null counts as an empty text."""
    column = pc.fill_null(column, pa.scalar("", column.type)).cast(pa.large_binary())
    if len(column) == 0:
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A copy with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the number of words before it (one entry more than rows)."""
    solid = (data != 32) & ((data < 9) | (data > 13))
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    filled = np.flatnonzero(np.diff(offsets) > 0)
    heads, tails = offsets[filled], offsets[filled + 1] - 1
    first[heads], last[tails] = solid[heads], solid[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class SpanHasher:
    """64-bit hashes of many byte spans of one array, from prefix sums modulo 2**64.

    Equal spans get equal hashes wherever they stand. One object serves one
    task, as it keeps the powers it has needed so far.
    """

    BASE = 0x9E3779B97F4A7C15
    INVERSE = pow(BASE, -1, 1 << 64)

    def __init__(self) -> None:
        self.values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        self.up = self.down = np.ones(1, np.uint64)

    def _reach(self, n: int) -> None:
        if len(self.up) < n:
            n = max(n, 2 * len(self.up))
            powers = []
            for base in (self.BASE, self.INVERSE):
                p = np.full(n, base, np.uint64)
                p[0] = 1
                powers.append(np.multiply.accumulate(p))
            self.up, self.down = powers

    def prefix(self, data: np.ndarray) -> np.ndarray:
        """Running sums over ``data``, for ``spans``; one entry more than bytes."""
        self._reach(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[: len(data)], out=sums[1:])
        return sums

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self.down[starts])

    def windows(self, sums: np.ndarray, width: int) -> np.ndarray:
        """Hashes of all spans of ``width`` bytes, by start."""
        return mix((sums[width:] - sums[:-width]) * self.down[: max(len(sums) - width, 0)])


def shingles(words: np.ndarray, edges: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside a row, and the number of runs before each row.

    A row with fewer words, but at least one, has its whole sequence as its one run.
    """
    counts = np.diff(edges)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    before = np.concatenate(([0], np.cumsum(runs)))
    starts = np.repeat(edges[:-1] - before[:-1], runs) + np.arange(before[-1])
    lengths = np.repeat(np.minimum(counts, width), runs)
    out = np.full(len(starts), 0x2545F4914F6CDD1D, np.uint64)
    for k in range(width):
        inside = lengths > k
        at = np.minimum(starts + k, max(len(words) - 1, 0))
        if len(words):
            out = np.where(inside, mix(out * np.uint64(0x9E3779B97F4A7C15) + words[at]), out)
    return out, before


def map_texts(docs: DataFrame, keep: list[str], text: str, results: str, start: Callable[[], Callable[[TextSlice], dict]]) -> DataFrame:
    """One output row per document: the columns ``keep`` as they are, and ``results`` worked out from ``text``.

    ``start`` runs once in each task; what it returns turns a slice of rows into
    an array for every column of ``results``. Other columns of ``docs`` are not
    read, whatever their names.
    """
    rows = docs.select(*keep, F.col(text).cast("string").alias("_text"))
    schema = T.StructType(rows.schema.fields[:-1] + T._parse_datatype_string(results).fields)
    target = to_arrow_schema(schema)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scored = start()
        for batch in batches:
            for part in text_slices(batch.column(len(keep))):
                found = scored(part)
                kept = batch.slice(part.first, len(part.offsets) - 1).columns[:-1]
                yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip([*kept, *(pa.array(found[f.name]) for f in list(target)[len(keep) :])], target)], schema=target)

    return rows.mapInArrow(work, schema)
