"""Benchmark decontamination: find passages of benchmark items in texts, even when they were edited a little.

A passage is any stretch of ``PIECE`` bytes of an item, from whatever byte it
begins, or the whole of a shorter item. A passage of n bytes that occurs with at
most e edits shares at least ``n - q + 1 - q * e`` of its q-grams with the place
where it occurs, and they lie on diagonals (position in the text minus position
in the item) no more than e apart. So the q-grams that a text shares with an item
are put into overlapping bands of diagonals, only passages that have that number
in one band are kept, and an alignment inside the band decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.textbytes import SpanHasher, TextSlice, lower_ascii, text_slices
from tessera.sources.tables import read_table

#: Bytes of a passage, bytes of it for each edit allowed, and bytes of a q-gram.
PIECE, PER_EDIT, Q = 80, 16, 10
#: Bytes of items that are compared in one pass over the texts.
BLOCK_BYTES = 8 << 20
FILTER_BITS = 1 << 24
#: Passages that are aligned at once.
ALIGNED = 4096
#: Pairs of a place in a text and one in an item that are held at once, or a little over it.
MOST_PAIRS = 1 << 22


class Items(NamedTuple):
    """Items side by side in ``data``, and all their q-grams sorted by hash.

    ``lengths`` and ``edits`` are the bytes of an item's passages and the edits
    allowed in one; ``owner`` and ``place`` say where a q-gram stands.
    """

    ids: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray
    edits: np.ndarray
    grams: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    filter: np.ndarray


class Passages(NamedTuple):
    """Passages that a text may have: its row, the item, the passage's first byte in the item and the band's first diagonal."""

    row: np.ndarray
    item: np.ndarray
    place: np.ndarray
    diagonal: np.ndarray


def index_items(items: list[tuple[int, str]]) -> Items:
    """All q-grams of the items that have at least one."""
    raw = [(item, lower_ascii(np.frombuffer(text.encode(), np.uint8))) for item, text in items]
    raw = [(item, text) for item, text in raw if len(text) >= Q]
    sizes = np.array([len(text) for _, text in raw], np.int64)
    starts = np.cumsum(sizes) - sizes
    data = np.concatenate([text for _, text in raw]) if raw else np.empty(0, np.uint8)
    hasher = SpanHasher()
    owner, place = _counted(sizes - Q + 1)
    at = starts[owner] + place
    grams = hasher.spans(hasher.prefix(data), at, at + Q)
    order = np.argsort(grams, kind="stable")
    bits = np.zeros(FILTER_BITS, bool)
    bits[grams & np.uint64(FILTER_BITS - 1)] = True
    lengths = np.minimum(sizes, PIECE)
    return Items(np.array([item for item, _ in raw], np.int64), data, starts, sizes, lengths, lengths // PER_EDIT, grams[order], owner[order], place[order], bits)


def _counted(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each k, ``n[k]`` times k, and beside it the numbers from 0 to ``n[k] - 1``."""
    return np.repeat(np.arange(len(n)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)


def _candidates(part: TextSlice, data: np.ndarray, items: Items, hasher: SpanHasher) -> Iterator[Passages]:
    """Every passage that shares enough q-grams with a text in one band.

    Where texts and many items share a phrase, as a common prompt, some of the items are
    taken at a time, so that memory doesn't grow with the number of items that have it.
    """
    grams = hasher.windows(hasher.prefix(data), Q)
    at = np.flatnonzero(items.filter[grams & np.uint64(FILTER_BITS - 1)])
    low, high = np.searchsorted(items.grams, grams[at], "left"), np.searchsorted(items.grams, grams[at], "right")
    row = np.searchsorted(part.offsets, at, "right") - 1
    found = (high > low) & (at + Q <= part.offsets[row + 1])
    at, low, n, row = at[found], low[found], (high - low)[found], row[found]
    total = np.cumsum(n)
    shares = int(n.sum()) // MOST_PAIRS + 1
    slices = np.split(np.arange(len(n)), np.searchsorted(total, np.arange(1, shares) * MOST_PAIRS))
    for share in range(shares):
        pairs = []
        for k in slices:
            which, nth = _counted(n[k])
            hit = low[k][which] + nth
            own = items.owner[hit] % shares == share
            pairs.append((row[k][which[own]], at[k][which[own]], hit[own]))
        found = [np.concatenate(x) for x in zip(*pairs)]
        if len(found[0]):
            yield _in_bands(*found, items)


def _in_bands(row: np.ndarray, at: np.ndarray, hit: np.ndarray, items: Items) -> Passages:
    """The passages that have enough of the q-grams ``hit``, found at the bytes ``at``, in one band."""
    item, place = items.owner[hit], items.place[hit]
    # Bands are twice as wide as the edits allowed and begin half a band apart.
    band = (at - place) // (items.edits[item] + 1)
    band, item, place, row = np.concatenate((band, band - 1)), np.tile(item, 2), np.tile(place, 2), np.tile(row, 2)
    order = np.lexsort((place, band, item, row))
    band, item, place, row = band[order], item[order], place[order], row[order]
    group = np.cumsum(np.concatenate(([0], (np.diff(band) != 0) | (np.diff(item) != 0) | (np.diff(row) != 0))))
    # The q-grams from one to the last one needed must fit into a passage; all passages that have them are kept.
    length, edits = items.lengths[item], items.edits[item]
    last = np.arange(len(group)) + np.maximum(length - Q + 1 - Q * edits, 1) - 1
    inside = last < len(group)
    last = np.where(inside, last, 0)
    k = np.flatnonzero(inside & (group[last] == group) & (place[last] - place <= length - Q))
    first = np.maximum(place[last[k]] - (length[k] - Q), 0)
    end = np.minimum(place[k], items.sizes[item[k]] - length[k]) + 1
    again = np.flatnonzero(np.diff(group[k]) == 0) + 1
    first[again] = np.maximum(first[again], end[again - 1])
    which, nth = _counted(np.maximum(end - first, 0))
    k = k[which]
    return Passages(row[k], item[k], first[which] + nth, band[k] * (edits[k] + 1))


def banded_edits(texts: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """For each column, the fewest edits between the pattern and a stretch of the text.

    Row k of ``texts`` is the byte that the first diagonal pairs with row k of
    ``patterns``. ``texts`` has one row more than ``patterns`` for each diagonal.
    """
    width = len(texts) - len(patterns)
    steps = np.arange(width, dtype=np.int16)[:, None]
    edits = np.zeros((width, texts.shape[1]), np.int16)
    for k, byte in enumerate(patterns):
        best = edits + (texts[k : k + width] != byte)
        best[:-1] = np.minimum(best[:-1], edits[1:] + 1)
        edits = np.minimum.accumulate(best - steps, axis=0) + steps
    return edits.min(axis=0)


def _edits(part: TextSlice, data: np.ndarray, items: Items, found: Passages) -> np.ndarray:
    """The fewest edits with which each text has its passage near the band."""
    out = np.zeros(len(found.row), np.int64)
    lengths = items.lengths[found.item]
    for n in np.unique(lengths):
        own = np.flatnonzero(lengths == n)
        e = n // PER_EDIT
        for k in np.split(own, range(ALIGNED, len(own), ALIGNED)):
            row, item, place = found.row[k], found.item[k], found.place[k]
            at = found.diagonal[k] + place - e + np.arange(n + 4 * e + 2)[:, None]
            inside = (at >= part.offsets[row]) & (at < part.offsets[row + 1])
            texts = np.where(inside, data[np.where(inside, at, 0)], np.int16(256))
            out[k] = banded_edits(texts, items.data[items.starts[item] + place + np.arange(n)[:, None]])
    return out


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``item_id``, ``start`` and ``edits`` for every item of which a text has a passage.

    ``items`` has ``item_id`` and ``text``. A passage is any 80 bytes of an item, or
    a shorter item as a whole. ``start`` is about the byte of the text at which the
    first passage begins, ``edits`` the fewest edits of any. One edit is allowed per
    16 bytes; the case of A to Z doesn't count. Items of fewer than 10 bytes and
    null texts match nothing. The items are read in blocks of bounded size, each
    compared with all texts.
    """
    rows = docs.select(key, F.col(text).cast("string").alias("_text"))
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, item_id long, start long, edits long"
    found = None
    for block in _item_blocks(items):
        here = rows.mapInArrow(_search(block, key), schema)
        found = here if found is None else found.union(here)
    return found.groupBy(key, "item_id").agg(F.min("start").alias("start"), F.min("edits").alias("edits"))


def _item_blocks(items: DataFrame) -> Iterator[Broadcast]:
    """The indexed items, a block of bounded size at a time."""
    items = items.select("item_id", F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    blocks = int(items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]) // BLOCK_BYTES + 1
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield items.sparkSession.sparkContext.broadcast(index_items([tuple(r) for r in own]))


def _passages(texts: pa.Array, items: Items, hasher: SpanHasher) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, item, first byte and edits of the passages found, for some rows at a time."""
    for part in text_slices(texts):
        data = lower_ascii(part.data)
        for found in _candidates(part, data, items, hasher):
            edits = _edits(part, data, items, found)
            ok = edits <= items.edits[found.item]
            if ok.any():
                row, item, place, diagonal = (x[ok] for x in found)
                yield part.first + row, item, np.maximum(diagonal + place - part.offsets[row], 0), edits[ok]


def _search(shared: Broadcast, key: str) -> Callable:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, items = SpanHasher(), shared.value
        for batch in batches:
            for row, item, start, edits in _passages(batch.column(1), items, hasher):
                columns = [pa.array(x.astype(np.int64)) for x in (items.ids[item], start, edits)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *columns], [key, "item_id", "start", "edits"])

    return work


def without_leaks(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text has no passage of any item.

    Every row is judged by its own text while it is read, so repeated ids and
    rows without one make no difference.
    """
    at = docs.columns.index(text)

    def clean(shared: Broadcast) -> Callable:
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher, items = SpanHasher(), shared.value
            for batch in batches:
                keep = np.ones(len(batch), bool)
                for row, *_ in _passages(batch.column(at), items, hasher):
                    keep[row] = False
                yield batch.filter(pa.array(keep))

        return work

    for block in _item_blocks(items):
        docs = docs.mapInArrow(clean(block), docs.schema)
    return docs


def run_benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every document that has a passage of a benchmark item, with the item."""
    return find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
