"""Exact similarity join of texts by their word n-grams, with parity sketches.

A text's set of n-grams is hashed into a sketch: each n-gram falls into one of
``m`` cells and is XORed into it. Two sets whose sketches differ in d cells
differ in at least d n-grams. The wanted similarity bounds that difference for
every band of set sizes, and ``m`` is larger than the bound, so the sketches of
two similar texts have equal cells. A join on cells therefore finds every similar
pair; the sets themselves then decide.

Cells that one text alone has are sorted out first, by a pass that sends a few bytes
of each cell only. A cell that exactly two texts share names a pair to compare. Empty cells and
cells that more texts share, such as those that hold a common passage only, are
set aside at first. ``m`` leaves room for a number of them: a similar text must
share more cells than that. So each text may ignore as many of its cells for
good, and it ignores those that most texts share. What remains are groups of near
copies. They are tied together
through one text of each group. Texts that are still apart after that differ from
that text in some n-grams. Two of them that are similar must differ from it in
partly the same way, so a join on these few n-grams finds them. So no link between
different components is missed, and no group is written out as all its pairs.

A pair is first compared by one parity bit for every few n-grams: each n-gram flips
one bit, so the bits in which two sets differ are no more than the n-grams in which
they do. Few pairs that are not similar pass, and only then are the sets sent.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import brief_table, connected_components, shuffles_removed, tables_removed, unused, written
from tessera.llm.textbytes import SpanHasher, TextSlice, lower_ascii, map_texts, mix, shingles, text_slices, word_bounds
from tessera.operators.keyfilters import filter_of, passes, split
from tessera.sources.sinks import create_bucketed_table
from tessera.sources.tables import read_table

#: Cells that may be set aside, as a percentage of those that may differ.
ROOM = 25
#: Cells that a task holds before it sends them on, and about so many that are compared at once.
HELD_CELLS = 1 << 19
#: Pairs of sets whose differences are written out at once.
PAIRS_AT_ONCE = 256


class Bands:
    """Bands of set sizes, and for each the number of cells and how many of them may be set aside."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        lows = [1]
        while lows[-1] < 1 << 40:
            lows.append(max(lows[-1] + 1, lows[-1] * 100 * 100 // percent**2 + 1))
        self.lows = np.array(lows)
        differ = 2 * (self.lows[1:] - 1) * (100 - percent) // (100 + percent)
        self.spare = np.where(differ > 0, differ * ROOM // 100 + 2, 0)
        self.cells = np.where(differ > 0, differ + 1 + self.spare, 0)

    def of(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of row and band: each set's own band, and the next one if a similar set can lie there."""
        own = np.searchsorted(self.lows, sizes, "right") - 1
        rows = np.flatnonzero(sizes > 0)
        upper = rows[100 * sizes[rows] >= self.percent * self.lows[own[rows] + 1]]
        rows, bands = np.concatenate((rows, upper)), np.concatenate((own[rows], own[upper] + 1))
        return rows[self.cells[bands] > 0], bands[self.cells[bands] > 0]


def _sets(part: TextSlice, width: int, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of every row, in order, and where each row's begin."""
    data = lower_ascii(part.data)
    starts, ends, edges = word_bounds(data, part.offsets)
    grams, before = shingles(hasher.spans(hasher.prefix(data), starts, ends), edges, width)
    row = np.repeat(np.arange(len(edges) - 1), np.diff(before))
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
    return grams[new], np.searchsorted(row[new], np.arange(len(edges)))


def _names(grams: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One number per set, the same for equal sets; 0 for an empty one."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)))
    return np.where(np.diff(edges) > 0, mix(sums[edges[1:]] - sums[edges[:-1]]), np.uint64(0)).view(np.int64)


def _filled_cells(grams: np.ndarray, edges: np.ndarray, bands: Bands) -> tuple[np.ndarray, ...]:
    """Row, band, key and spare cells of each cell of each sketch; empty cells only where there are more than can be spared."""
    sizes = np.diff(edges)
    rows, band = bands.of(sizes)
    cells = bands.cells[band]
    first = np.concatenate(([0], np.cumsum(cells)))
    at = np.repeat(edges[rows], sizes[rows]) + np.arange(sizes[rows].sum()) - np.repeat(np.cumsum(sizes[rows]) - sizes[rows], sizes[rows])
    cell = (grams[at] >> np.uint64(11)) % np.repeat(cells, sizes[rows]).astype(np.uint64)
    sketch = np.zeros(first[-1], np.uint64)
    np.bitwise_xor.at(sketch, np.repeat(first[:-1], sizes[rows]) + cell.astype(np.int64), mix(grams[at]))
    owner = np.repeat(np.arange(len(rows)), cells)
    number = np.arange(first[-1]) - first[owner]
    spare = bands.spare[band] - np.bincount(owner[sketch == 0], minlength=len(rows))
    wanted = (sketch != 0) | (spare < 0)[owner]
    owner, number, sketch = owner[wanted], number[wanted], sketch[wanted]
    key = mix(sketch + mix((band[owner] << 40 | number).astype(np.uint64)))
    return rows[owner], band[owner], key.view(np.int64), spare[owner]


def _parts(cells: int) -> int:
    """Leading bits of a cell's key by which cells are dealt out, so that a part holds at most about ``HELD_CELLS``."""
    return min(max((cells // HELD_CELLS).bit_length(), 8), 23)


def _short(key: np.ndarray, parts: int) -> np.ndarray:
    """The first 40 bits of each key after those that name its part, with them. Few different keys look alike."""
    return (key.view(np.uint64) >> np.uint64(24 - parts)).view(np.int64)


def _packed(keys: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """``part`` and ``cells``, five bytes for each cell of the part; of more than two equal ones, two."""
    short = np.sort(np.concatenate(keys))
    again = np.zeros(len(short), bool)
    again[2:] = short[2:] == short[:-2]
    short = short[~again]
    part = short >> 40
    first = np.flatnonzero(np.diff(part, prepend=-1))
    low = short.astype(">i8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()
    ends = np.append(first, len(short)).astype(np.int32) * 5
    cells = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(low)])
    return pa.RecordBatch.from_arrays([pa.array(part[first].astype(np.int32)), cells], ["part", "cells"])


def _repeated(part: int, cells: list[bytes]) -> pa.RecordBatch:
    """The cells that occur more than once among those of one part."""
    low = np.frombuffer(b"".join(cells), np.uint8).reshape(-1, 5)
    short = np.zeros((len(low), 8), np.uint8)
    short[:, 3:] = low
    short = np.sort(short.view(">i8")[:, 0].astype(np.int64))
    return pa.RecordBatch.from_pydict({"key": np.unique(short[1:][short[1:] == short[:-1]]) | part << 40})


def _shared_cells(texts: DataFrame, width: int, percent: int, firsts: np.ndarray, parts: int) -> DataFrame:
    """``key``, the short keys of cells that more than one set may have."""
    chosen = texts.sparkSession.sparkContext.broadcast(firsts)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, bands, held = SpanHasher(), Bands(percent), []
        for batch in batches:
            batch = batch.filter(pa.array(passes(chosen.value, batch.column(0).to_numpy())))
            for part in text_slices(batch.column(1)):
                held.append(_short(_filled_cells(*_sets(part, width, hasher), bands)[2], parts))
                if sum(map(len, held)) > HELD_CELLS:
                    yield _packed(held, parts)
                    held = []
        if sum(map(len, held)):
            yield _packed(held, parts)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for batch in batches:
            for part, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if part != now and held:
                    yield _repeated(now, held)
                    held = []
                now = part
                held.append(cells)
        if held:
            yield _repeated(now, held)

    packed = texts.mapInArrow(send, "part int, cells binary")
    return packed.repartition("part").sortWithinPartitions("part").mapInArrow(compare, "key long")


def _cells_of(texts: DataFrame, width: int, percent: int, firsts: np.ndarray, shared: np.ndarray, parts: int) -> DataFrame:
    """``key``, ``node``, ``band`` and ``spare`` of each cell that the filter of shared ones passes."""
    context = texts.sparkSession.sparkContext
    chosen, passing = context.broadcast(firsts), context.broadcast(shared)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, bands = SpanHasher(), Bands(percent)
        for batch in batches:
            batch = batch.filter(pa.array(passes(chosen.value, batch.column(0).to_numpy())))
            for part in text_slices(batch.column(1)):
                grams, edges = _sets(part, width, hasher)
                row, band, key, spare = _filled_cells(grams, edges, bands)
                keep = passes(passing.value, _short(key, parts))
                node = _names(grams, edges)[row[keep]]
                yield pa.RecordBatch.from_pydict({"key": key[keep], "node": node, "band": band[keep].astype(np.int32), "spare": spare[keep].astype(np.int32)})

    return texts.mapInArrow(work, "key long, node long, band int, spare int")


def _parity_bits(grams: np.ndarray, edges: np.ndarray) -> list[bytes]:
    """For each set two to four bits an n-gram, each flipped by the n-grams that fall on it."""
    sizes = np.diff(edges)
    bits = np.left_shift(1, np.maximum(np.ceil(np.log2(np.maximum(2 * sizes, 1))).astype(np.int64), 6))
    first = np.cumsum(bits) - bits
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = (mix(grams) & (bits[row] - 1).astype(np.uint64)).astype(np.int64)
    flipped = np.packbits((np.bincount(first[row] + place, minlength=int(bits.sum())) & 1).astype(np.uint8), bitorder="little").tobytes()
    return [flipped[a:b] for a, b in zip((first // 8).tolist(), ((first + bits) // 8).tolist())]


def differing_bits(x: bytes, y: bytes) -> int:
    """In how many parity bits two sets differ; the longer row of bits is folded to the length of the other."""
    if len(x) < len(y):
        x, y = y, x
    a, b, length = int.from_bytes(x, "little"), int.from_bytes(y, "little"), 8 * len(x)
    while length > 8 * len(y):
        length //= 2
        a = (a >> length) ^ (a & ((1 << length) - 1))
    return (a ^ b).bit_count()


def _differences(around: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """One row for each n-gram that a set and its group's ``leader`` do not share: ``key``, ``leader``, ``node``, ``component``, ``differ``, ``linked``, ``early``, ``size``.

    Let two similar sets differ from the leader in x and y n-grams, x <= y. They
    share at least x - (100 - percent) * size / (2 * percent) of these, and more than
    half of x if only the first is similar to the leader. So one of the first
    ``early`` of the x n-grams, in any order that holds for all, is among the y.
    """

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[k : k + PAIRS_AT_ONCE] for b in batches for k in range(0, len(b), PAIRS_AT_ONCE)):
            keys, sizes, early_of, linked_of, size_of = [], [], [], [], []
            for leader, x, y in zip(batch["leader"], batch["x"], batch["y"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                added, lost = np.setdiff1d(y, x, assume_unique=True), np.setdiff1d(x, y, assume_unique=True)
                differ, both = len(added) + len(lost), len(y) - len(added)
                linked = 100 * both >= percent * (len(x) + len(y) - both)
                early = (100 - percent) * len(y) // (2 * percent) + 1
                if linked:
                    shared = ((100 + percent) * differ + (100 - percent) * (len(x) - len(y))) // (2 * (100 + percent))
                    early = min(early, differ - shared)
                keys.append(mix(np.concatenate((added, lost)) ^ mix(np.array([leader]).view(np.uint64))).view(np.int64))
                sizes.append(differ)
                early_of.append(early)
                linked_of.append(linked)
                size_of.append(len(y))
            if keys:
                sets_of = batch[["leader", "node", "component"]].assign(differ=sizes, linked=linked_of, early=early_of, size=size_of)
                yield sets_of.iloc[np.repeat(np.arange(len(batch)), sizes)].assign(key=np.concatenate(keys))

    around = around.where("node != leader")
    leaders = _some_of(sets, around.select(F.col("leader").alias("node")))
    pairs = around.join(leaders.select(F.col("node").alias("leader"), F.col("grams").alias("x")), "leader")
    pairs = pairs.join(sets.select("node", F.col("grams").alias("y")), "node")
    return pairs.select("leader", "node", "component", "x", "y").mapInPandas(work, "leader long, node long, component long, differ int, linked boolean, early int, size int, key long")


def _sharing_differences(rows: DataFrame, percent: int) -> DataFrame:
    """``a`` and ``b`` of the sets that may be similar by ``_differences``, taking the n-grams that fewest sets have first.

    Similar sets of m and n n-grams differ in at most d = (100 - percent) * (m + n) /
    (100 + percent). If they differ from the leader in x and y n-grams, they share at
    least (x + y - d) / 2 of these. The first one that they share, in an order that
    holds for all, must have enough others behind it (``rest``, itself included) in
    both sets. Common n-grams come last, so few pairs meet at them.
    """
    columns = ["node", "component", "differ", "linked", "size"]
    rows = rows.withColumn("member", F.xxhash64("leader", "node"))
    # Stored, as the rows below are, so that the shuffles behind it are gone before those of the next join.
    counts = written(rows.sparkSession, rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "difference-counts")
    of_set = Window.partitionBy("member")
    rank, own = F.row_number().over(of_set.orderBy("n", "key")), F.count("*").over(of_set)
    ranked = rows.select("key", "member").join(counts, "key").select("key", "member", (own - rank + 1).alias("rest"))
    # What holds for the whole set joins its n-grams only where they lie together, so it is not moved with each of them.
    ranked = ranked.join(rows.select("member", *columns, "early").dropDuplicates(["member"]), "member")
    # The larger partner of a set has at most 100 / percent times its n-grams, and differs from the leader in at least d fewer.
    ranked = ranked.where(F.expr(f"{percent} * (differ - rest) <= {100 - percent} * size"))
    columns.append("rest")
    ranked = written(rows.sparkSession, ranked.select("key", *columns, (F.col("differ") - F.col("rest") < F.col("early")).alias("first")), "early-differences")
    other = ranked.select("key", *(F.col(name).alias(f"other_{name}") for name in columns))
    enough = f"{100 + percent} * (differ + other_differ - 2 * least(rest, other_rest)) <= {100 - percent} * (size + other_size)"
    smaller = "(differ < other_differ or differ = other_differ and node < other_node)"
    pairs = ranked.where("first").join(other, "key").where(f"component != other_component and not (linked and other_linked) and {smaller} and {enough}")
    return pairs.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()


def _needed_cells(members: DataFrame, counts: DataFrame) -> DataFrame:
    """``key`` and ``node`` of the cells in ``counts``, without those that each set may ignore: its most common ones.

    ``central`` is higher the more sets share all the cells of ``node``.
    """
    of_set = Window.partitionBy("node", "band")
    rank, own = F.row_number().over(of_set.orderBy("n", "key")), F.count("*").over(of_set)
    _, members = split(members, F.col("key"), filter_of(counts, F.col("key")))
    cells = members.join(counts.select("key", "n"), "key")
    return cells.select("key", "node", "spare", F.sum("n").over(of_set).alias("central"), rank.alias("rank"), own.alias("own")).where("rank <= own - spare").select("key", "node", "central")


def _leaders(common: DataFrame) -> DataFrame:
    """The most central set of each cell, which is mostly the same one for all cells of a group and close to the text that was copied."""
    return common.groupBy("key").agg(F.max_by("node", F.struct("central", "node")).alias("leader"))


def _apart(labelled: DataFrame) -> DataFrame:
    """The rows whose cell holds sets of more than one component."""
    mixed = labelled.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    return labelled.join(mixed.select("key"), "key")


def _some_of(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows of ``sets`` for ``nodes``, as a table of its own: unlike the bucketed one, a join can split it where one node has many partners."""
    return written(sets.sparkSession, sets.join(nodes.distinct(), "node", "left_semi"), "some-sets")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes whose sets are similar enough, as a table."""

    def compare_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = [
                (100 + percent) * differing_bits(x, y) <= (100 - percent) * (m + n)
                for x, y, m, n in zip(batch["x"], batch["y"], batch["m"], batch["n"])
            ]
            yield batch.loc[keep, ["a", "b"]]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[keep, ["a", "b"]]

    def joined(pairs: DataFrame, sets: DataFrame, value: str) -> DataFrame:
        for side, name, size in (("a", "x", "m"), ("b", "y", "n")):
            pairs = pairs.join(sets.select(F.col("node").alias(side), F.col(value).alias(name), F.col("size").alias(size)), side)
        return pairs

    spark = pairs.sparkSession
    with tables_removed(spark):
        with tables_removed(spark):
            sketches = written(spark, sets.select("node", "size", "bits"), "parity-bits")
            near = joined(pairs, sketches, "bits").where(F.least("m", "n") * 100 >= F.greatest("m", "n") * percent)
            near = written(spark, near.select("a", "b", "x", "y", "m", "n").mapInPandas(compare_bits, "a long, b long"), "likely-pairs", keep=True)
        needed = _some_of(sets, near.select(F.col("a").alias("node")).union(near.select("b")))
        return written(spark, joined(near, needed, "grams").select("a", "b", "x", "y").mapInPandas(compare, "a long, b long"), "similar-sets", keep=True)


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row ``key``, ``n_shingles`` (distinct n-grams of ``width`` words) and ``component_id``.

    Two texts are linked when their sets' common part is at least ``percent``
    percent of their union. ``component_id`` is the smallest key that links lead
    to. Words are compared without regard to the case of A to Z. A text of fewer
    than ``width`` words has one n-gram, the whole of it. A text without words, or
    null, is linked with nothing; so is a row without a key.
    """
    spark = docs.sparkSession
    texts = docs.select(F.xxhash64(key).alias("bit"), F.col(text).cast("string").alias("text"))

    def start():
        hasher = SpanHasher()

        def name(part: TextSlice) -> dict:
            grams, edges = _sets(part, width, hasher)
            return {"n_shingles": np.diff(edges), "node": _names(grams, edges)}

        return name

    named = written(spark, map_texts(docs, [key], text, "n_shingles long, node long", start), "named-sets")
    classes = written(spark, named.where(f"n_shingles > 0").groupBy("node").agg(F.min(key).alias("first")), "set-classes")

    with tables_removed(spark):
        with tables_removed(spark):
            # Equal sets have equal cells, so one text of each is enough.
            firsts = filter_of(classes, F.xxhash64("first"))
            parts = _parts(named.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0])
            shared = written(spark, _shared_cells(texts, width, percent, firsts, parts), "shared-cells")
            members = written(spark, _cells_of(texts, width, percent, firsts, filter_of(shared, F.col("key")), parts).distinct(), "cell-members")
            counts = members.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("a"), F.max("node").alias("b"))
            counts = written(spark, counts.where("n > 1"), "cell-counts")
            common = written(spark, _needed_cells(members, counts.where("n > 2")), "common-cells", keep=True)

            pairs = counts.where("n = 2").select("a", "b")
            leaders = _leaders(common)
            tied = common.join(leaders, "key").select(F.least("leader", "node").alias("a"), F.greatest("leader", "node").alias("b"))
            pairs = written(spark, pairs.union(tied.where("a != b")).distinct(), "candidates", keep=True)

        needed = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).union(common.select("node")).distinct().join(classes, "node")
        with _stored_sets(docs, key, text, width, written(spark, needed, "compared-sets")) as sets:
            links = _linked(pairs, sets, percent)
            found = connected_components(links)
            rows = None
            if not common.isEmpty():
                label = F.coalesce("component", "node").alias("component")
                apart = _apart(common.join(found, "node", "left").select("key", "node", label))
                around = apart.join(leaders, "key").select("leader", "node", "component").distinct()
                with tables_removed(spark):
                    rows = written(spark, _differences(around, sets, percent), "differences", keep=True)
        if rows is not None:
            # The sets take the most room, so they are gone by now; those of the pairs found here are made anew.
            with tables_removed(spark):
                more = written(spark, _sharing_differences(rows, percent).join(pairs, ["a", "b"], "left_anti"), "candidates", keep=True)
            needed = more.select(F.col("a").alias("node")).union(more.select("b")).distinct().join(classes, "node")
            with _stored_sets(docs, key, text, width, written(spark, needed, "compared-sets")) as sets:
                found = connected_components(links.union(_linked(more, sets, percent)))
        first = found.join(classes, "node").groupBy("component").agg(F.min("first").alias("component_id"))
        of_node = written(spark, found.join(first, "component").select("node", "component_id"), "components", keep=True)
    of_node = classes.join(of_node, "node", "left").select("node", F.coalesce("component_id", "first").alias("component_id"))
    return named.join(of_node, "node", "left").select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))


@contextmanager
def _stored_sets(docs: DataFrame, key: str, text: str, width: int, needed: DataFrame) -> Iterator[DataFrame]:
    """``node``, ``size``, ``bits`` and ``grams`` of the needed sets and some others, bucketed by node so that joins leave them where they are."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(filter_of(needed, F.xxhash64("first")))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, bits = SpanHasher(), shared.value
        for batch in batches:
            batch = batch.filter(pa.array(passes(bits, batch.column(0).to_numpy())))
            for part in text_slices(batch.column(1)):
                grams, edges = _sets(part, width, hasher)
                stored = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64) * 8), pa.py_buffer(grams)])
                yield pa.RecordBatch.from_arrays([pa.array(_names(grams, edges)), pa.array(np.diff(edges)), pa.array(_parity_bits(grams, edges), pa.binary()), stored.cast(pa.binary())], ["node", "size", "bits", "grams"])

    columns = "node long, size long, bits binary, grams binary"
    sets = docs.select(F.xxhash64(key).alias("bit"), F.col(text).cast("string").alias("text")).mapInArrow(work, columns)
    table = f"sets_{uuid.uuid4().hex}"
    with brief_table(spark, "sets") as path:
        create_bucketed_table(spark, table, columns, "node", path)
        try:
            with shuffles_removed(spark):
                sets.dropDuplicates(["node"]).write.insertInto(table)
            yield spark.table(table)
        finally:
            spark.sql(f"DROP TABLE {table}")


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near copies, with all columns of ``docs``.

    The row with the smallest ``doc_id`` stays, one without an id last. If ids are
    missing or repeated, all rows are stored with a number first, so such rows are
    handled like all others. Rows without words stay.
    """
    ids = docs.agg(F.count("*").alias("rows"), F.count_distinct("doc_id").alias("ids")).first()
    if ids["rows"] == ids["ids"]:
        with tables_removed(docs.sparkSession):
            copies = near_copies(docs, width, percent).where("doc_id != component_id").select("doc_id")
            copies = written(docs.sparkSession, copies, "dropped-rows", keep=True)
        return _without(docs, copies, "doc_id")
    number = unused(docs, "_row")
    rows = written(docs.sparkSession, docs.withColumn(number, F.monotonically_increasing_id()), "numbered-texts")
    with tables_removed(docs.sparkSession):
        found = near_copies(rows, width, percent, key=number).join(rows.select(number, F.col("doc_id").alias("_id")), number)
        found = written(docs.sparkSession, found.select(F.col(number).alias("row"), "component_id", "_id"), "grouped-rows")
        first = F.min(F.struct(F.col("_id").isNull(), "_id", "row")).alias("first")
        stays = found.groupBy("component_id").agg(first, F.count("*").alias("n")).where("n > 1").select("component_id", F.col("first.row").alias("stays"))
        copies = written(docs.sparkSession, found.join(stays, "component_id").where("row != stays").select(F.col("row").alias(number)), "dropped-rows", keep=True)
    return _without(rows, copies, number).drop(number)


def _without(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not in ``dropped``. Only rows that a filter takes for dropped ones are moved."""
    others, maybe = split(rows, F.xxhash64(key), filter_of(dropped, F.xxhash64(key)))
    return others.unionByName(maybe.join(dropped, key, "left_anti"))


def run_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 85 of 100 four-word sequences, directly or through others."""
    return near_copies(read_table(spark, base, "documents"), width=4, percent=85)
