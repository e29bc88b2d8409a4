"""Remove long byte strings that occurred before, anywhere in a corpus, by sorting suffixes.

Sorting all suffixes of a corpus in one place doesn't scale. But two equal
strings of ``size`` bytes have the same smallest q-gram (by hash) at the same
place. So every string belongs to the q-gram that it has as its smallest, strings
with the same one meet in one task, and those whose q-gram is unique are left out
from the start.

A task sorts its strings deep-shallow: a multikey sort by words of eight bytes
down to a shallow depth, and then a blind trie for each group that still shares
its beginning. Equal strings end up together, and all but the earliest go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import written
from tessera.llm.textbytes import SpanHasher, TextSlice, text_slices
from tessera.operators.keyfilters import filter_of, passes
from tessera.sources.tables import read_table

#: Bytes of a q-gram, and bytes to which strings are sorted before the tries.
Q, SHALLOW = 32, 48
#: Strings that a task sorts at once, unless one q-gram has more.
SORTED = 1 << 20
#: Stands for a null key, so that such rows come last.
NO_KEY = (1 << 63) - 1


def _owners(part: TextSlice, size: int, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings that have the same smallest q-gram: its hash, the row, the first start and the number."""
    if len(part.data) < size:
        return (np.empty(0, np.int64),) * 4
    grams = hasher.windows(hasher.prefix(part.data), Q)
    place = np.uint64((1 << max(int(len(grams)).bit_length(), 1)) - 1)
    least = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    width, reach = size - Q + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[: len(least) - step], least[step:])
        reach += step
    owner = (least & place).astype(np.int64)
    start = np.arange(len(owner))
    row = np.searchsorted(part.offsets, start, "right") - 1
    inside = start + size <= part.offsets[row + 1]
    start, owner, row = start[inside], owner[inside], row[inside]
    new = np.flatnonzero(np.concatenate(([True], (np.diff(owner) != 0) | (np.diff(row) != 0)))) if len(start) else np.empty(0, np.int64)
    return grams[owner[new]].view(np.int64), row[new], start[new], np.diff(np.append(new, len(start)))


def _trie_classes(strings: list[bytes]) -> list[int]:
    """For each string the place of the first equal one, by a blind trie: it compares one byte per branching and checks at a leaf."""
    out, root = [0], (len(strings[0]), {}, 0)
    for k in range(1, len(strings)):
        s, node, way = strings[k], root, []
        while node[0] < len(s):
            way.append(node)
            node = node[1].get(s[node[0]]) or next(iter(node[1].values()))
        other = strings[node[2]]
        if other == s:
            out.append(node[2])
            continue
        depth = next(i for i, (a, b) in enumerate(zip(s, other)) if a != b)
        leaf = (len(s), {}, k)
        above = None
        for node in [*way, node]:
            if node[0] >= depth:
                break
            above = node
        if node[0] == depth:
            node[1][s[depth]] = leaf
        else:
            split = (depth, {other[depth]: node, s[depth]: leaf}, node[2])
            if above is None:
                root = split
            else:
                above[1][s[above[0]]] = split
        out.append(k)
    return out


def equal_strings(data: np.ndarray, starts: np.ndarray, group: np.ndarray, size: int) -> np.ndarray:
    """For each string of ``size`` bytes the first one of its group that equals it (its own number if none does)."""
    first = np.arange(len(starts))
    left, tied = first, group
    for depth in range(0, SHALLOW, 8):
        word = data[starts[left, None] + np.arange(depth, depth + 8)].view(">u8")[:, 0].astype(np.uint64)
        order = np.lexsort((word, tied))
        left, tied, word = left[order], tied[order], word[order]
        new = np.concatenate(([True], (tied[1:] != tied[:-1]) | (word[1:] != word[:-1])))
        tied = np.cumsum(new)
        shared = ~(new & np.append(new[1:], True))
        left, tied = left[shared], tied[shared]
        if not len(left):
            return first
    raw = data.tobytes()
    ends = np.flatnonzero(np.append(np.diff(tied) != 0, True)) + 1
    for a, b in zip([0, *ends[:-1]], ends):
        members = np.sort(left[a:b])
        same = _trie_classes([raw[s + SHALLOW : s + size] for s in starts[members].tolist()])
        first[members] = members[same]
    return first


def _repeats_in(rows: pd.DataFrame, size: int) -> pd.DataFrame:
    """Byte ranges of strings that an earlier row has, or the same row earlier; rows are in order within each ``gram``."""
    rows = rows.drop_duplicates(["gram", "id", "mark", "start"])
    again = rows.duplicated(["gram", "context"]).to_numpy()
    whole = rows[again]
    out = [pd.DataFrame({"id": whole["id"], "mark": whole["mark"], "start": whole["start"], "end": whole["start"] + whole["context"].map(len)})]
    rows = rows[~again]
    rows = rows[rows.duplicated("gram", keep=False)]
    if len(rows):
        lengths = rows["context"].map(len).to_numpy()
        n = lengths - size + 1
        row = np.repeat(np.arange(len(rows)), n)
        shift = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        data = np.frombuffer(b"".join(rows["context"]), np.uint8)
        first = equal_strings(data, (np.cumsum(lengths) - lengths)[row] + shift, pd.factorize(rows["gram"])[0][row], size)
        found = np.flatnonzero(first != np.arange(len(first)))
        new = np.concatenate(([True], (np.diff(found) != 1) | (np.diff(row[found]) != 0))) if len(found) else np.empty(0, bool)
        begin, end = found[new], found[np.append(new[1:], True)] if len(found) else found
        ids, marks, at = (rows[name].to_numpy() for name in ("id", "mark", "start"))
        out.append(pd.DataFrame({"id": ids[row[begin]], "mark": marks[row[begin]], "start": at[row[begin]] + shift[begin], "end": at[row[end]] + shift[end] + size}))
    return pd.concat(out)


def remove_repeats(docs: DataFrame, size: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes left) for every row.

    A byte goes if any string of ``size`` bytes that covers it also starts earlier:
    in a row with a smaller key, or before in the same text. Keys are integers; null
    ones come last. Rows that share key and text are one document, and each shows what
    is left of it. Different texts with one key follow each other in a fixed order. A
    null text counts as empty. Strings never reach across rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("mark", F.xxhash64("text"))
    known = written(spark, rows.select("id", "mark", F.sha2(F.col("text").cast("binary"), 256).alias("blob"), F.octet_length("text").cast("long").alias("end")), "addresses")
    firsts = written(spark, known.groupBy("blob").agg(F.min("id").alias("first")), "first-copies")
    copies = known.join(firsts, "blob").where(f"id != first AND end >= {size}").select("id", "mark", F.lit(0).cast("long").alias("start"), "end")
    some = spark.sparkContext.broadcast(filter_of(firsts, F.xxhash64("first")))
    texts = rows.select("id", F.xxhash64("id").alias("bit"), "text", "mark")

    def owners(shared=None):
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = SpanHasher()
            for batch in batches:
                batch = batch.filter(pa.array(passes(some.value, batch.column(1).to_numpy())))
                ids, marks = batch.column(0).to_numpy(), batch.column(3).to_numpy()
                for part in text_slices(batch.column(2)):
                    gram, row, start, n = _owners(part, size, hasher)
                    if shared is None:
                        yield pa.RecordBatch.from_pydict({"gram": gram})
                        continue
                    keep = passes(shared.value, gram)
                    gram, row, start, n = gram[keep], row[keep], start[keep], n[keep]
                    raw = part.data.tobytes()
                    context = pa.array([raw[a:b] for a, b in zip(start.tolist(), (start + n + size - 1).tolist())], pa.binary())
                    row, start = part.first + row, start - part.offsets[row]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, (gram, ids[row], marks[row], start)), context], ["gram", "id", "mark", "start", "context"])

        return work

    grams = written(spark, texts.mapInArrow(owners(), "gram long").groupBy("gram").count().where("count > 1"), "repeated-grams")
    shared = spark.sparkContext.broadcast(filter_of(grams, F.col("gram")))
    strings = texts.mapInArrow(owners(shared), "gram long, id long, mark long, start long, context binary")

    def repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += int(batch["context"].map(len).sum()) - (size - 1) * len(batch)
            if n > SORTED:
                ready = pd.concat(held, ignore_index=True)
                open_ = ready["gram"] == ready["gram"].iloc[-1]
                yield _repeats_in(ready[~open_], size)
                held = [ready[open_]]
                n = int(held[0]["context"].map(len).sum()) - (size - 1) * len(held[0])
        if held:
            yield _repeats_in(pd.concat(held, ignore_index=True), size)

    found = strings.repartition("gram").sortWithinPartitions("gram", "id", "mark", "start").mapInPandas(repeats, "id long, mark long, start long, end long")
    spans = found.union(copies).groupBy("id", "mark").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    spans = written(spark, spans, "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part, out = batch.slice(first, 256), []
                for text, found in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    raw, kept, at, n = text.encode(), [], 0, 0
                    for span in found or []:
                        if span["start"] > at or not n:
                            kept.append(raw[at : span["start"]])
                            n += 1
                        at = max(at, span["end"])
                    kept = b"".join([*kept, raw[at:]])
                    out.append((len(raw), len(raw) - len(kept), n, kept))
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, zip(*out))], [key, "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.join(spans, ["id", "mark"], "left").select(F.nullif("id", F.lit(NO_KEY)).alias(key), "text", "spans").mapInArrow(cut, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept binary")


def run_repeat_removal(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the strings of 100 bytes that occurred before."""
    out = remove_repeats(read_table(spark, base, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
