"""Language identification by prediction by partial matching (PPM).

Every language gets a context tree over the bytes of its training texts. The
probability of a byte comes from the longest context in which it was seen after
that context; every shorter step costs the escape probability of the context
that was left. A text belongs to the language under which its exact code length
is smallest.

The statistics are frozen after training. So the code length of each symbol
after each context is worked out once and kept in a table, and scoring looks up
one row of that table per byte. Bytes are read as 40 symbols: the letters a to
z without regard to case, white space, digits, other ASCII, and 11 groups of
bytes outside ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.textbytes import TextSlice, map_texts, text_slices
from tessera.sources.tables import read_table

UNKNOWN = "und"
SYMBOLS = 40
DEPTH = 3


class ContextTrees(NamedTuple):
    """``bits[context and symbol, language]``: code length in bits of a symbol after the three before it."""

    languages: list[str]
    bits: np.ndarray


def _symbol_table() -> np.ndarray:
    table = np.full(256, 28, np.int32)
    table[97:123] = table[65:91] = np.arange(26)
    table[[9, 10, 11, 12, 13, 32]] = 26
    table[48:58] = 27
    table[128:] = 29 + np.arange(128, 256) % 11
    return table


def _numbered(part: TextSlice, table: np.ndarray) -> np.ndarray:
    """For each byte the number that its context and its symbol make up; every text starts after white space."""
    rows = np.repeat(np.arange(1, len(part.offsets)), np.diff(part.offsets))
    at = np.arange(len(part.data)) + DEPTH * rows
    codes = np.full(len(part.data) + DEPTH * len(part.offsets), table[32], np.int32)
    codes[at] = table[part.data]
    number = codes.copy()
    for back in range(1, DEPTH + 1):
        number[back:] += codes[:-back] * SYMBOLS**back
    return number[at]


def _code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of each symbol after each context, from how often each was seen there (PPM with escape method C)."""
    seen = counts.reshape((SYMBOLS,) * (DEPTH + 1)).astype(np.float64)
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(DEPTH + 1):
        here = seen.sum(axis=tuple(range(DEPTH - order)))
        total = here.sum(axis=-1, keepdims=True)
        kinds = np.count_nonzero(here, axis=-1)[..., None]
        escaped = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0) * chance
        chance = np.where(here > 0, here / np.maximum(total + kinds, 1), escaped)
    return -np.log2(chance).astype(np.float32).ravel()


def train_context_trees(labelled: DataFrame, text: str = "text", lang: str = "lang") -> ContextTrees:
    """Count every symbol after every context over all labelled texts and freeze the code lengths.

    Tasks count their own rows first, and at most 40**4 numbers per language are
    shuffled from each and sent to the driver. Rows without a language are left
    out; a null text counts as empty. Without any labelled row the result knows
    no language.
    """
    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text")).where("lang IS NOT NULL")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, totals = _symbol_table(), {}
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            for part in text_slices(batch.column(1)):
                number = _numbered(part, table)
                own = np.repeat(names[part.first : part.first + len(part.offsets) - 1], np.diff(part.offsets))
                for name in dict.fromkeys(names[part.first : part.first + len(part.offsets) - 1]):
                    totals[name] = totals.get(name, 0) + np.bincount(number[own == name], minlength=SYMBOLS ** (DEPTH + 1)).astype(np.int32)
        for name, total in totals.items():
            number = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(number), pa.string()), "number": number.astype(np.int32), "n": total[number].astype(np.int64)})

    counted = rows.mapInArrow(count, "lang string, number int, n long").groupBy("lang", "number").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(counted["lang"]))
    bits = np.zeros((SYMBOLS ** (DEPTH + 1), len(languages)), np.float32)
    for k, name in enumerate(languages):
        own = counted[counted["lang"] == name]
        bits[:, k] = _code_lengths(np.bincount(own["number"], own["n"], minlength=len(bits)))
    return ContextTrees(languages, bits)


def identify_language(docs: DataFrame, trees: ContextTrees, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` for every row of ``docs``.

    The score is the probability of the language given the text when all
    languages are equally likely beforehand. A null text, or one without any
    letter, is ``und`` with score 0; so is every text if no language was learned.
    Equal code lengths go to the language that is first in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def start():
        table, (languages, bits) = _symbol_table(), shared.value
        names = np.array([*languages, UNKNOWN], object)

        def score(part: TextSlice) -> dict:
            n = len(part.offsets) - 1
            filled = np.flatnonzero(np.diff(part.offsets) > 0)
            best, sure = np.full(n, len(languages)), np.zeros(n)
            if len(filled) and languages:
                lengths = np.add.reduceat(bits[_numbered(part, table)], part.offsets[filled], axis=0, dtype=np.float64)
                least = lengths.min(axis=1, keepdims=True)
                letters = np.logical_or.reduceat(table[part.data] < 26, part.offsets[filled])
                for k in np.flatnonzero(~letters):
                    letters[k] = any(map(str.isalpha, part.data[part.offsets[filled[k]] : part.offsets[filled[k] + 1]].tobytes().decode()))
                best[filled[letters]] = lengths.argmin(axis=1)[letters]
                sure[filled[letters]] = (1 / np.exp2(np.maximum(least - lengths, -1000)).sum(axis=1))[letters]
            return {"lang_pred": names[best], "score": sure}

        return score

    return map_texts(docs, [key], text, "lang_pred string, score double", start)


def run_language_identification(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of the documents.

    Documents whose ``crc32(doc_id) % 4`` is 2 are held out of training, so that
    the accuracy on them can be measured.
    """
    docs = read_table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    trees = train_context_trees(docs.where(~held_out))
    found = identify_language(docs, trees)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
