"""Words that differ by one letter, and the commonest spelling that each of them leads to.

Every word's possible edits (one letter left out or replaced) are looked up in
blocked Bloom filters of the vocabulary, one for each word length. Few edits
that aren't words pass, so only about as many rows as there are words are
shuffled to an exact join with the vocabulary, which removes the rest. An
inserted letter needs no look-up: it is a letter left out, seen from the other
word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import written
from tessera.llm.textbytes import SpanHasher, mix

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters of words, all of them one byte in Latin-1. Only A-Z are put in lower case.
LETTERS = LOWER + "".join(map(chr, range(0xC0, 0x100)))
NOT_LETTERS = "[^A-Za-z\\u00C0-\\u00FF]+"
#: Words of this length or more share one filter, so that there is a fixed number of them.
LONGEST = 64
#: Bits of filter for every word, and bits that each word sets in its 64-bit block.
BITS_PER_WORD, BITS_SET = 24, 4
#: Blocks of filter sent to the tasks at once (32 MB). A larger vocabulary is looked up in several passes.
BLOCKS_AT_ONCE = 1 << 22
#: Letters of words whose edits are looked up at once.
LETTERS_AT_ONCE = 1 << 14


def lower_a_to_z(word: Column) -> Column:
    return F.when(F.lower(word) == word, word).otherwise(F.translate(word, UPPER, LOWER))


def count_words(texts: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its number of occurrences, for the words that are long and common enough."""
    runs = texts.select(F.explode(F.split(F.col(text).cast("string"), NOT_LETTERS)).alias("run"))
    words = runs.where(F.char_length("run") >= min_length).select(lower_a_to_z(F.col("run")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


class Filters:
    """Where the filter of each word length lies in one long row of 64-bit blocks."""

    def __init__(self, words_by_length: dict[int, int]) -> None:
        self.sizes = np.ones(LONGEST + 1, np.uint64)
        for length, words in words_by_length.items():
            self.sizes[length] = -(-words * BITS_PER_WORD // 64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.blocks = int(self.sizes.sum())

    def places(self, hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Block of each word, and the bits that it sets there."""
        shard = np.minimum(lengths, LONGEST)
        mixed = mix(hashes)
        block = self.starts[shard] + ((mixed >> np.uint64(32)) * self.sizes[shard] >> np.uint64(32))
        bits = np.zeros(len(hashes), np.uint64)
        for k in range(BITS_SET):
            bits |= np.uint64(1) << (mixed >> np.uint64(6 * k) & np.uint64(63))
        return block, bits


class Words:
    """Some words as one array of letters, with the hash of every word and of its edits."""

    def __init__(self, words: list[str], hasher: SpanHasher) -> None:
        self.data = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        self.sums, self.hasher = hasher.prefix(self.data), hasher
        self.hashes = (self.sums[self.ends] - self.sums[self.starts]) * hasher.down[self.starts]

    def left_out(self, at: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Hashes of the words without the letter ``at``."""
        start, end, down = self.starts[word], self.ends[word], self.hasher.down
        return (self.sums[at] - self.sums[start]) * down[start] + (self.sums[end] - self.sums[at + 1]) * down[start + 1]

    def replaced(self, at: np.ndarray, word: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """Hashes of the words with ``letter`` instead of the one ``at``."""
        values = self.hasher.values
        return self.hashes[word] + (values[letter] - values[self.data[at]]) * self.hasher.up[at - self.starts[word]]


def _edits(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Hash, length, word, place and new letter (0: none) of edits that name each pair of words once.

    A letter is only replaced by later ones, and of equal letters in a row only
    the first is left out.
    """
    letters = np.frombuffer(LETTERS.encode("latin-1"), np.uint8)
    owner = np.repeat(np.arange(len(words.lengths)), words.lengths)
    repeated = np.zeros(len(words.data), bool)
    repeated[1:] = (words.data[1:] == words.data[:-1]) & (owner[1:] == owner[:-1])
    for low in range(0, len(words.data), LETTERS_AT_ONCE):
        at = np.arange(low, min(low + LETTERS_AT_ONCE, len(words.data)))
        out = at[~repeated[at]]
        yield words.left_out(out, owner[out]), words.lengths[owner[out]] - 1, owner[out], out, np.zeros(len(out), np.uint8)
        row, column = np.nonzero(letters > words.data[at][:, None])
        at, letter = at[row], letters[column]
        yield words.replaced(at, owner[at], letter), words.lengths[owner[at]], owner[at], at, letter


def _filter_blocks(vocabulary: DataFrame, filters: Filters) -> DataFrame:
    """``block`` and ``bits`` of all filters, put together by Spark."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            words = Words(batch.column(0).to_pylist(), hasher)
            block, bits = filters.places(words.hashes, words.lengths)
            yield pa.RecordBatch.from_arrays([pa.array(block.view(np.int64)), pa.array(bits.view(np.int64))], ["block", "bits"])

    places = vocabulary.select("word").mapInArrow(work, "block long, bits long")
    return places.groupBy("block").agg(F.bit_or("bits").alias("bits"))


def _likely_neighbours(vocabulary: DataFrame, filters: Filters, blocks: DataFrame, low: int) -> DataFrame:
    """``word``, ``n`` and ``other``, an edit that the filters from block ``low`` on take for a word."""
    spark = vocabulary.sparkSession
    part = blocks.where(F.col("block").between(low, low + BLOCKS_AT_ONCE - 1)).toArrow()
    found = np.zeros(min(BLOCKS_AT_ONCE, filters.blocks - low), np.uint64)
    found[part["block"].to_numpy() - low] = part["bits"].to_numpy().view(np.uint64)
    sent = spark.sparkContext.broadcast(found)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, table = SpanHasher(), sent.value
        for batch in batches:
            texts = batch.column(0).to_pylist()
            words = Words(texts, hasher)
            for hashes, lengths, owner, at, letter in _edits(words):
                block, bits = filters.places(hashes, lengths)
                block = block.view(np.int64) - low
                inside = (block >= 0) & (block < len(table))
                hit = np.flatnonzero(inside & (table[np.where(inside, block, 0)] & bits == bits))
                owner, place = owner[hit], at[hit] - words.starts[owner[hit]]
                other = [texts[w][:p] + (chr(c) if c else "") + texts[w][p + 1 :] for w, p, c in zip(owner.tolist(), place.tolist(), letter[hit].tolist())]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), batch.column(1).take(pa.array(owner)), pa.array(other, pa.string())], ["word", "n", "other"])

    return vocabulary.select(F.col("word"), F.col("n")).mapInArrow(work, "word string, n long, other string")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n``, ``other`` and ``other_n`` for every pair of words that one inserted, deleted or replaced letter tells apart, once."""
    length = F.least(F.char_length("word"), F.lit(LONGEST)).alias("length")
    filters = Filters({r.length: r.n for r in vocabulary.groupBy(length).agg(F.count("*").alias("n")).collect()})
    spark = vocabulary.sparkSession
    blocks = written(spark, _filter_blocks(vocabulary, filters), "filter-blocks")
    likely = None
    for low in range(0, filters.blocks, BLOCKS_AT_ONCE):
        some = _likely_neighbours(vocabulary, filters, blocks, low)
        likely = some if likely is None else likely.union(some)
    return likely.join(vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other").select("word", "n", "other", "other_n")


def _follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that starts at each word.

    Every step doubles the distance covered. A form is at least twice as common
    as its word, so a chain has fewer than 64 words and six steps are enough.
    """
    spark = forms.sparkSession
    roots = written(spark, forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(spark, roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if not roots.where("moved").limit(1).count():
            return roots.select("word", "root")


def spelling_variants(texts: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3, min_ratio: int = 2) -> DataFrame:
    """One row per word of ``texts``: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words are runs of letters, A-Z in lower case, with at least ``min_length``
    letters and ``min_count`` occurrences (``n``). Two are near if they differ
    by one letter inserted, deleted or replaced. A word's form is its commonest
    near word, the first in code point order among equals, provided that it is
    ``min_ratio`` times as common (2 at least); otherwise null. ``root`` is where following the
    forms ends, the word itself if it has none.

    Null and empty texts have no words, repeated rows count again, and other
    columns are not read. Words of any length are compared whole.
    """
    if min_ratio < 2:
        raise ValueError("min_ratio must be 2 or more, or forms could lead in a circle")
    spark = texts.sparkSession
    vocabulary = written(spark, count_words(texts, text, min_length, min_count), "vocabulary")
    pairs = near_words(vocabulary).select(F.explode(F.array(
        F.struct("word", "n", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")),
    )).alias("pair")).select("pair.*")
    alone = vocabulary.select("word", "n", F.lit(None).cast("string").alias("other"), F.lit(None).cast("long").alias("other_n"))
    nearest = F.min(F.when(F.col("other").isNotNull(), F.struct(-F.col("other_n"), "other"))).alias("nearest")
    grouped = pairs.unionByName(alone).groupBy("word").agg(F.max("n").alias("n"), F.count("other").alias("n_near"), nearest)
    has_form = -F.col("nearest.col1") >= min_ratio * F.col("n")
    words = written(spark, grouped.select(
        "word", "n", "n_near", F.when(has_form, F.col("nearest.other")).alias("form"), F.when(has_form, -F.col("nearest.col1")).alias("form_n")
    ), "spellings")
    roots = _follow(words.where("form is not null"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
