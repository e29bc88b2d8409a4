"""Language-model scores: a log-bilinear model over word classes, trained with noise-contrastive estimation.

A token is a word in lower case, or the end of a text. The most frequent words
form classes of their own; the other words share classes by their last two
bytes. The model gives the probability of the next class after the class before
it as the softmax of ``context vector . class vector + bias``. Inside a shared
class a word has the probability ``(count + 1) / (all counts + distinct words
+ 1)``, and one unseen word takes what is left. So the probabilities of all
tokens after a context add up to one.

All counts cover every training text. Each task sums up its own rows before
anything is shuffled. The most frequent words' counts, a bounded number, are
sent to every task; rarer words are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.textbytes import SpanHasher, TextSlice, lower_ascii, map_texts, text_slices, word_bounds
from tessera.session import work_path
from tessera.sources.tables import read_table

#: Words with a class of their own, classes that rarer words share, length of a vector.
OWN_CLASSES, SHARED_CLASSES, DIMENSIONS = 512, 256, 32
#: Words whose counts every task holds, at 16 bytes each.
HEAD_WORDS = 1 << 18
#: Distinct words that a counting task holds before it passes them on.
HELD_WORDS = 1 << 20
END = np.uint64(0)


class LogBilinear(NamedTuple):
    """Vectors of the classes as context (the last one is the start of a text) and as prediction, and biases."""

    context: np.ndarray
    predicted: np.ndarray
    bias: np.ndarray

    def log_probabilities(self) -> np.ndarray:
        """``[context, class]``, natural logarithms; every row's probabilities add up to one."""
        scores = self.context @ self.predicted.T + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


class Vocabulary(NamedTuple):
    """What scoring tasks hold: the words with own classes, the head's counts, and the size of each shared class."""

    own: np.ndarray
    head: np.ndarray
    head_counts: np.ndarray
    shared_size: np.ndarray


def _tokens(part: TextSlice, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and shared class of each token of each row, and where the rows' tokens begin."""
    data = lower_ascii(part.data)
    starts, ends, edges = word_bounds(data, part.offsets)
    hashes = np.maximum(hasher.spans(hasher.prefix(data), starts, ends), np.uint64(1))
    suffix = (data[ends - 1].astype(np.int32) * 31 + data[np.maximum(ends - 2, starts)] * 7) % SHARED_CLASSES
    rows = np.arange(len(part.offsets) - 1)
    words = np.ones(len(hashes) + len(rows), bool)
    words[edges[1:] + rows] = False
    out, shared = np.full(len(words), END), np.zeros(len(words), np.int32)
    out[words], shared[words] = hashes, suffix
    return out, shared, edges + np.arange(len(edges))


def _classes(hashes: np.ndarray, shared: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Class 0 is the end of a text; then come the words of ``own``, which is sorted, then the shared classes."""
    at = np.searchsorted(own, hashes)
    found = at < len(own)
    found[found] = own[at[found]] == hashes[found]
    return np.where(hashes == END, 0, np.where(found, 1 + at, 1 + len(own) + shared))


def count_tokens(texts: DataFrame, text: str) -> DataFrame:
    """``word`` (a 64-bit hash), ``shared`` and ``n`` for every distinct token of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = SpanHasher(), [], 0

        def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            words, shared, n = map(np.concatenate, zip(*held))
            words, first, inverse = np.unique(words, return_index=True, return_inverse=True)
            return words, shared[first], np.bincount(inverse, n).astype(np.int64)

        def passed() -> pa.RecordBatch:
            words, shared, n = merged()
            return pa.RecordBatch.from_pydict({"word": words.view(np.int64), "shared": shared, "n": n})

        for batch in batches:
            for part in text_slices(batch.column(0)):
                hashes, shared, _ = _tokens(part, hasher)
                words, first, n = np.unique(hashes, return_index=True, return_counts=True)
                held.append((words, shared[first], n))
                size += len(words)
                if size > HELD_WORDS:
                    held = [merged()]
                    size = len(held[0][0])
                    if size > HELD_WORDS // 2:
                        yield passed()
                        held, size = [], 0
        if held:
            yield passed()

    counted = texts.select(F.col(text).cast("string")).mapInArrow(count, "word long, shared int, n long")
    return counted.groupBy("word").agg(F.first("shared").alias("shared"), F.sum("n").alias("n"))


def count_class_pairs(texts: DataFrame, text: str, own: np.ndarray) -> np.ndarray:
    """How often each class follows each context over all texts: ``[context, class]``."""
    classes = 1 + len(own) + SHARED_CLASSES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = SpanHasher(), np.zeros((classes + 1) * classes, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                hashes, shared, edges = _tokens(part, hasher)
                now = _classes(hashes, shared, own)
                before = np.concatenate(([classes], now[:-1]))
                before[edges[:-1]] = classes
                total += np.bincount(before * classes + now, minlength=len(total))
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": pair, "n": total[pair]})

    found = texts.select(F.col(text).cast("string")).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros((classes + 1) * classes)
    out[found["pair"].to_numpy(int)] = found["n"]
    return out.reshape(classes + 1, classes)


def fit_log_bilinear(pairs: np.ndarray, steps: int = 200, noise: float = 20.0, rate: float = 0.03, seed: int = 7) -> LogBilinear:
    """Noise-contrastive estimation on class pair counts.

    The model learns to tell each observed pair from ``noise`` pairs whose class
    is drawn without looking at the context. As the classes are few, the
    objective is taken over all noise pairs by their probability instead of over
    drawn ones, in matrix products. Steps follow Adam.
    """
    total = max(pairs.sum(), 1.0)
    unigram = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * pairs.shape[1])
    seen = (pairs / total).astype(np.float32)
    drawn = (noise * seen.sum(axis=1, keepdims=True) * unigram).astype(np.float32)
    offset = np.log(noise * unigram).astype(np.float32)
    random = np.random.default_rng(seed)
    model = [random.normal(0, 0.1, (n, DIMENSIONS)).astype(np.float32) for n in pairs.shape] + [np.log(unigram).astype(np.float32)]
    first, second = [np.zeros_like(p) for p in model], [np.zeros_like(p) for p in model]
    for step in range(1, steps + 1):
        context, predicted, bias = model
        real = 1 / (1 + np.exp(np.clip(offset - context @ predicted.T - bias, -60, 60)))
        slope = seen * (1 - real) - drawn * real
        for k, g in enumerate((slope @ predicted, slope.T @ context, slope.sum(axis=0))):
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            pace = rate * (1 - step / (steps + 1))
            model[k] = model[k] + pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-12)
    return LogBilinear(*model)


def score_texts(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text of ``docs`` under a model of the texts of ``training``.

    Per row of ``docs``: ``key``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under token
    counts with one added to each) and ``score`` (that of the model). A null or
    empty text is a text of one token, its end. Rows that repeat a key are scored
    one by one. Without training texts every token is unknown.
    """
    spark = docs.sparkSession
    vocabulary = spark.read.schema("word long, shared int, n long").parquet(_written(spark, count_tokens(training, text), "token-counts"))
    size = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    step = F.floor(F.log2("n") * 16)
    steps = vocabulary.where("word != 0").groupBy(step.alias("step")).count().orderBy(F.desc("step")).toPandas()
    fitting = steps["step"][steps["count"].cumsum() <= HEAD_WORDS]
    head = vocabulary.where("word != 0").where(step >= (int(fitting.min()) if len(fitting) else 1 << 20)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    words, counts = head["word"].to_numpy(np.int64).view(np.uint64), head["n"].to_numpy(np.int64)
    own = np.sort(words[:OWN_CLASSES])
    shared_size = np.ones(SHARED_CLASSES)
    outside = vocabulary.where("word != 0").groupBy("shared").agg((F.sum("n") + F.count("*")).alias("size")).toPandas()
    np.add.at(shared_size, outside["shared"].to_numpy(int), outside["size"].to_numpy(float))
    np.subtract.at(shared_size, head["shared"].to_numpy(int)[:OWN_CLASSES], counts[:OWN_CLASSES] + 1.0)
    order = np.argsort(words)
    ends = int(vocabulary.where("word = 0").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    model = fit_log_bilinear(count_class_pairs(training, text, own))
    shared = spark.sparkContext.broadcast((model, Vocabulary(own, words[order], counts[order], shared_size)))

    def start():
        hasher, (model, known) = SpanHasher(), shared.value
        table = (model.log_probabilities() / np.log(10)).astype(np.float64)
        classes = table.shape[1]
        inside = np.concatenate((np.zeros(1 + len(known.own)), -np.log10(known.shared_size)))
        log_count = np.log10(known.head_counts + 1.0)

        def score(part: TextSlice) -> dict:
            hashes, suffix, edges = _tokens(part, hasher)
            now = _classes(hashes, suffix, known.own)
            before = np.concatenate(([classes], now[:-1]))
            before[edges[:-1]] = classes
            distinct, inverse = np.unique(hashes, return_inverse=True)
            at = np.minimum(np.searchsorted(known.head, distinct), max(len(known.head) - 1, 0))
            in_head = known.head[at] == distinct if len(known.head) else np.zeros(len(distinct), bool)
            logs = np.where(in_head, log_count[at], 0.0) if len(known.head) else np.zeros(len(distinct))
            logs[distinct == END] = np.log10(ends + 1.0)
            rare = ~(in_head | (distinct == END))[inverse]
            logs = logs[inverse]
            model_log = table[before, now] + inside[now] + np.where(now > len(known.own), logs, 0.0)
            begins = edges[:-1]
            n_rare = np.add.reduceat(rare.astype(np.int64), begins)
            tokens = np.diff(edges)
            return {
                "n_tokens": tokens,
                "n_head": tokens - n_rare - (ends == 0),
                "base_log": np.add.reduceat(logs, begins),
                "model_log": np.add.reduceat(model_log, begins),
                "rare": pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(n_rare))).astype(np.int32), hashes[rare].view(np.int64)),
            }

        return score

    fields = "n_tokens long, n_head long, base_log double, model_log double, rare array<long>"
    scored = map_texts(docs, [key], text, fields, start).withColumn("_row", F.monotonically_increasing_id())
    scored = spark.read.parquet(_written(spark, scored, "scored-texts"))
    rare = scored.select("_row", F.explode("rare").alias("word")).join(vocabulary.select("word", "n"), "word")
    rare = rare.groupBy("_row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    some = lambda c: F.coalesce(F.col(c), F.lit(0))
    return scored.join(rare, "_row", "left").select(
        key,
        "n_tokens",
        (F.col("n_head") + some("n_rare")).alias("n_known"),
        F.lit(int(size[0])).cast("long").alias("train_tokens"),
        (F.col("base_log") + some("rare_log") - F.col("n_tokens") * float(np.log10(size[0] + size[1] + 1.0))).alias("base_score"),
        (F.col("model_log") + some("rare_log")).alias("score"),
    )


def _written(spark: SparkSession, df: DataFrame, name: str) -> str:
    path = work_path(spark, name)
    df.write.parquet(path)
    return path


def run_text_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document; those whose ``crc32(doc_id) % 7`` is 2 are held out of training."""
    docs = read_table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
