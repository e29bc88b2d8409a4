"""SentencePiece encoding and decoding of whole texts, in batches of words of equal length.

All words of a length advance together, one character at a time, as in Viterbi
decoding. At each position the substrings that end there are looked up by hash
among the sorted pieces, and the best piece's length is stored as backpointer.

The models read here are of the BPE type, whose result isn't the path with the
largest sum of scores: it is what merging neighbours in order of score leads to.
That result has one last piece for every prefix of a word, and a piece can follow
another only if merging would never have joined text across the border between
them. So a path's value is whether all its neighbours are compatible in this
sense, and among the compatible pieces the longest is taken.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.textbytes import TextSlice, map_texts, mix
from tessera.sources.tables import read_table

SPACE = "▁"
#: Characters of words that a task remembers before it starts afresh.
HELD_CHARS = 1 << 22
#: Substrings looked up at once.
LOOKUPS = 1 << 18
NEVER = np.int64(1) << 40
#: Characters of a word from which it is cut into overlapping windows, and of a window at first.
LONG_WORD = 512
FILTER_BITS = 1 << 20


class PieceModel(NamedTuple):
    """Pieces numbered by rank: 0 is any unknown character, then single characters, then merged pieces, first merged first.

    ``left`` and ``right`` are the two parts that a merged piece comes from.
    """

    ids: np.ndarray
    keys: np.ndarray
    ranks: np.ndarray
    filter: np.ndarray
    longest: int
    singles: int
    left: np.ndarray
    right: np.ndarray
    merges: np.ndarray
    merged: np.ndarray
    byte_ids: np.ndarray
    unknown: int
    texts: list[bytes]


def load_pieces(path: str) -> PieceModel:
    """Read a SentencePiece file of the BPE type without a normaliser."""
    from sentencepiece import sentencepiece_model_pb2

    with open(path, "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    options = model.normalizer_spec
    if model.trainer_spec.model_type != 2 or options.precompiled_charsmap or options.remove_extra_whitespaces or not options.add_dummy_prefix:
        raise ValueError("only BPE models that leave the text as it is, with a space put before it, can be used")
    normal = sorted((len(p.piece) > 1, -p.score, k) for k, p in enumerate(model.pieces) if p.type == 1)
    names = ["", *(model.pieces[k].piece for *_, k in normal)]
    singles = 1 + sum(not merged for merged, *_ in normal)
    if any(re.search(f"[^{SPACE}]{SPACE}|\n.|.\n", name) for name in names):
        raise ValueError("pieces that join words or lines can't be used")
    rank = {name: k for k, name in enumerate(names)}
    left, right = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
    usable = np.ones(len(names), bool)
    for k in range(singles, len(names)):
        parts = [rank.get(c, 0) for c in names[k]]
        while len(parts) > 1:
            joined = [rank.get(names[a] + names[b], NEVER) if a and b else NEVER for a, b in zip(parts, parts[1:])]
            at = min(range(len(joined)), key=joined.__getitem__)
            if joined[at] == NEVER:
                break
            left[k], right[k] = parts[at : at + 2]
            parts[at : at + 2] = [joined[at]]
        usable[k] = parts == [k]
    pairs = {(rank[name[:c]], rank[name[c:]]): k for k, name in enumerate(names) for c in range(1, len(name)) if name[:c] in rank and name[c:] in rank}
    codes = np.array([a * len(names) + b for a, b in pairs] or [-1], np.int64)
    order = np.argsort(codes)
    known = [k for k in range(1, len(names)) if usable[k]]
    keys = np.array([_hash(np.array([list(map(ord, names[k]))], np.uint64))[0] for k in known], np.uint64)
    by_key = np.argsort(keys)
    byte_ids = np.full(256, -1, np.int64)
    texts = []
    unknown = 0
    for k, p in enumerate(model.pieces):
        unknown = k if p.type == 2 else unknown
        if p.type == 6:
            byte_ids[int(p.piece[1:-1], 16)] = k
        texts.append(bytes([int(p.piece[1:-1], 16)]) if p.type == 6 else b"" if p.type in (2, 3) else p.piece.replace(SPACE, " ").encode())
    bits = np.zeros(FILTER_BITS, bool)
    bits[keys & np.uint64(FILTER_BITS - 1)] = True
    return PieceModel(
        np.array([0, *(k for *_, k in normal)]), keys[by_key], np.array(known, np.int64)[by_key], bits, max(map(len, names)), singles, left, right,
        codes[order], np.array(list(pairs.values()) or [0], np.int64)[order], byte_ids, unknown, texts,
    )


def _hash(characters: np.ndarray) -> np.ndarray:
    out = np.zeros(len(characters), np.uint64)
    for column in characters.T:
        out = mix(out + column + np.uint64(0x9E3779B97F4A7C15))
    return out


class PieceEncoder:
    """Encodes and decodes texts under one model, remembering the words of earlier ones."""

    unit = re.compile(rf"\n|[ {SPACE}]*[^ {SPACE}\n]+|[ {SPACE}]+")

    def __init__(self, model: PieceModel) -> None:
        self.model, self.known, self.held = model, {}, 0

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between pieces ``a`` and ``b`` alone.

        Undo merges on both sides, latest first. The border would have been merged
        if, at any time, joining what stood next to it ranked before the merge that
        was made instead; of two equal merges the left one comes first.
        """
        m = self.model
        fine, limit = np.ones(len(a), bool), np.full(len(a), NEVER)
        at = np.arange(len(a))
        while len(at):
            code = a * len(m.left) + b
            place = np.minimum(np.searchsorted(m.merges, code), len(m.merges) - 1)
            joined = np.where(m.merges[place] == code, m.merged[place], NEVER)
            fine[at[joined < limit]] = False
            on = (joined >= limit) | (limit == NEVER) & (joined == NEVER)
            on &= np.maximum(a, b) >= m.singles
            at, a, b = at[on], a[on], b[on]
            undo_left = a > b
            limit = np.where(undo_left, a, b + 1)
            a, b = np.where(undo_left, m.right[a], a), np.where(undo_left, b, m.left[b])
        return fine

    def _paths(self, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For words of equal length: at each position the last piece of the text so far, and its length."""
        m, (words, n) = self.model, characters.shape
        last, back = np.zeros((words, n + 1), np.int64), np.ones((words, n + 1), np.int64)
        # The hash of the substring from each start, one character longer in each step of the inner loop.
        for end in range(1, n + 1):
            open_ = np.arange(words)
            for length in range(min(end, m.longest), 0, -1):
                key = self._keys[length][open_, end - length]
                hit = np.flatnonzero(m.filter[key & np.uint64(FILTER_BITS - 1)])
                place = np.minimum(np.searchsorted(m.keys, key[hit]), len(m.keys) - 1)
                found = m.keys[place] == key[hit]
                hit, piece = hit[found], m.ranks[place[found]]
                if length < end and len(hit):
                    fits = self.compatible(last[open_[hit], end - length], piece)
                    hit, piece = hit[fits], piece[fits]
                last[open_[hit], end], back[open_[hit], end] = piece, length
                open_ = np.delete(open_, hit)
                if not len(open_):
                    break
        return last, back

    def _cut(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A row for each word, all equally long: its pieces after as many -1 as fill the row, and their lengths."""
        m, n = self.model, len(words[0])
        characters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), n).astype(np.uint64)
        running = np.zeros((len(words), n), np.uint64)
        self._keys = {}
        for length in range(1, min(n, m.longest) + 1):
            running = mix(running[:, : n - length + 1] + characters[:, length - 1 :] + np.uint64(0x9E3779B97F4A7C15))
            self._keys[length] = running
        last, back = self._paths(characters)
        at, pieces, lengths, row = np.full(len(words), n), [], [], np.arange(len(words))
        while at.any():
            pieces.append(np.where(at > 0, last[row, at], -1))
            lengths.append(np.where(at > 0, back[row, at], 0))
            at -= lengths[-1]
        return np.array(pieces)[::-1].T, np.array(lengths)[::-1].T

    def _encode_equal(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as the bytes of 32-bit numbers."""
        m = self.model
        table, _ = self._cut(words)
        used = table >= 0
        raw, ends = m.ids[table[used]].astype(np.int32).tobytes(), 4 * np.cumsum(used.sum(axis=1))
        out = [raw[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]
        for k in np.flatnonzero((table == 0).any(axis=1)):
            out[k] = np.array(self._with_bytes(words[k], table[k][used[k]]), np.int32).tobytes()
        return out

    def _windows(self, word: str, start: int, window: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Pieces, begins and ends of windows of ``word`` from ``start`` to its end, each a quarter over the next one."""
        starts = range(start, max(len(word) - window // 4, start + 1), window - window // 4)
        whole = sum(s + window <= len(word) for s in starts)
        step = max(LOOKUPS // window, 1)
        for part in [*(starts[k : min(k + step, whole)] for k in range(0, whole, step)), starts[whole:]]:
            if part:
                for begin, table, lengths in zip(part, *self._cut([word[s : s + window] for s in part])):
                    used = table >= 0
                    ends = begin + np.cumsum(lengths[used])
                    yield table[used], ends - lengths[used], ends

    def _encode_long(self, word: str, window: int) -> bytes:
        """The same for one long word, cut into overlapping windows that advance together.

        Pieces are right if each fits its neighbour. So where two windows have a piece in
        common, the first one's pieces up to it and the second one's after it are right
        as well. If two windows have none, as in a ruled line, the windows from there on
        are moved to where a piece begins, and if that fails all are made twice as long.
        """
        if window >= len(word):
            return self._encode_equal([word])[0]
        windows, out, moved = self._windows(word, 0, window), [], False
        ranks, begins, ends = next(windows)
        while ends[-1] < len(word):
            new, new_begins, new_ends = next(windows)
            own = np.flatnonzero(np.isin(begins, new_begins) & np.isin(ends, new_ends))
            other = np.searchsorted(new_begins, begins[own])
            same = np.flatnonzero(new_ends[other] == ends[own])
            if len(same):
                out.append(ranks[: own[same[0]]])
                ranks, begins, ends = (x[other[same[0]] :] for x in (new, new_begins, new_ends))
            elif moved:
                return self._encode_long(word, 2 * window)
            else:
                windows, moved = self._windows(word, int(begins[begins >= new_begins[0]][0]), window), True
        found = np.concatenate([*out, ranks])
        return (self.model.ids[found] if found.all() else np.array(self._with_bytes(word, found))).astype(np.int32).tobytes()

    def _with_bytes(self, word: str, ranks: np.ndarray) -> list[int]:
        """Ids of a word that has unknown characters: their bytes, or the unknown piece if the model has no bytes."""
        m, ids, at = self.model, [], 0
        for rank in ranks:
            if rank:
                ids.append(int(m.ids[rank]))
                at += len(m.texts[ids[-1]].decode())
            else:
                codes = [int(m.byte_ids[b]) for b in word[at].encode()]
                ids += codes if min(codes) >= 0 else [m.unknown]
                at += 1
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; an empty text has none."""
        if self.held > HELD_CHARS:
            self.known, self.held = {}, 0
        units = [self.unit.findall(" " + t) if t else [] for t in texts]
        by_length: dict[int, list[str]] = {}
        for u in dict.fromkeys(chain.from_iterable(units)):
            if u not in self.known:
                by_length.setdefault(len(u), []).append(u)
        for length, words in by_length.items():
            self.held += length * len(words)
            if length > LONG_WORD:
                window = max(LONG_WORD, 8 * self.model.longest)
                self.known.update((w, self._encode_long(w.replace(" ", SPACE), window)) for w in words)
                continue
            step = max(LOOKUPS // length, 1)
            for first in range(0, len(words), step):
                part = words[first : first + step]
                self.known.update(zip(part, self._encode_equal([w.replace(" ", SPACE) for w in part])))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32) for own in units]

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded."""
        return b"".join(map(self.model.texts.__getitem__, ids))[1:].decode(errors="replace")


def encode_texts(docs: DataFrame, model: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep``, ``piece_ids``, ``n_pieces`` and ``restored`` for every row.

    ``model`` is the path of a SentencePiece file that this process can read; the
    tasks get its contents. The ids are those of the ``sentencepiece`` library
    without begin and end. ``restored`` says whether decoding them gives the text
    back, which fails only where a text has the character that stands for a space
    in pieces. A null text counts as empty and has no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model))

    def start():
        encoder = PieceEncoder(shared.value)

        def encode(part: TextSlice) -> dict:
            texts = [part.data[a:b].tobytes().decode() for a, b in zip(part.offsets, part.offsets[1:])]
            found = encoder.encode(texts)
            sizes = np.array([len(ids) for ids in found])
            flat = np.concatenate(found)
            return {
                "piece_ids": pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), flat),
                "n_pieces": sizes,
                "restored": np.array([encoder.decode(ids) == t for ids, t in zip(found, texts)]),
            }

        return encode

    return map_texts(docs, keep, text, "piece_ids array<int>, n_pieces long, restored boolean", start)


def run_piece_encoding(spark: SparkSession, base: str) -> DataFrame:
    """Every document as piece ids of the 32k BPE model in ``$TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(read_table(spark, base, "documents"), path, ["doc_id"])
