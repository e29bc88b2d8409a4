"""Exact token counts of whole texts, however long, under a byte-level BPE tokenizer.

A huge text is encoded in chunks that overlap. Both encodings of an overlap are
searched for a common token boundary at which the rest of the text is certain to
be encoded the same way from either side, and the counts are spliced there. If an
overlap has none, it is widened.

Such a boundary lies between a character that isn't white space and a space or
line break: the tokenizer's split pattern never joins the two, and looks only
ahead from there. A chunk, too, falls apart into segments at these places. A task
encodes each distinct segment once and remembers where its tokens end.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.textbytes import TextSlice, map_texts
from tessera.sources.tables import read_table

CHUNK_CHARS, OVERLAP_CHARS = 1 << 16, 1 << 9
#: Characters of segments that a task remembers before it starts afresh.
HELD_CHARS = 1 << 21


class ChunkEncoder:
    """Token ends of texts, by a ``tokenizers`` file."""

    segment = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
    #: White space after which a space doesn't begin a new segment.
    other_space = re.compile(r"[^\S \n]")

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, array] = {}
        self.held = 0

    def _segments(self, text: str) -> list[str]:
        return [text] if self.other_space.search(text) else self.segment.findall(text)

    def _learn(self, segments: list[str]) -> None:
        """Encode the segments that aren't known; a character of several tokens ends them all."""
        if self.held > HELD_CHARS:
            self.known, self.held = {}, 0
        new = [s for s in dict.fromkeys(segments) if s not in self.known]
        for first in range(0, len(new), 1024):
            part = new[first : first + 1024]
            for s, e in zip(part, self.tokenizer.encode_batch(part, add_special_tokens=False)):
                self.known[s] = array("q", [end for _, end in e.offsets])
                self.held += len(s)

    def ends(self, text: str) -> list[int]:
        """The end of every token, in order."""
        segments = self._segments(text)
        self._learn(segments)
        at, out = 0, []
        for s in segments:
            out += [at + end for end in self.known[s]]
            at += len(s)
        return out

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each of many texts of at most one chunk."""
        parts = [self._segments(t) for t in texts]
        self._learn(list(chain.from_iterable(parts)))
        return [sum(len(self.known[s]) for s in p) for p in parts]


def stable(text: str, at: int) -> bool:
    """Whether the text is encoded alike before and after ``at``, wherever the encoding began."""
    return 0 < at < len(text) and text[at] in " \n" and not text[at - 1].isspace()


def count_long(text: str, encoder: ChunkEncoder, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a text, from overlapping chunks that are spliced where both agree."""
    total, start = 0, 0
    ends, stop = encoder.ends(text[: chunk + overlap]), min(chunk + overlap, len(text))
    while stop < len(text):
        wide = overlap
        while True:
            begin = max(stop - wide, start + 1)
            following_stop = min(begin + chunk + wide, len(text))
            following = encoder.ends(text[begin:following_stop])
            common = {start + e for e in ends if start + e > begin} & {begin + e for e in following}
            splices = [p for p in common if p < stop and stable(text, p)]
            if splices:
                break
            wide *= 2
            stop = min(stop + wide, len(text))
            ends = encoder.ends(text[start:stop])
            if stop == len(text):
                return total + len(ends)
        at = min(splices)
        total += sum(start + e <= at for e in ends)
        ends = [begin + e - at for e in following if begin + e > at]
        start, stop = at, following_stop
    return total + len(ends)


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (of UTF-8) and ``n_tokens`` of every row.

    ``tokenizer`` is the path of a ``tokenizers`` file that every machine can
    read. Special tokens are not added; their names inside a text are treated as
    the library does by default. A null text counts as empty and has no tokens.
    """

    def start():
        encoder = ChunkEncoder(tokenizer)

        def count(part: TextSlice) -> dict:
            texts = [part.data[a:b].tobytes().decode() for a, b in zip(part.offsets, part.offsets[1:])]
            short = iter(encoder.counts([t for t in texts if len(t) <= CHUNK_CHARS]))
            return {
                "n_bytes": part.offsets[1:] - part.offsets[:-1],
                "n_tokens": [next(short) if len(t) <= CHUNK_CHARS else count_long(t, encoder) for t in texts],
            }

        return count

    return map_texts(docs, [key], text, "n_bytes long, n_tokens long", start)


def run_token_counts(spark: SparkSession, base: str, limit: int = 1024) -> DataFrame:
    """Tokens of every document under the 50k byte-level BPE in ``$TOKENIZER_DIR``, and whether they exceed ``limit``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(read_table(spark, base, "documents"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
