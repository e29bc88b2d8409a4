"""From raw documents to token ids for training a language model.

Each stage reads the table that the one before it wrote, so a stage that fails
can be run again alone, and lost executors cost no more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.components import written
from tessera.llm.leaks import without_leaks
from tessera.llm.nearcopies import one_of_each_group
from tessera.llm.pieces import encode_texts
from tessera.llm.quality import keep_good_texts
from tessera.llm.secrets import mask_secrets
from tessera.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that fail the base limits or the rules learned from the labels."""
    return keep_good_texts(docs, read_table(spark, base, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word sequences."""
    return one_of_each_group(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that have a passage of a benchmark item."""
    return without_leaks(docs, read_table(spark, base, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace passwords, keys and tokens by a mark."""
    return mask_secrets(docs)


def piece_ids(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Encode the texts with the SentencePiece model in ``$TOKENIZER_DIR``."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), ["doc_id", "lang", "source"])


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("benchmark leaks", benchmark_leaks),
    ("secrets", secrets),
    ("piece ids", piece_ids),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents in ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, base), name.replace(" ", "-"))
    return docs
