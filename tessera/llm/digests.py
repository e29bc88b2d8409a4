"""Exact duplicates of texts, found with an index of digests that lasts from one delivery to the next.

The index is a table with one row per distinct text: the SHA-256 digest of the
text without white space, and the key of the document that stayed. It is
bucketed and sorted by digest, so a delivery is compared with everything seen
before by a sort-merge anti-join that moves only the delivery's digests, 32
bytes a text. What the index does not know yet is appended to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import written
from tessera.session import work_path
from tessera.sources.sinks import create_bucketed_table
from tessera.sources.tables import read_table

#: Texts that differ only in these characters are equal.
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
#: A group with more than one in so many of all rows is joined by broadcast; there are fewer such groups than this.
LARGE_SHARE = 1000


def open_index(spark: SparkSession, name: str, path: str, key_type: str = "bigint", buckets: int | None = None) -> str:
    """Make the index stored at ``path`` known to the session as table ``name``; an index that isn't there yet starts empty.

    ``buckets`` is fixed when the index is made (default: the number of shuffle
    partitions). Choose it so that a bucket's digests fit a task's memory.
    """
    create_bucketed_table(spark, name, f"digest BINARY, keep_id {key_type}", "digest", path, buckets)
    return name


def add_delivery(docs: DataFrame, index: str, key: str = "doc_id", text: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Which rows of ``docs`` stay, given all deliveries that the index has seen; then add the new texts to the index.

    Returns one row per row of ``docs``: ``key``, the columns named in
    ``carry``, ``keep_id`` (key of the document that stays), ``group_size``
    (rows of this delivery with an equal text), ``kept`` and ``text_sha256``.
    Of equal texts that are new, the row with the most code points stays, then
    the smallest key; a text known from an earlier delivery stays where it was,
    so delivering a table twice keeps nothing of the second copy.

    A null text counts as empty. A null key comes after all others. Of rows
    that are equal in everything, one stays. Columns that are neither named nor
    carried are not read.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = written(spark, docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key).alias("id"),
        F.struct(*[F.col(c) for c in (key, *carry)]).alias("own"),
        F.unhex(F.sha2(F.regexp_replace(body, WHITE_SPACE, ""), 256)).alias("digest"),
        F.char_length(body).alias("chars"),
    ), "digests")

    first = F.min(F.struct(-F.col("chars"), F.col("id").isNull(), "id", "row")).alias("first")
    groups = written(spark, rows.groupBy("digest").agg(first, F.count("*").alias("group_size")), "digest-groups")
    known = spark.table(index)
    new = written(spark, groups.join(known.hint("merge"), "digest", "left_anti").select("digest", "group_size", F.col("first.id").alias("keep_id"), F.col("first.row").alias("keep_row")), "new-digests")
    old = groups.join(known.hint("merge"), "digest").select("digest", "group_size", "keep_id", F.lit(None).cast("long").alias("keep_row"))
    outcome = new.union(old)

    # Rows of a text that many documents share stay where they are; the others meet their group by digest.
    is_large = F.col("group_size") * LARGE_SHARE > rows.count()
    large = F.broadcast(outcome.where(is_large))
    joined = rows.join(large, "digest").unionByName(
        rows.join(F.broadcast(groups.where(is_large).select("digest")), "digest", "left_anti").join(outcome.where(~is_large), "digest")
    )
    decided = written(spark, joined.select(
        "own.*", "keep_id", "group_size", F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    ), "exact-copies")
    # Last, so that a delivery that fails earlier can simply be repeated.
    new.select("digest", "keep_id").write.insertInto(index)
    return decided


def run_exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Exact copies among all documents in ``base``, as the first delivery to an index of their own."""
    index = open_index(spark, f"digest_index_{uuid.uuid4().hex}", work_path(spark, "digest-index"))
    return add_delivery(read_table(spark, base, "documents"), index)
