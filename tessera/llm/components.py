"""Connected components of links between documents, by joins and aggregates only."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_path


#: Whether Spark removes the shuffle files of a job when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside leave no shuffle files, for results that are stored and so never read them again."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


#: For each open ``tables_removed``, from the outermost, the tables to remove.
_MADE: ContextVar[tuple[list[str], ...]] = ContextVar("made", default=())


@contextmanager
def tables_removed(spark: SparkSession) -> Iterator[None]:
    """Tables that ``written`` stores inside are removed at the end, but for those that it is told to keep."""
    made: list[str] = []
    outer = _MADE.set((*_MADE.get(), made))
    try:
        yield
    finally:
        _MADE.reset(outer)
        for path in made:
            table = spark._jvm.org.apache.hadoop.fs.Path(path)
            table.getFileSystem(spark._jsc.hadoopConfiguration()).delete(table, True)


@contextmanager
def brief_table(spark: SparkSession, name: str) -> Iterator[str]:
    """A new path for a table that is removed at the end, while those that ``written`` stores inside stay."""
    path = work_path(spark, name)
    try:
        yield path
    finally:
        table = spark._jvm.org.apache.hadoop.fs.Path(path)
        table.getFileSystem(spark._jsc.hadoopConfiguration()).delete(table, True)


def table_path(spark: SparkSession, name: str, keep: bool = False) -> str:
    """A new path for a table, which the innermost ``tables_removed`` removes, or with ``keep`` the one around that."""
    path = work_path(spark, name)
    for made in _MADE.get()[: -1 if keep else None][-1:]:
        made.append(path)
    return path


def written(spark: SparkSession, df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """``df`` as a table in the session's shared work folder, so that lost executors cost nothing that was done before.

    With ``keep`` it outlives the innermost ``tables_removed``, but not one around that.
    """
    path = table_path(spark, name, keep)
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column."""
    while name in df.columns:
        name += "_"
    return name


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that its links lead to, for every node of ``links`` (``a``, ``b``).

    Every step ties each node's larger neighbours to its smallest one, then does
    the same with its smaller neighbours, until all nodes hang on the smallest of
    their component. No component is ever gathered in one place, and the number
    of links never grows.
    """
    spark = links.sparkSession
    with tables_removed(spark):
        edges = written(spark, _tied_to_smallest(links), "links", keep=True)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _tied_to_smallest(links: DataFrame) -> DataFrame:
    """``a``, a node, and ``b``, the smallest one of its component, for all nodes but the smallest ones."""
    spark = links.sparkSession
    ordered = F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")
    edges = written(spark, links.where("a != b").select(*ordered).distinct(), "links")
    state = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _least_neighbour(both).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = _least_neighbour(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        edges = written(spark, small.union(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
