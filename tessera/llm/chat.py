"""Chat formatting: choose the best branches of reply trees and write each as one training text.

Messages point to the message that they answer. Self-joins that double their
reach each time find every message's ancestors, so a tree of depth d takes about
log2(d) joins. Branches, the ways from a first message to one without an answer,
are ranked by the sum of their messages' scores.

The template puts a turn of the assistant between ``<s>`` and ``</s>`` and any
other turn, after its role and a line break, between ``[INST]`` and ``[/INST]``.
Where a text itself has one of these marks, a backslash before the mark's last
character keeps it apart, one more than the text had there. Removing one
backslash from each such place gives the text back exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import work_path

ASSISTANT = "assistant"
_MARK = r"(</?s|\[/?INST)"
_TURN = r"(?s)(<s>.*?</s>|\[INST\].*?\[/INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _MARK + r"(\\*[>\]])", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _MARK + r"\\(\\*[>\]])", r"$1$2")


def format_turn(role: Column, text: Column) -> Column:
    """One marked turn. A role is URL-encoded, so that it never holds a line break or a mark."""
    other = F.concat(F.lit("[INST]"), F.url_encode(F.coalesce(role, F.lit(""))), F.lit("\n"), escape(text), F.lit("[/INST]"))
    return F.when(role == ASSISTANT, F.concat(F.lit("<s>"), escape(text), F.lit("</s>"))).otherwise(other)


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""

    def turn(t: Column) -> Column:
        said = t.startswith(F.lit("<s>"))
        inner = F.when(said, F.substring(t, F.lit(4), F.char_length(t) - 7)).otherwise(F.substring(t, F.lit(7), F.char_length(t) - 13))
        role = F.when(said, F.lit(ASSISTANT)).otherwise(F.url_decode(F.substring_index(inner, "\n", 1)))
        text = F.when(said, inner).otherwise(F.substring(inner, F.locate("\n", inner) + 1, F.char_length(inner)))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(1)), turn)


def text_under_mask(formatted: Column, mask: Column) -> Column:
    """The unescaped text of all spans (``start`` and ``length`` in code points) of a loss mask, in order."""
    return F.array_join(F.transform(mask, lambda m: unescape(F.substring(formatted, m["start"] + 1, m["length"]))), "")


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _joined(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``tree``, where null equals null, and on ``keys``."""
    other = {k: f"_right_{k}" for k in ["tree", *keys]}
    same = reduce(Column.__and__, (F.col(k) == F.col(other[k]) for k in keys), F.col("tree").eqNullSafe(F.col(other["tree"])))
    return left.join(right.withColumnsRenamed(other), same, how).drop(*other.values())


def best_branches(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """The messages of the ``branches`` best branches of every tree (None: of all branches).

    ``messages`` has ``tree``, ``message`` (unique within the tree), ``parent``
    and ``score``. The result has ``tree``, ``branch`` (1 is the best; equal
    scores go to the smaller last message), ``depth`` (from 0) and ``message``.
    A message whose parent is null or missing begins a tree of its own within
    ``tree``. Messages whose replies run in a circle have no first message and
    are left out. A null score counts as 0. Messages with a null ``tree`` belong to
    one tree, as in a grouping.
    """
    spark = messages.sparkSession
    nodes = messages.select("tree", "message", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    known = nodes.select("tree", F.col("message").alias("parent"), F.lit(True).alias("known"))
    sizes = nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    reach = _joined(_joined(nodes, known, ["parent"], "left"), sizes, [], "left").select(
        "tree", "message", F.when(F.col("known"), F.col("parent")).alias("up"), "score", F.lit(1).cast("long").alias("length"), F.coalesce("size", F.lit(1)).alias("size")
    )
    # Level k holds each message's ancestor 2**k steps up. A tree of n messages
    # leaves after the first level with 2**k >= n, so that only deep trees go on.
    levels = [_written(spark, reach, "replies")]
    done = []
    longest = levels[0].agg(F.coalesce(F.max("size"), F.lit(1))).first()[0]
    while 2 ** (len(levels) - 1) < longest and not levels[-1].where("up IS NOT NULL").isEmpty():
        steps = 2 ** (len(levels) - 1)
        done.append(levels[-1].where(F.col("size") <= steps))
        now = levels[-1].where(F.col("size") > steps)
        above = now.select("tree", F.col("message").alias("up"), F.col("up").alias("_up"), F.col("score").alias("_score"), F.col("length").alias("_length"))
        further = _joined(now.where("up IS NOT NULL"), above, ["up"]).select(
            "tree", "message", F.col("_up").alias("up"), (F.col("score") + F.col("_score")).alias("score"), (F.col("length") + F.col("_length")).alias("length"), "size"
        )
        levels.append(_written(spark, further.unionByName(now.where("up IS NULL")), "replies"))
    answered = levels[0].where("up IS NOT NULL").select("tree", F.col("up").alias("message")).distinct()
    totals = reduce(DataFrame.unionByName, done, levels[-1])
    ends = _joined(totals.where("up IS NULL"), answered, ["message"], "left_anti")
    if branches == 1:
        best = F.struct((-F.col("score")).alias("score"), "message", "length")
        chosen = ends.groupBy("tree").agg(F.min(best).alias("best")).select("tree", F.lit(1).alias("branch"), "best.message", "best.length")
    else:
        rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "message"))
        chosen = ends.select("tree", rank.alias("branch"), "message", "length")
        chosen = chosen if branches is None else chosen.where(F.col("branch") <= branches)
    # From the last message of a branch, ever shorter jumps find all the others.
    # A branch joins in at the first jump that it is long enough for.
    last = _written(spark, chosen.select("tree", "branch", (F.col("length") - 1).alias("depth"), "message"), "branch-ends")
    path = last.where("depth < 0")
    for k in range(len(levels) - 2, -1, -1):
        path = path.unionByName(last.where(F.col("depth").between(2**k, 2 ** (k + 1) - 1)))
        jumps = levels[k].where("up IS NOT NULL").select("tree", "message", "up")
        higher = _joined(path, jumps, ["message"]).select("tree", "branch", (F.col("depth") - 2**k).alias("depth"), F.col("up").alias("message"))
        path = _written(spark, path.unionByName(higher), "branch-messages")
    return path.unionByName(last.where("depth = 0"))


def format_branches(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """One row per chosen branch: ``tree``, ``branch``, ``formatted`` and ``loss_mask``.

    ``messages`` has the columns of ``best_branches`` and ``role`` and ``text``;
    a null text counts as empty. The loss mask lists ``start`` and ``length``, in
    code points of ``formatted``, of each text that the assistant wrote.
    """
    path = best_branches(messages, branches)
    turns = messages.select("tree", "message", (F.col("role") == ASSISTANT).alias("said"), format_turn(F.col("role"), F.coalesce("text", F.lit(""))).alias("turn"))
    rows = _joined(path, turns, ["message"]).groupBy("tree", "branch").agg(F.sort_array(F.collect_list(F.struct("depth", "message", "said", "turn"))).alias("turns"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("mask"))

    def add(done: Column, t: Column) -> Column:
        span = F.struct((done["at"] + 3).alias("start"), (F.char_length(t["turn"]) - 7).alias("length"))
        return F.struct((done["at"] + F.char_length(t["turn"])).alias("at"), F.when(t["said"], F.concat(done["mask"], F.array(span))).otherwise(done["mask"]).alias("mask"))

    return rows.select("tree", "branch", F.array_join(F.col("turns.turn"), "").alias("formatted"), F.aggregate("turns", begin, add)["mask"].alias("loss_mask"))


def conversations_as_trees(conversations: DataFrame) -> DataFrame:
    """Conversations as trees without branches: each turn answers the one before it.

    Turns with equal numbers follow each other by role and text; nulls come first.
    All turns with a null ``conv_id`` make up one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", F.col("role").cast("string"), F.col("text").cast("string"), F.row_number().over(order).alias("message"))
    return rows.select(F.col("conv_id").alias("tree"), "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation, with digests of what can be read back from its formatted text."""
    out = format_branches(conversations_as_trees(conversations))
    turns = parse_turns(F.col("formatted"))
    said = text_under_mask(F.col("formatted"), F.col("loss_mask"))
    lines = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        F.col("tree").alias("conv_id"),
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length(said).cast("long").alias("loss_chars"),
        F.sha2(said, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
        "loss_mask",
    )
