"""Levels and subtree sizes in a hierarchy of any depth.

Every row points at its manager. In each step all rows look up the row they
point at and take over its pointer, so the distance covered doubles and a chain
of a thousand managers takes ten steps. The number of people below a manager
grows in the same steps: those within twice the distance are those within the
distance, plus those within the distance of whoever is exactly that far below.

Circles have no top. A row that leads into one ends up pointing at a member of
the circle, and only members are pointed at once no chain is left, which is
when the number of rows pointed at stops falling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import work_path


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _circle_names(members: DataFrame) -> DataFrame:
    """``id`` and ``circle`` (its smallest id) for rows (``id``, ``up``) that form circles only."""
    state = _stored(members.select("id", "up", F.least("id", "up").alias("circle")), "circles")
    while True:
        ahead = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("circle").alias("other"))
        after = state.join(ahead, "up").select("id", F.col("next").alias("up"), F.least("circle", "other").alias("circle"), (F.col("other") < F.col("circle")).alias("changed"))
        state = _stored(after, "circles")
        if not state.where("changed").limit(1).count():
            return state.select("id", "circle")


def reporting_lines(staff: DataFrame, key: str = "employee_id", manager: str = "manager_id") -> DataFrame:
    """``key``, ``level``, ``top_manager_id``, ``direct_reports`` and ``all_reports`` for every row of ``staff``.

    ``level`` is 1 without a manager among the rows, else one more than the
    manager's; ``top_manager_id`` is the level-1 row that the managers lead to.
    Both are null where managers form a circle, or lead into one. The two counts
    are of other rows, each once, circles included. Keys are unique and not null.
    """
    rows = staff.select(F.col(key).alias("id"), F.col(manager).alias("up"))
    managers = _stored(rows.join(rows.select(F.col("id").alias("up"), F.lit(True).alias("known")), "up", "left").select("id", F.when(F.col("known"), F.col("up")).alias("up")), "managers")
    is_top = F.col("up").isNull()
    state = managers.select("id", "up", F.lit(1).alias("level"), F.when(is_top, F.col("id")).alias("top"), F.lit(1).cast("long").alias("people"))
    pointed_at = None
    while True:
        # Rows that point nowhere have found their top; their level is final.
        below = state.where("up is not null").groupBy(F.col("up").alias("id")).agg(F.sum("people").alias("more"))
        ahead = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("level").alias("above"), F.col("top").alias("found"))
        moved = state.join(ahead, "up", "left").join(below, "id", "left").select(
            "id", F.col("next").alias("up"), (F.col("level") + F.coalesce("above", F.lit(0))).alias("level"), F.coalesce("top", "found").alias("top"),
            (F.col("people") + F.coalesce("more", F.lit(0))).alias("people"),
        )
        state = _stored(moved, "reporting-lines")
        now = state.agg(F.count_distinct("up")).first()[0]
        if now in (0, pointed_at):
            break
        pointed_at = now

    direct = managers.where("id != up").groupBy(F.col("up").alias("id")).agg(F.count("*").alias("direct"))
    result = state.join(direct, "id", "left")
    circle = F.lit(None).cast("long")
    if now:
        members = _stored(managers.join(state.select(F.col("up").alias("id")).distinct(), "id", "left_semi"), "circle-members")
        circles = _circle_names(members)
        sizes = state.select(F.col("up").alias("id")).join(circles, "id").groupBy("circle").agg(F.count("*").alias("size"))
        result = result.join(circles.join(sizes, "circle").select("id", "size"), "id", "left")
        circle = F.col("size")
    return result.select(
        F.col("id").alias(key), F.when(F.col("top").isNotNull(), F.col("level")).cast("int").alias("level"), F.col("top").alias("top_manager_id"),
        F.coalesce("direct", F.lit(0)).cast("long").alias("direct_reports"), (F.coalesce(circle, F.col("people")) - 1).alias("all_reports"),
    )
