"""Employees (``staff``) and batches of changes to them (``staff_changes``).

Spark's Parquet tables have no UPDATE, DELETE or identity columns, so a batch
of changes is applied as a DataFrame-to-DataFrame job whose result is written
to a new location; the table being read is never overwritten.

Change semantics (:func:`apply_staff_changes`): identical change rows count
once; ``op`` is compared trimmed and lower-cased; a batch holding any other op
than insert, update or delete is rejected whole. Accepted changes apply in
(batch_id, changed_at, change_id) order. An insert takes the next identity
key after the largest existing employee_id (never reusing deleted ones); an
update sets the fields it gives (non-null) on an existing row; a delete
removes the row; changes to ids that do not exist at that moment do nothing.

The fold is computed per employee_id with aggregates (``max_by`` over the
change order), not by replaying changes one at a time: every row's final
state depends only on its own changes, so the work partitions by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.hierarchy import reporting_lines
from tessera.operators.ordered import with_prefix_totals
from tessera.operators.quality import duplicate_count
from tessera.sources.tables import read_table

FIELDS = ["first_name", "last_name", "email", "department", "manager_id"]
STAFF_COLUMNS = ["employee_id"] + FIELDS
CHANGE_ORDER = ["batch_id", "changed_at", "change_id"]
VALID_OPS = ["insert", "update", "delete"]

# Declared limits of the staff table: column -> maximum length in characters.
MAX_LENGTHS = {"first_name": 15, "last_name": 15, "email": 30, "department": 20}


def staff_without_manager(staff: DataFrame) -> DataFrame:
    return staff.where(F.col("manager_id").isNull()).select("employee_id", "first_name", "last_name", "department")


def staff_with_managers(staff: DataFrame) -> DataFrame:
    """Each employee with their manager's name and email (managers are staff rows)."""
    managers = staff.select(
        F.col("employee_id").alias("manager_id"),
        F.col("first_name").alias("manager_first_name"),
        F.col("last_name").alias("manager_last_name"),
        F.col("email").alias("manager_email"),
    )
    return staff.select("employee_id", "first_name", "last_name", "manager_id").join(managers, "manager_id").select(
        "employee_id", "first_name", "last_name", "manager_id",
        "manager_first_name", "manager_last_name", "manager_email",
    )


def staff_constraint_violations(staff: DataFrame) -> DataFrame:
    """Rows breaking each declared rule of the staff table; always seven rows.

    The null and length rules come from one aggregate pass; uniqueness from a
    grouped count; the manager reference from a left-anti join.
    """
    single = staff.agg(
        F.count_if(F.col("employee_id").isNull()).alias("employee_id_not_null"),
        *[F.count_if(F.char_length(c) > n).alias(f"{c}_max_{n}") for c, n in MAX_LENGTHS.items()],
    )
    stacked = single.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("rule"), F.col(c).alias("violations")) for c in single.columns])
        ).alias("r")
    ).select("r.*")
    dup = (
        staff.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
        .select(F.lit("employee_id_unique").alias("rule"), "violations")
    )
    ids = staff.where(F.col("employee_id").isNotNull()).select(F.col("employee_id").alias("manager_id")).distinct()
    orphan = (
        staff.where(F.col("manager_id").isNotNull())
        .join(ids, "manager_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("manager_id_exists").alias("rule"), "violations")
    )
    return stacked.unionByName(dup).unionByName(orphan)


def normalized_changes(changes: DataFrame) -> DataFrame:
    """Identical rows once, op trimmed and lower-cased."""
    return changes.dropDuplicates().withColumn("op", F.lower(F.trim(F.col("op"))))


def rejected_batches(changes: DataFrame) -> DataFrame:
    """Batches holding an op other than insert, update or delete, with the bad ops."""
    c = normalized_changes(changes)
    bad = c.where(~F.col("op").isin(*VALID_OPS) | F.col("op").isNull())
    return bad.groupBy("batch_id").agg(F.sort_array(F.collect_set(F.coalesce("op", F.lit("<null>")))).alias("bad_ops"))


def accepted_changes(changes: DataFrame) -> DataFrame:
    c = normalized_changes(changes)
    rejected = rejected_batches(changes).select("batch_id")
    return c.join(rejected, "batch_id", "left_anti")


def assign_identity(rows: DataFrame, order: list[str], start_after: DataFrame, id_name: str) -> DataFrame:
    """Number ``rows`` in ``order`` as start + 1, start + 2, ...

    ``start_after`` is a one-row DataFrame holding the high-water mark in its
    only column. Positions come from a distributed prefix count, so no single
    task numbers all rows.
    """
    positioned = with_prefix_totals(rows, [F.asc(c) for c in order])
    mark = F.broadcast(start_after.select(F.coalesce(F.col(start_after.columns[0]), F.lit(0)).alias("_mark")))
    return positioned.crossJoin(mark).withColumn(id_name, (F.col("_mark") + F.col("position")).cast("bigint")).drop(
        "_mark", "position", "total_rows"
    )


def insert_staff_with_ids(staff: DataFrame, changes: DataFrame) -> DataFrame:
    """The inserts of the change feed as new staff rows with generated keys."""
    inserts = normalized_changes(changes).where(F.col("op") == "insert").select(*CHANGE_ORDER, *FIELDS)
    mark = staff.agg(F.max("employee_id").alias("_max"))
    return assign_identity(inserts, CHANGE_ORDER, mark, "employee_id").select(*STAFF_COLUMNS)


def append_new_staff(spark: SparkSession, staff_path: str, changes: DataFrame) -> DataFrame:
    """Append the inserts of the change feed to the staff table at ``staff_path``; return the added rows."""
    staff = spark.read.parquet(staff_path)
    last = staff.agg(F.coalesce(F.max("employee_id"), F.lit(0)).alias("last")).first()["last"]
    insert_staff_with_ids(staff, changes).write.mode("append").parquet(staff_path)
    return spark.read.parquet(staff_path).where(F.col("employee_id") > last)


def _starts_and_edits(staff: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every id's first row, and the updates and deletes that found it present.

    ``_start`` is the place in the change order of the insert that made a row,
    null for stored rows. ``_at`` is that of an edit, and ``_deleted`` that of
    the delete that ends the row, null if there is none; ``_at`` never exceeds it.
    """
    accepted = accepted_changes(changes)
    when = F.struct(*[F.col(c) for c in CHANGE_ORDER])

    # Inserts: new ids continue from the largest existing id, in change order.
    inserts = accepted.where(F.col("op") == "insert").select(*CHANGE_ORDER, *FIELDS)
    mark = staff.agg(F.max("employee_id").alias("_max"))
    inserted_start = assign_identity(inserts, CHANGE_ORDER, mark, "employee_id").select(*STAFF_COLUMNS, when.alias("_start"))
    start_type = inserted_start.schema["_start"].dataType
    starts = staff.select(*STAFF_COLUMNS, F.lit(None).cast(start_type).alias("_start")).unionByName(inserted_start)

    # Updates and deletes keyed by id, compared with the start in change order.
    edits = accepted.where(F.col("op").isin("update", "delete") & F.col("employee_id").isNotNull()).select(
        "employee_id", "op", *[F.col(f).alias(f"_new_{f}") for f in FIELDS], when.alias("_at")
    )
    started = edits.join(starts.select("employee_id", "_start"), "employee_id")
    after_start = started.where(F.col("_start").isNull() | (F.col("_at") > F.col("_start"))).drop("_start")
    first_delete = after_start.where(F.col("op") == "delete").groupBy("employee_id").agg(F.min("_at").alias("_deleted"))
    found = after_start.join(first_delete, "employee_id", "left").where(F.col("_deleted").isNull() | (F.col("_at") <= F.col("_deleted")))
    return starts, found


def apply_staff_changes(staff: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Final staff rows after applying every accepted batch, and the rejected batches."""
    starts, edits = _starts_and_edits(staff, changes)
    # A delete gives no new values, so it can be among the edits whose latest values are taken.
    latest = edits.groupBy("employee_id").agg(
        F.bool_or(F.col("op") == "delete").alias("_gone"),
        *[F.max_by(F.col(f"_new_{f}"), F.when((F.col("op") == "update") & F.col(f"_new_{f}").isNotNull(), F.col("_at"))).alias(f"_upd_{f}")
          for f in FIELDS],
    )
    final = (
        starts.join(latest, "employee_id", "left")
        .where(~F.coalesce("_gone", F.lit(False)))
        .select("employee_id", *[F.coalesce(F.col(f"_upd_{f}"), F.col(f)).alias(f) for f in FIELDS])
    )
    return final, rejected_batches(changes)


def staff_history(staff: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every employee's row, with the changes that began and ended it.

    Version 1 is the stored or inserted row. Each update that finds the employee
    present begins the next version, even if no value differs; a delete ends the
    last one. ``from_change`` is null for stored rows, ``to_change`` while a
    version is current, so the current versions are the rows of
    :func:`apply_staff_changes`. One employee's changes are put in order by one
    task, which spills to disk if they are many.
    """
    starts, edits = _starts_and_edits(staff, changes)
    first = starts.select("employee_id", F.lit("start").alias("op"), F.col("_start").alias("_at"), *[F.col(f).alias(f"_new_{f}") for f in FIELDS])
    events = first.unionByName(edits.drop("_deleted"))
    of_employee = Window.partitionBy("employee_id").orderBy(F.asc_nulls_first("_at"))
    so_far = of_employee.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versions = events.select(
        "employee_id",
        "op",
        F.row_number().over(of_employee).alias("version"),
        *[F.last(f"_new_{f}", ignorenulls=True).over(so_far).alias(f) for f in FIELDS],
        F.col("_at.change_id").alias("from_change"),
        F.lead("_at.change_id").over(of_employee).alias("to_change"),
    )
    return versions.where(F.col("op") != "delete").select("employee_id", "version", *FIELDS, "from_change", "to_change")


def publish_staff_changes(staff: DataFrame, changes: DataFrame, path: str, rejects_path: str) -> DataFrame:
    """Apply the changes and write the new table and the rejects to new paths.

    The source table is only read; if any step fails, nothing is written over it.
    """
    final, rejected = apply_staff_changes(staff, changes)
    rejected.write.mode("errorifexists").parquet(rejects_path)
    final.write.mode("errorifexists").parquet(path)
    return staff.sparkSession.read.parquet(path)


# --------------------------------------------------------------------------- jobs over a table folder


def run_staff_without_manager(spark: SparkSession, base: str) -> DataFrame:
    return staff_without_manager(read_table(spark, base, "staff"))


def run_staff_with_managers(spark, base):
    return staff_with_managers(read_table(spark, base, "staff"))


def run_staff_constraint_violations(spark, base):
    return staff_constraint_violations(read_table(spark, base, "staff"))


def run_duplicate_count(spark, base):
    return duplicate_count(read_table(spark, base, "staff_changes"))


def run_insert_staff_with_ids(spark, base):
    """Append new employees to a stored copy of the staff table and return them."""
    from tessera.session import work_path

    path = work_path(spark, "staff")
    read_table(spark, base, "staff").select(*STAFF_COLUMNS).write.parquet(path)
    return append_new_staff(spark, path, read_table(spark, base, "staff_changes"))


def run_apply_staff_changes(spark, base):
    """Apply all batches and write the new staff table to a fresh work folder."""
    from tessera.session import work_path

    return publish_staff_changes(
        read_table(spark, base, "staff"),
        read_table(spark, base, "staff_changes"),
        work_path(spark, "staff"),
        work_path(spark, "staff_rejected_batches"),
    )


def run_staff_rejected_batches(spark, base):
    """Change batches rejected whole, with the ops that caused it."""
    return rejected_batches(read_table(spark, base, "staff_changes"))


def run_staff_history(spark, base):
    """All versions of all employees' rows."""
    return staff_history(read_table(spark, base, "staff"), read_table(spark, base, "staff_changes"))


def run_staff_reporting_lines(spark, base):
    """The organisation chart after all changes."""
    return reporting_lines(apply_staff_changes(read_table(spark, base, "staff"), read_table(spark, base, "staff_changes"))[0])
