"""Revenue and cost reports from spreadsheet workbooks, read as a cell table.

Input ``sheet_cells``: one row per non-empty cell, ``(file, sheet, sheet_index,
row, col, value)``. Repeated cells are copies and count once. Workbooks are
reshaped with joins and pivots over cells, so any number of workbooks is
handled by one plan instead of one program run per file.

* statement workbooks ``statement_<unit>_FY<yyyy>.xlsx``: one sheet per fiscal
  month (April .. March), a label in column 1 and its amount in column 2;
* project cross-tabs ``projects_<group>_<yyyy-MM>.xlsx``: first sheet, project
  names in row 2 from column 3, metric labels in column 1;
* templates ``template_<group>.xlsx``: the group's project list in column 1 of
  the first sheet from row 20.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import money_or_zero
from tessera.functions.text import normalize_key
from tessera.operators.tables import pivot_months
from tessera.sources.tables import read_table

# Fiscal months in order: April is month 1, March month 12.
FISCAL_MONTHS = [
    "April", "May", "June", "July", "August", "September", "October", "November", "December",
    "January", "February", "March",
]
REVENUE = "Revenue"
# Statement lines summed as workforce cost.
WORKFORCE_LINES = [
    "Salary - Core employees",
    "Salary - TL / Managers",
    "Salary - Consultants",
    "Performance payments - Incentive & Others",
]
# Statement lines copied through as text.
REVENUE_PCT = "Revenue %"
ALLOCATION = "Total salary allocation for project"
ALLOCATION_PCT = "Total salary allocation %"
STATEMENT_LABELS = [REVENUE] + WORKFORCE_LINES + [REVENUE_PCT, ALLOCATION, ALLOCATION_PCT]

DEC = "decimal(38,2)"


def distinct_cells(cells: DataFrame) -> DataFrame:
    return cells.dropDuplicates(["file", "sheet", "row", "col"])


def fiscal_month(sheet) -> F.Column:
    """1 for April .. 12 for March; 0 for any other sheet name (exact match)."""
    return F.array_position(F.array(*[F.lit(m) for m in FISCAL_MONTHS]), sheet).cast("int")


def statement_lines(cells: DataFrame) -> DataFrame:
    """(file, sheet, fiscal_month, one column per statement label) for every month sheet.

    A label's amount is the column-2 text of its row; a label given twice takes
    the higher row. Labels match exactly. Absent labels are NULL.
    """
    c = distinct_cells(cells).where(F.col("file").startswith("statement_"))
    sheets = (
        c.select("file", "sheet", fiscal_month(F.col("sheet")).alias("fiscal_month"))
        .where(F.col("fiscal_month") > 0)
        .distinct()
    )
    labels = c.where((F.col("col") == 1) & F.col("value").isin(*STATEMENT_LABELS)).select(
        "file", "sheet", "row", F.col("value").alias("label")
    )
    amounts = c.where(F.col("col") == 2).select("file", "sheet", "row", F.col("value").alias("amount"))
    lines = labels.join(amounts, ["file", "sheet", "row"], "left")
    wide = lines.groupBy("file", "sheet").pivot("label", STATEMENT_LABELS).agg(
        F.max_by(F.struct(F.col("amount")), F.col("row")).alias("v")
    )
    wide = wide.select("file", "sheet", *[F.col(f"`{l}`.amount").alias(l) for l in STATEMENT_LABELS])
    return sheets.join(wide, ["file", "sheet"], "left")


def monthly_cost_statement(cells: DataFrame) -> DataFrame:
    """Per statement file and fiscal month: revenue, workforce cost, its share, copied figures."""
    s = statement_lines(cells)
    revenue = money_or_zero(F.col(f"`{REVENUE}`"))
    workforce = sum((money_or_zero(F.col(f"`{l}`")) for l in WORKFORCE_LINES), F.lit(0).cast(DEC))
    out = s.select(
        "file", "fiscal_month", F.col("sheet").alias("month_name"),
        revenue.cast(DEC).alias("revenue"), workforce.cast(DEC).alias("workforce_cost"),
        F.col(f"`{REVENUE_PCT}`"), F.col(f"`{ALLOCATION}`"), F.col(f"`{ALLOCATION_PCT}`"),
        money_or_zero(F.col(f"`{ALLOCATION}`")).cast(DEC).alias("_allocation_money"),
    )
    pct = F.when(F.col("revenue") == 0, F.lit(0.0)).otherwise(
        F.col("workforce_cost").cast("double") / F.col("revenue").cast("double")
    )
    return out.select(
        "file", "fiscal_month", "month_name", "revenue", "workforce_cost", pct.alias("workforce_pct"),
        F.col(f"`{REVENUE_PCT}`").alias("revenue_pct"), F.col(f"`{ALLOCATION}`").alias("allocation"),
        F.col(f"`{ALLOCATION_PCT}`").alias("allocation_pct"), "_allocation_money",
    )


def statement_year_totals(cells: DataFrame) -> DataFrame:
    """Fiscal-year totals per statement file (opening totals 0); ratios get no total."""
    m = monthly_cost_statement(cells)
    return m.groupBy("file").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.sum("revenue").cast(DEC).alias("revenue_total"),
        F.sum("workforce_cost").cast(DEC).alias("workforce_total"),
        F.sum("_allocation_money").cast(DEC).alias("allocation_total"),
    )


SIGNED_DECIMAL = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$"
# Lines of the yearly sheet: which have a year total.
SHEET_LINES = {
    "revenue": True, "revenue_pct": False, "workforce_cost": True, "workforce_pct": False, "allocation": True, "allocation_pct": False,
}


def cost_statement_sheet(statement: DataFrame) -> DataFrame:
    """The yearly cost sheet of every statement file: six lines, a column per fiscal month and a year total.

    ``statement`` has the rows of :func:`monthly_cost_statement`. Figures copied as
    text are read as numbers, null where they aren't one. Percentages have no total.
    """
    def number(c: str, signs: str) -> F.Column:
        text = F.translate(c, signs, "")
        return F.when(text.rlike(SIGNED_DECIMAL), text.cast("double"))

    values = {c: F.col(c).cast("double") for c in SHEET_LINES}
    values |= {"allocation": number("allocation", "£,"), "revenue_pct": number("revenue_pct", "£,%"), "allocation_pct": number("allocation_pct", "£,%")}
    cells = statement.select("file", F.lower("month_name").alias("month"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("line"), v.alias("value")) for c, v in values.items()
    ])).alias("c")).select("file", "month", "c.*")
    months = [m.lower() for m in FISCAL_MONTHS]
    wide = pivot_months(cells, ["file", "line"], "month", "value", months)
    total = sum((F.coalesce(F.col(m).cast("decimal(30,6)"), F.lit(0)) for m in months), F.lit(0).cast("decimal(30,6)")).cast("double")
    has_total = F.col("line").isin(*[c for c, totalled in SHEET_LINES.items() if totalled])
    return wide.select("file", "line", *months, F.when(has_total, total).alias("total"))


TEMPLATE, CROSSTAB = r"^template_(.+)\.xlsx$", r"^projects_(.+)_(\d{4}-\d{2})\.xlsx$"


def _group_and_month() -> list[F.Column]:
    return [F.regexp_extract("file", CROSSTAB, 1).alias("group"), F.regexp_extract("file", CROSSTAB, 2).alias("month")]


def template_projects(c: DataFrame) -> DataFrame:
    """The projects that every template lists, one row each."""
    listed = c.where(
        F.col("file").rlike(TEMPLATE) & (F.col("sheet_index") == 0) & (F.col("col") == 1)
        & (F.col("row") >= 20) & (F.trim(F.regexp_replace("value", r"\s", " ")) != "")
    )
    return listed.select(
        F.col("file").alias("template_file"), F.regexp_extract("file", TEMPLATE, 1).alias("group"),
        "row", F.col("value").alias("project"), normalize_key(F.col("value")).alias("key"),
    )


def crosstab_columns(c: DataFrame) -> DataFrame:
    """Every project column of every cross-tab: header text, the key by which names match, and revenue, null if it isn't a number."""
    first = c.where(F.col("file").rlike(CROSSTAB) & (F.col("sheet_index") == 0))
    headers = first.where((F.col("row") == 2) & (F.col("col") >= 3))
    revenue_row = first.where((F.col("col") == 1) & F.lower("value").contains("revenue")).groupBy("file").agg(F.min("row").alias("row"))
    number = F.regexp_replace(F.translate("value", "£,", ""), r"^\s+|\s+$", "").try_cast("double")
    values = first.join(revenue_row, ["file", "row"]).select("file", "col", number.alias("revenue"))
    return headers.select("file", "col", F.col("value").alias("project"), normalize_key(F.col("value")).alias("key")).join(values, ["file", "col"], "left")


def project_revenue_matrix(cells: DataFrame) -> DataFrame:
    """Revenue per template project row and cross-tab month of its group.

    Template and cross-tab names match after trimming whitespace (tabs too) and
    lower-casing; among equal cross-tab names the rightmost column wins; the
    revenue row is the first whose label contains 'revenue' in any case.
    Cross-tab projects missing from the template are dropped.
    """
    c = distinct_cells(cells)
    months = c.where(F.col("file").rlike(CROSSTAB)).select("file", *_group_and_month()).distinct()
    columns = crosstab_columns(c)
    matched = columns.groupBy("file", "key").agg(F.max_by("revenue", "col").alias("revenue"))
    grid = template_projects(c).join(months, "group").join(matched, ["file", "key"], "left")
    return grid.select("template_file", "row", "project", "month", "revenue")


def reconcile_project_revenue(cells: DataFrame) -> DataFrame:
    """Cross-tab revenue that the filled template leaves out (``template_rows`` 0) or counts more than once.

    One row per project column with a revenue other than 0 that isn't taken over by
    exactly one template row. Names match as in :func:`project_revenue_matrix`. Of
    several columns with one name only the rightmost reaches the template.
    """
    c = distinct_cells(cells)
    columns = crosstab_columns(c)
    taken = columns.groupBy("file", "key").agg(F.max("col").alias("col"))
    listed = template_projects(c).groupBy("group", "key").agg(F.count("*").alias("listed"))
    reached = taken.withColumns({"group": _group_and_month()[0]}).join(listed, ["group", "key"]).select("file", "col", "listed")
    rows = columns.where("revenue != 0").join(reached, ["file", "col"], "left")
    return rows.select("file", "col", "project", "revenue", F.coalesce("listed", F.lit(0)).alias("template_rows")).where("template_rows != 1")


# --------------------------------------------------------------------------- jobs over a table folder


def run_monthly_cost_statement(spark: SparkSession, base: str) -> DataFrame:
    return monthly_cost_statement(read_table(spark, base, "sheet_cells")).drop("_allocation_money")


def run_statement_year_totals(spark, base):
    return statement_year_totals(read_table(spark, base, "sheet_cells"))


def run_project_revenue_matrix(spark, base):
    return project_revenue_matrix(read_table(spark, base, "sheet_cells"))


def run_cost_statement_sheet(spark, base):
    return cost_statement_sheet(run_monthly_cost_statement(spark, base))


def run_reconcile_project_revenue(spark, base):
    return reconcile_project_revenue(read_table(spark, base, "sheet_cells"))
