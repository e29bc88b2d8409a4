"""Reference SQL (DuckDB) for the statement reports, over ``sheet_cells`` as a view."""

from tessera.plans.statements import FISCAL_MONTHS, WORKFORCE_LINES

_MONTHS = ", ".join(f"('{m}', {i + 1})" for i, m in enumerate(FISCAL_MONTHS))


def _money(expr: str) -> str:
    return f"coalesce(TRY_CAST(trim(replace(replace({expr}, '£', ''), ',', '')) AS DECIMAL(38,2)), 0)"


_WORKFORCE = " + ".join(_money(f"max(CASE WHEN label = '{l}' THEN amount END)") for l in WORKFORCE_LINES)

STATEMENT_BODY = f"""
WITH c AS (SELECT DISTINCT ON (file, sheet, "row", col) * FROM sheet_cells WHERE starts_with(file, 'statement_')),
months AS (SELECT * FROM (VALUES {_MONTHS}) t(sheet, fiscal_month)),
sheets AS (SELECT DISTINCT c.file, c.sheet, months.fiscal_month FROM c JOIN months USING (sheet)),
labels AS (SELECT file, sheet, "row", value AS label FROM c WHERE col = 1),
amounts AS (SELECT file, sheet, "row", value AS amount FROM c WHERE col = 2),
lines AS (
  SELECT l.file, l.sheet, l.label, arg_max(a.amount, l."row") AS amount
  FROM labels l LEFT JOIN amounts a USING (file, sheet, "row")
  GROUP BY l.file, l.sheet, l.label),
stmt AS (
  SELECT s.file, s.fiscal_month, s.sheet AS month_name,
         CAST({_money("max(CASE WHEN label = 'Revenue' THEN amount END)")} AS DECIMAL(38,2)) AS revenue,
         CAST({_WORKFORCE} AS DECIMAL(38,2)) AS workforce_cost,
         max(CASE WHEN label = 'Revenue %' THEN amount END) AS revenue_pct,
         max(CASE WHEN label = 'Total salary allocation for project' THEN amount END) AS allocation,
         max(CASE WHEN label = 'Total salary allocation %' THEN amount END) AS allocation_pct
  FROM sheets s LEFT JOIN lines l USING (file, sheet)
  GROUP BY s.file, s.fiscal_month, s.sheet)
"""

MONTHLY_COST_STATEMENT_SQL = STATEMENT_BODY + """
SELECT file, fiscal_month, month_name, revenue, workforce_cost,
       CASE WHEN revenue = 0 THEN 0.0 ELSE CAST(workforce_cost AS DOUBLE) / CAST(revenue AS DOUBLE) END AS workforce_pct,
       revenue_pct, allocation, allocation_pct
FROM stmt
"""

STATEMENT_YEAR_TOTALS_SQL = STATEMENT_BODY + f"""
SELECT file, CAST(count(*) AS INTEGER) AS months, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue_total,
       CAST(sum(workforce_cost) AS DECIMAL(38,2)) AS workforce_total,
       CAST(sum({_money("allocation")}) AS DECIMAL(38,2)) AS allocation_total
FROM stmt GROUP BY file
"""

PROJECT_REVENUE_MATRIX_SQL = r"""
WITH c AS (SELECT DISTINCT ON (file, sheet, "row", col) * FROM sheet_cells),
projects AS (
  SELECT file AS template_file, regexp_extract(file, '^template_(.+)\.xlsx$', 1) AS grp, "row", value AS project,
         lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS key
  FROM c WHERE regexp_full_match(file, 'template_(.+)\.xlsx') AND sheet_index = 0 AND col = 1 AND "row" >= 20
    AND trim(regexp_replace(value, '\s', ' ', 'g')) <> ''),
months AS (
  SELECT DISTINCT file, regexp_extract(file, '^projects_(.+)_(\d{4}-\d{2})\.xlsx$', 1) AS grp,
         regexp_extract(file, '^projects_(.+)_(\d{4}-\d{2})\.xlsx$', 2) AS month
  FROM c WHERE regexp_full_match(file, 'projects_(.+)_(\d{4}-\d{2})\.xlsx')),
firsts AS (SELECT * FROM c WHERE regexp_full_match(file, 'projects_(.+)_(\d{4}-\d{2})\.xlsx') AND sheet_index = 0),
headers AS (
  SELECT file, lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS key, max(col) AS col
  FROM firsts WHERE "row" = 2 AND col >= 3 GROUP BY 1, 2),
revenue_row AS (SELECT file, min("row") AS "row" FROM firsts WHERE col = 1 AND contains(lower(value), 'revenue') GROUP BY file),
vals AS (SELECT f.file, f.col, f.value AS cell FROM firsts f JOIN revenue_row r ON f.file = r.file AND f."row" = r."row"),
matched AS (SELECT h.file, h.key, v.cell FROM headers h JOIN vals v ON h.file = v.file AND h.col = v.col)
SELECT p.template_file, p."row", p.project, m.month,
       TRY_CAST(regexp_replace(replace(replace(x.cell, '£', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) AS revenue
FROM projects p JOIN months m ON p.grp = m.grp
LEFT JOIN matched x ON x.file = m.file AND x.key = p.key
"""
