"""Reference SQL (DuckDB) for the relational workload and the staff table.

Each constant states what one query returns over the tables registered as
views under their own names; tests compare the Spark jobs with it.
"""

PROGRAMMER_AGES_SQL = """
SELECT pname, CAST(floor(datediff('day', dob, DATE '2026-01-01') / 365) AS INTEGER) AS age FROM programmers
"""

LANGUAGE_PACKAGE_STATS_SQL = """
SELECT develop_in, count(*) AS package_count, round(avg(scost), 2) AS avg_scost,
       sum(scost * sold) AS revenue, max(dcost) AS max_dcost
FROM packages GROUP BY develop_in
"""

COURSE_ENROLMENT_SQL = "SELECT institute, course, count(*) AS enrolment FROM studies GROUP BY institute, course"

COURSE_FEE_STATS_SQL = """
SELECT CAST(min(course_fee) AS INTEGER) AS lowest_fee, avg(course_fee) AS avg_fee,
       count(*) FILTER (WHERE course_fee BETWEEN 6000 AND 9000) AS fees_in_range
FROM studies
"""

STUDENTS_OF_COURSE_SQL = "SELECT pname FROM studies WHERE course = 'DAP'"

BORN_IN_MONTH_SQL = "SELECT pname, dob FROM programmers WHERE month(dob) = 1"

PACKAGES_BY_AUTHOR_SQL = """
WITH author AS (SELECT pname FROM packages GROUP BY pname ORDER BY count(*) DESC, pname LIMIT 1)
SELECT title AS program_name, develop_in AS programming_language, scost AS selling_cost,
       dcost AS development_cost, sold AS copies_sold
FROM packages WHERE pname = (SELECT pname FROM author)
"""

PACKAGES_OVER_REVENUE_SQL = """
SELECT pname, title, develop_in, scost, dcost, sold, scost * sold AS revenue FROM packages WHERE scost * sold > 2000
"""

PACKAGES_RECOVERING_COST_SQL = """
SELECT pname, title, develop_in, scost, dcost, sold FROM packages WHERE scost * sold >= dcost
"""

PROGRAMMERS_KNOWING_SQL = "SELECT * FROM programmers WHERE prof1 = 'C' OR prof2 = 'C'"

LANGUAGE_KNOWLEDGE_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE prof1 IN ('COBOL', 'PASCAL') OR prof2 IN ('COBOL', 'PASCAL')) AS know_cobol_or_pascal,
       count(*) FILTER (WHERE prof1 NOT IN ('PASCAL', 'C') AND prof2 IN ('C', 'PASCAL')) AS neither_as_written,
       count(*) FILTER (WHERE prof1 NOT IN ('PASCAL', 'C') AND prof2 NOT IN ('PASCAL', 'C')) AS neither_as_asked
FROM programmers
"""

PACKAGES_FROM_TOP_INSTITUTE_SQL = """
WITH top AS (SELECT institute FROM studies GROUP BY institute ORDER BY count(*) DESC, institute LIMIT 1)
SELECT pname, title, develop_in, scost, dcost, sold FROM packages
WHERE develop_in = 'DBASE'
  AND pname IN (SELECT pname FROM programmers WHERE gender = 'M')
  AND pname IN (SELECT pname FROM studies WHERE institute = (SELECT institute FROM top))
"""

PACKAGES_BY_BIRTH_COHORT_SQL = """
SELECT pname, title, develop_in, scost, dcost, sold FROM packages
WHERE pname IN (SELECT pname FROM programmers
                WHERE (gender = 'M' AND year(dob) < 1965) OR (gender = 'F' AND year(dob) > 1975))
"""

PACKAGES_BY_TOP_EARNERS_SQL = """
SELECT count(*) AS package_count FROM packages
WHERE pname IN (SELECT pname FROM programmers
                WHERE gender = 'F' AND salary > (SELECT max(salary) FROM programmers WHERE gender = 'M'))
"""

CHEAPEST_PACKAGE_AUTHOR_SQL = """
WITH a AS (SELECT pname FROM packages ORDER BY dcost, pname LIMIT 1)
SELECT s.pname, s.institute, (SELECT count(*) FROM packages WHERE pname = (SELECT pname FROM a)) AS package_count
FROM studies s WHERE s.pname = (SELECT pname FROM a)
"""

PACKAGES_OUTSIDE_PROFICIENCY_SQL = """
SELECT k.pname, k.title FROM packages k JOIN programmers p ON k.pname = p.pname
WHERE k.develop_in <> p.prof1 AND k.develop_in <> p.prof2
"""

JOINED_SAME_DAY_SQL = """
SELECT a.pname, a.doj FROM programmers a JOIN programmers b ON a.doj = b.doj AND a.pname <> b.pname
"""

SAME_SECOND_PROFICIENCY_SQL = """
SELECT a.pname AS pname_a, b.pname AS pname_b, a.prof2 AS skill
FROM programmers a JOIN programmers b ON a.prof2 = b.prof2 AND a.pname < b.pname
"""

REVENUE_BY_INSTITUTE_SQL = """
SELECT s.institute, sum(k.scost * k.sold) AS revenue
FROM studies s JOIN packages k ON s.pname = k.pname GROUP BY s.institute
"""

COPIES_AT_SMALLEST_COST_GAP_SQL = """
SELECT pname, title, sold FROM packages WHERE dcost - scost = (SELECT min(dcost - scost) FROM packages)
"""

COURSES_NEAR_AVG_FEE_SQL = """
SELECT course, course_fee FROM studies
WHERE course_fee BETWEEN (SELECT avg(course_fee) FROM studies) - 1000 AND (SELECT avg(course_fee) FROM studies) + 1000
"""

BEST_SELLING_PACKAGE_SQL = "SELECT pname, title, sold FROM packages ORDER BY sold DESC, pname, title LIMIT 1"

# --------------------------------------------------------------------------- staff

STAFF_WITHOUT_MANAGER_SQL = """
SELECT employee_id, first_name, last_name, department FROM staff WHERE manager_id IS NULL
"""

STAFF_WITH_MANAGERS_SQL = """
SELECT e.employee_id, e.first_name, e.last_name, e.manager_id,
       m.first_name AS manager_first_name, m.last_name AS manager_last_name, m.email AS manager_email
FROM staff e JOIN staff m ON e.manager_id = m.employee_id
"""

STAFF_CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'employee_id_not_null' AS rule, count(*) FILTER (WHERE employee_id IS NULL) AS violations FROM staff
UNION ALL
SELECT 'employee_id_unique', coalesce(sum(n), 0) FROM
  (SELECT count(*) AS n FROM staff WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1)
UNION ALL SELECT 'first_name_max_15', count(*) FILTER (WHERE length(first_name) > 15) FROM staff
UNION ALL SELECT 'last_name_max_15', count(*) FILTER (WHERE length(last_name) > 15) FROM staff
UNION ALL SELECT 'email_max_30', count(*) FILTER (WHERE length(email) > 30) FROM staff
UNION ALL SELECT 'department_max_20', count(*) FILTER (WHERE length(department) > 20) FROM staff
UNION ALL
SELECT 'manager_id_exists', count(*) FROM staff s
WHERE s.manager_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff m WHERE m.employee_id = s.manager_id)
"""

DUPLICATE_COUNT_SQL = """
SELECT CAST(sum(n) AS BIGINT) AS row_count, CAST(sum(n - 1) AS BIGINT) AS duplicate_rows
FROM (SELECT count(*) AS n FROM staff_changes
      GROUP BY change_id, batch_id, op, employee_id, first_name, last_name, email, department, manager_id, changed_at)
"""

INSERT_STAFF_WITH_IDS_SQL = """
WITH ins AS (SELECT DISTINCT * FROM staff_changes WHERE lower(trim(op)) = 'insert')
SELECT (SELECT max(employee_id) FROM staff) + row_number() OVER (ORDER BY batch_id, changed_at, change_id)
         AS employee_id,
       first_name, last_name, email, department, manager_id
FROM ins
"""

# --------------------------------------------------------------------------- orders, customers, products

ORDERS_WITH_CUSTOMERS_SQL = """
SELECT o.o_orderkey, CAST(o.o_orderdate AS DATE) AS order_date, c.c_name AS customer_name, n.n_name AS city
FROM orders o LEFT JOIN customer c ON o.o_custkey = c.c_custkey
LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
"""

STORE_REVENUE_SQL = """
SELECT c.c_custkey AS store_id, c.c_name AS store_name, n.n_name AS location,
       CAST(sum(CAST(CAST(o.o_totalprice AS VARCHAR) AS DECIMAL(10,2))) AS DECIMAL(38,2)) AS revenue
FROM customer c JOIN orders o ON o.o_custkey = c.c_custkey
LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
WHERE CAST(o.o_orderdate AS DATE) BETWEEN DATE '1996-01-01' AND DATE '1996-12-31'
GROUP BY c.c_custkey, c.c_name, n.n_name
"""

PRODUCTS_ABOVE_AVG_PRICE_SQL = """
SELECT p_partkey AS product_id, p_name AS product_name, p_retailprice AS price FROM part
WHERE p_retailprice > (SELECT avg(p_retailprice) FROM part)
"""

HIGH_PRICED_PRODUCTS_SQL = """
SELECT p_partkey AS product_id, p_name AS product_name, p_retailprice AS price FROM part WHERE p_retailprice > 100
"""

STAFF_REJECTED_BATCHES_SQL = """
WITH c AS (SELECT DISTINCT * FROM staff_changes)
SELECT batch_id, list_sort(list(DISTINCT coalesce(lower(trim(op)), '<null>'))) AS bad_ops
FROM c WHERE coalesce(lower(trim(op)), '') NOT IN ('insert', 'update', 'delete')
GROUP BY batch_id
"""

APPLY_STAFF_CHANGES_SQL = """
WITH raw AS (SELECT DISTINCT * FROM staff_changes),
c AS (SELECT change_id, batch_id, lower(trim(op)) AS op, employee_id, first_name, last_name, email, department,
             manager_id, changed_at FROM raw),
bad AS (SELECT DISTINCT batch_id FROM c WHERE op IS NULL OR op NOT IN ('insert', 'update', 'delete')),
acc AS (SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM bad WHERE bad.batch_id = c.batch_id)),
ins AS (
  SELECT (SELECT max(employee_id) FROM staff) + row_number() OVER (ORDER BY batch_id, changed_at, change_id)
           AS employee_id,
         first_name, last_name, email, department, manager_id,
         struct_pack(b := batch_id, t := changed_at, c := change_id) AS s
  FROM acc WHERE op = 'insert'),
starts AS (
  SELECT employee_id, first_name, last_name, email, department, manager_id,
         CAST(NULL AS STRUCT(b BIGINT, t TIMESTAMP, c BIGINT)) AS s
  FROM staff
  UNION ALL SELECT * FROM ins),
edits AS (
  SELECT a.employee_id, a.op, a.first_name, a.last_name, a.email, a.department, a.manager_id,
         struct_pack(b := a.batch_id, t := a.changed_at, c := a.change_id) AS k
  FROM acc a JOIN starts st ON a.employee_id = st.employee_id
  WHERE a.op IN ('update', 'delete')
    AND (st.s IS NULL OR struct_pack(b := a.batch_id, t := a.changed_at, c := a.change_id) > st.s)),
first_del AS (SELECT employee_id, min(k) AS d FROM edits WHERE op = 'delete' GROUP BY employee_id),
live AS (
  SELECT e.* FROM edits e LEFT JOIN first_del f ON e.employee_id = f.employee_id
  WHERE e.op = 'update' AND (f.d IS NULL OR e.k < f.d)),
latest AS (
  SELECT employee_id,
         arg_max(first_name, k) FILTER (WHERE first_name IS NOT NULL) AS first_name,
         arg_max(last_name, k) FILTER (WHERE last_name IS NOT NULL) AS last_name,
         arg_max(email, k) FILTER (WHERE email IS NOT NULL) AS email,
         arg_max(department, k) FILTER (WHERE department IS NOT NULL) AS department,
         arg_max(manager_id, k) FILTER (WHERE manager_id IS NOT NULL) AS manager_id
  FROM live GROUP BY employee_id)
SELECT s.employee_id,
       coalesce(l.first_name, s.first_name) AS first_name, coalesce(l.last_name, s.last_name) AS last_name,
       coalesce(l.email, s.email) AS email, coalesce(l.department, s.department) AS department,
       coalesce(l.manager_id, s.manager_id) AS manager_id
FROM starts s LEFT JOIN latest l ON s.employee_id = l.employee_id
WHERE NOT EXISTS (SELECT 1 FROM first_del f WHERE f.employee_id = s.employee_id)
"""

RESERVATION_COST_BY_TYPE_SQL = """
SELECT t.ticket_type,
       CAST(coalesce(sum(CAST(CAST(r.base_price AS VARCHAR) AS DECIMAL(18,2)) * CAST(s.stay_duration AS BIGINT)
                         + CAST(t.ticket_price AS DECIMAL(18,2))), 0) AS DECIMAL(38,2)) AS total_cost
FROM tickets t
LEFT JOIN reservations s ON s.ticket_type = t.ticket_type
LEFT JOIN rooms r ON r.room_type = s.room_type
GROUP BY t.ticket_type
"""

RESERVATION_COST_SQL = f"SELECT * FROM ({RESERVATION_COST_BY_TYPE_SQL}) WHERE ticket_type = 'PREMIUM'"
