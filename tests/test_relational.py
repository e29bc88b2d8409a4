"""Relational, staff and storefront queries against DuckDB reference SQL."""

import os

import pandas as pd
import pytest

from tessera.plans import relational as R
from tessera.plans import relational_sql as S
from tessera.plans import staff as ST
from tessera.plans import storefront as SF
from tests.oracle import assert_same_rows

CASES = [
    ("programmer_ages", R.run_programmer_ages, S.PROGRAMMER_AGES_SQL),
    ("language_package_stats", R.run_language_package_stats, S.LANGUAGE_PACKAGE_STATS_SQL),
    ("course_enrolment", R.run_course_enrolment, S.COURSE_ENROLMENT_SQL),
    ("course_fee_stats", R.run_course_fee_stats, S.COURSE_FEE_STATS_SQL),
    ("students_of_course", R.run_students_of_course, S.STUDENTS_OF_COURSE_SQL),
    ("born_in_month", R.run_born_in_month, S.BORN_IN_MONTH_SQL),
    ("packages_by_author", R.run_packages_by_author, S.PACKAGES_BY_AUTHOR_SQL),
    ("packages_over_revenue", R.run_packages_over_revenue, S.PACKAGES_OVER_REVENUE_SQL),
    ("packages_recovering_cost", R.run_packages_recovering_cost, S.PACKAGES_RECOVERING_COST_SQL),
    ("programmers_knowing", R.run_programmers_knowing, S.PROGRAMMERS_KNOWING_SQL),
    ("language_knowledge_counts", R.run_language_knowledge_counts, S.LANGUAGE_KNOWLEDGE_COUNTS_SQL),
    ("packages_from_top_institute", R.run_packages_from_top_institute, S.PACKAGES_FROM_TOP_INSTITUTE_SQL),
    ("packages_by_birth_cohort", R.run_packages_by_birth_cohort, S.PACKAGES_BY_BIRTH_COHORT_SQL),
    ("packages_by_top_earners", R.run_packages_by_top_earners, S.PACKAGES_BY_TOP_EARNERS_SQL),
    ("cheapest_package_author", R.run_cheapest_package_author, S.CHEAPEST_PACKAGE_AUTHOR_SQL),
    ("packages_outside_proficiency", R.run_packages_outside_proficiency, S.PACKAGES_OUTSIDE_PROFICIENCY_SQL),
    ("joined_same_day", R.run_joined_same_day, S.JOINED_SAME_DAY_SQL),
    ("same_second_proficiency", R.run_same_second_proficiency, S.SAME_SECOND_PROFICIENCY_SQL),
    ("revenue_by_institute", R.run_revenue_by_institute, S.REVENUE_BY_INSTITUTE_SQL),
    ("copies_at_smallest_cost_gap", R.run_copies_at_smallest_cost_gap, S.COPIES_AT_SMALLEST_COST_GAP_SQL),
    ("courses_near_avg_fee", R.run_courses_near_avg_fee, S.COURSES_NEAR_AVG_FEE_SQL),
    ("best_selling_package", R.run_best_selling_package, S.BEST_SELLING_PACKAGE_SQL),
    ("staff_without_manager", ST.run_staff_without_manager, S.STAFF_WITHOUT_MANAGER_SQL),
    ("staff_with_managers", ST.run_staff_with_managers, S.STAFF_WITH_MANAGERS_SQL),
    ("staff_constraint_violations", ST.run_staff_constraint_violations, S.STAFF_CONSTRAINT_VIOLATIONS_SQL),
    ("duplicate_count", ST.run_duplicate_count, S.DUPLICATE_COUNT_SQL),
    ("insert_staff_with_ids", ST.run_insert_staff_with_ids, S.INSERT_STAFF_WITH_IDS_SQL),
    ("orders_with_customers", SF.run_orders_with_customers, S.ORDERS_WITH_CUSTOMERS_SQL),
    ("store_revenue", SF.run_store_revenue, S.STORE_REVENUE_SQL),
    ("products_above_avg_price", SF.run_products_above_avg_price, S.PRODUCTS_ABOVE_AVG_PRICE_SQL),
    ("high_priced_products", SF.run_high_priced_products, S.HIGH_PRICED_PRODUCTS_SQL),
]

MAY_BE_EMPTY = {"packages_by_top_earners", "cheapest_package_author"}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    n = assert_same_rows(job(spark, sf001), sf001, sql)
    assert n > 0 or name in MAY_BE_EMPTY


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, data_dir, name, job, sql):
    base = os.path.join(data_dir, "odd")
    assert_same_rows(job(spark, base), base, sql)


def _replay(staff: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """Apply the change feed one row at a time (small inputs only)."""
    changes = changes.drop_duplicates().copy()
    changes["op"] = changes["op"].str.strip().str.lower()
    bad = set(changes.loc[~changes["op"].isin(["insert", "update", "delete"]), "batch_id"])
    changes = changes[~changes["batch_id"].isin(bad)].sort_values(["batch_id", "changed_at", "change_id"])
    rows = {int(r.employee_id): r._asdict() for r in staff.itertuples(index=False)}
    next_id = int(staff["employee_id"].max())
    fields = ["first_name", "last_name", "email", "department", "manager_id"]
    for c in changes.itertuples(index=False):
        if c.op == "insert":
            next_id += 1
            rows[next_id] = {"employee_id": next_id, **{f: getattr(c, f) for f in fields}}
        elif pd.isna(c.employee_id) or int(c.employee_id) not in rows:
            continue
        elif c.op == "update":
            for f in fields:
                v = getattr(c, f)
                if not pd.isna(v):
                    rows[int(c.employee_id)][f] = v
        else:
            del rows[int(c.employee_id)]
    return pd.DataFrame(list(rows.values()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_staff_changes_equals_replay(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    got = ST.run_apply_staff_changes(spark, base).toPandas()
    staff = pd.read_parquet(os.path.join(base, "staff.parquet"))
    changes = pd.read_parquet(os.path.join(base, "staff_changes.parquet"))
    want = _replay(staff, changes)
    key = ["employee_id"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want[got.columns].sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    for c in got.columns:
        a = got[c].astype("object").where(got[c].notna(), None).tolist()
        b = want[c].astype("object").where(want[c].notna(), None).tolist()
        a = [float(x) if isinstance(x, (int, float)) else x for x in a]
        b = [float(x) if isinstance(x, (int, float)) else x for x in b]
        assert a == b, c


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_staff_changes_matches_sql(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    assert assert_same_rows(ST.run_apply_staff_changes(spark, base), base, S.APPLY_STAFF_CHANGES_SQL) > 0
