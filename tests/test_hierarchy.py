"""Reporting lines against a walk up from every employee."""

import collections
import random

import pytest

from tessera.operators.hierarchy import reporting_lines
from tessera.plans import staff


def by_walking(rows):
    """Level, top, direct and all reports of every row, from following each row's managers one by one."""
    managers = {k: m if m in dict(rows) else None for k, m in rows}
    direct, below, out = collections.Counter(), collections.Counter(), {}
    for k, m in managers.items():
        direct[m] += m not in (None, k)
        path, at = [k], m
        while at is not None and at not in path:
            path.append(at)
            at = managers[at]
        below.update(path[1:])
        out[k] = (len(path), path[-1]) if at is None else (None, None)
    return {(k, *out[k], direct[k], below[k]) for k in managers}


def forests():
    draw = random.Random(6)
    yield "chain of 1000", [(k, k - 1 if k else None) for k in range(1000)]
    yield "circle of 700", [(k, (k + 1) % 700) for k in range(700)]
    yield "circles with trees", [(k, draw.randrange(60) if k < 30 else draw.randrange(k)) for k in range(300)]
    yield "one manager for most", [(k, 0 if k % 3 else draw.randrange(900)) for k in range(400)]
    yield "own managers", [(1, 1), (2, 1), (3, 2), (4, None), (5, 99)]
    yield "empty", []


@pytest.mark.parametrize("rows", [pytest.param(r, id=name) for name, r in forests()])
def test_reporting_lines_equal_a_walk(spark, rows):
    found = reporting_lines(spark.createDataFrame(rows, "employee_id long, manager_id long")).collect()
    assert set(map(tuple, found)) == by_walking(rows) and len(found) == len(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reporting_lines_of_changed_staff(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    rows = [(r.employee_id, r.manager_id) for r in staff.run_apply_staff_changes(spark, base).collect()]
    assert set(map(tuple, staff.run_staff_reporting_lines(spark, base).collect())) == by_walking(rows)
