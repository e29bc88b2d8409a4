"""Versions of staff rows against a replay of the changes one at a time."""

import datetime

import pandas as pd
import pytest

from tessera.plans import staff
from tessera.plans.staff import FIELDS, staff_history


def replayed(rows, changes):
    """All versions, from applying every accepted change in order to a dictionary of current rows."""
    plain = lambda v: None if pd.isna(v) else v
    unique = {tuple(map(plain, c[1:])) for c in changes.itertuples()}
    feed = [dict(zip(changes.columns, c)) for c in unique]
    for c in feed:
        c["op"] = c["op"].strip(" ").lower()
    bad = {c["batch_id"] for c in feed if c["op"] not in ("insert", "update", "delete")}
    feed = sorted((c for c in feed if c["batch_id"] not in bad), key=lambda c: (c["batch_id"], c["changed_at"], c["change_id"]))
    versions = {r[0]: [[*r, None, None]] for r in (tuple(map(plain, r)) for r in rows[["employee_id", *FIELDS]].itertuples(index=False))}
    live, last = set(versions), max(versions, default=0)
    for c in feed:
        key = c["employee_id"]
        if c["op"] == "insert":
            last += 1
            live.add(last)
            versions[last] = [[last, *(c[f] for f in FIELDS), c["change_id"], None]]
        elif key in live:
            now = versions[key][-1]
            now[-1] = c["change_id"]
            if c["op"] == "delete":
                live.discard(key)
            else:
                versions[key].append([key, *(now[i] if c[f] is None else c[f] for i, f in enumerate(FIELDS, 1)), c["change_id"], None])
    return {(v[0], n, *v[1:]) for all_ in versions.values() for n, v in enumerate(all_, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_equals_a_replay(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    found = set(map(tuple, staff.run_staff_history(spark, base).collect()))
    assert found == replayed(pd.read_parquet(f"{base}/staff.parquet"), pd.read_parquet(f"{base}/staff_changes.parquet"))
    current = {(v[0], *v[2:-2]) for v in found if v[-1] is None}
    assert current == set(map(tuple, staff.run_apply_staff_changes(spark, base).collect()))


def test_history_of_small_rows(spark):
    """Made-up changes: an update without new values, edits before an insert and after a delete, a rejected batch, a repeat."""
    rows = pd.DataFrame([(1, "a", "b", None, "d", None), (5, "e", "f", "g", "h", 1)], columns=["employee_id", *FIELDS])
    at = datetime.datetime(2024, 1, 1)
    changes = pd.DataFrame(
        [
            (1, 1, "Update ", 1, "A", None, None, None, None, at),
            (2, 1, "update", 1, None, None, None, None, None, at),
            (3, 1, "update", 6, "early", None, None, None, None, at),
            (4, 2, "insert", None, "new", "one", None, None, 5, at),
            (5, 3, "update", 6, None, None, "x@y", None, None, at),
            (5, 3, "update", 6, None, None, "x@y", None, None, at),
            (6, 3, "delete", 5, None, None, None, None, None, at),
            (7, 4, "update", 5, "late", None, None, None, None, at),
            (8, 4, "delete", 5, None, None, None, None, None, at),
            (9, 5, "upsert", 1, "bad", None, None, None, None, at),
            (10, 5, "delete", 1, None, None, None, None, None, at),
            (11, 6, "update", 1, None, None, "m", None, 6, at),
        ],
        columns=["change_id", "batch_id", "op", "employee_id", *FIELDS, "changed_at"],
    )
    types = "first_name string, last_name string, email string, department string, manager_id long"
    clean = lambda df: [tuple(None if pd.isna(v) else v.to_pydatetime() if isinstance(v, pd.Timestamp) else v for v in r) for r in df.itertuples(index=False)]
    whole = lambda data, places: [tuple(int(v) if i in places and v is not None else v for i, v in enumerate(r)) for r in data]
    stored = spark.createDataFrame(whole(clean(rows), {0, 5}), f"employee_id long, {types}")
    feed = spark.createDataFrame(whole(clean(changes), {3, 8}), f"change_id long, batch_id long, op string, employee_id long, {types}, changed_at timestamp")
    found = set(map(tuple, staff_history(stored, feed).collect()))
    assert found == replayed(rows, changes)
    assert (1, 3, "A", "b", None, "d", None, 2, 11) in found and (6, 2, "new", "one", "x@y", None, 5, 5, None) in found
