"""SQL functions give the same answers as the DataFrame jobs."""

import pytest

from tessera.plans import sql_functions as Q
from tessera.plans import storefront
from tessera.plans.relational import reservation_cost


def test_store_revenue_table_function(spark, sf001):
    t = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("orders", "customer", "nation")}
    Q.register_views(t)
    Q.register_store_revenue(spark)
    got = spark.sql("SELECT * FROM store_revenue_between(DATE'1996-01-01', DATE'1996-12-31')")
    want = storefront.store_revenue(t["orders"], t["customer"], t["nation"])
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_store_revenue_change(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        changes = Q.run_store_revenue_change(spark, f"{data_dir}/{folder}")
        t = [spark.read.parquet(f"{data_dir}/{folder}/{n}.parquet") for n in ("orders", "customer", "nation")]
        before, after = ({r.store_id: r.revenue for r in storefront.store_revenue(*t, *year, keep_empty=True).collect()} for year in (Q.YEAR_1996, Q.YEAR_1997))
        found = changes.collect()
        assert len(found) == t[1].count() and any(r.change for r in found)
        for r in found:
            assert (r.revenue_before, r.revenue_after, r.change) == (before[r.store_id], after[r.store_id], after[r.store_id] - before[r.store_id])
            assert r.change_pct == (pytest.approx(float(100 * r.change / r.revenue_before)) if r.revenue_before else None)
    assert Q.store_revenue_change(spark, Q.YEAR_1996, Q.YEAR_1996).where("change != 0").count() == 0


def test_reservation_cost_scalar_function(spark):
    # Invented rows: two rooms of one type, an unknown ticket type.
    rooms = spark.createDataFrame([(1, "Deluxe", 100.0), (2, "Deluxe", 200.0), (3, "Suite", 500.0)],
                                  "room_id int, room_type string, base_price double")
    tickets = spark.createDataFrame([("STD", 10.0)], "ticket_type string, ticket_price double")
    res = spark.createDataFrame([(1, "Deluxe", "STD", 2), (2, "Suite", "STD", 1), (3, "Suite", "VIP", 4)],
                                "res_id int, room_type string, ticket_type string, stay_duration int")
    Q.register_views({"rooms": rooms, "tickets": tickets, "reservations": res})
    Q.register_reservation_cost(spark)
    got = spark.sql("SELECT total_reservation_cost('STD') AS a, total_reservation_cost('VIP') AS b").collect()[0]
    # Deluxe: (100*2+10) + (200*2+10) = 620; Suite: 500*1+10 = 510.
    assert got.a == 1130 and got.b == 0
    assert reservation_cost(res, rooms, tickets, "STD").collect()[0].total_cost == 1130
