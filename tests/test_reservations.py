"""Reservation cost worked out by hand over invented rows."""

from tessera.plans.relational import reservation_cost, reservation_cost_by_type


def test_cost_counts_every_room_and_every_stay(spark):
    # 20 single rooms at 10 each, one suite, and one room without a price.
    rooms = [(k, "Single", 10.0) for k in range(20)] + [(20, "Suite", 100.5), (21, "Suite", None)]
    stays = [(1, "Single", "A", 2), (2, "Single", "A", 1), (3, "Suite", "A", 3), (4, "Suite", "B", None), (5, "Tent", "A", 9), (6, "Suite", "C", 1), (7, None, None, 1)]
    tables = (
        spark.createDataFrame(stays, "res_id long, room_type string, ticket_type string, stay_duration int"),
        spark.createDataFrame(rooms, "room_id long, room_type string, base_price double"),
        spark.createDataFrame([("A", 5.0), ("B", 7.0)], "ticket_type string, ticket_price double"),
    )
    # Singles: 3 nights x 200 + 2 stays x 20 rooms x 5; suite: 3 x 100.5 + 5.
    assert {r.ticket_type: float(r.total_cost) for r in reservation_cost_by_type(*tables).collect()} == {"A": 1106.5, "B": 0.0}
    assert float(reservation_cost(*tables, "A").first().total_cost) == 1106.5
    assert reservation_cost(*tables, "C").first().total_cost == 0
