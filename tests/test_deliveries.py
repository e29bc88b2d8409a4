"""A sales table built from deliveries equals the cleaned whole."""

import pytest

from tessera.plans import retail
from tessera.plans.sales_tables import load_delivery


@pytest.mark.parametrize("folder,cuts", [("odd", [0.2, 0.21, 0.9]), ("sf0.01", [0.5])])
def test_any_cuts_give_the_clean_lines(spark, data_dir, tmp_out, folder, cuts):
    raw = retail.raw_order_lines(spark, f"{data_dir}/{folder}")
    last = raw.agg({"row_id": "max"}).first()[0]
    bounds = [-1, *(int(last * c) for c in cuts), last]
    table = f"sales_of_{folder.replace('.', '_')}"
    for low, high in [*zip(bounds, bounds[1:]), (bounds[-2], last), (-1, last)]:
        loaded = load_delivery(raw.where(f"row_id > {low} and row_id <= {high}"), table, f"{tmp_out}/sales")
    clean = retail.clean_order_lines(raw)
    assert loaded.schema == clean.schema
    assert loaded.count() == clean.count() and loaded.exceptAll(clean).count() == 0


def test_values_are_compared_before_rounding(spark, data_dir, tmp_out):
    """Made-up changes to one line: amounts that differ by less than a cent, zeros of either sign, nulls and spaces."""
    line = retail.raw_order_lines(spark, f"{data_dir}/sf0.01").limit(1).first().asDict()
    change = lambda row_id, **values: tuple({**line, "row_id": row_id, **values}[c] for c in retail.CLEAN_COLUMNS)
    schema = retail.raw_order_lines(spark, f"{data_dir}/sf0.01").schema
    load = lambda rows: {r.row_id for r in load_delivery(spark.createDataFrame(rows, schema), "small_sales", f"{tmp_out}/small").collect()}
    assert load([change(1, sales=1.001), change(2, sales=1.002), change(3, sales=1.001), change(4, profit=0.0)]) == {1, 2, 4}
    assert load([change(5, profit=-0.0), change(6, sales=None), change(7, customer_name="a "), change(8, customer_name="a")]) == {1, 2, 4, 6, 7, 8}
    assert load([change(9, sales=None), change(10, customer_name=None), change(11, customer_name="")]) == {1, 2, 4, 6, 7, 8, 10, 11}
