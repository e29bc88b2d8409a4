"""Exact copies within a delivery and across deliveries."""

import hashlib
import re

from tessera.llm.digests import add_delivery, open_index

SCHEMA = "doc_id long, text string"


def by_brute_force(rows):
    groups = {}
    for key, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), key))
    return {key: (key, min(g)[1], len(g), key == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, key in g}


def test_copies_equal_brute_force(spark, tmp_out):
    """Made-up texts with a group that holds more than half of the rows, ties and odd white space."""
    rows = [(k, "same text" + " " * (k % 3)) for k in range(40)] + [(50, None), (51, ""), (52, " \n\x0b"), (53, "a b"), (54, "ab"), (55, "é" * 100_000), (56, "é " * 100_000), (57, "😀 x"), (58, "😀x ")]
    index = open_index(spark, "copies_index", tmp_out + "/index")
    found = add_delivery(spark.createDataFrame(rows, SCHEMA), index).collect()
    assert {r.doc_id: tuple(r) for r in found} == by_brute_force(rows) and len(found) == len(rows)


def test_later_deliveries_keep_only_new_texts(spark, tmp_out):
    path = tmp_out + "/it's an index"
    index = open_index(spark, "lasting_index", path)
    first = [(5, "one"), (3, "o ne"), (4, "two")]
    again = [(1, "one"), (9, "three"), (8, "thr ee"), (7, "two")]
    assert {r.doc_id for r in add_delivery(spark.createDataFrame(first, SCHEMA), index).where("kept").collect()} == {3, 4}
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in add_delivery(spark.createDataFrame(again, SCHEMA), index).collect()}
    assert found == {1: (3, 1, False), 9: (8, 2, False), 8: (8, 2, True), 7: (4, 1, False)}
    spark.sql("DROP TABLE lasting_index")
    index = open_index(spark, "reopened_index", path)
    assert spark.table(index).count() == 3
    assert add_delivery(spark.createDataFrame(first + again, SCHEMA), index).where("kept").count() == 0
    assert spark.table(index).count() == 3


def test_the_index_is_not_shuffled(spark, tmp_out):
    index = spark.table(open_index(spark, "bucketed_index", tmp_out + "/index"))
    plan = spark.range(5).selectExpr("cast(string(id) as binary) digest").join(index.hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_repeated_rows_null_keys_and_other_columns(spark, tmp_out):
    rows = [(1, "x", 7, "a"), (1, "x", 7, "a"), (None, "x", 8, "b"), (None, "y", 9, "c")]
    docs = spark.createDataFrame(rows, SCHEMA + ", digest int, row string")
    found = add_delivery(docs, open_index(spark, "odd_index", tmp_out + "/index"), carry=("text", "digest", "row")).collect()
    assert sorted((r.text, r.digest, r.row, r.kept) for r in found if r.kept) == [("x", 7, "a", True), ("y", 9, "c", True)]
    assert len(found) == 4 and {r.keep_id for r in found if r.text == "x"} == {1}
    assert add_delivery(spark.createDataFrame([], SCHEMA), open_index(spark, "empty_index", tmp_out + "/empty")).count() == 0
