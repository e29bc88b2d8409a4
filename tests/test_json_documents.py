"""Strict JSON parsing that keeps documents with repeated keys."""

from pyspark.sql import functions as F

from tessera.functions.json import parse_document


def test_trailing_text_is_invalid_and_repeated_keys_are_not(spark):
    texts = ['[1]', '[1] <html>', '{"a": 1, "a": 2}', '1, 2', '', None, ' {"b": []}\n', '[1]] <html>', '{"a": 1}} x', '{"a": 1}] , x', '1, "b": 2', '1} x', '[{"t": "]} x"}]']
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    found = [r.doc for r in rows.orderBy("n").select(F.to_json(parse_document(F.col("text"))).alias("doc")).collect()]
    assert found == ["[1]", None, '{"a":2}', None, None, None, '{"b":[]}', None, None, None, None, None, '[{"t":"]} x"}]']


def test_a_text_that_closes_the_list_early_is_invalid(spark):
    """Made-up texts that imitate the end of the list in which they are read."""
    texts = ['[1],"x"] y', '{"a": 1}, "d41d8cd98f00b204e9800998ecf8427e"', '{"a": 1}, null] {', "null", "7"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    found = [r.doc for r in rows.orderBy("n").select(F.to_json(parse_document(F.col("text"))).alias("doc")).collect()]
    assert found == [None, None, None, "null", "7"]
