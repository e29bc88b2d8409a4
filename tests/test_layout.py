"""Compaction and clustered layout keep every row and prune files."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessera.plans import retail, retail_sql
from tessera.sources.sinks import compact_table, write_clustered
from tests.oracle import assert_same_rows


def test_compaction_caps_rows_per_file(spark, sf001, tmp_out):
    lines = retail.clean_lines(spark, sf001)
    src, dst = os.path.join(tmp_out, "src"), os.path.join(tmp_out, "dst")
    lines.repartition(16).write.parquet(src)
    out = compact_table(spark, src, dst, rows_per_file=2000)
    assert out.exceptAll(lines).count() == 0 and lines.exceptAll(out).count() == 0
    files = [f for f in os.listdir(dst) if f.endswith(".parquet")]
    sizes = [pq.ParquetFile(os.path.join(dst, f)).metadata.num_rows for f in files]
    assert max(sizes) <= 2000
    n = lines.count()
    assert len(files) <= -(-n // 2000) + int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_customer_lookup_matches_sql_and_prunes(spark, sf001, tmp_out):
    got = retail.run_customer_lookup(spark, sf001)
    assert_same_rows(got, sf001, retail_sql.CUSTOMER_LOOKUP_SQL)
    clustered = write_clustered(retail.clean_lines(spark, sf001), os.path.join(tmp_out, "c"), ["customer_id"])
    plan = clustered.where(F.col("customer_id") == "x")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,x)]" in plan
